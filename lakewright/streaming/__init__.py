"""Structured Streaming jobs: draining the inbox into bronze, and loading
newly arrived orders and invoices into the warehouse batch by batch."""
