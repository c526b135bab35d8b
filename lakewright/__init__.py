"""Spark medallion warehouse: ingest retail exports, invoices and social posts,
conform them into silver tables, model them as a galaxy schema, load it in
batches and answer revenue, margin, sentiment and stock questions."""

__all__ = ["__version__"]
__version__ = "0.1.0"
