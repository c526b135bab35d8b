"""The retail model: silver conforming, invoices, posts, dimensions, facts,
warehouse loading, quality checks and reports."""
