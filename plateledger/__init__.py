"""Spark jobs for snapshots of licence-plate listings.

The library turns repeated captures of auction and fixed-price listings
(saved pages and CSV captures whose headers differ) into one typed,
deduplicated snapshot table, and answers market questions over it.

Every public operator is a function from DataFrame(s) to a DataFrame, or a
job that reads and writes through Spark's data sources.
"""

__all__ = ["schema", "session"]
