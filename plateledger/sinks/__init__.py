"""Sinks: per-capture CSV files, the stored snapshot table and the merged export."""
