"""Readers and writers: parquet tables, raw CSV export lines, network checkpoints."""

from ridgeline.sources.tables import read_table

__all__ = ["read_table"]
