"""Jobs over the raw bank CSV export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgeline.operators import drift
from ridgeline.session import scratch_path
from ridgeline.sources import csv_lines
from ridgeline.sources.tables import read_table, write_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bank_csv_lines")


def bank_csv_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed contacts parsed from the export lines, written as the table ``contacts``. Lines that do
    not parse go to the table ``quarantine`` beside it."""
    out = out or scratch_path(spark, "bank-csv")
    rows, quarantine = csv_lines.ingest(_lines(spark, folder))
    write_table(quarantine, "quarantine", out)
    return write_table(rows, "contacts", out)


def bank_csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The export lines that do not parse, with the reason."""
    _, quarantine = csv_lines.ingest(_lines(spark, folder))
    return quarantine


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every export read with its own header, types inferred over all files."""
    return csv_lines.scan(_lines(spark, folder), csv_lines.BANK_COLUMNS)


def contact_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each export's contacts differ from the bank contacts, column by column, to know
    whether a model trained on those can be trusted with them."""
    contacts, _ = csv_lines.ingest(_lines(spark, folder))
    return drift.contact_drift(contacts, read_table(spark, folder, "bank_contacts"))
