"""CSV exports delivered as lines: ``(file_name, line_no, line)``.

Each file is parsed by its own header (its line 1): fields map to columns by
header name, so files may order their columns differently. Parsing is a handful of
built-in string expressions -- a quote-aware ``split``, unquoting with
``regexp_extract``/``replace`` -- so it runs inside Spark's generated code with no
Python. Headers are joined to their data lines by file name (a normal equi-join:
Spark broadcasts the header side when it is small and shuffles otherwise).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Split on commas that are followed by an even number of double quotes, i.e. that
# lie outside quoted fields.
FIELD_SPLIT = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

BANK_COLUMNS = ["id", "age", "job", "marital", "education", "default", "balance", "housing", "loan",
                "contact", "day", "month", "duration", "campaign", "pdays", "previous", "poutcome",
                "deposit"]
BANK_TYPES = {"id": "bigint", **{c: "int" for c in ["age", "balance", "day", "duration", "campaign",
                                                     "pdays", "previous"]}}


def _unquote(field: Column) -> Column:
    """A field wrapped in double quotes loses them, and a doubled quote inside
    becomes one; an empty field is null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value == "", F.lit(None)).otherwise(value)


def split_fields(text: Column) -> Column:
    """Fields of one CSV line: split outside quotes, unquoted, empty -> null.
    A line without any quote is split on plain commas."""
    quoted = F.instr(text, '"') > 0
    parts = F.when(quoted, F.split(text, FIELD_SPLIT, -1)).otherwise(F.split(text, ",", -1))
    return F.transform(parts, _unquote)


def _clean(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def header_fields(header_line: Column) -> Column:
    """Column names of a header line, without a leading byte-order mark."""
    text = F.regexp_replace(_clean(header_line), "^\ufeff", "")
    return F.transform(split_fields(text), lambda h: F.coalesce(h, F.lit("")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their file's header: ``(file_name, line_no, header, fields)``.

    The header is line 1 of each file; blank lines are skipped. Both sides are
    split before the join, so the split arrays are join outputs that later column
    references read instead of recomputing.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", header_fields(F.col("line")).alias("header"))
    text = _clean(F.col("line"))
    data = lines.where((F.col("line_no") > 1) & (text != "")).select(
        "file_name", "line_no", split_fields(text).alias("fields"))
    return data.join(headers, "file_name").select("file_name", "line_no", "fields", "header")


def parse_paired(paired: DataFrame) -> DataFrame:
    """Parse data lines that already carry their file's header line
    (``file_name, line_no, line, header_line``)."""
    text = _clean(F.col("line"))
    return paired.where(text != "").select(
        "file_name", "line_no", split_fields(text).alias("fields"),
        header_fields(F.col("header_line")).alias("header"))


def field(col_name: str) -> Column:
    """The value of a named column in a parsed line, null when the header lacks it."""
    pos = F.array_position(F.col("header"), F.lit(col_name)).cast("int")
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos))


def ingest(lines: DataFrame, columns: Sequence[str] = BANK_COLUMNS,
           types: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantined lines.

    A line is quarantined with reason ``field_count`` when its field count differs
    from its header's, or ``bad_number`` when a non-empty integer field is not an
    optionally signed decimal integer within its type. Returns ``(rows,
    quarantine)``; rows carry ``file_name`` and ``line_no`` and the typed columns.
    """
    return ingest_parsed(parse_lines(lines), columns, types)


def ingest_parsed(parsed: DataFrame, columns: Sequence[str] = BANK_COLUMNS,
                  types: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``ingest`` for lines already parsed with their header."""
    types = types if types is not None else BANK_TYPES
    count_ok = F.size("fields") == F.size("header")
    bad_number = F.lit(False)
    for c, t in types.items():
        v = field(c)
        bad_number = bad_number | (v.isNotNull() & ~F.coalesce(
            v.rlike(INT_PATTERN) & v.try_cast(t).isNotNull(), F.lit(False)))
    reason = F.when(~count_ok, F.lit("field_count")).when(bad_number, F.lit("bad_number"))
    checked = parsed.withColumn("reason", reason)
    typed = [(field(c).try_cast(types[c]) if c in types else field(c)).alias(c) for c in columns]
    rows = checked.where(F.col("reason").isNull()).select("file_name", "line_no", *typed)
    quarantine = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    return rows, quarantine


def infer_types(parsed: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """One type per column over all kept lines: int, bigint, double or string.

    One aggregate computes, for every column, whether all its non-null values fit
    each numeric type; only those few booleans reach the Spark driver.
    """
    aggs = []
    for c in columns:
        v = field(c)
        for t, ok in (("int", v.rlike(INT_PATTERN) & v.try_cast("int").isNotNull()),
                      ("bigint", v.rlike(INT_PATTERN) & v.try_cast("bigint").isNotNull()),
                      ("double", v.rlike(DECIMAL_PATTERN))):
            aggs.append(F.coalesce(F.bool_and(v.isNull() | ok), F.lit(True)).alias(f"{c}__{t}"))
    flags = parsed.agg(*aggs).first()
    out = {}
    for c in columns:
        out[c] = next((t for t in ("int", "bigint", "double") if flags[f"{c}__{t}"]), "string")
    return out


def scan(lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Read every export with its own header, leave out lines with the wrong field
    count, and infer one type per column over all files (a second pass)."""
    parsed = parse_lines(lines).where(F.size("fields") == F.size("header"))
    if columns is None:
        names = parsed.select(F.explode("header").alias("name")).distinct().collect()
        found = sorted(r["name"] for r in names)
        columns = [c for c in BANK_COLUMNS if c in found] + [c for c in found if c not in BANK_COLUMNS]
    types = infer_types(parsed, columns)
    typed = [(field(c).try_cast(types[c]) if types[c] != "string" else field(c)).alias(c) for c in columns]
    return parsed.select("file_name", "line_no", *typed)
