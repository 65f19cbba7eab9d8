"""The bank term-deposit contacts table: column roles, clean rows, projections and checks.

A contact row has six numeric features, eight categorical features and the
``deposit`` label. Raw rows carry exact repeats, nulls and case/space variants of
category text; the tabular jobs work on *usable rows*: distinct rows without a
null among the features and the label, with category and label text trimmed and
lower-cased.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.functions.text import normalized

ID = "id"
NUMERIC = ["age", "balance", "duration", "campaign", "pdays", "previous"]
CATEGORICAL = ["job", "marital", "education", "default", "housing", "loan", "contact", "poutcome"]
LABEL = "deposit"
DROPPED = ["day", "month"]
INTEGER_COLUMNS = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]
FEATURE_AND_LABEL = NUMERIC + CATEGORICAL + [LABEL]
TEXT_COLUMNS = CATEGORICAL + [LABEL]

# The known vocabulary of each category column and of the label, after trimming and
# lower-casing; any other value is reported as unknown by the row checks.
VOCABULARY = {
    "job": ["management", "blue-collar", "technician", "admin", "services", "retired",
            "self-employed", "student", "unemployed", "entrepreneur", "housemaid", "unknown"],
    "marital": ["married", "single", "divorced", "unknown"],
    "education": ["secondary", "tertiary", "primary", "unknown"],
    "default": ["yes", "no"],
    "housing": ["yes", "no"],
    "loan": ["yes", "no"],
    "contact": ["cellular", "telephone", "unknown"],
    "poutcome": ["unknown", "failure", "success", "other"],
    "deposit": ["yes", "no"],
}


def distinct_rows(contacts: DataFrame) -> DataFrame:
    """Exact repeated rows counted once."""
    return contacts.distinct()


def usable_flag(columns: Sequence[str] = FEATURE_AND_LABEL):
    """True for a row with no null among the feature and label columns."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def usable_rows(contacts: DataFrame) -> DataFrame:
    """Distinct rows with no null among features and label, text normalised."""
    rows = distinct_rows(contacts).where(usable_flag())
    return rows.select(
        *[normalized(c).alias(c) if c in TEXT_COLUMNS else F.col(c) for c in rows.columns])


def drop_columns(contacts: DataFrame, columns: Sequence[str] = DROPPED) -> DataFrame:
    """Remove named columns; the others keep their order, values and nulls."""
    return contacts.drop(*columns)


def select_columns(contacts: DataFrame, columns: Sequence[str] = (ID, LABEL)) -> DataFrame:
    """Keep only the listed columns, in the order listed; an absent name is an error."""
    missing = [c for c in columns if c not in contacts.columns]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")
    return contacts.select(*columns)


SELECT_BY_TYPE_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType(), False),
    T.StructField("column", T.StringType(), False),
    T.StructField("type", T.StringType(), False),
])


def select_by_type(spark: SparkSession, contacts: DataFrame,
                   types: Sequence[str] = ("int", "bigint"),
                   exclude: Sequence[str] = (ID,)) -> DataFrame:
    """Columns of the given Spark types, minus an exclusion list, from the schema alone.

    No row is read. Excluded names absent from the table are ignored.
    """
    wanted = set(types)
    rows = [(pos, f.name, f.dataType.simpleString())
            for pos, f in enumerate(contacts.schema.fields)
            if f.dataType.simpleString() in wanted and f.name not in set(exclude)]
    return spark.createDataFrame(rows, SELECT_BY_TYPE_SCHEMA)


def preview_rows(contacts: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` distinct rows without day and month, ordered by id and then by
    every other column in table order, nulls first; ``pos`` numbers them from 1."""
    rows = drop_columns(contacts).distinct()
    order = [F.col(c).asc_nulls_first() for c in rows.columns]
    top = rows.orderBy(*order).limit(n)
    numbered = top.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    return numbered.select("pos", *rows.columns)


def class_count(contacts: DataFrame, digits: DataFrame) -> DataFrame:
    """Distinct labels of each labelled data set, to size a network's output layer."""
    bank = contacts.select(F.count_distinct(normalized(LABEL)).alias("classes")) \
        .select(F.lit("bank").alias("dataset"), "classes")
    digit = digits.where(F.col("split") == "train") \
        .select(F.count_distinct("label").alias("classes")) \
        .select(F.lit("digits").alias("dataset"), "classes")
    return bank.unionByName(digit)


def validate_contacts(contacts: DataFrame,
                      vocabulary: dict[str, list[str]] | None = None) -> DataFrame:
    """Rows that would break or skew the tabular job, one row per (id, column, problem).

    Per-column problems (``null``, ``not_normalized``, ``unknown_value``) count the
    distinct rows of the id showing them; whole-row problems use column ``*``:
    ``repeated_row`` counts the copies of repeated rows, ``repeated_id`` the distinct
    rows sharing one id.
    """
    vocab = vocabulary or VOCABULARY
    checked = NUMERIC + CATEGORICAL + [LABEL]
    # One row per distinct row, with its number of copies.
    grouped = contacts.groupBy(*contacts.columns).agg(F.count(F.lit(1)).alias("copies"))

    cells = grouped.select(
        ID,
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"),
                     F.lit(c in TEXT_COLUMNS).alias("is_text"))
            for c in checked])).alias("cell"))
    value = F.col("cell.value")
    norm = normalized(value)
    known = F.lit(False)
    for c, values in vocab.items():
        known = known | ((F.col("cell.column") == c) & norm.isin(values))
    problems = F.filter(F.array(
        F.when(value.isNull(), F.lit("null")),
        F.when(F.col("cell.is_text") & value.isNotNull() & (value != norm), F.lit("not_normalized")),
        F.when(F.col("cell.is_text") & value.isNotNull() & ~known, F.lit("unknown_value")),
    ), lambda p: p.isNotNull())
    per_cell = cells.select(ID, F.col("cell.column").alias("column"),
                            F.explode(problems).alias("problem")) \
        .groupBy(ID, "column", "problem").agg(F.count(F.lit(1)).alias("rows"))

    per_id = grouped.groupBy(ID).agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("copies") > 1, F.col("copies")).otherwise(0)).alias("repeated"))
    whole = per_id.select(ID, F.lit("*").alias("column"), F.explode(F.filter(F.array(
        F.when(F.col("repeated") > 0, F.struct(F.lit("repeated_row").alias("problem"),
                                               F.col("repeated").cast("bigint").alias("rows"))),
        F.when(F.col("distinct_rows") > 1, F.struct(F.lit("repeated_id").alias("problem"),
                                                    F.col("distinct_rows").alias("rows"))),
    ), lambda s: s.isNotNull())).alias("p")).select(ID, "column", "p.problem", "p.rows")
    return per_cell.unionByName(whole)


DROP_COLUMNS_SQL = """
SELECT id, age, job, marital, education, "default", balance, housing, loan, contact,
       duration, campaign, pdays, previous, poutcome, deposit
FROM bank_contacts
"""

SELECT_COLUMNS_SQL = "SELECT id, deposit FROM bank_contacts"

PREVIEW_ROWS_SQL = """
WITH r AS (SELECT DISTINCT id, age, job, marital, education, "default", balance, housing, loan,
                  contact, duration, campaign, pdays, previous, poutcome, deposit
           FROM bank_contacts)
SELECT CAST(row_number() OVER (ORDER BY id NULLS FIRST, age NULLS FIRST, job NULLS FIRST,
         marital NULLS FIRST, education NULLS FIRST, "default" NULLS FIRST, balance NULLS FIRST,
         housing NULLS FIRST, loan NULLS FIRST, contact NULLS FIRST, duration NULLS FIRST,
         campaign NULLS FIRST, pdays NULLS FIRST, previous NULLS FIRST, poutcome NULLS FIRST,
         deposit NULLS FIRST) AS INTEGER) AS pos, *
FROM r
ORDER BY pos
LIMIT 5
"""

CLASS_COUNT_SQL = """
SELECT 'bank' AS dataset, count(DISTINCT lower(trim(deposit))) AS classes FROM bank_contacts
UNION ALL
SELECT 'digits', count(DISTINCT label) FROM digit_images WHERE split = 'train'
"""


def _validate_contacts_sql() -> str:
    numeric = [f"SELECT id, '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value, false AS is_text FROM g"
               for c in NUMERIC]
    text = [f"SELECT id, '{c}', \"{c}\", true FROM g" for c in TEXT_COLUMNS]
    vocab = ", ".join(f"('{c}', '{v}')" for c, values in VOCABULARY.items() for v in values)
    return f"""
WITH g AS (SELECT *, count(*) AS copies FROM bank_contacts GROUP BY ALL),
cells AS ({" UNION ALL ".join(numeric + text)}),
voc AS (SELECT * FROM (VALUES {vocab}) AS t("column", value)),
probs AS (
  SELECT id, "column", 'null' AS problem FROM cells WHERE value IS NULL
  UNION ALL SELECT id, "column", 'not_normalized' FROM cells
    WHERE is_text AND value IS NOT NULL AND value <> lower(trim(value))
  UNION ALL SELECT c.id, c."column", 'unknown_value' FROM cells c
    WHERE c.is_text AND c.value IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM voc v WHERE v."column" = c."column" AND v.value = lower(trim(c.value)))),
per_cell AS (SELECT id, "column", problem, count(*) AS "rows" FROM probs GROUP BY ALL),
per_id AS (SELECT id, count(*) AS distinct_rows,
                  CAST(sum(CASE WHEN copies > 1 THEN copies ELSE 0 END) AS BIGINT) AS repeated
           FROM g GROUP BY id)
SELECT * FROM per_cell
UNION ALL SELECT id, '*', 'repeated_row', repeated FROM per_id WHERE repeated > 0
UNION ALL SELECT id, '*', 'repeated_id', distinct_rows FROM per_id WHERE distinct_rows > 1
"""


VALIDATE_CONTACTS_SQL = _validate_contacts_sql()
