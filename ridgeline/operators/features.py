"""Feature preparation for the tabular classifier.

Fitting reads the data twice at most: one aggregate for the numeric statistics
(kurtosis over distinct rows decides which columns are scaled, the sample standard
deviation over usable rows is the divisor) and one grouped count for the category
vocabularies. The fitted state -- a few divisors and the vocabularies, whose size
is checked -- is small; applying it is one projection made of built-in array
expressions, so the transform runs inside whole-stage code generation with no
Python in the data path and no join.

Slot layout: the scaled numerics in declared order, then one one-hot block per
category column (width k - 1, the last category all zeros, single-value columns
left out), then the unscaled numerics in declared order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.functions.stats import corrected_kurtosis, outside
from ridgeline.functions.text import normalized
from ridgeline.operators import bank

MAX_VOCABULARY = 100_000


def vocabulary(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each value of each column and index it 0, 1, ... by count descending,
    ties by value ascending (code-point order). One grouped count for all columns.

    Returns ``(column, value, count, index)``.
    """
    cells = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("cell")).select("cell.column", "cell.value")
    counts = cells.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    # The window runs over the aggregated vocabulary, not over input rows.
    rank = Window.partitionBy("column").orderBy(F.desc("count"), F.asc("value"))
    return counts.withColumn("index", (F.row_number().over(rank) - 1).cast("double"))


def collect_vocabulary(vocab: DataFrame, limit: int = MAX_VOCABULARY) -> dict[str, list[tuple[str, int]]]:
    """Bring a vocabulary to the driver, refusing one larger than ``limit`` entries."""
    head = vocab.orderBy("column", "index").limit(limit + 1).collect()
    if len(head) > limit:
        raise ValueError(f"vocabulary has more than {limit} entries; encode it as sparse features instead")
    out: dict[str, list[tuple[str, int]]] = {}
    for r in head:
        out.setdefault(r["column"], []).append((r["value"], r["count"]))
    return out


def category_index(contacts: DataFrame, columns: Sequence[str] = bank.CATEGORICAL) -> DataFrame:
    """Index each category value of all category columns in one job."""
    return vocabulary(bank.usable_rows(contacts), columns).select("column", "value", "count", "index")


def label_index(contacts: DataFrame, label: str = bank.LABEL) -> DataFrame:
    """Index the label by frequency, so 1.0 is the second most frequent label."""
    return vocabulary(bank.usable_rows(contacts), [label]).select(
        F.col("value").alias("label"), "count", F.col("index").alias("label_index"))


def _one_hot_from_index(index: Column, width: int) -> Column:
    if width <= 0:
        return F.array().cast("array<double>")
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                       lambda p: F.when(p == index, F.lit(1.0)).otherwise(F.lit(0.0)))


def one_hot(contacts: DataFrame, columns: Sequence[str] = bank.CATEGORICAL) -> DataFrame:
    """Each category's one-hot vector of width k - 1 (the last index all zeros).
    Single-value columns have width 0 and are left out."""
    vocab = vocabulary(bank.usable_rows(contacts), columns)
    k = F.max("index").over(Window.partitionBy("column")) + 1
    with_width = vocab.withColumn("width", (k - 1).cast("int")).where(F.col("width") > 0)
    vec = F.transform(F.sequence(F.lit(0), F.col("width") - 1),
                      lambda p: F.when(p == F.col("index"), F.lit(1.0)).otherwise(F.lit(0.0)))
    return with_width.select("column", "value", "index", "width", vec.alias("vec"))


@dataclass
class TabularFeatureModel:
    """Fitted tabular feature preparation; ``transform`` is a single projection."""

    scaled: list[tuple[str, float]]
    categories: list[tuple[str, list[str]]]
    passthrough: list[str]
    labels: list[str]
    kurtosis: dict[str, float | None] = field(default_factory=dict)
    label_col: str = bank.LABEL
    handle_invalid: str = "keep"
    constant: list[tuple[str, list[str]]] = field(default_factory=list)  # categories with one value or none take no slot

    @property
    def width(self) -> int:
        return len(self.scaled) + sum(len(v) - 1 for _, v in self.categories) + len(self.passthrough)

    def _index(self, col: Column, values: list[str], what: str) -> Column:
        """Index of a value in the fitted vocabulary; null when unseen or null.

        Unseen values never raise inside the projection: Catalyst may evaluate a
        projection before a filter that would have removed the row, so handling
        is by ``handle_invalid``: ``keep`` (an all-zero one-hot, a null label)
        or ``skip`` (drop the row).
        """
        mapping = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(v), F.lit(float(i)))])
        return F.element_at(mapping, col).cast("double") if values else F.lit(None).cast("double")

    def feature_column(self) -> Column:
        parts = []
        if self.scaled:
            parts.append(F.array(*[
                (F.col(c).cast("double") / F.lit(s)) if s else F.lit(0.0)
                for c, s in self.scaled]))
        for c, values in self.categories:
            width = len(values) - 1
            idx = F.coalesce(self._index(normalized(c), values, c), F.lit(float(width)))
            parts.append(_one_hot_from_index(idx, width))
        if self.passthrough:
            parts.append(F.array(*[F.col(c).cast("double") for c in self.passthrough]))
        return F.concat(*parts) if len(parts) > 1 else parts[0]

    def label_column(self) -> Column:
        return self._index(normalized(self.label_col), self.labels, self.label_col)

    def transform(self, rows: DataFrame, id_col: str = bank.ID, keep: Sequence[str] = ()) -> DataFrame:
        """``(id, label_index, features)`` for every row given, after the columns ``keep``."""
        out = rows.select(*keep, F.col(id_col), self.label_column().alias("label_index"),
                          self.feature_column().alias("features"))
        if self.handle_invalid == "skip":
            known = F.col("label_index").isNotNull()
            for c, values in self.categories:
                known = known & normalized(c).isin(values)
            out = rows.where(known).select(*keep, F.col(id_col), self.label_column().alias("label_index"),
                                           self.feature_column().alias("features"))
        return out

    def layout_rows(self) -> list[tuple]:
        rows, pos = [], 0
        for c, s in self.scaled:
            rows.append((pos, c, None, "scaled", float(s)))
            pos += 1
        for c, values in self.categories:
            for v in values[:-1]:
                rows.append((pos, c, v, "one_hot", None))
                pos += 1
        for c in self.passthrough:
            rows.append((pos, c, None, "passthrough", None))
            pos += 1
        return rows

    def layout(self, spark: SparkSession) -> DataFrame:
        """One row per slot: ``(pos, source, value, kind, divisor)``."""
        return spark.createDataFrame(self.layout_rows(), LAYOUT_SCHEMA)


LAYOUT_SCHEMA = T.StructType([
    T.StructField("pos", T.IntegerType(), False),
    T.StructField("source", T.StringType(), False),
    T.StructField("value", T.StringType(), True),
    T.StructField("kind", T.StringType(), False),
    T.StructField("divisor", T.DoubleType(), True),
])


class TabularFeaturizer:
    """Fits the tabular feature preparation.

    ``scale_rows`` decide which numerics are heavy-tailed (kurtosis strictly outside
    [lower, upper], nulls skipped per column); ``fit_rows`` give the divisors and
    vocabularies. The bank job uses all distinct rows for the first and the usable
    rows for the second, fitting before any split.
    """

    def __init__(self, numeric: Sequence[str] = bank.NUMERIC,
                 categorical: Sequence[str] = bank.CATEGORICAL,
                 label: str = bank.LABEL, lower: float = -2.0, upper: float = 2.0,
                 handle_invalid: str = "keep"):
        self.numeric = list(numeric)
        self.categorical = list(categorical)
        self.label = label
        self.lower, self.upper = lower, upper
        self.handle_invalid = handle_invalid

    def fit_contacts(self, contacts: DataFrame) -> TabularFeatureModel:
        """Fit on a raw contacts table: one pass over its distinct rows computes the
        kurtosis (all rows) and the divisors (usable rows); one grouped count gives
        the vocabularies of the usable rows."""
        distinct = bank.distinct_rows(contacts)
        usable = bank.usable_flag()
        aggs = []
        for c in self.numeric:
            aggs += [corrected_kurtosis(c).alias(f"k_{c}"),
                     F.stddev_samp(F.when(usable, F.col(c).cast("double"))).alias(f"s_{c}")]
        stats = distinct.agg(*aggs).first()
        usable_rows = distinct.where(usable).select(
            *[normalized(c).alias(c) if c in bank.TEXT_COLUMNS else F.col(c)
              for c in distinct.columns])
        vocab = collect_vocabulary(vocabulary(usable_rows, self.categorical + [self.label]))
        return self._build(stats, vocab)

    def fit(self, scale_rows: DataFrame, fit_rows: DataFrame) -> TabularFeatureModel:
        aggs = [corrected_kurtosis(c).alias(f"k_{c}") for c in self.numeric]
        kurt = scale_rows.agg(*aggs).first()
        sd = fit_rows.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}")
                            for c in self.numeric]).first()
        stats = {**kurt.asDict(), **sd.asDict()}
        vocab = collect_vocabulary(vocabulary(fit_rows, self.categorical + [self.label]))
        return self._build(stats, vocab)

    def _build(self, stats, vocab) -> TabularFeatureModel:
        get = stats.__getitem__
        kurtosis = {c: get(f"k_{c}") for c in self.numeric}
        marked = [c for c in self.numeric
                  if kurtosis[c] is not None and (kurtosis[c] < self.lower or kurtosis[c] > self.upper)]
        scaled = [(c, float(get(f"s_{c}") or 0.0)) for c in marked]
        categories = [(c, [v for v, _ in vocab.get(c, [])]) for c in self.categorical]
        constant = [(c, v) for c, v in categories if len(v) <= 1]
        categories = [(c, v) for c, v in categories if len(v) > 1]
        passthrough = [c for c in self.numeric if c not in marked]
        labels = [v for v, _ in vocab.get(self.label, [])]
        return TabularFeatureModel(scaled, categories, passthrough, labels, kurtosis,
                                   self.label, self.handle_invalid, constant)


def tabular_features(contacts: DataFrame, key: str | None = None) -> tuple[DataFrame, TabularFeatureModel]:
    """Fit on all usable rows and transform them: ``(id, label_index, features)``. ``key``
    names a further column with a digest of each contact's own values, which unlike the
    fitted features are the same in every run."""
    model = TabularFeaturizer().fit_contacts(contacts)
    if key:
        rows = bank.usable_rows(contacts)
        keyed = rows.withColumn(key, F.md5(F.to_json(F.struct(*sorted(rows.columns)))))
        return model.transform(keyed, keep=[key]), model
    # Day and month never reach the features; they are dropped after the distinct
    # rows are formed, so rows differing only in them stay separate contacts.
    return model.transform(bank.drop_columns(bank.usable_rows(contacts))), model


def assemble(rows: DataFrame, inputs: Sequence[tuple[str, str | Column]],
             out: str = "features") -> DataFrame:
    """Concatenate scalars and arrays in the order given; ``inputs`` are
    ``(kind, column)`` with kind ``scalar`` (one slot) or ``vector`` (all its slots)."""
    parts = []
    for kind, col in inputs:
        c = F.col(col) if isinstance(col, str) else col
        parts.append(F.array(c.cast("double")) if kind == "scalar" else c.cast("array<double>"))
    return rows.withColumn(out, F.concat(*parts))


def assemble_features(contacts: DataFrame,
                      scalars: Sequence[str] = bank.NUMERIC,
                      vectors: Sequence[str] = ("job", "marital")) -> DataFrame:
    """The default assembly: the six numerics as doubles, then the one-hot vectors of
    job and marital, one row per usable row."""
    rows = bank.usable_rows(contacts)
    vocab = collect_vocabulary(vocabulary(rows, list(vectors)))
    model = TabularFeatureModel([], [], [], [])
    inputs: list[tuple[str, str | Column]] = [("scalar", c) for c in scalars]
    for c in vectors:
        values = [v for v, _ in vocab.get(c, [])]
        if len(values) > 1:
            inputs.append(("vector", _one_hot_from_index(
                model._index(F.col(c), values, c), len(values) - 1)))
    return assemble(rows, inputs).select(bank.ID, "features")


def standard_scale(contacts: DataFrame, columns: Sequence[str] = bank.NUMERIC) -> DataFrame:
    """Divide each numeric by its sample standard deviation over usable rows, without
    centring; a constant column becomes 0."""
    rows = bank.usable_rows(contacts)
    sd = rows.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in columns]).first()
    scaled = F.array(*[(F.col(c).cast("double") / F.lit(sd[c])) if sd[c] else F.lit(0.0)
                       for c in columns])
    return rows.select(bank.ID, scaled.alias("scaled"))


def feature_layout(spark: SparkSession, contacts: DataFrame) -> DataFrame:
    _, model = tabular_features(contacts)
    return model.layout(spark)


CATEGORY_INDEX_SQL = """
WITH u AS (
  SELECT DISTINCT * FROM bank_contacts
  WHERE age IS NOT NULL AND balance IS NOT NULL AND duration IS NOT NULL AND campaign IS NOT NULL
    AND pdays IS NOT NULL AND previous IS NOT NULL AND job IS NOT NULL AND marital IS NOT NULL
    AND education IS NOT NULL AND "default" IS NOT NULL AND housing IS NOT NULL
    AND loan IS NOT NULL AND contact IS NOT NULL AND poutcome IS NOT NULL AND deposit IS NOT NULL),
cells AS (
  SELECT 'job' AS "column", lower(trim(job)) AS value FROM u UNION ALL
  SELECT 'marital', lower(trim(marital)) FROM u UNION ALL
  SELECT 'education', lower(trim(education)) FROM u UNION ALL
  SELECT 'default', lower(trim("default")) FROM u UNION ALL
  SELECT 'housing', lower(trim(housing)) FROM u UNION ALL
  SELECT 'loan', lower(trim(loan)) FROM u UNION ALL
  SELECT 'contact', lower(trim(contact)) FROM u UNION ALL
  SELECT 'poutcome', lower(trim(poutcome)) FROM u),
c AS (SELECT "column", value, count(*) AS count FROM cells GROUP BY ALL)
SELECT "column", value, count,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value) - 1 AS DOUBLE) AS "index"
FROM c
"""

LABEL_INDEX_SQL = """
WITH u AS (
  SELECT DISTINCT * FROM bank_contacts
  WHERE age IS NOT NULL AND balance IS NOT NULL AND duration IS NOT NULL AND campaign IS NOT NULL
    AND pdays IS NOT NULL AND previous IS NOT NULL AND job IS NOT NULL AND marital IS NOT NULL
    AND education IS NOT NULL AND "default" IS NOT NULL AND housing IS NOT NULL
    AND loan IS NOT NULL AND contact IS NOT NULL AND poutcome IS NOT NULL AND deposit IS NOT NULL),
c AS (SELECT lower(trim(deposit)) AS label, count(*) AS count FROM u GROUP BY 1)
SELECT label, count,
       CAST(row_number() OVER (ORDER BY count DESC, label) - 1 AS DOUBLE) AS label_index
FROM c
"""
