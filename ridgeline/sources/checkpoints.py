"""Network checkpoints stored as a table of weight rows.

A checkpoint row is ``(model, round, layer, kind, row, vals, written_at)``. A key
``(model, round, layer, kind, row)`` written twice counts once, with its latest
write. A checkpoint ``(model, round)`` is complete when every layer of the model's
specification has weight rows ``0 .. fan_in - 1`` and one bias row 0, each of the
layer's output width, and nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.operators.network import MODEL_SPECS, NetworkSpec, Weights, weights_from_rows
from ridgeline.session import list_dirs

KEY = ["model", "round", "layer", "kind", "row"]


def latest_rows(checkpoints: DataFrame) -> DataFrame:
    """One row per key, the latest write; also flags keys written more than once."""
    return checkpoints.groupBy(*KEY).agg(
        F.max_by("vals", "written_at").alias("vals"),
        F.max("written_at").alias("written_at"),
        (F.count_distinct("written_at") > 1).alias("rewritten"))


def spec_frame(spark: SparkSession, specs: dict[str, NetworkSpec] | None = None) -> DataFrame:
    """One row per (model, layer) of the known specifications; a handful of rows."""
    specs = specs or MODEL_SPECS
    rows = [(m, l, s.fan_in(l), s.width(l), s.layers) for m, s in specs.items() for l in range(s.layers)]
    schema = T.StructType([T.StructField("model", T.StringType()), T.StructField("layer", T.IntegerType()),
                           T.StructField("fan_in", T.IntegerType()), T.StructField("width", T.IntegerType()),
                           T.StructField("layers", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def catalog(checkpoints: DataFrame, specs: dict[str, NetworkSpec] | None = None) -> DataFrame:
    """One row per (model, round): rows, params, complete, written_at, rewritten."""
    spark = checkpoints.sparkSession
    latest = latest_rows(checkpoints)
    spec = spec_frame(spark, specs)
    # The specification table has one row per layer of each known model: a fixed,
    # tiny size, so broadcasting it is safe.
    joined = latest.join(F.broadcast(spec), ["model", "layer"], "left")
    w = F.size("vals") == F.col("width")
    valid_weight = (F.col("kind") == "weight") & (F.col("row") >= 0) & (F.col("row") < F.col("fan_in")) & w
    valid_bias = (F.col("kind") == "bias") & (F.col("row") == 0) & w
    per_layer = joined.groupBy("model", "round", "layer").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.size("vals")).alias("params"),
        F.max("written_at").alias("written_at"),
        F.max(F.col("rewritten").cast("int")).alias("rewritten"),
        F.count_if(valid_weight).alias("good_weights"),
        F.count_if(valid_bias).alias("good_bias"),
        F.first("fan_in", ignorenulls=True).alias("fan_in"),
        F.first("layers", ignorenulls=True).alias("layers"))
    layer_ok = (F.col("good_weights") == F.col("fan_in")) & (F.col("good_bias") == 1) & \
        (F.col("rows") == F.col("fan_in") + 1)
    per_round = per_layer.groupBy("model", "round").agg(
        F.sum("rows").alias("rows"),
        F.sum("params").alias("params"),
        F.max("written_at").alias("written_at"),
        (F.max("rewritten") > 0).alias("rewritten"),
        F.count_if(F.coalesce(layer_ok, F.lit(False))).alias("ok_layers"),
        F.count(F.lit(1)).alias("n_layers"),
        F.max("layers").alias("layers"))
    complete = F.coalesce((F.col("ok_layers") == F.col("layers")) &
                          (F.col("n_layers") == F.col("layers")), F.lit(False))
    return per_round.select("model", "round", F.col("rows").cast("bigint").alias("rows"),
                            F.col("params").cast("bigint").alias("params"),
                            complete.alias("complete"), "written_at", "rewritten")


def read_checkpoint(checkpoints: DataFrame, round: int | None = None,
                    models: Sequence[str] | None = None,
                    specs: dict[str, NetworkSpec] | None = None) -> DataFrame:
    """Rows of each model's chosen checkpoint: the given round, or by default the
    latest complete one. Returns ``(model, round, layer, kind, row, vals)``."""
    src = checkpoints if models is None else checkpoints.where(F.col("model").isin(list(models)))
    cat = catalog(src, specs).where("complete")
    if round is None:
        chosen = cat.groupBy("model").agg(F.max("round").alias("round"))
    else:
        chosen = cat.where(F.col("round") == round).select("model", "round")
    latest = latest_rows(src)
    # One row per model: a tiny, bounded side.
    return latest.join(F.broadcast(chosen), ["model", "round"]).select(
        "model", "round", "layer", "kind", "row", F.col("vals").cast("array<double>").alias("vals"))


def load_weights(checkpoints: DataFrame, model: str, round: int | None = None,
                 spec: NetworkSpec | None = None) -> tuple[int, Weights]:
    """Collect one model's checkpoint (bounded by the network size) as matrices."""
    spec = spec or MODEL_SPECS[model]
    rows = read_checkpoint(checkpoints, round, [model], {model: spec}).collect()
    if not rows:
        raise ValueError(f"no complete checkpoint for {model}")
    return rows[0]["round"], weights_from_rows(rows, spec)


def checkpoint_name(round: int) -> str:
    return f"weights_{round:04d}"


def write_checkpoint(weights_df: DataFrame, folder: str, round: int) -> str:
    """Write one round's weight rows to ``<folder>/weights_NNNN``, replacing it whole."""
    path = f"{folder.rstrip('/')}/{checkpoint_name(round)}"
    weights_df.select("layer", "kind", "row", "vals").coalesce(1).write.mode("overwrite").parquet(path)
    return path


def saved_rounds(spark: SparkSession, folder: str) -> list[int]:
    """Rounds with a written checkpoint folder under ``folder``."""
    out = []
    for name in list_dirs(spark, folder):
        if name.startswith("weights_") and name[8:].isdigit():
            out.append(int(name[8:]))
    return sorted(out)


def read_saved(spark: SparkSession, folder: str, round: int) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{checkpoint_name(round)}")


def latest_complete_saved(spark: SparkSession, folder: str, spec: NetworkSpec) -> tuple[int, Weights] | None:
    """The latest saved round whose weights are complete, or None."""
    for r in reversed(saved_rounds(spark, folder)):
        rows = read_saved(spark, folder, r).collect()
        try:
            return r, weights_from_rows(rows, spec)
        except (ValueError, IndexError):
            continue
    return None


def write_every(checkpoints: DataFrame, folder: str, every: int = 50, model: str = "cart_q") -> DataFrame:
    """Write each complete round divisible by ``every`` to its own folder and report
    ``(round, name, rows, params)`` read back from what was written."""
    spark = checkpoints.sparkSession
    src = checkpoints.where(F.col("model") == model)
    cat = catalog(src, {model: MODEL_SPECS[model]})
    rounds = [r["round"] for r in cat.where("complete").where(F.col("round") % every == 0)
              .select("round").orderBy("round").collect()]
    latest = latest_rows(src).select("round", "layer", "kind", "row",
                                     F.col("vals").cast("array<double>").alias("vals"))
    for r in rounds:
        write_checkpoint(latest.where(F.col("round") == r), folder, r)
    parts = None
    for r in rounds:
        back = read_saved(spark, folder, r).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(F.size("vals")).cast("bigint").alias("params")) \
            .select(F.lit(r).cast("int").alias("round"), F.lit(checkpoint_name(r)).alias("name"),
                    "rows", "params")
        parts = back if parts is None else parts.unionByName(back)
    if parts is None:
        schema = "round int, name string, rows bigint, params bigint"
        return spark.createDataFrame([], schema)
    return parts


CHECKPOINT_CATALOG_SQL = """
WITH l AS (
  SELECT model, round, layer, kind, "row", arg_max(vals, written_at) AS vals,
         max(written_at) AS written_at, count(DISTINCT written_at) > 1 AS rewritten
  FROM model_checkpoints GROUP BY ALL),
s AS (SELECT * FROM (VALUES ('cart_q', 0, 4, 24, 3), ('cart_q', 1, 24, 24, 3), ('cart_q', 2, 24, 2, 3),
                            ('digits', 0, 784, 128, 3), ('digits', 1, 128, 128, 3), ('digits', 2, 128, 10, 3))
      AS t(model, layer, fan_in, width, layers)),
pl AS (
  SELECT l.model, l.round, l.layer, count(*) AS rows, sum(len(vals)) AS params,
         max(written_at) AS written_at, bool_or(rewritten) AS rewritten,
         count(*) FILTER (WHERE kind = 'weight' AND "row" >= 0 AND "row" < fan_in AND len(vals) = width) AS gw,
         count(*) FILTER (WHERE kind = 'bias' AND "row" = 0 AND len(vals) = width) AS gb,
         max(fan_in) AS fan_in, max(layers) AS layers
  FROM l LEFT JOIN s ON l.model = s.model AND l.layer = s.layer GROUP BY ALL)
SELECT model, round, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(params) AS BIGINT) AS params,
       coalesce(count(*) FILTER (WHERE gw = fan_in AND gb = 1 AND rows = fan_in + 1) = max(layers)
                AND count(*) = max(layers), false) AS complete,
       max(written_at) AS written_at, bool_or(rewritten) AS rewritten
FROM pl GROUP BY model, round
"""
