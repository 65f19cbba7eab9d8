"""Streaming CSV-export ingestion and streaming digit scoring."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ridgeline.operators import digits
from ridgeline.operators.network import DIGITS, Weights, add_prediction, score
from ridgeline.session import path_exists, ship_package
from ridgeline.sources import csv_lines
from ridgeline.streaming.sinks import write_batch

PAIRED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()), T.StructField("header_line", T.StringType()),
])
FILE_STATE = T.StructType([T.StructField("held", T.StringType())])


def pair_with_header(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """State per (file, salt): the file's header once seen, and the data lines
    still waiting for it. Lines are released, paired with the header, as soon as
    it is known."""
    held = json.loads(state.get[0]) if state.exists else {"h": None, "p": []}
    waiting = held["p"]
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            if int(r.line_no) == 1:
                held["h"] = r.line
            else:
                waiting.append([int(r.line_no), r.line])
    if held["h"] is None:
        state.update((json.dumps({"h": None, "p": waiting}),))
        return
    state.update((json.dumps({"h": held["h"], "p": []}),))
    if waiting:
        yield pd.DataFrame([(key[0], n, line, held["h"]) for n, line in waiting],
                           columns=PAIRED_SCHEMA.fieldNames())


def csv_ingest_writer(root: str):
    """Parse each batch of paired lines exactly as the batch load does and write
    rows and quarantine to the batch's own folders."""
    def write(paired: DataFrame, batch_id: int) -> None:
        rows, quarantine = csv_lines.ingest_parsed(csv_lines.parse_paired(paired))
        write_batch(rows, f"{root.rstrip('/')}/contacts", batch_id)
        write_batch(quarantine, f"{root.rstrip('/')}/quarantine", batch_id)
    return write


FILE_SALTS = 16


def start_csv_ingest(lines: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                     salts: int = FILE_SALTS):
    """Ingest arriving export lines. State is kept per (file, salt): a data line's
    salt is a hash of its line number and the header line is copied to every salt,
    so one very large file is spread over ``salts`` groups instead of one."""
    ship_package(lines.sparkSession)
    salt = F.when(F.col("line_no") == 1, F.sequence(F.lit(0), F.lit(salts - 1))) \
        .otherwise(F.array(F.pmod(F.xxhash64("line_no"), F.lit(salts)).cast("int")))
    salted = lines.select("file_name", "line_no", "line", F.explode(salt).alias("_salt"))
    paired = salted.groupBy("file_name", "_salt").applyInPandasWithState(
        pair_with_header, PAIRED_SCHEMA, FILE_STATE, "append", GroupStateTimeout.NoTimeout)
    return paired.writeStream.outputMode("append").foreachBatch(csv_ingest_writer(sink)) \
        .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def read_csv_ingest(spark: SparkSession, sink: str, part: str = "contacts") -> DataFrame:
    root = f"{sink.rstrip('/')}/{part}"
    if not path_exists(spark, root):
        return spark.createDataFrame([], "file_name string, line_no int")
    out = spark.read.parquet(f"{root}/batch=*")
    return out.drop("batch") if "batch" in out.columns else out


def start_digit_scoring(images: DataFrame, weights: Weights, sink: str, checkpoint: str,
                        trigger: dict | None = None):
    """Score arriving images once per image_id with weights loaded once per run."""
    uniq = images.dropDuplicates(["image_id"])
    examples = uniq.where(digits.is_square() & F.col("label").isNotNull()).select(
        "image_id", digits.rescaled(F.flatten("pixels")).alias("features"))
    scored = add_prediction(score(examples, "features", weights, DIGITS, ["image_id"], "probability"))
    return scored.select("image_id", "probability", "prediction").writeStream.format("parquet") \
        .option("path", sink).option("checkpointLocation", checkpoint).outputMode("append") \
        .trigger(**(trigger or {"availableNow": True})).start()
