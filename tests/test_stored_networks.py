"""Stored networks judged by Spark jobs and by plain NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.operators import slots
from ridgeline.operators.network import forward
from ridgeline.operators.training import TrainConfig, prepare_shards
from ridgeline.sources import checkpoints as ck


def plain_contacts(spark, folder):
    """Wide input vectors and labels of the contacts that the layout knows, and how many it does not."""
    rows = spark.read.parquet(f"{folder}/bank_contacts.parquet").distinct().toPandas()
    layout = spark.read.parquet(f"{folder}/tabular_slots.parquet").toPandas()
    x, y, bad = [], [], 0
    for _, contact in rows.iterrows():
        vector, label = np.zeros(31), None
        for source, of in layout.groupby("source"):
            value = contact[source]
            if value is None or value != value:
                break
            if of["kind"].iloc[0] in ("one_hot", "label"):
                hit = of[of["value"] == str(value).strip(" \t\n\r\v\f").lower()]
                if hit.empty:
                    break
                place = int(hit["pos"].iloc[0])
                if of["kind"].iloc[0] == "label":
                    label = place
                elif place >= 0:
                    vector[place] = 1
            else:
                vector[int(of["pos"].iloc[0])] = value / of["divisor"].iloc[0]
        else:
            x.append(vector)
            y.append(label)
            continue
        bad += 1
    stored = spark.read.parquet(f"{folder}/tabular_checkpoints.parquet").withColumn("model", F.lit("deposit"))
    return forward(ck.load_weights(stored, "deposit", spec=slots.DEPOSIT_NET)[1], np.array(x), slots.DEPOSIT_NET), np.array(y), bad


@pytest.mark.parametrize("scores, tenths", [([0.5] * 9 + [0.1], {1: 9, 10: 1}), ([0.0] * 5, {1: 5}), ([1.0, 0.0], {1: 1, 6: 1}), ([], {})])
def test_equal_scores_share_a_tenth(spark, scores, tenths):
    got = slots.gains(spark.createDataFrame([(s, False) for s in scores], "score double, hit boolean")).collect()
    assert {r["tenth"]: r["contacts"] for r in got} == tenths
    assert all(r["lift"] is None and r["gain"] is None for r in got)
