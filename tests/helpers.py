"""Builders for small test tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

BANK_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("age", T.IntegerType()),
    T.StructField("job", T.StringType()), T.StructField("marital", T.StringType()),
    T.StructField("education", T.StringType()), T.StructField("default", T.StringType()),
    T.StructField("balance", T.IntegerType()), T.StructField("housing", T.StringType()),
    T.StructField("loan", T.StringType()), T.StructField("contact", T.StringType()),
    T.StructField("day", T.IntegerType()), T.StructField("month", T.StringType()),
    T.StructField("duration", T.IntegerType()), T.StructField("campaign", T.IntegerType()),
    T.StructField("pdays", T.IntegerType()), T.StructField("previous", T.IntegerType()),
    T.StructField("poutcome", T.StringType()), T.StructField("deposit", T.StringType()),
])

BANK_DEFAULTS = dict(age=40, job="admin", marital="single", education="primary", default="no",
                     balance=100, housing="no", loan="no", contact="cellular", day=1, month="may",
                     duration=100, campaign=1, pdays=-1, previous=0, poutcome="unknown", deposit="no")


def bank_rows(spark, rows: list[dict]):
    """Contacts with every unspecified column set to a fixed default."""
    full = []
    for i, r in enumerate(rows):
        rec = {**BANK_DEFAULTS, "id": i + 1, **r}
        full.append(tuple(rec[f.name] for f in BANK_SCHEMA.fields))
    return spark.createDataFrame(full, BANK_SCHEMA)


STEP_SCHEMA = T.StructType([
    T.StructField("step_id", T.LongType()), T.StructField("env_id", T.LongType()),
    T.StructField("episode_id", T.LongType()), T.StructField("t", T.IntegerType()),
    T.StructField("ts", T.TimestampNTZType()), T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("state", T.ArrayType(T.DoubleType())), T.StructField("action", T.IntegerType()),
    T.StructField("reward", T.DoubleType()), T.StructField("done", T.BooleanType()),
    T.StructField("info", T.StringType()),
])

BASE = dt.datetime(2026, 2, 1)


def step(step_id, env, episode, t, done=False, state="auto", action=1, reward=1.0,
         delay_s=1.0, ts_s=None):
    """One logged step; by default its state is [t, t, t, t] and it arrives a second late."""
    ts = BASE + dt.timedelta(seconds=ts_s if ts_s is not None else episode * 1000 + t)
    vec = [float(t)] * 4 if state == "auto" else state
    return (step_id, env, episode, t, ts, ts + dt.timedelta(seconds=delay_s), vec, action, reward, done,
            None)


def steps_frame(spark, rows):
    return spark.createDataFrame(rows, STEP_SCHEMA)
