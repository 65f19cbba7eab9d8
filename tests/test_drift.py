"""Distances between new and earlier contacts equal a plain computation over all values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.operators import bank
from ridgeline.operators.drift import contact_drift
from ridgeline.plans import csv_exports
from tests.helpers import bank_rows


def test_equals_a_plain_computation(spark, odd):
    got = {(r["file_name"], r["column"]): r for r in csv_exports.contact_drift(spark, odd).collect()}
    new = csv_exports.bank_csv_ingest(spark, odd).toPandas()
    old = spark.read.parquet(f"{odd}/bank_contacts.parquet").distinct().toPandas()
    assert set(got) == {(f, c) for f in new["file_name"].unique() for c in bank.FEATURE_AND_LABEL}
    for (name, column), r in got.items():
        a, b = new[new["file_name"] == name][column], old[column].dropna()
        assert (r["rows"], r["nulls"]) == (len(a), a.isna().sum())
        a = a.dropna()
        if column in bank.NUMERIC:
            a, b = np.sort(a.to_numpy(float)), np.sort(b.to_numpy(float))
            v = np.concatenate([a, b])
            want = np.abs(np.searchsorted(a, v, "right") / len(a) - np.searchsorted(b, v, "right") / len(b)).max()
            assert r["unseen"] is None
        else:
            a, b = a.str.strip().str.lower(), b.str.strip().str.lower()
            want = a.value_counts(normalize=True).sub(b.value_counts(normalize=True), fill_value=0).abs().sum() / 2
            assert r["unseen"] == (~a.isin(set(b))).sum()
        assert r["distance"] == pytest.approx(want, abs=1e-12)


def test_missing_values_and_equal_shares(spark):
    old = bank_rows(spark, [{"age": a, "job": None} for a in (-3, 2000, 2000)])
    new = bank_rows(spark, [{"age": a, "loan": None} for a in (2000, -3, 2000)]).selectExpr("'f' AS file_name", "*")
    got = {r["column"]: tuple(r)[2:] for r in contact_drift(new, old).collect()}
    assert got["age"] == (3, 0, None, 0.0) and got["job"] == (3, 0, 3, None) and got["loan"] == (3, 3, 0, None)
    assert contact_drift(new.limit(0), old).collect() == []


def test_contacts_are_parsed_and_counted_once(spark, scratch):
    bank_rows(spark, [{"age": 30}, {"age": 50}]).withColumn("file_name", F.lit("f.csv")).write.parquet(f"{scratch}/contacts")
    contacts = spark.read.parquet(f"{scratch}/contacts")
    # All that is left to do starts from the written counts.
    assert contact_drift(contacts, contacts.drop("file_name")).inputFiles() == []
