import math

import pytest
from pyspark.sql import functions as F

from ridgeline.operators import bank, features, profile
from ridgeline.plans import bank as bank_jobs
from tests.helpers import bank_rows
from tests.oracle import assert_same

ORACLES = [
    ("drop_columns", bank.DROP_COLUMNS_SQL),
    ("select_columns", bank.SELECT_COLUMNS_SQL),
    ("preview_rows", bank.PREVIEW_ROWS_SQL),
    ("class_count", bank.CLASS_COUNT_SQL),
    ("validate_bank_contacts", bank.VALIDATE_CONTACTS_SQL),
    ("column_kurtosis", profile.COLUMN_KURTOSIS_SQL),
    ("features_to_scale", profile.FEATURES_TO_SCALE_SQL),
    ("profile_numeric_columns", profile.PROFILE_NUMERIC_COLUMNS_SQL),
    ("category_index", features.CATEGORY_INDEX_SQL),
    ("label_index", features.LABEL_INDEX_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES)
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(bank_jobs, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", ORACLES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(bank_jobs, name)(spark, odd), sql, odd)


def _kurtosis(spark, values):
    # Rows carry an id so that equal values stay distinct rows.
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id int, x double")
    return profile.column_kurtosis(df, ["x"]).first()["kurtosis"]


def test_kurtosis_is_bias_corrected(spark):
    assert _kurtosis(spark, [1, 2, 3, 4, 10]) == pytest.approx(3.152, abs=1e-3)
    assert _kurtosis(spark, [0, 0, 1, 1]) == pytest.approx(-6.0)


def test_kurtosis_null_for_short_or_constant(spark):
    assert _kurtosis(spark, [1, 2, 3]) is None
    assert _kurtosis(spark, [5, 5, 5, 5, 5]) is None


def test_scaling_decision_strictly_outside_bounds(spark):
    df = spark.createDataFrame([(float(v), 1.0 * i) for i, v in enumerate([1, 2, 3, 4, 10])], "a double, b double")
    out = {r["column"]: r["scale"] for r in profile.features_to_scale(df, ["a", "b"]).collect()}
    assert out == {"a": True, "b": False}


def test_category_order_most_frequent_first_ties_alphabetical(spark):
    df = spark.createDataFrame([(v,) for v in "c c b b a d d d".split()], "c string")
    got = {r["value"]: r["index"] for r in features.vocabulary(df, ["c"]).collect()}
    assert got == {"d": 0.0, "b": 1.0, "c": 2.0, "a": 3.0}


def test_one_hot_drops_last_category(spark):
    values = "c c b b a d d d".split()
    contacts = bank_rows(spark, [{"job": v} for v in values])
    vecs = {(r["column"], r["value"]): r["vec"] for r in features.one_hot(contacts, ["job"]).collect()}
    assert vecs[("job", "d")] == [1.0, 0.0, 0.0]
    assert vecs[("job", "a")] == [0.0, 0.0, 0.0]


def test_single_value_category_is_left_out(spark):
    contacts = bank_rows(spark, [{"job": "admin", "age": a} for a in range(10)])
    assert features.one_hot(contacts, ["job"]).count() == 0
    model = features.TabularFeaturizer().fit_contacts(contacts)
    assert "job" not in [c for c, _ in model.categories]


def test_standard_scale_without_centring(spark):
    contacts = bank_rows(spark, [{"age": 1, "balance": 7}, {"age": 2, "balance": 7}, {"age": 6, "balance": 7}])
    rows = sorted(features.standard_scale(contacts, ["age", "balance"]).collect(), key=lambda r: r["id"])
    assert [r["scaled"][0] for r in rows] == pytest.approx([0.377964, 0.755929, 2.267787], abs=1e-6)
    assert [r["scaled"][1] for r in rows] == [0.0, 0.0, 0.0]


def test_usable_rows_normalise_text_and_drop_nulls(spark):
    # Made-up rows: case and space variants, a null and an exact repeat.
    contacts = bank_rows(spark, [{"job": " Admin"}, {"job": "ADMIN", "id": 2}, {"job": None, "id": 3},
                                 {"job": "admin", "id": 4}, {"job": "admin", "id": 4}])
    rows = bank.usable_rows(contacts).collect()
    assert sorted(r["id"] for r in rows) == [1, 2, 4]
    assert {r["job"] for r in rows} == {"admin"}


def test_tabular_layout_and_width(spark, sf001):
    contacts = bank_jobs._contacts(spark, sf001)
    out, model = features.tabular_features(contacts)
    layout = model.layout_rows()
    widths = {len(r["features"]) for r in out.select("features").distinct().collect()}
    assert widths == {model.width} == {len(layout)}
    assert [r[0] for r in layout] == list(range(len(layout)))
    kinds = [r[3] for r in layout]
    # scaled slots first, then one-hot blocks, then pass-through numerics
    assert kinds == sorted(kinds, key=["scaled", "one_hot", "passthrough"].index)
    scaled = [r[1] for r in layout if r[3] == "scaled"]
    marked = [r["column"] for r in profile.features_to_scale(contacts).collect() if r["scale"]]
    assert scaled == [c for c in bank.NUMERIC if c in marked]


def test_scaled_slots_have_unit_sample_std(spark, sf001):
    out = bank_jobs.standard_scale(spark, sf001)
    sds = out.select(*[F.stddev_samp(F.col("scaled")[i]).alias(str(i)) for i in range(6)]).first()
    for v in sds:
        assert v == pytest.approx(1.0, abs=1e-9) or v == 0.0


def test_profile_matches_kurtosis(spark, sf001):
    prof = {r["column"]: r for r in bank_jobs.profile_numeric_columns(spark, sf001).collect()}
    kurt = {r["column"]: r["kurtosis"] for r in bank_jobs.column_kurtosis(spark, sf001).collect()}
    for c, k in kurt.items():
        assert prof[c]["kurtosis"] == pytest.approx(k)
    assert set(prof) == set(bank.INTEGER_COLUMNS)


def test_approx_quantiles_within_rank_bound(spark, sf001):
    contacts = bank_jobs._contacts(spark, sf001)
    got = bank_jobs.approx_numeric_quantiles(spark, sf001).collect()
    values = {c: sorted(r[c] for r in bank.distinct_rows(contacts).select(c).collect() if r[c] is not None)
              for c in bank.NUMERIC}
    for r in got:
        xs = values[r["column"]]
        n = len(xs)
        lo = xs[max(0, math.floor(r["p"] * n - 0.01 * n) - 1)]
        hi = xs[min(n - 1, math.ceil(r["p"] * n + 0.01 * n))]
        assert lo <= r["value"] <= hi and r["n"] == n


def test_select_by_type_reads_schema_only(spark, sf001):
    rows = bank_jobs.select_by_type(spark, sf001).collect()
    assert [r["column"] for r in rows] == ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]


def test_select_columns_rejects_absent(spark, sf001):
    with pytest.raises(ValueError):
        bank.select_columns(bank_jobs._contacts(spark, sf001), ["id", "nope"])


def test_validation_finds_each_problem(spark):
    # Made-up rows carrying one problem each.
    contacts = bank_rows(spark, [
        {"id": 1, "job": " Admin"}, {"id": 2, "job": "astronaut"}, {"id": 3, "age": None},
        {"id": 4}, {"id": 4}, {"id": 5, "day": 2}, {"id": 5, "day": 3}])
    got = {(r["id"], r["column"], r["problem"]): r["rows"] for r in bank.validate_contacts(contacts).collect()}
    assert got[(1, "job", "not_normalized")] == 1
    assert got[(2, "job", "unknown_value")] == 1
    assert got[(3, "age", "null")] == 1
    assert got[(4, "*", "repeated_row")] == 2
    assert got[(5, "*", "repeated_id")] == 2
    assert (1, "job", "unknown_value") not in got


def test_no_python_in_feature_plan(spark, sf001):
    plan = bank_jobs.tabular_features(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
