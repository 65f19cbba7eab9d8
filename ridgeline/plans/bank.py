"""Bank-contacts jobs over a folder of tables: each reads ``bank_contacts`` (and, for
class counts, ``digit_images``) and returns the result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgeline.operators import bank, features, profile
from ridgeline.sources.tables import read_table, write_table


def _contacts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bank_contacts")


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts without day and month, every row as stored."""
    return bank.drop_columns(_contacts(spark, folder))


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Only the contact id and the deposit label."""
    return bank.select_columns(_contacts(spark, folder))


def select_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Integer-typed columns other than id, decided from the schema alone."""
    return bank.select_by_type(spark, _contacts(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five contacts in a repeatable order."""
    return bank.preview_rows(_contacts(spark, folder))


def column_kurtosis(spark: SparkSession, folder: str) -> DataFrame:
    """Bias-corrected excess kurtosis of each numeric feature (distinct rows, nulls skipped): the
    statistic that decides which columns get scaled."""
    return profile.column_kurtosis(_contacts(spark, folder))


def features_to_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Each numeric feature with its kurtosis and whether it is scaled (kurtosis strictly outside
    [-2, 2])."""
    return profile.features_to_scale(_contacts(spark, folder))


def profile_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """One-pass profile of every integer column: rows, nulls, range, mean, sample standard
    deviation, kurtosis and the scaling decision."""
    return profile.profile_numeric_columns(_contacts(spark, folder))


def approx_numeric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of each numeric feature, a quick view
    of heavy tails."""
    return profile.approx_numeric_quantiles(_contacts(spark, folder))


def class_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct labels of the bank and digit data sets, which size the networks' output layers."""
    return bank.class_count(_contacts(spark, folder), read_table(spark, folder, "digit_images"))


def validate_bank_contacts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rows that would break or skew the tabular job: nulls, unnormalised text, values outside the
    vocabulary, repeated rows and ids. They are written as the table ``contact_quarantine``."""
    return write_table(bank.validate_contacts(_contacts(spark, folder)), "contact_quarantine", out)


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index of every category value of the eight category columns, most frequent first, ties
    alphabetical."""
    return features.category_index(_contacts(spark, folder))


def label_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index of each deposit label by frequency (1.0 is the second most frequent label)."""
    return features.label_index(_contacts(spark, folder))


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """The one-hot vector (width k - 1, last category all zeros) of every category value."""
    return features.one_hot(_contacts(spark, folder))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The six numerics followed by the job and marital one-hot vectors, one array per usable
    contact."""
    return features.assemble_features(_contacts(spark, folder))


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """The six numerics of each usable contact divided by their sample standard deviations, without
    centring."""
    return features.standard_scale(_contacts(spark, folder))


def tabular_features(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the tabular preparation on all usable rows and apply it to them."""
    out, _ = features.tabular_features(_contacts(spark, folder))
    return out


def feature_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The name of every slot of the tabular feature vector: source column, category, kind and
    divisor."""
    return features.feature_layout(spark, _contacts(spark, folder))
