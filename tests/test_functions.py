"""Test the column functions on literal examples. The malformed strings are synthetic."""

import hashlib
import math
from datetime import date

import pytest
from pyspark.sql.functions import array, avg, transform

from gablemark.functions import numbers, text
from gablemark.functions.checks import failed_checks
from gablemark.functions.digests import seeded_hash32
from tests.helpers import evaluate_column_function, table


def as_list_parser(parser):
    """Wrap a multi-field parser so it returns its fields as an array of strings."""
    return lambda value: array(
        *[field.cast("string") for field in parser(value).values()]
    )


def csv_values(record):
    return transform(text.split_csv_record(record), text.unquote)


def test_parses_csv_field_with_many_escaped_quotes(spark):
    record = '"' + 'a""' * 20_000 + '",b'
    assert evaluate_column_function(spark, csv_values, [record])[record] == [
        'a"' * 20_000,
        "b",
    ]


def test_bands_include_lower_bound_and_exclude_upper_bound(spark):
    bands = {"low": (0, 5), "high": (5, math.inf)}
    expected = {-1.0: "none", 0.0: "low", 5.0: "high", None: "none"}
    assert (
        evaluate_column_function(
            spark, lambda x: numbers.band(x, bands, "none"), expected, "double"
        )
        == expected
    )


def test_mean_rounds_half_up_despite_floating_point_error(spark):
    df = table(spark, "x double", [{"x": x} for x in (0.1, 0.7, 0.1, 0.1)]).coalesce(1)
    assert df.agg(avg("x") < 0.25, numbers.rounded_mean("x", 1)).first() == (True, 0.3)


def test_null_check_result_counts_as_failure(spark):
    def check(value):
        return failed_checks({"positive": value > 0, "small": value < 9})

    expected = {1: [], 10: ["small"], None: ["positive", "small"]}
    assert evaluate_column_function(spark, check, expected, "int") == expected


def test_seeded_hash_matches_md5_of_seed_and_key(spark):
    keys = [0, -5, 620_000_000_004]
    expected = {
        key: int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) for key in keys
    }
    assert (
        evaluate_column_function(
            spark, lambda key: seeded_hash32(42, key), keys, "bigint"
        )
        == expected
    )


def closed_form_chi2_tail(chi2: float, dof: int) -> float:
    """Compute the chi-square survival function as a finite sum for integer degrees of freedom."""
    half_chi2 = chi2 / 2
    powers = [dof / 2 - step for step in range(1, dof // 2 + 1)]
    terms = [
        math.exp(k * math.log(half_chi2) - half_chi2 - math.lgamma(k + 1))
        for k in powers
    ]
    return sum(terms) + (math.erfc(math.sqrt(half_chi2)) if dof % 2 else 0)
