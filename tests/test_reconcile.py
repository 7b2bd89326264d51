"""Reconciliation of keyed totals: the operator against a brute-force count in Python, and the
rewards audit over whole input tables."""

from collections import defaultdict
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from ledgerline.operators.reconcile import reconcile

SCHEMA = T.StructType(
    [
        T.StructField("k", T.StringType()),
        T.StructField("a", T.DecimalType(18, 2)),
        T.StructField("b", T.DecimalType(18, 2)),
    ]
)


def _brute(actual, expected):
    """Per key: row counts and sums on each side (None when a side has no non-NULL value)."""
    sides = {"a": defaultdict(list), "e": defaultdict(list)}
    for side, rows in (("a", actual), ("e", expected)):
        for r in rows:
            sides[side][r[0]].append(r)
    out = {}
    for k in set(sides["a"]) | set(sides["e"]):
        ra, re_ = sides["a"].get(k, []), sides["e"].get(k, [])

        def total(rows, i):
            vals = [r[i] for r in rows if r[i] is not None]
            return sum(vals) if vals else None

        got = (len(ra), len(re_), total(ra, 1), total(re_, 1), total(ra, 2), total(re_, 2))
        if got[0] != got[1] or got[2] != got[3] or got[4] != got[5]:
            status = "missing" if not ra else "unexpected" if not re_ else "differs"
            out[k] = (status, *got)
    return out


def _run(spark, actual, expected):
    got = reconcile(spark.createDataFrame(actual, SCHEMA), spark.createDataFrame(expected, SCHEMA), "k", ["a", "b"])
    assert got.columns == ["k", "status", "actual_rows", "expected_rows", "actual_a", "expected_a", "actual_b", "expected_b"]
    return {r[0]: tuple(r[1:]) for r in got.collect()}


def test_reconcile_odd_rows(spark):
    d = Decimal
    actual = [
        ("same", d("1.00"), d("2.00")),
        ("same", d("3.00"), None),
        ("extra_row", d("1.00"), d("1.00")),
        ("extra_row", d("0.00"), d("0.00")),
        ("amount_off", d("5.01"), d("1.00")),
        ("only_actual", d("1.00"), d("1.00")),
        (None, d("7.00"), d("7.00")),
        ("null_vs_zero", None, d("1.00")),
    ]
    expected = [
        ("same", d("3.00"), None),
        ("same", d("1.00"), d("2.00")),
        ("extra_row", d("1.00"), d("1.00")),
        ("amount_off", d("5.00"), d("1.00")),
        ("only_expected", d("0.00"), d("0.00")),
        (None, d("7.00"), d("7.00")),
        ("null_vs_zero", d("0.00"), d("1.00")),
    ]
    got = _run(spark, actual, expected)
    assert got == _brute(actual, expected)
    assert set(got) == {"extra_row", "amount_off", "only_actual", "only_expected", "null_vs_zero"}
    assert got["only_expected"][0] == "missing" and got["only_actual"][0] == "unexpected"


keys = st.sampled_from(["k1", "k2", "k3", None])
money = st.one_of(st.none(), st.decimals(min_value=-1000, max_value=1000, places=2))
rows = st.lists(st.tuples(keys, money, money), max_size=12)


@settings(max_examples=15, deadline=None)
@given(actual=rows, expected=rows)
def test_reconcile_matches_brute_force(spark, actual, expected):
    assert _run(spark, actual, expected) == _brute(actual, expected)
