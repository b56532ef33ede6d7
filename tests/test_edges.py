"""Hand-computed edge cases of reports, audits and derived levels."""

import pytest
from pyspark.sql import functions as F

from jobsift.functions.text import count_terms, has_any
from jobsift.operators.labels import duplicate_audit, integration_level
from jobsift.operators.reports import crosstab_long


def test_non_numbers_read_as_zero(spark):
    rows = spark.createDataFrame([("nan",), ("2d",), ("Infinity",), ("",), (None,), (" 2",), ("2.0",), ("1.05",)], "i string")
    got = [r[0] for r in rows.select(integration_level(F.lit("Core"), F.col("i"))).collect()]
    assert got == ["Moderate"] * 5 + ["High"] * 3


def test_crosstab_without_rows_has_a_total(spark):
    empty = spark.createDataFrame([], "a string, b string")
    assert [tuple(r) for r in crosstab_long(empty, "a", "b", "a", "b").collect()] == [("All", "All", 0)]


def test_crosstab_fills_pairs_and_keeps_nulls(spark):
    rows = spark.createDataFrame([("x", "p"), ("x", "p"), (None, "q")], "a string, b string")
    assert {tuple(r) for r in crosstab_long(rows, "a", "b", "a", "b").collect()} == {
        ("x", "p", 2), ("x", "q", 0), (None, "p", 0), (None, "q", 1),
        ("x", "All", 2), (None, "All", 1), ("All", "p", 2), ("All", "q", 1), ("All", "All", 3),
    }


def test_audit_without_rows_counts_zero(spark):
    empty = spark.createDataFrame([], "job_id long, agent_row_id long")
    assert tuple(duplicate_audit(empty).first()) == (0, 0, 0, 0)


def test_terms_are_looked_for_in_a_bound_text(spark):
    rows = spark.createDataFrame([("Kansas SAS",), ("none",), (None,)], "t string")
    text = F.lower("t")
    got = rows.select(count_terms(text, ["sas", "kansas", "x"]), has_any(text, ["kansas"]))
    assert [tuple(r) for r in got.collect()][:2] == [(2, True), (0, False)]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "contains(lower(" not in plan.lower()
