"""The data-quality checks on the made-up retail landings, in report and raising forms."""

import pytest
from pyspark.sql import functions as F

from retail_rows import frames
from starling.operators import checks
from starling.plans.quality import schema_drift
from starling.plans.spec import SPECS


@pytest.fixture(scope="module")
def raw(spark):
    return frames(spark)


def test_landing_without_lines_is_reported_and_stops_a_job(raw):
    nothing = raw["returns"].where("refund > 1e6")
    assert [checks.not_empty_report(df, "returns").first()["has_rows"] for df in (raw["returns"], nothing)] == [True, False]
    checks.check_not_empty(raw["returns"])
    with pytest.raises(ValueError, match="check_not_empty"):
        checks.check_not_empty(nothing)


def test_renamed_and_dropped_columns_are_both_missing(spark, raw):
    changed = raw["orders"].withColumnRenamed("store_id", "Store_ID").drop("order_date").withColumn("channel", F.lit("web"))
    required = raw["orders"].columns
    report = checks.required_columns_report(spark, {"orders": (changed, required), "payments": (raw["payments"], ["payment_id"])})
    by_table = {r["table_name"]: r for r in report.collect()}
    assert by_table["orders"]["missing"] == ["order_date", "store_id"] and not by_table["orders"]["passed"]
    assert by_table["orders"]["extra"] == ["Store_ID", "channel"]
    assert by_table["payments"]["missing"] == [] and by_table["payments"]["passed"]
    with pytest.raises(ValueError, match="'order_date', 'store_id'"):
        checks.check_required_columns(changed, required)


def test_every_column_with_nulls_is_named_with_its_count(raw):
    customers = raw["customers"]
    report = {r["column_name"]: (r["rows"], r["null_count"]) for r in
              checks.null_counts_report(customers, "customers", ["customer_id", "city", "signup_date", "email"]).collect()}
    assert report == {"customer_id": (5, 0), "city": (5, 1), "signup_date": (5, 1), "email": (5, 4)}
    with pytest.raises(ValueError) as failure:
        checks.check_nulls(customers, ["customer_id", "city", "email"])
    assert "'city': 1" in str(failure.value) and "'email': 4" in str(failure.value) and "customer_id" not in str(failure.value)
    checks.check_nulls(customers, ["customer_id"])


def test_nan_amount_is_a_value(raw):
    payments = raw["payments"].withColumn("amount", F.when(F.col("payment_id") == 2, float("nan")).otherwise(F.col("amount")))
    assert checks.null_counts_report(payments, "payments", ["amount"]).first()["null_count"] == 0


def test_repeated_customer_versions_break_uniqueness(raw):
    report = checks.uniqueness_report(raw["customers"], "customers", "customer_id").first()
    assert (report["rows"], report["distinct_keys"], report["passed"]) == (5, 3, False)
    with pytest.raises(ValueError, match="check_unique"):
        checks.check_unique(raw["customers"], "customer_id")
    guests = raw["orders"].where("customer_id IS NULL OR customer_id = 1")
    checks.check_unique(guests, "customer_id")  # a single order without customer
    with pytest.raises(ValueError, match="customer_id"):
        checks.check_unique(guests.unionByName(guests), "customer_id")


def test_join_that_multiplies_lines_fails_the_row_count(raw):
    lines, doubled = raw["order_items"], raw["order_items"].join(raw["customers"].where("customer_id = 1"))
    assert checks.check_row_count(lines, lines) == 7
    assert checks.row_count_report(lines, doubled).first().asDict() == {"source_rows": 7, "fact_rows": 21, "passed": False}
    with pytest.raises(ValueError, match="check_row_count"):
        checks.check_row_count(lines, doubled)


def test_schema_drift_names_the_column_whose_type_changed(spark, raw):
    declared = SPECS["order_items"].declared_types
    same, changed = (schema_drift(spark, {"order_items": (df, declared)}).collect()
                     for df in (raw["order_items"], raw["order_items"].withColumn("qty", F.col("qty").cast("string"))))
    different = [new for old, new in zip(same, changed) if old != new]
    assert len(same) == len(changed) and [r["matches"] for r in same] == [True] * len(same)
    assert [(r["column_name"], r["expected_type"], r["actual_type"], r["matches"]) for r in different] == [("qty", "int", "string", False)]
