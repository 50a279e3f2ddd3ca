"""Star tables after several loads: each equals a build from all rows, also after a stop or a repeated load."""

import os

import pytest

from comparison import data_root, duck_rows, spark_rows
from retail_rows import SCHEMAS
from starling.plans import gold, silver, star_refresh
from starling.sources.store import TableStore
from test_random_landings import landings


def same_rows(a, b):
    a = a.select(*b.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def check_equals_a_full_build(star, landed):
    clean = silver.clean_all(landed)
    tables = {f"silver_{e}": rows for e, rows in clean.items()} | {f"bronze_{e}": rows for e, rows in landed.items()}
    tables |= {"fact_order_items": gold.fact_order_items(clean["order_items"], clean["orders"]),
               "dim_products": gold.dim_products(clean["products"]), "dim_customers": gold.dim_customers(clean["customers"])}
    assert [name for name, rows in tables.items() if not same_rows(star.read(name), rows)] == []


@pytest.fixture(scope="module")
def landed(spark):
    return {e: spark.createDataFrame(rows, SCHEMAS[e]).cache() for e, rows in landings(21).items()}


def test_tables_equal_a_full_build_after_each_load(spark, scratch_dir, landed):
    star = star_refresh.StarTables(TableStore(spark, scratch_dir), {e: rows.columns for e, rows in landed.items()}, width=16)
    cuts = ["2023-01-01", "2023-06-01", "2023-12-01", "2025-01-01"]
    for since, until in zip(cuts, cuts[1:]):
        load = {e: rows.where(f"ingestion_timestamp >= '{since}' AND ingestion_timestamp < '{until}'") for e, rows in landed.items()}
        if since == cuts[1]:  # the first attempt stops after some tables are published
            publish, left = star.store.publish_slices, [6]

            def stop(staged):
                left[0] -= 1
                if left[0] < 0:
                    raise KeyboardInterrupt
                publish(staged)

            star.store.publish_slices = stop
            with pytest.raises(KeyboardInterrupt):
                star.apply(load, since)
            star.store.publish_slices = publish
        report = star.apply(load, since)
        assert [row for row in report if row[2] + row[3] - row[5] != row[6]] == []
    check_equals_a_full_build(star, landed)
    again = star.apply(load, since)
    assert [row for row in again if row[2] != row[6] or any(row[3:6])] == []
    check_equals_a_full_build(star, landed)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_report_equals_its_statement(spark, tables):
    folder = os.path.join(data_root(), tables)
    found = star_refresh.incremental_star_refresh(spark, folder)
    names, expected = duck_rows(folder, star_refresh.INCREMENTAL_STAR_REFRESH_SQL)
    assert spark_rows(found) == expected
