"""CSV landings: declared-schema parsing with rejected lines, inference, and bronze from CSV."""

import os

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType, TimestampType

from starling.plans import layers
from starling.sources.csv import ISO_TIMESTAMP, read_csv_declared, scan_csv
from starling.sources.store import TableStore
from test_incremental import lines

SCHEMA = StructType([
    StructField("order_item_id", LongType()), StructField("order_id", LongType()),
    StructField("product_id", LongType()), StructField("qty", IntegerType()),
    StructField("price", DoubleType()), StructField("ingestion_timestamp", TimestampType()),
])


def write_csv_landing(df: DataFrame, path: str) -> None:
    """Write a folder of headered UTF-8 CSV parts, one a task: empty field for NULL, timestamps as ISO-8601 text in UTC."""
    (df.write.mode("errorifexists").option("header", True)
     .option("timestampFormat", ISO_TIMESTAMP).option("emptyValue", "").csv(path))


def test_round_trip_through_csv_is_exact(spark, scratch_dir):
    df = lines(spark)
    path = os.path.join(scratch_dir, "order_items.csv")
    write_csv_landing(df, path)
    back = read_csv_declared(spark, path, SCHEMA, os.path.join(scratch_dir, "work"))
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    assert spark.read.text(os.path.join(scratch_dir, "work", "rejects")).count() == 0


def test_lines_that_do_not_fit_are_set_aside_with_their_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad.csv")
    with open(path, "w") as f:
        f.write("order_item_id,order_id,product_id,qty,price,ingestion_timestamp\n"
                "1,2,3,4,5.5,2024-01-01T00:00:00.000001Z\n"
                "2,x,3,4,5.5,2024-01-01T00:00:00.000000Z\n"
                "3,2,3\n"
                "4,2,3,4,5.5,2024-01-01T00:00:00.000000Z,9\n"
                "5,,,,,\n")
    ok = read_csv_declared(spark, path, SCHEMA, os.path.join(scratch_dir, "work"))
    assert sorted(r["order_item_id"] for r in ok.collect()) == [1, 5]
    rejects = sorted(r["value"] for r in spark.read.text(os.path.join(scratch_dir, "work", "rejects")).collect())
    assert rejects == ["2,x,3,4,5.5,2024-01-01T00:00:00.000000Z", "3,2,3",
                       "4,2,3,4,5.5,2024-01-01T00:00:00.000000Z,9"]


def test_inferred_scan_and_bronze_from_csv(spark, scratch_dir):
    path = os.path.join(scratch_dir, "order_items.csv")
    write_csv_landing(lines(spark), path)
    scanned = scan_csv(spark, path)
    assert dict(scanned.dtypes)["qty"] == "int" and dict(scanned.dtypes)["price"] == "double"
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    assert layers.ingest_bronze(store, "order_items", scanned) == len(lines(spark).collect())
