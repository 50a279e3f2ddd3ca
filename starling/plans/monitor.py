"""Monitor of the nightly loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.functions.scalars import utc_date
from starling.sources.raw import ENTITIES, read_all_raw

USUAL_DAYS = 28


def load_volumes(landed: dict[str, DataFrame], usual_days: int = USUAL_DAYS) -> DataFrame:
    """Rows that each table landed on each UTC day, against the median of its ``usual_days`` days before.

    Days without rows count as 0. The grid holds one small row for each table and day.
    """
    daily = reduce(DataFrame.unionByName, (
        rows.groupBy(utc_date("ingestion_timestamp").alias("load_date")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(entity).alias("table_name"), "load_date", "rows") for entity, rows in landed.items()))
    days = daily.agg(F.min("load_date").alias("first"), F.max("load_date").alias("last")).where("first IS NOT NULL")
    grid = days.select(F.explode(F.sequence("first", "last")).alias("load_date"),
                       F.array(*map(F.lit, landed)).alias("tables")).select(F.explode("tables").alias("table_name"), "load_date")
    filled = grid.join(daily, ["table_name", "load_date"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    in_order = Window.partitionBy("table_name").orderBy("load_date")
    usual = F.when(F.row_number().over(in_order) > usual_days, F.percentile("rows", 0.5).over(in_order.rowsBetween(-usual_days, -1)))
    status = (F.when(F.col("usual_rows").isNull(), "new")
              .when((F.col("rows") == 0) & (F.col("usual_rows") > 0), "missing")
              .when(F.col("rows") < F.col("usual_rows") / 2, "low")
              .when(F.col("rows") > F.col("usual_rows") * 2, "high").otherwise("ok"))
    return filled.withColumn("usual_rows", usual).withColumn("status", status)


def load_volume_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a source landed nothing, or far fewer or more rows than usual, among all days."""
    return load_volumes(read_all_raw(spark, source_dir))


# The monitor stated in DuckDB SQL over the raw tables, for tests.
LOAD_VOLUME_MONITOR_SQL = "WITH landed AS (" + " UNION ALL ".join(
    f"SELECT '{e}' AS table_name, CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS load_date FROM raw_{e}" for e in ENTITIES
) + """),
days AS (SELECT CAST(d AS DATE) AS load_date
         FROM generate_series((SELECT min(load_date) FROM landed), (SELECT max(load_date) FROM landed), INTERVAL 1 DAY) AS t(d)),
counted AS (
  SELECT n.table_name, d.load_date, count(l.load_date)::BIGINT AS rows
  FROM days d CROSS JOIN (SELECT unnest(['customers', 'products', 'orders', 'order_items', 'payments', 'shipments', 'returns']) AS table_name) n
  LEFT JOIN landed l ON l.table_name = n.table_name AND l.load_date = d.load_date GROUP BY ALL),
compared AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY table_name ORDER BY load_date) > 28 THEN
    median(rows) OVER (PARTITION BY table_name ORDER BY load_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS usual_rows
  FROM counted)
SELECT *, CASE WHEN usual_rows IS NULL THEN 'new' WHEN rows = 0 AND usual_rows > 0 THEN 'missing'
               WHEN rows < usual_rows / 2 THEN 'low' WHEN rows > usual_rows * 2 THEN 'high' ELSE 'ok' END AS status
FROM compared
"""
