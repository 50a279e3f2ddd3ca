"""People behind customer accounts, found through shared e-mail addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.components import connected_components
from starling.session import checkpointed
from starling.sources.raw import read_raw


def people(accounts: DataFrame) -> DataFrame:
    """(customer_id, person_id, accounts) for each customer of ``accounts`` (``customer_id``, ``email``), all versions.

    Accounts that ever had the same address belong to one person, over any number of accounts in between. Case and
    surrounding spaces of an address don't count; NULL and blank are no address. ``person_id`` is the person's smallest id.
    """
    used = checkpointed(accounts.select("customer_id", F.lower(F.trim("email")).alias("address")).distinct())
    shared = used.where("address <> ''")
    # each account of an address is linked to its smallest one only, so an address that many share gives no pairs among them
    smallest = shared.groupBy("address").agg(F.min("customer_id").alias("b"), F.count(F.lit(1)).alias("users")).where("users > 1")
    links = shared.join(smallest, "address").select(F.col("customer_id").alias("a"), "b")
    members = checkpointed(connected_components(links))
    people_of = members.join(members.groupBy("root").agg(F.count(F.lit(1)).alias("accounts")), "root")
    return (used.select("customer_id").distinct().join(people_of.withColumnRenamed("node", "customer_id"), "customer_id", "left")
            .select("customer_id", F.coalesce("root", "customer_id").alias("person_id"), F.coalesce("accounts", F.lit(1)).cast("long").alias("accounts")))


def customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The person behind each customer account, so that customer figures can count people."""
    return people(read_raw(spark, source_dir, "customers"))


CUSTOMER_IDENTITIES_SQL = """
WITH RECURSIVE
used AS (
  SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address FROM raw_customers WHERE trim(email, ' ') <> ''),
linked AS (SELECT DISTINCT x.customer_id AS a, y.customer_id AS b FROM used x JOIN used y USING (address)),
reached AS (
  SELECT DISTINCT customer_id AS a, customer_id AS b FROM raw_customers
  UNION
  SELECT r.a, l.b FROM reached r JOIN linked l ON l.a = r.b)
SELECT a AS customer_id, min(b) AS person_id, count(*)::BIGINT AS accounts FROM reached GROUP BY a
"""
