"""Products that a customer has not bought yet but probably would, learned from all customers' purchases."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.plans.model import RetailModel
from starling.session import checkpointed, shared_dir
from starling.sources.store import TableStore

log = logging.getLogger(__name__)

RANK, ROUNDS, CONFIDENCE, PENALTY, SEED = 8, 8, 20.0, 0.1, 7
PER_CUSTOMER = 10
TASTE_WEIGHTS = (0.0, 2.0, 6.0)  # of a customer's taste against a product's popularity; the one that foretells most latest purchases is used
BLOCK_PRODUCTS = 1 << 20  # products that every task holds at once
REGION_PRODUCTS, CUSTOMERS_AT_ONCE = 512, 256  # whose scores are computed together


def purchases(fact: DataFrame) -> DataFrame:
    """(customer_id, product_id, orders): in how many orders a customer bought a product."""
    per_order = fact.where("customer_id IS NOT NULL AND product_id IS NOT NULL").select("customer_id", "product_id", "order_id").distinct()
    return per_order.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("orders"))


def numbered(ids: DataFrame) -> DataFrame:
    """(id, number) with numbers from 0 without gaps, for the distinct values of the column ``id``."""
    context = ids.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(ids.sparkSession))
    # stored first, so that every later read finds the ids in the same places
    placed = ids.distinct().checkpoint().withColumn("place", F.monotonically_increasing_id())
    placed = placed.select("id", F.shiftright("place", 33).alias("part"), F.col("place").bitwiseAND((1 << 33) - 1).alias("row"))
    counts = sorted((r["part"], r["count"]) for r in placed.groupBy("part").count().collect())  # a row for each partition
    firsts = ids.sparkSession.createDataFrame(
        [(part, sum(n for _, n in counts[:i])) for i, (part, _) in enumerate(counts)], "part long, first long")
    return placed.join(F.broadcast(firsts), "part").select("id", (F.col("first") + F.col("row")).cast("int").alias("number"))


def taste_factors(bought: DataFrame, rank: int = RANK) -> tuple[DataFrame, DataFrame]:
    """(id, features) of customers and of products, whose inner products tell how well a product suits a customer.

    Purchases count as signs of liking that grow with their number; what was not bought counts as a weak sign against it.
    """
    numbers = {side: numbered(bought.select(F.col(f"{side}_id").alias("id"))) for side in ("customer", "product")}
    for side, known in numbers.items():
        bought = bought.join(known.select(F.col("id").alias(f"{side}_id"), F.col("number").alias(side)), f"{side}_id")
    model = ALS(rank=rank, maxIter=ROUNDS, regParam=PENALTY, alpha=CONFIDENCE, implicitPrefs=True, seed=SEED,
                userCol="customer", itemCol="product", ratingCol="orders").fit(bought)
    return tuple(factors.withColumnRenamed("id", "number").join(numbers[side], "number").select("id", "features")
                 for side, factors in (("customer", model.userFactors), ("product", model.itemFactors)))


def regions(features: np.ndarray, size: int) -> list[np.ndarray]:
    """Places of products in groups of at most ``size`` whose features lie near each other."""
    parts, done = [np.arange(len(features))], []
    while parts:
        part = parts.pop()
        if len(part) <= size:
            done.append(np.sort(part))
            continue
        widest = features[part].std(axis=0).argmax()
        order = np.argpartition(features[part, widest], len(part) // 2)
        parts += np.split(part[order], [len(part) // 2])
    return done


class Catalogue:
    """Products in regions, so that a search skips those which can't hold anything better than what it has found."""

    def __init__(self, ids: np.ndarray, features: np.ndarray, size: int = REGION_PRODUCTS) -> None:
        order = np.argsort(ids)
        self.ids, features = ids[order], features[order]
        self.places = regions(features, size)
        self.features = [np.ascontiguousarray(features[place].T) for place in self.places]
        self.low, self.high = (np.stack([f(part, axis=1) for part in self.features], axis=1) for f in (np.min, np.max))

    def best(self, customers: np.ndarray, bought: list[np.ndarray], limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(customer's place, product id, score) of each customer's ``limit`` best products that are not among those ``bought``."""
        size, total = len(customers), len(self.ids)
        owner, own = np.repeat(np.arange(size), [len(b) for b in bought]), np.concatenate(bought)
        place = np.minimum(np.searchsorted(self.ids, own), total - 1)
        known = np.sort((owner * total + place)[self.ids[place] == own])
        # no score in a region is above this; the last part covers rounding
        most = (np.maximum(customers, 0) @ self.high + np.minimum(customers, 0) @ self.low
                + 1e-5 * (np.abs(customers) @ np.maximum(np.abs(self.low), np.abs(self.high))))
        least = np.full(size, -np.inf, np.float32)  # the score that a product must reach
        pairs, scores = np.zeros(0, np.int64), np.zeros(0, np.float32)
        for region in np.argsort(-most.mean(axis=0)):
            rows = np.flatnonzero(most[:, region] >= least)
            if not len(rows):
                continue
            found = customers[rows] @ self.features[region]
            needed, spare = least[rows], limit + int(np.bincount(owner, minlength=size)[rows].max())
            if np.isinf(needed).any() and spare < found.shape[1]:  # as many as this may have been bought
                needed = np.maximum(needed, np.partition(found, -spare, axis=1)[:, -spare])
            row, column = np.divmod(np.flatnonzero(found >= needed[:, None]), found.shape[1])
            if not len(row):
                continue
            new = rows[row] * total + self.places[region][column]
            fresh = known[np.minimum(np.searchsorted(known, new), len(known) - 1)] != new if len(known) else np.ones(len(new), bool)
            pairs, scores = np.concatenate([pairs, new[fresh]]), np.concatenate([scores, found[row, column][fresh]])
            order = np.lexsort((pairs, -scores, pairs // total))
            pairs, scores = pairs[order], scores[order]
            firsts = np.searchsorted(pairs // total, np.arange(size))
            rank = np.arange(len(pairs)) - firsts[pairs // total]
            last = rank == limit - 1
            least[pairs[last] // total] = scores[last]
            pairs, scores = pairs[rank < limit], scores[rank < limit]
        return pairs // total, self.ids[pairs % total], scores


def best_new_products(customers: DataFrame, products: DataFrame, bought: DataFrame, limit: int, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """(customer_id, product_id, score, rank): each customer's ``limit`` best products among those not bought.

    Tasks search a block of products at a time for the best of each customer, so pairs are never stored.
    """
    spark = customers.sparkSession
    known = customers.join(bought.groupBy(F.col("customer_id").alias("id")).agg(F.collect_list("product_id").alias("bought")), "id")

    def searched(ids: np.ndarray, features: np.ndarray) -> DataFrame:
        shared = spark.sparkContext.broadcast(Catalogue(ids, features))  # bounded by the block

        def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), CUSTOMERS_AT_ONCE):
                    part = batch[at:at + CUSTOMERS_AT_ONCE]
                    customer, product, score = shared.value.best(np.stack(part["features"].tolist()), part["bought"].tolist(), limit)
                    yield pd.DataFrame({"customer_id": part["id"].to_numpy()[customer], "product_id": product, "score": score})

        return known.mapInPandas(best, "customer_id long, product_id long, score double")

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"ids": [batch["id"].to_numpy(np.int64).tobytes()],
                                    "features": [np.stack(batch["features"].tolist()).astype(np.float32).tobytes()]})

    found, ids, features = None, np.zeros(0, np.int64), None
    for row in products.select("id", "features").mapInPandas(packed, "ids binary, features binary").toLocalIterator():
        more = np.frombuffer(bytes(row["ids"]), np.int64)
        values = np.frombuffer(bytes(row["features"]), np.float32).reshape(len(more), -1)
        ids, features = np.concatenate([ids, more]), values if features is None else np.concatenate([features, values])
        while len(ids) >= block:
            part = searched(ids[:block], features[:block])
            found, ids, features = part if found is None else found.unionByName(part), ids[block:], features[block:]
    if len(ids):
        part = searched(ids, features)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "customer_id long, product_id long, score double, rank int")
    order = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "product_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def with_popularity(customers: DataFrame, products: DataFrame, bought: DataFrame, weight: float) -> tuple[DataFrame, DataFrame]:
    """Factors whose inner products are ``weight`` times the taste plus the logarithm of a product's number of buyers."""
    buyers = bought.groupBy(F.col("product_id").alias("id")).agg(F.log(F.count(F.lit(1))).cast("float").alias("popularity"))
    weighted = F.transform("features", lambda x: (x * weight).cast("float"))  # so products without weight of taste differ by popularity only
    products = products.join(buyers, "id").select("id", F.concat(weighted, F.array("popularity")).alias("features"))
    return customers.select("id", F.concat("features", F.array(F.lit(1.0).cast("float"))).alias("features")), products


def split_latest(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each customer's lines before their latest order day, and the new products of that day; customers with one day count as earlier."""
    days = Window.partitionBy("customer_id")
    dated = fact.where("customer_id IS NOT NULL AND order_date IS NOT NULL").select("customer_id", "product_id", "order_id", "order_date")
    dated = dated.withColumn("latest", (F.col("order_date") == F.max("order_date").over(days)) & (F.min("order_date").over(days) < F.col("order_date")))
    earlier = dated.where(~F.col("latest"))
    return earlier, dated.where("latest").select("customer_id", "product_id").distinct().join(earlier, ["customer_id", "product_id"], "left_anti")


def foretold(fact: DataFrame, weights: Sequence[float] = TASTE_WEIGHTS, limit: int = PER_CUSTOMER) -> dict[float, int]:
    """How many of the customers' latest new products would have been recommended before, for each weight of taste."""
    earlier, latest = split_latest(fact)
    bought, latest = checkpointed(purchases(earlier)), checkpointed(latest)
    if bought.isEmpty():
        return dict.fromkeys(weights, 0)
    customers, products = taste_factors(bought)
    # nothing can be foretold of customers without a latest purchase
    customers = checkpointed(customers.join(latest.select(F.col("customer_id").alias("id")), "id", "left_semi"))
    return {w: best_new_products(*with_popularity(customers, products, bought, w), bought, limit).join(latest, ["customer_id", "product_id"]).count() for w in weights}


def recommend(fact: DataFrame, limit: int = PER_CUSTOMER) -> DataFrame:
    """The ``limit`` best products for each customer of ``fact``, by popularity and as much taste as helped to foretell purchases.

    Without purchases there are no rows.
    """
    bought = checkpointed(purchases(fact))
    if bought.isEmpty():
        return fact.sparkSession.createDataFrame([], "customer_id long, product_id long, score double, rank int")
    hits = foretold(fact, limit=limit)
    log.info("latest purchases foretold by weight of taste: %s", hits)
    return best_new_products(*with_popularity(*taste_factors(bought), bought, max(hits, key=hits.get)), bought, limit)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products that each customer has not bought yet, best first."""
    store = TableStore.for_source(spark, source_dir)
    store.replace(RetailModel(spark, source_dir).fact.select("customer_id", "product_id", "order_id", "order_date"), "purchase_lines")
    return recommend(store.read("purchase_lines"))
