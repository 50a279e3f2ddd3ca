"""Recommendations for made-up customers who each like one of several groups of products."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.plans import recommendations

FACT = "customer_id long, product_id long, order_id long, order_date date"


@pytest.fixture(scope="module")
def fact(spark):
    draw, rows = random.Random(4), []
    for customer in range(300):
        for order in range(4):
            for _ in range(3):
                group = customer % 5 if draw.random() < 0.9 else draw.randrange(5)
                rows.append((10**10 + customer, 3 * 10**9 + group * 100 + draw.randrange(30), customer * 10 + order, dt.date(2023, 1, 1 + order)))
    return spark.createDataFrame([*rows, (None, 3 * 10**9, 1, None), (10**10, None, 2, None)], FACT).cache()


def test_taste_foretells_more_purchases_than_popularity(fact):
    hits = recommendations.foretold(fact)
    assert max(hits.values()) > 2 * hits[0.0] > 0


def test_customers_get_new_products_of_their_taste(spark, fact):
    found = recommendations.recommend(fact, limit=5)
    assert found.groupBy("customer_id").agg(F.collect_set("rank").alias("r")).where("size(r) = 5").count() == 300
    assert found.join(fact, ["customer_id", "product_id"]).count() == 0
    own = found.where("(product_id - 3000000000) div 100 = (customer_id - 10000000000) % 5").count()
    assert own > 0.8 * found.count()
    assert recommendations.recommend(fact.limit(0)).count() == 0


def test_blocks_of_products_give_the_same_as_all_at_once(spark, fact):
    bought = recommendations.purchases(fact)
    customers, products = recommendations.taste_factors(bought)
    whole, parts = (sorted((r["customer_id"], r["rank"], r["product_id"]) for r in recommendations.best_new_products(customers, products, bought, 4, block).collect())
                    for block in (1000, 40))
    assert sum(a != b for a, b in zip(whole, parts)) < 0.01 * len(whole) and len(whole) == len(parts)


def test_search_finds_the_best_and_skips_weak_regions():
    draw = np.random.default_rng(3)
    ids, features = draw.permutation(4000) * 7, draw.normal(size=(4000, 3)).astype(np.float32)
    features[:, 2] = np.floor(draw.random(4000) * 200)  # with equal scores once taste is left out
    for taste in (1.0, 0.0):
        part = (features * [taste, taste, 1]).astype(np.float32)
        customers = np.c_[draw.normal(size=(20, 2)), np.ones(20)].astype(np.float32)
        bought = [ids[np.argsort(-part[:, 2])[:n]] for n in range(20)]
        catalogue = recommendations.Catalogue(ids, part, 100)
        weakest = catalogue.high[2].argmin()
        catalogue.features[weakest] = None  # must not be read
        found = {}
        for customer, product, _ in zip(*catalogue.best(customers, bought, 6)):
            found.setdefault(int(customer), []).append(int(product))
        for i, (scores, own) in enumerate(zip(customers @ part.T, bought)):
            order = [int(ids[j]) for j in np.lexsort((ids, -scores)) if ids[j] not in own]
            assert found[i] == order[:6]
