"""Models against held-out outcomes and naive baselines on the sf0.01 tables."""

import datetime as dt
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from comparison import data_root
from starling.plans import models
from starling.plans.model import RetailModel


@pytest.fixture(scope="module")
def fact(spark):
    return RetailModel(spark, os.path.join(data_root(), "sf0.01")).fact


def test_propensity_ranks_held_out_repeaters_better_than_chance(fact):
    as_of = models.latest_order_date(fact)
    train = models.propensity_training_set(fact, as_of - dt.timedelta(days=180), 90)
    held_out = models.propensity_training_set(fact, as_of - dt.timedelta(days=90), 90)
    model = models.fit_detached(models.propensity_pipeline(), train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(held_out))
    assert auc > 0.6


def test_propensity_scores_every_buyer(fact):
    scored = models.repeat_propensity(fact)
    stats = scored.agg(F.count(F.lit(1)), F.min("probability"), F.max("probability")).first()
    assert stats[0] == fact.where("order_date IS NOT NULL").select("customer_id").distinct().count()
    assert 0.0 <= stats[1] <= stats[2] <= 1.0


def test_segments_cover_every_buyer(fact):
    seg = models.segment_customers(fact, k=4)
    assert seg.select("segment").distinct().count() == 4
    assert seg.count() == fact.where("order_date IS NOT NULL").select("customer_id").distinct().count()
    spend = [r[1] for r in seg.groupBy("segment").agg(F.avg("monetary")).orderBy("segment").collect()]
    assert spend == sorted(spend)


def test_forecast_is_the_trailing_mean_of_all_units(fact):
    last = fact.agg(F.max("order_date")).first()[0]
    cut = last - dt.timedelta(days=28)
    units = {}
    for r in fact.where(F.col("order_date") <= F.lit(cut)).select("product_id", "order_date", "qty").collect():
        recent = r["order_date"] > cut - dt.timedelta(days=13 * 7)
        units[r["product_id"]] = units.get(r["product_id"], 0) + (r["qty"] if recent else 0)
    forecast = models.forecast_demand(fact, 28, as_of=cut).collect()
    assert len(forecast) == len(units) * 28
    assert all(abs(r["units_forecast"] - units[r["product_id"]] / 91) < 1e-9 for r in forecast)
