"""Restated revenue against one build of the fact for each month's closing moment."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from comparison import data_root, duck
from starling.plans.model import landed_before_sql
from starling.plans.restatement import revenue_restatement_by_month


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_revenue_equals_one_fact_for_each_closing(spark, tables):
    folder = os.path.join(data_root(), tables)
    con, lines = duck(folder), "SELECT order_month, order_item_id, coalesce(total_price, 0) FROM fact_order_items WHERE order_month IS NOT NULL"
    current, closing = defaultdict(dict), defaultdict(dict)
    for month, line, total in con.execute(landed_before_sql(None) + lines).fetchall():
        current[month][line] = total
    dates = con.execute("SELECT DISTINCT substr(order_date, 1, 7) FROM raw_orders WHERE order_date IS NOT NULL").fetchall()
    for (month,) in dates:
        year, number = map(int, month.split("-"))
        closed = dt.datetime(year + number // 12, number % 12 + 1, 6)
        for _, line, total in con.execute(f"{landed_before_sql(closed)} {lines} AND order_month = '{month}'").fetchall():
            closing[month][line] = total
    expected = []
    for month in sorted({*current, *closing}):
        then, now = closing[month], current[month]
        expected.append((month, sum(then.values()), sum(now[x] for x in now.keys() - then), sum(then[x] for x in then.keys() - now),
                         sum(now[x] - then[x] for x in now.keys() & then), sum(now.values())))
    found = sorted(map(tuple, revenue_restatement_by_month(spark, folder).collect()))
    assert found == [(month, *map(Decimal, sums)) for month, *sums in expected]
    assert all(r[1] + r[2] - r[3] + r[4] == r[5] for r in found) and sum(r[1] for r in found) > 0
