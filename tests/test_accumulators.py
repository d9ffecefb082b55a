"""User-defined aggregates: whole results from states built in parts."""

import math
import os

import numpy as np
import pandas as pd

from compare import duck_connection
from riverbed.operators.accumulators import RelativeQuantiles, accumulate
from riverbed.plans.order_totals import product_hourly_amount_spread
from riverbed.plans.sql_common import ORDERS_CTE


def test_hot_and_null_keys_and_early_flushes(spark):
    class CountAndSum:
        def create(self):
            return 0, 0

        def add(self, state, rows):
            return state[0] + len(rows), state[1] + int(rows["v"].sum())

        def merge(self, state, other):
            return state[0] + other[0], state[1] + other[1]

        def result(self, state):
            return state

    rows = [("hot", 1, v) for v in range(500)] + [(None, None, 5), (None, 2, 6), (None, None, 7)] + [
        (f"k{v % 40}", 3, v) for v in range(80)]
    table = spark.createDataFrame(rows, "k string, n int, v long").repartition(6)
    got = {(r.k, r.n): (r.rows, r.total)
           for r in accumulate(table, ["k", "n"], CountAndSum(), "rows long, total long", keys_per_task=3).collect()}
    want = {}
    for k, n, v in rows:
        count, total = want.get((k, n), (0, 0))
        want[k, n] = (count + 1, total + v)
    assert got == want
    assert accumulate(table.limit(0), ["k"], CountAndSum(), "rows long, total long").count() == 0


def test_quantiles_of_mixed_signs(spark):
    values = [-1000.0, -3.0, -0.5, 0.0, None, 0.25, 7.0, 1e9]
    table = spark.createDataFrame([("a", v) for v in values] + [("b", None)], "k string, v double")
    quantiles = tuple(i / 7 for i in range(1, 8))
    schema = "n long, " + ", ".join(f"q{i} double" for i in range(7))
    got = {r.k: r[1:] for r in accumulate(table, ["k"], RelativeQuantiles("v", quantiles), schema).collect()}
    assert got["b"] == (0, *[None] * 7) and got["a"][0] == 7
    for found, exact in zip(got["a"][1:], sorted(v for v in values if v is not None)):
        assert abs(found - exact) <= 0.0100001 * abs(exact)


def test_amounts_within_one_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = {(r.commodity_id, r.hour): r[2:] for r in product_hourly_amount_spread(spark, base).collect()}
    exact = duck_connection(base).execute(
        f"WITH {ORDERS_CTE} SELECT commodity_id, date_trunc('hour', kafka_ts), list(amount_d ORDER BY amount_d) "
        "FROM priced GROUP BY ALL").fetchall()
    assert len(got) == len(exact)
    for product, hour, amounts in exact:
        orders, *found = got[product, hour.replace(tzinfo=None)]
        assert orders == len(amounts)
        for q, value in zip((0.5, 0.95, 0.99), found):
            want = amounts[max(math.ceil(q * len(amounts)), 1) - 1]
            assert abs(value - want) <= 0.0100001 * abs(want)


def test_quantile_states_of_many_keys_at_once():
    spread = RelativeQuantiles("v", (0.5,))
    rows = pd.DataFrame({"v": [1.0, 2.0, None, -3.0, 0.0, 2.0]})
    states = spread.states(rows, np.array([0, 1, 2, 0, 1, 1]))
    assert [sum(state.values()) for state in states] == [2, 3, 0]
    assert states[1] == spread.add({}, rows.iloc[[1, 4, 5]])
