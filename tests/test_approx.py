"""Approximate answers stay within their stated error of the exact ones."""

import math
import os

from compare import duck_connection
from riverbed.plans import apps, order_totals
from riverbed.plans.sql_common import APP_CTE, ORDERS_CTE, local_day


def _base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_buyers_within_five_percent(spark, data_root):
    base = _base(data_root)
    got = {r["commodity_id"]: (r["orders"], r["approx_buyers"])
           for r in order_totals.product_distinct_buyers_approx(spark, base).collect()}
    exact = duck_connection(base).execute(
        f"WITH {ORDERS_CTE} SELECT commodity_id, count(*), count(DISTINCT usercode) FROM orders GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for cid, n, d in exact:
        assert got[cid][0] == n
        assert abs(got[cid][1] - d) <= 0.05 * d


def test_daily_devices_within_five_percent(spark, data_root):
    base = _base(data_root)
    got = {(r["app_key"], r["day"]): (r["messages"], r["approx_users"])
           for r in apps.app_distinct_users_approx(spark, base).collect()}
    exact = duck_connection(base).execute(
        f"WITH {APP_CTE} SELECT app_key, {local_day('ts_ms')}, count(*), count(DISTINCT uid) FROM apps "
        "WHERE app_key IS NOT NULL GROUP BY ALL").fetchall()
    assert len(got) == len(exact)
    for key, day, n, d in exact:
        assert got[(key, day)][0] == n
        assert abs(got[(key, day)][1] - d) <= 0.05 * d


def test_quantiles_between_neighbouring_ranks(spark, data_root):
    base = _base(data_root)
    got = {r["commodity_id"]: r for r in order_totals.product_amount_quantiles_approx(spark, base).collect()}
    amounts = duck_connection(base).execute(
        f"WITH {ORDERS_CTE} SELECT commodity_id, list(amount_d ORDER BY amount_d) FROM priced GROUP BY 1").fetchall()
    assert len(got) == len(amounts)

    def kth(values, q):
        k = min(max(math.ceil(q * len(values)), 1), len(values))
        return values[k - 1]

    for cid, values in amounts:
        r = got[cid]
        assert r["orders"] == len(values)
        assert kth(values, 0.49) <= r["p50"] <= kth(values, 0.51)
        assert kth(values, 0.94) <= r["p95"] <= kth(values, 0.96)
