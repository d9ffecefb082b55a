"""Every job with expected-result SQL returns exactly the rows of that SQL."""

import importlib
import os
import pkgutil

import pytest

import riverbed.plans as plans
from compare import compare, duck_connection
from riverbed.plans import order_pipelines, order_totals


def _pairs():
    pairs = []
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"riverbed.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and isinstance(getattr(module, attr), str):
                fn = getattr(module, attr[:-4].lower(), None)
                if callable(fn):
                    pairs.append(pytest.param(fn, getattr(module, attr), id=attr[:-4].lower()))
    pairs.append(pytest.param(order_pipelines.live_product_totals, order_totals.LIVE_PRODUCT_TOTALS_SQL,
                              id="live_product_totals_stream"))
    return pairs


PAIRS = _pairs()


@pytest.mark.parametrize("job, sql", PAIRS)
def test_matches_sql_sf001(spark, data_root, job, sql):
    base = os.path.join(data_root, "sf0.01")
    problem = compare(job(spark, base), duck_connection(base), sql)
    assert not problem, problem


@pytest.mark.parametrize("job, sql", PAIRS)
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    base = os.path.join(data_root, "odd")
    if not os.path.isdir(base):
        pytest.skip("no odd-rows folder")
    problem = compare(job(spark, base), duck_connection(base), sql)
    assert not problem, problem
