"""The ordered scan equals one sequential pass, however rows fall into partitions."""

import math

import pandas as pd
from hypothesis import given, settings, strategies as st

from riverbed.operators.scan import (Lag, LastNonNull, RowNumber, RunningMax, RunningSum, Segment,
                                     keyed_scan)

SCHEMA = "k string, t long, v long"
SPECS = [Lag("v", "lag_v"), RunningSum("v", "sum_v"), RunningMax("v", "max_v"),
         RunningMax("v", "max_before", inclusive=False), RowNumber("rn"), LastNonNull("v", "fill_v"),
         Segment("t", ("gap", 3), "t", "sess", start_flag="sess_new"),
         Segment("v", ("rise", None), "t", "run", start_flag="run_new")]


def brute_force(rows):
    df = pd.DataFrame(rows, columns=["k", "t", "v"]).sort_values(["k", "t"], na_position="first")
    out = {}
    for _, g in df.groupby("k", dropna=False, sort=False):
        prev_v = None
        total, best, fill, sess, run, prev_t = 0.0, None, None, None, None, None
        for i, (k, t, v) in enumerate(g[["k", "t", "v"]].itertuples(index=False)):
            v = None if v is None or (isinstance(v, float) and math.isnan(v)) else int(v)
            rec = {"lag_v": prev_v, "max_before": best}
            total += v or 0
            if v is not None:
                best = v if best is None else max(best, v)
                fill = v
            sess_new = i == 0 or t - prev_t > 3
            sess = t if sess_new else sess
            run_new = i == 0 or (v is not None and prev_v is not None and v > prev_v)
            run = t if run_new else run
            rec.update(sum_v=total, max_v=best, rn=i + 1, fill_v=fill, sess=sess, sess_new=sess_new,
                       run=run, run_new=run_new)
            out[(k, t)] = rec
            prev_v, prev_t = v, t
    return out


def check(spark, rows, partitions):
    df = spark.createDataFrame(rows, SCHEMA)
    got = keyed_scan(df, ["k"], ["t"], SPECS, num_partitions=partitions).collect()
    want = brute_force(rows)
    assert len(got) == len(rows)
    for r in got:
        exp = want[(r["k"], r["t"])]
        for name, value in exp.items():
            actual = r[name]
            if value is None:
                assert actual is None, (name, r, exp)
            else:
                assert actual is not None and float(actual) == float(value), (name, r, exp)


row_lists = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 40),
              st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=8, deadline=None)
@given(row_lists, st.integers(1, 6))
def test_scan_matches_sequential_pass(spark, rows, partitions):
    check(spark, rows, partitions)


def test_hot_key_spread_over_partitions(spark):
    # Two thirds of the rows share one key; it spans several range partitions.
    rows = [("hot", t, (t * 7) % 11 - 5) for t in range(400)]
    rows += [(f"k{i % 9}", 1000 + i, i % 4) for i in range(200)]
    check(spark, rows, 8)
