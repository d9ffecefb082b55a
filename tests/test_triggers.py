"""Count-or-timeout windows in pieces of any size fire as a pass over their rows does."""

import pandas as pd
from hypothesis import given, settings, strategies as st

from riverbed.operators.triggers import count_or_timeout_firings, count_or_timeout_partitions

WINDOW = 100


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.tuples(st.sampled_from("ab"), st.sampled_from([0, 100])),
                       st.lists(st.integers(0, WINDOW - 1), min_size=1, max_size=30), min_size=1),
       st.integers(1, 5), st.integers(0, 60), st.integers(1, 9))
def test_firings_match_a_pass_over_rows(windows, size, interval, piece):
    rows, want = [], []
    for (key, ws), offsets in sorted(windows.items()):
        times = sorted(ws + offset for offset in offsets)
        rows += [(key, ws, t, i) for i, t in enumerate(times)]
        want += [(key, ws, *firing) for firing in
                 count_or_timeout_firings(pd.DataFrame({"t": times}), size, interval, ws + WINDOW)]
    table = pd.DataFrame(rows, columns=["key", "ws", "t", "seq"])
    batches = (table.iloc[i:i + piece].reset_index(drop=True) for i in range(0, len(table), piece))
    got = [tuple(r) for out in count_or_timeout_partitions(size, interval, WINDOW)(batches)
           for r in out.itertuples(index=False)]
    assert got == want


def test_a_busy_window_with_few_firings():
    table = pd.DataFrame({"key": "a", "ws": 0, "t": range(1_000_000), "seq": 0})
    out = pd.concat(count_or_timeout_partitions(400_000, 10_000_000, 2_000_000)(iter([table])))
    assert out[["fire_kind", "rows"]].values.tolist() == [["count", 400_000], ["count", 800_000], ["end", 1_000_000]]
