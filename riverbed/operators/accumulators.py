"""User-defined aggregates that are combined before the shuffle.

The built-in aggregate functions are faster; this is for states they lack.
"""

from __future__ import annotations

import pickle
from typing import Any, Iterator, Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

STATE = "_state"


class Accumulator(Protocol):
    """An aggregate whose state can be built in parts, in any order.

    States must be small and must not grow with the number of rows.  Where most
    keys have few rows, a call of ``add`` for each costs more than the rows; an
    accumulator may also have ``states(rows, key_numbers)``, which gives the
    states of all keys among ``rows`` at once, in the order of their numbers from 0.
    """

    def create(self) -> Any: ...

    def add(self, state: Any, rows: pd.DataFrame) -> Any:
        """``state`` with more rows of its key; a new or the same object."""

    def merge(self, state: Any, other: Any) -> Any: ...

    def result(self, state: Any) -> tuple:
        """The values of the result columns."""


def accumulate(rows: DataFrame, keys: list[str], accumulator: Accumulator, result: str,
               keys_per_task: int = 50_000) -> DataFrame:
    """One row per ``keys`` with the ``result`` columns (a DDL list) that ``accumulator`` gives.

    A task keeps one state for each key it sees, sends them on when there are
    more than ``keys_per_task``, and the states of a key are merged one by one
    behind the shuffle.  Of a key with a third of all rows only as many states
    travel as there are tasks.  Null is a key value too.
    """
    key_fields = [rows.schema[k] for k in keys]
    states_schema = StructType([*key_fields, StructField(STATE, BinaryType())])
    result_fields = StructType.fromDDL(result).fields
    names = [*keys, *[f.name for f in result_fields]]

    def packed(states: dict) -> pd.DataFrame:
        return pd.DataFrame([(*key, pickle.dumps(state)) for key, state in states.items()], columns=[*keys, STATE])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states = {}
        for batch in batches:
            grouped = batch.groupby(keys, dropna=False, sort=False)
            if hasattr(accumulator, "states"):
                found = batch[keys].drop_duplicates().itertuples(index=False, name=None)
                for key, new in zip(found, accumulator.states(batch, grouped.ngroup().to_numpy())):
                    states[key] = accumulator.merge(states[key], new) if key in states else new
                if len(states) > keys_per_task:
                    yield packed(states)
                    states = {}
                continue
            for key, group in grouped:
                state = states[key] if key in states else accumulator.create()
                states[key] = accumulator.add(state, group)
            if len(states) > keys_per_task:
                yield packed(states)
                states = {}
        if states:
            yield packed(states)

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for *values, other in batch.itertuples(index=False, name=None):
                key = tuple(None if pd.isna(v) else v for v in values)
                if key != current:
                    if current is not None:
                        done.append((*current, *accumulator.result(state)))
                    current, state = key, accumulator.create()
                state = accumulator.merge(state, pickle.loads(other))
            yield pd.DataFrame(done, columns=names)
        if current is not None:
            yield pd.DataFrame([(*current, *accumulator.result(state))], columns=names)

    return (rows.mapInPandas(partial, states_schema).repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(merged, StructType([*key_fields, *result_fields])))


class RelativeQuantiles:
    """Quantiles of ``column`` that lie within a relative ``error`` of an exact one.

    Values are counted in buckets whose bounds grow by a fixed factor, with
    negative values mirrored.  Amounts from a hundredth to a billion need about
    1,300 buckets at an error of 1%.  Nulls do not count.
    """

    def __init__(self, column: str, quantiles: tuple[float, ...], error: float = 0.01):
        self.column, self.quantiles = column, quantiles
        self.log_factor = np.log((1 + error) / (1 - error))
        self.middle = 1 - error
        self.smallest = 1e-9         # anything nearer to zero counts as zero

    def create(self) -> dict[tuple[int, int], int]:
        return {}

    def add(self, state: dict, rows: pd.DataFrame) -> dict:
        return self.merge(state, self.states(rows, np.zeros(len(rows), int))[0]) if len(rows) else state

    def states(self, rows: pd.DataFrame, key_numbers: np.ndarray) -> list[dict]:
        found: list[dict] = [{} for _ in range(int(key_numbers.max(initial=-1)) + 1)]
        values = rows[self.column].to_numpy(np.float64, na_value=np.nan)
        known = ~np.isnan(values)
        values, numbers = values[known], key_numbers[known]
        signs = np.where(np.abs(values) < self.smallest, 0, np.sign(values)).astype(int)
        powers = np.ceil(np.log(np.maximum(np.abs(values), self.smallest)) / self.log_factor).astype(int)
        powers = np.where(signs == 0, 0, powers)
        for number, sign, power in zip(numbers.tolist(), signs.tolist(), powers.tolist()):
            state = found[number]
            state[sign, power] = state.get((sign, power), 0) + 1
        return found

    def merge(self, state: dict, other: dict) -> dict:
        for bucket, count in other.items():
            state[bucket] = state.get(bucket, 0) + count
        return state

    def result(self, state: dict) -> tuple:
        """The number of values, then each quantile (null without values)."""
        if not state:
            return (0, *[None] * len(self.quantiles))
        buckets = sorted(state, key=lambda b: (b[0], b[0] * b[1]))
        upto = np.cumsum([state[b] for b in buckets])
        ranks = np.maximum(np.ceil(np.array(self.quantiles) * upto[-1]), 1)
        found = [buckets[i] for i in np.searchsorted(upto, ranks)]
        return (int(upto[-1]), *[float(sign * np.exp(power * self.log_factor) * self.middle) for sign, power in found])
