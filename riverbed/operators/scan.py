"""Ordered scans per key that stay parallel when one key is huge.

Running values in arrival order (previous row, running sum, running maximum,
row number, segment starts such as sessions or score runs) are sequential by
nature.  A window partitioned by the key would put a hot key, or the whole
stream when there is no key, into one task.  Instead:

1. Range-partition the rows by ``(key, order)`` and sort each partition, so a
   hot key is spread over many consecutive partitions.
2. Scan every partition in Arrow batches with pandas, carrying the running
   values of the current key from batch to batch.  Each partition also emits
   one summary row: its first key and the running values at its last row.
3. Checkpoint that result (it fixes the partition ids and cuts lineage).
4. Chain the summaries in partition order, one row per partition, to get the
   values carried into each partition's first key.  This table has at most one
   row per partition, so broadcasting it is bounded by construction.
5. Join the carries back by partition id and finish every row with columns.

The result equals a single sequential pass in ``(key, order)`` order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from riverbed.session import checkpoint_root

PID = "_scan_pid"
SUMMARY = "_scan_summary"
COUNT = "_scan_count"


@dataclass(frozen=True)
class Lag:
    """Previous row's value of ``src`` within the key (null on the first row)."""
    src: str
    out: str


@dataclass(frozen=True)
class RunningSum:
    """Running sum of ``src`` within the key, up to and including the row (nulls add 0)."""
    src: str
    out: str


@dataclass(frozen=True)
class RunningMax:
    """Running maximum of numeric ``src`` within the key, ignoring nulls.

    With ``inclusive=False`` the current row is left out (null on the first row).
    """
    src: str
    out: str
    inclusive: bool = True


@dataclass(frozen=True)
class LastNonNull:
    """Latest non-null value of ``src`` within the key, up to and including the row."""
    src: str
    out: str


@dataclass(frozen=True)
class RowNumber:
    """1, 2, 3, ... within the key in scan order."""
    out: str


@dataclass(frozen=True)
class Segment:
    """Segments of consecutive rows within a key.

    A segment starts at the key's first row and wherever ``rule`` holds between
    the previous and the current value of numeric ``test``:
    ``("gap", g)``: current - previous > g (sessions);
    ``("rise", None)``: current > previous (score runs).
    ``out`` is the value of numeric ``stamp`` at the segment's first row and
    ``start_flag`` (if given) marks the rows that start a segment.
    """
    test: str
    rule: tuple
    stamp: str
    out: str
    start_flag: str | None = None


@dataclass
class _Carry:
    key: tuple
    values: dict = field(default_factory=dict)


def _null_safe_equal(a: pd.Series, b: pd.Series) -> np.ndarray:
    return ((a == b) | (a.isna() & b.isna())).to_numpy()


def _keys_equal(left: tuple, right: tuple) -> bool:
    for x, y in zip(left, right):
        x_null = x is None or (isinstance(x, float) and np.isnan(x)) or x is pd.NaT
        y_null = y is None or (isinstance(y, float) and np.isnan(y)) or y is pd.NaT
        if x_null != y_null or (not x_null and x != y):
            return False
    return True


def _segment_new(rule: tuple, prev: pd.Series, cur: pd.Series) -> np.ndarray:
    kind, param = rule
    if kind == "gap":
        hit = (cur - prev) > param
    elif kind == "rise":
        hit = cur > prev
    else:
        raise ValueError(f"unknown segment rule {kind!r}")
    return hit.fillna(False).to_numpy(dtype=bool)


def _scan_frame(pdf: pd.DataFrame, keys: list[str], specs: list, carry: _Carry | None):
    """Scan one sorted batch; returns (frame with local outputs, carry after it)."""
    n = len(pdf)
    if n == 0:
        return pdf, carry
    same = np.ones(n, dtype=bool)
    for k in keys:
        same &= _null_safe_equal(pdf[k], pdf[k].shift(1))
    first_key = tuple(pdf[k].iloc[0] for k in keys)
    same[0] = carry is not None and _keys_equal(carry.key, first_key)
    gid = np.cumsum(~same)                       # 0 marks rows continuing the carry
    cont = gid == 0
    cv = carry.values if (carry is not None and same[0]) else {}
    grp = pd.Series(gid, index=pdf.index)

    count = grp.groupby(gid).cumcount().to_numpy() + 1
    count = count + np.where(cont, cv.get(COUNT, 0), 0)
    pdf[COUNT] = count.astype("int64")
    for spec in specs:
        if isinstance(spec, RowNumber):
            pdf[spec.out] = pdf[COUNT]
        elif isinstance(spec, Lag):
            lagged = pdf[spec.src].groupby(gid).shift(1)
            if cont[0]:
                lagged = lagged.astype(object)
                lagged.iloc[0] = cv.get(("last", spec.src))
            pdf[spec.out] = lagged
        elif isinstance(spec, LastNonNull):
            filled = pdf[spec.src].groupby(gid).ffill()
            prior = cv.get(("fill", spec.out))
            if cont[0] and prior is not None:
                filled = filled.astype(object)
                filled[cont & filled.isna().to_numpy()] = prior
            pdf[spec.out] = filled
        elif isinstance(spec, RunningSum):
            vals = pd.to_numeric(pdf[spec.src], errors="coerce").fillna(0)
            run = vals.groupby(gid).cumsum().to_numpy(dtype="float64")
            run = run + np.where(cont, cv.get(spec.out, 0.0) or 0.0, 0.0)
            pdf[spec.out] = run
        elif isinstance(spec, RunningMax):
            vals = pd.to_numeric(pdf[spec.src], errors="coerce").astype("float64")
            incl = vals.groupby(gid).cummax().groupby(gid).ffill().to_numpy()
            prior = cv.get(("max", spec.out))
            if prior is not None:
                incl = np.where(cont, np.fmax(incl, prior), incl)
            if spec.inclusive:
                pdf[spec.out] = incl
            else:
                before = pd.Series(incl).groupby(gid).shift(1).to_numpy()
                if cont[0]:
                    before[0] = np.nan if prior is None else prior
                pdf[spec.out] = before
            pdf["_max_" + spec.out] = incl
        elif isinstance(spec, Segment):
            test = pd.to_numeric(pdf[spec.test], errors="coerce").astype("float64")
            prev = test.groupby(gid).shift(1)
            if cont[0]:
                prev.iloc[0] = cv.get(("last", spec.test), np.nan)
            new = _segment_new(spec.rule, prev, test)
            first_of_group = np.r_[True, gid[1:] != gid[:-1]]
            new = new | (first_of_group & ~cont)
            stamp = pd.to_numeric(pdf[spec.stamp], errors="coerce").astype("float64")
            start = pd.Series(np.where(new, stamp, np.nan)).groupby(gid).ffill().to_numpy()
            seg_no = pd.Series(new.astype("int64")).groupby(gid).cumsum().to_numpy()
            if cont[0]:
                start = np.where(cont & (seg_no == 0), cv.get(("start", spec.out), np.nan), start)
                seg_no = seg_no + np.where(cont, cv.get(("seg", spec.out), 0), 0)
            pdf[spec.out] = start
            pdf["_seg_" + spec.out] = seg_no.astype("int64")
            pdf["_new_" + spec.out] = new
    last = pdf.iloc[-1]
    values = {COUNT: int(last[COUNT])}
    for spec in specs:
        if isinstance(spec, Lag):
            values[("last", spec.src)] = last[spec.src]
        elif isinstance(spec, LastNonNull):
            v = last[spec.out]
            values[("fill", spec.out)] = None if pd.isna(v) else v
        elif isinstance(spec, RunningSum):
            values[spec.out] = float(last[spec.out])
        elif isinstance(spec, RunningMax):
            v = last["_max_" + spec.out]
            values[("max", spec.out)] = None if pd.isna(v) else float(v)
        elif isinstance(spec, Segment):
            values[("last", spec.test)] = pd.to_numeric(pd.Series([last[spec.test]]), errors="coerce").iloc[0]
            values[("start", spec.out)] = last[spec.out]
            values[("seg", spec.out)] = int(last["_seg_" + spec.out])
    new_carry = _Carry(tuple(last[k] for k in keys), values)
    return pdf, new_carry


def _spec_fields(schema: T.StructType, specs: list) -> list[T.StructField]:
    out = [T.StructField(COUNT, T.LongType())]
    for spec in specs:
        if isinstance(spec, RowNumber):
            out.append(T.StructField(spec.out, T.LongType()))
        elif isinstance(spec, (Lag, LastNonNull)):
            out.append(T.StructField(spec.out, schema[spec.src].dataType))
        elif isinstance(spec, RunningSum):
            out.append(T.StructField(spec.out, T.DoubleType()))
        elif isinstance(spec, RunningMax):
            out.append(T.StructField(spec.out, T.DoubleType()))
            out.append(T.StructField("_max_" + spec.out, T.DoubleType()))
        elif isinstance(spec, Segment):
            out.append(T.StructField(spec.out, T.DoubleType()))
            out.append(T.StructField("_seg_" + spec.out, T.LongType()))
            out.append(T.StructField("_new_" + spec.out, T.BooleanType()))
    return out


def _first_fields(keys: list[str], schema: T.StructType, specs: list) -> list[T.StructField]:
    fields = [T.StructField("_first_" + k, schema[k].dataType) for k in keys]
    for spec in specs:
        if isinstance(spec, Segment):
            fields.append(T.StructField("_first_test_" + spec.out, T.DoubleType()))
    return fields


def keyed_scan(df: DataFrame, keys: list[str], order: list[str], specs: list,
               num_partitions: int | None = None) -> DataFrame:
    """Add running columns described by ``specs`` to ``df``.

    ``order`` must make the row order within a key total (add a unique
    tiebreak column).  Numeric inputs of sums, maxima and segments are read as
    doubles, so pass epoch milliseconds rather than timestamps.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(c).asc_nulls_first() for c in keys + order]
    ranged = df.repartitionByRange(parts, *sort_cols).sortWithinPartitions(*sort_cols)
    base_schema = ranged.schema
    local_fields = _spec_fields(base_schema, specs)
    first_fields = _first_fields(keys, base_schema, specs)
    out_schema = T.StructType(list(base_schema.fields) + local_fields + first_fields + [
        T.StructField(PID, T.IntegerType()), T.StructField(SUMMARY, T.BooleanType())])
    out_names = [f.name for f in out_schema.fields]

    def scan_partition(batches):
        from pyspark import TaskContext
        pid = TaskContext.get().partitionId()
        carry = None
        last_row = None
        first_info = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            pdf = pdf.reset_index(drop=True)
            if first_info is None:
                first_info = {"_first_" + k: pdf[k].iloc[0] for k in keys}
                for spec in specs:
                    if isinstance(spec, Segment):
                        first_info["_first_test_" + spec.out] = pd.to_numeric(
                            pd.Series([pdf[spec.test].iloc[0]]), errors="coerce").iloc[0]
            pdf, carry = _scan_frame(pdf, keys, specs, carry)
            for f in first_fields:
                pdf[f.name] = None
            pdf[PID] = pid
            pdf[SUMMARY] = False
            last_row = pdf.iloc[[-1]].copy()
            yield pdf[out_names]
        if last_row is not None:
            for name, value in first_info.items():
                last_row[name] = value
            last_row[SUMMARY] = True
            yield last_row[out_names]

    local = ranged.mapInPandas(scan_partition, out_schema).checkpoint(eager=True)

    carry_schema = _carry_schema(keys, base_schema, specs)
    summaries = local.where(F.col(SUMMARY)).select(*out_names)
    carries = (summaries.groupBy(F.lit(0).alias("_g"))
               .applyInPandas(_chain_function(keys, specs, carry_schema), carry_schema))
    rows = local.where(~F.col(SUMMARY)).join(F.broadcast(carries), PID, "left")
    return _finish(rows, keys, specs, base_schema)


def _carry_schema(keys, schema, specs) -> T.StructType:
    fields = [T.StructField(PID, T.IntegerType()), T.StructField("_c_has", T.BooleanType())]
    fields += [T.StructField("_c_key_" + k, schema[k].dataType) for k in keys]
    fields.append(T.StructField("_c_count", T.LongType()))
    for spec in specs:
        if isinstance(spec, Lag):
            fields.append(T.StructField("_c_lag_" + spec.out, schema[spec.src].dataType))
        elif isinstance(spec, LastNonNull):
            fields.append(T.StructField("_c_fill_" + spec.out, schema[spec.src].dataType))
        elif isinstance(spec, RunningSum):
            fields.append(T.StructField("_c_sum_" + spec.out, T.DoubleType()))
        elif isinstance(spec, RunningMax):
            fields.append(T.StructField("_c_max_" + spec.out, T.DoubleType()))
        elif isinstance(spec, Segment):
            fields.append(T.StructField("_c_merge_" + spec.out, T.BooleanType()))
            fields.append(T.StructField("_c_start_" + spec.out, T.DoubleType()))
            fields.append(T.StructField("_c_seg_" + spec.out, T.LongType()))
    return T.StructType(fields)


def _chain_function(keys, specs, carry_schema):
    names = [f.name for f in carry_schema.fields]

    def chain(summary: pd.DataFrame) -> pd.DataFrame:
        summary = summary.sort_values(PID).reset_index(drop=True)
        out = []
        carry = None      # state after the previous partition's last row
        for _, row in summary.iterrows():
            first_key = tuple(row["_first_" + k] for k in keys)
            last_key = tuple(row[k] for k in keys)
            applies = carry is not None and _keys_equal(carry["key"], first_key)
            rec = {PID: int(row[PID]), "_c_has": bool(applies)}
            for k, v in zip(keys, first_key):
                rec["_c_key_" + k] = v if applies else None
            rec["_c_count"] = carry["count"] if applies else None
            merged = {}
            for spec in specs:
                if isinstance(spec, Lag):
                    rec["_c_lag_" + spec.out] = carry[("last", spec.src)] if applies else None
                elif isinstance(spec, LastNonNull):
                    rec["_c_fill_" + spec.out] = carry[("fill", spec.out)] if applies else None
                elif isinstance(spec, RunningSum):
                    rec["_c_sum_" + spec.out] = carry[spec.out] if applies else None
                elif isinstance(spec, RunningMax):
                    rec["_c_max_" + spec.out] = carry[("max", spec.out)] if applies else None
                elif isinstance(spec, Segment):
                    m = False
                    if applies:
                        prev = pd.Series([carry[("last", spec.test)]], dtype="float64")
                        cur = pd.Series([row["_first_test_" + spec.out]], dtype="float64")
                        m = not bool(_segment_new(spec.rule, prev, cur)[0])
                    merged[spec.out] = m
                    rec["_c_merge_" + spec.out] = m if applies else None
                    rec["_c_start_" + spec.out] = carry[("start", spec.out)] if applies else None
                    rec["_c_seg_" + spec.out] = carry[("seg", spec.out)] if applies else None
            out.append(rec)
            # State after this partition: its last key's values, extended by the
            # incoming carry when the whole partition continued that key.
            whole = applies and _keys_equal(first_key, last_key)
            state = {"key": last_key,
                     "count": int(row[COUNT]) + (carry["count"] if whole else 0)}
            for spec in specs:
                if isinstance(spec, Lag):
                    state[("last", spec.src)] = row[spec.src]
                elif isinstance(spec, LastNonNull):
                    v = row[spec.out]
                    v = None if pd.isna(v) else v
                    state[("fill", spec.out)] = v if v is not None else (
                        carry[("fill", spec.out)] if whole else None)
                elif isinstance(spec, RunningSum):
                    state[spec.out] = float(row[spec.out]) + (carry[spec.out] if whole else 0.0)
                elif isinstance(spec, RunningMax):
                    local_max = row["_max_" + spec.out]
                    local_max = None if pd.isna(local_max) else float(local_max)
                    prior = carry[("max", spec.out)] if whole else None
                    vals = [v for v in (local_max, prior) if v is not None]
                    state[("max", spec.out)] = max(vals) if vals else None
                elif isinstance(spec, Segment):
                    state[("last", spec.test)] = pd.to_numeric(pd.Series([row[spec.test]]), errors="coerce").iloc[0]
                    seg = int(row["_seg_" + spec.out])
                    if whole and merged[spec.out] and seg == 1:
                        state[("start", spec.out)] = carry[("start", spec.out)]
                    else:
                        state[("start", spec.out)] = row[spec.out]
                    state[("seg", spec.out)] = seg - (1 if whole and merged[spec.out] else 0) + (
                        carry[("seg", spec.out)] if whole else 0)
            carry = state
        frame = pd.DataFrame(out, columns=names)
        return frame

    return chain


def _finish(rows: DataFrame, keys, specs, base_schema) -> DataFrame:
    cont = F.coalesce(F.col("_c_has"), F.lit(False))
    for k in keys:
        cont = cont & F.col(k).eqNullSafe(F.col("_c_key_" + k))
    first_row = F.col(COUNT) == 1
    cols = {}
    for spec in specs:
        if isinstance(spec, RowNumber):
            cols[spec.out] = F.when(cont, F.col(COUNT) + F.col("_c_count")).otherwise(F.col(COUNT))
        elif isinstance(spec, Lag):
            cols[spec.out] = F.when(cont & first_row, F.col("_c_lag_" + spec.out)).otherwise(F.col(spec.out))
        elif isinstance(spec, LastNonNull):
            cols[spec.out] = F.when(cont & F.col(spec.out).isNull(), F.col("_c_fill_" + spec.out)).otherwise(F.col(spec.out))
        elif isinstance(spec, RunningSum):
            cols[spec.out] = F.when(cont, F.col(spec.out) + F.coalesce(F.col("_c_sum_" + spec.out), F.lit(0.0))).otherwise(F.col(spec.out))
        elif isinstance(spec, RunningMax):
            prior = F.col("_c_max_" + spec.out)
            cols[spec.out] = F.when(cont, F.greatest(F.col(spec.out), prior) if spec.inclusive
                                    else F.greatest(F.col(spec.out), prior)).otherwise(F.col(spec.out))
        elif isinstance(spec, Segment):
            merged = cont & F.coalesce(F.col("_c_merge_" + spec.out), F.lit(False))
            in_first = F.col("_seg_" + spec.out) == 1
            cols[spec.out] = F.when(merged & in_first, F.col("_c_start_" + spec.out)).otherwise(F.col(spec.out))
            if spec.start_flag:
                cols[spec.start_flag] = F.when(merged & first_row, F.lit(False)).otherwise(F.col("_new_" + spec.out))
    keep = [f.name for f in base_schema.fields]
    return rows.select(*keep, *[c.alias(n) for n, c in cols.items()])
