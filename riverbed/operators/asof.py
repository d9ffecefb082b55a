"""Which version of a changing dimension was in force at given instants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def versions_at(asked: DataFrame, versions: DataFrame, key: str, at: str, updated: str) -> DataFrame:
    """For every distinct (``key``, ``at``) of ``asked``: the latest version updated at or before ``at``.

    Questions and versions of a key are merged into one timeline and read in
    order once, so the cost does not grow with the versions an event could meet.
    Round the instants (to reload times, for example) before asking: a busy key
    then has few of them.  Returns ``key``, ``at`` and ``version``, a struct of
    the other columns of ``versions`` that is null where no version holds yet.
    """
    columns = [c for c in versions.columns if c not in (key, updated)]
    known = versions.where(F.col(key).isNotNull()).select(
        key, F.col(updated).alias(at), F.lit(False).alias("_asked"), F.struct(*columns).alias("_version"))
    questions = asked.where(F.col(key).isNotNull()).select(key, at).distinct().withColumn("_asked", F.lit(True))
    timeline = known.unionByName(questions, allowMissingColumns=True)
    # a version counts from its own instant on
    so_far = Window.partitionBy(key).orderBy(at, "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = timeline.withColumn("version", F.last("_version", ignorenulls=True).over(so_far))
    return found.where("_asked").select(key, at, "version")
