"""Report cards: each student's results by subject and the rank among all students."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riverbed.operators.scan import RunningSum, keyed_scan
from riverbed.session import new_run_dir
from riverbed.sources.tables import read_table


def with_exact_average(rows: DataFrame, total: str, count: str) -> DataFrame:
    """Add ``whole`` and ``part``, which order rows as the exact quotients ``total / count`` do.

    ``part`` holds 18 decimals of the quotient's fraction.  Two different
    quotients with counts up to a billion differ by more than that.
    """
    rest = F.pmod(F.col(total), F.col(count))
    return rows.withColumns({"_rest": rest}).withColumns({
        "whole": F.expr(f"({total} - _rest) div {count}"),
        "part": F.expr(f"(cast(_rest as decimal(19,0)) * cast(1000000000000000000 as decimal(19,0))) div {count}"),
    }).drop("_rest")


def student_report_cards(spark: SparkSession, base: str) -> DataFrame:
    """Per student and subject: results, first, last, best and average score, and the rank by exact average.

    A resent result counts once, by its first row.  Subjects are compared in
    lower case without surrounding spaces.  Ranks count students by average
    first, so that neither a subject nor an average with many students meets
    in one task.
    """
    sent = read_table(spark, base, "score_feed").groupBy("id").agg(
        F.min_by(F.struct("seq", "name", "subject", "score"), "seq").alias("r")).select("r.*")
    results = sent.withColumn("subject", F.lower(F.trim("subject"))).where("score is not null and subject <> ''")
    cards = with_exact_average(results.groupBy("name", "subject").agg(
        F.count("*").alias("results"), F.min_by("score", "seq").alias("first_score"),
        F.max_by("score", "seq").alias("last_score"), F.max("score").alias("best_score"),
        F.sum("score").alias("total")), "total", "results")
    path = f"{new_run_dir(spark, 'report-cards')}/cards"
    cards.withColumns({"whole": -F.col("whole"), "part": -F.col("part")}).write.parquet(path)
    cards = spark.read.parquet(path)
    average = ["subject", "whole", "part"]
    students = cards.groupBy(*average).agg(F.count("*").alias("equal"))
    ranks = keyed_scan(students, ["subject"], ["whole", "part"], [RunningSum("equal", "upto")]).select(
        *average, (1 + F.col("upto") - F.col("equal")).cast("bigint").alias("rank"))
    return cards.join(ranks, average).select(
        "name", "subject", "results", "first_score", "last_score", "best_score",
        (F.col("total") / F.col("results")).alias("average_score"), "rank")


STUDENT_REPORT_CARDS_SQL = """
WITH r AS (
  SELECT seq, name, lower(trim(subject, ' ')) AS subject, score FROM score_feed
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
),
c AS (
  SELECT name, subject, count(*) AS results, arg_min(score, seq) AS first_score, arg_max(score, seq) AS last_score,
         max(score) AS best_score, sum(score) AS total
  FROM r WHERE score IS NOT NULL AND subject <> '' GROUP BY name, subject
)
SELECT name, subject, results, first_score, last_score, best_score, total / results AS average_score,
       1 + (SELECT count(*) FROM c o WHERE o.subject = c.subject AND o.total * c.results > c.total * o.results) AS rank
FROM c
"""
