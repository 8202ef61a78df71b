"""Compute the exact containment of a search pattern (needle) in a text span, using running sums over shingle hits.

A hit is a row recording that text `key` contains a `shingle` of `needle` at `position`. The needle is `length` shingles
long, of which `size` are distinct. `before` and `after` are the minimum numbers of shingles that precede and follow
that shingle in the needle. Every window partition covers a single text.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def filter_hits_in_matching_spans(df: DataFrame, threshold: float) -> DataFrame:
    """Keep the hits inside spans that start at a hit and whose needle containment meets `threshold`.

    The span length is the needle length divided by the threshold, which allows for insertions. Overlapping spans merge
    into one match, and `shared` is their maximum distinct shingle count. A hit is `in_place` if the match has room on
    both sides of it for most of the remaining needle. Other hits are incidental nearby phrases.
    """
    spans_df = _count_span_shingles(
        df.repartition("key").withColumn(
            "span", F.floor(F.col("length") / threshold + 1e-9)
        )
    )
    span_end = F.when(
        F.col("shared") / F.col("size") >= threshold, F.col("position") + F.col("span")
    )
    position_window = Window.partitionBy("key", "needle").orderBy("position")
    max_prev_end = F.max(span_end).over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "continues", F.coalesce(F.col("position") < max_prev_end, F.lit(False))
    )
    in_span_df = flagged_df.filter(F.col("continues") | span_end.isNotNull())
    matches_df = in_span_df.withColumn(
        "match", F.count_if(~F.col("continues")).over(position_window)
    )

    window = Window.partitionBy("key", "needle", "match")
    position = F.col("position")
    slack = F.expr("span - length")
    fits_before = position - F.min(position).over(window) + slack >= F.col("before")
    fits_after = F.max(position).over(window) - position + slack >= F.col("after")
    match_cols = F.max("shared").over(window).alias("shared"), (
        fits_before & fits_after
    ).alias("in_place")
    return matches_df.select("key", "needle", "position", "size", *match_cols)


def select_best_matches(df: DataFrame) -> DataFrame:
    """Return the `containment` of each (key, needle) that is the best match at one or more positions.

    Hits are ranked by `in_place`, then by matched minus missing shingles. A long needle therefore outranks its own
    excerpts, but not a shorter variant that is fully present.
    """
    scored_df = df.withColumn(
        "score", F.expr("struct(in_place, 2 * shared - size AS balance)")
    )
    best_df = scored_df.withColumn(
        "best", F.max("score").over(Window.partitionBy("key", "position"))
    ).filter("score = best")
    return best_df.groupBy("key", "needle").agg(
        F.max(F.col("shared") / F.col("size")).alias("containment")
    )


def _count_span_shingles(df: DataFrame) -> DataFrame:
    """Add `shared`, the number of distinct needle shingles in the span starting at each hit.

    A hit counts toward spans that cover it and start after the previous hit of the same shingle. Those start positions
    form an interval, so a sweep line adds 1 at the start of the interval and subtracts 1 after the hit's own position.
    """
    prev_position = F.lag("position").over(
        Window.partitionBy("key", "needle", "shingle").orderBy("position")
    )
    intervals_df = df.withColumn(
        "opens", F.greatest(prev_position, F.col("position") - F.col("span")) + 1
    )
    endpoints_expr = "stack(2, opens, 1, bigint(position), -1) AS (position, step)"
    events_df = intervals_df.selectExpr(
        "key", "needle", "length", "size", "span", "before", "after", endpoints_expr
    )
    sweep_window = Window.partitionBy("key", "needle").orderBy(
        "position", F.desc("step")
    )
    active_count = F.sum("step").over(
        sweep_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return events_df.withColumn("shared", active_count).filter("step < 0").drop("step")
