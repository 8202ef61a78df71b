"""Small, incrementally maintained rollup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.functions.columns import sum_columns
from reviewtide.operators.reports import (
    RATING_TOTALS,
    monthly_rating_totals,
    format_rating_totals,
)
from reviewtide.operators.sketches import link_sketches, post_reach
from reviewtide.sources.tables import Table


class RatingRollup:
    """Monthly rating rollup. Stores sums and counts, so late-arriving reviews merge exactly into their own month."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "category string, month date, star_sum decimal(38, 0), star_cnt long, review_cnt long, last_batch int"
        self.table = Table(spark, folder, schema)

    def merge(self, batch_id: int, reviews: DataFrame, products: DataFrame) -> bool:
        """Merge a batch of new reviews, in any batch order. Return False without writing if it was already merged."""
        if self.table.has_batch(batch_id):
            return False
        batch_totals = monthly_rating_totals(reviews, products).withColumn(
            "last_batch", F.lit(batch_id)
        )
        merged = (
            self.table.read()
            .unionByName(batch_totals)
            .groupBy("category", "month")
            .agg(*sum_columns(*RATING_TOTALS), F.max("last_batch").alias("last_batch"))
        )
        self.table.replace(merged, batch_id)
        return True

    def trend(self) -> DataFrame:
        """Return the `rating_trend` rows, each with the highest batch id that contributed to it."""
        return format_rating_totals(self.table.read(), "last_batch")


class ReachRollup:
    """Stores one HyperLogLog sketch of distinct links per category and week."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(
            spark, folder, "category string, week_start date, sketch binary"
        )

    def merge(self, responses: DataFrame, targets: DataFrame) -> None:
        """Merge responses into the sketches. This is idempotent, because sketches ignore duplicate links."""
        sketches = self.table.read().unionByName(link_sketches(responses, targets))
        self.table.replace(
            sketches.groupBy("category", "week_start").agg(
                F.hll_union_agg("sketch").alias("sketch")
            )
        )

    def reach(self) -> DataFrame:
        """Estimate the weekly and cumulative distinct post counts per category."""
        return post_reach(self.table.read())
