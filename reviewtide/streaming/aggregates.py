"""Streaming aggregations maintained in Spark's state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.defaults import NEGATIVE, POSITIVE
from reviewtide.functions.calendar import day_of
from reviewtide.functions.measures import label_count
from reviewtide.operators.collection import fetch_runs, fetch_slots
from reviewtide.operators.deliveries import latest_versions
from reviewtide.operators.joins import with_product
from reviewtide.operators.reports import weekly_totals
from reviewtide.streaming.job import AggregateJob


class WeeklyCollection(AggregateJob):
    """Computes weekly counts of collected and pending reviews, and their average rating."""

    schema = "week string, collected bigint, pending bigint, avg_star double"
    keys = ("week",)

    def transform(self, reviews: DataFrame) -> DataFrame:
        return weekly_totals(reviews)


class BrandSentiment(AggregateJob):
    """Counts labelled reviews per brand over four-week sliding windows of collection time, starting every Monday."""

    schema = (
        "brand string, window_start date, review_cnt bigint, positive_cnt bigint, negative_cnt bigint, "
        "negative_share double"
    )
    keys = ("brand", "window_start")

    def __init__(self, spark: SparkSession, folder: str, products: DataFrame):
        super().__init__(spark, folder)
        self.products = products

    def transform(self, reviews: DataFrame) -> DataFrame:
        labelled = reviews.filter("sentiment IS NOT NULL").select(
            "product_id", "sentiment", "collected_at"
        )
        # Windows align to the epoch (1970-01-01, a Thursday), so offset by four days to start on Monday.
        sliding_window = F.window(
            "collected_at", "28 days", "7 days", startTime="4 days"
        )
        return (
            with_product(labelled, self.products, "brand")
            .groupBy("brand", sliding_window)
            .agg(
                F.count("*").alias("review_cnt"),
                label_count(POSITIVE),
                label_count(NEGATIVE),
            )
            .withColumn("window_start", day_of("window.start"))
            .withColumn("negative_share", F.expr("negative_cnt / review_cnt"))
        )


class ReviewVersions(AggregateJob):
    """Tracks the latest version of each review across duplicate and out-of-order deliveries."""

    schema = (
        "review_id string, delivery_id bigint, received_at timestamp_ntz, product_id string, review_text string, "
        "star_rating bigint, helpful_cnt bigint, first_received timestamp_ntz, versions bigint"
    )
    keys = ("review_id",)

    def transform(self, deliveries: DataFrame) -> DataFrame:
        return latest_versions(deliveries)


class FetchHealth(AggregateJob):
    """Tracks collection runs per search query, with counts of failed and empty pages.

    Without a watermark, a session window would emit every historical run after each batch. Instead, state is kept per
    30-minute slot and sessionized on read, so a late response can merge two runs by filling the gap between them.
    """

    schema = (
        "search_query string, slot bigint, run_start timestamp_ntz, run_end timestamp_ntz, page_cnt bigint, "
        "failed_cnt bigint, empty_cnt bigint, item_cnt bigint"
    )
    keys = ("search_query", "slot")

    def transform(self, responses: DataFrame) -> DataFrame:
        return fetch_slots(responses)

    def result(self) -> DataFrame:
        return fetch_runs(super().result())
