"""Streaming complaint monitoring: individual alerts, issue spikes and top complaint keywords."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.defaults import MIN_KEYWORD_LENGTH, NEGATIVE
from reviewtide.functions.columns import sum_columns
from reviewtide.functions.issues import DEFAULT_ISSUE_MONITOR, IssueMonitor
from reviewtide.functions.measures import has_sentiment
from reviewtide.operators.issues import (
    issue_mentions,
    latest_two_months,
    monthly_mentions,
)
from reviewtide.operators.joins import with_product
from reviewtide.operators.probes import narrow
from reviewtide.operators.ranking import top_n
from reviewtide.operators.sentiment import Lexicon
from reviewtide.schemas import MOMENT, NUMBER, TEXT, build_schema
from reviewtide.sizing import choose_partition_count_by_size
from reviewtide.sources.layouts import TableLayout
from reviewtide.sources.scratch import materialize, scratch_scope
from reviewtide.sources.tables import Table
from reviewtide.streaming.job import MAX_LOADS, Changelog, StreamJob, drain_batch

# Few rows stay pending for long, so their table is cheap to compact.
_MAX_PENDING_LOADS = 32


class ComplaintAlerts(StreamJob):
    """Emits an alert for each negative review delivery that mentions an issue, deduplicated by delivery id.

    The deduplication state holds only the ids of deliveries that mention an issue.
    """

    schema = build_schema(
        delivery_id=NUMBER,
        review_id=TEXT,
        product_id=TEXT,
        brand=TEXT,
        received_at=MOMENT,
        terms=TEXT,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        products: DataFrame,
        lexicon: Lexicon,
        watch: IssueMonitor = DEFAULT_ISSUE_MONITOR,
    ):
        super().__init__(spark, folder)
        self.products = products
        self.lexicon = lexicon
        self.watch = watch
        self.alerts = Table(spark, f"{folder}/alerts", self.schema)

    def transform(self, deliveries: DataFrame) -> DataFrame:
        return deliveries.filter(self.watch.any_in("review_text")).dropDuplicates(
            ["delivery_id"]
        )

    def commit(self, batch_df: DataFrame, batch: int) -> None:
        if self.alerts.has_batch(batch):
            drain_batch(batch_df)
            return
        with scratch_scope():
            deliveries = materialize(batch_df)
            matched_products = narrow(self.products, deliveries, "product_id")
            complaints = self.lexicon.label(deliveries, key="delivery_id").filter(
                has_sentiment(NEGATIVE)
            )
            alerts = complaints.withColumn(
                "terms", F.array_join(self.watch.terms_in("review_text"), ",")
            )
            self.alerts.append(
                with_product(alerts, matched_products, "brand", how="left"), batch
            )
        self.alerts.compact(beyond=MAX_LOADS)

    def result(self) -> DataFrame:
        return self.alerts.read()


class IssueSpikes(StreamJob):
    """Tracks each issue term's two latest monthly counts and spike status as keyword rows arrive for any month.

    The only state between batches is one count per term and month. If the reviews come from a store, a small batch
    reads only the Parquet pages that contain its review ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        reviews: DataFrame,
        watch: IssueMonitor = DEFAULT_ISSUE_MONITOR,
    ):
        super().__init__(spark, folder)
        self.reviews, self.watch = reviews, watch
        self.counts = Table(
            spark, f"{folder}/counts", "term string, month date, cnt bigint"
        )
        self.published = Changelog(
            spark,
            f"{folder}/published",
            "term string, latest_ym string, latest bigint, prev_ym string, prev bigint, spike boolean",
            ["term"],
        )

    def transform(self, keywords: DataFrame) -> DataFrame:
        return issue_mentions(keywords, self.watch)

    def commit(self, batch_df: DataFrame, batch: int) -> None:
        if not self.counts.has_batch(batch):
            with scratch_scope():
                mentions = materialize(batch_df)
                matched_reviews = narrow(
                    self.reviews.select("review_id", "review_date"),
                    mentions,
                    "review_id",
                )
                counts = self.counts.read().union(
                    monthly_mentions(mentions, matched_reviews)
                )
                self.counts.replace(
                    counts.groupBy("term", "month").agg(*sum_columns("cnt")), batch
                )
        latest = latest_two_months(self.counts.read(), "term")
        status = latest.withColumn("spike", self.watch.is_spike("latest", "prev"))
        self.published.publish(status.subtract(self.published.current()), batch)

    def result(self) -> DataFrame:
        return self.published.current()


class NegativeKeywords(StreamJob):
    """Ranks the top complaint keywords from separate keyword and review streams, which may arrive in any order.

    The state store holds one small row per review id regardless of keyword count, and a batch updates only its own ids.
    A keyword row is counted or dropped as soon as its review arrives, and is buffered in the `waiting` table until
    then. Redelivered reviews have no effect.

    Each batch appends its counts. Counts only increase, so the candidates for the new top N are the previous top N and
    the batch's keywords, which are looked up in the bucketed counts table. Choose `buckets` so that each bucket holds
    at most a few million rows.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, limit: int = 20, buckets: int = 8
    ):
        super().__init__(spark, folder)
        self.limit = limit
        by_keyword = TableLayout("keyword", buckets)
        by_review = TableLayout("review_id", buckets)
        self.counts = Table(
            spark, f"{folder}/counts", "keyword string, freq bigint", by_keyword
        )
        self.waiting = Table(
            spark,
            f"{folder}/waiting",
            "review_id string, keyword string, freq bigint",
            by_review,
        )
        self.ranking = Table(
            spark, f"{folder}/published", "keyword string, freq bigint, place int"
        )

    def transform(self, keywords: DataFrame, reviews: DataFrame) -> DataFrame:
        """Emit each batch's keyword and label rows, plus a running aggregate row for each of their review ids."""
        valid_keywords = keywords.filter(
            F.length("keyword") >= MIN_KEYWORD_LENGTH
        ).select("review_id", "keyword")
        labels = reviews.select(
            "review_id", has_sentiment(NEGATIVE).eqNullSafe(True).alias("label")
        )
        events = valid_keywords.unionByName(labels, allowMissingColumns=True).filter(
            "review_id IS NOT NULL"
        )
        agg_exprs = F.max("label").alias("is_negative"), F.count("keyword").alias(
            "keyword_rows"
        )
        return (
            events.groupBy("review_id")
            .agg(*agg_exprs)
            .unionByName(events, allowMissingColumns=True)
        )

    def commit(self, batch_df: DataFrame, batch: int) -> None:
        with scratch_scope():
            batch_df = materialize(batch_df)
            resolves_pending = F.expr(
                "count(label) > 0 AND max(keyword_rows) > count(keyword) AS ends_wait"
            )
            reviews = materialize(
                batch_df.groupBy("review_id").agg(
                    F.max("is_negative").alias("is_negative"), resolves_pending
                )
            )
            # Repartition first, because map-side aggregation would hold nearly all of a task's input rows in memory.
            repartitioned = batch_df.filter("keyword IS NOT NULL").repartition(
                choose_partition_count_by_size(batch_df), "review_id"
            )
            keyword_counts = repartitioned.groupBy("review_id", "keyword").agg(
                F.count("*").alias("freq")
            )
            joined = keyword_counts.join(reviews.hint("merge"), "review_id")
            resolved = reviews.filter("ends_wait")
            buffered = narrow(
                self.waiting.read(), resolved.filter("is_negative"), "review_id"
            )
            self._count(
                joined.filter("is_negative").select(buffered.columns).union(buffered),
                batch,
            )

            # Update the buffer last, so that a retried batch still finds the rows it has not yet counted.
            if (
                not self.waiting.has_batch(batch)
                and not reviews.filter("is_negative IS NULL").isEmpty()
            ):
                self.waiting.append(
                    joined.filter("is_negative IS NULL").select(buffered.columns), batch
                )
            if not resolved.isEmpty():
                self.waiting.withdraw(resolved)
            self.waiting.compact(beyond=_MAX_PENDING_LOADS)

    def result(self) -> DataFrame:
        return self.ranking.read().orderBy("place")

    def _count(self, complaints: DataFrame, batch: int) -> None:
        batch_counts = materialize(_sum_keyword_counts(complaints))
        if not self.counts.has_batch(batch):
            self.counts.append(batch_counts, batch)
            self.counts.compact(_sum_keyword_counts, beyond=MAX_LOADS)
        candidates = batch_counts.select("keyword").union(
            self.ranking.read().select("keyword")
        )
        totals = _sum_keyword_counts(narrow(self.counts.read(), candidates, "keyword"))
        top_keywords = top_n(totals, [F.desc("freq"), "keyword"], self.limit)
        sorted_df = top_keywords.agg(
            F.expr(
                "sort_array(collect_list(struct(-freq AS deficit, keyword))) AS leaders"
            )
        )
        ranked_df = sorted_df.select(F.posexplode("leaders"))
        self.ranking.replace(
            ranked_df.selectExpr(
                "col.keyword", "-col.deficit AS freq", "pos + 1 AS place"
            )
        )


def _sum_keyword_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("keyword").agg(*sum_columns("freq"))
