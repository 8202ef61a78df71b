"""Weekly jobs that refresh the store from the responses in the landing folder."""

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from reviewtide.functions.issues import IssueMonitor
from reviewtide.log import log_metrics
from reviewtide.operators.issues import issue_spikes
from reviewtide.operators.keywords import count_tokens
from reviewtide.operators.reports import run_summary
from reviewtide.operators.responses import find_new_posts
from reviewtide.plans.collect import (
    CollectionResult,
    collect_reviews,
    log_collection_counts,
    ingest_landing_files,
)
from reviewtide.plans.concurrency import run_concurrently
from reviewtide.plans.enrich import (
    EnrichmentResult,
    enrich_pending,
    store_keywords,
    tidy_keywords,
)
from reviewtide.plans.intake import Intake
from reviewtide.plans.publish import export_keywords, export_reviews, publish_report
from reviewtide.plans.rules import Rules
from reviewtide.sources.csv_export import CsvExport
from reviewtide.sources.store import Store
from reviewtide.sources.tables import StagedWrite


@dataclass(frozen=True)
class RefreshResult:
    """The collection result and published outputs of a full refresh."""

    collection: CollectionResult
    spikes: DataFrame
    summary: DataFrame
    reviews_export: CsvExport
    keywords_export: CsvExport


def full_refresh(
    spark: SparkSession,
    landing_folder: str,
    store_folder: str,
    run_time: datetime,
    rules: Rules | None = None,
    output_folder: str | None = None,
    database: str | None = None,
) -> RefreshResult:
    """Ingest new reviews, relabel and tokenize all reviews, then publish the spikes, the summary and both exports.

    `output_folder` defaults to `reports` in the store folder, and the export views are registered in `database`.
    Unreadable lines and failed responses are quarantined in the store. The job is idempotent: each step starts from
    stored state, so a rerun completes an interrupted run and leaves a completed one unchanged.
    """
    rules, run_day = rules or Rules.default(spark), utc_day(run_time)
    store = Store.setup(spark, store_folder)
    existing = store.reviews.read()

    def label_and_stage(reviews: DataFrame) -> StagedWrite:
        return store.reviews.draft(
            rules.lexicon.label(store.reviews.layout.arrange(reviews))
        )

    def ingest_new_posts() -> tuple[Intake, StagedWrite]:
        intake = ingest_landing_files(store, landing_folder, rules.targets, run_day)
        # Filter out existing posts within each bucket. New posts stay in their bucket, so text is shuffled only once.
        posts, existing_ids = map(
            store.reviews.layout.arrange, (intake.posts, existing.select("review_id"))
        )
        return intake, label_and_stage(find_new_posts(posts, existing_ids))

    (intake, staged_new), staged_existing, _ = run_concurrently(
        spark,
        ingest_new_posts,
        lambda: label_and_stage(existing),
        lambda: tidy_keywords(store),
    )
    reviews = store.reviews.read_drafts(staged_existing, staged_new)
    _, collection, _ = run_concurrently(
        spark,
        lambda: store_keywords(store, count_tokens(rules.extract_keywords(reviews))),
        lambda: log_collection_counts(intake.posts, staged_new.rows, rules.targets),
        lambda: intake.quarantine(store),
    )
    # Commit the labels last, because every other job assumes that a labelled review already has its keywords.
    store.reviews.replace([staged_existing, staged_new])
    outputs = _publish(
        store,
        rules.watch,
        run_day,
        output_folder or f"{store_folder}/reports",
        database,
    )
    return RefreshResult(collection, *outputs)


def _publish(
    store: Store,
    monitor: IssueMonitor,
    run_day: date,
    output_folder: str,
    database: str | None,
) -> tuple[DataFrame, DataFrame, CsvExport, CsvExport]:
    """Publish the spikes, summary and both exports. Each reads only the columns it needs and uses bucketed joins."""
    products, reviews, keywords = store.read()

    def publish_spikes() -> DataFrame:
        published = publish_report(
            issue_spikes(keywords, reviews, monitor), output_folder, "issue_spikes"
        )
        sorted_spikes = published.coalesce(1).orderBy(monitor.position("keyword"))
        log_metrics("issue spike", sorted_spikes)
        return sorted_spikes

    def publish_summary() -> DataFrame:
        published = publish_report(
            run_summary(reviews, keywords, run_day), output_folder, "run_summary"
        )
        log_metrics("run summary", published)
        return published

    return run_concurrently(
        store.spark,
        publish_spikes,
        publish_summary,
        lambda: export_reviews(reviews, products, output_folder, database),
        lambda: export_keywords(keywords, reviews, products, output_folder, database),
    )


def incremental_refresh(
    spark: SparkSession,
    landing_folder: str,
    store_folder: str,
    run_time: datetime,
    rules: Rules | None = None,
) -> tuple[CollectionResult, EnrichmentResult]:
    """Ingest one batch of responses and enrich the pending reviews, without rewriting already processed data.

    The store is the only checkpoint: ingestion skips stored reviews, and enrichment skips labelled ones. A run
    interrupted between any two writes can therefore be completed by rerunning it.
    """
    rules = rules or Rules.default(spark)
    store = Store.setup(spark, store_folder)
    collection = collect_reviews(
        store, landing_folder, rules.targets, utc_day(run_time)
    )
    return collection, enrich_pending(store, rules.lexicon, rules.extract_keywords)


def utc_day(run_time: datetime) -> date:
    """Return the UTC date of a run time. Naive datetimes are treated as UTC."""
    return (run_time.astimezone(UTC) if run_time.tzinfo else run_time).date()
