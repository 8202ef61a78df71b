"""Jobs that ingest landed search responses."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.log import log_metrics
from reviewtide.operators.keywords import count_tokens
from reviewtide.operators.ledger import daily_ledger, ledger_entries
from reviewtide.operators.responses import (
    ACCEPTED_STATUSES,
    ARRIVAL_ORDER,
    classify_responses,
    ingest_counts,
    find_existing_ids,
    new_reviews,
    placeholder_products,
    find_new_posts,
)
from reviewtide.plans.concurrency import run_concurrently
from reviewtide.plans.enrich import store_keywords
from reviewtide.plans.intake import Intake
from reviewtide.plans.publish import publish_report
from reviewtide.plans.rules import Rules
from reviewtide.sources.files import scan
from reviewtide.sources.landing import read_lines, unreadable_lines
from reviewtide.sources.outputs import VersionedOutput
from reviewtide.sources.scratch import materialize
from reviewtide.sources.store import Store


@dataclass(frozen=True)
class CollectionResult:
    """The reviews inserted by a run, and its parsed and inserted counts per category."""

    inserted: DataFrame
    counts: DataFrame


def add_placeholder_products(
    store: Store, targets: DataFrame, run_day: date
) -> DataFrame:
    """Insert a placeholder product for each target category that lacks one, and return the inserted rows."""
    placeholders = placeholder_products(targets, run_day)
    existing = store.products.read().join(placeholders, "product_id", "semi")
    return store.products.append(placeholders.join(existing, "product_id", "anti"))


def ingest_landing_files(
    store: Store, landing_folder: str, targets: DataFrame, run_day: date
) -> Intake:
    """Parse the landing files once, and concurrently insert the placeholder products that their posts reference."""
    intake, _ = run_concurrently(
        store.spark,
        lambda: Intake.of(
            ledger_entries(read_lines(store.spark, landing_folder), targets)
        ),
        lambda: add_placeholder_products(store, targets, run_day),
    )
    return intake


def log_collection_counts(
    posts: DataFrame, inserted: DataFrame, targets: DataFrame
) -> CollectionResult:
    """Log the counts per category in name order, followed by the total."""
    counts = ingest_counts(posts, inserted, targets)
    log_metrics(
        "collected",
        counts.coalesce(1).sortWithinPartitions(F.asc_nulls_last("category")),
    )
    return CollectionResult(inserted, counts)


def collect_reviews(
    store: Store, landing_folder: str, targets: DataFrame, run_day: date
) -> CollectionResult:
    """Insert new posts as pending reviews, and quarantine unreadable lines and failed responses.

    Existing reviews are never modified, so the job is idempotent.
    """
    intake = ingest_landing_files(store, landing_folder, targets, run_day)
    inserted, _ = run_concurrently(
        store.spark,
        lambda: store.reviews.append(new_reviews(intake.posts, store.reviews.read())),
        lambda: intake.quarantine(store),
    )
    return log_collection_counts(intake.posts, inserted, targets)


def store_enriched_posts(
    store: Store, posts: DataFrame, rules: Rules, possibly_stored: DataFrame
) -> DataFrame:
    """Insert new posts as reviews enriched with labels and keywords, and return the inserted reviews.

    Only the ids in `possibly_stored` are looked up. Keywords are written first: until its review is committed, a rerun
    treats a post as new and finishes processing it.
    """
    new_posts = find_new_posts(
        posts, find_existing_ids(possibly_stored, store.reviews.read())
    )
    staged_reviews = store.reviews.draft(
        rules.lexicon.label(store.reviews.layout.arrange(new_posts))
    )
    store_keywords(
        store,
        count_tokens(rules.extract_keywords(staged_reviews.rows)),
        possibly_stored,
    )
    return store.reviews.append(staged_reviews)


def collect_with_ledger(
    store: Store,
    landing_folder: str,
    targets: DataFrame,
    run_day: date,
    output_folder: str,
) -> DataFrame:
    """Ingest like `collect_reviews`, and return a `daily_ledger` that reconciles every landed line and item.

    The ledger is published as `landing_ledger` in the output folder, and this run's lines that contain no response as
    `unreadable_lines`. The reviews are committed last, so rerunning an interrupted job produces the same ledger, and
    no review is stored without being counted in it.
    """
    intake = ingest_landing_files(store, landing_folder, targets, run_day)
    existing_ids, *_ = run_concurrently(
        store.spark,
        lambda: materialize(find_existing_ids(intake.posts, store.reviews.read())),
        lambda: publish_report(
            unreadable_lines(intake.entries), output_folder, "unreadable_lines"
        ),
        lambda: intake.quarantine(store),
    )
    new_posts = find_new_posts(
        intake.posts.select("review_id", *ARRIVAL_ORDER, "fetch_day"), existing_ids
    )
    ledger, staged_reviews = run_concurrently(
        store.spark,
        lambda: publish_report(
            daily_ledger(intake.entries, existing_ids, new_posts),
            output_folder,
            "landing_ledger",
        ),
        lambda: store.reviews.draft(find_new_posts(intake.posts, existing_ids)),
    )
    log_collection_counts(intake.posts, store.reviews.append(staged_reviews), targets)
    return ledger


def partition_responses_by_verdict(
    responses: DataFrame, targets: DataFrame, folder: str
) -> DataFrame:
    """Write the distinct responses to the partitions `verdict=accepted` and `verdict=quarantined` in one pass.

    Each row retains its raw body alongside its status. Returns the written rows of both partitions.
    """
    verdict = F.when(F.col("status").isin(*ACCEPTED_STATUSES), "accepted").otherwise(
        "quarantined"
    )
    classified = classify_responses(responses, targets).withColumn("verdict", verdict)
    spark = responses.sparkSession
    path = VersionedOutput(spark, folder).publish(
        classified.write.format("parquet").partitionBy("verdict")
    )
    return scan(spark, classified.schema, [path])
