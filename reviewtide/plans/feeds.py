"""Jobs that ingest the review and catalog feeds."""

from pyspark.sql import DataFrame

from reviewtide.log import log_metrics, log_row_count
from reviewtide.operators.deliveries import (
    conform_reviews,
    rejected_reviews,
    review_changes,
    find_new_products,
    find_new_reviews,
)
from reviewtide.schemas import INCOMING_REVIEWS
from reviewtide.sources.scratch import materialize
from reviewtide.sources.store import Store
from reviewtide.sources.tables import Table


def validate_deliveries(deliveries: DataFrame, quarantine_folder: str) -> DataFrame:
    """Idempotently quarantine records with a missing id, and return all records conformed to the store schema."""
    quarantine = Table(deliveries.sparkSession, quarantine_folder, INCOMING_REVIEWS)
    new_rejects = rejected_reviews(deliveries).join(
        quarantine.read(), "delivery_id", "anti"
    )
    log_row_count("deliveries quarantined", quarantine.append(new_rejects))
    return conform_reviews(deliveries)


def append_products(store: Store, deliveries: DataFrame) -> DataFrame:
    """Insert the first delivery of each new product, and return the inserted rows."""
    inserted = store.products.append(
        find_new_products(deliveries, store.products.read())
    )
    log_row_count("products inserted", inserted)
    return inserted


def append_reviews(store: Store, deliveries: DataFrame) -> DataFrame:
    """Insert the first delivery of each new review, and return the inserted rows."""
    inserted = store.reviews.append(find_new_reviews(deliveries, store.reviews.read()))
    log_row_count("reviews inserted", inserted)
    return inserted


def upsert_reviews(store: Store, deliveries: DataFrame) -> DataFrame:
    """Upsert the latest delivery of each review into the store, and return the applied `review_changes`.

    A text change clears the review's label and keywords, so the next enrichment reprocesses it. Keywords are deleted
    first: until the reviews are written, a restart still sees the old text and detects the same changes. Only the
    changed reviews and the ids of those with new text are written.
    """
    changes = materialize(review_changes(deliveries, store.reviews.read()))
    has_changes, has_updates, has_text_changes = changes.selectExpr(
        "count(*) > 0", "any(outcome = 'updated')", "any(text_changed)"
    ).first()
    if has_text_changes:
        store.keywords.withdraw(changes.filter("text_changed"))
    if has_updates:
        store.reviews.upsert(changes)
    elif has_changes:
        store.reviews.append(changes)
    log_metrics("reviews merged", changes.groupBy("outcome").count())
    return changes
