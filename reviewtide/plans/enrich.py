"""Jobs that maintain the stored labels and keywords."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reviewtide.log import log_info, log_metrics, log_row_count
from reviewtide.operators.keywords import (
    KEYWORD_KEY,
    KeywordExtractor,
    count_tokens,
    deduplicate_keywords,
    find_new_keywords,
    with_ids,
    with_tokens,
)
from reviewtide.operators.probes import narrow
from reviewtide.operators.reports import sentiment_counts
from reviewtide.operators.sentiment import Lexicon, is_pending
from reviewtide.plans.concurrency import run_concurrently
from reviewtide.sizing import fits_broadcast, is_bucketed_by
from reviewtide.sources.scratch import materialize
from reviewtide.sources.store import Store
from reviewtide.sources.tables import Table

_MAX_KEYWORD_LOADS = 64


@dataclass(frozen=True)
class EnrichmentResult:
    """The reviews that were pending, the keyword rows inserted for them, and the updated review counts per label."""

    pending: DataFrame
    keywords: DataFrame
    label_counts: DataFrame


def store_keywords(
    store: Store, extracted: DataFrame, possibly_stored: DataFrame | None = None
) -> DataFrame:
    """Append the extracted rows whose (review, keyword) pair is not yet stored, and return them with their new ids.

    If only some reviews can have existing keyword rows, pass them as `possibly_stored` to restrict the lookup.
    Rows derived from the store's own reviews stay bucketed, so they are compared, assigned ids and written without a
    shuffle.
    """
    table, observation = store.keywords, Observation()
    existing_keys = table.read().select(*KEYWORD_KEY)
    is_bucketed = is_bucketed_by(existing_keys, "review_id")
    if possibly_stored is not None:
        existing_keys = narrow(existing_keys, possibly_stored, "review_id")
    if not (is_bucketed or fits_broadcast(existing_keys)):
        existing_keys = table.layout.arrange(existing_keys)
    new_keywords = find_new_keywords(extracted, existing_keys)
    last_id = _last_id(table)
    keywords_with_ids = with_ids(table.layout.arrange(new_keywords), last_id)
    metrics = F.count("*").alias("rows"), F.coalesce(F.max("id"), F.lit(last_id)).alias(
        "last_id"
    )
    staged_keywords = table.draft(
        keywords_with_ids.observe(observation, *metrics), is_arranged=True
    )
    appended = table.append(staged_keywords, last_id=observation.get["last_id"])
    log_info(f"keyword rows added: rows={observation.get['rows']}")
    return appended


def tidy_keywords(store: Store) -> None:
    """Rewrite the keyword table, with its rows unchanged, if it is not fully bucketed or has too many loads."""
    table = store.keywords
    num_loads = len(store.keywords.paths())
    if num_loads > _MAX_KEYWORD_LOADS or (
        num_loads and not is_bucketed_by(table.read(), "review_id")
    ):
        table.replace(table.read(), last_id=_last_id(table))


def _last_id(keywords: Table) -> int:
    metadata = keywords.notes()
    return (
        metadata["last_id"]
        if "last_id" in metadata
        else keywords.read().agg(F.max("id")).first()[0] or 0
    )


def append_keywords(store: Store, extract: KeywordExtractor = with_tokens) -> DataFrame:
    """Extract and store the keywords of the pending reviews, and return the inserted rows."""
    pending = store.reviews.read().filter(is_pending())
    return store_keywords(
        store, count_tokens(extract(store.reviews.layout.arrange(pending))), pending
    )


def enrich_pending(
    store: Store, lexicon: Lexicon, extract: KeywordExtractor = with_tokens
) -> EnrichmentResult:
    """Enrich the pending reviews with keywords and labels, without rewriting already enriched reviews.

    The label marks a review as enriched, so it is committed last. If the job is interrupted, the reviews remain
    pending and the next run skips the keyword rows already written.
    """
    pending = store.reviews.read().filter(is_pending())
    keywords, commit_labels = run_concurrently(
        store.spark,
        lambda: append_keywords(store, extract),
        lambda: store.reviews.prepare_update(is_pending(), lexicon.label),
    )
    commit_labels()
    label_counts = sentiment_counts(store.reviews.read())
    run_concurrently(
        store.spark,
        lambda: log_row_count("reviews labelled", pending),
        lambda: log_metrics("reviews per label", label_counts),
    )
    return EnrichmentResult(pending, keywords, label_counts)


def relabel_all(store: Store, lexicon: Lexicon) -> DataFrame:
    """Recompute every stored label to apply a lexicon change to historical reviews, and return the new table."""
    return store.reviews.replace(
        lexicon.label(store.reviews.layout.arrange(store.reviews.read()))
    )


def compact_keywords(store: Store) -> DataFrame:
    """Deduplicate the keyword table, keeping the earliest row per review and keyword.

    Returns the retained rows, with each pair's original row count in `copies`.
    """
    deduplicated = materialize(deduplicate_keywords(store.keywords.read()))
    store.keywords.replace(deduplicated)
    return deduplicated
