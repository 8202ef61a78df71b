"""Backfill a store and its weekly run history from the archive of landed responses."""

from datetime import date

from pyspark.sql import DataFrame

from reviewtide.operators.run_history import run_history, weekly_requests
from reviewtide.plans.collect import store_enriched_posts, ingest_landing_files
from reviewtide.plans.concurrency import run_concurrently
from reviewtide.plans.rules import Rules
from reviewtide.sources.scratch import materialize, scratch_scope
from reviewtide.sources.store import Store


def backfill(
    store: Store, archive_folder: str, rules: Rules, run_day: date
) -> DataFrame:
    """Ingest and enrich a whole archive in one run, and return the store's `run_history` of weekly summaries.

    A review is attributed to the week it was first seen, so later responses never change an earlier week's row. Failed
    responses and unreadable lines are quarantined. Each step is idempotent and adds only missing data, so a rerun
    completes an interrupted run and leaves a completed one unchanged.
    """
    with scratch_scope():
        intake = ingest_landing_files(store, archive_folder, rules.targets, run_day)
        run_concurrently(
            store.spark,
            lambda: store_enriched_posts(
                store, intake.posts, rules, possibly_stored=intake.posts
            ),
            lambda: intake.quarantine(store),
        )
        updates = materialize(
            run_history(
                weekly_requests(intake.entries),
                store.reviews.read(),
                store.keywords.read(),
            )
        )
        existing = store.run_history.read()
        if not updates.subtract(existing).isEmpty():
            store.run_history.replace(
                existing.join(updates, "run_day", "anti").union(updates)
            )
    return store.run_history.read().orderBy("run_day")
