"""Streaming ingestion of search responses into the store."""

from pyspark.sql import DataFrame

from reviewtide.operators.ledger import ledger_entries
from reviewtide.plans.collect import store_enriched_posts
from reviewtide.plans.id_summary import IdBloomFilter
from reviewtide.plans.intake import Intake
from reviewtide.plans.rules import Rules
from reviewtide.sources.scratch import scratch_scope
from reviewtide.sources.store import Store
from reviewtide.streaming.job import StreamJob


class IngestJob(StreamJob):
    """Ingests new posts from `landing.stream_lines` with their labels and keywords, and quarantines bad records.

    The store itself is the deduplication state, so ids never expire and posts written by batch jobs are covered too.
    Only ids that its `IdBloomFilter` reports as possibly present are looked up. Existing reviews are not modified.
    """

    def __init__(self, store: Store, rules: Rules):
        super().__init__(store.spark, f"{store.folder}/ingest")
        self.store = store
        self.rules = rules
        self._summary = IdBloomFilter(store)

    def transform(self, lines: DataFrame) -> DataFrame:
        return ledger_entries(lines, self.rules.targets)

    def commit(self, batch_df: DataFrame, batch: int) -> None:
        with scratch_scope():
            intake = Intake.of(batch_df)
            intake.quarantine(self.store)
            store_enriched_posts(
                self.store,
                intake.posts,
                self.rules,
                self._summary.possibly_stored(intake.posts),
            )
        self._summary.catch_up()

    def result(self) -> DataFrame:
        return self.store.reviews.read()
