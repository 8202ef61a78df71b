"""Landing file ingestion shared by the batch and streaming jobs. Parses files once and quarantines failures."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reviewtide.log import log_info
from reviewtide.operators.ledger import failed_responses, extract_posts
from reviewtide.operators.probes import narrow
from reviewtide.operators.responses import RESPONSE_KEY
from reviewtide.sources.landing import unreadable_lines
from reviewtide.sources.scratch import materialize
from reviewtide.sources.store import Store
from reviewtide.sources.tables import Table

_MAX_LOADS = 256


@dataclass(frozen=True)
class Intake:
    """The materialized `ledger_entries` of one batch, with counts of its unreadable lines and failed responses."""

    entries: DataFrame
    unreadable: int
    failed: int

    @classmethod
    def of(cls, entries: DataFrame) -> "Intake":
        error_counts = Observation()
        observed = entries.observe(
            error_counts,
            F.count("reason").alias("unreadable"),
            F.count("failure").alias("failed"),
        )
        return cls(materialize(observed, "zstd"), **error_counts.get)

    @cached_property
    def posts(self) -> DataFrame:
        return extract_posts(self.entries)

    def quarantine(self, store: Store) -> None:
        """Append the raw unreadable lines and failed responses to the store, skipping any already quarantined."""
        if self.unreadable:
            lines = unreadable_lines(self.entries)
            _append_and_compact(
                store.unreadable_lines,
                lines.exceptAll(narrow(store.unreadable_lines.read(), lines, "file")),
            )
            log_info(f"unreadable lines: rows={self.unreadable}")
        if self.failed:
            failures = failed_responses(self.entries)
            recent = store.failed_responses.read().filter(
                F.col("run_day") >= failures.agg(F.min("run_day")).first()[0]
            )
            _append_and_compact(
                store.failed_responses,
                failures.join(recent, list(RESPONSE_KEY), "anti"),
            )
            log_info(f"failed responses: rows={self.failed}")


def _append_and_compact(table: Table, df: DataFrame) -> None:
    table.append(df)
    table.compact(beyond=_MAX_LOADS)
