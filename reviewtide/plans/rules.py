"""Pipeline configuration: search targets, sentiment lexicon, keyword extractor and monitored issues."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reviewtide import defaults, schemas
from reviewtide.functions.issues import DEFAULT_ISSUE_MONITOR, IssueMonitor
from reviewtide.operators.keywords import KeywordExtractor, with_tokens
from reviewtide.operators.sentiment import Lexicon
from reviewtide.sources.snapshot import Snapshot


@dataclass(frozen=True)
class Rules:
    targets: DataFrame
    lexicon: Lexicon
    extract_keywords: KeywordExtractor = with_tokens
    watch: IssueMonitor = DEFAULT_ISSUE_MONITOR

    @classmethod
    def default(cls, spark: SparkSession) -> "Rules":
        """Create rules from the built-in Korean search targets and lexicon."""
        targets = [
            (query, rank, category)
            for rank, (query, category) in enumerate(defaults.SEARCH_TARGETS, 1)
        ]
        return cls(
            schemas.literal_table(spark, schemas.SEARCH_TARGETS, targets),
            Lexicon.default(spark),
        )

    @classmethod
    def from_snapshot(cls, snapshot: Snapshot) -> "Rules":
        """Load rules from a snapshot's `search_targets` and `lexicon` tables."""
        return cls(snapshot.read("search_targets"), Lexicon(snapshot.read("lexicon")))
