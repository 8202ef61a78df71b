"""The review store: products, their reviews, and the reviews' keywords.

Reviews and keywords are co-bucketed and sorted by `review_id`, so Spark can join them without a shuffle and do point
lookups without a full scan. Reviews are also partitioned by collection time.
"""

import json
from functools import cached_property
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession

from reviewtide import schemas
from reviewtide.session import get_shuffle_partitions
from reviewtide.sizing import choose_partition_count_by_size
from reviewtide.sources.files import Folder
from reviewtide.sources.layouts import TableLayout
from reviewtide.sources.scratch import ScratchFolder
from reviewtide.sources.tables import Table

if TYPE_CHECKING:
    from reviewtide.sources.snapshot import Snapshot

_LAYOUT_FILE = "layout.json"
_KEYWORD_PAGE_ROWS = 4096
# Keep buckets small, because a single task sorts all the keyword rows in a bucket.
_SCRATCH_BUCKETS_PER_SPLIT = 16


class Store:
    """Three tables under one folder. Referential integrity is not enforced; `operators.integrity` checks it."""

    TABLE_NAMES = ("products", "reviews", "keywords")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        root = Folder(spark, folder)
        self._has_layout = root.has(_LAYOUT_FILE)
        config = json.loads(root.read_text(_LAYOUT_FILE)) if self._has_layout else {}
        self.buckets = config.get("buckets", get_shuffle_partitions(spark))
        self.period = config.get("period", "month")
        reviews_layout, keywords_layout = _build_layouts(self.buckets, self.period)
        self.products = Table(spark, f"{folder}/products", schemas.PRODUCTS)
        self.reviews = Table(
            spark, f"{folder}/reviews", schemas.REVIEWS, reviews_layout
        )
        self.keywords = Table(
            spark, f"{folder}/keywords", schemas.KEYWORDS, keywords_layout
        )
        self.tables = dict(
            zip(self.TABLE_NAMES, (self.products, self.reviews, self.keywords))
        )

    @cached_property
    def noun_vocabulary(self) -> Table:
        """The vocabulary learned from this store's reviews. Empty until noun extraction has run."""
        return Table(
            self.spark, f"{self.folder}/noun_vocabulary", schemas.NOUN_VOCABULARY
        )

    @cached_property
    def unreadable_lines(self) -> Table:
        """The quarantine table for landing lines that could not be parsed as a response."""
        return Table(
            self.spark,
            f"{self.folder}/quarantine/unreadable_lines",
            schemas.UNREADABLE_LINES,
        )

    @cached_property
    def failed_responses(self) -> Table:
        """The quarantine table for search target responses that contained no result list."""
        return Table(
            self.spark,
            f"{self.folder}/quarantine/failed_responses",
            schemas.FAILED_RESPONSES,
        )

    @cached_property
    def run_history(self) -> Table:
        """The notification for each backfilled weekly run."""
        return Table(self.spark, f"{self.folder}/run_history", schemas.RUN_HISTORY)

    @classmethod
    def setup(
        cls,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        period: str | None = None,
    ) -> "Store":
        """Create any missing tables, leaving existing tables and their layout unchanged.

        Defaults to monthly partitions and one bucket for each of the session's shuffle partitions.
        """
        store = cls(spark, folder)
        for table in store.tables.values():
            table.folder.create()
        return store if store._has_layout else store.with_layout(buckets, period)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Store":
        """Open an existing store. A mistyped path raises an error instead of reading as three empty tables."""
        if not set(cls.TABLE_NAMES) <= set(Folder(spark, folder).names()):
            raise FileNotFoundError(f"there is no store in {folder}")
        return cls(spark, folder)

    @classmethod
    def scratch(cls, df: DataFrame) -> "Store":
        """Create an empty scratch store with a layout sized for the input DataFrame.

        Each bucket holds a few megabytes. Partitions are yearly, because monthly ones would produce tiny files.
        """
        spark = df.sparkSession
        buckets = choose_partition_count_by_size(df, _SCRATCH_BUCKETS_PER_SPLIT)
        return cls.setup(spark, ScratchFolder(spark).path, buckets, "year")

    @classmethod
    def working_copy(
        cls, snapshot: "Snapshot", table_names: tuple[str, ...] = TABLE_NAMES
    ) -> "Store":
        """Shallow-clone a snapshot into a scratch store, to try a job without modifying or copying the source data.

        If the snapshot is a store, its layout is inherited. Other data keeps its layout until the table is rewritten.
        """
        spark = snapshot.spark
        reviews = snapshot.source("reviews")
        if isinstance(reviews, Table):
            store = cls.setup(
                spark,
                ScratchFolder(spark).path,
                reviews.layout.buckets,
                reviews.layout.period,
            )
        else:
            store = cls.scratch(snapshot.read("reviews"))
        for name in table_names:
            store.tables[name].link(snapshot.source(name))
        return store

    def with_layout(
        self, buckets: int | None = None, period: str | None = None
    ) -> "Store":
        """Set the layout for future writes and return the reopened store. Existing rows migrate on compaction."""
        layout, _ = _build_layouts(
            self.buckets if buckets is None else buckets, period or self.period
        )
        config_json = json.dumps({"buckets": layout.buckets, "period": layout.period})
        Folder(self.spark, self.folder).replace_text(_LAYOUT_FILE, config_json)
        return Store(self.spark, self.folder)

    def read(self) -> list[DataFrame]:
        """Read the current versions of the products, reviews and keywords tables."""
        return [table.read() for table in self.tables.values()]

    def compact(self) -> "Store":
        """Rewrite each table as one load in the store's layout, merging upserts and deletes. Content is unchanged."""
        for table in self.tables.values():
            table.compact()
        return self

    def load(self, snapshot: "Snapshot") -> None:
        """Copy a snapshot's rows, unchanged, into each table that has never been written."""
        for name, table in self.tables.items():
            if not table.version():
                table.replace(snapshot.read(name))


def _build_layouts(buckets: int, period: str) -> tuple[TableLayout, TableLayout]:
    reviews_layout = TableLayout(
        "review_id", buckets, dated_by="collected_at", period=period
    )
    return reviews_layout, TableLayout(
        "review_id", buckets, page_rows=_KEYWORD_PAGE_ROWS
    )
