"""A persisted Bloom filter of a store's review ids, used to skip lookups for new posts."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.operators.probes import narrow
from reviewtide.sources.layouts import TableLayout
from reviewtide.sources.scratch import materialize, scratch_scope
from reviewtide.sources.store import Store
from reviewtide.sources.tables import Table

# Each id sets seven bits of one 64-bit word. The false positive rate is about 1 in 2,500 at two ids per word, and
# 1 in 250 at four.
_BITS_PER_ID = 7
_IDS_PER_WORD_WHEN_BUILT = 2
_IDS_PER_WORD_WHEN_FULL = 4
_MAX_BUCKETS = 1 << 16
_WORDS_PER_PAGE = 2048
WORDS_PER_SECTION = 1 << 16
# All-zero words are not stored, so a large initial size is cheap and reduces early rebuilds and false positives.
MIN_WORDS = 1 << 20
MAX_LOADS = 32


class IdBloomFilter:
    """Bloom filter over the review ids in the reviews and keywords tables, including orphaned keyword rows.

    The filter is stored as a table of its non-zero words, sorted and bucketed by section, so a small batch reads one
    page per id regardless of history size. It records the table versions it covers and merges in later writes from any
    job before each lookup. An interrupted run or another writer can therefore add latency, but never a false negative.
    """

    def __init__(self, store: Store):
        self._store = store
        self._covered = (store.reviews, store.keywords)
        self._table = self._open(self._open().notes().get("words", 1))

    def possibly_stored(self, rows: DataFrame) -> DataFrame:
        """Return the distinct `review_id`s in `rows` that may be in the store. All others are definitely absent."""
        self.catch_up()
        probes = materialize(
            _addressed(
                rows.select("review_id").distinct(), self._table.notes()["words"]
            )
        )
        sections = narrow(self._table.read(), probes, "section")
        stored_words = narrow(sections, probes, "word").selectExpr(
            "word AS stored_word", "bits AS stored_bits"
        )
        all_bits_set = F.expr("word = stored_word AND bits & stored_bits = bits")
        return materialize(
            probes.join(stored_words, all_bits_set, "semi").select("review_id")
        )

    def catch_up(self) -> None:
        """Merge in the ids written since the last update, rebuilding a larger filter if they would exceed capacity."""
        metadata = self._table.notes()
        versions = [table.version() for table in self._covered]
        if metadata.get("versions") == versions:
            return
        with scratch_scope():
            if metadata:
                new_ids = self._ids_after(metadata["versions"])
                num_ids, num_words = (
                    metadata["ids"] + new_ids.count(),
                    metadata["words"],
                )
                if num_ids <= _IDS_PER_WORD_WHEN_FULL * num_words:
                    self._table.append(
                        _merge_filter_words(_addressed(new_ids, num_words)),
                        versions=versions,
                        ids=num_ids,
                        words=num_words,
                    )
                    self._table.compact(_merge_filter_words, beyond=MAX_LOADS)
                    return
            stored_ids = self._ids_after([0, 0])
            num_ids = stored_ids.count()
            num_words = max(MIN_WORDS, num_ids // _IDS_PER_WORD_WHEN_BUILT)
            self._table = self._open(num_words)
            self._table.replace(
                _merge_filter_words(_addressed(stored_ids, num_words)),
                versions=versions,
                ids=num_ids,
                words=num_words,
            )

    def _ids_after(self, versions: list[int]) -> DataFrame:
        id_dfs = (
            table.read(after=version).select("review_id")
            for table, version in zip(self._covered, versions)
        )
        return materialize(reduce(DataFrame.union, id_dfs).distinct())

    def _open(self, words: int = 1) -> Table:
        num_buckets = min(math.ceil(words / WORDS_PER_SECTION), _MAX_BUCKETS)
        layout = TableLayout(
            "section", num_buckets, page_rows=_WORDS_PER_PAGE, then_by=("word",)
        )
        schema = "section bigint, word bigint, bits bigint"
        return Table(
            self._store.spark, f"{self._store.folder}/id_summary", schema, layout
        )


def _addressed(ids: DataFrame, words: int) -> DataFrame:
    """Add each id's filter position: its word index (`word`), bit mask (`bits`) and the word's `section`."""
    id_hash = F.xxhash64("review_id")
    offsets = (
        F.shiftright(id_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_ID)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
            for offset in offsets
        ),
    )
    hashed_ids = ids.withColumns(
        {"word": F.pmod(F.xxhash64(id_hash), words), "bits": mask}
    )
    return hashed_ids.withColumn("section", F.expr(f"word div {WORDS_PER_SECTION}"))


def _merge_filter_words(rows: DataFrame) -> DataFrame:
    return rows.groupBy("section", "word").agg(F.bit_or("bits").alias("bits"))
