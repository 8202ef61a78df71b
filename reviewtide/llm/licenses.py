"""License detection: retrieve templates with MinHash LSH over sliding windows, then verify containment in one span.

Each window covers 16 three-word shingles, with a stride of 8. Templates, ranging from a name to a full license, are
split into passages of at most 8 shingles, so each passage of a notice fits entirely in some window. This gives a lower
bound on their Jaccard similarity, which determines the banding parameters. Everything runs in the JVM, in a single
scan of the texts.
"""

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.llm.containment import join_index, min_shared_shingles, shingles, words
from reviewtide.llm.corpus import validate_fraction, keyed_texts
from reviewtide.llm.license_templates import LicenseTemplate, default_templates
from reviewtide.llm.spans import filter_hits_in_matching_spans, select_best_matches
from reviewtide.operators.joins import lookup
from reviewtide.sizing import choose_static_partition_count, spread
from reviewtide.sources.scratch import materialize

SHINGLE_WORDS = 3
STRIDE = 8
WINDOW = 2 * STRIDE
_HASH_BUDGET = 192
_TEMPLATES_TYPE = "array<struct<license: string, kind: string, text: string>>"


class BandingParams(NamedTuple):
    rows: int
    bands: int


def choose_banding_params(
    passage_size: int, threshold: float, miss_probability: float
) -> BandingParams:
    """Choose LSH parameters that miss a passage with `threshold` containment in a window at most at `miss_probability`.

    More rows per band reduce false positives, so this uses the most rows that the hash budget allows.
    """
    min_shared = min_shared_shingles(passage_size, threshold)
    min_jaccard = min_shared / (WINDOW + passage_size - min_shared)

    def build_params(rows: int) -> BandingParams:
        return BandingParams(
            rows,
            max(
                1,
                math.ceil(
                    math.log(miss_probability) / math.log1p(-(min_jaccard**rows))
                ),
            ),
        )

    within_budget = (
        params
        for params in map(build_params, (3, 2))
        if params.rows * params.bands <= _HASH_BUDGET
    )
    return next(within_budget, build_params(1))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Detect the licenses declared in `docs` (doc_id, text), returning `doc_id`, `license`, `kind` and `containment`.

    Containment is the exact fraction of a template's shingles found in one span of the document, reported for the
    license's best template. It is at least `threshold`, and the span length is the template length divided by the
    threshold. A contiguous notice is missed with probability at most `miss_probability`. `templates` defaults to
    `default_templates()`.

    Matches fully covered by better matches are dropped. A full license therefore suppresses the licenses it mentions
    and the versions it resembles, but not a separate notice next to it. Equally good matches are all reported.

    Documents with no license, or with null or empty text, produce no rows. Texts are scanned in full at any length.
    Rows with the same id and text are deduplicated, null ids are reported as null, and other columns are ignored.
    Templates shorter than three words never match. The result is empty if there are no documents or no templates.
    """
    validate_fraction("threshold", threshold)
    validate_fraction("miss_probability", miss_probability)
    templates = default_templates() if templates is None else templates
    template_array = F.from_json(
        F.lit(json.dumps([template._asdict() for template in templates])),
        _TEMPLATES_TYPE,
    )
    indexed_templates = docs.sparkSession.range(1).select(
        F.posexplode(template_array).alias("needle", "template")
    )
    shingles_col = shingles(words("template.text"), SHINGLE_WORDS).alias("shingles")
    templates_df = materialize(
        indexed_templates.select(
            "needle", "template.license", "template.kind", shingles_col
        )
    )
    passages = materialize(_split_into_passages(templates_df))

    known_shingles = materialize(
        _extract_known_shingles(spread(keyed_texts(docs)), passages, threshold)
    )
    banding_params = [
        choose_banding_params(size, threshold, miss_probability)
        for size in range(1, STRIDE + 1)
    ]
    candidates = _retrieve_candidates(
        materialize(_build_windows(known_shingles)), passages, banding_params
    )
    matches = select_best_matches(
        filter_hits_in_matching_spans(
            _find_shingle_hits(known_shingles, candidates, templates_df), threshold
        )
    )
    by_license = join_index(matches, templates_df.drop("shingles"), "needle").groupBy(
        "key", "license", "kind"
    )
    return by_license.agg(F.max("containment").alias("containment")).select(
        "key.doc_id", "license", "kind", "containment"
    )


def _extract_known_shingles(
    texts: DataFrame, passages: DataFrame, threshold: float
) -> DataFrame:
    """Return each `shingle` of the texts that appears in the template vocabulary, with its `position`.

    Other shingles do not contribute to containment, and dropping them can only increase a window's similarity to a
    passage. `needed` is the minimum number of shingles required to match any passage containing this shingle.
    """
    min_shared_by_size = F.lit(
        [min_shared_shingles(size, threshold) for size in range(1, STRIDE + 1)]
    )
    passage_shingles = passages.select(
        F.element_at(min_shared_by_size, F.size("shingles")).alias("needed"),
        F.explode("shingles"),
    )
    vocabulary = passage_shingles.groupBy(
        _hash_shingle(F.col("col")).alias("hash")
    ).agg(F.min("needed").alias("needed"))

    tokenized = texts.select("key", words("text").alias("words"))
    with_positions = tokenized.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.size("words")))
    )
    tokens = [
        F.get("words", F.col("position") + offset) for offset in range(SHINGLE_WORDS)
    ]
    text_shingles = with_positions.select(
        "key",
        "position",
        F.xxhash64(*tokens).alias("hash"),
        F.concat_ws(" ", *tokens).alias("shingle"),
    )
    return join_index(text_shingles, vocabulary, "hash").distinct()


def _build_windows(known_shingles: DataFrame) -> DataFrame:
    """Return the shingle `hashes` of every window with enough shingles to match a passage."""
    last_window = F.expr(f"position div {STRIDE}")
    window_shingles = known_shingles.withColumn(
        "window", F.explode(F.array(last_window - 1, last_window))
    )
    windows = window_shingles.groupBy("key", "window").agg(
        F.sort_array(F.collect_set("hash")).alias("hashes"),
        F.min("needed").alias("needed"),
    )
    return windows.filter("size(hashes) >= needed").select(
        "key", "hashes", F.xxhash64("hashes").alias("wording")
    )


def _split_into_passages(templates_df: DataFrame) -> DataFrame:
    """Split templates evenly. If a template meets the containment threshold, so does at least one of its passages."""
    with_part_counts = templates_df.filter("size(shingles) > 0").selectExpr(
        "*", f"ceil(size(shingles) / {STRIDE}) AS parts"
    )
    parts = with_part_counts.selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
    start, stop = (
        F.expr(f"int({part} * size(shingles) div parts)")
        for part in ("part", "(part + 1)")
    )
    return parts.select(
        "needle",
        F.array_distinct(F.slice("shingles", start + 1, stop - start)).alias(
            "shingles"
        ),
    )


def _retrieve_candidates(
    windows: DataFrame, passages: DataFrame, banding_params: list[BandingParams]
) -> DataFrame:
    """Return each key's `candidates`: the ids of templates with a passage that shares a band with one of its windows.

    `banding_params` is ordered by passage size. License text is heavily duplicated, so the MinHash signature is
    computed only once per distinct window.
    """
    banding_cols = (
        F.element_at(F.lit(list(values)), F.size("shingles"))
        for values in zip(*banding_params)
    )
    hashed = passages.repartition(choose_static_partition_count(passages)).withColumn(
        "hashes", F.transform("shingles", _hash_shingle)
    )
    index = hashed.select("needle", F.explode(_band_keys(*banding_cols)).alias("band"))

    # Sort so that each row count maps to the largest band count used by any passage.
    max_bands_by_rows = dict(sorted(banding_params))
    all_bands = F.concat(
        *(
            _band_keys(F.lit(rows), F.lit(bands))
            for rows, bands in max_bands_by_rows.items()
        )
    )
    distinct_windows = (
        windows.select("wording", "hashes")
        .distinct()
        .repartition(choose_static_partition_count(windows))
    )
    band_matches = join_index(
        distinct_windows.select("wording", F.explode(all_bands).alias("band")),
        index.distinct(),
        "band",
    )
    window_candidates = materialize(
        band_matches.groupBy("wording").agg(F.collect_set("needle").alias("needles"))
    )
    pairs = lookup(windows.drop("hashes"), window_candidates, "wording").select(
        "key", F.explode("needles").alias("needle")
    )
    return pairs.groupBy("key").agg(F.collect_set("needle").alias("candidates"))


def _find_shingle_hits(
    known_shingles: DataFrame, candidates: DataFrame, templates_df: DataFrame
) -> DataFrame:
    """Find the positions where each text shares a shingle with a candidate template, comparing shingles as strings."""
    with_sizes = templates_df.withColumns(
        {"length": F.size("shingles"), "size": F.size(F.array_distinct("shingles"))}
    )
    template_shingles = with_sizes.select(
        "needle", "length", "size", F.posexplode("shingles").alias("offset", "shingle")
    )
    index = template_shingles.groupBy("needle", "length", "size", "shingle").agg(
        F.min("offset").alias("before"), F.expr("min(length - 1 - offset) AS after")
    )
    hits = join_index(
        known_shingles.select("key", "position", "shingle").join(candidates, "key"),
        index,
        "shingle",
    )
    return hits.filter(F.array_contains("candidates", F.col("needle"))).drop(
        "candidates"
    )


def _hash_shingle(shingle: Column) -> Column:
    """Hash a shingle's individual words, so the same hash can be computed from tokens without concatenating them."""
    return F.xxhash64(
        *(F.get(F.split(shingle, " "), offset) for offset in range(SHINGLE_WORDS))
    )


def _band_keys(rows_per_band: Column, num_bands: Column) -> Column:
    """Return one key per band of the MinHash signature of `hashes`."""

    def min_hash(seed: Column) -> Column:
        return F.array_min(
            F.transform("hashes", lambda shingle: F.xxhash64(shingle, seed))
        )

    def hash_band(band: Column) -> Column:
        return F.xxhash64(
            F.transform(
                F.sequence(
                    band * rows_per_band, band * rows_per_band + rows_per_band - 1
                ),
                min_hash,
            )
        )

    return F.transform(F.sequence(F.lit(0), num_bands - 1), hash_band)
