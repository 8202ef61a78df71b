"""Extract, deduplicate and join keyword rows: one row per review and keyword, with its frequency."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.defaults import MIN_KEYWORD_LENGTH, NEGATIVE
from reviewtide.functions.measures import has_sentiment
from reviewtide.functions.text import Tokenizer, hangul_tokens
from reviewtide.operators.joins import Lookup, with_review
from reviewtide.operators.word_lists import WordList
from reviewtide.sizing import fits_broadcast, is_bucketed_by

KEYWORD_KEY = ["review_id", "keyword"]
_MAX_TASKS = 1 << 22

# Adds a `tokens` array of each review's keywords, including duplicates. Implemented by `with_tokens`,
# `with_dictionary_nouns` and `morphology.with_nouns`.
KeywordExtractor = Callable[[DataFrame], DataFrame]


def with_tokens(reviews: DataFrame, tokenizer: Tokenizer = hangul_tokens) -> DataFrame:
    return reviews.withColumn("tokens", tokenizer(F.col("review_text")))


def with_dictionary_nouns(
    reviews: DataFrame, nouns: WordList, min_length: int = MIN_KEYWORD_LENGTH
) -> DataFrame:
    """Add a `tokens` array of the dictionary nouns in each review.

    Nouns shorter than `min_length` consume their characters during segmentation but are excluded from the output.
    """
    segmented = nouns.segment(reviews, "review_text", "review_id", "tokens")
    return segmented.withColumn(
        "tokens", F.filter("tokens", lambda noun: F.length(noun) >= min_length)
    )


def keyword_frequencies(
    reviews: DataFrame, tokenizer: Tokenizer = hangul_tokens
) -> DataFrame:
    """Return one row per review and distinct token, with the token's `frequency` in that review."""
    return count_tokens(with_tokens(reviews, tokenizer))


def dictionary_keywords(
    reviews: DataFrame, nouns: WordList, min_length: int = MIN_KEYWORD_LENGTH
) -> DataFrame:
    """Return keyword rows for the dictionary nouns in each review."""
    return count_tokens(with_dictionary_nouns(reviews, nouns, min_length))


def count_tokens(reviews: DataFrame) -> DataFrame:
    """Convert each review's `tokens` array into keyword rows with frequencies.

    All of a review's tokens are in one row, so they are sorted and run-length encoded within the array. A groupBy
    would shuffle the largest table in the store.
    """
    run_ends = "filter(sequence(0, size(tokens)), i -> NOT get(tokens, i) <=> get(tokens, i + 1))"
    run_length = "bigint(last - coalesce(get(ends, run - 1), -1))"
    # Given a nullable array or a plain explode, Spark would infer a filter that tokenizes every text a second time.
    non_null_tokens = F.coalesce("tokens", F.array().cast("array<string>"))
    return (
        reviews.select("review_id", F.sort_array(non_null_tokens).alias("tokens"))
        .withColumn("ends", F.expr(run_ends))
        .selectExpr("*", "posexplode_outer(ends) AS (run, last)")
        .filter("last IS NOT NULL")
        .selectExpr(
            "review_id", "tokens[last] AS keyword", f"{run_length} AS frequency"
        )
    )


def find_new_keywords(extracted: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the extracted rows whose (review_id, keyword) key is not in `existing`, ignoring frequency."""
    existing_keys = existing.select(*KEYWORD_KEY)
    if is_bucketed_by(existing_keys, "review_id"):
        return extracted.join(existing_keys.hint("merge"), KEYWORD_KEY, "anti")
    return extracted.join(
        existing_keys if fits_broadcast(existing_keys) else existing_keys.distinct(),
        KEYWORD_KEY,
        "anti",
    )


def with_ids(df: DataFrame, last_id: int) -> DataFrame:
    """Add a unique `id` greater than `last_id`, without counting the rows first.

    IDs are interleaved across partitions, so a write consumes an ID range proportional to its largest partition. This
    allows two trillion rows per bucket. On overflow, the write fails instead of wrapping around.
    """
    row_in_partition = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    new_id = F.try_add(
        F.lit(last_id).cast("bigint"),
        row_in_partition * _MAX_TASKS + F.spark_partition_id() + 1,
    )
    overflow_error = F.raise_error(F.lit("no unique keyword id is left"))
    return df.withColumn(
        "id",
        F.coalesce(F.when(F.spark_partition_id() < _MAX_TASKS, new_id), overflow_error),
    )


def deduplicate_keywords(keywords: DataFrame) -> DataFrame:
    """Keep the earliest row per review and keyword, with the row count in `copies`. Drops rows with a null key."""
    return (
        keywords.filter("review_id IS NOT NULL AND keyword IS NOT NULL")
        .groupBy(*KEYWORD_KEY)
        .agg(
            F.min("id").alias("id"),
            F.min_by("frequency", "id").alias("frequency"),
            F.count("*").alias("copies"),
        )
    )


def join_keywords_to_reviews(
    keywords: DataFrame, reviews: DataFrame, *columns: str
) -> DataFrame:
    """Inner join non-null keyword rows to the given review columns, partitioned for grouping by review and keyword."""
    review_lookup = Lookup(
        keywords.filter("review_id IS NOT NULL AND keyword IS NOT NULL"), "review_id"
    )
    return review_lookup.join_for_grouping(
        reviews.select("review_id", *columns), "keyword"
    )


def review_keywords(
    keywords: DataFrame, reviews: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per review and distinct keyword, with the given review columns."""
    return join_keywords_to_reviews(
        keywords.select(*KEYWORD_KEY), reviews, *columns
    ).distinct()


def complaint_keyword_rows(
    keywords: DataFrame, reviews: DataFrame, min_length: int = MIN_KEYWORD_LENGTH
) -> DataFrame:
    """Return the keyword rows of negative reviews, including duplicates."""
    eligible_keywords = keywords.filter(F.length("keyword") >= min_length).select(
        *KEYWORD_KEY
    )
    return with_review(eligible_keywords, reviews.filter(has_sentiment(NEGATIVE)))


def with_keyword_row_count(reviews: DataFrame, keywords: DataFrame) -> DataFrame:
    """Add `keyword_rows`, the number of rows that each review has in `keywords`."""
    counts = keywords.groupBy("review_id").agg(F.count("*").alias("keyword_rows"))
    return reviews.join(counts, "review_id", "left").fillna({"keyword_rows": 0})
