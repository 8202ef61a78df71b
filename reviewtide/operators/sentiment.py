"""Sentiment labels from a lexicon of positive and negative terms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.defaults import (
    NEGATIVE,
    NEGATIVE_TERMS,
    NEUTRAL,
    POSITIVE,
    POSITIVE_TERMS,
)
from reviewtide.functions.columns import sum_columns
from reviewtide.functions.text import Tokenizer, hangul_tokens
from reviewtide.operators.word_lists import MAX_INLINE_TERMS, WordList, match_word_lists
from reviewtide.schemas import LEXICON, literal_table


def is_pending() -> Column:
    """Return whether a review has yet to be enriched with a label and keywords."""
    return F.isnull("sentiment")


def label_from_margin(margin: Column) -> Column:
    """Map the sign of `margin` (positive minus negative score) to a sentiment label."""
    return F.element_at(
        F.lit([NEGATIVE, NEUTRAL, POSITIVE]), F.signum(margin).cast("int") + 2
    )


class Lexicon:
    """Labels a review by comparing its counts of distinct positive and negative terms; a tie is neutral.

    Terms match as literal substrings, so stems match their inflections and negation is not handled. The star rating
    is not used. `entries` has the columns `term` and `polarity`; other polarities and empty terms are ignored.
    Both polarities are matched in one pass over a text, in the JVM if neither has more than `max_inline` terms.
    """

    def __init__(self, entries: DataFrame, max_inline: int = MAX_INLINE_TERMS):
        self.positive, self.negative = (
            WordList(
                entries.filter(F.col("polarity") == polarity).select("term"), max_inline
            )
            for polarity in (POSITIVE, NEGATIVE)
        )

    @classmethod
    def default(cls, spark: SparkSession) -> "Lexicon":
        entries = [(term, POSITIVE) for term in POSITIVE_TERMS] + [
            (term, NEGATIVE) for term in NEGATIVE_TERMS
        ]
        return cls(literal_table(spark, LEXICON, entries))

    def entries(self) -> DataFrame:
        """Return the distinct terms in use, with their polarity."""
        positive = self.positive.table.withColumn("polarity", F.lit(POSITIVE))
        return positive.union(
            self.negative.table.withColumn("polarity", F.lit(NEGATIVE))
        )

    def match(self, reviews: DataFrame, key: str = "review_id") -> DataFrame:
        """Add the array columns `pos_found` and `neg_found` with the terms matched in each `review_text`."""
        return match_word_lists(
            reviews,
            "review_text",
            key,
            pos_found=self.positive,
            neg_found=self.negative,
        )

    def score(self, reviews: DataFrame) -> DataFrame:
        """Return each review's id, positive and negative term counts, and resulting label."""
        counts = self.match(reviews).selectExpr(
            "review_id",
            "bigint(size(pos_found)) AS pos_terms",
            "bigint(size(neg_found)) AS neg_terms",
        )
        return counts.withColumn(
            "sentiment", label_from_margin(F.expr("pos_terms - neg_terms"))
        )

    def label(
        self, reviews: DataFrame, into: str = "sentiment", key: str = "review_id"
    ) -> DataFrame:
        """Label every review, overwriting any existing value in the `into` column."""
        label = label_from_margin(F.expr("size(pos_found) - size(neg_found)"))
        return (
            self.match(reviews, key)
            .withColumn(into, label)
            .drop("pos_found", "neg_found")
        )

    def label_pending(self, reviews: DataFrame) -> DataFrame:
        """Label the reviews whose sentiment is null, preserving existing labels."""
        return reviews.filter(~is_pending()).unionByName(
            self.label(reviews.filter(is_pending()))
        )


def enrichment_counts(
    reviews: DataFrame, lexicon: Lexicon, tokenizer: Tokenizer = hangul_tokens
) -> DataFrame:
    """Return dry-run counts per label: total reviews (`cnt`), newly `labelled` reviews, and their `keyword_rows`."""
    keyword_rows = F.coalesce(
        F.array_size(F.array_distinct(tokenizer(F.col("review_text")))), F.lit(0)
    )
    already_enriched = reviews.filter(~is_pending()).selectExpr(
        "sentiment", "0 AS labelled", "0 AS keyword_rows"
    )
    newly_enriched = lexicon.label(reviews.filter(is_pending())).select(
        "sentiment", F.lit(1), keyword_rows
    )
    by_label = already_enriched.union(newly_enriched).groupBy("sentiment")
    return by_label.agg(
        F.count("*").alias("cnt"), *sum_columns("labelled", "keyword_rows")
    )
