"""Queries for keyword extraction, trends and co-occurrence."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reviewtide.operators import (
    keyword_network,
    keyword_trends,
    keywords,
    morphology,
    topics,
)
from reviewtide.operators.word_lists import WordList
from reviewtide.queries import SNAPSHOT_DAY
from reviewtide.sources.snapshot import Snapshot


def keyword_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each Hangul token per review."""
    return keywords.keyword_frequencies(Snapshot(spark, data_dir).spread("reviews"))


def dictionary_noun_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each review's nouns by longest match against the user dictionary."""
    snapshot = Snapshot(spark, data_dir)
    return keywords.dictionary_keywords(
        snapshot.spread("reviews"), WordList(snapshot.read("noun_dictionary"))
    )


def morphological_noun_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each review's nouns, stripping particles and endings using morphology learned from the reviews."""
    return morphology.morphological_keywords(
        Snapshot(spark, data_dir).spread("reviews")
    )


def keyword_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews, occurrences and negative reviews per keyword and month."""
    return keyword_trends.keyword_monthly_trend(
        *Snapshot(spark, data_dir).tables("keywords", "reviews")
    )


def emerging_keywords(
    spark: SparkSession, data_dir: str, run_day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Find the keywords trending up this month, including those appearing for the first time."""
    return keyword_trends.emerging_keywords(
        *Snapshot(spark, data_dir).tables("keywords", "reviews"), run_day
    )


def brand_negative_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 complaint keywords per brand and category."""
    return keyword_trends.brand_negative_keywords(
        *Snapshot(spark, data_dir).tables("keywords", "reviews", "products")
    )


def category_distinctive_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 keywords that best distinguish each category's reviews from the rest."""
    tables = Snapshot(spark, data_dir).tables("keywords", "reviews", "products")
    return keyword_trends.category_distinctive_keywords(*tables)


def complaint_keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword pairs that co-occur in negative reviews, with their lift."""
    return keyword_network.complaint_keyword_pairs(
        *Snapshot(spark, data_dir).tables("keywords", "reviews")
    )


def complaint_keyword_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank complaint keywords by their centrality in the co-occurrence graph."""
    return keyword_network.complaint_keyword_rank(
        *Snapshot(spark, data_dir).tables("keywords", "reviews")
    )


def complaint_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group complaint keywords into themes, the connected components of strongly associated words."""
    return keyword_network.complaint_themes(
        *Snapshot(spark, data_dir).tables("keywords", "reviews")
    )


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics of negative reviews, with their top keywords and monthly share."""
    return topics.complaint_topics(
        *Snapshot(spark, data_dir).tables("keywords", "reviews")
    )
