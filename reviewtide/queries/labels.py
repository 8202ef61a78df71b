"""Queries for sentiment labelling and lexicon maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.operators import aspects, keyword_network, label_quality, sentiment
from reviewtide.operators.sentiment import Lexicon
from reviewtide.operators.word_lists import WordList
from reviewtide.plans import enrich
from reviewtide.sources.snapshot import Snapshot
from reviewtide.sources.store import Store


def _load_reviews_and_lexicon(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Lexicon]:
    snapshot = Snapshot(spark, data_dir)
    return snapshot.spread("reviews"), Lexicon(snapshot.read("lexicon"))


def sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's positive and negative term counts and its sentiment label."""
    reviews, lexicon = _load_reviews_and_lexicon(spark, data_dir)
    return lexicon.score(reviews)


def aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clause-level sentiment per category and aspect, including complaints masked by the overall label."""
    reviews, lexicon = _load_reviews_and_lexicon(spark, data_dir)
    products, nouns = Snapshot(spark, data_dir).tables("products", "noun_dictionary")
    return aspects.aspect_sentiment(reviews, products, lexicon, nouns)


def label_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's stored label, falling back to the lexicon for pending reviews. Nothing is written."""
    reviews, lexicon = _load_reviews_and_lexicon(spark, data_dir)
    labelled = lexicon.label_pending(
        reviews.withColumn("was_pending", sentiment.is_pending())
    )
    return labelled.select("review_id", "sentiment", "was_pending")


def enrichment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dry-run enrichment counts: reviews per label, newly labelled reviews and keyword rows produced."""
    return sentiment.enrichment_counts(*_load_reviews_and_lexicon(spark, data_dir))


def enrich_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store labels and keywords for pending reviews, and return every review's label and added keyword counts."""
    snapshot = Snapshot(spark, data_dir)
    store = Store.working_copy(snapshot)
    result = enrich.enrich_pending(store, Lexicon(snapshot.read("lexicon")))
    keyword_counts = result.keywords.groupBy("review_id").agg(
        F.count("*").alias("keywords_added"),
        F.sum("frequency").alias("frequency_added"),
    )
    return (
        store.reviews.read()
        .select("review_id", "sentiment")
        .join(
            result.pending.selectExpr("review_id", "true AS was_pending"),
            "review_id",
            "left",
        )
        .join(keyword_counts, "review_id", "left")
        .fillna({"was_pending": False, "keywords_added": 0, "frequency_added": 0})
    )


def relabel_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel all reviews with the draft lexicon, and return each review's old and new label."""
    snapshot = Snapshot(spark, data_dir)
    store = Store.working_copy(snapshot)
    old_labels = store.reviews.read().selectExpr(
        "review_id", "sentiment AS old_sentiment"
    )
    new_labels = enrich.relabel_all(
        store, Lexicon(snapshot.read("lexicon_draft"))
    ).select("review_id", "sentiment")
    return old_labels.join(new_labels, "review_id").withColumn(
        "changed", ~F.equal_null("old_sentiment", "sentiment")
    )


def lexicon_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each category's labels would change if the draft lexicon replaced the current one."""
    reviews, current_lexicon = _load_reviews_and_lexicon(spark, data_dir)
    products, draft_terms = Snapshot(spark, data_dir).tables(
        "products", "lexicon_draft"
    )
    return label_quality.lexicon_change_impact(
        reviews, products, current_lexicon, Lexicon(draft_terms)
    )


def lexicon_term_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each term matches, how often it determines the label, and the associated ratings."""
    return label_quality.lexicon_term_usage(*_load_reviews_and_lexicon(spark, data_dir))


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords associated with low or high ratings that no current lexicon term covers."""
    keywords, reviews, lexicon = Snapshot(spark, data_dir).tables(
        "keywords", "reviews", "lexicon"
    )
    return label_quality.lexicon_candidates(
        keywords, reviews, WordList(lexicon.select("term"))
    )


def keyword_polarity_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the lexicon's polarity to other keywords through co-occurrence in reviews."""
    return keyword_network.propagate_keyword_polarity(
        *Snapshot(spark, data_dir).tables("keywords", "lexicon")
    )


def rating_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement between the lexicon's labels and customers' star ratings."""
    return label_quality.rating_label_agreement(
        *_load_reviews_and_lexicon(spark, data_dir)
    )


def label_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 reviews per category and label for manual auditing."""
    return label_quality.label_audit_sample(
        *Snapshot(spark, data_dir).tables("reviews", "products")
    )
