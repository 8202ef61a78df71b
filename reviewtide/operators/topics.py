"""Unsupervised topic modelling of negative reviews."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.defaults import MIN_KEYWORD_LENGTH, NEGATIVE
from reviewtide.functions.calendar import month_label, month_start
from reviewtide.functions.measures import has_sentiment
from reviewtide.operators.joins import lookup
from reviewtide.operators.keywords import review_keywords
from reviewtide.operators.lda import fit_topics, with_topic_weights
from reviewtide.operators.ranking import top_per_group
from reviewtide.schemas import literal_table
from reviewtide.sizing import choose_static_partition_count
from reviewtide.sources.scratch import materialize

NO_TOPIC = 0
_MAX_SHARE = 0.6


def complaint_topics(
    keywords: DataFrame,
    reviews: DataFrame,
    topics: int = 12,
    words: int = 10,
    num_features: int = 1 << 14,
    passes: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Fit an LDA model to the complaints and return one row per topic and month (null for undated reviews).

    `top_keywords` describes the topic, `review_cnt` counts the month's complaints in which it is dominant, and `share`
    is its mean weight across all of the month's complaints, so shares sum to 1 per month. Every complaint is counted.
    Those with no usable keyword are assigned to topic 0, which has no keywords. A keyword is usable if it has at least
    two characters and does not occur in most complaints.

    Usable keywords are hashed into `num_features` buckets, which bounds the model size regardless of the vocabulary.
    Each of the training `passes` draws on all complaints.
    """
    complaints = reviews.filter(has_sentiment(NEGATIVE)).select(
        "review_id", month_start("review_date").alias("month")
    )
    keyword_rows = materialize(
        review_keywords(
            keywords.filter(F.length("keyword") >= MIN_KEYWORD_LENGTH), complaints
        )
    )
    max_doc_freq = _MAX_SHARE * keyword_rows.agg(F.count_distinct("review_id")).scalar()
    stop_words = materialize(
        keyword_rows.groupBy("keyword").count().filter(F.col("count") > max_doc_freq)
    )

    # Inference costs far more per row than shuffling, so use a static partition count rather than sizing by bytes.
    word_bags = materialize(
        lookup(keyword_rows, stop_words, "keyword", how="anti")
        .repartition(choose_static_partition_count(keyword_rows), "review_id")
        .groupBy("review_id")
        .agg(F.collect_list("keyword").alias("words"))
        .sortWithinPartitions("review_id")
    )
    mixtures = _infer_topic_mixtures(word_bags, topics, num_features, passes, seed)
    shares = _monthly_shares(complaints.join(mixtures, "review_id", "left"))
    summary = shares.join(
        _describe_topics(mixtures, topics, words), "topic", "left"
    ).fillna({"top_keywords": ""})
    return summary.select("topic", "top_keywords", "ym", "review_cnt", "share")


def _infer_topic_mixtures(
    word_bags: DataFrame, num_topics: int, num_features: int, passes: int, seed: int
) -> DataFrame:
    """Fit the topic model and return each bag of `words` with its topic `weights`."""
    if word_bags.isEmpty():
        return literal_table(
            word_bags.sparkSession,
            "review_id string, words array<string>, weights array<double>",
            [],
        )
    documents = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features
    ).transform(word_bags)
    model = fit_topics(documents, num_topics, num_features, passes, seed)
    return materialize(with_topic_weights(documents, model))


def _describe_topics(mixtures: DataFrame, num_topics: int, num_words: int) -> DataFrame:
    """Return each topic's most distinctive keywords, ranked by weighted log lift.

    Ranking by probability alone would list the same words for every topic.
    """
    weight_sums = F.array(
        *(F.sum(F.col("weights")[topic]) for topic in range(num_topics))
    ).alias("weights")
    occurrences = mixtures.select(F.explode("words").alias("keyword"), "weights")
    by_keyword = materialize(
        occurrences.groupBy("keyword").agg(F.count("*").alias("uses"), weight_sums)
    )
    total_count, topic_totals = by_keyword.agg(F.sum("uses"), weight_sums).first()
    topic_shares = F.lit(
        [total / total_count if total_count else 1.0 for total in topic_totals]
    )

    keyword_weights = by_keyword.select(
        "keyword", "uses", F.posexplode("weights").alias("index", "weight")
    )
    lift = F.col("weight") / F.col("uses") / F.get(topic_shares, "index")
    scored = keyword_weights.withColumn(
        "relevance", F.round(F.col("weight") * F.ln(lift), 6)
    )
    ranked = top_per_group(
        scored, ["index"], [F.desc("relevance"), "keyword"], num_words
    )
    top_words = F.sort_array(F.collect_list(F.struct("place", "keyword")))["keyword"]
    return ranked.groupBy((F.col("index") + 1).alias("topic")).agg(
        F.array_join(top_words, ",").alias("top_keywords")
    )


def _monthly_shares(complaints: DataFrame) -> DataFrame:
    monthly = (
        complaints.withColumn(
            "main", F.expr("array_position(weights, array_max(weights)) - 1")
        )
        .select("month", "main", F.posexplode_outer("weights").alias("index", "weight"))
        .groupBy("index", "month")
        .agg(
            F.expr("count_if(index <=> main) AS review_cnt"),
            F.expr("sum(coalesce(weight, 1)) AS weight"),
        )
    )
    return monthly.select(
        F.coalesce(F.col("index") + 1, F.lit(NO_TOPIC)).alias("topic"),
        month_label("month").alias("ym"),
        "review_cnt",
        (F.col("weight") / F.sum("weight").over(Window.partitionBy("month"))).alias(
            "share"
        ),
    )
