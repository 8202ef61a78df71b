"""Tools for lexicon maintainers to evaluate current label quality and the impact of proposed changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.defaults import LABELS, NEGATIVE, POSITIVE
from reviewtide.functions.columns import sum_columns
from reviewtide.functions.measures import is_rated, valid_rating
from reviewtide.operators.joins import with_product
from reviewtide.operators.keywords import review_keywords
from reviewtide.operators.ranking import top_per_group
from reviewtide.operators.sentiment import Lexicon, label_from_margin
from reviewtide.operators.word_lists import WordList
from reviewtide.sources.scratch import materialize


def lexicon_change_impact(
    reviews: DataFrame, products: DataFrame, current: Lexicon, draft: Lexicon
) -> DataFrame:
    """Count label transitions per category under a draft lexicon. Unknown products fall under a null category."""
    labelled = draft.label(current.label(reviews, "current_label"), "draft_label")
    transitions = (
        labelled.groupBy("product_id", "current_label", "draft_label")
        .agg(F.count("*").alias("cnt"))
        .join(products, "product_id", "left")
        .groupBy("category", "current_label", "draft_label")
        .agg(*sum_columns("cnt"))
    )
    return transitions.withColumn(
        "share",
        F.col("cnt")
        / F.sum("cnt").over(Window.partitionBy("category", "current_label")),
    )


def lexicon_term_usage(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each term's review count, mean valid rating and the number of labels that would change without it."""
    terms_by_polarity = F.create_map(
        F.lit(POSITIVE), "pos_found", F.lit(NEGATIVE), "neg_found"
    )
    matches = (
        lexicon.match(reviews)
        .select(
            "star_rating",
            F.expr("size(pos_found) - size(neg_found) AS margin"),
            terms_by_polarity.alias("found"),
        )
        .select(
            "star_rating", "margin", F.explode_outer("found").alias("polarity", "terms")
        )
        .select("star_rating", "margin", "polarity", F.explode("terms").alias("term"))
    )
    margin_without_term = F.col("margin") - F.when(
        F.col("polarity") == POSITIVE, 1
    ).otherwise(-1)
    usage = matches.groupBy("term", "polarity").agg(
        F.count("*").alias("review_cnt"),
        F.count_if(F.signum("margin") != F.signum(margin_without_term)).alias(
            "decisive_cnt"
        ),
        F.avg(valid_rating()).alias("avg_star"),
    )
    return (
        lexicon.entries()
        .join(usage, ["term", "polarity"], "left")
        .fillna(0, ["review_cnt", "decisive_cnt"])
    )


def lexicon_candidates(
    keywords: DataFrame, reviews: DataFrame, known_terms: WordList, min_reviews: int = 5
) -> DataFrame:
    """Return keywords containing no `known_terms`, with the smoothed odds ratio of low (1-2) to high (4-5) ratings."""
    non_neutral_reviews = reviews.filter("star_rating IN (1, 2, 4, 5)").selectExpr(
        "review_id", "star_rating < 3 AS is_low"
    )
    count_exprs = [
        F.expr("count_if(is_low) AS low_cnt"),
        F.expr("count_if(NOT is_low) AS high_cnt"),
    ]
    counts = (
        review_keywords(keywords, non_neutral_reviews, "is_low")
        .groupBy("keyword")
        .agg(*count_exprs)
    )
    # Materialize so the known-term filter runs once per keyword instead of being pushed down to every row.
    frequent = materialize(counts.filter(F.expr("low_cnt + high_cnt") >= min_reviews))
    candidates = known_terms.find_all(
        frequent, "keyword", "keyword", "covering"
    ).filter("size(covering) = 0")
    low_odds, high_odds = (
        f"({count_col} + 0.5D) / (totals.{count_col} - {count_col} + 0.5D)"
        for count_col in ("low_cnt", "high_cnt")
    )
    return candidates.withColumn(
        "totals", non_neutral_reviews.agg(F.struct(*count_exprs)).scalar()
    ).selectExpr(
        "keyword", "low_cnt", "high_cnt", f"({low_odds}) / ({high_odds}) AS odds_ratio"
    )


def rating_label_agreement(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute precision and recall for each lexicon label, using labels derived from star ratings as ground truth."""
    rated = lexicon.label(reviews.filter(is_rated()), "from_text")
    confusion_matrix = rated.groupBy(
        "from_text", label_from_margin(F.col("star_rating") - 3).alias("from_stars")
    ).count()

    def build_label_counts(label: str):
        by_rating = F.col("from_stars") == label
        by_text = F.col("from_text") == label
        conditions = {
            "by_rating": by_rating,
            "by_text": by_text,
            "agreed": by_rating & by_text,
        }
        counts = (
            F.sum(F.when(condition, F.col("count"))).alias(name)
            for name, condition in conditions.items()
        )
        return F.struct(F.lit(label).alias("sentiment"), *counts)

    label_counts = (
        confusion_matrix.agg(F.array(*map(build_label_counts, LABELS)).alias("lines"))
        .select(F.inline_outer("lines"))
        .fillna(0)
    )
    return label_counts.withColumns(
        {
            "label_precision": F.try_divide("agreed", "by_text"),
            "label_recall": F.try_divide("agreed", "by_rating"),
        }
    )


def label_audit_sample(
    reviews: DataFrame, products: DataFrame, sample_size: int = 20, seed: str = "audit:"
) -> DataFrame:
    """Draw a deterministic sample for manual audit, stratified by category and label.

    Weights sum to each stratum's size. Reviews are selected by a hash of the seed and review ID, so the sample does
    not depend on row order or partitioning.
    """
    labelled = reviews.filter("sentiment IS NOT NULL").select(
        "review_id", "product_id", "sentiment"
    )
    strata = with_product(labelled, products, "category").select(
        "review_id", F.struct("category", "sentiment").alias("stratum")
    )
    sampled_ids = top_per_group(
        strata,
        ["stratum"],
        [F.md5(F.concat(F.lit(seed), "review_id")), "review_id"],
        sample_size,
    )
    sample = materialize(sampled_ids.join(strata.groupBy("stratum").count(), "stratum"))
    weight = F.col("count") / F.least("count", F.lit(sample_size))
    return sample.join(reviews.select("review_id", "review_text"), "review_id").select(
        "review_id", "stratum.*", "place", "review_text", weight.alias("weight")
    )
