"""Watch list suggestions based on distributional similarity to the issue terms.

Each word is represented by a sparse vector of the context words that co-occur with it significantly more often than
expected by chance. Storing the vectors as a table needs only joins and aggregations, is deterministic, and avoids
holding a vocabulary-sized model on a single machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.defaults import MIN_KEYWORD_LENGTH
from reviewtide.functions.columns import sum_columns
from reviewtide.functions.issues import DEFAULT_ISSUE_MONITOR, IssueMonitor
from reviewtide.functions.korean import written_words
from reviewtide.operators.joins import lookup
from reviewtide.operators.morphology import analyse_words, build_vocabulary
from reviewtide.operators.ranking import top_per_group
from reviewtide.sources.scratch import materialize

# Standard deviations by which a co-occurrence count must exceed its expected value. A common word occasionally
# appears in every context, and would otherwise be similar to every word.
_MIN_EXCESS = 1.5
# Minimum vector norm, in standard deviations. The direction of a shorter vector is dominated by noise.
_MIN_LENGTH = 2


def issue_term_synonyms(
    reviews: DataFrame,
    monitor: IssueMonitor = DEFAULT_ISSUE_MONITOR,
    limit: int = 10,
    min_count: int = 5,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Find the nearest nouns to each observed issue term, with a cosine `similarity` of at least `min_similarity`.

    Each term gets two lists of up to `limit` words. Words that the watch list does not match are the suggestions.
    Words that it already matches (`is_watched`) show how similar a related word can be, and are ranked separately so
    that they do not displace the suggestions.
    """
    vectors = materialize(word_vectors(reviews, min_count))
    norms = vectors.groupBy("word").agg(F.expr("sqrt(sum(weight * weight)) AS length"))
    term_vectors = lookup(
        vectors.filter(F.col("word").isin(*monitor.terms)), norms, "word"
    )
    unit_term_vectors = term_vectors.selectExpr(
        "word AS term", "side", "context", "weight / length AS term_weight"
    )
    candidates = (
        lookup(vectors, unit_term_vectors, "side", "context")
        .filter("word != term")
        .groupBy("term", "word")
        .agg(F.expr("sum(weight * term_weight) AS overlap"))
        .join(norms.filter(F.col("length") >= _MIN_LENGTH), "word")
        .withColumns(
            {
                "similarity": F.expr("round(overlap / length, 6)"),
                "is_watched": monitor.any_in("word"),
            }
        )
        .filter(F.col("similarity") >= min_similarity)
    )
    top_candidates = top_per_group(
        candidates, ["term", "is_watched"], [F.desc("similarity"), "word"], limit
    )
    return top_candidates.select("term", "is_watched", "place", "word", "similarity")


def word_vectors(reviews: DataFrame, min_count: int = 5) -> DataFrame:
    """Build sparse noun vectors with a positive `weight` per `word`, `side` and adjacent `context` word.

    Inflected forms of a noun are counted together. Nouns and contexts with fewer than `min_count` occurrences are
    dropped as too rare to estimate reliably.
    """
    bigram_expr = "transform(words, (word, i) -> struct(word, get(words, i + 1)))"
    bigrams = materialize(
        reviews.select(written_words(F.col("review_text")).alias("words"))
        .select(F.inline(F.expr(bigram_expr)).alias("first", "second"))
        .groupBy("first", "second")
        .agg(F.count("*").alias("frequency"))
    )
    words = materialize(
        bigrams.groupBy(F.col("first").alias("word")).agg(*sum_columns("frequency"))
    )
    analysed = analyse_words(words, build_vocabulary(words))
    nouns = analysed.selectExpr(
        "word", "if(size(nouns) = 1, get(nouns, 0), NULL) AS noun"
    )
    context_pairs = bigrams.selectExpr(
        "stack(2, first, 'after', second, second, 'before', first) AS (word, side, context)",
        "frequency",
    )
    counts = materialize(
        lookup(context_pairs, nouns, "word")
        .groupBy(F.col("noun").alias("word"), "side", "context")
        .agg(*sum_columns("frequency"))
    ).filter(F.length("word") >= MIN_KEYWORD_LENGTH)

    word_totals = (
        counts.filter("side = 'after'")
        .groupBy("word")
        .agg(F.sum("frequency").alias("word_total"))
    )
    context_totals = counts.groupBy("side", "context").agg(
        F.sum("frequency").alias("context_total")
    )
    with_word_totals = lookup(
        counts, word_totals.filter(F.col("word_total") >= min_count), "word"
    )
    with_totals = lookup(
        with_word_totals,
        context_totals.filter(F.col("context_total") >= min_count),
        "side",
        "context",
    )
    expected_count = (
        F.col("word_total")
        / word_totals.agg(F.sum("word_total")).scalar()
        * F.col("context_total")
    )
    # Stabilise the variance: twice the square root of a Poisson count has a standard deviation of about 1, however
    # large the count.
    weight = 2 * (F.sqrt("frequency") - F.sqrt(expected_count + 0.25)) - _MIN_EXCESS
    return with_totals.select("word", "side", "context", weight.alias("weight")).filter(
        "weight > 0"
    )
