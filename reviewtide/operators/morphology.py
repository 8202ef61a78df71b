"""Rule-based Korean noun extraction, using a vocabulary learned from reviews.

Korean attaches particles and endings to nouns, and product reviews contain many names missing from dictionaries. A
real noun appears in several surface forms (소음, 소음이, 소음도), while an incorrect split appears in only one. The
grammar therefore generates candidate analyses for each distinct word, and the stem with the most forms in the
vocabulary is selected. If no candidate stem is in the vocabulary, the grammar's preference score is used.

Learning and applying the vocabulary are separate steps. For a fixed vocabulary, a text has the same nouns in any batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.defaults import MIN_KEYWORD_LENGTH
from reviewtide.functions.columns import sum_columns
from reviewtide.functions.korean import is_content_word, noun_candidates, written_words
from reviewtide.operators.joins import lookup
from reviewtide.operators.keywords import keyword_frequencies
from reviewtide.operators.ranking import last_per_key
from reviewtide.operators.word_lists import WordList
from reviewtide.sources.scratch import materialize

# A word this frequent is not a spacing error, and any other forms it has would have appeared in the corpus.
_ESTABLISHED_FREQUENCY = 10
_MIN_RUN_ON_LENGTH = 5


def learn_vocabulary(reviews: DataFrame) -> DataFrame:
    """Learn a stem vocabulary from the reviews, with schema `schemas.NOUN_VOCABULARY`."""
    return build_vocabulary(
        _count_surface_forms(reviews).groupBy("word").agg(*sum_columns("frequency"))
    )


def build_vocabulary(word_counts: DataFrame) -> DataFrame:
    """Find the stems with multiple `forms` or one frequent form, given each distinct `word` and its `frequency`.

    `is_noun` flags stems that are the best analysis of at least one word.
    """
    analyses = materialize(_candidate_analyses(word_counts))
    stem_stats = analyses.groupBy("stem").agg(
        F.count_distinct("word").alias("forms"), F.max("frequency").alias("most")
    )
    stems = materialize(
        stem_stats.filter(f"forms > 1 OR most >= {_ESTABLISHED_FREQUENCY}")
        .drop("most")
        .dropna()
    )
    nouns = (
        _select_best_analyses(analyses, stems)
        .selectExpr("noun AS stem", "true AS is_noun")
        .distinct()
    )
    return materialize(stems.join(nouns, "stem", "left").fillna({"is_noun": False}))


def analyse_words(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Extract the `nouns` in each distinct `word`. The result depends only on the word and the vocabulary.

    A word usually contains at most one noun. A long out-of-vocabulary word may be missing spaces, so it is segmented
    into known nouns if it contains several or cannot be analysed as a single noun.
    """
    best = materialize(
        _select_best_analyses(
            _candidate_analyses(words.select("word")),
            vocabulary.select("stem", "forms"),
        )
    )
    is_run_on = ~F.col("is_known") & (
        F.length(F.coalesce("noun", "word")) >= _MIN_RUN_ON_LENGTH
    )
    known_nouns = WordList(
        vocabulary.filter("is_noun AND stem RLIKE '[가-힣]{2}'").select("stem")
    )
    segmented = known_nouns.segment(best.filter(is_run_on), "word", "word", "parts")
    single_nouns = best.filter(~is_run_on & F.isnotnull("noun")).selectExpr(
        "word", "array(noun) AS nouns"
    )
    return single_nouns.union(
        segmented.selectExpr(
            "word", "if(noun IS NULL OR size(parts) > 1, parts, array(noun))"
        )
    )


def morphological_keywords(
    reviews: DataFrame,
    vocabulary: DataFrame | None = None,
    min_length: int = MIN_KEYWORD_LENGTH,
) -> DataFrame:
    """Return keyword rows for each review's nouns, stripping particles and endings: 소음이 and 소음도 become 소음.

    If `vocabulary` is omitted, it is learned from the input reviews.
    """
    words = materialize(_count_surface_forms(reviews))
    word_counts = materialize(words.groupBy("word").agg(*sum_columns("frequency")))
    analysed = analyse_words(
        word_counts, build_vocabulary(word_counts) if vocabulary is None else vocabulary
    )
    nouns = analysed.select("word", F.explode_outer("nouns").alias("keyword")).filter(
        F.length("keyword") >= min_length
    )
    return (
        lookup(words, nouns, "word")
        .groupBy("review_id", "keyword")
        .agg(*sum_columns("frequency"))
    )


def with_nouns(reviews: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add the nouns from `morphological_keywords` as a `tokens` column, for use as a `KeywordExtractor`."""
    occurrences = F.flatten(
        F.collect_list(F.array_repeat("keyword", F.col("frequency").cast("int")))
    )
    nouns = (
        morphological_keywords(reviews, vocabulary)
        .groupBy("review_id")
        .agg(occurrences.alias("tokens"))
    )
    return reviews.join(nouns, "review_id", "left")


def _count_surface_forms(reviews: DataFrame) -> DataFrame:
    return keyword_frequencies(reviews, written_words).withColumnRenamed(
        "keyword", "word"
    )


def _candidate_analyses(words: DataFrame) -> DataFrame:
    return words.filter(is_content_word(F.col("word"))).select(
        "*", F.inline_outer(noun_candidates(F.col("word")))
    )


def _select_best_analyses(analyses: DataFrame, stems: DataFrame) -> DataFrame:
    """Select the best `noun` for each `word`, or null. `is_known` flags stems found in the vocabulary."""
    best = last_per_key(
        lookup(analyses, stems, "stem", how="left"), ["word"], ["forms", "preference"]
    )
    stem = F.col("stem")
    is_known = F.isnotnull("forms")
    has_multiple_forms = is_known & (F.col("forms") > 1)
    is_plausible = (F.col("preference") >= 0) & ~(is_known & F.col("may_be_verb"))
    noun = F.when((has_multiple_forms | is_plausible) & is_content_word(stem), stem)
    return best.select("word", noun.alias("noun"), is_known.alias("is_known"))
