"""Aspect-based sentiment analysis. Reviews often mix praise and criticism, so each clause is labeled separately."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.defaults import MIN_KEYWORD_LENGTH, NEGATIVE, POSITIVE
from reviewtide.functions.measures import has_sentiment, label_count
from reviewtide.operators.joins import with_product
from reviewtide.operators.sentiment import Lexicon
from reviewtide.operators.word_lists import WordList
from reviewtide.schemas import literal_table

CLAUSE_DELIMITERS = "\n\r.,;!?~"
_CLAUSE_DELIMITER_PATTERN = f"[{CLAUSE_DELIMITERS}]"


def aspect_sentiment(
    reviews: DataFrame,
    products: DataFrame,
    lexicon: Lexicon,
    nouns: DataFrame,
    min_length: int = MIN_KEYWORD_LENGTH,
) -> DataFrame:
    """Aggregate clause-level sentiment by category and `aspect`, a noun from the single-column DataFrame `nouns`.

    `clause_cnt` and `review_cnt` count the clauses and reviews that mention the aspect. `hidden_cnt` counts negative
    clauses in reviews that are not negative overall, which review-level reports miss. `net_score` is the share of
    positive clauses minus the share of negative ones, from -1 to 1. Stored labels and ratings are ignored, reviews of
    unknown products are dropped, and a null category forms its own group.

    All counts are additive, so tasks shuffle one row per category and aspect rather than one per review or clause.
    """
    texts = with_product(
        reviews.select("review_id", "product_id", "review_text"), products, "category"
    )
    passages = _extract_aspect_clauses(
        lexicon.label(texts, into="overall"), nouns, min_length
    )
    mentions = lexicon.label(passages, key="passage").withColumn(
        "aspect", F.explode_outer("aspects")
    )
    is_clause = F.isnotnull("review_text")
    return (
        mentions.filter("aspect IS NOT NULL")
        .groupBy("category", "aspect")
        .agg(
            F.count_if(~is_clause).alias("review_cnt"),
            F.count_if(is_clause).alias("clause_cnt"),
            label_count(POSITIVE),
            label_count(NEGATIVE),
            F.count_if(has_sentiment(NEGATIVE) & (F.col("overall") != NEGATIVE)).alias(
                "hidden_cnt"
            ),
        )
        .withColumn("net_score", F.expr("(positive_cnt - negative_cnt) / clause_cnt"))
    )


def _extract_aspect_clauses(
    reviews: DataFrame, nouns: DataFrame, min_length: int
) -> DataFrame:
    """Return each clause that has `aspects` as `review_text`, plus a null-text row with all of the review's aspects.

    Each text is scanned once for both nouns and clause delimiters. The matches are then split at the same delimiters
    as the text.
    """
    # A noun that contains a delimiter can never occur within a clause.
    valid_nouns = nouns.toDF("term").filter(
        ~F.col("term").rlike(_CLAUSE_DELIMITER_PATTERN)
    )
    delimiters = literal_table(
        reviews.sparkSession, "term string", zip(CLAUSE_DELIMITERS)
    )
    segmented = WordList(valid_nouns.union(delimiters)).segment(
        reviews, "review_text", "review_id", "found"
    )

    def to_clause(text: Column, nouns_csv: Column) -> Column:
        aspects = F.filter(
            F.split(nouns_csv, ","), lambda noun: F.length(noun) >= max(min_length, 1)
        )
        return F.struct(text.alias("text"), F.array_distinct(aspects).alias("aspects"))

    terms = F.transform(
        "found", lambda term: F.when(term.isin(*CLAUSE_DELIMITERS), ";").otherwise(term)
    )
    clauses = F.zip_with(
        F.split("review_text", _CLAUSE_DELIMITER_PATTERN),
        F.split(F.array_join(terms, ","), ";"),
        to_clause,
    )
    all_aspects = F.array_distinct(F.flatten("clauses.aspects"))
    review_summary = F.struct(
        F.lit(None).cast("string").alias("text"), all_aspects.alias("aspects")
    )
    return (
        segmented.withColumn("clauses", clauses)
        .select(
            "review_id",
            "category",
            "overall",
            F.posexplode(F.array_append("clauses", review_summary)),
        )
        .filter("size(col.aspects) > 0")
        .selectExpr(
            "struct(review_id, pos) AS passage",
            "category",
            "overall",
            "col.text AS review_text",
            "col.aspects",
        )
    )
