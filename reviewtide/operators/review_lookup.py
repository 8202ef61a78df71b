"""Point lookups of reviews for support and audits, without a full table scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.parsing import is_non_empty
from reviewtide.operators.joins import with_product
from reviewtide.operators.probes import KeyProbe, narrow
from reviewtide.sources.scratch import materialize

_REVIEW_COLUMNS = (
    "product_id",
    "star_rating",
    "review_text",
    "sentiment",
    "review_date",
    "collected_at",
)
_PRODUCT_COLUMNS = ("brand", "category")


def look_up_reviews(
    requests: DataFrame, products: DataFrame, reviews: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Return one row per distinct, non-empty requested `review_id`, with a `found` flag and its stored details.

    `keyword_rows` counts the review's keyword rows, including duplicates, and `keyword_list` concatenates its sorted
    distinct keywords. Ids that are not found get 0 and '', even if orphan keyword rows reference them. Any number of
    ids can be requested. On stored tables, small lookups read a few pages per id and large ones scan the buckets once.
    """
    requested_ids = requests.filter(is_non_empty("review_id")).select("review_id")
    probe = KeyProbe(requested_ids)
    keyword_summary = (
        probe.narrow(keywords.select("review_id", "keyword"))
        .groupBy("review_id")
        .agg(
            F.count("*").alias("keyword_rows"),
            F.array_join(F.sort_array(F.collect_set("keyword")), ",").alias(
                "keyword_list"
            ),
        )
    )
    matched_reviews = probe.narrow(
        reviews.select("review_id", *_REVIEW_COLUMNS)
    ).withColumn("found", F.lit(True))
    with_keywords = materialize(
        matched_reviews.join(keyword_summary, "review_id", "left")
    )
    enriched = with_product(
        with_keywords,
        narrow(products, with_keywords, "product_id"),
        *_PRODUCT_COLUMNS,
        how="left"
    )
    results = requested_ids.distinct().join(enriched, "review_id", "left")
    return results.fillna(
        {"found": False, "keyword_rows": 0, "keyword_list": ""}
    ).select(
        "review_id",
        "found",
        *_REVIEW_COLUMNS,
        *_PRODUCT_COLUMNS,
        "keyword_rows",
        "keyword_list"
    )
