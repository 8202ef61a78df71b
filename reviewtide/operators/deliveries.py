"""Parsing, validation and deduplication of review and catalog records delivered as raw strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.calendar import day_of
from reviewtide.functions.parsing import is_non_empty, parse_day, parse_number
from reviewtide.operators.probes import narrow
from reviewtide.operators.ranking import first_per_key
from reviewtide.schemas import PRODUCTS, REVIEWS, conform

DELIVERY_ORDER = ("received_at", "delivery_id")
EDITABLE_COLUMNS = ("star_rating", "review_text", "helpful_cnt")

_PARSERS = {
    "star_rating": parse_number,
    "review_date": parse_day,
    "helpful_cnt": parse_number,
}


def parse_reviews(deliveries: DataFrame) -> DataFrame:
    """Parse the rating, date and helpful vote columns. Invalid values become null."""
    return deliveries.withColumns(
        {name: parse(name) for name, parse in _PARSERS.items()}
    )


def conform_reviews(deliveries: DataFrame) -> DataFrame:
    """Conform distinct deliveries to the reviews schema, listing invalid columns in `problems`.

    A record is `accepted` unless its id is missing. Other invalid values are set to null.
    """
    has_id = is_non_empty("review_id")
    parse_errors = [
        F.when(F.isnotnull(name) & parse(name).isNull(), name)
        for name, parse in _PARSERS.items()
    ]
    validated = deliveries.distinct().withColumns(
        {
            "problems": F.concat_ws(",", F.when(~has_id, "review_id"), *parse_errors),
            "accepted": has_id,
            "sentiment": F.lit(None).cast("string"),
            "collected_at": F.col("received_at"),
        }
    )
    return parse_reviews(validated).select(
        "delivery_id", *REVIEWS.names, "problems", "accepted"
    )


def rejected_reviews(deliveries: DataFrame) -> DataFrame:
    """Return the distinct deliveries without a review id, exactly as received."""
    return deliveries.filter(~is_non_empty("review_id")).distinct()


def find_new_products(deliveries: DataFrame, products: DataFrame) -> DataFrame:
    """Return the first delivery of each product not yet stored, conformed to the products schema."""
    new_products = _first_new_deliveries(deliveries, products, "product_id").withColumn(
        "price", parse_number("price")
    )
    return conform(new_products, PRODUCTS, created_at=day_of("received_at"))


def find_new_reviews(deliveries: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the first delivery of each review not yet stored, as a pending review."""
    new_reviews = parse_reviews(_first_new_deliveries(deliveries, reviews, "review_id"))
    return conform(new_reviews, REVIEWS, collected_at=F.col("received_at"))


def _first_new_deliveries(
    deliveries: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    first_deliveries = first_per_key(
        deliveries.filter(is_non_empty(key)), [key], DELIVERY_ORDER
    )
    return first_deliveries.join(
        narrow(existing.select(key), deliveries, key), key, "anti"
    )


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return each review's latest delivery, parsed, with `first_received` and the number of `versions` delivered.

    Supports streaming input: a late-arriving older record never overwrites a newer one.
    """
    value_cols = [
        name
        for name in deliveries.columns
        if name not in ("review_id", *DELIVERY_ORDER)
    ]
    latest = (
        deliveries.filter(is_non_empty("review_id"))
        .dropDuplicates(["delivery_id"])
        .groupBy("review_id")
        .agg(
            F.max(F.struct(*DELIVERY_ORDER, *value_cols)).alias("latest"),
            F.min("received_at").alias("first_received"),
            F.count("*").alias("versions"),
        )
    )
    return parse_reviews(
        latest.select("review_id", "latest.*", "first_received", "versions")
    )


def review_changes(deliveries: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the review rows to upsert from a feed, with `outcome` and `text_changed`.

    Updates apply only to rating, text and votes. A text change clears the sentiment, making the review pending again.
    """
    existing = narrow(reviews, deliveries, "review_id").select(
        "review_id", F.struct(*REVIEWS.names).alias("old")
    )
    is_new = F.isnull("old")
    text_changed = ~is_new & ~F.equal_null("review_text", "old.review_text")
    is_unchanged = F.expr(
        " AND ".join(f"{name} <=> old.{name}" for name in EDITABLE_COLUMNS)
    )
    insert_only_cols = {
        "product_id": "product_id",
        "review_date": "review_date",
        "collected_at": "first_received",
    }
    return (
        latest_versions(deliveries)
        .join(existing, "review_id", "left")
        .filter(is_new | ~is_unchanged)
        .select(
            "review_id",
            *EDITABLE_COLUMNS,
            *(
                F.when(is_new, F.col(src)).otherwise(F.col(f"old.{name}")).alias(name)
                for name, src in insert_only_cols.items()
            ),
            F.when(~text_changed, F.col("old.sentiment")).alias("sentiment"),
            F.when(is_new, "inserted").otherwise("updated").alias("outcome"),
            text_changed.alias("text_changed"),
        )
    )
