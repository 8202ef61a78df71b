"""Data quality checks that help catalog maintainers find errors that distort the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.defaults import NEGATIVE
from reviewtide.functions.korean import compose_hangul
from reviewtide.functions.measures import label_count
from reviewtide.functions.parsing import is_non_empty, parse_number
from reviewtide.operators.deliveries import DELIVERY_ORDER
from reviewtide.operators.joins import lookup
from reviewtide.operators.ranking import last_per_key
from reviewtide.sources.scratch import materialize


def missing_products(
    reviews: DataFrame, products: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Find reviewed product ids that are missing from the catalog. Reports by brand or category drop their reviews."""
    delivered_ids = (
        deliveries.select("product_id")
        .distinct()
        .withColumn("is_delivered", F.lit(True))
    )
    return (
        reviews.filter(is_non_empty("product_id"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("review_cnt"),
            label_count(NEGATIVE),
            F.min("collected_at").alias("missing_since"),
        )
        .join(
            products.selectExpr("product_id", "true AS is_stored"), "product_id", "left"
        )
        .filter("is_stored IS NULL")
        .drop("is_stored")
        .join(delivered_ids, "product_id", "left")
        .fillna({"is_delivered": False})
    )


def stale_prices(products: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find products whose stored price differs from the latest valid delivered price. Inserts never update a price."""
    delivered_prices = deliveries.select(
        "product_id", *DELIVERY_ORDER, parse_number("price").alias("latest_price")
    )
    latest_prices = last_per_key(
        delivered_prices.filter("latest_price > 0"), ["product_id"], DELIVERY_ORDER
    )
    return (
        products.join(latest_prices, "product_id")
        .filter("NOT price <=> latest_price")
        .selectExpr(
            "product_id",
            "category",
            "price AS stored_price",
            "latest_price",
            "received_at",
        )
    )


def brand_spellings(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Map brands that differ only in case, whitespace or Hangul composition to the spelling most products use."""
    normalized_brand = F.lower(
        F.regexp_replace(compose_hangul(F.col("brand")), r"\p{IsWhite_Space}", "")
    )
    spellings = materialize(
        products.join(reviews.groupBy("product_id").count(), "product_id", "left")
        .groupBy("brand")
        .agg(
            F.count("*").alias("product_cnt"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("review_cnt"),
        )
        .withColumn("folded", normalized_brand)
    )
    canonical_brands = spellings.groupBy("folded").agg(
        F.min_by("brand", F.struct(-F.col("product_cnt"), "brand")).alias(
            "usual_brand"
        ),
        F.count("*").alias("variants"),
    )
    variants = lookup(
        spellings, canonical_brands.filter("variants > 1 AND folded != ''"), "folded"
    )
    return variants.select("brand", "usual_brand", "product_cnt", "review_cnt")
