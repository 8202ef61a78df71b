"""Parse raw search responses into items, posts and new reviews."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.defaults import BLOG_BRAND
from reviewtide.functions.columns import ColumnOrName, sum_columns
from reviewtide.functions.markup import clean_html
from reviewtide.functions.parsing import (
    STRICT_JSON,
    is_non_empty,
    parse_day,
    parse_object,
)
from reviewtide.functions.text import strip_space
from reviewtide.operators.joins import lookup
from reviewtide.operators.probes import narrow
from reviewtide.operators.ranking import first_per_key
from reviewtide.schemas import PRODUCTS, REVIEWS, SEARCH_ITEM, conform

RESPONSE_KEY = ("fetched_at", "search_query", "page_start")
ARRIVAL_ORDER = ("fetched_at", "target_rank", "page_start", "pos")
ACCEPTED_STATUSES = ("ok", "empty_page")

_ITEMS = f"items: array<{SEARCH_ITEM.simpleString()}>"
_JSON_STRING = r'"(?:(items)|(?:[^"\\]++|\\.)*+)"'


def parse_page(body: ColumnOrName = "body") -> Column:
    """Parse a response body into a struct with an `items` array. Non-object elements become null.

    The struct is null unless the body is exactly one complete JSON object, and `items` is null unless it is an array.
    Bodies that match the schema are parsed directly. The few others fall back to per-element parsing, which is slower
    but distinguishes malformed JSON from a schema mismatch and preserves valid items alongside invalid ones.
    """

    def require_items(page: Column) -> Column:
        return F.when(page["items"].isNotNull(), F.struct(page["items"].alias("items")))

    def parse_fallback(_: Column) -> Column:
        return F.struct(_parse_items_individually(body).alias("items"))

    return F.coalesce(
        parse_object(body, _ITEMS, require_items),
        parse_object(body, "items: string", parse_fallback),
    )


def _parse_items_individually(body: ColumnOrName) -> Column:
    """Parse each item of a well-formed body from its own JSON text.

    A string containing JSON would be mistaken for an object, so types are checked on a copy with its strings emptied.
    """

    def parse_elements(text: ColumnOrName) -> Column:
        return F.from_json(text, "items array<string>", STRICT_JSON)["items"]

    def parse_item(element: Column, masked: Column) -> Column:
        return F.when(
            F.coalesce(masked, element).startswith("{"),
            F.from_json(element, SEARCH_ITEM, STRICT_JSON),
        )

    masked_items = F.coalesce(
        parse_elements(F.regexp_replace(body, _JSON_STRING, '"$1"')),
        F.array().cast("array<string>"),
    )
    return F.zip_with(parse_elements(body), masked_items, parse_item)


def item_count(body: ColumnOrName = "body") -> Column:
    """Return the length of the body's `items` array, or null if it has none."""
    return F.array_size(parse_page(body)["items"])


def search_items(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per item, replacing `body` with a 0-based `pos` and its fields ('' if missing)."""
    passthrough_columns = [name for name in responses.columns if name != "body"]
    items = responses.select(
        *passthrough_columns, F.posexplode(parse_page()["items"]).alias("pos", "item")
    )
    return items.filter("item IS NOT NULL").select(
        *passthrough_columns, "pos", *item_fields()
    )


def item_fields() -> list[Column]:
    """Return the fields of the `item` struct as columns, defaulting missing values to ''."""
    return [
        F.expr(f"coalesce(item.{name}, '') AS {name}") for name in SEARCH_ITEM.names
    ]


def with_target(
    responses: DataFrame, targets: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the `target_rank` and `category` of each response's query. Unmatched responses are dropped by default."""
    return lookup(responses, targets, "search_query", how=how)


def review_text() -> Column:
    """Concatenate an item's cleaned title and description. The result may be empty."""
    cleaned = F.transform(
        F.array("title", "description"), lambda html: clean_html(html)
    )
    return strip_space(F.array_join(cleaned, " "))


def with_review_text(items: DataFrame) -> DataFrame:
    """Add `review_text` and drop items whose cleaned text is empty."""
    # A filter would be pushed below the projection and clean every item twice.
    return items.withColumn(
        "review_text", F.explode(F.array_remove(F.array(review_text()), ""))
    )


def normalize_reviews(responses: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one post per non-blank item in the responses to target queries, including duplicates."""
    return as_posts(with_review_text(search_items(with_target(responses, targets))))


def as_posts(items: DataFrame, *passthrough_columns: ColumnOrName) -> DataFrame:
    """Project items with target and text columns to the post schema, followed by `passthrough_columns`.

    The id is a hash of the raw link. The category comes from the search query, regardless of the post's text.
    Blog posts have no rating or votes, so both are set to zero.
    """
    return items.select(
        F.substring(F.md5("link"), 1, 16).alias("review_id"),
        F.col("category").alias("product_id"),
        F.lit(0).cast("bigint").alias("star_rating"),
        "review_text",
        parse_day("postdate", separator="").alias("review_date"),
        F.lit(0).cast("bigint").alias("helpful_cnt"),
        F.col("bloggername").alias("blogger"),
        *ARRIVAL_ORDER,
        *passthrough_columns,
    )


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Keep the first occurrence of each post, ordered by fetch time, target priority, page and position."""
    return first_per_key(posts, ["review_id"], ARRIVAL_ORDER)


def new_reviews(posts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return deduplicated posts that are not in `reviews` as pending reviews. Reads `posts` twice."""
    return conform(find_new_posts(posts, find_existing_ids(posts, reviews)), REVIEWS)


def find_existing_ids(posts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the post ids already in `reviews`. A small batch reads only the Parquet pages that could contain them."""
    return narrow(reviews.select("review_id"), posts, "review_id")


def find_new_posts(posts: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Deduplicate posts, exclude `existing_ids`, and set `collected_at` to the fetch time."""
    return (
        deduplicate_posts(posts)
        .join(existing_ids, "review_id", "anti")
        .withColumn("collected_at", F.col("fetched_at"))
    )


def ingest_counts(
    posts: DataFrame, inserted: DataFrame, targets: DataFrame
) -> DataFrame:
    """Count `parsed` posts and `inserted` reviews per target category, with a grand total under a null category."""
    counts = (
        targets.selectExpr("category", "0 AS parsed", "0 AS inserted")
        .union(posts.selectExpr("product_id", "1", "0"))
        .union(inserted.selectExpr("product_id", "0", "1"))
    )
    per_category = counts.groupBy("category").agg(*sum_columns("parsed", "inserted"))
    total = per_category.agg(*sum_columns("parsed", "inserted")).fillna(0)
    return per_category.unionByName(total, allowMissingColumns=True)


def placeholder_products(targets: DataFrame, run_day: date) -> DataFrame:
    """Build one placeholder product per target category, named after it, for its blog posts to reference."""
    category = F.col("category")
    return conform(
        targets.select(category).distinct(),
        PRODUCTS,
        product_id=category,
        product_name=category,
        brand=F.lit(BLOG_BRAND),
        price=F.lit(0),
        created_at=F.lit(run_day),
    )


def page_failure_reason() -> Column:
    """Return the reason a `body`, parsed as `page`, has no items array, or null. Callers can chain more `when`s."""
    return (
        F.when(~is_non_empty("body"), "no_body")
        .when(F.isnull("page"), "bad_json")
        .when(F.isnull("page.items"), "no_items")
    )


def classify_responses(responses: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each distinct response with its raw body, `copies`, `item_cnt` and `status` (first failure, or ok)."""
    deduplicated = (
        with_target(responses, targets, "left")
        .groupBy(*RESPONSE_KEY, "body", "target_rank")
        .count()
    )
    parsed = deduplicated.withColumn("page", parse_page())
    num_items = F.array_size("page.items")
    reason = (
        page_failure_reason()
        .when(num_items == 0, "empty_page")
        .when(F.isnull("target_rank"), "unknown_query")
    )
    return parsed.select(
        *RESPONSE_KEY,
        "body",
        reason.otherwise("ok").alias("status"),
        F.coalesce(num_items, F.lit(0)).cast("bigint").alias("item_cnt"),
        F.col("count").alias("copies"),
    )
