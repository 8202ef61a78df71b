"""Collection metrics: query yield, query overlap, fetch failures and blogger activity.

Items are aggregated to one row per link and target before any window function. This limits skew: however often a link
is fetched, its window partition has at most one row per target.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.defaults import NEGATIVE, POSITIVE
from reviewtide.functions.calendar import monday_of, time_bucket
from reviewtide.functions.columns import sum_columns
from reviewtide.functions.measures import label_count
from reviewtide.operators.joins import lookup
from reviewtide.operators.responses import (
    RESPONSE_KEY,
    deduplicate_posts,
    item_count,
    parse_page,
    search_items,
    with_review_text,
    with_target,
)
from reviewtide.operators.sentiment import Lexicon
from reviewtide.sources.scratch import materialize

RUN_GAP_MINUTES = 30
FETCH_COUNTS = ("page_cnt", "failed_cnt", "empty_cnt", "item_cnt")

_VERSION_SLOT_MINUTES = 1


def linked_items(responses: DataFrame) -> DataFrame:
    """Return search items with a non-empty link, regardless of their text."""
    return search_items(responses).filter("link != ''")


def query_yield(responses: DataFrame, targets: DataFrame) -> DataFrame:
    """Count each target's pages, items, distinct links, links no other target found, and links it found first."""
    page_links = F.array_compact(parse_page()["items"])["link"]
    pages = materialize(
        with_target(responses, targets).select(
            *RESPONSE_KEY, "target_rank", page_links.alias("links")
        )
    )
    fetch_counts = (
        pages.select(*RESPONSE_KEY, F.array_size("links").alias("item_cnt"))
        .distinct()
        .groupBy("search_query")
        .agg(F.count("*").alias("page_cnt"), *sum_columns("item_cnt"))
    )
    link_window = Window.partitionBy("link")
    link_counts = (
        pages.withColumn("link", F.explode("links"))
        .filter("link != ''")
        .groupBy("link", "search_query", "target_rank")
        .agg(F.min("fetched_at").alias("found_at"))
        .select(
            "search_query",
            F.count("*").over(link_window).alias("finders"),
            F.row_number()
            .over(link_window.orderBy("found_at", "target_rank", "search_query"))
            .alias("place"),
        )
        .groupBy("search_query")
        .agg(
            F.count("*").alias("link_cnt"),
            F.expr("count_if(finders = 1) AS exclusive_cnt"),
            F.expr("count_if(place = 1) AS first_cnt"),
        )
    )
    queries = targets.select("search_query", "category")
    return (
        queries.join(fetch_counts, "search_query", "left")
        .join(link_counts, "search_query", "left")
        .fillna(0)
    )


def category_overlap(responses: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the count and share of each category's links assigned to another category that found them first."""
    first_category = F.first("other_category").over(
        Window.partitionBy("link").orderBy("found", "other_category")
    )
    overlap = (
        linked_items(with_target(responses, targets))
        .groupBy("link", F.col("category").alias("other_category"))
        .agg(F.min(F.struct("fetched_at", "target_rank")).alias("found"))
        .withColumn("kept_category", first_category)
        .groupBy("kept_category", "other_category")
        .agg(F.count("*").alias("link_cnt"))
    )
    total_links = F.sum("link_cnt").over(Window.partitionBy("other_category"))
    return overlap.withColumn("lost_share", F.col("link_cnt") / total_links).filter(
        "kept_category != other_category"
    )


def edited_posts(responses: DataFrame) -> DataFrame:
    """Return the version history of each link whose text changed between fetches. A revert counts as a new version.

    A popular link can appear in most responses, so its full history is never sorted in one partition. Versions are
    numbered within one-minute slots, then offset by a running total over one summary row per slot.
    """
    observations = with_review_text(linked_items(responses.distinct()))
    slot_window = Window.partitionBy("link", "slot").orderBy(*RESPONSE_KEY, "pos")
    slot_versions = materialize(
        observations.withColumn(
            "slot", time_bucket("fetched_at", _VERSION_SLOT_MINUTES)
        )
        .withColumn(
            "is_edit", F.col("review_text") != F.lag("review_text").over(slot_window)
        )
        .withColumn("edits", F.count_if("is_edit").over(slot_window))
        .groupBy("link", "slot", "edits", "review_text")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("sightings"),
        )
    )
    link_window = Window.partitionBy("link").orderBy("slot")
    starts_new_version = ~F.equal_null("opening", F.lag("closing").over(link_window))
    slot_offsets = (
        slot_versions.groupBy("link", "slot")
        .agg(
            F.min_by("review_text", "edits").alias("opening"),
            F.max_by("review_text", "edits").alias("closing"),
            F.max("edits").alias("edits"),
        )
        .select(
            "link",
            "slot",
            "edits",
            (starts_new_version.cast("int") + F.col("edits")).alias("versions"),
        )
        .withColumn(
            "opening_version", F.sum("versions").over(link_window) - F.col("edits")
        )
        .withColumn("all_versions", F.sum("versions").over(Window.partitionBy("link")))
        .filter("all_versions > 1")
    )
    return (
        lookup(
            slot_versions,
            slot_offsets.select("link", "slot", "opening_version"),
            "link",
            "slot",
        )
        .groupBy(
            "link",
            F.expr("int(opening_version + edits)").alias("version"),
            "review_text",
        )
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            *sum_columns("sightings"),
        )
    )


def collection_gaps(responses: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each target's ranges of consecutive weeks with no items, and count the requests made in each range."""
    week = monday_of("fetched_at")
    weekly_coverage = (
        responses.select(*RESPONSE_KEY, (item_count() > 0).alias("has_items"))
        .distinct()
        .groupBy("search_query", week.alias("week"))
        .agg(F.count("*").alias("attempts"), F.max("has_items").alias("covered"))
    )
    period = responses.agg(F.min(week).alias("first"), F.max(week).alias("last"))
    weeks = period.selectExpr(
        "transform(sequence(0, datediff(last, first), 7), days -> first + days)"
    ).scalar()
    gap_id = F.count_if("covered").over(
        Window.partitionBy("search_query").orderBy("week")
    )
    return (
        targets.select("search_query", weeks.alias("weeks"))
        .select("search_query", F.explode("weeks").alias("week"))
        .join(weekly_coverage, ["search_query", "week"], "left")
        .fillna({"attempts": 0, "covered": False})
        .withColumn("gap", gap_id)
        .filter("NOT covered")
        .groupBy("search_query", "gap")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.count("*").alias("week_cnt"),
            *sum_columns("attempts"),
        )
        .drop("gap")
    )


def blogger_activity(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Summarize each named blogger's post, category and sentiment counts, active period and peak daily post count."""
    labelled_posts = lexicon.label(deduplicate_posts(posts).filter("blogger != ''"))
    daily_count = F.sum("post_cnt").over(Window.partitionBy("blogger", "review_date"))
    return (
        labelled_posts.groupBy("blogger", "review_date", "product_id")
        .agg(
            F.count("*").alias("post_cnt"), label_count(POSITIVE), label_count(NEGATIVE)
        )
        .withColumn(
            "day_cnt", F.when(F.isnull("review_date"), 0).otherwise(daily_count)
        )
        .groupBy("blogger")
        .agg(
            *sum_columns("post_cnt"),
            F.count_distinct("product_id").alias("category_cnt"),
            *sum_columns("positive_cnt", "negative_cnt"),
            F.min("review_date").alias("first_post"),
            F.max("review_date").alias("last_post"),
            F.max("day_cnt").alias("busiest_day_cnt"),
        )
    )


def fetch_slots(responses: DataFrame, gap_minutes: int = RUN_GAP_MINUTES) -> DataFrame:
    """Deduplicate responses and compute `FETCH_COUNTS` per query and time slot. Supports streaming input.

    The slot length equals the maximum gap within a run, so all responses in a slot belong to the same run.
    """
    return (
        responses.select(*RESPONSE_KEY, item_count().alias("items"))
        .dropDuplicates(list(RESPONSE_KEY))
        .groupBy("search_query", time_bucket("fetched_at", gap_minutes).alias("slot"))
        .agg(
            F.min("fetched_at").alias("run_start"),
            F.max("fetched_at").alias("run_end"),
            F.expr("count(*) AS page_cnt"),
            F.expr("count_if(items IS NULL) AS failed_cnt"),
            F.expr("count_if(items = 0) AS empty_cnt"),
            F.expr("sum(coalesce(items, 0)) AS item_cnt"),
        )
    )


def fetch_runs(slots: DataFrame, gap_minutes: int = RUN_GAP_MINUTES) -> DataFrame:
    """Sessionize the output of `fetch_slots` into runs of fetches that are at most `gap_minutes` apart."""
    query_window = Window.partitionBy("search_query").orderBy("slot")
    run_cutoff = F.lag("run_end").over(query_window) + F.make_dt_interval(
        mins=F.lit(gap_minutes)
    )
    return (
        slots.withColumn("starts_run", F.col("run_start") > run_cutoff)
        .withColumn("run", F.count_if("starts_run").over(query_window))
        .groupBy("search_query", "run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            *sum_columns(*FETCH_COUNTS),
        )
        .drop("run")
    )
