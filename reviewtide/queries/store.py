"""Queries for store setup, ingestion, refresh, repair and data quality checks."""

from datetime import date, datetime, time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.defaults import LABELS
from reviewtide.operators import catalog_quality, integrity
from reviewtide.operators.keywords import with_keyword_row_count
from reviewtide.operators.review_lookup import look_up_reviews
from reviewtide.plans import enrich, feeds, refresh
from reviewtide.plans.backfill import backfill
from reviewtide.plans.concurrency import run_concurrently
from reviewtide.plans.rules import Rules
from reviewtide.queries import SNAPSHOT_DAY
from reviewtide.sources.landing import land_responses
from reviewtide.sources.scratch import ScratchFolder, materialize
from reviewtide.sources.snapshot import Snapshot
from reviewtide.sources.store import Store


def _count(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()


def store_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load a store, rerun setup, and return row, null and distinct counts for each stored column."""
    snapshot = Snapshot(spark, data_dir)
    store = Store.scratch(snapshot.read("reviews"))
    initial_dfs = {name: table.read() for name, table in store.tables.items()}
    store.load(snapshot)
    profiles = [
        integrity.profile_columns(table.read()).select(
            F.lit(name).alias("table_name"),
            "column_name",
            _count(initial_dfs[name]).alias("rows_before"),
            "row_cnt",
            "null_cnt",
            "distinct_cnt",
        )
        for name, table in Store.setup(spark, store.folder).tables.items()
    ]
    return reduce(DataFrame.union, profiles)


def full_refresh(
    spark: SparkSession, data_dir: str, run_day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Run the full weekly job and return a one-row summary of the final store and published outputs."""
    snapshot = Snapshot(spark, data_dir)
    landing_dir = ScratchFolder(spark).path
    store, rules, _ = run_concurrently(
        spark,
        lambda: Store.working_copy(snapshot),
        lambda: Rules.from_snapshot(snapshot),
        lambda: land_responses(
            snapshot.spread("search_responses"), landing_dir, compress=True
        ),
    )
    result = refresh.full_refresh(
        spark, landing_dir, store.folder, datetime.combine(run_day, time()), rules
    )
    spiking_terms = F.array_intersect(
        rules.watch.all_terms(), F.collect_list("keyword")
    )
    return result.summary.select(
        _count(store.products.read()).alias("product_rows"),
        "total",
        _count(store.keywords.read()).alias("keyword_rows"),
        _count(result.collection.inserted).alias("inserted"),
        "today_new",
        *LABELS,
        "top_neg",
        result.spikes.agg(F.array_join(spiking_terms, ",")).scalar().alias("spikes"),
        F.lit(result.reviews_export.row_count).cast("bigint").alias("exported_reviews"),
        F.lit(result.keywords_export.row_count)
        .cast("bigint")
        .alias("exported_keywords"),
    )


def weekly_backfill(
    spark: SparkSession, data_dir: str, run_day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Rebuild a store from archived responses alone and return each weekly run's notification as of its run date."""
    snapshot = Snapshot(spark, data_dir)
    archive_dir = ScratchFolder(spark).path
    responses = snapshot.spread("search_responses")
    land_responses(responses, archive_dir)
    return backfill(
        Store.scratch(responses), archive_dir, Rules.from_snapshot(snapshot), run_day
    )


def conform_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform raw reviews to the store schema and list validation errors. Records without an id are quarantined."""
    return feeds.validate_deliveries(
        Snapshot(spark, data_dir).read("incoming_reviews"), ScratchFolder(spark).path
    )


def append_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert catalog records with new ids and return all products, with inserted rows flagged."""
    snapshot = Snapshot(spark, data_dir)
    store = Store.working_copy(snapshot)
    base_version = store.products.version()
    feeds.append_products(store, snapshot.read("incoming_products"))
    return store.products.read_marked(base_version, "inserted")


def append_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert review records with new ids and return all reviews, with inserted rows flagged."""
    snapshot = Snapshot(spark, data_dir)
    store = Store.working_copy(snapshot)
    base_version = store.reviews.version()
    feeds.append_reviews(store, snapshot.read("incoming_reviews"))
    return store.reviews.read_marked(base_version, "inserted")


def upsert_review_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert edited and new reviews and return all reviews with their outcome and remaining keyword row count."""
    snapshot = Snapshot(spark, data_dir)
    store = Store.working_copy(snapshot)
    outcomes = feeds.upsert_reviews(store, snapshot.read("incoming_reviews")).select(
        "review_id", "outcome"
    )
    reviews = (
        store.reviews.read()
        .join(outcomes, "review_id", "left")
        .fillna({"outcome": "unchanged"})
    )
    return with_keyword_row_count(reviews, store.keywords.read())


def append_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append keywords for pending reviews, skipping existing (review, keyword) pairs, and return the new rows."""
    return enrich.append_keywords(Store.working_copy(Snapshot(spark, data_dir))).drop(
        "id"
    )


def compact_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate keyword rows left by reruns and return the retained rows with their original copy counts."""
    return enrich.compact_keywords(Store.working_copy(Snapshot(spark, data_dir)))


def review_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a store, then look up the review ids from the latest delivery, followed by all other delivered ids."""
    snapshot = Snapshot(spark, data_dir)
    tables = Store.working_copy(snapshot).compact().read()
    deliveries = snapshot.read("incoming_reviews")
    is_latest = F.col("received_at") == deliveries.agg(F.max("received_at")).scalar()
    latest_ids = materialize(
        deliveries.filter(is_latest).select("review_id").distinct()
    )
    other_ids = deliveries.select("review_id").subtract(latest_ids)
    return look_up_reviews(latest_ids, *tables).union(
        look_up_reviews(materialize(other_ids), *tables)
    )


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows, missing values, invalid ratings and duplicate keyword rows."""
    return integrity.store_integrity_audit(
        *Snapshot(spark, data_dir).tables("keywords", "reviews", "products")
    )


def missing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing products whose reviews are dropped from reports, and whether the catalog feed would supply them."""
    tables = Snapshot(spark, data_dir).tables(
        "reviews", "products", "incoming_products"
    )
    return catalog_quality.missing_products(*tables)


def stale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose latest feed price differs from the stored price, which is never updated."""
    return catalog_quality.stale_prices(
        *Snapshot(spark, data_dir).tables("products", "incoming_products")
    )


def brand_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brands that are split in reports by spelling variants, each with its most common spelling."""
    return catalog_quality.brand_spellings(
        *Snapshot(spark, data_dir).tables("reviews", "products")
    )
