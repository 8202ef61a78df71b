"""Jobs that write reports and dashboard exports."""

from pyspark.sql import DataFrame, SparkSession

from reviewtide.functions.issues import DEFAULT_ISSUE_MONITOR, IssueMonitor
from reviewtide.log import log_info
from reviewtide.operators import reports
from reviewtide.operators.editions import diff_export_versions, excluded_review_ids
from reviewtide.operators.issues import issue_spikes
from reviewtide.plans.concurrency import run_concurrently
from reviewtide.sizing import spread
from reviewtide.sources.csv_export import CsvExport, CsvOutput
from reviewtide.sources.files import Folder, scan
from reviewtide.sources.outputs import VersionedOutput
from reviewtide.sources.store import Store

REVIEWS_EXPORT = "export_reviews_csv"
KEYWORDS_EXPORT = "export_keywords_csv"
REVIEW_CHANGES = "export_change_feed"
_EXCLUDED_IDS_PATH = "_withheld/ids"


def export_reviews(
    reviews: DataFrame,
    products: DataFrame,
    output_folder: str,
    database: str | None = None,
) -> CsvExport:
    """Overwrite the dashboard's reviews CSV. If `database` is set, its view there is named after the export folder."""
    output = _csv_output(reviews.sparkSession, output_folder, REVIEWS_EXPORT, database)
    return _log_export(output, output.stage(reports.review_extract(reviews, products)))


def export_keywords(
    keywords: DataFrame,
    reviews: DataFrame,
    products: DataFrame,
    output_folder: str,
    database: str | None = None,
) -> CsvExport:
    """Overwrite the dashboard's keywords CSV. If `database` is set, its view there is named after the export folder."""
    output = _csv_output(reviews.sparkSession, output_folder, KEYWORDS_EXPORT, database)
    return _log_export(
        output,
        output.stage(reports.keyword_extract(spread(keywords), reviews, products)),
    )


def republish_reviews(
    reviews: DataFrame,
    products: DataFrame,
    output_folder: str,
    database: str | None = None,
) -> DataFrame:
    """Like `export_reviews`, but also publish and return the diff against the current export version.

    Each version stores the ids it excluded, so the next can distinguish a previously orphaned review from a new one.
    The diff is published first: if the job is interrupted, the previous version is still current and a rerun detects
    the same changes.
    """
    spark = reviews.sparkSession
    output = _csv_output(spark, output_folder, REVIEWS_EXPORT, database)
    staged = output.stage(reports.review_extract(reviews, products))
    excluded_ids = excluded_review_ids(reviews, products)
    excluded_ids.write.parquet(f"{staged.path}/{_EXCLUDED_IDS_PATH}")

    prev_rows = staged.rows.limit(0)
    prev_excluded_ids = excluded_ids.limit(0)
    if output.output.exists():
        current = Folder(spark, output.output.path())
        prev_rows = output.read_edition(current.path)
        prev_excluded_ids = scan(
            spark,
            excluded_ids.schema,
            [current / _EXCLUDED_IDS_PATH] if current.has(_EXCLUDED_IDS_PATH) else [],
        )
    changes = publish_report(
        diff_export_versions(prev_rows, staged.rows, prev_excluded_ids),
        output_folder,
        REVIEW_CHANGES,
    )
    _log_export(output, staged)
    return changes


def _csv_output(
    spark: SparkSession, output_folder: str, name: str, database: str | None
) -> CsvOutput:
    return CsvOutput(
        spark, f"{output_folder}/{name}", database and f"{database}.{name}"
    )


def _log_export(output: CsvOutput, export: CsvExport) -> CsvExport:
    output.publish(export)
    log_info(f"exported {export.row_count} rows to {export.path} as {output.name}")
    return export


def publish_report(df: DataFrame, output_folder: str, name: str) -> DataFrame:
    """Overwrite a Parquet report and read it back. Its files preserve the row order when sorted by name."""
    path = VersionedOutput(df.sparkSession, f"{output_folder}/{name}").publish(
        df.write.format("parquet")
    )
    return scan(df.sparkSession, df.schema, [path])


def report_bundle(
    spark: SparkSession,
    store_folder: str,
    output_folder: str,
    monitor: IssueMonitor = DEFAULT_ISSUE_MONITOR,
    database: str | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the five reports and both exports, and return the published DataFrames keyed by name.

    The tables are opened once, so all outputs reflect the same snapshot even under concurrent writes to the store.
    Keywords are joined to reviews within the store's buckets.
    """
    products, reviews, keywords = Store.open(spark, store_folder).read()
    report_dfs = {
        "rating_trend": reports.rating_trend(reviews, products),
        "brand_sentiment": reports.brand_sentiment(reviews, products),
        "top_negative_keywords": reports.top_negative_keywords(keywords, reviews),
        "weekly_collection": reports.weekly_collection(reviews),
        "issue_spikes": issue_spikes(keywords, reviews, monitor),
    }
    published = run_concurrently(
        spark,
        *(
            lambda name=name: publish_report(report_dfs[name], output_folder, name)
            for name in report_dfs
        ),
        lambda: export_reviews(reviews, products, output_folder, database).rows,
        lambda: export_keywords(
            keywords, reviews, products, output_folder, database
        ).rows,
    )
    return dict(zip([*report_dfs, REVIEWS_EXPORT, KEYWORDS_EXPORT], published))
