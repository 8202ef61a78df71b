"""The landing directory, where fetchers write search responses as JSON Lines files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.functions.parsing import parse_day, parse_object
from reviewtide.schemas import SEARCH_RESPONSES

# Rejection reasons for lines that are not valid responses.
BROKEN, INVALID = "broken", "invalid"

# Spark's default format would truncate fetch times to milliseconds, and they determine which duplicate post came first.
WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Gzip files are not splittable, so cap the number of records per file.
_COMPRESSED_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "10000"}
_READ_OPTIONS = {"recursiveFileLookup": "true"}
# By default a stream silently skips files that are a week older than the newest, such as a restored archive.
_STREAM_OPTIONS = _READ_OPTIONS | {"maxFileAge": "36500d"}
# A string field would accept any JSON value, whereas a variant preserves the original type for validation.
_LINE_FIELDS = (
    "fetched_at: timestamp_ntz, search_query: variant, page_start: bigint, body: string"
)


def land_responses(
    responses: DataFrame, landing_dir: str, compress: bool = False
) -> None:
    """Append responses to a landing directory, for example to backfill from an archive.

    Compressed files take a fifth of the space but are slower to write. The readers support both formats.
    """
    options = WRITE_OPTIONS | (_COMPRESSED_WRITE_OPTIONS if compress else {})
    responses.select(*SEARCH_RESPONSES.names).write.mode("append").options(
        **options
    ).json(landing_dir)


def read_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the valid responses from `read_lines` for ad hoc inspection. Ingestion jobs also retain rejected lines."""
    return (
        read_lines(spark, landing_dir)
        .filter("reason IS NULL")
        .select(*SEARCH_RESPONSES.names)
    )


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read each raw `line` with its source `file` and either the parsed response or a rejection `reason`.

    A line is `broken` unless it is exactly one complete JSON object. It is `invalid` unless `fetched_at` is a
    timestamp, `search_query` is a string and `page_start` is an integer. The body is not validated.

    Rejected lines have no fetch time, so `fetch_day` comes from a partition directory such as `fetch_day=2025-01-27`.
    Outside such directories it falls back to the date of `fetched_at`, and is null for rejected lines.
    """
    return _parse_lines(spark.read.options(**_READ_OPTIONS).text(landing_dir))


def stream_lines(
    spark: SparkSession, landing_dir: str, **options: str | int
) -> DataFrame:
    """Stream the same rows as `read_lines`. Options such as `maxBytesPerTrigger` are passed to the file source."""
    return _parse_lines(
        spark.readStream.options(**(_STREAM_OPTIONS | options)).text(landing_dir)
    )


def _parse_lines(raw_df: DataFrame) -> DataFrame:
    def validate_fields(record: Column) -> Column:
        is_valid = (
            record["fetched_at"].isNotNull()
            & (F.schema_of_variant(record["search_query"]) == "STRING")
            & record["page_start"].isNotNull()
        )
        values = (
            F.when(is_valid, record[field.name].cast(field.dataType)).alias(field.name)
            for field in SEARCH_RESPONSES
        )
        return F.struct(*values, F.lit(True).alias("is_object"))

    lines = raw_df.selectExpr("_metadata.file_path AS file", "value AS line")
    # The generator blocks predicate pushdown; otherwise each pushed-down filter would parse the lines again.
    parsed_df = lines.select(
        "*", F.inline(F.array(parse_object("line", _LINE_FIELDS, validate_fields)))
    )
    partition_date = parse_day(F.regexp_extract("file", r"\A.*/fetch_day=([^/]*)/", 1))
    return parsed_df.select(
        "file",
        "line",
        F.when(F.isnull("is_object"), BROKEN)
        .when(F.isnull("fetched_at"), INVALID)
        .alias("reason"),
        F.coalesce(partition_date, F.col("fetched_at").cast("date")).alias("fetch_day"),
        *SEARCH_RESPONSES.names,
    )


def unreadable_lines(lines: DataFrame) -> DataFrame:
    """Select the `file`, raw `line` and `reason` of each line rejected by `read_lines`, for quarantine."""
    return lines.filter("reason IS NOT NULL").select("file", "line", "reason")
