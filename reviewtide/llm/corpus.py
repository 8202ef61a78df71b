"""Table schemas and document keys for a text corpus."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from reviewtide.schemas import NUMBER, TABLES, TEXT, build_schema
from reviewtide.sources.files import scan

CORPUS_TABLES = {
    "documents": build_schema(
        doc_id=NUMBER, text=TEXT, lang=TEXT, source=TEXT, n_chars=NUMBER
    ),
    "benchmark": build_schema(item_id=NUMBER, text=TEXT),
    "pages": TABLES["pages"],
    # Files may store single-precision floats, which widen to double losslessly.
    "embeddings": build_schema(vec_id=NUMBER, embedding=ArrayType(DoubleType())),
}

# Scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han ideographs.
UNSPACED_SCRIPT_PATTERN = (
    r"[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{323AF}]"
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return scan(spark, CORPUS_TABLES[name], [f"{folder}/{name}.parquet"])


def row_key(id_column: str = "doc_id") -> Column:
    """Build a non-null join key that distinguishes texts even when their ids are null or duplicated."""
    return F.struct(
        F.col(id_column).cast("bigint").alias(id_column),
        F.xxhash64("text").alias("text_hash"),
    )


ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Return each document's `key` and `text`, replacing null text with an empty string."""
    return docs_df.select(
        row_key().alias("key"), F.coalesce("text", F.lit("")).alias("text")
    )


def keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Return each document's `key` and full `row`, nested in a struct to avoid collisions with operator columns."""
    return docs_df.select(row_key().alias("key"), F.struct("*").alias("row"))


def validate_fraction(name: str, value: float) -> None:
    if not 0 < value <= 1:
        raise ValueError(f"{name} must be above 0 and at most 1: {value}")
