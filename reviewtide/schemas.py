"""Explicit schemas for every table the library reads. Schemas are never inferred from files."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
NUMBER = LongType()
DAY = DateType()
MOMENT = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PRODUCTS = build_schema(
    product_id=TEXT,
    brand=TEXT,
    product_name=TEXT,
    category=TEXT,
    price=NUMBER,
    created_at=DAY,
)
REVIEWS = build_schema(
    review_id=TEXT,
    product_id=TEXT,
    star_rating=NUMBER,
    review_text=TEXT,
    sentiment=TEXT,
    review_date=DAY,
    helpful_cnt=NUMBER,
    collected_at=MOMENT,
)
KEYWORDS = build_schema(id=NUMBER, review_id=TEXT, keyword=TEXT, frequency=NUMBER)

SEARCH_RESPONSES = build_schema(
    fetched_at=MOMENT, search_query=TEXT, page_start=NUMBER, body=TEXT
)
SEARCH_ITEM = build_schema(
    title=TEXT, description=TEXT, link=TEXT, postdate=TEXT, bloggername=TEXT
)
SEARCH_TARGETS = build_schema(search_query=TEXT, target_rank=NUMBER, category=TEXT)
UNREADABLE_LINES = build_schema(file=TEXT, line=TEXT, reason=TEXT)
FAILED_RESPONSES = build_schema(
    run_day=DAY,
    fetched_at=MOMENT,
    search_query=TEXT,
    page_start=NUMBER,
    body=TEXT,
    reason=TEXT,
)
RUN_HISTORY = build_schema(
    run_day=DAY,
    **dict.fromkeys(
        (
            "page_cnt",
            "failed_cnt",
            "inserted",
            "total",
            "positive",
            "negative",
            "neutral",
        ),
        NUMBER,
    ),
    top_neg=TEXT,
)

INCOMING_REVIEWS = build_schema(
    delivery_id=NUMBER,
    received_at=MOMENT,
    review_id=TEXT,
    product_id=TEXT,
    star_rating=TEXT,
    review_text=TEXT,
    review_date=TEXT,
    helpful_cnt=TEXT,
)
INCOMING_PRODUCTS = build_schema(
    delivery_id=NUMBER,
    received_at=MOMENT,
    product_id=TEXT,
    brand=TEXT,
    product_name=TEXT,
    category=TEXT,
    price=TEXT,
)

LEXICON = build_schema(term=TEXT, polarity=TEXT)
NOUN_VOCABULARY = build_schema(stem=TEXT, forms=NUMBER, is_noun=BooleanType())

TABLES = {
    "products": PRODUCTS,
    "reviews": REVIEWS,
    "keywords": KEYWORDS,
    "search_responses": SEARCH_RESPONSES,
    "search_targets": SEARCH_TARGETS,
    "incoming_reviews": INCOMING_REVIEWS,
    "incoming_products": INCOMING_PRODUCTS,
    "lexicon": LEXICON,
    "lexicon_draft": LEXICON,
    "noun_dictionary": build_schema(noun=TEXT),
    "pages": build_schema(page_id=NUMBER, url=TEXT, html=TEXT),
}


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def literal_table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the planner knows its size and no Python workers are needed."""
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def conform(df: DataFrame, schema: StructType, **defaults: Column) -> DataFrame:
    """Select, reorder and cast columns to match a schema.

    Missing columns are filled with their default, or null if there is none. Nulls in existing columns are preserved.
    """
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(field: StructField) -> Column | str:
        if source_types.get(field.name) == field.dataType:
            return field.name
        value = (
            F.col(field.name)
            if field.name in source_types
            else defaults.get(field.name, F.lit(None))
        )
        return value.cast(field.dataType).alias(field.name)

    return df.select(*map(conform_column, schema))
