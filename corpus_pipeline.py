"""Corpus preprocessing pipeline: language filtering, near-deduplication, benchmark decontamination and BPE encoding.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables. The first three are
filters that return rows unchanged, including any extra columns. Every stage processes texts of any length without
truncation and accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from reviewtide.llm.bpe import encode_to_table
from reviewtide.llm.corpus import read_table
from reviewtide.llm.decontamination import drop_contaminated
from reviewtide.llm.jaccard_join import deduplicate_by_similarity
from reviewtide.llm.language_id import filter_by_language_score, train_language_model
from reviewtide.llm.queries import decode_with_digests, get_word_tokenizer_path
from reviewtide.sources.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the labelled documents and drop documents that clearly match no known language.

    Null texts and texts without letters are dropped. A null `lang` or id is allowed, and duplicate rows are kept or
    dropped together. If no document is labelled, there are no known languages and all rows are dropped.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each cluster of similar texts. Duplicate rows form a cluster, as do blank texts."""
    return deduplicate_by_similarity(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the `benchmark` table. Keep null texts and uncontaminated duplicates."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. Null text is encoded as empty."""
    return decode_with_digests(
        encode_to_table(docs, get_word_tokenizer_path()), get_word_tokenizer_path()
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
