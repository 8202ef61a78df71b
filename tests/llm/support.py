"""Helpers for building small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.schemas import literal_table

SYLLABLES = {
    "aa": "ka ki ku na no ri ta to mi shi".split(),
    "bb": "sch ber ung eit ver ach lö tz".split(),
    "cc": "가 나 다 소 음 고 장 요".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row value band shard words size count digest ids shingle needle position _block score".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "12 345 ... !!!",
    "It's İstanbul, ΟΔΟΣ. é ́x J̌.",
    "a b c\x1cd\x85e\x00f\r\ng",
    "<|endoftext|>after<|startoftext|> <|ENDOFTEXT|> a.<|endoftext|>.",
    "👩‍👩‍👧 소음이 \U00010570\U0001e290 z,.,'s x.'t",
    "x" * 3000,
]


def random_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def repartition_with_extra_columns(df: DataFrame) -> DataFrame:
    """Repartition the DataFrame and add extra columns to test for column name collisions."""
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    ).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return repartition_with_extra_columns(
        literal_table(spark, "doc_id bigint, text string", rows)
    )


def make_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return repartition_with_extra_columns(
        literal_table(spark, "page_id bigint, url string, html string", rows)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return edge-case and long texts, followed by a duplicate row, a duplicate id with other text, and null ids."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(1, 30_000),
                *(random_text(seed, 40) + "." for seed in range(20)),
            ],
            -3,
        )
    )
    return [
        *rows,
        rows[-1],
        (5, "another text"),
        (None, "no id"),
        (None, "no id either"),
    ]


def reference_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[start:] for start in range(shingle_size))))
