"""Whitespace trimming, code point conversion and tokenizers."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewtide.defaults import MIN_KEYWORD_LENGTH, STOPWORDS, TOKEN_PATTERN

Tokenizer = Callable[[Column], Column]
NounExtractor = Callable[[str], Iterable[str]]

# Unicode whitespace and the four ASCII separator control characters.
_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def strip_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` removes only ASCII spaces."""
    return F.regexp_extract(text, rf"(?s)\A{_SPACE}*+(.*[^{_SPACE}])?", 1)


def from_code_point(code: Column) -> Column:
    """Convert a code point to a character. Return null for zero, surrogates and values outside the Unicode range."""
    is_valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    hex_with_bom = F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code), 8, "0"))
    return F.when(is_valid, F.decode(F.unhex(hex_with_bom), "UTF-32"))


def regex_tokenizer(
    pattern: str = TOKEN_PATTERN, stopwords: Sequence[str] = STOPWORDS
) -> Tokenizer:
    """Build a tokenizer that returns the matches of a Java regex in order, excluding stopwords."""

    def tokenize(text: Column) -> Column:
        return F.filter(
            F.regexp_extract_all(text, F.lit(pattern), 0),
            lambda token: ~token.isin(*stopwords),
        )

    return tokenize


hangul_tokens = regex_tokenizer()


def extractor_tokenizer(
    build_extractor: Callable[[], NounExtractor], min_length: int = MIN_KEYWORD_LENGTH
) -> Tokenizer:
    """Wrap a Python noun extractor, such as a third-party analyzer, in an Arrow UDF tokenizer.

    Analyzers are slow to initialize and often cannot be pickled, so each task calls `build_extractor` once. Nouns
    shorter than `min_length` are dropped, and null text is never passed to the extractor.
    """
    # Each task unpickles its own empty cache. An iterator UDF would not need one, but Spark runs each iterator UDF
    # in a separate round trip to the Python worker.
    extractor_cache: list[NounExtractor] = []

    @F.arrow_udf("array<string>")
    def nouns(texts: pa.Array) -> pa.Array:
        if not extractor_cache:
            extractor_cache.append(build_extractor())
        extract = extractor_cache[0]
        noun_lists = [
            (
                []
                if text is None
                else [noun for noun in extract(text) if len(noun) >= min_length]
            )
            for text in texts.to_pylist()
        ]
        return pa.array(noun_lists, pa.list_(pa.string()))

    return nouns
