"""Allow or block pages by URL, using host and path rules first and then a block list of individual URLs."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.columns import ColumnOrName
from reviewtide.llm.bloom import MAX_FILTER_BYTES, BlockedBloomFilter
from reviewtide.operators.joins import lookup
from reviewtide.sources.scratch import materialize

# Query parameters that only identify the traffic source.
_TRACKING_PARAMETER = "(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|$)"


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, from the first `://` up to `/`, `?`, `#` or the end, with A-Z lowercased."""
    return F.translate(
        _extract_url_part(url, "://([^/?#]*)"), ascii_uppercase, ascii_lowercase
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to `?`, `#` or the end."""
    return _extract_url_part(url, "://[^/?#]*([^?#]*)")


def canonical_url(url: ColumnOrName) -> Column:
    """Normalize a URL so that equivalent URLs compare equal. Returns null if there is no host.

    Removes the scheme, user info, default port, `www.`, repeated and trailing slashes, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        F.substring_index(url_host(url), "@", -1), r"^www\.|\.?(:80|:443)?\z", ""
    )
    path = F.regexp_replace(url_path(url), r"/(?=/|\z)", "")
    params = F.split(_extract_url_part(url, r"://[^?#]*\??([^#]*)"), "&")
    non_tracking_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER)
    )
    query = F.nullif(F.array_join(F.array_sort(non_tracking_params), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def _extract_url_part(url: ColumnOrName, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 1)


def filter_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Classify `pages` (page_id, url) by the longest matching rule, falling back to a lookup in `block_list` (url).

    Returns `page_id`, `host`, `path`, `rule`, `verdict` (allow or block), `canonical_url` and `listed`. The block list
    can be any size. A Bloom filter rules out most pages map-side, and only candidate matches are shuffled to a hash
    join, which eliminates false positives.

    Every input row produces one output row, including duplicates and rows with a null id. A URL that is null or has no
    `://` gets an empty host and path, and is allowed. Such URLs have no effect in the block list, nor do duplicates.
    Ties between rules of equal length go to the longer host, then to `block`. URLs are never truncated, and other
    columns are ignored. Empty input produces an empty result. With an empty block list, only the rules apply.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict must be allow or block")
    blocked_urls = materialize(
        block_list.select(canonical_url("url").alias("canonical_url"))
        .distinct()
        .dropna()
    )
    bloom = BlockedBloomFilter(blocked_urls, max_bytes=max_filter_bytes)

    urls = pages.select("page_id", "url", canonical_url("url").alias("canonical_url"))
    lookup_table = blocked_urls.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    candidates = lookup(
        bloom.possible_hits(urls), lookup_table, "canonical_url", how="left"
    )
    flagged = candidates.unionByName(
        bloom.certain_misses(urls), allowMissingColumns=True
    ).fillna({"listed": False})

    parsed = flagged.withColumns({"host": url_host("url"), "path": url_path("url")})
    verdict = F.coalesce(
        "best.verdict", F.when(F.col("listed"), "block").otherwise("allow")
    ).alias("verdict")
    with_rule = parsed.withColumn(
        "best", _longest_matching_rule(rules, F.col("host"), F.col("path"))
    )
    return with_rule.select(
        "page_id", "host", "path", "best.rule", verdict, "canonical_url", "listed"
    )


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    def priority(rule: UrlRule) -> tuple[int, int, bool]:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"

    def match_rule(rule: UrlRule) -> Column:
        matches = F.concat(F.lit("."), host).endswith(
            f".{rule.host.lower()}"
        ) & path.startswith(rule.path)
        return F.when(
            matches,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(
        *map(match_rule, sorted(rules, key=priority, reverse=True)), no_match
    )
