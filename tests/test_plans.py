"""Test the physical plan properties that the reports need in order to scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from reviewtide.operators.text_models import classify_by_join
from reviewtide.queries.index import all_queries
from reviewtide.queries.statements import load_reference_queries
from reviewtide.session import settings
from reviewtide.sizing import estimate_input_bytes
from reviewtide.sources.snapshot import Snapshot
from tests.support import assert_matches_sql, physical_plan, get_hash_shuffles

QUERIES = all_queries()
REPORTS = """
    rating_trend brand_sentiment top_negative_keywords weekly_collection run_summary dashboard_cube issue_month_counts
    issue_spikes issue_spikes_by_product issue_rate_trend issue_spike_replay keyword_monthly_trend emerging_keywords
    brand_negative_keywords product_scorecard negative_bursts store_integrity_audit approx_keyword_variety
""".split()
ROW_WISE_QUERIES = (
    "search_items",
    "clean_html",
    "normalize_reviews",
    "sentiment_labels",
    "keyword_frequencies",
)
REVIEW_KEYWORD_QUERIES = (
    "category_distinctive_keywords",
    "emerging_keywords",
    "keyword_monthly_trend",
    "lexicon_candidates",
)


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_text_scans_forced_broadcasts_and_python_udfs(
    spark, small_sample, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(QUERIES[name](spark, small_sample))
    assert not re.search("review_text|Broadcast|Cartesian|Python", plan)


@pytest.mark.parametrize("name", ROW_WISE_QUERIES)
def test_text_processing_avoids_shuffles_and_python_udfs(spark, small_sample, name):
    assert not re.search(
        r"\bExchange|Python", physical_plan(QUERIES[name](spark, small_sample))
    )


def test_item_parsing_and_cleaning_each_run_in_one_operator(spark, small_sample):
    operators = physical_plan(
        QUERIES["normalize_reviews"](spark, small_sample)
    ).splitlines()
    assert sum("end_marker" in op for op in operators) == 1
    assert sum("script|style" in op for op in operators) == 1


@pytest.mark.parametrize(
    "name", ["dictionary_noun_keywords", "lexicon_change_impact", "aspect_sentiment"]
)
def test_large_dictionary_matching_uses_one_arrow_udf_pass(spark, small_sample, name):
    assert (
        physical_plan(QUERIES[name](spark, small_sample)).count("ArrowEvalPython") == 1
    )


def test_filtering_keywords_does_not_tokenise_twice(spark, small_sample):
    plan = physical_plan(
        QUERIES["keyword_frequencies"](spark, small_sample).filter(
            "keyword = '소음' AND frequency > 1"
        )
    )
    assert plan.count("regexp_extract_all") == 1


def test_issue_spikes_scans_keywords_once(spark, small_sample):
    assert (
        physical_plan(QUERIES["issue_spikes"](spark, small_sample)).count(
            "keywords.parquet"
        )
        == 1
    )


def test_integrity_audit_scans_each_table_once(spark, small_sample):
    assert (
        physical_plan(QUERIES["store_integrity_audit"](spark, small_sample)).count(
            "FileScan"
        )
        == 3
    )


def test_sentiment_filter_is_pushed_down(spark, small_sample):
    assert "EqualTo(sentiment,negative)" in physical_plan(
        QUERIES["top_negative_keywords"](spark, small_sample)
    )


def test_classification_shuffles_once_regardless_of_class_count(spark, small_sample):
    reviews = Snapshot(spark, small_sample).read("reviews")
    plan = physical_plan(
        classify_by_join(reviews.withColumnRenamed("product_id", "known"), reviews)
    )
    assert re.findall(r"\bExchange .*, (\w+), \[", plan) == ["REPARTITION_BY_NUM"]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
@pytest.mark.parametrize("name", REVIEW_KEYWORD_QUERIES)
def test_keyword_shuffle_partitions_scale_with_input_size(
    spark, small_sample, name, broadcast_limit
):
    input_bytes = estimate_input_bytes(Snapshot(spark, small_sample).read("keywords"))
    single_split_conf = {"spark.sql.files.maxPartitionBytes": str(input_bytes)}
    writer_patch = patch.object(
        DataFrameWriter, "__init__", autospec=True, side_effect=DataFrameWriter.__init__
    )
    with settings(
        spark,
        single_split_conf | {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit},
    ), writer_patch as writer_spy:
        result = QUERIES[name](spark, small_sample)
        dfs = [result, *(call.args[1] for call in writer_spy.call_args_list)]
        assert (
            max(partitions for df in dfs for _, partitions in get_hash_shuffles(df))
            == 32
        )
        assert_matches_sql(result, small_sample, load_reference_queries()[name])
