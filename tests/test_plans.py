"""Test physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from platewise.operators import history, keyed, suites
from platewise.operators.declared_checks import WAREHOUSE_CHECKS
from platewise.plans.build import build_models
from platewise.queries import collection, dashboard, reviews, scorecards
from platewise.sources.tables import read_table
from platewise.sources.warehouse import Warehouse
from tests.support import get_executed_plan


@pytest.fixture
def data_dir(sample_data, configure):
    """Return the small dataset's path, with automatic broadcast joins disabled to simulate large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return str(sample_data / "sf0.001")


@pytest.mark.parametrize(
    "query",
    [
        scorecards.restaurant_review_metrics,
        scorecards.fallback_scorecard,
        dashboard.filter_counts,
        dashboard.rank_restaurants,
        dashboard.rating_histogram,
        reviews.keyword_sentiment,
        collection.collection_funnel,
        collection.quota_sample,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_avoids_nested_loop_joins_cartesian_products_and_python_udfs(
    spark, data_dir, query
):
    assert not re.search(
        "NestedLoop|Cartesian|EvalPython|InPandas|InArrow",
        get_executed_plan(query(spark, data_dir)),
    )


def test_ranking_uses_column_pruning_and_predicate_pushdown(spark, data_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(dashboard.top_restaurants(spark, data_dir))
    assert (
        "struct<place_id:string,city:string,restaurant_name:string,rating:int>" in plan
    )
    assert "LessThanOrEqual(rating,5)" in plan
    assert "TakeOrderedAndProject" in plan


def test_response_bodies_are_parsed_once(spark, data_dir):
    assert (
        get_executed_plan(collection.select_standard_hits(spark, data_dir)).count(
            "from_json"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("evaluate", "scans"), [(suites.quality_report, 1), (suites.failures, 2)]
)
def test_checks_limit_review_scans_and_never_shuffle_by_text(
    spark, data_dir, configure, evaluate, scans
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        evaluate(build_models(Warehouse(spark, data_dir=data_dir)), WAREHOUSE_CHECKS)
    )
    assert plan.count("raw_reviews.parquet") == scans
    assert not re.search("hashpartitioning.*text", plan)


@pytest.mark.parametrize(
    ("report", "shuffles"),
    [(history.restaurant_history, 2), (history.snapshot_changes, 6)],
)
def test_history_reports_stay_within_shuffle_limit(spark, data_dir, report, shuffles):
    assert (
        get_executed_plan(
            report(read_table(spark, data_dir, "restaurant_snapshots"))
        ).count("Exchange")
        <= shuffles
    )


def test_text_is_tokenized_once_for_keywords(spark, data_dir):
    assert (
        get_executed_plan(reviews.restaurant_keywords(spark, data_dir)).count(
            "FileScan"
        )
        == 1
    )


@pytest.fixture
def one_hot_key(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    return spark.range(120_000, numPartitions=12).select(
        key.alias("key"), F.rand(1).alias("value")
    )


def test_skew_safe_join_splits_skewed_partition(one_hot_key, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "50",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    assert "skew=true" in get_executed_plan(
        keyed.skew_safe_join(one_hot_key, one_hot_key.groupBy("key").count(), ["key"])
    )


def test_latest_per_key_applies_partial_group_limit_before_shuffle(one_hot_key):
    pre_shuffle_plan = get_executed_plan(
        keyed.latest_per_key(one_hot_key, ["key"], "value")
    ).split("Exchange")[-1]
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle_plan)
