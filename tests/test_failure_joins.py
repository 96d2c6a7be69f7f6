"""Tests that fetching rows that fail data quality checks never broadcasts the checked table."""

from platewise.operators import keyed, suites
from platewise.operators.declared_checks import WAREHOUSE_CHECKS
from platewise.operators.suites import Check
from platewise.plans import build, refresh
from tests.samples import make_listing, review
from tests.support import make_table, get_executed_plan, values


def test_no_broadcast_when_failing_values_exceed_threshold(spark, monkeypatch):
    monkeypatch.setattr(keyed, "BROADCAST_ROWS", 1)
    reviews_df = make_table(
        spark, "raw_reviews", [review(5, place_id) for place_id in "aabbbc"]
    )
    failures_df = suites.failures(
        {"reviews": reviews_df}, [Check("reviews", "unique", "place_id")]
    )
    assert values(failures_df, "place_id", "n_rows") == [("a", 2), ("b", 3)]
    assert "Broadcast" not in get_executed_plan(failures_df)


def test_gated_refresh_fetches_failures_without_broadcasting_models(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed, "BROADCAST_ROWS", 0)
    raw_tables = make_table(spark, "raw_restaurants", [make_listing()] * 2), make_table(
        spark, "raw_reviews", [review()] * 2
    )
    assert not refresh.gated_refresh(*raw_tables, warehouse).succeeded
    assert values(warehouse.read("check_failures"), "n_rows") == [2, 2, 2]
    assert "Broadcast" not in get_executed_plan(
        suites.failures(build.register_models(warehouse), WAREHOUSE_CHECKS)
    )
