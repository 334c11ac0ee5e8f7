"""Each query with reference SQL returns exactly the rows DuckDB computes."""

import pytest

import compare
from basketflow.plans import catalog, clickstream, quality, recs, reports
from basketflow.plans.reference_sql import oracle_queries

JOBS = {
    "category_affinity": reports.category_affinity,
    "daily_active_users": clickstream.daily_active_users,
    "dedupe_clicks": clickstream.dedupe_clicks,
    "enrich_clicks_asof": catalog.enrich_clicks_asof,
    "first_seen_price": catalog.first_seen_price,
    "hourly_event_volume": clickstream.hourly_event_volume,
    "latest_product_state": catalog.latest_product_state,
    "latest_promo_state": catalog.latest_promo_state,
    "product_popularity": clickstream.product_popularity,
    "product_version_history": catalog.product_version_history,
    "recommend": recs.recommend,
    "sessionize": clickstream.sessionize,
    "top_engaged_products": clickstream.top_engaged_products,
    "user_state": clickstream.user_state,
    "validate_click_records": quality.validate_click_records,
    "validate_product_records": quality.validate_product_records,
}


def test_every_reference_has_a_job():
    assert set(oracle_queries()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, small_dir, name):
    con = compare.duck(small_dir)
    want = compare.duck_rows(con, oracle_queries()[name])
    got = compare.spark_rows(JOBS[name](spark, small_dir))
    assert compare.first_difference(got, want) == ""
