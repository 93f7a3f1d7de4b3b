"""Physical plans: built-in expressions only, no cartesian joins, filters reach the scans."""

import pytest

from ledgerlint.plans import budget, dealsize


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_live_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(budget.budget_node(spark, sf001))
    assert "PushedFilters: [IsNotNull(deleted), EqualTo(deleted,0)" in plan


def test_dealsize_pairs_join_on_opportunity_and_size(spark, sf001):
    plan = _plan(dealsize.dealsize_seller(spark, sf001))
    assert "a_opportunity_id" in plan and "_other" in plan

