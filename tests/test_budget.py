"""Budget checks against the DuckDB reference SQL, and hand-made edge cases."""

from ledgerlint.plans import budget
from tests.compare import assert_same_bag


def test_budget_overall_matches_sql(spark, sf001, duck):
    n = assert_same_bag(budget.budget_overall(spark, sf001), duck, budget.BUDGET_OVERALL_SQL)
    assert n > 0


def test_budget_overall_missing_totals_matches_sql(spark, sf001, duck):
    df = budget.budget_overall_missing_totals(spark, sf001)
    assert_same_bag(df, duck, budget.BUDGET_OVERALL_MISSING_TOTALS_SQL)


def test_budget_node_matches_sql(spark, sf001, duck):
    assert_same_bag(budget.budget_node(spark, sf001), duck, budget.BUDGET_NODE_SQL)


def test_budget_node_per_parent_matches_sql(spark, sf001, duck):
    df = budget.budget_node_per_parent(spark, sf001)
    assert_same_bag(df, duck, budget.BUDGET_NODE_PER_PARENT_SQL)


def test_budget_quarter_rollup_matches_sql(spark, sf001, duck):
    df = budget.budget_quarter_rollup(spark, sf001)
    assert_same_bag(df, duck, budget.BUDGET_QUARTER_ROLLUP_SQL)


def test_budget_target_gap_matches_sql(spark, sf001, duck):
    assert_same_bag(budget.budget_target_gap(spark, sf001), duck, budget.BUDGET_TARGET_GAP_SQL)


def test_budget_rollup_all_levels_matches_sql(spark, sf001, duck):
    n = assert_same_bag(budget.budget_rollup_all_levels(spark, sf001), duck,
                        budget.BUDGET_ROLLUP_ALL_LEVELS_SQL)
    assert n > 0
