"""Hand-made cases for the quirks of each check (all values are made up for the tests)."""

from decimal import Decimal

from ledgerlint.plans import budget, dealsize, roadmap
from tests.builders import breakout, grand, parent_node, tables

D = Decimal


def _assign(node, primary=1, deleted=0):
    return {"node_id": node, "primary_assignment": primary, "deleted": deleted}


def _fin(id_, amount, nodes, year=2017, quarter=1, rt="Signings", deleted=0):
    return {"id": id_, "year": year, "quarter": quarter, "revenue_type": rt, "amount": amount,
            "deleted": deleted, "budget_assignments": nodes}


PERIOD = {"id": "20170101-FQ   ", "cal_year": 2017, "cal_quarter": 1}


def test_budget_overall_sums_detail_and_renders_delta(spark):
    t = tables(spark,
               financials=[_fin("f1", D(60), [_assign("N1   ")]), _fin("f2", D(40), [_assign("N1")]),
                           _fin("f3", D(999), [_assign("N1", primary=0)]),
                           _fin("f4", D(5), [_assign("N1", deleted=1)]),
                           _fin("f5", D(7), [_assign("N1")], deleted=1)],
               fdim_date=[PERIOD],
               forecast_totals=[grand("N1", "20170101-FQ", budget_amount=D(90))])
    rows = budget.budget_overall_check(t).collect()
    assert [tuple(r) for r in rows] == [("* N1", "100 != 90 ... 10", "* 2017", "* 1", "* Signings")]


def test_budget_overall_ignores_missing_or_null_totals(spark):
    t = tables(spark, financials=[_fin("f1", D(100), [_assign("N1")]), _fin("f2", D(5), [_assign("N2")])],
               fdim_date=[PERIOD],
               forecast_totals=[grand("N2", "20170101-FQ", budget_amount=None)])
    assert budget.budget_overall_check(t).count() == 0
    missing = budget.budget_overall_missing_totals_check(t).collect()
    # N2 has a grand total (its budget is NULL), so only N1 lacks one.
    assert {(r.node_id, int(r.budget_amount)) for r in missing} == {("N1", 100)}


def _node_tables(spark, totals, edges=(("P1", "C1"),), parents=("P1",)):
    return tables(spark, forecast_totals=totals,
                  node_domain=[{"node_id": p, "domain_value": c} for p, c in edges],
                  forecast_nodes=[parent_node(p) for p in parents])


def test_budget_node_message_and_missing_breakout(spark):
    t = _node_tables(spark, [grand("C1", budget_amount=D(100)), breakout("P1", "C1", budget_amount=D(90))])
    assert [r.budget_amount for r in budget.budget_node_check(t).collect()] == ["90 != 100 ... 10"]
    t = _node_tables(spark, [grand("C1", budget_amount=D(100))])
    assert [r.budget_amount for r in budget.budget_node_check(t).collect()] == [""]
    t = _node_tables(spark, [grand("C1", budget_amount=D(0))])
    assert budget.budget_node_check(t).count() == 0


def test_budget_node_two_parents_multiply_and_hide(spark):
    edges, parents = (("P1", "C1"), ("P2", "C1")), ("P1", "P2")
    two_bad = [grand("C1", budget_amount=D(100)), breakout("P1", "C1", budget_amount=D(90)),
               breakout("P2", "C1", level=2, budget_amount=D(80))]
    assert budget.budget_node_check(_node_tables(spark, two_bad, edges, parents)).count() == 4
    one_good = [grand("C1", budget_amount=D(100)), breakout("P1", "C1", budget_amount=D(100))]
    assert budget.budget_node_check(_node_tables(spark, one_good, edges, parents)).count() == 0
    per_parent = budget.budget_node_per_parent_check(_node_tables(spark, one_good, edges, parents))
    assert [(r.parent_node_id, r.breakout_budget) for r in per_parent.collect()] == [("P2", None)]


def test_budget_node_padded_ids_match(spark):
    t = _node_tables(spark, [grand("C1" + " " * 30, budget_amount=D(100)),
                             breakout("P1  ", "C1", budget_amount=D(100))],
                     edges=(("P1   ", "C1"),), parents=("P1      ",))
    assert budget.budget_node_check(t).count() == 0


def test_budget_node_sorted_nulls_last(spark):
    rows = [grand("C2", rt="Volumes", budget_amount=D(1)), grand("C1", rt="Signings", budget_amount=D(1)),
            grand("C3", rt="Signings", budget_amount=D(1))]
    t = _node_tables(spark, rows, edges=(("P1", "C1"), ("P1", "C2"), ("P1", "C3")))
    got = [(r.revenue_type, r.node_id) for r in budget.budget_node_check(t).collect()]
    assert got == [("Signings", "C1"), ("Signings", "C3"), ("Volumes", "C2")]


def _channel_tables(spark, bp=None, role=None, brand=None, stored="TELE", misc_deleted=0):
    return tables(
        spark,
        roadmaps=[{"id": "R1", "rli_id": "L1", "opportunity_id": "O1   "}],
        fdim_roadmap=[{"id": "D1", "roadmap_id": "R1", "rli_id": "L1", "opportunity_id": "O1"}],
        forecast_roadmap=[{"id": "R1", "fdim_roadmap_id": "D1", "fdim_misc_id": "M1", "revenue_type": "Signings",
                           "fact_type": 1, "misc": {"id": "M1", "channel_id": stored, "deal_size_id": "SMALL",
                                                    "lio_indc": 1, "deleted": misc_deleted}}],
        revenue_line_items=[{"id": "L1", "opportunity_id": "O1", "assigned_user_id": "U1", "amount": D(1)}],
        opportunities=[{"id": "O1  ", "name": "o", "assigned_bp_id": bp, "sales_stage": "s"}],
        forecast_nodes=[{"id": "N1", "name": "n", "forecasting_role": role, "brand_version": brand,
                         "worksheet_version": "SELLER",
                         "users": [{"assigned_user_id": "U1", "user_type": "OWNER  ", "deleted": 0}]}])


def test_roadmap_channel_blank_partner_and_null_role_is_direct(spark):
    for bp in (None, "", "  "):
        rows = roadmap.roadmap_channel_check(_channel_tables(spark, bp=bp)).collect()
        assert [(r.existing_channel_id, r.shouldbe_channel_id, r.tickle) for r in rows] == [
            ("TELE", "DIRECT", "roadmaps,R1")]


def test_roadmap_channel_rules_in_order(spark):
    cases = [("BP1", "COVERAGE", "DIGITAL", "BUSPARTNER"), (None, "BUSPARTNER ", "DIGITAL", "BUSPARTNER"),
             (None, "COVERAGE", "INSIDE  ", "TELECOV"), (None, "PRODUCT", "DIGITAL", "TELE"),
             (None, "PRODUCT", "FIELD", "DIRECT")]
    for bp, role, brand, expected in cases:
        t = _channel_tables(spark, bp, role, brand, stored="NONE")
        assert [r.shouldbe_channel_id for r in roadmap.roadmap_channel_check(t).collect()] == [expected]


def test_roadmap_channel_null_stored_and_deleted_misc(spark):
    assert roadmap.roadmap_channel_check(_channel_tables(spark, stored=None)).count() == 0
    rows = roadmap.roadmap_channel_check(_channel_tables(spark, misc_deleted=1)).collect()
    assert [r.misc_deleted for r in rows] == [1]


def _seller(fact, dim, rli, opp, size, lio, manager=None):
    return ({"id": fact, "fdim_roadmap_id": dim, "fdim_misc_id": "M", "fact_type": 1, "revenue_type": "Signings",
             "manager_roadmap_id": manager, "seller_amount_usd": D(1), "manager_amount_usd": D(1),
             "misc": {"id": "M", "channel_id": "DIRECT", "deal_size_id": size, "lio_indc": lio, "deleted": 0}},
            {"id": dim, "roadmap_id": fact, "rli_id": rli, "opportunity_id": opp})


def _deal_tables(spark, sellers):
    facts, dims = zip(*sellers)
    rlis = sorted({d["rli_id"] for d in dims})
    return tables(spark, forecast_roadmap=list(facts), fdim_roadmap=list(dims),
                  revenue_line_items=[{"id": r, "opportunity_id": "O1", "level15": "L15", "amount": D(1)}
                                      for r in rlis],
                  deal_size_attr=[{"level15": "L15", "revenue_type": "Signings", "group_id": "G1"}])


def test_dealsize_seller_two_owners_give_two_rows(spark):
    t = _deal_tables(spark, [_seller("F1", "D1", "L1", "O1", "SMALL", 1),
                             _seller("F2", "D2", "L2", "O1", "LARGE", 1)])
    rows = dealsize.dealsize_seller_check(t).collect()
    assert sorted(r.dealsize_diff for r in rows) == ["LARGE != SMALL", "SMALL != LARGE"]


def test_dealsize_seller_non_owner_only_on_same_line_item(spark):
    same = _deal_tables(spark, [_seller("F1", "D1", "L1", "O1", "SMALL", 1),
                                _seller("F2", "D2", "L1", "O1", "LARGE", 0)])
    assert [r.seller2_roadmap for r in dealsize.dealsize_seller_check(same).collect()] == ["F2"]
    other = _deal_tables(spark, [_seller("F1", "D1", "L1", "O1", "SMALL", 1),
                                 _seller("F2", "D2", "L2", "O1", "LARGE", 0)])
    assert dealsize.dealsize_seller_check(other).count() == 0


def test_dealsize_manager_and_unassigned(spark):
    t = _deal_tables(spark, [_seller("F1", "D1", "L1", "O1", "SMALL", 1),
                             _seller("F2", "D2", "L1", "O1", "LARGE", 1, manager="F1"),
                             _seller("F3", "D3", "L2", "O1", "MEDIUM", 0),
                             _seller("F4", "D4", "L2", "O1", "UNA", 0)])
    assert [r.dealsize_diff for r in dealsize.dealsize_manager_check(t).collect()] == ["LARGE != SMALL"]
    assert [r.roadmap1 for r in dealsize.dealsize_unassigned_check(t).collect()] == ["F3"]


def test_period_id_format_problems(spark):
    import datetime as dt
    from ledgerlint.plans import integrity
    rows = [{"id": "20170101-FQ", "cal_year": 2017, "cal_quarter": 1, "start_date": dt.date(2017, 1, 1),
             "end_date": dt.date(2017, 3, 31)},
            {"id": "20170401-FQ  ", "cal_year": 2017, "cal_quarter": 2, "start_date": dt.date(2017, 4, 2),
             "end_date": dt.date(2017, 6, 29)},
            {"id": "2017Q3", "cal_year": 2017, "cal_quarter": 3, "start_date": dt.date(2017, 7, 1),
             "end_date": dt.date(2017, 9, 30)}]
    got = {r.id: r.problems for r in integrity.period_id_format_check_check(tables(spark, fdim_date=rows)).collect()}
    assert got == {"20170401-FQ": "id_prefix,start_date,end_date", "2017Q3": "id_prefix"}


def test_forecast_rollup_counts_a_leaf_once_and_skips_null_measures(spark):
    from ledgerlint.plans import breakouts
    # Diamond: R -> A -> L, R -> B -> L and A -> M; L is reached from R by two paths.
    edges = [{"node_id": p, "domain_value": c} for p, c in
             [("R", "A"), ("R", "B"), ("A", "L"), ("B", "L"), ("A", "M"), ("A", "M")]]
    t = tables(spark, node_domain=edges, forecast_totals=[
        grand("R", swon=D(10), ssol=None, satr=D(7)),
        grand("A", swon=D(10), ssol=D(5), satr=D(7)),
        grand("B", swon=D(3)),
        grand("L", swon=D(4), ssol=D(5)),
        grand("M", swon=D(6), ssol=None, satr=D(7), deleted=1),
    ])
    got = {(r.node_id, r.measure): (r.stored, r.leaves_sum, r.delta, r.leaves)
           for r in breakouts.forecast_rollup_all_levels_check(t).collect()}
    # Leaves are L and M; M's only total is soft-deleted, so it adds nothing. L adds 4 to R once,
    # not once per path. R: swon 10 vs 4, ssol NULL on R (not compared), satr 7 vs 0.
    # A: swon 10 vs 4, ssol 5 agrees, satr 7 vs 0. B: swon 3 vs 4.
    assert got == {
        ("R", "satr"): (D(7), D(0), D(-7), 2),
        ("A", "satr"): (D(7), D(0), D(-7), 2),
        ("B", "swon"): (D(3), D(4), D(1), 1),
        ("R", "swon"): (D(10), D(4), D(-6), 2),
        ("A", "swon"): (D(10), D(4), D(-6), 2),
    }
