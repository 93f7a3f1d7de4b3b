"""Hierarchy closure against brute force, and learned rules against held-out data."""

import random
from collections import deque

from pyspark.sql import functions as F

from ledgerlint.operators.graph import ancestor_closure, cyclic_part, levels_from_roots
from ledgerlint.plans import learning


def _bfs_closure(edges):
    children = {}
    for p, c in edges:
        children.setdefault(p, set()).add(c)
    out = {}
    for start in {p for p, _ in edges}:
        seen, queue = {}, deque([(c, 1) for c in children.get(start, ())])
        while queue:
            node, d = queue.popleft()
            if node in seen:
                continue
            seen[node] = d
            queue.extend((c, d + 1) for c in children.get(node, ()))
        for node, d in seen.items():
            out[(node, start)] = d
    return out


def test_closure_matches_brute_force_with_cycles(spark):
    rng = random.Random(7)
    edges = {(f"n{rng.randrange(25)}", f"n{rng.randrange(25)}") for _ in range(45)}
    edges |= {("n1", "n1"), ("n2", "n3"), ("n3", "n2"), ("root", "n0")}
    df = spark.createDataFrame(sorted(edges), "parent string, child string")
    got = {(r.node, r.ancestor): r.distance for r in ancestor_closure(df).collect()}
    assert got == _bfs_closure(edges)


def test_levels_roots_leaves_and_cycle_only_nodes(spark):
    edges = [("r", "a"), ("a", "b"), ("r", "b"), ("b", "leaf"), ("x", "y"), ("y", "x")]
    df = spark.createDataFrame(edges, "parent string, child string")
    got = {r.node_id: (r.level, r.is_leaf) for r in levels_from_roots(df).collect()}
    assert got == {"r": (0, False), "a": (1, False), "b": (1, False), "leaf": (2, True),
                   "x": (None, False), "y": (None, False)}


def test_edges_off_every_cycle_are_stripped(spark):
    cycles = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 4), (9, 9)]
    trees = [(0, 1), (5, 6), (6, 7), (20, 21), (21, 22), (20, 22), (22, 23)]
    frame = lambda edges: spark.createDataFrame(edges, "parent int, child int")
    assert sorted(map(tuple, cyclic_part(frame(cycles + trees + trees)).collect())) == cycles
    assert cyclic_part(frame(trees)).isEmpty() and cyclic_part(frame([])).isEmpty()


def test_size_thresholds_hold_out_accuracy(spark):
    rng = random.Random(11)

    def deal(i):
        amount = 10 ** rng.uniform(2, 7)
        size = "SMALL" if amount < 10_000 else "MEDIUM" if amount < 1_000_000 else "LARGE"
        if rng.random() < 0.05:  # a few made-up mislabelled deals
            size = rng.choice(["SMALL", "MEDIUM", "LARGE"])
        return (f"o{i}", "Signings", "G1", float(amount), size)

    rows = [deal(i) for i in range(2000)]
    df = spark.createDataFrame(rows, "opportunity_id string, revenue_type string, group_id string, "
                                     "deal_amount double, stored_size string")
    train, test = df.where(F.crc32("opportunity_id") % 5 != 0), df.where(F.crc32("opportunity_id") % 5 == 0)
    by = ["revenue_type", "group_id"]
    fitted = learning.apply_size_thresholds(test, learning.fit_size_thresholds(train, by), by)
    accuracy = fitted.where(F.col("fitted_size") == F.col("stored_size")).count() / fitted.count()
    assert accuracy > 0.9


def test_mined_channel_rules_hold_out_accuracy(spark):
    rng = random.Random(5)
    truth = {("BRAND", "DIGITAL"): "TELE", ("COVERAGE", "DIGITAL"): "TELECOV", ("COVERAGE", "FIELD"): "DIRECT",
             ("BUSPARTNER", "FIELD"): "BUSPARTNER"}
    rows = []
    for i in range(1500):
        (role, brand), channel = rng.choice(sorted(truth.items()))
        if rng.random() < 0.1:
            channel = rng.choice(["TELE", "DIRECT"])
        rows.append((f"r{i}", False, role, brand, channel))
    df = spark.createDataFrame(rows, "rm_id string, partner boolean, role string, brand string, channel string")
    train, test = df.where(F.crc32("rm_id") % 4 != 0), df.where(F.crc32("rm_id") % 4 == 0)
    rules = learning.mine_channel_rules(train)
    j = test.join(rules, learning.FEATURES)
    accuracy = j.where(F.col("channel") == F.col("learned_channel")).count() / test.count()
    assert accuracy > 0.85


def test_number_within_key_splits_a_hot_key_and_matches_a_window(spark):
    from pyspark.sql import Window
    from ledgerlint.operators.keys import number_within_key
    rng = random.Random(13)
    # one made-up hot key holding most rows, plus a few small keys
    rows = [("hot" if rng.random() < 0.7 else f"k{rng.randrange(5)}", f"id{i:05d}", rng.randrange(1, 4))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, id string, w int")
    got = {(r.k, r.id): (r.n_from, r.n_to) for r in number_within_key(df, ["k"], "id", "w", "n", 6).collect()}
    w = Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ref = df.withColumn("to", F.sum("w").over(w))
    want = {(r.k, r.id): (r.to - r.w + 1, r.to) for r in ref.collect()}
    assert got == want


def _declared(partner, role, brand):
    """The default ordered channel rules, restated for brute force."""
    role, brand = (role or "").strip(), (brand or "").strip()
    digital = brand in ("DIGITAL", "INSIDE")
    if partner or role == "BUSPARTNER":
        return "BUSPARTNER"
    if digital and role == "COVERAGE":
        return "TELECOV"
    if digital and role in ("BRAND", "PRODUCT", "SOLUTION"):
        return "TELE"
    return "DIRECT"


def test_mined_vs_declared_matches_brute_force(spark):
    rng = random.Random(11)
    roles = ["BRAND", "COVERAGE", "BUSPARTNER", "TERRITORY", None, " COVERAGE  "]
    brands = ["DIGITAL", "FIELD", "INSIDE", None, "PARTNER "]
    channels = ["TELE", "TELECOV", "DIRECT", "BUSPARTNER"]
    rows = [(f"r{i}", rng.random() < 0.2, rng.choice(roles), rng.choice(brands), rng.choice(channels))
            for i in range(2000)]
    # A combination whose rows are all equal, so mined and declared rules agree there.
    rows += [(f"s{i}", False, "BRAND", "DIGITAL", "TELE") for i in range(50)]
    df = spark.createDataFrame(rows, "rm_id string, partner boolean, role string, brand string, channel string")
    got = {(r.partner, r.role, r.brand): r for r in learning.compare_mined_with_declared(df).collect()}

    groups = {}
    for _, partner, role, brand, channel in rows:
        groups.setdefault((partner, role, brand), []).append(channel)
    want = {}
    for key, chans in groups.items():
        counts = {c: chans.count(c) for c in set(chans)}
        top = max(counts.values())
        learned = max(c for c, n in counts.items() if n == top)
        declared = _declared(*key)
        if learned != declared:
            want[key] = (declared, learned, len(chans), top / len(chans), counts.get(declared, 0) / len(chans))
    assert set(got) == set(want)
    for key, (declared, learned, n, confidence, share) in want.items():
        r = got[key]
        assert (r.declared_channel, r.learned_channel, r.rows) == (declared, learned, n)
        assert abs(r.confidence - confidence) < 1e-9 and abs(r.declared_share - share) < 1e-9
    assert (False, "BRAND", "DIGITAL") not in got


def test_surplus_duplicates_matches_brute_force_with_a_hot_key(spark):
    from ledgerlint.operators.keys import surplus_duplicates
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.4 else f"k{rng.randrange(30)}", f"id{rng.randrange(400):04d}")
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, id string")
    got = sorted(tuple(r) for r in surplus_duplicates(df, ["k"], "id", "n").collect())
    want = []
    for key in {k for k, _ in rows}:
        ids = sorted(i for k, i in rows if k == key)
        want += [(key, i, n) for n, i in enumerate(ids, start=1) if n > 1]
    assert got == sorted(want)


def test_compare_counts_one_row_with_empty_and_repeated_frames(spark):
    from ledgerlint.operators.keys import compare_counts
    a = spark.createDataFrame([("x",), ("x",), (None,)], "v string")
    b = spark.createDataFrame([], "v string")
    c = spark.range(5)
    rows = compare_counts({"a": a, "b": b, "c": c}).collect()
    assert [tuple(r) for r in rows] == [(3, 0, 5)]
    assert rows[0].__fields__ == ["a", "b", "c"]
