"""The quality classifier, spelling variants and conversation repair against brute force and held-out labels."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlint.llm import quality, spelling, turn_repair


def test_quality_of_held_out_documents(spark, sf0001, odd_docs, no_docs):
    docs, labels = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    trees = quality.learn_quality(docs, labels.where(~held_out))
    rows = quality.score_quality(docs, trees).join(labels.where(held_out), "doc_id").collect()
    assert len(rows) > 10 and np.mean([(r.score >= 0.5) == (r.quality == 1) for r in rows]) > 0.9
    odd = quality.score_quality(odd_docs.withColumn("score", F.lit("mine")), trees)
    assert odd.columns == [*odd_docs.columns, "score"]
    assert odd.count() == odd_docs.count() == odd.where("score between 0 and 1").count()
    assert quality.score_quality(no_docs, trees).isEmpty()
    untaught = quality.learn_quality(docs, labels.limit(0))
    assert {r.score for r in quality.score_quality(odd_docs, untaught).collect()} == {0.5}


def test_statistics_of_a_text():
    text = "One two ONE two one two\nThe same line.\nThe same line.\n"
    found = dict(zip(quality.STATISTICS, quality.text_statistics(["x y", text, None, ""])[1]))
    words = text.lower().split()
    assert found["distinct words"] == len(set(words)) / len(words) and found["commonest word"] == 3 / len(words)
    assert found["distinct lines"] == 2 / 3 and found["words a line"] == len(words) / 3
    assert found["distinct word triples"] == len(set(zip(words, words[1:], words[2:]))) / (len(words) - 2)
    assert found["capitals"] == sum(c.isupper() for c in text) / len(text)


def test_trees_learn_two_crossed_limits():
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    trees = quality.learn_trees(x[:3000], y[:3000])
    assert np.mean((trees.scores(x[3000:]) > 0.5) == y[3000:]) > 0.95


def _edits_of_one(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("queries", [7, 8192])
def test_spelling_variants_match_all_pairs(spark, odd_docs, no_docs, monkeypatch, queries):
    monkeypatch.setattr(spelling, "QUERIES", queries)
    draw = random.Random(6)
    words = {"".join(draw.choice("abé") for _ in range(draw.randrange(4, 9))) for _ in range(400)} | {"x" * 300, "x" * 299 + "y", "x" * 301}
    text = [w.upper() if i % 5 == 0 and w.isascii() else w for w in sorted(words) for i in range(draw.randrange(1, 12))]
    draw.shuffle(text)
    docs = spark.createDataFrame([(" 1-".join(text[i::9]),) for i in range(9)], "text string").union(odd_docs.select("text"))
    counts = Counter(w.translate({i: i + 32 for i in range(65, 91)}) for r in docs.collect()
                     for w in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""))
    n = {w: k for w, k in counts.items() if k >= 3 and len(w) >= 5}
    near = {w: [o for o in n if _edits_of_one(w, o)] for w in n}
    best = {w: min(o, key=lambda x: (-n[x], x)) for w, o in near.items() if o}
    form = {w: b for w, b in best.items() if n[b] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w
    got = spelling.spelling_variants(docs).collect()
    assert {tuple(r) for r in got} == {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n} and len(got) == len(n)
    assert spelling.spelling_variants(no_docs).isEmpty()


def _cheapest(rows):
    """(cost, audit) by a search over all edits, and the faults of the rows (role, text)."""
    seen, faults = set(), []
    for role, text in rows:
        last = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, last = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, faults
        if (i, last) in done:
            continue
        done.add((i, last))
        ways = [(2, "I", i, role) for role in "ua"]
        if i < len(rows):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last))
            if faults[i] in (None, "truncated"):
                more = faults[i] is not None
                ways += [(more, "K", i + 1, rows[i][0][:1])] + [(2 + more, "R", i + 1, role) for role in "ua"]
        for price, edit, to, role in ways:
            if (last, role) in after:
                heapq.heappush(heap, (cost + price, audit + edit, to, after[last, role]))


def test_repairs_match_a_search_over_all_edits(spark):
    # All turns here are made up for the test.
    draw = random.Random(8)
    rows = [(c, t, draw.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
             draw.choice(["Yes.", "No!", "cut", " \n", f"own {t}.", f"own {t}.", f"own {t}? \t"]))
            for c in range(150) for t in range(draw.randrange(1, 9)) if draw.random() > 0.1]
    rows += [(500, t * 50, draw.choice(["user", "assistant"]), f"{draw.randrange(250)}.") for t in range(300)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    ids = turns.select("conv_id").union(spark.createDataFrame([(-1,), (None,)], "conv_id long"))
    got = {r.conv_id: r for r in turn_repair.repair_report(turns, ids).collect()}
    assert set(got) == {r[0] for r in rows} | {-1}
    for c in set(got) - {-1}:
        own = [r for r in rows if r[0] == c]
        cost, audit, faults = _cheapest([r[2:] for r in own])
        kept, size, left = [], len(audit) - audit.count("D"), iter(own)
        for edit in audit:
            turn = (None, None, None, "") if edit == "I" else next(left)
            if edit != "D":
                role = ("assistant", "user")[(len(kept) + 1 + size % 2) % 2]
                kept.append(f"{turn[2] if edit == 'K' else role}:{turn[3]}")
        pairs = [a[2][:1] + b[2][:1] for a, b in zip(own, own[1:])]
        assert tuple(got[c]) == (c, own[-1][1] - own[0][1] + 1 - len(own), *map(faults.count, ("blank", "duplicate", "truncated")),
                                 sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())
    assert tuple(got[-1]) == (-1, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def test_repairs_of_awkward_turns(spark):
    # All turns here are made up for the test.
    rows = [(1, None, None, None, "x"), (1, 3, "user", "Why?", "x"), (1, 3, "user", "Why?", "x"), (None, 1, "user", "a.", "x"),
            (2, None, "user", "b.", "x"), (2, 1, "assistant", "word " * 50_000 + ".", "x"), (3, None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, position string")
    plans = turn_repair.plan_repairs(turns)
    assert {r.conv_id: (r.gaps, r.blank, r.duplicate, r.audit) for r in plans.collect()} == {
        1: (0, 1, 1, "DKDI"), 2: (0, 0, 0, "KK"), 3: (0, 1, 0, "D")}
    got = turn_repair.repaired_turns(turns, plans).orderBy("conv_id", "position").collect()
    assert [tuple(r) for r in got] == [(1, 1, "user", "Why?"), (1, 2, "assistant", ""), (2, 1, "user", "b."), (2, 2, *rows[5][2:4])]
    assert turn_repair.repair_report(turns.limit(0), turns.limit(0)).isEmpty()
