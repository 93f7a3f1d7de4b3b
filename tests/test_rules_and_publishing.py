"""Rule folders and consistent snapshots: outcomes per rule, and rows whose references resolve."""

from __future__ import annotations

import json
import os
import tempfile
from collections import defaultdict

import pytest

from ledgerlint.functions.columns import live
from ledgerlint.plans import integrity, publishing, suite
from ledgerlint.sources.parquet import read_raw


def test_rule_files_are_reported_one_by_one(spark, sf0001):
    folder, out = tempfile.mkdtemp(prefix="rules-"), tempfile.mkdtemp(prefix="run-")
    files = {"live 100%.sql": "-- all live\nSELECT id, id FROM targets WHERE deleted = 0; -- done", "none.sql": "SELECT 1 AS one WHERE false",
             "broken.sql": "SELECT nothing FROM targets", "empty.sql": "", "notes.txt": "SELECT 1"}
    for name, text in files.items():
        with open(f"{folder}/{name}", "w") as file:
            file.write(text)
    want = read_raw(spark, sf0001, "targets").where(live()).count()
    got = {r.rule: r for r in suite.run_rule_folder(spark, sf0001, folder, out).collect()}
    assert {k: (r.status, r.violations) for k, r in got.items()} == {
        "live 100%.sql": ("ok", want), "none.sql": ("ok", 0), "broken.sql": ("failed", None), "empty.sql": ("failed", None)}
    assert "nothing" in got["broken.sql"].error and got["none.sql"].error is None
    assert json.loads(spark.read.text(f"{out}/summary").first().value) == {k: r.violations for k, r in got.items()}
    # A mended rule and a new one need no other change, and a rule that breaks leaves no earlier violations behind.
    for name, text in (("broken.sql", "SELECT id FROM targets LIMIT 3"), ("new.sql", "SELECT 1"), ("live 100%.sql", "SELEC id")):
        with open(f"{folder}/{name}", "w") as file:
            file.write(text)
    again = {r.rule: r.violations for r in suite.run_rule_folder(spark, sf0001, folder, out).collect()}
    assert again == {"live 100%.sql": None, "none.sql": 0, "broken.sql": 3, "empty.sql": None, "new.sql": 1}
    assert spark.read.text(f"{out}/violations").count() == 4
    assert suite.run_rule_folder(spark, sf0001, tempfile.mkdtemp(), out).isEmpty()


def _largest_consistent_set(frames):
    """Rows (as tuples of all columns, repeats once) left after removing rows with broken references over and over."""
    rows = {name: {repr(r): r for r in df.where(live()).collect()} for name, df in frames.items()}
    trim = lambda v: v.rstrip(" ") if v else v
    while True:
        ids = {name: {trim(r["id"]) for r in found.values()} if "id" in frames[name].columns else set() for name, found in rows.items()}
        broken = defaultdict(set)
        for _, table, column, target, _ in integrity.REFERENCES:
            for key, r in rows[table].items():
                values = [e["node_id"] for e in r[column[0]] or [] if e["deleted"] == 0] if isinstance(column, tuple) else [r[column]]
                if any(trim(v) and trim(v) not in ids[target] for v in values):
                    broken[table].add(key)
        if not broken:
            return {name: len(found) for name, found in rows.items()}
        for table, keys in broken.items():
            for key in keys:
                del rows[table][key]


def test_rows_that_refer_to_each_other_stay(spark):
    # Two facts name each other as managers; a third names one that names nothing that exists.
    rows = [("a", "b  ", None), ("b", "a", " "), ("c", "d", None), ("d", "e", None), ("f", "c", None), ("g", "a", None), ("g", "a", None)]
    from tests.builders import tables
    made = tables(spark, forecast_roadmap=[dict(zip(("id", "manager_roadmap_id", "fdim_roadmap_id"), r)) for r in rows])
    _, broken = publishing.broken_rows(made)
    assert broken.count() == 3 and {tuple(r.broken) for r in broken.collect()} == {("forecast_roadmap.manager_roadmap_id->forecast_roadmap.id",)}


@pytest.mark.parametrize("sent", [publishing.SENT_ROWS, 0])
def test_only_lost_ids_are_followed(spark, monkeypatch, sent):
    # "s" is missing; two facts share the id "y", which is lost only if both are broken. Whether few or many ids are lost makes no difference.
    from tests.builders import tables
    monkeypatch.setattr(publishing, "SENT_ROWS", sent)
    facts = [("v", "s"), ("w", "v"), ("x", "y"), ("y", "s"), ("y", None), *[(f"whole{n}", None) for n in range(50)]]
    made = tables(spark, forecast_roadmap=[dict(zip(("id", "manager_roadmap_id"), f)) for f in facts])
    assert sorted(r.value for r in publishing.lost_ids(made).collect()) == ["s", "v", "w"]
    repeated, broken = publishing.broken_rows(made)
    assert repeated.isEmpty() and broken.count() == 3
