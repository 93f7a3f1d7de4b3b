"""The data-quality suite: run every check over one snapshot, write violations and counts.

Layout of a run folder::

    violations/rule=<name>/part-*   one JSON Lines output per rule (empty rules too)
    run/part-*.txt                  the current run's name and a digest of its input files
    counts/rule=<name>/part-*.json  {"violations": n, "error": text, "run": name}; commits the rule for that run
    summary/part-*.txt              one JSON object of rule name -> count
    finished/part-*.txt             the name of the last run that ended, written last

Each rule's violations are counted while they are written (an ``Observation``
attached last, so the rows are produced once). A rule is finished when its count is
committed; running again after a stop skips the rules that the stopped run finished, if
the input files are still the same, and replaces all other output. The summary
is rewritten from this run's rules only, after all of them have run, so a stopped
run never looks finished. A rule that cannot run has no violations but an error: its count
is null there and in the summary, and the other rules run all the same.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.fs import exists, files_below, list_names
from ..sources.jsonl import json_lines
from ..sources.parquet import ForecastTables, table_path, tables_of
from ..sources.schemas import TABLES
from . import breakouts, budget, dealsize, roadmap, targets
from .common import Tables

Rule = Callable[[Tables], DataFrame]

# The suite's checks, in the order they run; each name is the check's own.
SUITE_RULES: dict[str, Rule] = {
    "budget_overall": budget.budget_overall_check,
    "budget_node": budget.budget_node_check,
    "roadmap_channel": roadmap.roadmap_channel_check,
    "dealsize_seller": dealsize.dealsize_seller_check,
    "roadmap_counts": roadmap.roadmap_counts_check,
    "dealsize_manager": dealsize.dealsize_manager_check,
    "dealsize_unassigned": dealsize.dealsize_unassigned_check,
    "forecast_node_breakout": breakouts.forecast_node_breakout_check,
    "forecast_subtotal": breakouts.forecast_subtotal_check,
    "target_duplicates": targets.target_duplicates_check,
    "target_amount": targets.target_amount_check,
}

COUNT_SCHEMA = "violations bigint, error string"


class SuiteFailure(RuntimeError):
    """Some rules raised; the others ran, and all outcomes and the summary are written."""

    def __init__(self, errors: Mapping[str, str]):
        super().__init__("rules failed: " + "; ".join(f"{k}: {v}" for k, v in errors.items()))
        self.errors = dict(errors)


def sql_rule(text: str) -> Rule:
    """A rule written as one Spark SQL query over the tables, registered as views
    under their own names; its result rows are the violations."""
    def rule(t: Tables) -> DataFrame:
        t.register()
        return t.spark.sql(text)
    return rule


def rule_files(spark: SparkSession, folder: str) -> dict[str, Rule]:
    """Every ``*.sql`` file of ``folder`` as a rule of that name, in name order. A file is read when its rule
    runs, so one that cannot be read fails alone."""
    def rule(path: str) -> Rule:
        return lambda t: sql_rule(spark.read.text(path, wholetext=True).first().value)(t)
    return {name: rule(f"{folder}/{name}") for name in list_names(spark, folder) if name.endswith(".sql")}


def rules_from_folder(spark: SparkSession, folder: str) -> dict[str, Rule]:
    """Like :func:`rule_files`, with each rule named after its file without the ending."""
    return {name.removesuffix(".sql"): rule for name, rule in rule_files(spark, folder).items()}


def _state(spark: SparkSession, path: str) -> dict:
    """A small JSON object that a run has written about itself; empty when there is none."""
    return json.loads(spark.read.text(path).first().value) if exists(spark, f"{path}/_SUCCESS") else {}


def _record(spark: SparkSession, path: str, state: dict) -> None:
    spark.createDataFrame([(json.dumps(state),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def _rule_folder(out_dir: str, part: str, name: str) -> str:
    """Where one rule's output goes; signs that partition folders cannot hold are written as codes."""
    safe = re.sub(r"""[\x00-\x1F\x7F"#%'*/:=?\\{}\[\]^]""", lambda sign: f"%{ord(sign[0]):02X}", name)
    return f"{out_dir}/{part}/rule={safe}"


def _open_run(spark: SparkSession, data_dir: str, out_dir: str, rule_dir: str | None = None) -> str:
    """The unfinished run of ``out_dir`` over the same input and rule files, or else a new one."""
    files = [f for name in TABLES for f in files_below(spark, table_path(data_dir, name))]
    files += files_below(spark, rule_dir) if rule_dir else []
    inputs = hashlib.sha256(json.dumps(files).encode()).hexdigest()
    last = _state(spark, f"{out_dir}/run")
    if last.get("inputs") == inputs and last["run"] != _state(spark, f"{out_dir}/finished").get("run"):
        return last["run"]
    run = uuid.uuid4().hex
    _record(spark, f"{out_dir}/run", {"run": run, "inputs": inputs})
    return run


def _committed(spark: SparkSession, out_dir: str, run: str) -> set[str]:
    """The rules whose output ``run`` has completed."""
    if not exists(spark, f"{out_dir}/counts"):
        return set()
    rows = spark.read.schema(f"{COUNT_SCHEMA}, run string, rule string").json(f"{out_dir}/counts")
    return {r["rule"] for r in rows.where((F.col("run") == run) & F.col("error").isNull()).select("rule").collect()}


def run_rule(spark: SparkSession, name: str, violations: DataFrame, out_dir: str, run: str = "") -> int:
    """Write one rule's violations as JSON Lines (replacing earlier output), then commit
    its count under the run's name. Returns the number of violations."""
    obs = Observation(f"suite_{name}")
    lines = json_lines(violations).observe(obs, F.count(F.lit(1)).alias("rows"))
    lines.write.mode("overwrite").text(_rule_folder(out_dir, "violations", name))
    count = int(obs.get.get("rows", 0) or 0)
    _commit_rule(spark, name, out_dir, run, count)
    return count


def _commit_rule(spark: SparkSession, name: str, out_dir: str, run: str, count: int | None, error: str | None = None) -> None:
    (spark.createDataFrame([(count, error, run)], f"{COUNT_SCHEMA}, run string").coalesce(1)
     .write.mode("overwrite").json(_rule_folder(out_dir, "counts", name)))


def read_counts(spark: SparkSession, out_dir: str, names: Sequence[str]) -> DataFrame:
    """(rule, violations) of the committed rules among ``names``."""
    return read_outcomes(spark, out_dir, names).select("rule", "violations")


def read_outcomes(spark: SparkSession, out_dir: str, names: Sequence[str]) -> DataFrame:
    """(rule, status, violations, error) of the rules among ``names``: ``ok`` with a count, or ``failed`` with an error."""
    counts = spark.read.schema(f"{COUNT_SCHEMA}, rule string").json(f"{out_dir}/counts")
    return counts.where(F.col("rule").isin(list(names))).select(
        "rule", F.when(F.col("error").isNull(), "ok").otherwise("failed").alias("status"), "violations", "error")


def write_summary(spark: SparkSession, out_dir: str, names: Sequence[str]) -> None:
    """One JSON object of rule name -> count over this run's rules, written once."""
    counts = read_counts(spark, out_dir, names)
    summary = counts.agg(F.to_json(F.map_from_entries(F.sort_array(
        F.collect_list(F.struct("rule", "violations"))))).alias("summary"))
    summary.coalesce(1).write.mode("overwrite").text(f"{out_dir}/summary")


def run_suite(spark: SparkSession, data_dir: str, out_dir: str,
              rules: Mapping[str, Rule] | None = None, stop_after: int | None = None,
              tables: Tables | None = None, parallelism: int = 8, rule_dir: str | None = None,
              strict: bool = True) -> DataFrame:
    """Run the rules over the snapshot in ``data_dir`` and write their outputs to ``out_dir``.

    Tables are read with their declared schemas, verified against the files. Up to
    ``parallelism`` rules run at once (separate Spark jobs sharing the executors, each
    writing its own folders). ``stop_after`` ends the run after that many rules (a run
    cut short); running again into the same ``out_dir`` resumes it while the input files are
    the same. After a finished run, or with changed files, every rule runs anew and replaces its
    earlier output. ``rule_dir`` names the folder that the rules were read from, if any; changed files there begin a new run too.

    If rules fail, :class:`SuiteFailure` is raised once everything else is written, and the next run repeats those
    rules. Without ``strict`` the run counts as finished. Returns the committed (rule, violations).
    """
    rules = dict(rules or SUITE_RULES)
    t = tables if tables is not None else tables_of(spark, data_dir, verify=True)
    if isinstance(t, ForecastTables):
        for name in TABLES:
            t[name]
    names = list(rules)
    if stop_after is not None:
        names = names[:stop_after]
    run = _open_run(spark, data_dir, out_dir, rule_dir)
    done = _committed(spark, out_dir, run)
    pending = [n for n in names if n not in done]
    errors: dict[str, str] = {}

    def run_one(name: str) -> None:
        try:
            run_rule(spark, name, rules[name](t), out_dir, run)
        except Exception as exc:
            errors[name] = f"{type(exc).__name__}: {str(exc).splitlines()[0] if str(exc) else ''}"
            # Whatever an earlier run found must not pass for this run's violations.
            spark.createDataFrame([], "line string").write.mode("overwrite").text(_rule_folder(out_dir, "violations", name))
            _commit_rule(spark, name, out_dir, run, None, errors[name])

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(run_one, pending))
    stopped = stop_after is not None and stop_after < len(rules)
    if not stopped:
        write_summary(spark, out_dir, list(rules))
    if errors and strict:
        raise SuiteFailure(errors)
    if stopped:
        return read_counts(spark, out_dir, names)
    _record(spark, f"{out_dir}/finished", {"run": run})
    return read_counts(spark, out_dir, list(rules))


def run_rule_folder(spark: SparkSession, data_dir: str, folder: str, out_dir: str) -> DataFrame:
    """Run every ``*.sql`` file of ``folder`` as a rule over the snapshot in ``data_dir``.

    Each file holds one query over the forecast tables, whose rows are its violations. Output goes to ``out_dir`` as for
    :func:`run_suite`. Returns (rule, status, violations, error), one row per file; a folder without rules gives none.
    """
    rules = rule_files(spark, folder)
    if rules:
        run_suite(spark, data_dir, out_dir, rules=rules, rule_dir=folder, strict=False)
        return read_outcomes(spark, out_dir, list(rules))
    return spark.createDataFrame([], "rule string, status string, violations bigint, error string")


def forecast_suite_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole suite into a fresh folder below the checkpoint root; (rule, violations)."""
    return run_suite(spark, data_dir, new_work_dir(spark, "suite"))


def suite_summary_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single JSON object of rule name -> violation count that a suite run writes."""
    out = new_work_dir(spark, "suite")
    run_suite(spark, data_dir, out)
    return spark.read.text(f"{out}/summary").select(F.col("value").alias("summary"))


def export_violations_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every written violation line with its rule: (rule, line)."""
    out = new_work_dir(spark, "suite")
    run_suite(spark, data_dir, out)
    lines = spark.read.text(f"{out}/violations")
    return lines.select("rule", F.col("value").alias("line"))


def suite_rerun_after_stop(spark: SparkSession, data_dir: str, stop_after: int = 5) -> DataFrame:
    """A run cut short after ``stop_after`` rules, then resumed into the same folder."""
    out = new_work_dir(spark, "suite")
    t = tables_of(spark, data_dir, verify=True)
    run_suite(spark, data_dir, out, stop_after=stop_after, tables=t)
    return run_suite(spark, data_dir, out, tables=t)


def _suite_rule_sql() -> dict[str, str]:
    from . import breakouts as b, budget as bu, dealsize as d, roadmap as r, targets as t
    return {"budget_overall": bu.BUDGET_OVERALL_SQL, "budget_node": bu.BUDGET_NODE_SQL,
            "roadmap_channel": r.ROADMAP_CHANNEL_SQL, "dealsize_seller": d.DEALSIZE_SELLER_SQL,
            "roadmap_counts": r.ROADMAP_COUNTS_SQL, "dealsize_manager": d.DEALSIZE_MANAGER_SQL,
            "dealsize_unassigned": d.DEALSIZE_UNASSIGNED_SQL,
            "forecast_node_breakout": b.FORECAST_NODE_BREAKOUT_SQL,
            "forecast_subtotal": b.FORECAST_SUBTOTAL_SQL,
            "target_duplicates": t.TARGET_DUPLICATES_SQL, "target_amount": t.TARGET_AMOUNT_SQL}


# Reference SQL (DuckDB, raw tables as views): each suite rule's row count.
SUITE_COUNTS_SQL = " union all ".join(
    f"select '{name}' as rule, count(*) as violations from ({sql})" for name, sql in _suite_rule_sql().items())
