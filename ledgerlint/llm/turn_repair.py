"""Repair the turn structure of conversations: an optional system turn, then user and assistant in turns.

A conversation is parsed with a weighted grammar in Chomsky normal form. Its symbols are pairs of
places in the turn order (what a span of turns starts after, and what it ends with), and its only rule
joins two neighbouring spans at a common place. A single turn may be kept, given another role
or deleted, and missing turns may be inserted before and after it (the insertion closure); each edit has a
cost. A cell holds the cheapest edits of one span for one symbol, as (cost, audit); the audit is
the edits' initials, and among equal costs the first in ASCII order wins.

Cells are combined bottom-up by span length. All ways to cut a span give the same cells here, because
every place in the turn order is a symbol of its own; so one cut per span is enough, and the work grows in
proportion to the number of turns. Two audits of equal cost for the same span are never a prefix of one
another (further insertions would cost more), so the first audits of two spans join to the first of both.

The parse reads one letter per turn. Texts stay in their rows, which are only looked up in its result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .stored import stored

REROLE, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1
#: The letters of 2 ** 6 turn numbers are gathered before a conversation's are.
SECTION_BITS = 6
_FIRST = -(1 << 63)

_ROLES = "sua"
#: Place in the turn order after a role, by the place before: 0 start, 1 after system, 2 after user, 3 after assistant.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_PLACES = range(4)
_ENDS = (0, 3)

Cells = dict[tuple[int, int], tuple[int, str]]


def _joined(x: Cells, y: Cells) -> Cells:
    """The cells of two neighbouring spans together."""
    found: Cells = {}
    for (start, middle), (cost_x, audit_x) in x.items():
        for end in _PLACES:
            if (other := y.get((middle, end))) is not None:
                cost = cost_x + other[0]
                best = found.get((start, end))
                if best is None or cost < best[0] or cost == best[0] and audit_x + other[1] < best[1]:
                    found[start, end] = cost, audit_x + other[1]
    return found


def _insertions() -> Cells:
    """The cheapest inserted turns between any two places."""
    one = {(p, p): (0, "") for p in _PLACES} | {(p, q): (INSERT, "I") for (p, role), q in _NEXT.items() if role != "s"}
    return _joined(_joined(one, one), one)


def letter_of(role: int, condition: int) -> str:
    """The letter of a turn. Roles: 0 system, 1 user, 2 assistant, 3 any other. Conditions: 0 sound, 1 cut short,
    2 blank, 3 repeats an earlier turn; the last two must go."""
    return chr(ord("A") + 4 * role + condition)


def _turn_cells() -> dict[str, Cells]:
    """The cells of every kind of turn, with insertions before it."""
    before, kinds = _insertions(), {}
    for role in range(4):
        for condition in range(4):
            cells: Cells = {(p, p): (DELETE, "D") for p in _PLACES}
            if condition < 2:
                for (p, given), q in _NEXT.items():
                    if role < 3 and given == _ROLES[role]:
                        cells[p, q] = condition * CUT_SHORT, "K"
                    elif given != "s":
                        cells[p, q] = REROLE + condition * CUT_SHORT, "R"
            kinds[letter_of(role, condition)] = _joined(before, cells)
    return kinds


_KINDS, _INSERTIONS = _turn_cells(), _insertions()


def cheapest_edits(turns: str) -> tuple[int, str]:
    """(cost, audit) of the cheapest repair of a conversation, given as one letter per turn."""
    spans = [*map(_KINDS.__getitem__, turns), _INSERTIONS]
    while len(spans) > 1:
        spans = [_joined(*spans[i:i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return min(spans[0][0, end] for end in _ENDS if (0, end) in spans[0])


def _placed(audit: str) -> tuple[list[int], list[int]]:
    """Each turn's position after the repair (0 if deleted, negative if its role changes), and the inserted positions."""
    turns, inserted, position = [], [], 0
    for edit in audit:
        position += edit != "D"
        if edit == "I":
            inserted.append(position)
        else:
            turns.append({"K": position, "R": -position, "D": 0}[edit])
    return turns, inserted


def _marked(turns: DataFrame) -> DataFrame:
    """The turns with what orders and judges them. NULL roles and texts count as empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    initial = F.substring(role, F.lit(1), F.lit(1))
    place = F.coalesce(F.col("turn").cast("long"), F.lit(_FIRST))
    return (turns.where("conv_id is not null")
            .select("conv_id", F.col("turn").cast("long").alias("turn"), place.alias("place"),
                    F.shiftright(place, SECTION_BITS).alias("section"), role.alias("role"), text.alias("text"))
            .withColumn("digest", F.md5("text"))
            .withColumn("kind", 4 * F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
                        + F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), 2)
                        .when(F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), 0).otherwise(1)))


def _letters(marked: DataFrame) -> DataFrame:
    """(conv_id, sections, low, high, turns) per conversation: the letters of its turns in order, as (section, letters), and
    its smallest, largest and number of distinct turn numbers. Equal turns are counted before they are shuffled."""
    alike = marked.groupBy("conv_id", "section", "place", "role", "digest", "kind", "turn").agg(F.count(F.lit(1)).cast("int").alias("n"))
    firsts = stored(alike.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("first"), F.max("place").alias("last"))
                    .where("first < last").drop("last"), "repeated-turns")
    letter = lambda kind: F.char(kind + ord("A"))
    repeated = F.when(F.col("kind") % 4 == 2, letter(F.col("kind"))).otherwise(letter(F.col("kind") - F.col("kind") % 4 + 3))
    first = F.when(F.coalesce("first", "place") == F.col("place"), letter(F.col("kind"))).otherwise(repeated)
    sections = (alike.join(firsts, ["conv_id", "role", "digest"], "left")
                .withColumn("letters", F.concat(first, F.repeat(repeated, F.col("n") - 1)))
                .groupBy("conv_id", "section")
                .agg(F.array_sort(F.collect_list(F.struct("place", "role", "digest", "letters"))).alias("rows"),
                     F.count_distinct("turn").alias("turns"), F.min("turn").alias("low"), F.max("turn").alias("high")))
    return (sections.withColumn("letters", F.array_join(F.col("rows.letters"), ""))
            .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("section", "letters"))).alias("sections"),
                                    F.sum("turns").alias("turns"), F.min("low").alias("low"), F.max("high").alias("high")))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """How to repair each conversation of ``turns`` (conv_id, turn, role, text), one row per conv_id.

    Turns are ordered by ``turn`` (NULL first), then role and digest of the text. Columns: ``gaps`` (missing turn
    numbers), ``blank``, ``duplicate`` and ``truncated`` (turns by their first fault), ``illegal`` (neighbours
    out of order), ``cost`` and ``audit`` of the cheapest repair, and for :func:`repaired_turns` ``places``
    (per section of turns, each turn's new position), ``inserted`` and ``size``. Rows without a conv_id belong to
    no conversation and are left out.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for sections in batch["sections"]:
                letters = "".join(s["letters"] for s in sections)
                cost, audit = cheapest_edits(letters)
                kinds = [ord(c) - ord("A") for c in letters]
                roles = [k // 4 for k in kinds]
                count = [0, 0, 0, 0]
                for k in kinds:
                    count[k % 4] += 1
                moved, inserted = _placed(audit)
                places, at = [], 0
                for s in sections:
                    places.append({"section": s["section"], "places": moved[at:at + len(s["letters"])]})
                    at += len(s["letters"])
                illegal = sum(pair not in ((0, 1), (1, 2), (2, 1)) for pair in zip(roles, roles[1:]))
                rows.append((count[2], count[3], count[1], illegal, cost, audit, places, inserted,
                             len(inserted) + sum(p != 0 for p in moved)))
            yield pd.concat([batch[["conv_id", "gaps"]], pd.DataFrame(rows, batch.index, [
                "blank", "duplicate", "truncated", "illegal", "cost", "audit", "places", "inserted", "size"])], axis=1)

    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - F.col("turns"), F.lit(0))
    letters = _letters(_marked(turns)).select("conv_id", gaps.alias("gaps"), "sections")
    id_type = letters.schema["conv_id"].dataType.simpleString()
    return letters.mapInPandas(run, f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                    "cost long, audit string, places array<struct<section: long, places: array<int>>>, "
                                    "inserted array<int>, size int")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, position, role, text) of the repaired conversations, positions from 1. Kept turns keep their role as
    written, inserted ones have an empty text. Conversations with no turn left have no rows."""
    # With an odd number of turns the first is the system's.
    given = lambda position, size: F.when((position + size % 2) % 2 == 1, "user").otherwise("assistant")
    order = Window.partitionBy("conv_id", "section").orderBy("place", "role", "digest")
    moved = plans.select("conv_id", "size", F.explode("places").alias("part")).select("conv_id", "size", "part.*")
    kept = (_marked(turns).select("conv_id", "section", "place", "digest", "role", "text").withColumn("i", F.row_number().over(order))
            .join(moved, ["conv_id", "section"]).withColumn("to", F.element_at("places", F.col("i"))).where(F.col("to") != 0)
            .select("conv_id", F.abs("to").alias("position"),
                    F.when(F.col("to") < 0, given(-F.col("to"), F.col("size"))).otherwise(F.col("role")).alias("role"), "text"))
    new = plans.select("conv_id", "size", F.explode("inserted").alias("position"))
    return kept.union(new.select("conv_id", "position", given(F.col("position"), F.col("size")), F.lit("")))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): digest of each conversation's ``role:text`` lines in order. The lines pass
    through the digest one by one, whatever the length of a conversation."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_id = digest = None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(batch["conv_id"].tolist(), batch["role"], batch["text"]):
                if digest is None or conv_id != open_id:
                    if digest is not None:
                        done.append((open_id, digest.hexdigest()))
                    open_id, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
        if digest is not None:
            yield pd.DataFrame([(open_id, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])

    id_type = repaired.schema["conv_id"].dataType.simpleString()
    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .mapInPandas(run, f"conv_id {id_type}, repaired_sha256 string"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The plan's figures and the digest of the repaired turns for every conv_id of ``conversations``. Those
    without any turn have zeros, an empty audit and the digest of nothing."""
    plans = stored(plan_repairs(turns), "turn-repairs")
    figures = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (conversations.select("conv_id").where("conv_id is not null").distinct()
            .join(plans.select("conv_id", *figures, "audit"), "conv_id", "left")
            .join(conversation_digests(repaired_turns(turns, plans)), "conv_id", "left")
            .select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in figures], F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
