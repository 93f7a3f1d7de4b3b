"""Spelling variants: words that differ from a much commoner word by one letter.

The vocabulary is searched as a sorted list. Neighbours in the list share a prefix (their LCP), and
with it the rows of the edit matrix between that prefix and a query. So each row is computed once for the whole range
of words that share the prefix, from the row of the range one letter shorter; only the band of three
cells that one edit can reach is kept. A range whose cells all exceed one edit is skipped with all its words.

One edit leaves either the first or the last half of a word as it is. The list is therefore dealt over
tasks by first halves, and once more, with the letters reversed, by last halves. Words are only
compared within such a part, where the search begins behind the shared half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stored import stored

WORD = "[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LETTERS = 5
MIN_COUNT = 3
#: A word's form is at least so many times as common.
TIMES_COMMONER = 2
#: Words searched side by side.
QUERIES = 8192


def small_letters(text: Column) -> Column:
    """``text`` with A-Z in lower case; other letters stay."""
    return F.translate(text, CAPITALS, SMALL)


def runs_of_letters(text: Column) -> Column:
    """The words of ``text`` in order, as written."""
    return F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))


def vocabulary(docs: DataFrame) -> DataFrame:
    """(word, n): the words of all whole texts that have at least ``MIN_LETTERS`` letters and
    occur ``MIN_COUNT`` times. NULL and empty texts have none."""
    words = docs.select(F.explode(runs_of_letters(small_letters(F.col("text")))).alias("word"))
    return (words.where(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= MIN_COUNT))


def _parts(words: DataFrame) -> DataFrame:
    """Each word in the parts in which words within one edit of it can be: those of its first half and of
    its reversed last half. Words of even length also meet the next shorter ones, whose halves are shorter."""
    def halves(text: Column, side: int) -> Column:
        size = F.length("word")
        return F.transform(F.array_distinct(F.array(F.floor(size / 2), F.floor((size - 1) / 2))), lambda half: F.struct(
            F.lit(side).alias("side"), half.cast("int").alias("half"), F.substring(text, F.lit(1), half.cast("int")).alias("shared"),
            text.alias("letters")))
    return (words.select("word", "n", F.explode(F.concat(halves(F.col("word"), 0), halves(F.reverse("word"), 1))).alias("part"))
            .select("part.*", "word", "n"))


class _SortedList:
    """The words of some parts, sorted within each part, with the letters they share with the one before."""

    def __init__(self, rows: pd.DataFrame):
        letters = rows["letters"].tolist()
        self.size = np.fromiter(map(len, letters), np.int64, len(letters))
        # Three blanks behind each word stand for letters that match none.
        self.codes = np.frombuffer("".join(w + "\0\0\0" for w in letters).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.start = np.cumsum(self.size + 3) - self.size - 3
        self.half = rows["half"].to_numpy(np.int64)
        part = pd.factorize(rows["side"].astype(str) + rows["shared"])[0] * (self.half.max() + 1) + self.half
        self.new_part = np.concatenate([[True], part[1:] != part[:-1]])
        self.common = np.zeros(len(letters), np.int64)
        same = np.flatnonzero(~self.new_part)
        depth = 0
        while len(same):
            same = same[self.codes[self.start[same] + depth] == self.codes[self.start[same - 1] + depth]]
            depth += 1
            self.common[same] = depth
        self.common[self.new_part] = -1

    def near(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, word) places of all pairs within exactly one edit, for the queries from ``first`` to ``last``."""
        parts = np.flatnonzero(self.new_part)
        ends = np.append(parts[1:], len(self.size))
        queries = np.arange(first, last)
        mine = np.searchsorted(parts, queries, "right") - 1
        found: list[tuple[np.ndarray, np.ndarray]] = []
        # Per state: the query, a range of words that share their first ``depth`` letters, and the cells of the
        # matrix row for that prefix against the query's first depth - 1, depth and depth + 1 letters.
        none = np.zeros(0, np.int64)
        query, lo, hi, a, b, c = none, none, none, none, none, none
        depth, deepest = int(self.half[first:last].min()), int(self.half[first:last].max())
        while len(query) or depth <= deepest:
            begin = queries[self.half[queries] == depth]
            if len(begin):
                one = np.ones(len(begin), np.int64)
                query, a, b, c = np.append(query, begin), np.append(a, one), np.append(b, 0 * one), np.append(c, one)
                lo, hi = np.append(lo, parts[mine[begin - first]]), np.append(hi, ends[mine[begin - first]])
            ended = np.flatnonzero(self.size[lo] == depth)
            if len(ended):
                over = self.size[query[ended]] - depth
                edits = np.select([over == -1, over == 0, over == 1], [a[ended], b[ended], c[ended]], 9)
                found.append((query[ended[edits == 1]], lo[ended[edits == 1]]))
            # The ranges one letter longer begin where neighbours share no more than ``depth`` letters.
            bounds = np.flatnonzero(self.common <= depth)
            left = np.searchsorted(bounds, lo)
            times = np.searchsorted(bounds, hi) - left
            state = np.repeat(np.arange(len(query)), times)
            at = np.arange(len(state)) - np.repeat(np.cumsum(times) - times, times) + left[state]
            new_lo, new_hi = bounds[at], np.append(bounds, len(self.size))[at + 1]
            # A range that holds the query alone has nothing left to find.
            open_ = (self.size[new_lo] > depth) & ((new_hi - new_lo > 1) | (new_lo != query[state]))
            state, lo, hi = state[open_], new_lo[open_], new_hi[open_]
            query, a, b, c = query[state], a[state], b[state], c[state]
            letter, own = self.codes[self.start[lo] + depth], self.start[query] + depth
            x = np.minimum(a + (self.codes[own - 1] != letter), b + 1)
            y = np.minimum(np.minimum(b + (self.codes[own] != letter), c + 1), x + 1)
            z = np.minimum(c + (self.codes[own + 1] != letter), y + 1)
            depth += 1
            alive = np.minimum(np.minimum(x, y), z) <= 1
            query, lo, hi, a, b, c = query[alive], lo[alive], hi[alive], x[alive], y[alive], z[alive]
        return tuple(np.concatenate([f[i] for f in found]) if found else none for i in (0, 1))


def _nearest(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Per word of some whole parts: how many near words the parts show, and the commonest."""
    listed = _SortedList(rows)
    word, n = rows["word"].to_numpy(object), rows["n"].to_numpy(np.int64)
    half, last = listed.half, rows["side"].to_numpy() == 1
    front = pd.factorize(np.array([w[:h] for w, h in zip(word, half)], object))[0]
    rank = np.empty(len(word), np.int64)
    rank[np.argsort(word, kind="stable")] = np.arange(len(word))
    for first in range(0, len(rows), QUERIES):
        query, other = listed.near(first, min(first + QUERIES, len(rows)))
        # Each pair counts in one part: that of the shorter word's half, and of the first half if both share it.
        once = ((np.minimum(listed.size[query], listed.size[other]) // 2 == half[query])
                & ~(last[query] & (front[query] == front[other])))
        query, other = query[once], other[once]
        order = np.lexsort((rank[other], -n[other], query))
        query, other = query[order], other[order]
        top = np.flatnonzero(np.diff(query, prepend=-1))
        yield pd.DataFrame({"word": word[query[top]], "n_near": np.diff(top, append=len(query)),
                            "near": word[other[top]], "near_n": n[other[top]]})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n) for the words of (word, n) that differ from others by exactly one inserted,
    deleted or replaced letter: how many those are, the commonest of them (ties: the first by code points) and its n.

    ``word`` must be unique. Words of one letter or none are not searched.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < QUERIES:
                continue
            rows = pd.concat(held, ignore_index=True)
            part = rows[["side", "half", "shared"]]
            # The last part may go on in the next batch.
            whole = int((part != part.iloc[-1]).any(axis=1).to_numpy().nonzero()[0].max(initial=-1)) + 1
            if whole:
                yield from _nearest(rows.iloc[:whole])
            held = [rows.iloc[whole:]]
        if held and len(held[0]):
            yield from _nearest(pd.concat(held, ignore_index=True))

    found = (_parts(words.where(F.length("word") > 1)).repartition("side", "half", "shared")
             .sortWithinPartitions("side", "half", "shared", "letters")
             .mapInPandas(run, "word string, n_near long, near string, near_n long"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where the forms of forms end. Every form is commoner than its word, so
    they never return; each step doubles the distance, so the steps are few."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(beyond, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(beyond, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the whole vocabulary of ``docs`` (text).

    ``form`` is the word's commonest near word if that is at least twice as common, else NULL; ``root`` is
    found by following forms to the last, and is the word itself if it has no form. Without texts there are no rows.
    """
    words = stored(vocabulary(docs), "vocabulary")
    near = near_words(words)
    form = F.when(F.col("near_n") >= TIMES_COMMONER * F.col("n"), F.col("near"))
    judged = stored(words.join(near, "word", "left").select(
        "word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(form.isNotNull(), F.col("near_n")).alias("form_n")), "spelling-forms")
    return (judged.join(_roots(judged.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
