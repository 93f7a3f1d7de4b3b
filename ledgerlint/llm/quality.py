"""Text quality by gradient-boosted trees over document statistics.

Each text becomes a row of statistics: its length, the shares of letters, capitals, digits and
signs, and how often its words, word triples and lines repeat. Boosted trees are learned from
histograms of these statistics over a bounded sample of labelled texts. All trees have the
same depth and lie flattened in three arrays, so numpy walks a whole batch of texts
down every tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import hashed_words, mix

#: Labelled documents that the trees are learned from, at most; chosen by a hash of their ids.
SAMPLE_DOCUMENTS = 20_000
TREES = 80
DEPTH = 4
BINS = 64
RATE = 0.12
#: Every leaf needs this much evidence (sum of p * (1 - p)), and is drawn towards 0 by as much again.
LEAF_WEIGHT = 2.0
#: Texts measured at a time.
ROWS = 1000

_KINDS = ("capitals", "small letters", "digits", "white space", "full stops and commas", "exclamation and question marks",
          "quotes and hyphens", "brackets", "other signs", "beyond ASCII")
STATISTICS = ("log bytes", "log words", "bytes a word", "words a line", "distinct words", "commonest word",
              "distinct word triples", "distinct lines", *_KINDS)

_LINE_BREAK = np.zeros(256, bool)
_LINE_BREAK[[0x0A, 0x0D]] = True


def _kinds() -> np.ndarray:
    found = np.full(256, 8)
    found[128:] = 9
    for kind, signs in ((4, ".,;:"), (5, "!?"), (6, "'\"-"), (7, "()[]{}<>")):
        found[[ord(c) for c in signs]] = kind
    found[ord("A"):ord("Z") + 1], found[ord("a"):ord("z") + 1], found[ord("0"):ord("9") + 1] = 0, 1, 2
    found[[0x20, *range(0x09, 0x0E)]] = 3
    return found


_KIND = _kinds()


def _repeats(hashes: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each text, and how often its commonest one occurs."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])[:len(hashes)])
    most = np.zeros(texts)
    np.maximum.at(most, owner[first], np.diff(first, append=len(hashes)))
    return np.bincount(owner[first], minlength=texts), most


def text_statistics(texts: Sequence[str | None]) -> np.ndarray:
    """One row of ``STATISTICS`` per whole text; NULL counts as empty."""
    n = len(texts)
    words, distinct, most, triples, distinct_triples = (np.zeros(n) for _ in range(5))
    lines, distinct_lines = np.zeros(n), np.zeros(n)
    at = 0
    for hashes, bounds in hashed_words(texts):
        part, sizes = slice(at, at + len(bounds) - 1), np.diff(bounds)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        words[part] = sizes
        distinct[part], most[part] = _repeats(hashes, owner, len(sizes))
        same = owner[2:] == owner[:-2]
        joined = mix(hashes[:-2] + mix(hashes[1:-1] + mix(hashes[2:])))[same] if len(hashes) > 2 else hashes[:0]
        triples[part] = np.maximum(sizes - 2, 0)
        distinct_triples[part] = _repeats(joined, owner[2:][same], len(sizes))[0]
        at = part.stop
    at = 0
    for hashes, bounds in hashed_words(texts, _LINE_BREAK):
        part, sizes = slice(at, at + len(bounds) - 1), np.diff(bounds)
        lines[part] = sizes
        distinct_lines[part] = _repeats(hashes, np.repeat(np.arange(len(sizes)), sizes), len(sizes))[0]
        at = part.stop
    kinds = np.zeros((n, len(_KINDS)))
    for i, text in enumerate(texts):
        if text:
            raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
            kinds[i] = np.bincount(_KIND, np.bincount(raw, minlength=256), len(_KINDS))
    size = kinds.sum(axis=1)
    some = lambda x: np.maximum(x, 1)
    return np.column_stack([np.log1p(size), np.log1p(words), size / some(words), words / some(lines), distinct / some(words),
                            most / some(words), distinct_triples / some(triples), distinct_lines / some(lines),
                            kinds / some(size)[:, None]])


class BoostedTrees:
    """Trees of equal depth as arrays: node ``i`` has the children ``2 * i + 1`` and ``2 * i + 2``."""

    def __init__(self, columns: np.ndarray, limits: np.ndarray, leaves: np.ndarray, start: float):
        self.columns, self.limits, self.leaves, self.start = columns, limits, leaves, start

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        rows = np.arange(len(x))
        total = np.full(len(x), self.start)
        for columns, limits, leaves in zip(self.columns, self.limits, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, columns[node]] > limits[node])
            total += leaves[node - len(columns)]
        return 1 / (1 + np.exp(-total))


def learn_trees(x: np.ndarray, y: np.ndarray) -> BoostedTrees:
    """Boosted trees for the labels ``y`` (0 or 1) of the rows ``x``. Without rows every score is 0.5."""
    inner = (1 << DEPTH) - 1
    width = x.shape[1]
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    binned = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)]).astype(np.int64)
    cells = binned + np.arange(width) * BINS
    start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    total = np.full(len(y), start)
    trees = []
    for _ in range(TREES if len(y) else 0):
        p = 1 / (1 + np.exp(-total))
        slope, weight = y - p, p * (1 - p)
        columns, limits = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            first, nodes = (1 << level) - 1, 1 << level
            place = ((node - first)[:, None] * (width * BINS) + cells).ravel()
            slopes, weights = (np.bincount(place, np.repeat(v, width), nodes * width * BINS)
                               .reshape(nodes, width, BINS).cumsum(axis=2) for v in (slope, weight))
            all_slope, all_weight = slopes[:, :, -1:], weights[:, :, -1:]
            gain = (slopes ** 2 / (weights + LEAF_WEIGHT) + (all_slope - slopes) ** 2 / (all_weight - weights + LEAF_WEIGHT)
                    - all_slope ** 2 / (all_weight + LEAF_WEIGHT))
            gain[(weights < LEAF_WEIGHT) | (all_weight - weights < LEAF_WEIGHT)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            for i, (column, cut) in enumerate(zip(best // BINS, best % BINS)):
                # Without a useful cut all rows go left.
                if gain[i, column, cut] > 0 and cut < len(edges[column]):
                    columns[first + i], limits[first + i] = column, edges[column][cut]
            node = 2 * node + 1 + (x[np.arange(len(x)), columns[node]] > limits[node])
        leaf = node - inner
        leaves = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + LEAF_WEIGHT)
        total += leaves[leaf]
        trees.append((columns, limits, leaves))
    made = [np.array(part) for part in zip(*trees)] if trees else [np.zeros((0, inner))] * 3
    return BoostedTrees(*made, start)


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> BoostedTrees:
    """Trees for ``label`` (0 or 1) of ``labels`` (doc_id, label), from the texts of ``docs``.

    At most ``SAMPLE_DOCUMENTS`` labelled documents are used. Their ids are the only data that is broadcast, and only
    their statistics reach the driver. Rows without a label or an id teach nothing.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("double").alias("y")).where(f"doc_id is not null and y in (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "y").limit(SAMPLE_DOCUMENTS))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole[i:i + ROWS] for whole in batches for i in range(0, len(whole), ROWS)):
            yield pd.DataFrame({"doc_id": batch["doc_id"], "y": batch["y"], "x": list(text_statistics(batch["text"].tolist()))})

    taught = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .mapInPandas(run, "doc_id long, y double, x array<double>").toPandas().sort_values(["doc_id", "y"]))
    x = np.array(taught["x"].tolist(), float).reshape(-1, len(STATISTICS))
    return learn_trees(x, taught["y"].to_numpy(float))


def score_quality(docs: DataFrame, trees: BoostedTrees, score: str = "score") -> DataFrame:
    """``docs`` with the score (0 to 1, higher for label 1) of each whole text. NULL counts as an
    empty text, which has a score too; a column already named ``score`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    kept = [f for f in docs.schema.fields if f.name != score]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole[i:i + ROWS] for whole in batches for i in range(0, len(whole), ROWS)):
            found = shared.value.scores(text_statistics(batch["text"].tolist()))
            yield batch[[f.name for f in kept]].assign(**{score: found})

    return docs.mapInPandas(run, T.StructType([*kept, T.StructField(score, T.DoubleType())]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    trees = learn_quality(docs, labels.where(~held_out))
    return score_quality(docs, trees).select("doc_id", held_out.alias("held_out"), "score",
                                             (F.col("score") >= 0.5).cast("int").alias("predicted"))
