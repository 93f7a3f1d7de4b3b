"""Exact duplicates, found by inserting every text into compressed radix tries.

Texts count as equal when their bytes agree once white space is deleted. Each task first
inserts its own texts into a trie, so a text with millions of copies leaves a task once;
then length and content hash deal the remaining texts out, and tries of those partitions
merge what is left. A terminal node stores the row that stays and the number of copies.
A trie that outgrows its memory hands on its largest subtrees and forgets them; equal
texts handed on at different times meet again in a last aggregation by content address.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .stored import stored

#: Bytes of text that one trie holds before it hands on subtrees.
TRIE_BYTES = 48 << 20
_NODE_BYTES = 400


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    lo, hi = 0, min(len(a), len(b))
    while lo < hi:
        mid = (lo + hi + 1) // 2
        lo, hi = (mid, hi) if a[lo:mid] == b[lo:mid] else (lo, mid - 1)
    return lo


class OwnerTrie:
    """A compressed radix trie from byte strings to (owner, copies); the smallest owner stays.

    A node is [label, children by first byte, owner, copies].
    """

    def __init__(self, limit: int = TRIE_BYTES):
        self.limit = limit
        self.tops: dict[int, list] = {}
        self.sizes: dict[int, int] = {}

    def insert(self, key: bytes, owner: tuple, copies: int = 1) -> None:
        top = key[0] if key else -1
        children, rest, added = self.tops, key, 0
        while True:
            first = rest[0] if rest else -1
            node = children.get(first)
            if node is None:
                children[first] = [rest, {}, owner, copies]
                added += len(rest) + _NODE_BYTES
                break
            shared = _common(node[0], rest)
            if shared < len(node[0]):
                lower = [node[0][shared:], node[1], node[2], node[3]]
                node[:] = [node[0][:shared], {lower[0][0]: lower}, None, 0]
                added += _NODE_BYTES
            rest = rest[shared:]
            if not rest:
                node[2] = owner if node[2] is None else min(node[2], owner)
                node[3] += copies
                break
            children = node[1]
        self.sizes[top] = self.sizes.get(top, 0) + added

    def full(self) -> bool:
        return sum(self.sizes.values()) > self.limit

    def hand_on(self, keep: int = 0) -> Iterator[tuple[bytes, tuple, int]]:
        """(key, owner, copies) of the largest subtrees, until at most ``keep`` bytes are held."""
        while self.sizes and sum(self.sizes.values()) > keep:
            top = max(self.sizes, key=self.sizes.get)
            del self.sizes[top]
            stack = [(b"", self.tops.pop(top))]
            while stack:
                prefix, (label, children, owner, copies) = stack.pop()
                key = prefix + label
                if owner is not None:
                    yield key, owner, copies
                stack.extend((key, child) for child in children.values())


def _merged(texts: DataFrame) -> DataFrame:
    """(content, chars, doc_id, copies) with equal contents of a partition merged."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = OwnerTrie()

        def frame(keep: int) -> Iterator[pd.DataFrame]:
            rows, size = [], 0
            for key, (chars, missing, doc_id), copies in trie.hand_on(keep):
                rows.append((key, -chars, None if missing else doc_id, copies))
                size += len(key)
                if size > 4 << 20:
                    yield pd.DataFrame(rows, columns=["content", "chars", "doc_id", "copies"]).astype({"doc_id": "Int64"})
                    rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=["content", "chars", "doc_id", "copies"]).astype({"doc_id": "Int64"})

        for batch in batches:
            for key, chars, doc_id, copies in zip(batch["content"], batch["chars"], batch["doc_id"], batch["copies"]):
                missing = pd.isna(doc_id)
                trie.insert(key, (-chars, missing, 0 if missing else int(doc_id)), copies)
                if trie.full():
                    yield from frame(trie.limit // 2)
        yield from frame(0)

    return texts.mapInPandas(run, "content binary, chars long, doc_id long, copies long")


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) per row of ``docs`` (doc_id, text).

    Of equal texts, the row with the most characters before white space was deleted stays,
    then the smallest doc_id; rows without a doc_id come last. NULL counts as an empty
    text, and empty texts are equal. Rows that repeat the kept row's doc_id with the same
    text are all marked as kept.
    """
    text = F.coalesce("text", F.lit(""))
    content = F.translate(text, " \t\n\x0b\x0c\r", "")
    texts = docs.select(content.cast("binary").alias("content"), F.length(text).cast("long").alias("chars"),
                        F.col("doc_id").cast("long").alias("doc_id"), F.lit(1).cast("long").alias("copies"))
    dealt = _merged(texts).repartition(F.octet_length("content"), F.xxhash64("content"))
    owners = (_merged(dealt).select(F.sha2("content", 256).alias("text_sha256"), "copies",
                                    F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("missing"),
                                             "doc_id").alias("owner"))
              .groupBy("text_sha256").agg(F.min("owner").alias("owner"), F.sum("copies").alias("group_size")))
    # Written first, so that the join gets plain shuffles on both sides and can split the rows of a very common text.
    owners = stored(owners, "text-owners")
    rows = docs.select("doc_id", F.sha2(content, 256).alias("text_sha256"))
    return (rows.join(owners, "text_sha256")
            .select("doc_id", F.col("owner.doc_id").alias("keep_id"), "group_size",
                    F.col("doc_id").eqNullSafe(F.col("owner.doc_id")).alias("kept"), "text_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-duplicate groups of every document."""
    return exact_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
