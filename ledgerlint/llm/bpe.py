"""Byte-level BPE: encode whole texts to token ids and decode ids back to text.

A text is cut at the special tokens and then into pieces (words with their leading
space, numbers, punctuation, white space). Within a piece, a segment tree holds the merge
rank of every adjacent token pair. Its root yields the leftmost pair of the lowest rank;
merging that pair changes three leaves, and each change climbs the tree in a logarithmic
number of steps. This repeats until no pair can be merged. The trees of many short pieces are
kept side by side in one array, so numpy merges all of them at once; a long piece has a tree
of its own. Encoded pieces are remembered in a table of bounded size.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: How byte-level vocabularies cut text into pieces: English contractions, letters,
#: numbers, other signs, each with one leading space, and white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same cut of ASCII text, stated for the faster standard matcher.
ASCII_PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^ \t-\rA-Za-z0-9]+"
                r"|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+")
_NONE = np.int64(1) << np.int64(62)
#: Bytes that remembered pieces may take in each worker, and about what an entry takes beside its contents.
_REMEMBERED_BYTES = 32 << 20
_ENTRY_BYTES = 160
#: Pieces of at most 2 ** 6 bytes are merged side by side.
_SHORT = 6
_TREE_CELLS = 1 << 18
_GROUP_CHARS = 1 << 19
#: Texts encoded at a time.
_ROWS = 1000


def _byte_signs() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files:
    printable Latin-1 bytes stand for themselves, the rest for the characters from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCodec:
    """Encoder and decoder of one vocabulary file in the ``tokenizers`` library's JSON format."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        signs = _byte_signs()
        vocab = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            self.token_bytes[i] = (bytes(signs[c] for c in token) if all(c in signs for c in token)
                                   else token.encode())
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for sign, b in signs.items():
            self.byte_ids[b] = vocab[sign]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        pairs = np.array([vocab[a] * size + vocab[b] for a, b in merges], np.int64)
        self.size = size
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.rank_of = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.rank_of]
        self._start()

    def _start(self) -> None:
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0
        self.rank_by_pair: dict[int, int] = {}
        self.split_any = regex.compile(PIECES).findall
        self.split_ascii = re.compile(ASCII_PIECES).findall
        # The longer of two special tokens that start alike wins.
        names = sorted(self.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, names)) + ")").split if names else None

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() 
                if k not in ("known", "known_bytes", "rank_by_pair", "split_any", "split_ascii", "cut")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def split(self, text: str) -> list[str]:
        return self.split_ascii(text) if text.isascii() else self.split_any(text)

    def _ranks(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, shift: int) -> np.ndarray:
        """Leaf values: rank and position in one number, so the smallest is the leftmost of
        the lowest rank; no merge is larger than any."""
        key = left * self.size + right
        i = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[i] == key) & (left >= 0) & (right >= 0),
                        (self.rank_of[i] << shift) | at, _NONE)

    def _merge(self, pieces: list[bytes], shift: int) -> Iterator[bytes]:
        """Token ids, as 32-bit integers, of pieces that have at most ``2 ** shift`` bytes."""
        leaves, n = 1 << shift, len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        column = np.arange(leaves)
        ids = np.full((n, leaves + 2), -1, np.int64)  # a margin on either side stays without a token
        ids[:, 1:-1][column < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, leaves + 3), (n, 1))
        before = np.tile(np.arange(-1, leaves + 1), (n, 1))
        tree = np.full((n, 2 * leaves), _NONE, np.int64)
        tree[:, leaves:] = self._ranks(ids[:, 1:-1], ids[:, 2:], column, shift)
        for level in range(shift - 1, -1, -1):
            lo = 1 << level
            tree[:, lo:2 * lo] = tree[:, 2 * lo:4 * lo].reshape(n, lo, 2).min(axis=2)
        rows = np.arange(n)
        while len(rows := rows[(best := tree[rows, 1]) < _NONE]):
            best = best[best < _NONE]
            at = (best & (leaves - 1)) + 1
            gone = after[rows, at]
            behind, ahead = before[rows, at], after[rows, gone]
            ids[rows, at], ids[rows, gone] = self.merged[best >> shift], -1
            after[rows, at], before[rows, np.minimum(ahead, leaves + 1)] = ahead, at
            ahead = np.minimum(ahead, leaves + 1)
            for leaf, value in ((gone, _NONE),
                                (at, self._ranks(ids[rows, at], ids[rows, ahead], at - 1, shift)),
                                (behind, self._ranks(ids[rows, behind], ids[rows, at], behind - 1, shift))):
                node = np.maximum(leaf - 1, 0) + leaves
                tree[rows, node] = np.where(leaf > 0, value, tree[rows, node])
                for _ in range(shift):
                    node >>= 1
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        kept = ids >= 0
        flat, ends = ids[kept].astype(np.int32).tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
        start = 0
        for end in ends:
            yield flat[start:end]
            start = end

    def _merge_long(self, piece: bytes) -> bytes:
        """Token ids, as 32-bit integers, of one piece of any length."""
        shift = max(len(piece) - 1, 1).bit_length()
        leaves, size, last, none = 1 << shift, self.size, len(piece), int(_NONE)
        ranks = self.rank_by_pair = self.rank_by_pair or dict(zip(self.pairs.tolist(), self.rank_of.tolist()))
        first = self.byte_ids[np.frombuffer(piece, np.uint8)]
        nodes = np.full(2 * leaves, _NONE, np.int64)
        nodes[leaves:leaves + last - 1] = self._ranks(first[:-1], first[1:], np.arange(last - 1), shift)
        for level in range(shift - 1, -1, -1):
            lo = 1 << level
            nodes[lo:2 * lo] = nodes[2 * lo:4 * lo].reshape(lo, 2).min(axis=1)
        tree, ids = array("q", nodes.tobytes()), array("q", first.tobytes())
        after, before = array("q", range(1, last + 1)), array("q", range(-1, last))
        while (best := tree[1]) < none:
            at = best & (leaves - 1)
            gone, behind = after[at], before[at]
            ahead = after[at] = after[gone]
            before[ahead] = at
            ids[at], ids[gone] = int(self.merged[best >> shift]), -1
            changed = [(gone, none), (at, none)]
            if ahead < last and (rank := ranks.get(ids[at] * size + ids[ahead])) is not None:
                changed[1] = at, rank << shift | at
            if behind >= 0:
                rank = ranks.get(ids[behind] * size + ids[at])
                changed.append((behind, none if rank is None else rank << shift | behind))
            for leaf, value in changed:
                node = leaf + leaves
                tree[node] = value
                while node > 1:
                    value = min(value, tree[node ^ 1])
                    node >>= 1
                    if tree[node] == value:
                        break
                    tree[node] = value
        found = np.frombuffer(ids, np.int64)
        return found[found >= 0].astype(np.int32).tobytes()

    def _learn(self, pieces: set[str]) -> None:
        by_size: dict[int, list[str]] = {}
        for piece in pieces:
            by_size.setdefault(max(len(piece.encode()) - 1, 1).bit_length(), []).append(piece)
        for shift, group in by_size.items():
            if shift > _SHORT:
                self.known.update((p, self._merge_long(p.encode())) for p in group)
                continue
            step = max(1, _TREE_CELLS >> (shift + 2))
            for i in range(0, len(group), step):
                part = group[i:i + step]
                self.known.update(zip(part, self._merge([p.encode() for p in part], shift)))
        self.known_bytes += sum(_ENTRY_BYTES + len(p) + len(self.known[p]) for p in pieces)

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each whole text; a missing or empty text has none."""
        group: list[list[str | int | list[str]]] = []
        size = 0
        for text in texts:
            parts = self.cut(text) if text and self.cut else [text or ""]
            group.append([self.special[p] if p in self.special else self.split(p) for p in parts])
            size += len(text or "")
            if size > _GROUP_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[list[int | list[str]]]) -> Iterator[np.ndarray]:
        known = self.known
        pieces = set().union(*(part for parts in group for part in parts if type(part) is list))
        new = {p for p in pieces if p not in known}
        if self.known_bytes > _REMEMBERED_BYTES:
            known.clear()
            self.known_bytes, new = 0, pieces
        if new:
            self._learn(new)
        for parts in group:
            yield np.frombuffer(b"".join(
                np.int32(part).tobytes() if type(part) is int else b"".join(map(known.__getitem__, part))
                for part in parts), np.int32)

    def decode(self, ids: Sequence[int] | np.ndarray) -> str:
        """The text of token ids; bytes that are no valid UTF-8 become U+FFFD."""
        ids = ids.tolist() if isinstance(ids, np.ndarray) else ids
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


def load_codec(path: str) -> BytePairCodec:
    with open(path, encoding="utf-8") as file:
        return BytePairCodec(file.read())


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _with_codec(docs: DataFrame, path: str, columns: list[T.StructField], work) -> DataFrame:
    """``docs`` with ``columns`` added (or replaced) by ``work(codec, batch)``. The vocabulary,
    a file of fixed size, is read once and broadcast."""
    shared = docs.sparkSession.sparkContext.broadcast(load_codec(path))
    names = {c.name for c in columns}
    kept = [f for f in docs.schema.fields if f.name not in names]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole[i:i + _ROWS] for whole in batches for i in range(0, len(whole), _ROWS)):
            yield batch.assign(**work(shared.value, batch))[[f.name for f in kept] + [c.name for c in columns]]

    return docs.mapInPandas(run, T.StructType(kept + columns))


def encode_documents(docs: DataFrame, path: str, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """``docs`` with the token ids of each whole text; NULL and empty texts have an empty list.
    A column already named ``tokens`` is replaced. Rows are neither added nor dropped."""
    return _with_codec(docs, path, [T.StructField(tokens, T.ArrayType(T.IntegerType(), False))],
                       lambda codec, batch: {tokens: list(codec.encode(batch[text]))})


def decode_documents(encoded: DataFrame, path: str, tokens: str = "tokens", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text of each token list; a NULL list gives an empty text."""
    return _with_codec(encoded, path, [T.StructField(text, T.StringType())],
                       lambda codec, batch: {text: [codec.decode([] if ids is None else ids)
                                                    for ids in batch[tokens]]})


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) per row of ``docs``: digests of the ids
    joined by commas and of the text decoded from them, to compare encoders without
    moving tokens. NULL texts count as empty; repeated rows are each reported."""
    def digests(codec: BytePairCodec, batch: pd.DataFrame) -> dict[str, list]:
        counts, ids_sha, text_sha = [], [], []
        names = list(map(str, range(codec.size)))
        for ids in codec.encode(batch["text"]):
            counts.append(len(ids))
            ids_sha.append(hashlib.sha256(",".join(map(names.__getitem__, ids.tolist())).encode()).hexdigest())
            text_sha.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
        return {"n_tokens": counts, "ids_sha256": ids_sha, "decoded_sha256": text_sha}

    columns = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
               T.StructField("decoded_sha256", T.StringType())]
    return _with_codec(docs.select("doc_id", "text"), path, columns, digests).drop("text")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded with the byte-level vocabulary of ``TOKENIZER_DIR``."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), default_vocabulary())
