"""Language identification by cross-parsing against suffix automata.

For every language, a suffix automaton recognises all substrings of a bounded sample of
labelled text. A new text is parsed greedily into the longest phrases that occur in the
sample; a text in the sample's language needs fewer and longer phrases. Phrases per
character times the bits that name a place in the sample estimate the cross entropy, and
the language with the least wins.

Automata are tables of transitions, and numpy follows them for all texts of a batch and all
languages at once. Transitions by the commonest letters stand in a dense table, those by the
thousands of others that some scripts have in a sorted list. Long texts are parsed in sections
of a few hundred characters.

How long phrases get depends on the script: several letters in English, little more than one
character in Chinese. Every fifth excerpt is therefore not learned but parsed, which tells how
long phrases of the language usually are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .stored import set_aside

#: The sample of a language: this many documents, and characters of each. All but every fifth are learned from.
SAMPLE_DOCUMENTS = 80
SAMPLE_CHARACTERS = 300
#: Letters in the dense table of transitions; transitions by all others are looked up in a list.
DENSE_LETTERS = 60
SECTION = 512
#: Texts parsed side by side.
ROWS = 250
#: A text resembles its language if its phrases exceed one character by this share of what is usual there.
USUAL_EXCESS = 0.3
#: Phrases that are not held against a text, so that very short ones are kept.
SPARE_PHRASES = 2
UNDETERMINED = "und"


def _automaton(symbols: Sequence[int], dense: int) -> tuple[np.ndarray, np.ndarray]:
    """Transitions of the suffix automaton. By symbols below ``dense``: a row per state, 0 where there
    is none; by others: rows of (state, symbol, next state). The start is state 1; row 0 is unused."""
    after: list[dict[int, int]] = [{}, {}]
    length, link, last = [0, 0], [0, 0], 1
    for c in symbols:
        new = len(after)
        after.append({})
        length.append(length[last] + 1)
        link.append(1)
        p = last
        while p and c not in after[p]:
            after[p][c] = new
            p = link[p]
        if p:
            q = after[p][c]
            if length[q] != length[p] + 1:
                copy = len(after)
                after.append(dict(after[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = copy
                while p and after[p].get(c) == q:
                    after[p][c] = copy
                    p = link[p]
                q = copy
            link[new] = q
        last = new
    moves = np.array([(state, c, to) for state, found in enumerate(after) for c, to in found.items()],
                     np.int64).reshape(-1, 3)
    common = moves[:, 1] < dense
    table = np.zeros((len(after), dense), np.int32)
    table[moves[common, 0], moves[common, 1]] = moves[common, 2]
    return table, moves[~common]


class CrossParser:
    """Automata of several languages and the classes of characters they read."""

    def __init__(self, samples: dict[str, str], typical: dict[str, Sequence[str]] | None = None):
        """``typical`` holds further texts of the languages, which tell how long phrases usually are."""
        self.languages = sorted(samples)
        counts = Counter(c for text in samples.values() for c in text.lower() if c.isalpha())
        letters = {c: i + 2 for i, (c, _) in enumerate(counts.most_common())}
        # Class 0 parts words, class 1 is any letter that no sample has.
        self.classes = np.zeros(0x110000, np.int32)
        for code in range(0x110000):
            if (c := chr(code)).isalpha():
                self.classes[code] = letters.get(c.lower(), 1)
        self.all, self.dense = len(letters) + 2, min(len(letters), DENSE_LETTERS) + 2
        tables, rare, self.starts, self.bits, states = [], [], [], [], 0
        # Where a phrase ends, the next one starts with the character at hand. Such moves are negative.
        self.again = np.zeros((len(samples), self.all), np.int32)
        for again, language in zip(self.again, self.languages):
            symbols = self.symbols([samples[language]])[0]
            table, others = _automaton(symbols[symbols != 1].tolist(), self.dense)
            start = states + 1
            moved = np.where(table > 0, table + states, 0)
            again[:] = -start
            again[:self.dense][moved[1] > 0] = -moved[1][moved[1] > 0]
            first = others[others[:, 0] == 1]
            again[first[:, 1]] = -(first[:, 2] + states)
            tables.append(np.where(moved > 0, moved, again[:self.dense]))
            rare.append(np.stack([(others[:, 0] + states) * self.all + others[:, 1], others[:, 2] + states]))
            self.starts.append(start)
            self.bits.append(np.log2(max(len(symbols), 2)))
            states += len(table)
        self.moves = np.concatenate(tables).astype(np.int32) if tables else np.zeros((0, 2), np.int32)
        # States are numbered on from one language to the next, so sorting by key keeps languages apart.
        found = np.concatenate([*rare, [[np.iinfo(np.int64).max], [0]]], axis=1)
        self.rare_keys, self.rare_moves = found[:, np.argsort(found[0])]
        self.shortest = np.ones(len(samples))
        for i, language in enumerate(self.languages):
            if texts := (typical or {}).get(language):
                found, lengths = self.phrases(texts)
                # A low quantile, since copies of learned texts have far longer phrases.
                self.shortest[i] += USUAL_EXCESS * (np.quantile(lengths / found[i], 0.25) - 1)

    def symbols(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The classes of all characters with runs of word breaks as one, and each text's length."""
        codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        found = self.classes[codes]
        kept = (found != 0) | (np.concatenate([[1], found[:-1]]) != 0)
        ends = np.cumsum([len(t) + 1 for t in texts])
        return found[kept], np.diff(np.concatenate([[0], np.cumsum(kept)])[ends], prepend=0)

    def phrases(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that each language needs for each text, and the texts' lengths."""
        symbols, lengths = self.symbols(texts)
        parts = -(-lengths // SECTION)
        owner = np.repeat(np.arange(len(texts)), parts)
        offset = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * SECTION
        size = np.minimum(lengths[owner] - offset, SECTION)
        begin = (np.cumsum(lengths) - lengths)[owner] + offset
        order = np.argsort(-size, kind="stable")
        begin, open_at = begin[order], np.searchsorted(-size[order], -np.arange(SECTION), "left")
        state = np.repeat(np.array(self.starts, np.int64)[:, None], len(order), axis=1)
        count = np.ones(state.shape, np.int32)
        moves, any_rare = self.moves.ravel(), bool((symbols >= self.dense).any())
        for i in range(int(size.max(initial=0))):
            n = open_at[i]
            read = symbols[begin[:n] + i]
            if any_rare and len(at := np.flatnonzero(read >= self.dense)):
                to = moves.take(state[:, :n] * self.dense + np.where(read < self.dense, read, 0))
                keys = state[:, at] * self.all + read[at]
                places = np.searchsorted(self.rare_keys, keys)
                to[:, at] = np.where(self.rare_keys[places] == keys, self.rare_moves[places], self.again[:, read[at]])
            else:
                to = moves.take(state[:, :n] * self.dense + read)
            count[:, :n] += to < 0
            state[:, :n] = np.abs(to)
        total = np.zeros((len(self.languages), len(texts)))
        for row, found in zip(total, count):
            row += np.bincount(owner[order], found, len(texts))
        return total, lengths


def learn_languages(labelled: DataFrame) -> CrossParser:
    """A parser for every non-null ``lang`` of ``labelled`` (doc_id, text, lang).

    At most ``SAMPLE_DOCUMENTS`` documents a language are used, chosen by a hash of their
    id, and ``SAMPLE_CHARACTERS`` of each, so what reaches the driver is bounded by the
    number of languages.
    """
    chosen = F.xxhash64("doc_id", F.length("text"))
    start = 1 + F.pmod(chosen, F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(1))).cast("int")
    ranked = Window.partitionBy("lang").orderBy("chosen", "excerpt")
    rows = (labelled.where("lang is not null and length(text) > 0")
            .select("lang", chosen.alias("chosen"), F.substring("text", start, F.lit(SAMPLE_CHARACTERS)).alias("excerpt"))
            .withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= SAMPLE_DOCUMENTS).collect())
    samples: dict[str, list[str]] = {}
    typical: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["n"])):
        (samples if row["n"] % 5 else typical).setdefault(row["lang"], []).append(row["excerpt"])
    return CrossParser({lang: "\n".join(texts) for lang, texts in samples.items()}, typical)


def identify_languages(docs: DataFrame, parser: CrossParser, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score, phrase_length and recognised from each whole text alone, which
    the column ``text`` names. Columns of ``docs`` with one of these names are replaced.

    ``lang_pred`` is ``und`` where the text is NULL or has no letter, or nothing was learned.
    ``score`` (0 to 1) is how much more phrases the second-best language needs, relative to its own; with
    one learned language it is 1. ``phrase_length`` is the mean phrase in the best language, and
    ``recognised`` tells whether phrases of this length are to be expected there.
    Equal languages resolve to the first by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parser)
    schema = docs.drop("lang_pred", "score", "phrase_length", "recognised")
    names = schema.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parser = shared.value
        for batch in (whole[i:i + ROWS] for whole in batches for i in range(0, len(whole), ROWS)):
            texts = [t or "" for t in batch[text]]
            lettered = np.array([any(map(str.isalpha, t)) for t in texts], bool) & bool(parser.languages)
            lang, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            phrase, recognised = np.zeros(len(texts)), np.zeros(len(texts), bool)
            if lettered.any():
                found, lengths = parser.phrases(texts)
                found = np.maximum(found, 1)  # empty texts have no phrase
                cost = found * np.array(parser.bits)[:, None]
                best = cost.argmin(axis=0)
                ranked = np.sort(cost, axis=0)
                lang[lettered] = np.array(parser.languages, object)[best[lettered]]
                margin = 1 - ranked[0] / ranked[1] if len(ranked) > 1 else np.ones(len(texts))
                score[lettered] = margin[lettered]
                needed = found[best, np.arange(len(texts))]
                phrase[lettered] = (lengths / needed)[lettered]
                recognised = lettered & (lengths >= (needed - SPARE_PHRASES) * np.array(parser.shortest)[best])
            yield batch[names].assign(lang_pred=lang, score=score, phrase_length=phrase, recognised=recognised)

    return schema.mapInPandas(run, T.StructType([
        *schema.schema.fields, T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()), T.StructField("phrase_length", T.DoubleType()),
        T.StructField("recognised", T.BooleanType())]))


def _held_out(doc_id: Column) -> Column:
    """A quarter of the documents is never learned from, so that accuracy can be measured."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without texts that have no letters or resemble no learned language. Missing
    ``lang`` values are filled in with the language found; given ones stay. If no language can be
    learned, only texts without letters go."""
    parser = learn_languages(docs.where(~_held_out(F.col("doc_id"))))
    if not parser.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows, of = set_aside(docs)
    text = rows.columns[docs.columns.index("text")]
    named = of | {"lang": F.coalesce(of["lang"], "lang_pred")}
    return (identify_languages(rows, parser, text).where("recognised")
            .select(*[value.alias(name) for name, value in named.items()]))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = _held_out(F.col("doc_id"))
    parser = learn_languages(docs.where(~held_out))
    return (identify_languages(docs.select("doc_id", "text"), parser)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "phrase_length"))
