"""Licence detection with a positional index of rare licence words.

Words that occur in licence phrases and notices are weighed by how few documents of the
corpus contain them. Every template is indexed by its rarest words and their positions. In
a file, each occurrence of such a word votes for the place where the template would begin;
places with enough weight are verified by the template's mandatory phrase in the same file.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import PUNCTUATION, hash_phrase, hashed_words


class Template(NamedTuple):
    label: str
    text: str
    #: Words that must stand in the matched place, one after the other.
    mandatory: str


#: Names by which files refer to a licence; each place counts.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Sentences that identify a licence, from its text or its recommended notice.
NOTICES = [
    Template("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License",
             "gnu general public license"),
    Template("lgpl", "under the terms of the GNU Lesser General Public License", "gnu lesser general public license"),
    Template("agpl", "under the terms of the GNU Affero General Public License", "gnu affero general public license"),
    Template("apache", "you may not use this file except in compliance with the License", "except in compliance with the license"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
             "permission is hereby granted free of charge"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted",
             "redistribution and use in source and binary forms"),
    Template("mpl", "subject to the terms of the Mozilla Public License", "mozilla public license"),
    Template("cc-by-nc", "licensed under CC BY-NC", "cc by nc"),
    Template("cc-by-sa", "licensed under CC BY-SA", "cc by sa"),
]
#: Rarest words by which a template is looked up, and the share of their weight that must agree.
RARE_WORDS = 6
AGREEMENT = 0.6


def _vocabulary() -> np.ndarray:
    texts = [*PHRASES, *(t.text for t in NOTICES), *(t.mandatory for t in NOTICES)]
    return np.unique(np.concatenate([hash_phrase(t, PUNCTUATION) for t in texts]))


def document_frequencies(docs: DataFrame) -> dict[int, int]:
    """In how many texts each licence word occurs, and under 0 the number of texts. The
    result has as many entries as the templates have words."""
    vocabulary = _vocabulary()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for words, bounds in hashed_words(batch["text"], PUNCTUATION):
                place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                hits = np.flatnonzero(vocabulary[place] == words)
                text = np.searchsorted(bounds, hits, "right")
                seen = np.unique(text * len(vocabulary) + place[hits]) % len(vocabulary)
                total[1:] += np.bincount(seen, minlength=len(vocabulary))
            total[0] += len(batch)
        yield pd.DataFrame({"word": [0, *vocabulary.view(np.int64)], "n": total})

    rows = docs.select("text").mapInPandas(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {row["word"]: row["n"] for row in rows.collect()}


def _places(words: np.ndarray, phrase: np.ndarray, rarest: int) -> np.ndarray:
    """Where ``phrase`` stands in ``words``, looked up by its rarest word."""
    at = np.flatnonzero(words == phrase[rarest]) - rarest
    at = at[(at >= 0) & (at <= len(words) - len(phrase))]
    for i, word in enumerate(phrase):
        at = at[words[at + i] == word]
    return at


class _Index:
    """Templates with their words' weights."""

    def __init__(self, frequencies: Mapping[int, int]):
        total = frequencies.get(0, 0)

        def weights(phrase: np.ndarray) -> np.ndarray:
            return np.array([math.log((1 + total) / (1 + frequencies.get(int(w), 0))) + 1e-6
                             for w in phrase.view(np.int64)])

        def anchored(text: str) -> tuple[np.ndarray, int]:
            phrase = hash_phrase(text, PUNCTUATION)
            return phrase, int(weights(phrase).argmax())

        self.phrases = [(label, *anchored(text)) for text, label in PHRASES.items()]
        self.notices = []
        for t in NOTICES:
            words = hash_phrase(t.text, PUNCTUATION)
            weight = weights(words)
            rare = np.argsort(-weight, kind="stable")[:RARE_WORDS]
            self.notices.append((t.label, words, rare, weight[rare], *anchored(t.mandatory)))

    def notice_places(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """(label, texts, agreement) of the notices found in the texts that ``bounds`` parts ``words`` into."""
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        for label, notice, rare, weight, mandatory, rarest in self.notices:
            verified = _places(words, mandatory, rarest)
            verified = verified[owner[verified] == owner[verified + len(mandatory) - 1]]
            if not len(verified):
                continue
            # A text may leave out a template's first words, which puts the place before its own first word.
            # With a template's length between texts, no place gets votes from two of them.
            at = np.arange(len(words)) + owner * len(notice)
            begins = [at[words == notice[i]] - i for i in rare]
            place, which = np.unique(np.concatenate(begins), return_inverse=True)
            share = np.bincount(which, np.repeat(weight, list(map(len, begins)))) / weight.sum()
            place, share = place[share >= AGREEMENT], share[share >= AGREEMENT]
            nearest = verified[np.minimum(np.searchsorted(at[verified], place), len(verified) - 1)]
            inside = (place <= at[nearest]) & (at[nearest] <= place + len(notice) - len(mandatory))
            yield label, owner[nearest[inside]], share[inside]


def scan_licenses(docs: DataFrame, frequencies: Mapping[int, int]) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) per row.

    ``n_base`` counts the places of the licence names in :data:`PHRASES`, ``first_word`` and
    ``last_word`` are the smallest and largest position where one starts (NULL without any),
    ``labels`` adds the notices found. ``score`` is 1 where a name stands, else the best
    agreement of a notice, else 0. Upper and lower case (A-Z) are equal; NULL texts are empty.
    """
    index = _Index(frequencies)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows: list[list] = []
            for words, bounds in hashed_words(batch["text"], PUNCTUATION):
                part = [[int(n), [], set(), set(), 0.0] for n in np.diff(bounds)]
                begin = bounds[:-1]

                def whole(places: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
                    """(text, position) of the places that lie within one text."""
                    places = places[places >= 0]
                    text = np.searchsorted(bounds, places, "right") - 1
                    fits = places + size <= bounds[np.minimum(text + 1, len(bounds) - 1)]
                    return zip(text[fits].tolist(), (places - begin[np.minimum(text, len(begin) - 1)])[fits].tolist())

                for label, phrase, rarest in index.phrases:
                    for text, at in whole(_places(words, phrase, rarest), len(phrase)):
                        part[text][1].append(at)
                        part[text][2].add(label)
                        part[text][4] = 1.0
                for label, texts, share in index.notice_places(words, bounds):
                    for text, agreed in zip(texts.tolist(), share.tolist()):
                        part[text][3].add(label)
                        part[text][4] = max(part[text][4], min(agreed, 1.0))
                rows += part
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].array, "n_words": [r[0] for r in rows], "n_base": [len(r[1]) for r in rows],
                "first_word": pd.array([min(r[1], default=None) for r in rows], "Int64"),
                "last_word": pd.array([max(r[1], default=None) for r in rows], "Int64"),
                "base_labels": [",".join(sorted(r[2])) for r in rows],
                "labels": [",".join(sorted(r[2] | r[3])) for r in rows], "score": [r[4] for r in rows]})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
             "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return scan_licenses(docs, document_frequencies(docs))
