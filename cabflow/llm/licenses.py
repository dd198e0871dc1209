"""Licence scan with a positional index of rare licence words.

Each notice is indexed by the rarest word (highest IDF over all notices) of
its mandatory phrase. A file's occurrence of that word proposes the place
where the notice would start; the other words of the notice are then compared
at their relative positions, and the mandatory phrase must stand there whole.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cabflow.llm import text_arrays as ta
from cabflow.sources.tables import read_table


class Notice(NamedTuple):
    label: str
    text: str
    phrase: str


#: Phrases that name a licence by themselves.
PHRASES = (
    Notice("cc-by", "cc by", "cc by"),
    Notice("gpl", "general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
)

#: Notices that are recognised when most of their words stand in place.
NOTICES = (
    Notice("agpl", "gnu affero general public license", "affero general public license"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    Notice("apache-2.0", "you may not use this file except in compliance with the license", "in compliance with the license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("bsd", "licensed under the bsd license", "bsd license"),
    Notice("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("cc0", "released under cc0", "cc0"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", "permission to use copy modify"),
    Notice("lgpl", "gnu lesser general public license", "lesser general public license"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("unlicense", "free and unencumbered software released into the public domain", "released into the public domain"),
)

SCAN_SCHEMA = ("doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
               "base_labels string, labels string, score double")


class NoticeIndex:
    """Notices as word keys, with the anchor word each is looked up by."""

    def __init__(self, phrases: tuple[Notice, ...], notices: tuple[Notice, ...]):
        self.n_base = len(phrases)
        self.notices = phrases + notices
        self.words = [ta.keys_of(n.text) for n in self.notices]
        seen = Counter(int(k) for words in self.words for k in set(words.tolist()))
        self.vocabulary = np.array(sorted(seen), dtype=np.uint64)
        self.idf = np.array([math.log(1 + len(self.notices) / seen[int(k)]) for k in self.vocabulary])
        self.entries = []
        for notice, words in zip(self.notices, self.words):
            ids, phrase = ta.find(self.vocabulary, words), ta.find(self.vocabulary, ta.keys_of(notice.phrase))
            at = next(i for i in range(len(ids)) if (ids[i:i + len(phrase)] == phrase).all())
            anchor = at + int(np.argmax(self.idf[phrase]))
            self.entries.append((ids, at, len(phrase), anchor))

    def places(self, ids: np.ndarray, hits: np.ndarray, words: ta.Words, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where a notice stands with its phrase whole: text, first word of the phrase, IDF share of the words in place."""
        notice, at, length, anchor = self.entries[number]
        anchors = hits[ids[hits] == notice[anchor]]
        text = words.text_of(anchors)
        place = (anchors - anchor)[:, None] + np.arange(len(notice))
        inside = (place >= words.first[text][:, None]) & (place < words.first[text + 1][:, None])
        same = inside & (ids[np.where(inside, place, 0)] == notice)
        whole = same[:, at:at + length].all(axis=1)
        share = same[whole] @ self.idf[notice] / self.idf[notice].sum()
        return text[whole], (anchors - anchor + at)[whole], share


def _joined(found: np.ndarray, labels: list[str]) -> list[str]:
    """Distinct labels of each row of a (text, notice) table of matches."""
    names = [""] * len(found)
    for i in np.flatnonzero(found.any(axis=1)).tolist():
        names[i] = ",".join(sorted({labels[j] for j in np.flatnonzero(found[i]).tolist()}))
    return names


def scan_licenses(documents: DataFrame, phrases: tuple[Notice, ...] = PHRASES, notices: tuple[Notice, ...] = NOTICES,
                  min_share: float = 0.6) -> DataFrame:
    """Licence labels of each document (doc_id, text), over its whole text.

    ``n_base`` counts every place of a phrase of ``phrases``, ``first_word``
    and ``last_word`` are the smallest and largest start of one (null without
    any). ``labels`` adds the notices of which ``min_share`` of the IDF weight
    stands in place; ``score`` is the best such share, 0 without a match.

    One row comes back per input row: repeated rows repeat. A null or empty
    text has no words and no labels, and a null doc_id stays null. Columns
    other than doc_id and text are ignored.
    """
    index = NoticeIndex(phrases, notices)
    labels = [n.label for n in index.notices]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in ta.text_slices(batches):
            words = ta.split_words(ta.FOLD[data], offsets, ta.PLAIN)
            ids = ta.find(index.vocabulary, words.key)
            hits = np.flatnonzero(ids >= 0)
            n = rows.num_rows
            n_base, base, found = np.zeros(n, dtype=np.int64), np.zeros((n, len(labels)), dtype=bool), np.zeros((n, len(labels)), dtype=bool)
            first, last, score = np.full(n, np.iinfo(np.int64).max), np.full(n, -1), np.zeros(n)
            for number in range(len(labels) if len(hits) else 0):
                text, start, share = index.places(ids, hits, words, number)
                if number < index.n_base:
                    start = start - words.first[text]
                    np.add.at(n_base, text, 1)
                    np.minimum.at(first, text, start)
                    np.maximum.at(last, text, start)
                    base[text, number] = True
                text, share = text[share >= min_share], share[share >= min_share]
                found[text, number] = True
                np.maximum.at(score, text, share)
            none = last < 0
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), pa.array(np.diff(words.first)), pa.array(n_base), pa.array(first, mask=none),
                pa.array(last, mask=none), pa.array(_joined(base, labels), pa.string()), pa.array(_joined(found, labels), pa.string()),
                pa.array(np.minimum(score, 1.0))],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return documents.select("doc_id", "text").mapInArrow(scan, SCAN_SCHEMA)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document of the corpus."""
    return scan_licenses(read_table(spark, folder, "documents"))
