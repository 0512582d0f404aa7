"""Finds licence notices in texts, word for word or slightly changed.

Templates and texts become five-word shingles. Overlapping windows of several
lengths are reduced to minima of hash functions, in bands; a window of a text
that shares a band with a window of a template names a text to look at.
There, the share of the template's shingles that the text really contains
within twice the template's length decides, so inserted words don't hide a
notice's end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.text import MULTIPLIER, WordHashes, shingle_hashes, word_hashes

SHINGLE_WORDS = 5
#: With 8 bands of 2, windows with a similarity of 0.8 share a band with probability 0.9997, at 0.67 with 0.991.
BANDS, ROWS = 8, 2
LEAST_CONTAINED = 0.8

#: Common licence notices, as published.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at"],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "GPL-2.0-only": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 "
        "as published by the Free Software Foundation."],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "LGPL-2.0": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as "
        "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "CC0-1.0": [
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to "
        "the public domain worldwide. This software is distributed without any warranty."],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies."],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
}

MATCHES = "id long, license string, template int, start_word long, end_word long, contained double"
EDGES = re.compile(rb"^[^\w\x80-\xff]+|[^\w\x80-\xff]+$")


class BareWords(WordHashes):
    """Hashes of words without the punctuation around them."""

    def __missing__(self, word: bytes) -> int:
        found = super().__missing__(EDGES.sub(b"", word))
        self[word] = found
        return found


#: The hash of what is left of a word without letters and digits, such as a comment marker.
NO_WORD = np.uint64(WordHashes()[b""])


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A row for each licence notice in each document.

    Columns: the id, ``license``, ``template`` (the notice's number among the
    licence's), ``start_word`` and ``end_word`` (the words it spans, counted
    from 0, end exclusive) and ``contained``, the share of the notice's
    five-word shingles found there, at least 0.8. A notice that occurs several
    times gives several rows. Case and punctuation don't count, neither around
    words nor alone, as comment markers are; the latter do count as words in
    ``start_word`` and ``end_word``.
    Whole texts are read where they lie; nothing is shuffled. Null and blank
    texts, and texts without notices, give no row; null ids stay null and
    repeated rows give repeated results.
    """
    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder(templates)
        for frame in frames:
            for at in range(0, len(frame), 1000):
                part = frame.iloc[at:at + 1000]
                found = finder.find(list(part["text"]))
                ids = part["id"].astype("Int64").array
                yield pd.DataFrame([(ids[i], *rest) for i, *rest in found],
                                   columns=["id", "license", "template", "start_word", "end_word", "contained"]).astype({"id": "Int64"})

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text")).mapInPandas(
        scan, MATCHES).withColumnRenamed("id", id_column)


class NoticeFinder:
    """The templates' shingles and band keys; a few hundred kilobytes for hundreds of notices."""

    def __init__(self, templates: dict[str, list[str]]):
        self.words = BareWords()
        self.notices = [(name, i, self.shingles(text.encode())[0]) for name, texts in templates.items() for i, text in enumerate(texts)]
        rng = np.random.default_rng(11)
        self.factors = rng.integers(0, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
        found: dict[int, dict[int, set[int]]] = {}
        for notice, (_, _, shingles) in enumerate(self.notices):
            # At most half the notice, so that a copy holds a whole window of the text.
            length = 1 << max(0, len(shingles).bit_length() - 2)
            for _, keys in self.window_keys(shingles, [length], every=1):
                for key in keys.ravel().tolist():
                    found.setdefault(length, {}).setdefault(key, set()).add(notice)
        self.by_length = {length: (np.array(sorted(keys), np.uint64), [keys[k] for k in sorted(keys)]) for length, keys in found.items()}

    def shingles(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """The shingles of the words that have letters or digits, and these words' places among all words."""
        words = word_hashes(text, self.words)
        places = np.flatnonzero(words != NO_WORD)
        return shingle_hashes(words[places], SHINGLE_WORDS), places

    def window_keys(self, shingles: np.ndarray, lengths: list[int], every: int | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """For each length, a power of two, the band keys of windows that overlap by half; one column for each window."""
        low, length = [shingles * f ^ shingles * f >> np.uint64(31) for f in self.factors], 1
        for wanted in sorted(lengths):
            while length < wanted:
                low = [np.minimum(x[:-length], x[length:]) for x in low]
                length *= 2
            rows = [x[::every or max(1, length // 2)] for x in low]
            yield length, np.stack([(rows[ROWS * b] * MULTIPLIER ^ rows[ROWS * b + 1]) + np.uint64(b) for b in range(BANDS)])

    def find(self, texts: list[bytes | None]) -> list[tuple[int, str, int, int, int, float]]:
        """Matches as (text's number, licence, notice's number, first word, end, share contained)."""
        both = [self.shingles(text) for text in texts]
        each = [shingles for shingles, _ in both]
        ends = np.cumsum([len(x) for x in each])
        together = np.concatenate(each) if each else np.zeros(0, np.uint64)
        pairs: set[tuple[int, int]] = set()
        for length, keys in self.window_keys(together, list(self.by_length)):
            known, notices = self.by_length[length]
            spot = np.searchsorted(known, keys).clip(max=len(known) - 1)
            for _, window, key in zip(*np.nonzero(known[spot] == keys), spot[known[spot] == keys], strict=True):
                text = int(np.searchsorted(ends, int(window) * max(1, length // 2), side="right"))
                pairs.update((text, notice) for notice in notices[key])
        # Notices that differ in a word or two match the same place; the best match counts.
        best: dict[int, list[tuple[int, str, int, int, int, float]]] = {}
        matches = [(text, *self.notices[notice][:2], *span) for text, notice in sorted(pairs)
                   for span in copies(each[text], self.notices[notice][2])]
        for match in sorted(matches, key=lambda m: (-m[5], m[3] - m[4], m)):
            own = best.setdefault(match[0], [])
            if all(match[4] <= other[3] or match[3] >= other[4] for other in own):
                own.append(match)
        result = []
        for text in sorted(best):
            places = both[text][1]
            for *what, start, end, contained in sorted(best[text], key=lambda m: m[3]):
                last = min(end - 2 + SHINGLE_WORDS, len(places) - 1)
                result.append((*what, int(places[start]), int(places[last]) + 1, contained))
        return result


def copies(text: np.ndarray, wanted: np.ndarray) -> list[tuple[int, int, float]]:
    """First shingle, end and share contained of each copy of ``wanted`` in a text's shingles.

    A copy spans at most twice the length of ``wanted`` and ends before the
    shingles that it began with occur again, where the next copy starts.
    """
    near = np.flatnonzero(np.isin(text, wanted))
    limits = np.searchsorted(near, near + 2 * len(wanted)).tolist()
    shingles, near = text[near].tolist(), near.tolist()
    each, times = np.unique(wanted, return_counts=True)
    repeated, least = set(each[times > 1].tolist()), LEAST_CONTAINED * len(each)

    def copy_from(first: int) -> tuple[int, int, int]:
        """The number of different shingles, less the span's length, and the last one that is new."""
        order: dict[int, int] = {}
        last = first
        for i in range(first, limits[first]):
            if shingles[i] not in order:
                order[shingles[i]] = len(order)
                last = i
            elif order[shingles[i]] < SHINGLE_WORDS and shingles[i] not in repeated:
                break
        return len(order), near[first] - near[last], last

    found, first = [], 0
    while first < len(near):
        if limits[first] - first < least or (best := copy_from(first))[0] < least:
            first += 1
            continue
        # Single shingles before the copy, from other text, only make it longer.
        while first + 1 < len(near) and (later := copy_from(first + 1)) > best:
            first, best = first + 1, later
        found.append((near[first], near[best[2]] + 1, best[0] / len(each)))
        first = best[2] + 1
    return found
