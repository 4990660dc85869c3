"""Scan of documents for licence notices.

Texts are cut into overlapping windows as long as the notices. Windows and notices get several
min-hashes of their word shingles; a band is one min-hash, and a window that agrees with a
notice in any band is compared with it shingle by shingle. Marks around words do not count.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import IS_SPACE, mixed, shingles, word_hashes

def gnu_header(work: str, name: str, version: str) -> str:
    return (f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{name} as published by the Free Software Foundation, either version {version} of the License, or "
            "(at your option) any later version.")


# Notices by SPDX identifier, as they stand in documents, source files and at the head of licence texts.
NOTICES = {
    "AGPL-3.0-header": gnu_header("program", "Affero General Public License", "3"),
    "AGPL-3.0-text": "GNU Affero General Public License Version 3, 19 November 2007",
    "All-rights-reserved": "All rights reserved.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
                         "this file except in compliance with the License.",
    "Apache-2.0-text": "Apache License Version 2.0, January 2004",
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without modification, are "
                    "permitted provided that the following conditions are met:",
    "BSD-3-Clause": "Neither the name of the copyright holder nor the names of its contributors may be used to "
                    "endorse or promote products derived from this software without specific prior written permission.",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-4.0-header": "licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-NC-4.0-header": "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-SA-4.0-header": "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC0-1.0": "To the extent possible under law, the author(s) have dedicated all copyright and related and "
               "neighboring rights to this software to the public domain worldwide.",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse "
               "Public License 2.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-2.0-header": gnu_header("program", "General Public License", "2"),
    "GPL-2.0-text": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0-header": gnu_header("program", "General Public License", "3"),
    "GPL-3.0-text": "GNU General Public License Version 3, 29 June 2007",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL-2.1-header": gnu_header("library", "Lesser General Public License", "2.1"),
    "LGPL-2.1-text": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0-header": gnu_header("library", "Lesser General Public License", "3"),
    "LGPL-3.0-text": "GNU Lesser General Public License Version 3, 29 June 2007",
    "MIT": "Released under the MIT License.",
    "MIT-licensed": "Licensed under the MIT License.",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                      "software and associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "MPL-2.0-text": "Mozilla Public License Version 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
            "be held liable for any damages arising from the use of this software.",
}
WIDTH = 5
BANDS = 12
FULL = np.uint64(2**64 - 1)
IS_MARK = np.zeros(256, dtype=bool)
IS_MARK[list(string.punctuation.encode())] = True


def bare(text: str | None) -> str:
    """The text with blanks for all marks but single ones inside words, as in 2.0 or BY-NC."""
    text = text or ""
    for quote in "“”‘’":
        text = text.replace(quote, "'")
    data = np.frombuffer(b" " + text.encode("utf-8", "replace") + b" ", dtype=np.uint8).copy()
    mark = IS_MARK[data]
    letter = ~(mark | IS_SPACE[data])
    data[1:-1][mark[1:-1] & ~(letter[:-2] & letter[2:])] = 32
    return data[1:-1].tobytes().decode()


def word_in_text(text: str, at: int) -> int:
    """Which word of the text, between blanks, holds word ``at`` of its bare form."""
    for i, word in enumerate(text.encode("utf-8", "replace").split()):
        at -= len(bare(word.decode()).encode().split())
        if at < 0:
            return i
    return 0


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbouring values, by doubling."""
    least, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


class NoticeScanner:
    """Finds the notices of which a text holds at least ``containment`` of the shingles.

    Windows start at every quarter of a notice's length, at most an eighth from the best fit.
    With a window like a notice in share ``s`` of their shingles, all ``BANDS`` bands miss it
    with probability (1 - s)^12: 1 in 30,000 at s = 0.58, where a notice of contained share
    0.8 lies between two windows. Notices of up to seven words are met at every word.
    """

    def __init__(self, notices: dict[str, str], containment: float = 0.8):
        self.containment = containment
        self.names = list(notices)
        words = list(word_hashes([bare(n) for n in notices.values()]))
        self.widths = [min(WIDTH, len(w)) for w in words]
        self.sets = [np.unique(shingles(w, WIDTH)) for w in words]
        self.seeds = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))
        # By width of shingles and band: notices by their number of shingles and min-hash.
        self.bands: dict[tuple[int, int], dict[int, dict[int, list[int]]]] = defaultdict(
            lambda: defaultdict(lambda: defaultdict(list)))
        for i, found in enumerate(self.sets):
            # Of few shingles none may be missing, so the window is equal and any band finds it.
            whole = len(found) - 1 < containment * len(found) and len(found) < 8
            for band, seed in enumerate(self.seeds[:1 if whole else BANDS]):
                self.bands[self.widths[i], band][len(found)][int(mixed(found ^ seed).min())].append(i)

    def scan(self, texts: list[np.ndarray]) -> list[tuple[int, int, int, float]]:
        """Text, notice, first word that they share, and contained share.

        The texts' words are scanned as one run. Where notices overlap, the one that is held
        more fully counts, and of equal ones the longer.
        """
        ends = np.cumsum(list(map(len, texts)))
        words = np.concatenate(texts) if texts else np.zeros(0, np.uint64)
        found = {w: shingles(words, w) for w in set(self.widths) if 0 < w <= len(words)}
        near = set()
        for (width, band), sizes in self.bands.items():
            if width not in found:
                continue
            hashed = mixed(found[width] ^ self.seeds[band])
            for size, table in sizes.items():
                step = max(1, size // 4)
                # The run may end inside the last window.
                least = sliding_least(np.append(hashed, np.full(size - 1, FULL)), size)[::step]
                for value, notices in table.items():
                    near.update((i, int(at) * step) for at in np.flatnonzero(least == np.uint64(value)) for i in notices)
        held = []
        for i, at in near:
            size, width = len(self.sets[i]), self.widths[i]
            middle = min(at + size // 2, len(words) - 1)
            text = int(np.searchsorted(ends, middle, side="right"))
            low, high = int(ends[text]) - len(texts[text]), int(ends[text]) - width + 1
            # The notice may reach out of the window by a step to either side.
            start = max(low, at - max(1, size // 4) + (size < 4))
            window = found[width][start:max(start, min(high, at + size + size // 4))]
            share = float(np.isin(self.sets[i], window).mean())
            if share >= self.containment:
                same = np.flatnonzero(np.isin(window, self.sets[i])) + start - low
                held.append((text, -share, -size - width, int(same[0]), int(same[-1]) + width, i))
        taken, out = defaultdict(list), []
        for text, share, _, at, end, i in sorted(held):
            if all(end <= a or b <= at for a, b in taken[text]):
                taken[text].append((at, end))
                out.append((text, i, at, -share))
        return out


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None, containment: float = 0.8) -> DataFrame:
    """One row for each document and notice found in it: ``doc_id``, ``license``, the first
    word that they share and the ``containment`` of the notice's shingles.

    Case, white space and marks around words do not matter; whole texts are scanned. Null and empty texts match
    nothing, and repeated rows are reported each.
    """
    scanner_of = notices if notices is not None else NOTICES
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = NoticeScanner(scanner_of, containment)
        for batch in batches:
            given = batch.column(1).to_pylist()
            texts = word_hashes(map(bare, given))
            rows = [(first + k, scanner.names[i], word_in_text(given[first + k], at), share)
                    for first in range(0, len(batch), 500)
                    for k, i, at, share in scanner.scan(list(islice(texts, 500)))]
            where, names, starts, shares = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(where, pa.int64())), pa.array(names, pa.string()),
                 pa.array(starts, pa.int64()), pa.array(shares, pa.float64())],
                names=["doc_id", "license", "first_word", "containment"])

    return docs.select(F.col("doc_id"), F.col("text")).mapInArrow(
        scan, f"doc_id {kind}, license string, first_word long, containment double")
