"""Find license notices in documents by winnowed fingerprints and alignment.

Word pairs of the known notices form an inverted index of a few thousand
entries. Of the word pairs of a document every second one at least is looked
up, the smaller hash of each two neighbours, which is enough to hit any run of
three common words. Where hits of a notice gather along a diagonal, the words
around are aligned with the notice, within a band, and the alignment tells how
much of it is there and where.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.words import mix, text_groups, word_bounds, word_hashes

#: The notice of the GNU licenses and the short one of the Creative Commons.
GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
       "as published by the Free Software Foundation, either version {} of the License, or (at your option) "
       "any later version.")
COMMONS = "Licensed under CC {} {}."
#: How all BSD licenses begin.
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
       "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
       "list of conditions and the following disclaimer.")
#: Common notices, by SPDX name where there is one.
NOTICES = {
    "Apache-2.0 mention": "Licensed under the Apache License, Version 2.0.",
    "MIT mention": "Released under the MIT License.",
    **{f"CC-{kind}-{version} mention": COMMONS.format(kind, version) for version in ("4.0", "3.0")
       for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")},
    "GPL-2.0 mention": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0 mention": "This work is licensed under the GNU General Public License, version 3.",
    "all rights reserved": "All rights reserved.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
           "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
           "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
           "furnished to do so, subject to the following conditions: The above copyright notice and this "
           "permission notice shall be included in all copies or substantial portions of the Software.",
    "Apache-2.0": "Unless required by applicable law or agreed to in writing, software distributed under the "
                  "License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
                  "either express or implied. See the License for the specific language governing permissions "
                  "and limitations under the License.",
    "GPL-3.0-or-later": GNU.format("General Public License", "3"),
    "GPL-2.0-or-later": GNU.format("General Public License", "2"),
    "LGPL-3.0-or-later": GNU.format("Lesser General Public License", "3"),
    "LGPL-2.1-or-later": GNU.format("Lesser General Public License", "2.1"),
    "AGPL-3.0-or-later": GNU.format("Affero General Public License", "3"),
    "BSD-2-Clause": BSD,
    "BSD-3-Clause": f"{BSD} Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                    "and the following disclaimer in the documentation and/or other materials provided with the "
                    "distribution. Neither the name of the copyright holder nor the names of its contributors may be "
                    "used to endorse or promote products derived from this software without specific prior written "
                    "permission.",
    "CC0-1.0": "To the extent possible under law, the author(s) have dedicated all copyright and related and "
               "neighboring rights to this software to the public domain worldwide. This software is distributed "
               "without any warranty.",
    "Unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
                 "modify, publish, use, compile, sell, or distribute this software, either in source code form or as "
                 "a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
               "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
               "the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
           "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
}

#: Words that tell variants of a license apart; a find has the same ones as its notice.
VARIANTS = "lesser affero sa nc nd"
#: Parts of version numbers; a find has those of its notice in order.
VERSIONS = "0 1 2 3 4 5"

#: Punctuation parts words here, as white space does.
_BETWEEN = np.array([not (chr(b).isalnum() or b >= 128) for b in range(256)])
#: Words that a document may have more or fewer than the notice.
BAND = 8


def _pairs(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * np.uint64(3) + words[1:])


def align(notice: np.ndarray, words: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Words of a notice found in order near the diagonal `shift`, with the
    first and last place in `words`; of equal alignments the shortest."""
    # best[j]: (matched, first place, -last place) using words up to j.
    none = (0, 0, 0)
    best: dict[int, tuple[int, int, int]] = {}
    for i, w in enumerate(notice.tolist()):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(i + shift - BAND, 0), min(i + shift + BAND + 1, len(words))):
            kept = max(best.get(j, none), row.get(j - 1, none))
            if words[j] == w:
                before = best.get(j - 1, none)
                kept = max(kept, (before[0] + 1, before[1] if before[0] else j, -j))
            row[j] = kept
        best = row or best
    matched, first, last = max(best.values(), default=none)
    return matched, first, -last


def _hashes(text: str) -> np.ndarray:
    _, data, ends = next(text_groups(pa.array([text])))
    return word_hashes(data, ends, _BETWEEN)[0]


def same_license(notice: np.ndarray, found: np.ndarray) -> bool:
    """Whether words that look like a notice name its variant and version."""
    variants, versions = _hashes(VARIANTS), _hashes(VERSIONS)
    rest = iter(found[np.isin(found, versions)].tolist())
    return (np.array_equal(notice[np.isin(notice, variants)], found[np.isin(found, variants)])
            and all(v in rest for v in notice[np.isin(notice, versions)].tolist()))


class Scanner:
    """The inverted index of some notices."""

    def __init__(self, notices: dict[str, str]):
        self.names = list(notices)
        self.words = []
        for _, data, ends in text_groups(pa.array(list(notices.values()))):
            hashes, at = word_hashes(data, ends, _BETWEEN)
            self.words += [hashes[a:b] for a, b in zip(at[:-1], at[1:])]
        entries = [(h, i, k) for i, w in enumerate(self.words) for k, h in enumerate(_pairs(w).tolist())]
        self.entries = defaultdict(list)
        for h, i, k in entries:
            self.entries[h].append((i, k))
        self.keys = np.array(sorted(self.entries), np.uint64)

    def find(self, words: np.ndarray, pairs: np.ndarray, hits: np.ndarray, least: float
             ) -> list[tuple[int, int, int, int]]:
        """(notice, matched words, first and last word) in one document."""
        near = defaultdict(set)
        for at in hits.tolist():
            for notice, k in self.entries[int(pairs[at])]:
                near[notice, (at - k) // BAND].add(k)
        found = []
        for (notice, diagonal), places in sorted(near.items()):
            size = len(self.words[notice])
            together = len(places | near.get((notice, diagonal + 1), set()))
            # Half of the pairs are looked up; edits cost two each.
            if together < max(1, (2 * least - 1) * (size - 1) / 3):
                continue
            start = max(diagonal * BAND - BAND, 0)
            matched, first, last = align(self.words[notice], words[start:start + size + 4 * BAND],
                                         diagonal * BAND + BAND // 2 - start)
            if matched >= least * size and same_license(
                    self.words[notice], words[start + first:start + last + 1]):
                found.append((notice, matched, start + first, start + last))
        kept: list[tuple[int, int, int, int]] = []
        for f in sorted(set(found), key=lambda f: (-f[1], -f[1] / len(self.words[f[0]]), f[2], f[0])):
            if all(f[3] < g[2] or f[2] > g[3] for g in kept):
                kept.append(f)
        return sorted(kept, key=lambda f: f[2])


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None, least: float = 0.8) -> DataFrame:
    """License notices in whole texts, one row for each.

    Takes `doc_id` and `text`; other columns are ignored. Returns `doc_id`,
    `license` (name of the notice), `coverage` (share of its words found in
    order, `least` or more), `start` and `stop` (the characters it spans in the
    text, from 0, stop excluded). Other versions and variants of a license don't count
    as a find, however similar their words. Where notices overlap, the one with most words
    counts, then the one with most coverage, then the earlier one. `notices` maps names to texts of three words
    or more; it is sent to every task. Case and punctuation do not matter. NULL
    and empty texts have none; repeated rows give repeated results.
    """
    scanner = Scanner(notices or NOTICES)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for first, data, ends in text_groups(batch.column("text")):
                words, at = word_hashes(data, ends, _BETWEEN)
                if len(words) < 3:
                    continue
                pairs = _pairs(words)
                smaller = pairs[:-1] <= pairs[1:]
                chosen = np.append(smaller, False) | np.append(False, ~smaller)
                chosen[at[(at > 0) & (at < len(words))] - 1] = False  # runs over the end of a text
                place = np.minimum(np.searchsorted(scanner.keys, pairs), len(scanner.keys) - 1)
                hits = np.flatnonzero(chosen & (scanner.keys[place] == pairs))
                if not len(hits):
                    continue
                begin, stop = word_bounds(data, ends, _BETWEEN)
                text = np.searchsorted(at, hits, side="right") - 1
                for t in np.unique(text).tolist():
                    a, b = at[t], at[t + 1]
                    for notice, matched, x, y in scanner.find(words[a:b], pairs[a:b], hits[text == t] - a, least):
                        chars = [len(data[ends[t]:e].tobytes().decode()) for e in (begin[a + x], stop[a + y])]
                        rows.append((first + t, scanner.names[notice],
                                     matched / len(scanner.words[notice]), *chars))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.int64()),
                 pa.array(columns[4], pa.int64())], ["doc_id", "license", "coverage", "start", "stop"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, license string, coverage double, start long, stop long")
