"""License notices in texts, retrieved by MinHash bands over overlapping windows.

A text's five-word runs are cut into windows of several lengths, each overlapping the
next by half, so a notice lies whole inside some window of at most four times its length.
Windows that share a minimum with a license template name it as a candidate, and the share
of the template's runs that occur there is then counted exactly.  Words that tell versions
and variants apart must occur too, and of overlapping notices the fuller one counts.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hhreach.llm import words

SHINGLE_WORDS = 5
#: Share of a template's runs that must occur.
MIN_CONTAINMENT = 0.75
#: One minimum to a band.  A window of 2 * size runs holds a template of more than size / 2
#: runs; with three quarters of them present it shares a given minimum with a chance above
#: 0.17, and one of 64 with a chance above 0.99999.
BANDS = 64

_MULTIPLIERS = np.random.default_rng(10).integers(0, 2**63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
#: Versions of the GNU licenses, as the notices write them, with the dates in their titles.
_GNU_VERSIONS = (("GPL", "1", "February 1989"), ("GPL", "2", "June 1991"), ("GPL", "3", "29 June 2007"), ("LGPL", "2.1", "February 1999"),
                 ("LGPL", "3", "29 June 2007"), ("AGPL", "3", "19 November 2007"))


def _gnu_notices(kind: str, version: str, date: str) -> list[tuple[str, str]]:
    title, name = _GNU[kind], f"{kind}-{version}" if "." in version else f"{kind}-{version}.0"
    header = (f"is free software: you can redistribute it and/or modify it under the terms of the {title} as published by the "
              f"Free Software Foundation, either version {version} of the License")
    return [(name, f"This work is licensed under the {title}, version {version}."), (name, f"{title} Version {version}, {date}"),
            (name, f"under the terms of version {version} of the {title}"),
            (name, f"under the terms of the {title} version {version} as published by the Free Software Foundation"),
            (name, f"This program {header}"), (f"{name}-or-later", f"This program {header}, or (at your option) any later version.")]


_CC_PARTS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}


def _creative_commons_notices(kind: str, version: str, scope: str) -> list[tuple[str, str]]:
    title = "-".join(_CC_PARTS[part] for part in kind.split("-"))
    return [(f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}."),
            (f"CC-{kind}-{version}", f"This work is licensed under a Creative Commons {title} {version} {scope} License.")]


_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_TERMS = (f"{_BSD}: Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
              "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
              "following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_ADVERTISING = "All advertising materials mentioning features or use of this software must display the following acknowledgement"
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
              "derived from this software without specific prior written permission.")
_BSD_END = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction")
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

#: SPDX identifiers and the notices that stand for them.  BSD alone is a notice cut off before its variant shows.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", _MIT),
    ("MIT-0", f"{_MIT}, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or "
     "sell copies of the Software, and to permit persons to whom the Software is furnished to do so. THE SOFTWARE IS PROVIDED \"AS IS\""),
    ("BSD", _BSD),
    ("BSD-2-Clause", f"{_BSD_TERMS} {_BSD_END}"),
    ("BSD-3-Clause", f"{_BSD_TERMS} {_BSD_NAMES} {_BSD_END}"),
    ("BSD-4-Clause", f"{_BSD_TERMS} {_BSD_ADVERTISING} {_BSD_NAMES} {_BSD_END}"),
    ("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", f"{_ISC}. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    *(notice for version in _GNU_VERSIONS for notice in _gnu_notices(*version)),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    *((f"EPL-{version}", f"{start} the terms of the Eclipse Public License {word}{version}") for version in ("1.0", "2.0")
      for start in ("made available under", "licensed under") for word in ("", "v", "v. ", "version ")),
    *(notice for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
      for version in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"))
      for notice in _creative_commons_notices(kind, *version)),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal Public Domain Dedication"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
     "and redistribute it freely, subject to the following restrictions"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Artistic-2.0", "under the terms of the Artistic License 2.0"),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
)

#: Words that tell versions and variants apart: a template that has them matches only where the text has them too.
TELLING = ("version 1", "version 2", "version 3", "version 1.0", "version 1.1", "version 2.0", "version 2.1", "v 2.0", "any later version",
           "terms of the GNU General", "terms of the GNU Lesser", "terms of the GNU Affero", "of the License, or (at your option)",
           "distribution. THIS SOFTWARE IS", "endorse or promote products", "advertising materials mentioning", "do so. THE SOFTWARE IS",
           "granted, provided that", "granted. THE SOFTWARE IS")


def _holds(text: np.ndarray, phrase: np.ndarray) -> bool:
    """Whether the words of ``phrase`` follow each other in ``text``, both given as hashes."""
    at = np.flatnonzero(text[:max(0, len(text) - len(phrase) + 1)] == phrase[0])
    return any(np.array_equal(text[k:k + len(phrase)], phrase) for k in at)


def _without_covered(found: list[tuple[int, int, float, np.ndarray]], names: list[str]) -> list[tuple[int, int, float, np.ndarray]]:
    """Matches (template, first run, share, places of its runs) but those that another license's match covers and exceeds."""
    found = sorted(found, key=lambda match: int(match[3][0]))
    starts = [int(match[3][0]) for match in found]
    covered = set()
    for template, _, _, places in found:
        for k in range(bisect_left(starts, int(places[0])), bisect_right(starts, int(places[-1]))):
            own = found[k][3]
            if names[found[k][0]] != names[template] and len(own) < len(places) and np.isin(own, places).all():
                covered.add(k)
    return [match for k, match in enumerate(found) if k not in covered]


class TemplateIndex:
    """Templates as sets of runs, with their minima by window size."""

    def __init__(self, templates: tuple[tuple[str, str], ...]) -> None:
        self.names = [name for name, _ in templates]
        hashes, rows = words.word_hashes(pa.array([text for _, text in templates], pa.string()), words.ALPHANUMERIC)
        runs, ends = words.shingles(hashes, rows, SHINGLE_WORDS)
        own = [np.unique(runs[a:b], return_index=True) for a, b in zip(ends, ends[1:])]
        self.runs, self.places = [x for x, _ in own], [x for _, x in own]
        told, bounds = words.word_hashes(pa.array(TELLING, pa.string()), words.ALPHANUMERIC)
        phrases = [told[a:b] for a, b in zip(bounds, bounds[1:])]
        self.telling = [[phrase for phrase in phrases if _holds(hashes[a:b], phrase)] for a, b in zip(rows, rows[1:])]
        self.sizes: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        by_size: dict[int, list[int]] = {}
        for i, own in enumerate(self.runs):
            if len(own):
                by_size.setdefault(1 << (len(own) - 1).bit_length(), []).append(i)
        for size, members in sorted(by_size.items()):
            for multiplier in _MULTIPLIERS[:1 if size == 1 else BANDS]:
                minima = np.array([(self.runs[i] * multiplier).min() for i in members])
                order = np.argsort(minima)
                likely = np.zeros(1 << 16, bool)
                likely[minima >> np.uint64(48)] = True
                self.sizes.setdefault(size, []).append((likely, minima[order], np.array(members)[order]))

    def copies(self, template: int, runs: np.ndarray) -> Iterator[np.ndarray]:
        """Places in ``runs`` that hold runs of a template, apart for each copy of its notice."""
        wanted = self.runs[template]
        places = np.flatnonzero(np.isin(runs, wanted))
        shifts = places - self.places[template][np.searchsorted(wanted, runs[places])]
        order = np.argsort(shifts, kind="stable")
        for copy in np.split(order, np.flatnonzero(np.diff(shifts[order]) > len(wanted) // 2) + 1):
            yield np.sort(places[copy])

    def candidates(self, runs: np.ndarray) -> set[tuple[int, int, int]]:
        """(template, first run, end) of windows that share a minimum with a template."""
        found: set[tuple[int, int, int]] = set()
        for size, bands in self.sizes.items():
            blocks = np.arange(0, len(runs), size)
            for multiplier, (likely, minima, members) in zip(_MULTIPLIERS, bands):
                lowest = np.minimum.reduceat(runs * multiplier, blocks) if size > 1 else runs * multiplier
                if size > 1 and len(lowest) > 1:
                    lowest = np.minimum(lowest[:-1], lowest[1:])
                for at in np.flatnonzero(likely[lowest >> np.uint64(48)]):
                    for k in range(*np.searchsorted(minima, [lowest[at], lowest[at] + np.uint64(1)])):
                        start = int(at) * size
                        found.add((int(members[k]), start, start + (2 * size if size > 1 else 1)))
        return found


def find_licenses(documents: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """License notices in each whole text of ``documents`` (doc_id, text).

    Returns ``doc_id`` and ``matches``: for each template that occurs, its ``license``, the
    word where the best window starts and the share of the template found (``containment``).
    A notice that lies within a fuller one of another license is left out.
    A notice shorter than five words is one run.  Null and empty texts match nothing;
    repeated rows each get their own result.  The templates travel with each task, so keep
    them to some thousand notices.
    """
    index = TemplateIndex(templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("license", pa.string()), ("first_word", pa.int64()), ("containment", pa.float64())]))
        for whole in batches:
            for batch in words.slices(whole, "text", 1 << 20):
                hashes, rows = words.word_hashes(batch.column("text"), words.ALPHANUMERIC)
                runs, ends = words.shingles(hashes, rows, SHINGLE_WORDS)
                matched: list[list[tuple[int, int, float, np.ndarray]]] = [[] for _ in range(batch.num_rows)]
                for template, start, end in sorted(index.candidates(runs)) if len(runs) else ():
                    wanted = index.runs[template]
                    for doc in range(int(np.searchsorted(ends, start, side="right")) - 1, batch.num_rows):
                        if ends[doc] >= end:
                            break
                        first, last = max(start, int(ends[doc])), min(end, int(ends[doc + 1]))
                        if np.isin(wanted, runs[first:last]).mean() < MIN_CONTAINMENT:
                            continue
                        for places in index.copies(template, runs[first:last]):
                            places += first
                            share = len(np.unique(runs[places])) / len(wanted)
                            text = hashes[rows[doc]:rows[doc + 1]][places[0] - ends[doc]:places[-1] - ends[doc] + SHINGLE_WORDS]
                            if share >= MIN_CONTAINMENT and all(_holds(text, phrase) for phrase in index.telling[template]):
                                matched[doc].append((template, first - int(ends[doc]), share, places))
                found = []
                for own in matched:
                    best: dict[int, tuple[float, int]] = {}
                    for template, first, share, _ in _without_covered(own, index.names):
                        best[template] = max(best.get(template, (0.0, 0)), (share, -first))
                    found.append([{"license": index.names[t], "first_word": -first, "containment": share}
                                  for t, (share, first) in sorted(best.items())])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], names=["doc_id", "matches"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, matches array<struct<license: string, first_word: long, containment: double>>")
