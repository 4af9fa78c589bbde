"""Find license notices in documents, also altered ones, with their place and how much of them is there.

An inverted index holds winnowed fingerprints of every notice: hashes of a few neighbouring words, so
many that one survives whichever words a text leaves out or replaces, up to the share allowed. Where a
text has one, the notice is aligned with the words around it, within a band that leaves room for added
words. Words that tell licenses apart, such as name and version, must be there without a gap. Of
notices in the same place, the one with most words found counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.notices import NOTICES
from faultline.llm.words import ALPHANUMERIC, Slice, Words, mix, ranges, slices, split_words

#: Least share of a notice's words that must be found, in order.
COVERAGE = 0.8
#: Most neighbouring words in a fingerprint.
LONGEST = 3


def _hashes(text: str) -> np.ndarray:
    return split_words(next(slices(pa.array([text]))), ALPHANUMERIC).hash


#: Words that begin or end the lines of comments and pages; they count nowhere.
LINE_MARKS = _hashes("dnl rem br")


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    out = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        out = mix(out + words[k : k + len(out)] + np.uint64(size))
    return out


class Notice:
    """A wording as units to be found in order: single words, and phrases that must be intact."""

    def __init__(self, name: str, text: str, coverage: float):
        self.name = name
        self.units: list[np.ndarray] = []
        self.telling: list[bool] = []
        for number, part in enumerate(re.split(r"\[(.*?)\]", text)):
            words = _hashes(part)
            self.units += [words] if number % 2 else list(words[:, None])
            self.telling += [True] if number % 2 else [False] * len(words)
        self.words = np.concatenate(self.units)
        self.sizes = np.array([len(unit) for unit in self.units])
        self.places = np.cumsum(self.sizes) - self.sizes
        self.needed = int(np.ceil(coverage * len(self.words) - 1e-9))
        #: How far a word may lie from its place, seen from a fingerprint.
        self.band = max(4, len(self.words) // 2)

    def fingerprints(self) -> tuple[int, np.ndarray, np.ndarray]:
        """Words in each fingerprint, the hashes, and their places.

        Without the words that may be missing, some run of ``intact`` words is left; each such run
        holds a whole window, and so the window's smallest hash.
        """
        intact = -(-self.needed // (len(self.words) - self.needed + 1))
        size = min(LONGEST, intact)
        hashes = _runs(self.words, size)
        windows = np.lib.stride_tricks.sliding_window_view(hashes, intact - size + 1)
        places = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
        return size, hashes[places], places

    def possible(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Whether each phrase is within the band around its place, for a notice that begins at each of ``places``."""
        out = np.ones(len(places), bool)
        for unit, place in ((self.units[k], self.places[k]) for k in np.flatnonzero(self.telling)):
            at = np.flatnonzero(words[: len(words) - len(unit) + 1] == unit[0])
            for k in range(1, len(unit)):
                at = at[words[at + k] == unit[k]]
            near = (np.searchsorted(at, places + place + self.band, "right"), np.searchsorted(at, places + place - self.band))
            out &= near[0] > near[1]
        return out

    def align(self, words: np.ndarray, shift: int) -> tuple[int, int, int] | None:
        """(words found, first place, end) of the best alignment with ``words``; None if too little is there.

        A word at place p of the notice is looked for within the band around p + shift. Of equally
        good alignments the shortest counts, then the first.
        """
        size = len(self.words)
        if shift >= 0 and np.array_equal(words[shift : shift + size], self.words):
            return size, shift, shift + size
        left = max(0, shift - self.band)
        words = words[left : max(left, shift + size + self.band)]
        order = np.argsort(words, kind="stable")
        low, high = (np.searchsorted(words[order], self.words[self.places], side) for side in ("left", "right"))
        at, unit = order[ranges(low, high - low)], np.repeat(np.arange(len(self.units)), high - low)
        near = np.abs(at - self.places[unit] - (shift - left)) <= self.band
        at, unit = at[near], unit[near]
        if self.sizes[np.unique(unit)].sum() < self.needed:
            return None
        # best[j]: value of the best alignment with the first j words; most found, then latest start.
        best = np.arange(len(words) + 1)
        step, phrase = len(best), size + 1
        bounds = np.searchsorted(unit, np.arange(len(self.units) + 1)).tolist()
        for number in np.unique(unit).tolist():
            places, own = at[bounds[number] : bounds[number + 1]], self.units[number]
            worth = step
            if self.telling[number]:
                places = places[[np.array_equal(words[j : j + len(own)], own) for j in places]]
                worth *= len(own) + phrase
            after = places + len(own)
            best[after] = np.maximum(best[after], best[places] + worth)
            np.maximum.accumulate(best, out=best)
        value, start = np.divmod(best, step)
        ends = np.flatnonzero(value == value[-1])
        end = int(ends[np.argmin(ends - start[ends])])
        phrases, count = divmod(int(value[-1]), phrase)
        if phrases < sum(self.telling) or count < self.needed:
            return None
        return count, left + int(start[end]), left + end


class NoticeIndex:
    """Inverted index from fingerprints to notices and places."""

    def __init__(self, notices: dict[str, tuple[str, ...]], coverage: float):
        self.notices = [Notice(name, text, coverage) for name, texts in notices.items() for text in texts]
        entries: dict[int, list[tuple[int, int, int]]] = {}
        for number, notice in enumerate(self.notices):
            size, hashes, places = notice.fingerprints()
            entries.setdefault(size, []).extend((int(h), number, int(p)) for h, p in zip(hashes, places, strict=True))
        self.tables = {}
        for size, rows in entries.items():
            hashes, notice, place = zip(*sorted(rows), strict=True)
            hashes = np.array(hashes, np.uint64)
            likely = np.zeros(1 << 16, bool)
            likely[(hashes >> np.uint64(48)).astype(np.int64)] = True
            self.tables[size] = hashes, np.array(notice), np.array(place), likely

    def hits(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Rows (text, notice, shift) for every fingerprint found; of each text and notice, the most frequent shifts first."""
        found = [np.zeros((0, 3), np.int64)]
        for size, (hashes, notice, place, likely) in self.tables.items():
            runs = _runs(words, size)
            at = np.flatnonzero(likely[(runs >> np.uint64(48)).astype(np.int64)])
            low, high = (np.searchsorted(hashes, runs[at], side) for side in ("left", "right"))
            entry, at = ranges(low, high - low), np.repeat(at, high - low)
            text = np.searchsorted(bounds, at, "right") - 1
            inside = at + size <= bounds[text + 1]
            found.append(np.stack([text, notice[entry], at - bounds[text] - place[entry]], axis=1)[inside])
        hits, votes = np.unique(np.concatenate(found), axis=0, return_counts=True)
        hits = hits[np.lexsort((-votes, hits[:, 1], hits[:, 0]))]
        possible = np.ones(len(hits), bool)
        for number in np.unique(hits[:, 1]):
            own = np.flatnonzero(hits[:, 1] == number)
            possible[own] = self.notices[number].possible(words, hits[own, 2] + bounds[hits[own, 0]])
        return hits[possible]


def _without_marks(words: Words) -> Words:
    keep = ~np.isin(words.hash, LINE_MARKS)
    kept = np.concatenate([[0], np.cumsum(keep)])
    return Words(words.start[keep], words.end[keep], words.hash[keep], kept[words.bounds])


def _best_of_each_place(found: list[tuple[int, float, int, int, str]]) -> Iterator[tuple[int, float, int, int, str]]:
    """Of findings (-words found, -coverage, first, end, name) that share most of a place, the best."""
    found = sorted(set(found), key=lambda row: row[2])
    group, reach = 0, 0
    groups = []
    for row in found:
        group += row[2] >= reach
        reach = max(reach, row[3])
        groups.append(group)
    for _, rows in groupby(zip(groups, found, strict=True), key=lambda pair: pair[0]):
        kept: list[tuple[int, float, int, int, str]] = []
        for row in sorted(row for _, row in rows):
            if all(2 * (min(row[3], k[3]) - max(row[2], k[2])) <= row[3] - row[2] for k in kept):
                kept.append(row)
        yield from sorted(kept, key=lambda row: row[2:])


def _findings(part: Slice, index: NoticeIndex) -> list[tuple[int, str, float, int, int]]:
    """(text, license, coverage, first character, end) of each notice found."""
    words = _without_marks(split_words(part, ALPHANUMERIC))
    rows = []
    hits = index.hits(words.hash, words.bounds).tolist()
    if not hits:
        return rows
    characters = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
    for text, of_text in groupby(hits, key=lambda hit: hit[0]):
        begin = words.bounds[text]
        own = words.hash[begin : words.bounds[text + 1]]
        found = []
        for number, of_notice in groupby(of_text, key=lambda hit: hit[1]):
            notice, taken = index.notices[number], None
            for _, _, shift in of_notice:
                # A place found is not searched again from another of its fingerprints.
                middle = min(max(0, shift + len(notice.words) // 2), len(own) - 1)
                if (taken is None or not taken[middle]) and (result := notice.align(own, shift)):
                    count, first, end = result
                    found.append((-count, -count / len(notice.words), first, end, notice.name))
                    taken = np.zeros(len(own), bool) if taken is None else taken
                    taken[first:end] = True
        offset = characters[part.offsets[text]]
        for _, share, first, end, name in _best_of_each_place(found):
            start, stop = characters[words.start[begin + first]] - offset, characters[words.end[begin + end - 1]] - offset
            rows.append((text, name, -share, int(start), int(stop)))
    return rows


def find_licenses(documents: DataFrame, notices: dict[str, tuple[str, ...]] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """One row (doc_id, license, coverage, start, end) for each notice in ``documents`` (doc_id, text).

    start and end are characters of the text. Case, punctuation, line breaks and comment marks don't
    matter. Of two licenses that fit one place equally well, the first by name counts. Documents
    without a notice, null and empty texts among them, have no row; repeated rows each have theirs, an
    empty table has none, and other columns are ignored.

    ``notices`` gives the wordings of each license, whole license texts if wanted; phrases in square
    brackets must be intact.
    """
    index = NoticeIndex(notices or NOTICES, coverage)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                rows = _findings(part, index)
                text, *columns = zip(*rows, strict=True) if rows else [()] * 5
                ids = batch["doc_id"].take(pa.array([part.first + t for t in text], pa.int64()))
                kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["doc_id", "license", "coverage", "start", "end"]
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, license string, coverage double, start long, end long"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
