"""Find stretches of text that repeat with a period, and cut each to its first period.

A run is a stretch of words that equal the words one period before them, at least two periods long, that
neither neighbour extends. Words are appended in order. For every power of two, each completed block of
that many words becomes a catcher: every later window of its length that ends with an appended word is
compared with the two (for single words: three) catchers that lie the right distance before it. The first
half of any square of a fitting period holds a whole block, so no square escapes. Catches of one period in
neighbouring blocks are one repetition; its borders, less than a block further out, are found by comparing
hashes of shorter stretches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultline.llm.words import mix, slices

#: Shortest run in words.
LEAST = 12
#: Words appended at once.
CHUNK = 1_000_000
WHITE_SPACE = r"[\x20\x09-\x0D]+"
ADDED = "runs array<struct<start:long,length:long,period:long>>, collapsed string"

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_PRIMES = (2147483629, 2147483587)


class Catchers:
    """Finds all runs in a sequence of word codes that is appended piece by piece, in any pieces.

    No run is longer than ``longest`` words, where that is known (texts that share a sequence are parted by
    codes that occur once).
    """

    def __init__(self, longest: int | None = None):
        self.longest = longest
        self.codes: list[np.ndarray] = []
        self.size = 0
        #: For each power of two: window hashes still needed and the first one's place; block hashes likewise.
        self.windows: list[tuple[int, np.ndarray]] = []
        self.blocks: list[tuple[int, np.ndarray]] = []
        self.caught: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def append(self, codes: np.ndarray) -> None:
        """Add words; windows that end with them are compared with the catchers before them."""
        self.codes.append(codes)
        self.size += len(codes)
        new, level = mix(codes.astype(np.uint64) + np.uint64(1)), 0
        while len(new):
            block = 1 << level
            if level and self.longest is not None and 4 * block > self.longest:
                break
            if level == len(self.windows):
                self.windows.append((0, np.zeros(0, np.uint64)))
                self.blocks.append((0, np.zeros(0, np.uint64)))
            first, kept = self.windows[level]
            place = first + len(kept) + np.arange(len(new))
            self._compare(level, place, new)
            # Two neighbouring windows make one of the next power; those not needed again are let go.
            windows = np.append(kept, new)
            paired = max(len(windows) - block, 0)
            new = mix(windows[:paired] * np.uint64(0x9E3779B97F4A7C15) + windows[block:])
            self.windows[level] = (first + paired, windows[paired:])
            level += 1

    def _compare(self, level: int, place: np.ndarray, window: np.ndarray) -> None:
        block = 1 << level
        first, catchers = self.blocks[level]
        catchers = np.append(catchers, window[place % block == 0])
        for back in (1, 2, 3) if level == 0 else (2, 3):
            at = place // block - back - first
            known = np.flatnonzero(at >= 0)
            hit = known[catchers[at[known]] == window[known]]
            number = at[hit] + first
            self.caught.append((place[hit] - number * block, number, np.full(len(hit), level)))
        drop = max(len(catchers) - 4, 0)
        self.blocks[level] = (first + drop, catchers[drop:])

    def runs(self, least: int = LEAST) -> np.ndarray:
        """Start, end and smallest period of every run of at least ``least`` words, by start, then period."""
        period, number, level = (np.concatenate([c[k] for c in self.caught] + [np.zeros(0, np.int64)]) for k in range(3))
        order = np.lexsort((number, period))
        period, number, level = period[order], number[order], level[order]
        begins = np.ones(len(period), bool)
        begins[1:] = (np.diff(period) != 0) | (np.diff(number) != 1)
        heads = np.flatnonzero(begins)
        tails = np.append(heads[1:], len(period))[: len(heads)] - 1
        period, block = period[heads], np.int64(1) << level[heads]
        start, end = number[heads] * block, (number[tails] + 1) * block
        equal = _Stretches(np.concatenate([*self.codes, np.zeros(0, np.int64)]))
        end = end + equal.common(end, end + period, block, forward=True)
        start = start - equal.common(start, start + period, block, forward=False)
        end += period
        enough = end - start >= np.maximum(least, 2 * period)
        found = np.stack([start[enough], end[enough], period[enough]], axis=1)
        # A stretch with several periods is a run of the smallest; the others are its multiples.
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        fresh = np.ones(len(found), bool)
        fresh[1:] = (np.diff(found[:, 0]) != 0) | (np.diff(found[:, 1]) != 0)
        found = found[fresh]
        return found[np.lexsort((found[:, 2], found[:, 0]))]


class _Stretches:
    """Compares stretches of a sequence by hashes modulo two primes."""

    def __init__(self, codes: np.ndarray):
        self.size = len(codes)
        mixed = mix(codes.astype(np.uint64) + np.uint64(1))
        self.sums, self.powers = [], []
        for prime in map(np.uint64, _PRIMES):
            powers = np.ones(self.size + 1, np.uint64)
            done, step = 1, np.uint64(1_000_003)
            while done <= self.size:
                more = min(done, self.size + 1 - done)
                powers[done : done + more] = powers[:more] * step % prime
                done, step = done + more, step * step % prime
            terms = mixed % prime * powers[:-1] % prime
            self.sums.append(np.append(np.uint64(0), np.cumsum(terms) % prime))
            self.powers.append(powers)

    def _same(self, left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
        same = np.ones(len(left), bool)
        for prime, sums, powers in zip(map(np.uint64, _PRIMES), self.sums, self.powers):
            one, other = ((sums[x + length] + prime - sums[x]) % prime for x in (left, right))
            same &= one * powers[right - left] % prime == other
        return same

    def common(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray, forward: bool) -> np.ndarray:
        """How many words, below ``limit``, after (or before) ``left`` equal those after (before) ``right``."""
        limit = np.minimum(limit - 1, self.size - right if forward else left)
        length = np.zeros(len(left), np.int64)
        step = 1 << max(int(limit.max(initial=0)).bit_length() - 1, 0)
        while step:
            tried = length + step
            able = np.flatnonzero(tried <= limit)
            back = 0 if forward else tried[able]
            same = self._same(left[able] - back, right[able] - back, tried[able])
            length[able[same]] += step
            step >>= 1
        return length


def _read_runs(texts: pa.Array, least: int) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and the text with every run cut to its first period."""
    lists = pc.split_pattern_regex(pc.fill_null(texts, ""), WHITE_SPACE)
    words = lists.flatten()
    text = pc.list_parent_indices(lists)
    full = pc.not_equal(words, "")
    words, text = words.filter(full), text.filter(full).to_numpy()
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    # Each text ends with a code of its own, so that no run crosses it.
    ends = codes.max(initial=0) + 1 + np.arange(len(texts))
    codes = np.insert(codes, bounds[1:], ends)
    catchers = Catchers(int(np.diff(bounds).max(initial=0)))
    for at in range(0, len(codes), CHUNK):
        catchers.append(codes[at : at + CHUNK])
    start, end, period = catchers.runs(least).T
    border = bounds[:-1] + np.arange(len(texts))  # where each text begins among the codes
    owner = np.searchsorted(border, start, "right") - 1
    rows = pa.StructArray.from_arrays([start - border[owner], end - start, period], fields=list(_RUN))
    runs = pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32), rows)
    # Words after the first period of any run are dropped.
    depth = np.zeros(len(codes) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, end, -1)
    stays = np.delete(np.cumsum(depth)[:-1] == 0, bounds[1:] + np.arange(len(texts)))
    left = np.append(0, np.cumsum(stays))[bounds].astype(np.int32)
    kept = pa.ListArray.from_arrays(left, words.filter(pa.array(stays)))
    return runs, pc.binary_join(kept, " ")


def periodic_runs(documents: DataFrame, least: int = LEAST, column: str = "text") -> DataFrame:
    """All columns of ``documents``, then runs (start, length, period in words) and collapsed (text).

    Words are parted by ASCII white space and compared exactly. A run has at least ``least`` words and two
    periods; its period is the smallest, and runs are ordered by start, then period. ``collapsed`` joins by
    single spaces the words that no run holds after its first period. A null, empty or blank text has no runs
    and an empty ``collapsed``. Every row is read by itself, repeated ones too. Columns named runs or
    collapsed are replaced.
    """
    documents = documents.drop("runs", "collapsed")
    schema = StructType(documents.schema.fields + StructType.fromDDL(ADDED).fields)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch[column]):
                rows = batch.slice(part.first, len(part))
                runs, collapsed = _read_runs(rows[column], least)
                yield pa.RecordBatch.from_arrays([*rows.columns, runs, collapsed], [*rows.schema.names, "runs", "collapsed"])

    return documents.mapInArrow(read, schema)


def run_digests(runs: Column) -> Column:
    """SHA-256 of one line ``start,length,period`` for each run."""
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size(runs) > 0, "\n").otherwise("")), 256)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document (doc_id, text): its number of runs, its longest one, and digests of runs and collapsed text.

    The longest run is the one with the greatest length, then the smallest start, then the smallest period;
    its four columns are null where there is no run.
    """
    found = periodic_runs(documents.select("doc_id", "text")).drop("text")
    rank = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"]))
    longest = F.array_min(rank)
    length = -longest["col1"]
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        longest["start"].alias("start"),
        length.alias("length"),
        longest["period"].alias("period"),
        F.call_function("div", length * 1000, longest["period"]).alias("exponent_milli"),
        run_digests(F.col("runs")).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
