"""Find passages of a benchmark in training documents with suffix arrays, and drop such documents.

Each slice of the documents gets a suffix array: its word positions, sorted by the words that follow.
Every suffix of every benchmark item is looked up there by binary search. Positions from which too few
of the benchmark's words follow can't match, so they are left out of the arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.words import ALPHANUMERIC, Slice, distinct_with_places, ranges, slices, split_words

#: Consecutive words that make a match; an item with fewer must occur whole.
WINDOW = 10
#: A benchmark with more text is searched in blocks of about this many bytes, each against all documents.
BLOCK_BYTES = 16_000_000

MATCHES = "array<struct<item_id:long,start:long,length:long>>"
_MATCH = pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())])


class Suffixes:
    """The suffixes of benchmark items, cut to the length that makes a match."""

    def __init__(self, item_ids: np.ndarray, texts: pa.Array, window: int = WINDOW):
        self.window = window
        read = [split_words(part, ALPHANUMERIC) for part in slices(texts)]
        words = np.concatenate([np.diff(x.bounds) for x in read] + [np.zeros(0, np.int64)])
        bounds = np.concatenate([[0], np.cumsum(words)])
        self.vocabulary, places = distinct_with_places(np.concatenate([x.hash for x in read] + [np.zeros(0, np.uint64)]))
        #: Whether the vocabulary has a word with these 16 highest bits.
        self.likely = np.zeros(1 << 16, bool)
        self.likely[(self.vocabulary >> np.uint64(48)).astype(np.int64)] = True
        length = np.minimum(words, window)
        count = np.where(words > 0, words - length + 1, 0)
        item = np.repeat(np.arange(len(words)), count)
        offset = ranges(np.zeros(len(words), np.int64), count)
        padded = np.concatenate([places + 1, np.zeros(window, np.int64)])
        rows = padded[(bounds[item] + offset)[:, None] + np.arange(window)]
        rows[np.arange(window) >= length[item][:, None]] = 0
        keys, first, group = np.unique(_keys(rows), return_index=True, return_inverse=True)
        self.low, self.length = keys, length[item][first]
        high = rows[first]
        high[np.arange(window) >= self.length[:, None]] = 0xFFFFFFFF
        self.high = _keys(high)
        # The places in items that each distinct suffix stands for.
        order = np.argsort(group, kind="stable")
        self.item, self.offset = item_ids[item][order], offset[order]
        self.uses = np.bincount(group, minlength=len(keys))
        self.first_use = np.cumsum(self.uses) - self.uses
        short = self.length < window
        self.shortest = int(self.length.min()) if len(keys) else window
        self.starts_short = np.zeros(len(self.vocabulary) + 1, bool)
        self.starts_short[rows[first][short, 0]] = True


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    return np.ascontiguousarray(rows, ">u4").view(f"S{4 * rows.shape[1]}").ravel()


def _matches(part: Slice, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words in each text; (text, item_id, start, length) of the longest matches; where each text's begin."""
    words, window = split_words(part, ALPHANUMERIC), suffixes.window
    counts = np.diff(words.bounds)
    number = np.zeros(len(words.hash), np.int64)
    likely = np.flatnonzero(suffixes.likely[(words.hash >> np.uint64(48)).astype(np.int64)])
    if len(likely):
        at = np.minimum(np.searchsorted(suffixes.vocabulary, words.hash[likely]), len(suffixes.vocabulary) - 1)
        number[likely] = np.where(suffixes.vocabulary[at] == words.hash[likely], at + 1, 0)
    # A zero ends every text, so no match runs into the next.
    number = np.insert(number, words.bounds[1:], 0)
    unknown = np.concatenate([[0], np.cumsum(number == 0)])
    unknown = np.concatenate([unknown, np.full(window, unknown[-1] + 1)])
    place = np.arange(len(number))
    able = unknown[place + window] == unknown[place]
    if suffixes.starts_short.any():
        able |= suffixes.starts_short[number] & (unknown[place + suffixes.shortest] == unknown[place])
    place = place[able]
    padded = np.concatenate([number, np.zeros(window, np.int64)])
    array = _keys(padded[place[:, None] + np.arange(window)])
    order = np.argsort(array, kind="stable")
    array, place = array[order], place[order]
    low = np.searchsorted(array, suffixes.low, "left")
    found = np.searchsorted(array, suffixes.high, "right") - low
    suffix = np.repeat(np.arange(len(found)), found)
    place = place[ranges(low, found)]
    use = ranges(suffixes.first_use[suffix], suffixes.uses[suffix])
    place, length = (np.repeat(x, suffixes.uses[suffix]) for x in (place, suffixes.length[suffix]))
    item, offset = suffixes.item[use], suffixes.offset[use]
    # Matches at consecutive places of both a text and an item are one longer match.
    order = np.lexsort((place, place - offset, item))
    place, item, offset, length = place[order], item[order], offset[order], length[order]
    begins = np.ones(len(place), bool)
    begins[1:] = (np.diff(place) != 1) | (np.diff(place - offset) != 0) | (np.diff(item) != 0)
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(place))[: len(first)] - 1
    border = words.bounds[:-1] + np.arange(len(part))  # where each text begins in `number`
    text = np.searchsorted(border, place[first], "right") - 1
    rows = np.stack([text, item[first], place[first] - border[text], place[last] - place[first] + length[last]])
    rows = rows[:, np.lexsort((rows[1], rows[2], rows[0]))]
    return counts, rows, np.searchsorted(rows[0], np.arange(len(part) + 1))


def _blocks(benchmark: DataFrame) -> list[Suffixes]:
    rows = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // BLOCK_BYTES)
    block = F.pmod(F.xxhash64("item_id"), F.lit(max(count, 1)))
    found = []
    for k in range(count):
        items = rows.where(block == k).toArrow().combine_chunks()
        if len(items):
            found.append(Suffixes(items["item_id"].to_numpy(), items["text"].combine_chunks()))
    return found


def find_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows (doc_id, text, n_words, matches) for every row of ``documents``.

    ``matches`` has the longest verbatim matches with items of ``benchmark`` (item_id, text): first word
    and length, in words. A null text has no words; items with a null are ignored.
    """
    spark = documents.sparkSession
    found = documents.select(
        F.col("doc_id").cast("long"), "text", F.lit(0).cast("long").alias("n_words"), F.array().cast(MATCHES).alias("matches")
    )
    for suffixes in _blocks(benchmark) or [Suffixes(np.zeros(0, np.int64), pa.array([], pa.string()))]:
        shared = spark.sparkContext.broadcast(suffixes)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch["text"]):
                    counts, rows, bounds = _matches(part, shared.value)
                    matches = pa.ListArray.from_arrays(
                        pa.array(bounds, pa.int32()), pa.StructArray.from_arrays([pa.array(r, pa.int64()) for r in rows[1:]], fields=list(_MATCH))
                    )
                    own = batch.slice(part.first, len(part))
                    if len(own["matches"].flatten()):
                        both = [a + b for a, b in zip(own["matches"].to_pylist(), matches.to_pylist(), strict=True)]
                        matches = pa.array(both, pa.list_(_MATCH))
                    yield pa.RecordBatch.from_arrays(
                        [own["doc_id"], own["text"], pa.array(counts, pa.int64()), matches], ["doc_id", "text", "n_words", "matches"]
                    )

        found = found.mapInArrow(search, f"doc_id long, text string, n_words long, matches {MATCHES}")
    return found


def words_covered(matches: Column) -> Column:
    """How many words lie in any of the matches."""
    start = F.lit(0).cast("long")
    return F.aggregate(
        F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["length"]).alias("end")))),
        F.struct(start.alias("n"), start.alias("to")),
        lambda a, m: F.struct(
            (a["n"] + F.greatest(F.lit(0), m["end"] - F.greatest(m["start"], a["to"]))).alias("n"),
            F.greatest(a["to"], m["end"]).alias("to"),
        ),
        lambda a: a["n"],
    )


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each document how many of its words the benchmark has, and from which items."""
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return (
        find_matches(documents, benchmark)
        .select("doc_id", "n_words", words_covered(F.col("matches")).alias("n_hit"), items.alias("items"), "matches")
        .select(
            "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"), "matches",
        )
    )


def decontaminate(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a passage of the benchmark; all columns stay as they are."""
    for suffixes in _blocks(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(suffixes)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch["text"]):
                    bounds = _matches(part, shared.value)[2]
                    yield batch.slice(part.first, len(part)).filter(pa.array(np.diff(bounds) == 0))

        documents = documents.mapInArrow(keep, documents.schema)
    return documents


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document by the items of the benchmark."""
    return contamination(*(spark.read.parquet(f"{folder}/{table}.parquet") for table in ("documents", "benchmark")))
