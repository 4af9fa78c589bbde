"""Pack tokenized documents into as few training sequences of a fixed length as it can.

Documents longer than a sequence are cut; nothing else is. The packing is planned on the histogram
of lengths alone, which has one count for each length whatever the number of documents:

1. enumerate patterns of up to three lengths that fill a sequence well,
2. find repeat counts that reproduce the histogram by non-negative least squares,
3. round them down, and pack what is left by best fit, still on counts.

Every piece then gets its rank among the pieces of its length, which decides its place in the plan.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.llm.store import BUCKETS, Mapped, bucket_of, mapped_folder, save
from faultline.llm.words import (
    LOWER, NOT_SPACE, SLICE_BYTES, Slice, Words, distinct_with_places, joined_words, mix, ranges, slices, split_words,
)
from faultline.session import checkpoint_root

LENGTH = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
#: Id after each document.
SEPARATOR = 1
#: Parts in which the pieces of one length are numbered, so that a common length isn't one task's work.
RANK_PARTS = 256


def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _tokenized_words(part: Slice) -> tuple[Words, np.ndarray]:
    """The words of a slice with a hash for each that has ids of its own, and the bytes to tokenize.

    ASCII words are taken in lower case. Others stay as written and keep their case in the hash, as the tokenizer
    composes characters before it ignores case.
    """
    words, text = split_words(part, NOT_SPACE), LOWER[part.data]
    beyond = np.append(0, np.cumsum(part.data >= 0x80))
    written = beyond[words.end] > beyond[words.start]
    capital = np.flatnonzero((part.data >= 0x41) & (part.data <= 0x5A))
    owner = np.searchsorted(words.start, capital, "right") - 1
    capital, owner = capital[written[owner]], owner[written[owner]]
    text[capital] = part.data[capital]
    np.add.at(words.hash, owner, mix((capital - words.start[owner] + 1).astype(np.uint64)))
    return words, text


def word_tokens(documents: DataFrame, tokenizer: str) -> Mapped:
    """The ids of every distinct word of ``documents``, each word tokenized once.

    This holds for tokenizers that ignore the case of ASCII words and take white space only as a border.
    """
    folder = mapped_folder(documents.sparkSession, "word-tokens")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            for part in slices(batch["text"]):
                found, written = _tokenized_words(part)
                order = np.argsort(found.hash)
                keys = found.hash[order]
                new = np.ones(len(keys), bool)
                new[1:] = keys[1:] != keys[:-1]
                if len(seen):
                    new &= seen[np.minimum(np.searchsorted(seen, keys), len(seen) - 1)] != keys
                keys, order = keys[new], order[new]
                if len(seen) < 2_000_000:  # a word may come from a task twice; this only saves work
                    seen = np.sort(np.concatenate([seen, keys]))
                buckets = bucket_of(keys)
                bounds = np.searchsorted(buckets, np.arange(BUCKETS + 1))
                some = np.flatnonzero(np.diff(bounds) > 0)
                text, begins = joined_words(written, found, order)
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(some, pa.int32()),
                    "words": pa.array([text[begins[bounds[b]] : begins[bounds[b + 1]]] for b in some], pa.binary()),
                })

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[bytes]] = defaultdict(list)
        for batch in batches:
            for bucket, text in zip(batch["bucket"].to_pylist(), batch["words"].to_pylist(), strict=True):
                held[bucket].append(text)
        encoder = _tokenizer(tokenizer) if held else None
        for bucket in list(held):
            each = sorted(set(b"".join(held.pop(bucket)).decode().split(" ")) - {""})
            part = next(slices(pa.array([" ".join(each)]), 1))
            keys = _tokenized_words(part)[0].hash
            order = np.argsort(keys)
            ids = []
            for at in range(0, len(each), 10_000):
                ids += [np.array(x.ids, np.uint32) for x in encoder.encode_batch_fast(each[at : at + 10_000], add_special_tokens=False)]
            size = np.array([len(x) for x in ids])
            save(
                folder, bucket, keys=keys[order], size=size[order].astype(np.int32),
                start=(np.cumsum(size[order]) - size[order]), ids=np.concatenate([ids[i] for i in order]),
            )
            yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int32()), "size": [len(each)]})

    # A stated number, as few bytes of words mean much work here and are not to be put together in one task.
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (
        documents.select("text").mapInArrow(words, "bucket int, words binary")
        .repartition(tasks, "bucket").mapInArrow(tokenize, "bucket int, size long").collect()
    )
    sizes = [0] * BUCKETS
    for row in found:
        sizes[row.bucket] = row.size
    return Mapped(folder, sizes)


def _token_ids(part: Slice, table: Mapped) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts of a slice, each text's followed by SEPARATOR, and where each begins."""
    words, _ = _tokenized_words(part)
    keys, places = distinct_with_places(words.hash)
    numbers = table.find(keys)
    size = table.take("size", numbers)
    # The distinct words' ids, one word after the other.
    pool = []
    bounds = np.append(np.searchsorted(numbers, table.first[:-1]), len(numbers))
    for bucket in np.flatnonzero(np.diff(bounds) > 0):
        own = slice(bounds[bucket], bounds[bucket + 1])
        starts = table.part("start", bucket)[numbers[own] - table.first[bucket]]
        pool.append(table.part("ids", bucket)[ranges(starts, size[own])])
    pool.append(np.array([SEPARATOR], np.uint32))
    pool = np.concatenate(pool)
    start = np.append(np.cumsum(size) - size, len(pool) - 1)
    size = np.append(size, 1)
    # Each text's words, then the separator, which counts as one more word.
    places = np.insert(places, words.bounds[1:], len(keys))
    per_word = size[places]
    ids = pool[ranges(start[places], per_word)]
    ends = np.concatenate([[0], np.cumsum(per_word)])[words.bounds[1:] + np.arange(1, len(part) + 1)]
    return ids, np.concatenate([[0], ends])


def token_pieces(documents: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Rows (doc_id, piece, start, length, ids_crc32) for every row of ``documents``; a null text is empty."""
    table = word_tokens(documents, tokenizer)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            texts, doc_ids = batch["text"], batch["doc_id"].to_pylist()
            # Texts that spell a special token aren't the sum of their words.
            special = np.array(pc.fill_null(pc.match_substring(texts, "<|"), False))
            for part in slices(texts, SLICE_BYTES // 2):
                ids, bounds = _token_ids(part, table)
                rows = []
                for i, doc_id in enumerate(doc_ids[part.first : part.first + len(part)]):
                    own = ids[bounds[i] : bounds[i + 1]]
                    if special[part.first + i]:
                        encoder = encoder or _tokenizer(tokenizer)
                        text = texts[part.first + i].as_py()
                        own = np.array([*encoder.encode(text, add_special_tokens=False).ids, SEPARATOR], np.uint32)
                    for at in range(0, len(own), length):
                        piece = own[at : at + length]
                        rows.append((doc_id, at // length, at, len(piece), zlib.crc32(piece)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def _patterns(present: np.ndarray, length: int) -> list[tuple[int, ...]]:
    """Combinations of up to three of the lengths that fill a sequence as well as any addition to them can."""
    lengths = np.flatnonzero(present)
    best = np.zeros(length + 1, np.int64)  # the largest length present that fits a gap
    best[lengths] = lengths
    best = np.maximum.accumulate(best)
    found = {(int(a),) for a in lengths if not best[length - a]}
    seconds = lengths[:: max(1, len(lengths) // 48)]
    for a in lengths:
        if b := best[length - a]:
            found.add(tuple(sorted((int(a), int(b)))))
        for b in seconds[seconds < length - a]:
            if c := best[length - a - b]:
                found.add(tuple(sorted((int(a), int(b), int(c)))))
    return sorted(found, key=lambda p: (-sum(p), len(p), p))


def _repeat_counts(patterns: list[tuple[int, ...]], histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative counts x of the patterns that minimise |lengths used - histogram|^2.

    Multiplicative updates keep x non-negative; short unfilled patterns start low.
    """
    at = np.concatenate([np.array(p) for p in patterns])
    of = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    filled = np.array([sum(p) for p in patterns]) / (len(histogram) - 1)
    x = filled**64 * histogram.sum() / len(patterns) + 1e-9
    wanted = np.bincount(of, histogram[at].astype(float), len(patterns))
    for _ in range(rounds):
        used = np.bincount(at, x[of], len(histogram))
        x *= wanted / np.maximum(np.bincount(of, used[at], len(patterns)), 1e-12)
    return x


def plan_packing(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """How often to use which combination of lengths; histogram[n] pieces have length n.

    The last index is a sequence's length. Every piece is used exactly once. The work depends on
    the number of different lengths, not on the number of pieces.
    """
    left, length = histogram.astype(np.int64).copy(), len(histogram) - 1
    plan: list[tuple[tuple[int, ...], int]] = []
    if not left.any():
        return plan
    if left[length]:
        plan.append(((length,), int(left[length])))
        left[length] = 0
    if left.any():
        patterns = _patterns(left > 0, length)
        for pattern, count in zip(patterns, np.floor(_repeat_counts(patterns, left)).astype(np.int64), strict=True):
            needs, each = np.unique(pattern, return_counts=True)
            count = int(min(count, (left[needs] // each).min()))
            if count > 0 and sum(pattern) >= 0.999 * length:
                left[needs] -= each * count
                plan.append((pattern, count))
    # Best fit, longest first: groups of equal open sequences by the room they have left.
    open_by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms = np.zeros(length + 1, bool)
    for size in np.flatnonzero(left)[::-1].tolist():
        count = int(left[size])
        while count:
            fitting = np.flatnonzero(rooms[size:])
            if len(fitting):
                room = size + int(fitting[0])
                pattern, have = open_by_room[room].pop()
                used = min(have, count)
                if have > used:
                    open_by_room[room].append((pattern, have - used))
                rooms[room] = bool(open_by_room[room])
                new = (*pattern, size)
            else:
                each = min(length // size, count)
                room, used, new = length, count // each, (size,) * each
                count -= used * (each - 1)
            open_by_room[room - (sum(new) if room == length else size)].append((new, used))
            rooms[room - (sum(new) if room == length else size)] = True
            count -= used
    return plan + [group for groups in open_by_room.values() for group in groups]


def _plan_rows(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, last rank, first sequence, offset) for each place of each pattern."""
    rows, used, sequence = [], defaultdict(int), 0
    for pattern, count in plan:
        offset = 0
        for size in pattern:
            rows.append((size, used[size], used[size] + count - 1, sequence, offset))
            used[size] += count
            offset += size
        sequence += count
    return rows


def pack_pieces(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """``pieces`` (with doc_id, piece and length from 1 to ``length``) with sequence_id and offset."""
    spark = pieces.sparkSession
    checkpoint_root(spark)
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)).alias("part")
    pieces = pieces.select("*", part).checkpoint()
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = np.zeros(length + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row for each length
        histogram[row["length"]] = row["n"]
    plan = spark.createDataFrame(
        _plan_rows(plan_packing(histogram)), "length long, low long, high long, first_sequence long, offset long"
    )
    before = counts.select(
        "length", "part",
        (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"),
    )
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("own", own).join(before, ["length", "part"]).withColumn("rank", F.col("own") + F.col("before"))
    ranked, plan = ranked.alias("piece"), F.broadcast(plan).alias("plan")
    return ranked.join(
        plan, (F.col("piece.length") == F.col("plan.length")) & F.col("piece.rank").between(F.col("plan.low"), F.col("plan.high"))
    ).select(
        "piece.doc_id", "piece.piece", "piece.start", "piece.length", "piece.ids_crc32",
        (F.col("plan.first_sequence") + F.col("piece.rank") - F.col("plan.low")).alias("sequence_id"), "plan.offset",
    )


def pack_documents(documents: DataFrame, tokenizer: str | None = None, length: int = LENGTH) -> DataFrame:
    """Tokenize and pack ``documents`` (doc_id, text); one row for each piece.

    ``tokenizer`` is a file of the tokenizers library, by default the one in the folder that
    TOKENIZER_DIR names. An empty or null text is one piece of just the separator. Repeated rows are
    packed each. Other columns are not read.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_pieces(token_pieces(documents, tokenizer, length), length)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
