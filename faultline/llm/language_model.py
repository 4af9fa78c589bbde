"""Score texts with an interpolated, modified Kneser-Ney model of word triples.

Spark counts words and triples; each task keeps its share as sorted hash arrays in the shared folder,
which the scoring workers map into memory. A word's number is its place among the sorted hashes, so a
pair's key holds both numbers and no two pairs share one. Triples stand under the pair they begin with.
A pair itself counts by how many different words stand before it, and a word likewise.

Most pairs and triples are rare, so the arrays keep counts in a byte each with a list of the larger ones, and
what follows a pair is added up when it is asked for, but for pairs that many words follow.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.quality import fold
from faultline.llm.store import Mapped, by_bucket, mapped_folder, save
from faultline.llm.words import NOT_SPACE, Slice, distinct, distinct_with_places, slices, split_words

#: The hash of the token that ends every text and also stands before its first word.
END = np.uint64(0x5851F42D4C957F2D)
#: Tokens that a task gathers before it adds them up.
GATHERED = 4_000_000
#: Bytes of text whose counts one bucket holds, so that a bucket's memory doesn't grow with the input.
BUCKET_BYTES = 64_000_000
#: Fewest buckets, so that small inputs are shared out too.
FEWEST = 64
COUNTS = "bucket int, keys binary, counts binary"
TRIPLES = "bucket int, keys binary, sizes binary, words binary, counts binary"
#: Of a pair or word: how often anything follows it, and how many words follow once, twice and more often.
FOLLOWED = ("total", "once", "twice", "more")
STATISTICS = ("continuations", *FOLLOWED)
LOW = np.uint64(0xFFFFFFFF)
ODD = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB
#: Pairs with more different followers than this have their sums stored.
FEW = 16


def _tokens(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text's end included, and where each text begins."""
    words = split_words(part, NOT_SPACE)
    return np.insert(words.hash, words.bounds[1:], END), words.bounds + np.arange(len(part) + 1)


def _previous(values: np.ndarray, bounds: np.ndarray, end: np.ndarray) -> np.ndarray:
    """What stands before each token."""
    before = np.empty_like(values)
    before[1:] = values[:-1]
    before[bounds[:-1]] = end
    return before


@dataclass
class PairKeys:
    """Turns the numbers of two words into one key and back; a number has ``bits`` bits, and the highest is unknown words'.

    Keys are spread evenly, one to one, and fill the highest bits, by which they are dealt over buckets.
    """

    bits: int

    def of(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        half, one = np.uint64(self.bits), np.uint64((1 << self.bits) - 1)
        x = (before.astype(np.uint64) & one) << half | word.astype(np.uint64) & one
        free = np.uint64(64 - 2 * self.bits)
        for odd in ODD:
            x ^= x >> half
            x = (x * np.uint64(odd) << free) >> free
        return (x ^ (x >> half)) << free

    def words(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half, free = np.uint64(self.bits), np.uint64(64 - 2 * self.bits)
        x = keys >> free
        for odd in reversed(ODD):
            x ^= x >> half
            x = (x * np.uint64(pow(odd, -1, 1 << 64)) << free) >> free
        x ^= x >> half
        return x >> half, x & np.uint64((1 << self.bits) - 1)

    def stored(self, keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, int]:
        """The lowest 32 bits of one bucket's keys, what stands above them within the bucket, and how many such groups there are."""
        x = keys >> np.uint64(64 - 2 * self.bits)
        groups = 1 << max(0, 2 * self.bits - 32 - (buckets.bit_length() - 1))
        return (x & LOW).astype(np.uint32), (x >> np.uint64(32)).astype(np.int64) & (groups - 1), groups


def _small(values: np.ndarray) -> np.ndarray:
    """Counts in a byte each; those over 254 follow at the end: their places, their values and how many they are."""
    values = values.astype(np.int64)
    large = np.flatnonzero(values > 254)
    return np.concatenate([np.minimum(values, 255).astype(np.uint8), np.concatenate([large, values[large], [len(large)]]).view(np.uint8)])


def _taken(small: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The counts at those places of what ``_small`` made."""
    out = small[at].astype(np.int64)
    large = np.flatnonzero(out == 255)
    if len(large):
        size = int(small[-8:].copy().view(np.int64)[0])
        places, values = small[-8 - 16 * size : -8].copy().view(np.int64).reshape(2, size)
        out[large] = values[np.searchsorted(places, at[large])]
    return out


def _search(have: np.ndarray, asked: np.ndarray, low: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Where each asked value stands in its own sorted stretch of ``have``; -1 where it does not."""
    high = end
    while (low < high).any():
        # All stretches are halved together; one that is empty stays so.
        middle = (low + high) // 2
        later = (low < high) & (have[np.minimum(middle, len(have) - 1)] < asked)
        low, high = np.where(later, middle + 1, low), np.where(later, high, middle)
    at = np.minimum(low, len(have) - 1)
    return np.where((low < end) & (have[at] == asked), at, -1)


def _packed(values: np.ndarray, rising: bool = False) -> bytes:
    """Integers in few bytes for a shuffle: first all lowest bytes, then the next, as high ones are mostly alike."""
    if rising:
        values = np.diff(values, prepend=values.dtype.type(0))
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, kind: type[np.integer], rising: bool = False) -> np.ndarray:
    planes = np.frombuffer(pa.input_stream(pa.py_buffer(packed), compression="zstd").read(), np.uint8)
    values = np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
    return np.cumsum(values, dtype=kind) if rising else values


def _rows(bucket_bounds: np.ndarray, **columns: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    """A row for each bucket that has keys, packed; each column is its values and where each bucket's begin."""
    some = np.flatnonzero(np.diff(bucket_bounds) > 0)
    cut = lambda name, x, bounds: pa.array([_packed(x[bounds[b] : bounds[b + 1]], name == "keys") for b in some], pa.binary())
    return pa.RecordBatch.from_pydict({"bucket": pa.array(some, pa.int32())} | {name: cut(name, *column) for name, column in columns.items()})


def _share(keys: np.ndarray, counts: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Sorted keys and their counts."""
    bounds = by_bucket(keys, buckets)
    return _rows(bounds, keys=(keys, bounds), counts=(counts.astype(np.uint32), bounds))


def _add_up(pairs: np.ndarray, words: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Sorted distinct pairs, how many words follow each, those words in order, and their counts."""
    keys, places = distinct_with_places(pairs)
    triples = places.astype(np.uint64) << np.uint64(32) | words
    if counts is None:
        triples, counts = distinct(triples)
    else:
        order = np.argsort(triples)
        triples = triples[order]
        first = np.flatnonzero(np.append(True, triples[1:] != triples[:-1]))
        triples, counts = triples[first], np.add.reduceat(counts[order].astype(np.int64), first)
    sizes = np.bincount((triples >> np.uint64(32)).astype(np.int64), minlength=len(keys))
    return keys, sizes, (triples & LOW).astype(np.uint32), counts


def _count_words(texts: DataFrame, buckets: int) -> DataFrame:
    """How often each word occurs, added up within each task, as rows of COUNTS."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _gathered(batches, lambda part: (_tokens(part)[0],)):
            yield _share(*distinct(*tokens), buckets)

    return texts.mapInArrow(count, COUNTS)


def _gathered(batches: Iterator[pa.RecordBatch], of: Callable[[Slice], tuple[np.ndarray, ...]]) -> Iterator[list[np.ndarray]]:
    """What ``of`` gives for the texts, joined until there are GATHERED tokens."""
    held, size = [], 0
    for batch in batches:
        for part in slices(batch["text"]):
            held.append(of(part))
            size += len(held[-1][0])
            if size > GATHERED:
                yield [np.concatenate(x) for x in zip(*held, strict=True)]
                held, size = [], 0
    if size:
        yield [np.concatenate(x) for x in zip(*held, strict=True)]


def _count_triples(texts: DataFrame, words: Mapped, pair_keys: PairKeys, buckets: int) -> DataFrame:
    """How often each triple occurs, added up within each task, as rows of TRIPLES."""

    def triples(part: Slice) -> tuple[np.ndarray, np.ndarray]:
        hashes, bounds = _tokens(part)
        keys, places = distinct_with_places(hashes)
        numbers = words.find(keys).astype(np.uint64)
        end = numbers[np.searchsorted(keys, END)]
        before = _previous(numbers[places], bounds, end)
        return pair_keys.of(_previous(before, bounds, end), before), numbers[places]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _gathered(batches, triples):
            keys, sizes, followers, counts = _add_up(*found)
            bounds = by_bucket(keys, buckets)
            inner = np.append(0, np.cumsum(sizes))[bounds]
            yield _rows(
                bounds, keys=(keys, bounds), sizes=(sizes.astype(np.uint32), bounds),
                words=(followers, inner), counts=(counts.astype(np.uint32), inner),
            )

    return texts.mapInArrow(count, TRIPLES)


def _gather_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """Every bucket of a task with its triples, added up."""
    held = defaultdict(list)
    for batch in batches:
        for bucket, keys, sizes, words, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            held[bucket].append((keys, sizes, words, counts))
    for bucket in list(held):
        parts = held.pop(bucket)
        keys = np.concatenate([np.repeat(_unpacked(k, np.uint64, True), _unpacked(s, np.uint32)) for k, s, _, _ in parts])
        words, counts = (np.concatenate([_unpacked(part[at], np.uint32) for part in parts]) for at in (2, 3))
        yield bucket, _add_up(keys, words, counts)


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every bucket of a task with its sorted keys and their summed counts."""
    held = defaultdict(list)
    for batch in batches:
        for bucket, keys, counts in zip(*(batch[c].to_pylist() for c in ("bucket", "keys", "counts")), strict=True):
            held[bucket].append((_unpacked(keys, np.uint64, True), _unpacked(counts, np.uint32)))
    for bucket in list(held):
        keys, counts = (np.concatenate(x) for x in zip(*held.pop(bucket), strict=True))
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        yield bucket, keys[first], np.add.reduceat(counts[order].astype(np.int64), first)


def _discounts(once: float, twice: float, thrice: float, four: float) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and 3 or more, from how many keys occur 1 to 4 times."""
    share = once / (once + 2 * twice) if once else 0.5
    ratio = lambda a, b: a / b if b else 0.5
    found = [0, 1 - 2 * share * ratio(twice, once), 2 - 3 * share * ratio(thrice, twice), 3 - 4 * share * ratio(four, thrice)]
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


class Counts(Mapped):
    """Keys with counts that ``_small`` made."""

    def part(self, name: str, bucket: int) -> np.ndarray:
        return np.asarray(super().part(name, bucket))

    def take(self, name: str, numbers: np.ndarray) -> np.ndarray:
        """Counts of sorted numbers."""
        out = np.zeros(len(numbers), np.int64)
        for bucket, own, at in self.by_part(numbers):
            out[own] = _taken(self.part(name, bucket), at)
        return out

    def by_part(self, numbers: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Each bucket that sorted numbers are in, which of them, and their places there."""
        bounds = np.append(np.searchsorted(numbers, self.first[:-1]), len(numbers))
        for bucket in np.flatnonzero(np.diff(bounds) > 0):
            own = slice(bounds[bucket], bounds[bucket + 1])
            yield bucket, own, numbers[own] - self.first[bucket]


class Triples(Counts):
    """Pairs that begin triples, and the words that follow them, with counts."""

    def __init__(self, folder: str, sizes: list[int], pair_keys: PairKeys):
        super().__init__(folder, sizes)
        self.pair_keys = pair_keys

    def find(self, keys: np.ndarray) -> np.ndarray:
        numbers = np.full(len(keys), -1)
        buckets = len(self.first) - 1
        bounds = by_bucket(keys, buckets)
        for bucket in np.flatnonzero((np.diff(bounds) > 0) & (np.diff(self.first) > 0)):
            own = slice(bounds[bucket], bounds[bucket + 1])
            at = self.places(bucket, keys[own], buckets)
            numbers[own] = np.where(at >= 0, at + self.first[bucket], -1)
        return numbers

    def places(self, bucket: int, keys: np.ndarray, buckets: int) -> np.ndarray:
        """Where keys of a bucket stand in it; -1 where they do not."""
        low, group, _ = self.pair_keys.stored(keys, buckets)
        groups = self.part("groups", bucket)
        return _search(self.part("keys", bucket), low, groups[group], groups[group + 1])

    def followers(self, bucket: int, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the words after each pair of a bucket begin and end."""
        blocks, begins = self.part("blocks", bucket), self.part("begins", bucket)
        return tuple(blocks[at // FEW].astype(np.int64) + _taken(begins, at) for at in (pairs, pairs + 1))

    def followed(self, numbers: np.ndarray) -> np.ndarray:
        """FOLLOWED of pairs by their sorted numbers."""
        out = np.zeros((len(FOLLOWED), len(numbers)), np.int64)
        for bucket, own, pairs in self.by_part(numbers):
            begin, end = self.followers(bucket, pairs)
            size, found = end - begin, out[:, own]
            many = np.flatnonzero(size > FEW)
            stored = self.part("many", bucket)
            found[:, many] = stored[1:, np.searchsorted(stored[0], pairs[many])]
            some = np.flatnonzero(size <= FEW)
            for place in range(FEW):
                some = some[size[some] > place]
                counts = _taken(self.part("counts", bucket), begin[some] + place)
                found[:, some] += np.stack([counts, counts == 1, counts == 2, counts > 2])
        return out

    def follow(self, numbers: np.ndarray, words: np.ndarray) -> np.ndarray:
        """How often each word follows the pair of that number; numbers are sorted."""
        out = np.zeros(len(numbers), np.int64)
        for bucket, own, pairs in self.by_part(numbers):
            at = _search(self.part("words", bucket), words[own], *self.followers(bucket, pairs))
            out[own] = np.where(at >= 0, _taken(self.part("counts", bucket), at), 0)
        return out


def _frequent(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def _about(folder: str, buckets: int) -> tuple[list[int], int, np.ndarray]:
    """Keys that each bucket of a folder stores, how many were counted, and the discounts that follow from all counts."""
    paths = [f"{folder}/about-{bucket}.npy" for bucket in range(buckets)]
    about = np.array([np.load(path) if os.path.exists(path) else np.zeros(6, np.int64) for path in paths])
    return about[:, 0].tolist(), int(about[:, 1].sum()), _discounts(*about[:, 2:].sum(axis=0))


@dataclass
class LanguageModel:
    words: Counts  # counts, and for each word the STATISTICS of the pairs it is in
    pairs: Counts  # counts of different words before pairs that begin no triple
    befores: Counts  # the same for pairs that do, by their numbers in ``triples``
    triples: Triples
    tokens: int
    triple_discounts: np.ndarray
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    kinds: int  # different pairs
    spread: float  # probability that the words' own distribution leaves to all words alike

    def score(self, part: Slice) -> dict[str, np.ndarray]:
        """For each text: tokens, known ones, and both log10 probabilities."""
        hashes, bounds = _tokens(part)
        keys, places = distinct_with_places(hashes)
        numbers = self.words.find(keys)
        # A bucket's -1 stays 0 in every statistic; numbers are in order but for these.
        known = np.flatnonzero(numbers >= 0)
        of_word = {}
        for name in ("counts", *STATISTICS):
            of_word[name] = np.zeros(len(keys), np.float64)
            of_word[name][known] = self.words.take(name, numbers[known])
        size = int(self.words.first[-1])
        count = of_word["counts"][places]
        base = np.log10((count + 0.1) / (self.tokens + 0.1 * (size + 1)))

        continuations = of_word["continuations"]
        alone = (continuations - self.word_discounts[np.minimum(continuations, 3).astype(np.int64)]) / max(self.kinds, 1)
        alone = np.maximum(alone, 0) + self.spread / (size + 1)
        total = of_word["total"]
        left = sum(d * of_word[n] for d, n in zip(self.pair_discounts[1:], STATISTICS[2:], strict=True))
        left = np.where(total > 0, left / np.maximum(total, 1), 1.0)

        end = np.searchsorted(keys, END)  # each text has one
        before = _previous(places, bounds, end)
        pair_of = self.triples.pair_keys.of
        asked, at = distinct_with_places(pair_of(numbers[before], numbers[places]))
        pair_count = np.zeros(len(asked))
        for table, keys_of in ((self.befores, self.triples), (self.pairs, self.pairs)):
            found = keys_of.find(asked)
            seen = np.flatnonzero(found >= 0)
            pair_count[seen] += table.take("counts", found[seen])
        pair_count = pair_count[at]
        own = np.maximum(pair_count - self.pair_discounts[np.minimum(pair_count, 3).astype(np.int64)], 0)
        after_one = own / np.maximum(total[before], 1) + left[before] * alone[places]
        score = np.log10(self._after_two(pair_of(numbers[_previous(before, bounds, end)], numbers[before]), numbers[places], after_one))
        add = lambda x: np.add.reduceat(x, bounds[:-1])
        return {"n_tokens": np.diff(bounds), "n_known": add((count > 0).astype(np.int64)), "base_score": add(base), "score": add(score)}

    def _after_two(self, pairs: np.ndarray, words: np.ndarray, after_one: np.ndarray) -> np.ndarray:
        """The chance of each word after a pair, from its chance after the last word alone."""
        asked, at = distinct_with_places(pairs)
        found = self.triples.find(asked)
        seen = np.flatnonzero(found >= 0)
        total, *followers = np.zeros((len(FOLLOWED), len(asked)))
        for values, sums in zip((total, *followers), self.triples.followed(found[seen]), strict=True):
            values[seen] = sums
        left = np.where(total > 0, np.dot(self.triple_discounts[1:], followers) / np.maximum(total, 1), 1.0)
        order = np.argsort(at, kind="stable")
        order = order[(found[at[order]] >= 0) & (words[order] >= 0)]
        counts = np.zeros(len(at))
        counts[order] = self.triples.follow(found[at[order]], words[order])
        own = np.maximum(counts - self.triple_discounts[np.minimum(counts, 3).astype(np.int64)], 0)
        return own / np.maximum(total[at], 1) + left[at] * after_one


def train(texts: DataFrame) -> LanguageModel:
    """Count all of ``texts`` (text; null: empty). Repeated rows count each time; of no rows, all words are unknown."""
    spark = texts.sparkSession
    word_folder, pair_folder, triple_folder = (mapped_folder(spark, f"{kind}-counts") for kind in ("word", "pair", "triple"))
    before_folder = mapped_folder(spark, "before-counts")
    texts = texts.select("text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(FEWEST, 1 << (size // BUCKET_BYTES).bit_length())

    def keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, keys, counts in _gather(batches):
            save(word_folder, bucket, keys=keys, counts=_small(counts))
            yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int32()), "size": [len(keys)], "total": [int(counts.sum())]})

    found = {r.bucket: r for r in _count_words(texts, buckets).repartition(buckets, "bucket")
             .mapInArrow(keep_words, "bucket int, size long, total long").collect()}
    words = Counts(word_folder, [found[b].size if b in found else 0 for b in range(buckets)])
    pair_keys = PairKeys(int(words.first[-1]).bit_length() or 1)
    tokens = sum(r.total for r in found.values())

    def keep_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, (keys, sizes, followers, counts) in _gather_triples(batches):
            begins = np.append(0, np.cumsum(sizes))
            many = np.flatnonzero(sizes > FEW)
            add = lambda x, begins=begins, many=many: np.add.reduceat(x.astype(np.int64), begins[:-1])[many]
            low, group, groups = pair_keys.stored(keys, buckets)
            blocks = begins[::FEW]
            save(
                triple_folder, bucket, keys=low, groups=np.searchsorted(group, np.arange(groups + 1)), words=followers, counts=_small(counts),
                blocks=blocks, begins=_small(begins - np.repeat(blocks, FEW)[: len(begins)]),
                many=np.stack([many, *map(add, (counts, counts == 1, counts == 2, counts > 2))]),
                about=np.append([len(keys), len(counts)], _frequent(counts)),
            )
            yield _share(*distinct(pair_keys.of(np.repeat(pair_keys.words(keys)[1], sizes), followers)), buckets)

    def keep_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = []
        for bucket, keys, counts in _gather(batches):
            at = np.full(len(keys), -1)
            # Triples were stored by the step before; nearly all pairs begin one, and their keys stand there.
            if os.path.exists(f"{triple_folder}/about-{bucket}.npy"):
                beginning = Triples(triple_folder, [0] * buckets, pair_keys)
                at = beginning.places(bucket, keys, buckets)
                befores = np.zeros(len(beginning.part("keys", bucket)), np.int64)
                befores[at[at >= 0]] = counts[at >= 0]
                save(before_folder, bucket, counts=_small(befores))
            rest = at < 0
            save(pair_folder, bucket, keys=keys[rest], counts=_small(counts[rest]), about=np.append([rest.sum(), len(keys)], _frequent(counts)))
            gathered.append((*pair_keys.words(keys), counts))
        if not gathered:
            return
        before, word, counts = (np.concatenate(x) for x in zip(*gathered, strict=True))
        numbers, place = distinct_with_places(np.concatenate([before, word]).astype(np.int64))
        before, word = place[: len(before)], place[len(before) :]
        add = lambda at, weights=None: np.bincount(at, weights, len(numbers)).astype(np.uint64)
        table = [numbers, add(word), add(before, counts), *(add(before, x) for x in (counts == 1, counts == 2, counts > 2))]
        bounds = np.append(np.searchsorted(numbers, words.first[:-1]), len(numbers))
        some = np.flatnonzero(np.diff(bounds) > 0)
        cut = lambda x, rising=False: pa.array([_packed(x[bounds[b] : bounds[b + 1]], rising) for b in some], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(some, pa.int32()), cut(numbers, rising=True), *map(cut, table[1:])], ["bucket", "numbers", *STATISTICS])

    columns = ", ".join(f"{name} binary" for name in ("numbers", *STATISTICS))
    pair_counts = _count_triples(texts, words, pair_keys, buckets).repartition(buckets, "bucket").mapInArrow(keep_triples, COUNTS)
    shares = pair_counts.repartition(buckets, "bucket").mapInArrow(keep_pairs, f"bucket int, {columns}")

    def keep_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[int, np.ndarray] = {}
        for batch in batches:
            for bucket, numbers, *table in zip(*(batch[c].to_pylist() for c in ("bucket", "numbers", *STATISTICS)), strict=True):
                if bucket not in tables:
                    tables[bucket] = np.zeros((len(STATISTICS), words.first[bucket + 1] - words.first[bucket]), np.uint64)
                at = _unpacked(numbers, np.int64, rising=True) - words.first[bucket]
                for own, values in zip(tables[bucket], table, strict=True):
                    own[at] += _unpacked(values, np.uint64)
        for bucket, table in tables.items():
            save(word_folder, bucket, **{name: _small(x) for name, x in zip(STATISTICS, table, strict=True)})
            frequent = np.bincount(np.minimum(table[0], 5).astype(np.int64), minlength=6)[1:].tolist()
            yield pa.RecordBatch.from_pydict({"frequent": pa.array([frequent], pa.list_(pa.int64()))})

    of_words = shares.repartition(buckets, "bucket").mapInArrow(keep_statistics, "frequent array<long>").collect()
    pair_sizes, kinds, pair_discounts = _about(pair_folder, buckets)
    triple_sizes, _, triple_discounts = _about(triple_folder, buckets)
    word_kinds = np.sum([r.frequent for r in of_words] or [[0] * 5], axis=0)
    word_discounts = _discounts(*word_kinds[:4])
    taken = word_discounts[1] * word_kinds[0] + word_discounts[2] * word_kinds[1] + word_discounts[3] * word_kinds[2:].sum()
    triples = Triples(triple_folder, triple_sizes, pair_keys)
    for bucket, size in enumerate(triple_sizes):
        if size and not os.path.exists(f"{before_folder}/counts-{bucket}.npy"):  # its few pairs stand at a text's start only
            save(before_folder, bucket, counts=_small(np.zeros(size)))
    pairs, befores = Counts(pair_folder, pair_sizes), Counts(before_folder, triple_sizes)
    return LanguageModel(words, pairs, befores, triples, tokens, triple_discounts, pair_discounts, word_discounts, kinds, taken / kinds if kinds else 1.0)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """One row for each row of ``documents`` (doc_id, text; null: empty) with its log10 probabilities."""
    columns = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(part.first, len(part))} | model.score(part))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, " + ", ".join(f"{name} {kind}" for name, kind in columns.items())
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a model of nine tenths of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = train(documents.where(fold(F.col("doc_id"), 10) != 0))
    return score_texts(documents, model).select(
        "doc_id", (fold(F.col("doc_id"), 10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
