"""Link documents whose sets of word shingles have at least a given Jaccard similarity, without loss.

1. Equal sets are one node, so copies cost no more than a single text.
2. Of every set, the rarest shingles are its prefix, so long that similar sets share one. Sets of about
   the same size that share a prefix shingle form a block. How common shingles are is counted by their
   hashes' lowest bits; that only orders them, the same way in every set.
3. In each block a signature tree holds the sets' bitmaps: a tree node has the OR of its children's
   bitmaps and their range of sizes. Two trees are walked together, and pairs of tree nodes whose largest
   possible overlap is too small are left out with all that is below them.
4. What remains is joined to clusters of candidates, in which the sets themselves are compared.

Pairs that other links connect already are skipped, so a large group of near copies needs about as
many comparisons as it has members. Large blocks and clusters are cut into pairs of tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.components import connected_components
from faultline.llm.words import NOT_SPACE, Slice, mix, shingle_hashes, slices, split_words
from faultline.session import checkpoint_root

#: Sets that one task compares with as many others at a time.
TILE = 2_048
FANOUT = 8
#: Copies of the small side in joins on keys that a third of all documents may share.
SALTS = 16
#: Counters for how common shingles are, and the parts in which tasks' counters are added up.
COUNTERS = 1 << 20
COUNTER_PARTS = 1 << 10
#: Bits of the filter that texts pass before they are shuffled; 4 MB.
FILTER_BITS = 1 << 25


def document_sets(part: Slice, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, bounds = shingle_hashes(split_words(part, NOT_SPACE), words)
    found = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        own = np.sort(hashes[a:b])
        found.append(own[np.append(True, own[1:] != own[:-1])] if b > a + 1 else own)
    return found


def rarest(own: np.ndarray, common: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` shingles of a sorted set, by how common they are, then by hash."""
    return own[np.argsort(common[(own & np.uint64(len(common) - 1)).astype(np.int64)], kind="stable")[:size]]


def set_code(own: np.ndarray) -> int:
    """A 64-bit hash of a set, as a signed number."""
    return int(mix(np.sum(mix(own), dtype=np.uint64, keepdims=True) + np.uint64(len(own))).view(np.int64)[0])


def bitmap(own: np.ndarray) -> np.ndarray:
    """One bit for each hash, in a power of two of bits that is at least the set's size."""
    bits = max(256, 1 << (len(own) - 1).bit_length())
    flags = np.zeros(bits, bool)
    flags[(own & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(flags)


def _fold(maps: np.ndarray, size: int) -> np.ndarray:
    """Bitmaps for fewer bits, by OR."""
    while maps.shape[1] > size:
        half = maps.shape[1] // 2
        maps = maps[:, :half] | maps[:, half:]
    return maps


class Groups:
    """Which members are connected, and the links that did it."""

    def __init__(self, size: int):
        self.root = np.arange(size)
        self.links: list[tuple[int, int]] = []

    def unite(self, a: int, b: int) -> None:
        old, new = self.root[a], self.root[b]
        if old != new:
            self.root[self.root == old] = new
            self.links.append((int(a), int(b)))


class SignatureTree:
    """OR-combined bitmaps and size ranges over sets in order of size."""

    def __init__(self, maps: np.ndarray, sizes: np.ndarray):
        extra = sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)  # hashes that share a bit
        self.levels = [(maps, sizes, sizes, extra)]
        while len(self.levels[-1][0]) > FANOUT:
            maps, low, high, extra = self.levels[-1]
            at = np.arange(0, len(maps), FANOUT)
            self.levels.append((
                np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(extra, at),
            ))


def _possible(one: tuple, other: tuple, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets below tree nodes a and b can be similar, by sizes and by the largest possible overlap."""
    (maps, low, high, extra), (maps2, low2, high2, extra2) = one, other
    fits = (100 * high[a] >= percent * low2[b]) & (100 * high2[b] >= percent * low[a])
    at = np.flatnonzero(fits)
    for k in range(0, len(at), 16_384):
        i, j = a[at[k : k + 16_384]], b[at[k : k + 16_384]]
        overlap = np.bitwise_count(maps[i] & maps2[j]).sum(axis=1, dtype=np.int64) + np.minimum(extra[i], extra2[j])
        fits[at[k : k + 16_384]] = (100 + percent) * overlap >= percent * (low[i] + low2[j])
    return fits


def walk_together(tree: SignatureTree, other: SignatureTree, percent: int, groups: Groups, first: np.ndarray, second: np.ndarray) -> None:
    """Unite members that may be similar; ``first`` and ``second`` number the trees' sets among the members."""
    top = min(len(tree.levels), len(other.levels)) - 1
    a = np.repeat(np.arange(len(tree.levels[top][0])), len(other.levels[top][0]))
    b = np.tile(np.arange(len(other.levels[top][0])), len(tree.levels[top][0]))
    stack = [(top, a, b)]
    while stack:
        level, a, b = stack.pop()
        if tree is other:
            a, b = a[a <= b], b[a <= b]
        if level == 0:
            apart = groups.root[first[a]] != groups.root[second[b]]
            a, b = a[apart], b[apart]
        if len(a) > 4_096:  # in parts, as the links of one spare the next its work
            stack += [(level, a[k : k + 4_096], b[k : k + 4_096]) for k in range(0, len(a), 4_096)][::-1]
            continue
        kept = _possible(tree.levels[level], other.levels[level], a, b, percent)
        a, b = a[kept], b[kept]
        if level == 0:
            for i, j in zip(first[a], second[b], strict=True):
                groups.unite(i, j)
        elif len(a):
            child = np.arange(FANOUT)
            a = np.repeat(a * FANOUT, FANOUT * FANOUT) + np.tile(np.repeat(child, FANOUT), len(a))
            b = np.repeat(b * FANOUT, FANOUT * FANOUT) + np.tile(np.tile(child, FANOUT), len(b))
            inside = (a < len(tree.levels[level - 1][0])) & (b < len(other.levels[level - 1][0]))
            stack.append((level - 1, a[inside], b[inside]))


def candidate_links(sizes: np.ndarray, maps: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Links that connect all members of a block that may be similar."""
    groups = Groups(len(sizes))
    order = np.lexsort((sizes, [len(m) for m in maps]))
    widths = np.array([len(maps[i]) for i in order])
    trees = []
    for width in np.unique(widths):
        members = order[widths == width]
        own = np.frombuffer(b"".join(maps[i] for i in members), np.uint8).reshape(len(members), width)
        trees.append((members, own, SignatureTree(own, sizes[members])))
        walk_together(trees[-1][2], trees[-1][2], percent, groups, members, members)
        # Similar sets differ in size by less than half, so their bitmaps' widths by one step at most.
        if len(trees) > 1 and 2 * trees[-2][1].shape[1] == width:
            folded = SignatureTree(_fold(own, width // 2), sizes[members])
            walk_together(trees[-2][2], folded, percent, groups, trees[-2][0], members)
    return groups.links


def exact_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets with 100 * intersection >= percent * union that connect all such sets."""
    groups, sizes = Groups(len(sets)), np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, starts = sizes[order], np.concatenate([[0], np.cumsum(sizes[order])])
    places = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1] if len(sets) > 2 else None
    if places is None:
        places = np.searchsorted(np.union1d(*sets), np.concatenate([sets[i] for i in order]))
    mark = np.zeros(int(places.max(initial=0)) + 1, bool)
    for a in range(len(order) - 1):
        end = np.searchsorted(sizes, 100 * sizes[a] // percent, "right")
        others = np.arange(a + 1, end)
        mark[places[starts[a] : starts[a + 1]]] = True
        while len(others := others[groups.root[order[others]] != groups.root[order[a]]]):
            some, others = others[:64], others[64:]
            held = np.concatenate([mark[places[starts[b] : starts[b + 1]]] for b in some])
            common = np.add.reduceat(held.astype(np.int64), np.cumsum(sizes[some]) - sizes[some])
            for b in some[(100 + percent) * common >= percent * (sizes[a] + sizes[some])]:
                groups.unite(order[b], order[a])
        mark[places[starts[a] : starts[a + 1]]] = False
    return groups.links


def _tiles(rows: DataFrame, key: str, members: Column) -> DataFrame:
    """``rows`` (with node) of groups ``key`` of ``members`` rows, once for each pair of tiles to compare."""
    tiles = F.ceil(members / TILE).cast("int")
    own = F.pmod(F.xxhash64("node"), tiles).cast("int")
    return rows.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other")).select(
        *[c for c in rows.columns if c != key], F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")).alias(key)
    )


def _links_in_groups(rows: DataFrame, key: str, compare: Callable[[pa.Table], list[tuple[int, int]]]) -> DataFrame:
    """Links (a, b) of nodes that ``compare`` finds in each group of rows with one ``key``."""

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def found(groups: pa.Table) -> Iterator[pa.RecordBatch]:
            keys = groups[key].to_numpy()
            border = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
            a, b, nodes = [], [], groups["node"].to_numpy()
            for start, end in zip(border[:-1], border[1:], strict=True):
                if end - start > 1:
                    links = compare(groups.slice(start, end - start))
                    a += [nodes[start + i] for i, _ in links]
                    b += [nodes[start + j] for _, j in links]
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

        for batch in batches:  # sorted by key; the last group may go on in the next batch
            if not len(batch):
                continue
            keys = batch[key].to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            if held and held[0][key][0].as_py() != keys[0]:
                yield from found(pa.Table.from_batches(held).combine_chunks())
                held = []
            if last:
                yield from found(pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks())
                held = []
            held.append(batch.slice(last))
        if held:
            yield from found(pa.Table.from_batches(held).combine_chunks())

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(compare_all, "a long, b long").distinct()


def _likely_rows(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` may be in ``wanted``, by a broadcast bitmap of FILTER_BITS hashes.

    This spares a join the shuffle of texts that it would drop. The fuller the bitmap, the more other
    rows pass, so the join must follow.
    """
    code = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1
    bits = wanted.groupBy(F.bitmap_bucket_number(code).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(code)).alias("bits")
    )
    place = F.bitmap_bit_position(code)
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("bucket", F.bitmap_bucket_number(code)).join(F.broadcast(bits), "bucket")
    return found.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*rows.columns)


def _common_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """How common the shingles of each counter are over all texts, in eighths of a power of two."""
    size = COUNTERS // COUNTER_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for part in slices(batch["text"]):
                hashes, _ = shingle_hashes(split_words(part, NOT_SPACE), words)
                counts += np.bincount((hashes & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
        yield pa.record_batch({"part": np.arange(COUNTER_PARTS), "counts": [c.tobytes() for c in counts.reshape(-1, size)]})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                sums[part] = sums.get(part, np.uint64(0)) + np.frombuffer(counts, np.uint32).astype(np.uint64)
        yield pa.record_batch({"part": pa.array(list(sums), pa.int64()), "counts": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    schema = "part long, counts binary"
    counted = texts.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add_up, schema)
    total = np.zeros((COUNTER_PARTS, size))
    for row in counted.collect():
        total[row["part"]] = np.frombuffer(row["counts"], np.uint64)
    return np.minimum(8 * np.log2(total.ravel() + 1), 255).astype(np.uint8)


def _linked_sets(documents: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Each row's doc_id, text_code, size and node (its set), and the component of every node that has links."""
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_code"))
    common = _common_shingles(texts, words)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                sets = document_sets(part, words)
                # A similar set has at least percent of this one's shingles.
                prefixes = [rarest(s, common, len(s) - -(-percent * len(s) // 100) + 1).view(np.int64) for s in sets]
                ends = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(part.first, len(part)),
                    "text_code": batch["text_code"].slice(part.first, len(part)),
                    "node": pa.array([set_code(s) if len(s) else None for s in sets], pa.int64()),
                    "size": pa.array([len(s) for s in sets], pa.int64()),
                    "prefix": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(prefixes), pa.int64())),
                    "bitmap": pa.array([bitmap(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                })

    profiles = texts.mapInArrow(
        profile, "doc_id long, text_code long, node long, size long, prefix array<long>, bitmap binary"
    ).checkpoint()
    nodes = profiles.where("node is not null").groupBy("node").agg(
        F.first("size").alias("size"), F.first("prefix").alias("prefix"), F.first("bitmap").alias("bitmap")
    ).checkpoint()

    # Similar sets lie in the same class of sizes or in neighbouring ones, so each set enters its own and the next.
    # There it meets larger sets only, which share more with it, so fewer of its shingles need to enter.
    size_class = F.floor(F.log("size") / (1.0001 * F.log(F.lit(100 / percent)) + 1e-9))
    enters_next = F.col("size") * (2 * percent) <= (F.col("size") - F.col("place")) * (100 + percent)
    prefix = nodes.select("node", "size", F.posexplode("prefix").alias("place", "shingle")).select(
        "node", (2 * size_class + enters_next.cast("int")).cast("int").alias("entry"), "shingle"
    )
    shared = prefix.join(prefix.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "shingle")
    classes = F.expr("sequence(entry div 2, entry div 2 + entry % 2)")
    in_blocks = shared.select("node", F.explode(classes).alias("class"), "shingle").select(
        "node", F.xxhash64("shingle", "class").alias("block")
    )
    # Two independent 64-bit hashes of each member, added up in halves, which cannot overflow.
    hashes = (F.col("node"), F.xxhash64("node"))
    halves = [half for h in hashes for half in (F.shiftright(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    codes = [f"code{k}" for k in range(len(halves))]
    blocks = in_blocks.groupBy("block").agg(F.count("*").alias("members"), *(F.sum(h).alias(c) for h, c in zip(halves, codes, strict=True)))
    # Near copies share many blocks with the same members; one of these is enough.
    blocks = blocks.where("members > 1").groupBy("members", *codes).agg(F.min("block").alias("block"))
    in_blocks = in_blocks.join(blocks.select("block", "members"), "block").join(nodes.select("node", "size", "bitmap"), "node")
    candidates = _links_in_groups(
        _tiles(in_blocks, "block", F.col("members")).select("block", "node", "size", "bitmap"), "block",
        lambda group: candidate_links(group["size"].to_numpy(), group["bitmap"].to_pylist(), percent),
    )
    clusters = connected_components(candidates).withColumnRenamed("component", "cluster")

    # The sets of clustered nodes, read again from one document of each.
    members = clusters.groupBy("cluster").agg(F.count("*").alias("members"))
    wanted = (
        profiles.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
        .join(clusters, "node").join(members, "cluster").select("doc_id", F.col("node").alias("wanted"), "cluster", "members")
    )

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                own = batch.slice(part.first, len(part))
                sets = document_sets(part, words)
                yield pa.RecordBatch.from_arrays(
                    [own["cluster"], own["members"], pa.array([set_code(s) for s in sets], pa.int64()), own["wanted"],
                     pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["cluster", "members", "node", "wanted", "hashes"],
                )

    sets = (
        _likely_rows(texts.where("text is not null").drop("text_code"), wanted, "doc_id").join(wanted, "doc_id")
        .mapInArrow(read_sets, "cluster long, members long, node long, wanted long, hashes binary")
        .where("node = wanted")  # a doc_id that rows with different texts share
    )
    links = _links_in_groups(
        _tiles(sets, "cluster", F.col("members")).select("cluster", "node", "hashes"), "cluster",
        lambda group: exact_links([np.frombuffer(s, np.uint64) for s in group["hashes"].to_pylist()], percent),
    )
    return profiles.select("doc_id", "text_code", "size", "node"), connected_components(links)


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id), one for each row of ``documents`` (doc_id, text).

    Documents link when 100 * intersection >= percent * union of their sets of shingles of ``words``
    words; percent is over 50. component_id is the smallest doc_id that links reach. A text with fewer
    words is one shingle; one without words, or null, has none and links with nothing. Repeated rows
    stay repeated; other columns are not read. Sets count as equal when their 64-bit hashes are.
    """
    profiles, joined = _linked_sets(documents, words, percent)
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")
    copies = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    group = F.coalesce("component", "node").alias("component")
    rows = profiles.select("doc_id", "size", "node", salt.alias("salt"))
    smallest = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(joined, "node", "left")
    smallest = smallest.select("node", "doc_id", group)
    names = smallest.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = smallest.join(names, "component").select("node", "component_id", copies)
    return rows.join(named, ["node", "salt"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row, the smallest doc_id, of each group of similar documents.

    Rows that share a doc_id but not their group each stay. Texts without words are in no group; of those,
    only rows with the same doc_id and text count as one. Rows with a null doc_id stay.
    """
    profiles, joined = _linked_sets(documents, words, percent)
    named = profiles.where("doc_id is not null").select("node", F.struct("doc_id", "text_code").alias("row"))
    smallest = named.where("node is not null").groupBy("node").agg(F.min("row").alias("row")).join(joined, "node", "left")
    smallest = smallest.groupBy(F.coalesce("component", "node")).agg(F.min("row").alias("row")).select("row")
    kept = smallest.union(named.where("node is null").select("row").distinct())
    kept = kept.select(F.col("row.doc_id").alias("kept_id"), F.col("row.text_code").alias("kept_code"))
    # Whole rows are carried in one column, so that columns of any name may come along.
    coded = documents.where("doc_id is not null").select(
        F.struct("*").alias("document"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_code")
    )
    found = coded.join(kept, (F.col("own_id") == F.col("kept_id")) & (F.col("own_code") == F.col("kept_code")), "left_semi")
    return found.dropDuplicates(["own_id", "own_code"]).select("document.*").unionByName(documents.where("doc_id is null"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents that share nine tenths of their three-word shingles."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=90)
