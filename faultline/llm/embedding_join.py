"""Link vectors by cosine, without loss, through a subspace pigeonhole join.

Unit vectors are rotated and split into low-dimensional blocks. If two are within a squared distance,
then in at least one block they are within that block's proportional share of it. So each block is
range-joined on its own: a vector enters the grid cell that it lies in, and as a guest every cell
within reach. The union of the candidates is then verified exactly in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.components import connected_components
from faultline.llm.ngram_join import SALTS, Groups
from faultline.session import checkpoint_root

BLOCKS = 8
#: Coordinates of a block that make its grid, and a cell's width in ranges.
GRID, WIDTH = 3, 4
#: Vectors of a cell that one task compares with as many others at a time.
TILE = 4_096
#: Room for rounding in what rules a candidate out.
ROUNDING = 1e-9

HOME, GUEST = 1, 2


def rotation(size: int) -> np.ndarray:
    """An orthogonal matrix that depends on the size alone."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _blocks(size: int, cosine: float) -> tuple[list[np.ndarray], np.ndarray]:
    """The coordinates of each block, and its share of the squared distance."""
    blocks = np.array_split(np.arange(size), min(BLOCKS, size))
    return blocks, (2 - 2 * cosine) * np.array([len(b) for b in blocks]) / size + ROUNDING


def _rotated(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation(vectors.shape[1])


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(-1, size)


def _cells(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """The cells that each vector enters, at home or as a guest."""
    for batch in batches:
        sizes = np.array(batch["size"])
        for size in np.unique(sizes):
            own = batch.filter(pa.array(sizes == size))
            turned, nodes = _rotated(_vectors(own["vector"], size)), np.array(own["node"])
            for k, (block, share) in enumerate(zip(*_blocks(size, cosine), strict=True)):
                reach = np.sqrt(share)
                at = turned[:, block[:GRID]] / (WIDTH * reach)
                home, part = np.floor(at), at - np.floor(at)
                side = np.where(part < 1 / WIDTH, -1, np.where(part > 1 - 1 / WIDTH, 1, 0))
                for step in product((0, 1), repeat=at.shape[1]):
                    enters = np.flatnonzero((side[:, np.array(step, bool)] != 0).all(axis=1))
                    cells = (home + side * np.array(step))[enters].astype(np.int64)
                    yield pa.RecordBatch.from_pydict({
                        "node": nodes[enters], "group": own["group"].take(pa.array(enters)),
                        "block": pa.array(np.full(len(enters), k), pa.int32()),
                        "cell": pa.array([str(c) for c in cells.tolist()], pa.string()),
                        "role": pa.array(np.full(len(enters), GUEST if any(step) else HOME | GUEST), pa.int32()),
                    })


def _compare(nodes: np.ndarray, roles: np.ndarray, weights: np.ndarray, vectors: np.ndarray, block: int, cosine: float) -> list[tuple]:
    """(node, weight of its links, None) for nodes at home, and (a, b) of links that connect all linked ones."""
    blocks, shares = _blocks(vectors.shape[1], cosine)
    turned, lengths = _rotated(vectors), np.linalg.norm(vectors, axis=1)
    here, groups = turned[:, blocks[block]], Groups(len(nodes))
    squares = (here**2).sum(axis=1)
    homes, guests = np.flatnonzero(roles & HOME), np.flatnonzero(roles & GUEST)
    found = []
    for at in range(0, len(homes), 512):
        some = homes[at : at + 512]
        near = squares[some, None] + squares[guests] - 2 * here[some] @ here[guests].T <= shares[block]
        a, b = np.nonzero(near)
        linked = np.zeros(len(some), np.int64)
        for k in range(0, len(a), 50_000):
            i, j = some[a[k : k + 50_000]], guests[b[k : k + 50_000]]
            apart = (turned[i] - turned[j]) ** 2
            # A pair counts only in the first block that finds it.
            first = np.ones(len(i), bool)
            for earlier in range(block):
                first &= apart[:, blocks[earlier]].sum(axis=1) > shares[earlier]
            first &= nodes[i] != nodes[j]
            i, j, row = i[first], j[first], a[k : k + 50_000][first]
            true = (vectors[i] * vectors[j]).sum(axis=1) / (lengths[i] * lengths[j]) >= cosine
            i, j = i[true], j[true]
            linked += np.bincount(row[true], weights[j], len(some)).astype(np.int64)
            while len(i):
                open_ = groups.root[i] != groups.root[j]
                i, j = i[open_], j[open_]
                if len(i):
                    groups.unite(i[0], j[0])
        found += [(nodes[some[r]], None, linked[r]) for r in np.flatnonzero(linked)]
    return found + [(nodes[a], nodes[b], 0) for a, b in groups.links]


def similar_vectors(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept), one for each row of ``embeddings`` (vec_id, embedding, label).

    Vectors link when their labels and lengths are equal and their cosine is at least ``cosine``. n_links
    counts the other rows linked directly, component_id is the smallest vec_id that links reach. A null label, and
    a vector that is null, zero, empty or has a null or non-finite component, links with nothing. Equal
    vectors are compared once. Repeated rows link with each other; other columns are not read.
    """
    spark = embeddings.sparkSession
    checkpoint_root(spark)
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists(vector, lambda x: x != 0)
    rows = embeddings.select(
        F.col("vec_id").cast("long"), F.when(sound & F.col("label").isNotNull(), F.xxhash64("label", vector)).alias("node"), "label", vector.alias("vector")
    )
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("weight"), F.min("vec_id").alias("vec_id"), F.first("label").cast("string").alias("group"), F.first("vector").alias("vector")
    ).withColumn("size", F.size("vector")).checkpoint()

    cells = nodes.select("node", "group", "size", "vector").mapInArrow(
        lambda batches: _cells(batches, cosine), "node long, group string, block int, cell string, role int"
    ).join(nodes.select("node", "size"), "node").select("node", "block", "role", F.xxhash64("group", "size", "block", "cell").alias("cell"))
    tiles = F.ceil(F.count("*") / TILE).cast("int").alias("tiles")
    own, other = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"), F.sequence(F.lit(0), F.col("tiles") - 1)
    # One tile is compared with itself; of more, the homes of each with the guests of each.
    as_home = F.transform(other, lambda t: F.struct(own.alias("home"), t.alias("guest"), F.lit(HOME).alias("part")))
    as_guest = F.transform(other, lambda t: F.struct(t.alias("home"), own.alias("guest"), F.lit(GUEST).alias("part")))
    alone = F.array(F.struct(F.lit(0).alias("home"), F.lit(0).alias("guest"), F.lit(HOME | GUEST).alias("part")))
    places = (
        cells.join(cells.groupBy("cell").agg(tiles), "cell")
        .select("node", "block", "role", "cell", F.explode(F.when(F.col("tiles") == 1, alone).otherwise(F.concat(as_home, as_guest))).alias("tile"))
        .select("node", "block", F.col("role").bitwiseAND(F.col("tile.part")).alias("role"), F.xxhash64("cell", "tile.home", "tile.guest").alias("cell"))
        .where("role > 0").join(nodes.select("node", "weight", "vector"), "node")
    )

    def compare(group: pa.Table) -> pa.Table:
        columns = [np.array(group[c]) for c in ("node", "role", "weight")]
        size = len(group["vector"][0])
        vectors = np.asarray(group["vector"].combine_chunks().flatten(), np.float64).reshape(-1, size)
        found = _compare(*columns, vectors, group["block"][0].as_py(), cosine) if len(group) > 1 else []
        return pa.table([pa.array(x, pa.int64()) for x in (zip(*found, strict=True) if found else ([], [], []))], ["a", "b", "links"])

    found = places.groupBy("cell").applyInArrow(compare, "a long, b long, links long").checkpoint()
    linked = found.where("b is null").groupBy("a").agg(F.sum("links").alias("links"))
    joined = connected_components(found.where("b is not null").select("a", "b"))

    named = nodes.select("node", "weight", "vec_id").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    salt = F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)).cast("int").alias("salt")
    named = named.join(names, "component").join(linked, F.col("node") == F.col("a"), "left").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"),
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "node", salt).join(named, ["node", "salt"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate vectors among all embeddings."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
