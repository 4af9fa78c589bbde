"""Writes tables with very many small partition folders.

A fact with a folder for every sensor has about as many files as sensors, most with a few rows. Spark's writer
spends tens of milliseconds on each such file; Arrow, called in Spark's tasks, under one.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
# Characters that partition folders hold as %XX.
ESCAPED = re.compile(r"[\x00-\x1f\"#%'*/:=?\\\x7f{\[\]^]")


def _place(address: str) -> tuple[fs.FileSystem, str]:
    if address.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + address.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(address)


def folder(column: str, value: str | None) -> str:
    return f"{column}=" + (NULL_FOLDER if value is None else ESCAPED.sub(lambda found: f"%{ord(found[0]):02X}", value))


def write_folders(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write Parquet files below the new folder ``path``, laid out as by ``partitionBy``.

    Unlike Spark's, the files also hold the partition columns, so they can be read without the folders' names.
    Rows must be sorted by the partition columns within Spark's partitions. A task that runs again replaces its
    files; a file is complete before it gets its name.
    """
    names, texts = list(partition_by), [f"_folder_{name}" for name in partition_by]
    place, top = _place(path)
    place.create_dir(top)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            start, rows = 0, batch.drop_columns(texts)
            for key, own in groupby(zip(*(batch[text].to_pylist() for text in texts))):
                length = sum(1 for _ in own)
                yield key, rows.slice(start, length)
                start += length

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, top = _place(path)
        name, draft, files = f"part-{TaskContext.get().partitionId():05d}.parquet", f"_{uuid.uuid4().hex}", 0
        for key, own in groupby(stretches(batches), lambda stretch: stretch[0]):
            inside = "/".join([top, *map(folder, names, key)])
            place.create_dir(inside)
            _, first = next(own)
            with place.open_output_stream(f"{inside}/{draft}") as file, pq.ParquetWriter(file, first.schema) as writer:
                writer.write_batch(first)
                for _, more in own:
                    writer.write_batch(more)
            place.move(f"{inside}/{draft}", f"{inside}/{name}")
            files += 1
        yield pa.record_batch({"files": pa.array([files], pa.int64())})

    named = df.withColumns({text: F.col(name).cast("string") for text, name in zip(texts, names)})
    named.mapInArrow(write, "files BIGINT").agg(F.sum("files")).collect()
