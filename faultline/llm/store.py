"""Sorted hash arrays in the shared folder, which tasks write and workers map into memory.

Keys are spread over buckets, a power of two of them, by their highest bits. Each bucket is a few ``.npy`` files, written by one
task under another name first, so a task that runs again leaves the same files.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

import numpy as np
from pyspark.sql import SparkSession

from faultline.session import scratch_dir

BUCKETS = 256


def mapped_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder below the shared one, as a path that every executor can open.

    Mapping files into memory needs a file system: the shared folder must be mounted on the
    executors (a ``file:`` address or plain path).
    """
    address = urlparse(scratch_dir(spark, purpose))
    if address.scheme not in ("", "file"):
        raise ValueError(f"spark.checkpoint.dir must be a mounted folder to be mapped, not {address.scheme}:")
    os.makedirs(address.path, exist_ok=True)
    return address.path


def bucket_of(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(56)).astype(np.int64)


def by_bucket(keys: np.ndarray, buckets: int = BUCKETS) -> np.ndarray:
    """Where each bucket begins in sorted keys, and the end."""
    return np.append(np.searchsorted(keys, np.arange(buckets, dtype=np.uint64) << np.uint64(65 - buckets.bit_length())), len(keys))


def save(folder: str, bucket: int, **arrays: np.ndarray) -> None:
    for name, values in arrays.items():
        path = os.path.join(folder, f"{name}-{bucket}.npy")
        draft = f"{path}.{os.getpid()}.{np.random.default_rng().integers(1 << 60)}"
        with open(draft, "wb") as file:
            np.save(file, values)
        os.replace(draft, path)


class Mapped:
    """Arrays of all buckets of a folder; files are opened when they are first read."""

    def __init__(self, folder: str, sizes: list[int]):
        self.folder = folder
        self.first = np.concatenate([[0], np.cumsum(sizes)])  # the first key's number in each bucket
        self._open: dict[tuple[str, int], np.ndarray] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def part(self, name: str, bucket: int) -> np.ndarray:
        if (name, bucket) not in self._open:
            self._open[name, bucket] = np.load(os.path.join(self.folder, f"{name}-{bucket}.npy"), mmap_mode="r")
        return self._open[name, bucket]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each of the sorted keys; -1 where there is none."""
        numbers = np.full(len(keys), -1)
        bounds = by_bucket(keys, len(self.first) - 1)
        for bucket in np.flatnonzero((np.diff(bounds) > 0) & (np.diff(self.first) > 0)):
            asked, have = keys[bounds[bucket] : bounds[bucket + 1]], self.part("keys", bucket)
            at = np.minimum(np.searchsorted(have, asked), len(have) - 1)
            numbers[bounds[bucket] : bounds[bucket + 1]] = np.where(have[at] == asked, at + self.first[bucket], -1)
        return numbers

    def take(self, name: str, numbers: np.ndarray) -> np.ndarray:
        """Integer values of sorted numbers; 0 for -1."""
        out = np.zeros(len(numbers), np.int64)  # buckets may keep theirs in fewer bytes
        bounds = np.append(np.searchsorted(numbers, self.first[:-1]), len(numbers))
        for bucket in np.flatnonzero(np.diff(bounds) > 0):
            own = slice(bounds[bucket], bounds[bucket + 1])
            out[own] = self.part(name, bucket)[numbers[own] - self.first[bucket]]
        return out
