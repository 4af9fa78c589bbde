"""Runs of repeated words against a plain search of every period, on small sequences that each test builds."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from faultline.llm import periodic_runs


def every_run(words, least):
    """(start, end, period) of all runs, trying every period at every place."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(least, 2 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted(((s, e, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def _sequences():
    random = np.random.default_rng(3)
    yield from (random.integers(0, k, n) for k in (1, 2, 3, 5) for n in (0, 1, 2, 3, 7, 12, 13, 64, 65, 150))
    for _ in range(60):
        pieces = [np.tile(random.integers(0, 4, random.integers(1, 23)), random.integers(1, 6)) for _ in range(5)]
        yield np.concatenate(pieces)[: random.integers(20, 260)]
    thue, fibonacci = [0], ([0], [0, 1])
    while len(thue) < 300:
        thue += [1 - x for x in thue]
    while len(fibonacci[1]) < 300:
        fibonacci = (fibonacci[1], fibonacci[1] + fibonacci[0])
    yield np.array(thue)
    yield np.array(fibonacci[1])


@pytest.mark.parametrize(("least", "piece"), [(2, 1), (2, 1000), (12, 7)])
def test_runs_equal_a_search_of_every_period(least, piece):
    for codes in _sequences():
        catchers = periodic_runs.Catchers()
        for at in range(0, len(codes), piece):
            catchers.append(codes[at : at + piece])
        assert [tuple(r) for r in catchers.runs(least).tolist()] == every_run(codes.tolist(), least)


def test_long_periodic_sequences_take_no_quadratic_time():
    one = periodic_runs.Catchers()
    one.append(np.zeros(1_000_000, np.int64))
    assert one.runs().tolist() == [[0, 1_000_000, 1]]


def _collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < e for s, e, p in runs))


def test_texts_keep_their_columns_and_get_runs_and_a_collapsed_text(spark):
    random = np.random.default_rng(8)
    texts = [None, "", " \n", "one", "a b " * 9, "A a " * 3 + "a A " * 3, "x\ty\nz  " * 5, "é " * 30_000]
    texts += [" ".join(random.choice(["aa", "b", "Ü"], n)) for n in random.integers(5, 90, 60)] + ["a b " * 9]
    rows = [(i, text, "mine") for i, text in enumerate(texts)] + [(None, "q " * 12, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    documents = documents.withColumn("period", documents["doc_id"]).repartition(3)
    found = periodic_runs.periodic_runs(documents)
    assert found.columns == ["doc_id", "text", "period", "runs", "collapsed"]
    expected = {}
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, len(words), 1)] if len(words) > 1000 else every_run(words, 12)
        expected[doc_id] = ([(s, e - s, p) for s, e, p in runs], words[0] if len(words) > 1000 else _collapsed(words, runs))
    result = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in found.collect()}
    assert result == expected
    for row in periodic_runs.run_report(documents).collect():
        runs, collapsed = expected[row["doc_id"]]
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *longest)
        assert row["exponent_milli"] == (1000 * longest[1] // longest[2] if runs else None)
        assert row["runs_sha256"] == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(collapsed.encode()).hexdigest()
    assert periodic_runs.run_report(documents.limit(0)).count() == 0
