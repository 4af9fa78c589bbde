"""Operators on texts against brute force and exact round trips, on small rows that each test builds."""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.llm import decontamination, language_model, licenses, ngram_join, packing, quality, secrets

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts() -> list[str | None]:
    """Random prose with near copies, and odd texts: null, empty, white space, one word, non-ASCII, very long."""
    random = np.random.default_rng(4)
    vocabulary = ["ab", "Cd", "é", "Ünter", "x9", "the", "of", "und", "12", "λ"] + [f"w{i}" for i in range(300)]
    prose = [" ".join(random.choice(vocabulary, n)) for n in random.integers(12, 90, 40)]
    near = []
    for text in prose[:15]:
        words = text.split(" ")
        for changed in (1, 2, 4):
            copy = list(words)
            for at in random.integers(0, len(words), changed):
                copy[at] = "new"
            near.append(" ".join(copy))
    return [None, "", " \t\n", "one", "one", "ONE two", "one two", "λ" * 50, " ".join(random.choice(vocabulary, 30_000)), *prose, *near, *prose[:5]]


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    return [(3 * i + 1, text) for i, text in enumerate(_texts())] + [(1, None), (4, "")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    # The extra column bears a name that the operators use themselves.
    return spark.createDataFrame([(i, text, "kept") for i, text in rows], "doc_id long, text string, node string").repartition(3)


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_similar_documents_equal_all_pairs(documents, rows, words, percent):
    sets = []
    for _, text in rows:
        found = SPACED.findall((text or "").translate(LOWER))
        runs = {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}
        sets.append(runs or ({tuple(found)} if found else set()))
    root = list(range(len(rows)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if one and other and 100 * len(one & other) >= percent * len(one | other):
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    smallest = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in root}
    expected = Counter((rows[i][0], len(sets[i]), smallest[root[i]]) for i in range(len(rows)))
    assert Counter(map(tuple, ngram_join.similar_documents(documents, words, percent).collect())) == expected


def test_large_groups_are_cut_into_tiles(documents, monkeypatch):
    whole = sorted(map(tuple, ngram_join.similar_documents(documents).collect()))
    monkeypatch.setattr(ngram_join, "TILE", 2)
    assert sorted(map(tuple, ngram_join.similar_documents(documents).collect())) == whole


def test_pairs_whose_short_hash_sums_agree_keep_their_links(spark):
    # The upper 40 bits of the members' hashes add up to the same number for the texts of each couple.
    texts = []
    for number in (5015, 1068004, 61719, 3156677, 867679, 1487695):
        words = [f"{letter}{number}" for letter in "abcde"]
        texts += [" ".join(words[:4]), " ".join(words)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in ngram_join.similar_documents(documents, words=1, percent=80).collect()}
    assert groups == {i: i - i % 2 for i in range(len(texts))}


def test_one_of_each_keeps_columns_and_unlinked_rows(documents):
    names = ("kept_id", "own_id", "_text_code", "document", "text_code", "component")
    documents = documents.withColumns({name: F.lit(name) for name in names})
    kept = ngram_join.one_of_each(documents)
    assert kept.columns == documents.columns
    groups = {r.component_id for r in ngram_join.similar_documents(documents).collect()}
    assert {r.doc_id for r in kept.collect()} == groups


def test_one_of_each_keeps_different_texts_that_share_a_doc_id(spark):
    one, other, third = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "abc")
    near = other + " more"
    rows = [(5, one), (5, other), (3, near), (7, third), (7, None), (7, third.upper()), (7, None), (None, one)]
    kept = ngram_join.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, (r.text or "").lower()) for r in kept) == Counter([(5, one), (3, near), (7, third), (7, ""), (None, one)])


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 300])
def test_contamination_equals_every_window(spark, documents, rows, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    prose = [text for _, text in rows[9:49]]
    items = [(i, " ".join(text.split(" ")[3:17])) for i, text in enumerate(prose[:8])]
    items += [(100, items[0][1]), (101, None), (102, ""), (103, "x9 the"), (104, prose[9].upper() + " unseen")]
    expected = Counter()
    for doc_id, text in rows:
        words, hit, found = LETTERS.findall((text or "").translate(LOWER)), set(), set()
        for item_id, item in items:
            own = LETTERS.findall((item or "").translate(LOWER))
            size = min(10, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    found.add(str(item_id))
        expected[doc_id, len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result = decontamination.contamination(documents, benchmark).drop("matches").collect()
    assert Counter(map(tuple, result)) == expected
    clean = decontamination.decontaminate(documents, benchmark)
    assert clean.columns == documents.columns
    assert clean.count() == sum(n for row, n in expected.items() if not row[-1])


def test_packing_keeps_every_token(documents, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    # Special tokens, and capitals followed by a combining mark, which compose with the small letter only.
    special = [(900, "a <|endoftext|> b"), (901, "<|ENDOFTEXT|>"), (902, "J\u030cab j\u030cab J\u030cAB"), (903, "J\u030cab <| j\u030cab")]
    more = documents.sparkSession.createDataFrame([(*row, "") for row in special], documents.schema)
    packed = packing.pack_documents(documents.unionByName(more), length=256).collect()
    tokenizer, expected = packing._tokenizer(path), Counter()
    for doc_id, text in [*rows, *special]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], np.uint32)
        for at in range(0, len(ids), 256):
            expected[doc_id, at // 256, at, len(ids[at : at + 256]), zlib.crc32(ids[at : at + 256].tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in packed) == expected
    sequences: dict[int, list] = {}
    for row in packed:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert len(sequences) <= 1 + 1.03 * sum(r.length for r in packed) / 256


def test_plan_uses_every_piece_once():
    lengths = np.random.default_rng(1).integers(1, 1_001, 5_000)
    histogram = np.bincount(lengths, minlength=1_001)
    plan = packing.plan_packing(histogram)
    used = np.zeros(1_001, np.int64)
    for pattern, count in plan:
        assert sum(pattern) <= 1_000
        np.add.at(used, list(pattern), count)
    assert (used == histogram).all()
    assert packing.plan_packing(np.zeros(11, np.int64)) == []


def test_scores_equal_plain_counts(spark):
    texts = ["a b a c", "b a b a", "c C c", "", None, "a b"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = language_model.train(documents)
    tokens = [[*(text or "").lower().split(), None] for text in texts]
    counts = Counter(t for own in tokens for t in own)
    asked = spark.createDataFrame([(0, "a b a b"), (1, "zz a"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in language_model.score_texts(asked, model).collect()}
    chance = lambda token: np.log10((counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
    assert rows[0].base_score == pytest.approx(sum(map(chance, ["a", "b", "a", "b", None])))
    assert (rows[1].n_tokens, rows[1].n_known, rows[2].n_tokens) == (3, 2, 1)

    triples = Counter(triple for own in tokens for triple in zip([None, None, *own], [None, *own], own))
    pairs = Counter((before, word) for _, before, word in triples)
    words = Counter(word for _, word in pairs)
    spread = sum(model.word_discounts[min(n, 3)] for n in words.values()) / len(pairs) / (len(counts) + 1)

    def after(seen: dict, taken: np.ndarray, word: str | None, shorter: float) -> float:
        """The chance of a word, from plain counts of what follows and the chance in a shorter context."""
        if not seen:
            return shorter
        own = max(seen.get(word, 0) - taken[min(seen.get(word, 0), 3)], 0)
        return (own + sum(taken[min(n, 3)] for n in seen.values()) * shorter) / sum(seen.values())

    def likely(first: str | None, second: str | None, word: str | None) -> float:
        alone = max(words[word] - model.word_discounts[min(words[word], 3)], 0) / len(pairs) + spread
        after_one = after({w: n for (v, w), n in pairs.items() if v == second}, model.pair_discounts, word, alone)
        return after({w: n for (u, v, w), n in triples.items() if (u, v) == (first, second)}, model.triple_discounts, word, after_one)

    for first in [*counts, "zz"]:
        for second in [*counts, "zz"]:
            assert sum(likely(first, second, word) for word in [*counts, "zz"]) == pytest.approx(1)
    for doc_id, own in enumerate((["a", "b", "a", "b", None], ["zz", "a", None], [None])):
        assert rows[doc_id].score == pytest.approx(sum(np.log10(likely(*t)) for t in zip([None, None, *own], [None, *own], own)))


def test_scores_of_odd_tables(spark):
    columns = "doc_id long, text string, counts string, words long"
    rows = [(1, "a b " * 200_000, None, 1), (1, "a b", "x", None), (1, "a b", "x", None), (None, None, None, None)]
    documents = spark.createDataFrame(rows, columns)
    found = language_model.score_texts(documents, language_model.train(documents)).collect()
    assert sorted(r.n_tokens for r in found) == [1, 3, 3, 400_001]
    assert len({r.score for r in found if r.n_tokens == 3}) == 1
    none = language_model.train(documents.limit(0))
    assert language_model.score_texts(documents.limit(0), none).count() == 0
    assert all(r.n_known == 0 and np.isfinite(r.score) for r in language_model.score_texts(documents, none).collect())


def test_secrets_keep_pattern_spans_and_hide_them(spark):
    # Made-up credentials for this test.
    text = 'é password = "hunter22" key AKIA' + "Q" * 16 + " and " + "0a" * 12 + " token: abc"
    documents = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    rows = {r.doc_id: r for r in secrets.find_secrets(documents, None).collect()}
    spans = [tuple(s.split(":")) for s in rows[1].spans.split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in spans] == [
        ("assign", 'password = "hunter22'), ("access", "AKIA" + "Q" * 16), ("hex", "0a" * 12),
    ]
    assert rows[1].base_sha256 == hashlib.sha256(rows[1].spans.encode()).hexdigest()
    assert rows[2].spans == rows[3].spans == ""
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(documents, None).collect()}
    assert clean == {1: 'é <secret>" key <secret> and <secret> token: abc', 2: None, 3: ""}


class _MixedRuns:
    """Takes for a secret what holds the made-up key of a test."""

    threshold = 0.5

    def probabilities(self, contexts: list[str]) -> np.ndarray:
        return np.array([float("Xq7/Zp2Lw9vRt4" in context[secrets.BEFORE : -secrets.AFTER]) for context in contexts])


def test_secrets_are_found_beside_known_ones_and_late_in_long_runs():
    # Made-up credentials for this test.
    key, access = "Xq7/Zp2Lw9vRt4Kd8sMn3", "AKIA" + "Q" * 16
    margin = " " * secrets.BEFORE
    beside = f"{margin}{access}/{key}{margin}"
    late = margin + "some/long/path/" * 40 + key + "/more/of/it" * 30 + margin
    for text in (beside, late):
        spans = secrets.text_spans([text], _MixedRuns())[0]
        assert key not in secrets.redact(text, spans)
    assert secrets.redact(beside, secrets.text_spans([beside], _MixedRuns())[0]).split() == ["<secret><secret>"]


def test_secrets_take_linear_time_and_leave_ordinary_runs(spark):
    # Made-up checksums, rules and identifiers for this test.
    sums = "\n".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(60_000))
    known = secrets.pattern_spans(sums)
    began = time.perf_counter()
    assert len(known) == 60_000 and not secrets.other_candidates(sums, known)
    assert time.perf_counter() - began < 5
    model = secrets.learn_secrets(spark.createDataFrame([("a plain text",)], "text string"))
    random = np.random.default_rng(5)
    plain = ["=" * 20, "-" * 60, "_" * 33, *(str(uuid.UUID(bytes=random.bytes(16))) for _ in range(50)), "2024/05/17/report-of-the-year"]
    texts = [f"Here is {own} in a text." for own in plain]
    found = sum(bool(spans) for spans in secrets.text_spans(texts, model))
    assert found <= 3
    keys = ["".join(random.choice(list(secrets._LETTERS), 40)) for _ in range(50)]
    assert sum(bool(spans) for spans in secrets.text_spans([f"Here is {own} in a text." for own in keys], model)) >= 45


def test_secrets_are_learned_however_rare_they_are(spark):
    # Made-up credentials for this test.
    key = "Xq7/Zp2Lw9vRt4Kd8sMn3Bf6Hj1Gc5Ty0Ua"
    plain = "see docs/general/history/index and the release-notes-of-version-two page"
    rows = [(i, f"{plain} {i}") for i in range(50)] + [(50, f"{plain} then {key} there")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secrets.find_secrets(documents, secrets.learn_secrets(documents)).collect()}
    start = rows[50][1].index(key)
    assert f"learned:{start}:{start + len(key)}" in found[50].split(",")
    assert not any(found[i] for i in range(50))


def test_licenses_are_found_when_reflowed_or_altered(spark):
    notice = "Redistribution and use, in source and binary forms with or\nwithout any modification are permitted provided that the following conditions are met"
    documents = spark.createDataFrame([(1, f"é text. {notice}!"), (2, "Released under the MIT License."), (3, "under the tree"), (4, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in licenses.find_licenses(documents).collect()}
    assert {i: r.license for i, r in rows.items()} == {1: "BSD", 2: "MIT"}
    assert (rows[1].start, rows[1].end) == (8, 8 + len(notice))


def test_license_texts_headers_and_altered_lines_are_told_apart(spark):
    wordings = [(name, text) for name, texts in licenses.NOTICES.items() for text in texts]
    wordings += [("MIT", "Released under an MIT License"), ("MIT", "Released now under the plain MIT open License")]
    rows = [(i, f"some words before {text} and some after {i}") for i, (_, text) in enumerate(wordings)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(wordings)]


def test_quality_is_learned_and_applies_to_odd_texts(spark):
    random = np.random.default_rng(2)
    texts = ["".join(random.choice(list("abcdefgh "), 300)) for _ in range(200)]
    texts = [t if i % 2 else re.sub(" ", "### ", t) for i, t in enumerate(texts)]
    documents = spark.createDataFrame([*enumerate(texts), (500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(documents, quality.learn_quality(documents, labels)).collect()}
    assert np.mean([(scores[i] > 0.5) == i % 2 for i in range(150, 200)]) >= 0.95
    assert 0 <= scores[500] <= 1 and 0 <= scores[501] <= 1


def test_quality_is_learned_from_the_end_of_long_texts(spark):
    random = np.random.default_rng(6)
    texts = ["".join(random.choice(list("abcdefgh "), 9_500)) for _ in range(60)]
    texts = [t if i % 2 else t[:8_200] + t[8_200:].replace(" ", "### ") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(documents, quality.learn_quality(documents, labels)).collect()}
    assert np.mean([(scores[i] > 0.5) == i % 2 for i in range(40, 60)]) >= 0.9


def test_counts_are_packed_small_and_come_back_whole():
    made = np.random.default_rng(1)
    keys, words = np.sort(made.integers(0, 1 << 58, 20_000, np.uint64)), made.integers(0, 1 << 17, 30_000, np.uint32)
    for values, rising, share in ((keys, True, 0.8), (words, False, 0.6), (keys[:1], True, 3)):
        packed = language_model._packed(values, rising)
        assert len(packed) < share * values.nbytes
        assert (language_model._unpacked(packed, values.dtype.type, rising) == values).all()


@pytest.mark.parametrize("words", [0, 1, 2, 1000, 70_000, 5_000_000, (1 << 32) - 1])
def test_pair_keys_give_their_words_back(words):
    keys = language_model.PairKeys(words.bit_length() or 1)
    unknown = (1 << keys.bits) - 1
    before, word = np.random.default_rng(3).integers(-1, max(words, 1), (2, 1000))
    made = keys.of(before, word)
    assert len(np.unique(made)) == len({*zip(before.tolist(), word.tolist(), strict=True)})
    for given, back in zip((before, word), keys.words(made), strict=True):
        assert (np.where(given < 0, unknown, given) == back.astype(np.int64)).all()


def test_small_counts_keep_large_ones():
    values = np.array([0, 1, 254, 255, 256, 1 << 40, 7])
    assert (language_model._taken(language_model._small(values), np.array([5, 0, 3, 2, 4, 6, 1])) == values[[5, 0, 3, 2, 4, 6, 1]]).all()


def test_stored_counts_take_few_bytes_a_triple(spark):
    # Made-up texts in which nearly every triple is new.
    numbers = np.random.default_rng(1).integers(0, 5000, (30, 20_000))
    model = language_model.train(spark.createDataFrame([(" ".join(map(str, row)),) for row in numbers.tolist()], "text string"))
    folders = {table.folder for table in vars(model).values() if hasattr(table, "folder")}
    stored = sum(os.path.getsize(os.path.join(folder, name)) for folder in folders for name in os.listdir(folder))
    assert stored < 16 * numbers.size
