"""Find secrets in whole texts: by pattern, and by a character network that judges every other candidate.

The network reads a candidate with its surroundings. It learns from labelled findings, the patterns'
own finds against ordinary long words, with generated ones where documents hold few, and against rules,
UUIDs and numbers that are never secret. Its threshold is the highest up to one half that keeps the wanted
recall on findings that it didn't learn from.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.convnet import ByteNetwork
from faultline.llm.words import slices
from faultline.session import checkpoint_root

#: Kinds of secrets that a pattern finds, in order; a number is the shortest length that counts, of the group if there is one.
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "learned")

#: What else may be a secret: long runs without white space or ordinary punctuation.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
SHORTEST = 16
#: Characters around a candidate that are read with it, and how much of a longer run is judged at a time, every STEP characters.
BEFORE, AFTER, LONGEST, STEP = 24, 8, 128, 64

#: Findings of each label to learn from, at most; they are drawn from those of all documents.
SAMPLE = 4_000
#: Where documents hold fewer findings of a label, generated ones are added up to this number.
FEWEST = 400
#: Words of which generated paths and names consist.
ORDINARY = (
    "account archive build cache client common config content current default document download example export file folder "
    "general group history image import index item language library list message network number object option output package "
    "page parser product project public record report request resource result search section server service source static "
    "summary system table template test text update user value version website"
).split()
RECALL = 0.98
#: A candidate that no pattern finds is not taught as plain from this probability on.
ALMOST_SURE = 0.9
PLACEHOLDER = "<secret>"

_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

Span = tuple[int, int, int]  # start, kind, end


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by start and kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _windows(start: int, end: int) -> list[tuple[int, int]]:
    """A range in parts of at most LONGEST characters, each STEP after the one before; the last reaches the end."""
    return [(k, k + LONGEST) for k in range(start, end - LONGEST, STEP)] + [(max(start, end - LONGEST), end)]


def other_candidates(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """What known spans leave of each run, if long enough; runs over LONGEST as windows that overlap and reach their end."""
    found, first = [], 0
    known = sorted((start, end) for start, _, end in known)
    for m in CANDIDATE.finditer(text):
        at, stop = m.span()
        while first < len(known) and known[first][1] <= at:
            first += 1
        pieces, k = [], first
        while k < len(known) and known[k][0] < stop:
            pieces.append((at, known[k][0]))
            at, k = max(at, known[k][1]), k + 1
        for start, end in [*pieces, (at, stop)]:
            if end - start >= SHORTEST:
                found += _windows(start, end)
    return found


def _surroundings(text: str, start: int, end: int) -> tuple[str, str, str]:
    return text[max(0, start - BEFORE) : start], text[start:end], text[end : end + AFTER]


@dataclass
class SecretModel:
    """A network with the line that calibrates its scores, and the least probability to report."""

    network: ByteNetwork
    slope: float
    shift: float
    threshold: float

    def probabilities(self, contexts: list[str]) -> np.ndarray:
        raw = np.concatenate([self.network.probabilities(part) for part in slices(pa.array(contexts, pa.string()))])
        return _calibrated(raw, self.slope, self.shift)


def _calibrated(raw: np.ndarray, slope: float, shift: float) -> np.ndarray:
    raw = np.clip(raw, 1e-9, 1 - 1e-9)
    return 1 / (1 + np.exp(-np.clip(slope * np.log(raw / (1 - raw)) + shift, -30, 30)))


def _labelled(text: str) -> Iterator[tuple[int, tuple[str, str, str]]]:
    """What the patterns find in a text (1) and all other candidates (0), with their surroundings."""
    known = pattern_spans(text)
    for start, kind, end in known:
        if kind == 0:  # the value alone; the word before it is context
            start = ASSIGN.match(text, start).start(1)
        for part in _windows(start, end):
            yield 1, _surroundings(text, *part)
    for part in other_candidates(text, known):
        yield 0, _surroundings(text, *part)


def labelled_findings(documents: DataFrame) -> tuple[list[tuple[str, str, str]], list[tuple[str, str, str]]]:
    """Up to SAMPLE different secrets and as many other candidates, drawn by hash from all of ``documents``."""
    checkpoint_root(documents.sparkSession)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[set, set] = (set(), set())
        most = [1 << 32, 1 << 32]

        def least(label: int) -> list:
            return sorted(held[label])[:SAMPLE]

        for batch in batches:
            for text in batch["text"]:
                for label, finding in _labelled(text.as_py()):
                    code = zlib.crc32("\0".join(finding).encode())
                    if code <= most[label]:
                        held[label].add((code, *finding))
                        if len(held[label]) >= 2 * SAMPLE:
                            kept = least(label)
                            held[label].clear()
                            held[label].update(kept)
                            most[label] = kept[-1][0]
        for label in (0, 1):
            rows = least(label)
            columns = [list(c) for c in zip(*rows, strict=True)] if rows else [[]] * 4
            kinds = (pa.int64(), pa.string(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(rows), pa.int32()), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["label", "code", "before", "own", "after"],
            )

    drawn = documents.where("text is not null").select("text").mapInArrow(
        draw, "label int, code long, before string, own string, after string"
    ).distinct().checkpoint()
    parts = ("before", "own", "after")
    secret, plain = (
        [tuple(r) for r in drawn.where(F.col("label") == label).orderBy("code", *parts).limit(SAMPLE).select(*parts).collect()]
        for label in (1, 0)
    )
    return secret, plain


def _generated(random: np.random.Generator, count: int, secret: bool) -> list[tuple[str, str, str]]:
    """Random keys of usual alphabets and lengths, or paths and names of ordinary words."""
    found = []
    for _ in range(count):
        if secret:
            letters = ("0123456789abcdef", _LETTERS[:62], _LETTERS)[random.integers(3)]
            own = "".join(random.choice(list(letters), random.integers(20, 65)))
        else:
            own = str(random.choice(list("/_-"))).join(random.choice(ORDINARY, random.integers(3, 9)))[:LONGEST]
        found.append((" ", own, " "))
    return found


def _never_secret(random: np.random.Generator, count: int) -> list[tuple[str, str, str]]:
    """Lines drawn with one character, UUIDs and long numbers, as ordinary texts hold them."""
    found = []
    for k in range(count):
        line = str(random.choice(list("=_-+/"))) * int(random.integers(16, LONGEST))
        digits = random.bytes(16).hex()
        name = "-".join((digits[:8], digits[8:12], digits[12:16], digits[16:20], digits[20:]))
        number = "".join(map(str, random.integers(0, 10, random.integers(16, 40))))
        found.append((" ", (line, name, name.upper(), number)[k % 4], " "))
    return found


def _fit(random: np.random.Generator, secret: list, plain: list) -> SecretModel:
    """A model that tells ``secret`` findings from ``plain`` ones, calibrated on a quarter that it didn't learn from."""
    secret, plain = ([group[i] for i in random.permutation(len(group))] for group in (secret, plain))

    def examples(secret: list, plain: list) -> tuple[pa.Array, np.ndarray]:
        # Each finding also appears in the surroundings of the other kind, so that both parts are learned from.
        swap = lambda own, other: [(o[0], f[1], o[2]) for f, o in zip(own, (other * len(own))[: len(own)], strict=True)]
        texts = ["".join(x) for x in [*secret, *swap(secret, plain), *plain, *swap(plain, secret)]]
        labels = np.repeat([1, 0], [2 * len(secret), 2 * len(plain)])
        order = random.permutation(len(texts))
        return pa.array([texts[i] for i in order]), labels[order]

    # Findings are parted before they are put in other surroundings, so none is on both sides.
    cuts = [len(group) * 3 // 4 for group in (secret, plain)]
    texts, labels = examples(secret[: cuts[0]], plain[: cuts[1]])
    unseen, truth = examples(secret[cuts[0] :], plain[cuts[1] :])
    parts = list(slices(texts, 10_000))
    passes = max(20, 1_500 // len(parts))
    network = ByteNetwork(filters=16).fit(parts, [labels[p.first : p.first + len(p)] for p in parts], passes)
    # Calibration and threshold come from findings that the network hasn't seen.
    raw = np.concatenate([network.probabilities(part) for part in slices(unseen)])
    score = np.log(np.clip(raw, 1e-9, 1 - 1e-9) / (1 - np.clip(raw, 1e-9, 1 - 1e-9)))
    slope, shift = 1.0, 0.0
    for _ in range(200):
        miss = 1 / (1 + np.exp(-np.clip(slope * score + shift, -30, 30))) - truth
        slope, shift = max(0.05, slope - 0.02 * float((miss * score).mean())), shift - 0.1 * float(miss.mean())
    kept = _calibrated(raw[truth == 1], slope, shift)
    # Where the labels separate well, that recall alone would ask for near certainty; more likely than not is enough.
    threshold = min(0.5, float(np.quantile(kept, 1 - RECALL, method="lower")))
    return SecretModel(network, slope, shift, threshold)


def learn_secrets(documents: DataFrame) -> SecretModel:
    """A model for ``documents`` (text), from what they hold and, where that is little, generated findings.

    Other candidates count as plain, but for those that a first model, which knows generated plain ones only,
    is almost sure about: they may be secrets that no pattern finds.
    """
    random = np.random.default_rng(11)
    secret, plain = (sorted(found) for found in labelled_findings(documents))
    # Generated findings take the surroundings of real candidates, so that these tell nothing.
    around = [(before, after) for before, _, after in plain] or [(" ", " ")]

    def placed(made: list[tuple[str, str, str]]) -> list[tuple[str, str, str]]:
        chosen = random.integers(0, len(around), len(made))
        return [(around[k][0], own, around[k][1]) for k, (_, own, _) in zip(chosen, made, strict=True)]

    secret += placed(_generated(random, FEWEST - len(secret), secret=True))
    ordinary = placed(_generated(random, FEWEST, secret=False) + _never_secret(random, max(FEWEST, len(plain) // 4)))
    if plain:
        likely = _fit(random, secret, ordinary).probabilities(["".join(finding) for finding in plain])
        plain = [finding for finding, p in zip(plain, likely, strict=True) if p < ALMOST_SURE]
    return _fit(random, secret, plain + ordinary)


def text_spans(texts: list[str | None], model: SecretModel | None) -> list[list[Span]]:
    """All spans of each text, by start and kind."""
    found = [pattern_spans(text) if text else [] for text in texts]
    if model:
        asked = [(i, *span) for i, text in enumerate(texts) if text for span in other_candidates(text, found[i])]
        for at in range(0, len(asked), 20_000):
            some = asked[at : at + 20_000]
            likely = model.probabilities(["".join(_surroundings(texts[i], start, end)) for i, start, end in some])
            for (i, start, end), p in zip(some, likely, strict=True):
                if p >= model.threshold:
                    if found[i] and found[i][-1][1] == 3 and start < found[i][-1][2]:  # the next window of the same run
                        start = found[i].pop()[0]
                    found[i].append((start, 3, end))
    return [sorted(spans) for spans in found]


def _text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(documents: DataFrame, model: SecretModel | None) -> DataFrame:
    """One row for each row of ``documents`` with its spans, ``kind:start:end`` in characters; null: no text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                spans = text_spans(batch["text"].slice(at, 500).to_pylist(), model)
                base = [[s for s in own if s[1] < 3] for own in spans]
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch["doc_id"].slice(at, 500)}
                    | {f"n_{KINDS[k]}": pa.array([sum(s[1] == k for s in own) for own in base], pa.int64()) for k in range(3)}
                    | {
                        "base_sha256": [hashlib.sha256(_text(own).encode()).hexdigest() for own in base],
                        "spans": [_text(own) for own in spans],
                    }
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with a placeholder for each span; spans that overlap share one."""
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], PLACEHOLDER]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(documents: DataFrame, model: SecretModel | None) -> DataFrame:
    """``documents`` with every secret of ``text`` replaced; all else, other columns included, stays."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                own = batch.slice(at, 500)
                texts = own["text"].to_pylist()
                spans = text_spans(texts, model)
                texts = [redact(text, found) if found else text for text, found in zip(texts, spans, strict=True)]
                place = own.schema.get_field_index("text")
                yield own.set_column(place, own.schema.field(place), pa.array(texts, own.schema.field(place).type))

    return documents.mapInArrow(clean, documents.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return find_secrets(documents, learn_secrets(documents))
