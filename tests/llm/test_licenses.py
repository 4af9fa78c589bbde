"""License search: notices told apart, altered ones against a plain alignment, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from faultline.llm.licenses import COVERAGE, find_licenses
from faultline.llm.notices import NOTICES

MIT = max(NOTICES["MIT"], key=len)


def _find(spark, texts, **options):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = find_licenses(documents, **options).collect()
    return {i: [r for r in rows if r.doc_id == i] for i in range(len(texts))}


def test_relatives_are_told_apart(spark):
    expected = {
        "Released under the BSD License": "BSD",
        "Released under the Apache License": "Apache",
        "Released under the GPL license": "GPL",
        "Released under the proprietary Acme License": None,
        "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0",
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY-NC-ND 4.0": "CC-BY-NC-ND-4.0",
        "Licensed under CC BY 3.0": None,
        "This work is licensed under the GNU General Public License, version 1": None,
        "This work is licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
        "// SPDX-License-Identifier: MIT-0": "MIT-0",
        "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
    }
    found = _find(spark, list(expected))
    assert [[r.license for r in found[i]] for i in range(len(expected))] == [[name] if name else [] for name in expected.values()]


@pytest.mark.parametrize("line", ["dnl {}", "REM {}", "{}<br>", " * {}", "note {}"])
def test_comment_marks_and_words_on_every_line_do_not_hide_a_text(spark, line):
    words = MIT.split()
    text = "\n".join(line.format(" ".join(words[i : i + 9])) for i in range(0, len(words), 9))
    assert [(r.license, r.coverage) for r in _find(spark, [text])[0]] == [("MIT", 1.0)]


def _common(notice: list[str], words: list[str]) -> int:
    """Most words of the notice that occur in order."""
    best = [0] * (len(words) + 1)
    for own in notice:
        before = 0
        for j, word in enumerate(words, 1):
            before, best[j] = best[j], max(best[j], best[j - 1], before + (own == word))
    return best[-1]


def test_altered_notices_equal_a_plain_alignment(spark):
    random = np.random.default_rng(8)
    notice = [f"w{i}" for i in random.integers(0, 60, 90)]
    texts = []
    for lost in random.uniform(0, 0.3, 80):
        words = [w if random.random() > 0.5 else "other" for w in notice] if lost > 0.29 else list(notice)
        for at in random.choice(len(words), int(lost * len(words)), replace=False):
            words[at] = "" if at % 2 else "other"
        words = [w for w in words if w]
        for _ in range(int(random.integers(0, 6))):
            words.insert(int(random.integers(0, len(words))), "added")
        texts.append(words)
    found = _find(spark, ["before it " + " ".join(words) + " after it" for words in texts], notices={"made": (" ".join(notice),)})
    shares = [_common(notice, words) / len(notice) for words in texts]
    assert any(s < COVERAGE for s in shares)
    assert [[r.coverage for r in found[i]] for i in range(len(texts))] == [[s] if s >= COVERAGE else [] for s in shares]


def test_odd_rows(spark):
    notice = "é Released under the MIT License"
    rows = [(1, None, "a"), (None, notice, "b"), (2, "", "c"), (3, notice, None), (3, notice, None), (4, f"{'x ' * 300_000}{MIT} {MIT}", "d")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string, license string")).collect()
    assert sorted((r.doc_id or 0, r.license, r.start, r.end) for r in found) == [
        (0, "MIT", 2, 32), (3, "MIT", 2, 32), (3, "MIT", 2, 32),
        (4, "MIT", 600_000, 600_000 + len(MIT) - 1), (4, "MIT", 600_001 + len(MIT), 600_000 + 2 * len(MIT)),
    ]
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_equally_good_licenses_of_one_place_go_by_name(spark):
    found = _find(spark, ["one two three four five"], notices={"b": ("one two three four five",), "a": ("one two three four five",)})
    assert [r.license for r in found[0]] == ["a"]
