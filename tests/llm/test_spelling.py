"""Spelling variants against a plain comparison of all pairs; the words are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from featureflow.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.fixture(scope="module")
def words():
    rng = np.random.default_rng(3)
    found = {"".join(rng.choice(list("abé"), rng.integers(1, 9))) for _ in range(400)}
    return sorted(found | {"aaaaaaaa", "aaaaaaaaa", "aaaaaaaaaa", "unrelated", "ÿ" * 30, "ÿ" * 31})


@pytest.mark.parametrize("file_words", [50_000, 12])
def test_pairs_equal_a_comparison_of_all(spark, words, file_words):
    rows = spelling.near_words(spark.createDataFrame([(w, 1) for w in words], "word string, left int"), file_words).collect()
    assert sorted(map(tuple, rows)) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_forms_and_roots(spark):
    counts = {"banana": 1000, "banan": 200, "bananna": 190, "banannna": 38, "anana": 7, "cherry": 50, "cherri": 10, "cherra": 10, "sherri": 51, "plum": 5}
    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert len(got) == len(counts)
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in counts if one_edit(w, word))
        form = near[0][1] if near and -near[0][0] >= 5 * n else None
        row = got[word]
        assert (row.n, row.n_near, row.form, row.form_n) == (n, len(near), form, counts.get(form))
        root = word
        while got[root].form:
            root = got[root].form
        assert row.root == root
    assert got["banannna"].root == "banana" and got["banannna"].form == "bananna"


def test_counted_words(spark):
    texts = ["Größere GRÖSSERE größere, x1abcdef2abcdefg", None, "", "abcdef-abcdef", "größere " * 3]
    docs = spark.createDataFrame([*enumerate(texts), (None, "abcdef")], "doc_id long, text string")
    got = {r.word: r.n for r in spelling.word_counts(spelling.letter_runs(docs), rarest=1).collect()}
    assert got == {"größere": 5, "grÖssere": 1, "abcdef": 4, "abcdefg": 1}
    assert spelling.spelling_variants(spelling.word_counts(spelling.letter_runs(docs.limit(0)))).count() == 0
