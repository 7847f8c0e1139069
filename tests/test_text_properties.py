"""The Spark cleaner and tokenizers against a plain-Python statement of the same rules."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from featureflow.functions.text import PUNCTUATION, WHITESPACE_CHARS, clean_text, space_tokens, words
from featureflow.functions.vectors import sparse_from_buckets
from featureflow.plans import text

ALPHABET = list(PUNCTUATION) + list("abcXYZ éÉüß|+=`—“”") + ["\t", " ", "\u3000", "\n", "\xa0"]


def py_clean(s: str) -> str:
    kept = "".join(c for c in s if c not in PUNCTUATION).lower()
    return kept.strip(WHITESPACE_CHARS)


def py_words(c: str) -> list[str]:
    out, cur = [], ""
    for ch in c:
        if ch in WHITESPACE_CHARS:
            if cur:
                out.append(cur)
            cur = ""
        else:
            cur += ch
    return out + ([cur] if cur else [])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(ALPHABET), max_size=40), min_size=1, max_size=60))
def test_clean_and_split_match_python(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, t string")
    got = df.select("i", clean_text(F.col("t")).alias("c")).select(
        "i", "c", words(F.col("c")).alias("w"), space_tokens(F.col("c")).alias("s")
    ).orderBy("i").collect()
    for row, s in zip(got, lines):
        c = py_clean(s)
        assert row.c == c
        assert row.w == py_words(c)
        assert row.s == c.split(" ")


def test_sparse_from_buckets(spark):
    df = spark.createDataFrame([([5, 1, 5, 3, 5],), ([],)], "b array<int>")
    got = [tuple(r.v) for r in df.select(sparse_from_buckets(F.col("b"), 8).alias("v")).collect()]
    assert got == [(8, [1, 3, 5], [1.0, 1.0, 3.0]), (8, [], [])]


def test_word_index_takes_more_tasks_for_more_lines(spark, tmp_path, monkeypatch):
    rows = [(i, f"f{i % 2}", i // 2, f"Word{i % 50} the, the") for i in range(300)]
    spark.createDataFrame(rows, "line_id long, file_name string, line_no int, text string").write.parquet(f"{tmp_path}/corpus_lines.parquet")
    monkeypatch.setattr(text, "INDEXED_LINES", 10)
    index = text.corpus_word_index(spark, str(tmp_path), str(tmp_path / "out"))
    assert len(index.inputFiles()) > 20
    found = {(r.word, r.file_name): (r["count"], r.line_nos) for r in index.collect()}
    assert len(found) == 52 and found["the", "f1"] == (300, list(range(150)))
    assert found["word4", "f0"] == (6, [2, 27, 52, 77, 102, 127])
