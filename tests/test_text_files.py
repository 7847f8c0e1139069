"""Numbered lines of text files don't depend on how the files are cut for reading."""

from __future__ import annotations

from featureflow.sources.files import text_lines


def test_line_numbers_are_stable_under_any_split_size(spark, tmp_path):
    lines = [f"  line {i} " * (i % 4) for i in range(60)]
    whole = {"a.txt": "\n".join(lines) + "\n", "b.txt": "\r\n".join(lines), "c.txt": "\r".join(lines[:8]) + "\n\n", "d.txt": ""}
    for name, text in whole.items():
        (tmp_path / name).write_bytes(text.encode())
    want = {"a.txt": lines, "b.txt": lines, "c.txt": lines[:8] + [""]}
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split in ("64", "1000", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            found: dict = {}
            for r in text_lines(spark, str(tmp_path)).collect():
                found.setdefault(r.file_path.rsplit("/", 1)[1], []).append((r.line_no, r.text))
            assert {k: sorted(v) for k, v in found.items()} == {k: list(enumerate(v, 1)) for k, v in want.items()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
