"""The Merkle manifest against a plain tree over rows made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from featureflow.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, claimed_text string, tree string, leaf int"


def digest(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    values = [row[0], row[1], row[2], row[3], text]
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def climb(nodes, at):
    """Root, and on each level the siblings before and after the ancestor of node ``at``."""
    path = []
    while len(nodes) > 1:
        run = nodes[at // 8 * 8:at // 8 * 8 + 8]
        path.append((run[:at % 8], run[at % 8 + 1:]))
        nodes, at = [digest(nodes[i:i + 8]) for i in range(0, len(nodes), 8)], at // 8
    return nodes[0], path


def proofs(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], leaf(r, r[4]))):
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = [climb([leaf(r, r[4]) for r in groups[g]], 0)[0] for g in langs]
    for g, lang in enumerate(langs):
        leaves = [leaf(r, r[4]) for r in groups[lang]]
        for i, row in enumerate(groups[lang]):
            path = climb(leaves, i)[1] + climb(subroots, g)[1]
            folded = leaf(row, row[5])
            for before, after in path:
                folded = digest([*before, folded, *after])
            root = climb(subroots, 0)[0]
            yield (row[0], leaves[i], subroots[g], root, "".join(x for before, after in path for x in before + after), folded, folded == root)


@pytest.mark.parametrize("block_levels", [1, 2, 4])
def test_proofs_equal_those_of_a_plain_tree(spark, block_levels):
    sizes = {None: 1, "": 8, "de": 9, "en": 150, "é": 65, "ü": 2, **{f"x{i}": 1 for i in range(5)}}
    rows = [(None if i == 5 else 1000 * g - 7 * i, "web" if i % 3 else None, lang, i, None if i % 11 == 4 else f"Text {i} é" * (i % 4), None, "t", 1)
            for g, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [rows[20], rows[20]]  # repeated rows
    rows = [(*r[:5], r[4].lower() if r[4] and r[3] % 2 else r[4], *r[6:]) for r in rows]
    got = manifest.document_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), block_levels).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, proofs(rows)))
    assert {r.verified for r in got} == {True, False}


def test_empty_table_has_no_proofs(spark):
    assert manifest.document_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
