"""Corpus operators against brute force on small rows. All texts and credentials are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureflow.llm import (
    components, credentials, fingerprints, fuzzy_lines, mixing, neighbours, packing, simhash, suffix_arrays, toxicity, units,
)

DOCS = "doc_id long, text string, source string, _slot int, document string, key string"


def prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    return " ".join("".join(rng.choice(letters, rng.integers(3, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, repeated rows, nulls, an empty and a very long text, columns named like internal ones."""
    shared = prose(0, 120)
    texts = [prose(1, 80), prose(1, 80), prose(2, 50) + shared + prose(3, 40), shared[5:] + "é" * 300, None, "", "Short.", " \n ",
             "aaaa" * 300, prose(4, 30_000), prose(5, 200), prose(5, 200).replace(" ", "  ", 1), shared.replace("a", "b", 1)]
    rows = [(i, t, "web" if i % 3 else None, 1, "x", None) for i, t in enumerate(texts)]
    rows += [rows[2], (None, prose(6, 90), "web", 1, "x", None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _without_repeats(texts: list[bytes]) -> list[tuple]:
    seen = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    out = []
    for t in texts:
        gone = np.zeros(len(t), dtype=bool)
        for i in range(len(t) - 399):
            if seen[t[i:i + 400]] > 1:
                gone[i:i + 400] = True
        left = np.frombuffer(t, np.uint8)[~gone].tobytes()
        out.append((len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(left).hexdigest()))
    return out


@pytest.mark.parametrize("common,shard", [(20_000, 1 << 22), (2, 1 << 22), (20_000, 2_000)])
def test_repeated_strings_match_brute_force(docs, monkeypatch, common, shard):
    monkeypatch.setattr(suffix_arrays, "COMMON", common)
    monkeypatch.setattr(suffix_arrays, "SHARD", shard)
    rows = suffix_arrays.remove_repeats(docs).select("n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    want = _without_repeats([(r.text or "").encode() for r in docs.collect()])
    assert sorted(map(tuple, rows)) == sorted(want)


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(0)
    for n, letters in [(1, 2), (7, 2), (60, 1), (300, 2), (500, 4)]:
        data = rng.integers(0, letters, n).astype(np.uint8)
        text = data.tobytes()
        order = suffix_arrays.suffix_array(data)
        assert order.tolist() == sorted(range(n), key=lambda i: text[i:])
        before, shared = suffix_arrays.common_prefixes(data, order)
        assert all(len(os.path.commonprefix([text[i:], text[before[i]:]])) == shared[i] for i in range(n) if before[i] >= 0)


def test_mixing_keeps_every_source_within_one_block():
    shares = mixing.blocks_per_frame({"a": 0.61, "b": 0.3, None: 0.08, "c": 0.01}, 100)
    done = dict.fromkeys(shares, 0)
    for t, (source, block) in enumerate(mixing.frame_schedule(shares), 1):
        assert block == done[source]
        done[source] += 1
        assert all(abs(done[s] - t * shares[s] / 100) < 1 for s in shares)
    assert done == shares


def test_mix_holds_all_documents(docs, empty):
    rows = mixing.mix_sources(docs, {"web": 1.0, None: 3.0}, frame=4, block=1).collect()
    assert sorted((r.slot, r.place) for r in rows) == [(i, 0) for i in range(len(rows))]
    first = [r for r in rows if r.epoch == 0]
    assert Counter(r.document.doc_id for r in first) == Counter(r.doc_id for r in docs.collect())
    assert mixing.mixed_documents(docs).columns == docs.columns and mixing.mixed_documents(empty).count() == 0


def test_toxicity_learns_telling_words(spark, empty):
    rows = [(i, prose(i, 40) + (" vile nasty" if i % 4 == 0 else "")) for i in range(200)] + [(200, None), (201, ""), (None, "vile nasty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit(9))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)] + [(5, None), (None, 1), (999, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    found = {r.document.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all(found[i].predicted == int(i % 4 == 0) for i in range(100, 200))
    assert found[200].predicted == found[201].predicted == 0 and found[None].predicted == 1 and found[104].evidence
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns
    assert toxicity.drop_toxic(empty, labels).count() == 0


def test_block_max_search_is_exact():
    rng = np.random.default_rng(1)
    table = rng.random((300, 60)) * (rng.random((300, 60)) < np.where(np.arange(60) < 20, 0.3, 0.05))
    table[7] = 0
    index = toxicity.BlockMaxIndex([(np.flatnonzero(row), row[row > 0]) for row in table], 60)
    assert 0 < len(index.rows) < 60
    for left_out in (None, [3, 5], list(range(100))):
        for _ in range(20):
            terms = rng.choice(60, 8, replace=False)
            weights = rng.random(8)
            score = table[:, terms] @ weights
            score[left_out or []] = 0
            ids, near = index.nearest(terms, weights, 10, left_out)
            assert np.allclose(near, np.sort(score)[::-1][:10]) and np.allclose(score[ids], near)


def test_toxicity_compares_all_words_and_never_votes_on_itself(spark):
    words = prose(50, 80).split()
    rows = [(i, " ".join(np.random.default_rng(i % 30).choice(words, 12))) for i in range(60)]  # every text stands twice
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(i, i % 3 // 2) for i in range(60)], "doc_id long, toxic int"))
    assert set(model.words) == {w for _, text in rows for w in text.lower().replace(".", " ").split()}
    vectors = np.zeros((60, len(model.words)))
    for i, text in rows:
        for w, n in Counter(toxicity._WORD.findall(text.lower())).items():
            vectors[i, model.at[w]] = (1 + np.log(n)) * model.idf[model.at[w]]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for r in toxicity.score_toxicity(docs, model).collect():
        cosine = vectors @ vectors[r.document.doc_id]
        cosine[[i for i, text in rows if text == r.document.text]] = 0
        assert r.evidence and np.allclose([e.cosine for e in r.evidence], np.sort(cosine[cosine > 0])[::-1][:toxicity.NEIGHBOURS])
        assert np.allclose(cosine[[e.doc_id for e in r.evidence]], [e.cosine for e in r.evidence])


def test_fingerprints_follow_the_next_document(docs, empty):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    ids = sorted(rows, reverse=True)
    for i, k in enumerate(ids):
        own, following = texts[k], texts[ids[(i + 1) % len(ids)]]
        edited = own[:len(own) - len(own) // 3] + following[:len(own) // 3]
        assert rows[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[k].n_chars == len(own)
        assert 0 <= rows[k].near_edited <= 1 and 0 <= rows[k].near_next <= 1
    assert rows[0].fingerprint == rows[1].fingerprint and rows[1].near_next == 1.0
    assert rows[9].near_edited > 0.5 > rows[9].near_next
    assert fingerprints.fingerprint_edits(docs).count() == docs.count() and fingerprints.fingerprint_edits(empty).count() == 0


def test_similar_lines_go(spark, docs, empty):
    a, b = prose(7, 60), prose(8, 60)
    near = a.replace(" ", " x", 1)
    rows = [(1, f"{a}\nshort\n{b}"), (2, f"{near}\nshort\nnew {prose(9, 30)}"), (3, b.upper()), (4, None), (5, "")]
    found = {r.document.doc_id: r for r in fuzzy_lines.drop_similar_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].n_removed == 0 and found[2].kept_text.startswith("short\nnew") and found[3].kept_text == ""
    assert found[4].kept_text is None and found[5].kept_text == ""
    assert fuzzy_lines.drop_similar_lines(docs).count() == docs.count() and fuzzy_lines.drop_similar_lines(empty).count() == 0


def test_lines_with_one_changed_letter_or_other_white_space_go(spark):
    lines = [prose(300 + i, 20)[:60].strip() + "." for i in range(20)]
    changed = [x[:30] + "#" + x[31:] for x in lines]
    spaced = [x.replace(" ", " \t ") for x in lines]
    rows = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate((lines, changed, spaced))], "doc_id long, text string")
    assert {r.document.doc_id: r.n_removed for r in fuzzy_lines.drop_similar_lines(rows).collect()} == {0: 0, 1: 20, 2: 20}


def _families(seed: int) -> list[bytes]:
    """Lines with random edits of a few base lines: some pairs are similar, others just miss it."""
    rng = np.random.default_rng(seed)
    out = []
    for base in range(3):
        text = prose(100 + base, 25)
        for _ in range(25):
            letters = list(text)
            for at in rng.integers(0, len(letters), rng.integers(0, 5)):
                letters[at] = "#"
            out.append("".join(letters).encode())
    return sorted(set(out))


def _brute_force_groups(lines: list[bytes]) -> list[int]:
    label = list(range(len(lines)))
    for i in range(len(lines)):
        for j in range(i):
            if label[i] != label[j] and fuzzy_lines.jaccard(lines[i], lines[j]) >= fuzzy_lines.SIMILAR:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_bucket_links_match_brute_force():
    for seed in range(5):
        lines = _families(seed)
        assert fuzzy_lines.similar_groups(lines).tolist() == _brute_force_groups(lines)


@pytest.mark.parametrize("cell", [1 << 21, 500])
def test_buckets_cut_into_parts_lose_no_link(spark, monkeypatch, cell):
    monkeypatch.setattr(fuzzy_lines, "_CELL", cell)
    lines = _families(9)
    rows = spark.createDataFrame([(i, x.decode()) for i, x in enumerate(lines)] * 2, "key long, plain string")
    found = dict(fuzzy_lines.line_components(rows).collect())
    assert [found.get(i, i) for i in range(len(lines))] == _brute_force_groups(lines)


def test_repeated_sentences_go_but_the_first(spark, docs, empty):
    s = "The same old sentence stands in many places here."
    rows = [(1, f"One opening sentence that nobody else has written. {s}"), (2, f"{s} Short one."), (3, None)]
    found = {r.doc_id: r for r in units.remove_repeated_units(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].removed == [] and found[2].kept_text == " Short one." and [tuple(x) for x in found[2].removed] == [(0, len(s))]
    assert found[3].kept_text is None
    assert units.remove_repeated_units(docs).count() == docs.count() and units.remove_repeated_units(empty).count() == 0


def test_short_units_go_with_the_passage_around_them(spark):
    passage = "Well then. The first long sentence of a passage stands here. Yes.\nNo.\nAnother long sentence of the passage follows it. The end."
    rows = [(1, f"Nobody else has ever opened with these words. {passage}"), (2, f"Only this text opens in such a way. {passage} Yes. No."),
            (3, "Yes. This sentence is found in no other text at all. The end.")]
    found = {r.doc_id: r.kept_text for r in units.remove_repeated_units(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == rows[0][1] and found[3] == rows[2][1]
    assert found[2].split() == "Only this text opens in such a way. Yes. No.".split()


def test_secret_patterns_and_learned_formats(spark, docs, empty):
    rng = np.random.default_rng(2)
    hexes = ["".join(rng.choice(list("0123456789abcdef"), 40)) for _ in range(80)]
    rows = [(i, f"{prose(i, 60)} extraordinarilylongword{i} Token = '{h}' end") for i, h in enumerate(hexes)]
    bare = "".join(rng.choice(list("0123456789abcdef"), 22))  # too short for the hex pattern
    rows += [(100, f"see {bare} there"), (101, "secret: abc"), (102, "AKIA" + "Z9" * 8), (103, None), (104, "token: secret: abcdefgh")]
    found = {r.doc_id: r for r in credentials.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i].n_assign == found[i].n_hex == 1 and "format" not in found[i].spans for i in range(80))
    assert found[100].spans == f"format:4:{4 + len(bare)}" and found[100].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[101].spans == found[103].spans == "" and found[102].spans == "access:0:20" and found[104].spans == "assign:0:13"
    assert credentials.find_secrets(docs).count() == docs.count() and credentials.find_secrets(empty).count() == 0


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0, None] * 8), (2004, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect():
        got.setdefault(r.query_id, {})[r.vec_id] = r.score
    x = x.astype(np.float32).astype(np.float64)
    hits = 0
    for q, near in got.items():
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        assert len(near) == 10 and all(np.isclose(distance[v], s, rtol=1e-12) for v, s in near.items())
        hits += len(set(np.argsort(distance)[:10].tolist()) & set(near))
    assert sorted(got) == list(range(0, 1500, 100)) and hits >= 0.9 * 150
    few = table.where("vec_id < 4")
    assert neighbours.nearest_neighbours(few, few).groupBy("query_id").count().collect()[0]["count"] == 3
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [0.0, 1e-3])
def test_a_large_group_of_copies_costs_other_queries_no_neighbours(spark, monkeypatch, spread):
    measured = []
    best = neighbours._best
    monkeypatch.setattr(neighbours, "_best", lambda rows, block, tables, *rest: (
        measured.extend(q for q, _ in block if not tables), best(rows, block, tables, *rest))[1])
    rng = np.random.default_rng(4)
    x = np.concatenate((rng.normal(size=(3000, 16)) * 0.25, 0.5 + spread * rng.normal(size=(2000, 16)))).astype(np.float32).astype(np.float64)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    hits = 0
    for q, *near in neighbours.nearest_neighbours(table, table.where("vec_id % 30 = 0")).groupBy("query_id").agg(F.collect_list("vec_id")).collect():
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        hits += len(set(np.argsort(distance)[:10].tolist()) & set(near[0])) if q < 3000 else 0
    assert hits >= 0.9 * 1000 and len(measured) < 0.4 * 167  # the tables serve most queries


def test_simhash_components_match_brute_force(spark, docs, empty):
    near = spark.createDataFrame([(100 + i, prose(5, 200 + i), "web", 1, "x", None) for i in range(20)], DOCS)
    rows = simhash.near_duplicate_groups(docs.unionByName(near)).collect()
    bits = np.array([r.bits for r in rows], dtype=np.int64).view(np.uint64)
    linked = np.bitwise_count(bits[:, None] ^ bits) <= 2
    label = np.array([r.doc_id if r.doc_id is not None else 1 << 40 for r in rows])
    for _ in rows:
        label = np.where(linked, label, 1 << 41).min(axis=1)
    assert [r.component_id if r.component_id is not None else 1 << 40 for r in rows] == label.tolist()
    kept = [r.doc_id for r in simhash.one_of_each_group(docs).collect()]
    assert 0 in kept and 1 not in kept and kept.count(2) == 1 and kept.count(None) == 2
    assert simhash.one_of_each_group(empty).count() == 0


def test_packing_is_tight_and_exact(docs, empty):
    from tokenizers import Tokenizer

    rows = packing.pack_documents(docs, capacity=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    texts = {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id is not None}
    for k, text in texts.items():
        want = len(tokenizer.encode(text, add_special_tokens=False).ids) + 1
        assert sum(r.length for r in rows if r.doc_id == k) == want * (2 if k == 2 else 1)
    places: dict = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for p in places.values():
        ends = np.cumsum([n for _, n in sorted(p)])
        assert [o for o, _ in sorted(p)] == [0, *ends[:-1]] and ends[-1] <= 256
    room: list[int] = []  # best fit, one piece at a time
    for length in sorted((r.length for r in rows), reverse=True):
        fits = [x for x in room if x >= length]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 256) - length)
    assert len(places) == len(room)
    assert packing.pack_documents(empty).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(60)] + [(200, i) for i in range(201, 230)] + [(5, 5), (None, 1), (300, 300)]
    found = dict(components.connected_components(spark.createDataFrame(chain, "x long, y long"), "x", "y").collect())
    assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(200, 230), 200)}
