"""Near duplicates and nearest neighbours, against brute force on rows that the tests make up."""

from __future__ import annotations

import random

import numpy as np

from lesionkit.llm import jaccard_join, vector_index
from lesionkit.llm.components import connected_components


def grams(text: str | None) -> frozenset:
    words = (text or "").split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_classes_and_links_equal_brute_force(spark):
    draw = random.Random(6)
    vocabulary = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(500)]
    common = " ".join(draw.choices(vocabulary, k=30))
    texts: list[str | None] = [None, "", "  ", "short text", "short text", "short  text"]
    for i in range(60):
        words = draw.choices(vocabulary, k=120)
        texts.append(" ".join(words) + " " + common)
        for _ in range(i % 4):
            words[draw.randrange(120)] = "changed"
            texts.append(" ".join(words) + " " + common)
    base = draw.choices(vocabulary, k=200)
    texts += [" ".join([*base[:k], "new", *base[k:]]) for k in range(0, 200, 4)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(len(texts) - 1, texts[-1]), (None, texts[-1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard_join.near_duplicate_classes(docs).collect()
    assert len(found) == len(rows)

    sets = {i: grams(t) for i, t in enumerate(texts)}
    near = {
        i: {sets[j] for j in sets if s and sets[j] != s and len(s & sets[j]) >= 0.8 * len(s | sets[j])}
        for i, s in sets.items()
    }
    names = {i: min(j for j in sets if j == i or (s and sets[j] == s)) for i, s in sets.items()}
    changed = True
    while changed:
        better = {i: min([names[i], *(names[j] for j in sets if sets[j] in near[i] or (sets[i] and sets[j] == sets[i]))]) for i in sets}
        changed, names = better != names, better
    for r in found:
        if r["doc_id"] is not None:
            assert (r["class_id"], r["n_links"]) == (names[r["doc_id"]], len(near[r["doc_id"]]))
    kept = jaccard_join.keep_one_of_each(docs).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(names.values()))
    assert jaccard_join.near_duplicate_classes(docs.limit(0)).count() == 0


def test_large_buckets_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BUCKET", 8)
    base = [f"w{k}" for k in range(300)]
    rows = [(i, " ".join([*base[: 7 * i], "new", *base[7 * i :]])) for i in range(40)]
    found = jaccard_join.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["class_id"], r["n_links"]) for r in found} == {(0, 39)}


def test_components_of_a_long_path(spark):
    edges = spark.range(0, 60).selectExpr("id AS a", "id + 1 AS b").union(spark.range(100, 101).selectExpr("id", "id + 5"))
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 105: 100}


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(1500, 16)).astype(np.float32)
    vectors[100:130] = vectors[50]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000 + 50 * i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    index = vector_index.build_index(table)
    found = vector_index.search_index(index, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    wide = vectors.astype(float)
    wide /= np.linalg.norm(wide, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        score = np.round(wide @ wide[query], 12)
        score[query] = -2
        best = np.lexsort((np.arange(1500), -score))[:5]
        mine = [r for r in found if r["query_id"] == query]
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        hits += len({r["vec_id"] for r in mine} & set(best.tolist()))
    assert hits >= 0.9 * 150 and {r["query_id"] for r in found} == set(range(0, 1500, 50))
    assert [r["vec_id"] for r in found if r["query_id"] == 50] == [100, 101, 102, 103, 104]
    empty = table.limit(0)
    assert vector_index.search_index(vector_index.build_index(empty), empty).count() == 0


def test_shards_grow_before_their_number_does():
    count = vector_index.shard_count
    assert [count(n, 64) for n in (0, 8000, 100_000, 400_000)] == [1, 1, 13, 16]
    assert count(1_200_000, 64) == 37 and count(1_200_000, 1024) == 147
