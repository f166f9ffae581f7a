"""Filter audit, exact search and periodic runs, against brute force on rows that the tests make up."""

from __future__ import annotations

import math
import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lesionkit.llm import filter_audit, inner_product, jobs, periodic_runs

DOCUMENTS = "doc_id long, text string, source string, n string, mask string"


def write(spark, folder, name: str, rows: list, schema: str) -> None:
    spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))


def made_up_documents() -> list[tuple]:
    """Texts of every mix of faults, with copies across sources, odd characters and clashing columns."""
    draw = random.Random(11)
    texts: list[str | None] = [None, "", " \t\n", "x\x1cy \x85", "Straße " * 150 + "é " * 60, "word " * 30_000]
    for _ in range(120):
        size, kinds = draw.choice([5, 150, 199, 200, 260]), draw.choice([20, 100, 5000])
        words = [f"w{draw.randrange(kinds)}" for _ in range(size)]
        if draw.random() < 0.4:
            words[: size // 8] = [w.upper() + "ABC" for w in words[: size // 8]]
        if draw.random() < 0.4:
            words[0] += draw.choice("#$%&*|")
        texts.append(draw.choice([" ", "  ", "\n"]).join(words))
    texts += draw.choices(texts, k=80) + [texts[10]] * 40
    draw.shuffle(texts)
    sources = [None, "", "web", "books"]
    return [(3 * i - 20, t, draw.choice(sources), "mine", "mine") for i, t in enumerate(texts)]


def test_audit_equals_running_the_filters_in_every_order(spark, tmp_path):
    docs = made_up_documents()
    draw = random.Random(5)
    labels = [(d[0], draw.choice([0, 1, None]), draw.choice([0, 1])) for d in docs if draw.random() < 0.6]
    write(spark, tmp_path, "documents", docs, DOCUMENTS)
    write(spark, tmp_path, "labels", [*labels, labels[0]], "doc_id long, quality int, toxic int")
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in jobs.audit_filters(spark, str(tmp_path)).collect()}

    first: dict[str, int] = {}
    for doc_id, text, *_ in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    marks = {d: (q == 1, t == 1) for d, q, t in labels}
    fails: dict[str, list] = {}
    for doc_id, text, source, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < doc_id,
        }
        mine = {f for f, bad in failed.items() if bad}
        fails.setdefault(source or "", []).append((mine, *marks.get(doc_id, (False, False))))
    expected = {}
    for part, rows in fails.items():
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                total[f] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    sum(f in r[0] for r in rows) - len(gone),
                    sum(r[0] == {f} for r in rows),
                    sum(r[1] for r in gone),
                    sum(r[2] for r in gone),
                ]
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(total[order[step - 1]])
    assert found == {k: tuple(v) for k, v in expected.items()}


def test_audit_of_an_empty_table(spark):
    docs = spark.createDataFrame([], DOCUMENTS)
    facts = filter_audit.failed_filters(docs, [F.length("text") < 5], F.col("text"))
    cells = filter_audit.failure_cells(facts, 1, F.col("source"), {})
    assert filter_audit.audit_orders(cells, "AB", []).count() == 0


@pytest.mark.parametrize("size", [1, 2**26])
def test_products_equal_brute_force(spark, monkeypatch, size):
    """Small components are multiplied as doubles, large ones as integers."""
    monkeypatch.setattr(inner_product, "SHARD_ROWS", 700)
    monkeypatch.setattr(inner_product, "CHUNK", 64)
    monkeypatch.setattr(inner_product, "QUERY_BLOCK", 7)
    draw = np.random.default_rng(2)
    vectors = draw.integers(-9, 10, size=(2000, 6)) * size
    vectors[300:900] = vectors[100]
    vectors[5] = 0
    odd = [(5000, None), (5100, [None] * 6), (5200, [7, 7]), (5300, [-7, 7]), (5400, []), (None, [1] * 6), (0, vectors[0].tolist())]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    found: dict[int, list] = {}
    for r in inner_product.top_products(table, table.where("vec_id % 100 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert found.pop(5200) == [(1, 5300, 0)] and found.pop(5300) == [(1, 5200, 0)]
    for query in range(0, 2000, 100):
        score = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(2000), -score)) if i != query][:10]
        assert found.pop(query) == [(k, i, score[i]) for k, i in enumerate(best, 1)]
    assert not found
    assert inner_product.top_products(table.limit(0), table, 10).count() == 0
    assert inner_product.top_products(table, table.limit(0), 10).count() == 0


def test_search_ends_once_the_bound_is_low(monkeypatch):
    """Where few vectors are long, most lists stay unread."""
    vectors = np.ones((5000, 3), np.int64)
    vectors[:20] = 1000
    read = []
    monkeypatch.setattr(np, "partition", lambda a, *rest, _old=np.partition, **k: read.append(a.shape) or _old(a, *rest, **k))
    import pyarrow as pa

    table = pa.table({"dim": [3] * 5000, "shard": [0] * 5000, "id": np.arange(5000), "vector": vectors.tolist()})
    shard = inner_product.sort_shard(table).to_pylist()[0]
    arrays = [np.frombuffer(shard[k], np.int64) for k in ("members", "vectors", "low", "high")]
    ids, points, low, high = arrays[0], *(a.reshape(-1, 3) for a in arrays[1:])
    # Chunks after the first can't be read: they lack numbers.
    _, found, score = inner_product.search_shard(ids, points[: inner_product.CHUNK], low, high, np.array([-1]), np.ones((1, 3), int), 10)
    assert found.tolist() == list(range(10)) and set(score) == {3000} and len(read) == 1


def test_vectors_become_integers(spark):
    rows = [([0.5, -0.0001],), ([float("nan"), 1.0],), ([float("inf"), 1.0],), ([None, 1.0],), (None,)]
    df = spark.createDataFrame(rows, "v array<float>").select(inner_product.to_integers("v", 1024).alias("v"))
    assert [r["v"] for r in df.collect()] == [[math.floor(512), -1], None, None, None, None]


def plain_runs(words: list[str], shortest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by comparing all words ``period`` apart."""
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j + period - i
            # A stretch found before with a shorter period has that one as its smallest.
            if j > i and length >= max(shortest, 2 * period):
                runs.setdefault((i, length), period)
            i = j + 1
    return sorted(((i, n, p) for (i, n), p in runs.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force(spark):
    draw = random.Random(3)
    texts: list[str | None] = [None, "", "  \n ", "a", "a " * 40_000, "é\x85b " * 30]
    for _ in range(400):
        words = draw.choices("abc" if draw.random() < 0.5 else "abcdefghijkl", k=draw.randrange(60))
        at = draw.randrange(60)
        texts.append(draw.choice([" ", "\t\n"]).join(words[:at] + words[at : at + draw.randrange(1, 9)] * draw.randrange(9) + words[at:]))
    a, b = "a", "a b"
    while len(b) < 300:
        a, b = b, f"{b} {a}"
    texts += [b, texts[4]]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    for row in periodic_runs.collapse_runs(docs).collect():
        text = texts[row["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, 12) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["text"] == (None if text is None else " ".join(w for i, w in enumerate(words) if i not in dropped))
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
