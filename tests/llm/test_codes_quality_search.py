"""Vector codes and ranked search against plain versions, and the rule-based
quality classifier on labelled texts kept from it."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsift.llm import lexical
from jobsift.llm.codes import Coding, compress_vectors, nearest
from jobsift.llm.lexical import search_texts
from jobsift.llm.quality import score_quality, train_quality

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def test_codes_match_a_plain_version(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[40:80] = vectors[3]  # one entry gets many equal rows
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [float("nan")] + [1.0] * 7, "x"), (902, [None] + [1.0] * 7, "x"), (903, [1.0], "x"), (904, [], "x")]
    coding = Coding(parts=4, entries=16, rounds=3)
    out, codebooks = compress_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, code string").repartition(5), coding)
    assert out.columns == ["vec_id", "embedding", "code", "error"]
    parts = np.floor(vectors.astype(float) * 1024).astype(int).reshape(300, 4, 2)
    books = parts[:16].transpose(1, 0, 2).copy()

    def place():
        away = ((parts[:, :, None] - books[None]) ** 2).sum(3)
        return away.argmin(2), away.min(2)

    for _ in range(3):
        at, _ = place()
        for p in range(4):
            for e in range(16):
                if (at[:, p] == e).any():
                    books[p, e] = parts[at[:, p] == e, p].sum(0) // (at[:, p] == e).sum()
    at, away = place()
    assert (codebooks == books).all()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in out.collect()} == {
        i: ("".join(f"{e:02x}" for e in at[i]), int(away[i].sum())) for i in range(300)
    }


def test_codes_of_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(1, [0.5, -0.5, 0.0]), (1, [0.5, -0.5, 0.0]), (None, [0.0, 0.0, 0.0])], "vec_id long, embedding array<double>")
    out, codebooks = compress_vectors(rows)
    assert codebooks.shape == (4, 3, 1) and [r["error"] for r in out.collect()] == [0, 0, 0]
    none, codebooks = compress_vectors(rows.limit(0))
    assert none.count() == 0 and codebooks.shape[1] == 0


def test_nearest_entry_is_exact_for_large_numbers():
    values = np.array([[1 << 28, 0]])
    at, away = nearest(values, np.array([[(1 << 28) - 1, 1], [(1 << 28) - 1, 0], [(1 << 28) + 1, 0]]))
    assert (at[0], away[0]) == (1, 1)
    with pytest.raises(ValueError):
        nearest(np.array([[1 << 40]]), np.array([[0]]))


def _ranking(docs, query, k):
    bags = {d: collections.Counter(TERM.findall((t or "").translate(LOWER))) for d, t in docs}
    bags = {d: b for d, b in bags.items() if b}
    n, total = len(bags), sum(sum(b.values()) for b in bags.values())
    having = collections.Counter(t for b in bags.values() for t in b)
    scores = []
    for d, bag in bags.items():
        norm = 75 + 25 * sum(bag.values()) * n // total
        score = sum(
            math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * norm))
            for t in TERM.findall(query.translate(LOWER)) if t in bag
        )
        if score > 0:
            scores.append((-score, d))
    return [(i, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k], 1)]


def test_search_matches_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(lexical, "QUERY_CELLS", 60)  # several blocks of queries
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["été", "É", "漢字", "A-b", "x_y", "3,5"]
    docs = [(i, " ".join(rng.choices(words, range(66, 0, -1), k=rng.randrange(1, 60)))) for i in range(700)]
    docs += [(700 + i, docs[5][1]) for i in range(30)] + [(800, None), (801, ""), (802, "., -"), (803, "w3 " * 3000)]
    asked = [(1, "W3 w3 w50 nowhere"), (2, docs[5][1]), (3, "été É a b"), (4, None), (5, "nowhere"), (6, " ; "), (7, "w0")]
    rows = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, score string").repartition(4)
    got = search_texts(rows, spark.createDataFrame(asked, "item_id long, text string"), k=10).collect()
    for item, query in asked:
        mine = sorted((r["rank"], r["doc_id"], r["score"]) for r in got if r["item_id"] == item)
        assert mine == (_ranking(docs, query, 10) if query else [])


def test_search_without_texts_or_queries(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_texts(docs.limit(0), items).count() == 0
    assert search_texts(docs, items.limit(0)).count() == 0
    assert search_texts(docs, items).count() == 1


def test_quality_rules_hold_on_unseen_texts(spark):
    # made-up texts: plain sentences, and shouted, repeated or table-like ones
    rng = random.Random(9)
    rows = []
    for i in range(900):
        words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 80))]
        junk = [" ".join(w.upper() + "!!" for w in words), " ".join(w for w in words for _ in range(6)), " | ".join(words)]
        rows.append((i, junk[i // 4 % 3] if i % 4 == 0 else " ".join(words).capitalize() + ".", int(i % 4 != 0), 7))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, score int")
    model = train_quality(docs.drop("quality"), docs.where("doc_id < 600").select("doc_id", "quality"))
    assert 0 < len(model.weights) < 100
    out = score_quality(docs, model)
    assert out.columns == ["doc_id", "text", "quality", "score"]
    unseen = out.where("doc_id >= 600").collect()
    assert sum((r["score"] >= 0.3) == r["quality"] for r in unseen) >= 0.97 * len(unseen)
    empty = spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string")
    assert len({r["score"] for r in score_quality(empty, model).collect()}) == 1


def test_quality_without_two_classes(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert {r["score"] > 0.5 for r in score_quality(docs, train_quality(docs, labels)).collect()} == {True}
    assert {r["score"] for r in score_quality(docs, train_quality(docs, labels.limit(0))).collect()} == {0.5}
