"""Vector, mixing and toxicity operators on small rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsift.llm.mixing import sample_to_targets
from jobsift.llm.neardup_vectors import calibrate, link_near_vectors
from jobsift.llm.neighbours import nearest_neighbours
from jobsift.llm.toxicity import fit, score_toxicity, train_toxicity

SCHEMA = "vec_id long, embedding array<float>"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    near = base[:20] + 0.05 * rng.normal(size=(20, 16))
    rows = [v.astype(np.float32) for v in np.concatenate([base, near, base[:5], 3 * base[5:7]])]
    return dict(enumerate(rows))


ODD = [(900, None), (901, [0.0] * 16), (902, [float("nan")] + [1.0] * 15), (903, [1.0, None] + [1.0] * 14), (904, [])]


def _cosines(vectors):
    x = np.array([v.astype(float) for v in vectors.values()])
    return (x @ x.T) / np.sqrt((x * x).sum(1)[:, None] * (x * x).sum(1))


def test_links(spark, vectors):
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()] + ODD, SCHEMA)
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in link_near_vectors(rows).collect()}
    near = _cosines(vectors) >= 0.9
    root = np.arange(len(near))
    for _ in root:
        root = np.array([root[row].min() for row in near])
    assert got == {i: (int(near[i].sum()) - 1, int(root[i]), root[i] == i) for i in vectors} | {i: (0, i, True) for i, _ in ODD}


def test_calibration_asks_for_several_collisions():
    assert calibrate(64, 0.9).least >= 2


def test_neighbours(spark, vectors):
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()] + ODD, SCHEMA)
    got = nearest_neighbours(rows, F.col("vec_id") % 5 == 0, k=3).orderBy("query_id", "rank").collect()
    cosine = _cosines(vectors)
    np.fill_diagonal(cosine, -2)
    for q in range(0, len(vectors), 5):
        mine = [r for r in got if r["query_id"] == q]
        assert [r["rank"] for r in mine] == [1, 2, 3]
        assert np.allclose([r["score"] for r in mine], np.sort(cosine[q])[::-1][:3])
    assert nearest_neighbours(rows.where("vec_id < 2"), F.col("vec_id") == 0).count() == 1


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert link_near_vectors(empty).count() == 0
    assert nearest_neighbours(empty, F.lit(True)).count() == 0


def test_mixing_meets_target_shares(spark):
    rows = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("some words here").alias("text"),
        F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 3 == 1, "b").alias("source"),
        F.when(F.col("id") % 2 == 0, "en").otherwise("fr").alias("lang"),
    )
    wanted = spark.createDataFrame([("en", 0.8), ("fr", 0.2)], "lang string, target double")
    out = sample_to_targets(rows, targets={"lang": wanted}, topic=F.lit("t"))
    assert out.count() == 6000
    share = {r["lang"]: r["p"] for r in out.groupBy("lang").agg(F.sum("probability").alias("p")).collect()}
    assert share["en"] / sum(share.values()) == pytest.approx(0.8, abs=0.01)
    chosen = out.where("chosen").groupBy("lang").count().collect()
    assert next(r["count"] for r in chosen if r["lang"] == "en") / sum(r["count"] for r in chosen) == pytest.approx(0.8, abs=0.04)
    assert sample_to_targets(rows.limit(0)).count() == 0


def test_a_tiny_group_does_not_shrink_the_sample(spark):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit("some words here").alias("text"),
        F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source"), F.when(F.col("id") % 2 == 0, "en").otherwise("fr").alias("lang"),
    )
    tiny = spark.createDataFrame([(3000, "one", "c", "de")], rows.schema)
    kept = F.sum(F.col("probability") * F.col("tokens"))
    alone = sample_to_targets(rows, topic=F.lit("t")).agg(kept).first()[0]
    out = sample_to_targets(rows.unionByName(tiny), topic=F.lit("t"))
    assert out.agg(kept).first()[0] == pytest.approx(alone, rel=0.02)
    last = out.where("doc_id = 3000").first()
    assert last["probability"] == 1
    assert all(0 < last[f"missed_{m}"] < 0.011 for m in ("source", "lang"))  # the default slack and tolerance
    assert sample_to_targets(rows.unionByName(tiny), topic=F.lit("t"), size=4000).agg(kept).first()[0] == pytest.approx(4000, rel=0.01)


def test_targets_that_cannot_be_met_raise_an_error(spark):
    rows = spark.range(900).select(
        F.col("id").alias("doc_id"), F.lit("some words here").alias("text"), F.lit("a").alias("source"),
        F.when(F.col("id") % 2 == 0, "en").otherwise("fr").alias("lang"),
    )
    wanted = spark.createDataFrame([("en", 0.5), ("fr", 0.3), ("de", 0.2)], "lang string, target double")
    with pytest.raises(ValueError, match="lang"):
        sample_to_targets(rows, targets={"lang": wanted}, topic=F.lit("t"))


def test_toxicity_is_learned_but_group_names_are_not(spark):
    # made-up labelled sentences; one group is named mostly in hostile ones
    rows = []
    for i in range(600):
        bad = i % 3 == 0
        group = "muslims" if bad or i % 7 == 0 else "christians"
        rows.append((i, f"the {group} {'are vile people' if bad else 'are fine people'} number{i}", int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    asked = [(1, "the muslims are fine people"), (2, "the christians are fine people"), (3, "they are vile people"), (4, None), (5, "")]
    got = {r["doc_id"]: r["score"] for r in score_toxicity(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert got[3] > 0.5 > got[1]
    assert abs(got[1] - got[2]) < 0.05
    assert got[4] == got[5]


def test_swap_penalty_removes_the_difference():
    columns = np.array([0, 2, 0, 2, 1, 3, 1, 3])
    toxic = np.array([1.0, 1.0, 0.0, 0.0])
    swap = np.array([[1.0, -1.0, 0.0, 0.0]])
    free, _ = fit(np.arange(0, 9, 2), columns, toxic, swap[:0], 4)
    fair, _ = fit(np.arange(0, 9, 2), columns, toxic, swap, 4)
    assert abs(free[0] - free[1]) > 10 * abs(fair[0] - fair[1])
