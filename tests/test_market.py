"""Reports on the job market: re-posted vacancies against a plain comparison
of all pairs, exact quantiles, connected groups and term trends."""

import os
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import oracle
from jobsift.operators.components import connected
from jobsift.operators.quantiles import group_quantiles
from jobsift.operators.similar_texts import group_similar
from jobsift.plans import market


def roots(links, nodes):
    """Plain union of linked nodes: the least node each one is connected with."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def sequences(text):
    found = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(found[i:i + 5]) for i in range(len(found) - 4)}


def plain_groups(texts):
    sets = {k: s for k, t in texts.items() if (s := sequences(t))}
    links = [
        (a, b) for a, b in combinations(sorted(sets), 2)
        if 5 * min(len(sets[a]), len(sets[b])) >= 4 * max(len(sets[a]), len(sets[b]))
        and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])
    ]
    return roots(links, sets)


def partition(pairs):
    groups = {}
    for key, group in pairs:
        groups.setdefault(group, set()).add(key)
    return {frozenset(g) for g in groups.values()}


def test_connected_follows_chains_and_hubs(spark):
    chain = [(i + 1, i) for i in range(100, 160)]
    hub = [(7, i) for i in range(300, 400)]
    odd = [(5, 5), (160, 100), (None, 3), (3, None), (300, 7)]
    df = spark.createDataFrame(chain + hub + odd, "x long, y long")
    got = {r.node: r.root for r in connected(df).collect()}
    assert got == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(300, 400)}}
    assert connected(df.limit(0)).count() == 0


def test_random_links_are_connected(spark):
    rng = random.Random(3)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    got = {r.node: r.root for r in connected(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {n: r for n, r in roots(links, range(400)).items() if n != r}


def test_similar_texts_equal_plain_comparison(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(60)]
    shared = [rng.choice(vocabulary) for _ in range(90)]
    texts = {}
    for n in range(240):
        if n % 4 == 0 and n:  # an edited copy of an earlier text
            base = texts[rng.randrange(n)].split(" ")
            for _ in range(rng.randrange(4)):
                base[rng.randrange(len(base))] = rng.choice(vocabulary)
        else:  # a common passage, mostly below the needed share
            base = shared[: rng.randrange(90)] + [rng.choice(vocabulary) for _ in range(rng.randrange(5, 60))]
        texts[n] = " ".join(base)
    df = spark.createDataFrame(list(texts.items()), "id long, body string").withColumn("size", F.lit("kept"))
    got = group_similar(df, "body").collect()
    want = plain_groups(texts)
    assert partition((r.id, r.text_group) for r in got) == partition(want.items())
    assert len(partition(want.items())) < len(want) and {r["size"] for r in got} == {"kept"}


def test_reposts_ignore_form_and_repeated_rows(spark):
    # Advertisements made up for this test.
    text = "We look for a scientist who likes long walks through large data and good coffee"
    rows = [
        (1, text, 30.0), (1, text, 20.0), (1, text, 20.0), (2, text.upper().replace(" ", " -- "), 10.0),
        (None, text + "!", 40.0), (3, "four words are few", 1.0), (4, "four words are few", 1.0), (5, None, 1.0), (6, "", 1.0),
        (7, "an advertisement of its own without any copy", 1.0),
    ]
    got = market.reposts(spark.createDataFrame(rows, "job_id long, description string, listed_time double")).collect()
    assert {(r.job_id, r.first_listed, r.original_job_id, r.group_size) for r in got} == {
        (1, 20.0, 2, 3), (2, 10.0, 2, 3), (None, 40.0, 2, 3)
    }
    assert len(got) == 3


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repost_groups_of_all_postings(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = spark.read.parquet(os.path.join(folder, "postings.parquet")).select("job_id", "description", "listed_time").collect()
    first = {}
    for r in rows:
        key = (r.job_id, r.description)
        first[key] = min(first.get(key, r.listed_time), r.listed_time)
    keys = list(first)
    members = {}
    for n, root in plain_groups({n: k[1] for n, k in enumerate(keys)}).items():
        members.setdefault(root, []).append(keys[n])
    want = {
        (*k, first[k], min((first[m], m[0]) for m in group)[1], len(group))
        for group in members.values() if len(group) > 1 for k in group
    }
    got = [tuple(r) for r in market.repost_groups(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_group_quantiles_are_exact(spark):
    rows = [("a", float(v)) for v in (1, 2, 3, 10)] + [(None, 5.0), (None, 5.0), ("b", None), ("c", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.low, r.mid) for r in group_quantiles(df, "v", ["g"], {"low": 0.25, "mid": 0.5}).collect()}
    assert got == {"a": (1.75, 2.5), None: (5.0, 5.0), "c": (7.0, 7.0)}


def test_term_trend_counts_jobs_once_a_month(spark):
    day = 86_400_000.0
    rows = [
        (1, "SQL", None, 0.0), (1, "sql again", "Python", day), (2, None, "plain", day), (1, "sql", "", 40 * day),
    ]
    df = spark.createDataFrame(rows, "job_id long, title string, description string, original_listed_time double")
    got = {(r.month, r.term): (r.month_jobs, r.jobs, r.percent, r.month_rank)
           for r in market.term_trend(df, {"x": ("sql", "python"), "y": ("stata",)}).collect()}
    assert got == {
        ("1970-01", "sql"): (2, 1, 50.0, 1), ("1970-01", "python"): (2, 1, 50.0, 1), ("1970-01", "stata"): (2, 0, 0.0, 3),
        ("1970-02", "sql"): (1, 1, 100.0, 1), ("1970-02", "python"): (1, 0, 0.0, 2), ("1970-02", "stata"): (1, 0, 0.0, 2),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [
    (market.salary_by_integration_level, market.SALARY_BY_INTEGRATION_LEVEL_SQL),
    (market.term_demand_trend, market.TERM_DEMAND_TREND_SQL),
], ids=["salary", "terms"])
def test_report_matches_reference_sql(spark, data_root, scale, query, sql):
    folder = os.path.join(data_root, scale)
    oracle.assert_same(query(spark, folder), oracle.duck(folder), sql)
