"""Ranking and sampling helpers against brute force on random rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from epiframe.operators.ranking import top_k, top_one
from epiframe.operators.sampling import sample_per_group


def _rows(seed, n=400):
    rnd = random.Random(seed)
    names = ["a", "b", "B", "ä", " a", "c"]
    return [(rnd.choice("xyz"), rnd.choice(names) + str(rnd.randint(0, 20)),
             rnd.choice([None, rnd.randint(-3, 3), rnd.randint(-3, 3)])) for _ in range(n)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_top_one_matches_brute_force(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "g string, name string, v long")
    got = {r["g"]: (r["name"], r["v"]) for r in top_one(df, ["g"], "v", ["name"]).collect()}
    want = {}
    for g, name, v in rows:
        if v is None:
            continue
        best = want.get(g)
        key = (-v, name.encode("utf-8"))
        if best is None or key < best[0]:
            want[g] = (key, (name, v))
    assert got == {g: w[1] for g, w in want.items()}


@pytest.mark.parametrize("seed", [4, 5])
def test_top_k_matches_brute_force(spark, seed):
    rows = list(set(_rows(seed)))
    df = spark.createDataFrame(rows, "g string, name string, v long").where("v IS NOT NULL")
    got = sorted((r["g"], r["rank"], r["name"], r["v"]) for r in
                 top_k(df, ["g"], [F.col("v").desc(), F.col("name").asc()], 3).collect())
    want = []
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g and r[2] is not None),
                         key=lambda r: (-r[2], r[1].encode("utf-8")))[:3]
        want += [(g, i + 1, r[1], r[2]) for i, r in enumerate(members)]
    assert got == sorted(want)


def test_sample_draws_copies_at_most_as_often_as_they_occur(spark):
    rows = [("m", 1, 1.0, 1.0)] * 40 + [("m", i, float(i), 0.0) for i in range(2, 30)] + [("k", 1, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "model string, record_id long, actual double, prediction double")
    drawn = Counter(tuple(r) for r in sample_per_group(df, ["model"], n=50, seed=7).collect())
    source = Counter(rows)
    assert sum(c for r, c in drawn.items() if r[0] == "m") == 50
    assert sum(c for r, c in drawn.items() if r[0] == "k") == 1
    assert all(c <= source[r] for r, c in drawn.items())
