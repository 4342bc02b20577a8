from collections import Counter, defaultdict

import pytest

from ridelake.llm.source_mix import plan_mix, source_targets, take_mix
from tests.llm.texts import odd_documents, prose

import random


def plain_targets(sizes):
    """Share out by weight, stop full sources, share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] >= 2 * sizes[s]}
        if not full:
            return target | share
        for s in full:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
        open_ -= full
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100, "d": 100}, {"a": 1, "b": 1000, None: 7, "é": 0}, {"a": 5}, {"a": 0, None: 0},
    {f"s{k}": 10 * k for k in range(12)}])
def test_targets_equal_repeated_sharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(rows).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def test_plan_comes_near_its_targets_and_repeats(spark):
    rng = random.Random(3)
    rows = [(n, f"s{n % 5}" if n % 3 else "hot", prose(rng, rng.randrange(1, 60))) for n in range(1500)]
    rows += [(5000 + n, "hot", "same words here") for n in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    plan = plan_mix(docs).collect()
    assert sorted(plan) == sorted(plan_mix(docs.repartition(7, "text")).collect())
    taken, target, size = Counter(), {}, defaultdict(int)
    for r in plan:
        assert 0 <= r["copies"] <= 2
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
        size[r["source"]] += r["size"]
    assert target == pytest.approx(plain_targets(size))
    assert all(abs(taken[s] - target[s]) <= 61 for s in target)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(*r, 1) for r in odd_documents()], "doc_id long, source string, text string, copies int")
    plan = plan_mix(docs)
    rows = plan.collect()
    assert len(rows) == docs.count() and all(r["size"] is not None and r["target"] is not None for r in rows)
    got = Counter(r["doc_id"] for r in take_mix(docs, plan).collect())
    assert got == Counter({r["doc_id"]: r["copies"] for r in rows if r["copies"]})
    assert take_mix(docs, plan).columns == docs.columns
    empty = docs.where("false")
    assert plan_mix(empty).count() == 0 and take_mix(empty, plan_mix(empty)).count() == 0
    assert plan_mix(docs.union(docs)).count() == 2 * len(rows)
