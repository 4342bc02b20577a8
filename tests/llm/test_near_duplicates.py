import random
import re
import time

import pytest

from ridelake.llm import near_duplicates
from ridelake.llm.components import connected_components
from ridelake.llm.near_duplicates import document_components, near_duplicate_components
from tests.llm.texts import odd_documents, prose


def shingles(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest(nodes, links):
    at = {n: n for n in nodes}

    def top(n):
        while at[n] != n:
            n = at[n]
        return n
    for a, b in links:
        a, b = sorted((top(a), top(b)))
        at[b] = a
    return {n: top(n) for n in nodes}


def plain_components(texts, percent=85):
    sets = {n: shingles(t) for n, t in texts.items()}
    by = {}
    for n, s in sets.items():
        for x in s:
            by.setdefault(x, []).append(n)
    pairs = {(a, b) for v in by.values() if len(v) > 1 for a in v for b in v if a < b}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return {n: (len(sets[n]), c) for n, c in smallest(texts, links).items()}


def found(df):
    rows = df.collect()
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}


def family(rng, first, members):
    """Copies of one text with more and more words replaced, and copies of copies."""
    base = prose(rng, 160).split()
    texts, pool = {}, [base]
    for n in range(members):
        words = list(rng.choice(pool))
        for _ in range(rng.randrange(0, 5)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
        pool.append(words)
        texts[first + n] = " ".join(words)
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_all_pairs(spark, seed):
    rng = random.Random(seed)
    texts = {n: t for n, _, t in odd_documents(seed)}
    for k in range(4):
        texts |= family(rng, 1000 * (k + 1), 60)
    ids = list(texts)
    docs = spark.createDataFrame([(n, texts[n], 1, "x") for n in ids], "doc_id long, text string, a int, band string")
    assert found(near_duplicate_components(docs)) == plain_components(texts)


def test_copies_that_lie_apart_are_not_compared_all_with_all(spark, monkeypatch):
    rng, texts = random.Random(6), {}
    base = prose(rng, 150, 10 ** 6).split()
    for n in range(400):
        changed = set(rng.sample(range(150), rng.randrange(1, 9)))
        texts[n] = " ".join(f"new{n}x{k}" if k in changed else w for k, w in enumerate(base))
    compared, confirmed = [], near_duplicates._confirmed

    def counted(pairs, *others):
        compared.append(pairs.count())
        return confirmed(pairs, *others)
    monkeypatch.setattr(near_duplicates, "_confirmed", counted)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert found(near_duplicate_components(docs, 80)) == plain_components(texts, 80)
    assert compared[1] < 2 * len(texts)


def test_stored_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert found(document_components(spark, folder)) == plain_components(texts)


def test_empty_null_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (2, "a b c"), (2, "a b c"), (3, "A B c"), (4, None), (5, None)],
                                 "doc_id long, text string")
    got = sorted((r["doc_id"], r["component_id"]) for r in near_duplicate_components(docs).collect())
    assert got == [(2, 2), (2, 2), (3, 2), (4, 4), (5, 5)]
    assert near_duplicate_components(docs.where("false")).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(4)
    links = [(n, n + 1) for n in range(100, 160)] + [(500, n) for n in range(501, 540)] + [(7, 7), (9, 8), (8, 9)]
    links += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    rng.shuffle(links)
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert got == smallest(nodes, [x for x in links if x[0] != x[1]])


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for n in range(files.size()) if (name := files.apply(n).getName()).startswith("shuffle_")}


def test_finished_steps_hold_no_shuffle_files(spark):
    texts = family(random.Random(8), 0, 60)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    before = shuffle_files(spark)
    components = near_duplicate_components(docs)
    until = time.monotonic() + 20       # files are deleted in the background
    while (left := shuffle_files(spark) - before) and time.monotonic() < until:
        time.sleep(0.2)
    assert not left
    assert found(components) == plain_components(texts)
