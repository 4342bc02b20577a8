import hashlib
import random
import re

from ridelake.llm.repeated_passages import ANCHOR, COVER, PERIOD, WINDOW, documents_without_repeats, remove_repeated_passages
from tests.llm.texts import odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_removal(texts):
    words = {n: WORD.findall(t or "") for n, t in texts.items()}
    first = {}
    for n in sorted(words):
        for i in range(len(words[n]) - 49):
            first.setdefault(tuple(words[n][i:i + 50]), n)
    out = {}
    for n, w in words.items():
        gone = {i + k for i in range(len(w) - 49) if first[tuple(w[i:i + 50])] < n for k in range(50)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out[n] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def found(df):
    return {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in df.collect()}


def test_cover_aligns_any_two_places():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))
    assert ANCHOR + PERIOD - 1 == WINDOW


def test_removal_equals_a_plain_search(spark):
    rng = random.Random(9)
    texts = {n: t for n, _, t in odd_documents()}
    passages = [prose(rng, n).strip() for n in (49, 50, 51, 80, 30, 200)]
    for n in range(100, 180):
        parts = [prose(rng, rng.randrange(0, 70)) for _ in range(3)]
        texts[n] = " ".join([parts[0], rng.choice(passages), parts[1], rng.choice(passages)[rng.randrange(60):], parts[2]])
    texts |= {300: "Tre " * 500, 301: "Tre " * 49, 302: "Tre " * 50}
    docs = spark.createDataFrame([(n, t, 1, "x") for n, t in texts.items()], "doc_id long, text string, hash int, lo string")
    assert found(remove_repeated_passages(docs)) == plain_removal(texts)


def test_stored_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert found(documents_without_repeats(spark, folder)) == plain_removal(texts)


def test_missing_and_repeated_ids(spark):
    text = " ".join(f"w{n}" for n in range(60))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text), (3, None)], "doc_id long, text string")
    got = sorted((str(r["doc_id"]), r["n_removed"], r["kept_text"] == text) for r in remove_repeated_passages(docs).collect())
    assert got == [("1", 0, True), ("1", 0, True), ("2", 60, False), ("3", 0, False), ("None", 0, True)]
    assert remove_repeated_passages(docs.where("false")).count() == 0
