import hashlib
import math
import random
from collections import Counter

import numpy as np

from ridelake.llm.vector_codes import compress_vectors, embedding_codes, nearest_entries


def plain_codes(rows, parts, entries, rounds, scale):
    """{id: (code, error)} and the codebooks, comparing every part with every entry."""
    held = sorted((n, [math.floor(x * scale) for x in v]) for n, v in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(held[0][1]) // parts
    cut = {n: [v[k * width:(k + 1) * width] for k in range(parts)] for n, v in held}
    books = [[cut[n][k] for n, _ in held[:entries]] for k in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), j) for j, e in enumerate(book))

    for _ in range(rounds):
        for k, book in enumerate(books):
            inside = {}
            for v in cut.values():
                inside.setdefault(nearest(v[k], book)[1], []).append(v[k])
            books[k] = [[sum(xs) // len(inside[j]) for xs in zip(*inside[j])] if j in inside else e for j, e in enumerate(book)]
    final = {n: [nearest(part, book) for part, book in zip(v, books)] for n, v in cut.items()}
    return {n: (bytes(j for _, j in v), sum(d for d, _ in v)) for n, v in final.items()}, books


def test_any_known_entry_leads_to_the_nearest():
    rng = np.random.default_rng(1)
    for spread in (2, 9, 60):
        points, book = rng.integers(-spread, spread, (500, 3)), rng.integers(-spread, spread, (20, 3))
        far = ((points[:, None] - book[None]) ** 2).sum(axis=2)
        for known in (np.zeros(500, np.int64), rng.integers(20, size=500), far.argmin(axis=1)):
            entry, distance = nearest_entries(points, known, book)
            assert (entry == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def test_codes_equal_a_full_comparison(spark):
    rng = random.Random(2)
    rows = [(n, [rng.choice([-1, 0, 2]) + rng.random() for _ in range(6)]) for n in range(3, 500)]
    odd = [(0, None), (1, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2, [float("nan")] * 6), (501, [float("inf")] * 6), (502, [])]
    df = spark.createDataFrame([(*r, "x", 7) for r in odd + rows], "vec_id long, embedding array<double>, code string, point int")
    got = compress_vectors(df.repartition(5), ("vec_id", "code", "point"), 3, 11, 2, 10)
    want, books = plain_codes(odd + rows, 3, 11, 2, 10)
    assert {r["row"]["vec_id"]: (bytes(r["code"]), r["error"]) for r in got.rows.collect()} == want
    assert got.codebooks.tolist() == books


def test_few_repeated_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0])] * 3 + [(None, [5.0, 6.0]), (7, [1.0])], "vec_id long, embedding array<float>")
    got = compress_vectors(df, parts=2, entries=9, scale=1)
    assert Counter((r["row"]["vec_id"], bytes(r["code"]), r["error"]) for r in got.rows.collect()) == {
        (1, b"\0\0", 0): 3, (None, b"\3\3", 0): 1}
    assert compress_vectors(df.where("false")).rows.count() == 0


def test_stored_vectors(spark, data_root):
    folder = f"{data_root}/sf0.01"
    stored = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    want, books = plain_codes([(r.vec_id, r.embedding) for r in stored], 16, 64, 2, 256)
    labels = Counter()
    for r in stored:
        labels[r.label] += want[r.vec_id][1]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    got = {tuple(r) for r in embedding_codes(spark, folder).collect()}
    assert got == {(r.vec_id, want[r.vec_id][0].hex(), want[r.vec_id][1], labels[r.label], digest) for r in stored}
