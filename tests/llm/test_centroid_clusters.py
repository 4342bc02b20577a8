import hashlib
import math
import random

from ridelake.llm.centroid_clusters import cluster_vectors, embedding_clusters


def plain_clusters(rows, clusters, rounds, dimension, scale, seed=1):
    """(id, cluster, distance) of every usable row and the final centroids, by plain loops."""
    held = [(n, [math.floor(x * scale) for x in v]) for n, v in rows
            if v is not None and len(v) == dimension and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(held, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        inside = {}
        for _, v in held:
            inside.setdefault(nearest(v)[1], []).append(v)
        for k, vectors in inside.items():
            centroids[k] = [sum(xs) // len(vectors) for xs in zip(*vectors)]
    return sorted((n, *reversed(nearest(v))) for n, v in held), centroids


def test_clusters_equal_plain_loops(spark):
    rng = random.Random(5)
    rows = [(n, [rng.choice([-2, 0, 3]) + rng.random() for _ in range(4)]) for n in range(400)]
    rows += [(500, [0.5] * 4)] * 40 + [(501, None), (502, [1.0] * 3), (503, [1.0, None, 1.0, 1.0]), (504, []),
             (505, [float("nan")] * 4), (506, [float("-inf")] * 4), (507, [-0.001, 0.0, -0.0, 0.999])]
    df = spark.createDataFrame([(*r, "x", 7) for r in rows], "vec_id long, embedding array<double>, point string, cluster int")
    got = cluster_vectors(df, 7, 3, 4, 10)
    want, centroids = plain_clusters(rows, 7, 3, 4, 10)
    assert sorted(map(tuple, got.rows.collect())) == want and got.centroids == centroids
    assert sum(got.inertia) == sum(d for _, _, d in want)


def test_few_equal_and_no_vectors(spark):
    rows = [(n, [1.0, 2.0]) for n in range(3)]
    df = spark.createDataFrame(rows + [(None, [1.0, 2.5])], "vec_id long, embedding array<float>")
    got = cluster_vectors(df, 5, 2, 2, 1)
    assert {tuple(r) for r in got.rows.collect()} == {(0, 0, 0), (1, 0, 0), (2, 0, 0), (None, 0, 0)}
    assert got.centroids == [[1, 2]] * 4 and got.inertia == [0] * 4
    assert cluster_vectors(df.where("false")).rows.count() == 0


def test_stored_vectors(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    want, centroids = plain_clusters(rows, 16, 3, 64, 64)
    got = embedding_clusters(spark, folder).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == want
    assert {r.inertia for r in got} == {sum(d for _, _, d in want)}
    for r in got:
        assert r.cluster_inertia == sum(d for _, k, d in want if k == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
