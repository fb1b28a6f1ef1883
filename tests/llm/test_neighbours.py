import numpy as np

from parcelwatch.llm.neighbours import chi_square_quantile, nearest, search_block

SCHEMA = "vec_id long, embedding array<float>, label int, score double, block int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0, 1.0, 2) for i, v in vectors], SCHEMA)


def brute_force(vectors, k):
    ids, m = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors], dtype=np.float32).astype(float)
    out = {}
    for row in np.flatnonzero(ids % 20 == 0):
        scores = (m * m[row]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -scores)) if j != row][:k]
        out[int(ids[row])] = [(int(ids[j]), float(scores[j])) for j in order]
    return out


def search(df, **options):
    found = {}
    for r in sorted(nearest(df, df.vec_id % 20 == 0, **options).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_recall_against_brute_force(spark):
    draw = np.random.default_rng(2)
    centers = draw.standard_normal((30, 32))
    vectors = [(i, (centers[i % 30] + draw.standard_normal(32) * draw.uniform(0.3, 2)).tolist()) for i in range(3000)]
    want, found = brute_force(vectors, 20), search(table(spark, vectors), block_rows=1100, query_rows=60)
    assert found.keys() == want.keys()
    hits = [len({i for i, _ in want[q]} & {i for i, _ in found[q]}) / 20 for q in want]
    assert np.mean(hits) >= 0.9


def test_most_vectors_are_ruled_out_unseen():
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((200, 64))[draw.integers(0, 200, 8000)] + 0.8 * draw.standard_normal((8000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    ids, asked = np.arange(8000), np.arange(0, 8000, 80)
    scores = vectors[asked] @ vectors.T
    scores[np.arange(100), asked] = -np.inf
    want = np.argsort(-scores, axis=1)[:, :20]
    found = list(search_block(vectors, ids, vectors[asked], asked, 20, 1.0, 0.9, 32))
    assert np.mean([len(set(near) & set(want[i])) / 20 for i, near, _, _ in found]) >= 0.9
    assert np.mean([compared for *_, compared in found]) < 0.5 * 8000


def test_ties_odd_vectors_and_few_candidates(spark):
    vectors = [(i, [1.0, 2.0, 0.5]) for i in range(900)] + [(i, [0.1, 0.2, float(i % 7)]) for i in range(900, 1000)]
    odd = [(2000, None), (2020, [0.0, 0.0, 0.0]), (2040, [1.0, None, 2.0]), (2060, [float("nan"), 1.0, 1.0]), (2080, [float("inf"), 1.0, 1.0]), (2100, []), (5, [1.0, 2.0, 0.5])]
    assert search(table(spark, vectors + odd)) == brute_force(vectors, 20)
    few = [(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [-1.0, 0.0]), (20, [1.0, 2.0, 3.0])]
    assert search(table(spark, few)) == {0: [(1, 0.5), (2, -1.0)]}
    assert search(table(spark, [])) == {}


def test_chi_square_quantile():
    assert abs(chi_square_quantile(0.95, 8) - 15.507) < 0.03
