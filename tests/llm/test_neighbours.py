import numpy as np

from lakewright.llm import neighbours as module


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(module, "INDEX_ROWS", 700)
    monkeypatch.setattr(module, "QUERY_ROWS", 10)
    random = np.random.default_rng(3)
    points = random.standard_normal((2_000, 24)) + 3 * random.standard_normal((20, 24))[random.integers(0, 20, 2_000)]
    points[7] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2_100, None), (2_200, [0.0] * 24), (2_300, [float("nan")] * 24), (2_400, [None] + [1.0] * 23),
           (2_500, [float("inf")] * 24), (None, [1.0] * 24), (2_600, [1.0, 2.0]), (2_700, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in module.nearest_neighbours(table, table.where("vec_id % 100 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 2_000, 100)) and found[100][0] == (7, 0.0)
    right = 0
    for query, got in found.items():
        distance = np.sqrt(((points - points[query]) ** 2).sum(1))
        best = [i for i in np.argsort(distance, kind="stable") if i != query][:10]
        assert len(got) == 10 and got == sorted(got, key=lambda x: (x[1], x[0]))
        assert all(np.isclose(score, distance[i], rtol=1e-12) for i, score in got)
        right += len(set(best) & {i for i, _ in got})
    assert right >= 0.9 * 10 * len(found)


def test_fewer_vectors_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r)[:3] for r in module.nearest_neighbours(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1)]
    assert module.nearest_neighbours(table.where("false"), table).count() == 0
