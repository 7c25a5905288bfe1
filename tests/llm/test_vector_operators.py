import numpy as np
import pytest

from landfall.llm import embedding_dedup, nearest_neighbours
from landfall.llm.components import connected_components
from landfall.llm.embedding_dedup import near_duplicate_vectors
from landfall.llm.nearest_neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>"


@pytest.fixture(scope="module")
def vectors():
    """Random vectors with copies, a large dense group, pairs and rows without a direction."""
    rng = np.random.default_rng(5)
    plain = rng.standard_normal((900, 24))
    dense = plain[0] + 0.05 * rng.standard_normal((150, 24))
    pairs = plain[1:60] * 3 + 0.05 * rng.standard_normal((59, 24))
    rows = np.concatenate([plain, dense, pairs, plain[70:75]]).astype(np.float32)
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23, []]
    return [(i, r.tolist()) for i, r in enumerate(rows)] + [(5000 + i, r) for i, r in enumerate(odd)], rows


def _cosines(rows):
    units = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    return units @ units.T


def test_links_match_all_pairs(spark, vectors):
    table, rows = vectors
    linked = _cosines(rows) >= 0.95
    np.fill_diagonal(linked, False)
    label, before = np.arange(len(rows)), None
    while before is None or (before != label).any():
        before, label = label, np.minimum(label, np.where(linked, label, len(rows)).min(1))
    found = near_duplicate_vectors(spark.createDataFrame(table, SCHEMA)).toPandas().set_index("vec_id").sort_index()
    usable = found.loc[: len(rows) - 1]
    assert (usable["n_links"] == linked.sum(1)).all() and (usable["component_id"] == label).all()
    odd = found.loc[[i for i, _ in table[len(rows) :]]]
    assert (odd["n_links"] == 0).all() and odd["kept"].all()


def test_dense_groups_are_joined_by_the_links_between_them(spark):
    rng = np.random.default_rng(3)
    centres = np.zeros((2, 24))
    centres[0, 0], centres[1, :2] = 1, (0.965, np.sqrt(1 - 0.965**2))
    rows = (np.repeat(centres, 20, axis=0) + 1e-3 * rng.standard_normal((40, 24))).astype(np.float32)
    assert (_cosines(rows) >= 0.95).all()
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], SCHEMA)
    assert {(r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()} == {(39, 0)}


def test_missed_links_are_an_error(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = np.repeat(rng.standard_normal((300, 24)), 2, axis=0) + 1e-3 * rng.standard_normal((600, 24))
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], SCHEMA)
    nothing = spark.createDataFrame([], "id long, other long, score double")
    monkeypatch.setattr(embedding_dedup, "_descend", lambda classes, threshold: nothing)
    assert near_duplicate_vectors(table).where("n_links = 1 and component_id = vec_id - vec_id % 2").count() == 600
    monkeypatch.setattr(embedding_dedup, "_links_across", lambda members, threshold, seed: nothing.selectExpr("id as a", "other as b"))
    monkeypatch.setattr(embedding_dedup, "AUDITED", 20)
    monkeypatch.setattr(embedding_dedup, "MOST_ROUNDS", 2)
    with pytest.raises(RuntimeError, match="sampled links"):
        near_duplicate_vectors(table)


def test_neighbours_reach_the_recall(spark, vectors):
    table, rows = vectors
    whole = spark.createDataFrame(table, SCHEMA)
    found = nearest(whole, whole.where("vec_id % 20 = 0")).toPandas()
    scores, met = _cosines(rows), 0
    np.fill_diagonal(scores, -2)
    for query, own in found.groupby("query_id"):
        best = np.sort(scores[query])[::-1][:5]
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and own["score"].is_monotonic_decreasing
        assert np.allclose(own["score"], scores[query][own["vec_id"]], atol=1e-12)
        met += (own["score"] >= best[-1] - 1e-12).sum()
    assert found["query_id"].nunique() == len(range(0, len(rows), 20)) and met >= 0.9 * len(found)


def test_queries_meet_every_block_in_separate_tasks(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "BLOCK_ROWS", 50)
    monkeypatch.setattr(nearest_neighbours, "BLOCK_QUERIES", 20)
    rows = np.repeat(np.random.default_rng(9).standard_normal((60, 24)), 6, axis=0).tolist()
    table = spark.createDataFrame(list(enumerate(rows)), SCHEMA)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        found = nearest(table, table.where("vec_id % 6 = 0")).collect()
    finally:
        spark.conf.unset(merging)
    assert [(r.query_id, r.vec_id) for r in sorted(found)] == [(q, q + i) for q in range(0, 360, 6) for i in range(1, 6)]


def test_rare_queries_reach_the_recall_too(spark):
    rng = np.random.default_rng(8)
    groups = np.repeat(rng.standard_normal((100, 24)), 20, axis=0) + 0.05 * rng.standard_normal((2000, 24))
    rows = np.concatenate([groups, rng.standard_normal((10, 24))]).astype(np.float32)
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], SCHEMA)
    found = nearest(table, table.where("vec_id % 4 = 0 or vec_id >= 2000")).where("vec_id <> query_id").toPandas()
    scores = _cosines(rows)
    np.fill_diagonal(scores, -2)
    found["true"] = found["score"] >= np.sort(scores, axis=1)[found["query_id"], -5] - 1e-12
    alone = found["query_id"] >= 2000
    assert alone.sum() == 50 and found["true"][alone].mean() >= 0.9 and found["true"][~alone].mean() >= 0.9


def test_few_vectors_are_all_returned(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 0.0])], SCHEMA)
    assert [(r.query_id, r.vec_id) for r in nearest(table, table.where("vec_id = 1")).collect()] == [(1, 3), (1, 2)]
    assert nearest(table.limit(0), table.limit(0)).count() == 0
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_each_length_is_compared_by_itself(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.01]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.0, 0.01]), (5, [3.0]), (4, [1.0, 0.0, 0.01])]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {(r.vec_id, r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    assert found == {(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 3), (5, 0, 5)}
    assert {(r.query_id, r.rank, r.vec_id) for r in nearest(table, table).collect()} == {(1, 1, 2), (2, 1, 1), (3, 1, 4), (4, 1, 3)}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(9, i) for i in range(10, 60)] + [(7, 7), (None, 3)]
    found = {r.id: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 9 for i in range(10, 60)}
