import numpy as np
import pytest

from landfall.llm.whitening import leading_directions, whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, n string, component string"


def _found(spark, rows, folder):
    table = [(i, None if v is None else [None if x is None else float(x) for x in v], "own", None) for i, v in rows]
    spark.createDataFrame(table, SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return whitened_vectors(spark, str(folder)).toPandas()


@pytest.mark.parametrize("size", [1, 2, 3, 40, 130])
def test_directions_are_the_leading_eigenvectors(size):
    spread = np.random.default_rng(size).standard_normal((size, 2 * size))
    covariance = spread @ spread.T
    values, vectors = leading_directions(covariance, 8)
    expected, directions = np.linalg.eigh(covariance)
    assert np.allclose(values, expected[::-1][:8], rtol=1e-12)
    assert np.allclose(np.abs((vectors * directions[:, ::-1][:, :8]).sum(axis=0)), 1, atol=1e-12)


def test_equal_eigenvalues_and_one_at_the_mean_are_split():
    values, vectors = leading_directions(np.diag([3.0, 2, 1, 2, 2]), 4)
    assert np.allclose(values, [3, 2, 2, 2]) and np.allclose(vectors.T @ vectors, np.eye(4))
    assert np.allclose(leading_directions(np.zeros((3, 3)), 2)[0], 0)


def test_coordinates_match_a_plain_computation(spark, tmp_path):
    rng = np.random.default_rng(5)
    usable = (rng.standard_normal((300, 12)) @ np.diag(np.arange(1, 13)) / 20 + 0.3).astype(np.float32)
    usable[7], usable[8] = usable[6], 0
    odd = [(900, None), (901, [np.nan] * 12), (902, [None] + [0.0] * 11), (903, [np.inf] * 12), (904, []), (905, [1e30] * 12)]
    found = _found(spark, [*enumerate(usable), *odd], tmp_path)
    x = np.floor(usable.astype(float) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    whitened = found.pivot(index="vec_id", columns="component", values="whitened")
    assert whitened.index.tolist() == list(range(300)) and whitened.columns.tolist() == list(range(1, 9))
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-9)
    assert found.groupby("vec_id")["deviation"].first().tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(found["explained"][:8], values[::-1][:8] / values.sum()) and set(found["n"]) == {300}
    assert found["identity_error"].max() < 1e-9


def test_lengths_are_whitened_apart_and_flat_directions_have_no_coordinate(spark, tmp_path):
    rows = [(1, [1, 0]), (2, [3, 0]), (2, [3, 0]), (3, [1, 2, 3]), (4, [5])]
    found = _found(spark, rows, tmp_path / "mixed").set_index(["vec_id", "component"]).sort_index()
    assert len(found) == 10 and found.loc[[(1, 1)], "n"].tolist() == [3]
    assert found.loc[[(1, 1)], "whitened"].abs().tolist() == pytest.approx([2**0.5])
    assert found.loc[[(1, 2), (3, 1), (4, 1)], "whitened"].isna().all()
    assert len(_found(spark, [], tmp_path / "none")) == 0
