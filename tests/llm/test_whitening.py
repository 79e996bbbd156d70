"""Whitened embeddings against plain arithmetic, and eigenvectors of matrices whose answer is known."""

import numpy as np
import pytest

from tablefeed.llm import jobs, whitening


def by_hand(vectors, components=32):
    """Whole-number vectors, their deviations in Python integers, and components from a double-precision solver."""
    x = [[int(np.floor(64 * float(c))) + 1_000_000 for c in v] for v in vectors]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    deviations = [sum((n * a - s) ** 2 for a, s in zip(row, sums)) for row in x]
    centred = np.array([[(n * a - s) / n for a, s in zip(row, sums)] for row in x])
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return deviations, centred @ axes / np.sqrt(values), values / np.trace(covariance)


def test_embeddings_as_computed_by_hand(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()
    whole = {r.vec_id: r.embedding for r in table if r.embedding and all(c is not None and np.isfinite(c) for c in r.embedding)}
    found = jobs.whitened_vectors(spark, data_dir)
    assert [f.simpleString() for f in found.schema] == [f.strip().replace(" ", ":").replace("long", "bigint") for f in jobs.WHITENED_SCHEMA.split(",")]
    rows = sorted(found.collect())
    ids = sorted(whole)
    assert [(r.vec_id, r.component) for r in rows] == [(i, c) for i in ids for c in range(1, 33)]
    deviations, white, explained = by_hand([whole[i] for i in ids])
    assert {r.n for r in rows} == {len(ids)} and {r.vec_id: r.deviation for r in rows} == dict(zip(ids, deviations))
    got = np.array([r.whitened for r in rows]).reshape(-1, 32)
    assert np.allclose(got * np.sign((got * white).sum(0)), white, atol=1e-8)
    assert np.allclose([r.explained for r in rows[:32]], explained, rtol=1e-10)
    assert {r.identity_error for r in rows} == {rows[0].identity_error} and rows[0].identity_error < 1e-10


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 5, 30),
        np.r_[1 + 1e-12 * np.arange(5), 1.5 + 1e-7 * np.arange(9), np.linspace(2, 3, 20)],
        1 + 1e-8 * np.arange(30),
        np.ones(12),
        np.r_[np.zeros(6), 1e-12 * np.arange(1, 5), 1 + np.arange(10)],
        np.array([3.0]),
    ],
    ids=["apart", "clusters", "all close", "equal", "nearly none", "one"],
)
def test_eigenvectors_of_close_eigenvalues(values):
    n = len(values)
    turn = np.linalg.qr(np.random.default_rng(n).normal(size=(n, n)))[0].astype(whitening.WIDE)
    for _ in range(3):
        turn = turn @ (1.5 * np.eye(n) - 0.5 * (turn.T @ turn))
    matrix = turn * values @ turn.T
    found, vectors = whitening.eigenvectors(matrix)
    assert np.abs(np.sort(found) - np.sort(values)).max() < 1e-15 * max(values)
    assert np.abs(vectors.T @ vectors - np.eye(n)).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-15 * max(values)


def test_tables_without_variance(spark, tmp_path):
    def run(name, rows):
        table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, row string, label int")
        table.write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        return jobs.whitened_vectors(spark, f"{tmp_path}/{name}").collect()

    assert run("none", []) == run("incomplete", [(1, None, "", 1), (2, [], "", 1), (3, [1.0, None], "", 1), (4, [float("inf"), 0.0], "", 1)]) == []
    same = run("same", [(i, [0.5, -0.25], None, None) for i in range(5)])
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in same] == [(5, 0, 0.0, 0.0, 0.0)] * 10
    line = run("line", [(i, [float(i), 2.0 * i], None, None) for i in range(-4, 5)])
    assert {r.component: r.explained for r in line} == pytest.approx({1: 1.0, 2: 0.0}) and line[0].identity_error < 1e-12
    with pytest.raises(ValueError, match="different lengths"):
        run("lengths", [(1, [1.0], "", 1), (2, [1.0, 2.0], "", 1)])


def test_deviations_beyond_a_long_are_null():
    model = whitening.Whitening(3, np.array([3 * 2**40, 0]), np.ones(2), np.eye(2), 2.0)
    x = np.array([[2**40, 1], [0, 0], [2**40 + 10**9, 0]])
    assert whitening.deviations(x, model) == [9, None, (3 * 10**9) ** 2 if 9 * 10**18 < 2**63 else None]
