"""Whitened embeddings against a full eigendecomposition of the same vectors."""

import math

import numpy as np
import pytest

from riskstream.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int"


def expected(vectors):
    """Whitened coordinates (up to sign), shares of variance and deviations, all at once."""
    whole = np.array([[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for v in vectors])
    distinct = np.unique(whole, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, parts = np.linalg.eigh(centred.T @ centred / n)
    values, parts = values[::-1][:16], parts[:, ::-1][:, :16]
    kept = values > values[0] * 1e-9
    return ((whole - sums / n) @ parts[:, kept] / np.sqrt(values[kept]),
            values[kept] / np.trace(centred.T @ centred / n),
            [sum(int(d) ** 2 for d in n * row - sums) for row in whole], n)


@pytest.mark.parametrize("size,rows", [(64, 300), (20, 200), (3, 50), (40, 6)])
def test_equals_full_decomposition(spark, size, rows):
    random = np.random.default_rng(size)
    vectors = (random.standard_normal((rows, size)) * np.linspace(1, 4, size)).round(3)
    vectors[rows // 2:rows // 2 + 3] = vectors[0]
    # Vectors made up for the test; the last five can't be used.
    table = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [
        (9001, None, 0), (9002, [], 0), (9003, [None] + [1.0] * (size - 1), 0),
        (9004, [math.nan] * size, 0), (9005, [1.0] * (size + 1), 0)]
    found = whitening.whiten(spark.createDataFrame(table, SCHEMA)).toPandas()
    wanted, explained, deviations, n = expected(vectors)
    found = found.sort_values(["vec_id", "component"])
    assert found.vec_id.nunique() == rows and (found.n == n).all()
    got = found.whitened.to_numpy().reshape(rows, -1)
    assert got.shape == wanted.shape
    signs = np.sign((got * wanted).sum(axis=0))
    assert np.abs(got - wanted * signs).max() < 1e-7
    assert found.explained.to_numpy()[:len(explained)] == pytest.approx(explained, rel=1e-9)
    assert found.deviation.to_numpy().reshape(rows, -1)[:, 0].tolist() == deviations
    assert found.identity_error.max() < 1e-9


def test_filter_finds_the_top_of_a_wide_spectrum():
    random = np.random.default_rng(5)
    turn = np.linalg.qr(random.standard_normal((400, 400)))[0]
    values = np.r_[1e6, 1e5, np.linspace(50, 1, 398)]
    passes = []

    def product(columns):
        passes.append(columns.shape[1])
        return turn @ (values[:, None] * (turn.T @ columns))

    found = whitening.leading_spectrum(product, 400, 8)
    assert found.values == pytest.approx(values[:8], rel=1e-9)
    assert np.abs(np.abs((turn[:, :8] * found.vectors).sum(axis=0)) - 1).max() < 1e-6
    assert set(passes) == {16}


def test_tables_without_spread(spark):
    empty = spark.createDataFrame([], SCHEMA)
    same = spark.createDataFrame([(1, [1.0, 2.0], 0), (None, [1.0, 2.0], 0)], SCHEMA)
    assert whitening.whiten(empty).columns == whitening.whiten(same).columns
    assert whitening.whiten(empty).collect() == whitening.whiten(same).collect() == []


def test_null_and_repeated_ids_keep_their_rows(spark):
    rows = [(None, [0.0, 1.0], 0), (2**62 + 1, [3.0, 1.5], 0), (2**62 + 1, [3.0, -1.5], 0)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.vec_id or 0, r.component) for r in found.collect()) == [
        (0, 1), (0, 2), *[(2**62 + 1, c) for c in (1, 1, 2, 2)]]


def test_large_numbers_stay_exact():
    rows = np.array([[1 << 50, 3], [5, 7]])
    sums = [int(total) for total in rows.sum(axis=0)]
    assert whitening._deviations(rows, 2, sums) == [None, None]
    rows //= 1 << 20
    sums = [int(total) for total in rows.sum(axis=0)]
    assert whitening._deviations(rows, 2, sums) == [1 << 60, 1 << 60]
