"""Whitening against plain arithmetic on small vectors made up here."""

from fractions import Fraction
from math import floor

import numpy as np
import pytest

from fxflow.llm.whitening import cross_products, learn_whitening, whitened_components

SCHEMA = "vec_id long, embedding array<float>, n string, dims string"


def test_bit_planes_give_exact_products():
    rng = np.random.default_rng(3)
    for rows in (1, 63, 64, 65, 1000):
        codes = np.column_stack([rng.integers(0, 1 << top, rows) for top in (1, 3, 11, 45)])
        plain = codes.astype(object)
        assert (cross_products(codes) == plain.T @ plain).all()


def test_whitened_rows(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(300, 4)) @ rng.normal(size=(4, 4)) * [1, 1, 0.01, 3]
    base = base.astype(np.float32)
    rows = [((1 << 60) + i, v.tolist(), None, "x") for i, v in enumerate(base)]
    rows += [rows[0], rows[0], (None, base[1].tolist(), None, "x")]  # repeated rows and a missing id
    odd = [(1, None, None, "x"), (2, [1.0, None, 0.0, 0.0], None, "x"), (3, [1.0, float("nan"), 0.0, 0.0], None, "x"),
           (4, [1.0, float("-inf"), 0.0, 0.0], None, "x"), (5, [], None, "x")]
    out = whitened_components(spark.createDataFrame(rows + odd, SCHEMA).repartition(7), components=3).collect()
    assert len(out) == 3 * len(rows)

    codes = [[floor(1024 * float(c)) + 100_000 for c in np.float32(v)] for _, v, _, _ in rows]
    n, sums = len(rows), [sum(c) for c in zip(*codes)]
    deviations = {(r[0], sum((n * x - s) ** 2 for x, s in zip(c, sums))) for r, c in zip(rows, codes)}
    assert {(r.vec_id, int(r.deviation)) for r in out} == deviations and {r.n for r in out} == {n}

    centred = np.array([[float(Fraction(n * x - s, n)) for x, s in zip(c, sums)] for c in codes])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    for k in range(3):
        want = centred @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        got = {r.vec_id: r.whitened for r in out if r.component == k + 1}
        sign = np.sign(got[rows[5][0]] * want[5])
        assert np.allclose([got[r[0]] for r in rows], sign * want, atol=1e-9)
    assert all(r.explained == pytest.approx(values[-1] / values.sum()) for r in out if r.component == 1)
    assert len({r.identity_error for r in out}) == 1 and out[0].identity_error < 1e-9


def test_vectors_that_do_not_spread(spark):
    flat = spark.createDataFrame([(i, [float(i), 1.0], None, None) for i in range(5)], SCHEMA)
    got = {(r.vec_id, r.component): r.whitened for r in whitened_components(flat).collect()}
    assert len(got) == 10 and all((got[i, 2] is None) and abs(abs(got[i, 1]) - abs(i - 2) / 2 ** 0.5) < 1e-9 for i in range(5))
    alone = whitened_components(flat.limit(1)).collect()
    assert [(r.whitened, r.explained, r.identity_error, int(r.deviation)) for r in alone] == [(None, None, None, 0)] * 2
    assert whitened_components(flat.limit(0)).count() == 0
    with pytest.raises(ValueError, match="length"):
        learn_whitening(flat.union(spark.createDataFrame([(9, [1.0], None, None)], SCHEMA)))
