"""Similar vectors against comparing all pairs."""

import numpy as np
import pytest

from strainscope.llm import vectors

SCHEMA = "vec_id long, embedding array<double>, label int, n_links long, component int"


def table(rng):
    near = [rng.normal(size=40) for _ in range(6)]
    rows = [rng.normal(size=40) for _ in range(150)]
    # around 0.9, and chains whose ends are further apart than neighbours
    for v in near:
        rows += [v * rng.uniform(0.1, 1e6) + rng.normal(size=40) * np.linalg.norm(v) / 40 ** 0.5 * rng.uniform(0.1, 0.6)
                 for _ in range(25)]
        step = rng.normal(size=40)
        rows += [v + step * k * 0.3 for k in range(8)]
    rows = [list(map(float, r)) for r in rows] + [rows[3].tolist()] * 30
    odd = [None, [], [0.0] * 40, [1.0, None], [float("nan")] * 40, [float("inf"), 1.0], [1.0, 2.0], [1e200, 2e200]]
    ids = rng.permutation(10 * len(rows + odd))[:len(rows + odd)]
    return [(int(i), r, k % 3, 5, 1) for k, (i, r) in enumerate(zip(ids, rows + odd))]


def plain(rows):
    usable = {i: np.pad(r, (0, 40 - len(r))) for i, r, *_ in rows
              if r and all(v is not None and np.isfinite(v) for v in r) and any(r)}
    ids = sorted(usable)
    unit = np.array([usable[i] / np.abs(usable[i]).max() for i in ids])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    label = np.arange(len(ids))
    for _ in ids:
        label = np.minimum(label, np.where(near, label, len(ids)).min(axis=1))
    out = {i: (int(near[k].sum()), ids[label[k]]) for k, i in enumerate(ids)}
    return {i: out.get(i, (0, i)) for i, *_ in rows}


@pytest.mark.parametrize("block, tile", [(32_768, 2048), (40, 16)])
def test_links_and_components_equal_all_pairs(spark, monkeypatch, block, tile):
    # the functions travel to the workers with the sizes in force there, so blocks are set here only
    monkeypatch.setattr(vectors, "BLOCK", block)
    rows = table(np.random.default_rng(block))
    out = vectors.similar_vectors(spark.createDataFrame(rows + rows[:9], SCHEMA)).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in out} == plain(rows)
    assert len(out) == len(rows) and all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in out)
    order = vectors.Order.learn(np.eye(8), 4)
    x = vectors.unit_rows(spark.createDataFrame([(r,) for _, r, *_ in rows[:200]], "e array<double>").toArrow().column(0)
                          .combine_chunks(), 40)
    monkeypatch.setattr(vectors, "TILE", tile)
    links, _ = vectors.compare(np.arange(200), x, np.zeros(200, bool), np.eye(40))
    assert (links == (x @ x.T >= 0.9).sum(axis=1) - 1).all() and len(order.cuts) == 2


def test_empty_table(spark):
    assert vectors.similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_boxes_lie_no_further_than_their_vectors():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 12))
    order = vectors.Order.learn(x, 16)
    turned = x @ order.turn
    part, gaps = order.parts(turned), order.gaps(turned)
    apart = ((turned[:, None] - turned[None]) ** 2).sum(axis=2)
    assert len(set(part)) == 16 and (gaps[:, part] <= apart + 1e-9).all()
