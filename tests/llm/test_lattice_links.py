"""Links between embeddings against all pairs compared one by one."""

from __future__ import annotations

import math

import numpy as np
import pytest

from storefront.llm.lattice_links import embedding_duplicates, joining_pairs, lattice_points, shortest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string, component string, cell string"


def near(rng, vector, cosine):
    """A unit vector at the given cosine to ``vector``."""
    side = rng.normal(size=len(vector))
    side -= side @ vector * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * side / np.linalg.norm(side)


def unit(rng, dim=24):
    vector = rng.normal(size=dim)
    return vector / np.linalg.norm(vector)


def brute_force(rows, least):
    """(n_links, component_id, kept) per id, from the cosines of all pairs."""
    links = {i: set() for i, *_ in rows}
    usable = []
    for i, vector, label in rows:
        if vector and label is not None and None not in vector:
            values = np.float32(vector).astype(float)
            if np.isfinite(values).all() and values.any():
                usable.append((i, values, label))
    for at, (i, u, label) in enumerate(usable):
        for j, v, other in usable[at + 1 :]:
            if label == other and len(u) == len(v) and u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= least:
                links[i].add(j)
                links[j].add(i)
    result = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            for j in links[todo.pop()] - seen:
                seen.add(j)
                todo.append(j)
        result[i] = (len(links[i]), min(seen), min(seen) == i)
    return result


def found(spark, rows, **options):
    df = spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA).repartition(3)
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_duplicates(df, 0.98, **options).collect()}


def clusters(rng):
    """Lone vectors, pairs, a chain and dense groups, some of more rows than small groups have."""
    vectors = [(unit(rng), int(rng.integers(3))) for _ in range(120)]
    for size in (1, 1, 3, 60, 150):
        centre, label = unit(rng), int(rng.integers(3))
        vectors += [(centre, label)] + [(near(rng, centre, rng.uniform(0.985, 1)), label) for _ in range(size)]
    step, label = unit(rng), 1
    for _ in range(12):
        vectors.append((step, label))
        step = near(rng, step, 0.984)
    vectors += [(vectors[0][0], 5), (vectors[0][0] * 3, 5), (vectors[1][0], 6), (vectors[1][0], 6)]
    order = rng.permutation(len(vectors))
    return [(int(i), vectors[i][0].tolist(), vectors[i][1]) for i in order]


@pytest.mark.parametrize("block_rows", [8192, 40, 7])
def test_matches_all_pairs(spark, block_rows):
    """Also where groups are cut into blocks that meet pair by pair."""
    rows = clusters(np.random.default_rng(4))
    assert found(spark, rows, block_rows=block_rows) == brute_force(rows, 0.98)


def test_odd_vectors_link_with_nothing(spark):
    good = [0.5, 0.25, 1.0]
    odd = [None, [], [0.0, 0.0, 0.0], [None, 0.25, 1.0], [float("nan"), 0.25, 1.0], [float("inf"), 0.25, 1.0]]
    rows = [(i, vector, 1) for i, vector in enumerate([good, *odd, good, [0.5, 0.25], [5e37, 2.5e37, 1e38]])]
    rows += [(20, good, None), (21, good, None), (22, good, 2)]
    got = found(spark, rows)
    assert got == brute_force([(i, v, label) for i, v, label in rows if i != 9] + [(9, good, 1)], 0.98)
    assert got[0] == (2, 0, True) and got[7] == (2, 0, False) and got[21] == (0, 21, True)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    good, other = [1.0, 0.0], [0.0, 1.0]
    rows = [(3, good, 1), (3, good, 1), (None, good, 1), (3, other, 1), (None, other, 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted(tuple(r) for r in embedding_duplicates(df).fillna(-1).collect())
    assert got == sorted([(3, 2, 3, True), (3, 2, 3, True), (-1, 2, 3, False), (3, 0, 3, True), (-1, 0, -1, False)])
    assert embedding_duplicates(df.limit(0)).count() == 0


def test_lattice_points_are_the_closest_ones():
    """No neighbour of a point found is closer, and all points belong to the lattice."""
    rng = np.random.default_rng(1)
    points = rng.normal(size=(500, 8)) * 3
    got = lattice_points(points)
    assert (got.sum(axis=1) % 2 == 0).all()
    fractions = np.abs(got - np.rint(got))
    assert ((fractions == 0).all(axis=1) | (fractions == 0.5).all(axis=1)).all()
    steps = shortest_vectors()
    assert steps.shape == (240, 8) and np.allclose((steps**2).sum(axis=1), 2)
    own = ((points - got) ** 2).sum(axis=1)
    around = ((points[:, None] - got[:, None] - steps) ** 2).sum(axis=2).min(axis=1)
    assert (own <= around + 1e-9).all() and own.max() <= 1 + 1e-9


def test_joining_pairs_connect_a_large_group():
    rng = np.random.default_rng(2)
    centres = [unit(rng, 16) for _ in range(40)]
    units = np.array([near(rng, centres[i % 40], 0.995) for i in range(1500)])
    pairs = [(a, b) for left, right in joining_pairs(units, 0.98) for a, b in zip(left, right)]
    assert len(pairs) < 2 * 1500 and all(units[a] @ units[b] >= 0.98 for a, b in pairs)
    label = np.arange(1500)
    for a, b in pairs:
        label[label == label[b]] = label[a]
    assert len(set(label)) == 40 and all(label[i] == label[i % 40] for i in range(1500))
