"""Lattice hashing against all cosines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from llm.conftest import unite

from meterline.llm import lattice_dedup

SCHEMA = "vec_id long, embedding array<float>"


def similar(random, base, cosine):
    """A vector with the given cosine to a unit vector."""
    side = random.normal(size=base.shape)
    side -= (side * base).sum() * base
    return cosine * base + np.sqrt(1 - cosine**2) * side / np.linalg.norm(side)


@pytest.mark.parametrize("block_rows", [2048, 16])
def test_links_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(lattice_dedup, "BLOCK_ROWS", block_rows)
    random = np.random.default_rng(2)
    bases = random.normal(size=(150, 48))
    bases /= np.linalg.norm(bases, axis=1)[:, None]
    vectors = [*bases, *(similar(random, base, cosine) for base in bases for cosine in (0.955, 0.98))]
    vectors += [similar(random, bases[0], 0.985) for _ in range(60)] + [bases[1] * 3, bases[2], bases[2]]
    vectors = np.array(vectors, np.float32)
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    found = {row["vec_id"]: row for row in lattice_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}

    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    close = units @ units.T >= 0.95
    np.fill_diagonal(close, False)
    counts = np.array([found[i]["n_links"] for i in range(len(rows))])
    assert (counts <= close.sum(axis=1)).all()
    assert counts.sum() >= 0.97 * close.sum()
    groups = unite(range(len(rows)), np.argwhere(np.triu(close)).tolist())
    assert np.mean([found[i]["component_id"] == groups[i] for i in groups]) > 0.97
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in found.values())


@pytest.mark.parametrize("vectors", [10_000, 100_000, 500_000, 3_000_000, 30_000_000, 100_000_000])
def test_tables_of_any_size_find_similar_vectors_with_few_comparisons(vectors):
    random = np.random.default_rng(4)
    lattice = lattice_dedup.lattice_for(vectors, 0.95)
    bases = random.normal(size=(3000, 64))
    bases /= np.linalg.norm(bases, axis=1)[:, None]
    others = np.array([similar(random, base, 0.95) for base in bases])
    cells, other_cells = (lattice_dedup.lattice_cells(units, lattice, 11) for units in (bases, others))
    met = (cells[:, :, :1] == other_cells) | (other_cells[:, :, :1] == cells)
    assert met.any(axis=(1, 2)).mean() > 0.97

    at_home, counts = np.unique(cells[:, :, 0], return_counts=True)
    looked_up = np.isin(cells, at_home)
    meetings = counts[np.searchsorted(at_home, cells[looked_up])].sum() - len(bases) * lattice.tables
    assert meetings / len(bases) ** 2 * vectors < 300


@pytest.mark.parametrize("lattice", [lattice for _, lattice in lattice_dedup.LATTICES[1:]])
def test_links_are_the_same_with_cells_of_several_points(spark, monkeypatch, lattice):
    monkeypatch.setattr(lattice_dedup, "LATTICES", [(1 << 60, lattice)])
    random = np.random.default_rng(6)
    bases = random.normal(size=(100, 64))
    bases /= np.linalg.norm(bases, axis=1)[:, None]
    rows = [(2 * i + j, row.tolist()) for i, base in enumerate(bases) for j, row in enumerate([base, similar(random, base, 0.99)])]
    found = lattice_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(row["vec_id"], row["n_links"], row["component_id"]) for row in found} == {(i, 1, i - i % 2) for i, _ in rows}


def test_nearest_lattice_point_is_nearest():
    points = np.random.default_rng(3).normal(size=(500, 8)) * 2
    nearest = lattice_dedup.nearest_point(points)
    around = nearest[:, None] + lattice_dedup._ROOTS
    distance = ((points - nearest) ** 2).sum(axis=1)
    assert (distance[:, None] <= ((points[:, None] - around) ** 2).sum(axis=2) + 1e-9).all()
    assert distance.max() <= 1 + 1e-9


def test_odd_vectors_link_with_nothing(spark):
    nan, infinite = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [None, 1.0], [nan, 1.0], [infinite, 1.0], [1.0, 2.0, 0.0], [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, vector) for i, vector in enumerate(odd)] + [(None, [1.0, 2.0]), (2, [0.0, 0.0])]
    table = spark.createDataFrame(rows, SCHEMA)
    found = lattice_dedup.near_duplicates(table).collect()
    assert len(found) == len(rows)
    linked = {row["vec_id"]: (row["n_links"], row["component_id"]) for row in found if row["n_links"]}
    assert linked == {7: (1, 7), 8: (1, 7)}
    assert lattice_dedup.near_duplicates(table.limit(0)).count() == 0


def test_vectors_are_hashed_once(spark):
    random = np.random.default_rng(8)
    vectors = random.normal(size=(200, 64))
    rows = [(i, i, 1, vector.tolist()) for i, vector in enumerate([*vectors, vectors[0] * 1.1 + 0.001])]
    classes = spark.createDataFrame(rows, "id long, print long, copies long, vector array<float>")
    links = lattice_dedup._links(classes, len(rows), 0.95, lattice_dedup.lattice_for(100_000, 0.95), 11)
    assert links._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 2  # to hash and to compare
    assert {(row["id"], row["links"], row["nearest"]) for row in links.collect()} == {(0, 1, 0), (200, 1, 0)}


@pytest.mark.parametrize("block_rows", [2048, 3])
def test_cells_are_compared_many_at_a_time(monkeypatch, block_rows):
    random = np.random.default_rng(9)
    bases = random.normal(size=(200, 64))
    bases /= np.linalg.norm(bases, axis=1)[:, None]
    vectors = pa.array([vector.tolist() for base in bases for vector in (base, similar(random, base, 0.99))], pa.list_(pa.float32()))
    numbers = pa.array(range(len(vectors)), pa.int64())
    lattice = lattice_dedup.lattice_for(100_000, 0.95)
    hashed = lattice_dedup._hash(iter([pa.record_batch([numbers, numbers, vectors], ["id", "print", "vector"])]), lattice, 11)
    cells = pa.Table.from_batches(hashed).sort_by("cell")
    zeros = np.zeros(len(cells), np.int32)
    for name, column in {"low": zeros, "high": zeros, "block": zeros, "copies": zeros + 1, "vector": vectors.take(cells["id"].combine_chunks())}.items():
        cells = cells.append_column(name, pa.array(column))

    monkeypatch.setattr(lattice_dedup, "BLOCK_ROWS", block_rows)
    calls, cells_of = [], lattice_dedup.lattice_cells
    monkeypatch.setattr(lattice_dedup, "lattice_cells", lambda units, *rest: calls.append(len(units)) or cells_of(units, *rest))
    batches = cells.combine_chunks().to_batches(max_chunksize=5000)
    found = pa.Table.from_batches(lattice_dedup._compare(iter(batches), 0.95, lattice, 11)).sort_by("id")
    assert [tuple(row.values()) for row in found.to_pylist()] == [(i, i, 1, i - i % 2) for i in range(len(vectors))]
    assert block_rows < 2048 or len(calls) <= 2 * len(batches)


def test_more_vectors_are_counted_in_more_tasks(spark):
    classes = spark.createDataFrame([], "id long, print long, copies long, vector array<float>")
    for vectors, tasks in ((100_000, 6), (1_000_000, 57)):
        links = lattice_dedup._links(classes, vectors, 0.95, lattice_dedup.lattice_for(100_000, 0.95), 11)
        assert f", {tasks}), REPARTITION_BY_NUM" in links._jdf.queryExecution().executedPlan().toString()
