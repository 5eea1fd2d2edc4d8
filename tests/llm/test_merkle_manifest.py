"""Manifests against trees built one node at a time."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from meterline.llm import merkle_manifest


def sha(*parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(leaves):
    """The root over some digests, and for each the siblings to its left and right, level by level."""
    nodes, paths, places = list(leaves), [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for leaf, place in enumerate(places):
            run = place // 8 * 8
            paths[leaf].append(("".join(nodes[run:place]), "".join(nodes[place + 1 : run + 8])))
        nodes = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        places = [place // 8 for place in places]
    return (nodes[0] if nodes else None), paths


def expected(rows):
    """``(tree, id, leaf)`` rows to their subroot, root and path."""
    trees = sorted({row[0] for row in rows}, key=lambda tree: (tree is not None, (tree or "").encode()))
    members = {tree: sorted((row for row in rows if row[0] == tree), key=lambda row: (row[1] is not None, row[1], row[2])) for tree in trees}
    built = {tree: climb([row[2] for row in members[tree]]) for tree in trees}
    root, tops = climb([built[tree][0] for tree in trees])
    return sorted(
        ((*row, built[tree][0], root, path + tops[i]) for i, tree in enumerate(trees) for row, path in zip(members[tree], built[tree][1])), key=repr
    )


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_paths_equal_those_of_simple_trees(spark, rng, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", levels)
    sizes = {None: 9, "": 1, "de": 8, "en": 700, "é": 64, "fr": 65, **{f"x{i}": 2 for i in range(12)}}
    rows = [(tree, i * 7, sha(str((tree, i)))) for tree, size in sizes.items() for i in range(size)]
    rng.shuffle(rows)
    records = spark.createDataFrame([(*row, "old") for row in rows], "lang string, id long, leaf string, path string")
    found = merkle_manifest.manifest(records, "leaf", "lang", "id")
    assert found.columns == ["lang", "id", "leaf", "subroot", "root", "path"]
    got = sorted(((*row[:5], [tuple(step) for step in row["path"]]) for row in found.collect()), key=repr)
    assert got == expected(rows)
    folded = found.select(merkle_manifest.fold(F.col("leaf"), F.col("path")) == F.col("root")).distinct().collect()
    assert [tuple(row) for row in folded] == [(True,)]


def test_repeated_and_null_keys(spark):
    rows = [("a", 1, sha("x")), ("a", 1, sha("x")), ("a", 1, sha("y"))]
    records = spark.createDataFrame([*rows, ("a", None, sha("z"))], "tree string, `order` long, hash string")
    found = merkle_manifest.manifest(records, "hash", "tree", "order")
    leaves = [sha("z"), *sorted(row[2] for row in rows)]
    assert {row["root"] for row in found.collect()} == {sha(*leaves)} and found.count() == 4


def test_record_digests_tell_nulls_and_borders_apart(spark):
    docs = spark.createDataFrame([(1, "é", None), (1, "", "é")], "a long, b string, c string")
    found = [row[0] for row in docs.select(merkle_manifest.record_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert found == [sha("1:12:é-"), sha("1:10:2:é")]


def test_empty_table(spark):
    records = spark.createDataFrame([], "lang string, id long, leaf string")
    assert merkle_manifest.manifest(records, "leaf", "lang", "id").count() == 0
