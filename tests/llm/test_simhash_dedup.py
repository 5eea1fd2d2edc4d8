"""SimHash fingerprints and links against their plain definitions."""

from __future__ import annotations

import re

import numpy as np
import xxhash
from llm.conftest import unite

from meterline.llm import simhash_dedup
from meterline.llm.components import components

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


def plain_fingerprint(text) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = [sum(value >> bit & 1 for value in hashes) * 2 > len(hashes) for bit in range(64)]
    return sum(1 << bit for bit, is_set in enumerate(bits) if is_set)


def test_fingerprints_follow_their_definition(rng):
    texts = [None, "", " \t\n", "One", "one TWO", "a b c", "ÉA\u00a0b  c\x0bd", " ".join(rng.choices(WORDS, k=900))]
    for text in texts:
        assert simhash_dedup.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def close_pairs(prints, distance=2):
    unsigned = np.array(prints, np.int64).view(np.uint64)
    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(unsigned[i + 1 :] ^ unsigned[i]) <= distance):
            yield i, i + 1 + int(j)


def test_groups_equal_brute_force_also_where_fingerprints_crowd(spark, rng):
    crowd = rng.getrandbits(64)
    prints = [rng.getrandbits(64) for _ in range(300)]
    prints += [value ^ 1 << rng.randrange(64) for value in prints[:60]]
    for _ in range(400):
        prints.append(crowd ^ 1 << rng.randrange(20) ^ 1 << rng.randrange(20) ^ 1 << rng.randrange(20))
    prints = sorted({value - (1 << 64) if value >> 63 else value for value in prints})
    table = spark.createDataFrame([(i, value) for i, value in enumerate(prints)], "first_id long, fingerprint long")
    found = {row["node"]: row["component"] for row in components(simhash_dedup.links(table)).collect()}
    expected = unite(range(len(prints)), list(close_pairs(prints)))
    assert {i: found.get(i, i) for i in expected} == expected
    assert len(set(expected.values())) < len(prints) - 100


def test_thresholds_grow_with_the_corpus_and_always_suffice():
    sample = np.random.default_rng(1).integers(0, 1 << 63, 2000, np.uint64)
    plans = [simhash_dedup.plan_partitions(sample, total, 2) for total in (1000, 10**10)]
    assert plans[0] != plans[1]
    for plan in plans:
        assert sum(threshold for _, threshold in plan) == 2 - len(plan) + 1
        assert sum(mask for mask, _ in plan) == (1 << 64) - 1


def test_odd_documents(spark, rng):
    long = " ".join(rng.choices(WORDS, k=30_000))
    rows = [(4, None, 1), (3, "", 1), (9, long, 1), (7, long.upper(), 1), (7, long, 1), (None, long, 1), (None, "x y", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = simhash_dedup.near_duplicates(docs).collect()
    groups = sorted(((row["doc_id"] or 0), row["component_id"] or 0) for row in found)
    assert groups == [(0, 0), (0, 7), (3, 3), (4, 3), (7, 7), (7, 7), (9, 7)]
    assert simhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_components_equal_brute_force(spark, rng):
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(500, i) for i in range(501, 700)]
    edges += [(i, i + 1) for i in range(800, 860)] + [(5, 5), (500, 501)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    linked = {node for edge in edges if edge[0] != edge[1] for node in edge}
    assert len(found) == len(linked)
    assert {row["node"]: row["component"] for row in found} == unite(linked, [e for e in edges if e[0] != e[1]])
