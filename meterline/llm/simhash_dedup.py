"""Find near-duplicate documents by SimHash fingerprints that differ in few bits.

Documents with equal fingerprints collapse first. The 64 bits are then split into
partitions, correlated bits together, and each partition gets its own threshold:
by the pigeonhole principle, thresholds that sum to ``max_distance - partitions + 1``
find every pair (a partition with threshold -1 is not searched). The split and
the thresholds with the lowest estimated cost are chosen by dynamic programming
over candidate counts in a sample; any choice finds the same links. Fingerprints
that agree closely enough on a partition are candidates, and are compared in full.

Where very many different fingerprints agree on a partition, comparing all of
them would take the square of their number. Two fingerprints differ in at most
2r bits exactly if some value lies within r bits of both, so such fingerprints
are linked through these values instead: at most 65 rows each for 2 bits, and
no value has more than 65 of them.
"""

from __future__ import annotations

from itertools import accumulate, combinations
from math import comb

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from meterline.llm.columns import append_columns
from meterline.llm.components import components
from meterline.workspace import stored
from meterline.sources.tables import read_table

BITS = 64
SEED = 42
#: Different fingerprints that are compared pairwise when they agree on a partition.
COMPARED_AT_ONCE = 64
#: Fingerprints that the choice of partitions and thresholds looks at.
PLANNING_SAMPLE = 20_000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Shingles whose bits are counted at one time.
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a whole text, as a signed 64-bit number.

    Words are separated by ASCII white space, and A to Z count as a to z. A bit
    is set if it is set in more than half the hashes of all runs of
    ``shingle_words`` words. Shorter texts hash as a whole; no word gives 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    spans = zip([0, *ends], ends[shingle_words - 1 :]) if len(words) >= shingle_words else [(0, len(joined) + 1)]
    digest = xxhash.xxh64_digest
    hashes = [digest(joined[start : end - 1], SEED) for start, end in spans]
    counts = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), _BLOCK):
        block = np.frombuffer(b"".join(hashes[first : first + _BLOCK]), np.uint8).reshape(-1, 8)
        bits = np.unpackbits(block, axis=1)
        counts += np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=int)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big", signed=True)


def add_fingerprints(docs: DataFrame, shingle_words: int = 3, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the ``fingerprint`` of each text; ``keep`` names the other columns to return."""
    fields = [StructField("fingerprint", LongType())]
    return append_columns(docs, ["text"], fields, lambda texts: [[fingerprint(t, shingle_words) for t in texts]], keep)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Fingerprints link if at most ``max_distance`` bits differ (an even number).
    ``component_id`` is the smallest ``doc_id`` reachable over links. Null and
    empty texts have fingerprint 0 and link like any other; rows without a
    ``doc_id`` join the group of their fingerprint but never name it.
    """
    prints = stored(add_fingerprints(docs, shingle_words, keep=["doc_id"]), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    named = distinct.where(F.col("first_id").isNotNull())
    groups = components(links(named, max_distance), "fingerprint_components")
    by_print = distinct.join(groups, distinct["first_id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Edges ``(a, b)`` between the ``first_id`` of different fingerprints that are close.

    ``prints`` has each ``fingerprint`` once. Close fingerprints are always
    connected by edges, directly or through other fingerprints close to them.
    """
    if max_distance < 2 or max_distance % 2:
        raise ValueError(f"max_distance must be an even number of bits, at least 2: {max_distance}")
    total = prints.count()
    share = min(1.0, PLANNING_SAMPLE / max(total, 1))
    chosen = F.pmod(F.xxhash64("fingerprint"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = prints.where(chosen).select("fingerprint").toArrow()["fingerprint"].to_numpy().view(np.uint64)
    plan = plan_partitions(sample, total, max_distance)

    me = F.struct("fingerprint", "first_id")
    probes = [_probes(part, mask, threshold) for part, (mask, threshold) in enumerate(plan) if threshold >= 0]
    keys = prints.select(me.alias("me"), F.explode(F.concat(*probes)).alias("probe")).select("probe.*", "me")
    crowded = (
        keys.groupBy("part", "value").agg(F.count("*").alias("n")).where(F.col("n") > COMPARED_AT_ONCE)
    ).select("part", "value")
    crowded = stored(crowded, "crowded_partitions")
    alone = keys.join(crowded, ["part", "value"], "left_anti")
    compared = (
        alone.groupBy("part", "value")
        .agg(F.collect_list(F.when(F.col("own"), F.col("me"))).alias("own"), F.collect_list("me").alias("all"))
        .where(F.size("all") > 1)
        .select(F.explode("own").alias("x"), "all")
        .select("x", F.explode(F.filter("all", lambda y: _close(F.col("x"), y, max_distance))).alias("y"))
        .select(F.col("x.first_id").alias("a"), F.col("y.first_id").alias("b"))
    )
    many = keys.join(crowded, ["part", "value"], "left_semi").select("me.*").distinct()
    return compared.unionByName(_links_through_middles(many, max_distance // 2))


def plan_partitions(sample: np.ndarray, total: int, max_distance: int) -> list[tuple[int, int]]:
    """``(bit mask, threshold)`` of each partition, the cheapest over several partition counts.

    The cost of a threshold is the rows it probes plus the candidates it is
    expected to give among ``total`` fingerprints like those of ``sample``.
    """
    best: tuple[float, list[tuple[int, int]]] | None = None
    for parts in range(2, max_distance + 2):
        masks = _correlated_masks(sample, parts)
        costs = [[_cost(sample, total, mask, t) for t in range(max_distance + 1)] for mask in masks]
        # reached[s]: lowest cost so far with thresholds that sum to s
        reached: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for own in costs:
            extended: dict[int, tuple[float, list[int]]] = {}
            for spent, (cost, chosen) in reached.items():
                for threshold in range(-1, max_distance + 1):
                    option = (cost + (own[threshold] if threshold >= 0 else 0.0), [*chosen, threshold])
                    if option < extended.get(spent + threshold, (float("inf"), [])):
                        extended[spent + threshold] = option
            reached = extended
        cost, thresholds = reached[max_distance - parts + 1]
        if best is None or cost < best[0]:
            best = cost, list(zip(masks, thresholds))
    return best[1]


def _correlated_masks(sample: np.ndarray, parts: int) -> list[int]:
    """Split the bits into masks of equal width that hold bits which vary together."""
    bits = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(float)
    spread = bits - (bits.mean(axis=0) if len(bits) else 0)
    related = np.abs(spread.T @ spread)
    free, masks = set(range(BITS)), []
    for part in range(parts):
        width = BITS // parts + (part < BITS % parts)
        group = [min(free)]
        free.remove(group[0])
        while len(group) < width:
            closest = max(sorted(free), key=lambda bit: related[bit, group].sum())
            group.append(closest)
            free.remove(closest)
        masks.append(sum(1 << bit for bit in group))
    return masks


def _flips(mask: int, most: int) -> list[int]:
    """Every change of 0 to ``most`` bits inside a mask."""
    bits = [1 << bit for bit in range(BITS) if mask >> bit & 1]
    return [sum(chosen) for n in range(most + 1) for chosen in combinations(bits, n)]


def _cost(sample: np.ndarray, total: int, mask: int, threshold: int) -> float:
    """Rows that a partition probes, plus the candidates expected to be compared.

    Crowded values do not count: whatever the plan, they are linked through middles.
    """
    width = mask.bit_count()
    probes = sum(comb(width, n) for n in range(threshold + 1))
    scale = total / max(len(sample), 1)
    _, counts = np.unique(sample & np.uint64(mask), return_counts=True)
    counts = counts[counts * scale <= COMPARED_AT_ONCE]
    seen = float((counts * (counts - 1) / 2).sum()) * scale**2
    return probes * total + max(probes * total**2 / 2 / 2**width, seen)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _probes(part: int, mask: int, threshold: int) -> Column:
    """The partition's value of a fingerprint, and the values around it that it looks up."""
    value = F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))
    flips = F.array(*(F.lit(_signed(flip)).cast("long") for flip in _flips(mask, threshold)))
    return F.transform(
        flips,
        lambda flip: F.struct(
            F.lit(part).alias("part"), value.bitwiseXOR(flip).alias("value"), (flip == 0).alias("own")
        ),
    )


def _close(x: Column, y: Column, max_distance: int) -> Column:
    differing = F.bit_count(x["fingerprint"].bitwiseXOR(y["fingerprint"]))
    return (x["first_id"] != y["first_id"]) & (differing <= max_distance)


def _links_through_middles(prints: DataFrame, radius: int) -> DataFrame:
    """Link fingerprints that share a value within ``radius`` bits of each."""
    flips = F.array(*(F.lit(_signed(flip)).cast("long") for flip in _flips((1 << BITS) - 1, radius)))
    around = prints.select("first_id", F.explode(flips).alias("flip"), "fingerprint").select(
        "first_id", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle")
    )
    return (
        around.groupBy("middle")
        .agg(F.collect_list("first_id").alias("ids"))
        .where(F.size("ids") > 1)
        .select(F.explode("ids").alias("a"), F.array_min("ids").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return near_duplicates(docs).withColumn("fingerprint", digits)
