"""Find near-duplicate embeddings by hashing them to points of the E8 lattice.

In each of several tables, a unit vector is projected to eight random directions
and belongs to the nearest lattice point. It is also looked up at the lattice
points around that are closest to it, because a similar vector may lie just
across a border. Vectors that meet at a point are compared by their cosine.

The more vectors there are, the more of them would share a point. So in larger
tables a cell is made of two or three lattice points, each with eight directions
of its own, and a vector has about as many others to compare with as in small ones.

Equal vectors are compared once. A pair that meets at several points counts at
the first of them only, so the comparison can return sums per vector instead of
pairs. Points with very many vectors are split into blocks, and every two blocks
are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.components import components
from meterline.sources.tables import read_table
from meterline.workspace import stored



@dataclass(frozen=True)
class Lattice:
    """How vectors are hashed: in ``tables`` ways, to cells of ``points`` lattice points, and looked up in ``probes`` more."""

    points: int
    width: float
    tables: int
    probes: int


#: The lattice for tables of up to so many distinct vectors, and for larger ones. With
#: each, two vectors with a cosine of 0.95 meet in about 99 of 100 cases, closer ones more often.
LATTICES = [
    (20_000, Lattice(points=1, width=1.25, tables=3, probes=6)),
    (100_000, Lattice(points=2, width=2.0, tables=4, probes=6)),
    (500_000, Lattice(points=2, width=1.8, tables=6, probes=6)),
    (3_000_000, Lattice(points=2, width=1.6, tables=8, probes=6)),
    (30_000_000, Lattice(points=3, width=2.0, tables=10, probes=6)),
]
LARGEST_LATTICE = Lattice(points=3, width=1.6, tables=16, probes=12)
#: Rows of vectors and cells that a task makes at a time.
HASHED_ROWS = 20_000
#: Rows of cells, without their vectors, that a task puts in order to count them.
COUNTED_ROWS = 500_000
#: Vectors of one cell that a task compares with each other or with as many others.
BLOCK_ROWS = 2048
#: Pairs of similar vectors whose cells are compared at a time.
PAIRS_AT_ONCE = 10_000

_ROOTS = np.array(
    [
        [s if i == a else t if i == b else 0 for i in range(8)]
        for a, b in combinations(range(8), 2)
        for s, t in product((1, -1), repeat=2)
    ]
    + [signs for signs in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in signs) % 2 == 0]
)
_CELLS = "cell long, own boolean, id long, print long"
_LINKS = "id long, print long, links long, nearest long"


def near_duplicates(embeddings: DataFrame, least_cosine: float = 0.95, seed: int = 11) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``embeddings``.

    ``n_links`` counts the other rows with a cosine of at least ``least_cosine``;
    ``component_id`` is the smallest ``vec_id`` reachable over such links, and
    ``kept`` marks the row that has it. Vectors of different length are never
    linked. Rows without a ``vec_id``, and vectors that are null, empty, zero or
    hold null or non-finite components, link with nothing.
    """
    vector = F.col("embedding").cast(f"array<{_component_type(embeddings)}>")
    rows = embeddings.select(
        "vec_id", vector.alias("vector"), (usable(vector) & F.col("vec_id").isNotNull()).alias("usable")
    ).withColumns({"print": F.xxhash64("vector"), "print2": F.xxhash64(F.lit(seed), "vector")})
    classes = stored(
        rows.where("usable")
        .groupBy("print", "print2")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")),
        "distinct_vectors",
    )
    vectors = classes.count()
    lattice = lattice_for(vectors, least_cosine)
    found = stored(_links(classes, vectors, least_cosine, lattice, seed), "vector_links")
    totals = found.groupBy("id", "print").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("nearest").alias("b")), "vector_components")
    described = (
        classes.select("print", "print2", "id", "copies")
        .join(totals, ["id", "print"], "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select(
            "print",
            "print2",
            F.lit(True).alias("usable"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    joined = rows.drop("vector").join(described, ["print", "print2", "usable"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: all components are finite numbers, and one is not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, whatever their labels."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"))


def lattice_for(vectors: int, least_cosine: float) -> Lattice:
    """The lattice for so many distinct vectors, as wide as the distance between similar ones asks for."""
    lattice = next((lattice for most, lattice in LATTICES if vectors <= most), LARGEST_LATTICE)
    return replace(lattice, width=lattice.width * (max(1 - least_cosine, 1e-4) / 0.05) ** 0.5)


def _component_type(embeddings: DataFrame) -> str:
    """Single precision where the vectors have no more; cosines are taken in double precision all the same."""
    return "float" if embeddings.schema["embedding"].dataType.simpleString() == "array<float>" else "double"


def _links(classes: DataFrame, vectors: int, least_cosine: float, lattice: Lattice, seed: int) -> DataFrame:
    """Per distinct vector and cell: rows linked there, and the smallest id they connect to.

    In most cells no two vectors meet. So the cells are counted without the
    vectors, which are then sent only to those where some are to be compared.
    """
    cells = classes.select("id", "print", "vector").mapInArrow(lambda b: _hash(b, lattice, seed), _CELLS)
    # Rows this small compress well, so by their bytes alone too many would go to one task.
    tasks = 1 + vectors * lattice.tables * (1 + lattice.probes) // COUNTED_ROWS
    cell = Window.partitionBy("cell")
    counted = cells.repartition(tasks, "cell").withColumns({"rows": F.count("*").over(cell), "at_home": F.max("own").over(cell)})
    meeting = (
        counted.where(F.col("at_home") & (F.col("rows") > 1))
        .withColumn("blocks", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int"))
        .withColumn("block", F.pmod(F.col("print"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "cell",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            "block",
            "own",
            "id",
            "print",
        )
    )
    together = ["cell", "low", "high"]
    return (
        meeting.join(classes.select("id", "print", "copies", "vector"), ["id", "print"])
        .repartition(*together)
        .sortWithinPartitions(*together)
        .mapInArrow(lambda b: _compare(b, least_cosine, lattice, seed), _LINKS)
    )


@lru_cache(maxsize=8)
def _directions(size: int, lattice: Lattice, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random projections and shifts of each table and point, and odd factors that mix the points of a cell into a number."""
    random = np.random.default_rng([seed, size])
    shape = lattice.tables, lattice.points
    factors = random.integers(1, 1 << 62, (*shape, 9), np.int64) * 2 + 1
    return random.normal(size=(*shape, size, 8)) / lattice.width, random.uniform(size=(*shape, 1, 8)), factors


def nearest_point(points: np.ndarray) -> np.ndarray:
    """The nearest point of the E8 lattice for every row of eight coordinates."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest whole numbers with an even sum: if it is odd, the least certain one goes the other way."""
    rounded = np.rint(points)
    rest = points - rounded
    odd = rounded.sum(axis=1) % 2 != 0
    rows, worst = np.arange(len(points)), np.abs(rest).argmax(axis=1)
    rounded[rows, worst] += odd * np.where(rest[rows, worst] >= 0, 1, -1)
    return rounded


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def lattice_cells(units: np.ndarray, lattice: Lattice, seed: int) -> np.ndarray:
    """Numbers of the cells of each unit vector: per table its own, then the closest ones around it."""
    projections, shifts, factors = _directions(units.shape[1], lattice, seed)
    cells = np.empty((len(units), lattice.tables, 1 + lattice.probes), np.int64)
    for table in range(lattice.tables):
        numbers, distances = np.zeros((len(units), 1), np.int64), np.zeros((len(units), 1))
        for projection, shift, factor in zip(projections[table], shifts[table], factors[table]):
            points, further = _points_around(units @ projection + shift, lattice.probes)
            mixed = (np.rint(2 * points).astype(np.int64) * factor[:8]).sum(axis=2) + factor[8]
            numbers = (numbers[:, :, None] + mixed[:, None]).reshape(len(units), -1)
            distances = (distances[:, :, None] + further[:, None]).reshape(len(units), -1)
            if numbers.shape[1] > 1 + lattice.probes:
                closest = np.argpartition(distances[:, 1:], lattice.probes - 1, axis=1)[:, : lattice.probes] + 1
                closest = np.concatenate([np.zeros((len(units), 1), np.int64), closest], axis=1)
                numbers, distances = (np.take_along_axis(all_, closest, axis=1) for all_ in (numbers, distances))
        cells[:, table] = numbers
    return cells


def _points_around(places: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest lattice point of each place and ``count`` around it, and how much further (squared) these are."""
    own = nearest_point(places)
    further = 2 - 2 * (places - own) @ _ROOTS.T
    closest = np.argpartition(further, count, axis=1)[:, :count]
    points = np.concatenate([own[:, None], own[:, None] + _ROOTS[closest]], axis=1)
    return points, np.concatenate([np.zeros((len(places), 1)), np.take_along_axis(further, closest, axis=1)], axis=1)


def _by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the vectors of each length."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == sizes[0]).all():
        yield np.arange(len(sizes)), column.flatten().to_numpy(zero_copy_only=False).reshape(len(sizes), sizes[0])
        return
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), size)


def _hash(batches: Iterator[pa.RecordBatch], lattice: Lattice, seed: int) -> Iterator[pa.RecordBatch]:
    """A row per vector and cell where it is to be found or looked up."""
    at_once = HASHED_ROWS // (lattice.tables * (1 + lattice.probes))
    for whole in batches:
        for start in range(0, whole.num_rows, at_once):
            batch = whole.slice(start, at_once)
            for rows, vectors in _by_length(batch.column("vector")):
                cells = lattice_cells(_unit(vectors), lattice, seed)
                per_row = cells.shape[1] * cells.shape[2]
                own = np.zeros(cells.shape, bool)
                own[:, :, 0] = True
                known = batch.select(["id", "print"]).take(pa.array(np.repeat(rows, per_row)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells.ravel()), pa.array(own.ravel()), *known.columns],
                    names=["cell", "own", *known.schema.names],
                )


def _starts(rows: pa.RecordBatch) -> np.ndarray:
    """Where the rows of each cell and pair of blocks begin."""
    keys = np.stack([rows.column(name).to_numpy() for name in ("cell", "low", "high")], axis=1)
    return np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1])


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in parts that end where a cell or pair of blocks ends, each at most two blocks long or a single pair."""
    most = 2 * BLOCK_ROWS
    rest = None
    for part in (batch.slice(start, most) for batch in batches for start in range(0, batch.num_rows, most)):
        rows = pa.concat_batches([rest, part]) if rest else part
        starts = _starts(rows)
        begin = 0
        while begin < starts[-1]:  # the last cell may go on in the next part
            following = starts[starts > begin]
            end = following[following <= begin + most].max(initial=following[0])
            yield rows.slice(begin, end - begin)
            begin = end
        rest = rows.slice(begin)
    if rest:
        yield rest


def _compare(
    batches: Iterator[pa.RecordBatch], least_cosine: float, lattice: Lattice, seed: int
) -> Iterator[pa.RecordBatch]:
    for cells in _whole_cells(batches):
        for rows, vectors in _by_length(cells.column("vector")):
            same = cells if len(rows) == cells.num_rows else cells.take(pa.array(rows))
            links = _linked(same, _unit(vectors), least_cosine, lattice, seed)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in links], names=["id", "print", "links", "nearest"])


def _similar(units: np.ndarray, own: np.ndarray, starts: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of similar vectors in the same cell, the left one at home there."""
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(own)]):
        here = start + np.flatnonzero(own[start:end])
        if len(here) and end - start > 1:
            a, b = np.nonzero(units[here] @ units[start:end].T >= least_cosine)
            left.append(here[a])
            right.append(start + b)
    return np.concatenate(left), np.concatenate(right)


def _linked(
    rows: pa.RecordBatch, units: np.ndarray, least_cosine: float, lattice: Lattice, seed: int
) -> tuple[np.ndarray, ...] | None:
    """Sums of the links that count in these cells; nothing if there are none."""
    own = rows.column("own").to_numpy(zero_copy_only=False)
    left, right = _similar(units, own, _starts(rows), least_cosine)
    cell, low, high, block, ids, prints, copies = (
        rows.column(name).to_numpy() for name in ("cell", "low", "high", "block", "id", "print", "copies")
    )
    # A pair of two vectors at home here is seen from both; it is taken from the one further down.
    counts = (~own[right] | (right < left)) & (prints[left] != prints[right])
    counts &= (low == high)[left] | (block[left] != block[right])
    left, right = left[counts], right[counts]
    if not len(left):
        return None
    involved, positions = np.unique(np.concatenate([left, right]), return_inverse=True)
    cells = lattice_cells(units[involved], lattice, seed)
    a, b = positions[: len(left)], positions[len(left) :]
    parts = [slice(start, start + PAIRS_AT_ONCE) for start in range(0, len(left), PAIRS_AT_ONCE)]
    first = np.concatenate([_first_meeting(cells[a[part]], cells[b[part]]) for part in parts]) == cell[left]
    left, right, a, b = left[first], right[first], a[first], b[first]
    if not len(left):
        return None
    links = np.zeros(len(involved), np.int64)
    np.add.at(links, a, copies[right])
    np.add.at(links, b, copies[left])
    nearest = ids[involved]
    while True:
        before = nearest.copy()
        np.minimum.at(nearest, a, before[b])
        np.minimum.at(nearest, b, before[a])
        if (nearest == before).all():
            linked = links > 0
            return ids[involved][linked], prints[involved][linked], links[linked], nearest[linked]


def _first_meeting(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first cell where pairs of vectors meet: one is at home there, the other too or looks there."""
    at_a = (a[:, :, :1] == b).any(axis=2)
    at_b = (b[:, :, :1] == a).any(axis=2)
    table = (at_a | at_b).argmax(axis=1)
    rows = np.arange(len(a))
    home_a, home_b = a[rows, table, 0], b[rows, table, 0]
    both = np.minimum(home_a, home_b)
    return np.where(at_a[rows, table], np.where(at_b[rows, table], both, home_a), home_b)
