"""Exact top-k search by inner product over a bit-sliced index.

The index keeps the vectors in blocks. In a block, the upper bits of each
attribute are bitmaps over the rows: one per attribute and bit. A query adds
these bitmaps, weighted by its own components, with bitwise carry-save adders,
which gives the bit slices of a rough score for all rows at once. The k highest
rough scores are found from the most significant slice downward. The bits that
were left out can change a score by a known amount only, so every row that could
still be among the best is scored exactly, and no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.workspace import stored
from meterline.sources.tables import read_table

#: Rows of an index block, and queries that are answered together.
BLOCK_ROWS = 32_768
QUERY_ROWS = 1024
#: Upper bits of each attribute that are kept as bitmaps.
SLICES = 5

_BLOCKS = "block int, width int, ids binary, numbers binary"
_HITS = "query_id long, vec_id long, score long"


def quantised(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component as whole numbers; null if one is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product, for each row of ``queries``.

    Both have a ``vec_id`` and whole ``numbers``. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; equal scores go by the smaller ``vec_id``.
    A query never finds rows with its own id, and queries that share an id share
    their ranks. Rows without an id or numbers take no part, and only vectors of
    equal length are compared. Scores must fit a long.
    """
    vectors = vectors.where(F.col("vec_id").isNotNull() & F.col("numbers").isNotNull())
    queries = queries.where(F.col("vec_id").isNotNull() & F.col("numbers").isNotNull())
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    index = stored(_packed(vectors, blocks), "sliced_index")
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    # Every block meets every group of queries, each pair as a task's unit of its own.
    asked = _packed(queries, groups).select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.col("block").alias("group"),
        "width",
        F.col("ids").alias("query_ids"),
        F.col("numbers").alias("query_numbers"),
    )
    spread = index.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    hits = spread.join(asked, ["block", "group", "width"]).mapInArrow(lambda batches: _search(batches, k), _HITS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        hits.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("numbers"))
    return top_k(rows.where(F.col("vec_id") % 50 == 0), rows)


class SlicedBlock:
    """Bitmaps over the rows of a block, and the numbers that they were cut from."""

    def __init__(self, ids: np.ndarray, numbers: np.ndarray):
        self.ids, self.numbers = ids, numbers
        least = numbers.min(axis=0)
        spread = int((numbers.max(axis=0) - least).max(initial=0))
        self.dropped_bits = max(0, spread.bit_length() - SLICES)
        rough = ((numbers - least) >> self.dropped_bits).astype(np.uint8)
        self.slices = np.stack([_bitmap((rough >> bit & 1).T.astype(bool)) for bit in range(SLICES)], axis=1)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the ``k`` best rows, or of all if there are fewer."""
        others = _bitmap(self.ids != query_id)
        total = self._rough_scores(query)
        # The dropped bits can move two rows against each other by at most this many units of the rough score.
        slack = int(np.abs(query).sum()) * ((1 << self.dropped_bits) - 1) >> self.dropped_bits
        least = _kth_highest(total, others, k) - slack - 1
        rows = np.flatnonzero(_bits(_at_least(total, others, least), len(self.ids)))
        scores = self.numbers[rows] @ query
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows][order], scores[order]

    def _rough_scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Bit slices, the lowest first, of the sum of all attributes times the query's components.

        For a negative component the attribute counts down from its highest
        value, which shifts all sums by the same amount and keeps them positive.
        """
        columns: dict[int, list[np.ndarray]] = {}
        weights = np.abs(query)
        signed = np.where((query < 0)[:, None, None], ~self.slices, self.slices)
        for bit in range(int(weights.max(initial=0)).bit_length()):
            chosen = signed[(weights >> bit & 1).astype(bool)]
            for low in range(SLICES):
                columns.setdefault(bit + low, []).append(chosen[:, low])
        total, place = [], 0
        while place <= max(columns, default=-1):
            waiting = np.concatenate(columns.get(place, [self.slices[:0, 0]]))
            while len(waiting) > 1:
                if len(waiting) == 2:
                    waiting = np.concatenate([waiting, np.zeros_like(waiting[:1])])
                threes = len(waiting) // 3
                a, b, c = waiting[: 3 * threes].reshape(3, threes, -1)
                either = a ^ b
                columns.setdefault(place + 1, []).append(a & b | either & c)
                waiting = np.concatenate([either ^ c, waiting[3 * threes :]])
            total.append(waiting[0] if len(waiting) else np.zeros_like(self.slices[0, 0]))
            place += 1
        return total


def _bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words; the words are padded with zeros."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    padding = [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(packed, padding)).view(np.uint64)


def _bits(bitmap: np.ndarray, rows: int) -> np.ndarray:
    return np.unpackbits(bitmap.view(np.uint8), bitorder="little", count=rows)


def _kth_highest(total: list[np.ndarray], rows: np.ndarray, k: int) -> int:
    """The k-th highest sum among the given rows; 0 if there are fewer."""
    value, needed, equal = 0, k, rows
    for place in range(len(total) - 1, -1, -1):
        higher = equal & total[place]
        found = int(np.bitwise_count(higher).sum())
        if found >= needed:
            equal, value = higher, value | 1 << place
        else:
            needed -= found
            equal = equal & ~total[place]
    return value if int(np.bitwise_count(rows).sum()) >= k else 0


def _at_least(total: list[np.ndarray], rows: np.ndarray, value: int) -> np.ndarray:
    """The given rows whose sum is not below a value."""
    if value <= 0:
        return rows
    above, equal = np.zeros_like(rows), rows
    for place in range(len(total) - 1, -1, -1):
        if value >> place & 1:
            equal = equal & total[place]
        else:
            above = above | equal & total[place]
            equal = equal & ~total[place]
    return above | equal


def _packed(vectors: DataFrame, parts: int) -> DataFrame:
    """The vectors in ``parts`` rows of about equal size, one more for each further vector length."""
    return vectors.select("vec_id", "numbers").repartition(parts).mapInArrow(_pack, _BLOCKS)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [batch for batch in batches if batch.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    ids = table["vec_id"].to_numpy()
    numbers = table["numbers"].combine_chunks()
    widths = numbers.value_lengths().to_numpy(zero_copy_only=False)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        flat = numbers.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        values = [[TaskContext.get().partitionId()], [int(width)], [ids[rows].tobytes()], [flat.tobytes()]]
        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(own, kind) for own, kind in zip(values, kinds)], names=["block", "width", "ids", "numbers"]
        )


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            width, ids, numbers, query_ids, query_numbers = (
                batch.column(name)[row].as_py() for name in ("width", "ids", "numbers", "query_ids", "query_numbers")
            )
            ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
            block = SlicedBlock(ids, np.frombuffer(numbers, np.int64).reshape(len(ids), width))
            queries = np.frombuffer(query_numbers, np.int64).reshape(len(query_ids), width)
            found = [block.best(query_id, query, k) for query_id, query in zip(query_ids, queries)]
            columns = [
                np.repeat(query_ids, [len(best) for best, _ in found]),
                np.concatenate([best for best, _ in found]),
                np.concatenate([scores for _, scores in found]),
            ]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["query_id", "vec_id", "score"])
