"""Joins of trips to dimensions, with a checked broadcast.

Dimensions (zones, bases, rate codes, payment types) are small by nature but
nothing guarantees it, so a dimension is broadcast only after a bounded check
proves it small in rows and bytes. Trip keys are skewed (one base or pickup
zone can carry a large share of trips), which a broadcast join does not mind
because the trip side is never shuffled. Above the bounds the join is a
shuffle join whose hot keys are split, by adaptive execution when the session
enables skew-join splitting and by explicit salting otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side broadcast to every task: at most this many rows and this many bytes of values.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024
#: A key with at least this share of the rows is spread over several tasks.
HOT_SHARE = 1 / 200

_FIXED_WIDTH = {"boolean": 1, "tinyint": 1, "smallint": 2, "int": 4, "date": 4, "float": 4}


def _value_bytes(df: DataFrame):
    """Bytes of one row's values: UTF-8 length of strings, 8 for wider fixed types, 16 otherwise."""
    parts = []
    for field in df.schema.fields:
        kind = field.dataType.simpleString()
        if kind in ("string", "binary"):
            parts.append(F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0)))
        elif kind in _FIXED_WIDTH:
            parts.append(F.lit(_FIXED_WIDTH[kind]))
        elif kind in ("bigint", "double", "timestamp", "timestamp_ntz") or kind.startswith("decimal"):
            parts.append(F.lit(8))
        else:
            parts.append(F.coalesce(F.octet_length(F.to_json(F.struct(F.col(f"`{field.name}`")))), F.lit(16)))
    total = parts[0]
    for part in parts[1:]:
        total = total + part
    return total


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows and ``max_bytes`` of values, else ``df``.

    The check is one aggregation over at most ``max_rows + 1`` rows, so it
    stays cheap when the side turns out to be large; above either bound the
    join is left to a shuffle join under adaptive execution.
    """
    probe = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), F.sum(_value_bytes(df)).alias("bytes")).first()
    rows, size = probe["rows"], probe["bytes"] or 0
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def hot_keys(df: DataFrame, keys, share: float = HOT_SHARE) -> DataFrame:
    """The values of ``keys`` that at least ``share`` of all rows have, nulls included, with their ``rows``.

    There are never more than ``1 / share`` of them.
    """
    counts = df.groupBy(*keys).agg(F.count("*").alias("rows"))
    return df.sparkSession.createDataFrame(counts.where(F.col("rows") >= max(1, share * df.count())).collect(), counts.schema)


def salted_join(big: DataFrame, small: DataFrame, keys, how: str = "inner", salts: int = 16, share: float = HOT_SHARE) -> DataFrame:
    """Equi-join that spreads hot keys over ``salts`` tasks, for a side too large to broadcast.

    The keys that hold a large share of ``big`` are found first. Only their rows
    take a salt in ``[0, salts)``, from a hash of their own values, and only their
    rows of ``small`` are repeated once per salt value; all others meet as in any
    join. Every big row still meets every matching small row exactly once. The salt
    depends only on the row, so a task recomputed after a lost executor salts its
    rows the same way.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join keeps every row of the salted side only for inner and left joins")
    keys = list(keys)
    hot = F.broadcast(hot_keys(big, keys, share).select(*(F.col(name).alias(f"_hot_{name}") for name in keys), F.lit(salts).alias("_salts")))

    def marked(df: DataFrame) -> DataFrame:
        same = reduce(lambda a, b: a & b, [F.col(name).eqNullSafe(F.col(f"_hot_{name}")) for name in keys])
        return df.join(hot, same, "left").select(*df.columns, F.coalesce("_salts", F.lit(1)).alias("_salts"))

    values = F.xxhash64(*[F.col(f"`{c}`") for c in big.columns])
    salted_big = marked(big).withColumn("_salt", F.pmod(values, F.col("_salts")).cast("int")).drop("_salts")
    salted_small = marked(small).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))).drop("_salts")
    return salted_big.join(salted_small, [*keys, "_salt"], how).drop("_salt")


def skew_safe_join(big: DataFrame, small: DataFrame, keys, how: str = "inner", max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` to a dimension: broadcast when proven small, else a shuffle join that copes with hot keys.

    Above the broadcast bounds the join relies on adaptive execution splitting
    skewed partitions when the session enables it, and salts the keys itself
    otherwise.
    """
    side = broadcast_if_small(small, max_rows)
    if side is not small:
        return big.join(side, list(keys), how)
    conf = big.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled", "true") == "true"
    skew_split = conf.get("spark.sql.adaptive.skewJoin.enabled", "true") == "true"
    if adaptive and skew_split:
        return big.join(small, list(keys), how)
    return salted_join(big, small, keys, how)


def enrich_fhv(fact: DataFrame, bases: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Attach each trip's base type and address: the 16-column enriched trip set.

    Inner equi-join on the exact licence text (case and spaces matter): trips
    of an unknown base drop out and a licence listed k times gives k rows.
    ``ProcessMonth`` is carried after the 16 columns when the fact has it.
    """
    side = bases.select(
        "BaseLicenseNumber",
        "BaseType",
        "AddressBuilding",
        "AddressStreet",
        "AddressCity",
        "AddressState",
        "AddressPostCode",
    )
    joined = skew_safe_join(fact, side, ["BaseLicenseNumber"], "inner", max_rows)
    extra = ["ProcessMonth"] if "ProcessMonth" in fact.columns else []
    return joined.select(
        "BaseLicenseNumber",
        "PickupTime",
        "DropTime",
        "PickupLocationId",
        "DropLocationId",
        "TripYear",
        "TripMonth",
        "TripDay",
        "TripTimeInMinutes",
        "TripType",
        "BaseType",
        "AddressBuilding",
        "AddressStreet",
        "AddressCity",
        "AddressState",
        "AddressPostCode",
        *extra,
    )


def zone_boroughs(zones: DataFrame) -> DataFrame:
    """Distinct ``(LocationID, Borough)`` pairs: an id listed in two boroughs counts in each."""
    return zones.select("LocationID", "Borough").distinct()
