"""Joins of observations to the station dimension.

The station dimension has one row per station id, so joining to it never
multiplies observation rows. It is broadcast only when its size is checked:
when the optimizer's estimate is far below the limit (free, no job), else by a
bounded count; beyond the limit the join falls back to a shuffle join, which
adaptive execution splits when one station holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000
# Optimizer size estimate (bytes) under which no count is needed: a hundredfold misestimate
# would still be a small broadcast.
TRIVIAL_ESTIMATE_BYTES = 1 << 20


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, when the session exposes it."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def fits_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` is small enough to broadcast.

    A tiny optimizer estimate decides at once; otherwise a count that reads at most
    ``row_limit + 1`` rows proves the bound.
    """
    estimate = estimated_bytes(df)
    if estimate is not None and estimate <= TRIVIAL_ESTIMATE_BYTES:
        return True
    return df.limit(row_limit + 1).count() <= row_limit


def sized_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when its size is checked to be small, else ``df`` itself."""
    return F.broadcast(df) if fits_broadcast(df, row_limit) else df


def unknown_district(location_id) -> F.Column:
    """Placeholder district for a station id missing from the registry: 'Unknown_<id>'."""
    return F.concat(F.lit("Unknown_"), location_id.cast("string"))


def attach_district(rows: DataFrame, stations: DataFrame, id_column: str = "location_id") -> DataFrame:
    """Adds ``district``: the station's district, or 'Unknown_<id>' for unregistered stations.

    Left join, so no observation is dropped; a station with a NULL name also gets the
    placeholder. Rows whose id is NULL get a NULL district.
    """
    dim = stations.select(F.col("location_id").alias("_dim_id"), F.col("district").alias("_dim_district"))
    joined = rows.join(sized_broadcast(dim), F.col(id_column) == F.col("_dim_id"), "left")
    ident = F.col(id_column)
    district = F.when(ident.isNotNull(),
                      F.coalesce(F.col("_dim_district"), unknown_district(ident)))
    return joined.withColumn("district", district).drop("_dim_id", "_dim_district")


def join_known_stations(rows: DataFrame, stations: DataFrame, id_column: str = "location_id") -> DataFrame:
    """Inner join to the station dimension: observations of unregistered stations disappear.

    Adds ``district`` (the registry name, possibly NULL).
    """
    dim = stations.select(F.col("location_id").alias("_dim_id"), F.col("district"))
    return (rows.join(sized_broadcast(dim), F.col(id_column) == F.col("_dim_id"), "inner")
            .drop("_dim_id"))
