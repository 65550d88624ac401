"""Exact order statistics of many columns without sorting a column in one place.

All ranks of all columns are narrowed down together. Quantile sketches bracket each wanted value in a narrow band and
counts prove the bracket; this is repeated inside the bands until each holds few rows. Then the distinct values of
each band are counted, so a value that many rows repeat is one row, and a running count finds the answer. The number
of passes depends on the number of rows alone, and only scalars reach the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Relative accuracy of the bracketing sketch; a band holds about 4/ACCURACY of the rows it is cut from.
ACCURACY = 100_000
# A band of at most this many rows is resolved at once.
BAND_ROWS = 100_000
# Passes that may narrow a band. What a last band still holds beyond BAND_ROWS are repeats of few values.
PASSES = 6


@dataclass
class Band:
    """Rows of ``column`` known to hold the value at ``rank``: ``rows`` of them, with ``below`` smaller ones before."""
    column: str
    rank: int
    rows: int
    below: int = 0
    lowest: object = None
    highest: object = None
    margin: float = 2.0 / ACCURACY

    def holds(self) -> Column:
        value = F.col(self.column)
        return value.isNotNull() if self.lowest is None else value.between(F.lit(self.lowest), F.lit(self.highest))

    def is_wide(self) -> bool:
        return self.rows > BAND_ROWS and self.margin < 0.5 and (self.lowest is None or self.lowest != self.highest)


def _narrow(df: DataFrame, bands: list[Band]) -> None:
    """Cuts every band down around its rank, in one pass for the brackets and one for their proofs."""
    places = [(band.rank - band.below + 0.5) / band.rows for band in bands]
    brackets = df.agg(*(F.percentile_approx(F.when(band.holds(), F.col(band.column)), F.array(
        F.lit(max(0.0, at - band.margin)), F.lit(min(1.0, at + band.margin))), F.lit(ACCURACY)) for band, at in zip(bands, places))).first()
    proofs = df.agg(*(F.struct(F.count_if(F.col(band.column) < F.lit(lowest)), F.count_if(F.col(band.column) <= F.lit(highest)))
                      for band, (lowest, highest) in zip(bands, brackets))).first()
    for band, (lowest, highest), (below, until) in zip(bands, brackets, proofs):
        if below <= band.rank < until and until - below < band.rows:
            band.lowest, band.highest, band.below, band.rows = lowest, highest, below, until - below
        else:
            band.margin *= 10


def values_at_column_ranks(df: DataFrame, ranks: dict[str, list[int]], totals: dict[str, int]) -> dict[str, list]:
    """For each column the values at its 0-based ``ranks`` among its non-NULL values, of which there are ``totals``.

    The columns must have one type. A rank outside 0..total-1 gives None.
    """
    bands = [Band(column, k, totals[column]) for column, wanted in ranks.items() for k in wanted if 0 <= k < totals[column]]
    if not bands:
        return {column: [None] * len(wanted) for column, wanted in ranks.items()}
    for _ in range(PASSES):
        wide = [band for band in bands if band.is_wide()]
        if not wide:
            break
        _narrow(df, wide)
    inside = F.filter(F.array(*(F.when(band.holds(), F.struct(F.lit(i).alias("band"), F.col(band.column).alias("v")))
                                for i, band in enumerate(bands))), lambda row: row.isNotNull())
    distinct = df.select(F.inline(inside)).groupBy("band", "v").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("band").orderBy("v"))
    wanted = F.element_at(F.array(*(F.lit(band.rank - band.below) for band in bands)), F.col("band") + 1)
    hits = distinct.withColumn("upto", upto).filter(F.col("upto") > wanted).groupBy("band").agg(F.min("v").alias("v"))
    found = {(bands[r.band].column, bands[r.band].rank): r.v for r in hits.collect()}  # one row a band
    return {column: [found.get((column, k)) for k in wanted_ranks] for column, wanted_ranks in ranks.items()}


def values_at_ranks(df: DataFrame, column: str, ranks: list[int], total: int) -> list:
    """The values at 0-based ``ranks`` among the ``total`` non-NULL values of ``column``; None for a rank outside."""
    return values_at_column_ranks(df, {column: ranks}, {column: total})[column]
