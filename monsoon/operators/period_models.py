"""Linear evapotranspiration models per calendar month, and a year-by-year backtest of the May model.

Spark reduces each month or year to exact sums of products. These few numbers (at most twelve months, or one row per
year) determine the least-squares fit, which is solved in fractions, so a fit that is not unique is recognised.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.functions.exact import exact_sum
from monsoon.operators.modelling import FEATURES, LABEL, et_training_table
from monsoon.sources.observations import drop_incomplete

# The features and the label in the feed's own units, whose products have few decimals.
FEED_COLUMNS = ["precipitation_hours", "sunshine_duration", "wind_speed_10m_max", "et0_fao_evapotranspiration"]
Sums = list[list[Fraction]]


def product_sums(rows: DataFrame, key: str) -> dict[int, Sums]:
    """Per ``key``, the sums of products of every two of (1, features, label)."""
    terms = [F.lit(1.0), *[F.col(c) for c in FEED_COLUMNS]]
    size = range(len(terms))
    sums = rows.groupBy(key).agg(*[exact_sum(terms[i] * terms[j]).alias(f"_{i}_{j}") for i in size for j in size if i <= j])
    return {r[key]: [[Fraction(r[f"_{min(i, j)}_{max(i, j)}"]) for j in size] for i in size]
            for r in sums.collect()}


def least_squares(sums: Sums) -> tuple[list[Fraction], Fraction, Fraction] | None:
    """Intercept and coefficients, squared errors and squared deviations; None when the fit is not unique."""
    n, size = sums[0][0], range(1, len(sums))
    rows = [[sums[i][j] - sums[0][i] * sums[0][j] / n for j in size] for i in size]
    deviations = rows[-1][-1]
    # Eliminating the features leaves the squared errors in the label's own place.
    for k in range(len(rows) - 1):
        if rows[k][k] == 0:
            return None
        for i in range(k + 1, len(rows)):
            factor = rows[i][k] / rows[k][k]
            rows[i] = [a - factor * b for a, b in zip(rows[i], rows[k])]
    slopes: list[Fraction] = []
    for k in reversed(range(len(rows) - 1)):
        known = sum((a * b for a, b in zip(rows[k][k + 1:-1], slopes)), Fraction(0))
        slopes.insert(0, (rows[k][-1] - known) / rows[k][k])
    intercept = (sums[0][-1] - sum(b * s for b, s in zip(slopes, sums[0][1:-1]))) / n
    slopes[1] *= 3600  # sunshine per hour, not per second
    return [intercept, *slopes], rows[-1][-1], deviations


def equation(terms: list[float]) -> str:
    """The fitted model as text: 'ET = 4.2306  -0.5587*precipitation_hours + ...'."""
    parts = [f"{' + ' if b >= 0 else '  '}{b:.4f}*{f}" for b, f in zip(terms[1:], FEATURES)]
    return f"ET = {terms[0]:.4f}{''.join(parts)}"


def monthly_et_models(curated: DataFrame) -> DataFrame:
    """One least-squares model per calendar month, years pooled, with its errors over the same rows."""
    rows = []
    for month, sums in sorted(product_sums(drop_incomplete(curated, FEED_COLUMNS), "month").items()):
        n, fit = int(sums[0][0]), least_squares(sums)
        if fit is None:
            rows.append((month, *[None] * 7, n))
            continue
        terms, errors, deviations = [float(b) for b in fit[0]], fit[1], fit[2]
        r2 = float(1 - errors / deviations) if deviations else None
        rows.append((month, *terms, math.sqrt(errors / n), r2, equation(terms), n))
    return curated.sparkSession.createDataFrame(
        rows, "month INT, intercept DOUBLE, b_precipitation DOUBLE, b_sunshine DOUBLE, b_wind DOUBLE, rmse DOUBLE, "
              "r2 DOUBLE, equation STRING, rows BIGINT")


def et_yearly_backtest(raw: DataFrame) -> DataFrame:
    """For every year but the first, the May model fitted on all earlier years and its errors on this year."""
    may = et_training_table(raw, extra=["year", *[c for c in FEED_COLUMNS if c not in FEATURES]]).checkpoint(eager=True)
    fits, earlier = [], None
    for year, sums in sorted(product_sums(may, "year").items()):
        if earlier is not None:
            fit = least_squares(earlier)
            fits.append((year, int(earlier[0][0]), *([float(b) for b in fit[0]] if fit else [None] * 4)))
        earlier = sums if earlier is None else [[a + b for a, b in zip(*pair)] for pair in zip(earlier, sums)]
    models = raw.sparkSession.createDataFrame(
        fits, "year INT, train_rows BIGINT, _b0 DOUBLE, _b1 DOUBLE, _b2 DOUBLE, _b3 DOUBLE")
    y = F.col(LABEL)
    predicted = F.col("_b0") + sum((F.col(f"_b{i}") * F.col(f) for i, f in enumerate(FEATURES, 1)), F.lit(0.0))
    scored = may.join(F.broadcast(models), "year").withColumn("_error", y - predicted)  # one row per year
    squares = F.sum(F.col("_error") * F.col("_error"))
    r2 = F.when(F.min(y) < F.max(y), F.lit(1.0) - F.try_divide(squares, F.var_pop(y) * F.count(y)))
    return scored.groupBy("year", "train_rows").agg(
        F.count(y).alias("test_rows"), F.sqrt(squares / F.count(y)).alias("rmse"), r2.alias("r2"),
        F.avg(F.abs("_error")).alias("mae"))
