"""Evapotranspiration modelling on May conditions.

The May table holds three features (precipitation hours, sunshine hours, wind
speed) and the label (reference evapotranspiration, ET0). Rows are labelled
'train' or 'validation' by an independent seeded draw; the labelled table is
checkpointed to the shared folder so every model sees the same split and a lost
executor does not redraw it. Features are standardised on training rows only.
Fitting runs on MLlib (distributed normal equations for least squares,
distributed histograms for trees); only model parameters reach the Spark driver.
Scoring and metrics are ordinary column expressions and aggregates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monsoon.functions.parsing import read_date_strict
from monsoon.operators.profiling import pearson
from monsoon.operators.quantiles import values_at_column_ranks, values_at_ranks
from monsoon.sources.observations import drop_incomplete

FEATURES = ["precipitation_hours", "sunshine_hours", "wind_speed"]
LABEL = "evapotranspiration"
MODEL_COLUMNS = [*FEATURES, LABEL]

# Model settings of the analysis.
SPLIT_WEIGHTS = (0.8, 0.2)
SEED = 42
LINEAR_MAX_ITER = 200
FOREST_TREES, FOREST_DEPTH, FOREST_MIN_ROWS = 100, 10, 5
BOOSTED_ROUNDS, BOOSTED_DEPTH = 100, 5
# Values of a feature that boosted trees tell apart (the default of MLlib's ``maxBins``).
BOOSTED_VALUES = 32
# Evapotranspiration (mm) a scenario should stay under, when it names none.
DEFAULT_TARGET_ET = 1.5
MODEL_ORDER = ["linear", "random_forest", "boosted_trees"]
# Rows per partition for the iterative fits: fewer are not worth a task of their own, more take too much memory.
FEWEST_FIT_ROWS, MOST_FIT_ROWS = 20_000, 500_000


def et_training_table(raw: DataFrame, month: int = 5, extra: list[str] | None = None) -> DataFrame:
    """May rows (strict M/d/yyyy dates, any year, any id) with the four model columns, no gaps.

    ``extra`` names further columns to keep: those of the feed, or ``year``.
    """
    dated = raw.withColumn("_d", read_date_strict("date")).filter(F.month("_d") == month)
    dated = dated.withColumn("year", F.year("_d"))
    table = dated.select(
        F.col("precipitation_hours").alias("precipitation_hours"),
        (F.col("sunshine_duration") / 3600).alias("sunshine_hours"),
        F.col("wind_speed_10m_max").alias("wind_speed"),
        F.col("et0_fao_evapotranspiration").alias(LABEL), *(extra or []))
    return drop_incomplete(table, MODEL_COLUMNS)


def describe_columns(table: DataFrame) -> DataFrame:
    """Per model column: count, mean, sample standard deviation (NULL under 2 rows), min, max."""
    stats = table.agg(*[e for c in MODEL_COLUMNS for e in (
        F.count(c).alias(f"{c}__count"), F.avg(c).alias(f"{c}__mean"),
        F.stddev_samp(c).alias(f"{c}__stddev"), F.min(c).alias(f"{c}__min"),
        F.max(c).alias(f"{c}__max"))])
    parts = ", ".join(
        f"'{c}', `{c}__count`, `{c}__mean`, `{c}__stddev`, `{c}__min`, `{c}__max`" for c in MODEL_COLUMNS)
    return stats.selectExpr(
        f"stack({len(MODEL_COLUMNS)}, {parts}) AS (column_name, count, mean, stddev, min, max)")


def correlation_matrix(table: DataFrame) -> DataFrame:
    """Pearson r for all 16 ordered pairs of model columns, in one aggregate pass.

    Each unordered pair is computed once and mirrored, so r(x, y) = r(y, x) exactly; the
    diagonal is 1 unless the column is constant (then NULL).
    """
    cols = MODEL_COLUMNS
    aggs, cells = [], []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            if i < j:
                aggs.append(pearson(x, y).alias(f"r_{i}_{j}"))
    for i, x in enumerate(cols):
        aggs.append(pearson(x, x).alias(f"r_{i}_{i}"))
    stats = table.agg(*aggs)
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            a, b = min(i, j), max(i, j)
            diag = f"CASE WHEN `r_{a}_{b}` IS NULL THEN NULL ELSE 1.0D END" if a == b else f"`r_{a}_{b}`"
            cells.append(f"'{x}', '{y}', {diag}")
    return stats.selectExpr(f"stack({len(cells)}, {', '.join(cells)}) AS (x, y, r)")


def target_correlations(matrix: DataFrame, target: str = LABEL) -> DataFrame:
    """Model columns ranked by signed correlation with the target (descending, NULL last)."""
    rows = matrix.filter(F.col("y") == target).select(F.col("x").alias("column_name"), "r")
    rank = F.row_number().over(Window.orderBy(F.col("r").desc_nulls_last(), F.col("column_name")))
    return rows.select(rank.alias("rank"), "column_name", "r")


def low_et_profile(table: DataFrame, limit: float = DEFAULT_TARGET_ET) -> DataFrame:
    """Mean conditions over May rows with evapotranspiration strictly below ``limit``."""
    low = table.filter(F.col(LABEL) < limit)
    return low.agg(F.avg("precipitation_hours").alias("mean_precip"),
                   F.avg("sunshine_hours").alias("mean_sunshine"),
                   F.avg("wind_speed").alias("mean_wind"), F.avg(LABEL).alias("mean_et"),
                   F.count(F.lit(1)).alias("rows"))


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol="_raw_features")


def _scaler() -> StandardScaler:
    return StandardScaler(inputCol="_raw_features", outputCol="_features", withMean=True, withStd=True)


def standardize_features(table: DataFrame) -> DataFrame:
    """Features centred and scaled to unit sample deviation, fitted on the rows given (0 if constant)."""
    model = Pipeline(stages=[_assembler(), _scaler()]).fit(table)
    scaled = model.transform(table).withColumn("_z", vector_to_array("_features"))
    return scaled.select(*[F.col("_z")[i].alias(f"{f}_z") for i, f in enumerate(FEATURES)], LABEL)


# Copies of one row that a task numbers at a time.
COPY_BLOCK = 10_000


def split_labels(table: DataFrame, seed: int = SEED, train_share: float = SPLIT_WEIGHTS[0],
                 partitions: int | None = None) -> DataFrame:
    """Adds ``split``: 'train' with probability ``train_share``, else 'validation', per row.

    The draw is a hash of the seed, the row and its number among equal rows, so the same rows get the same labels
    however they are partitioned or ordered, and equal rows are drawn independently. Equal rows are counted first; blocks
    of their numbers are then dealt to the tasks, so a row that is very frequent fills no single task. ``partitions`` fixes
    the number of tasks; else Spark chooses it by the size of the counted rows, however many copies they stand for.
    """
    values = [F.col(c) for c in table.columns]
    blocks = (table.groupBy(*values).agg(F.count("*").alias("_n"))
              .withColumn("_first", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"), F.lit(COPY_BLOCK).cast("long"))))
              .repartition(*([partitions] if partitions else []), *values, "_first"))
    last = F.least(F.col("_n"), F.col("_first") + COPY_BLOCK - 1)
    numbered = blocks.select(*values, F.explode(F.sequence("_first", last)).alias("_copy"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("_copy").cast("int"), *values, *[v.isNull() for v in values]), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return numbered.withColumn("split", F.when(draw < train_share, "train").otherwise("validation")).drop("_copy")


@dataclass
class LinearTerms:
    """A fitted linear model in standardised and raw units."""
    intercept_std: float
    coefficients_std: list[float]
    intercept_raw: float
    coefficients_raw: list[float]
    train_rmse: float

    def predict(self, features: list[str] = FEATURES) -> F.Column:
        """The raw-unit prediction as a column expression over the given feature columns."""
        expr = F.lit(self.intercept_raw)
        for b, f in zip(self.coefficients_raw, features):
            expr = expr + F.lit(b) * F.col(f)
        return expr


@dataclass
class EtModels:
    """The split table and the three fitted models, fitted once and shared."""
    labelled: DataFrame
    linear: PipelineModel
    linear_terms: LinearTerms
    forest: PipelineModel | None
    boosted: PipelineModel | None

    def train(self) -> DataFrame:
        return self.labelled.filter(F.col("split") == "train").drop("split")

    def validation(self) -> DataFrame:
        return self.labelled.filter(F.col("split") == "validation").drop("split")


def _linear_terms(model: PipelineModel) -> LinearTerms:
    scaler, lr = model.stages[1], model.stages[2]
    means = [float(v) for v in scaler.mean]
    stds = [float(v) for v in scaler.std]
    b = [float(v) for v in lr.coefficients]
    raw = [bi / si if si > 0 else 0.0 for bi, si in zip(b, stds)]
    intercept_raw = float(lr.intercept) - sum(r * m for r, m in zip(raw, means))
    return LinearTerms(float(lr.intercept), b, intercept_raw, raw,
                       float(lr.summary.rootMeanSquaredError))


def fit_partitions(rows: int, cores: int) -> int:
    """Partitions for fits that run one job per tree level and boosting round: whole rounds of tasks on all cores.

    A small table gets fewer, since each task has its overhead in every job.
    """
    rounds = math.ceil(rows / (cores * MOST_FIT_ROWS))
    return max(1, min(cores * rounds, math.ceil(rows / FEWEST_FIT_ROWS)))


def _told_apart(column: str, values: list[float]) -> F.Column:
    """The nearest of the ascending ``values``; halfway between two, the lower one."""
    nearest = F.lit(values[-1])
    for low, high in reversed(list(zip(values, values[1:]))):
        nearest = F.when(F.col(column) <= (low + high) / 2, low).otherwise(nearest)
    return nearest


def boosting_cells(scaled: DataFrame) -> DataFrame:
    """``_features``, the label's mean and ``rows`` for each combination of feature values that boosted trees tell apart.

    A tree splits a feature halfway between two of at most ``BOOSTED_VALUES`` values, spread over the feature's quantiles.
    Rows between the same splits always share a leaf, so their mean and number say all that squared loss needs of them.
    There are at most ``BOOSTED_VALUES`` cubed cells, however many rows there are.
    """
    names = [f"_{f}" for f in FEATURES]
    columns = scaled.withColumn("_z", vector_to_array("_features")).select(*[F.col("_z")[i].alias(n) for i, n in enumerate(names)], LABEL)
    found = columns.approxQuantile(names, [k / 1000 for k in range(1001)], 0.0005)
    last = BOOSTED_VALUES - 1
    for name, quantiles in zip(names, found):
        values = sorted(set(quantiles))
        if len(values) > BOOSTED_VALUES:
            values = [values[k * (len(values) - 1) // last] for k in range(BOOSTED_VALUES)]
        columns = columns.withColumn(name, _told_apart(name, values))
    cells = columns.groupBy(*names).agg(F.avg(LABEL).alias(LABEL), F.count("*").cast("double").alias("rows"))
    return VectorAssembler(inputCols=names, outputCol="_features").transform(cells).select("_features", LABEL, "rows")


def fit_boosted_trees(train: DataFrame, seed: int = SEED) -> PipelineModel:
    """Boosted trees on standardised features. All rounds run over the cells, so only their making grows with the rows."""
    scaling = Pipeline(stages=[_assembler(), _scaler()]).fit(train)
    cells = boosting_cells(scaling.transform(train)).coalesce(1).persist()
    trees = GBTRegressor(featuresCol="_features", labelCol=LABEL, weightCol="rows", maxIter=BOOSTED_ROUNDS,
                         maxDepth=BOOSTED_DEPTH, maxBins=BOOSTED_VALUES, lossType="squared", seed=seed).fit(cells)
    cells.unpersist()
    return PipelineModel([*scaling.stages, trees])


def fit_et_models(table: DataFrame, trees: tuple[str, ...] = ("random_forest", "boosted_trees"),
                  seed: int = SEED) -> EtModels:
    """Splits the May table, checkpoints the split, and fits the linear and the named tree models once."""
    table = table.checkpoint(eager=True)
    wanted = fit_partitions(table.count(), table.sparkSession.sparkContext.defaultParallelism)
    labelled = split_labels(table, seed, partitions=wanted if wanted > 1 else None).checkpoint(eager=True)
    train = labelled.filter(F.col("split") == "train").drop("split")
    if wanted < train.rdd.getNumPartitions():
        train = train.coalesce(wanted)
    train = train.persist()
    linear = Pipeline(stages=[
        _assembler(), _scaler(),
        LinearRegression(featuresCol="_features", labelCol=LABEL, maxIter=LINEAR_MAX_ITER,
                         regParam=0.0, elasticNetParam=0.0)]).fit(train)
    forest = boosted = None
    if "random_forest" in trees:
        forest = Pipeline(stages=[
            _assembler(), _scaler(),
            RandomForestRegressor(featuresCol="_features", labelCol=LABEL, numTrees=FOREST_TREES,
                                  maxDepth=FOREST_DEPTH, minInstancesPerNode=FOREST_MIN_ROWS,
                                  seed=seed)]).fit(train)
    if "boosted_trees" in trees:
        boosted = fit_boosted_trees(train, seed)
    train.unpersist()
    return EtModels(labelled, linear, _linear_terms(linear), forest, boosted)


def linear_model_summary(models: EtModels) -> DataFrame:
    """One row per term: coefficient on the standardised scale, per raw unit, and training RMSE."""
    t = models.linear_terms
    rows = [("intercept", t.intercept_std, t.intercept_raw, t.train_rmse)]
    rows += [(f, bs, br, t.train_rmse) for f, bs, br in zip(FEATURES, t.coefficients_std, t.coefficients_raw)]
    spark = models.labelled.sparkSession
    return spark.createDataFrame(rows, "term STRING, coefficient_std DOUBLE, coefficient_raw DOUBLE, "
                                       "train_rmse DOUBLE")


def linear_validation_scores(models: EtModels) -> DataFrame:
    """Validation rows with the linear prediction in raw units."""
    return models.validation().withColumn("prediction", models.linear_terms.predict())


def tree_validation_scores(models: EtModels, which: str) -> DataFrame:
    """Validation rows scored by the 'random_forest' or 'boosted_trees' model."""
    model = models.forest if which == "random_forest" else models.boosted
    return model.transform(models.validation()).select(*MODEL_COLUMNS, "prediction")


def regression_metrics(scored: DataFrame) -> DataFrame:
    """RMSE, R² (NULL when the label is constant) and MAE of scored rows, in one pass."""
    y, p = F.col(LABEL), F.col("prediction")
    err = y - p
    sse = F.sum(err * err)
    sst = F.var_pop(y) * F.count(F.lit(1))
    r2 = F.when(F.min(y) < F.max(y), F.lit(1.0) - F.try_divide(sse, sst))
    return scored.agg(F.sqrt(F.avg(err * err)).alias("rmse"), r2.alias("r2"),
                      F.avg(F.abs(err)).alias("mae"), F.count(F.lit(1)).alias("rows"))


def residuals(scored: DataFrame) -> DataFrame:
    """Per scored row: actual, predicted, error, absolute error and percentage error (NULL at 0)."""
    actual, predicted = F.col(LABEL), F.col("prediction")
    err = actual - predicted
    return scored.select(actual.alias("actual"), predicted.alias("predicted"), err.alias("error"),
                         F.abs(err).alias("abs_error"),
                         F.try_divide(F.abs(err) * 100, actual).alias("pct_error"))


def residual_summary(resid: DataFrame) -> DataFrame:
    """Mean, exact median, max and min absolute error, mean percentage error, error deviation."""
    a = F.col("abs_error")
    n = resid.filter(a.isNotNull()).count()
    lo, hi = values_at_ranks(resid, "abs_error", [(n - 1) // 2, n // 2], n) if n else (None, None)
    median = (lo + hi) / 2 if lo is not None else None
    return resid.agg(
        F.avg(a).alias("mean_abs_error"), F.lit(median).cast("double").alias("median_abs_error"),
        F.max(a).alias("max_abs_error"), F.min(a).alias("min_abs_error"),
        F.avg("pct_error").alias("mean_pct_error"), F.stddev_samp("error").alias("stddev_error"))


def residual_quartiles(resid: DataFrame) -> DataFrame:
    """Exact quartiles of each residual column over its non-null values, interpolated between neighbours."""
    counts = resid.agg(*[F.count(c).alias(c) for c in resid.columns]).first()
    places = {c: [q * (counts[c] - 1) / 4 for q in (1, 2, 3)] if counts[c] else [] for c in resid.columns}
    ranks = {c: sorted({k for p in places[c] for k in (math.floor(p), math.ceil(p))}) for c in resid.columns}
    found = values_at_column_ranks(resid, ranks, counts.asDict())
    rows = []
    for c in resid.columns:
        at = dict(zip(ranks[c], found[c]))
        cuts = [at[math.floor(p)] + (at[math.ceil(p)] - at[math.floor(p)]) * (p % 1) for p in places[c]]
        rows.append((c, counts[c], *(cuts or [None] * 3)))
    return resid.sparkSession.createDataFrame(rows, "column_name STRING, rows BIGINT, p25 DOUBLE, p50 DOUBLE, p75 DOUBLE")


def feature_importances(models: EtModels) -> DataFrame:
    """Normalised split-gain importance of each feature in the forest and boosted models."""
    rows = []
    for name, model in (("random_forest", models.forest), ("boosted_trees", models.boosted)):
        imp = model.stages[-1].featureImportances.toArray()
        rows += [(name, f, float(v)) for f, v in zip(FEATURES, imp)]
    spark = models.labelled.sparkSession
    return spark.createDataFrame(rows, "model STRING, feature STRING, importance DOUBLE")


def model_comparison(models: EtModels) -> DataFrame:
    """Validation RMSE, R² and MAE per model, with ``best`` on the highest R² (ties: first model)."""
    scored = {"linear": linear_validation_scores(models),
              "random_forest": tree_validation_scores(models, "random_forest"),
              "boosted_trees": tree_validation_scores(models, "boosted_trees")}
    parts = [regression_metrics(df).select(F.lit(name).alias("model"), "*") for name, df in scored.items()]
    table = parts[0].unionByName(parts[1]).unionByName(parts[2])
    order = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model"))
    first = F.row_number().over(Window.orderBy(F.col("r2").desc_nulls_last(), order)) == 1
    return table.withColumn("best", first)


def usable_scenarios(scenarios: DataFrame) -> DataFrame:
    """Scenarios with all three features, and ``target`` (1.5 when none is named)."""
    return (scenarios.filter(F.col("precipitation_hours").isNotNull() & F.col("sunshine_hours").isNotNull()
                             & F.col("wind_speed").isNotNull())
            .withColumn("target", F.coalesce(F.col("target_et"), F.lit(DEFAULT_TARGET_ET))))


def predict_scenarios(models: EtModels, scenarios: DataFrame) -> DataFrame:
    """Linear and forest predictions for every complete scenario, and whether each meets its target."""
    usable = usable_scenarios(scenarios)
    linear = usable.select("scenario_id", F.lit("linear").alias("model"),
                           models.linear_terms.predict().alias("prediction"), "target")
    forest = models.forest.transform(usable).select(
        "scenario_id", F.lit("random_forest").alias("model"), "prediction", "target")
    both = linear.unionByName(forest)
    return both.withColumn("meets_target", F.col("prediction") < F.col("target"))


def required_precipitation(terms: LinearTerms, scenarios: DataFrame) -> DataFrame:
    """Precipitation hours at which the linear model predicts exactly the scenario's target.

    Uses raw-unit terms throughout: (target - b0 - b_s·sunshine - b_w·wind) / b_p; NULL when
    b_p is 0. ``in_range`` flags answers within 0 to 24 hours.
    """
    b0, (bp, bs, bw) = terms.intercept_raw, terms.coefficients_raw
    rows = (scenarios.filter(F.col("sunshine_hours").isNotNull() & F.col("wind_speed").isNotNull())
            .withColumn("target", F.coalesce(F.col("target_et"), F.lit(DEFAULT_TARGET_ET))))
    need = (F.col("target") - F.lit(b0) - F.lit(bs) * F.col("sunshine_hours")
            - F.lit(bw) * F.col("wind_speed")) / F.lit(bp) if bp != 0 else F.lit(None).cast("double")
    out = rows.select("scenario_id", "target", need.alias("required_hours"))
    return out.withColumn("in_range", F.col("required_hours").between(0, 24))


# Reference SQL (DuckDB, over the raw ``weather_obs`` view) for the May modelling table.
ET_TRAINING_TABLE_SQL = """
SELECT precipitation_hours, sunshine_duration / 3600 AS sunshine_hours, wind_speed_10m_max AS wind_speed,
  et0_fao_evapotranspiration AS evapotranspiration
FROM weather_obs
WHERE regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND month(try_strptime(date, '%m/%d/%Y')) = 5
  AND precipitation_hours IS NOT NULL AND NOT isnan(precipitation_hours)
  AND sunshine_duration IS NOT NULL AND NOT isnan(sunshine_duration)
  AND wind_speed_10m_max IS NOT NULL AND NOT isnan(wind_speed_10m_max)
  AND et0_fao_evapotranspiration IS NOT NULL AND NOT isnan(et0_fao_evapotranspiration)
"""

# Reference SQL (DuckDB) for the summary statistics of the May modelling table.
DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM ({ET_TRAINING_TABLE_SQL})" for c in MODEL_COLUMNS)

# Reference SQL (DuckDB) for mean conditions on May days with ET0 below 1.5 mm.
LOW_ET_PROFILE_SQL = f"""
SELECT avg(precipitation_hours) AS mean_precip, avg(sunshine_hours) AS mean_sunshine, avg(wind_speed) AS mean_wind,
  avg(evapotranspiration) AS mean_et, count(*) AS rows
FROM ({ET_TRAINING_TABLE_SQL}) WHERE evapotranspiration < 1.5
"""


def _pair_sql(x: str, y: str) -> str:
    guard = f"count(*) >= 2 AND min({x}) < max({x}) AND min({y}) < max({y})"
    value = "1.0" if x == y else f"greatest(-1.0, least(1.0, corr({x}, {y})))"
    return (f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN {guard} THEN {value} END AS r "
            f"FROM ({ET_TRAINING_TABLE_SQL})")


# Reference SQL (DuckDB) for the 4 × 4 correlation matrix of the May table.
CORRELATION_MATRIX_SQL = " UNION ALL ".join(_pair_sql(x, y) for x in MODEL_COLUMNS for y in MODEL_COLUMNS)

# Reference SQL (DuckDB) for model columns ranked by correlation with evapotranspiration.
TARGET_CORRELATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, x) AS INTEGER) AS rank, x AS column_name, r
FROM ({CORRELATION_MATRIX_SQL}) WHERE y = 'evapotranspiration'
"""

# Reference SQL (DuckDB) for the standardised May features.
STANDARDIZE_FEATURES_SQL = f"""
WITH t AS (SELECT *, {", ".join(f"avg({f}) OVER () AS m_{f}, stddev_samp({f}) OVER () AS s_{f}" for f in FEATURES)}
           FROM ({ET_TRAINING_TABLE_SQL}))
SELECT {", ".join(f"CASE WHEN s_{f} > 0 THEN ({f} - m_{f}) / s_{f} ELSE 0.0 END AS {f}_z" for f in FEATURES)},
  evapotranspiration
FROM t
"""
