"""Evapotranspiration models: closed-form checks, laws and held-out accuracy."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from monsoon import jobs, workspace
from monsoon.operators import modelling
from monsoon.sources import tables


@pytest.fixture(scope="module")
def models(spark, sf_mid):
    workspace.shared_dir(spark)
    return modelling.fit_et_models(jobs.et_training_table(spark, sf_mid), trees=("random_forest",))


def test_split_covers_every_row_once(spark, sf_mid):
    split = jobs.train_validation_split(spark, sf_mid)
    n = split.count()
    assert n == jobs.et_training_table(spark, sf_mid).count()
    share = split.filter(F.col("split") == "train").count() / n
    assert abs(share - 0.8) <= 4 * (0.16 / n) ** 0.5
    again = jobs.train_validation_split(spark, sf_mid)
    assert split.exceptAll(again).count() == 0


def test_linear_model_matches_least_squares(models):
    train = models.train().toPandas()
    x = np.column_stack([np.ones(len(train))] + [train[f] for f in modelling.FEATURES])
    beta, *_ = np.linalg.lstsq(x, train[modelling.LABEL], rcond=None)
    t = models.linear_terms
    assert abs(t.intercept_raw - beta[0]) < 1e-6
    assert np.allclose(t.coefficients_raw, beta[1:], rtol=1e-6, atol=1e-8)
    resid = train[modelling.LABEL] - x @ beta
    assert abs(t.train_rmse - float(np.sqrt(np.mean(resid ** 2)))) < 1e-6


def test_validation_metrics_and_residuals(spark, models):
    scored = modelling.linear_validation_scores(models)
    m = modelling.regression_metrics(scored).first()
    pdf = scored.toPandas()
    err = pdf[modelling.LABEL] - pdf["prediction"]
    assert abs(m.rmse - float(np.sqrt(np.mean(err ** 2)))) < 1e-9
    assert abs(m.mae - float(np.mean(np.abs(err)))) < 1e-9
    assert m.r2 > 0 and 0 <= m.mae <= m.rmse
    summary = modelling.residual_summary(modelling.residuals(scored)).first()
    assert abs(summary.median_abs_error - float(np.median(np.abs(err)))) < 1e-12
    assert summary.min_abs_error <= summary.median_abs_error <= summary.max_abs_error


def test_exact_ranks_on_skewed_values(spark):
    from monsoon.operators.quantiles import values_at_ranks
    values = [5.0] * 300 + [float(i) for i in range(50)] + [None] * 7
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    ordered = sorted(v for v in values if v is not None)
    ranks = [0, 10, 49, 50, 175, 349]
    assert values_at_ranks(df, "v", ranks, len(ordered)) == [ordered[k] for k in ranks]


def test_forest_beats_mean_and_scenarios(spark, sf_mid, models):
    scored = modelling.tree_validation_scores(models, "random_forest")
    linear_r2 = modelling.regression_metrics(modelling.linear_validation_scores(models)).first().r2
    assert modelling.regression_metrics(scored).first().r2 >= max(0.0, linear_r2 - 0.05)
    scenarios = tables.scenarios(spark, sf_mid)
    preds = modelling.predict_scenarios(models, scenarios)
    usable = modelling.usable_scenarios(scenarios).count()
    assert preds.count() == 2 * usable
    linear = preds.filter("model = 'linear'").join(scenarios, "scenario_id")
    t = models.linear_terms
    expected = t.predict()
    assert linear.filter(F.abs(F.col("prediction") - expected) > 1e-9).count() == 0


def test_required_precipitation_scores_back_to_target(spark, sf_mid, models):
    t = models.linear_terms
    need = modelling.required_precipitation(t, tables.scenarios(spark, sf_mid))
    back = need.join(tables.scenarios(spark, sf_mid), "scenario_id").filter(F.col("required_hours").isNotNull())
    b0, (bp, bs, bw) = t.intercept_raw, t.coefficients_raw
    score = F.lit(b0) + F.lit(bp) * F.col("required_hours") + F.lit(bs) * F.col("sunshine_hours") \
        + F.lit(bw) * F.col("wind_speed")
    assert back.filter(F.abs(score - F.col("target")) > 1e-9).count() == 0
    assert need.filter(F.col("in_range") != F.col("required_hours").between(0, 24)).count() == 0


def test_standardized_features_have_unit_deviation(spark, sf_mid):
    z = jobs.standardize_features(spark, sf_mid).toPandas()
    for f in modelling.FEATURES:
        assert abs(z[f"{f}_z"].mean()) < 1e-9 and abs(z[f"{f}_z"].std() - 1) < 1e-9


def test_forest_importances_are_a_distribution(models):
    importances = models.forest.stages[-1].featureImportances.toArray()
    assert len(importances) == 3 and all(0 <= v <= 1 for v in importances)
    assert abs(sum(importances) - 1) < 1e-9


def test_comparison_names_the_best_model(spark, monkeypatch):
    """Evapotranspiration jumps with sunshine here, which trees can follow and a line can't."""
    monkeypatch.setattr(modelling, "BOOSTED_ROUNDS", 10)
    rnd = np.random.default_rng(5)
    rows = [(float(p), float(s), float(w), float(2 + 3 * (4 < s < 8) + 0.1 * w + rnd.normal(0, 0.1)))
            for p, s, w in zip(rnd.integers(0, 24, 3000), rnd.uniform(0, 12, 3000), rnd.uniform(0, 10, 3000))]
    fitted = modelling.fit_et_models(spark.createDataFrame(rows, [*modelling.FEATURES, modelling.LABEL]))
    table = {r.model: r for r in modelling.model_comparison(fitted).collect()}
    assert set(table) == {"linear", "random_forest", "boosted_trees"} and len({r.rows for r in table.values()}) == 1
    assert all(0 <= r.mae <= r.rmse for r in table.values())
    assert min(table["boosted_trees"].r2, table["random_forest"].r2) > 0.9 > table["linear"].r2
    assert [r.model for r in table.values() if r.best] == [max(table, key=lambda m: table[m].r2)]
    weights = modelling.feature_importances(fitted).toPandas()
    assert np.allclose(weights.groupby("model")["importance"].sum(), 1)
    assert set(weights.loc[weights.groupby("model")["importance"].idxmax(), "feature"]) == {modelling.FEATURES[1]}


def test_copies_of_few_rows_are_fitted_on_all_cores(spark, monkeypatch):
    """Counted first, these rows fit one partition; the 60,000 rows they stand for are spread for the fits."""
    monkeypatch.setattr(modelling, "FEWEST_FIT_ROWS", 10_000)
    rows = spark.range(60_000).select(*[((F.col("id") % 300) * k % 17).cast("double").alias(c)
                                        for k, c in enumerate(modelling.MODEL_COLUMNS, 1)])
    fitted = modelling.fit_et_models(rows, trees=())
    sizes = fitted.labelled.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert len(sizes) == spark.sparkContext.defaultParallelism and sizes.max() < 30_000 and sizes.sum() == 60_000
    assert [modelling.fit_partitions(n, 12) for n in (0, 5_000, 100_000, 2_000_000, 60_000_000)] == [1, 1, 10, 12, 120]


def test_boosted_trees_fit_cells_like_all_rows(spark):
    draw = random.Random(5)
    rows = []
    for _ in range(3000):
        rain, sun, wind = draw.randrange(8), draw.randrange(6), draw.randrange(5)
        rows.append((float(rain), float(sun), float(wind), sun * 0.7 - rain * 0.2 + (wind > 2) + draw.gauss(0, 0.5)))
    train = spark.createDataFrame(rows, [*modelling.FEATURES, modelling.LABEL]).coalesce(1).persist()
    scaling = Pipeline(stages=[modelling._assembler(), modelling._scaler()]).fit(train)
    cells = modelling.boosting_cells(scaling.transform(train)).collect()
    assert len(cells) <= 8 * 6 * 5 and sum(c.rows for c in cells) == len(rows)
    plain = GBTRegressor(featuresCol="_features", labelCol=modelling.LABEL, maxIter=modelling.BOOSTED_ROUNDS,
                         maxDepth=modelling.BOOSTED_DEPTH, seed=modelling.SEED).fit(scaling.transform(train))
    expected = [r.prediction for r in plain.transform(scaling.transform(train)).collect()]
    found = [r.prediction for r in modelling.fit_boosted_trees(train).transform(train).collect()]
    assert found == pytest.approx(expected, abs=1e-6)


def test_boosting_cells_do_not_grow_with_the_rows(spark):
    table = spark.range(200_000).select(*[F.rand(i).alias(c) for i, c in enumerate(modelling.MODEL_COLUMNS)])
    scaled = Pipeline(stages=[modelling._assembler(), modelling._scaler()]).fit(table).transform(table)
    counted = modelling.boosting_cells(scaled).agg(F.count("*").alias("cells"), F.sum("rows").alias("rows")).first()
    assert counted.cells <= modelling.BOOSTED_VALUES ** 3 and counted.rows == 200_000
