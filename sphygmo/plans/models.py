"""Machine-learning and approximate-aggregate queries over observations."""

from __future__ import annotations

import hashlib
import os

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import functions as F

from sphygmo.config import DEFAULT, Settings
from sphygmo.functions.clinical import classify
from sphygmo.operators import approx as A
from sphygmo.operators import ml as ML
from sphygmo.operators.enrichment import sequenced, with_trend
from sphygmo.plans import messages as M
from sphygmo.session import cut_lineage, fresh_path, work_root

ML_INPUT = [
    "timestamp",
    "id_patient",
    "pression_systolique",
    "pression_systolique_ajustee",
    "pression_diastolique_ajustee",
    "niveau_stress",
    "age",
    "imc",
    "niveau_alerte",
]


def ml_features(spark, base_dir, cfg: Settings = DEFAULT):
    rows = M.parsed(spark, base_dir, cfg).select(*M.COORDS, "motif", *ML_INPUT)
    return ML.features(with_trend(rows, cfg, keep_previous=True))


def model_path(spark, base_dir: str) -> str:
    """Where the risk model trained on ``base_dir`` is saved (shared folder)."""
    tag = hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:12]
    return os.path.join(work_root(spark), "models", f"risk-{tag}")


def _train(known, path):
    """Train on stored feature rows, and save the model under ``path``."""
    feats = cut_lineage(ML.patient_split(known))
    train = feats.where(~F.col("is_test"))
    test = feats.where(F.col("is_test"))
    model = ML.fit(train)
    model.write().overwrite().save(path)
    acc, auc = ML.evaluate(ML.score(model, test))
    return train.count(), test.count(), acc, auc


def ml_train_risk_model(spark, base_dir, cfg: Settings = DEFAULT, path: str | None = None):
    """Train on patients outside the test split, save the fitted pipeline,
    and report test accuracy and AUC (one row)."""
    path = path or model_path(spark, base_dir)
    n_train, n_test, acc, auc = _train(cut_lineage(ml_features(spark, base_dir, cfg)), path)
    return spark.createDataFrame(
        [(int(n_train), int(n_test), float(acc), float(auc))], "n_train bigint, n_test bigint, accuracy double, auc double"
    )


def load_or_train(spark, base_dir, cfg: Settings = DEFAULT, path: str | None = None) -> PipelineModel:
    """The saved model under ``path``; without a path, one trained on the current data."""
    if path is None:
        path = model_path(spark, base_dir)
        _train(cut_lineage(ml_features(spark, base_dir, cfg)), path)
    return PipelineModel.load(path)


def ml_score_readings(spark, base_dir, cfg: Settings = DEFAULT, path: str | None = None):
    """Score every valid reading with the saved model under ``path``; without a
    path, with one trained on the same features, which are made once."""
    known = ml_features(spark, base_dir, cfg)
    if path is None:
        path, known = model_path(spark, base_dir), cut_lineage(known)
        _train(known, path)
    scored = ML.score(PipelineModel.load(path), known)
    return scored.select("partition", "offset", "ml_prediction", "ml_proba")


def ml_categorise_readings(spark, base_dir, cfg: Settings = DEFAULT, path: str | None = None):
    """Predict every valid reading's pressure category, with a probability to trust.

    The tree and its calibration learn from patients outside the test split and
    are saved under ``path`` (in the work area when not given); predictions
    come from the saved copies.
    """
    category = classify(F.col("sys_adj"), F.col("dia_adj"))["categorie"]
    known = cut_lineage(ML.patient_split(cut_lineage(ml_features(spark, base_dir, cfg))).withColumn("categorie", category))
    path = path or fresh_path(spark, "categories")
    model, trust = ML.fit_categories(known.where(~F.col("is_test")))
    model.write().overwrite().save(os.path.join(path, "tree"))
    trust.write().overwrite().save(os.path.join(path, "calibration"))
    found = categorise_with(path, known)
    return found.select("partition", "offset", F.when(F.col("is_test"), "test").otherwise("train").alias("jeu"), "ml_prediction", "ml_proba")


def categorise_with(path: str, features_df):
    """Predictions of the models that :func:`ml_categorise_readings` saved under ``path``."""
    return ML.categorise(PipelineModel.load(os.path.join(path, "tree")), IsotonicRegressionModel.load(os.path.join(path, "calibration")), features_df)


def critical_reading_forecast(spark, base_dir, cfg: Settings = DEFAULT, path: str | None = None):
    """After each valid reading, the chance that the patient's next one is critical.

    The model learns from patients outside the test split and is saved under
    ``path`` (in the work area when not given); forecasts come from the saved copy.
    """
    rows = M.parsed(spark, base_dir, cfg).select(*M.COORDS, "motif", *ML_INPUT)
    valid = sequenced(rows, cfg)
    known = cut_lineage(ML.patient_split(cut_lineage(ML.forecast_features(valid))))
    path = path or fresh_path(spark, "forecast")
    ML.fit_forecast(known.where(~F.col("is_test"))).write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(known)
    return scored.select(
        "partition", "offset", "id_patient", F.when(F.col("is_test"), "test").otherwise("train").alias("jeu"), vector_to_array("probability")[1].alias("ml_proba")
    )


# --- approximate aggregates ---------------------------------------------------------


def approx_daily_alerting_patients(spark, base_dir, cfg: Settings = DEFAULT):
    from sphygmo.functions.timefmt import utc_date

    a = M.bp_alerts(spark, base_dir, cfg).withColumn("jour", utc_date(F.col("ts")))
    est = A.distinct_estimate(a, "jour", "id_patient")
    return est.select("jour", F.col("n").alias("alertes"), F.col("distinct_approx").alias("patients_approx"))


def approx_pressure_quantiles(spark, base_dir, cfg: Settings = DEFAULT):
    v = M.valid_rows(spark, base_dir, cfg, "groupe_age", "pression_systolique_ajustee")
    q = A.quantiles(v, "groupe_age", "pression_systolique_ajustee")
    return q.select("groupe_age", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_top_alerting_patients(spark, base_dir, cfg: Settings = DEFAULT, k: int = 10, epsilon: float = 0.001):
    from pyspark.sql import Window

    a = M.bp_alerts(spark, base_dir, cfg)
    hh = A.heavy_hitters(a, "id_patient", epsilon)
    top = hh.orderBy(F.col("estimate").desc(), F.col("id_patient").asc()).limit(k)
    w = Window.orderBy(F.col("estimate").desc(), F.col("id_patient").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rang"), "id_patient", F.col("estimate").alias("alertes_approx"))
