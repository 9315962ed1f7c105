"""Model features, training and scoring for the alert-risk classifier."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sphygmo.functions.clinical import CATEGORIES, clamp, is_alert_level
from sphygmo.operators.observations import ARRIVAL_ORDER
from sphygmo.operators.sequence import with_previous
from sphygmo.session import cut_lineage

FEATURES = ["sys_adj", "dia_adj", "pression_pulsee", "pression_moyenne", "niveau_stress", "age", "imc", "delta_sys", "tendance"]


def features(trended: DataFrame) -> DataFrame:
    """Feature rows from trend-tagged valid readings that carry ``_prev``
    (previous raw systolic values of the patient)."""
    c = F.col
    prev = F.try_element_at(c("_prev"), F.lit(-1))
    return trended.select(
        "partition",
        "offset",
        "id_patient",
        c("pression_systolique_ajustee").alias("sys_adj"),
        c("pression_diastolique_ajustee").alias("dia_adj"),
        (c("pression_systolique_ajustee") - c("pression_diastolique_ajustee")).alias("pression_pulsee"),
        (c("pression_diastolique_ajustee") + (c("pression_systolique_ajustee") - c("pression_diastolique_ajustee")) / 3).alias(
            "pression_moyenne"
        ),
        clamp(c("niveau_stress"), 1, 10).alias("niveau_stress"),
        "age",
        "imc",
        (c("pression_systolique") - prev).cast("int").alias("delta_sys"),
        F.when(c("indicateur_tendance") == "AUGMENTE", 1).when(c("indicateur_tendance") == "DIMINUE", -1).otherwise(0).alias("tendance"),
        is_alert_level(c("niveau_alerte")).cast("int").alias("label"),
    )


def patient_split(features_df: DataFrame, every: int = 5) -> DataFrame:
    """Mark test rows: distinct patients sorted in binary order, those at
    positions 0, every, 2*every... form the test set. Patients are sorted over
    all tasks; a position is that within its partition plus the sizes of the
    partitions before."""
    row_bits = 33  # of monotonically_increasing_id; the partition stands above them
    ids = features_df.select("id_patient").distinct().orderBy("id_patient").withColumn("_id", F.monotonically_increasing_id())
    placed = cut_lineage(ids).select("id_patient", F.shiftright("_id", row_bits).alias("_part"), (F.col("_id") % (1 << row_bits)).alias("_row"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    marks = placed.join(starts, "_part").select("id_patient", ((F.col("_start") + F.col("_row")) % every == 0).alias("is_test"))
    return features_df.join(marks, "id_patient")


def pipeline(seed: int = 7) -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=30, maxDepth=8, seed=seed)
    return Pipeline(stages=[assembler, forest])


def fit(train: DataFrame, seed: int = 7) -> PipelineModel:
    prepared = train.fillna(0, subset=["delta_sys"])
    return pipeline(seed).fit(prepared)


def score(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add ``ml_proba`` (probability of an alert) and ``ml_prediction``."""
    scored = model.transform(features_df.fillna(0, subset=["delta_sys"]))
    proba = vector_to_array(F.col("probability"))[1]
    return scored.withColumn("ml_proba", proba).withColumn("ml_prediction", (F.col("ml_proba") >= 0.5).cast("int"))


def evaluate(scored: DataFrame) -> tuple[float, float]:
    acc = scored.select(F.avg((F.col("ml_prediction") == F.col("label")).cast("double"))).first()[0]
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC").evaluate(scored)
    return float(acc), float(auc)


CATEGORY_NAMES = [row[0] for row in CATEGORIES]


def fit_categories(known: DataFrame) -> tuple[PipelineModel, IsotonicRegressionModel]:
    """Learn the six pressure categories from feature rows with ``categorie``.

    A tree is fitted on three quarters of the patients. How often it is right at
    a given probability is learned from the others, as a tree is too sure of
    rows that it has seen. Faint rows keep both defined on small tables.
    """
    label = (F.array_position(F.lit(CATEGORY_NAMES), F.col("categorie")) - 1).cast("double")
    rows = known.fillna(0, subset=["delta_sys"]).withColumn("label", label).withColumn("weight", F.lit(1.0))
    aside = F.pmod(F.xxhash64("id_patient"), F.lit(4)) == 0
    blank = known.sparkSession.range(len(CATEGORY_NAMES)).withColumn("label", F.col("id").cast("double")).withColumn("weight", F.lit(1e-6))
    learned = rows.where(~aside).select(*FEATURES, "label", "weight").unionByName(blank.select(*(F.lit(0).alias(f) for f in FEATURES), "label", "weight"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    tree = DecisionTreeClassifier(labelCol="label", weightCol="weight", featuresCol="features", maxDepth=12, maxBins=256, seed=7)
    model = Pipeline(stages=[assembler, tree]).fit(learned)

    checked = model.transform(rows.where(aside)).select(_highest(), (F.col("prediction") == F.col("label")).cast("double").alias("right"), "weight")
    ends = known.sparkSession.createDataFrame([(0.0, 0.0, 1e-6), (1.0, 1.0, 1e-6)], "highest double, right double, weight double")
    trust = IsotonicRegression(featuresCol="highest", labelCol="right", weightCol="weight", predictionCol="ml_proba").fit(checked.unionByName(ends))
    return model, trust


def _highest() -> Column:
    return F.array_max(vector_to_array("probability")).alias("highest")


def categorise(model: PipelineModel, trust: IsotonicRegressionModel, features_df: DataFrame) -> DataFrame:
    """Add ``ml_prediction``, the most probable category, and ``ml_proba``, how likely it is right."""
    found = model.transform(features_df.fillna(0, subset=["delta_sys"])).withColumn("highest", _highest())
    named = F.element_at(F.lit(CATEGORY_NAMES), F.col("prediction").cast("int") + 1)
    return trust.transform(found).withColumn("ml_prediction", named)


FORECAST_FEATURES = ["sys_adj", "dia_adj", "niveau_stress", "age", "imc", "sys_recent", "dia_recent", "critical_recent"]
#: Readings before the present one that a forecast looks at.
RECENT = 10


def forecast_features(sequenced: DataFrame) -> DataFrame:
    """What is known at each valid reading about the patient's next one: the
    present reading, and means over it and up to ``RECENT`` before. The reading's
    own outcome is ``critical``. ``sequenced`` is clustered by patient and time chunk."""
    c = F.col
    critical = (c("niveau_alerte") == "CRITIQUE").cast("double")
    now = F.struct(c("pression_systolique_ajustee").alias("s"), c("pression_diastolique_ajustee").alias("d"), critical.alias("critical"))
    seen = with_previous(sequenced.withColumn("_now", now), "id_patient", ARRIVAL_ORDER, "_now", RECENT, "_past")
    seen = seen.withColumn("_all", F.concat("_past", F.array("_now")))

    def mean(part: str):
        return F.aggregate("_all", F.lit(0.0), lambda total, x: total + x[part]) / F.size("_all")

    return seen.select(
        *(name for name in sequenced.columns if name not in ("niveau_stress", "age", "imc")),
        c("_now.s").alias("sys_adj"),
        c("_now.d").alias("dia_adj"),
        clamp(c("niveau_stress"), 1, 10).cast("double").alias("niveau_stress"),
        c("age").cast("double").alias("age"),
        c("imc").alias("imc"),
        mean("s").alias("sys_recent"),
        mean("d").alias("dia_recent"),
        mean("critical").alias("critical_recent"),
        c("_now.critical").alias("critical"),
    )


def fit_forecast(known: DataFrame) -> PipelineModel:
    """Fit the chance that a patient's next reading is critical.

    Each reading is the outcome of the one before it. Two faint rows, one for
    each outcome, keep the fit defined when ``known`` holds one outcome or none.
    """
    packed = known.withColumn("_known", F.struct(*FORECAST_FEATURES))
    pairs = with_previous(packed, "id_patient", ARRIVAL_ORDER, "_known", 1, "_before").where(F.size("_before") == 1)
    learned = pairs.select("_before", "critical").select(F.col("_before")[0].alias("_b"), F.col("critical").alias("label"), F.lit(1.0).alias("weight")).select("_b.*", "label", "weight")
    faint = known.sparkSession.createDataFrame([(*[0.0] * len(FORECAST_FEATURES), label, 1e-6) for label in (0.0, 1.0)], learned.schema)
    assembler = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features")
    chance = LogisticRegression(labelCol="label", weightCol="weight", featuresCol="features", regParam=1e-4)
    return Pipeline(stages=[assembler, chance]).fit(learned.unionByName(faint))
