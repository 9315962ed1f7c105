"""Per-patient trend and the enriched 31-field observation record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sphygmo.config import DEFAULT, Settings
from sphygmo.functions.text import strip_ws
from sphygmo.operators.observations import ARRIVAL_ORDER, DELIVERY_KEY
from sphygmo.operators.sequence import CHUNK, cluster, with_previous


def trend_label(x: Column, prev: Column, cfg: Settings = DEFAULT) -> Column:
    """AUGMENTE / DIMINUE / STABLE from a value and its previous values.

    With fewer than ``trend_window`` previous values the trend is STABLE;
    otherwise ``x`` is compared with their mean plus or minus
    ``trend_threshold``, bounds being STABLE. Exact integer arithmetic:
    ``k x > S + k t`` and ``k x < S - k t``.
    """
    k = cfg.trend_window
    total = F.aggregate(prev, F.lit(0).cast("long"), lambda acc, v: acc + v.cast("long"))
    kx = x.cast("long") * F.lit(k)
    margin = F.lit(k * cfg.trend_threshold)
    return (
        F.when(F.size(prev) < F.lit(k), F.lit("STABLE"))
        .when(kx > total + margin, F.lit("AUGMENTE"))
        .when(kx < total - margin, F.lit("DIMINUE"))
        .otherwise(F.lit("STABLE"))
    )


def sequenced(df: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Cluster valid readings by (patient, time chunk) and drop exact copies
    of broker records in the same exchange. Where there is a ``motif`` column,
    rejected deliveries are dropped before it."""
    if "motif" in df.columns:
        df = df.where(F.col("motif").isNull()).drop("motif")
    return cluster(df, "id_patient", "timestamp", cfg.sequence_chunk_seconds, dedupe=DELIVERY_KEY)


def with_trend(df: DataFrame, cfg: Settings = DEFAULT, keep_previous: bool = False) -> DataFrame:
    """Add ``indicateur_tendance`` to valid readings.

    ``df`` holds deliveries with ``id_patient``, ``pression_systolique`` and
    the broker coordinates; when it has a ``motif`` column, rejected
    deliveries are removed. Readings are ordered by arrival (timestamp, partition,
    offset) per patient; exact copies count once.
    """
    seq = sequenced(df, cfg)
    prev = with_previous(seq, "id_patient", ARRIVAL_ORDER, "pression_systolique", cfg.trend_window, "_prev")
    out = prev.withColumn("indicateur_tendance", trend_label(F.col("pression_systolique"), F.col("_prev"), cfg))
    out = out.drop(CHUNK)
    return out if keep_previous else out.drop("_prev")


def nom_patient(prenom: Column, nom: Column) -> Column:
    """Display name: given and family name joined by a space, outer white
    space removed."""
    return strip_ws(F.concat(prenom, F.lit(" "), nom))


def lecture_pa(sys_int: Column, dia_int: Column) -> Column:
    return F.concat(sys_int.cast("string"), F.lit("/"), dia_int.cast("string"))


ENRICHED_COLUMNS = [
    "id",
    "typeRessource",
    "statut",
    "dateTimeEffective",
    "dateEmise",
    "horodatageIngestion",
    "id_patient",
    "nom_patient",
    "prenom_patient",
    "nom_famille_patient",
    "genre_patient",
    "age_patient",
    "groupe_age_patient",
    "imc_patient",
    "poids_patient",
    "taille_patient",
    "executant",
    "pression_systolique",
    "pression_diastolique",
    "pression_systolique_ajustee",
    "pression_diastolique_ajustee",
    "lecture_pa",
    "niveau_stress",
    "impact_stress_systolique",
    "categorie_pression_arterielle",
    "type_anomalie",
    "anomalie_detectee",
    "score_risque",
    "niveau_alerte",
    "indicateur_tendance",
    "observation_complete",
]


def enriched_record() -> Column:
    """The 31-field enriched record as one struct column.

    It is made of the columns of parsed, classified, time-typed and trend-tagged
    valid readings with the raw document text in ``_text``.
    """
    c = F.col
    return F.struct(
        c("obs_id").alias("id"),
        c("resource_type").alias("typeRessource"),
        c("statut"),
        c("date_time_effective").alias("dateTimeEffective"),
        c("date_emise").alias("dateEmise"),
        c("horodatage_ingestion").alias("horodatageIngestion"),
        c("id_patient"),
        nom_patient(c("prenom"), c("nom")).alias("nom_patient"),
        c("prenom").alias("prenom_patient"),
        c("nom").alias("nom_famille_patient"),
        c("genre").alias("genre_patient"),
        c("age").alias("age_patient"),
        c("groupe_age").alias("groupe_age_patient"),
        c("imc").alias("imc_patient"),
        c("poids").alias("poids_patient"),
        c("taille").alias("taille_patient"),
        F.struct(c("executant_reference").alias("reference"), c("executant_display").alias("display")).alias("executant"),
        c("pression_systolique"),
        c("pression_diastolique"),
        c("pression_systolique_ajustee"),
        c("pression_diastolique_ajustee"),
        lecture_pa(c("pression_systolique"), c("pression_diastolique")).alias("lecture_pa"),
        c("niveau_stress"),
        c("impact_stress_systolique"),
        c("categorie").alias("categorie_pression_arterielle"),
        c("type_anomalie"),
        c("anomalie_detectee"),
        c("score_risque"),
        c("niveau_alerte"),
        c("indicateur_tendance"),
        c("_text").alias("observation_complete"),
    )
