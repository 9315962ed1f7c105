"""Queries that staff and data stewards follow up on: incidents, unknown
patients, changed formats, and readings released for research."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sphygmo.config import DEFAULT, Settings
from sphygmo.operators import observations as O
from sphygmo.operators.enrichment import sequenced
from sphygmo.operators.formats import format_usage, with_fields_used
from sphygmo.operators.identity import release, relink
from sphygmo.operators.incidents import incidents
from sphygmo.plans.messages import COORDS, parsed, valid_rows
from sphygmo.session import cut_lineage
from sphygmo.sources import tables

NAMED = "id_patient <> ''"


def alert_incidents(spark: SparkSession, base_dir: str, cfg: Settings = DEFAULT, gap_seconds: float = 1800.0) -> DataFrame:
    """Each patient's alerts as incidents: start, end, worst level, and when the
    patient's readings were calm again."""
    rows = parsed(spark, base_dir, cfg).select(*COORDS, "motif", "timestamp", "id_patient", "niveau_alerte")
    return incidents(sequenced(rows.where(NAMED), cfg), gap_seconds)


def relink_patients(spark: SparkSession, base_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """The registered person behind each patient id that the registry doesn't
    know, found by the name and age in its latest reading."""
    readings = valid_rows(spark, base_dir, cfg, "timestamp", "id_patient", "identite_lue").where(NAMED)
    last = F.max_by("identite_lue", F.struct(*O.ARRIVAL_ORDER)).alias("_lue")
    senders = readings.groupBy("id_patient").agg(F.count(F.lit(1)).alias("lectures"), last)
    registry = tables.patients(spark, base_dir)
    unknown = senders.join(registry.select("id_patient"), "id_patient", "left_anti")
    return relink(unknown.select("id_patient", "lectures", "_lue.*"), registry)


def observation_format_drift(spark: SparkSession, base_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Every field and value type in the documents received, since when, and how
    many documents with it are rejected."""
    rows = parsed(spark, base_dir, cfg).select(*COORDS, "timestamp", "motif", "decoded", "_text").where("decoded")
    used = with_fields_used(rows).select(*COORDS, "timestamp", "motif", "_champs")
    return format_usage(O.unique_deliveries(used))


def research_extract(
    spark: SparkSession, base_dir: str, cfg: Settings = DEFAULT, secret: str | None = None, min_patients: int = 5
) -> DataFrame:
    """All readings without identities, the last version of each.

    Pass the same ``secret`` to get the same pseudonyms in several extracts;
    without one, each extract has pseudonyms of its own.
    """
    kept = ["id_patient", "genre", "groupe_age", "date_time_effective", "systolique", "diastolique", "categorie"]
    readings = valid_rows(
        spark, base_dir, cfg, "timestamp", "id_json", F.col("sys_raw").alias("systolique"), F.col("dia_raw").alias("diastolique"),
        "id_patient", "genre", "groupe_age", "date_time_effective", "categorie",
    ).where(NAMED)
    last = F.max_by(F.struct(*kept), F.struct(*O.ARRIVAL_ORDER)).alias("_r")
    final = cut_lineage(readings.groupBy("id_json").agg(last).select("_r.*"))
    return release(final, secret or secrets.token_hex(32), min_patients)
