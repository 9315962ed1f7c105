"""Queries over device readings and the patient and practitioner registries:
guardrails, quality, crisis detection, FHIR encoding and publishing."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sphygmo.config import DEFAULT, Settings
from sphygmo.functions.clinical import age_group, circadian_offset as circadian
from sphygmo.functions.timefmt import floor_ts, iso_utc_text, utc_hour_fraction
from sphygmo.operators import crisis as C
from sphygmo.operators import devices as D
from sphygmo.operators import registry as G
from sphygmo.operators.aggregates import running_totals, throughput
from sphygmo.session import cut_lineage, fresh_path
from sphygmo.sources import tables


# --- device readings -----------------------------------------------------------


def clamp_readings(spark: SparkSession, base_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    return D.clamped(D.unique_readings(tables.device_readings(spark, base_dir)), cfg)


def pressure_guardrails(spark, base_dir, cfg: Settings = DEFAULT):
    return D.guardrails(D.unique_readings(tables.device_readings(spark, base_dir)), cfg)


def circadian_offset(spark, base_dir, cfg: Settings = DEFAULT):
    r = D.unique_readings(tables.device_readings(spark, base_dir).where(F.col("mesure_le").isNotNull()))
    groups = tables.patients(spark, base_dir).select("id_patient", age_group(F.col("age")).alias("_g"))
    j = r.join(groups, "id_patient", "left")
    d_sys, d_dia = circadian(utc_hour_fraction(F.col("mesure_le")), F.coalesce(F.col("_g"), F.lit("adulte")))
    return j.select("reading_id", d_sys.alias("decalage_sys"), d_dia.alias("decalage_dia"))


def utc_timestamps(spark, base_dir, cfg: Settings = DEFAULT):
    r = D.unique_readings(tables.device_readings(spark, base_dir))
    return r.select("reading_id", iso_utc_text(F.col("mesure_le")).alias("mesure_iso"))


def device_reading_quality(spark, base_dir, cfg: Settings = DEFAULT):
    return D.quality_by_device(tables.device_readings(spark, base_dir), cfg)


# --- crisis detection ------------------------------------------------------------


def _detected(spark, base_dir, cfg, hold_seconds=None, initial=None, since=None):
    r = tables.device_readings(spark, base_dir)
    if since is not None:
        r = r.where(F.col("mesure_le") >= F.lit(since))
    return C.detect(C.prepare(r, cfg), cfg, hold_seconds, initial)


def detect_crises(spark, base_dir, cfg: Settings = DEFAULT, hold_seconds: float | None = None):
    d = _detected(spark, base_dir, cfg, hold_seconds)
    return d.select("reading_id", "id_patient", "compteur", "en_crise")


def crisis_episodes(spark, base_dir, cfg: Settings = DEFAULT, hold_seconds: float | None = None):
    return C.episodes(_detected(spark, base_dir, cfg, hold_seconds))


def crisis_episode_stats(spark, base_dir, cfg: Settings = DEFAULT, hold_seconds: float | None = None):
    e = crisis_episodes(spark, base_dir, cfg, hold_seconds)
    return e.groupBy("id_patient").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count_if(F.col("fin").isNull()).alias("ouvertes"),
        F.coalesce(F.sum("duree_secondes"), F.lit(0.0)).alias("duree_totale_secondes"),
        F.max("duree_secondes").alias("duree_max_secondes"),
        F.sum("lectures_en_crise").alias("lectures_en_crise"),
    )


def crisis_state_saves(spark, base_dir, cfg: Settings = DEFAULT, hold_seconds: float | None = None, root: str | None = None):
    """Save each patient's detector state after every change.

    The saves are written as the ``crisis_states`` table under ``root`` (a new
    folder in the work area when not given), where :func:`restore_crisis_state`
    finds them."""
    path = tables.table_path(root or fresh_path(spark, "crisis-states"), "crisis_states")
    C.state_saves(_detected(spark, base_dir, cfg, hold_seconds), cfg).write.parquet(path)
    return spark.read.parquet(path)


def crisis_ticks(detected: DataFrame, time: str, tick_seconds: int = 10) -> DataFrame:
    """Readings, crises started and crises ended in each tick of the ``time`` column."""
    tick_end = floor_ts(F.col(time), tick_seconds) + F.make_interval(secs=F.lit(tick_seconds))
    return detected.groupBy(tick_end.alias("ts")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("demarre").alias("st"),
        F.count_if("termine").alias("en"),
        F.min(time).alias("first_ts"),
    )


def crisis_totals(per_tick: DataFrame, before=None) -> DataFrame:
    """Cumulative counters and throughput at every tick, on top of the counts ``before`` them."""
    per_tick = per_tick.withColumn("_day", F.to_date(F.col("ts") - F.expr("INTERVAL 1 MICROSECOND")))
    # Totals read the ticks twice; stored, the detector runs once.
    cum = running_totals(cut_lineage(per_tick), "ts", "_day", ["n", "st", "en"], first="first_ts")
    n, started, ended = (F.col(f"cum_{x}") + F.lit(before[x] if before else 0) for x in ("n", "st", "en"))
    first = F.least("_first", F.lit(before.first_ts if before else None).cast("timestamp"))
    return cum.select(
        "ts",
        n.alias("observations_envoyees"),
        started.alias("crises_declenchees"),
        ended.alias("crises_terminees"),
        throughput(n, first, F.col("ts")).alias("debit_msg_par_sec"),
    )


def crisis_metrics(spark, base_dir, cfg: Settings = DEFAULT, tick_seconds: int = 10):
    detected = _detected(spark, base_dir, cfg).withColumn("mesure_le", F.timestamp_micros("t_us"))
    return crisis_totals(crisis_ticks(detected, "mesure_le", tick_seconds))


def restore_crisis_state(spark, base_dir, cfg: Settings = DEFAULT, as_of=None):
    saves = tables.crisis_states(spark, base_dir).dropDuplicates()
    return C.latest_live_states(saves, as_of, cfg.state_ttl_seconds).select(
        "id_patient", "en_crise", "compteur_mesures_anormales", "ts_debut_crise", "duree_crise_secondes", "sauvegarde_le"
    )


RESUME_AT = datetime(2026, 3, 16, tzinfo=timezone.utc)


def resume_crisis_detection(spark, base_dir, cfg: Settings = DEFAULT, as_of: datetime = RESUME_AT):
    initial = restore_crisis_state(spark, base_dir, cfg, as_of)
    d = _detected(spark, base_dir, cfg, initial=initial, since=as_of)
    return d.select("reading_id", "id_patient", "compteur", "en_crise")


# --- registries ------------------------------------------------------------------


def validate_profiles(spark, base_dir, cfg: Settings = DEFAULT):
    return G.profile_check(tables.patients(spark, base_dir)).select("id_patient", "ok", "motif")


def patient_age_groups(spark, base_dir, cfg: Settings = DEFAULT):
    return tables.patients(spark, base_dir).select("id_patient", age_group(F.col("age")).alias("groupe_age"))


def derive_profiles(spark, base_dir, cfg: Settings = DEFAULT):
    return G.derived_profile(tables.patients(spark, base_dir))


def refresh_patient_profiles(spark, base_dir, cfg: Settings = DEFAULT, min_readings: int = 10):
    """Each patient's usual pressures, spreads and correlation, renewed from
    their readings; patients with fewer than ``min_readings`` keep the old
    values. The renewed registry is written to the work area."""
    registry = tables.patients(spark, base_dir)
    renewed = cut_lineage(G.renewed_profiles(registry, tables.device_readings(spark, base_dir), cfg, min_readings))
    usual = ["moyenne_sys", "moyenne_dia", "ecart_type_sys", "ecart_type_dia"]
    table = registry.drop(*usual).join(renewed.select("id_patient", *usual), "id_patient").select(registry.columns)
    table.write.parquet(tables.table_path(fresh_path(spark, "registry"), "patients"))
    return renewed


def patient_daily_rhythm(spark, base_dir, cfg: Settings = DEFAULT, min_readings: int = 10):
    """Every registered patient's own daily pressure wave, learned from their readings."""
    return G.daily_rhythms(tables.patients(spark, base_dir), tables.device_readings(spark, base_dir), cfg, min_readings)


def encode_patients(spark, base_dir, cfg: Settings = DEFAULT):
    return G.patient_resources(tables.patients(spark, base_dir))


def encode_practitioners(spark, base_dir, cfg: Settings = DEFAULT):
    return G.practitioner_resources(tables.practitioners(spark, base_dir))


def publish_dimensions(spark, base_dir, cfg: Settings = DEFAULT, patient_topic=None, practitioner_topic=None):
    p = encode_patients(spark, base_dir, cfg)
    q = encode_practitioners(spark, base_dir, cfg)
    pats = p.select(
        F.lit(patient_topic or cfg.patient_topic).alias("sujet"), F.col("id").alias("cle"), "resource_type",
        G.patient_json(p).alias("value"),
    )
    pracs = q.select(
        F.lit(practitioner_topic or cfg.practitioner_topic).alias("sujet"), F.col("id").alias("cle"), "resource_type",
        G.practitioner_json(q).alias("value"),
    )
    return pats.unionByName(pracs)
