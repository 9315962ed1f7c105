"""Operators on tabular device readings (before FHIR encoding)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sphygmo.config import DEFAULT, Settings
from sphygmo.functions.clinical import clamp, gap_repair


def unique_readings(df: DataFrame) -> DataFrame:
    """One row per reading: resent copies share a reading_id and are equal."""
    return df.dropDuplicates(["reading_id"])


def clamped(df: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    c = F.col
    return df.select(
        "reading_id",
        clamp(c("systolique"), int(cfg.sys_min), int(cfg.sys_max)).alias("systolique"),
        clamp(c("diastolique"), int(cfg.dia_min), int(cfg.dia_max)).alias("diastolique"),
        clamp(c("niveau_stress"), cfg.stress_min, cfg.stress_max).alias("niveau_stress"),
    )


def guardrails(df: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Clamp both pressures, then repair a diastolic within ``min_gap`` of
    the systolic; ``gap_repare`` tells whether that repair changed it."""
    c = F.col
    s = clamp(c("systolique"), int(cfg.sys_min), int(cfg.sys_max))
    d = clamp(c("diastolique"), int(cfg.dia_min), int(cfg.dia_max))
    out = df.where(c("systolique").isNotNull() & c("diastolique").isNotNull()).select(
        "reading_id", s.alias("sys_garde"), d.alias("_d")
    )
    repaired = gap_repair(c("sys_garde").cast("double"), c("_d").cast("double"), cfg).cast("int")
    return out.select("reading_id", "sys_garde", repaired.alias("dia_garde"), (repaired != c("_d")).alias("gap_repare"))


def implausible(sys, dia, cfg: Settings = DEFAULT):
    """Outside the plausible ranges, or too narrow a gap (nulls are not
    implausible)."""
    return sys.isNotNull() & dia.isNotNull() & (
        ~sys.between(cfg.sys_min, cfg.sys_max) | ~dia.between(cfg.dia_min, cfg.dia_max) | (dia >= sys - F.lit(cfg.min_gap))
    )


def quality_by_device(df: DataFrame, cfg: Settings = DEFAULT, late_seconds: int = 1800) -> DataFrame:
    """Per device: rows, distinct readings, resends, missing values,
    implausible readings, late arrivals and readings without a patient.

    Copies are counted per (device, reading) first, so the distinct count
    is a plain sum and a hot device is combined map-side.
    """
    c = F.col
    late = (F.unix_micros(c("recu_le")) - F.unix_micros(c("mesure_le"))) > F.lit(late_seconds * 1_000_000)
    per_reading = df.groupBy("appareil", "reading_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first(c("systolique").isNull() | c("diastolique").isNull() | c("niveau_stress").isNull()).alias("_null"),
        F.first(implausible(c("systolique"), c("diastolique"), cfg)).alias("_bad"),
        F.first(F.coalesce(late, F.lit(False))).alias("_late"),
        F.first(c("id_patient").isNull()).alias("_nopat"),
    )
    return per_reading.groupBy("appareil").agg(
        F.sum("_rows").alias("lignes"),
        F.count(F.lit(1)).alias("lectures"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("renvois"),
        F.count_if("_null").alias("valeurs_nulles"),
        F.count_if("_bad").alias("implausibles"),
        F.count_if("_late").alias("tardives"),
        F.count_if("_nopat").alias("sans_patient"),
    )
