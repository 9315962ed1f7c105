"""Encode tabular readings as FHIR blood-pressure panel observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sphygmo.config import (
    CRISIS_EXTENSION_SUFFIX,
    DEFAULT,
    EXTENSION_URL_BASE,
    LOINC_DIASTOLIC,
    LOINC_PANEL,
    LOINC_SYSTOLIC,
    Settings,
)
from sphygmo.functions.timefmt import iso_utc_text
from sphygmo.operators.devices import implausible
from sphygmo.operators.registry import derived_profile

LOINC_SYSTEM = "http://loinc.org"
UCUM_SYSTEM = "http://unitsofmeasure.org"
CATEGORY_SYSTEM = "http://terminology.hl7.org/CodeSystem/observation-category"


def _coding(system: str, code: str, display: str) -> Column:
    return F.struct(F.lit(system).alias("system"), F.lit(code).alias("code"), F.lit(display).alias("display"))


def _component(code: str, display: str, text: str, value: Column) -> Column:
    return F.struct(
        F.struct(F.array(_coding(LOINC_SYSTEM, code, display)).alias("coding"), F.lit(text).alias("text")).alias("code"),
        F.struct(
            value.cast("double").alias("value"),
            F.lit("mmHg").alias("unit"),
            F.lit(UCUM_SYSTEM).alias("system"),
            F.lit("mm[Hg]").alias("code"),
        ).alias("valueQuantity"),
    )


def _ext(suffix: str, string: Column = None, integer: Column = None, decimal: Column = None, boolean: Column = None) -> Column:
    return F.struct(
        F.lit(EXTENSION_URL_BASE + suffix).alias("url"),
        (string if string is not None else F.lit(None).cast("string")).alias("valueString"),
        (integer if integer is not None else F.lit(None).cast("int")).alias("valueInteger"),
        (decimal if decimal is not None else F.lit(None).cast("double")).alias("valueDecimal"),
        (boolean if boolean is not None else F.lit(None).cast("boolean")).alias("valueBoolean"),
    )


def crisis_extension() -> Column:
    return _ext(CRISIS_EXTENSION_SUFFIX, boolean=F.lit(True))


def observation_rows(readings: DataFrame, patients: DataFrame, practitioners: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """One row per distinct reading with ``refuse`` (implausible pressures)
    and ``observation``, the FHIR Observation struct (NULL when refused).

    Patients join by key (a shuffle join the optimizer may turn into a
    broadcast when the registry is small at run time); the practitioner
    registry is joined the same way.
    """
    c = F.col
    prof = derived_profile(patients).join(
        patients.select("id_patient", "prenom", "nom", "age", "imc"), "id_patient"
    )
    pracs = practitioners.select("id_praticien", F.col("nom_complet").alias("_prac_name"))
    r = readings.dropDuplicates(["reading_id"]).join(prof, "id_patient", "left").join(pracs, "id_praticien", "left")
    refused = (
        c("systolique").isNull()
        | c("diastolique").isNull()
        | implausible(c("systolique"), c("diastolique"), cfg)
    )
    obs = F.struct(
        F.lit("Observation").alias("resourceType"),
        F.concat(F.lit("obs-"), c("reading_id").cast("string")).alias("id"),
        F.lit("final").alias("status"),
        F.array(F.struct(F.array(_coding(CATEGORY_SYSTEM, "vital-signs", "Vital Signs")).alias("coding"))).alias("category"),
        F.struct(F.array(_coding(LOINC_SYSTEM, LOINC_PANEL, "Blood pressure panel")).alias("coding"), F.lit("Pression artérielle").alias("text")).alias("code"),
        F.struct(
            F.concat(F.lit("Patient/"), c("id_patient")).alias("reference"),
            F.concat_ws(" ", c("prenom"), c("nom")).alias("display"),
        ).alias("subject"),
        F.array(
            F.struct(
                F.concat(F.lit("Practitioner/"), c("id_praticien")).alias("reference"),
                c("_prac_name").alias("display"),
            )
        ).alias("performer"),
        iso_utc_text(c("mesure_le")).alias("effectiveDateTime"),
        iso_utc_text(c("recu_le")).alias("issued"),
        F.array(
            _component(LOINC_SYSTOLIC, "Systolic blood pressure", "Pression systolique", c("systolique")),
            _component(LOINC_DIASTOLIC, "Diastolic blood pressure", "Pression diastolique", c("diastolique")),
        ).alias("component"),
        F.array(
            _ext("/patient-prenom", string=c("prenom")),
            _ext("/patient-nom", string=c("nom")),
            _ext("/patient-genre", string=c("genre_court")),
            _ext("/patient-age", integer=c("age")),
            _ext("/patient-groupe-age", string=c("groupe_age")),
            _ext("/niveau-stress", integer=c("niveau_stress")),
            _ext("/patient-imc", decimal=c("imc_r")),
            _ext("/patient-poids", decimal=c("poids")),
            _ext("/patient-taille", decimal=c("taille_m")),
        ).alias("extension"),
    )
    return r.select(
        "reading_id", "id_patient", "id_praticien", "mesure_le", refused.alias("refuse"), F.when(~refused, obs).alias("observation")
    )


def tag_crisis(observation: Column, flagged: Column) -> Column:
    """Append the crisis extension to flagged observations."""
    return F.when(
        flagged & observation.isNotNull(),
        observation.withField("extension", F.array_append(observation["extension"], crisis_extension())),
    ).otherwise(observation)


def observation_json(observation: Column) -> Column:
    """Observation text as sent: null fields dropped, as FHIR expects."""
    return F.to_json(observation)
