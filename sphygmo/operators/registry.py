"""Patient and practitioner registry operators: plausibility checks, derived
profiles and FHIR resources."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sphygmo.config import DEFAULT, PATIENT_IDENTIFIER_SYSTEM, PRACTITIONER_IDENTIFIER_SYSTEM, Settings
from sphygmo.functions.clinical import age_group, circadian_offset, clamp, stress_base
from sphygmo.functions.timefmt import utc_hour_fraction
from sphygmo.operators.devices import implausible, unique_readings

# Python-compatible white space: Unicode white space plus the four ASCII
# separators, as used by str.split().
_WS = r"[\s\x1c-\x1f]"
_NWS = r"[^\s\x1c-\x1f]"


def profile_check(df: DataFrame) -> DataFrame:
    """Add ``motif``, the first failing plausibility rule (NULL when the
    profile passes): age 0-150, BMI 10-60, usual systolic 70-240, usual
    diastolic 40-140, and a usual gap over 15 mmHg."""
    c = F.col
    motif = (
        F.when(c("age").isNull() | ~c("age").between(0, 150), F.lit("age"))
        .when(c("imc").isNull() | ~c("imc").between(10, 60), F.lit("imc"))
        .when(c("moyenne_sys").isNull() | ~c("moyenne_sys").between(70, 240), F.lit("moyenne_sys"))
        .when(c("moyenne_dia").isNull() | ~c("moyenne_dia").between(40, 140), F.lit("moyenne_dia"))
        .when(c("moyenne_dia") >= c("moyenne_sys") - 15, F.lit("ecart"))
    )
    return df.withColumn("motif", motif).withColumn("ok", F.col("motif").isNull())


def derived_profile(df: DataFrame) -> DataFrame:
    """Clamped height, weight from BMI, short gender code, age group and a
    usual diastolic repaired to systolic - 20 when the gap is 15 or less."""
    c = F.col
    t = clamp(c("taille"), 1.40, 2.10)
    poids = clamp(c("imc") * F.pow(t, 2), 40.0, 200.0)
    return df.select(
        "id_patient",
        F.round(t, 2).alias("taille_m"),
        F.round(poids, 1).alias("poids"),
        F.round(c("imc"), 1).alias("imc_r"),
        F.when(c("genre_fhir") == "homme", F.lit("H")).otherwise(F.lit("F")).alias("genre_court"),
        age_group(c("age")).alias("groupe_age"),
        F.when(c("moyenne_dia") >= c("moyenne_sys") - 15, c("moyenne_sys") - 20)
        .otherwise(c("moyenne_dia"))
        .alias("moyenne_dia_r"),
    )


def patient_resources(df: DataFrame, reference_year: int = 2026) -> DataFrame:
    """FHIR Patient fields: identifier, official name, gender and a birth
    date ``(year - age)-01-01``."""
    c = F.col
    return df.select(
        c("id_patient").alias("id"),
        F.lit("Patient").alias("resource_type"),
        F.lit(PATIENT_IDENTIFIER_SYSTEM).alias("identifier_system"),
        c("id_patient").alias("identifier_value"),
        F.lit("official").alias("name_use"),
        c("nom").alias("family"),
        F.when(c("prenom").isNull(), F.array().cast("array<string>")).otherwise(F.array(c("prenom"))).alias("given"),
        c("genre_fhir").alias("gender"),
        F.when(c("age").isNotNull(), F.concat((F.lit(reference_year) - c("age")).cast("string"), F.lit("-01-01"))).alias(
            "birth_date"
        ),
    )


def split_full_name(name: Column):
    """(given, family) from a typed full name: the first word, and everything
    after the white-space run that follows it ('Prénom' and 'Nom' when
    missing). A NULL name gives NULLs."""
    stripped = F.regexp_replace(name, rf"(?U)^{_WS}+", "")
    first = F.regexp_extract(stripped, rf"(?U)^({_NWS}+)", 1)
    rest = F.regexp_extract(stripped, rf"(?sU)^{_NWS}+{_WS}+(.*)$", 1)
    given = F.when(name.isNull(), F.lit(None)).when(first == "", F.lit("Prénom")).otherwise(first)
    family = F.when(name.isNull(), F.lit(None)).when(rest == "", F.lit("Nom")).otherwise(rest)
    return given, family


def practitioner_resources(df: DataFrame) -> DataFrame:
    """FHIR Practitioner fields, the full name split at its first white space
    and the prefix ``Dr``."""
    given, family = split_full_name(F.col("nom_complet"))
    return df.select(
        F.col("id_praticien").alias("id"),
        F.lit("Practitioner").alias("resource_type"),
        F.lit(PRACTITIONER_IDENTIFIER_SYSTEM).alias("identifier_system"),
        F.col("id_praticien").alias("identifier_value"),
        F.lit("official").alias("name_use"),
        family.alias("family"),
        F.when(given.isNotNull(), F.array(given)).alias("given"),
        F.array(F.lit("Dr")).alias("prefix"),
    )


def patient_json(res: DataFrame) -> Column:
    """The Patient resource as nested FHIR JSON (nulls kept)."""
    c = F.col
    doc = F.struct(
        c("resource_type").alias("resourceType"),
        c("id"),
        F.array(F.struct(c("identifier_system").alias("system"), c("identifier_value").alias("value"))).alias("identifier"),
        F.array(F.struct(c("name_use").alias("use"), c("family"), c("given"))).alias("name"),
        c("gender"),
        c("birth_date").alias("birthDate"),
    )
    return F.to_json(doc, {"ignoreNullFields": "false"})


def practitioner_json(res: DataFrame) -> Column:
    c = F.col
    doc = F.struct(
        c("resource_type").alias("resourceType"),
        c("id"),
        F.array(F.struct(c("identifier_system").alias("system"), c("identifier_value").alias("value"))).alias("identifier"),
        F.array(F.struct(c("name_use").alias("use"), c("family"), c("given"), c("prefix"))).alias("name"),
    )
    return F.to_json(doc, {"ignoreNullFields": "false"})


def plausible_readings(readings: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Distinct complete readings that could be sent as observations."""
    c = F.col
    known = c("mesure_le").isNotNull() & c("systolique").isNotNull() & c("diastolique").isNotNull() & c("id_patient").isNotNull()
    return unique_readings(readings.where(known & ~implausible(c("systolique"), c("diastolique"), cfg)))


def daily_rhythms(patients: DataFrame, readings: DataFrame, cfg: Settings = DEFAULT, min_readings: int = 10) -> DataFrame:
    """Each patient's daily wave ``a sin(x) + b cos(x)`` in both pressures, with
    ``x`` the time of day as an angle, after the effect of stress is taken off.

    The least-squares fit follows from variances and covariances, so one
    aggregate serves all patients, however many readings one of them has. It
    needs ``min_readings`` readings and one in each quarter of the UTC day;
    otherwise ``appris`` is false and the wave is the one assumed for the
    patient's age group.
    """
    c = F.col
    hour = utc_hour_fraction(c("mesure_le"))
    stress = stress_base(F.coalesce("niveau_stress", F.lit(5)), cfg)
    angle = F.lit(2 * math.pi) * hour / 24
    points = plausible_readings(readings, cfg).select(
        "id_patient",
        F.sin(angle).alias("s"),
        F.cos(angle).alias("c"),
        F.floor(hour / 6).alias("quarter"),
        (c("systolique") - stress).alias("sys"),
        (c("diastolique") - 0.45 * stress).alias("dia"),
    )
    together = [F.covar_pop(x, y).alias(f"{x}_{y}") for x, y in (("s", "s"), ("c", "c"), ("s", "c"), ("s", "sys"), ("c", "sys"), ("s", "dia"), ("c", "dia"))]
    quarters = [F.count_if(c("quarter") == q).alias(f"q{q}") for q in range(4)]
    met = patients.join(points.groupBy("id_patient").agg(F.count("*").alias("n"), *quarters, *together), "id_patient", "left")
    learned = F.coalesce((c("n") >= min_readings) & (F.least("q0", "q1", "q2", "q3") > 0), F.lit(False))
    spread = c("s_s") * c("c_c") - c("s_c") * c("s_c")
    young = F.coalesce(age_group(c("age")) == "jeune", F.lit(False))

    def wave(name: str, young_size: float, size: float) -> list[Column]:
        usual = F.when(young, young_size).otherwise(size)
        a = (c(f"s_{name}") * c("c_c") - c(f"c_{name}") * c("s_c")) / spread
        b = (c(f"c_{name}") * c("s_s") - c(f"s_{name}") * c("s_c")) / spread
        # The assumed wave peaks six hours after 4 h.
        return [F.when(learned, a).otherwise(usual / 2).alias(f"{name}_a"), F.when(learned, b).otherwise(-usual * math.sqrt(3) / 2).alias(f"{name}_b")]

    return met.select("id_patient", F.coalesce("n", F.lit(0)).cast("long").alias("n_lectures"), learned.alias("appris"), *wave("sys", 4.0, 6.0), *wave("dia", 2.0, 3.0))


def renewed_profiles(patients: DataFrame, readings: DataFrame, cfg: Settings = DEFAULT, min_readings: int = 10) -> DataFrame:
    """Usual pressures of every patient from plausible readings, without the
    effects of stress and time of day: ``n_lectures``, means, standard
    deviations and their correlation.

    The time-of-day effect depends on the patient's age group. Both of its
    forms are aggregated, so readings are summed before they meet the registry.
    Patients with fewer than ``min_readings`` keep the registry's values and
    get the usual correlation, as do those whose pressures never vary.
    """
    c = F.col
    usual_correlation = F.lit(0.6)
    plausible = plausible_readings(readings, cfg)
    stress = stress_base(F.coalesce("niveau_stress", F.lit(5)), cfg)

    def summary(group: str) -> Column:
        sys_shift, dia_shift = circadian_offset(utc_hour_fraction(c("mesure_le")), F.lit(group))
        s = c("systolique") - stress - sys_shift
        d = c("diastolique") - 0.45 * stress - dia_shift
        parts = {"moyenne_sys": F.avg(s), "moyenne_dia": F.avg(d), "ecart_type_sys": F.stddev(s), "ecart_type_dia": F.stddev(d), "covariance": F.covar_samp(s, d)}
        return F.struct(*(part.alias(name) for name, part in parts.items()))

    sums = plausible.groupBy("id_patient").agg(F.count("*").alias("n"), summary("jeune").alias("young"), summary("adulte").alias("older"))
    met = patients.join(sums, "id_patient", "left").withColumn("new", F.when(age_group(c("age")) == "jeune", c("young")).otherwise(c("older")))
    enough = F.coalesce(c("n") >= min_readings, F.lit(False))
    usual = [F.when(enough, c("new")[name]).otherwise(c(name)).alias(name) for name in ("moyenne_sys", "moyenne_dia", "ecart_type_sys", "ecart_type_dia")]
    varied = enough & (c("new.ecart_type_sys") > 0) & (c("new.ecart_type_dia") > 0)
    correlation = F.when(varied, c("new.covariance") / c("new.ecart_type_sys") / c("new.ecart_type_dia")).otherwise(usual_correlation).alias("correlation")
    return met.select("id_patient", F.coalesce("n", F.lit(0)).cast("long").alias("n_lectures"), *usual, correlation)
