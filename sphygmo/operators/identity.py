"""Who a reading belongs to: finding persons behind new ids, and hiding them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sphygmo.functions.names import name_key


def relink(unknown: DataFrame, registry: DataFrame) -> DataFrame:
    """Add to each unknown id how many registered persons share its name and
    age (``candidats``) and that person's id where there is exactly one.

    ``unknown`` has ``id_patient``, ``lectures`` and the names and age that its
    readings carry, null where they carry none. Nulls agree with nothing.
    """

    def person(df):
        return df.select("*", name_key(F.col("prenom")).alias("_prenom"), name_key(F.col("nom")).alias("_nom"))

    keys = ["_prenom", "_nom", "age"]
    known = person(registry.select("id_patient", "prenom", "nom", "age")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("id_patient").alias("_id")
    )
    return person(unknown).join(known, keys, "left").select(
        "id_patient",
        "lectures",
        F.coalesce("_n", F.lit(0)).alias("candidats"),
        F.when(F.col("_n") == 1, F.col("_id")).alias("id_propose"),
    )


def pseudonym(identity: Column, secret: str) -> Column:
    """A keyed hash: equal for equal ids, and not to be computed without the secret."""
    inner = F.sha2(F.concat(F.lit(f"{secret}:inner:"), identity), 256)
    return F.sha2(F.concat(F.lit(f"{secret}:outer:"), inner), 256)


def release(readings: DataFrame, secret: str, min_patients: int = 5) -> DataFrame:
    """Readings without identities.

    Patients become pseudonyms and times become seconds since the patient's
    first reading. Gender and age group are blanked where fewer than
    ``min_patients`` patients share them; if all blanked rows together still
    hold fewer patients than that, they are left out. ``readings`` is read
    several times, so it should be a stored table.
    """
    group = ["genre", "groupe_age"]
    members = readings.groupBy("id_patient", *group).agg(F.min("date_time_effective").alias("_debut"))
    sizes = members.groupBy(*group).agg((F.count(F.lit(1)) < min_patients).alias("_petit"))
    hidden = members.join(sizes.where("_petit"), group).agg(F.count_distinct("id_patient").alias("n"))
    starts = members.groupBy("id_patient").agg(F.min("_debut").alias("_debut"))
    rows = readings.join(starts, "id_patient").join(sizes, group)
    rows = rows.where(~F.col("_petit") | (hidden.scalar() >= min_patients))
    return rows.select(
        pseudonym(F.col("id_patient"), secret).alias("pseudonyme"),
        ((F.unix_micros("date_time_effective") - F.unix_micros("_debut")) / F.lit(1e6)).alias("secondes"),
        *(F.when(~F.col("_petit"), F.col(c)).alias(c) for c in group),
        "systolique",
        "diastolique",
        "categorie",
    )
