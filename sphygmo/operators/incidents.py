"""Incidents: a patient's repeated alerts joined into one case."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sphygmo.config import ALERT_LEVELS
from sphygmo.functions.timefmt import MICROS_PER_SECOND
from sphygmo.operators.observations import ARRIVAL_ORDER
from sphygmo.operators.sequence import CHUNK


def _opens(alert, at, previous, gap_seconds):
    """Whether an alert at ``at`` starts a new incident, given the alert before it."""
    pause = F.unix_micros(at) - F.unix_micros(previous)
    return alert & (previous.isNull() | (pause > F.lit(int(gap_seconds * MICROS_PER_SECOND))))


def incidents(readings: DataFrame, gap_seconds: float = 1800.0) -> DataFrame:
    """One row per incident: alerts of one patient, each at most ``gap_seconds``
    after the one before.

    ``readings`` holds valid readings clustered by patient and time chunk (see
    ``enrichment.sequenced``) with ``niveau_alerte``. Readings without an alert
    never split an incident; the first one after an incident's last alert gives
    ``retour_le``, unless another alert comes first.

    Each chunk is cut into pieces where an incident may start, and only these
    pieces, one or a few per chunk, are then put in order for each patient.
    """
    part = ["id_patient", CHUNK]
    ordered = Window.partitionBy(*part).orderBy(*ARRIVAL_ORDER)
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    levels = F.array(*(F.lit(level) for level in ALERT_LEVELS))
    alert = F.col("_niveau") > 0
    rows = readings.select(
        *part, *ARRIVAL_ORDER, F.coalesce(F.array_position(levels, F.col("niveau_alerte")), F.lit(0)).alias("_niveau")
    )
    rows = rows.select(
        "*",
        F.struct(*ARRIVAL_ORDER).alias("_at"),
        F.last(F.when(alert, F.col("timestamp")), ignorenulls=True).over(earlier).alias("_before"),
        F.coalesce(F.lag(alert).over(ordered) & ~alert, F.lit(False)).alias("_calm"),
    )
    rows = rows.withColumn("_piece", F.count_if(_opens(alert, F.col("timestamp"), F.col("_before"), gap_seconds)).over(upto))
    pieces = rows.groupBy(*part, "_piece").agg(
        F.min("_at").alias("_first"),
        F.max("_at").alias("_last"),
        F.min(F.when(alert, F.col("_at"))).alias("_debut"),
        F.max(F.when(alert, F.col("_at"))).alias("_fin"),
        F.count_if(alert).alias("_alertes"),
        F.max("_niveau").alias("_niveau"),
        F.max(F.when(F.col("_calm"), F.col("timestamp"))).alias("_calm"),
    )

    ordered = Window.partitionBy("id_patient").orderBy("_first")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    following = F.lead(F.when(F.col("_alertes") == 0, F.col("_first.timestamp"))).over(ordered)
    pieces = pieces.select(
        "*",
        F.last("_fin.timestamp", ignorenulls=True).over(earlier).alias("_before"),
        F.when(F.col("_last") > F.col("_fin"), F.col("_calm")).otherwise(following).alias("_retour"),
    )
    opens = _opens(F.col("_alertes") > 0, F.col("_debut.timestamp"), F.col("_before"), gap_seconds)
    cases = pieces.withColumn("_case", F.count_if(opens).over(upto)).where(F.col("_alertes") > 0)
    cases = cases.groupBy("id_patient", "_case").agg(
        F.min("_debut").alias("_debut"),
        F.max("_fin").alias("_fin"),
        F.sum("_alertes").alias("alertes"),
        F.max("_niveau").alias("_niveau"),
        F.max_by("_retour", "_fin").alias("retour_le"),
    )
    return cases.select(
        "_debut.partition",
        "_debut.offset",
        "id_patient",
        F.col("_debut.timestamp").alias("debut"),
        F.col("_fin.timestamp").alias("fin"),
        "alertes",
        F.element_at(levels, F.col("_niveau").cast("int")).alias("niveau_max"),
        "retour_le",
    )
