"""Queries over the landed observation topic (``bp_messages``).

Shared shape: parse once (one narrow projection), keep the columns a query
needs, then collapse exact copies of broker records on those narrow rows.
Ordered per-patient work goes through the chunked sequence operator.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sphygmo.config import DEFAULT, Settings
from sphygmo.functions.clinical import is_alert_level, is_extreme
from sphygmo.functions.text import utf8_text
from sphygmo.functions.timefmt import floor_ts, utc_date
from sphygmo.operators import observations as O
from sphygmo.operators import routing as R
from sphygmo.operators.aggregates import running_totals, throughput
from sphygmo.operators.enrichment import ENRICHED_COLUMNS, enriched_record, sequenced, with_trend
from sphygmo.operators.sequence import CHUNK, last_n_per_key, with_previous
from sphygmo.session import fresh_path, stored
from sphygmo.sources import tables

VALIDATION_MOTIFS = ("type_ressource", "id_manquant", "composants_manquants", "hors_plage", "ecart_insuffisant")
COORDS = ["topic", "partition", "offset"]


def parsed(spark: SparkSession, base_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Every broker record, decoded, extracted, validated, classified and with
    typed times (copies kept). Columns a query does not select are pruned. The
    folder is listed anew on each call, so new files are seen."""
    return O.with_times(O.with_category(O.parse_messages(tables.messages(spark, base_dir), cfg), cfg))


def deliveries(spark: SparkSession, base_dir: str, cfg: Settings, *cols) -> DataFrame:
    """One row per delivery with ``partition``, ``offset``, ``motif`` and the
    requested columns.

    Exact copies collapse in an aggregate on narrow rows. Filters applied
    afterwards cannot be pushed below that aggregate, so the JSON parse is
    never inlined into a predicate.
    """
    rows = parsed(spark, base_dir, cfg).select(*COORDS, "motif", *cols)
    return O.unique_deliveries(rows).drop("topic")


def valid_rows(spark: SparkSession, base_dir: str, cfg: Settings, *cols) -> DataFrame:
    """Accepted deliveries (copies collapsed) with the requested columns."""
    return deliveries(spark, base_dir, cfg, *cols).where(F.col("motif").isNull()).drop("motif")


TREND_INPUT = [
    "timestamp",
    "id_patient",
    "obs_id",
    "prenom",
    "nom",
    "pression_systolique",
    "pression_diastolique",
    "categorie",
    "type_anomalie",
    "niveau_alerte",
    "score_risque",
    "niveau_stress",
    "executant_reference",
    "executant_display",
]


def trended(spark: SparkSession, base_dir: str, cfg: Settings = DEFAULT, extra=()) -> DataFrame:
    """Valid deliveries, copies collapsed, with the systolic trend."""
    rows = parsed(spark, base_dir, cfg).select(*COORDS, "motif", *TREND_INPUT, *extra)
    return with_trend(rows, cfg)


# --- decoding and extraction -------------------------------------------------


def decode_observations(spark, base_dir, cfg: Settings = DEFAULT):
    rows = deliveries(
        spark,
        base_dir,
        cfg,
        F.col("decoded").alias("ok"),
        F.when(F.col("decoded"), F.col("resource_type")).alias("resource_type"),
        F.when(F.col("decoded"), F.col("obs_id")).alias("obs_id"),
    )
    return rows.drop("motif")


def _decoded(spark, base_dir, cfg, *cols):
    return deliveries(spark, base_dir, cfg, "decoded", *cols).where(F.col("decoded")).drop("decoded", "motif")


def extract_blood_pressure(spark, base_dir, cfg: Settings = DEFAULT):
    return _decoded(spark, base_dir, cfg, F.col("sys_raw").alias("systolique"), F.col("dia_raw").alias("diastolique"))


def extract_patient_context(spark, base_dir, cfg: Settings = DEFAULT):
    ctx = ["prenom", "nom", "genre", "groupe_age", "age", "niveau_stress", "imc", "poids", "taille"]
    rows = _decoded(spark, base_dir, cfg, "extension_unusable", *ctx)
    return rows.where(~F.col("extension_unusable")).drop("extension_unusable")


def extract_subject(spark, base_dir, cfg: Settings = DEFAULT):
    return _decoded(spark, base_dir, cfg, "id_patient", F.col("subject_unusable").alias("unusable"))


def extract_performer(spark, base_dir, cfg: Settings = DEFAULT):
    return _decoded(spark, base_dir, cfg, "executant_reference", "executant_display")


def validate_observations(spark, base_dir, cfg: Settings = DEFAULT):
    rows = deliveries(spark, base_dir, cfg, "decoded").where(F.col("decoded"))
    motif = F.when(F.col("motif").isin(*VALIDATION_MOTIFS), F.col("motif"))
    return rows.select("partition", "offset", motif.isNull().alias("ok"), motif.alias("motif"))


def quarantine_unenrichable(spark, base_dir, cfg: Settings = DEFAULT):
    rows = deliveries(spark, base_dir, cfg, "cause")
    return rows.where(F.col("motif") == "enrichissement").select("partition", "offset", "cause")


def observation_timestamps(spark, base_dir, cfg: Settings = DEFAULT):
    return valid_rows(spark, base_dir, cfg, "obs_id", "date_time_effective", "date_emise", "horodatage_ingestion")


# --- clinical rules ------------------------------------------------------------


def stress_adjusted_pressure(spark, base_dir, cfg: Settings = DEFAULT):
    return valid_rows(
        spark, base_dir, cfg, "niveau_stress", "impact_stress_systolique", "pression_systolique_ajustee", "pression_diastolique_ajustee"
    )


def classify_pressure(spark, base_dir, cfg: Settings = DEFAULT):
    return valid_rows(spark, base_dir, cfg, "categorie", "type_anomalie", "anomalie_detectee", "score_risque", "niveau_alerte")


def category_counts(spark, base_dir, cfg: Settings = DEFAULT):
    v = valid_rows(spark, base_dir, cfg, "categorie", "niveau_alerte")
    return v.groupBy("categorie").agg(
        F.count(F.lit(1)).alias("lectures"),
        F.count_if(is_alert_level(F.col("niveau_alerte"))).alias("alertes"),
    )


def stress_impact_by_level(spark, base_dir, cfg: Settings = DEFAULT):
    v = valid_rows(
        spark,
        base_dir,
        cfg,
        "niveau_stress",
        "impact_stress_systolique",
        (F.col("pression_systolique_ajustee") - F.col("sys_raw")).alias("_ecart"),
        "niveau_alerte",
    )
    return v.groupBy("niveau_stress").agg(
        F.count(F.lit(1)).alias("lectures"),
        F.avg("impact_stress_systolique").alias("impact_moyen"),
        F.avg("_ecart").alias("ecart_sys_moyen"),
        (F.count_if(is_alert_level(F.col("niveau_alerte"))) / F.count(F.lit(1))).alias("part_alertes"),
    )


def hypotension_masking(spark, base_dir, cfg: Settings = DEFAULT):
    v = valid_rows(
        spark, base_dir, cfg, "categorie", "obs_id", "id_patient", "pression_systolique_ajustee", "pression_diastolique_ajustee"
    )
    masked = (F.col("categorie") == "HYPOTENSION") & (
        (F.col("pression_systolique_ajustee") >= 180) | (F.col("pression_diastolique_ajustee") >= 120)
    )
    return v.where(masked).drop("categorie")


def age_group_alert_rates(spark, base_dir, cfg: Settings = DEFAULT):
    v = valid_rows(spark, base_dir, cfg, "groupe_age", "niveau_alerte")
    return v.groupBy("groupe_age").agg(
        F.count(F.lit(1)).alias("lectures"),
        F.count_if(is_alert_level(F.col("niveau_alerte"))).alias("alertes"),
    ).withColumn("taux_alerte", F.col("alertes") / F.col("lectures"))


# --- ordered, per patient ------------------------------------------------------


def systolic_trend(spark, base_dir, cfg: Settings = DEFAULT):
    return trended(spark, base_dir, cfg).select("partition", "offset", "id_patient", "indicateur_tendance")


def _valid_sequenced(spark, base_dir, cfg, *cols):
    rows = parsed(spark, base_dir, cfg).select(*COORDS, "motif", "timestamp", "id_patient", *cols)
    return sequenced(rows, cfg)


def extreme_reading_runs(spark, base_dir, cfg: Settings = DEFAULT):
    x = is_extreme(F.col("pression_systolique"), F.col("pression_diastolique"), cfg)
    seq = _valid_sequenced(spark, base_dir, cfg, x.alias("_x"))
    k = cfg.crisis_readings - 1
    prev = with_previous(seq, "id_patient", O.ARRIVAL_ORDER, "_x", k, "_p")
    run = F.col("_x") & (F.size("_p") == k) & F.forall("_p", lambda b: b)
    return prev.where(run).select("partition", "offset", "id_patient")


def recent_systolic_history(spark, base_dir, cfg: Settings = DEFAULT):
    seq = _valid_sequenced(spark, base_dir, cfg, "pression_systolique")
    return last_n_per_key(seq, "id_patient", O.ARRIVAL_ORDER, "pression_systolique", cfg.history_size).select(
        "id_patient", F.col("historique").cast("array<int>"), F.col("n_lectures").cast("long")
    )


# --- enriched record and routing ----------------------------------------------

ENRICHED_INPUT = [
    "timestamp",
    "obs_id",
    "resource_type",
    "statut",
    "date_time_effective",
    "date_emise",
    "horodatage_ingestion",
    "id_patient",
    "prenom",
    "nom",
    "genre",
    "age",
    "groupe_age",
    "imc",
    "poids",
    "taille",
    "executant_reference",
    "executant_display",
    "pression_systolique",
    "pression_diastolique",
    "pression_systolique_ajustee",
    "pression_diastolique_ajustee",
    "niveau_stress",
    "impact_stress_systolique",
    "categorie",
    "type_anomalie",
    "anomalie_detectee",
    "score_risque",
    "niveau_alerte",
    "_text",
]


def _enriched_input(spark, base_dir, cfg):
    rows = parsed(spark, base_dir, cfg).select(*COORDS, "motif", *ENRICHED_INPUT)
    return with_trend(rows, cfg)


def enriched_observations(spark, base_dir, cfg: Settings = DEFAULT):
    e = _enriched_input(spark, base_dir, cfg)
    return e.select("partition", "offset", enriched_record().alias("_r")).select(
        "partition", "offset", *[f"_r.{c}" for c in ENRICHED_COLUMNS]
    )


def validated_feed(spark, base_dir, cfg: Settings = DEFAULT):
    return R.feed_rows(_enriched_input(spark, base_dir, cfg)).drop("timestamp")


def bp_alerts(spark, base_dir, cfg: Settings = DEFAULT):
    return R.alerts(trended(spark, base_dir, cfg))


def critical_alerts(spark, base_dir, cfg: Settings = DEFAULT):
    return bp_alerts(spark, base_dir, cfg).where(F.col("niveau_alerte") == "CRITIQUE").select(
        "partition", "offset", "ts", "id_patient", "pa"
    )


def dead_letters(spark, base_dir, cfg: Settings = DEFAULT):
    """Rejected deliveries; accepted ones are dropped before copies are, so that
    few documents are moved and held."""
    rejected = parsed(spark, base_dir, cfg).where(F.col("motif").isNotNull()).select(*COORDS, "motif", "raison", "key", "value", "timestamp")
    rows = O.unique_deliveries(rejected).withColumn("_text", utf8_text(F.col("value")))
    return R.dead_letter_rows(rows.withColumnRenamed("topic", "topic_original"))


def normal_archive(spark, base_dir, cfg: Settings = DEFAULT):
    v = valid_rows(spark, base_dir, cfg, "timestamp", "obs_id", "id_patient", "categorie", "pression_systolique", "pression_diastolique")
    return R.archive_rows(v)


def anomaly_store_upsert(spark, base_dir, cfg: Settings = DEFAULT):
    v = valid_rows(spark, base_dir, cfg, "timestamp", "obs_id", "statut", "id_patient", "categorie", "niveau_alerte", "score_risque")
    return R.last_write_wins(R.anomaly_rows(v), ["store_day", "obs_id"]).select(
        "store_day", "obs_id", "partition", "offset", "statut", "id_patient", "categorie", "niveau_alerte", "score_risque"
    )


def routing_key_audit(spark, base_dir, cfg: Settings = DEFAULT):
    cle = utf8_text(F.col("key"))
    rk = R.routing_key(F.col("id_patient"), F.col("obs_id"))
    rows = valid_rows(spark, base_dir, cfg, cle.alias("cle"), rk.alias("routing_key"))
    return rows.where(F.col("cle").isNull() | (F.col("cle") != F.col("routing_key")))


# --- monitoring ----------------------------------------------------------------


def outcomes(spark, base_dir, cfg: Settings = DEFAULT):
    """One row per delivery with its destination and alert flag."""
    return R.outcome_rows(deliveries(spark, base_dir, cfg, "timestamp", "obs_id", "id_patient", "categorie", "niveau_alerte"))


def consumed(spark, base_dir, cfg: Settings = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Every delivery, and the valid ones with their trend. Documents are parsed
    once, into a table in the work area of which each output reads the columns
    that it needs. The trend is found once too, without the documents."""
    kept = [name for name in ENRICHED_INPUT if name != "_text"]
    rows = parsed(spark, base_dir, cfg).select(*COORDS, "motif", "raison", "key", "value", *kept)
    every = stored(O.unique_deliveries(rows), "consumed").withColumn("_text", utf8_text(F.col("value")))
    valid = every.where("motif is null").drop("key", "value", "raison", "motif")
    trend = with_trend(valid.select(*COORDS, "timestamp", "id_patient", "pression_systolique"), cfg)
    return every, valid.join(stored(trend.select(*COORDS, "indicateur_tendance"), "trend"), COORDS)


def write_backfill_sinks(outputs: dict[str, DataFrame], root: str) -> None:
    """Rebuild the consumer's file sinks from the outputs of a whole table.

    Dead letters and alerts are replaced; the archive (JSON lines) and the
    anomaly store are partitioned by day and only the replayed days are
    overwritten. A rerun leaves every table exactly as after one run.
    """

    def save(df, name, fmt="parquet", by=()):
        w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").format(fmt)
        if by:
            w = w.partitionBy(*by)
        w.save(os.path.join(root, name))

    save(outputs["dead_letters"], "dead_letters")
    save(outputs["alerts"], "alerts")
    save(outputs["archive"], "archive", fmt="json", by=("archive_day",))
    save(R.last_write_wins(outputs["anomalies"], ["store_day", "obs_id"]), "anomaly_store", by=("store_day",))


def observation_backfill(spark, base_dir, cfg: Settings = DEFAULT, sink_root: str | None = None):
    """Batch replay of the consumer: rebuilds the file sinks under
    ``sink_root`` (a new folder in the work area when not given) and returns
    the routing outcome of every delivery."""
    outputs = R.consumer_outputs(*consumed(spark, base_dir, cfg))
    write_backfill_sinks(outputs, sink_root or fresh_path(spark, "backfill"))
    return outputs["outcomes"].select("partition", "offset", "obs_id", "id_patient", "destination", "alerted")


def consumer_messages(spark, base_dir, cfg: Settings = DEFAULT):
    """Every record that the consumer sends: validated readings, alerts, dead letters and metrics."""
    outputs = R.consumer_outputs(*consumed(spark, base_dir, cfg))
    return R.broker_records(outputs, cfg).unionByName(R.metric_records(metrics(outputs["outcomes"], cfg), cfg))


def volume_counts(spark, base_dir, cfg: Settings = DEFAULT):
    return R.daily_volumes(outcomes(spark, base_dir, cfg))


def consumer_metrics(spark, base_dir, cfg: Settings = DEFAULT, group: str | None = None, tick_seconds: int = 5):
    return metrics(outcomes(spark, base_dir, cfg), cfg, group, tick_seconds)


def metrics(o: DataFrame, cfg: Settings = DEFAULT, group: str | None = None, tick_seconds: int = 5) -> DataFrame:
    """Cumulative counters and throughput of the consumer at ticks of arrival time."""
    tick_end = floor_ts(F.col("timestamp"), tick_seconds) + F.make_interval(secs=F.lit(tick_seconds))
    per_tick = o.groupBy(tick_end.alias("ts")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("destination") != "dead_letter").alias("v"),
        F.count_if(F.col("destination") == "dead_letter").alias("dl"),
        F.count_if(F.col("destination") == "archive").alias("ar"),
        F.count_if(F.col("destination") == "anomaly").alias("an"),
        F.count_if(F.col("alerted")).alias("al"),
        F.min("timestamp").alias("first_ts"),
    )
    per_tick = per_tick.withColumn("_day", utc_date(F.col("ts") - F.expr("INTERVAL 1 MICROSECOND")))
    cum = running_totals(per_tick, "ts", "_day", ["n", "v", "dl", "ar", "an", "al"], first="first_ts")
    return cum.select(
        "ts",
        F.lit(group or cfg.consumer_group).alias("id_groupe"),
        F.col("cum_n").alias("consommes"),
        F.col("cum_v").alias("valides"),
        F.col("cum_an").alias("indexes_bulk"),
        F.col("cum_ar").alias("archives_normal"),
        F.col("cum_al").alias("alertes"),
        F.col("cum_dl").alias("erreurs"),
        F.col("cum_dl").alias("dlq"),
        throughput(F.col("cum_n"), F.col("_first"), F.col("ts")).alias("debit_msg_par_sec"),
    )


def latest_alerts(spark, base_dir, cfg: Settings = DEFAULT, n: int = 20):
    t = trended(spark, base_dir, cfg)
    a = R.alerts(t.withColumn("_disp", F.col("executant_display")), extra=["_disp"])
    top = R.newest_first(a, n)
    return top.select(
        "rang", "partition", "offset", "ts", "id_patient", "nom_patient",
        F.col("_disp").alias("executant_display"), "pa", "categorie", "niveau_alerte",
    )


def latest_alert_per_patient(spark, base_dir, cfg: Settings = DEFAULT):
    a = bp_alerts(spark, base_dir, cfg)
    order = F.struct("ts", "partition", "offset")
    last = F.max_by(F.struct("partition", "offset", "ts", "pa", "categorie", "niveau_alerte"), order)
    return a.groupBy("id_patient").agg(last.alias("_l"), F.count(F.lit(1)).alias("nb_alertes")).select(
        "id_patient", "_l.partition", "_l.offset", "_l.ts", "_l.pa", "_l.categorie", "_l.niveau_alerte", "nb_alertes"
    )


def top_alerting_patients(spark, base_dir, cfg: Settings = DEFAULT, k: int = 10):
    a = bp_alerts(spark, base_dir, cfg)
    counts = a.groupBy("id_patient").agg(F.count(F.lit(1)).alias("alertes"))
    top = counts.orderBy(F.col("alertes").desc(), F.col("id_patient").asc()).limit(k)
    w = Window.orderBy(F.col("alertes").desc(), F.col("id_patient").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rang"), "id_patient", "alertes")


def patient_risk_summary(spark, base_dir, cfg: Settings = DEFAULT):
    v = valid_rows(spark, base_dir, cfg, "timestamp", "id_patient", "categorie", "niveau_alerte", "score_risque")
    last = F.max_by(F.struct("categorie", "timestamp"), F.struct("timestamp", "partition", "offset"))
    return v.groupBy("id_patient").agg(
        F.count(F.lit(1)).alias("lectures"),
        F.count_if(F.col("categorie") != "NORMALE").alias("anomalies"),
        F.count_if(is_alert_level(F.col("niveau_alerte"))).alias("alertes"),
        F.max("score_risque").alias("score_max"),
        F.avg("score_risque").alias("score_moyen"),
        last.alias("_l"),
    ).select(
        "id_patient", "lectures", "anomalies", "alertes", "score_max", "score_moyen",
        F.col("_l.categorie").alias("derniere_categorie"), F.col("_l.timestamp").alias("derniere_ts"),
    )


def pressure_timeseries(spark, base_dir, cfg: Settings = DEFAULT, interval_seconds: int = 3600):
    v = valid_rows(spark, base_dir, cfg, "date_time_effective", "id_patient", "sys_raw", "dia_raw")
    v = v.where(F.col("date_time_effective").isNotNull())
    return R.pressure_windows(v, interval_seconds)


def filter_readings(
    spark,
    base_dir,
    cfg: Settings = DEFAULT,
    categories=("HYPERTENSION_STADE_2", "CRISE_HYPERTENSIVE"),
    levels=None,
    patients=None,
    practitioners=None,
):
    v = valid_rows(
        spark, base_dir, cfg, "obs_id", "id_patient",
        R.practitioner_id(F.col("executant_reference")).alias("id_praticien"), "categorie", "niveau_alerte",
    )
    for col, values in (("categorie", categories), ("niveau_alerte", levels), ("id_patient", patients), ("id_praticien", practitioners)):
        if values is not None:
            v = v.where(F.col(col).isin(*list(values)))
    return v


def dead_letter_summary(spark, base_dir, cfg: Settings = DEFAULT):
    rows = deliveries(spark, base_dir, cfg, "timestamp").where(F.col("motif").isNotNull())
    return rows.groupBy(utc_date(F.col("timestamp")).alias("jour"), "motif").agg(F.count(F.lit(1)).alias("n"))


def duplicate_deliveries(spark, base_dir, cfg: Settings = DEFAULT):
    rows = deliveries(spark, base_dir, cfg, "decoded", "obs_id", "timestamp", F.sha2(F.col("value"), 256).alias("_sha"))
    rows = rows.where(F.col("decoded") & F.col("obs_id").isNotNull() & (F.col("obs_id") != ""))
    return (
        rows.groupBy("obs_id")
        .agg(
            F.count(F.lit(1)).alias("livraisons"),
            F.count_distinct("_sha").alias("contenus"),
            F.min("timestamp").alias("premiere_ts"),
            F.max("timestamp").alias("derniere_ts"),
        )
        .where(F.col("livraisons") >= 2)
    )


def observation_corrections(spark, base_dir, cfg: Settings = DEFAULT):
    rows = valid_rows(
        spark, base_dir, cfg, "obs_id", "timestamp", "statut", "pression_systolique", "pression_diastolique",
        F.sha2(F.col("value"), 256).alias("_sha"),
    )
    last = F.max_by(
        F.struct("partition", "offset", "statut", "pression_systolique", "pression_diastolique"), F.struct("timestamp", "partition", "offset")
    )
    return (
        rows.groupBy("obs_id")
        .agg(F.count_distinct("_sha").alias("versions"), last.alias("_l"))
        .where(F.col("versions") >= 2)
        .select(
            "obs_id", "versions", "_l.partition", "_l.offset",
            F.col("_l.statut").alias("statut_final"),
            F.col("_l.pression_systolique").alias("sys_final"),
            F.col("_l.pression_diastolique").alias("dia_final"),
        )
    )


def late_arrivals(spark, base_dir, cfg: Settings = DEFAULT, threshold_seconds: float = 600.0):
    delay = (F.unix_micros("timestamp") - F.unix_micros("date_time_effective")) / F.lit(1e6)
    v = valid_rows(spark, base_dir, cfg, "obs_id", "id_patient", delay.alias("retard_secondes"))
    return v.where(F.col("retard_secondes").isNotNull() & (F.col("retard_secondes") > F.lit(threshold_seconds)))


def practitioner_alert_load(spark, base_dir, cfg: Settings = DEFAULT):
    t = trended(spark, base_dir, cfg)
    a = t.where(is_alert_level(F.col("niveau_alerte")))
    return a.groupBy(utc_date(F.col("timestamp")).alias("jour"), R.practitioner_id(F.col("executant_reference")).alias("id_praticien")).agg(
        F.count(F.lit(1)).alias("alertes"),
        F.count_if(F.col("niveau_alerte") == "CRITIQUE").alias("critiques"),
        F.count_distinct("id_patient").alias("patients"),
    )


def resume_from_commits(spark, base_dir, cfg: Settings = DEFAULT, group: str | None = None):
    m = tables.messages(spark, base_dir)
    commits = tables.offset_commits(spark, base_dir)
    return R.unread_deliveries(m, commits, group or cfg.consumer_group)


# --- registry cross-checks ----------------------------------------------------


def orphan_observations(spark, base_dir, cfg: Settings = DEFAULT):
    v = valid_rows(spark, base_dir, cfg, "obs_id", "id_patient")
    reg = tables.patients(spark, base_dir).select("id_patient")
    return v.join(reg, "id_patient", "left_anti").select("partition", "offset", "obs_id", "id_patient")


def profile_drift(spark, base_dir, cfg: Settings = DEFAULT):
    v = valid_rows(spark, base_dir, cfg, "id_patient", "sys_raw", "dia_raw")
    agg = v.groupBy("id_patient").agg(
        F.count(F.lit(1)).alias("n_lectures"), F.avg("sys_raw").alias("sys_moyenne"), F.avg("dia_raw").alias("dia_moyenne")
    )
    reg = tables.patients(spark, base_dir).select("id_patient", "moyenne_sys", "moyenne_dia")
    return agg.join(reg, "id_patient").select(
        "id_patient", "n_lectures", "sys_moyenne", "dia_moyenne",
        (F.col("sys_moyenne") - F.col("moyenne_sys")).alias("ecart_sys"),
        (F.col("dia_moyenne") - F.col("moyenne_dia")).alias("ecart_dia"),
    )


def extension_profile_mismatch(spark, base_dir, cfg: Settings = DEFAULT):
    from sphygmo.functions.names import name_key

    v = valid_rows(spark, base_dir, cfg, "id_patient", "prenom", "nom", "age")
    reg = tables.patients(spark, base_dir).select(
        "id_patient", F.col("prenom").alias("r_prenom"), F.col("nom").alias("r_nom"), F.col("age").alias("r_age")
    )
    j = v.join(reg, "id_patient")

    def differs(a, b):
        return F.coalesce(name_key(F.col(a)) != name_key(F.col(b)), F.lit(True))

    out = j.select(
        "partition", "offset", "id_patient",
        differs("prenom", "r_prenom").alias("prenom_differe"),
        differs("nom", "r_nom").alias("nom_differe"),
        F.coalesce(F.col("age") != F.col("r_age"), F.lit(True)).alias("age_differe"),
    )
    return out.where(F.col("prenom_differe") | F.col("nom_differe") | F.col("age_differe"))


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages and seconds that every consumer group is behind, per topic partition."""
    landed = tables.read_table(spark, base_dir, "bp_messages").select(*COORDS, "timestamp")
    return R.consumer_lag(landed, tables.offset_commits(spark, base_dir))
