"""Producer-side queries: FHIR observation encoding and the crisis-tagged
observation feed."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sphygmo.config import DEFAULT, Settings
from sphygmo.functions.clinical import is_extreme
from sphygmo.operators import crisis as C
from sphygmo.operators import fhir_encode as E
from sphygmo.operators import routing as R
from sphygmo.operators.enrichment import nom_patient
from sphygmo.plans import devices
from sphygmo.plans import messages as M
from sphygmo.plans.devices import RESUME_AT
from sphygmo.session import cut_lineage, fresh_path, path_exists
from sphygmo.sources import tables
from sphygmo.streaming import jobs as J
from sphygmo.streaming import state as S
from sphygmo.streaming.sources import device_reading_stream

READING_SCHEMA = "reading_id long, cle string, envoye boolean, crise_marquee boolean, obs_id string, value string, mesure_le timestamp, batch_id long"


def encode_observations(spark, base_dir, cfg: Settings = DEFAULT):
    """Each distinct device reading as a FHIR Observation (JSON text), NULL
    value and ``refuse`` true for implausible readings."""
    rows = E.observation_rows(
        tables.device_readings(spark, base_dir), tables.patients(spark, base_dir), tables.practitioners(spark, base_dir), cfg
    )
    return rows.select(
        "reading_id",
        "id_patient",
        F.col("observation.id").alias("obs_id"),
        "refuse",
        E.observation_json(F.col("observation")).alias("value"),
    )


def tagged_observations(spark, base_dir, cfg: Settings = DEFAULT, hold_seconds: float | None = None):
    """Crisis-tagged observations keyed by patient, for readings the crisis
    detector processes; refused readings are reported, not sent."""
    return _tagged(spark, base_dir, cfg, hold_seconds).drop("mesure_le")


def _tagged(spark, base_dir, cfg, hold_seconds=None):
    readings = tables.device_readings(spark, base_dir)
    detected = C.detect(C.prepare(readings, cfg), cfg, hold_seconds).select("reading_id", "en_crise")
    obs = E.observation_rows(readings, tables.patients(spark, base_dir), tables.practitioners(spark, base_dir), cfg)
    return _sent(detected, obs)


def _sent(detected, observations):
    """What becomes of each reading, from ``reading_id, en_crise`` and its observation."""
    j = detected.join(observations, "reading_id")
    sent = ~F.col("refuse")
    tagged = E.tag_crisis(F.col("observation"), F.col("en_crise"))
    return j.select(
        "reading_id",
        F.col("id_patient").alias("cle"),
        sent.alias("envoye"),
        (sent & F.col("en_crise")).alias("crise_marquee"),
        F.when(sent, F.col("observation.id")).alias("obs_id"),
        F.when(sent, E.observation_json(tagged)).alias("value"),
        "mesure_le",
    )


def observation_producer(spark, base_dir, cfg: Settings = DEFAULT, hold_seconds: float | None = None):
    """Per processed reading: routing key, whether it was sent, whether it
    carries the crisis extension, and its observation id."""
    return tagged_observations(spark, base_dir, cfg, hold_seconds).drop("value")


def live_observation_producer(spark, base_dir, cfg: Settings = DEFAULT, since=RESUME_AT, folder=None, root=None, files_per_batch=None, broker=None):
    """Produce observations live after a restart at ``since``.

    Before any observation, saved crisis states are restored (expired ones are
    left out) and all patient and practitioner resources are published. Then
    each batch of device readings goes through the crisis detector in arrival
    order, and its observations are published keyed by patient. Records go to
    ``broker`` (see :func:`sphygmo.operators.routing.publish`) or to files
    under ``root``; as after any restart, the last batch may be sent again.

    ``root`` also holds each patient's state after every change, laid out as
    ``crisis_states``, and cumulative metrics at ticks of arrival time. Running
    again with it goes on after a stop. Returns what became of every reading.
    """
    root = root or fresh_path(spark, "producer")
    broker = broker or {"fmt": "parquet", "path": os.path.join(root, "messages")}
    states, resources = os.path.join(root, "start"), os.path.join(root, "resources")
    if not path_exists(spark, os.path.join(resources, "_SUCCESS")):
        saved = devices.restore_crisis_state(spark, base_dir, cfg, since)
        C.start_states(saved).write.mode("overwrite").parquet(states)
        dimensions = devices.publish_dimensions(spark, base_dir, cfg)
        R.publish(dimensions, **broker)
        dimensions.select("sujet", "cle").write.mode("overwrite").parquet(resources)

    c = F.col
    start = spark.read.parquet(states)
    start = start.select("id_patient", *(c(name.removeprefix("start_")).alias(name) for name in S.START_COLUMNS))
    arriving = device_reading_stream(spark, folder or tables.table_path(base_dir, "device_readings"), files_per_batch)
    known = c("id_patient").isNotNull() & c("mesure_le").isNotNull() & c("systolique").isNotNull() & c("diastolique").isNotNull()
    readings = arriving.where(known & (c("recu_le") >= F.lit(since))).select(
        "reading_id",
        "id_patient",
        "id_praticien",
        "systolique",
        "diastolique",
        F.coalesce("niveau_stress", F.lit(5)).alias("niveau_stress"),
        F.unix_micros("mesure_le").alias("t_us"),
        F.unix_micros("recu_le").alias("r_us"),
        is_extreme(c("systolique"), c("diastolique"), cfg).alias("extreme"),
    )
    detected = S.crisis_processor(readings.join(start, "id_patient", "left"), cfg)
    patients, practitioners = tables.patients(spark, base_dir), tables.practitioners(spark, base_dir)

    def handle(batch, batch_id):
        batch.persist()
        try:
            timed = batch.withColumn("mesure_le", F.timestamp_micros("t_us")).withColumn("recu_le", F.timestamp_micros("r_us"))
            observations = E.observation_rows(timed.drop("en_crise"), patients, practitioners, cfg)
            J.write_batch(_sent(batch.select("reading_id", "en_crise"), observations), batch_id, os.path.join(root, "readings"))
            written = J.read_sink(spark, root, "readings", READING_SCHEMA, batch_id)
            R.publish(written.where("envoye").select(F.lit(cfg.observation_topic).alias("sujet"), "cle", "value"), **broker)
            J.write_batch(C.state_saves(batch, cfg), batch_id, tables.table_path(root, "crisis_states"))
            record_crises(timed, batch_id)
        finally:
            batch.unpersist()

    def record_crises(timed, batch_id):
        ticks = devices.crisis_ticks(timed, "recu_le")
        J.write_batch(ticks, batch_id, os.path.join(root, "ticks"))
        known = spark.read.schema("n long, st long, en long, first_ts timestamp, batch_id long").parquet(os.path.join(root, "ticks"))
        before = known.where(c("batch_id") < batch_id).agg(*(F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in ("n", "st", "en")), F.min("first_ts").alias("first_ts")).first()
        metrics = devices.crisis_totals(ticks, before)
        J.write_batch(metrics, batch_id, os.path.join(root, "metrics"))
        as_json = F.to_json(F.struct(*metrics.columns)).alias("value")
        R.publish(metrics.select(F.lit(cfg.producer_metrics_topic).alias("sujet"), F.lit("producer").alias("cle"), as_json), **broker)

    J.run_available(detected, handle, os.path.join(root, "_checkpoint"), "producer_" + os.path.basename(root).replace("-", "_"))
    return J.read_sink(spark, root, "readings", READING_SCHEMA).select("reading_id", "cle", "envoye", "crise_marquee", "value")


def producer_messages(spark, base_dir, cfg: Settings = DEFAULT):
    """The producer's broker records: dimension resources first, then every
    sent observation keyed by patient id (UTF-8 JSON)."""
    from sphygmo.plans.devices import publish_dimensions

    dims = publish_dimensions(spark, base_dir, cfg).select(
        F.col("sujet").alias("topic"), F.col("cle").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(0).alias("phase"),
    )
    obs = tagged_observations(spark, base_dir, cfg).where("envoye").select(
        F.lit(cfg.observation_topic).alias("topic"), F.col("cle").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"), F.lit(1).alias("phase"),
    )
    return dims.unionByName(obs)


def monitor_device_readings(spark, base_dir, cfg: Settings = DEFAULT):
    """The whole monitoring chain: readings are encoded, sent in the order of
    their measurement, and consumed like any other observations.

    The records land in the work area with the reading's id as offset, next to
    the resources published before them and the consumer's file sinks. Returns
    where every reading went, with its category, alert level, trend and names.
    """
    from sphygmo.plans.devices import publish_dimensions

    root = fresh_path(spark, "monitoring")
    publish_dimensions(spark, base_dir, cfg).write.parquet(os.path.join(root, "dimensions"))
    readings = cut_lineage(_tagged(spark, base_dir, cfg))
    readings.where("envoye").select(
        F.col("cle").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(cfg.observation_topic).alias("topic"),
        F.lit(0).alias("partition"),
        F.col("reading_id").alias("offset"),
        F.col("mesure_le").alias("timestamp"),
    ).write.parquet(tables.table_path(root, "bp_messages"))

    every, valid = M.consumed(spark, root, cfg)
    outputs = R.consumer_outputs(every, valid)
    M.write_backfill_sinks(outputs, root)
    went = outputs["outcomes"].select(F.col("offset").alias("reading_id"), "destination")
    seen = valid.select(
        F.col("offset").alias("reading_id"),
        "categorie",
        "niveau_alerte",
        F.col("indicateur_tendance").alias("tendance"),
        nom_patient(F.col("prenom"), F.col("nom")).alias("nom_patient"),
        F.col("executant_display").alias("nom_praticien"),
    )
    return readings.join(went, "reading_id", "left").join(seen, "reading_id", "left").select(
        "reading_id",
        F.col("cle").alias("id_patient"),
        F.coalesce("destination", F.lit("refused")).alias("destination"),
        "crise_marquee",
        "categorie",
        "niveau_alerte",
        "tendance",
        "nom_patient",
        "nom_praticien",
    )
