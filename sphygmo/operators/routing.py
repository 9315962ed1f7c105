"""Routing of processed deliveries: validated feed, archive, anomaly store,
alerts and dead letters, plus the keyed-JSON form every broker sink uses."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sphygmo.config import DEFAULT, Settings
from sphygmo.functions.clinical import is_alert_level
from sphygmo.functions.text import last_segment, utf8_text
from sphygmo.functions.timefmt import utc_date
from sphygmo.operators.aggregates import throughput
from sphygmo.operators.enrichment import enriched_record, lecture_pa, nom_patient

ALERT_COLUMNS = [
    "partition",
    "offset",
    "ts",
    "id_patient",
    "nom_patient",
    "pa",
    "categorie",
    "type_anomalie",
    "niveau_alerte",
    "score_risque",
    "tendance",
    "niveau_stress",
]


def routing_key(id_patient: Column, obs_id: Column) -> Column:
    """Patient id, or the observation id when the patient id is empty."""
    return F.when(id_patient != F.lit(""), id_patient).otherwise(obs_id)


def alerts(trended: DataFrame, extra=()) -> DataFrame:
    """Ten-field alerts (plus broker coordinates) for valid readings whose
    alert level is MOYEN, ELEVE or CRITIQUE."""
    return trended.where(is_alert_level(F.col("niveau_alerte"))).select(
        *extra,
        "partition",
        "offset",
        F.col("timestamp").alias("ts"),
        "id_patient",
        nom_patient(F.col("prenom"), F.col("nom")).alias("nom_patient"),
        lecture_pa(F.col("pression_systolique"), F.col("pression_diastolique")).alias("pa"),
        "categorie",
        "type_anomalie",
        "niveau_alerte",
        "score_risque",
        F.col("indicateur_tendance").alias("tendance"),
        "niveau_stress",
    )


def destination(motif: Column, categorie: Column) -> Column:
    return F.when(motif.isNotNull(), F.lit("dead_letter")).when(categorie == "NORMALE", F.lit("archive")).otherwise(
        F.lit("anomaly")
    )


def dead_letter_rows(rows: DataFrame) -> DataFrame:
    """Rejected deliveries with reason, source coordinates and original bytes.

    ``rows`` holds one row per delivery with ``topic_original``, ``motif``,
    ``raison``, ``key``, ``value``, ``_text`` and ``timestamp``.
    """
    return rows.where(F.col("motif").isNotNull()).select(
        "partition",
        "offset",
        "topic_original",
        "motif",
        "raison",
        F.when(F.length(F.col("key")) > 0, utf8_text(F.col("key"))).alias("cle"),
        F.col("_text").alias("valeur"),
        F.col("value").alias("valeur_brute"),
        F.col("timestamp").alias("ts_echec"),
    )


def archive_rows(classified: DataFrame) -> DataFrame:
    """NORMALE readings for the daily archive (no raw document)."""
    return classified.where(F.col("categorie") == "NORMALE").select(
        utc_date(F.col("timestamp")).alias("archive_day"),
        "partition",
        "offset",
        "obs_id",
        "id_patient",
        "pression_systolique",
        "pression_diastolique",
    )


def anomaly_rows(classified: DataFrame) -> DataFrame:
    """Anomalies (every category but NORMALE) with their store day."""
    return classified.where(F.col("categorie") != "NORMALE").select(
        utc_date(F.col("timestamp")).alias("store_day"),
        "obs_id",
        "partition",
        "offset",
        "timestamp",
        "statut",
        "id_patient",
        "categorie",
        "niveau_alerte",
        "score_risque",
    )


def last_write_wins(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keep, per ``keys``, the row last in arrival order (timestamp,
    partition, offset). An aggregate with ``max_by`` combines map-side, so a
    hot key is reduced before the shuffle."""
    payload = [c for c in rows.columns if c not in keys]
    order = F.struct("timestamp", "partition", "offset")
    packed = F.struct(*[F.col(c) for c in payload])
    return rows.groupBy(*keys).agg(F.max_by(packed, order).alias("_w")).select(*keys, "_w.*")


def practitioner_id(reference: Column) -> Column:
    return F.when(reference.isNotNull(), last_segment(reference))


def outcome_rows(rows: DataFrame) -> DataFrame:
    """Destination and alert flag of every delivery."""
    c = F.col
    accepted = c("motif").isNull()
    return rows.select(
        "partition",
        "offset",
        "timestamp",
        "obs_id",
        F.when(accepted, c("id_patient")).alias("id_patient"),
        destination(c("motif"), c("categorie")).alias("destination"),
        (accepted & (c("categorie") != "NORMALE") & is_alert_level(c("niveau_alerte"))).alias("alerted"),
        "motif",
    )


def _json_bytes(fields: Column) -> Column:
    return F.to_json(fields, {"ignoreNullFields": "false"}).cast("binary")


def record_parts() -> dict[str, Column]:
    """The enriched record as JSON bytes, still without the trend: the fields before it and the document after it."""
    return {
        "record": _json_bytes(enriched_record().dropFields("indicateur_tendance", "observation_complete")),
        "document": _json_bytes(F.struct(F.col("_text").alias("observation_complete"))),
    }


def _joined_record() -> Column:
    """The enriched record from its parts and the trend."""
    trend = F.concat(F.lit(',"indicateur_tendance":"'), F.col("indicateur_tendance"), F.lit('",')).cast("binary")
    before = F.substr("record", F.lit(1), F.octet_length("record") - 1)
    return F.concat(before, trend, F.substr("document", F.lit(2))).cast("string")


def feed_rows(trended: DataFrame) -> DataFrame:
    """The enriched record of every valid reading as JSON, with its routing key.
    Rows may bring its parts (see :func:`record_parts`) instead of its fields."""
    made = "record" in trended.columns
    value = _joined_record() if made else F.to_json(enriched_record(), {"ignoreNullFields": "false"})
    return trended.select(
        "partition",
        "offset",
        "timestamp",
        "obs_id",
        "id_patient",
        routing_key(F.col("id_patient"), F.col("obs_id")).alias("routing_key"),
        value.alias("value"),
    )


def consumer_outputs(every: DataFrame, trended: DataFrame, keep: Collection[str] | None = None) -> dict[str, DataFrame]:
    """All that the consumer writes, or the outputs named in ``keep``, from every
    delivery and the valid ones with their trend. Only columns of these outputs are read."""
    accepted = every.where(F.col("motif").isNull())
    outputs = {
        "outcomes": lambda: outcome_rows(every),
        "validated_feed": lambda: feed_rows(trended),
        "alerts": lambda: alerts(trended, extra=["obs_id"]),
        "dead_letters": lambda: dead_letter_rows(every.withColumn("topic_original", F.col("topic"))),
        "archive": lambda: archive_rows(accepted),
        "anomalies": lambda: anomaly_rows(accepted),
    }
    return {name: rows() for name, rows in outputs.items() if keep is None or name in keep}


def _as_json(rows: DataFrame, columns: list[str]) -> Column:
    return F.to_json(F.struct(*[rows[name] for name in columns]), {"ignoreNullFields": "false"})


def broker_records(outputs: dict[str, DataFrame], cfg: Settings = DEFAULT) -> DataFrame:
    """Keyed JSON records for the validated, alert and dead-letter topics:
    ``sujet, cle, value, partition, offset, ts``. Original bytes of dead
    letters are sent in base64."""
    c = F.col
    feed, raised = outputs["validated_feed"], outputs["alerts"]
    dead = outputs["dead_letters"].withColumn("valeur_brute", F.base64("valeur_brute"))
    source = ["partition", "offset"]
    rejected = ["raison", "topic_original", *source, "cle", "valeur", "ts_echec", "valeur_brute"]
    sent = [
        feed.select(F.lit(cfg.validated_topic).alias("sujet"), c("routing_key").alias("cle"), "value", *source, c("timestamp").alias("ts")),
        raised.select(
            F.lit(cfg.alert_topic).alias("sujet"),
            routing_key(c("id_patient"), c("obs_id")).alias("cle"),
            _as_json(raised, ALERT_COLUMNS[2:]).alias("value"),
            *source,
            "ts",
        ),
        dead.select(
            F.lit(cfg.dead_letter_topic).alias("sujet"), F.lit("dlq").alias("cle"), _as_json(dead, rejected).alias("value"), *source, c("ts_echec").alias("ts")
        ),
    ]
    return sent[0].unionByName(sent[1]).unionByName(sent[2])


def metric_records(metrics: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Metrics snapshots as records of the metrics topic, keyed by consumer group."""
    return metrics.select(
        F.lit(cfg.metrics_topic).alias("sujet"),
        F.col("id_groupe").alias("cle"),
        _as_json(metrics, metrics.columns).alias("value"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        "ts",
    )


def publish(records: DataFrame, fmt: str = "kafka", **options: str) -> None:
    """Append keyed records to a broker, or to files with another format."""
    c = F.col
    sent = records.select(c("sujet").alias("topic"), c("cle").cast("binary").alias("key"), c("value").cast("binary").alias("value"))
    sent.write.format(fmt).mode("append").options(**options).save()


def newest_first(df: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest rows by (ts, partition, offset) with their 1-based rank."""
    top = df.orderBy(F.col("ts").desc(), F.col("partition").desc(), F.col("offset").desc()).limit(n)
    w = Window.orderBy(F.col("ts").desc(), F.col("partition").desc(), F.col("offset").desc())
    return top.withColumn("rang", F.row_number().over(w).cast("int"))


def daily_volumes(outcomes: DataFrame) -> DataFrame:
    """Normal, abnormal and rejected deliveries per UTC day of arrival."""
    return outcomes.groupBy(utc_date(F.col("timestamp")).alias("jour")).agg(
        F.count_if(F.col("destination") == "archive").alias("normales"),
        F.count_if(F.col("destination") == "anomaly").alias("anormales"),
        F.count_if(F.col("destination") == "dead_letter").alias("rejets"),
    )


def pressure_windows(rows: DataFrame, interval_seconds: int = 3600) -> DataFrame:
    """Per patient and epoch-aligned window of measurement time: count, mean,
    minimum and maximum of raw systolic and diastolic values."""
    from sphygmo.functions.timefmt import floor_ts

    return rows.groupBy(floor_ts(F.col("date_time_effective"), interval_seconds).alias("heure"), "id_patient").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("sys_raw").alias("sys_moy"),
        F.min("sys_raw").alias("sys_min"),
        F.max("sys_raw").alias("sys_max"),
        F.avg("dia_raw").alias("dia_moy"),
        F.min("dia_raw").alias("dia_min"),
        F.max("dia_raw").alias("dia_max"),
    )


def group_positions(messages: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """The next offset that a consumer group reads on every topic partition:
    ``topic, partition, depart, dernier_commit``.

    It is the offset of the group's latest commit (greatest commit time, then
    greater offset; rewinds honoured), or the partition's earliest offset
    without one. There is one row per topic partition.
    """
    latest = F.struct("commis_le", "offset")
    committed = (
        commits.where(F.col("id_groupe") == group)
        .groupBy("topic", "partition")
        .agg(F.max_by("offset", latest).alias("_committed"), F.max("commis_le").alias("dernier_commit"))
    )
    earliest = messages.groupBy("topic", "partition").agg(F.min("offset").alias("_earliest"))
    return earliest.join(committed, ["topic", "partition"], "left").select(
        "topic", "partition", F.coalesce("_committed", "_earliest").alias("depart"), "dernier_commit"
    )


def from_positions(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after their partition's position; works on streams too."""
    start = positions.select("topic", "partition", "depart")
    return messages.join(start, ["topic", "partition"]).where(F.col("offset") >= F.col("depart")).select(messages.columns)


def unread_deliveries(messages: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Deliveries a consumer group has not read yet (see :func:`group_positions`)."""
    out = from_positions(messages, group_positions(messages, commits, group))
    return out.select("topic", "partition", "offset", "key", "value", "timestamp").dropDuplicates(
        ["topic", "partition", "offset"]
    )


def batch_progress(rows: DataFrame) -> DataFrame:
    """What one batch of deliveries adds to the consumer's counters, and how far
    it reached: one row per topic partition."""
    to = destination(F.col("motif"), F.col("categorie"))
    alerted = F.col("motif").isNull() & (F.col("categorie") != "NORMALE") & is_alert_level(F.col("niveau_alerte"))
    return rows.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("offset"),
        F.count("*").alias("lues"),
        F.count_if(to == "dead_letter").alias("dlq"),
        F.count_if(to == "archive").alias("archives"),
        F.count_if(to == "anomaly").alias("anomalies"),
        F.count_if(alerted).alias("alertes"),
        F.min("timestamp").alias("premier_ts"),
        F.max("timestamp").alias("dernier_ts"),
    )


def progress_metrics(progress: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """One snapshot of the cumulative counters from the progress of all batches so far."""
    total = {name: F.coalesce(F.sum(name), F.lit(0)) for name in ("lues", "dlq", "archives", "anomalies", "alertes")}
    last = F.max("dernier_ts")
    rate = throughput(total["lues"], F.min("premier_ts"), last)
    return progress.agg(
        last.alias("ts"),
        F.lit(cfg.consumer_group).alias("id_groupe"),
        total["lues"].alias("consommes"),
        (total["lues"] - total["dlq"]).alias("valides"),
        total["anomalies"].alias("indexes_bulk"),
        total["archives"].alias("archives_normal"),
        total["alertes"].alias("alertes"),
        total["dlq"].alias("erreurs"),
        total["dlq"].alias("dlq"),
        rate.alias("debit_msg_par_sec"),
    )


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """How far every consumer group is behind on every topic partition.

    A group's position is the offset of its latest commit, or the partition's
    earliest offset without one. Copies of a record count once. Consumer groups
    are few, so they are listed on the driver and paired with each partition's
    row of totals.
    """
    place = ["topic", "partition"]
    records = messages.groupBy(*place, "offset").agg(F.min("timestamp").alias("ts"))
    totals = records.groupBy(*place).agg(F.min("offset").alias("earliest"))
    newest = messages.agg(F.max("timestamp")).first()[0]
    groups = [r[0] for r in commits.select("id_groupe").distinct().collect()]
    latest = commits.groupBy("id_groupe", *place).agg(F.max_by("offset", F.struct("commis_le", "offset")).alias("committed"))
    listed = F.explode(F.lit(groups) if groups else F.array().cast("array<string>")).alias("id_groupe")
    positions = totals.select(*place, "earliest", listed).join(latest, ["id_groupe", *place], "left")
    positions = positions.select("id_groupe", *place, F.coalesce("committed", "earliest").alias("position"))
    waiting = (
        positions.join(records, place)
        .where(F.col("offset") >= F.col("position"))
        .groupBy("id_groupe", *place)
        .agg(F.count("*").alias("waiting"), F.min("ts").alias("plus_ancien_ts"))
    )
    behind = (F.unix_micros(F.lit(newest).cast("timestamp")) - F.unix_micros("plus_ancien_ts")) / 1_000_000
    return positions.join(waiting, ["id_groupe", *place], "left").select(
        "id_groupe",
        *place,
        "position",
        F.coalesce("waiting", F.lit(0)).alias("retard_messages"),
        "plus_ancien_ts",
        F.coalesce(behind, F.lit(0.0)).alias("retard_secondes"),
    )
