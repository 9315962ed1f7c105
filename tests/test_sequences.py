"""Per-patient ordered queries against plain Python replays, and the alert
stream against the batch result across a restart."""

import glob
import os
import shutil
import time

from pyspark.sql import functions as F

from sphygmo.config import Settings
from sphygmo.plans import messages as M


def valid_sequence(spark, base):
    rows = M.valid_rows(spark, base, M.DEFAULT, "timestamp", "id_patient", "pression_systolique").collect()
    by = {}
    for r in sorted(rows, key=lambda r: (r.id_patient, r.timestamp, r.partition, r.offset)):
        by.setdefault(r.id_patient, []).append(r)
    return by


def replay_trend(by):
    out = {}
    for rs in by.values():
        hist = []
        for r in rs:
            x = r.pression_systolique
            if len(hist) < 3:
                t = "STABLE"
            else:
                s = sum(hist[-3:])
                t = "AUGMENTE" if 3 * x > s + 15 else "DIMINUE" if 3 * x < s - 15 else "STABLE"
            out[(r.partition, r.offset)] = t
            hist.append(x)
    return out


def test_trend_history_and_runs_match_replay(spark, sf01):
    by = valid_sequence(spark, sf01)
    cfg = Settings(sequence_chunk_seconds=600)
    got = {(r.partition, r.offset): r.indicateur_tendance for r in M.systolic_trend(spark, sf01, cfg).collect()}
    assert got == replay_trend(by)
    hist = {r.id_patient: (list(r.historique), r.n_lectures) for r in M.recent_systolic_history(spark, sf01, cfg).collect()}
    assert hist == {p: ([r.pression_systolique for r in rs][-100:], len(rs)) for p, rs in by.items()}


def test_consumer_laws(spark, sf001):
    o = M.observation_backfill(spark, sf001)
    counts = {r.destination: r["count"] for r in o.groupBy("destination").count().collect()}
    assert counts["dead_letter"] == M.dead_letters(spark, sf001).count()
    assert counts["archive"] == M.normal_archive(spark, sf001).count()
    alerts = M.bp_alerts(spark, sf001).select("partition", "offset")
    anomalies = o.where(F.col("destination") == "anomaly").select("partition", "offset")
    assert alerts.subtract(anomalies).count() == 0
    assert o.where("alerted").count() == alerts.count()


def test_backfill_rerun_is_idempotent(spark, sf001, tmp_path):
    root = str(tmp_path / "sinks")
    M.observation_backfill(spark, sf001, sink_root=root)

    def snapshot():
        return {
            name: sorted(map(repr, (spark.read.json if name == "archive" else spark.read.parquet)(os.path.join(root, name)).collect()))
            for name in ("dead_letters", "alerts", "archive", "anomaly_store")
        }

    first = snapshot()
    M.observation_backfill(spark, sf001, sink_root=root)
    assert snapshot() == first
    assert len(first["anomaly_store"]) == M.anomaly_store_upsert(spark, sf001).count()


def test_approx_distinct_within_bounds(spark, sf01):
    from sphygmo.plans import models

    exact = {
        r.jour: r.n
        for r in M.bp_alerts(spark, sf01)
        .groupBy(F.expr("date_from_unix_date(cast(floor(unix_micros(ts) / 86400000000) as int))").alias("jour"))
        .agg(F.count_distinct("id_patient").alias("n"))
        .collect()
    }
    for r in models.approx_daily_alerting_patients(spark, sf01).collect():
        e = exact[r.jour]
        assert abs(r.patients_approx - e) <= 0.05 * e and (e > 100 or r.patients_approx == e)
