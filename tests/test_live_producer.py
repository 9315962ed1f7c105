"""The producer goes on from saved crisis states while readings arrive."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from sphygmo.config import DEFAULT
from sphygmo.operators import crisis
from sphygmo.operators.observations import parse_messages
from sphygmo.plans import devices, producer
from sphygmo.sources.tables import read_table

TABLES = ["patients", "practitioners", "crisis_states"]


def replayed(readings, saved, since):
    """Flags by going through each patient's readings one by one."""
    seconds = lambda t: round(t.replace(tzinfo=timezone.utc).timestamp() * 1_000_000)
    states = {r.id_patient: r for r in saved}
    now, flags = {}, {}
    for r in sorted(set(readings), key=lambda r: (r.recu_le, r.reading_id)):
        if r.recu_le < since or None in (r.id_patient, r.mesure_le, r.systolique, r.diastolique):
            continue
        if r.id_patient not in now:
            s = states.get(r.id_patient)
            held = s and s.en_crise and s.ts_debut_crise is not None
            counted = s.compteur_mesures_anormales if s else 0
            now[r.id_patient] = [True, counted, round(s.ts_debut_crise * 1e6), round(s.duree_crise_secondes * 1e6)] if held else [False, counted, None, None]
        extreme = r.systolique >= 180 or r.diastolique >= 120
        now[r.id_patient], flags[r.reading_id], *_ = crisis.step(now[r.id_patient], seconds(r.mesure_le), extreme, 45_000_000, 3)
    return flags


@pytest.mark.parametrize("files", [1, 3])
def test_equals_replay_however_readings_arrive(spark, sf001, tmp_path, files):
    base, root = str(tmp_path / "tables"), str(tmp_path / "run")
    for name in TABLES:
        read_table(spark, sf001, name).write.parquet(os.path.join(base, f"{name}.parquet"))
    rows = read_table(spark, sf001, "device_readings")
    # A patient with an open crisis, made up for the test, whose readings go on within its 45 seconds.
    since = datetime(2026, 3, 16)
    start = (since - timedelta(seconds=10)).replace(tzinfo=timezone.utc).timestamp()
    saves = [("held", True, 3, start, 45.0, since - timedelta(seconds=5)), ("expired", True, 3, start, 45.0, since - timedelta(hours=25))]
    spark.createDataFrame(saves, read_table(spark, sf001, "crisis_states").schema).write.mode("append").parquet(os.path.join(base, "crisis_states.parquet"))
    late = [(10**6 + i, who, None, "m", since + timedelta(seconds=i), since + timedelta(seconds=i), 120, 75, None) for i in range(3) for who in ("held",)]
    late += [(2 * 10**6, "expired", None, "m", since, since, 120, 75, 1)]
    rows = rows.unionByName(spark.createDataFrame(late, rows.schema)).withColumn("place", F.ntile(files).over(crisis_window()))
    for i in range(1, files + 1):
        rows.where(F.col("place") == i).drop("place").coalesce(1).write.mode("append").parquet(os.path.join(base, "device_readings.parquet"))

    found = {r.reading_id: r for r in producer.live_observation_producer(spark, base, root=root, files_per_batch=1).collect()}
    flags = replayed(rows.drop("place").collect(), devices.restore_crisis_state(spark, base, as_of=devices.RESUME_AT).collect(), since)
    assert found.keys() == flags.keys() and flags[10**6] and not flags[2 * 10**6]
    for key, row in found.items():
        assert row.crise_marquee == (row.envoye and flags[key]) and (row.value is None) == (not row.envoye)

    messages = spark.read.parquet(os.path.join(root, "messages"))
    sent = messages.where(F.col("topic") == DEFAULT.observation_topic)
    resources = messages.where(F.col("topic").isin(DEFAULT.patient_topic, DEFAULT.practitioner_topic)).count()
    assert sent.count() == sum(r.envoye for r in found.values())
    assert resources == read_table(spark, sf001, "patients").count() + read_table(spark, sf001, "practitioners").count()
    records = sent.select("key", "value", "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"))
    assert parse_messages(records).where("motif is not null").count() == 0

    last = spark.read.parquet(os.path.join(root, "metrics")).orderBy(F.desc("observations_envoyees")).first()
    assert last.observations_envoyees == len(found)
    # Another run with the same folder has nothing to add.
    assert producer.live_observation_producer(spark, base, root=root).count() == len(found)
    assert devices.restore_crisis_state(spark, root).count() > 0


def crisis_window():
    from pyspark.sql import Window

    return Window.orderBy("recu_le", "reading_id")
