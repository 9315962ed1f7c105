"""Saved crisis states, renewed profiles and the chain from readings to alerts."""

import math
import os
import statistics
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from sphygmo.functions.timefmt import iso_utc_text
from sphygmo.plans import devices, producer
from sphygmo.sources.tables import DEVICE_READING_SCHEMA, read_table

START = datetime(2026, 3, 2)


def write_readings(spark, base, readings):
    """Readings of patient p1, made up for the test: seconds, systolic, diastolic, stress."""
    rows = [
        (i, "p1", "d1", "monitor", START + timedelta(seconds=t), START + timedelta(seconds=t + 1), s, d, stress)
        for i, (t, s, d, stress) in enumerate(readings)
    ]
    spark.createDataFrame([*rows, rows[0]], DEVICE_READING_SCHEMA).write.parquet(os.path.join(base, "device_readings.parquet"))


def test_crisis_states_are_saved_after_changes(spark, tmp_path):
    high, normal = (190, 100, 1), (120, 75, 1)
    times = [(0, *high), (10, *high), (20, *high), (30, *high), (64, *normal), (65, *high), (70, *normal), (80, *high), (90, *normal)]
    write_readings(spark, str(tmp_path), times)
    root = str(tmp_path / "saved")
    saves = devices.crisis_state_saves(spark, str(tmp_path), root=root).orderBy("reading_id").collect()
    started = (START + timedelta(seconds=20) - datetime(1970, 1, 1)).total_seconds()
    assert [(r.reading_id, r.en_crise, r.compteur_mesures_anormales, r.ts_debut_crise) for r in saves] == [
        (0, False, 1, None), (1, False, 2, None), (2, True, 3, started), (5, False, 0, None), (7, False, 1, None), (8, False, 0, None),
    ]
    assert all(r.duree_crise_secondes == 45 and r.expire_le - r.sauvegarde_le == timedelta(hours=24) for r in saves)
    (live,) = devices.restore_crisis_state(spark, root, as_of=START + timedelta(seconds=40)).collect()
    assert (live.id_patient, live.en_crise, live.compteur_mesures_anormales, live.ts_debut_crise) == ("p1", True, 3, started)


@pytest.mark.parametrize(("age", "amplitude"), [(10, 4), (40, 6)])
def test_profiles_are_renewed_from_readings(spark, tmp_path, age, amplitude):
    readings = [(3600 * i, 120 + i * i % 17, 75 + i % 5, [None, 1, 8][i % 3]) for i in range(12)]
    write_readings(spark, str(tmp_path), [*readings, (50000, 100, 99, 1)])
    columns = "id_patient string, age int, nom string, moyenne_sys double, moyenne_dia double, ecart_type_sys double, ecart_type_dia double"
    registry = spark.createDataFrame([("p1", age, "One", 1.0, 2.0, 3.0, 4.0), ("p2", age, "Two", 1.0, None, 3.0, 4.0)], columns)
    registry.write.parquet(str(tmp_path / "patients.parquet"))
    found = {r.id_patient: r for r in devices.refresh_patient_profiles(spark, str(tmp_path)).collect()}
    assert tuple(found["p2"]) == ("p2", 0, 1.0, None, 3.0, 4.0, 0.6)
    base = {None: 6, 1: 0, 8: 15}
    waves = [math.sin(2 * math.pi * (t / 3600 - 4) / 24) for t, *_ in readings]
    s = [x - base[level] - amplitude * w for (_, x, _, level), w in zip(readings, waves)]
    d = [y - 0.45 * base[level] - amplitude / 2 * w for (_, _, y, level), w in zip(readings, waves)]
    expected = (12, statistics.mean(s), statistics.mean(d), statistics.stdev(s), statistics.stdev(d), statistics.correlation(s, d))
    assert tuple(found["p1"])[1:] == pytest.approx(expected)


@pytest.mark.parametrize("step", [0, 1])
@pytest.mark.parametrize("count", [2, 12])
def test_pressures_that_never_vary(spark, tmp_path, count, step):
    """Readings of one moment and one stress level, with one systolic value."""
    write_readings(spark, str(tmp_path), [(0, 120, 75 + i * step, 1) for i in range(count)])
    columns = "id_patient string, age int, moyenne_sys double, moyenne_dia double, ecart_type_sys double, ecart_type_dia double"
    spark.createDataFrame([("p1", 40, 1.0, 2.0, 3.0, 4.0)], columns).write.parquet(str(tmp_path / "patients.parquet"))
    (found,) = devices.refresh_patient_profiles(spark, str(tmp_path)).collect()
    assert (found.n_lectures, found.ecart_type_sys, found.correlation) == (count, 0.0 if count == 12 else 3.0, 0.6)


@pytest.mark.parametrize(("count", "learned"), [(48, True), (9, False), (12, False)])
def test_daily_wave_is_recovered(spark, tmp_path, count, learned):
    """Readings made up from a known wave: hourly over two days, too few, or over half a day only."""
    wave = lambda t, a, b: a * math.sin(2 * math.pi * t / 24) + b * math.cos(2 * math.pi * t / 24)
    pressures = np.array([(round(130 + wave(t, 20, -8)), round(80 + wave(t, 6, 3))) for t in range(count)])
    write_readings(spark, str(tmp_path), [(3600 * t, int(s), int(d), 1) for t, (s, d) in enumerate(pressures)])
    spark.createDataFrame([("p1", 10), ("p2", None)], "id_patient string, age int").write.parquet(str(tmp_path / "patients.parquet"))
    found = {r.id_patient: r for r in devices.patient_daily_rhythm(spark, str(tmp_path)).collect()}
    assert (found["p1"].n_lectures, found["p1"].appris) == (count, learned)
    x = 2 * np.pi * np.arange(count) / 24
    fitted = np.linalg.lstsq(np.stack([np.ones(count), np.sin(x), np.cos(x)], axis=1), pressures, rcond=None)[0]
    assert np.abs(fitted[1:].T.ravel() - (20, -8, 6, 3)).max() < 0.3 or not learned
    assert tuple(found["p1"])[3:] == pytest.approx(tuple(fitted[1:].T.ravel()) if learned else (2, -2 * 3**0.5, 1, -(3**0.5)))
    assert tuple(found["p2"]) == ("p2", 0, False, 3.0, pytest.approx(-3 * 3**0.5), 1.5, pytest.approx(-1.5 * 3**0.5))


def test_chain_from_readings_to_alerts(spark, sf001):
    sent = {r.reading_id: r for r in producer.observation_producer(spark, sf001).collect()}
    found = producer.monitor_device_readings(spark, sf001).collect()
    assert {r.reading_id for r in found} == set(sent) and len(found) == len(sent)
    patients = {r.id_patient: r for r in read_table(spark, sf001, "patients").collect()}
    readings = {r.reading_id: r for r in read_table(spark, sf001, "device_readings").collect()}
    doctors = {r.id_praticien: r.nom_complet for r in read_table(spark, sf001, "practitioners").collect()}
    for row in found:
        assert row.crise_marquee == sent[row.reading_id].crise_marquee
        assert (row.destination == "refused") != sent[row.reading_id].envoye
        if row.destination == "refused":
            assert row[4:] == (None,) * 5
            continue
        assert row.destination == ("archive" if row.categorie == "NORMALE" else "anomaly")
        known = patients.get(row.id_patient)
        first, last = (known.prenom, known.nom) if known else (None, None)
        assert row.nom_patient == f"{'Inconnu' if first is None else first} {'Patient' if last is None else last}".strip()
        assert row.nom_praticien == doctors.get(readings[row.reading_id].id_praticien)


def test_renewed_registry_keeps_every_patient(spark, sf001):
    registry = read_table(spark, sf001, "patients")
    renewed = devices.refresh_patient_profiles(spark, sf001)
    assert renewed.count() == registry.count()
    assert renewed.where(F.col("correlation").isNull() | ~F.col("correlation").between(-1, 1)).count() == 0


def test_utc_text_in_another_time_zone(spark):
    """Two instants an hour apart that share one local time, at the end of summer time."""
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        seconds = 1_792_888_200  # 2026-10-25 00:30 UTC
        times = spark.createDataFrame([(seconds * 1_000_000,), ((seconds + 3600) * 1_000_000 + 5,), (-1,), (None,)], "us long")
        found = [r[0] for r in times.select(iso_utc_text(F.timestamp_micros("us"))).collect()]
        assert found == ["2026-10-25T00:30:00+00:00", "2026-10-25T01:30:00.000005+00:00", "1969-12-31T23:59:59.999999+00:00", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
