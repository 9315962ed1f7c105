"""Queries over observations, on a hand-worked table.

Patient p1 has one normal reading and three extreme ones in a row. Patient p2
has one reading that is delivered twice and corrected the next day. One reading
has no subject and arrives an hour late, and one delivery is not JSON. The first
delivery landed twice.
"""

import base64
import json
import os
from datetime import date, datetime, timedelta

import pytest

from sphygmo.operators import routing as R
from sphygmo.plans import messages as M
from sphygmo.plans import models
from sphygmo.sources.tables import MESSAGE_SCHEMA
from tests.helpers import T0, base_observation, stress

DAY = date(2026, 3, 2)
NEXT = date(2026, 3, 3)


def at(seconds):
    return datetime(2026, 3, 2) + timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Readings are made up for the test."""

    def doc(obs_id, patient, sys, dia, measured=0, status="final"):
        made = base_observation(sys, dia, id=obs_id, status=status, extension=[stress(1)])
        made["effectiveDateTime"] = (T0 + timedelta(seconds=measured)).isoformat()
        if patient == "p1":
            made["performer"] = [{"reference": "Practitioner/dr1", "display": "Dr One"}]
        if patient:
            made["subject"] = {"reference": f"Patient/{patient}"}
        else:
            del made["subject"]
        return json.dumps(made).encode()

    twice = doc("obs-e", "p2", 145, 85)
    sent = [
        (b"p1", doc("obs-a", "p1", 118, 76), 0),
        (b"p9", doc("obs-b", "p1", 185, 100), 1),
        (b"p1", doc("obs-c", "p1", 182, 100), 2),
        (b"p1", doc("obs-d", "p1", 190, 110), 3),
        (b"p2", twice, 4),
        (b"p2", twice, 6),
        (b"p3", b"\xffnot json", 7),
        (b"p2", doc("obs-e", "p2", 135, 79, 86400, "amended"), 86400),
        (b"obs-f", doc("obs-f", "", 122, 70, -3600), 8),
    ]
    rows = [(key, value, "raw", 0, offset, T0 + timedelta(seconds=s)) for offset, (key, value, s) in enumerate(sent)]
    base = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([*rows, rows[0]], MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(base, "bp_messages.parquet"))
    columns = "id_patient string, prenom string, nom string, age int, moyenne_sys double, moyenne_dia double"
    registry = spark.createDataFrame([("p1", "Inconnu", "Patient", 40, 150.0, 90.0)], columns)
    registry.write.parquet(os.path.join(base, "patients.parquet"))
    return base


EXPECTED = [
    (M.extreme_reading_runs, "offset, id_patient", {(3, "p1")}),
    (M.recent_systolic_history, "id_patient, historique, n_lectures", {("p1", (118, 185, 182, 190), 4), ("p2", (145, 145, 135), 3), ("", (122,), 1)}),
    (M.volume_counts, "jour, normales, anormales, rejets", {(DAY, 1, 6, 1), (NEXT, 0, 1, 0)}),
    (
        M.consumer_metrics,
        "ts, consommes, valides, indexes_bulk, archives_normal, alertes, dlq, debit_msg_par_sec",
        {(at(5), 5, 5, 4, 1, 4, 0, 1.0), (at(10), 8, 7, 6, 1, 5, 1, 0.8), (at(86405), 9, 8, 7, 1, 6, 1, 0.0)},
    ),
    (M.latest_alerts, "rang, offset, executant_display", {(1, 7, None), (2, 5, None), (3, 4, None), (4, 3, "Dr One"), (5, 2, "Dr One"), (6, 1, "Dr One")}),
    (M.latest_alert_per_patient, "id_patient, offset, pa, nb_alertes", {("p1", 3, "190/110", 3), ("p2", 7, "135/79", 3)}),
    (M.top_alerting_patients, "rang, id_patient, alertes", {(1, "p1", 3), (2, "p2", 3)}),
    (M.critical_alerts, "offset, pa", {(1, "185/100"), (2, "182/100"), (3, "190/110")}),
    (
        M.pressure_timeseries,
        "heure, id_patient, n, sys_moy, sys_min, sys_max, dia_max",
        {(at(0), "p1", 4, 168.75, 118, 190, 110), (at(0), "p2", 2, 145, 145, 145, 85), (at(86400), "p2", 1, 135, 135, 135, 79), (at(-3600), "", 1, 122, 122, 122, 70)},
    ),
    (M.filter_readings, "offset, id_praticien", {(1, "dr1"), (2, "dr1"), (3, "dr1"), (4, None), (5, None)}),
    (
        M.patient_risk_summary,
        "id_patient, lectures, anomalies, alertes, score_max, round(score_moyen,6), derniere_categorie",
        {("p1", 4, 3, 3, 0.95, 0.725, "CRISE_HYPERTENSIVE"), ("p2", 3, 3, 3, 0.8, 0.716667, "HYPERTENSION_STADE_1"), ("", 1, 1, 0, 0.25, 0.25, "ELEVEE")},
    ),
    (M.duplicate_deliveries, "obs_id, livraisons, contenus, premiere_ts, derniere_ts", {("obs-e", 3, 2, at(4), at(86400))}),
    (M.observation_corrections, "obs_id, versions, offset, statut_final, sys_final, dia_final", {("obs-e", 2, 7, "amended", 135, 79)}),
    (M.late_arrivals, "obs_id, retard_secondes", {("obs-f", 3608.0)}),
    (M.routing_key_audit, "offset, cle, routing_key", {(1, "p9", "p1")}),
    (M.dead_letters, "offset, motif, cle, valeur, valeur_brute", {(6, "decodage", "p3", None, b"\xffnot json")}),
    (M.dead_letter_summary, "jour, motif, n", {(DAY, "decodage", 1)}),
    (M.normal_archive, "archive_day, offset, pression_systolique", {(DAY, 0, 118)}),
    (M.anomaly_store_upsert, "store_day, obs_id, offset", {(DAY, "obs-b", 1), (DAY, "obs-c", 2), (DAY, "obs-d", 3), (DAY, "obs-e", 5), (DAY, "obs-f", 8), (NEXT, "obs-e", 7)}),
    (M.orphan_observations, "offset, id_patient", {(4, "p2"), (5, "p2"), (7, "p2"), (8, "")}),
    (M.profile_drift, "id_patient, n_lectures, ecart_sys, ecart_dia", {("p1", 4, 18.75, 6.5)}),
    (M.extension_profile_mismatch, "offset, prenom_differe, nom_differe, age_differe", {(i, False, False, True) for i in range(4)}),
    (M.practitioner_alert_load, "jour, id_praticien, alertes, critiques, patients", {(DAY, "dr1", 3, 3, 1), (DAY, None, 2, 0, 1), (NEXT, None, 1, 0, 1)}),
    (M.age_group_alert_rates, "groupe_age, lectures, alertes, taux_alerte", {("adulte", 8, 6, 0.75)}),
    (M.stress_impact_by_level, "niveau_stress, lectures, impact_moyen, part_alertes", {(1, 8, 0.0, 0.75)}),
    (M.hypotension_masking, "offset", set()),
    (M.extract_performer, "offset, executant_reference", {(i, "Practitioner/dr1" if i < 4 else None) for i in range(9) if i != 6}),
    (models.approx_top_alerting_patients, "rang, id_patient, alertes_approx", {(1, "p1", 3), (2, "p2", 3)}),
    (models.approx_daily_alerting_patients, "jour, alertes, patients_approx", {(DAY, 5, 2), (NEXT, 1, 1)}),
]


def plain(row):
    return tuple(tuple(x) if isinstance(x, list) else bytes(x) if isinstance(x, bytearray) else x for x in row)


@pytest.mark.parametrize(("query", "columns", "expected"), EXPECTED, ids=[e[0].__name__ for e in EXPECTED])
def test_values(spark, landed, query, columns, expected):
    rows = query(spark, landed).selectExpr(*columns.split(", "))
    found = [plain(row) for row in rows.collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_messages_sent_by_the_consumer(spark, landed):
    sent = M.consumer_messages(spark, landed).collect()
    by_topic = {}
    for row in sent:
        by_topic.setdefault(row.sujet, {})[row.offset if row.offset is not None else row.ts] = (row.cle, json.loads(row.value))
    feed = by_topic["fhir-observations-validees"]
    assert {offset: key for offset, (key, _) in feed.items()} == {0: "p1", 1: "p1", 2: "p1", 3: "p1", 4: "p2", 5: "p2", 7: "p2", 8: "obs-f"}
    assert {r.offset: json.loads(r.value) for r in M.validated_feed(spark, landed).collect()} == {o: v for o, (_, v) in feed.items()}
    raised = by_topic["alertes-pression-arterielle"]
    assert set(raised) == {1, 2, 3, 4, 5, 7} and set(raised[1][1]) == set(R.ALERT_COLUMNS[2:])
    key, dead = by_topic["dead-letter-queue"][6]
    assert key == "dlq" and base64.b64decode(dead["valeur_brute"]) == b"\xffnot json" and dead["valeur"] is None
    assert [v["consommes"] for _, (_, v) in sorted(by_topic["metriques-surveillance"].items())] == [5, 8, 9]


def test_backfill_sinks(spark, landed, tmp_path):
    root = str(tmp_path)
    went = {r.offset: (r.destination, r.alerted) for r in M.observation_backfill(spark, landed, sink_root=root).collect()}
    assert went[0] == ("archive", False) and went[6] == ("dead_letter", False) and went[7] == ("anomaly", True)
    M.observation_backfill(spark, landed, sink_root=root)
    counts = {name: spark.read.format(fmt).load(os.path.join(root, name)).count() for name, fmt in (("dead_letters", "parquet"), ("alerts", "parquet"), ("archive", "json"), ("anomaly_store", "parquet"))}
    assert counts == {"dead_letters": 1, "alerts": 6, "archive": 1, "anomaly_store": 6}


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_dead_letters_move_only_rejected_documents(spark, landed):
    """Accepted deliveries are dropped before copies are."""
    plan = optimized(M.dead_letters(spark, landed))
    assert 0 <= plan.index("Aggregate") < plan.rindex("Filter isnotnull(motif")


def test_alerts_are_made_without_documents(spark, landed):
    """Of the parsed table, alerts, archive and anomalies read no document."""
    outputs = R.consumer_outputs(*M.consumed(spark, landed))
    for name in ("alerts", "archive", "anomalies"):
        read = outputs[name]._jdf.queryExecution().executedPlan().toString()
        assert "ReadSchema" in read and "value:binary" not in read
