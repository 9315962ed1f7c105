"""Incidents, unknown patients, formats and research extracts on small tables.

All observations, patients and names here are made up for the tests.
"""

import json
import os
import random
from dataclasses import replace
from datetime import timedelta

import pytest

from sphygmo.config import DEFAULT
from sphygmo.operators.enrichment import sequenced
from sphygmo.operators.formats import fields_used
from sphygmo.operators.identity import release
from sphygmo.operators.incidents import incidents
from sphygmo.plans import casework as C
from sphygmo.sources.tables import MESSAGE_SCHEMA
from tests.helpers import T0, base_observation, stress

RANK = {"MOYEN": 1, "ELEVE": 2, "CRITIQUE": 3}


def replayed_incidents(rows, gap):
    """The same incidents, found by reading each patient's deliveries one by one."""
    found = []
    for patient in {r[0] for r in rows}:
        current = None
        after_alert = False
        for _, at, partition, offset, level in sorted({r for r in rows if r[0] == patient}, key=lambda r: r[1:4]):
            if level in RANK:
                if current is None or (at - current["fin"]).total_seconds() > gap:
                    current = {"key": (partition, offset), "debut": at, "n": 0, "max": level}
                    found.append((patient, current))
                current |= {"fin": at, "n": current["n"] + 1, "max": max(current["max"], level, key=RANK.get), "retour": None}
            elif after_alert:
                current["retour"] = at
            after_alert = level in RANK
    return {(*c["key"], p, c["debut"], c["fin"], c["n"], c["max"], c["retour"]) for p, c in found}


@pytest.mark.parametrize("chunk_seconds", [86400, 50, 7])
def test_incidents_match_a_replay(spark, chunk_seconds):
    draw = random.Random(3)
    start = T0.replace(tzinfo=None)
    rows = []
    for patient in ("a", "b", "c"):
        second = 0
        for offset in range(120):
            second += draw.choice([0, 1, 5, 10, 11, 40])
            level = draw.choice(["BAS", "AUCUN", "BAS", "MOYEN", "ELEVE", "CRITIQUE"])
            rows.append((patient, start + timedelta(seconds=second), draw.randrange(2), 1000 * ord(patient) + offset, level))
    rows += rows[:20]
    columns = "id_patient string, timestamp timestamp, partition int, offset long, niveau_alerte string, topic string"
    table = spark.createDataFrame([(*r, "raw") for r in rows], columns)
    found = incidents(sequenced(table, replace(DEFAULT, sequence_chunk_seconds=chunk_seconds)), 10).collect()
    assert len(found) > 50 and {tuple(r) for r in found} == replayed_incidents(rows, 10)
    assert len(found) == len({(r.partition, r.offset) for r in found})


def test_no_readings_give_no_incidents(spark):
    columns = "id_patient string, timestamp timestamp, partition int, offset long, niveau_alerte string, topic string"
    assert incidents(sequenced(spark.createDataFrame([], columns))).collect() == []


def text_of(suffix, value):
    return {"url": f"http://example.org/{suffix}", "valueString": value}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    def doc(obs_id, patient, sys=118, who=None, **more):
        extension = [stress(1)]
        if who:
            given, family, age = who
            extension += [text_of("patient-prenom", given), text_of("patient-nom", family)]
            extension.append({"url": "http://example.org/patient-age", "valueInteger": age})
        made = base_observation(sys, 76, id=obs_id, subject={"reference": f"Patient/{patient}"}, extension=extension, **more)
        return json.dumps(made).encode()

    values = [
        doc("o0", "p1", who=("Zoé", "Martin", 40)),
        doc("o1", "new-1", who=("Old", "Name", 1)),
        doc("o2", "new-1", who=(" ZOÉ", "martin ", 40)),
        doc("o3", "new-2", who=("Jean", "Petit", 50)),
        doc("o4", "new-3"),
        doc("o5", "new-4", who=("Anne  Marie", "Roy", 30)),
        doc("o6", "", who=("Zoé", "Martin", 40)),
        doc("o7", "p1", sys=185),
        doc("o7", "p1", sys=186),
        doc(5, "p1", sys=120),
        doc("5", "p1", sys=121),
        b'{"resourceType": "Patient", "note": {"a.b": [1, null, [true]]}}',
        b"not json",
    ]
    rows = [(b"k", v, "raw", 0, i, T0 + timedelta(minutes=i)) for i, v in enumerate(values)]
    base = str(tmp_path_factory.mktemp("casework"))
    spark.createDataFrame([*rows, rows[2]], MESSAGE_SCHEMA).write.parquet(os.path.join(base, "bp_messages.parquet"))
    registry = [
        ("p1", "Zoé", "Martin", 40),
        ("p2", "Jean", "Petit", 50),
        ("p3", "jean", "PETIT", 50),
        ("p4", "Inconnu", "Patient", 0),
        ("p5", "Anne Marie", "Roy", 30),
        ("p6", None, "Roy", 30),
    ]
    spark.createDataFrame(registry, "id_patient string, prenom string, nom string, age int").write.parquet(os.path.join(base, "patients.parquet"))
    return base


def test_unknown_patients_are_relinked_by_name_and_age(spark, landed):
    assert {tuple(r) for r in C.relink_patients(spark, landed).collect()} == {
        ("new-1", 2, 1, "p1"),
        ("new-2", 1, 2, None),
        ("new-3", 1, 0, None),
        ("new-4", 1, 0, None),
    }


def test_incident_of_a_landed_table(spark, landed):
    (found,) = C.alert_incidents(spark, landed).collect()
    start = T0.replace(tzinfo=None)
    assert tuple(found) == (0, 7, "p1", *(start + timedelta(minutes=m) for m in (7, 8)), 2, "CRITIQUE", start + timedelta(minutes=9))


def test_format_usage(spark, landed):
    found = {(r.chemin, r.type_json): r for r in C.observation_format_drift(spark, landed).collect()}
    start = T0.replace(tzinfo=None)
    ids = found["id", "string"], found["id", "number"]
    assert [(r.documents, r.rejets) for r in ids] == [(10, 0), (1, 0)]
    assert (ids[0].premiere_ts, ids[0].derniere_ts) == (start, start + timedelta(minutes=10))
    assert found["resourceType", "string"].documents == 12 and found["resourceType", "string"].rejets == 1
    assert found["component.[].valueQuantity.value", "number"].documents == 11
    noted = {k for k in found if k[0].startswith("note")}
    assert noted == {
        ("note", "object"), ("note.a.b", "array"), ("note.a.b.[]", "number"), ("note.a.b.[]", "null"),
        ("note.a.b.[]", "array"), ("note.a.b.[].[]", "boolean"),
    }


def test_fields_of_odd_documents():
    assert fields_used(None) == [] and fields_used("{}") == []
    assert fields_used('{"": 1, " x y": "", "\\ud800": ' + "9" * 5000 + "}") == ["number ", "number ?", "string  x y"]
    assert fields_used('{"": {"a": 1}}') == ["number .a", "object "]
    deep = '{"a":' * 900 + "1" + "}" * 900
    assert len(fields_used(deep)) == 900


def test_research_extract_keeps_the_last_version_of_each_id(spark, landed):
    rows = C.research_extract(spark, landed, secret="made-up", min_patients=1).collect()
    assert sorted(r.systolique for r in rows) == [118.0] * 6 + [120.0, 121.0, 186.0]
    again = C.research_extract(spark, landed, secret="made-up", min_patients=1).collect()
    other = C.research_extract(spark, landed, min_patients=1).collect()
    names = {r.pseudonyme for r in rows}
    assert len(names) == 5 and names == {r.pseudonyme for r in again} and not names & {r.pseudonyme for r in other}


@pytest.mark.parametrize(("rare", "kept"), [(1, 0), (2, 2)])
def test_small_groups_are_hidden(spark, rare, kept):
    start = T0.replace(tzinfo=None)
    rows = [(f"p{i}", "H", "adulte", start + timedelta(seconds=i + s), 120.0, 70.0, "NORMALE") for i in range(3) for s in (0, 2.5)]
    rows += [(f"r{i}", "F", f"group {i}", None, 130.0, 80.0, "ELEVEE") for i in range(rare)]
    columns = "id_patient string, genre string, groupe_age string, date_time_effective timestamp, systolique double, diastolique double, categorie string"
    out = release(spark.createDataFrame(rows, columns), "made-up", min_patients=2).collect()
    assert sorted(r.secondes for r in out if r.genre == "H") == [0.0] * 3 + [2.5] * 3
    hidden = [r for r in out if r.genre is None]
    assert len(hidden) == kept and all(r.groupe_age is None and r.secondes is None for r in hidden)
    assert len(out) == 6 + kept
