"""Decoding, validation, classification and trend rules on hand-built rows."""

import re

import pytest
from pyspark.sql import functions as F

from sphygmo.functions import jsonv as J
from sphygmo.functions.timefmt import parse_iso_utc
from sphygmo.operators import observations as O
from sphygmo.operators.enrichment import with_trend
from tests.helpers import base_observation, messages, stress


def parse(spark, values):
    df = O.with_category(O.parse_messages(messages(spark, values)))
    return df.orderBy("offset").collect()


def test_base_message_defaults(spark):
    (r,) = parse(spark, [base_observation()])
    assert r.motif is None
    assert (r.pression_systolique_ajustee, r.pression_diastolique_ajustee) == (124.0, 79.0)
    assert r.categorie == "ELEVEE" and r.niveau_alerte == "BAS"
    assert (r.prenom, r.nom, r.niveau_stress, r.id_patient) == ("Inconnu", "Patient", 5, "p1")


def test_malformed_shapes(spark):
    obj_component = base_observation()
    obj_component["component"] = obj_component["component"][0]
    abc = base_observation(sys="abc")
    coding1 = base_observation()
    coding1["component"][0]["code"]["coding"] = [{"code": "x"}, {"code": "8480-6"}]
    no_id = base_observation()
    no_id["resourceType"] = "Patient"
    del no_id["id"]
    empty_id = base_observation()
    empty_id["id"] = ""
    null_ref = base_observation(subject={"reference": None})
    bad_url = base_observation(extension=[{"url": 5, "valueInteger": 3}])
    # made-up broken payloads for the test
    values = [b'{"resourceType": "Observation", "id"', b"[1]", b"null", b"\xff\xfe", None,
              no_id, empty_id, obj_component, abc, coding1, null_ref, bad_url,
              json_bytes(base_observation()) + b" trailing"]
    motifs = [r.motif for r in parse(spark, values)]
    assert motifs == ["decodage", "decodage", "decodage", "decodage", "decodage",
                      "type_ressource", "id_manquant", "composants_manquants", "composants_manquants",
                      "composants_manquants", "enrichissement", "enrichissement", "decodage"]


def json_bytes(doc):
    import json

    return json.dumps(doc).encode()


def test_accepted_shapes(spark):
    coding_obj = base_observation()
    coding_obj["component"][0]["code"]["coding"] = {"code": "8480-6"}
    subj_list = base_observation(subject=[{"reference": "Patient/p9"}])
    extra_seven = base_observation()
    extra_seven["component"].append(7)
    str_sys = base_observation(sys="120.9")
    three = base_observation()
    three["component"] = [
        {"code": {"coding": [{"code": "8480-6"}]}, "valueQuantity": {"value": 118}},
        {"code": {"coding": [{"code": "8480-6"}]}, "valueQuantity": {"value": 130}},
        {"code": {"coding": [{"code": "8480-6"}]}, "valueQuantity": {"value": "abc"}},
        {"code": {"coding": [{"code": "8462-4"}]}, "valueQuantity": {"value": 76}},
    ]
    no_subject = base_observation()
    del no_subject["subject"]
    s99 = base_observation(extension=[stress(99)])
    rows = parse(spark, [coding_obj, subj_list, extra_seven, str_sys, three, no_subject, s99])
    assert all(r.motif is None for r in rows)
    assert rows[1].id_patient == "p9"
    assert rows[3].pression_systolique == 120
    assert rows[4].sys_raw == 130.0
    assert rows[5].id_patient == ""
    assert rows[6].impact_stress_systolique == 21.0 and rows[6].niveau_stress == 99


THRESHOLDS = [
    ((69, 40), "hors_plage"), ((241, 100), "hors_plage"), ((120, 39), "hors_plage"), ((200, 141), "hors_plage"),
    ((100, 85), "ecart_insuffisant"),
    ((70, 40), "HYPOTENSION"), ((89, 60), "HYPOTENSION"), ((110, 59), "HYPOTENSION"), ((185, 55), "HYPOTENSION"),
    ((90, 60), "NORMALE"), ((119, 79), "NORMALE"),
    ((120, 79), "ELEVEE"), ((129, 79), "ELEVEE"),
    ((130, 79), "HYPERTENSION_STADE_1"), ((100, 84), "HYPERTENSION_STADE_1"), ((119, 80), "HYPERTENSION_STADE_1"),
    ((139, 89), "HYPERTENSION_STADE_1"),
    ((140, 79), "HYPERTENSION_STADE_2"), ((125, 90), "HYPERTENSION_STADE_2"), ((179, 119), "HYPERTENSION_STADE_2"),
    ((180, 80), "CRISE_HYPERTENSIVE"), ((150, 120), "CRISE_HYPERTENSIVE"), ((240, 140), "CRISE_HYPERTENSIVE"),
]


def test_thresholds_at_stress_one(spark):
    docs = [base_observation(s, d, extension=[stress(1)]) for (s, d), _ in THRESHOLDS]
    got = [r.motif or r.categorie for r in parse(spark, docs)]
    assert got == [want for _, want in THRESHOLDS]


@pytest.mark.parametrize("chunk", [3600, 1])
def test_trend_sequence(spark, chunk):
    from sphygmo.config import Settings

    values = [120, 120, 120, 125, 127, 119, 118]
    docs = [base_observation(v, 60, extension=[stress(1)]) for v in values]
    df = O.with_category(O.parse_messages(messages(spark, docs)))
    cfg = Settings(sequence_chunk_seconds=chunk)
    rows = with_trend(df.select("topic", "partition", "offset", "timestamp", "id_patient", "pression_systolique", "motif"), cfg)
    got = [r.indicateur_tendance for r in rows.orderBy("offset").collect()]
    assert got == ["STABLE", "STABLE", "STABLE", "STABLE", "AUGMENTE", "STABLE", "DIMINUE"]


def test_exact_copies_count_once(spark):
    df = messages(spark, [base_observation()] * 1)
    twice = df.unionByName(df)
    parsed = O.parse_messages(twice).select("topic", "partition", "offset", "motif")
    assert O.unique_deliveries(parsed).count() == 1


def test_null_stays_null_in_clamp(spark):
    from sphygmo.functions.clinical import clamp

    df = spark.createDataFrame([(None,), (300,), (10,)], "x int")
    assert [r[0] for r in df.select(clamp(F.col("x"), 70, 240)).collect()] == [None, 240, 70]


def test_rare_shapes(spark):
    """Payloads are made up for the test."""
    listed_url = base_observation(extension=[{"url": [], "valueInteger": 3}])
    false_url = base_observation(extension=[{"url": False, "valueInteger": 3}])
    repeated_key = json_bytes(base_observation())[:-1] + b', "status": "final", "status": "amended"}'
    values = [
        listed_url, false_url, base_observation(id=[None]), base_observation(id=[]), base_observation(id={}),
        base_observation(sys="128d"), base_observation(sys="0x1p7"), repeated_key, json_bytes(base_observation()) + b",0] junk",
    ]
    rows = parse(spark, values)
    assert [r.motif for r in rows] == [
        "enrichissement", None, None, "id_manquant", "id_manquant", "composants_manquants", "composants_manquants", None, "decodage",
    ]
    assert rows[7].statut == "amended"


def test_typed_entries(spark):
    """Lists are read into typed entries; what doesn't fit is null and one object is a list of one."""
    texts = ['{"x": [{"n": 1, "s": 2}, {"n": "z"}, 3, null]}', '{"x": {"n": 4}}', '{"x": {}}', '{"x": 5}', '{"x": []}', "{}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    read = J.entries(F.try_parse_json("t"), "$.x", "struct<n: int, s: string>")
    found = [[e and tuple(e) for e in r.e] for r in rows.select("i", read.alias("e")).orderBy("i").collect()]
    assert found == [[(1, "2"), (None, None), None, None], [(4, None)], [(None, None)], [], [], []]


def test_members_of_other_types(spark):
    """Text that looks like another type stays text, and other types don't become text. Payloads are made up for the test."""
    url = "http://example.org/patient-"

    def named(**member):
        return base_observation(extension=[{"url": url + "prenom", "valueString": "Ana"}, {"url": url + "prenom", **member}])

    names = [named(valueString=v) for v in ("57", 57, "true", True, "[x]", ["x"], "", None)]
    weights = [base_observation(extension=[{"url": url + "poids", "valueDecimal": v}]) for v in (True, "true", "81.5", 81.5, "81.5d", 1e2, None)]
    rows = parse(spark, names + weights + [base_observation(sys=True), base_observation(sys="true")])
    assert [r.prenom for r in rows[:8]] == ["57", "Ana", "true", "Ana", "[x]", "Ana", "", "Ana"]
    default = rows[0].poids
    assert [r.poids for r in rows[8:15]] == [1.0, default, 81.5, 81.5, default, 100.0, default]
    assert [r.motif for r in rows[15:]] == ["hors_plage", "composants_manquants"]


def test_offsets_of_times(spark):
    texts = ["2026-03-02T00:30:00.25+05:45", "2026-03-02T00:30:00-23:59", "2026-03-02T00:30:00Z", "2026-03-02T00:30:00", "2024-02-29T23:59:59.000001-00:30"]
    wrong = ["2026-03-02T00:30:00+24:00", "2026-02-30T00:30:00Z", "2026-03-02T24:00:00", "0000-01-01T00:00:00Z", "2026-03-02 00:30:00", "2026-03-02T00:30:60Z", None]
    rows = parse_times(spark, texts + wrong)
    want = ["2026-03-01 18:45:00.25", "2026-03-03 00:29:00", "2026-03-02 00:30:00", "2026-03-02 00:30:00", "2024-03-01 00:29:59.000001"]
    assert rows == want + [None] * len(wrong)


def parse_times(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    micros = F.unix_micros(parse_iso_utc(F.col("t")))
    wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=(micros / F.lit(1_000_000)).cast("decimal(20,6)"))
    return [r.w for r in df.select("i", wall.cast("string").alias("w")).orderBy("i").collect()]


def test_generated_code_is_compiled(spark, capsys):
    """The JVM interprets methods of more than 8000 bytes, which is many times slower."""
    parsed = O.with_times(O.with_category(O.parse_messages(messages(spark, [base_observation()]))))
    parsed.drop("_doc").explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
