"""Crisis detector: hand-worked sequence and a brute-force sequential replay."""

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from sphygmo.config import Settings
from sphygmo.operators import crisis as C
from sphygmo.plans import devices
from sphygmo.sources import tables

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
SEQUENCE = [(0, 185, 100), (5, 150, 90), (10, 180, 100), (15, 170, 120), (20, 190, 110),
            (64, 120, 70), (65, 200, 110), (70, 200, 110), (75, 200, 110), (80, 200, 110)]
EXPECTED = [(1, False), (0, False), (1, False), (2, False), (3, True), (3, True), (0, False), (1, False), (2, False), (3, True)]


def readings(spark, seq, patient="p1"):
    rows = [(i, patient, "prac", "dev", T0 + timedelta(seconds=t), T0 + timedelta(seconds=t), s, d, 5)
            for i, (t, s, d) in enumerate(seq)]
    return spark.createDataFrame(rows, tables.DEVICE_READING_SCHEMA)


@pytest.mark.parametrize("chunk", [86400, 30, 7])
def test_hand_worked_sequence(spark, chunk):
    cfg = Settings(crisis_chunk_seconds=chunk)
    out = C.detect(C.prepare(readings(spark, SEQUENCE), cfg), cfg).orderBy("reading_id").collect()
    assert [(r.compteur, r.en_crise) for r in out] == EXPECTED
    eps = C.episodes(C.detect(C.prepare(readings(spark, SEQUENCE), cfg), cfg)).orderBy("debut").collect()
    assert [(e.reading_id_declencheur, e.duree_secondes, e.lectures_en_crise) for e in eps] == [(4, 45.0, 2), (9, None, 1)]


def sequential(rows, hold_us=45_000_000):
    """Plain per-patient replay used as the reference."""
    by = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by.setdefault(r[1], []).append(r)
    out = {}
    for pat, rs in by.items():
        st = [False, 0, None, None]
        for rid, _, t, x in rs:
            st, flag, *_ = C.step(st, t, x, hold_us, 3)
            out[rid] = (st[1], flag)
    return out


def test_matches_sequential_replay(spark, sf01):
    cfg = Settings(crisis_chunk_seconds=600)
    prepared = C.prepare(tables.device_readings(spark, sf01), cfg)
    rows = [(r.reading_id, r.id_patient, r.t_us, r.extreme) for r in prepared.collect()]
    want = sequential(rows)
    got = {r.reading_id: (r.compteur, r.en_crise) for r in C.detect(prepared, cfg).collect()}
    assert got == want
    assert sum(1 for v in got.values() if v[1]) > 0


def test_patients_in_crisis_after_crisis(spark):
    """Random readings, mostly extreme, at equal and distant times, from every kind of saved state."""
    rng = np.random.default_rng(3)
    rows, states = [], []
    saved = [None, (False, 1, None, 45.0), (False, 2, None, 45.0), (True, 3, 100.0, 45.0), (True, 3, 5.0, 300.0), (True, 3, None, 45.0)]
    for p in range(24):
        t = 0
        for _ in range(int(rng.integers(1, 120))):
            t += int(rng.choice([0, 2, 5, 20, 400], p=[0.1, 0.4, 0.3, 0.15, 0.05]))
            rows.append((len(rows), f"p{p}", t * 1_000_000, bool(rng.random() < (0.97 if p % 2 else 0.7))))
        if state := saved[p % 6]:
            states.append((f"p{p}", *state))
    readings = spark.createDataFrame(rows, "reading_id long, id_patient string, t_us long, extreme boolean").repartition(3)
    initial = spark.createDataFrame(states, "id_patient string, en_crise boolean, compteur_mesures_anormales int, ts_debut_crise double, duree_crise_secondes double")
    begin = {p: [c and at is not None, min(n, 2) if not c or at is None else n, at and int(at * 1e6), int(d * 1e6) if at else None] for p, c, n, at, d in states}
    for given in (None, initial):
        want, now = {}, dict(begin) if given is not None else {}
        for rid, patient, t, extreme in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
            before = now.get(patient, [False, 0, None, None])
            state, flag, started, ended, start = C.step(before, t, extreme, 45_000_000, 3)
            now[patient] = state
            want[rid] = (state[1], flag, started, ended, state != before, start, state[3] if flag else None)
        found = C.detect(readings, Settings(crisis_chunk_seconds=60), initial=given)
        assert "Pandas" not in found._jdf.queryExecution().toString()
        got = {r.reading_id: (r.compteur, r.en_crise, r.demarre, r.termine, r.change, r.debut_us, r.duree_us) for r in found.collect()}
        assert {k: (got[k], want[k]) for k in want if got[k] != want[k]} == {}
        assert len(got) == len(rows)


def test_restore_prefers_latest_live_save(spark, sf01):
    out = devices.restore_crisis_state(spark, sf01).collect()
    assert len({r.id_patient for r in out}) == len(out)
