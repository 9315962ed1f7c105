"""Queries compared with their DuckDB statement over the same tables."""

import os

import duckdb
import pytest

from sphygmo.plans import devices, messages, reference_sql

QUERIES = {
    "patient_age_groups": devices.patient_age_groups,
    "validate_profiles": devices.validate_profiles,
    "clamp_readings": devices.clamp_readings,
    "pressure_guardrails": devices.pressure_guardrails,
    "device_reading_quality": devices.device_reading_quality,
    "resume_from_commits": messages.resume_from_commits,
    "encode_patients": devices.encode_patients,
}
TABLES = ["bp_messages", "patients", "practitioners", "device_readings", "crisis_states", "offset_commits"]


def normalise(rows):
    def cell(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, (bytes, bytearray, memoryview)):
            return bytes(v)
        if isinstance(v, list):
            return tuple(v)
        if hasattr(v, "tzinfo") and v.tzinfo is not None:
            return v.replace(tzinfo=None)
        return v

    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    want = normalise(con.execute(reference_sql.QUERIES[name]).fetchall())
    df = QUERIES[name](spark, base)
    got = normalise([tuple(r) for r in df.collect()])
    assert got == want
