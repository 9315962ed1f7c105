"""Build small broker-record tables for tests."""

import json
from datetime import datetime, timedelta, timezone

from sphygmo.sources.tables import MESSAGE_SCHEMA

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def base_observation(sys=118, dia=76, **extra):
    doc = {
        "resourceType": "Observation",
        "id": "obs-1",
        "subject": {"reference": "Patient/p1"},
        "component": [
            {"code": {"coding": [{"code": "8480-6"}]}, "valueQuantity": {"value": sys}},
            {"code": {"coding": [{"code": "8462-4"}]}, "valueQuantity": {"value": dia}},
        ],
    }
    doc.update(extra)
    return doc


def stress(level):
    return {"url": "http://example.org/fhir/StructureDefinition/niveau-stress", "valueInteger": level}


def messages(spark, values, key=b"p1"):
    """One broker record per value (dict -> JSON bytes, bytes kept as is)."""
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, dict):
            v = json.dumps(v).encode()
        rows.append((key, v, "bp-observations-raw", 0, i, T0 + timedelta(seconds=i)))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
