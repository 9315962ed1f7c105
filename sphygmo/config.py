"""Clinical thresholds, labels and tunables shared by every operator."""

from __future__ import annotations

from dataclasses import dataclass

# LOINC codes of the blood-pressure panel and of its two components.
LOINC_PANEL = "85354-9"
LOINC_SYSTOLIC = "8480-6"
LOINC_DIASTOLIC = "8462-4"

# Alert levels that raise an alert; BAS and AUCUN do not.
ALERT_LEVELS = ("MOYEN", "ELEVE", "CRITIQUE")

# Extension URL suffixes carried by observations, with the field they feed
# and the default used when no usable entry is present.
EXTENSION_STRING_FIELDS = (
    ("prenom", "/patient-prenom", "Inconnu"),
    ("nom", "/patient-nom", "Patient"),
    ("genre", "/patient-genre", "H"),
    ("groupe_age", "/patient-groupe-age", "adulte"),
)
EXTENSION_INT_FIELDS = (
    ("age", "/patient-age", 0),
    ("niveau_stress", "/niveau-stress", 5),
)
EXTENSION_DOUBLE_FIELDS = (
    ("imc", "/patient-imc", 22.0),
    ("poids", "/patient-poids", 70.0),
    ("taille", "/patient-taille", 1.70),
)
CRISIS_EXTENSION_SUFFIX = "/crise-hypertensive"
EXTENSION_URL_BASE = "http://example.org/fhir/StructureDefinition"
PATIENT_IDENTIFIER_SYSTEM = "http://example.org/fhir/identifiers/patients"
PRACTITIONER_IDENTIFIER_SYSTEM = "http://example.org/fhir/identifiers/practitioners"

# Dead-letter reason prefixes, one per failing stage.
REASON_PREFIX = {
    "decodage": "decodage_json_echoue: ",
    "validation": "validation_echouee: ",
    "enrichissement": "enrichissement_echoue: ",
}


@dataclass(frozen=True)
class Settings:
    """Tunable parameters of the pipeline.

    Defaults follow the monitoring service's rules: plausible ranges for
    pressures, the minimum pulse gap, the stress offset curve and the crisis
    detector's hold. ``sequence_chunk_seconds`` bounds how much of one
    patient's history a single task handles in ordered operators.
    """

    sys_min: float = 70.0
    sys_max: float = 240.0
    dia_min: float = 40.0
    dia_max: float = 140.0
    min_gap: float = 15.0
    stress_min: int = 1
    stress_max: int = 10
    trend_threshold: int = 5
    trend_window: int = 3
    history_size: int = 100
    extreme_sys: int = 180
    extreme_dia: int = 120
    crisis_readings: int = 3
    crisis_hold_seconds: float = 45.0
    state_ttl_seconds: float = 24 * 3600.0
    sequence_chunk_seconds: int = 3600
    crisis_chunk_seconds: int = 7 * 86400
    # Broker topics of the service: raw observations in, then the validated
    # feed, alerts, dead letters, consumer and producer metrics, and the two
    # dimension topics.
    observation_topic: str = "fhir-observations-raw"
    validated_topic: str = "fhir-observations-validees"
    alert_topic: str = "alertes-pression-arterielle"
    dead_letter_topic: str = "dead-letter-queue"
    metrics_topic: str = "metriques-surveillance"
    producer_metrics_topic: str = "metriques-producteur"
    patient_topic: str = "fhir-patients"
    practitioner_topic: str = "fhir-practitioners"
    consumer_group: str = "bp-consumer-routing"


DEFAULT = Settings()
