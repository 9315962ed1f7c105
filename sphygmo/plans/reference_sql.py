"""DuckDB SQL stating what some queries return, for comparison in tests.

Tables are registered as views under their own names.
"""

PATIENT_AGE_GROUPS = """
SELECT id_patient,
       CASE WHEN age < 18 THEN 'jeune' WHEN age < 65 THEN 'adulte' WHEN age IS NOT NULL THEN 'senior' END AS groupe_age
FROM patients
"""

VALIDATE_PROFILES = """
SELECT id_patient, motif IS NULL AS ok, motif FROM (
  SELECT id_patient,
    CASE WHEN age IS NULL OR age < 0 OR age > 150 THEN 'age'
         WHEN imc IS NULL OR imc < 10 OR imc > 60 THEN 'imc'
         WHEN moyenne_sys IS NULL OR moyenne_sys < 70 OR moyenne_sys > 240 THEN 'moyenne_sys'
         WHEN moyenne_dia IS NULL OR moyenne_dia < 40 OR moyenne_dia > 140 THEN 'moyenne_dia'
         WHEN moyenne_dia >= moyenne_sys - 15 THEN 'ecart' END AS motif
  FROM patients)
"""

CLAMP_READINGS = """
SELECT DISTINCT reading_id,
  CASE WHEN systolique IS NULL THEN NULL ELSE greatest(70, least(240, systolique)) END AS systolique,
  CASE WHEN diastolique IS NULL THEN NULL ELSE greatest(40, least(140, diastolique)) END AS diastolique,
  CASE WHEN niveau_stress IS NULL THEN NULL ELSE greatest(1, least(10, niveau_stress)) END AS niveau_stress
FROM device_readings
"""

PRESSURE_GUARDRAILS = """
WITH r AS (
  SELECT DISTINCT reading_id, greatest(70, least(240, systolique)) AS s, greatest(40, least(140, diastolique)) AS d
  FROM device_readings WHERE systolique IS NOT NULL AND diastolique IS NOT NULL)
SELECT reading_id, s AS sys_garde,
       CASE WHEN d >= s - 15 THEN greatest(40, s - 15) ELSE d END AS dia_garde,
       (CASE WHEN d >= s - 15 THEN greatest(40, s - 15) ELSE d END) <> d AS gap_repare
FROM r
"""

DEVICE_READING_QUALITY = """
WITH d AS (SELECT DISTINCT * FROM device_readings),
rows AS (SELECT appareil, count(*) AS lignes FROM device_readings GROUP BY appareil)
SELECT d.appareil, rows.lignes, count(*) AS lectures, rows.lignes - count(*) AS renvois,
  count(*) FILTER (WHERE systolique IS NULL OR diastolique IS NULL OR niveau_stress IS NULL) AS valeurs_nulles,
  count(*) FILTER (WHERE systolique IS NOT NULL AND diastolique IS NOT NULL AND
     (systolique < 70 OR systolique > 240 OR diastolique < 40 OR diastolique > 140 OR diastolique >= systolique - 15)) AS implausibles,
  count(*) FILTER (WHERE mesure_le IS NOT NULL AND recu_le - mesure_le > INTERVAL 30 MINUTE) AS tardives,
  count(*) FILTER (WHERE id_patient IS NULL) AS sans_patient
FROM d JOIN rows USING (appareil)
GROUP BY d.appareil, rows.lignes
"""

RESUME_FROM_COMMITS = """
WITH pos AS (
  SELECT topic, partition, arg_max("offset", (commis_le, "offset")) AS committed
  FROM offset_commits WHERE id_groupe = 'bp-consumer-routing' GROUP BY topic, partition),
earliest AS (SELECT topic, partition, min("offset") AS first_offset FROM bp_messages GROUP BY topic, partition),
start AS (SELECT e.topic, e.partition, coalesce(p.committed, e.first_offset) AS start_offset
          FROM earliest e LEFT JOIN pos p USING (topic, partition))
SELECT DISTINCT m.topic, m.partition, m."offset", m.key, m.value, m."timestamp"
FROM bp_messages m JOIN start s USING (topic, partition)
WHERE m."offset" >= s.start_offset
"""

PATIENT_RESOURCES = """
SELECT id_patient AS id, 'Patient' AS resource_type,
  'http://example.org/fhir/identifiers/patients' AS identifier_system, id_patient AS identifier_value,
  'official' AS name_use, nom AS family,
  CASE WHEN prenom IS NULL THEN []::VARCHAR[] ELSE [prenom] END AS given, genre_fhir AS gender,
  CASE WHEN age IS NULL THEN NULL ELSE CAST(2026 - age AS VARCHAR) || '-01-01' END AS birth_date
FROM patients
"""

QUERIES = {
    "patient_age_groups": PATIENT_AGE_GROUPS,
    "validate_profiles": VALIDATE_PROFILES,
    "clamp_readings": CLAMP_READINGS,
    "pressure_guardrails": PRESSURE_GUARDRAILS,
    "device_reading_quality": DEVICE_READING_QUALITY,
    "resume_from_commits": RESUME_FROM_COMMITS,
    "encode_patients": PATIENT_RESOURCES,
}
