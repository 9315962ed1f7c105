"""Decoding, extraction and validation of observation deliveries.

One narrow projection turns raw broker records into typed columns:

* ``decode``: value bytes -> UTF-8 text -> one JSON object (VARIANT).
* ``extract``: blood-pressure components by LOINC code, patient context from
  extensions, subject and performer, time fields.
* ``validate``: the ordered minimal checks and the enrichment quarantine,
  giving one failure ``motif`` per rejected delivery (NULL when accepted).

Everything is a built-in expression over VARIANT, so whole-stage code
generation covers the path and nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sphygmo.config import (
    DEFAULT,
    EXTENSION_DOUBLE_FIELDS,
    EXTENSION_INT_FIELDS,
    EXTENSION_STRING_FIELDS,
    LOINC_DIASTOLIC,
    LOINC_SYSTOLIC,
    REASON_PREFIX,
    Settings,
)
from sphygmo.functions import jsonv as J
from sphygmo.functions.clinical import classify, stress_adjusted
from sphygmo.functions.text import last_segment, utf8_text
from sphygmo.functions.timefmt import parse_iso_utc

# Number appended after the document so that the parser must consume the whole
# text: "[<text>\n,<number>]" has it in second place only when <text> is one
# complete value. Texts that hold the number themselves are not expected.
_END = 8093317265540917
_WRAP_OPEN = "["
_WRAP_CLOSE = f"\n,{_END}]"

DELIVERY_KEY = ["topic", "partition", "offset"]
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def decode(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_text`` (UTF-8 value or NULL), ``_doc`` (a VARIANT list that starts
    with the JSON object, NULL when decoding fails) and ``decoded`` (boolean).

    A value decodes when it is valid UTF-8 and its text is exactly one JSON
    object, optionally surrounded by white space; trailing text, truncation
    and non-object JSON fail.
    """
    text = utf8_text(F.col(value))
    parsed = df.withColumn("_text", text).withColumn(
        "_wrapped", J.fence(F.try_parse_json(F.concat(F.lit(_WRAP_OPEN), "_text", F.lit(_WRAP_CLOSE))))
    )
    wrapped = F.col("_wrapped")
    single = (F.try_variant_get(wrapped, "$[1]", "bigint") == _END) & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    is_obj_text = F.startswith(F.ltrim("_text", F.lit(" \t\n\r")), F.lit("{"))
    doc = J.fence(F.when(single & is_obj_text, wrapped))
    return parsed.withColumn("_doc", doc).withColumn("decoded", F.col("_doc").isNotNull()).drop("_wrapped")


#: What is read of a component and of an extension, as text and numbers. Text is
#: quick to read, but doesn't tell whether a member was a string.
COMPONENT = "struct<code: struct<coding: variant>, valueQuantity: struct<value: string>>"
EXTENSION = "struct<url: string, valueString: string, valueInteger: int, valueDecimal: string>"
#: What is read of a document.
DOCUMENT = (
    "struct<id: variant, resourceType: variant, status: variant, effectiveDateTime: variant, issued: variant, "
    f"subject: variant, performer: variant, component: array<{COMPONENT}>, extension: array<{EXTENSION}>>"
)
#: Components and extensions where the type of a member matters.
TYPED_COMPONENT = "struct<code: struct<coding: variant>, valueQuantity: struct<value: variant>>"
TYPED_EXTENSION = "struct<url: variant, valueString: variant, valueInteger: int, valueDecimal: variant>"


def _code(coding: Column, code: str) -> Column:
    """Whether the first coding of a component (list or object) has this code."""
    return F.coalesce(F.try_variant_get(coding, "$.code", "string"), F.try_variant_get(coding, "$[0].code", "string")) == F.lit(code)


def _pairs(entries: Column, number) -> Column:
    """Which pressure each component holds, and its value."""
    return F.transform(
        entries,
        lambda e: F.struct(
            F.when(_code(e["code"]["coding"], LOINC_SYSTOLIC), F.lit(LOINC_SYSTOLIC)).when(_code(e["code"]["coding"], LOINC_DIASTOLIC), F.lit(LOINC_DIASTOLIC)).alias("c"),
            number(e["valueQuantity"]["value"]).alias("v"),
        ),
    )


def _typed_extension(e: Column) -> Column:
    t = J.vtype(e["url"])
    return F.struct(
        F.coalesce(J.as_string(e["url"]), F.lit("")).alias("u"),
        J.as_string(e["valueString"]).alias("s"),
        e["valueInteger"].alias("i"),
        J.as_double(e["valueDecimal"]).alias("d"),
        F.coalesce(e["url"].isNotNull() & ~t.isin("STRING", "VOID") & ~_falsy_scalar(e["url"], t), F.lit(False)).alias("bad"),
    )


def _plain_extension(e: Column) -> Column:
    return F.struct(
        F.coalesce(e["url"], F.lit("")).alias("u"),
        e["valueString"].alias("s"),
        e["valueInteger"].alias("i"),
        J.text_as_double(e["valueDecimal"]).alias("d"),
        F.lit(False).alias("bad"),
    )


def extract(df: DataFrame, doc: str = "_doc") -> DataFrame:
    """Add the typed fields of a decoded observation.

    Columns added: ``obs_id``, ``resource_type``, ``statut``, ``sys_raw``,
    ``dia_raw`` (doubles, unrounded), ``prenom``, ``nom``, ``genre``,
    ``groupe_age``, ``age``, ``niveau_stress``, ``imc``, ``poids``,
    ``taille`` (with defaults), ``id_patient``, ``subject_unusable``,
    ``extension_unusable``, ``executant_reference``, ``executant_display``,
    ``effective_text``, ``issued_text``, ``date_time_effective`` and
    ``date_emise`` (ISO-8601 text parsed to UTC instants, NULL when it does not
    parse), ``identite_lue`` (names and age as
    sent, without defaults), ``id_json`` (the id as JSON text, whatever its
    type) and the helper ``_id_falsy``.

    The work is staged in successive projections so that every
    intermediate (lists, chosen subject, extension entries) is computed
    once per row rather than inlined into each field that uses it.
    """
    d, top = F.col(doc), F.col("_top")
    # stage 1: top-level members in one pass; lists are read into typed entries at once
    s1 = df.withColumn("_top", J.fence(F.try_variant_get(d, "$[0]", DOCUMENT))).select(
        "*",
        F.coalesce(top["component"], J.entries(d, "$[0].component", COMPONENT)).alias("_comps"),
        F.coalesce(top["extension"], J.entries(d, "$[0].extension", EXTENSION)).alias("_exts"),
        J.first_field(top["subject"], "$", "reference").alias("_ref"),
        J.first_field(top["performer"], "$", "reference").alias("_perf_ref"),
        J.first_field(top["performer"], "$", "display").alias("_perf_display"),
        top["id"].alias("_id_v"),
        J.as_string(top["resourceType"]).alias("resource_type"),
        J.as_string(top["status"]).alias("statut"),
        J.as_string(top["effectiveDateTime"]).alias("effective_text"),
        J.as_string(top["issued"]).alias("issued_text"),
    )
    # stage 2: pressures and extension entries, types of subject reference and id
    odd_value = F.exists("_comps", lambda e: J.maybe_boolean(e["valueQuantity"]["value"]))
    odd_extension = F.exists("_exts", lambda e: J.maybe_other(e["url"]) | J.maybe_other(e["valueString"]) | J.maybe_boolean(e["valueDecimal"]))
    s2 = s1.select(
        "*",
        F.when(odd_value, _pairs(J.entries(d, "$[0].component", TYPED_COMPONENT), J.as_double)).otherwise(_pairs(F.col("_comps"), J.text_as_double)).alias("_pairs"),
        F.when(odd_extension, F.transform(J.entries(d, "$[0].extension", TYPED_EXTENSION), _typed_extension))
        .otherwise(F.transform("_exts", _plain_extension))
        .alias("_ext"),
        J.vtype(F.col("_ref")).alias("_ref_t"),
        J.as_string(F.col("_perf_ref")).alias("executant_reference"),
        J.as_string(F.col("_perf_display")).alias("executant_display"),
        J.is_falsy(F.col("_id_v")).alias("_id_falsy"),
        J.as_string(F.col("_id_v")).alias("obs_id"),
    )

    def last_pair(code: str) -> Column:
        hits = F.filter("_pairs", lambda p: (p["c"] == F.lit(code)) & p["v"].isNotNull())
        return F.try_element_at(hits, F.lit(-1))["v"]

    # stage 3: systolic and diastolic pressure, and the subject
    s3 = s2.select(
        "*",
        last_pair(LOINC_SYSTOLIC).alias("sys_raw"),
        last_pair(LOINC_DIASTOLIC).alias("dia_raw"),
        F.when(F.col("_ref").isNull(), F.lit(""))
        .when(F.col("_ref_t") == "STRING", last_segment(F.try_variant_get(F.col("_ref"), "$", "string")))
        .alias("id_patient"),
        (F.col("_ref").isNotNull() & (F.col("_ref_t") != "STRING")).alias("subject_unusable"),
    )

    def last_of(suffix: str, part: str) -> Column:
        hits = F.filter("_ext", lambda x: F.endswith(x["u"], F.lit(suffix)) & x[part].isNotNull())
        return F.try_element_at(hits, F.lit(-1))[part]

    ctx = [
        F.exists("_ext", lambda x: x["bad"]).alias("extension_unusable"),
        F.struct(
            last_of("/patient-prenom", "s").alias("prenom"),
            last_of("/patient-nom", "s").alias("nom"),
            last_of("/patient-age", "i").alias("age"),
        ).alias("identite_lue"),
        F.to_json("_id_v").alias("id_json"),
        parse_iso_utc(F.col("effective_text")).alias("date_time_effective"),
        parse_iso_utc(F.col("issued_text")).alias("date_emise"),
    ]
    for name, suffix, default in EXTENSION_STRING_FIELDS:
        ctx.append(F.coalesce(last_of(suffix, "s"), F.lit(default)).alias(name))
    for name, suffix, default in EXTENSION_INT_FIELDS:
        ctx.append(F.coalesce(last_of(suffix, "i"), F.lit(default)).alias(name))
    for name, suffix, default in EXTENSION_DOUBLE_FIELDS:
        ctx.append(F.coalesce(last_of(suffix, "d"), F.lit(default)).alias(name))
    helpers = ["_top", "_comps", "_exts", "_ref", "_ref_t", "_perf_ref", "_perf_display", "_id_v", "_pairs", "_ext"]
    return s3.select("*", *ctx).drop(*helpers)


def _falsy_scalar(v: Column, t: Column) -> Column:
    """False and zero, given the type."""
    return ((t == "BOOLEAN") & (F.try_variant_get(v, "$", "boolean") == F.lit(False))) | (
        J.is_numeric_type(t) & (F.try_variant_get(v, "$", "double") == F.lit(0.0))
    )


def validate(df: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Add ``motif``: the first failing stage or check, NULL when accepted.

    Order: ``decodage``; then ``type_ressource``, ``id_manquant``,
    ``composants_manquants``, ``hors_plage`` (NaN fails), ``ecart_insuffisant``
    (a gap of exactly ``min_gap`` fails); then ``enrichissement`` for
    readings whose subject reference or extension url cannot be used.
    Also adds ``cause`` (``subject`` or ``extension``) for the last case and
    ``raison``, a readable reason with the stage prefix.
    """
    s, d = F.col("sys_raw"), F.col("dia_raw")
    in_range = s.between(cfg.sys_min, cfg.sys_max) & d.between(cfg.dia_min, cfg.dia_max)
    check = (
        F.when(~F.col("decoded"), F.lit("decodage"))
        .when(F.col("resource_type").isNull() | (F.col("resource_type") != "Observation"), F.lit("type_ressource"))
        .when(F.col("_id_falsy"), F.lit("id_manquant"))
        .when(s.isNull() | d.isNull(), F.lit("composants_manquants"))
        .when(~in_range, F.lit("hors_plage"))
        .when(d >= s - F.lit(cfg.min_gap), F.lit("ecart_insuffisant"))
        .when(F.col("subject_unusable") | F.col("extension_unusable"), F.lit("enrichissement"))
    )
    cause = F.when(F.col("subject_unusable"), F.lit("subject")).when(F.col("extension_unusable"), F.lit("extension"))
    pa = F.concat_ws("/", s.cast("string"), d.cast("string"))
    detail = (
        F.when(F.col("motif") == "decodage", F.lit("valeur absente, UTF-8 invalide ou pas un objet JSON unique"))
        .when(F.col("motif") == "type_ressource", F.concat(F.lit("resourceType="), F.coalesce(F.col("resource_type"), F.lit("?"))))
        .when(F.col("motif") == "enrichissement", F.concat(F.lit("champ inutilisable: "), F.col("cause")))
        .when(F.col("motif").isin("hors_plage", "ecart_insuffisant"), F.concat(F.col("motif"), F.lit(" "), pa))
        .otherwise(F.col("motif"))
    )
    stage = (
        F.when(F.col("motif") == "decodage", F.lit(REASON_PREFIX["decodage"]))
        .when(F.col("motif") == "enrichissement", F.lit(REASON_PREFIX["enrichissement"]))
        .otherwise(F.lit(REASON_PREFIX["validation"]))
    )
    return (
        df.withColumn("motif", J.fence(check))
        .withColumn("cause", F.when(F.col("motif") == "enrichissement", cause))
        .withColumn("raison", F.when(F.col("motif").isNotNull(), F.concat(stage, detail)))
    )


def parse_messages(df: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """decode -> extract -> validate over raw broker records."""
    return validate(extract(decode(df)), cfg)


def with_category(df: DataFrame, cfg: Settings = DEFAULT, noise_seed: int | None = None) -> DataFrame:
    """Add stress-adjusted pressures and the category of valid readings.

    Columns: ``impact_stress_systolique``, ``pression_systolique_ajustee``,
    ``pression_diastolique_ajustee``, ``pression_systolique`` and
    ``pression_diastolique`` (raw values truncated toward zero),
    ``categorie``, ``type_anomalie``, ``anomalie_detectee``,
    ``score_risque``, ``niveau_alerte``. Stress noise is off unless a seed
    is given, in which case it is hashed from ``(seed, obs_id, offset)`` so
    replays give the same result.
    """
    noise_s = noise_d = None
    if noise_seed is not None:
        from sphygmo.functions.clinical import hashed_gaussian

        key = F.concat_ws("|", F.col("obs_id"), F.col("offset").cast("string"))
        noise_s = hashed_gaussian(noise_seed, key, 0.1)
        noise_d = hashed_gaussian(noise_seed + 1, key, 0.1)
    s_adj, d_adj, delta = stress_adjusted(F.col("sys_raw"), F.col("dia_raw"), F.col("niveau_stress"), cfg, noise_s, noise_d)
    return (
        df.withColumn("impact_stress_systolique", delta)
        .withColumn("pression_systolique_ajustee", s_adj)
        .withColumn("pression_diastolique_ajustee", d_adj)
        .withColumn("pression_systolique", F.col("sys_raw").cast("int"))
        .withColumn("pression_diastolique", F.col("dia_raw").cast("int"))
        .withColumn("_cat", classify(F.col("pression_systolique_ajustee"), F.col("pression_diastolique_ajustee")))
        .select("*", "_cat.*")
        .drop("_cat")
    )


def with_times(df: DataFrame) -> DataFrame:
    """Add ``horodatage_ingestion``, the delivery timestamp, to the time fields
    that :func:`extract` found."""
    return df.withColumn("horodatage_ingestion", F.col("timestamp"))


def unique_deliveries(df: DataFrame) -> DataFrame:
    """One row per delivery: exact copies of a broker record (same topic,
    partition and offset) collapse. Apply after projecting to the needed
    columns so the shuffle carries narrow rows."""
    return df.dropDuplicates(DELIVERY_KEY)
