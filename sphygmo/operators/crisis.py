"""Sustained hypertensive crisis detection.

The detector is a per-patient state machine: three consecutive extreme
readings (systolic >= 180 or diastolic >= 120) open a crisis that is held
for a fixed time; the first reading at or after the hold ends it and is not
counted. Each episode's end decides where counting restarts, so no window
function expresses it.

A batch follows links instead of replaying readings:

1. a reading that completes a run of extreme ones *could* open a crisis;
2. each of these links to the one that opens the next crisis if it opens one
   itself: the first whose run begins after the reading that ends its hold;
3. those that no earlier crisis can reach do open one, and so does every
   reading that their links lead to. Links double their length in each round,
   so even a patient in one crisis after another needs few rounds;
4. every reading's state follows from the last crisis opened before it.

Windows run over chunks of a patient's time, as in
:mod:`sphygmo.operators.sequence`, so no task holds a whole patient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sphygmo.config import DEFAULT, Settings
from sphygmo.operators.sequence import CHUNK, with_previous
from sphygmo.session import cut_lineage

MICROS = 1_000_000


def step(state, t_us: int, extreme: bool, hold_us: int, needed: int):
    """One reading through the machine.

    ``state`` is ``[in_crisis, counter, start_us, hold_us]``. Returns
    ``(new_state, flag, started, ended, episode_start_us)``.
    """
    crise, compteur, debut, duree = state
    if crise:
        if t_us - debut >= duree:
            return [False, 0, None, None], False, False, True, debut
        return state, True, False, False, debut
    if extreme:
        compteur += 1
        if compteur >= needed:
            return [True, needed, t_us, hold_us], True, True, False, t_us
        return [False, compteur, None, None], False, False, False, None
    return [False, 0, None, None], False, False, False, None


def prepare(readings: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Distinct readings with patient, time and pressures present, as
    ``reading_id, id_patient, t_us, extreme``."""
    c = F.col
    usable = readings.where(
        c("id_patient").isNotNull() & c("mesure_le").isNotNull() & c("systolique").isNotNull() & c("diastolique").isNotNull()
    )
    return usable.dropDuplicates(["reading_id"]).select(
        "reading_id",
        "id_patient",
        F.unix_micros("mesure_le").alias("t_us"),
        ((c("systolique") >= cfg.extreme_sys) | (c("diastolique") >= cfg.extreme_dia)).alias("extreme"),
    )


def start_states(saved: DataFrame) -> DataFrame:
    """Saved states (see :func:`latest_live_states`) in the detector's own units."""
    return saved.select(
        "id_patient",
        F.col("en_crise").alias("crise"),
        F.col("compteur_mesures_anormales").cast("int").alias("compteur"),
        F.round(F.col("ts_debut_crise") * F.lit(MICROS)).cast("long").alias("debut_us"),
        F.round(F.col("duree_crise_secondes") * F.lit(MICROS)).cast("long").alias("duree_us"),
    )


def _chunk(time: Column, cfg: Settings) -> Column:
    return F.floor(time / F.lit(cfg.crisis_chunk_seconds * MICROS)).cast("long").alias(CHUNK)


def _links(possible: DataFrame, hold_us: int, cfg: Settings) -> DataFrame:
    """For readings that could open a crisis: ``reading_id``, ``next`` (the one
    that opens the following crisis) and ``sure`` (no earlier crisis reaches it).

    ``free_us`` is the time of the reading before the run: a crisis that ended
    by then leaves the whole run to be counted.
    """
    c = F.col
    chunked = possible.select("*", _chunk(c("t_us"), cfg))
    before = with_previous(chunked, "id_patient", ["t_us", "reading_id"], "t_us", 1, "_before")
    last = F.try_element_at("_before", F.lit(1))
    sure = before.select("reading_id", (last.isNull() | F.coalesce(c("free_us") >= last + hold_us, F.lit(False))).alias("sure"))

    # Ends of holds and free times in one order, latest first: the last free time passed is the next one.
    target = F.struct("t_us", "reading_id")
    free = possible.where("free_us is not null").select("id_patient", c("free_us").alias("at"), target.alias("target"), F.lit(None).cast("long").alias("reading_id"))
    ends = possible.select("id_patient", (c("t_us") + hold_us).alias("at"), F.lit(None).cast(free.schema["target"].dataType).alias("target"), "reading_id")
    points = free.unionByName(ends).select("*", _chunk(c("at"), cfg))
    latest_first = Window.partitionBy("id_patient", CHUNK).orderBy(c("at").desc(), c("reading_id").asc_nulls_first())
    later_chunks = Window.partitionBy("id_patient").orderBy(c(CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    within = points.withColumn("target", F.min("target").over(latest_first.rowsBetween(Window.unboundedPreceding, 0)))
    beyond = points.groupBy("id_patient", CHUNK).agg(F.min("target").alias("first")).withColumn("first", F.min("first").over(later_chunks))
    following = within.where("reading_id is not null").join(beyond, ["id_patient", CHUNK])
    return following.select("reading_id", F.coalesce("target", "first")["reading_id"].alias("next")).join(sure, "reading_id")


def _reached(links: DataFrame) -> DataFrame:
    """``reading_id`` of all readings that links lead to from a sure one, and the sure ones."""
    links = cut_lineage(links)
    reached = links.where("sure").select("reading_id")
    jumps = links.where("next is not null").select("reading_id", "next")
    while True:
        ahead = jumps.join(reached, "reading_id").select(F.col("next").alias("reading_id")).distinct()
        new = cut_lineage(ahead.join(reached, "reading_id", "left_anti"))
        if new.isEmpty():
            return reached
        reached = cut_lineage(reached.unionByName(new))
        onward = jumps.select(F.col("reading_id").alias("next"), F.col("next").alias("after"))
        jumps = cut_lineage(jumps.join(onward, "next").select("reading_id", F.col("after").alias("next")))


def detect(
    readings: DataFrame,
    cfg: Settings = DEFAULT,
    hold_seconds: float | None = None,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Run the detector over prepared readings (see :func:`prepare`).

    ``initial`` optionally gives per-patient start states with columns
    ``id_patient, en_crise, compteur_mesures_anormales, ts_debut_crise``
    (epoch seconds) and ``duree_crise_secondes``. Returns one row per reading
    with ``compteur``, ``en_crise``, ``demarre`` (a crisis starts here),
    ``termine`` (a crisis ends here), ``change`` (the detector's state differs
    from the one before), the episode start ``debut_us`` and, during a crisis,
    its hold ``duree_us``. The hold must be longer than zero.
    """
    c = F.col
    hold_us = int(round((cfg.crisis_hold_seconds if hold_seconds is None else hold_seconds) * MICROS))
    if hold_us <= 0:
        raise ValueError("a crisis must be held for longer than zero seconds")
    needed = cfg.crisis_readings

    # Earlier readings of the patient, the latest last; a saved count stands for as many extreme ones.
    seen = F.struct("t_us", "extreme")
    rows = readings.select("reading_id", "id_patient", "t_us", "extreme", seen.alias("seen"), _chunk(c("t_us"), cfg)).repartition("id_patient", CHUNK)
    rows = with_previous(rows, "id_patient", ["t_us", "reading_id"], "seen", needed, "before").drop("seen")
    if initial is None:
        rows = rows.select("*", *(F.lit(None).cast("long").alias(n) for n in ("saved_start", "saved_hold", "saved_count")))
    else:
        open_crisis = c("crise") & c("debut_us").isNotNull()
        saved = start_states(initial).select(
            "id_patient",
            F.when(open_crisis, c("debut_us")).alias("saved_start"),
            F.when(open_crisis, c("duree_us")).alias("saved_hold"),
            c("compteur").cast("long").alias("saved_count"),
        )
        counted = F.when(c("saved_start").isNull(), F.least(F.coalesce("saved_count", F.lit(0)), F.lit(needed - 1))).otherwise(0)
        extreme = F.struct(F.lit(None).cast("long").alias("t_us"), F.lit(True).alias("extreme"))
        earlier = F.concat(F.array_repeat(extreme, counted.cast("int")), "before")
        rows = rows.join(saved, "id_patient", "left").withColumn("before", F.when(F.size("before") < needed, earlier).otherwise(c("before")))
        rows = rows.withColumn("before", F.slice("before", F.greatest(F.size("before") - needed + 1, F.lit(1)), needed))

    def ago(n: int) -> Column:
        return F.try_element_at("before", F.lit(-n))

    run = c("extreme")
    for n in range(1, needed):
        run = run & F.coalesce(ago(n)["extreme"], F.lit(False))
    possible = rows.where(run).select("id_patient", "reading_id", "t_us", ago(needed)["t_us"].alias("free_us"), (c("saved_start") + c("saved_hold")).alias("_until"))
    possible = cut_lineage(possible.where("_until is null or free_us >= _until").drop("_until"))
    opened = _reached(_links(possible, hold_us, cfg)).withColumn("demarre", F.lit(True))

    # The last crisis opened up to each reading, also in an earlier chunk or before the first reading.
    rows = rows.join(opened, "reading_id", "left").withColumn("demarre", c("demarre").isNotNull())
    start = F.when(c("demarre"), c("t_us"))
    so_far = Window.partitionBy("id_patient", CHUNK).orderBy("t_us", "reading_id").rowsBetween(Window.unboundedPreceding, 0)
    earlier_chunks = Window.partitionBy("id_patient").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    starts = possible.join(opened, "reading_id").select("id_patient", "t_us", _chunk(c("t_us"), cfg))
    chunks = readings.select("id_patient", _chunk(c("t_us"), cfg), F.lit(None).cast("long").alias("t_us")).distinct().unionByName(starts)
    carried = chunks.groupBy("id_patient", CHUNK).agg(F.max("t_us").alias("carried")).withColumn("carried", F.max("carried").over(earlier_chunks))
    rows = rows.withColumn("own", F.max(start).over(so_far)).join(carried, ["id_patient", CHUNK], "left")
    rows = rows.withColumn("opened", F.coalesce("own", "carried"))
    rows = rows.withColumn("held", F.when(c("opened").isNull(), c("saved_hold")).otherwise(F.lit(hold_us)))
    rows = rows.withColumn("start", F.coalesce("opened", "saved_start")).withColumn("end", c("start") + c("held"))

    inside = F.coalesce(c("t_us") < c("end"), F.lit(False))
    ends_here = F.coalesce(c("t_us") >= c("end"), F.lit(False)) & F.coalesce(ago(1)["t_us"] < c("end"), F.lit(True))

    def counts(n: int) -> Column:
        """Whether the reading ``n`` before this one was counted: extreme, and after the one that ended the last crisis."""
        return F.coalesce(ago(n)["extreme"], F.lit(False)) & (c("end").isNull() | F.coalesce(ago(n + 1)["t_us"] >= c("end"), F.lit(False)))

    count, unbroken = F.lit(1), F.lit(True)
    for n in range(1, needed - 1):
        unbroken = unbroken & counts(n)
        count = count + unbroken.cast("int")
    in_crisis = F.when(c("opened").isNull(), c("saved_count")).otherwise(needed)
    rows = rows.withColumn("en_crise", inside).withColumn("termine", ends_here)
    idle = ~c("en_crise") & ~c("termine")
    return rows.select(
        "reading_id",
        "id_patient",
        "t_us",
        F.when(c("en_crise"), in_crisis).when(idle & c("extreme"), count).otherwise(0).cast("int").alias("compteur"),
        "en_crise",
        "demarre",
        "termine",
        (c("demarre") | c("termine") | (idle & (c("extreme") | counts(1)))).alias("change"),
        F.when(c("en_crise") | c("termine"), c("start")).alias("debut_us"),
        F.when(c("en_crise"), c("held")).alias("duree_us"),
    )


def episodes(detected: DataFrame) -> DataFrame:
    """One row per crisis start: trigger reading, start, end (the reading
    that ended it, NULL while open), length and flagged readings."""
    c = F.col
    ep = detected.where(c("debut_us").isNotNull())
    return ep.groupBy("id_patient", "debut_us").agg(
        F.max(F.when(c("demarre"), c("reading_id"))).alias("reading_id_declencheur"),
        F.max(F.when(c("termine"), c("t_us"))).alias("_fin_us"),
        F.count_if(c("en_crise")).alias("lectures_en_crise"),
    ).where(c("reading_id_declencheur").isNotNull()).select(
        "reading_id_declencheur",
        "id_patient",
        F.timestamp_micros("debut_us").alias("debut"),
        F.timestamp_micros("_fin_us").alias("fin"),
        ((c("_fin_us") - c("debut_us")) / F.lit(float(MICROS))).alias("duree_secondes"),
        "lectures_en_crise",
    )


def state_saves(detected: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """The detector's state after every reading that changed it, in the layout
    that :func:`latest_live_states` reads, with the time each save expires."""
    c = F.col
    return detected.where("change").select(
        "reading_id",
        "id_patient",
        "en_crise",
        c("compteur").alias("compteur_mesures_anormales"),
        F.when(c("en_crise"), c("debut_us") / F.lit(float(MICROS))).alias("ts_debut_crise"),
        F.coalesce(c("duree_us") / F.lit(float(MICROS)), F.lit(cfg.crisis_hold_seconds)).alias("duree_crise_secondes"),
        F.timestamp_micros("t_us").alias("sauvegarde_le"),
        F.timestamp_micros(c("t_us") + F.lit(int(cfg.state_ttl_seconds * MICROS))).alias("expire_le"),
    )


def latest_live_states(saves: DataFrame, as_of=None, ttl_seconds: float = DEFAULT.state_ttl_seconds) -> DataFrame:
    """Each patient's latest save among those within the lifetime before
    ``as_of`` (default: the latest save time). Ties on time prefer an open
    crisis, then the larger counter, start and hold."""
    c = F.col
    if as_of is None:
        as_of = saves.agg(F.max("sauvegarde_le")).first()[0]
    ttl_us = int(ttl_seconds * MICROS)
    bound = F.lit(as_of).cast("timestamp")
    live = saves.where(
        (c("sauvegarde_le") <= bound) & (F.unix_micros("sauvegarde_le") > F.unix_micros(bound) - F.lit(ttl_us))
    )
    rank = F.struct(
        c("sauvegarde_le"),
        c("en_crise"),
        c("compteur_mesures_anormales"),
        F.coalesce(c("ts_debut_crise").isNotNull(), F.lit(False)),
        F.coalesce(c("ts_debut_crise"), F.lit(float("-inf"))),
        c("duree_crise_secondes"),
    )
    payload = F.struct("en_crise", "compteur_mesures_anormales", "ts_debut_crise", "duree_crise_secondes", "sauvegarde_le")
    return live.groupBy("id_patient").agg(F.max_by(payload, rank).alias("_s")).select("id_patient", "_s.*")
