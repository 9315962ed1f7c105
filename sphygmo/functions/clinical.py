"""Clinical rules as column expressions: clamps, stress offset, categories."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from sphygmo.config import ALERT_LEVELS, DEFAULT, Settings

# Blood-pressure categories in rule order, first match wins:
# (category, anomaly type, risk score, alert level).
CATEGORIES = (
    ("HYPOTENSION", "HYPOTENSION", 0.55, "MOYEN"),
    ("CRISE_HYPERTENSIVE", "HYPERTENSION", 0.95, "CRITIQUE"),
    ("HYPERTENSION_STADE_2", "HYPERTENSION", 0.80, "ELEVE"),
    ("HYPERTENSION_STADE_1", "HYPERTENSION", 0.55, "MOYEN"),
    ("ELEVEE", "ELEVEE", 0.25, "BAS"),
    ("NORMALE", "AUCUN", 0.05, "AUCUN"),
)


def clamp(x: Column, lo, hi) -> Column:
    """Limit ``x`` to ``[lo, hi]``; NULL stays NULL (``least``/``greatest``
    alone would turn it into a bound)."""
    return F.when(x.isNotNull(), F.greatest(F.lit(lo), F.least(F.lit(hi), x)))


def stress_base(level: Column, cfg: Settings = DEFAULT) -> Column:
    """Systolic stress offset in mmHg for a reported stress level.

    The level is clamped to 1..10; levels 1 to 10 give
    0, 0, 2, 4, 6, 9, 12, 15, 18, 21.
    """
    lv = clamp(level, cfg.stress_min, cfg.stress_max)
    return (
        F.when(lv <= 2, F.lit(0.0))
        .when(lv <= 5, (lv - 2) * F.lit(2.0))
        .otherwise(F.lit(6.0) + (lv - 5) * F.lit(3.0))
    )


def gap_repair(sys_c: Column, dia_c: Column, cfg: Settings = DEFAULT) -> Column:
    """Diastolic after the pulse-gap guardrail: when it sits within
    ``min_gap`` of the systolic it becomes ``max(dia_min, sys - min_gap)``."""
    return F.when(
        dia_c >= sys_c - F.lit(cfg.min_gap), F.greatest(F.lit(cfg.dia_min), sys_c - F.lit(cfg.min_gap))
    ).otherwise(dia_c)


def stress_adjusted(sys: Column, dia: Column, level: Column, cfg: Settings = DEFAULT, noise_sys=None, noise_dia=None):
    """Adjusted (systolic, diastolic, offset) after stress and guardrails.

    ``noise_sys``/``noise_dia`` are optional multiplicative factors (columns
    around 1.0); by default there is no noise.
    """
    base = stress_base(level, cfg)
    d_sys = base if noise_sys is None else base * noise_sys
    d_dia = base * F.lit(0.5) if noise_dia is None else base * F.lit(0.5) * noise_dia
    s_adj = clamp(sys + d_sys, cfg.sys_min, cfg.sys_max)
    d_adj = clamp(dia + d_dia, cfg.dia_min, cfg.dia_max)
    return s_adj, gap_repair(s_adj, d_adj, cfg), d_sys


def hashed_gaussian(seed: int, key: Column, sigma: float) -> Column:
    """Reproducible N(1, sigma) factor per key (Box-Muller over two hashes)."""
    m = F.lit(float(2**31))
    u1 = (F.pmod(F.xxhash64(F.lit(seed), key, F.lit(1)), F.lit(2**31)) + F.lit(1.0)) / (m + F.lit(1.0))
    u2 = F.pmod(F.xxhash64(F.lit(seed), key, F.lit(2)), F.lit(2**31)) / m
    return F.lit(1.0) + F.lit(sigma) * F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def classify(s: Column, d: Column) -> Column:
    """Category struct of adjusted pressures: categorie, type_anomalie,
    anomalie_detectee, score_risque, niveau_alerte. First rule wins, so
    185/55 is HYPOTENSION."""
    conds = (
        (s < 90) | (d < 60),
        (s >= 180) | (d >= 120),
        (s >= 140) | (d >= 90),
        ((s >= 130) & (s < 140)) | ((d >= 80) & (d < 90)),
        (s >= 120) & (s < 130) & (d < 80),
    )

    def pack(row):
        cat, typ, risk, level = row
        return F.struct(
            F.lit(cat).alias("categorie"),
            F.lit(typ).alias("type_anomalie"),
            F.lit(cat != "NORMALE").alias("anomalie_detectee"),
            F.lit(risk).alias("score_risque"),
            F.lit(level).alias("niveau_alerte"),
        )

    expr = F.when(conds[0], pack(CATEGORIES[0]))
    for cond, row in zip(conds[1:], CATEGORIES[1:5]):
        expr = expr.when(cond, pack(row))
    return F.when(s.isNotNull() & d.isNotNull(), expr.otherwise(pack(CATEGORIES[5])))


def is_alert_level(level: Column) -> Column:
    return level.isin(*ALERT_LEVELS)


def age_group(age: Column) -> Column:
    """jeune under 18, adulte under 65, senior from 65; NULL for NULL."""
    return F.when(age < 18, "jeune").when(age < 65, "adulte").when(age.isNotNull(), "senior")


def circadian_offset(hour_fraction: Column, group: Column):
    """Expected time-of-day shift (systolic, diastolic) in mmHg.

    ``A * sin(2 pi (h - 4) / 24)`` with amplitudes 4/2 for ``jeune`` and 6/3
    otherwise.
    """
    wave = F.sin(F.lit(2 * math.pi) * (hour_fraction - F.lit(4.0)) / F.lit(24.0))
    young = group == F.lit("jeune")
    a_sys = F.when(young, F.lit(4.0)).otherwise(F.lit(6.0))
    a_dia = F.when(young, F.lit(2.0)).otherwise(F.lit(3.0))
    return a_sys * wave, a_dia * wave


def is_extreme(sys: Column, dia: Column, cfg: Settings = DEFAULT) -> Column:
    """Crisis-level reading: systolic >= 180 or diastolic >= 120."""
    return (sys >= cfg.extreme_sys) | (dia >= cfg.extreme_dia)
