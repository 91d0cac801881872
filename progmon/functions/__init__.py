"""Column expressions shared by the operators: rounding, capping, weeks, bands, text."""

from progmon.functions.exprs import (
    band_index,
    cap_at,
    exact_mean_tenths,
    num_text,
    pct_of_known,
    r0,
    r1,
    r2,
    rround,
    week_start,
)

__all__ = [
    "band_index", "cap_at", "exact_mean_tenths", "num_text", "pct_of_known",
    "r0", "r1", "r2", "rround", "week_start",
]
