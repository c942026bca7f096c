"""Air Quality Index breakpoint scales compiled into native column expressions.

A scale is an ordered list of bands.  The first band whose test holds
scores the value: a linear band gives
``((i_hi - i_lo) / (c_hi - c_lo)) * (x - c_lo) + i_lo`` in doubles, in that
order; a constant band gives its constant.  The index is then truncated
toward zero.  NaN scores 0 and null scores null.  Scores are clamped to the
int range so that an extreme reading can never fail an ANSI cast.

The compiled expression is a ``CASE WHEN`` chain, evaluated in generated
code with no Python in the loop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -2147483648
INT_MAX = 2147483647


@dataclass(frozen=True)
class Band:
    """One breakpoint band.

    ``upper``: the band takes ``x <= upper``; ``None`` takes every remaining x.
    ``line``: ``(c_lo, c_hi, i_lo, i_hi)`` for a linear band.
    ``constant``: the index of a constant band.
    """

    upper: float | None
    line: tuple[float, float, float, float] | None = None
    constant: float | None = None


def _line(c_lo, c_hi, i_lo, i_hi):
    return (float(c_lo), float(c_hi), float(i_lo), float(i_hi))


# Default scales: (test x <= upper, c_lo, c_hi, i_lo, i_hi), first match wins.
# NO2 in ppb; above 1649 the index is the constant 1650.
NO2_SCALE = (
    Band(53, _line(0, 53, 0, 50)),
    Band(100, _line(54, 100, 51, 100)),
    Band(360, _line(101, 360, 101, 150)),
    Band(649, _line(361, 649, 151, 200)),
    Band(1249, _line(650, 1249, 201, 300)),
    Band(1649, _line(1250, 1649, 301, 400)),
    Band(None, constant=1650),
)

# CO in ppm.  As deployed, the two top bands have swapped index ranges
# (15.5-30.4 scores 301-400, above 40.4 scores 201-300) and readings in
# (30.4, 40.4] score 0: very high CO reads as clean air.  See
# CO_SCALE_CORRECTED.
CO_SCALE = (
    Band(4.4, _line(0, 4.4, 0, 50)),
    Band(9.4, _line(4.5, 9.4, 51, 100)),
    Band(12.4, _line(9.5, 12.4, 101, 150)),
    Band(15.4, _line(12.5, 15.4, 151, 200)),
    Band(30.4, _line(15.5, 30.4, 301, 400)),
    Band(40.4, constant=0),
    Band(None, _line(30.5, 40.4, 201, 300)),
)

# CO with the top bands in order: 15.5-30.4 scores 201-300 and every value
# above 30.4 follows the 30.5-40.4 -> 301-400 line, uncapped.
CO_SCALE_CORRECTED = (
    Band(4.4, _line(0, 4.4, 0, 50)),
    Band(9.4, _line(4.5, 9.4, 51, 100)),
    Band(12.4, _line(9.5, 12.4, 101, 150)),
    Band(15.4, _line(12.5, 15.4, 151, 200)),
    Band(30.4, _line(15.5, 30.4, 201, 300)),
    Band(None, _line(30.5, 40.4, 301, 400)),
)

# O3 in ppm; above 0.105 the 0.106-0.2 line continues uncapped.
O3_SCALE = (
    Band(0.054, _line(0, 0.054, 0, 50)),
    Band(0.070, _line(0.055, 0.070, 51, 100)),
    Band(0.085, _line(0.071, 0.085, 101, 150)),
    Band(0.105, _line(0.086, 0.105, 151, 200)),
    Band(None, _line(0.106, 0.2, 201, 300)),
)

# SO2 in ppb; above 804 the index is the constant 810.
SO2_SCALE = (
    Band(35, _line(0, 35, 0, 50)),
    Band(75, _line(36, 75, 51, 100)),
    Band(185, _line(76, 185, 101, 150)),
    Band(304, _line(186, 304, 151, 200)),
    Band(604, _line(305, 604, 201, 300)),
    Band(804, _line(605, 804, 301, 400)),
    Band(None, constant=810),
)

DEFAULT_SCALES = {"NO2": NO2_SCALE, "CO": CO_SCALE, "O3": O3_SCALE, "SO2": SO2_SCALE}
CORRECTED_SCALES = {**DEFAULT_SCALES, "CO": CO_SCALE_CORRECTED}

# AQI categories: index strictly inside (low, high) -> category; the
# bounds themselves and everything at or below 0 have no category.
CATEGORY_BOUNDS = ((0, 50, 1), (51, 100, 2), (101, 150, 3), (151, 200, 4), (201, 250, 5))
TOP_CATEGORY = (251, 6)


def _band_value(x: Column, band: Band) -> Column:
    if band.line is None:
        return F.lit(float(band.constant))
    c_lo, c_hi, i_lo, i_hi = band.line
    slope = (i_hi - i_lo) / (c_hi - c_lo)
    return F.lit(slope) * (x - F.lit(c_lo)) + F.lit(i_lo)


def _truncate_to_int(value: Column) -> Column:
    """Truncate toward zero within the int range; null stays null (greatest/least skip nulls)."""
    clamped = F.least(F.greatest(value, F.lit(float(INT_MIN))), F.lit(float(INT_MAX)))
    return F.when(value.isNotNull(), clamped.cast("int"))


def subindex(value: Column, scale=NO2_SCALE) -> Column:
    """AQI sub-index (int) of a concentration under ``scale``.

    ``value`` is widened to double before any comparison, so a float32
    reading is scored exactly as stored.
    """
    x = value.cast("double")
    chain = F.when(F.isnan(x), F.lit(0.0))
    for band in scale:
        if band.upper is None:
            chain = chain.otherwise(_band_value(x, band))
            break
        chain = chain.when(x <= F.lit(float(band.upper)), _band_value(x, band))
    return F.when(x.isNotNull(), _truncate_to_int(chain))


def subindex_by_name(value: Column, pollutant: Column, scales=None) -> Column:
    """Score ``value`` with the scale named by ``pollutant`` (exact name); other names give null."""
    scales = DEFAULT_SCALES if scales is None else scales
    expr = None
    for name, scale in scales.items():
        score = subindex(value, scale)
        expr = F.when(pollutant == F.lit(name), score) if expr is None else expr.when(pollutant == F.lit(name), score)
    return expr


def overall_index(*subindices: Column) -> Column:
    """The largest sub-index, null counted as 0, as int."""
    return F.greatest(*[F.coalesce(c.cast("double"), F.lit(0.0)) for c in subindices]).cast("int")


def category(aqi: Column) -> Column:
    """AQI category 1-6 from open intervals; gaps, bounds and values <= 0 give null."""
    expr = None
    for low, high, cat in CATEGORY_BOUNDS:
        cond = (aqi > F.lit(low)) & (aqi < F.lit(high))
        expr = F.when(cond, F.lit(cat)) if expr is None else expr.when(cond, F.lit(cat))
    low, cat = TOP_CATEGORY
    return expr.when(aqi > F.lit(low), F.lit(cat)).cast("int")
