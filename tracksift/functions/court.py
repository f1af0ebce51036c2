"""Column expressions for court geometry and unit conversion.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.  Coordinates are feet on a 94 x 50 ft court.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEET_TO_METRES = 0.3048
FRAME_SECONDS = 1.0 / 25.0
COURT_LENGTH = 94.0
COURT_WIDTH = 50.0
# Centres of the two hoops, in feet.
HOOPS = ((5.0, 25.0), (89.0, 25.0))
QUARTER_SECONDS = 720.0


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def planar_distance(x1: Column | str, y1: Column | str, x2: Column | str, y2: Column | str) -> Column:
    dx = _c(x1) - _c(x2)
    dy = _c(y1) - _c(y2)
    return F.sqrt(dx * dx + dy * dy)


def landmark_distance(x: Column | str, y: Column | str, point: tuple[float, float]) -> Column:
    """Planar distance from (x, y) to a fixed court point."""
    return planar_distance(x, y, F.lit(float(point[0])), F.lit(float(point[1])))


def feet_to_metres(col: Column | str) -> Column:
    return _c(col) * F.lit(FEET_TO_METRES)


def speed(step: Column | str, fps: float = 1.0 / FRAME_SECONDS) -> Column:
    """Metres per second from a step in feet taken over one frame:
    step x 0.3048 x frames per second."""
    return _c(step) * F.lit(FEET_TO_METRES) * F.lit(fps)


def per_period(total: Column | str, seconds: Column | str, period: float = QUARTER_SECONDS) -> Column:
    """``total`` scaled to ``period`` seconds of playing time, rounded half up to a
    bigint.  Zero (or NULL) seconds give NULL rather than an error or infinity."""
    scaled = F.try_divide(_c(total) * F.lit(float(period)), _c(seconds))
    return F.round(scaled).cast("long")


def fold_half_court(x: Column | str, y: Column | str,
                    length: float = COURT_LENGTH, width: float = COURT_WIDTH) -> tuple[Column, Column]:
    """Point reflection through centre court for x >= length / 2 (inclusive).
    Both coordinates test the original x."""
    flip = _c(x) >= F.lit(length / 2.0)
    fx = F.when(flip, F.lit(length) - _c(x)).otherwise(_c(x))
    fy = F.when(flip, F.lit(width) - _c(y)).otherwise(_c(y))
    return fx, fy


def grid_bin(col: Column | str, size: float = 1.0) -> Column:
    """Snap to the nearest multiple of ``size``, half away from zero, as a double."""
    if size == 1.0:
        return F.round(_c(col)).cast("double")
    return (F.round(_c(col) / F.lit(size)) * F.lit(size)).cast("double")


def near_hoop(x: Column | str, y: Column | str, radius: float = 2.0) -> Column:
    """True when (x, y) lies within ``radius`` feet (inclusive) of either hoop."""
    d1 = landmark_distance(x, y, HOOPS[0])
    d2 = landmark_distance(x, y, HOOPS[1])
    return F.least(d1, d2) <= F.lit(radius)
