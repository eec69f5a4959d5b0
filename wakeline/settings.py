"""Cleaning settings: one frozen value object instead of a configuration file."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Metres per second in one knot.
KNOT_MS = 1852.0 / 3600.0


@dataclass(frozen=True)
class CleaningSettings:
    """Parameters of one cleaning run.

    ``min_rows``: keep vessels with more than this many rows.
    ``max_rows``: piece length for :func:`wakeline.operators.legs.split_long_legs`.
    ``max_speed`` / ``min_speed``: speed limits, projected metres per second
    unless ``speed_unit`` is ``"knots"``.
    ``leg_gap``: seconds; a larger gap between reports starts a new leg and a
    step across it is never an outlier.
    ``metric``: ``"planar"`` (distance in projected metres) or ``"haversine"``
    (great-circle metres from degrees).
    ``project``: when false the coordinate columns are taken as metres.
    ``fix_values``: non-zero selects the repair run in :mod:`wakeline.plans.job`.
    """

    id_column: str = "shipid"
    lon_column: str = "lon"
    lat_column: str = "lat"
    time_column: str = "t"
    min_rows: int = 20
    max_rows: int = 1000
    max_speed: float = 25.0
    min_speed: float = -0.5
    leg_gap: float = 1800.0
    convert_to_utm: bool = True
    fix_values: int = 0
    metric: str = "planar"
    speed_unit: str = "ms"
    project: bool = True

    @property
    def max_speed_ms(self) -> float:
        return self.max_speed * (KNOT_MS if self.speed_unit == "knots" else 1.0)

    @property
    def min_speed_ms(self) -> float:
        return self.min_speed * (KNOT_MS if self.speed_unit == "knots" else 1.0)

    def with_(self, **changes) -> "CleaningSettings":
        return replace(self, **changes)

    @classmethod
    def from_row(cls, row) -> "CleaningSettings":
        """Build settings from one row of a cleaning-settings table."""
        d = row.asDict() if hasattr(row, "asDict") else dict(row)
        return cls(
            id_column=d["id_column"],
            lon_column=d["lon_column"],
            lat_column=d["lat_column"],
            time_column=d["time_column"],
            min_rows=int(d["min_rows"]),
            max_rows=int(d["max_rows"]),
            max_speed=float(d["max_speed"]),
            min_speed=float(d["min_speed"]),
            leg_gap=float(d["leg_gap"]),
            convert_to_utm=bool(d["convert_to_utm"]),
            fix_values=int(d["fix_values"]),
        )


SHIPPED = CleaningSettings()
