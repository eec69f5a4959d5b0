"""Where vessels will be: their course and speed, corrected by how others went on from the same waters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Seconds over which course and speed are measured.
PAST_S = 120
# Slower vessels (m/s) have no course to go on with and are expected to stay.
RESTING = 0.5
# Side of the squares that share what was learned, in metres, and course sectors in a full circle.
WATERS_M = 5000.0
SECTORS = 16
# The mean over all waters counts as much as this many observations in each.
PRIOR = 100.0


def moments(positions: DataFrame, ahead_s: int) -> DataFrame:
    """Positions with velocity ``vx, vy`` and the way ``dx, dy`` made in the next ``ahead_s`` seconds, NULL where a leg doesn't reach that far.

    ``positions`` are at even times within each leg. Each is sent to the times
    at which it is the present, the past and the future, so a vessel's rows are
    spread over tasks by time.
    """
    roles = {"now": 0, "past": PAST_S, "later": -ahead_s}
    sent = positions.select("id", "leg_seq", F.struct("x", "y").alias("p"), F.inline(F.array(*[
        F.struct((F.col("t") + F.lit(shift)).alias("t"), F.lit(role).alias("role")) for role, shift in roles.items()])))
    met = sent.groupBy("id", "leg_seq", "t").agg(*[F.max(F.when(F.col("role") == role, F.col("p"))).alias(role) for role in roles])
    return met.where(F.col("now").isNotNull()).select(
        "id", "leg_seq", "t", "now.x", "now.y",
        *[((F.col(f"now.{c}") - F.col(f"past.{c}")) / PAST_S).alias(f"v{c}") for c in "xy"],
        *[(F.col(f"later.{c}") - F.col(f"now.{c}")).alias(f"d{c}") for c in "xy"])


def _speed() -> F.Column:
    return F.sqrt(F.col("vx") * F.col("vx") + F.col("vy") * F.col("vy"))


def _with_waters(rows: DataFrame) -> DataFrame:
    """Rows with ``waters``: their square of the sea and course sector."""
    sector = F.floor((F.atan2("vy", "vx") + F.lit(math.pi)) * F.lit(SECTORS / (2 * math.pi))) % SECTORS
    return rows.withColumn("waters", F.struct(
        F.floor(F.col("x") / F.lit(WATERS_M)).alias("cx"), F.floor(F.col("y") / F.lit(WATERS_M)).alias("cy"), sector.alias("sector")))


def learn(seen: DataFrame, ahead_s: int) -> DataFrame:
    """How vessels went on, per ``waters`` and, where that is NULL, over all of them.

    Medians over ``n`` observations of the way made ``along`` and ``across``
    the course, and of how far it ended from where unchanged course and speed lead
    (``missed``), all as shares of the way to there. Medians, because
    a few vessels stop or turn back.
    """
    under_way = _with_waters(seen.where((_speed() >= F.lit(RESTING)) & F.col("dx").isNotNull()))
    way = (F.col("vx") ** 2 + F.col("vy") ** 2) * F.lit(float(ahead_s))
    along = (F.col("dx") * F.col("vx") + F.col("dy") * F.col("vy")) / way
    across = (F.col("dy") * F.col("vx") - F.col("dx") * F.col("vy")) / way
    shares = {"along": along, "across": across, "missed": F.hypot(along - F.lit(1.0), across)}
    return under_way.rollup("waters").agg(
        F.count(F.lit(1)).alias("n"), *[F.percentile_approx(share, 0.5, 1000).alias(c) for c, share in shares.items()])


def predict(latest: DataFrame, learned: DataFrame, ahead_s: int) -> DataFrame:
    """``latest`` (with ``x, y, vx, vy``) and where each will be after ``ahead_s`` seconds: ``to_x, to_y``.

    Half of the vessels in these waters ended within ``spread_m`` of where their
    course and speed led. Vessels at rest, or without a known course, are
    expected to stay where they are; their spread is NULL.
    """
    overall = learned.where(F.col("waters").isNull() & (F.col("n") > 0)).first()
    # Without anything learned, course and speed stay as they are.
    usual = {c: overall[c] if overall else unknown for c, unknown in {"along": 1.0, "across": 0.0, "missed": None}.items()}
    n = F.coalesce("n", F.lit(0))

    def share(c):
        return (n * F.coalesce(F.col(c), F.lit(0.0)) + F.lit(PRIOR) * F.lit(usual[c]).cast("double")) / (n + F.lit(PRIOR))

    joined = _with_waters(latest).join(learned, "waters", "left").withColumns({f"_{c}": share(c) for c in usual})
    goes = F.coalesce(_speed() >= F.lit(RESTING), F.lit(False))
    ahead = F.lit(float(ahead_s))
    to_x = F.col("x") + (F.col("vx") * F.col("_along") - F.col("vy") * F.col("_across")) * ahead
    to_y = F.col("y") + (F.col("vy") * F.col("_along") + F.col("vx") * F.col("_across")) * ahead
    return joined.select(*latest.columns, F.when(goes, to_x).otherwise(F.col("x")).alias("to_x"), F.when(goes, to_y).otherwise(F.col("y")).alias("to_y"),
                         F.when(goes, F.col("_missed") * _speed() * ahead).alias("spread_m"))


def latest_positions(clean: DataFrame, seen: DataFrame) -> DataFrame:
    """Each vessel's last cleaned report, with its velocity at the last even time of the same leg, if it has one."""
    last = clean.groupBy("id").agg(F.max_by(F.struct("leg_seq", "t", "x", "y"), "t").alias("r")).select("id", "r.*")
    course = seen.groupBy("id").agg(F.max_by(F.struct("leg_seq", "vx", "vy"), "t").alias("r")).select("id", "r.*")
    return last.join(course, ["id", "leg_seq"], "left").drop("leg_seq")
