"""Navigation status inferred from movement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.operators.summaries import in_leg
from wakeline.sources.workspace import materialize, new_run_dir

# The AIS status "undefined".
UNDEFINED = 15
FASTEST = 5
ANY = -2


def _pace(leg_gap: float) -> F.Column:
    """Speed class of a report: 0 below 0.5 m/s, each further one about twice as wide; -1 on a leg's first report."""
    doubled = F.floor(F.log2(F.lit(1.0) + F.lit(2.0) * F.col("speed")))
    return F.coalesce(F.when(in_leg(leg_gap), F.least(doubled, F.lit(FASTEST))), F.lit(-1)).cast("int")


def likely_status(clean: DataFrame, leg_gap: float) -> DataFrame:
    """Cleaned reports with ``likely_status``, the navigation status that vessels moving like this one report.

    Movement is the speed class of the report and, in tenths, how much of its
    reports the vessel rests. Each other vessel has one vote per class, its
    commonest known status there, so no single one decides for the rest. If no
    other vessel moves like this, those with the same speed class vote, and if there is
    none either, all do. A vessel's own statuses never count for itself.
    NULL only if no other vessel has a known status.
    """
    n = F.col("n")
    moves = clean.groupBy("id", _pace(leg_gap).alias("pace"), "nav_status").agg(F.count(F.lit(1)).alias("n"))
    # At most one row per vessel, speed class and status from here on.
    vessel = Window.partitionBy("id")
    rests = F.sum(F.when(F.col("pace") == 0, n).otherwise(0)).over(vessel) / F.sum(F.when(F.col("pace") >= 0, n)).over(vessel)
    known = F.col("nav_status").isNotNull() & (F.col("nav_status") != UNDEFINED)
    classes = moves.withColumn("rest", F.coalesce(F.round(rests * 10), F.lit(-1)).cast("int")).groupBy("id", "pace", "rest").agg(
        F.max_by("nav_status", F.when(known, F.struct("n", -F.col("nav_status")))).alias("vote"))
    classes = materialize(classes, new_run_dir(clean.sparkSession, "status_votes"))

    def level(number, pace, rest):
        return F.struct(F.lit(number).alias("level"), pace.alias("on_pace"), rest.alias("on_rest"))

    levels = F.array(level(2, F.col("pace"), F.col("rest")), level(1, F.col("pace"), F.lit(ANY)), level(0, F.lit(ANY), F.lit(ANY)))
    key = ["level", "on_pace", "on_rest"]
    asked = classes.select("id", "pace", "vote", F.inline(levels))
    votes = asked.where(F.col("vote").isNotNull())
    # Seven speed classes, twelve shares of rest and the 16 statuses of AIS bound this table to some 1500 rows.
    totals = votes.groupBy(*key, "vote").agg(F.count(F.lit(1)).alias("votes"))
    own = votes.groupBy("id", *key, "vote").agg(F.count(F.lit(1)).alias("own"))
    others = (asked.drop("vote").join(F.broadcast(totals), key).join(own, ["id", *key, "vote"], "left")
              .withColumn("votes", F.col("votes") - F.coalesce("own", F.lit(0))).where("votes > 0"))
    answers = others.groupBy("id", "pace").agg(F.max_by("vote", F.struct("level", "votes", -F.col("vote"))).alias("likely_status"))
    return clean.withColumn("pace", _pace(leg_gap)).join(answers, ["id", "pace"], "left").select(*clean.columns, "likely_status")
