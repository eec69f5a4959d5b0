"""Traffic per departure port, although crews spell the ports differently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.folding import fold_name
from wakeline.operators.summaries import in_leg


def port_traffic(clean: DataFrame, leg_gap: float, port: str = "departure_port") -> DataFrame:
    """Legs, vessels and distance within legs per folded port name.

    A leg belongs to the name that most of its rows carry, the first in code
    point order on ties, and to NULL only if none of its rows has a name. Rows
    are counted per leg and name first, so that what is compared is small.
    """
    sailed = F.coalesce(F.sum(F.when(in_leg(leg_gap), F.col("dist_m"))), F.lit(0.0))
    names = clean.groupBy("id", "leg_seq", fold_name(port).alias("port")).agg(F.count(F.lit(1)).alias("_n"), sailed.alias("_m"))
    most = F.min_by("port", F.when(F.col("port").isNotNull(), F.struct(-F.col("_n"), F.col("port"))))
    legs = names.groupBy("id", "leg_seq").agg(most.alias("port"), F.sum("_m").alias("_m"))
    return legs.groupBy("port").agg(F.count(F.lit(1)).alias("n_legs"), F.count_distinct("id").alias("n_vessels"),
                                    F.sum("_m").alias("distance_m"))
