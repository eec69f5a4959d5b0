"""Load-time normalisation: role binding, time, NaN handling and projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import geo
from wakeline.functions.timeparse import normalise_time
from wakeline.settings import CleaningSettings
from wakeline.sources.tables import bind_roles


def normalise(df: DataFrame, settings: CleaningSettings = CleaningSettings()) -> DataFrame:
    """Bind roles, normalise ``t``, turn NaN coordinates into NULL and add ``x``, ``y``.

    Keeps every input row. ``lon``/``lat`` stay in degrees; ``x``/``y`` are Web
    Mercator metres (NULL for an impossible position), or the coordinates
    themselves when ``settings.project`` is false.
    """
    df = bind_roles(df, settings.id_column, settings.lon_column, settings.lat_column, settings.time_column)
    cols = {
        "t": normalise_time(df.schema, "t"),
        "lon": geo.nan_to_null("lon"),
        "lat": geo.nan_to_null("lat"),
    }
    return locate(df.withColumns(cols), settings)


def locate(df: DataFrame, settings: CleaningSettings = CleaningSettings()) -> DataFrame:
    """Add ``x``, ``y`` to rows with normalised ``lon``, ``lat``."""
    if settings.project:
        xy = {"x": geo.mercator_x("lon", "lat"), "y": geo.mercator_y("lon", "lat")}
    else:
        both = F.col("lon").isNotNull() & F.col("lat").isNotNull()
        xy = {"x": F.when(both, F.col("lon")), "y": F.when(both, F.col("lat"))}
    return df.withColumns(xy)
