"""Declared schemas of the input layouts; nothing is inferred at read time."""

from pyspark.sql import types as T

REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("shipid", T.LongType()),
    T.StructField("t", T.LongType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("sog", T.DoubleType()),
    T.StructField("cog", T.DoubleType()),
    T.StructField("heading", T.IntegerType()),
    T.StructField("nav_status", T.IntegerType()),
])

TEXT_FEED = T.StructType([
    T.StructField("vessel_hash", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("report_time", T.StringType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("course", T.DoubleType()),
    T.StructField("heading", T.IntegerType()),
    T.StructField("departure_port", T.StringType()),
    T.StructField("reported_draught", T.DoubleType()),
])

LIVE = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("mmsi", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("sog", T.DoubleType()),
    T.StructField("station_id", T.StringType()),
])

SETTINGS = T.StructType([
    T.StructField("config_id", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("id_column", T.StringType()),
    T.StructField("lon_column", T.StringType()),
    T.StructField("lat_column", T.StringType()),
    T.StructField("time_column", T.StringType()),
    T.StructField("min_rows", T.IntegerType()),
    T.StructField("max_rows", T.IntegerType()),
    T.StructField("max_speed", T.DoubleType()),
    T.StructField("min_speed", T.DoubleType()),
    T.StructField("leg_gap", T.IntegerType()),
    T.StructField("convert_to_utm", T.BooleanType()),
    T.StructField("fix_values", T.IntegerType()),
])

# The default CSV layout: the report table without a row id (rows are identified by position).
REPORTS_CSV = T.StructType([f for f in REPORTS.fields if f.name != "report_id"])
