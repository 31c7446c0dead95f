"""Declared schemas of the working and output tables."""

from pyspark.sql import types as T

CELLS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("num", T.DoubleType()),
    T.StructField("ts", T.TimestampNTZType()),
])

SHEETS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("n_rows", T.IntegerType()),
    T.StructField("n_cols", T.IntegerType()),
])

REJECTS = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("reason", T.StringType()),
])

AREA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("demand", T.DoubleType()),
    T.StructField("supply", T.DoubleType()),
    T.StructField("date", T.DateType()),
])

MEASURE_NAMES = ("energy_produced_kwh", "fuel_cost", "day_peak", "evening_peak",
                 "forecast_day_peak", "forecast_evening_peak")

GENERATION = T.StructType(
    [T.StructField("path", T.StringType()),
     T.StructField("col", T.IntegerType()),
     T.StructField("date", T.DateType()),
     T.StructField("power_plant_name", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURE_NAMES])

REGISTRY = T.StructType([
    T.StructField("power_station", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("fuel_type", T.StringType()),
    T.StructField("installed_capacity", T.IntegerType()),
    T.StructField("present_capacity", T.IntegerType()),
    T.StructField("producer", T.StringType()),
])

REGISTRY_OUT = T.StructType([
    T.StructField("power_station", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("fuel_type", T.StringType()),
    T.StructField("installed_capacity", T.DoubleType()),
    T.StructField("present_capacity", T.DoubleType()),
    T.StructField("producer", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("row", T.IntegerType()),
])
