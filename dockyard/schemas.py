"""Fixed positional schemas of the four bike-share datasets.

Every field is nullable and nothing is inferred: a CSV line is read by position.
"""

from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Station dimension: 7 columns in file order.
STATIONS = _schema(
    ("station_id", IntegerType()),
    ("name", StringType()),
    ("lat", DoubleType()),
    ("long", DoubleType()),
    ("dockcount", IntegerType()),
    ("landmark", StringType()),
    ("installation", StringType()),
)

# Dock readings: 4 columns in file order.
STATUS = _schema(
    ("station_id", IntegerType()),
    ("bikes_available", IntegerType()),
    ("docks_available", IntegerType()),
    ("time", TimestampType()),
)

# Rentals: 11 columns in file order. Dates stay text as exported.
TRIPS = _schema(
    ("trip_id", LongType()),
    ("duration", IntegerType()),
    ("start_date", StringType()),
    ("start_station", StringType()),
    ("start_terminal", IntegerType()),
    ("end_date", StringType()),
    ("end_station", StringType()),
    ("end_terminal", IntegerType()),
    ("bike", IntegerType()),
    ("subscription", StringType()),
    ("zip_code", IntegerType()),
)

# Daily weather per zip code: 24 columns in file order (the capital S is part of the name).
WEATHER = _schema(
    ("date", StringType()),
    ("max_temperature_f", IntegerType()),
    ("mean_temperature_f", IntegerType()),
    ("min_temperature_f", IntegerType()),
    ("max_dew_point_f", IntegerType()),
    ("mean_dew_point_f", IntegerType()),
    ("min_dew_point_f", IntegerType()),
    ("max_humidity", IntegerType()),
    ("mean_humidity", IntegerType()),
    ("min_humidity", IntegerType()),
    ("max_sea_level_pressure_inches", DoubleType()),
    ("mean_sea_level_pressure_inches", DoubleType()),
    ("min_sea_level_pressure_inches", DoubleType()),
    ("max_visibility_miles", IntegerType()),
    ("mean_visibility_miles", IntegerType()),
    ("min_visibility_miles", IntegerType()),
    ("max_wind_Speed_mph", IntegerType()),
    ("mean_wind_speed_mph", IntegerType()),
    ("max_gust_speed_mph", IntegerType()),
    ("precipitation_inches", DoubleType()),
    ("cloud_cover", IntegerType()),
    ("events", StringType()),
    ("wind_dir_degrees", IntegerType()),
    ("zip_code", IntegerType()),
)

DATASETS = {"stations": STATIONS, "status": STATUS, "trips": TRIPS, "weather": WEATHER}
