"""Accident record schemas and shared column groups."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
DOUBLE = DoubleType()
FLAG = BooleanType()
TIME = TimestampType()

# Raw CSV fields in file order: (header name, column name, data type).
_CSV_FIELDS = (
    ("ID", "id", TEXT),
    ("Severity", "severity", INT),
    ("Start_Time", "start_time", TIME),
    ("End_Time", "end_time", TIME),
    ("Start_Lat", "start_lat", DOUBLE),
    ("Start_Lng", "start_lng", DOUBLE),
    ("End_Lat", "end_lat", DOUBLE),
    ("End_Lng", "end_lng", DOUBLE),
    ("Distance(mi)", "distance_mi", DOUBLE),
    ("Description", "description", TEXT),
    ("Street", "street", TEXT),
    ("City", "city", TEXT),
    ("County", "county", TEXT),
    ("State", "state", TEXT),
    ("Zipcode", "zipcode", TEXT),
    ("Country", "country", TEXT),
    ("Timezone", "timezone", TEXT),
    ("Airport_Code", "airport_code", TEXT),
    ("Weather_Timestamp", "weather_timestamp", TIME),
    ("Temperature(F)", "temperature_f", DOUBLE),
    ("Wind_Chill(F)", "wind_chill_f", DOUBLE),
    ("Humidity(%)", "humidity_pct", DOUBLE),
    ("Pressure(in)", "pressure_in", DOUBLE),
    ("Visibility(mi)", "visibility_mi", DOUBLE),
    ("Wind_Direction", "wind_direction", TEXT),
    ("Wind_Speed(mph)", "wind_speed_mph", DOUBLE),
    ("Precipitation(in)", "precipitation_in", DOUBLE),
    ("Weather_Condition", "weather_condition", TEXT),
    ("Amenity", "amenity", FLAG),
    ("Bump", "bump", FLAG),
    ("Crossing", "crossing", FLAG),
    ("Give_Way", "give_way", FLAG),
    ("Junction", "junction", FLAG),
    ("No_Exit", "no_exit", FLAG),
    ("Railway", "railway", FLAG),
    ("Roundabout", "roundabout", FLAG),
    ("Station", "station", FLAG),
    ("Stop", "stop", FLAG),
    ("Traffic_Calming", "traffic_calming", FLAG),
    ("Traffic_Signal", "traffic_signal", FLAG),
    ("Turning_Loop", "turning_loop", FLAG),
    ("Sunrise_Sunset", "sunrise_sunset", TEXT),
    ("Civil_Twilight", "civil_twilight", TEXT),
    ("Nautical_Twilight", "nautical_twilight", TEXT),
    ("Astronomical_Twilight", "astronomical_twilight", TEXT),
)

STANDARD_HEADER = tuple(header for header, _, _ in _CSV_FIELDS)
RECORD_COLUMNS = tuple(name for _, name, _ in _CSV_FIELDS)
HEADER_TO_COLUMN = dict(zip(STANDARD_HEADER, RECORD_COLUMNS))
RECORD_SCHEMA = StructType(
    [StructField(name, data_type) for _, name, data_type in _CSV_FIELDS]
)

ROAD_FLAGS = tuple(name for _, name, data_type in _CSV_FIELDS if data_type == FLAG)
# Readings imputed during cleaning. Wind chill is left as reported.
WEATHER_READINGS = (
    "temperature_f",
    "humidity_pct",
    "pressure_in",
    "visibility_mi",
    "wind_speed_mph",
    "precipitation_in",
)
# Readings used to derive the weather flags.
FLAGGED_READINGS = ("temperature_f", "visibility_mi", "wind_speed_mph")
SEVERITIES = (1, 2, 3, 4)
MONTH_COLUMNS = ("year", "month")
LOCATION_COLUMNS = ("start_lat", "start_lng")
CITY_COLUMNS = ("state", "city")
STREET_COLUMNS = ("state", "city", "street")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def record_schema_with(**columns: DataType) -> StructType:
    """Return the record schema with the given columns appended."""
    return StructType([*RECORD_SCHEMA, *build_schema(**columns)])


BRONZE_SCHEMA = record_schema_with(year=INT, month=INT)
STREAMED_BRONZE_SCHEMA = record_schema_with(
    ingestion_timestamp=TIME, source_file=TEXT, year=INT, month=INT
)
FEED_SCHEMA = record_schema_with(received_at=TIME)
