"""Declared schemas of the API records and of the bronze tables.

Bronze schemas are fixed and never inferred; every field is nullable.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TIME_PAIR = "struct<utc: string, local: string>"
PARAMETER = "struct<id: int, name: string, units: string, displayName: string>"
LOCATION_SENSOR = f"struct<id: bigint, name: string, parameter: {PARAMETER}>"
LICENCE = ("struct<id: int, name: string, attribution: struct<name: string, url: string>, "
           "dateFrom: string, dateTo: string>")

# One location as the API sends it; ``licenses`` is read as raw JSON text so
# that a lone licence object can be accepted as a one-element list.
LOCATION_RECORD = (
    "id bigint, name string, locality string, timezone string, "
    "country struct<id: int, code: string, name: string>, "
    "owner struct<id: int, name: string>, provider struct<id: int, name: string>, "
    "isMobile boolean, isMonitor boolean, "
    "instruments array<struct<id: int, name: string>>, "
    f"sensors array<{LOCATION_SENSOR}>, "
    "coordinates struct<latitude: double, longitude: double>, "
    "licenses string, bounds array<double>, distance double, "
    f"datetimeFirst {TIME_PAIR}, datetimeLast {TIME_PAIR}"
)

# Bronze locations: the record with the two time structs promoted to instants.
BRONZE_LOCATIONS = (
    "id bigint, name string, locality string, timezone string, "
    "country struct<id: int, code: string, name: string>, "
    "owner struct<id: int, name: string>, provider struct<id: int, name: string>, "
    "isMobile boolean, isMonitor boolean, "
    "instruments array<struct<id: int, name: string>>, "
    f"sensors array<{LOCATION_SENSOR}>, "
    "coordinates struct<latitude: double, longitude: double>, "
    f"licenses array<{LICENCE}>, bounds array<double>, distance double, "
    "datetimeFirst_utc timestamp, datetimeLast_utc timestamp"
)

COVERAGE = (
    "struct<expectedCount: int, expectedInterval: string, observedCount: int, observedInterval: string, "
    f"percentComplete: double, percentCoverage: double, datetimeFrom: {TIME_PAIR}, datetimeTo: {TIME_PAIR}>"
)
LATEST = f"struct<datetime: {TIME_PAIR}, value: double, coordinates: struct<latitude: double, longitude: double>>"

# Bronze sensors, stored as the API sends them (times stay ISO strings).
BRONZE_SENSORS = (
    f"id bigint, name string, parameter {PARAMETER}, datetimeFirst {TIME_PAIR}, datetimeLast {TIME_PAIR}, "
    f"coverage {COVERAGE}, latest {LATEST}, summary struct<min: double, max: double, avg: double>"
)
# A sensor record as read from JSON: coverage percentages arrive as numbers or
# quoted numbers, so they are read as text and converted leniently.
SENSOR_RECORD = (
    f"id bigint, name string, parameter {PARAMETER}, datetimeFirst {TIME_PAIR}, datetimeLast {TIME_PAIR}, "
    "coverage struct<expectedCount: int, expectedInterval: string, observedCount: int, observedInterval: string, "
    f"percentComplete: string, percentCoverage: string, datetimeFrom: {TIME_PAIR}, datetimeTo: {TIME_PAIR}>, "
    f"latest {LATEST}, summary struct<min: double, max: double, avg: double>"
)

# Bronze measurements: one reading per (sensor_id, datetime_utc).
BRONZE_MEASUREMENTS = (
    "sensor_id bigint, location_id bigint, parameter string, value double, unit string, "
    "datetime_utc timestamp, datetime_local string"
)
MEASUREMENT_COLUMNS = ["sensor_id", "location_id", "parameter", "value", "unit", "datetime_utc", "datetime_local"]

# One measurement record inside a page; loosely typed fields are read as text.
MEASUREMENT_RECORD = (
    "value string, parameter struct<name: string, units: string>, "
    "period struct<datetimeFrom: struct<utc: string, local: string>>, "
    "locationId string, location_id string"
)

SILVER_COLUMNS = [
    "datetime_utc", "datetime_local", "value", "unit", "parameter", "location_id", "location_name", "city",
    "country_code", "latitude", "longitude", "timezone", "sensor_id", "sensor_name", "parameter_display_name",
    "percent_coverage",
]


def struct_type(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)
