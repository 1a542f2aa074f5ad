"""Strict parsing and serialization of the JSON wire format for readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetspark.functions.basic import ColumnOrName, column, look_up

# The JSON type of each reading field, in log order.
READING_JSON_TYPES = {
    "event_id": "string",
    "scooter_id": "string",
    "timestamp": "string",
    "lat": "number",
    "lon": "number",
    "location": "object",
    "speed_kmh": "number",
    "battery_pct": "number",
    "odometer_km": "number",
    "trip_id": "string",
    "gps_valid": "boolean",
    "fault_code": "string",
    "anomaly_type": "string",
}

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}

ISO_INSTANT_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"

# Prefixes of the SQL type names that schema_of_variant reports for each JSON type.
SQL_TYPE_PREFIXES = {
    "null": ("VOI",),
    "string": ("STR",),
    "boolean": ("BOO",),
    "number": ("BIG", "DEC", "DOU"),
    "object": ("OBJ",),
    "array": ("ARR",),
}


def parse_json_object(line: ColumnOrName) -> Column:
    """Parse a line as a variant, returning null unless it is exactly one valid JSON object.

    Spark's JSON parsers stop after the first value, so they accept concatenated records and
    trailing garbage. To detect these, the line is wrapped in an array with its own hash as a
    sentinel. The sentinel is the second element only if the line is one complete value.
    """
    sentinel = F.xxhash64(line)
    wrapped = F.concat(
        F.lit("["), line, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    parsed = F.array(F.when(column(line).rlike(r"\A\s*\{"), F.try_parse_json(wrapped)))
    valid = F.filter(
        parsed, lambda pair: F.try_variant_get(pair, "$[1]", "bigint") == sentinel
    )
    return F.variant_get(F.get(valid, 0), "$[0]", "variant")


def json_type_of(value: Column) -> Column:
    """Return the JSON type name of a variant."""
    types = {
        prefix: name
        for name, prefixes in SQL_TYPE_PREFIXES.items()
        for prefix in prefixes
    }
    return look_up(types, F.substring(F.schema_of_variant(value), 1, 3))


def encode_reading() -> Column:
    """Serialize the reading fields as a JSON line with explicit nulls and microsecond precision."""
    return F.to_json(F.struct(*READING_JSON_TYPES), JSON_OPTIONS)
