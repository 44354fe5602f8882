"""Flight schemas and the column groups used by the jobs."""

from collections.abc import Mapping

# The columns of an on-time performance record, in the order used by every table.
FLIGHT_TYPES = {
    "Year": "smallint",
    "Quarter": "tinyint",
    "Month": "tinyint",
    "DayofMonth": "tinyint",
    "DayOfWeek": "tinyint",
    "FlightDate": "string",
    "Reporting_Airline": "string",
    "DOT_ID_Reporting_Airline": "int",
    "Tail_Number": "string",
    "Flight_Number_Reporting_Airline": "int",
    "OriginAirportID": "int",
    "Origin": "string",
    "OriginCityName": "string",
    "OriginState": "string",
    "OriginWac": "int",
    "DestAirportID": "int",
    "Dest": "string",
    "CRSDepTime": "smallint",
    "DepTime": "double",
    "DepDelayMinutes": "double",
    "TaxiOut": "double",
    "TaxiIn": "double",
    "CRSArrTime": "smallint",
    "ArrTime": "double",
    "ArrDelayMinutes": "double",
    "Cancelled": "tinyint",
    "CancellationCode": "string",
    "Diverted": "tinyint",
    "CRSElapsedTime": "double",
    "ActualElapsedTime": "double",
    "Distance": "double",
    "CarrierDelay": "double",
    "WeatherDelay": "double",
    "NASDelay": "double",
    "SecurityDelay": "double",
    "LateAircraftDelay": "double",
    "Div1AirportID": "int",
}
FLIGHT_COLUMNS = tuple(FLIGHT_TYPES)

# A record with an empty value in any of these columns is treated as malformed rather than incomplete.
NON_NULL_COLUMNS = (
    "Year",
    "Quarter",
    "Month",
    "DayofMonth",
    "DayOfWeek",
    "Flight_Number_Reporting_Airline",
    "OriginAirportID",
    "DestAirportID",
    "CRSDepTime",
    "Cancelled",
    "Diverted",
)

# The star schema can be built without these flight columns.
OPTIONAL_COLUMNS = (
    "Year",
    "Quarter",
    "Month",
    "DayofMonth",
    "DayOfWeek",
    "Tail_Number",
    "Flight_Number_Reporting_Airline",
)

# The columns derived during cleaning, and the resulting schema of the cleaned `vuelos` table.
DERIVED_TYPES = {"DuracionVuelo": "double", "RetrasoImportante": "int"}
DERIVED_COLUMNS = tuple(DERIVED_TYPES)
CLEANED_TYPES = {**FLIGHT_TYPES, "FlightDate": "date", **DERIVED_TYPES}
CLEANED_COLUMNS = tuple(CLEANED_TYPES)

# Minutes of arrival delay, by cause.
CAUSE_COLUMNS = (
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
)

# Local times of day encoded as HHMM numbers.
TIME_OF_DAY_COLUMNS = ("CRSDepTime", "DepTime", "CRSArrTime", "ArrTime")

# Origin airport attributes, excluding the ID.
ORIGIN_ATTRIBUTES = ("Origin", "OriginCityName", "OriginState", "OriginWac")

# Natural key of a flight. Not unique per record: duplicates, preliminary reports and corrections can share it.
FLIGHT_KEY = (
    "FlightDate",
    "Reporting_Airline",
    "Flight_Number_Reporting_Airline",
    "OriginAirportID",
)
FLIGHT_VALUE_COLUMNS = tuple(name for name in FLIGHT_COLUMNS if name not in FLIGHT_KEY)

# Sort key for messages about the same flight. A later message supersedes an earlier one.
MESSAGE_ORDER = ("sent_at", "message_id")

# Strings that represent a missing value in CSV files.
MISSING_VALUE_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

# Header names of a row index column written by the sender's export tool.
INDEX_HEADERS = ("", "Unnamed: 0")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Render a mapping of column name to type as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


RAW_SCHEMA = to_ddl({"src_order": "bigint", **FLIGHT_TYPES})
FEED_SCHEMA = to_ddl({"message_id": "bigint", "sent_at": "timestamp", **FLIGHT_TYPES})
