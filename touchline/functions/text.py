"""Report label formatting and strict parsers for id and timestamp strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_RFC_3339_PATTERN = r"(?i)\A\d{4}-\d\d-\d\dT\d\d:\d\d:([0-5]\d|60)(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"


def team_label(team_name: str) -> Column:
    """Uppercase the team name for display in the report."""
    return F.upper(team_name)


def manager_label(first_name: str, last_name: str) -> Column:
    """Return the first name and last initial in uppercase, or null if either name is null."""
    return F.upper(F.concat(first_name, F.lit(" "), F.substring(last_name, 1, 1)))


def typed_id(text: Column) -> Column:
    """Parse a user-entered id, or return null if invalid. Unlike a plain cast, rejects padding."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def id_validation_error(text: Column) -> Column:
    """Return the validation error code for a user-entered id, or null if it is valid."""
    return (
        F.when(text.isNull() | (text == ""), "empty")
        .when(~text.rlike(_INTEGER_PATTERN), "not_a_number")
        .when(text.try_cast("bigint").isNull(), "out_of_range")
    )


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 string as a timestamp, returning null for invalid input.

    Spark's parser does not support offsets beyond 18 hours or leap seconds, so it only parses the
    local time up to the minute, as UTC. The seconds and offset are applied separately. A leap
    second maps to the following second.
    """
    minute = F.concat(F.upper(F.substring(text, 1, 16)), F.lit(":00Z")).try_cast(
        "timestamp"
    )
    fraction = F.rpad(F.regexp_extract(text, r"\.(\d+)", 1), 6, "0")
    micros = F.concat(F.substring(text, 18, 2), fraction).try_cast("bigint")
    sign = F.substring(text, -6, 1)
    hours, minutes = (
        F.concat(sign, F.substring(text, n, 2)).try_cast("bigint") for n in (-5, -2)
    )
    offset = F.when(sign.isin("+", "-"), 60 * hours + minutes).otherwise(0)
    utc = F.timestamp_micros(F.unix_micros(minute) + micros - 60_000_000 * offset)
    return F.when(text.rlike(_RFC_3339_PATTERN), utc)
