"""Expressions on local timestamps (``timestamp_ntz``), independent of the session time zone.

``date_format``, ``date_trunc`` and ``timestampdiff`` first convert to the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.rules import EXPORT_TIME_FORMAT

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"
_EXPORT_TIME_PATTERN = r"\A\d\d [A-Za-z]{3} (?!0000)\d{4} \d\d:\d\d\z"


def local_time(value: datetime | date | str) -> Column:
    """Create a ``timestamp_ntz`` literal. A date without a time is treated as midnight."""
    return F.lit(str(value)).cast("timestamp_ntz")


def parse_time(
    text: Column, pattern: str = EXPORT_TIME_FORMAT, strict: bool = False
) -> Column:
    """Parse text as a local timestamp. Invalid text gives null, or fails the job if ``strict``."""
    parsed = (
        _parse_export_time(text)
        if pattern == EXPORT_TIME_FORMAT
        else _parse_time_with_pattern(text, pattern)
    )
    if not strict:
        return parsed
    error_message = F.concat(F.lit(f"not a time of the form {pattern}: "), text)
    return F.when(text.isNotNull(), F.coalesce(parsed, F.raise_error(error_message)))


def _parse_export_time(text: Column) -> Column:
    """Parse an export timestamp via ISO format, so ``timeParserPolicy`` has no effect."""
    month = F.find_in_set(F.upper(text.substr(4, 3)), F.lit(_MONTHS)).cast("string")
    day_and_time = F.concat(text.substr(1, 3), text.substr(13, 5))
    iso = F.concat_ws("-", text.substr(8, 4), month, day_and_time)
    return F.when(text.rlike(_EXPORT_TIME_PATTERN), iso.try_cast("timestamp_ntz"))


def _parse_time_with_pattern(text: Column, pattern: str) -> Column:
    """Parse via UTC, which has no DST gaps, since Spark has no lenient ``timestamp_ntz`` parser."""
    instant = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), local_time("1970-01-01")
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the wall-clock microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("long")


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    text = timestamp.cast("string")
    return F.rpad(F.rpad(text, F.greatest(F.length(text), F.lit(20)), "."), 26, "0")


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def format_month(timestamp: Column) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)


def month_index(timestamp: Column) -> Column:
    """Return the months since year 0, for computing differences in calendar months."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )
