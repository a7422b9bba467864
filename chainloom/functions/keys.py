"""Field splitting and key casts for keyed post lines.

A keyed line is ``post id TAB post date TAB text``. The casts are strict so that
a malformed key never silently becomes a different post: an id is an optional
sign and digits within BIGINT, and a date is an ISO date with optional time,
fraction and zone, on a real calendar day. Zoned dates are converted to UTC;
zone-less dates are taken as UTC. Results are ``TIMESTAMP_NTZ`` in UTC, so they
do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

ID_SHAPE = r"^[+-]?[0-9]+\z"
DATE_SHAPE = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)"
    r"(Z|[+-][0-9]{2}(?::[0-9]{2})?)?)?\z"
)


def field_count(line: Column) -> Column:
    """Number of tab-separated fields: tabs plus one (an empty line has one)."""
    return (F.length(line) - F.length(F.replace(line, F.lit(TAB), F.lit(""))) + 1).cast("int")


def split_fields(line: Column) -> Column:
    """The line cut at its first two tabs; later tabs stay in the last part."""
    return F.split(line, TAB, 3)


def cast_post_id(field: Column) -> Column:
    """The id as BIGINT, or null unless it is spaces, a sign and digits within range."""
    trimmed = F.trim(field)
    return F.when(trimmed.rlike(ID_SHAPE), trimmed.try_cast("bigint"))


def cast_post_date(field: Column) -> Column:
    """The date as a UTC ``TIMESTAMP_NTZ``, or null when it does not cast."""
    trimmed = F.trim(field)
    day = F.regexp_extract(trimmed, DATE_SHAPE, 1)
    clock = F.regexp_extract(trimmed, DATE_SHAPE, 2)
    zone = F.regexp_extract(trimmed, DATE_SHAPE, 3)
    local = F.concat_ws(" ", day, F.when(clock != "", clock).otherwise(F.lit("00:00:00"))).try_cast(
        "timestamp_ntz"
    )
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    zone_hours = F.when(zone.rlike("^[+-]"), F.substring(zone, 2, 2).cast("int")).otherwise(F.lit(0))
    zone_minutes = F.when(zone.rlike("^[+-][0-9]{2}:"), F.substring(zone, 5, 2).cast("int")).otherwise(
        F.lit(0)
    )
    offset_minutes = sign * (zone_hours * 60 + zone_minutes)
    zone_ok = (zone_hours <= 23) & (zone_minutes <= 59)
    utc = F.timestamp_add("MINUTE", -offset_minutes, local)
    return F.when(trimmed.rlike(DATE_SHAPE) & zone_ok, utc)
