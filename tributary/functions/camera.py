"""Parsing of camera pass lines from the monitor_flow topic.

A line holds single-quoted, comma-separated fields:
monitor, area, car, road, event time, camera, speed. Lines arrive dirty: blank,
cut off, padded, with an extra field, an empty speed or glitch speeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tributary.functions.text import INTEGER_PATTERN, strip

# Plate id written by a camera that could not read the plate.
UNREAD_PLATE = "00000000"
# Layout of the event time field.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
MONITOR, CAR, EVENT_TIME, SPEED = 0, 2, 4, 6
MIN_FIELDS = 7


def fields(line: Column) -> Column:
    """Trim the line, split on commas, trim each field and drop every single quote."""
    return F.transform(F.split(strip(line), ","), lambda x: F.replace(strip(x), F.lit("'"), F.lit("")))


def field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def whole_number(text: Column) -> Column:
    """The text as a number of up to 38 digits when it is an optional sign and digits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("decimal(38,0)"))


def speed_number(parts: Column) -> Column:
    """Field 6 for comparisons with limits, however large it is."""
    return whole_number(F.get(parts, SPEED))


def speed_int(parts: Column) -> Column:
    """Field 6 as an int; null when it is no integer or doesn't fit."""
    return speed_number(parts).try_cast("int")


def event_time(parts: Column) -> Column:
    """Field 4 parsed as a UTC time, null when it does not parse."""
    return F.try_to_timestamp(F.get(parts, EVENT_TIME), F.lit(EVENT_TIME_FORMAT))


def parse_rows(df: DataFrame, carry: list[str], line: Column, keep=None) -> DataFrame:
    """Rows of ``carry`` columns plus ``parts`` (the parsed fields of ``line``), kept
    where ``keep(row)`` holds.

    The line is parsed once per record: the kept rows come out of a generator over
    a filtered one-element array, so the optimizer cannot copy the parse into a
    pushed-down filter."""
    from tributary.operators.once import compute_once
    return compute_once(df, [*carry, fields(line).alias("parts")], keep)


def read_plate(row: Column) -> Column:
    """Keep test for usable passes: seven or more fields and a read plate."""
    return (F.size(row["parts"]) >= MIN_FIELDS) & (F.get(row["parts"], CAR) != UNREAD_PLATE)


def long_enough(row: Column) -> Column:
    return F.size(row["parts"]) >= MIN_FIELDS
