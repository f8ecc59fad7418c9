"""Line parsers for access logs and order messages, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common Log Format, whole line, single spaces:
# IP IDENTD USER [dd/Mon/yyyy:HH:MM:SS +zzzz] "METHOD ENDPOINT PROTOCOL" CODE SIZE
# Groups: 1 ip, 2 identd, 3 user, 4 time, 5 method, 6 endpoint, 7 protocol,
# 8 code, 9 size. \z anchors at the very end (a Java '$' would also accept a
# trailing line break).
ACCESS_LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] '
    r'"(\S+) (\S+) (\S+)" ([0-9]{3}) ([0-9]{1,18})\z'
)

ACCESS_LOG_FIELDS = ["ip_address", "client_identd", "user_id", "date_time",
                     "method", "endpoint", "protocol", "response_code", "content_size"]


def access_log_ok(value: Column) -> Column:
    """True when the whole line is a well-formed access-log record."""
    return F.coalesce(value.rlike(ACCESS_LOG_PATTERN), F.lit(False))


def access_log_columns(value: Column) -> list[Column]:
    """The nine typed fields of a well-formed line."""
    # No field holds a space, so a line that matches falls apart at its nine spaces.
    part = [F.get(F.split(value, " "), i) for i in range(10)]
    date_time = F.concat(F.substring(part[3], 2, 20), F.lit(" "), F.substring(part[4], 1, 5))
    fields = [*part[:3], date_time, F.regexp_replace(part[5], '^"', ""), part[6],
              F.regexp_replace(part[7], '"\\z', ""), part[8].cast("int"), part[9].cast("bigint")]
    return [field.alias(name) for field, name in zip(fields, ACCESS_LOG_FIELDS)]


REAL_TIME_PATTERN = (r"^[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:"
                     r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-]((0[0-9]|1[0-7])[0-5][0-9]|1800)\z")


def request_time(date_time: Column) -> Column:
    """An access log's date_time as a timestamp, by its own offset from UTC;
    null if there is no such time."""
    local = F.try_to_timestamp(F.concat(F.substring(date_time, 1, 20), F.lit("Z")), F.lit("dd/MMM/yyyy:HH:mm:ssX"))
    seconds = F.substring(date_time, 23, 2).cast("int") * 3600 + F.substring(date_time, 25, 2).cast("int") * 60
    ahead = F.when(F.substring(date_time, 22, 1) == "-", -seconds).otherwise(seconds)
    return F.when(date_time.rlike(REAL_TIME_PATTERN), F.timestamp_seconds(F.unix_seconds(local) - ahead))


INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def order_fields(value: Column) -> Column:
    """Comma-separated fields with trailing empty fields dropped (as a Java
    ``String.split`` does), each trimmed of spaces."""
    kept = F.split(F.regexp_replace(value, ",+\\z", ""), ",", -1)
    return F.transform(kept, lambda f: F.trim(f))


def checked_integer(text: Column, type_name: str) -> Column:
    """``text`` as an integer of ``type_name`` if it is digits with an
    optional sign and fits; otherwise null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def near_digits(text: Column) -> Column:
    """The last 14 integer and first 10 fraction digits of a decimal number, exactly."""
    kept = F.regexp_replace(text, r"^([+-]?)[0-9]*?([0-9]{0,14})(?:\.([0-9]{0,10})[0-9]*)?\z", "$1$2.$3")
    return F.when(text.rlike(DECIMAL_PATTERN), F.concat(kept, F.lit("0")).try_cast("decimal(24,10)"))


def far_digits(text: Column) -> Column:
    """What :func:`near_digits` leaves of a decimal number, as a double: 0 for nearly all."""
    sign = F.when(text.startswith("-"), -1.0).otherwise(1.0)
    head = F.regexp_extract(text, r"^[+-]?([0-9]+?)[0-9]{14}(\.|\z)", 1)
    tail = F.regexp_extract(text, r"\.[0-9]{10}([0-9]+)\z", 1)
    far = F.concat(F.lit("0"), head, F.lit("E14")).try_cast("double") \
        + F.concat(F.lit("0.0000000000"), tail).try_cast("double")
    return F.when(text.rlike(r"[0-9]{15}(\.|\z)|\.[0-9]{11}"), sign * far).otherwise(0.0)
