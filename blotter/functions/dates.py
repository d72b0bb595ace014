"""Parse and validate ``MM/dd/yyyy hh:mm:ss a`` date strings and HHMM integer times."""

# The pattern matches only valid Gregorian dates, so a row can be validated without parsing it.
_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])/(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])/(?:29|30)|(?:0[13578]|1[02])/31"
_MULTIPLE_OF_FOUR_PATTERN = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY_PATTERN = (
    rf"02/29/(?:\d\d{_MULTIPLE_OF_FOUR_PATTERN}|{_MULTIPLE_OF_FOUR_PATTERN}00)"
)
_TIME_PATTERN = r"(?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]"
_DATE_PATTERN = rf"\A(?:(?:{_MONTH_DAY_PATTERN})/(?!0000)\d\d\d\d|{_LEAP_DAY_PATTERN}) {_TIME_PATTERN}\z"

# Most dates are at midnight on one of the first 28 days of a month in one of these years.
_FAST_PATH_YEARS = range(2000, 2040)

MINUTES_PER_DAY = 24 * 60


def matches_date_pattern(text: str) -> str:
    """Check whether the string is a valid date in exactly the expected format; null for null."""
    return f"({text} RLIKE r'{_DATE_PATTERN}')"


def is_valid_date(text: str = "date_occ") -> str:
    """Validate a plain column like ``matches_date_pattern``, with a fast path.

    Three set lookups let most rows skip the more expensive regex.
    """
    months = ", ".join(f"'{month:02d}/'" for month in range(1, 13))
    days = ", ".join(f"'{day:02d}/'" for day in range(1, 29))
    years = ", ".join(f"'{year} 12:00:00 AM'" for year in _FAST_PATH_YEARS)
    return f"""(
        substr({text}, 1, 3) IN ({months}) AND substr({text}, 4, 3) IN ({days})
            AND substr({text}, 7) IN ({years})
        OR {matches_date_pattern(text)})"""


def parse_date_unchecked(text: str = "date_occ") -> str:
    """Parse a date from a string already validated by ``is_valid_date``."""
    iso_date = f"concat_ws('-', substr({text}, 7, 4), substr({text}, 1, 2), substr({text}, 4, 2))"
    return f"try_cast({iso_date} AS date)"


def parse_date(text: str = "date_occ") -> str:
    """Parse a string into a date; null if invalid."""
    return f"IF({is_valid_date(text)}, {parse_date_unchecked(text)}, NULL)"


def parse_year(text: str = "date_occ") -> str:
    """Extract the year from a date string as an int; null if invalid."""
    return f"IF({is_valid_date(text)}, try_cast(substr({text}, 7, 4) AS int), NULL)"


def parse_year_month_unchecked(text: str = "date_occ") -> str:
    """Extract ``yyyy-MM`` from a string already validated by ``is_valid_date``."""
    return f"concat(substr({text}, 7, 4), '-', substr({text}, 1, 2))"


def parse_year_month(text: str = "date_occ") -> str:
    """Extract ``yyyy-MM`` from a date string; null if invalid."""
    return f"IF({is_valid_date(text)}, {parse_year_month_unchecked(text)}, NULL)"


def parse_timestamp(text: str) -> str:
    """Parse a date string, including its time, into a ``timestamp_ntz``; null if invalid."""
    pm_offset = f"IF(substr({text}, 21, 1) IN ('P', 'p'), 12, 0)"
    hour = f"try_cast(substr({text}, 12, 2) AS int) % 12 + {pm_offset}"
    minute = f"try_cast(substr({text}, 15, 2) AS int)"
    second = f"try_cast(substr({text}, 18, 2) AS int)"
    return f"IF({is_valid_date(text)}, {_make_timestamp(parse_date_unchecked(text), hour, minute, second)}, NULL)"


def is_valid_hhmm(hhmm: str = "time_occ") -> str:
    """Check whether the integer is a valid HHMM time; false for null."""
    return f"coalesce({hhmm} BETWEEN 0 AND 2359 AND {hhmm} % 100 < 60, false)"


def hour_from_hhmm(hhmm: str = "time_occ") -> str:
    """Extract the hour from an HHMM time; null if invalid."""
    return f"IF({is_valid_hhmm(hhmm)}, CAST({hhmm} DIV 100 AS int), NULL)"


def combine_date_time(date: str, hhmm: str = "time_occ") -> str:
    """Combine a date and an HHMM time into a ``timestamp_ntz``; null if either is invalid."""
    return _make_timestamp(date, hour_from_hhmm(hhmm), f"{hhmm} % 100", "0")


def epoch_minutes(date: str, hhmm: str = "time_occ") -> str:
    """Convert a date and HHMM time to minutes since the Unix epoch; null if either is invalid."""
    return f"(unix_date({date}) * {MINUTES_PER_DAY}L + {hour_from_hhmm(hhmm)} * 60 + {hhmm} % 100)"


def to_utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS int))"


def _make_timestamp(date: str, hour: str, minute: str, second: str) -> str:
    seconds = f"({hour}) * 3600 + ({minute}) * 60 + {second}"
    return f"(CAST({date} AS timestamp_ntz) + ({seconds}) * INTERVAL 1 SECOND)"
