"""Lookups and expressions for decoding coded incident columns."""

from collections.abc import Mapping

from blotter.functions.sql import quoted

ROADWAY_PREMISES = 101
FIREARM_PREFIX = "1"

# Day parts as half-open HHMM ranges [start, end). Everything else is night.
DAY_PARTS = {"morning": (500, 1200), "afternoon": (1200, 1700), "evening": (1700, 2100)}
NIGHT = "night"

# The descent codes used in incident records, and their labels.
DESCENT_LABELS = {
    "A": "Other Asian",
    "B": "Black",
    "C": "Chinese",
    "D": "Cambodian",
    "F": "Filipino",
    "G": "Guamanian",
    "H": "Hispanic/Latin/Mexican",
    "I": "American Indian/Alaskan Native",
    "J": "Japanese",
    "K": "Korean",
    "L": "Laotian",
    "O": "Other",
    "P": "Pacific Islander",
    "S": "Samoan",
    "U": "Hawaiian",
    "V": "Vietnamese",
    "W": "White",
    "X": "Unknown",
    "Z": "Asian Indian",
}
UNKNOWN_DESCENT = "Unknown"


def bucketize(value: str, ranges: Mapping[str, tuple[int, int]], default: str) -> str:
    """Map a value to the label of its half-open range, or ``default`` if unmatched or null."""
    cases = " ".join(
        f"WHEN {value} >= {start} AND {value} < {end} THEN {quoted(label)}"
        for label, (start, end) in ranges.items()
    )
    return f"CASE {cases} ELSE {quoted(default)} END"


def label_codes(code: str, labels: Mapping[str, str], default: str) -> str:
    """Map a code to its label by exact match, or ``default`` if unmatched or null."""
    cases = " ".join(
        f"WHEN {quoted(key)} THEN {quoted(label)}" for key, label in labels.items()
    )
    return f"CASE {code} {cases} ELSE {quoted(default)} END"


def has_prefix(code: str, prefix: str) -> str:
    """Check whether the code, cast to string, starts with ``prefix``; false for null."""
    return f"coalesce(startswith(CAST({code} AS string), {quoted(prefix)}), false)"


def day_part(hhmm: str = "time_occ") -> str:
    """Bucket an HHMM time into a day part. The time is not validated, so 1199 is morning."""
    return bucketize(hhmm, DAY_PARTS, NIGHT)


def descent_label(code: str = "vict_descent") -> str:
    """Map a descent code to its label; null for null (no victim), ``Unknown`` if unmapped."""
    return f"IF({code} IS NULL, NULL, {label_codes(code, DESCENT_LABELS, UNKNOWN_DESCENT)})"


def is_firearm(code: str = "weapon_used_cd") -> str:
    """Check whether the weapon code has the firearm prefix, e.g. 15, 120 or 1000."""
    return has_prefix(code, FIREARM_PREFIX)


def distinct_method_codes(codes: str = "method_codes") -> str:
    """Return an incident's distinct method codes as a sorted array; empty if there are none."""
    return f"sort_array(array_distinct(array_remove(split(coalesce({codes}, ''), ' '), '')))"
