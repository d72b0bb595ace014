"""Permissive CSV line parsing, so that malformed lines never fail a job.

A field that starts with a quote may contain commas, and ``""`` as an escaped quote. An unclosed
quote extends to the end of the line. Text after a closing quote and quotes inside an unquoted
field are kept as literal text.

Spark's ``from_csv`` handles some of these cases differently and accepts other number formats.
It is therefore used only for *well-formed* lines; the few others fall back to a slower regex.
"""

from blotter.functions.sql import bind
from blotter.functions.text import DECIMAL_PATTERN, parse_as_type
from blotter.schemas import Schema, to_ddl

_FIELD_PATTERN = r'(?>(?:"(?>[^"]*)(?>""[^"]*)*+"?)?[^,]*)'

# One segment of a quoted field: up to an escaped quote, or the closing quote and any trailing text.
_QUOTED_SEGMENT_PATTERN = r'(?s)(?:\A"|\G(?!\A))([^"]*)(?:"(")|"(.*)|\z)'

# Per-type patterns for fields that parse unambiguously and cannot overflow.
_WELL_FORMED_FIELD_PATTERNS = {
    "string": r'"(?>[^"]*)(?>""[^"]*)*+"|[^",]*',
    "int": "-?[0-9]{1,9}|",
    "bigint": "-?[0-9]{1,18}|",
    "double": f"{DECIMAL_PATTERN}|",
}


def is_blank(line: str) -> str:
    """Check whether the line is empty or contains only spaces and tabs."""
    return rf"(trim(LEADING ' \t' FROM {line}) = '')"


def has_odd_quotes(line: str) -> str:
    """Check whether the line contains an odd number of double quotes."""
    return f"""((octet_length({line}) - octet_length(replace({line}, '"'))) % 2 = 1)"""


def split_raw_fields(line: str) -> str:
    """Split the line into an array of fields, preserving their quotes."""
    return f"regexp_extract_all(concat(',', {line}), r',({_FIELD_PATTERN})')"


def unquote_field(field: str) -> str:
    """Unquote one field returned by ``split_raw_fields``."""
    return f"""IF(startswith({field}, '"'), {_strip_quotes(field)}, {field})"""


def field_at(line: str, index: int) -> str:
    """Return the unquoted field at a zero-based index; empty if the line has too few fields."""
    return _strip_quotes(
        rf"regexp_extract({line}, r'\A(?>{_FIELD_PATTERN},){{{index}}}+({_FIELD_PATTERN})')"
    )


def is_well_formed(line: str, schema: Schema) -> str:
    """Check in one cheap pass whether the line has exactly one well-formed field per column."""
    pattern = ",".join(
        f"(?>{_WELL_FORMED_FIELD_PATTERNS[dtype]})" for dtype in schema.values()
    )
    return rf"({line} RLIKE r'\A{pattern}\z')"


def parse_record(line: str, schema: Schema) -> str:
    """Parse a line into a struct. Missing, empty or invalid fields are null; extras are dropped."""
    # from_csv treats these two characters specially.
    no_reserved_chars = (
        rf"NOT contains({line}, '\u0000') AND NOT contains({line}, '\uffff')"
    )
    typed_fields = ", ".join(
        f"{parse_as_type(f'get(texts, {index})', dtype)} AS {name}"
        for index, (name, dtype) in enumerate(schema.items())
    )
    return f"""
        IF({no_reserved_chars} AND {is_well_formed(line, schema)},
           from_csv({line}, '{to_ddl(schema)}', map('escape', '"')),
           {bind("texts", _parse_fields(line), f"struct({typed_fields})")})"""


def has_invalid_number(line: str, schema: Schema) -> str:
    """Check whether any non-empty numeric field fails to parse as its column's type."""
    condition = " OR ".join(
        f"get(texts, {index}) != '' AND {parse_as_type(f'get(texts, {index})', dtype)} IS NULL"
        for index, dtype in enumerate(schema.values())
        if dtype != "string"
    )
    return bind("texts", _parse_fields(line), f"({condition or 'false'}) IS TRUE")


def _parse_fields(line: str) -> str:
    return f"transform({split_raw_fields(line)}, field -> {unquote_field('field')})"


def _strip_quotes(field: str) -> str:
    return f"regexp_replace({field}, r'{_QUOTED_SEGMENT_PATTERN}', '$1$2$3')"
