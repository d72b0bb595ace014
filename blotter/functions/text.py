"""SQL expressions that parse numbers, amounts, ZIP codes and addresses from raw strings."""

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
NUMBER_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
}

# Ordered from narrowest to widest. A column gets the widest type that any of its values requires.
INFERRED_TYPES = ("int", "bigint", "double", "string")

_LOWER_CASE = "abcdefghijklmnopqrstuvwxyz"


def extract_full_match(column: str, pattern: str) -> str:
    """Return the space-trimmed value if it fully matches ``pattern``, otherwise null."""
    return rf"get(regexp_extract_all({column}, r'\A *({pattern}) *\z'), 0)"


def parse_as_type(column: str, data_type: str) -> str:
    """Parse a string as ``data_type``, returning null if it is empty, malformed or out of range.

    Numbers must be ASCII decimals, with an optional sign, leading zeros and surrounding spaces. A
    plain cast would also accept ``NaN``, ``1e5`` and ``7d``.
    """
    if data_type == "string":
        return f"nullif({column}, '')"
    return f"try_cast({extract_full_match(column, NUMBER_PATTERNS[data_type])} AS {data_type})"


def narrowest_type_index(column: str) -> str:
    """Return the ``INFERRED_TYPES`` index of the value's narrowest type, or null if it is empty."""
    index = INFERRED_TYPES.index
    return rf"""
        CASE WHEN coalesce({column}, '') = '' THEN NULL
             WHEN NOT {column} RLIKE r'\A *{DECIMAL_PATTERN} *\z' THEN {index("string")}
             WHEN contains({column}, '.') OR try_cast({column} AS bigint) IS NULL THEN {index("double")}
             WHEN try_cast({column} AS bigint) BETWEEN {-(2**31)} AND {2**31 - 1} THEN {index("int")}
             ELSE {index("bigint")} END"""


def digits_to_int(column: str) -> str:
    """Strip non-digits and parse as an int. For whole amounts only: ``$1,234.50`` gives 123450."""
    return parse_as_type(f"regexp_replace({column}, '[^0-9]', '')", "int")


def parse_zip_code(column: str = "zipcode") -> str:
    """Parse a five-digit ZIP code as an int. ZIP+4 codes, lists and free text become null."""
    return f"CAST({extract_full_match(column, '[0-9]{5}')} AS int)"


def normalize_address(column: str = "address") -> str:
    """Trim an address, collapse repeated spaces and uppercase its ASCII letters."""
    collapsed = f"trim(IF(contains({column}, '  '), regexp_replace({column}, ' +', ' '), {column}))"
    return f"""
        IF(octet_length({column}) = length({column}),
           upper({collapsed}),
           translate({collapsed}, '{_LOWER_CASE}', '{_LOWER_CASE.upper()}'))"""


def normalize_column_name(header: str) -> str:
    """Convert a header field to snake case: ``'Vict Descent '`` becomes ``vict_descent``."""
    return f"lower(trim(BOTH '_' FROM regexp_replace({header}, '[^A-Za-z0-9]+', '_')))"
