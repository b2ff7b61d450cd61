"""SQL expressions that parse numbers, dates, booleans and CSV fields. Invalid input yields null, never an error."""

from __future__ import annotations

# Stricter than Spark's built-in casts, which also accept 'NaN', '12500d', '2022-1-5' and tab padding.
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_ISO_DATE_PATTERN = r"\A *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *+\z"
# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def to_number(text: str) -> str:
    """Parse a finite decimal number, with optional sign, exponent and surrounding spaces."""
    number = f"try_cast({text} AS DOUBLE)"
    return f"IF({text} RLIKE r'{_NUMBER_PATTERN}' AND abs({number}) < double('inf'), {number}, NULL)"


def to_integer(text: str) -> str:
    """Parse a number and truncate it toward zero; values outside the 32-bit range become null."""
    return f"IF({text} RLIKE r'{_NUMBER_PATTERN}', try_cast(try_cast({text} AS DOUBLE) AS INT), NULL)"


def to_date(text: str) -> str:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return (
        f"IF({text} RLIKE r'{_ISO_DATE_PATTERN}', try_cast(trim({text}) AS DATE), NULL)"
    )


def to_flag(text: str) -> str:
    """Parse 'true' or 'false' as a boolean, ignoring case."""
    return (
        rf"CASE WHEN {text} RLIKE r'(?i)\A *true *\z' THEN true"
        rf" WHEN {text} RLIKE r'(?i)\A *false *\z' THEN false END"
    )


def is_csv_record(line: str, num_fields: int) -> str:
    """Check that a line has exactly ``num_fields`` fields, each fully quoted or free of commas and quotes."""
    return rf"({line} RLIKE r'\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{num_fields - 1}}}\z')"


def parse_csv_fields(record: str) -> str:
    """Split a well-formed CSV record into an array of unquoted fields."""
    unescaped = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    raw_fields = f"regexp_extract_all({record} || ',', r'({_CSV_FIELD_PATTERN}),')"
    unquoted_fields = f"""transform({raw_fields}, field -> IF(startswith(field, '"'), {unescaped}, field))"""
    return f"""IF(contains({record}, '"'), {unquoted_fields}, split({record}, ','))"""
