"""Column expressions for CSV tokenizing, missing value handling, parsing and type inference."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    trim,
    when,
)

from tablefit.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    finite_or_null,
    is_full_match,
    parse_integer,
)

# A field is quoted only if it starts with a quote. All repetition is possessive, so matching
# runs in linear time without growing the stack.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{QUOTED_TEXT}"|(?!"))[^,\n]*+'
# A record match includes its line ending, and a field match includes its trailing comma.
RECORD_OR_REST = rf"(?s)\G(?:\r?\n)*+(?:({FIELD}(?:,{FIELD})*+\n)|.++)"
TERMINATED_FIELD = rf"\G({FIELD}),"

DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
    "date": DATE,
    "timestamp_ntz": f"{DATE} {TIME}",
}

# Tokens treated as null, whether quoted or not.
MISSING_TOKENS = ("", "NA", "N/A", "#N/A", "NULL", "null", "NaN", "nan", "None")

# One bit flag per type, narrowest first. A value may be compatible with several types.
TYPE_FLAGS = {"bigint": 1, "double": 2, "boolean": 4}


def split_records(content: Column) -> Column:
    """Split file content into records, keeping line endings and dropping the BOM and empty lines.

    If a quote is never closed, a single empty string replaces the rest of the file.
    """
    text = concat(regexp_replace(content, "\\A\ufeff", ""), lit("\r\n"))
    return regexp_extract_all(text, lit(RECORD_OR_REST))


def split_fields(line: Column) -> Column:
    """Split a record from `split_records` into fields, preserving quotes."""
    line_ending_length = when(line.endswith("\r\n"), 2).otherwise(1)
    record = substr(line, lit(1), length(line) - line_ending_length)
    regex_fields = regexp_extract_all(concat(record, lit(",")), lit(TERMINATED_FIELD))
    return when(line.contains('"'), regex_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled ones. Text after the closing quote is unchanged."""
    pattern = rf'(?s)\A"({QUOTED_TEXT})"(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), unquoted).otherwise(field)


def null_if_missing(text: Column) -> Column:
    return when(~text.isin(*MISSING_TOKENS), text)


def parse_as(text: Column, data_type: str) -> Column:
    """Trim and cast text to `data_type`, returning null for invalid or non-finite values.

    Strings are returned unchanged, except that `MISSING_TOKENS` become null.
    """
    if data_type == "string":
        return null_if_missing(text)
    value = trim(text).try_cast(data_type)
    return when(
        is_full_match(text, TYPE_PATTERNS[data_type]),
        finite_or_null(value) if data_type == "double" else value,
    )


def compatible_type_flags(text: Column) -> Column:
    """Return a bitmask of the types the text can be parsed as, or null if the text is null."""
    return (
        when(
            parse_integer(text).isNotNull(), TYPE_FLAGS["bigint"] | TYPE_FLAGS["double"]
        )
        .when(is_full_match(text, DECIMAL_PATTERN), TYPE_FLAGS["double"])
        .when(is_full_match(text, "(?i)true|false"), TYPE_FLAGS["boolean"])
        .when(text.isNotNull(), 0)
    )


def common_type(flags: Column, types: Mapping[str, int] = TYPE_FLAGS) -> Column:
    """Aggregate `compatible_type_flags` to the narrowest common type, falling back to ``string``."""
    common_flags = bit_and(flags)
    candidate_types = (
        when(common_flags.bitwiseAND(flag) > 0, name) for name, flag in types.items()
    )
    return coalesce(*candidate_types, lit("string"))
