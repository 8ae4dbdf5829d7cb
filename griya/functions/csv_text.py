"""SQL expressions that split CSV text into records and fields.

Quotes inside a quoted field are escaped by doubling, and records are terminated by LF or CRLF.

Spark's CSV source exposes neither a record's position in its file nor its field count, and it applies
one header to all files. The loaders need positions, field counts and per-file headers, so they split
files with these regexes instead.
"""

from griya.functions.sql import comma_separated, literal
from griya.schemas import field_names

_FIELD = r'(?>(?:"[^"]*")*+[^,\r\n]*(?:\r(?!\n)[^,\r\n]*)*+)'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def split_csv_records(content: str) -> str:
    """Split file content into an array of records, dropping line terminators and empty lines."""
    return f"regexp_extract_all({content}, {literal(_RECORD)}, 0)"


def csv_header(content: str) -> str:
    """Return the first record of a file, or null if it has no records."""
    return f"regexp_substr({content}, {literal(_RECORD)})"


def _split_raw_fields(record: str) -> str:
    return f"regexp_extract_all({record} || ',', {literal(f'({_FIELD}),')}, 1)"


def parse_csv_fields(record: str) -> str:
    """Parse a record with any number of fields into an array of unquoted values."""
    is_quoted = """startswith(field, '"') AND endswith(field, '"')"""
    unquoted = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    return f"transform({_split_raw_fields(record)}, field -> IF({is_quoted}, {unquoted}, field))"


def fields_to_struct(fields: str, schema: str) -> str:
    """Cast an array of field values to a struct with the given schema. Missing and empty fields become null."""
    values = comma_separated(
        f"nullif(get({fields}, {index}), '')"
        for index in range(len(field_names(schema)))
    )
    return f"cast(struct({values}) AS struct<{schema}>)"
