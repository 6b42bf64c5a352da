"""Parse and format CSV fields with minimal quoting, doubled inner quotes and literal backslashes.

Spark's `from_csv` repairs unclosed quotes and pads short lines, so it can't detect malformed lines.
"""

from feedforge.functions.json_values import WHOLE_TEXT

FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'


def split_fields(line: str) -> str:
    """Return SQL that splits a line into unquoted fields, or null if its quoting is malformed."""
    unquoted_sql = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN {line} RLIKE r'^(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z' THEN transform(
            regexp_extract_all(concat({line}, ','), r'({FIELD_PATTERN}),', 1),
            field -> IF(startswith(field, '"'), {unquoted_sql}, field))
    END"""


def parse_integer(field: str, data_type: str) -> str:
    """Return SQL that parses optionally signed digits: 0 if empty, null if invalid or too large."""
    return f"""CASE
        WHEN {field} = '' THEN 0
        WHEN {field} RLIKE {WHOLE_TEXT} THEN try_cast({field} AS {data_type})
    END"""


def format_integer(value: str) -> str:
    return f"coalesce(CAST({value} AS STRING), '')"


def write_text(value: str) -> str:
    quoted_sql = f"""concat('"', replace({value}, '"', '""'), '"')"""
    return rf"""IF({value} RLIKE r'[,"\r\n]', {quoted_sql}, coalesce({value}, ''))"""
