"""Column expressions for parsing RFC 4180 CSV text.

Spark's CSV source applies one header to all files and does not expose a line's field count.
Use these expressions when both per-file headers and field counts are needed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers let matching run in linear time and constant stack space.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\r\n]*+"
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_records(text: Column) -> Column:
    """Split CSV text into records, skipping blank lines and preserving quoted line breaks."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def ends_in_quotes(line: Column) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(
        rf'^(?:{_FIELD_PATTERN},)*+"(?:[^"]++|"")*+\z'
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them, leaving the values otherwise unchanged."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, f"^{_QUOTED_PATTERN}", "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
