"""Column expressions for parsing snapshot files.

File paths match ``<year>/round<number>*.psv``. Files contain UTF-8 records of ``#``-delimited
fields. A field that starts with a double quote may contain delimiters, line breaks and doubled
quotes.

Spark's CSV reader drops blank lines, pads short records and provides no record numbers, so it can't
report which records were skipped and why. These expressions can, and they still run in the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "#"

# Some published lists have this label in a rank field. It is mapped to a sentinel rank.
MISPLACED_LABEL = "Gender-Neutral"
MISPLACED_LABEL_RANK = -1.0

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# All quantifiers are possessive, so matching takes linear time and constant stack on any field.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+[^#\n]*+'
_RECORD = rf"(?!\z)({_FIELD}(?:#{_FIELD})*+)\n?"
_DECIMAL = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"

_YEAR_FOLDER_PATTERN = r"\A([0-9]{4})/[^/]+\z"
_ROUND_FILE_PATTERN = r"/(?i:round)([0-9]{1,9})(?![0-9])"


def get_path_error(path: Column) -> Column:
    """Return the error code for an invalid relative snapshot path, or null if it is valid."""
    return (
        F.when(~path.rlike(_YEAR_FOLDER_PATTERN), "bad_folder")
        .when(~path.endswith(".psv"), "bad_extension")
        .when(~path.rlike(_ROUND_FILE_PATTERN), "bad_name")
    )


def parse_path_period(path: Column) -> dict[str, Column]:
    """Extract ``year`` and ``round`` from a path. Both are null if the path is invalid."""
    is_valid = get_path_error(path).isNull()
    return {
        "year": F.when(
            is_valid, F.regexp_extract(path, _YEAR_FOLDER_PATTERN, 1).try_cast("int")
        ),
        "round": F.when(
            is_valid, F.regexp_extract(path, _ROUND_FILE_PATTERN, 1).try_cast("int")
        ),
    }


def decode(content: Column) -> Column:
    """Decode UTF-8, replacing invalid bytes with U+FFFD and normalizing line endings to LF."""
    text = F.make_valid_utf8(content.cast("string"))
    return F.when(text.contains("\r"), F.regexp_replace(text, "\r\n?", "\n")).otherwise(
        text
    )


def split_records(text: Column) -> Column:
    """Split text into records, including blank ones. An unclosed quote consumes the remainder."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 1)


def get_first_record(text: Column) -> Column:
    """Return the first record in the text, or '' if there is none."""
    return F.regexp_extract(text, _RECORD, 1)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. A blank record yields an empty array."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit("#"), record), F.lit(f"#({_FIELD})"), 1
    )
    return (
        F.when(record == "", F.array().cast("array<string>"))
        .when(record.contains('"'), quote_aware_fields)
        .otherwise(F.split(record, SEPARATOR))
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled ones. Text after the closing quote is unchanged."""
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    suffix = F.regexp_extract(field, pattern, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def clean_field(field: Column) -> Column:
    """Unquote a field and trim leading and trailing Unicode whitespace."""
    # Fast path: most fields start and end with visible ASCII, which is much cheaper to check.
    last_byte = F.substring(field.cast("binary"), -1, 1)
    is_clean = field.between("#", "~") & last_byte.between(F.lit(b"!"), F.lit(b"~"))
    return F.when(is_clean, field).otherwise(
        F.btrim(unquote(field), F.lit(WHITE_SPACE))
    )


def parse_rank(text: Column) -> Column:
    """Parse a trimmed field as a rank; null unless it is a finite decimal or ``MISPLACED_LABEL``.

    A plain cast would also accept ``812D``, ``NaN`` and ``Infinity``.
    """
    number = text.try_cast("double")
    return F.when(text == MISPLACED_LABEL, MISPLACED_LABEL_RANK).when(
        text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number
    )


def normalize_column_name(header: Column) -> Column:
    """Lowercase a header, replace spaces and hyphens with ``_``, and remove dots."""
    return F.translate(F.lower(header), " -.", "__")
