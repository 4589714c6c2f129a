"""String expressions for export data: numbers, phone numbers, email addresses and CSV records."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

from orderloom.functions.times import format_time

# 18 digits always fit a bigint.
_INTEGER_PATTERN = r"\A-?[0-9]{1,18}"

# Shared CSV grammar: a field either contains no quotes, or is quoted with inner quotes doubled.
_UNQUOTED = '[^",]*+'
_IN_QUOTES = '(?:[^"]++|"")*+'
_CSV_FIELD_PATTERN = f'(?:"{_IN_QUOTES}"|{_UNQUOTED})'


def is_integer(text: Column) -> Column:
    """Check whether text is an optional minus sign followed by up to 18 digits."""
    return text.rlike(_INTEGER_PATTERN + r"\z")


def is_decimal(text: Column) -> Column:
    """Check whether text is an integer followed by a decimal point and more digits."""
    return text.rlike(_INTEGER_PATTERN + r"\.[0-9]+\z")


def parse_integer(text: Column) -> Column:
    """Parse an integer, including the spreadsheet form ``155000.0``. Return null if invalid."""
    return F.when(
        text.rlike(_INTEGER_PATTERN + r"(\.0)?\z"),
        F.substring_index(text, ".", 1).cast("long"),
    )


def parse_decimal(text: Column) -> Column:
    """Parse a number with up to six decimal places, without rounding. Return null otherwise."""
    return F.when(
        text.rlike(_INTEGER_PATTERN + r"(\.[0-9]{1,6})?\z"), text.cast("decimal(24,6)")
    )


def pad_phone(phone: Column, width: int, truncate: bool = False) -> Column:
    """Left-pad a phone number to restore leading zeros lost in numeric conversion.

    Longer numbers and empty strings are unchanged, unless ``truncate`` forces every value to
    exactly ``width`` characters.
    """
    text = phone.cast("string")
    padded = F.lpad(text, width, "0")
    if truncate:
        return padded
    return F.when(F.length(text).between(1, width), padded).otherwise(text)


def normalise_email(email: Column) -> Column:
    """Trim an email address and lowercase its ASCII letters; null if it has no ``@``."""
    return F.when(
        email.contains("@"),
        F.translate(F.trim(email), ascii_uppercase, ascii_lowercase),
    )


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def is_csv_record(text: Column) -> Column:
    """Check whether text is a CSV record with valid quoting."""
    return text.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z")


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text is a partial CSV record that ends inside a quoted field."""
    return text.rlike(rf'\A(?:{_CSV_FIELD_PATTERN},)*+"{_IN_QUOTES}\z')


def has_unpaired_quote(text: Column) -> Column:
    """Check whether text has an odd number of quotes. Much cheaper than parsing the quoting."""
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))) % 2 == 1


def csv_tokens(record: Column) -> Column:
    """Split a CSV record into fields without outer quotes, stopping at any malformed quoting.

    If the whole record is valid, the array ends with a sentinel: a lone quote, which can never be
    a field token.
    """
    field_pattern = rf'(?<="){_IN_QUOTES}(?=",)|(?<!"){_UNQUOTED}(?=,)|"\z'
    head = F.substring_index(record, '"', 1)
    tail = F.substr(record, F.length(head) + 1)

    # Every comma before the first quote is a delimiter, so only the remainder needs the regex.
    def extract_tokens(head_fields: Column) -> Column:
        remainder = F.concat(F.element_at(head_fields, -1), tail, F.lit(',"'))
        tail_fields = F.regexp_extract_all(
            remainder, F.lit(rf'\G("?)({field_pattern})\1,?'), 2
        )
        return F.concat(F.slice(head_fields, 1, F.size(head_fields) - 1), tail_fields)

    return F.transform(F.array(F.split(head, ",")), extract_tokens)[0]


def csv_value(token: Column) -> Column:
    """Unescape a token from ``csv_tokens``. Empty fields, quoted or not, become null."""
    return F.replace(null_if_empty(token), F.lit('""'), F.lit('"'))


def csv_token_count(tokens: Column) -> Column:
    """Count the fields in a ``csv_tokens`` array; null if the quoting is malformed."""
    return F.when(F.try_element_at(tokens, F.lit(-1)) == '"', F.size(tokens) - 1)


def csv_field_count(record: Column) -> Column:
    """Count the fields in a CSV record; null if its quoting is malformed."""
    return F.transform(F.array(csv_tokens(record)), csv_token_count)[0]


def format_value(value: Column, data_type: DataType) -> Column:
    """Format any value as a string. Local timestamps always include microseconds."""
    return (
        format_time(value)
        if isinstance(data_type, TimestampNTZType)
        else value.cast("string")
    )
