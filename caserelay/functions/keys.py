"""Key parsing for untrusted strings. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID_PATTERN = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)
# Up to 18 digits always fit in a 64-bit integer.
NUMBER_PATTERN = r"\A[0-9]{1,18}\z"


def uuid_key(text: Column) -> Column:
    """Validate a hyphenated UUID and normalize it to lowercase. Whitespace is not trimmed."""
    return F.when(text.rlike(UUID_PATTERN), F.translate(text, "ABCDEF", "abcdef"))


def numeric_key(text: Column) -> Column:
    """Parse ASCII digits as a bigint, allowing surrounding spaces and leading zeros."""
    digits = F.trim(text)
    return F.when(digits.rlike(NUMBER_PATTERN), digits.try_cast("bigint"))
