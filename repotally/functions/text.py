"""String expressions that are independent of the locale and default collation."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from repotally.schemas import UNKNOWN

# The code points that have Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # Most strings are pure ASCII, where the much faster `lower` gives the same result.
    is_ascii = length(text) == octet_length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def ascii_words(text: Column | str) -> Column:
    """Split the text into lowercase ASCII alphanumeric tokens, preserving order."""
    return regexp_extract_all(ascii_lower(text), lit("[a-z0-9]+"), 0)


def is_known(column: str) -> Column:
    """Check that a name, language or owner is neither empty nor the ``UNKNOWN`` placeholder."""
    return ~col(column).isin("", UNKNOWN)
