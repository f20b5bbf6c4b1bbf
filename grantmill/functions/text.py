"""Column expressions for name normalisation, label formatting and tokenisation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    concat_ws,
    greatest,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    rpad,
    split,
    substring,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null, since the feeds do not distinguish empty from missing."""
    return nullif(text, lit(""))


def full_name(first: Column | str, last: Column | str) -> Column:
    """Join first and last names with a space and trim whitespace; return null if empty."""
    return blank_to_null(btrim(concat_ws(" ", first, last), lit(WHITE_SPACE)))


def company_name(
    organization: Column | str, first: Column | str, last: Column | str
) -> Column:
    """Return the owner's organization name unchanged, falling back to the person's full name."""
    return coalesce(blank_to_null(organization), full_name(first, last))


def name_key(name: Column | str) -> Column:
    """Build a lowercase match key without whitespace or punctuation, keeping accented letters."""
    return blank_to_null(regexp_replace(lower(name), r"[^\p{L}\p{Nd}]+", ""))


def terms(*texts: Column | str) -> Column:
    """Split the texts into lowercase alphabetic tokens, preserving order and duplicates."""
    # Find token boundaries first: lowercasing can expand a letter into a letter and combining mark.
    cleaned = regexp_replace(concat_ws(" ", *texts), r"\P{L}+", " ")
    return array_remove(split(lower(cleaned), " "), "")


def short_label(text: Column | str, width: int) -> Column:
    """Truncate a label to ``width`` code points, defaulting to ``Unknown`` if null or empty."""
    return coalesce(blank_to_null(substring(text, 1, width)), lit("Unknown"))


def pad_right(text: Column | str, width: int) -> Column:
    """Right-pad with spaces to ``width`` code points without truncating longer text."""
    return rpad(text, greatest(length(text), lit(width)), " ")
