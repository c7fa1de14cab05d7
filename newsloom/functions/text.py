"""Column functions for whitespace handling, tokenization, keyword arrays and URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    concat,
    contains,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sha2,
    split,
    struct,
    to_json,
    trim,
    unhex,
    when,
)

from newsloom.functions.columns import ColumnOrName

#: The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

WORD_CHARACTER = r"[\p{L}\p{Nd}]"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Trim the text and collapse each run of Unicode whitespace into a single space."""
    return trim(regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def is_blank(line: ColumnOrName) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return ~rlike(line, lit(r"[^ \t]"))


def split_lines(text: ColumnOrName) -> Column:
    """Split on CRLF, LF and CR only, since other line separators can appear inside JSON strings."""
    return split(text, r"\r\n|[\r\n]")


def keep_byte_order_mark(text: Column) -> Column:
    """Prefix a leading byte order mark with a space so that readers do not drop it at the start of a file."""
    return when(text.startswith("\ufeff"), concat(lit(" "), text)).otherwise(text)


def words(text: ColumnOrName) -> Column:
    """Tokenize the lowercased text into maximal runs of letters and decimal digits, preserving order."""
    return regexp_extract_all(lower(text), lit(f"{WORD_CHARACTER}+"), 0)


def grams(text: ColumnOrName, sizes: tuple[int, ...] = (2, 3)) -> Column:
    """Extract character n-grams of the given sizes from each word, including overlaps and duplicates."""
    lowercase_text = lower(text)
    return concat(
        *(
            regexp_extract_all(lowercase_text, lit(f"(?=({WORD_CHARACTER}{{{n}}}))"), 1)
            for n in sizes
        )
    )


def or_empty(items: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(items, array())


def distinct_items(items: ColumnOrName) -> Column:
    """Return the distinct non-null elements of an array, treating a null array as empty."""
    return array_except(or_empty(items), array(lit(None)))


def url_host(url: ColumnOrName) -> Column:
    """Extract the lowercased text between ``://`` and the next ``/``, ``?`` or ``#``, or null if ``://`` is missing."""
    return when(
        contains(url, lit("://")), lower(regexp_extract(url, "://([^/?#]*)", 1))
    )


def fingerprint(*columns: ColumnOrName) -> Column:
    """Compute a SHA-256 digest to shuffle in place of long values. Null and empty values hash differently."""
    return unhex(sha2(to_json(struct(*columns)), 256))
