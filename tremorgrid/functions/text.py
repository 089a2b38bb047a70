"""Whitespace trimming, name normalization and strict JSON parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower, translate

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Turkish letters that appear in source data both with and without diacritics.
ACCENTED = "çğıöşüÇĞİÖŞÜ"
UNACCENTED = "cgiosuCGIOSU"

_WHITE_SPACE_LITERAL = (
    "'" + "".join(f"\\u{ord(character):04x}" for character in WHITE_SPACE) + "'"
)


def trim_whitespace_sql(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace. Spark's ``trim`` only removes plain spaces."""
    return f"btrim({text}, {_WHITE_SPACE_LITERAL})"


def trim_whitespace(text: str) -> Column:
    """Return :func:`trim_whitespace_sql` as a ``Column``."""
    return expr(trim_whitespace_sql(text))


def normalize_name(name: str) -> Column:
    """Trim a name, strip Turkish accents, then lowercase it. Order matters, since 'İ' lowercases to two characters."""
    return lower(translate(trim_whitespace(name), ACCENTED, UNACCENTED))


def parse_json_strict(text: str, schema: str, allow_nan: bool = False) -> Column:
    """Parse the string as exactly one complete JSON value matching ``schema``, or return null.

    On its own, ``from_json`` ignores trailing content and accepts a single object where an array is expected.
    Parsing the string as the first element of a two-element array prevents both. ``allow_nan`` accepts the unquoted
    NaN and Infinity that Python writes.
    """
    options = (
        f"map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', '{allow_nan}')"
    )
    pair = f"from_json(concat('[', {text}, ',null]'), 'array<{schema}>', {options})"
    return expr(
        f"transform(array({pair}), pair -> if(size(pair) = 2 AND get(pair, 1) IS NULL, pair[0], NULL))[0]"
    )
