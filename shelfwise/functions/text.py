"""Text cleaning and number reading as native column expressions.

Reports arrive typed by people: no-break spaces, tabs, decimal commas and
space-grouped thousands.  These helpers normalise them inside whole-stage
codegen instead of in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex flag (?U) makes \s match every Unicode white space, no-break
# space included; plain \s and trim() miss U+00A0.
UNICODE_WS_RUN = r"(?U)\s+"

# The same characters, for translate(), which is much faster than a pattern.
UNICODE_WS = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a" \
    "\u2028\u2029\u202f\u205f\u3000"

PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_whitespace(c) -> Column:
    """Collapse runs of any Unicode white space to one space and trim."""
    return F.trim(F.regexp_replace(col_(c), UNICODE_WS_RUN, " "))


def remove_whitespace(c) -> Column:
    """Delete every Unicode white space character."""
    return F.translate(col_(c), UNICODE_WS, "")


def strip_tags(c) -> Column:
    """Delete markup tags without leaving a space; (?s) lets a tag span lines."""
    return F.regexp_replace(col_(c), r"(?s)<.*?>", "")


def capitalize_first(c) -> Column:
    """First character upper case, all others lower case (not per word)."""
    c = col_(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, F.lit(2), F.length(c))))


def strip_outline_number(c) -> Column:
    """Remove a leading outline number from a product name: groups of digits that
    each end in a dot, then white space (``1.2. ring``, but not ``3.5 mm ring``)."""
    return F.regexp_replace(col_(c), r"^([0-9]+[.])+\s+", "")


def local_decimal_text(c) -> Column:
    """Number text with white space removed and a decimal comma made a dot."""
    return F.translate(remove_whitespace(c), ",", ".")


def parse_local_amount(c) -> Column:
    """Money like ``1 300,50`` → decimal(18,2); null when unreadable."""
    text = local_decimal_text(c)
    return F.when(text.rlike(PLAIN_NUMBER),
                  text.try_cast("decimal(38,10)").try_cast("decimal(18,2)"))


def parse_local_count(c) -> Column:
    """Units like ``2,000`` → 2; fractions truncate toward zero; null when unreadable."""
    text = local_decimal_text(c)
    return F.when(text.rlike(PLAIN_NUMBER),
                  text.try_cast("decimal(38,10)").try_cast("long"))
