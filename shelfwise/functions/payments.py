"""Payment flags and sender fields of the stored fair ledger."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import col_

# Flag texts the ledger accepts, matched exactly and case-sensitively.
CASH_FLAGS = ["1", "t", "true", "True"]
TRANSFER_FLAGS = ["0", "f", "false", "False"]


def cash_flag(c) -> Column:
    """True for a cash flag, false for a transfer flag, null otherwise (TRUE, yes, null)."""
    c = col_(c)
    return F.when(c.isin(CASH_FLAGS), F.lit(True)).when(c.isin(TRANSFER_FLAGS), F.lit(False))


def detail_cash_flag(c) -> Column:
    """The detail view's rule: cash only when the stored text is exactly ``True``."""
    return F.coalesce(col_(c) == F.lit("True"), F.lit(False))


def whole_number(c) -> Column:
    """Text holding a whole number → bigint; anything else (or overflow) → null."""
    text = F.trim(col_(c))
    return F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("long"))


def none_as_null(c) -> Column:
    """The literal text ``None`` stands for a missing value."""
    c = col_(c)
    return F.when(c != F.lit("None"), c)
