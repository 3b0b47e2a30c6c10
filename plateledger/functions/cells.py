"""Column expressions that clean one raw cell. All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plateledger.schema import SENTINELS

INT_MAX = 2147483647
# More countdown days than this overflow the int range whatever the clock says.
MAX_COUNTDOWN_DAYS = INT_MAX // 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Trims ASCII spaces from both ends; other white space is kept."""
    return F.trim(_col(c))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, or null when nothing is left."""
    return F.nullif(trim_spaces(c), F.lit(""))


def is_sentinel(c: str | Column) -> Column:
    """True when the trimmed, upper-cased cell is null, empty, N/A, NA, NULL or NONE."""
    return F.upper(F.coalesce(trim_spaces(c), F.lit(""))).isin(*SENTINELS)


def sentinel_to_null(c: str | Column) -> Column:
    """The cell itself, or null when it is a sentinel."""
    return F.when(~is_sentinel(c), _col(c))


def parse_amount(c: str | Column) -> Column:
    """Whole number from a price or bid cell.

    Sentinels give null; otherwise every non-digit is deleted and the rest is
    read as an int, null when nothing is left or it exceeds the int range.
    Signs and decimal points are deleted too, so '12.50' gives 1250.
    """
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.when(~is_sentinel(c), digits.try_cast("int"))


def countdown_label(c: str | Column) -> Column:
    """The time-to-go label: trimmed, null if empty. 'N/A' is kept."""
    return blank_to_null(c)


def classify_listing(current_offer: str | Column) -> Column:
    """'fixed_price' when the raw offer is a sentinel, else 'auction'."""
    return F.when(is_sentinel(current_offer), F.lit("fixed_price")).otherwise(F.lit("auction"))


def plate_key(c: str | Column) -> Column:
    """Deletes all but ASCII letters, digits and spaces, trims; empty gives null.

    Case, inner spaces and a 'TI ' prefix are kept.
    """
    kept = F.regexp_replace(F.coalesce(_col(c), F.lit("")), "[^0-9A-Za-z ]", "")
    return F.nullif(F.trim(kept), F.lit(""))


def plate_label(c: str | Column) -> Column:
    """Plate text as layout B's capture writes it.

    Null gives ''; the separator dot becomes a space, each run of Unicode
    white space becomes one space, and the ends are stripped.
    """
    dotted = F.translate(F.coalesce(_col(c), F.lit("")), "•", " ")
    collapsed = F.regexp_replace(dotted, r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def first_nonempty_text(*cols: str | Column) -> Column:
    """The first candidate that is not null or empty, stripped of white space.

    A white-space-only candidate counts as non-empty, so it wins and strips
    to ''.
    """
    picked = F.coalesce(*[F.nullif(_col(c), F.lit("")) for c in cols])
    return F.regexp_replace(picked, r"^(?U)\s+|(?U)\s+$", "")


def effective_price(current_offer: str | Column = "current_offer", starting_price: str | Column = "starting_price") -> Column:
    """Current offer, or the starting price when there is no offer."""
    return F.coalesce(_col(current_offer), _col(starting_price))
