"""Text clean-up expressions: sentinel strings and ordered label rules."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The status written for stations whose removal date is set (spelling as in the station exports).
REMOVED_STATUS = "Installed:Anavailable"

# Ordered (regex, replacement) rules that merge spelling variants of Washington
# holiday names.  Each rule replaces every match, case-sensitively, and sees the
# output of the rules before it; the '.' in "Jr." matches any character.
WASHINGTON_HOLIDAY_RULES: tuple[tuple[str, str], ...] = (
    ("New Year's Day ", "New Year's Day"),
    ("Martin Luther King Jr. Birthday", "Martin Luther King"),
    ("Martin Luther King Jr. Day", "Martin Luther King"),
    ("Washington's Birthday ", "Birthday of Washington"),
    ("Washington's Birthday", "Birthday of Washington(Presidents' Day)"),
    ("Indigenous Peoples' Day", "Columbus Day"),
    ("Columbus Day", "Columbus Day/ Indigenous Peoples' Day"),
)


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nullify_sentinels(col: Column | str, values: Iterable[str] = ("NULL",)) -> Column:
    """Null where the value equals one of ``values`` exactly (case and spaces count)."""
    c = _as_col(col)
    return F.when(~c.isin(*values) | c.isNull(), c)


def override_when(col: Column | str, condition: Column, value) -> Column:
    """``value`` where ``condition`` is true; the original where it is false or null."""
    return F.when(condition, value).otherwise(_as_col(col))


def replace_rules(col: Column | str, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply regex replacement rules in order, each to the previous result; null stays null."""
    c = _as_col(col)
    for pattern, replacement in rules:
        # '$' and '\\' are literal in the replacement texts used here
        c = F.regexp_replace(c, pattern, replacement.replace("\\", "\\\\").replace("$", "\\$"))
    return c
