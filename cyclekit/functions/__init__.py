"""Column expressions used by the cleaning and analytic jobs."""

from cyclekit.functions.dates import (
    hour_start,
    iso_day_of_week,
    parse_day_first_date,
    parse_day_first_timestamp,
    seconds_between,
    truncate_to_date,
)
from cyclekit.functions.geo import haversine_km
from cyclekit.functions.missing import is_missing
from cyclekit.functions.text import (
    REMOVED_STATUS,
    WASHINGTON_HOLIDAY_RULES,
    nullify_sentinels,
    override_when,
    replace_rules,
)

__all__ = [
    "REMOVED_STATUS", "WASHINGTON_HOLIDAY_RULES", "haversine_km", "hour_start", "is_missing",
    "iso_day_of_week", "nullify_sentinels", "override_when", "parse_day_first_date",
    "parse_day_first_timestamp", "replace_rules", "seconds_between", "truncate_to_date",
]
