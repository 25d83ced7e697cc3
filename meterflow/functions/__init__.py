"""Column expressions: reading times, units and file paths."""

from meterflow.functions.paths import base_name, is_versioned_file, site_id_from_path
from meterflow.functions.timestamps import (
    day_first_label,
    epoch_roundtrip,
    hour_of_day,
    looks_day_first,
    looks_year_first,
    parse_day_first,
    parse_reading_time,
    parse_year_first,
    shift_minutes,
)
from meterflow.functions.units import (
    canonical_kwh,
    canonical_label,
    is_recognised_unit,
    job_quantity_kwh,
    job_unit_label,
    normal_unit,
)

__all__ = [
    "base_name", "canonical_kwh", "canonical_label", "day_first_label", "epoch_roundtrip",
    "hour_of_day", "is_recognised_unit", "is_versioned_file", "job_quantity_kwh",
    "job_unit_label", "looks_day_first", "looks_year_first", "normal_unit",
    "parse_day_first", "parse_reading_time", "parse_year_first", "shift_minutes",
    "site_id_from_path",
]
