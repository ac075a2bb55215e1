"""Column-level helpers: ids and labels, time slots and keys, clamping and text formatting."""

from voltfleet.functions.columns import (
    asset_number,
    canonical_asset_id,
    clamp,
    date_keys,
    day_from_file_name,
    format_fixed,
    global_module_id,
    rule_severity,
    sensor_label,
    short_module_id,
    slot_date,
    slot_start,
    time_parts,
    title_case,
)
