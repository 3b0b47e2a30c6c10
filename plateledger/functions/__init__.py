"""Scalar column expressions: the building blocks of the cleaning job."""

from plateledger.functions.cells import (
    INT_MAX,
    MAX_COUNTDOWN_DAYS,
    blank_to_null,
    classify_listing,
    countdown_label,
    effective_price,
    first_nonempty_text,
    is_sentinel,
    parse_amount,
    plate_key,
    plate_label,
    sentinel_to_null,
    trim_spaces,
)
from plateledger.functions.paths import base_name, capture_stamp, capture_stamp_text, capture_time, stamp_to_time

__all__ = [
    "INT_MAX",
    "MAX_COUNTDOWN_DAYS",
    "capture_stamp_text",
    "stamp_to_time",
    "base_name",
    "blank_to_null",
    "capture_stamp",
    "capture_time",
    "classify_listing",
    "countdown_label",
    "effective_price",
    "first_nonempty_text",
    "is_sentinel",
    "parse_amount",
    "plate_key",
    "plate_label",
    "sentinel_to_null",
    "trim_spaces",
]
