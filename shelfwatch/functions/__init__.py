"""Column -> Column expressions applied to whole tables (text, URLs, money, formats)."""

from shelfwatch.functions.formats import (
    alert_summary_text,
    encode_payload,
    iso_timestamp,
    json_object,
    payload_image_url,
    utc_date,
)
from shelfwatch.functions.money import (
    absolute_difference,
    availability_group,
    change_bucket,
    change_direction,
    change_magnitude,
    decimal_or_zero,
    duration_seconds,
    effective_price,
    is_discounted,
    percentage_difference,
    safe_ratio,
)
from shelfwatch.functions.text import (
    archive_file_name,
    category_from_url,
    clean_text,
    id_from_href,
    id_from_url,
    normalize_availability,
    normalize_currency,
    parse_price,
)
from shelfwatch.functions.urls import remove_dot_segments, with_normalized_url, with_resolved_url

__all__ = [
    "absolute_difference",
    "alert_summary_text",
    "archive_file_name",
    "availability_group",
    "category_from_url",
    "change_bucket",
    "change_direction",
    "change_magnitude",
    "clean_text",
    "decimal_or_zero",
    "duration_seconds",
    "effective_price",
    "encode_payload",
    "id_from_href",
    "id_from_url",
    "is_discounted",
    "iso_timestamp",
    "json_object",
    "normalize_availability",
    "normalize_currency",
    "parse_price",
    "payload_image_url",
    "percentage_difference",
    "remove_dot_segments",
    "safe_ratio",
    "utc_date",
    "with_normalized_url",
    "with_resolved_url",
]
