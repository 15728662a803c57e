"""Scalar column expressions: field splitting, trimming, names and dates."""

from marquee.functions.dates import VISIT_SPAN, days_between, strict_date, utc_date
from marquee.functions.fields import (
    CONTROL_AND_SPACE,
    block_key,
    field,
    field_count,
    jvm_trim,
    split_fields,
    strict_int,
    strip_trailing_empty_fields,
)
from marquee.functions.names import (
    DEFAULT_THRESHOLD,
    is_accepted,
    name_similarity,
    name_tokens,
    overlap_score,
    shared_tokens,
)

__all__ = [
    "CONTROL_AND_SPACE",
    "DEFAULT_THRESHOLD",
    "VISIT_SPAN",
    "block_key",
    "days_between",
    "field",
    "field_count",
    "is_accepted",
    "jvm_trim",
    "name_similarity",
    "name_tokens",
    "overlap_score",
    "shared_tokens",
    "split_fields",
    "strict_date",
    "strict_int",
    "strip_trailing_empty_fields",
    "utc_date",
]
