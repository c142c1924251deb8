"""Column expressions shared by the operators; all are Spark built-ins."""

from skyledger.functions.columns import (
    band,
    clamp,
    epoch_date,
    label_number,
    nan_to_null,
    strip_whitespace,
    track_key,
)

__all__ = [
    "band",
    "clamp",
    "epoch_date",
    "label_number",
    "nan_to_null",
    "strip_whitespace",
    "track_key",
]
