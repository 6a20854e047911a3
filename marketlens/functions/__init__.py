"""Column expressions used across the jobs."""

from marketlens.functions.parsing import (
    epoch_second,
    epoch_text,
    hour_start,
    iso_utc_timestamp,
    quote_double,
    utc_date,
)
from marketlens.functions.text import blank_text, standardize_source, tokens

__all__ = [
    "blank_text",
    "epoch_second",
    "epoch_text",
    "hour_start",
    "iso_utc_timestamp",
    "quote_double",
    "standardize_source",
    "tokens",
    "utc_date",
]
