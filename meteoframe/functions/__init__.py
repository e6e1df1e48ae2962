"""Column-level building blocks: safe casts, hash keys and text printers."""

from meteoframe.functions.casts import local_date, safe_double, safe_timestamp, safe_whole
from meteoframe.functions.keys import NULL_PLACEHOLDER, hash_key, key_part, surrogate_key
from meteoframe.functions.text import (
    double_literal_text,
    plain_double_text,
    tenths_text,
    timestamp_millis_text,
)

__all__ = [
    "NULL_PLACEHOLDER",
    "double_literal_text",
    "hash_key",
    "key_part",
    "local_date",
    "plain_double_text",
    "safe_double",
    "safe_timestamp",
    "safe_whole",
    "surrogate_key",
    "tenths_text",
    "timestamp_millis_text",
]
