"""Column expressions used by the payment stages.

Every function takes and returns :class:`pyspark.sql.Column` values built
from built-in Spark functions, so they stay inside whole-stage code
generation.
"""

from furrow.functions.text import (
    address_key,
    clean_text,
    is_po_box,
    match_name,
    pad_code,
    parse_amount,
    parse_mdy,
    safe_share,
    split_coordinates,
    to_flag,
    tract_geoid,
    zip5,
)
from furrow.functions.states import full_address_key, state_name

__all__ = [
    "address_key",
    "clean_text",
    "full_address_key",
    "is_po_box",
    "match_name",
    "pad_code",
    "parse_amount",
    "parse_mdy",
    "safe_share",
    "split_coordinates",
    "state_name",
    "to_flag",
    "tract_geoid",
    "zip5",
]
