"""State names for addresses that carry a full state name.

The lookup service accepts loan addresses written with the full state name.
Only the 48 contiguous states and the District of Columbia are supported;
Alaska, Hawaii and the territories are left out on purpose.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.functions.text import ColumnOrName, clean_text, zip5

# USPS abbreviation and proper name of the 48 contiguous states and DC.
CONTIGUOUS_STATE_NAMES: dict[str, str] = {
    "AL": "Alabama", "AZ": "Arizona", "AR": "Arkansas", "CA": "California",
    "CO": "Colorado", "CT": "Connecticut", "DE": "Delaware", "DC": "District of Columbia",
    "FL": "Florida", "GA": "Georgia", "ID": "Idaho", "IL": "Illinois", "IN": "Indiana",
    "IA": "Iowa", "KS": "Kansas", "KY": "Kentucky", "LA": "Louisiana", "ME": "Maine",
    "MD": "Maryland", "MA": "Massachusetts", "MI": "Michigan", "MN": "Minnesota",
    "MS": "Mississippi", "MO": "Missouri", "MT": "Montana", "NE": "Nebraska",
    "NV": "Nevada", "NH": "New Hampshire", "NJ": "New Jersey", "NM": "New Mexico",
    "NY": "New York", "NC": "North Carolina", "ND": "North Dakota", "OH": "Ohio",
    "OK": "Oklahoma", "OR": "Oregon", "PA": "Pennsylvania", "RI": "Rhode Island",
    "SC": "South Carolina", "SD": "South Dakota", "TN": "Tennessee", "TX": "Texas",
    "UT": "Utah", "VT": "Vermont", "VA": "Virginia", "WA": "Washington",
    "WV": "West Virginia", "WI": "Wisconsin", "WY": "Wyoming",
}


def _state_lookup() -> Column:
    entries: dict[str, str] = dict(CONTIGUOUS_STATE_NAMES)
    entries.update({name.upper(): name for name in CONTIGUOUS_STATE_NAMES.values()})
    return F.create_map(*[F.lit(v) for v in chain.from_iterable(entries.items())])


def state_name(c: ColumnOrName) -> Column:
    """Proper state name for an abbreviation or full name in any case, else null."""
    return F.try_element_at(_state_lookup(), F.upper(clean_text(c)))


def full_address_key(
    street: ColumnOrName, city: ColumnOrName, state: ColumnOrName, zip_code: ColumnOrName
) -> Column:
    """``Street, City, State Name, ZIP5`` with the case of street and city kept.

    Null when any part is missing, including a state outside the contiguous
    48 and DC.
    """
    sep = F.lit(", ")
    return F.concat(clean_text(street), sep, clean_text(city), sep, state_name(state), sep, zip5(zip_code))
