"""Text cleaning, parsing and key building for payment records.

All functions return Spark columns built from built-in functions. None of
them raises on bad input: a value that cannot be read becomes null, which is
how the payment sheets mark missing data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Unicode white space (the characters Java's (?U)\s matches), the no-break space included.
_WHITESPACE_CHARS = (
    "\t\n\u000b\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Text that is clean already: printable ASCII words with one space between them.
_CLEAN_TEXT = r"^[!-~]++(?: [!-~]++)*+\z"

# A plain decimal: optional sign, digits, optional point and digits.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# ISO date, optionally followed by a time of day; the first group is the date.
_ISO_DATE = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T].*)?$"

# Month and day before a year, separated by slashes or dashes.
_MONTH_DAY = r"^([0-9]{1,2})[/-]([0-9]{1,2})[/-]"

# Endings of month/day/year dates and the ISO form of each: two-digit years from 69 belong to the 1900s, the rest to the 2000s.
_MDY_TO_ISO = {
    "([0-9]{4})$": "$3-$1-$2",
    "(69|[7-9][0-9])$": "19$3-$1-$2",
    "([0-9]{2})$": "20$3-$1-$2",
}

# A delivery line that starts with P, O, BOX, allowing a dot and spaces after P and O.
_PO_BOX = r"(?i)^P\.?\s*O\.?\s*BOX"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: ColumnOrName) -> Column:
    """Collapse white-space runs to one space, trim, and make empty text null.

    Most cells are clean already, which one short pattern tells. In the others
    every Unicode white-space character becomes a plain space by a character
    map before runs are collapsed.
    """
    text = _col(c).cast("string")
    spaced = F.translate(text, _WHITESPACE_CHARS, " " * len(_WHITESPACE_CHARS))
    cleaned = F.trim(F.regexp_replace(spaced, " {2,}", " "))
    return F.when(text.rlike(_CLEAN_TEXT), text).when(text.rlike(f"[^{_WHITESPACE_CHARS}]"), cleaned)


def has_text(c: ColumnOrName, but_not_first: str = "") -> Column:
    """True when text has more than white space and begins, after that, with none of ``but_not_first``.

    Reads no further than the first such character, however long the text.
    """
    return F.coalesce(_col(c).rlike(rf"\A[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}{but_not_first}]"), F.lit(False))


def match_name(c: ColumnOrName) -> Column:
    """Clean text in upper case: the form payee names are matched in."""
    return F.upper(clean_text(c))


def zip5(c: ColumnOrName) -> Column:
    """The first run of five consecutive digits anywhere in the clean text, else null.

    Short codes are never padded: ``2134`` stays unreadable.
    """
    return F.regexp_substr(clean_text(c), F.lit(r"[0-9]{5}"))


def parse_amount(c: ColumnOrName) -> Column:
    """Read clean text as a plain decimal number; ``$``, commas and words give null."""
    return F.regexp_extract(clean_text(c), _PLAIN_DECIMAL, 0).try_cast("double")


def parse_mdy(c: ColumnOrName) -> Column:
    """Parse a payment date written as text.

    ``YYYY-MM-DD`` (optionally followed by a time) is read as that date;
    otherwise month/day/year with ``/`` or ``-`` separators. Two-digit years
    69-99 are 19xx and 00-68 are 20xx. Impossible dates such as ``2/30/2019``
    and unreadable text give null.
    """
    iso = clean_text(c)
    for ending, order in _MDY_TO_ISO.items():
        iso = F.regexp_replace(iso, _MONTH_DAY + ending, order)
    # Each step reads its text once: a cell's code stays short, and the JVM compiles it.
    return F.regexp_extract(iso, _ISO_DATE, 1).try_cast("date")


def address_key(street: ColumnOrName, city: ColumnOrName, state: ColumnOrName, zip_5: ColumnOrName) -> Column:
    """``STREET, CITY, ST, ZIP5`` in upper case; null when any part is null.

    Punctuation inside the parts is kept.
    """
    sep = F.lit(", ")
    return F.concat(
        F.upper(_col(street)), sep, F.upper(_col(city)), sep, F.upper(_col(state)), sep, _col(zip_5)
    )


def is_po_box(c: ColumnOrName) -> Column:
    """True when a delivery line starts with a PO Box spelling; null is false."""
    return F.coalesce(_col(c).rlike(_PO_BOX), F.lit(False))


def split_coordinates(c: ColumnOrName) -> tuple[Column, Column]:
    """Split ``lon,lat`` text at its first comma into (longitude, latitude) doubles.

    A part that is missing or not a number is null.
    """
    parts = F.split(_col(c), ",", 2)
    lon = F.try_element_at(parts, F.lit(1)).try_cast("double")
    lat = F.try_element_at(parts, F.lit(2)).try_cast("double")
    return lon, lat


def pad_code(c: ColumnOrName, width: int) -> Column:
    """Left-pad a code with zeros to ``width``; longer codes are kept whole, never cut."""
    c = _col(c)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def tract_geoid(
    state: ColumnOrName, county: ColumnOrName, tract: ColumnOrName, matched: Column | None = None
) -> Column:
    """Eleven-character census tract id from state, county and tract codes.

    Dots are removed from the tract code; the three parts are zero-padded to
    2, 3 and 6 characters (a null or empty part counts as empty) and joined.
    The id is null when a part is too long to fit, or when ``matched`` is
    given and false. A match with no geography therefore yields
    ``00000000000``, which still passes a length check.
    """
    st = pad_code(F.coalesce(_col(state), F.lit("")), 2)
    co = pad_code(F.coalesce(_col(county), F.lit("")), 3)
    tr = pad_code(F.regexp_replace(F.coalesce(_col(tract), F.lit("")), r"\.", ""), 6)
    geoid = F.concat(st, co, tr)
    fits = F.length(geoid) == 11
    keep = fits if matched is None else (matched & fits)
    return F.when(keep, geoid)


def to_flag(c: ColumnOrName, text: bool = False) -> Column:
    """A non-null boolean: null is false.

    For text input only ``T``, ``TRUE``, ``True`` and ``true`` are true.
    """
    c = _col(c)
    if text:
        return F.coalesce(c.isin("T", "TRUE", "True", "true"), F.lit(False))
    return F.coalesce(c.cast("boolean"), F.lit(False))


def safe_share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """A ratio that is null when the denominator is zero or null."""
    return F.try_divide(_col(numerator), _col(denominator))
