"""Ingest: type the raw payment cells, number the rows and build address keys."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType

from furrow.functions.text import address_key, clean_text, parse_amount, parse_mdy, zip5
from furrow.operators.checks import require_columns
from furrow.operators.ordering import dense_ids

# The fifteen columns of a payment sheet, in sheet order.
RAW_PAYMENT_COLUMNS = [
    "state_fsa_code",
    "state_fsa_name",
    "county_fsa_code",
    "county_fsa_name",
    "formatted_payee_name",
    "address_information_line",
    "delivery_address_line",
    "city_name",
    "state_abbreviation",
    "zip_code",
    "disbursement_amount",
    "payment_date",
    "accounting_program_code",
    "accounting_program_description",
    "accounting_program_year",
]

TEXT_COLUMNS = [c for c in RAW_PAYMENT_COLUMNS if c not in ("disbursement_amount", "payment_date")]

ADDRESS_COLUMNS = [
    "address_street",
    "address_line_aux",
    "address_city",
    "address_state",
    "address_zip5",
    "address_geocode_key",
    "address_is_geocode_ready",
]


def snake_case(names: list[str]) -> list[str]:
    """Headers as snake_case names: ``State FSA Code`` becomes ``state_fsa_code``.

    Runs of non-alphanumeric characters become one underscore; a name that
    repeats gets ``_2``, ``_3`` and so on.
    """
    seen: dict[str, int] = {}
    out = []
    for name in names:
        base = re.sub(r"[^0-9a-z]+", "_", (name or "").strip().lower()).strip("_") or "x"
        seen[base] = seen.get(base, 0) + 1
        out.append(base if seen[base] == 1 else f"{base}_{seen[base]}")
    return out


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` with :func:`snake_case`."""
    return df.toDF(*snake_case(df.columns))


def payment_day(raw: DataFrame) -> Column:
    """The payment date of ``raw`` as a date, whether its cells are text or dates."""
    if isinstance(raw.schema["payment_date"].dataType, (DateType, TimestampType)):
        return F.col("payment_date").cast("date")
    return parse_mdy("payment_date")


def type_payments(raw: DataFrame) -> DataFrame:
    """Clean every text cell, upper-case the state, read the amount and the date.

    Adds ``amount`` (double) and replaces ``payment_date`` with a date. Cells
    that cannot be read become null; no row is dropped.
    """
    require_columns(raw, RAW_PAYMENT_COLUMNS, "payment sheet")
    typed = {c: clean_text(c) for c in TEXT_COLUMNS}
    typed["state_abbreviation"] = F.upper(clean_text("state_abbreviation"))
    typed["amount"] = parse_amount("disbursement_amount")
    typed["payment_date"] = payment_day(raw)
    return raw.withColumns(typed)


def prepare_addresses(df: DataFrame, already_clean: bool = False) -> DataFrame:
    """Add the address parts and the geocode key.

    The street keeps its spelling; city and state are upper case; the ZIP is
    cut to five digits. The key is null when any part is missing, and a row
    is ready for lookup exactly when it has a key. With ``already_clean``
    the address cells were cleaned by :func:`type_payments` and are used as
    they are, so no cell is cleaned twice.
    """
    clean = (lambda c: F.col(c)) if already_clean else clean_text
    parts = {
        "address_street": clean("delivery_address_line"),
        "address_line_aux": clean("address_information_line"),
        "address_city": F.upper(clean("city_name")),
        "address_state": F.upper(clean("state_abbreviation")),
        "address_zip5": F.regexp_substr(clean("zip_code"), F.lit(r"[0-9]{5}")) if already_clean else zip5("zip_code"),
    }
    keyed = df.withColumns(parts).withColumn(
        "address_geocode_key",
        address_key("address_street", "address_city", "address_state", "address_zip5"),
    )
    return keyed.withColumn("address_is_geocode_ready", F.col("address_geocode_key").isNotNull())


def ingest_payments(raw: DataFrame) -> DataFrame:
    """Typed payment rows with address parts and key, one row per input row."""
    return raw.transform(type_payments).transform(lambda df: prepare_addresses(df, already_clean=True))


def with_row_ids(df: DataFrame, order_col: str = "source_row", out_col: str = "row_id") -> DataFrame:
    """Number rows 1, 2, ... in ``order_col`` order (workbook order)."""
    return dense_ids(df, order_col, out_col)


def ingest_profile(ingested: DataFrame) -> DataFrame:
    """One row: all rows, rows with an address key, exact distinct keys."""
    return ingested.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("address_geocode_key").alias("ready_rows"),
        F.count_distinct("address_geocode_key").alias("distinct_keys"),
    )


def column_profile(ingested: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per sheet and column: rows, missing cleaned values and the sheet's date range.

    ``amount`` stands for the disbursement amount and the typed
    ``payment_date`` for the date, so a value that cannot be read counts as
    missing.
    """
    columns = columns or RAW_PAYMENT_COLUMNS
    typed_name = {"disbursement_amount": "amount"}
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.min("payment_date").alias("min_date"),
            F.max("payment_date").alias("max_date")]
    aggs += [
        F.count_if(F.col(typed_name.get(c, c)).isNull()).alias(f"missing__{c}") for c in columns
    ]
    per_sheet = ingested.groupBy("source_sheet_name").agg(*aggs)
    stacked = per_sheet.unpivot(
        ["source_sheet_name", "n_rows", "min_date", "max_date"],
        [f"missing__{c}" for c in columns],
        "column_name",
        "n_missing",
    )
    return stacked.select(
        "source_sheet_name",
        F.regexp_replace("column_name", "^missing__", "").alias("column_name"),
        "n_rows",
        F.col("n_missing").cast("long").alias("n_missing"),
        "min_date",
        "max_date",
    )
