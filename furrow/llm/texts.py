"""Words, lines and documents as the text operators of this package see them.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return). A null
text has no words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.plans.tables import table_path
from furrow.session import ensure_checkpoint_dir, make_python_importable

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def word_array(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for a null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda w: w != "")


def split_words(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8 bytes (``bytes.split`` splits at the same six characters)."""
    return text.encode().split() if text else []


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, with the session prepared for Python workers and checkpoints."""
    make_python_importable(spark)
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(table_path(tables_dir, name))
