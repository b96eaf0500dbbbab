"""Similarity join of address keys: the located address that a key without a match most likely misspells.

A key with at most k typing errors still holds one of k + 1 equal pieces of
the right spelling, in nearly the same place. So each located key is cut into
pieces, each unmatched key gives the few substrings that could be such a piece,
and only keys that share one are compared. This is exact: no pair within k
edits is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.operators.enrich import KEY

MAX_EDITS = 2


def house_number(key: Column) -> Column:
    """The digits before the first comma; another number is another house, not a typing error."""
    return F.regexp_replace(F.substring_index(key, ",", 1), "[^0-9]", "")


def piece_places(max_edits: int) -> list[tuple[int, int, int]]:
    """(length difference, piece, shift) of every place where an intact piece can stand.

    With edits spread over k + 1 pieces, some piece i is intact with at most i
    edits before it and k - i after it. The edits before it bound its shift, those
    after it bound the shift that remains.
    """
    return [
        (longer, piece, shift)
        for longer in range(-max_edits, max_edits + 1)
        for piece in range(max_edits + 1)
        for shift in range(-piece, piece + 1)
        if abs(longer - shift) <= max_edits - piece
    ]


def _signature(key: Column, house: Column, length: Column, piece: int, shift: int, pieces: int) -> Column:
    """Hash of one piece of a key of ``length`` characters, read from ``key`` at the piece's place plus ``shift``, and its ``house`` number."""
    start = F.floor(length * piece / pieces).cast("int")
    size = F.floor(length * (piece + 1) / pieces).cast("int") - start
    at = start + shift
    whole = (length > 0) & (at >= 0) & (at + size <= F.length(key))
    return F.when(whole, F.xxhash64(house, length, F.lit(piece), F.substring(key, at + 1, size)))


def nearest_spellings(unmatched: DataFrame, located: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """For each unmatched key its nearest located key within ``max_edits``: the repair table.

    Both tables have an ``address_geocode_key`` column; repeated keys count
    once; null and empty keys are left out. The house number must agree. Gives
    the key, ``suggested_key`` (the least edit distance, ties by code-point
    order), ``edit_distance`` and ``candidates``, how many located keys have
    that distance. Keys without a candidate have no row.
    """
    pieces = max_edits + 1
    right = located.select(F.col(KEY).alias("suggested_key")).dropna().distinct().withColumn("house", house_number(F.col("suggested_key")))
    key = F.col("suggested_key")
    right = right.select("suggested_key", F.explode(F.array(*[_signature(key, F.col("house"), F.length(key), i, 0, pieces) for i in range(pieces)])).alias("sign"))
    key = F.col(KEY)
    signs = [_signature(key, F.col("house"), F.length(key) - longer, i, shift, pieces) for longer, i, shift in piece_places(max_edits)]
    left = unmatched.select(KEY).dropna().distinct().withColumn("house", house_number(key)).select(KEY, F.explode(F.array_compact(F.array(*signs))).alias("sign"))
    near = (
        left.join(right, "sign")
        .withColumn("edit_distance", F.levenshtein(KEY, "suggested_key", max_edits))
        .filter((F.col("edit_distance") >= 0) & (house_number(F.col(KEY)) == house_number(F.col("suggested_key"))))
        .select(KEY, "suggested_key", "edit_distance")
        .distinct()  # a pair may share several pieces
    )
    by_distance = near.groupBy(KEY, "edit_distance").agg(F.min("suggested_key").alias("suggested_key"), F.count("*").alias("candidates"))
    best = by_distance.groupBy(KEY).agg(F.min(F.struct("edit_distance", "suggested_key", "candidates")).alias("best"))
    return best.select(KEY, "best.suggested_key", "best.edit_distance", "best.candidates")
