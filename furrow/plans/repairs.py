"""Recovering places for payments whose address had no match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import enrich, nearest, spellings
from furrow.plans.payments import ingested_payments, resolved_lookup

NO_GEOGRAPHY = "00000000000"  # the tract of a match without state, county and tract
ZIP_DIGITS = (5, 4, 3)


def payment_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct address keys of the payments with their lookup outcome and number of payments."""
    keys = ingested_payments(spark, tables_dir).filter(F.col(enrich.KEY).isNotNull()).groupBy(enrich.KEY).agg(
        F.count("*").alias("payment_count"), F.first("address_street").alias("address_street")
    )
    return enrich.attach_lookup(keys, resolved_lookup(spark, tables_dir))


def repair_addresses(unmatched: DataFrame, located: DataFrame) -> DataFrame:
    """Coordinates and tract for unmatched address keys that misspell a located one.

    ``located`` holds the matched keys with their lookup columns. See
    :func:`furrow.operators.spellings.nearest_spellings` for what counts as a
    misspelling.
    """
    places = located.select(
        F.col(enrich.KEY).alias("suggested_key"), F.col("address_latitude").alias("latitude"),
        F.col("address_longitude").alias("longitude"), "census_tract",
    )
    found = spellings.nearest_spellings(unmatched, located)
    return found.join(places, "suggested_key").select(enrich.KEY, "suggested_key", "edit_distance", "candidates",
                                                      "latitude", "longitude", "census_tract")


def po_box_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An approximate place and tract for each PO Box address: the located address nearest to the middle of its ZIP area.

    PO Boxes are half of all payments without a match. A box's area is the
    located addresses whose ZIP code has the most leading digits in common with
    its own, three at least; without any, only its key and payments are given.
    """
    addresses = payment_addresses(spark, tables_dir).withColumn("zip", F.right(enrich.KEY, F.lit(5))).checkpoint()
    is_located = (
        (F.col("geocode_status") == "matched") & F.col("address_latitude").isNotNull() & F.col("address_longitude").isNotNull()
        & F.coalesce(F.col("census_tract") != NO_GEOGRAPHY, F.lit(False))
    )
    area = F.explode(F.array(*[F.struct(F.lit(n).alias("zip_digits"), F.left("zip", F.lit(n)).alias("prefix")) for n in ZIP_DIGITS])).alias("area")
    located = addresses.where(is_located).select(
        F.col(enrich.KEY).alias("nearest_key"), F.col("address_latitude").alias("latitude"), F.col("address_longitude").alias("longitude"), "census_tract", "zip"
    )
    boxes = addresses.where(F.col("is_po_box") & ~is_located).select(enrich.KEY, "payment_count", "zip")
    by_area = located.select("latitude", "longitude", area)
    middles = by_area.groupBy("area").agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    closest_area = boxes.select("zip").distinct().select("zip", area).join(middles.select("area"), "area").groupBy("zip").agg(F.max("area").alias("area"))
    closest_area = closest_area.checkpoint()
    wanted = middles.join(closest_area.select("area").distinct(), "area").checkpoint()

    # The area's own addresses bound how far the nearest one is.
    middle = wanted.select("area", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    away = nearest.distance_km(F.col("_lat"), F.col("_lon"), F.col("latitude"), F.col("longitude"))
    reach = by_area.join(middle, "area").groupBy("area").agg(F.min(away).alias("reach_km"))
    found = nearest.nearest_places(wanted.join(reach, "area"), located, "area", "nearest_key").join(located.select("nearest_key", "census_tract"), "nearest_key")
    areas = wanted.select("area", F.col("latitude").alias("area_latitude"), F.col("longitude").alias("area_longitude")).join(found, "area")
    return boxes.join(closest_area, "zip", "left").join(areas, "area", "left").select(
        enrich.KEY, "payment_count", "area.zip_digits", "area_latitude", "area_longitude", "nearest_key", "distance_km", "census_tract"
    )
