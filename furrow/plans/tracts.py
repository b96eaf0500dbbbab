"""Research tables by census tract: a balanced panel, dollars spread by county, and a match with the boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from furrow.functions.text import pad_code
from furrow.operators import boundary_match, enrich, neighbours, panel_regression
from furrow.operators.summaries import money_sum, tract_amounts
from furrow.plans.payments import enriched_payments, ingested_payments, resolved_lookup
from furrow.plans.tables import read_table, scratch_dir
from furrow.sources import storage

NO_GEOGRAPHY = "00000000000"  # the code of a match without state, county and tract


def tract_year_panel(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every census tract and year of the treatment panel with its farm payments, zeros included.

    A balanced panel for regressions. Payments that belong to no row of it
    (no tract, no date, or outside the panel) are counted in
    ``payments_outside_panel.csv``, in ``out_dir`` or a new folder.
    """
    cell = ["census_tract", "panel_year"]
    per_tract = Window.partitionBy("census_tract")
    panel = (
        read_table(spark, tables_dir, "tract_panel")
        .groupBy(pad_code(F.col("tract_fips").cast("string"), 11).alias("census_tract"), F.col("panel_year").cast("int").alias("panel_year"))
        .agg(F.coalesce(F.bool_or("treated"), F.lit(False)).alias("treated"))
        .withColumn("first_treated_year", F.min(F.when(F.col("treated"), F.col("panel_year"))).over(per_tract))
        .withColumn("years_since_treatment", F.col("panel_year") - F.col("first_treated_year"))
    )
    # One row per tract, year and payee first, so that payees are counted without a wide shuffle.
    paid = (
        enriched_payments(spark, tables_dir)
        .groupBy("census_tract", F.year("payment_date").alias("panel_year"), F.upper("formatted_payee_name").alias("payee"))
        .agg(F.count("*").alias("n"), money_sum().alias("total"))
        .groupBy(*cell)
        .agg(F.sum("n").alias("payment_count"), F.count("payee").alias("payee_count"), F.sum("total").alias("total"))
        .checkpoint()
    )
    outside = paid.join(panel, cell, "left_anti").agg(
        F.coalesce(F.sum("payment_count"), F.lit(0)).alias("payment_count"),
        F.coalesce(F.sum("total"), F.lit(0)).alias("total_amount"),
    )
    folder = out_dir or storage.run_folder(scratch_dir(spark), "tract-panel")
    storage.audit_csv(outside, f"{folder.rstrip('/')}/payments_outside_panel.csv")
    return panel.join(paid, cell, "left").select(
        *cell, "treated", "first_treated_year", "years_since_treatment",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("payment_count", "payee_count")],
        F.coalesce(F.col("total").cast("double"), F.lit(0.0)).alias("total_amount"),
    )


def treatment_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How treatment of a census tract changes its payments, payees and dollars, from the tract and year panel.

    Tract and year effects are held constant; standard errors allow for
    correlation within tracts.
    """
    outcomes = ["payment_count", "payee_count", "total_amount"]
    found = panel_regression.treatment_estimates(tract_year_panel(spark, tables_dir), outcomes, "treated", "census_tract", "panel_year")
    return found.withColumnRenamed("units", "tracts")


def tract_amounts_allocated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dollars per census tract after spreading payments without a tract over the tracts of their county.

    Most such payments go to PO Boxes. A county's tracts share them in
    proportion to their payment rows in that county. The row with a null tract
    holds what can't be spread, so the total stays the dollars of all payments.
    """
    county = ["state_code", "county_code"]
    cube = (
        enriched_payments(spark, tables_dir)
        .groupBy(
            pad_code("state_fsa_code", 2).alias("state_code"),
            pad_code("county_fsa_code", 3).alias("county_code"),
            F.nullif("census_tract", F.lit(NO_GEOGRAPHY)).alias("census_tract"),
        )
        .agg(F.count("*").alias("n"), money_sum().alias("total"))
        .checkpoint()
    )
    placed = cube.filter("census_tract IS NOT NULL")
    loose = cube.filter("census_tract IS NULL").select(*county, F.col("total").cast("double").alias("loose"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy(*county))
    shares = placed.dropna(subset=county).select(*county, "census_tract", share.alias("share"))
    spread = shares.join(loose, county).groupBy("census_tract").agg(F.sum(F.col("share") * F.col("loose")).alias("allocated"))
    stuck = loose.join(shares, county, "left_anti").agg(F.coalesce(F.sum("loose"), F.lit(0.0)).alias("allocated"))
    allocated = F.coalesce("allocated", F.lit(0.0))
    tracts = placed.groupBy("census_tract").agg(F.sum("total").cast("double").alias("placed")).join(spread, "census_tract", "left")
    rest = stuck.select(F.lit(None).cast("string").alias("census_tract"), F.lit(0.0).alias("placed"), "allocated")
    return tracts.unionByName(rest).select(
        "census_tract", F.col("placed").alias("placed_amount"), allocated.alias("allocated_amount"),
        (F.col("placed") + allocated).alias("total_amount"),
    )


def boundary_tract_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The boundary polygon around each located payment address, beside the tract its lookup returned.

    Lookups return newer tract codes than the boundary files hold; this shows
    which addresses changed tract. Payments are counted per address first.
    """
    counts = ingested_payments(spark, tables_dir).groupBy(enrich.KEY).agg(F.count("*").alias("payment_count"))
    answers = resolved_lookup(spark, tables_dir).filter("geocode_status = 'matched'").select(
        enrich.KEY, F.col("address_latitude").alias("latitude"), F.col("address_longitude").alias("longitude"), "census_tract"
    )
    points = answers.dropna(subset=["latitude", "longitude"]).join(counts, enrich.KEY).checkpoint()
    pairs = boundary_match.containing_polygons(
        points, read_table(spark, tables_dir, "tract_boundaries").select("geoid10", "geometry"), "geoid10"
    )
    found = pairs.groupBy(enrich.KEY).agg(
        F.coalesce(F.max(F.when(F.col("geoid10") == F.col("census_tract"), F.col("geoid10"))), F.min("geoid10")).alias("boundary_tract")
    )
    outcome = (
        F.when(F.col("boundary_tract").isNull(), "no_boundary")
        .when(F.col("boundary_tract") == F.col("census_tract"), "same")
        .otherwise("changed")
    )
    return points.join(found, enrich.KEY, "left").select(
        enrich.KEY, "latitude", "longitude", "census_tract", "boundary_tract", outcome.alias("outcome"), "payment_count"
    )


def tract_hot_spots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Where program dollars cluster: each tract's dollars beside the mean of its neighbours'.

    The mean of ``local_moran`` says how strong clustering is overall; it is
    reported in ``overall.csv``, in ``out_dir`` or a new folder.
    """
    boundaries = read_table(spark, tables_dir, "tract_boundaries").select(F.col("geoid10").alias("GEOID10"), "geometry")
    paid = tract_amounts(enriched_payments(spark, tables_dir)).withColumnRenamed("census_tract", "GEOID10")
    totals = boundaries.select("GEOID10").join(paid, "GEOID10", "left").select("GEOID10", F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"))
    spots = neighbours.local_moran(totals.checkpoint(), neighbours.neighbours(boundaries, "GEOID10"), "GEOID10", "total_amount").checkpoint()
    folder = out_dir or storage.run_folder(scratch_dir(spark), "tract-hot-spots")
    storage.audit_csv(spots.agg(F.avg("local_moran").alias("mean_local_moran")), f"{folder.rstrip('/')}/overall.csv")
    return spots.select("GEOID10", "total_amount", "neighbour_count", "neighbour_mean", "local_moran", "pattern")
