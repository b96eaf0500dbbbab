"""The enrichment stream equals the batch enrichment and survives a replayed batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from furrow.plans import payments, streams
from furrow.plans.tables import read_table
from furrow.streaming import enrich_stream


def test_stream_equals_batch_and_looks_each_key_up_once(spark, tables_dir, scratch):
    raw = read_table(spark, tables_dir, "farm_payments")
    lo, hi = raw.agg(F.min("source_row"), F.max("source_row")).first()
    step = (hi - lo) // 3 + 1
    for i in range(3):
        raw.filter((F.col("source_row") >= lo + i * step) & (F.col("source_row") < lo + (i + 1) * step)) \
            .coalesce(1).write.parquet(f"{scratch}/in/range={i}")
    stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
    got = streams.incremental_enrich(spark, tables_dir, stream, out_dir=f"{scratch}/out")
    want = payments.geocode_enrich(spark, tables_dir).select(*streams.STREAM_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    lookup = enrich_stream.read_lookup(spark, f"{scratch}/out")
    assert lookup.select("batch_id").distinct().count() == 3
    assert lookup.count() == lookup.select("address_geocode_key").distinct().count()


def test_replayed_batch_repeats_nothing(spark, tables_dir, scratch):
    raw = read_table(spark, tables_dir, "farm_payments")
    first, second = raw.filter("source_row % 2 = 0"), raw.filter("source_row % 2 = 1")
    enricher = enrich_stream.IncrementalEnricher(
        payments.cached_lookup(spark, tables_dir),
        enrich_stream.answers_lookup(payments.reply_lookup(spark, tables_dir)),
        f"{scratch}/out",
    )
    enricher(first, 0)
    enricher(second, 1)
    enricher(second, 1)  # the same batch again, as after a stop before its commit
    out = enrich_stream.read_enriched(spark, f"{scratch}/out")
    assert out.count() == raw.count() == out.select("source_row").distinct().count()
    lookup = enrich_stream.read_lookup(spark, f"{scratch}/out")
    assert lookup.count() == lookup.select("address_geocode_key").distinct().count()


def test_batches_open_a_bounded_number_of_folders(spark, tables_dir, scratch):
    raw = read_table(spark, tables_dir, "farm_payments")
    enricher = enrich_stream.IncrementalEnricher(
        payments.cached_lookup(spark, tables_dir),
        enrich_stream.answers_lookup(payments.reply_lookup(spark, tables_dir)),
        f"{scratch}/out", snapshot_batches=2,
    )
    for i in range(6):
        enricher(raw.filter(F.col("source_row") % 6 == i), i)
        assert len(enricher.answer_folders(spark, i + 1)) <= 3
    lookup = enrich_stream.read_lookup(spark, f"{scratch}/out")
    assert lookup.count() == lookup.select("address_geocode_key").distinct().count()
    assert enrich_stream.read_enriched(spark, f"{scratch}/out").count() == raw.count()


def test_restart_resumes_after_the_last_finished_batch(spark, tables_dir, scratch):
    raw = read_table(spark, tables_dir, "farm_payments")
    lo, hi = raw.agg(F.min("source_row"), F.max("source_row")).first()
    step = (hi - lo) // 4 + 1

    def add_range(i):
        raw.filter((F.col("source_row") >= lo + i * step) & (F.col("source_row") < lo + (i + 1) * step)) \
            .coalesce(1).write.parquet(f"{scratch}/in/range={i}")

    def run():
        stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
        return streams.incremental_enrich(spark, tables_dir, stream, out_dir=f"{scratch}/out",
                                          checkpoint_dir=f"{scratch}/checkpoint")

    add_range(0)
    add_range(1)
    first = run()
    assert first.count() == raw.filter(F.col("source_row") < lo + 2 * step).count()
    add_range(2)
    add_range(3)
    second = run()
    assert second.count() == raw.count() == second.select("source_row").distinct().count()
    lookup = enrich_stream.read_lookup(spark, f"{scratch}/out")
    assert lookup.select("batch_id").distinct().count() == 4
    assert lookup.count() == lookup.select("address_geocode_key").distinct().count()


def test_a_batch_in_one_file_is_worked_on_by_all_cores(spark, tables_dir, scratch):
    answers = enrich_stream.answers_lookup(payments.reply_lookup(spark, tables_dir))
    stored = spark.sparkContext._jsc.getPersistentRDDs
    before, partitions = set(stored()), []

    def lookup(pending):
        pending.count()
        partitions.extend(rdd.getNumPartitions() for key, rdd in stored().items() if key not in before)
        return answers(pending)

    raw = spark.read.parquet(f"{tables_dir}/farm_payments.parquet").coalesce(1)
    enrich_stream.IncrementalEnricher(payments.cached_lookup(spark, tables_dir), lookup, f"{scratch}/out")(raw, 0)
    assert max(partitions) >= spark.sparkContext.defaultParallelism > 1
