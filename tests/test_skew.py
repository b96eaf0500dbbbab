"""The real enrichment jobs split an address that a large part of the rows share across tasks."""

from __future__ import annotations

import pytest

from furrow.plans import payments

SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    # equal addresses compress well, so the hot partition is little larger in bytes than in these few rows
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.0",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.mark.parametrize(("job", "table", "key"), [
    (payments.geocode_enrich, "farm_payments", "source_row"),
])
def test_hot_address_is_split_and_every_row_kept(spark, tables_dir, job, table, key):
    saved = {k: spark.conf.get(k, None) for k in SMALL_PARTITIONS}
    for k, v in SMALL_PARTITIONS.items():
        spark.conf.set(k, v)
    try:
        joined = job(spark, tables_dir)
        rows = joined.collect()
        expected = spark.read.parquet(f"{tables_dir}/{table}.parquet").count()
        assert len(rows) == expected == len({r[key] for r in rows})
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in plan and "skew=true" in plan
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
