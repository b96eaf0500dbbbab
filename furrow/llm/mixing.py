"""Mixing sources to target weights: temperature, repetition limit, and a budgeted order of blocks.

1. A source's share of all tokens is raised to an exponent between 0 (all
   sources equal) and 1 (natural shares) and normalised to its weight. The
   smallest exponent that meets the limits is found by bisection.
2. Each source's documents fall into blocks by a hash. A source gets whole
   passes over its blocks plus part of one more, each pass in its own order,
   until its share of the token budget is filled.
3. Blocks carry their position in the mix, so that reading in that order gives
   every source at its weight throughout.

All steps are built-in expressions, aggregates, windows over the table of
blocks, and joins with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from furrow.llm.texts import bound, read_table, word_array
from furrow.operators.joins import broadcast_if_small

BISECTION_STEPS = 50
# Share of a budget by which sums of rounded weights may miss it.
ROUNDING = 1e-12
MAX_BROADCAST_SOURCES = 10_000
MAX_BROADCAST_BLOCKS = 100_000


def source_weights(
    totals: DataFrame, budget_share: float = 1.0, max_repeats: float = 2.0, entropy_share: float = 0.95
) -> DataFrame:
    """Weights of the sources in ``totals`` (``source``, ``tokens``).

    Returns ``source``, ``tokens``, ``share``, ``exponent``, ``weight``,
    ``target_tokens`` and ``repeats`` (passes over the source). The exponent
    is the smallest for which no source is repeated more than ``max_repeats``
    times and the entropy of the weights is at most ``entropy_share`` of that
    of equal weights. Where natural shares break a limit too, they are used.
    Sources without tokens get no weight. The sources are gathered into one
    array: a row per source, not per document.
    """
    if budget_share <= 0 or max_repeats <= 0:
        raise ValueError("budget_share and max_repeats must be positive")
    shares = F.col("shares")
    spread = lambda x, a: F.transform(x, lambda p: F.pow(p, a))
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda s, v: s + v)

    def too_flat(exponent: Column) -> Column:
        def judged(raw: Column) -> Column:
            def limits(z: Column) -> Column:
                repeats = F.array_max(F.zip_with(raw, shares, lambda r, p: r / z / p)) * budget_share
                entropy = total(F.transform(raw, lambda r: -(r / z) * F.log(r / z)))
                return (repeats > max_repeats) | (entropy > entropy_share * F.log(F.size(shares)) + 1e-9)

            return bound(total(raw), limits)

        return bound(spread(shares, exponent), judged)

    def halve(range_: Column, _: Column) -> Column:
        middle = (range_["low"] + range_["high"]) / 2
        flat = too_flat(middle)
        return bound(
            flat,
            lambda f: F.struct(
                F.when(f, middle).otherwise(range_["low"]).alias("low"),
                F.when(f, range_["high"]).otherwise(middle).alias("high"),
            ),
        )

    start = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(BISECTION_STEPS)), start, halve)["high"]
    gathered = (
        totals.where("tokens > 0")
        .groupBy()
        .agg(F.array_sort(F.collect_list(F.struct("source", "tokens"))).alias("sources"))
        .where(F.size("sources") > 0)
        .withColumn("total", F.aggregate("sources", F.lit(0).cast("long"), lambda s, x: s + x["tokens"]))
        .withColumn("shares", F.transform("sources", lambda x: x["tokens"] / F.col("total")))
        .withColumn("exponent", F.when(too_flat(F.lit(0.0)), found).otherwise(F.lit(0.0)))
        .withColumn("norm", total(spread(shares, F.col("exponent"))))
    )
    weight = F.pow(F.col("share"), F.col("exponent")) / F.col("norm")
    return (
        gathered.select("total", "exponent", "norm", F.explode("sources").alias("s"))
        .select("total", "exponent", "norm", "s.source", "s.tokens", (F.col("s.tokens") / F.col("total")).alias("share"))
        .withColumn("weight", weight)
        .withColumn("target_tokens", F.col("weight") * F.col("total") * budget_share)
        .withColumn("repeats", F.col("target_tokens") / F.col("tokens"))
        .select("source", "tokens", "share", "exponent", "weight", "target_tokens", "repeats")
    )


def schedule_blocks(blocks: DataFrame, seed: int = 0) -> DataFrame:
    """The passes of each block: ``source``, ``block``, ``pass`` and ``position`` in [0, 1).

    ``blocks`` has ``source``, ``block``, ``block_tokens``, and the source's
    ``tokens`` and ``repeats``. Every pass takes the blocks of a source in an
    order of its own. The last, partial pass stops before the block that would
    exceed the source's budget, so a source misses its target by less than one
    block and never goes over it.
    """
    in_order = Window.partitionBy("source", "pass").orderBy(F.xxhash64(F.lit(seed), "pass", "block"), "block")
    return (
        blocks.withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil("repeats").cast("int") - 1)))
        .withColumn("through", F.sum("block_tokens").over(in_order))
        .where(F.col("pass") * F.col("tokens") + F.col("through") <= F.col("repeats") * F.col("tokens") * (1 + ROUNDING))
        .withColumn(
            "position",
            (F.col("pass") + (F.col("through") - F.col("block_tokens")) / F.col("tokens")) / F.col("repeats"),
        )
        .select("source", "block", "pass", "position")
    )


def mix_sources(
    docs: DataFrame,
    tokens: Column,
    key: str = "doc_id",
    source: str = "source",
    budget_share: float = 1.0,
    max_repeats: float = 2.0,
    entropy_share: float = 0.95,
    block_tokens: int = 1_000_000,
    min_blocks: int = 100,
    seed: int = 0,
) -> DataFrame:
    """The rows of ``docs`` in the mix, once per pass, with ``mix_pass``, ``mix_block`` and ``mix_position``.

    ``tokens`` gives a document's length. The budget is ``budget_share`` times
    all tokens. A block holds about ``block_tokens`` tokens, or a
    ``min_blocks``-th of a small source. Sort by ``mix_position`` and
    ``mix_block`` to read the mix. A null source is a source of its own. A
    null or zero length weighs nothing; such documents go with their block, and
    a source of only such documents is left out. Repeated rows are kept and
    count each. An empty table gives an empty mix. Columns of ``docs`` named
    like the three new ones are replaced.
    """
    length = F.coalesce(tokens, F.lit(0)).cast("long")
    # a null source must join like any other, so sources are compared in a spelled-out form
    name = F.to_json(F.struct(F.col(source).alias("s")))
    totals = docs.groupBy(name.alias("source")).agg(F.sum(length).alias("tokens"))
    weights = source_weights(totals, budget_share, max_repeats, entropy_share).checkpoint()
    weights = weights.withColumn(
        "n_blocks", F.greatest(F.lit(min_blocks), F.ceil(F.col("tokens") / block_tokens).cast("int"))
    )
    placing = weights.select(F.col("source").alias("_mix_source"), "n_blocks").withColumnRenamed("n_blocks", "_mix_n")

    def placed(rows: DataFrame) -> DataFrame:
        joined = rows.withColumn("_mix_source", name).join(
            broadcast_if_small(placing, MAX_BROADCAST_SOURCES), "_mix_source"
        )
        block = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.col("_mix_n")).cast("int")
        return joined.withColumn("mix_block", block).drop("_mix_n")

    sizes = (
        placed(docs.select(key, source, length.alias("_mix_tokens")))
        .groupBy(F.col("_mix_source").alias("source"), F.col("mix_block").alias("block"))
        .agg(F.sum("_mix_tokens").alias("block_tokens"))
    )
    schedule = schedule_blocks(sizes.join(weights, "source"), seed).checkpoint()
    schedule = schedule.select(
        F.col("source").alias("_mix_source"),
        F.col("block").alias("mix_block"),
        F.col("pass").alias("mix_pass"),
        F.col("position").alias("mix_position"),
    )
    rows = placed(docs.drop("mix_pass", "mix_block", "mix_position"))
    mixed = rows.join(broadcast_if_small(schedule, MAX_BROADCAST_BLOCKS), ["_mix_source", "mix_block"])
    kept = [c for c in docs.columns if c not in ("mix_pass", "mix_block", "mix_position")]
    return mixed.select(*kept, "mix_pass", "mix_block", "mix_position")


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents, without their texts: which document is read in which pass and where."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", F.size(word_array(F.col("text"))).cast("long").alias("n_words")
    )
    return mix_sources(docs, F.col("n_words"))
