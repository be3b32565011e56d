"""Exact running medians of very long series, without gathering a series.

The median of the values at or before a row is one or two order statistics
of that prefix: the k-th smallest for k = (c + 1) div 2 and k = c div 2 + 1,
where c counts the usable values so far. Every row looks its statistics up
at once, by a descent over value codes:

* distinct values get dense integer codes in value order, numbered from a
  distributed sort by the sizes of the sorted partitions;
* each level of the descent fixes `radix_bits` more bits of the wanted code.
  A query holds the code bits fixed so far (its node) and the rank still to
  find inside that node. It needs, per digit, how many values of its prefix
  lie in its node with that next digit. That is a running count over the
  values and queries of the node in step order. It is computed within
  blocks of `block` steps, and block totals are carried through a blocked
  exclusive scan, so no window partition holds more than one block of a
  node, however long the series.

Work is O(n log n / radix_bits) over ceil(code bits / radix_bits) levels,
and each level is checkpointed. Results equal Spark's `percentile(x, 0.5)`
over the running frame: NULL and NaN are skipped, and an even count takes
the mean of the two middle values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.operators.quantiles import usable
from seriesflow.plans.joins import attach_small
from seriesflow.session import checkpoint_root


def dense_codes(df: DataFrame, v: str) -> DataFrame:
    """(v, _code): the distinct non-null values of column `v`, with codes 0,
    1, 2, ... in ascending value order."""
    distinct = df.select(v).where(F.col(v).isNotNull()).distinct()
    ordered = (
        distinct.orderBy(v)
        .select(v, F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per sorted partition: a single window over it stays small.
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return ordered.join(F.broadcast(offsets), "_pid").select(v, (F.col("_off") + index).alias("_code"))


def _digit_counts(elems: DataFrame, queries: DataFrame, key: str, shift: int, radix_bits: int, block: int,
                  scan_block: int) -> DataFrame:
    """Queries with `_t{d}`: how many values at or before the query's step
    share its node and have digit d at `shift`."""
    from seriesflow.operators.series import exclusive_scan

    radix = 1 << radix_bits
    blk = F.floor(F.col("_s") / block).cast("long")
    e = elems.select(
        key, F.shiftright("_code", shift + radix_bits).alias("_node"), "_s",
        F.shiftright("_code", shift).bitwiseAND(radix - 1).alias("_digit"),
    ).withColumn("_blk", blk)
    q = queries.withColumn("_blk", blk)
    u = e.select(key, "_node", "_blk", (F.col("_s") * 2).alias("_pos"), "_digit").unionByName(
        q.withColumn("_pos", F.col("_s") * 2 + 1), allowMissingColumns=True
    )
    w = Window.partitionBy(key, "_node", "_blk").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    local = u.withColumns(
        {f"_l{d}": F.sum(F.when(F.col("_digit") == d, 1).otherwise(0)).over(w) for d in range(radix)}
    ).where(F.col("_digit").isNull() & F.col("_qid").isNotNull())

    # Block totals per node, with a zero row for every block a query sits in,
    # so each query's block receives the totals of all earlier blocks.
    ones = e.select(key, "_node", "_blk", *[(F.col("_digit") == d).cast("long").alias(f"_b{d}") for d in range(radix)])
    zeros = q.select(key, "_node", "_blk").distinct().select(
        key, "_node", "_blk", *[F.lit(0).cast("long").alias(f"_b{d}") for d in range(radix)]
    )
    totals = ones.unionByName(zeros).groupBy(key, "_node", "_blk").agg(
        *[F.sum(f"_b{d}").alias(f"_b{d}") for d in range(radix)]
    ).withColumn("_kn", F.struct(key, "_node")).withColumnRenamed("_blk", "_bpos")
    carried = exclusive_scan(totals, "_kn", "_bpos", {f"_c{d}": ("sum", f"_b{d}") for d in range(radix)}, scan_block)
    carried = carried.select(F.col("_kn")[key].alias(key), F.col("_kn")["_node"].alias("_node"),
                             F.col("_bpos").alias("_blk"), *[f"_c{d}" for d in range(radix)])
    joined = local.join(carried, [key, "_node", "_blk"], "left")
    return joined.select(
        *queries.columns,
        *[(F.col(f"_l{d}") + F.coalesce(F.col(f"_c{d}"), F.lit(0))).cast("long").alias(f"_t{d}") for d in range(radix)],
    )


def _descend(counted: DataFrame, radix_bits: int, extra: list[str]) -> DataFrame:
    """Moves each query into the child node that holds its rank."""
    radix = 1 << radix_bits
    cum, short, before = F.lit(0).cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long")
    for d in range(radix):
        cum = cum + F.col(f"_t{d}")
        miss = (cum < F.col("_k")).cast("long")
        short = short + miss
        before = before + miss * F.col(f"_t{d}")
    return counted.select(
        *extra, "_s", "_qid",
        (F.shiftleft(F.col("_node"), radix_bits) + short).alias("_node"),
        (F.col("_k") - before).alias("_k"),
    )


def prefix_medians(rows: DataFrame, key: str, step: str, value: str, row_id: str, name: str,
                   radix_bits: int = 4, block: int = 1024, scan_block: int = 1024) -> DataFrame:
    """(key, row_id, name): the exact median of `value` over every row of
    the same key whose `step` is at most this row's (steps are distinct
    within a key). NULL while no usable value has been seen."""
    checkpoint_root(rows.sparkSession)
    base = rows.select(key, row_id, F.col(step).cast("long").alias("_s"), usable(value).alias("_v"))
    codes = dense_codes(base, "_v").checkpoint(eager=True)
    top = codes.agg(F.max("_code")).first()[0]
    if top is None:
        return base.select(key, row_id, F.lit(None).cast("double").alias(name))
    levels = max(1, -(-int(top).bit_length() // radix_bits))
    elems = attach_small(base.where(F.col("_v").isNotNull()), codes, "_v").select(key, "_s", "_code")
    elems = elems.checkpoint(eager=True)
    radix = 1 << radix_bits

    # Level 0: every row is a query at the root; its counts give c, then its ranks.
    root = base.select(key, row_id, "_s", F.lit(0).cast("long").alias("_node"), F.lit(0).cast("long").alias("_qid"))
    counted = _digit_counts(elems, root, key, radix_bits * (levels - 1), radix_bits, block, scan_block)
    n = sum((F.col(f"_t{d}") for d in range(1, radix)), F.col("_t0"))
    ranks = F.when(n % 2 == 1, F.array(F.lit(1), F.lit(0))).otherwise(F.array(F.lit(1), F.lit(2)))
    counted = counted.withColumn("_c", n).where(F.col("_c") > 0).select(
        "*", F.explode(F.filter(ranks, lambda r: r > 0)).alias("_which")
    ).withColumn("_k", F.when(F.col("_which") == 1, F.floor((F.col("_c") + 1) / 2)).otherwise(F.floor(F.col("_c") / 2) + 1).cast("long"))
    extra = [key, row_id, "_which", "_c"]
    queries = _descend(counted, radix_bits, extra).checkpoint(eager=True)
    for level in range(1, levels):
        shift = radix_bits * (levels - 1 - level)
        counted = _digit_counts(elems, queries, key, shift, radix_bits, block, scan_block)
        queries = _descend(counted, radix_bits, extra).checkpoint(eager=True)

    found = attach_small(queries, codes.select(F.col("_code").alias("_node"), "_v"), "_node")
    pair = found.groupBy(key, row_id).agg(
        F.max(F.when(F.col("_which") == 1, F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_which") == 2, F.col("_v"))).alias("_hi"),
    )
    median = F.when(F.col("_hi").isNull(), F.col("_lo")).otherwise(F.lit(0.5) * F.col("_lo") + F.lit(0.5) * F.col("_hi"))
    return base.select(key, row_id).join(pair.select(key, row_id, median.alias(name)), [key, row_id], "left")
