"""Running totals along a sort order, without moving a whole group into one task.

Ranks, ROC and precision-recall curves and token positions all need, for each row, the sum of
some counts over the rows that come before it in an order. A window partitioned only by the
group key sends a whole group to one task, which fails when one key holds a large share of
the data. ``running_totals`` materialises its (already reduced) input once, range-partitions it on
(key, order) into contiguous buckets, materialises those with a reliable checkpoint (so a retried
task sees the same buckets), turns per-bucket totals (at most buckets + keys rows) into offsets,
and adds to each row's bucket offset a running sum inside its bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.session import checkpoint_root, shuffle_partitions

# Rows that one task sorts for a running sum, about; more rows make more buckets.
ROWS_PER_BUCKET = 1_000_000


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    sums: Sequence[str],
    descending: bool = False,
    buckets: int | None = None,
    groups: DataFrame | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Add ``<s>_before`` for each column in ``sums``: its total over earlier rows of the group.

    ``(keys, order)`` must be unique in ``df``; reduce ties to one row per order value first.
    ``groups`` holds some of the keys' columns; if given, only rows of its values are returned.
    ``carried`` names columns of long values, such as texts: they are not sorted with the rest, but
    move once, to meet the totals of their row.
    """
    keys = list(keys)
    if carried:
        checkpoint_root(df.sparkSession)
        rows = df.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
        totals = running_totals(rows.drop(*carried), keys, order, sums, descending, buckets, groups)
        return totals.join(rows.select("_row", *keys, *carried), ["_row", *keys]).drop("_row")
    order_col = F.col(order).desc() if descending else F.col(order).asc()
    # the input (already reduced to one row per order value) is materialised once in the shared
    # checkpoint folder: the count and the totals then read it instead of recomputing its
    # lineage, and a lost executor cannot change what either of them sees
    spark = df.sparkSession
    checkpoint_root(spark)
    df = df.checkpoint(eager=True)
    n_buckets = buckets or max(shuffle_partitions(spark), df.count() // ROWS_PER_BUCKET + 1)
    # range partitioning of a checkpointed input samples the same rows on every attempt, and
    # the bucket ids are materialised so offsets and rows agree
    ranged = (
        df.repartitionByRange(n_buckets, *[F.col(k) for k in keys], order_col)
        .withColumn("_bucket", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    bucket_totals = ranged.groupBy("_bucket", *keys).agg(
        *[F.sum(s).alias(f"_total_{s}") for s in sums]
    )
    w_offsets = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = bucket_totals.select(
        "_bucket",
        *keys,
        *[F.coalesce(F.sum(f"_total_{s}").over(w_offsets), F.lit(0)).alias(f"_offset_{s}")
          for s in sums],
    )
    if groups is not None:
        # left out here, a group costs a row per bucket instead of all of its rows
        offsets = offsets.join(groups, groups.columns, "left_semi")
    w_local = Window.partitionBy("_bucket", *keys).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    out = ranged.join(offsets, ["_bucket", *keys], "inner")
    for s in sums:
        out = out.withColumn(
            f"{s}_before",
            F.col(f"_offset_{s}") + F.coalesce(F.sum(s).over(w_local), F.lit(0)),
        )
    return out.drop("_bucket", *[f"_offset_{s}" for s in sums])


def previous_rows(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Add ``previous``: the ``columns`` of the row before in its key's ``order``, null for the first.

    ``(key, order)`` must be unique in ``df``. Rows are range-partitioned, so a key with very many
    rows covers several buckets; a bucket's first row finds its predecessor in the last row of the
    bucket before, of which there is one per bucket.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    df = df.checkpoint()
    place = [key, *order]
    n_buckets = buckets or max(shuffle_partitions(spark), df.count() // ROWS_PER_BUCKET + 1)
    ranged = df.repartitionByRange(n_buckets, *place).withColumn("_bucket", F.spark_partition_id()).checkpoint()
    row = F.struct(*columns)
    ends = ranged.groupBy("_bucket").agg(F.max_by(F.struct(F.col(key).alias("key"), row.alias("row")), F.struct(*place)).alias("_end"))
    before = ends.select("_bucket", F.lag("_end").over(Window.orderBy("_bucket")).alias("_end"))  # a row per bucket
    inside = F.lag(row).over(Window.partitionBy("_bucket", key).orderBy(*order))
    across = F.when(F.col("_end.key") == F.col(key), F.col("_end.row"))
    return (ranged.join(F.broadcast(before), "_bucket")
            .withColumn("previous", F.coalesce(inside, across)).drop("_bucket", "_end"))
