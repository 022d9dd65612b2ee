"""Shuffled training shards by a two-pass external shuffle, in DataFrame functions only.

The first pass scatters records uniformly into buckets that fit in memory, by a seeded hash.
The second shuffles each bucket (Fisher-Yates, as Spark's ``shuffle`` does it) and writes it to
its shard. A record's shard depends on its key and the number of shards alone: the shard whose
seeded hash of the key is largest takes it. A further shard therefore takes records only into
itself, and every other record stays where it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import scratch_path

# Where buckets begin is broadcast up to this many (24 bytes each), and joined by a shuffle beyond.
MAX_BROADCAST_BUCKETS = 1_000_000
# More shuffle partitions than this cost more to track than they save in memory.
MAX_TASKS = 50_000


def shard_of(key: Column, shards: int) -> Column:
    """The shard from 0 to ``shards - 1`` with the largest hash of ``key``; all null keys share one."""
    draws = F.array(*(F.struct(F.xxhash64(key, F.lit(i)).alias("draw"), F.lit(i).alias("shard")) for i in range(shards)))
    return F.array_max(draws)["shard"]


def write_shards(records: DataFrame, key: str, size: Column, shards: int = 8, seed: int = 42,
                 bucket_bytes: int = 16 << 20, path: str | None = None) -> DataFrame:
    """Write ``records`` in random order to ``shards`` folders and return what was written.

    Returns ``row`` (the input row whole), ``shard`` and ``slot``, the record's place in its shard,
    gapless from 0. ``size`` gives a record's bytes and sets how many buckets of about
    ``bucket_bytes`` there are; only a single record above that size makes a larger bucket.
    Buckets are drawn by row number, so that no key, null key or repeated row fills one of them.
    The files go to ``path``, by default a new folder on shared storage; an empty input gives
    empty shards. A bucket has a task of its own, up to ``MAX_TASKS`` of them. Rows are numbered
    as they are read, so ``records`` should come from stored files: a lost task then numbers
    them again alike.
    """
    spark = records.sparkSession
    path = path or scratch_path(spark, "shards")
    total = records.agg(F.sum(size)).first()[0] or 0
    buckets = total // (shards * bucket_bytes) + 1
    scattered = (records.select(F.struct("*").alias("row"), shard_of(F.col(key), shards).alias("shard"),
                                F.monotonically_increasing_id().alias("number"))
                 .withColumn("bucket", F.pmod(F.xxhash64("number", F.lit(seed)), F.lit(buckets))))
    # Buckets are dealt to tasks by number; hashing would give some tasks several and others none.
    dealt = (scattered.select("number", "row", (F.col("shard") * F.lit(buckets) + F.col("bucket")).alias("part"))
             .withColumn("task", (F.col("part") % MAX_TASKS).cast("int"))
             .repartitionById(min(shards * buckets, MAX_TASKS), "task"))
    # Sorting by row number first makes a repeated task shuffle the same list again.
    shuffled = (dealt.groupBy("task", "part")
                .agg(F.shuffle(F.array_sort(F.collect_list(F.struct("number", "row"))), F.lit(seed)).alias("records"))
                .select("part", F.posexplode("records").alias("place", "record"))
                .select(F.floor(F.col("part") / F.lit(buckets)).cast("int").alias("shard"),
                        (F.col("part") % F.lit(buckets)).alias("bucket"), "place", F.col("record.row").alias("row")))
    shuffled.write.partitionBy("shard").parquet(path)
    written = spark.read.schema(shuffled.schema).parquet(path)
    starts = (written.groupBy("shard", "bucket").count()
              .select("shard", "bucket", (F.sum("count").over(Window.partitionBy("shard").orderBy("bucket"))
                                          - F.col("count")).alias("start")))
    if shards * buckets <= MAX_BROADCAST_BUCKETS:
        starts = F.broadcast(starts)
    return (written.join(starts, ["shard", "bucket"])
            .select("row", "shard", (F.col("start") + F.col("place")).alias("slot")))
