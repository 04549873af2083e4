"""Random order for training data that is larger than memory, in two passes.

The first pass scatters rows by a seeded hash into buckets that fit in memory; the second shuffles each
bucket (Fisher-Yates) and writes it. Buckets follow each other, and the whole order is cut into shards
whose row counts differ by one at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanes.llm.common import free_name, text_or_empty, written

def shuffled_shards(docs: DataFrame, shards: int = 8, seed: int = 11, bucket_bytes: int = 32 << 20) -> DataFrame:
    """All rows of `docs` with their `shard` (from 0) and `slot` in it (gapless from 0).

    The order depends on the seed and the rows alone. Null ids and texts are allowed; rows that are equal
    in every column are interchangeable. Input columns named like those added are replaced.
    """
    docs = docs.drop("shard", "slot")
    by, within = free_name(docs, "_bucket"), free_name(docs, "_order")
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length(text_or_empty()) + F.lit(64))).first()
    buckets = max(1, -(-(size or 0) // bucket_bytes))
    content = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in ("doc_id", "text")]
    scattered = docs.withColumn(by, F.pmod(F.xxhash64(F.lit(seed), *content), F.lit(buckets)))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in scattered.groupBy(by).count().toLocalIterator():
        counts[bucket] = n
    first = np.cumsum(counts) - counts

    def shuffle(bucket: pa.Table) -> pa.Table:
        number = bucket[by][0].as_py()
        # Tasks may receive the rows in any order: start from one that only the rows decide.
        start = np.argsort(bucket[within].to_numpy(), kind="stable")
        order = np.random.default_rng([seed, number]).permutation(start)
        position = first[number] + np.arange(len(order))
        shard = position * shards // rows
        slot = position + (-shard * rows // shards)  # less the first position of the shard, rounded up
        moved = bucket.drop_columns([by, within]).take(pa.array(order))
        return moved.append_column("shard", pa.array(shard, pa.int32())).append_column("slot", pa.array(slot, pa.int64()))

    schema = docs.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}).schema
    keyed = scattered.withColumn(within, F.xxhash64(F.lit(seed + 1), *content))
    return keyed.groupBy(by).applyInArrow(shuffle, schema)


def write_shards(docs: DataFrame, shards: int = 8, seed: int = 11, bucket_bytes: int = 32 << 20) -> DataFrame:
    """Writes the shards as folders of a new table in the shared work folder and reads it back."""
    ordered = shuffled_shards(docs, shards, seed, bucket_bytes).sortWithinPartitions("shard", "slot")
    return written(ordered, "shards", ("shard",))
