"""How filters of a corpus act together: what each removes in every order in which they can be applied.

Documents are counted by the set of filters that they fail. For every set of filters applied so far, a state, that
tells what is left; an edge from one state to the next removes the difference. Counting the orders that reach a state
and those that go on from the next one tells how many orders run through an edge. These counts weigh the removals for
the Shapley values, and each order's steps are read from the same edges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanes.llm.common import text_or_empty, text_slices

CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"
LATER_BYTES = bytes(range(128, 192))  # of a UTF-8 character
# The filters by letter: under 100 words; under 80 % distinct words; over 10 % capitals; any of the symbols; a repeated text.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")


def failed_alone(text: bytes) -> int:
    """Filters that a text fails by itself, one bit each. Words are cut at ASCII white space."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    code_points = len(text.translate(None, LATER_BYTES))
    failed = [
        len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * code_points,
        len(text) != len(text.translate(None, SYMBOLS)),
    ]
    return sum(1 << k for k, fails in enumerate(failed) if fails)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per language (`part`) and set of failed filters: how many, how many of good quality and how many toxic.

    `docs` has doc_id, lang and text, null texts count as empty and null languages as ''. A text is repeated if a
    smaller doc_id has the same one; rows without doc_id are never repeated, and of rows that share the smallest
    doc_id none is. `labels` has doc_id, quality and toxic; of several labels of one document the highest counts.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                about = batch.slice(first, len(texts))
                digests = pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in texts], pa.binary())
                yield pa.record_batch([about["doc_id"], about["part"], pa.array(map(failed_alone, texts), pa.int32()), digests],
                                      names=["doc_id", "part", "failed", "digest"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), text_or_empty().alias("text"))
    judged = texts.mapInArrow(read, "doc_id long, part string, failed int, digest binary")
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic"))
    judged = judged.join(marked, "doc_id", "left").fillna(False, ["good", "toxic"])
    # Copies are only counted, so a text that very many documents share never meets in one place.
    kind = ["digest", "part", "failed", "good", "toxic"]
    rows = judged.groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n"))
    copies = rows.groupBy(*kind).agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("n_first"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("n_unnamed"))
    smallest = F.min("first").over(Window.partitionBy("digest"))
    copies = copies.withColumn("passing", F.col("n_unnamed") + F.when(F.col("first") == smallest, F.col("n_first")).otherwise(0))
    split = F.explode(F.array(F.struct(F.col("failed"), F.col("passing").alias("n")),
                              F.struct((F.col("failed") + REPEATED).alias("failed"), (F.col("n") - F.col("passing")).alias("n"))))
    return copies.select("part", "good", "toxic", split.alias("s")).groupBy("part", "s.failed").agg(
        F.sum("s.n").alias("docs"), F.sum(F.when(F.col("good"), F.col("s.n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("s.n")).otherwise(0)).alias("toxic"))


def orders_through(n: int) -> dict[tuple[int, int], int]:
    """Of all orders of `n` filters, how many apply filter k right after the set s, for each edge (s, k)."""
    whole = (1 << n) - 1
    reaching, leaving = [1] + [0] * whole, [0] * whole + [1]
    for state in range(1, whole + 1):
        reaching[state] = sum(reaching[state & ~(1 << k)] for k in range(n) if state >> k & 1)
    for state in reversed(range(whole)):
        leaving[state] = sum(leaving[state | 1 << k] for k in range(n) if not state >> k & 1)
    return {(s, k): reaching[s] * leaving[s | 1 << k] for s in range(whole) for k in range(n) if not s >> k & 1}


def order_steps(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each step of each order of the filters does, per part, from counts as of `failure_counts`.

    `filters` names bit k of `failed` by its letter k. Parts have one row per order and step, zeros included; without
    documents there are none. Only counts meet here, at most one row per part and set of filters.
    """
    n, whole = len(filters), (1 << len(filters)) - 1
    passed = F.filter(F.sequence(F.lit(0), F.lit(whole)), lambda s: s.bitwiseAND(F.col("failed")) == 0)
    counts = ["docs", "good", "toxic"]
    left = failures.select("part", F.explode(passed).alias("state"), *counts).groupBy("part", "state").agg(*[F.sum(c).alias(c) for c in counts])
    left = left.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("state", F.struct(*counts)))).alias("left"))

    edge = F.explode(F.array(*[
        F.struct(F.lit(s).alias("state"), F.lit(1 << k).alias("bit"), F.lit(orders).alias("orders")) for (s, k), orders in orders_through(n).items()]))
    edges = left.select("part", "left", edge.alias("e")).select("part", "left", "e.*")
    at = lambda state, what: F.coalesce(F.element_at("left", state)[what], F.lit(0))
    after = F.col("state") + F.col("bit")
    edges = edges.select("part", "state", "bit", "orders", at(after, "docs").alias("kept"), *[
        (at(F.col("state"), c) - at(after, c)).alias(name) for c, name in zip(counts, ["removed", "good_lost", "toxic_lost"])])
    same = Window.partitionBy("part", "bit")
    first, last = F.col("state") == 0, after == whole
    edges = edges.select(
        "*", (F.sum(F.when(first, F.col("removed"))).over(same) - F.col("removed")).alias("redundant"),
        F.sum(F.when(last, F.col("removed"))).over(same).alias("unique_fails"), F.sum(F.col("removed") * F.col("orders")).over(same).alias("shapley"))

    bits = {f: 1 << k for k, f in enumerate(filters)}
    steps = [("".join(order), step, sum(bits[f] for f in order[: step - 1]), bits[order[step - 1]])
             for order in permutations(filters) for step in range(1, n + 1)]
    steps = failures.sparkSession.createDataFrame(steps, "filter_order string, step int, state int, bit int")
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return edges.join(steps, ["state", "bit"]).select("part", "filter_order", "step", *[F.col(c).cast("long") for c in columns])
