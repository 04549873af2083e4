"""Best-fit packing of tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut into pieces that fill one each, after a first piece with the
rest. Pieces are then placed from the longest to the shortest, each into the fullest open sequence that
still holds it. Pieces of one length are interchangeable, so a step moves all of them at once: the
sequences ordered by gap, the successor of the length among the gaps claimed, pieces and gaps of a size
matched by rank, the gaps updated, and the next length follows. Steps work on the number of pieces of
each length, so their size is bounded by the sequence length; ranking the pieces and looking up their
places runs on all of them in parallel.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanes.llm.common import written
from lanes.llm.tokens import encoder

_PIECES = "doc_id long, piece int, start long, length long, ids binary, task int, nth long"


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Token ids of each document, with `end_id` at the end, in pieces of `capacity`, of which the first may be shorter.

    `ids` holds little-endian unsigned 32-bit values. `task` and `nth` number the pieces of a length
    within the task that made them. A null text counts as empty and gives one piece with `end_id` alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(tokenizer_file), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encode(text.as_py() or "") + end
                # All pieces but the first are full.
                for piece, stop in enumerate(range((len(ids) - 4) % (4 * capacity) + 4, len(ids) + 1, 4 * capacity)):
                    at = max(stop - 4 * capacity, 0)
                    part = ids[at:stop]
                    length = len(part) // 4
                    rows.append((doc_id.as_py(), piece, at // 4, length, part, task, int(seen[length])))
                    seen[length] += 1
                size += len(ids)
                if size > 1 << 23:
                    yield _batch(rows)
                    rows, size = [], 0
            yield _batch(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, _PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = dict(doc_id=pa.int64(), piece=pa.int32(), start=pa.int64(), length=pa.int64(), ids=pa.binary(), task=pa.int32(), nth=pa.int64())
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))


@dataclass(frozen=True)
class Run:
    """Pieces of one length, by rank from first_rank up to but not at end_rank: each sequence from
    first_sequence on takes the next `each` of them, from `offset` on."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    offset: int


def best_fit(counts: dict[int, int], capacity: int) -> list[Run]:
    """Places for counts[length] pieces of every length, each from 1 to `capacity`."""
    sizes: list[int] = []  # of gaps, ascending
    gaps: dict[int, list[tuple[int, int]]] = {}  # by size: first sequence and number of sequences
    runs, sequences = [], 0

    def leave(size: int, first: int, count: int) -> None:
        if size and count:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, count))

    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            successor = bisect_left(sizes, length)
            if successor < len(sizes):
                size = sizes[successor]
                first, count = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[successor]
            else:
                size, first, count = capacity, sequences, -(-(counts[length] - rank) // (capacity // length))
                sequences += count
            each = size // length
            placed = min(counts[length] - rank, count * each)
            runs.append(Run(length, rank, rank + placed, first, each, capacity - size))
            rank += placed
            full, rest = divmod(placed, each)
            leave(size - each * length, first, full)
            leave(size - rest * length, first + full, 1 if rest else 0)
            leave(size, first + full + bool(rest), count - full - bool(rest))
    return runs


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2, carry: dict[str, Column] | None = None) -> DataFrame:
    """Packs all documents: doc_id, piece, start, length, sequence_id and offset of every piece.

    `carry` names further columns computed from a piece, by default its `ids`; give a digest instead
    where the ids themselves are not needed. Repeated rows and null ids are packed like others; an
    empty table gives no rows. Other columns of `docs` are ignored.
    """
    carry = {"ids": F.col("ids")} if carry is None else carry
    pieces = written(tokenized_pieces(docs, tokenizer_file, capacity, end_id), "pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = best_fit(counts, capacity)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranked = pieces.select("doc_id", "piece", "start", "length", "task", "nth", *[c.alias(n) for n, c in carry.items()]).join(
        by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")), ["task", "length"]
    )
    ranked = ranked.withColumn("rank", F.col("earlier") + F.col("nth"))
    places = docs.sparkSession.createDataFrame(
        [(r.length, r.first_rank, r.end_rank, r.first_sequence, r.each, r.offset) for r in runs],
        "of_length long, first_rank long, end_rank long, first_sequence long, each long, run_offset long",
    )
    # At most some thousand runs: their number is bounded by the lengths and gaps that exist.
    fits = (F.col("length") == F.col("of_length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    step = F.col("rank") - F.col("first_rank")
    return ranked.join(F.broadcast(places), fits).select(
        "doc_id", "piece", "start", "length", *carry,
        (F.col("first_sequence") + F.floor(step / F.col("each"))).alias("sequence_id"),
        (F.col("run_offset") + step % F.col("each") * F.col("length")).alias("offset"),
    )


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The training sequences of `pack_documents`: sequence_id and its ids as an array of pieces' ids in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.transform(parts, lambda p: p["ids"]).alias("ids"), F.sum("length").alias("length"))
