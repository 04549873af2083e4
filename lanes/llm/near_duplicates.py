"""Near-duplicate documents by min-max hashing.

A document's set holds its distinct word shingles. Under each permutation (here a multiplication of the
64-bit shingle hashes by an odd number) both the smallest and the largest value are kept, so a signature
of 2p values needs p passes over the set. Bands of the signature propose documents to compare, and every
link is confirmed on the full sets.

Documents with equal sets are one class, of which one document is compared. Within a band's bucket all
classes are first compared with the bucket's first class. That links most of a large group at linear
cost; only classes that are then still apart from the bucket's largest component are compared with the
whole bucket, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanes.llm.common import by_key, checkpointed, document_key, free_name, text_slices, written
from lanes.llm.components import connected_components, random_place
from lanes.llm.shingles import mix, ngrams, shingle_sets

PERMUTATIONS = 128
ROWS = 6  # values of the signature in a band: 42 bands miss a pair at 0.75 with probability 0.0003, at 0.8 with 0.000003, and more often for sets of a few shingles
BLOCK = 2000  # rows of each side that are compared in one task, on average
BLOCK_SHINGLES = 2_000_000  # and their shingles, which bound its memory where texts are long
_FACTORS = np.random.default_rng(5).integers(1, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Minimum and maximum of each non-empty set under every permutation, one row per set."""
    found = np.zeros((len(offsets) - 1, 2 * PERMUTATIONS), np.uint64)
    full = np.diff(offsets) > 0
    if full.any():
        starts = offsets[:-1][full]
        for k, factor in enumerate(_FACTORS):
            values = sets * factor
            found[full, 2 * k] = np.minimum.reduceat(values, starts)
            found[full, 2 * k + 1] = np.maximum.reduceat(values, starts)
    return found


def band_keys(signature: np.ndarray) -> np.ndarray:
    """Hash of each band, which also depends on the band's number."""
    bands = signature.shape[1] // ROWS
    keys = np.zeros((len(signature), bands), np.uint64)
    for band in range(bands):
        keys[:, band] = ngrams(signature[:, band * ROWS : (band + 1) * ROWS].reshape(-1), ROWS)[::ROWS] + np.uint64(band)
    return mix(keys).view(np.int64)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document: size and 128-bit digest of its set, and its band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                sets, offsets = shingle_sets(texts, words)
                sizes = np.diff(offsets)
                totals = [np.cumsum(np.append(np.uint64(0), mix(sets + np.uint64(k))), dtype=np.uint64) for k in (1, 2)]
                digests = [(t[offsets[1:]] - t[offsets[:-1]]).view(np.int64) for t in totals]
                keys = band_keys(signatures(sets, offsets))
                bands = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * keys.shape[1], keys.reshape(-1))
                yield pa.record_batch(
                    [batch["doc_id"][first : first + len(texts)], pa.array(sizes), *map(pa.array, digests), bands],
                    names=["doc_id", "n_shingles", "digest", "digest2", "bands"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(sketch, "doc_id long, n_shingles long, digest long, digest2 long, bands array<long>")


def _sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The full shingle set of each class in `nodes`, from the document that stands for it."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                sets, offsets = shingle_sets(texts, words)
                shingles = [sets[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.record_batch([batch["node"][first : first + len(texts)], pa.array(shingles, pa.binary())], names=["node", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string")).join(by_key(nodes), "node")
    found = texts.mapInArrow(full, "node long, shingles binary")
    return found.groupBy("node").agg(F.max("shingles").alias("shingles"))  # one of an id that is repeated


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = ([np.frombuffer(s.as_buffer(), np.uint64) for s in batch[c]] for c in ("sa", "sb"))
            kept = pa.array([_linked(x, y, percent) for x, y in zip(left, right, strict=True)], pa.bool_())
            yield pa.record_batch([batch["a"], batch["b"]], names=["a", "b"]).filter(kept)

    with_a = pairs.join(by_key(sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))), "a")
    with_both = with_a.join(by_key(sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))), "b")
    return with_both.select("a", "b", "sa", "sb").mapInArrow(confirm, "a long, b long")


def _links_in_blocks(apart: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components that are linked by a row of `apart` and any row of its bucket, compared block by block.

    Both have bucket, node, component and n_shingles. A bucket of any size is dealt out as a grid of blocks.
    """

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        parts = F.greatest(F.count("*") / F.lit(BLOCK), F.sum("n_shingles") / F.lit(BLOCK_SHINGLES))
        return rows.groupBy("bucket").agg(F.ceil(parts).cast("int").alias(name))

    def spot(count: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    grid = blocks(apart, "across").join(by_key(blocks(members, "down")), "bucket")
    left = apart.join(by_key(grid), "bucket").withColumn("x", spot("across")).withColumn("y", every("down")).withColumn("side", F.lit(0))
    right = members.join(by_key(grid), "bucket").withColumn("y", spot("down")).withColumn("x", every("across")).withColumn("side", F.lit(1))
    columns = ["bucket", "x", "y", "side", "node", "component"]
    dealt = left.select(columns).unionByName(right.select(columns)).join(by_key(sets), "node")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["side", "node"])
        rest, other = block[block.side == 0], block[block.side == 1]
        shingles = [np.frombuffer(s, np.uint64) for s in other.shingles]
        sizes = np.array([len(s) for s in shingles])
        merged, owner = np.concatenate([*shingles, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(shingles)), sizes)
        order = np.argsort(merged)
        merged, owner = merged[order], owner[order]
        components, links = other.component.to_numpy(), []
        for component, own in zip(rest.component, rest.shingles, strict=True):
            own = np.frombuffer(own, np.uint64)
            first = np.searchsorted(merged, own)
            counts = np.searchsorted(merged, own, side="right") - first
            holders = owner[np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
            both = np.bincount(holders, minlength=len(sizes))
            near = (100 * both >= percent * (sizes + len(own) - both)) & (components != component)
            links += [(component, c) for c in np.unique(components[near])]
        return pd.DataFrame(sorted(set(links)), columns=["a", "b"], dtype="int64")

    return dealt.groupBy("bucket", "x", "y").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Per row of `docs`: doc_id, n_shingles, component_id and kept.

    Documents are linked where 100 * intersection >= percent * union of their sets; `component_id` is the
    smallest doc_id that links reach, and `kept` marks the documents that are their own. A null or blank
    text has an empty set and is linked with nothing. Rows with an equal doc_id are one document. A row
    without doc_id joins the component of documents with an equal set; if there is none, its component_id
    is null and it is kept. Other columns of `docs` are ignored.
    """
    sketches = written(_sketches(docs, words), "sketches")
    classes = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("digest", "digest2")
    classes = written(classes.agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles")), "classes")
    rows = classes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min(random_place("node"))["to"].alias("head"), F.count("*").alias("n")).where("n > 1")
    near = checkpointed(rows.join(by_key(shared.select("bucket", "head")), "bucket"))
    sets = written(_sets(docs, near.select("node").distinct(), words), "shingle_sets")

    links = checkpointed(_confirmed(near.where("node != head").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct(), sets, percent))
    components = connected_components(links)
    placed = near.join(by_key(components), "node", "left").select("bucket", "node", "n_shingles", F.coalesce("component", "node").alias("component"))
    largest = placed.groupBy("bucket", "component").count().groupBy("bucket")
    largest = largest.agg(F.max(F.struct("count", "component"))["component"].alias("main"), F.count("*").alias("parts")).where("parts > 1")
    mixed = checkpointed(placed.join(by_key(largest), "bucket"))
    more = _links_in_blocks(mixed.where("component != main"), mixed, sets, percent)
    # Every node of a bucket takes its component; links found later join whole components.
    joined = connected_components(more)
    components = near.select("node").distinct().join(by_key(components), "node", "left").withColumn("component", F.coalesce("component", "node"))
    components = components.join(by_key(joined.select(F.col("node").alias("component"), F.col("component").alias("whole"))), "component", "left")
    components = components.select("node", F.coalesce("whole", "component").alias("component"))

    # A class of equal sets is a component of its own unless links reach it.
    classes = classes.select("digest", "digest2", "node").join(by_key(components), "node", "left")
    classes = checkpointed(classes.withColumn("component", F.coalesce("component", "node")))
    named = classes.groupBy("component").agg(F.min("node").alias("component_id"))
    named = classes.join(by_key(named), "component").select("digest", "digest2", "component_id")
    found = sketches.select("doc_id", "n_shingles", "digest", "digest2").join(by_key(named), ["digest", "digest2"], "left")
    found = found.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """The rows of `docs` that stay when each group of near-duplicates leaves one document.

    Rows that repeat a document, with equal doc_id and text, leave one row as well. Rows without doc_id are
    compared like all others; each text among them is a document.
    """
    key = free_name(docs, "_key")
    keyed = docs.withColumn(key, document_key())
    found = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"), words, percent)
    dropped = found.where("not kept").select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(by_key(dropped), key, "left_anti").dropDuplicates([key, "text"]).select(docs.columns)
