"""Training passages that hold benchmark items, also edited or paraphrased copies of them.

All word n-grams of the items seed the search, and items shorter than these as a whole: a passage around each
place where one stands is joined with the items it belongs to. In scripts without spaces characters are words. A Smith-Waterman alignment of words then scores how much of the item the passage
holds, in order, with changed, added or missing words counted against it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanes.llm.common import checkpointed, document_key, free_name, text_or_empty, text_slices
from lanes.llm.shingles import ngrams, words

SEED_WORDS = 3
FILTER_BITS = 20
MATCH, MISMATCH, GAP = 2, -1, -1


def alignment(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment of two word sequences as a share of the item's perfect score, from 0 to 1."""
    if not len(item) or not len(passage):
        return 0.0
    steps = np.arange(len(passage) + 1) * -GAP
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH), out=new[1:])
        row = np.maximum.accumulate(new + steps) - steps  # words of the passage that the item lacks
        best = max(best, int(row.max()))
    return best / (MATCH * len(item))


def _seeds(items: DataFrame) -> DataFrame:
    """(item_id, seed, size, words) for every distinct n-gram of the items, with its size and the item's length.

    The seed of an item under three words is the whole item.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                w = words(texts, letters_only=True)
                for k, (a, b) in enumerate(zip(w.offsets[:-1], w.offsets[1:], strict=True)):
                    size = int(min(b - a, SEED_WORDS))
                    seeds = np.unique(ngrams(w.hashes[a:b], size)).view(np.int64) if size else np.zeros(0, np.int64)
                    about = [pa.array([v] * len(seeds), t) for v, t in [(batch["item_id"][first + k].as_py(), pa.int64()), (size, pa.int32()), (int(b - a), pa.int64())]]
                    yield pa.record_batch([about[0], pa.array(seeds), *about[1:]], names=["item_id", "seed", "size", "words"])

    return items.select("item_id", "text").mapInArrow(cut, "item_id long, seed long, size int, words long")


def _filter(seeds: DataFrame) -> np.ndarray:
    """A table of fixed size that tells which hashes may be seeds; the join decides which are."""
    places = np.zeros(1 << FILTER_BITS, bool)
    kept = seeds.select(F.shiftrightunsigned("seed", 64 - FILTER_BITS).alias("place")).distinct()
    for (place,) in kept.toLocalIterator():
        places[place] = True
    return places


def _may_be(places: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return places[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]


def _passages(docs: DataFrame, places: np.ndarray, size: int, margin: int) -> DataFrame:
    """Stretches of documents around possible seeds of `size` words, with the seeds in them and `margin` words on both sides."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                w = words(texts, letters_only=True)
                grams = ngrams(w.hashes, size)
                at = np.flatnonzero(_may_be(places, grams))
                text = np.searchsorted(w.offsets, at, side="right") - 1
                inside = at + size <= w.offsets[text + 1]
                at, text = at[inside], text[inside]
                # Long stretches end after `margin` words; the next one begins `margin` words earlier.
                breaks = np.flatnonzero((np.diff(text) != 0) | (np.diff(at) > margin) | (np.diff((at - w.offsets[text]) // margin) != 0)) + 1
                rows = []
                for seeds, places_ in zip(np.split(at, breaks), np.split(text, breaks), strict=True):
                    if len(seeds):
                        a = max(w.offsets[places_[0]], seeds[0] - margin)
                        b = min(w.offsets[places_[0] + 1], seeds[-1] + size + margin)
                        known = np.unique(grams[seeds]).view(np.int64)
                        rows.append((batch["doc_id"][first + int(places_[0])].as_py(), int(a - w.offsets[places_[0]]), w.hashes[a:b].tobytes(), known))
                ids, starts, passages, known = zip(*rows, strict=True) if rows else [()] * 4
                arrays = [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(passages, pa.binary()), pa.array(known, pa.list_(pa.int64()))]
                yield pa.record_batch(arrays, names=["doc_id", "start", "passage", "seeds"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, start long, passage binary, seeds array<long>")


def contaminated(docs: DataFrame, items: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents that hold an item: doc_id, item_id, score and start, one row per pair.

    `items` has item_id and text. `score` is the aligned share of the item, at least `least`; `start` is the
    word at which the best passage begins. A copy is found if it keeps three consecutive words of the item
    anywhere, and one of a shorter item if it is whole. An item without words is in no document.
    Null texts count as empty, and repeated rows as one document. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    items = items.select(F.col("item_id").cast("long"), text_or_empty().alias("text")).distinct()
    seeds = checkpointed(_seeds(items).distinct())

    # Items of one or two words are rare, so documents are mostly read for seeds of one size.
    lengths = seeds.groupBy("size").agg(F.max("words").alias("longest")).collect()
    passages = docs.sparkSession.createDataFrame([], "doc_id long, start long, passage binary, seeds array<long>")
    for size, longest in sorted(map(tuple, lengths)):
        passages = passages.unionByName(_passages(docs, _filter(seeds.where(F.col("size") == size)), size, margin=longest + longest // 4 + size))
    hits = passages.withColumn("seed", F.explode("seeds")).join(seeds.select("item_id", "seed"), "seed")
    hits = hits.groupBy("doc_id", "start", "passage", "item_id").count()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py().encode() for t in batch["text"]]
            w = words(texts, letters_only=True)
            scores = []
            for a, b, p in zip(w.offsets[:-1], w.offsets[1:], batch["passage"], strict=True):
                item, passage = w.hashes[a:b], np.frombuffer(p.as_py(), np.uint64)
                # The share of the item's words that stand in the passage bounds the score.
                scores.append(alignment(item, passage) if np.isin(item, passage).mean() >= least else 0.0)
            yield pa.record_batch([batch["doc_id"], batch["item_id"], batch["start"], pa.array(scores, pa.float64())], names=["doc_id", "item_id", "start", "score"])

    aligned = hits.join(items, "item_id").select("doc_id", "item_id", "start", "passage", "text")
    aligned = aligned.mapInArrow(align, "doc_id long, item_id long, start long, score double").where(F.col("score") >= least)
    best = aligned.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", (-F.col("start")).alias("back"))).alias("best"))
    return best.select("doc_id", "item_id", "best.score", (-F.col("best.back")).alias("start"))


def without_contaminated(docs: DataFrame, items: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of `docs` that hold no item, with or without doc_id."""
    key = free_name(docs, "_key")
    keyed = docs.withColumn(key, document_key())
    found = contaminated(keyed.select(F.col(key).alias("doc_id"), "text"), items, least)
    return keyed.join(found.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(docs.columns)
