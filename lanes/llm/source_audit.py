"""How far the sources of a corpus differ in their words, and which words set a source apart.

Each source of a language gives every common term a smoothed share of its words. Two sources are as far apart as the
sum of the differences of their shares over all terms. A term that a source lacks has the source's least share, so
that sum follows from few figures, but for terms that both sources hold. These are corrected in a frequent-pattern tree
of the terms: a term is a row of the sources that hold it, in order, with their shares, and rows that begin alike share
a path. A node is compared with each of its ancestors once, times the terms that run through it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanes.llm.common import text_or_empty, text_slices, written

SCALE = 1_000_000_000  # shares are whole numbers of this part
SMOOTHING = 5
# Letters stay, A-Z in lower case; other ASCII characters part terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def term_rows(docs: DataFrame, least_documents: int, most_held: int = 1 << 20) -> DataFrame:
    """(lang, term, counts): for each term in at least `least_documents` documents of a language, its count per source.

    The empty term stands for the language itself and lists all its sources, with counts of 0. Terms are counted per
    task, up to `most_held` at a time, before they are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = defaultdict(lambda: (Counter(), Counter()))  # occurrences and documents

        def taken() -> Iterator[pa.RecordBatch]:
            for (lang, source), (occurrences, documents) in found.items():
                n = len(documents)
                yield pa.record_batch([
                    pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(documents.keys(), pa.binary()),
                    pa.array((occurrences[t] for t in documents), pa.int64()), pa.array(documents.values(), pa.int64()),
                ], names=["lang", "source", "term", "n", "documents"])
            found.clear()

        for batch in batches:
            langs, sources = batch["lang"].to_pylist(), batch["source"].to_pylist()
            for first, texts in text_slices(batch["text"]):
                for row, text in enumerate(texts, first):
                    occurrences, documents = found[langs[row], sources[row]]
                    terms = text.translate(_LETTERS).split()
                    occurrences.update(terms)
                    documents.update({b"", *terms})
                if sum(len(documents) for _, documents in found.values()) > most_held:
                    yield from taken()
        yield from taken()

    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")], text_or_empty().alias("text"))
    counted = named.mapInArrow(count, "lang string, source string, term binary, n long, documents long")
    counted = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    rows = counted.groupBy("lang", F.col("term").cast("string").alias("term")).agg(
        F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("counts"))
    return rows.where((F.col("documents") >= least_documents) | (F.col("term") == "")).drop("documents")


def _share(count: str, total: str) -> str:
    """SQL of a smoothed share; decimals keep it exact for any count."""
    return f"1 + (cast({SCALE} as decimal(10, 0)) * cast({count} + {SMOOTHING} as decimal(20, 0))) div cast({total} + {SMOOTHING} * terms as decimal(20, 0))"


class _Tree:
    """The path of the last row of a frequent-pattern tree whose rows come in order, and what its closed nodes add up to."""

    def __init__(self, most_sources: int = 4096):
        self._most = most_sources
        self._places: dict[str, int] = {}
        self._sums = np.zeros((64, 64), np.int64)
        self._path = np.zeros((4, 0), np.int64)  # place of the source, its share, its least share, terms through the node

    def insert(self, sources: list[str], shares: np.ndarray, least: np.ndarray, terms: int) -> Iterator[tuple[str, str, int]]:
        """Adds a row that `terms` terms have; yields sums of sources when there are too many to keep."""
        if len(self._places) > self._most:
            yield from self.close()
        places = np.array([self._places.setdefault(s, len(self._places)) for s in sources], np.int64)
        while len(self._places) > len(self._sums):
            self._sums = np.pad(self._sums, (0, len(self._sums)))
        k = min(len(places), self._path.shape[1])
        alike = (self._path[0, :k] == places[:k]) & (self._path[1, :k] == shares[:k])
        k = k if alike.all() else int(alike.argmin())
        self._cut(k)
        added = np.stack([places[k:], shares[k:], least[k:], np.zeros(len(places) - k, np.int64)])
        self._path = np.concatenate([self._path, added], axis=1)
        self._path[3, -1] += terms

    def _cut(self, depth: int) -> None:
        """Closes the nodes from `depth` on: compares each with its ancestors, once for all terms that ran through it."""
        place, share, least, terms = self._path
        if depth == len(place):
            return
        through = terms[depth:][::-1].cumsum()[::-1]
        s, b = share[:, None], least[:, None]
        both = np.minimum(s, share[depth:]) - np.minimum(s, least[depth:]) - np.minimum(b, share[depth:]) + np.minimum(b, least[depth:])
        above = np.arange(len(place))[:, None] < np.arange(depth, len(place))
        self._sums[place[:, None], place[depth:]] += np.where(above, both * through, 0)
        if depth:
            terms[depth - 1] += through[0]
        self._path = self._path[:, :depth]

    def close(self) -> Iterator[tuple[str, str, int]]:
        """Sums of all pairs of sources since the last call; the tree is empty afterwards."""
        self._cut(0)
        names = list(self._places)
        for a, b in zip(*np.nonzero(self._sums)):
            yield names[a], names[b], int(self._sums[a, b])
        self._places, self._sums = {}, np.zeros((64, 64), np.int64)


def _common_shares(rows: DataFrame) -> DataFrame:
    """(lang, source, other, shared): for terms that two sources both hold, how much more their lesser shares add up to
    than if each held only its own terms. `rows` has lang, path (structs of source, share and least share) and terms."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, lang, sums = _Tree(), None, []

        def taken() -> pa.RecordBatch:
            columns = list(zip(*sums)) or [[]] * 4
            sums.clear()
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.string(), pa.string(), pa.int64()])],
                                   names=["lang", "source", "other", "shared"])

        for batch in batches:
            paths = batch["path"]
            ends = paths.offsets.to_numpy() - paths.offsets[0].as_py()
            nodes = paths.flatten()
            source, share, least = (nodes.field(k) for k in range(3))
            source, share, least = source.to_pylist(), share.to_numpy(), least.to_numpy()
            for row, (name, terms) in enumerate(zip(batch["lang"].to_pylist(), batch["terms"].to_pylist())):
                if name != lang:
                    sums += [(lang, *s) for s in tree.close()]
                    lang = name
                a, b = ends[row], ends[row + 1]
                sums += [(lang, *s) for s in tree.insert(source[a:b], share[a:b], least[a:b], terms)]
            yield taken()
        sums += [(lang, *s) for s in tree.close()]
        yield taken()

    ordered = rows.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
    return ordered.mapInArrow(walk, "lang string, source string, other string, shared long")


def source_divergence(docs: DataFrame, least_documents: int = 30, most_terms: int = 50) -> DataFrame:
    """Differences of word shares per language and source, largest first: (lang, source, part, item, value, rank).

    Part `pair` has every other source of the language and how far apart the two are. Part `term` has the terms that the
    source uses more than its language does, and by how much; only the first `most_terms` are listed, as a report.
    `docs` has text, lang and source, nulls count as ''. Repeated rows count each. A source without common terms is as
    far from others as its smoothed shares say; without documents there are no rows.
    """
    rows = written(term_rows(docs, least_documents), "source_terms")
    terms = rows.where(F.col("term") != "")
    counts = rows.select("lang", "term", F.explode("counts").alias("c")).select("lang", "term", "c.source", "c.n")
    vocabulary = rows.groupBy("lang").agg(
        F.count_if(F.col("term") != "").alias("terms"), F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda s, c: s + c["n"])).alias("lang_total"))
    groups = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if(F.col("term") != "").alias("held")).join(vocabulary, "lang")
    groups = groups.withColumn("least", F.when(F.col("terms") > 0, F.expr(_share("0", "total"))))

    uses = terms.select("lang", "term", F.aggregate("counts", F.lit(0).cast("long"), lambda s, c: s + c["n"]).alias("lang_n"), F.explode("counts").alias("c"))
    uses = uses.select("lang", "term", "lang_n", "c.source", "c.n").join(groups, ["lang", "source"])
    uses = written(uses.select("lang", "source", "term", "least", F.expr(_share("n", "total")).alias("share"), F.expr(_share("lang_n", "lang_total")).alias("usual")), "source_shares")

    own = uses.where("share > usual").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    own = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms)

    # Two sources are apart by the sum of their shares less twice that of the lesser ones.
    paths = uses.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "share", "least"))).alias("path"))
    common = _common_shares(paths.groupBy("lang", "path").agg(F.count(F.lit(1)).alias("terms")))
    others = groups.select("lang", F.col("source").alias("other"), F.col("least").alias("other_least"))
    # Terms that only one of two sources holds matter where the other's least share exceeds that of the holder.
    lone = uses.groupBy("lang", "source", "least", "share").agg(F.count(F.lit(1)).alias("n")).join(others, "lang").where("other_least > least")
    lone = lone.groupBy("lang", "source", "other").agg(F.sum(F.col("n") * (F.least("share", "other_least") - F.col("least"))).alias("shared"))
    shared = common.unionByName(lone)
    shared = shared.unionByName(shared.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "shared"))
    shared = shared.groupBy("lang", "source", "other").agg(F.sum("shared").alias("shared"))

    sums = uses.groupBy("lang", "source").agg(F.sum("share").alias("sum"))
    groups = groups.join(sums, ["lang", "source"], "left").select(
        "lang", "source", "terms", "least", (F.coalesce("sum", F.lit(0)) + (F.col("terms") - F.col("held")) * F.col("least")).alias("sum"))
    others = groups.select("lang", F.col("source").alias("other"), F.col("least").alias("other_least"), F.col("sum").alias("other_sum"))
    pairs = groups.join(others, "lang").where(F.col("source") != F.col("other")).join(shared, ["lang", "source", "other"], "left")
    lesser = F.col("terms") * F.least("least", "other_least") + F.coalesce("shared", F.lit(0))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"),
                         F.coalesce(F.col("sum") + F.col("other_sum") - 2 * lesser, F.lit(0)).alias("value"))
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(own)
