"""Credentials in texts: known patterns, and further tokens that pass a battery of randomness tests.

Patterns find assignments to password-like names, access keys and long hexadecimal strings. Of all other
long tokens with letters and digits, those are reported that look like random keys: their encoding is
inferred from their characters, and three tests must each reject that the token is structured, that is

* symbols repeat as often as in ordinary identifiers (chi-squared statistic of a uniform alphabet),
* low and high symbols come in far fewer or more runs than by chance,
* each symbol follows from the one before (serial correlation).

These tests need long tokens or many keys. A token is also compared with the long tokens of the same
documents: how much likelier are its pairs of neighbouring symbols in a random key than in those tokens?
That tells single short keys from paths, names and numbers, while the tests find keys where most tokens are
keys. Of both, the smaller p-value counts, doubled.

Longer tokens can be told apart better, so false discoveries are controlled (Benjamini-Hochberg) among
tokens of similar length. All of it is Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanes.llm.common import free_name, text_or_empty, written

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}+", "hex": "[0-9a-f]{24,}+"}
KINDS = [*PATTERNS, "random"]
TOKEN = "[A-Za-z0-9+/_=-]{20,}+"

# Symbols of the encodings that keys are written in, in the order of their values.
HEX = "0123456789abcdef"
HEX_UPPER = "0123456789ABCDEF"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

REPEATS = 3.0  # structured tokens repeat symbols at least this many times as often as random ones
DEPENDENCE = 0.75  # their runs and serial correlation are at least this far from chance, where 1 is complete order
DISCOVERY_RATE = 0.05
BINS = 20  # of p-values, for each power of ten

# Shares of the kinds of symbols (upper case, lower case, digit, other) that follow each kind in names and paths.
FOLLOWING = ((0.45, 0.40, 0.08, 0.07), (0.06, 0.78, 0.05, 0.11), (0.06, 0.14, 0.70, 0.10), (0.15, 0.62, 0.20, 0.03))
KIND_SIZES = (26, 26, 10, 2)
FOLLOWING_WEIGHT = 1000  # pairs seen after a symbol that count as much as these shares
SYMBOL_WEIGHT = 20  # times that each symbol counts as seen from the start
PAIR_EVIDENCE = 0.5  # of a bit for each bit, because pairs within a name depend on each other


def _matches(text: Column, pattern: str, keep: Callable[[Column], Column]) -> Column:
    """Matches for which keep(match) holds: start and end in code points, token.

    Positions follow from the lengths of the matches and of what stands between them. Texts without a match
    to keep are searched only once.
    """
    tokens = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,end:int,token:string>>")

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + F.char_length(step["gap"])
        end = start + F.char_length(F.coalesce(step["token"], F.lit("")))
        match = F.array(F.struct(start.alias("start"), end.alias("end"), step["token"].alias("token")))
        kept = F.when(keep(step["token"]), F.concat(done["found"], match)).otherwise(done["found"])
        return F.struct(end.alias("at"), kept.alias("found"))

    steps = F.zip_with(F.split(text, pattern, -1), tokens, lambda gap, token: F.struct(gap.alias("gap"), token.alias("token")))
    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda done: done["found"])
    return F.when(F.exists(tokens, keep), found).otherwise(none)


def _spans(found: Column, kind: str) -> Column:
    """Matches or tokens as spans (start, kind, end)."""
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))


def _pattern_spans(text: Column) -> Column:
    """Spans of the known patterns, by start and then kind."""
    long_enough = {"assign": lambda m: F.char_length(F.regexp_extract(m, ASSIGN, 2)) >= 6}
    kinds = [_spans(_matches(text, p, long_enough.get(kind, lambda m: m.isNotNull())), kind) for kind, p in PATTERNS.items()]
    return F.array_sort(F.concat(*kinds))


def _encoding(token: Column) -> Column:
    """Symbols of the narrowest encoding that the token fits; null for words and plain numbers."""
    mixed = token.rlike("[0-9]") & token.rlike("[A-Za-z]")
    fits = F.when(~mixed, F.lit(None).cast("string"))
    for symbols in (HEX, HEX_UPPER, BASE32, BASE64):
        fits = fits.when(token.rlike(f"^[{symbols}]+$"), symbols)
    return fits


def _tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds z, by a logistic approximation."""
    z = F.least(F.greatest(z, F.lit(-12.0)), F.lit(12.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _p_value(t: Column) -> Column:
    """Largest p-value of the three tests; `t` has the symbols' centred values, and their alphabet's size."""
    n, size = F.size(t["values"]).cast("double"), t["size"]
    repeats = F.aggregate(F.array_distinct(t["values"]), F.lit(0.0), lambda s, v: s + F.pow(n - F.size(F.array_remove(t["values"], v)), F.lit(2.0)))
    excess = (n - 1) * (REPEATS - 1)
    uniform = (size - 1 + excess - (size / n * repeats - n)) / F.sqrt(2 * (size - 1 + 2 * excess))
    products = F.zip_with(F.slice(t["values"], 1, F.size(t["values"]) - 1), F.slice(t["values"], 2, F.size(t["values"]) - 1), lambda a, b: a * b)
    changes = F.size(F.filter(products, lambda p: p < 0))
    runs = (DEPENDENCE * n / 2 - F.abs(changes - (n - 1) / 2)) / (F.sqrt(n) / 2)
    power = F.aggregate(t["values"], F.lit(0.0), lambda s, v: s + v * v)
    serial = (DEPENDENCE - F.abs(F.aggregate(products, F.lit(0.0), lambda s, p: s + p) / power)) * F.sqrt(n)
    return F.greatest(_tail(uniform), _tail(runs), _tail(serial))


def _tested(text: Column, known: Column) -> Column:
    """Long encoded tokens outside the known spans: start, end, token, size of the alphabet and tests.

    `tests` is the negative decimal logarithm of the tests' p-value.
    """
    # Padding is no part of a value, and the URL-safe variant of base64 has the same values.
    plain = lambda token: F.regexp_replace(F.translate(token, "-_", "+/"), "=+$", "")
    tokens = _matches(text, TOKEN, lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]"))
    tokens = F.filter(tokens, lambda m: ~F.exists(known, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"])))
    spans = lambda t: [t["start"].alias("start"), t["end"].alias("end")]
    tokens = F.transform(tokens, lambda t: F.struct(*spans(t), plain(t["token"]).alias("token"), _encoding(plain(t["token"])).alias("symbols")))
    tokens = F.filter(tokens, lambda t: t["symbols"].isNotNull())

    def values(t: Column) -> Column:
        size = F.char_length(t["symbols"]).cast("double")
        return F.transform(F.split(t["token"], ""), lambda s: F.call_function("instr", t["symbols"], s) - (size + 1) / 2)

    tokens = F.transform(tokens, lambda t: F.struct(*spans(t), t["token"].alias("token"), values(t).alias("values"), F.char_length(t["symbols"]).cast("double").alias("size")))
    return F.transform(tokens, lambda t: F.struct(*spans(t), t["token"].alias("token"), t["size"].alias("size"), (-F.log10(_p_value(t))).alias("tests")))


def _pairs(tokens: DataFrame) -> dict[str, int]:
    """How often each pair of neighbouring symbols stands in the distinct tokens."""
    pairs = F.transform(F.sequence(F.lit(1), F.char_length("token") - 1), lambda k: F.substring("token", k, F.lit(2)))
    pairs = tokens.where(F.char_length("token") > 1).select("token").distinct().select(F.explode(pairs).alias("pair"))
    return dict(pairs.groupBy("pair").count().toLocalIterator())


def _pair_bits(seen: dict[str, int]) -> list[float]:
    """Bits of information in each symbol of BASE64 after each other one, where pairs are as frequent as in `seen`."""
    kinds = [kind for kind, size in enumerate(KIND_SIZES) for _ in range(size)]
    each = [SYMBOL_WEIGHT + sum(seen.get(a + b, 0) for a in BASE64) for b in BASE64]
    of_kind = [sum(n for n, k in zip(each, kinds, strict=True) if k == kind) for kind in range(len(KIND_SIZES))]
    bits = []
    for a, kind in zip(BASE64, kinds, strict=True):
        total = FOLLOWING_WEIGHT + sum(seen.get(a + b, 0) for b in BASE64)
        usual = [FOLLOWING_WEIGHT * FOLLOWING[kind][k] * n / of_kind[k] for n, k in zip(each, kinds, strict=True)]
        bits += [-math.log2((seen.get(a + b, 0) + u) / total) for b, u in zip(BASE64, usual, strict=True)]
    return bits


def _placed(tokens: Column, bits: list[float]) -> Column:
    """The tested tokens as start, end, band (length) and bin (p-value)."""
    table = F.lit(np.array(bits))

    def place(t: Column) -> Column:
        codes = F.transform(F.split(t["token"], ""), lambda s: F.call_function("instr", F.lit(BASE64), s) - 1)
        n = F.size(codes)
        pairs = F.zip_with(F.slice(codes, 1, n - 1), F.slice(codes, 2, n - 1), lambda a, b: a * len(BASE64) + b)
        # Two bits pay for the choice among four encodings.
        more = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + F.get(table, p)) - (n - 1) * F.log2(t["size"]) - 2
        evidence = F.greatest(t["tests"], more * (PAIR_EVIDENCE * math.log10(2))) - math.log10(2)
        band = F.floor(F.log2(t["end"] - t["start"])).cast("int")
        return F.struct(t["start"].alias("start"), t["end"].alias("end"), band.alias("band"), F.floor(BINS * F.greatest(evidence, F.lit(0.0))).cast("int").alias("bin"))

    return F.transform(tokens, place)


def _least_bins(tokens: DataFrame) -> dict[int, int]:
    """By band, the first bin whose tokens are discoveries; bands without any are left out."""
    bins = tokens.groupBy("band", "bin").count()
    ranked = bins.select(
        "band", "bin",
        F.sum("count").over(Window.partitionBy("band").orderBy(F.desc("bin"))).alias("rank"),
        F.sum("count").over(Window.partitionBy("band")).alias("tests"),
    )
    passed = ranked.where(F.pow(F.lit(10.0), -F.col("bin") / BINS) <= DISCOVERY_RATE * F.col("rank") / F.col("tests"))
    return dict(passed.groupBy("band").agg(F.min("bin")).toLocalIterator())


def scan_secrets(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Adds `secrets` to the columns `keep` (default: all): an array of (start, kind, end) by start and kind.

    Positions are code points of the whole text, `end` exclusive; `kind` counts from 0 in KINDS. Known patterns
    are always reported, leftmost first and without overlaps within a kind. Null texts count as empty. A
    column `secrets` of the input is replaced.
    """
    keep = [c for c in (keep or docs.columns) if c != "secrets"]
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), text_or_empty().alias("_text")).withColumn("_known", _pattern_spans(F.col("_text")))
    found = written(found.withColumn("_tested", _tested(F.col("_text"), F.col("_known"))).drop("_text"), "secrets")
    bits = _pair_bits(_pairs(found.select(F.explode("_tested.token").alias("token"))))
    found = found.withColumn("_tested", _placed(F.col("_tested"), bits))
    least = _least_bins(found.select(F.explode("_tested").alias("t")).select("t.*"))
    chance = lambda t: F.coalesce(*[F.when(t["band"] == band, t["bin"] >= first) for band, first in least.items()], F.lit(False))
    random = _spans(F.filter("_tested", chance), "random")
    return found.select("row.*", F.array_sort(F.concat("_known", random)).alias("secrets"))


def redacted(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with each stretch covered by secrets replaced by `mark`; other texts stay as they are."""

    def cut(done: Column, s: Column) -> Column:
        before = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        more = F.when(s["start"] >= done["at"], F.concat(done["text"], before, F.lit(mark))).otherwise(done["text"])
        return F.struct(more.alias("text"), F.greatest(done["at"], s["end"]).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.char_length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, cut, rest)).otherwise(text)


def without_secrets(docs: DataFrame) -> DataFrame:
    """All rows of `docs` with secrets in their texts replaced by a mark."""
    other = free_name(docs, "secrets")
    clean = scan_secrets(docs.withColumnRenamed("secrets", other)).withColumn("text", redacted(F.col("text"), F.col("secrets")))
    return clean.select(*[F.col(other).alias(c) if c == "secrets" else F.col(f"`{c}`") for c in docs.columns])
