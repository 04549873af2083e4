"""Token ids, source differences and filter orders against brute-force versions, on hand-made rows."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanes.llm import byte_pairs, filter_audit, source_audit

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
needs_ranks = pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR holds no rank file")


@needs_ranks
def test_ids_equal_those_of_whole_texts_and_decode_to_them(spark):
    whole = byte_pairs.encoder(RANKS)._matches.encode_ordinary
    texts = ["", "it's  a\n\n test\t of 123 things…", "<|endoftext|> 東京　は　é x", "word  \n another. " * 9000, ("x" * 999 + " \n") * 200, "ß" * 70000]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate([*texts, None])], "k int, text string")
    ids = rows.select("k", "text", byte_pairs.token_ids(F.col("text"), RANKS).alias("ids"))
    for row in ids.select("k", "text", "ids", byte_pairs.decoded_bytes(F.col("ids"), RANKS).alias("back")).collect():
        text = row.text or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == whole(text), row.k
        assert row.back == text.encode()
    assert ids.limit(0).collect() == []


@needs_ranks
def test_very_long_runs_of_blanks(spark):
    """The library by itself stops at such texts; short runs of the same kind show how the long ones must be cut."""
    encoder = byte_pairs.encoder(RANKS)
    for blanks in (" ", "\n", " \n", "　"):
        for after in ("", "a", " ", "é."):
            text = "a." + blanks * 100 + after + " b"
            parts = list(byte_pairs.text_parts(text, 10))
            assert "".join(p for p, _ in parts) == text and any(single for _, single in parts)
            ids = [i for part, single in parts for i in (encoder._single if single else encoder._matches).encode_ordinary(part)]
            assert ids == encoder._matches.encode_ordinary(text), (blanks, after)
    long = "a" + " " * 2_000_000 + "b" + "\n" * 1_500_000
    assert encoder.decode(encoder.encode(long)) == long.encode()


def brute_divergence(docs, least, most):
    """All differences of shares, with every share of every term at hand."""
    terms, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        terms[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    rows = set()
    for lang in {lang for lang, _ in terms}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        sources = {s: c for (l, s), c in terms.items() if l == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        own, usual = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s, p in own.items():
            pair = [(-sum(abs(p[t] - q[t]) for t in kept), o) for o, q in own.items() if o != s]
            term = [(usual[t] - p[t], t) for t in kept if sources[s][t] and p[t] > usual[t]]
            for part, items, limit in (("pair", pair, None), ("term", term, most)):
                items.sort(key=lambda x: (x[0], x[1].encode()))
                rows |= {(lang, s, part, item, -value, k) for k, (value, item) in enumerate(items[:limit], 1)}
    return rows


def made_documents(seed, documents=400, sources=9):
    """Documents of sources of very different size that use the same words unevenly."""
    draw = np.random.default_rng(seed)
    words = [f"{'Wé'[k % 2]}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60)]
    rows = []
    for _ in range(documents):
        s = min(int(draw.exponential(1.5)), sources - 1)
        chosen = (draw.integers(0, 60, draw.integers(1, 40)) * draw.random() + s).astype(int) % 60
        rows.append(("1 ".join(words[k] for k in chosen), "ab"[int(draw.random() < 0.3)], f"s{s}"))
    return rows


def test_source_divergence_equals_brute_force(spark):
    docs = made_documents(1) + [(None, None, None), ("", "c", "x"), ("lone words", "c", None), ("a A b", "a", "only here")] * 2
    table = spark.createDataFrame([(*d, "x") for d in docs], "text string, lang string, source string, term string").repartition(5)
    for least, most in ((3, 5), (30, 50)):
        got = source_audit.source_divergence(table, least, most)
        assert {tuple(r) for r in got.collect()} == brute_divergence(docs, least, most)
    assert source_audit.source_divergence(table.limit(0)).collect() == []


def test_tree_of_more_sources_than_it_keeps():
    """Sums do not depend on when the tree hands them over."""
    draw = np.random.default_rng(2)
    rows = sorted(tuple(sorted({int(s): int(s) * 10 + 5 for s in draw.integers(0, 12, 5)}.items())) for _ in range(60))

    def sums(most):
        tree, found = source_audit._Tree(most), Counter()
        for row in rows:
            sources, shares = zip(*row)
            found += Counter({(a, b): n for a, b, n in tree.insert([f"{s:02}" for s in sources], np.array(shares), np.array(sources) * 3, 2)})
        return found + Counter({(a, b): n for a, b, n in tree.close()})

    assert sums(3) == sums(4096) and sums(3)


def brute_orders(docs, labels):
    """Applies the filters in every order, document by document."""
    texts = {}
    for i, _, text in docs:
        if i is not None:
            texts[text or ""] = min(i, texts.get(text or "", i))

    def failed(i, text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        return {f for f, fails in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and i > texts[text]}.items() if fails}

    rows = {}
    for part in {lang or "" for _, lang, _ in docs}:
        mine = [(failed(i, text or ""), labels.get(i, (0, 0))) for i, lang, text in docs if (lang or "") == part]
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                shapley[f] += len(gone)
                rows[part, order, step] = [
                    len(left), len(gone), sum(f in d[0] for d in mine) - len(gone), sum(d[0] == {f} for d in mine),
                    sum(d[1][0] == 1 for d in gone), sum(d[1][1] == 1 for d in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in rows.items()}


def test_filter_orders_equal_brute_force(spark):
    long = " ".join(f"word{k}" for k in range(120))
    texts = [long, long + " #", long + " HELLO" * 40, "short", "SHORT TEXT", "a|b", "", None, "é" * 9 + "A", "w " * 130, long.upper()]
    docs = [(k, "ab"[k % 3 == 0], texts[k * 7 % len(texts)]) for k in range(90)] + [(None, "a", long), (None, None, None), (3, "b", texts[21 % len(texts)]), (500, None, long)]
    labels = {k: (k % 2, int(k % 5 == 0)) for k in range(0, 90, 3)}
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, lang string, text string, digest string").repartition(4)
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int")
    got = filter_audit.order_steps(filter_audit.failure_counts(table, marks)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == brute_orders(docs, labels) and len(got) == 3 * 600
    assert filter_audit.order_steps(filter_audit.failure_counts(table.limit(0), marks)).collect() == []
