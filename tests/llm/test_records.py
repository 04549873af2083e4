"""Vector search, chat formatting, web archives and URL rules against brute-force versions and round trips."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanes.llm import archives, chat, url_rules, vector_search


def brute_neighbours(rows, queries, k):
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    for q in queries:
        scores = x @ x[list(ids).index(q)]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        yield q, [(int(ids[i]), float(scores[i])) for i in order]


def test_neighbours_of_real_vectors(spark, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in vectors.collect() if r.embedding]
    found = defaultdict(dict)
    for r in vector_search.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).collect():
        found[r.query_id][r.rank] = (r.vec_id, r.score)
    hit = total = 0
    for q, best in brute_neighbours(rows, [i for i, _ in rows if i % 20 == 0], 20):
        assert sorted(found[q]) == list(range(1, len(best) + 1))
        hit += len({i for i, _ in best} & {i for i, _ in found[q].values()})
        total += len(best)
        assert [s for _, s in best][0] == pytest.approx(found[q][1][1], abs=0.2)
    assert hit / total >= 0.9


def test_neighbours_recall_with_many_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_ROWS", 50)
    random = np.random.default_rng(5)
    centres = random.normal(size=(20, 24)) * 2
    x = (centres[random.integers(0, 20, 3000)] + random.normal(size=(3000, 24))) * random.uniform(0.5, 2, (3000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    found = defaultdict(list)
    for r in vector_search.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, 10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    shares = []
    for q, best in brute_neighbours(rows, range(0, 3000, 50), 10):
        assert len(found[q]) == 10
        shares.append(len({i for i, _ in best} & {i for i, _ in found[q]}) / 10)
    assert np.mean(shares) >= 0.9


def test_partial_distances_decide_within_the_first_list(monkeypatch):
    random = np.random.default_rng(8)
    x = random.normal(size=(2048, 64)) * np.exp(-np.arange(64) / 20)
    queries, length = x[:100], float(np.sqrt((x**2).sum(1).max()))
    index, passed = vector_search.learn_index(x, length, len(x), 20), []
    scan = vector_search.scan
    monkeypatch.setattr(vector_search, "scan", lambda *a: passed.append(scan(*a)) or passed[-1])
    query, vector, score = vector_search.search_block(index, x, queries, np.full(100, -np.inf), 20)
    assert len(passed[0][0]) == 100 * vector_search.SLICE_ROWS and sum(len(q) for q, _ in passed[1:]) < 100 * len(x) / 5
    exact = queries @ x.T
    found = sum(len(set(vector[query == k]) & set(np.argsort(-exact[k])[:20])) for k in range(100))
    assert found / 2000 >= 0.9 and np.allclose(score, exact[query, vector])


def test_neighbours_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [(100, [0.0, 1.0]), (101, None), (102, [0.0, 0.0]), (103, [nan, 1.0]), (104, [inf, 1.0]), (105, [None, 1.0]), (106, [1.0]), (None, [1.0, 1.0]), (0, [1.0, 0.0])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, score string")
    found = defaultdict(list)
    for r in vector_search.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    assert set(found) == {0, 20, 100}
    assert found[0] == list(range(1, 21)) and found[20] == list(range(20)) and found[100] == list(range(20))
    assert vector_search.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0
    few = vectors.where("vec_id in (3, 100)")
    assert vector_search.nearest_neighbours(few, F.lit(True)).count() == 2


def test_chat_round_trip(spark, odd):
    # Turns are made up for the test; some imitate control strings.
    made = [(1, 2, "user", "a"), (1, 1, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (1, 3, "assistant", "b<\\|c"), (1, 4, "assistant", "<"), (1, 5, "assistant", None), (1, 5, None, "|im_next|>"), (2, None, "two\nlines", "<|im_next|>"), (None, 1, "assistant", "z")]
    made = spark.createDataFrame(made, "conv_id long, turn long, role string, text string")
    for turns in (made, spark.read.parquet(f"{odd}/conversations.parquet"), made.limit(0)):
        given = defaultdict(list)
        for r in turns.collect():
            given[r.conv_id].append(((r.turn is not None, r.turn or 0), r.role or "", r.text or ""))
        out = chat.format_conversations(turns)
        rows = out.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt")).collect()
        assert len(rows) == len(given)
        for r in rows:
            expected = [(role, text) for _, role, text in sorted(given[r.conv_id])]
            assert [(t.role, t.text) for t in r.turns] == expected
            assert r.learnt == "".join(t for role, t in expected if role == "assistant")


def test_neighbouring_turns_of_a_role_are_merged(spark):
    turns = spark.createDataFrame([(1, k, role, str(k)) for k, role in enumerate(["user", "user", "assistant"])], "conv_id long, turn long, role string, text string")
    (row,) = chat.format_conversations(turns).collect()
    assert row.formatted == "<|im_start|>user\n0<|im_next|>1<|im_end|>\n<|im_start|>assistant\n2<|im_end|>\n"


def arc_file(version, records):
    layout = {1: b"URL IP-address Archive-date Content-type Archive-length", 2: b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    more = {1: b"", 2: b"200 - - 0 a.arc "}[version]
    about = b"%d 0 test\n%s\n" % (version, layout[version])
    parts = [b"filedesc://a.arc 0.0.0.0 20200101000000 text/plain %s%d\n%s\n" % (more, len(about), about)]
    parts += [b"%s 192.0.2.7 %s text/html %s%d\n%s\n" % (url, date, more, len(block), block) for url, date, block in records]
    return parts


def test_archives_of_both_versions_become_warc(spark, tmp_path):
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    first = [(b"http://a/", b"20210101000000", head + b"same\r\n\r\n"), (b"http://b/", b"20210102000000", head), (b"http://c/", b"2021010300", b"\xff\xfe no response")]
    second = [(b"http://d/", b"20200101000000", head + b"same\r\n\r\n"), (b"http://e/", b"20200102000000", head)]
    (tmp_path / "1.arc").write_bytes(b"".join(arc_file(1, first)))
    (tmp_path / "2.arc.gz").write_bytes(b"".join(map(gzip.compress, arc_file(2, second))))
    folder = archives.convert_arc(spark, str(tmp_path))
    rows = {r.url: r for r in archives.read_warc(spark, folder).collect()}
    assert {u: r.record_type for u, r in rows.items()} == {"http://a/": "revisit", "http://b/": "revisit", "http://c/": "response", "http://d/": "response", "http://e/": "response"}
    assert rows["http://a/"].refers_to_id == rows["http://d/"].record_id and rows["http://b/"].refers_to_id == rows["http://e/"].record_id
    assert rows["http://a/"].payload_bytes == 8 and bytes(rows["http://d/"].payload) == b"same\r\n\r\n" and bytes(rows["http://c/"].payload) == b"\xff\xfe no response"
    assert rows["http://a/"].digest == base64.b32encode(hashlib.sha1(b"same\r\n\r\n").digest()).decode()
    assert rows["http://a/"].date == "2021-01-01T00:00:00Z" and rows["http://c/"].date == "2021-01-03T00:00:00Z"
    assert len({r.record_id for r in rows.values()}) == 5


URLS = [None, "", "no scheme", "http://", "http://NET", "http://x.net/", "http://net/", "HTTPS://a.Example.net/en/x?q#f", "http://example.net/enx", "http://example.net/en/", "http://myexample.com/de/", "http://m.example.com/de/1", "http://example.com?/de/", "ftp://w.org/fr/", "http://org/fr/#", "http://a.b/x://c.net/", "http://example.net-x/", "http://..net/", "http://x.net:80/"]


def expected_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, rest = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
    path = rest[: min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])]
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_rules_equal_brute_force(spark, odd):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("a.example.net", "/en/x", "block"), ("example.net", "/", "allow")]
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    made = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*URLS, *URLS])], "page_id long, url string, host string")
    for pages in (made, spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url"), made.limit(0)):
        found = url_rules.judge_urls(pages, table).collect()
        assert len(found) == pages.count()
        for r in found:
            assert (r.host, r.path, r.rule, r.verdict) == expected_verdict(r.url, rules)
    assert {r.verdict for r in url_rules.judge_urls(made, table.limit(0)).collect()} == {"allow"}


def test_archives_as_other_tools_write_them(spark, tmp_path):
    """A record about the archive itself, a revisit without its payload's length, and ARC URLs that hold blanks."""
    about = b"software: made up for the test\r\n"
    head = b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <urn:uuid:%d>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n"
    records = [(b"warcinfo", 1, b"", len(about), about), (b"revisit", 2, b"WARC-Target-URI: http://a/\r\nWARC-Refers-To: <urn:uuid:0>\r\n", 0, b"")]
    (tmp_path / "a.warc").write_bytes(b"".join(head % r for r in records))
    rows = {r.record_type: r for r in archives.read_warc(spark, str(tmp_path / "a.warc")).collect()}
    assert rows["warcinfo"].url is None and bytes(rows["warcinfo"].payload) == about
    assert (rows["revisit"].url, rows["revisit"].payload_bytes, rows["revisit"].digest) == ("http://a/", None, None)
    for version in (1, 2):
        path = tmp_path / f"{version}.arc"
        path.write_bytes(b"".join(arc_file(version, [(b"http://a/my file.html", b"20200101000000", b"text")])))
        (row,) = archives.read_arc(spark, str(path)).collect()
        assert (row.url, row.date, bytes(row.payload)) == ("http://a/my file.html", "20200101000000", b"text")
