"""Near-duplicate groups, components and archives against comparing every pair."""

import gzip
import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sectorlens.llm import simhash, vectors, warc
from sectorlens.llm.components import connected_components
from sectorlens.sources.store import new_run_dir


def plain_components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components(spark):
    draw = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(400, 470)] + [(5, 5), (None, 7)]
    links += [(draw.randint(1000, 1400), draw.randint(1000, 1400)) for _ in range(220)]
    draw.shuffle(links)
    real = [(a, b) for a, b in links if a is not None and a != b]
    want = plain_components({n for link in real for n in link}, real)
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: c for n, c in want.items() if n != c}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


# SimHash ---------------------------------------------------------------------


def plain_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    marks = [plain_fingerprint(t) for _, t in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if (marks[i] ^ marks[j]).bit_count() <= 2]
    place = plain_components(range(len(rows)), links)
    least = {}
    for i, c in place.items():
        if rows[i][0] is not None:
            least[c] = min(least.get(c, rows[i][0]), rows[i][0])
    return sorted((repr(rows[i][0]), marks[i], repr(least.get(c))) for i, c in place.items())


def near_copies():
    """Made up: long texts of which many copies differ in a word or two, so that fingerprints lie close."""
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(4))
    out = []
    for size, copies in ((500, 120), (300, 8), (2000, 60)):
        base = [word() for _ in range(size)]
        for _ in range(copies):
            copy = list(base)
            copy[draw.randrange(size)] = word()
            out.append(" ".join(copy))
    return out + [" ".join(word() for _ in range(50)) for _ in range(100)]


def test_simhash_groups(spark, odd_docs, sf0001):
    made = spark.createDataFrame(list(enumerate(near_copies())), "doc_id long, text string")
    for docs in (made, odd_docs, spark.read.parquet(f"{sf0001}/documents.parquet")):
        want = plain_groups([tuple(r) for r in docs.select("doc_id", "text").collect()])
        got = [(repr(r[0]), r[1] % (1 << 64), repr(r[2])) for r in simhash.near_duplicate_groups(docs).collect()]
        assert sorted(got) == want


def test_one_of_each_group_stays(spark, odd_docs):
    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.dtypes == odd_docs.dtypes
    groups = plain_groups([tuple(r) for r in odd_docs.select("doc_id", "text").collect()])
    rows = kept.select("doc_id").collect()
    assert sorted(repr(r[0]) for r in rows) == sorted({c for _, _, c in groups})
    assert simhash.keep_one_of_each(odd_docs.where(F.lit(False))).collect() == []


def test_crowded_cells_lose_no_link(spark):
    draw = random.Random(3)
    centre = draw.getrandbits(64)
    marks = {centre}
    for _ in range(400):
        marks.add(draw.choice(sorted(marks)) ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64))
    signed = {m: m - (1 << 64) if m >> 63 else m for m in marks}
    links = simhash.fingerprint_links(spark.createDataFrame([(s,) for s in signed.values()], "mark long")).collect()
    assert all(((r["a"] ^ r["b"]) % (1 << 64)).bit_count() <= 2 for r in links)
    assert len(set(plain_components(signed.values(), [tuple(r) for r in links]).values())) == 1


# Embeddings --------------------------------------------------------------------


def check_vectors(docs, cosine=0.95):
    rows = [(r["vec_id"], r["embedding"]) for r in docs.collect()]
    good = [i for i, (_, v) in enumerate(rows) if v is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    links = []
    for size in {len(rows[i][1]) for i in good}:
        at = [i for i in good if len(rows[i][1]) == size]
        v = np.array([rows[i][1] for i in at], float)
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        links += [(at[a], at[b]) for a, b in zip(*np.nonzero(np.triu(v @ v.T >= cosine, 1)), strict=True)]
    place = plain_components(range(len(rows)), links)
    count, least = np.bincount(np.array(links, int).ravel(), minlength=len(rows)), {}
    for i, c in place.items():
        least[c] = min(least.get(c, rows[i][0]), rows[i][0])
    want = sorted((rows[i][0], int(count[i]), least[c], rows[i][0] == least[c]) for i, c in place.items())
    assert sorted(tuple(r) for r in vectors.embedding_groups(docs).collect()) == want


def test_embedding_groups(spark, odd_dir, monkeypatch):
    """Made up: clusters of near copies, exact and scaled copies, and vectors that can't be compared."""
    draw = np.random.default_rng(4)
    made = draw.standard_normal((900, 64))
    made[100:160] = made[100] + 0.1 * draw.standard_normal((60, 64))
    made[200:300] = made[200] + 0.18 * draw.standard_normal((100, 64))
    made[300:340] = made[300]
    made[340] = 3 * made[300]
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    rows += [(1000, None), (1001, [0.0] * 64), (1002, [float("nan")] * 64), (1003, [None] * 64), (1004, []), (1005, [1.0, 2.0]),
             (1006, [2.0, 4.0]), (1007, [float("inf")] + [1.0] * 63), (5, made[5].tolist())]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    check_vectors(docs)
    monkeypatch.setattr(vectors, "BLOCK", 16)
    check_vectors(docs)
    check_vectors(spark.read.parquet(f"{odd_dir}/embeddings.parquet"))
    assert vectors.embedding_groups(docs.where(F.lit(False))).collect() == []


def test_collision_counts():
    draw = np.random.default_rng(5)
    q, p = draw.standard_normal((7, 5)), draw.standard_normal((11, 5))
    assert (vectors.collisions(q, p, 0.4) == (np.abs(q[:, None] - p[None]) <= 0.4).sum(2)).all()


# Archives ----------------------------------------------------------------------


def plain_records(rows):
    payloads = [(i, (h or "").encode()) for i, h in rows]
    out = []
    for i, p in payloads:
        same = [j for j, q in payloads if q == p and j is not None]
        first = max(same) if len(p) >= 1000 and len(same) and sum(q == p for _, q in payloads) > 1 else i
        out.append((i, len(p), hashlib.sha1(p).hexdigest(), "response" if first == i else "revisit", None if first == i else first))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def odd_pages(spark):
    """Made up: equal pages long and short, line ends that look like headers, missing ids, addresses and pages."""
    long = "<p>é" * 400
    rows = [(1, "http://a/", long), (7, None, long), (3, "http://b/ c\r\nX: y", long), (4, "http://d/", "short"), (5, "http://e/", "short"),
            (6, "http://f/", None), (None, "http://g/", "x\r\n\r\nContent-Length: 5\r\n\r\n"), (9, "http://h/", ""), (9, "http://h/", ""),
            (10, "u", "n" * 300_000)]
    return spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("own"))


def test_archives_round_trip(spark, sf0001, odd_pages):
    for pages in (odd_pages, spark.read.parquet(f"{sf0001}/pages.parquet"), odd_pages.where(F.lit(False))):
        folder = new_run_dir(spark, "archives")
        manifest = warc.write_archives(pages, folder, file_bytes=5000)
        want = plain_records([(r["page_id"], r["html"]) for r in pages.collect()])
        assert sorted(map(tuple, warc.read_archives(manifest, folder).collect()), key=repr) == want


def test_archives_are_the_same_each_time(spark, odd_pages):
    made = [sorted(map(tuple, warc.write_archives(odd_pages.repartition(n), new_run_dir(spark, "archives")).collect())) for n in (1, 4)]
    assert made[0] == made[1] and made[0]


def test_archive_files_are_plain_warc(spark, odd_pages):
    folder = new_run_dir(spark, "archives")
    names = [r["name"] for r in warc.write_archives(odd_pages, folder, shards=1).collect()]
    data = b"".join(gzip.open(f"{folder}/{n}").read() for n in names)
    assert data.count(b"WARC/1.1\r\nWARC-Type: ") == odd_pages.count()
