"""Near-duplicates, fingerprints and web archives against brute force."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from vaxatlas.llm import components, fingerprints, near_duplicates, warc
from vaxatlas.sources.storage import new_folder


def expected_groups(texts, size=4):
    """Smallest reachable id per document, with every pair compared."""
    words = {i: (t or "").encode().lower().split() for i, t in texts.items()}
    sets = {i: {b" ".join(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set() for i, w in words.items()}
    group = {i: i for i in sets}
    ids = sorted(i for i in sets if sets[i])
    for a in ids:
        for b in ids:
            if a < b and group[a] != group[b] and 5 * min(len(sets[a]), len(sets[b])) >= 4 * max(len(sets[a]), len(sets[b])):
                both = len(sets[a] & sets[b])
                if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    low, high = sorted((group[a], group[b]))
                    group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def found_groups(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(df, 4).collect()}


def edited(seed, *places):
    """A made-up text of 150 words with some of them changed."""
    words = prose(seed, 150).split()
    for p in places:
        words[p] = "changed"
    return " ".join(words)


def test_near_duplicates_match_brute_force(make_documents, documents, odd_texts):
    texts = [*odd_texts, *(edited(3, *range(k, 100, 17 + k)) for k in range(8)), edited(4), edited(4, 9).upper(), "A b  C", "one two three four", "one two three  FOUR"]
    texts = [t if len(t or "") < 9000 else t[:9000] for t in texts]
    assert found_groups(make_documents(texts)) == expected_groups(dict(enumerate(texts)))
    assert found_groups(documents) == expected_groups({r.doc_id: r.text for r in documents.collect()})
    assert found_groups(make_documents([])) == {}


def test_large_groups_are_branched_and_confirmed(make_documents, monkeypatch):
    texts = [edited(5, i % 70, 75 + i % 60) for i in range(60)] + [edited(6, i) for i in range(5)]
    monkeypatch.setattr(near_duplicates, "CELL", 12_000)
    monkeypatch.setattr(near_duplicates, "NODE", 20)
    assert found_groups(make_documents(texts)) == expected_groups(dict(enumerate(texts)))


def test_long_documents_are_linked(make_documents, monkeypatch):
    """Two documents are too much for one task here, whether in a pair or in a larger group."""
    texts = [edited(s, *places) for s in range(10, 16) for places in ((), (9, 90))] + [edited(7, 5 * i, 5 * i + 1) for i in range(12)]
    monkeypatch.setattr(near_duplicates, "CELL", 1000)
    assert found_groups(make_documents(texts)) == expected_groups(dict(enumerate(texts)))


def test_single_links_among_pages_of_one_template(make_documents, monkeypatch):
    """Made-up pages share 75 % of their shingles with all others, and 83 % with one."""
    template = prose(60, 243)
    own = lambda name, words: " ".join(f"{name}-{k}" for k in range(words))
    texts = [f"{template} {own(f'pair{i // 2}', 14)} {own(f'page{i}', 26)}" for i in range(200)]
    monkeypatch.setattr(near_duplicates, "NODE", 16)
    monkeypatch.setattr(near_duplicates, "CELL", 12_000)
    expected = expected_groups(dict(enumerate(texts)))
    assert len({group for _, group in expected.values()}) == 100
    found = found_groups(make_documents(texts))
    assert sum(found[i] == expected[i] for i in expected) >= 0.97 * len(texts)


@pytest.mark.parametrize("twins", [2, 40])
def test_documents_linked_only_to_a_token_twin(make_documents, monkeypatch, twins):
    """Made-up texts in one large group.  Some differ from the first by words that no
    minwise token falls on, and the last one is similar enough to one of these only."""
    base, size = [f"word{i}" for i in range(3000)], 4
    tokens = lambda words: near_duplicates.minwise_tokens(near_duplicates.shingle_set(" ".join(words).encode(), size)).tobytes()
    near = []
    for k in range(0, 3000, 7):
        changed = [*base[:k], f"twin{k}", *base[k + 1 :]]
        if tokens(changed) == tokens(base) and len(near) < twins:
            near.append(changed)
    assert len(near) == twins
    sets = [near_duplicates.shingle_set(" ".join(w).encode(), size) for w in (base, near[-1])]
    alike = lambda a, b: len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    # More and more of the last twin's end is replaced until it is just similar enough to the twin, and not to the first.
    for n in range(300, 400):
        last = [*near[-1][:-n], *(f"own{i}" for i in range(n))]
        found = near_duplicates.shingle_set(" ".join(last).encode(), size)
        if alike(found, sets[1]) >= 0.8 > alike(found, sets[0]):
            break
    else:
        pytest.fail("no text is similar to the twin alone")
    texts = [" ".join(w) for w in (base, *near, last)] + [" ".join([*base[:-i], *(f"x{i}-{k}" for k in range(i))]) for i in range(3, 60, 4)]
    monkeypatch.setattr(near_duplicates, "CELL", 24_000)
    assert found_groups(make_documents(texts)) == expected_groups(dict(enumerate(texts)))


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 102), (101, 103), (200, 200)]
    out = components.connected(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in out.collect()} == {(i, 0) for i in range(1, 41)} | {(i, 100) for i in (101, 102, 103)}


def test_fingerprints_stand_edits(spark, make_documents, odd_texts):
    texts = [*odd_texts, *(prose(s, 200) for s in range(20, 50))]
    changed = [(t or "")[: len(t or "") * 9 // 10] for t in texts]
    df = make_documents(texts)
    lexicon = fingerprints.fit_lexicon(df, 0.01, 0.9)
    pairs = df.join(make_documents(changed).select("doc_id", F.col("text").alias("changed")), "doc_id")
    for text, name in (("text", "a"), ("changed", "b")):
        pairs = fingerprints.add_fingerprint(pairs, F.col(text), name, lexicon)
    rows = pairs.select("doc_id", "a", "b").withColumn("near", fingerprints.likeness(F.col("a"), F.col("b"))).orderBy("doc_id").collect()
    prints = defaultdict(set)
    for r in rows:
        prints[texts[r.doc_id] or ""].add(r.a)
        assert 0 <= r.near <= 1 and (r.near == 1 or r.a != r.b)
    assert all(len(p) == 1 for p in prints.values())
    edits = [r.near for r in rows[len(odd_texts) :]]
    assert np.mean(edits) > 0.3
    others = spark.createDataFrame(list(zip([r.a for r in rows[-30:-1]], [r.a for r in rows[-29:]], strict=True)), "a string, b string")
    assert others.agg(F.avg(fingerprints.likeness(F.col("a"), F.col("b")))).first()[0] < np.mean(edits) / 2
    nothing = fingerprints.fit_lexicon(make_documents([]))
    assert fingerprints.add_fingerprint(df, F.col("text"), "a", nothing).select("a").distinct().count() > 5


def test_lexicon_keeps_every_term():
    random = np.random.default_rng(8)
    terms = np.unique(random.integers(-(2**63), 2**63, 150_000)).tolist()
    cells = fingerprints.lexicon_table(terms)
    assert sorted(c for c in cells if c is not None) == terms
    assert all(term in [cells[i] for i in fingerprints._places(term, len(cells))] for term in terms[::50])


def test_fingerprints_use_just_the_terms_of_the_band(make_documents, odd_texts):
    """Changing words outside the band changes no fingerprint, changing those in it does."""
    texts = [*odd_texts, *(prose(s, 120) for s in range(70, 100))]
    words = [set(re.split(r"[\x00-/:-`{-\x7f]+", (t or "").lower())) - {""} for t in texts]
    shares = Counter(w for ws in words for w in ws)
    band = {w for w, n in shares.items() if max(2, 0.1 * len(texts)) <= n <= 0.5 * len(texts)}
    df = make_documents(texts)
    lexicon = fingerprints.fit_lexicon(df, 0.1, 0.5)
    assert sum(c is not None for c in lexicon.cells.first().cells) == len(band)
    only = [" ".join(sorted(ws & band or ws, reverse=True)) for ws in words]
    more = df.join(make_documents(only).select("doc_id", F.col("text").alias("only")), "doc_id")
    for text, name in (("text", "a"), ("only", "b")):
        more = fingerprints.add_fingerprint(more, F.col(text), name, lexicon)
    rows = more.select("doc_id", "a", "b").collect()
    assert all(r.a == r.b for r in rows)
    assert len({r.a for r in rows}) >= len({frozenset(ws & band or ws) for ws in words}) - 1


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_archives_round_trip(spark, least_bytes):
    pages = [None, "", "<p>é</p>", "<p>é</p>", "x\r\n\r\nWARC/1.1\r\n", "abc", "abc", "<p>é</p>", "last\r\n\r\n"]
    rows = [(i, None if i == 3 else f"http://a.example/{i} b", html, "other") for i, html in enumerate(pages)]
    folder = new_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest string"), folder, "2024-01-01T00:00:00Z", least_bytes)
    found = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert sorted(found) == list(range(len(pages)))
    for i, html in enumerate(pages):
        payload, r = (html or "").encode(), found[i]
        last = max(k for k, other in enumerate(pages) if (other or "") == (html or ""))
        revisit = last != i and len(payload) >= least_bytes
        assert (r.record_type, r.refers_to) == (("revisit", last) if revisit else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r.payload == (None if revisit else payload)


def test_archives_of_no_pages(spark):
    folder = new_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder, "2024-01-01T00:00:00Z")
    assert warc.read_archives(spark, folder).count() == 0
