"""The queries over whole tables: each column against plain Python."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from tests.llm.test_duplicates_and_archives import expected_groups
from vaxatlas.llm import queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def columns(df, *names):
    """Rows by their first column."""
    rows = df.select(*names).collect()
    found = {r[0]: tuple(r[1:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_page_archives(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    last = {payload: page for page, payload in sorted(pages.items())}
    digest = lambda payload: base64.b32encode(hashlib.sha1(payload).digest()).decode()
    want = {p: (len(x), digest(x), *(("response", None) if last[x] == p else ("revisit", last[x]))) for p, x in pages.items()}
    assert columns(queries.page_archives(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == want


def test_license_scan(spark, folder, texts):
    phrases = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}
    want = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
        starts = {label: [k for k in range(len(words)) if words[k : k + len(p.split())] == p.split()] for label, p in phrases.items()}
        every = sorted(k for found in starts.values() for k in found)
        want[i] = (len(words), len(every), min(every, default=None), max(every, default=None), ",".join(sorted(label for label, found in starts.items() if found)))
    assert columns(queries.license_scan(spark, folder), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == want


def test_line_quality(spark, folder, texts):
    rows = columns(queries.line_quality(spark, folder), "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert set(rows) == set(texts)
    for i, text in texts.items():
        word = r"[^\x20\x09-\x0D]+"
        words, lines = re.findall(word, text), [x for x in text.split("\n") if re.search(word, x)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert rows[i][:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and rows[i][6])


def test_secret_scan(spark, folder, texts):
    rules = {
        "assign": (r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A, 2, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 0, 16),
        "hex": (r"[0-9a-f]+", 0, 0, 32),
    }
    want = {}
    for i, text in texts.items():
        spans = [(m.start(), rank, kind, m.end()) for rank, (kind, (p, flags, group, least)) in enumerate(rules.items()) for m in re.finditer(p, text, flags) if len(m[group]) >= least]
        count = Counter(s[2] for s in spans)
        want[i] = (*(count[k] for k in rules), sha256(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))))
    assert columns(queries.secret_scan(spark, folder), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == want


def test_bpe_round_trip(spark, folder, texts):
    library, want = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), {}
    for i, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        want[i] = (len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids, skip_special_tokens=False)))
    assert columns(queries.bpe_round_trip(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_near_duplicate_groups(spark, folder, texts):
    want = {i: (n, group, group == i) for i, (n, group) in expected_groups(texts).items()}
    assert columns(queries.near_duplicate_groups(spark, folder), "doc_id", "n_shingles", "component_id", "kept") == want


def test_source_mix_and_line_removal_keep_every_document(spark, folder, texts):
    mixed = defaultdict(int)
    for r in queries.source_mix(spark, folder).collect():
        mixed[r.doc_id] += 1
    assert set(mixed) == set(texts)
    removed = columns(queries.repeated_line_removal(spark, folder), "doc_id", "text", "n_lines_removed")
    assert set(removed) == set(texts)
    assert all(text == texts[i] for i, (text, n) in removed.items() if not n and texts[i])
