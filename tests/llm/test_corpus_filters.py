"""Line deduplication, mixing and the quality classifier."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from vaxatlas.llm import line_dedup, mixing, quality, queries
from tests.llm.conftest import prose


def expected_lines(texts):
    """Brute force: texts without the lines under later occurrences of a window."""
    windows = []
    for doc, text in enumerate(texts):
        lines = [(i, x) for i, x in enumerate((text or "").split("\n")) if x.split()]
        windows += [(tuple(x for _, x in lines[i : i + 3]), doc, lines[i][0], lines[i + 2][0]) for i in range(len(lines) - 2)]
        windows += [((x,), doc, i, i) for i, x in lines if len(x.split()) >= line_dedup.LONG_LINE_WORDS]
        windows += [((x, y), doc, i, j) for (i, x), (j, y) in zip(lines, lines[1:]) if len((x + " " + y).split()) >= line_dedup.LONG_LINE_WORDS]
    first, covered = {}, set()
    for key, doc, start, end in sorted(windows, key=lambda w: w[1:]):
        d, _, until = first.setdefault(key, (doc, start, end))
        if doc != d or start > until:
            covered |= {(doc, i) for i in range(start, end + 1)}
    return [t and "\n".join(x for i, x in enumerate(t.split("\n")) if (doc, i) not in covered) for doc, t in enumerate(texts)]


def test_line_dedup_matches_brute_force(make_documents, documents, odd_texts):
    passage = "\n".join(prose(s, 6) for s in (5, 6, 7, 8))
    texts = [*odd_texts, f"start\n{passage}\nend", f"other\n\n{passage}\nlast", "a\n" * 9, "x\ny\n" * 6, prose(9, 50, 50), "new\n" + prose(9, 50, 50)]
    out = {r.doc_id: r for r in line_dedup.drop_repeated_lines(make_documents(texts)).collect()}
    assert [out[i].text for i in range(len(texts))] == expected_lines(texts)
    assert passage not in out[12].text and passage in out[11].text

    rows = documents.orderBy("doc_id").collect()
    out = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents).collect()}
    assert [out[r.doc_id] for r in rows] == expected_lines([r.text for r in rows])


def test_long_passages_on_two_lines_are_removed(make_documents):
    long, short = prose(11, 56, 28), prose(12, 38, 19)
    texts = [long, f"new\n{long}", f"next\n\n{long}\nend", short, f"other\n{short}"]
    out = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(make_documents(texts)).collect()}
    assert [out[i] for i in range(len(texts))] == [long, "new", "next\n\nend", short, f"other\n{short}"] == expected_lines(texts)


def test_line_dedup_keeps_columns_and_empty_tables(make_documents):
    df = make_documents(["a"])
    assert line_dedup.drop_repeated_lines(df).columns == [*df.columns, "n_lines_removed"]
    assert line_dedup.drop_repeated_lines(make_documents([])).count() == 0


@pytest.mark.parametrize("limit", [1.0, 1.5, 4.0])
def test_mix_meets_the_repetition_limit(spark, limit):
    sizes = {"a": 400, "b": 100, None: 50}
    rows = [(i, s, "w " * 9) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    out = mixing.mix_sources(df, max_repeats=limit).collect()
    used, repeats = Counter(), {r.source: r.repeats for r in out}
    for r in out:
        used[r.source] += r.uses
    assert len(out) == len(rows) and min(r.uses for r in out) >= 1
    assert max(repeats.values()) == pytest.approx(limit, abs=1e-3)
    assert all(used[s] == pytest.approx(n * repeats[s], abs=1) for s, n in sizes.items())
    weights = {r.source: r.weight for r in out}
    assert sum(weights.values()) == pytest.approx(1)
    assert mixing.mixed_documents(df, max_repeats=limit).count() == sum(used.values())


def test_mix_meets_a_target_entropy_and_budget(spark):
    rows = [(i, "ab"[i % 10 == 0], "w " * 9) for i in range(500)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    out = mixing.mix_sources(df, entropy=0.6, budget_tokens=1000).collect()
    weights = {r.source: r.weight for r in out}
    assert -sum(w * math.log(w) for w in weights.values()) == pytest.approx(0.6, abs=1e-4)
    assert sum(r.uses for r in out) * 10 == pytest.approx(1000, abs=20)


def test_mix_of_odd_rows(make_documents, odd_texts):
    df = make_documents(odd_texts)
    assert mixing.mix_sources(df).count() == len(odd_texts)
    assert mixing.mixed_documents(df).columns == df.columns
    assert mixing.mix_sources(make_documents([])).count() == 0


def test_votes_equal_a_plain_neighbour_search():
    draw = np.random.default_rng(3)
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1, keepdims=True)
    vectors, labels, terms = unit(draw.normal(size=(60, 4))), draw.integers(0, 2, 60).astype(float), draw.random((25, 6))
    basis = draw.normal(size=(6, 4))
    model = quality.LatentNeighbours(basis, vectors, labels, neighbours=7, sharpness=3)
    for row, score in zip(unit(terms @ basis), model.scores(terms), strict=True):
        near = sorted(((float(row @ v), y) for v, y in zip(vectors, labels, strict=True)), reverse=True)[:7]
        weights = [max(s, 0) ** 3 for s, _ in near]
        assert score == pytest.approx(sum(w * y for w, (_, y) in zip(weights, near, strict=True)) / sum(weights))


def test_quality_is_learned_from_labels(spark, data_root, make_documents, odd_texts):
    folder = str(data_root / "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in queries.quality_scores(spark, folder).collect() if r.held_out and r.doc_id in labels]
    right = sum(r.predicted == labels[r.doc_id] for r in rows)
    assert len(rows) > 40 and right >= 0.95 * len(rows)

    model = quality.fit(queries.quality_sample(spark, folder, 200))
    scores = [r.score for r in quality.score_quality(make_documents(odd_texts), model).collect()]
    assert len(scores) == len(odd_texts) and all(0 <= s <= 1 for s in scores)
    nothing = quality.fit(queries.quality_sample(spark, folder, 200).limit(0))
    assert {r.score for r in quality.score_quality(make_documents(odd_texts), nothing).collect()} == {0.5}
