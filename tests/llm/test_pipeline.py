"""The stages of the corpus pipeline, one after the other."""

from __future__ import annotations

import corpus_pipeline
from vaxatlas.sources.storage import saved


def test_stages_keep_columns_and_take_effect(spark, data_root):
    folder = str(data_root / "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    sizes, kept = [docs.count()], [{r.doc_id for r in docs.select("doc_id").collect()}]
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = saved(stage(spark, docs, folder), f"stage-{i}")
        if i < len(corpus_pipeline.STAGES) - 1:
            assert out.columns == docs.columns, name
        docs = out
        sizes.append(docs.count())
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    good, junk = ({i for i, q in labels.items() if q == label} for label in (1, 0))
    assert good <= kept[1] and len(junk & kept[1]) <= 0.2 * len(junk)
    assert sizes[1] > sizes[2] > sizes[3]
    assert kept[3] == kept[4] == kept[5] and sizes[4] == sizes[5] >= sizes[3]
