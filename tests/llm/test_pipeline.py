"""The whole corpus pipeline on small and empty tables."""

from __future__ import annotations

import corpus_pipeline
import pytest

from ledgerline.session import scratch_path

TABLES = {"documents": "doc_id long, text string, lang string, source string, n_chars long",
          "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}


def tables(spark, **rows):
    root = scratch_path(spark, "pipeline-tables")
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("labelled", [True, False])
def test_kept_documents_are_written_as_tokens(spark, labelled):
    item = " ".join(f"question{i}" for i in range(30))
    text = lambda k: " ".join(f"word{i * k}" for i in range(1, 120))
    docs = [(1, text(3)), (2, text(3)), (3, text(5)), (4, f"{text(7)} {item}"), (5, text(11))]  # a copy and a test item
    labels = [(i, 1, 0) for i, _ in docs] if labelled else []
    root = tables(spark, documents=[(i, t, "en", "a", len(t)) for i, t in docs], labels=labels, benchmark=[(1, item)])
    rows = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id for r in rows} <= {1, 3, 5} and rows
    assert all(r.n_tokens > 100 for r in rows)


def test_empty_tables(spark):
    assert corpus_pipeline.run(spark, tables(spark)).collect() == []
