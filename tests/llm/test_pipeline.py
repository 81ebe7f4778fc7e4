"""Tests for the corpus pipeline, using a synthetic corpus with one test case per stage."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from starloom.storage.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(["score", "entry", "value", "a.b"], pa.string())
)
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def write_corpus(source_dir, documents, labels):
    pq.write_table(
        pa.Table.from_pylist(documents, DOCUMENT_SCHEMA),
        source_dir / "documents.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist(labels, LABEL_SCHEMA), source_dir / "labels.parquet"
    )
    return str(source_dir)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    texts = {doc_id: generate_prose(doc_id, 100 + 5 * doc_id) for doc_id in range(60)}
    # The low-quality texts and the password are synthetic test data.
    texts |= {
        100 + n: generate_prose(n, 10).upper().replace(" ", "!! ") * (5 + n)
        for n in range(20)
    }
    texts |= {
        200: texts[1],
        201: f"{texts[2]} more",
        202: f"{generate_prose(99, 300)} password: opensesame",
    }
    documents = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": "small" if doc_id in (2, 202) else "large",
        }
        for doc_id, text in [
            *texts.items(),
            *enumerate(EDGE_CASE_TEXTS, 300),
            (None, generate_prose(98, 200)),
        ]
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 100)} for doc_id in range(10, 115)
    ]
    source_dir = write_corpus(tmp_path, documents, labels)

    documents_df = spark.read.parquet(f"{source_dir}/documents.parquet")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == DOCUMENT_SCHEMA.names
        documents_df = materialize(stage(spark, documents_df, source_dir))
        rows_by_stage[name] = documents_df.collect()

    ids_by_stage = {
        name: {row.doc_id for row in rows} & texts.keys()
        for name, rows in rows_by_stage.items()
    }
    assert ids_by_stage["quality"] == {*range(60), 200, 201, 202}
    assert (
        ids_by_stage["near_duplicates"] == ids_by_stage["secrets"] == {*range(60), 202}
    )
    (redacted,) = [
        row
        for row in rows_by_stage["secrets"]
        if row.text != texts.get(row.doc_id, row.text)
    ]
    assert redacted.text.endswith("password: [SECRET]") and redacted.n_chars == len(
        redacted.text
    )
    copy_counts = Counter(row.doc_id for row in rows_by_stage["mixing"])
    assert copy_counts[202] >= 2 and len(ids_by_stage["mixing"]) < 60
    assert (
        Counter(row.doc_id for row in rows_by_stage["packing"] if row.piece == 0)
        == copy_counts
    )


def test_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
