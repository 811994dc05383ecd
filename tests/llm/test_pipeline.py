"""Test that each pipeline stage drops only the synthetic document designed to trigger it."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import CONFLICTING_COLUMNS, make_dirty_docs_df
from tests.support import make_arrow_table, read_table, tuples
from triplake.llm.batches import SLICE_BYTES, apply_arrow_udf
from triplake.workspace import materialize

JUNK, COPY, NEAR_COPY, LEAK = 901, 0, 903, 904


@pytest.fixture(scope="module")
def planted(folders):
    """Return texts by document ID: unrelated clean documents, plus one for each filter stage to drop.

    The clean documents are built by interleaving the words of existing documents.
    """
    high_quality_ids = {
        row["doc_id"]
        for row in read_table(folders["sf0.01"], "labels")
        if row["quality"]
    }
    docs = [
        doc
        for doc in read_table(folders["sf0.01"], "documents")
        if doc["doc_id"] in high_quality_ids and doc["lang"] == "en"
    ]
    word_lists = [doc["text"].split() for doc in docs if len(doc["text"]) > 2000][:42]
    clean_texts = [
        " ".join(map(" ".join, zip(left, right)))
        for left, right in zip(word_lists[::2], word_lists[1::2])
    ]
    question = read_table(folders["sf0.01"], "benchmark")[0]["text"]
    return dict(enumerate(clean_texts[:20], 1)) | {
        JUNK: "$$$ ".join(word_lists[0]),
        COPY: clean_texts[0][0].swapcase() + clean_texts[0][1:],
        NEAR_COPY: clean_texts[1] + " And the end.",
        LEAK: f"{clean_texts[20]} {question}",
    }


def test_each_stage_drops_expected_document_and_preserves_columns(
    spark, folders, planted
):
    docs_df, expected_ids = make_dirty_docs_df(spark, planted), set(planted)
    *filters, (_, encode) = corpus_pipeline.STAGES
    for (name, stage), dropped_id in zip(
        filters, (JUNK, COPY, NEAR_COPY, LEAK), strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, folders["sf0.01"]))
        expected_ids.remove(dropped_id)
        rows_with_id = {row for row in tuples(docs_df) if row[0] is not None}
        assert rows_with_id == {
            (doc_id, planted[doc_id], *CONFLICTING_COLUMNS[:-1], None)
            for doc_id in expected_ids
        }, name
    encoded_df = encode(spark, docs_df, folders["sf0.01"]).select("doc_id", "lossless")
    assert sorted(tuples(encoded_df)) == [
        (doc_id, True) for doc_id in sorted(expected_ids)
    ]


def test_null_and_empty_texts_are_deduplicated_and_pass_untrained_classifier(
    spark, folders, tmp_path
):
    for name in ("labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{folders['empty']}/{name}.parquet"),
            tmp_path / f"{name}.parquet",
        )
    docs_table = make_arrow_table(
        [(1, ""), (2, None), (3, " ")], {"doc_id": "bigint", "text": "string"}
    )
    pq.write_table(docs_table, tmp_path / "documents.parquet")
    assert sorted(
        tuples(corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "n_tokens"))
    ) == [(2, 0), (3, 1)]


def test_empty_input_returns_empty_result(spark, folders):
    result_df = corpus_pipeline.run(spark, folders["empty"])
    assert (
        result_df.columns == ["doc_id", "ids", "n_tokens", "lossless"]
        and result_df.isEmpty()
    )


def test_encoder_batch_size_is_bounded_without_modifying_caller_session(
    spark, folders, monkeypatch
):
    batch_bytes = apply_arrow_udf(
        F.col("text"), lambda texts: [pa.array([texts.nbytes] * len(texts))], "bigint"
    )
    monkeypatch.setattr(
        corpus_pipeline, "encoded_documents", lambda df: df.select(batch_bytes)
    )
    docs_df = spark.range(1000, 3000, 1, 1).selectExpr(
        "id AS doc_id", "repeat(concat(id, ' '), 1000) AS text"
    )
    original_conf = spark.conf.getAll
    batch_sizes = [
        size
        for (size,) in tuples(
            corpus_pipeline.encode_pieces(spark, docs_df, folders["empty"])
        )
    ]
    assert len(batch_sizes) == 2000 and max(batch_sizes) <= SLICE_BYTES
    assert spark.conf.getAll == original_conf and not spark.catalog.listTables(
        "global_temp", "rows_*"
    )


def test_result_is_bound_to_caller_session(spark, folders, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    result_df = corpus_pipeline.run(spark, folders["sf0.001"])
    assert result_df.sparkSession is spark and result_df.count() == len(
        read_table(folders["sf0.001"], "documents")
    )
