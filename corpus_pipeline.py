"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, decontamination, and tokenization.

Each stage takes a session, the previous stage's output, and the input table directory. All stages but the last filter
rows and preserve every column, regardless of its name. Null text is treated as empty, long texts are not truncated,
and empty input produces empty output. Stages that compare documents drop rows with a null ``doc_id`` and deduplicate
on ``doc_id``.

Texts are sent to Python workers using ``limit_batch_size``, so the DataFrames returned by the first and last stages may
belong to a sibling of the caller's session. The result of ``run`` belongs to the caller's session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.batches import limit_batch_size
from triplake.llm.decontamination import PositionalIndex, contamination
from triplake.llm.documents import (
    broadcast_or_salted_join,
    materialize_and_free_shuffle,
    deduplicate_documents,
)
from triplake.llm.exact_dedup import find_exact_duplicates
from triplake.llm.jaccard import similarity_classes
from triplake.llm.queries import encoded_documents, quality_model
from triplake.session import handed_to
from triplake.sources.inputs import read_input
from triplake.workspace import scratch_folder, temporary_results


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows scored below 0.5 by the quality classifier trained on the labelled documents in ``sf_dir``."""
    return limit_batch_size(docs).filter(
        quality_model(spark, sf_dir).score("text") >= 0.5
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest ``doc_id`` in each group."""
    return _filter_by_doc_ids(
        docs, find_exact_duplicates(limit_batch_size(docs)).filter("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` per connected component of near duplicates (five-word shingle Jaccard >= 0.8)."""
    components = similarity_classes(limit_batch_size(docs), n=5, threshold=0.8)
    return _filter_by_doc_ids(
        docs, components.filter(F.col("doc_id") == F.col("component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    with scratch_folder(spark) as index_dir:
        report = contamination(
            PositionalIndex.build(docs, index_dir),
            read_input(spark, sf_dir, "benchmark"),
            window=10,
        )
    return _filter_by_doc_ids(docs, report.filter(~F.col("contaminated")))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with SentencePiece, returning ``doc_id``, ``ids``, ``n_tokens`` and a ``lossless`` flag."""
    return encoded_documents(limit_batch_size(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each as Parquet and retaining only the last."""
    docs = read_input(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with temporary_results(spark) as retain_result:
        for stage in filter_stages:
            docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir))
        with handed_to(
            spark, retain_result(final_stage(spark, docs, sf_dir))
        ) as encoded:
            return encoded


def _filter_by_doc_ids(docs: DataFrame, ids_to_keep: DataFrame) -> DataFrame:
    packed_docs = deduplicate_documents(docs).select(
        "doc_id", F.struct("*").alias("row")
    )
    return broadcast_or_salted_join(
        packed_docs, ids_to_keep.select("doc_id"), "doc_id", how="semi"
    ).select("row.*")
