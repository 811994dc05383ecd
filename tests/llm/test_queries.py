"""Test every corpus query against SQL, a reference library or held-out labels on real, edge-case and empty tables."""

import struct
import zlib
from html.parser import HTMLParser

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.support import assert_matches_sql, assert_same_rows, read_table
from triplake.llm import queries
from triplake.llm.segments import tokenizer_path

REFERENCE_SQL = {
    queries.jaccard_join: queries.JACCARD_JOIN_SQL,
    queries.exact_dedup: queries.EXACT_DEDUP_SQL,
    queries.substring_dedup: queries.SUBSTRING_DEDUP_SQL,
    queries.benchmark_decontamination: queries.BENCHMARK_DECONTAMINATION_SQL,
}
# Query -> (label table, label column, prediction column, (held-out fold, fold count), minimum held-out accuracy).
CLASSIFIERS = {
    queries.language_id: ("documents", "lang", "lang_pred", (0, 5), 0.99),
    queries.quality_classifier: ("labels", "quality", "predicted", (1, 3), 0.97),
    queries.toxicity: ("labels", "toxic", "predicted", (0, 5), 0.93),
}


def stream_of_ids(data_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_LEVEL_VOCABULARY))
    offset = 0
    for doc in sorted(read_table(data_dir, "documents"), key=lambda doc: doc["doc_id"]):
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 2]
        yield doc["doc_id"], offset, len(ids), zlib.crc32(
            struct.pack(f"<{len(ids)}I", *ids)
        )
        offset += len(ids)


def package_pieces(data_dir):
    processor = SentencePieceProcessor(
        model_file=tokenizer_path(queries.PIECE_VOCABULARY)
    )
    for doc in read_table(data_dir, "documents"):
        ids = processor.encode(doc["text"] or "")
        yield doc["doc_id"], ids, len(ids), True


def extract_reference_words(html):
    """Extract the words outside title, script and style tags using the standard library's HTML parser."""
    words = []

    class WordExtractor(HTMLParser):
        def handle_data(self, data):
            if self.lasttag not in ("title", "script", "style"):
                words.extend(data.split())

    parser = WordExtractor()
    parser.feed(html or "")
    parser.close()
    return words


LIBRARY_REFERENCES = {
    queries.token_files: stream_of_ids,
    queries.sentencepiece_encoding: package_pieces,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(result_of, data_dir, query):
    assert_matches_sql(result_of(query, data_dir), data_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize("query", LIBRARY_REFERENCES, ids=lambda query: query.__name__)
def test_token_ids_match_reference_library(result_of, data_dir, query):
    assert_same_rows(result_of(query, data_dir), LIBRARY_REFERENCES[query](data_dir))


@pytest.mark.parametrize("query", CLASSIFIERS, ids=lambda query: query.__name__)
def test_classifier_scores_all_documents_and_meets_held_out_accuracy(
    result_of, folders, data_dir, query
):
    label_table, label_col, prediction_col, (held_out_fold, n_folds), min_accuracy = (
        CLASSIFIERS[query]
    )
    rows = result_of(query, data_dir).to_pylist()
    assert sorted(row["doc_id"] for row in rows) == sorted(
        doc["doc_id"] for doc in read_table(data_dir, "documents")
    )
    for row in rows:
        assert 0 <= row["score"] <= 1 and row["held_out"] == (
            zlib.crc32(b"%d" % row["doc_id"]) % n_folds == held_out_fold
        )
    if data_dir == folders["sf0.01"]:
        predictions = {
            row["doc_id"]: row[prediction_col] for row in rows if row["held_out"]
        }
        held_out_rows = [
            row
            for row in read_table(data_dir, label_table)
            if row["doc_id"] in predictions
        ]
        is_correct = [
            predictions[row["doc_id"]] == row[label_col] for row in held_out_rows
        ]
        assert sum(is_correct) >= min_accuracy * len(is_correct) > 0


@pytest.mark.parametrize(
    "query", [queries.html_extraction], ids=lambda query: query.__name__
)
def test_html_extraction_preserves_visible_words_in_order(result_of, data_dir, query):
    texts = {
        row["page_id"]: row["text"] for row in result_of(query, data_dir).to_pylist()
    }
    words_by_page = {
        page_id: [word for word in text.split() if word != "-"]
        for page_id, text in texts.items()
    }
    assert words_by_page == {
        page["page_id"]: extract_reference_words(page["html"])
        for page in read_table(data_dir, "pages")
    }
