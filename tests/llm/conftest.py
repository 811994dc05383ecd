"""Input data fixtures for the corpus queries."""

import random

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import make_arrow_table, read_table

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}


@pytest.fixture(scope="session")
def folders(folders, tmp_path_factory):
    """Return directories for the provided datasets, sf0.001 with nulls and edge-case texts added, and empty tables."""
    rng = random.Random(0)
    generated_dirs = {
        name: tmp_path_factory.mktemp(f"corpus-{name}") for name in ("awkward", "empty")
    }
    for name, schema in TABLE_SCHEMAS.items():
        rows, (key_column, *value_columns) = (
            read_table(folders["sf0.001"], name),
            schema,
        )
        rows = [
            {**row, rng.choice(value_columns): None} if rng.random() < 0.1 else row
            for row in rows
        ]
        if "text" in schema:
            rows += [
                {key_column: 10_000 + i, "text": text}
                for i, text in enumerate(EDGE_CASE_TEXTS)
            ]
        pq.write_table(
            make_arrow_table(rows, schema),
            generated_dirs["awkward"] / f"{name}.parquet",
        )
        pq.write_table(
            make_arrow_table([], schema), generated_dirs["empty"] / f"{name}.parquet"
        )
    return {**folders, **{name: str(path) for name, path in generated_dirs.items()}}
