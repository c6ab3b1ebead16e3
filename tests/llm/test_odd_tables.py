"""Tests that run every query on a corpus with only null and blank content."""

import pytest

from starstreak.llm import queries
from starstreak.queries.registry import discover_queries
from tests.support.builders import write_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
LABELLED = {
    "doc_id": 1,
    "item_id": 1,
    "vec_id": 1,
    "lang": "en",
    "quality": 1,
    "toxic": 1,
}
BLANK_ROWS = [
    {},
    {},
    LABELLED,
    LABELLED | {"doc_id": 2, "text": " \n", "embedding": []},
]


@pytest.fixture(scope="module")
def blank_folder(spark, tmp_path_factory) -> str:
    """Write tables of null and blank rows. Schema parsing requires an active SparkSession."""
    folder = tmp_path_factory.mktemp("blank")
    for name, schema in SCHEMAS.items():
        write_table(folder / f"{name}.parquet", schema, BLANK_ROWS)
    return str(folder)


@pytest.mark.parametrize("name", discover_queries(queries))
def test_query_returns_expected_row_count_for_blank_input(spark, blank_folder, name):
    expected_count = 0 if name == "top_collocations" else len(BLANK_ROWS)
    assert len(getattr(queries, name)(spark, blank_folder).collect()) == expected_count
