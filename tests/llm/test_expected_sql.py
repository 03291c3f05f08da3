"""Test the corpus queries against reference SQL run in DuckDB."""

import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbside.llm import expected_sql, queries
from tests.comparison import assert_same_rows, to_tuples

TABLES = ("documents", "pages", "embeddings")


def assert_matches(result: pa.Table, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = result.select(expected.column_names)
    assert actual.schema.types == expected.schema.types
    assert_same_rows(to_tuples(actual), to_tuples(expected))


@pytest.fixture(scope="module")
def folder(sample_dir, tmp_path_factory) -> str:
    """Return a directory of the sample tables with nulls and duplicate values injected."""
    data_dir = tmp_path_factory.mktemp("corpus")
    rng = np.random.default_rng(0)
    for name, column in zip(TABLES, ("text", "html", "embedding"), strict=True):
        rows = pq.read_table(f"{sample_dir}/{name}.parquet")
        source_indices = np.where(
            rng.random(len(rows)) < 0.3, rng.integers(0, 6, len(rows)), range(len(rows))
        )
        values = rows[column].take(pa.array(source_indices, mask=source_indices == 0))
        pq.write_table(
            rows.drop(column).append_column(column, values),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_archived_pages(spark, folder):
    assert_matches(
        queries.archived_pages(spark, folder).toArrow(),
        expected_sql.ARCHIVED_PAGES,
        folder,
    )


def test_similar_embeddings(spark, folder):
    actual = queries.similar_embeddings(spark, folder).toArrow()
    assert_matches(actual, expected_sql.SIMILAR_EMBEDDINGS, folder)


def test_document_scores(spark, folder):
    scores = queries.document_scores(spark, folder).toArrow()
    assert_matches(scores, expected_sql.BASE_SCORES, folder)
    totals = scores.to_pandas().groupby("held_out").sum()
    assert (totals.score < 0).all() and (totals.score > totals.base_score).all()
