"""Test that each corpus pipeline stage processes the output of the previous stage."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from kerbside.llm.queries import read_table
from kerbside.llm.workspace import stage
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES


def write_data_dir(data_dir, sample_dir: str, rows: list[dict]) -> str:
    schema = pa.schema(
        [
            *pq.read_schema(f"{sample_dir}/documents.parquet"),
            *((n, pa.int8()) for n in CONFLICTING_COLUMN_NAMES),
        ]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/benchmark.parquet"), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_every_stage_takes_effect(spark, sample_dir, sample_documents, tmp_path):
    words = max((row["text"] for row in sample_documents), key=len).split()[::-1]
    benchmark_item = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"][0].as_py()
    # Build these from a reversed sample text so they can only be near-duplicates of each other.
    injected_texts = {
        -1: None,
        -2: "12345 67890",
        -3: " ".join(words[:300]),
        -4: " ".join(words[:290]),
        -5: " ".join([*words[400:700], benchmark_item]),
        None: " ".join(words[800:1_000]),
    }
    rows = [
        *sample_documents,
        *2
        * [{"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()],
    ]
    data_dir = write_data_dir(tmp_path, sample_dir, rows)

    df, ids_by_stage = read_table(spark, data_dir, "documents"), []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        input_dtypes, df = df.dtypes, stage(transform(spark, df, data_dir))
        assert df.dtypes == input_dtypes
        ids_by_stage.append([row.doc_id for row in df.select("doc_id").collect()])
    assert [injected_texts.keys() & ids for ids in ids_by_stage[:3]] == [
        {-3, -4, -5, None},
        {-4, -5, None},
        {-4, None},
    ]
    known_language_ids, deduplicated_ids, clean_ids, mixed_ids = ids_by_stage
    assert (
        len(known_language_ids)
        > 0.99 * len(sample_documents)
        > len(deduplicated_ids)
        == len(set(deduplicated_ids))
    )
    assert set(mixed_ids) < set(clean_ids) and len(mixed_ids) > len(set(mixed_ids))

    actual = corpus_pipeline.run(spark, data_dir).orderBy("start").collect()
    assert [row.doc_id for row in actual] == sorted(
        mixed_ids, key=lambda doc_id: (doc_id is None, doc_id)
    )


def test_empty_corpus_returns_no_rows(spark, sample_dir, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(tmp_path, sample_dir, [])).collect()
        == []
    )
