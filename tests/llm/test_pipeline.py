"""Test the corpus pipeline per stage and end to end."""

import pytest

import corpus_pipeline
from garimpo.llm.corpus import SCHEMAS, read_corpus_table
from garimpo.sources.workspace import materialize
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text
from tests.support import assert_rows_equal, create_df, read_table_rows


def test_each_stage_transforms_previous_stage_output(spark, medium_data, ids_of):
    docs_df = source_df = read_corpus_table(spark, medium_data, "documents")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == source_df.dtypes
        docs_df = materialize(stage(spark, docs_df, medium_data), name)
        stage_outputs.append(
            {row.doc_id: row.text for row in docs_df.select("doc_id", "text").collect()}
        )
    non_toxic, deduplicated, decontaminated, redacted, _ = stage_outputs

    labels = read_table_rows(medium_data, "labels")
    assert sum(
        (row["doc_id"] in non_toxic) == row["toxic"] for row in labels
    ) < 0.02 * len(labels)
    groups = plain.duplicate_groups(non_toxic, 5, 0.8)
    assert deduplicated == {
        doc_id: non_toxic[doc_id] for doc_id, *_, is_canonical in groups if is_canonical
    }
    benchmark_texts = [row["text"] for row in read_table_rows(medium_data, "benchmark")]
    assert not any(
        item in text for text in decontaminated.values() for item in benchmark_texts
    )
    assert 0.9 * len(deduplicated) < len(decontaminated) < len(deduplicated)
    assert redacted.keys() == decontaminated.keys()
    changed_ids = {
        doc_id for doc_id in redacted if redacted[doc_id] != decontaminated[doc_id]
    }
    assert changed_ids == {
        doc_id for doc_id, text in decontaminated.items() if plain.personal_spans(text)
    }
    assert not any(map(plain.personal_spans, redacted.values()))
    assert_rows_equal(
        docs_df,
        [
            (doc_id, len(ids_of(text)), ids_of(text), text)
            for doc_id, text in redacted.items()
        ],
    )


@pytest.mark.parametrize(
    ("rows", "ids"),
    [(EDGE_CASE_ROWS, [1, 2, 3, 4, 7, None, None, -9, 10, 11, 2**62]), ([], [])],
)
def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows, ids):
    tables = {
        "documents": rows,
        "labels": [(4, None, 0)],
        "benchmark": [(1, generate_text(5)), (2, None)],
    }
    for name, table_rows in tables.items():
        create_df(spark, table_rows, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert_rows_equal(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id"),
        [(doc_id,) for doc_id in ids],
    )
