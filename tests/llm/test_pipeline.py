"""Integration tests for the corpus pipeline stages. The email address in the input is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from macropanel.llm.queries import load_piece_model
from tests.helpers import make_arrow_table, column, make_df, write_input_file
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def test_tokenised_output_reflects_all_pipeline_stages(spark, tmp_path):
    texts = [
        *(generate_text(seed, 100) for seed in range(20)),
        generate_text(0, 100) + " again",
        "12345",
        None,
    ]
    texts[1] += " write to someone@mail.test"
    rows = [
        (doc_id, text, "en", "only", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    write_input_file(
        tmp_path / "documents.parquet", make_arrow_table(rows, DOCUMENTS_SCHEMA)
    )
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    copy_counts = Counter(row.doc_id for row in result)
    assert copy_counts.keys() == set(range(20))
    assert sorted(copy_counts.values()) == [1] * 10 + [2] * 10
    assert all(row.is_lossless for row in result)
    masked_token_ids = next(row.ids for row in result if row.doc_id == 1)
    assert (
        load_piece_model()
        .processor()
        .decode(masked_token_ids)
        .endswith("write to [PII]")
    )


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), []], ids=["odd rows", "no rows"]
)
def test_stages_preserve_columns_of_edge_case_documents(spark, rows):
    docs_df = with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
    stage_outputs = {
        name: stage(spark, docs_df, "unused") for name, stage in corpus_pipeline.STAGES
    }
    assert len(stage_outputs.pop("piece_encoding").collect()) == len(rows)
    for output_df in stage_outputs.values():
        assert output_df.dtypes == docs_df.dtypes
        assert {value for row in output_df.collect() for value in row[5:]} <= {"own"}
    if rows:
        output_counts = {
            name: Counter(column(output_df, "doc_id"))
            for name, output_df in stage_outputs.items()
        }
        input_counts = Counter(row[0] for row in rows)
        assert input_counts - output_counts["language_id"] == Counter(
            [12, 13, 14, None]
        )
        assert input_counts - output_counts["jaccard_join"] == Counter([10, 10, None])
        assert output_counts["personal_data"] == input_counts
        assert output_counts["source_mixing"] <= input_counts + input_counts
