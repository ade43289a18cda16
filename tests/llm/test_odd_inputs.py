"""Test each operator on nulls, empty and very long texts, duplicate rows, empty tables and column name collisions."""

from collections import Counter

import pytest

from macropanel.llm import queries
from macropanel.llm.jaccard_join import similarity_classes
from macropanel.llm.language_id import identify_language, learn_profiles
from macropanel.llm.personal_data import find_personal_data
from macropanel.llm.piece_encoding import encode_pieces
from macropanel.llm.quality_rules import apply_quality_rules
from macropanel.llm.source_mixing import assign_cyclic_weights, mix_sources
from macropanel.llm.substring_dedup import remove_repeated_windows
from macropanel.llm.suffix_dedup import remove_repeated_bytes
from tests.helpers import make_df
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

NO_TEXT = (12, None)
EMPTY = (13, "")
LONG = (15, generate_text(15, 60_000))
REPEATED_ROW = (10, generate_text(10, 90))
COPY_WITHOUT_ID = (None, generate_text(0, 90))
ORIGINAL = (0, generate_text(0, 90))

OPERATORS = {
    "substring dedup": (
        remove_repeated_windows,
        {
            NO_TEXT: {"n_words": 0, "removed": [], "kept_text": ""},
            LONG: {"n_words": 60_000, "n_removed": 0},
            REPEATED_ROW: {"n_removed": 0},
            ORIGINAL: {"n_removed": 0},
            COPY_WITHOUT_ID: {"n_removed": 90, "kept_text": ""},
        },
    ),
    "suffix dedup": (
        remove_repeated_bytes,
        {
            NO_TEXT: {"n_bytes": 0, "removed": [], "kept_bytes": b""},
            LONG: {"kept_bytes": LONG[1].encode()},
            REPEATED_ROW: {"kept_bytes": b""},
            ORIGINAL: {"kept_bytes": b""},
            COPY_WITHOUT_ID: {"kept_bytes": b""},
        },
    ),
    "quality rules": (
        apply_quality_rules,
        {
            NO_TEXT: {
                "n_words": 0,
                "n_lines": 0,
                "kept": False,
                "failed_rules": ["n_words"],
            },
            LONG: {"n_words": 60_000, "kept": True},
            REPEATED_ROW: {"kept": True},
        },
    ),
    "piece encoding": (
        lambda df: encode_pieces(df, queries.load_piece_model(), decode=True),
        {
            NO_TEXT: {"ids": [], "decoded": ""},
            EMPTY: {"ids": []},
            LONG: {"decoded": LONG[1]},
        },
    ),
    "jaccard join": (
        similarity_classes,
        {
            NO_TEXT: {"n_shingles": 0, "component_id": 12, "is_first": True},
            EMPTY: {"n_shingles": 0, "component_id": 13},
            REPEATED_ROW: {"component_id": 10, "is_first": True},
            COPY_WITHOUT_ID: {"component_id": 0, "is_first": False},
        },
    ),
    "source mixing": (
        lambda df: mix_sources(df, assign_cyclic_weights(df, (3, 1, 2)), volume=2),
        {
            NO_TEXT: {"size": 0, "copies": 0},
            LONG: {"taken": 120_000},
            (11, generate_text(11, 90)): {"target": 180.0},
        },
    ),
    "personal data": (
        find_personal_data,
        {NO_TEXT: {"spans": []}, LONG: {"spans": []}},
    ),
    "language id": (
        lambda df: identify_language(df, learn_profiles(df)),
        {
            NO_TEXT: {"lang_pred": "und", "score": 0.0},
            EMPTY: {"lang_pred": "und"},
            LONG: {"lang_pred": "en"},
        },
    ),
}


@pytest.mark.parametrize(("operator", "expected"), OPERATORS.values(), ids=OPERATORS)
def test_operator_handles_edge_case_inputs(spark, operator, expected):
    docs_df = with_conflicting_columns(
        make_df(spark, make_edge_case_documents(), DOCUMENTS_SCHEMA)
    )
    result_df = operator(docs_df)
    rows = result_df.toArrow().to_pylist()
    assert Counter(
        tuple(row[name] for name in docs_df.columns[:5]) for row in rows
    ) == Counter(make_edge_case_documents())
    output_cols = {name for values in expected.values() for name in values}
    for row in rows:
        expected_values = dict.fromkeys(
            set(CONFLICTING_COLUMNS) - output_cols, "own"
        ) | expected.get((row["doc_id"], row["text"]), {})
        assert {name: row[name] for name in expected_values} == expected_values

    empty_result_df = operator(
        with_conflicting_columns(make_df(spark, [], DOCUMENTS_SCHEMA))
    )
    assert empty_result_df.collect() == []
    assert empty_result_df.dtypes == result_df.dtypes
