import random

import pytest

from macropanel.llm.piece_encoding import (
    build_chunk_table,
    decode_pieces,
    encode_pieces,
)
from macropanel.llm.queries import load_piece_model
from tests.helpers import column, make_df, to_tuples
from tests.llm.samples import create_text_df


@pytest.mark.parametrize("table_size", [0, 20, 10_000])
def test_encoding_matches_sentencepiece_on_edge_case_texts(spark, table_size):
    rng, model = random.Random(1), load_piece_model()
    parts = [" ", " ", "  ", " " * 19, "▁", "\n", "\r", "\t", "\0"]
    parts += ["the", "ing", "é", "e\u0301", "😀", "ｱ", "<s>", "42"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(300)]
    processor = model.processor()
    result_df = decode_pieces(
        encode_pieces(
            create_text_df(spark, enumerate(texts)), model, table_size=table_size
        ),
        model,
    )
    expected = [(ids, processor.decode(ids)) for ids in processor.encode(texts)]
    assert to_tuples(result_df.orderBy("doc_id").select("ids", "decoded")) == expected


def test_chunk_table_contains_most_frequent_chunks_without_duplicates(spark):
    docs_df = create_text_df(spark, enumerate(["a a a b c", "a b b c d d"]))
    assert sorted(
        build_chunk_table(docs_df, load_piece_model(), table_size=3)[
            "chunk"
        ].to_pylist()
    ) == ["▁a", "▁b"]


def test_null_or_empty_ids_decode_to_empty_string(spark):
    encoded_df = make_df(spark, [(None,), ([],), ([None],)], "ids array<int>")
    assert column(decode_pieces(encoded_df, load_piece_model()), "decoded") == [""] * 3
