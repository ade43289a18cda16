"""Compare the three deduplication operators with brute-force references on heavily overlapping texts."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macropanel.llm.components import connected_components
from macropanel.llm.jaccard_join import (
    SimilaritySettings,
    drop_near_duplicates,
    find_similar_pairs,
    similarity_classes,
)
from macropanel.llm.shingles import blocking_keys
from macropanel.llm.signature_tree import UnionFind, build_tree, build_leaves, traverse
from macropanel.llm.substring_dedup import remove_repeated_windows
from macropanel.llm.suffix_array import Suffix, find_left_diverse_intervals
from macropanel.llm.suffix_dedup import remove_repeated_bytes, find_repeat_groups
from macropanel.llm.workspace import Workspace
from tests.helpers import assert_rows_equal, make_df, to_tuples
from tests.llm import brute_force
from tests.llm.samples import generate_text, create_text_df


def generate_random_documents(
    seed: int, n_docs: int, alphabet: str, separator: str
) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    ids = rng.sample(range(-n_docs, n_docs), n_docs)
    return [
        (doc_id, separator.join(rng.choices(alphabet, k=rng.randrange(120))))
        for doc_id in ids
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            f"edit{rng.randrange(9)}"
        ] * rng.randrange(2)
    return " ".join(words)


@pytest.mark.parametrize(
    ("window", "bucket_bytes", "fan_out"), [(1, 10**6, 100), (7, 300, 100), (6, 300, 4)]
)
def test_substring_dedup_matches_brute_force(spark, window, bucket_bytes, fan_out):
    docs = [
        *generate_random_documents(1, 60, "aAé", " "),
        (900, "x " * 500),
        (901, "x\u00a0y " * 30),
    ]
    expected = brute_force.find_repeated_word_positions(docs, window)
    deduped_df = remove_repeated_windows(
        create_text_df(spark, docs).repartition(3), window, bucket_bytes, fan_out
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "removed"),
        [
            (doc_id, brute_force.positions_to_spans(expected[doc_id]))
            for doc_id, _ in docs
        ],
    )


def test_substring_dedup_keeps_first_occurrence_and_preserves_whitespace(spark):
    docs = [(2, "Title\na  b\tc\nend\n\nof it"), (1, "a b c")]
    deduped_df = remove_repeated_windows(create_text_df(spark, docs), window=3).select(
        "doc_id", "n_removed", "kept_text"
    )
    assert_rows_equal(deduped_df, [(1, 0, "a b c"), (2, 3, "Title\nend\n\nof it")])


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.text("abc", max_size=24).map(str.encode))
def test_left_diverse_intervals_match_maximal_repeats(text):
    occurrences = defaultdict(set)
    for start, end in combinations(range(len(text) + 1), 2):
        occurrences[text[start:end]].add(start)
    expected = {
        (len(repeat), frozenset(starts))
        for repeat, starts in occurrences.items()
        if len({text[:pos][-1:] for pos in starts}) > 1
        and len({text[pos + len(repeat) :][:1] for pos in starts}) > 1
    }
    suffix_array = sorted(
        Suffix(text[pos:], 0, pos, text[pos - 1] if pos else -1, 1)
        for pos in range(len(text))
    )
    intervals = find_left_diverse_intervals(suffix_array, 1)
    assert {
        (length, frozenset(suffix.offset for suffix in suffixes))
        for length, suffixes in intervals
    } == expected


@pytest.mark.parametrize(("length", "group_segments"), [(9, 2_000), (33, 3)])
def test_suffix_dedup_matches_brute_force(spark, length, group_segments):
    rng = random.Random(5)
    passage = generate_text(1, 12)
    docs = [
        *generate_random_documents(2, 50, "abé", ""),
        (900, "ab" * 400),
        (901, "z" * length),
        (902, "y" * (length + 1)),
    ]
    docs += [
        (1000 + i, apply_random_edits(passage, 1, rng) + generate_text(i, 3))
        for i in range(60)
    ]
    expected = brute_force.find_repeated_byte_positions(docs, length)
    deduped_df = remove_repeated_bytes(
        create_text_df(spark, docs), length, group_segments
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "removed"),
        [
            (doc_id, brute_force.positions_to_spans(expected[doc_id]))
            for doc_id, _ in docs
        ],
    )


def test_suffix_dedup_keeps_remaining_bytes_of_split_character(spark):
    deduped_df = remove_repeated_bytes(
        create_text_df(spark, [(1, "1abcdé"), (2, "2abcdè")]), min_length=4
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "kept_bytes"), [(1, b"1\xa9"), (2, b"2\xa8")]
    )


def test_groups_all_occurrences_of_long_repeat(spark):
    passage = generate_text(1, 400)
    size = len(passage)
    docs = [
        (1, f"1{passage}2"),
        (2, f"34{passage}5{passage}"),
        (3, generate_text(2, 400)),
    ]
    groups_df = find_repeat_groups(create_text_df(spark, docs))
    assert groups_df.select("repeat_id").distinct().count() == 1
    assert_rows_equal(
        groups_df.drop("repeat_id"),
        [(1, 1, 1 + size), (2, 2, 2 + size), (2, 3 + size, 3 + 2 * size)],
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.integers(1, 400),
    st.sampled_from(["0.5", "0.8", "0.9", "1"]),
    st.floats(0, 1),
    st.integers(0, 99),
)
def test_shared_blocking_keys_exceed_spare_count_at_threshold(
    overlap, threshold, split_fraction, seed
):
    ratio = Fraction(threshold)
    n_differences = int(overlap / ratio) - overlap
    tokens = np.random.default_rng(seed).integers(
        0, 2**64, overlap + n_differences, np.uint64
    )
    n_left_only = int(n_differences * split_fraction)
    sets = np.sort(tokens[: overlap + n_left_only]), np.sort(tokens[n_left_only:])
    left, right = (
        {
            level: (n_spare, set(keys))
            for level, n_spare, keys in blocking_keys(token_set, ratio)
        }
        for token_set in sets
    )
    assert any(
        len(left[level][1] & right[level][1]) > left[level][0]
        for level in left.keys() & right.keys()
    )


def test_traverse_emits_no_redundant_edges_for_near_duplicates():
    sets = [np.append(np.arange(100), 1000 + i) for i in range(3000)]
    tree = build_tree(build_leaves(sets, Fraction(9, 10)))
    assert (
        len(list(traverse(tree, tree, Fraction(9, 10), UnionFind(range(3000))))) == 2999
    )


@pytest.fixture(scope="module")
def families():
    rng = random.Random(3)
    texts = [
        apply_random_edits(generate_text(size, size), rng.randrange(4), rng)
        for size in (12, 40, 90)
        for _ in range(40)
    ]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        "One two",
        "one  TWO",
        "É",
        "é",
        "a b c d e f g h i j k",
        "a b c d e f g h i j k l",
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity",
    [SimilaritySettings(3, 0.9, tile_shingles=150), SimilaritySettings(5, 0.8)],
    ids=str,
)
def test_similarity_classes_match_brute_force(as_if_huge, families, similarity):
    edges = brute_force.find_jaccard_pairs(
        families, similarity.shingle_words, similarity.threshold
    )
    classes_df = similarity_classes(create_text_df(as_if_huge, families), similarity)
    assert dict(
        to_tuples(classes_df.select("doc_id", "component_id"))
    ) == brute_force.find_connected_components(dict(families), edges)


def test_finds_all_similar_pairs_of_distinct_texts(spark, families):
    min_id_by_text = {text: doc_id for doc_id, text in sorted(families, reverse=True)}
    pairs_df, membership_df = find_similar_pairs(
        create_text_df(spark, families), SimilaritySettings(3, 0.9, tile_shingles=500)
    )
    assert_rows_equal(
        pairs_df,
        brute_force.find_jaccard_pairs(
            [(doc_id, text) for text, doc_id in min_id_by_text.items()], 3, 0.9
        ),
    )
    assert_rows_equal(
        membership_df, [(doc_id, min_id_by_text[text]) for doc_id, text in families]
    )


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    text = generate_text(1, 100)
    docs = [
        (5, text),
        (5, text),
        (5, f"{text} more"),
        (7, text.upper()),
        (None, text),
        (8, "other"),
        (9, None),
    ]
    assert_rows_equal(
        drop_near_duplicates(create_text_df(spark, docs)).select("doc_id"),
        [(5,), (8,), (9,)],
    )


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 500),
    ]
    with Workspace(spark) as workspace:
        components = dict(
            to_tuples(
                connected_components(
                    make_df(spark, edges, "first long, second long"), workspace
                )
            )
        )
    assert components == dict.fromkeys(chain, 0) | dict.fromkeys(
        [999, *range(100, 400)], 100
    )
