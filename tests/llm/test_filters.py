"""Tests for the URL, quality, language and PII filters. All addresses, numbers and identifiers are synthetic."""

import random
from string import ascii_lowercase

import pytest

from macropanel.llm import queries
from macropanel.llm.language_id import (
    identify_language,
    keep_known_languages,
    learn_profiles,
)
from macropanel.llm.personal_data import (
    IDENTIFIER,
    find_personal_data,
    mask_personal_data,
)
from macropanel.llm.quality_rules import Threshold, apply_quality_rules
from macropanel.llm.url_rules import filter_urls, mine_token_rules
from tests.helpers import assert_rows_equal, column, make_df, physical_plan, to_tuples
from tests.llm import brute_force
from tests.llm.samples import generate_text, create_text_df, with_conflicting_columns

LABELLED_URLS_SCHEMA = "url string, unwanted boolean"


def test_longest_matching_site_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/17": ("example.org", "/EN/17", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "://com/de/a://b": ("com", "/de/a://b", "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "http://x.com/fr/"
        + "a/" * 50_000: ("x.com", "/fr/" + "a/" * 50_000, "com/fr/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        make_df(spark, zip([*expected] * 2), "url string")
    )
    empty_rules_df = mine_token_rules(make_df(spark, [], LABELLED_URLS_SCHEMA))
    verdicts_df = filter_urls(pages_df, queries.SITE_RULES, empty_rules_df).select(
        "url", "key", "host", "path", "rule", "verdict"
    )
    assert_rows_equal(
        verdicts_df, [(url, "own", *result) for url, result in expected.items()] * 2
    )
    assert filter_urls(pages_df.limit(0), (), empty_rules_df).collect() == []


def test_mines_multi_token_rule_when_single_tokens_lack_confidence(spark):
    sites = {
        ("win", "bonus"): (30, True),
        ("win", "news"): (40, False),
        ("shop", "bonus"): (50, False),
    }
    sites |= {("spam", "news"): (20, True), ("rare", "news"): (5, True)}
    examples = [
        (f"http://{host}.test/{path}/{page}", unwanted)
        for (host, path), (n_pages, unwanted) in sites.items()
        for page in range(n_pages)
    ]
    examples += [
        (None, True),
        ("http://win.test/", None),
        *[("http://rare.test/news/0", True)] * 50,
    ]
    rules_df = mine_token_rules(
        with_conflicting_columns(make_df(spark, examples, LABELLED_URLS_SCHEMA))
    )
    assert sorted(to_tuples(rules_df)) == [
        (["host:spam"], 1.0, 20 / 145),
        (["host:win", "path:bonus"], 1.0, 30 / 145),
    ]

    expected = [
        ("http://new.WIN.test/a/bonus", "block", "host:win path:bonus"),
        ("http://win.test/news", "allow", None),
        ("http://bonus.test/win", "allow", None),
        ("http://spam.win.test/bonus", "block", "host:spam"),
        ("http://spam.org/", "allow", "host:spam"),
    ]
    verdicts_df = filter_urls(
        make_df(spark, [row[:1] for row in expected], "url string"),
        queries.SITE_RULES,
        rules_df,
    )
    assert_rows_equal(verdicts_df.select("url", "verdict", "token_rule"), expected)


def test_rule_confidence_uses_all_tokens_of_long_urls(spark):
    # The negative examples are truncated to 'ads' for mining, so 'video' appears to have confidence 1 instead of 15/35.
    paths = {"video": (15, True), "ads": (100, True), "ads/video": (20, False)}
    examples = [
        (f"http://192.0.2.1/{path}/{page}", unwanted)
        for path, (n_pages, unwanted) in paths.items()
        for page in range(n_pages)
    ]
    rules_df = mine_token_rules(
        make_df(spark, examples, LABELLED_URLS_SCHEMA), max_tokens=1
    )
    assert to_tuples(rules_df) == [(["path:ads"], 100 / 120, 100 / 135)]


def create_labelled_urls_df(spark, examples):
    urls = [
        (f"http://192.0.2.1/{'/'.join(words)}/{page}", unwanted)
        for page, (words, unwanted) in enumerate(examples)
    ]
    return make_df(spark, urls, LABELLED_URLS_SCHEMA)


def mine_reference_rules(examples, min_count=10):
    tokenised = [
        ({f"path:{word}" for word in words}, unwanted) for words, unwanted in examples
    ]
    return brute_force.token_rules(tokenised, 0.8, min_count)


@pytest.mark.parametrize(
    "apart", [False, True], ids=["others always together", "others also apart"]
)
def test_mines_rule_from_tokens_ranked_below_top_ten(spark, apart):
    other_words = list("abcdefghij")
    examples = [(["win", "bonus", *other_words], True), (other_words, False)] * 30
    examples += (
        [(["win"], False)] * 40
        + [(["bonus"], False)] * 50
        + [([word], False) for word in other_words if apart]
    )
    rules_df = mine_token_rules(create_labelled_urls_df(spark, examples))
    verdicts_df = filter_urls(
        make_df(spark, [("http://new.test/win/bonus",)], "url string"), (), rules_df
    )
    assert to_tuples(verdicts_df.select("verdict", "token_rule", "confidence")) == [
        ("block", "path:win path:bonus", 1.0)
    ]
    assert sorted(to_tuples(rules_df)) == mine_reference_rules(examples)


@pytest.mark.parametrize("max_tokens", [0, 5, 20])
def test_token_rules_match_brute_force_regardless_of_max_tokens(as_if_huge, max_tokens):
    rng, examples = random.Random(1), []
    for _ in range(300):
        words = rng.sample("abcdefgh", rng.randint(1, 7))
        correlated_words = [word * 2 for word in words if word in "ad"]
        has_signal = {*"ab"} <= {*words} or {*"cde"} <= {*words}
        examples.append(
            (
                ["everywhere", *words, *correlated_words],
                rng.random() < (0.85 if has_signal else 0.2),
            )
        )
    rules_df = mine_token_rules(
        create_labelled_urls_df(as_if_huge, examples),
        min_count=3,
        max_tokens=max_tokens,
    )
    expected = mine_reference_rules(examples, min_count=3)
    assert len(expected) > 20
    assert sorted(to_tuples(rules_df)) == expected


def test_mines_long_urls_without_combinatorial_explosion(spark):
    words = [first + second for first in "xy" for second in ascii_lowercase]
    examples = [(["win", *words], True), (words, False), (["win"], False)] * 12 + [
        ([word], False) for word in words
    ]
    rules_df = mine_token_rules(create_labelled_urls_df(spark, examples))
    assert sorted(to_tuples(rules_df)) == [
        (["path:win", f"path:{word}"], 1.0, 12 / len(examples)) for word in words
    ]


def test_url_verdicts_cover_all_sample_pages(spark, data_dir):
    verdicts_df = queries.url_verdicts(spark, data_dir)
    assert_rows_equal(
        verdicts_df.select("page_id"),
        to_tuples(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id")),
    )
    assert set(column(verdicts_df, "verdict")) == {"allow", "block"}


def test_quality_counts_match_brute_force_with_projection_only_plan(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "a ", "b\n", "\n", "😀<\t", "\u00a0", "\r", "\x0b#"]
    docs = [(doc_id, "".join(rng.choices(parts, k=doc_id))) for doc_id in range(150)]
    result_df = apply_quality_rules(create_text_df(spark, docs))
    counts_df = result_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows_equal(
        counts_df,
        [(doc_id, *brute_force.compute_quality_counts(text)) for doc_id, text in docs],
    )
    assert not any(
        node in physical_plan(result_df) for node in ("Exchange", "Python", "Generate")
    )


def test_quality_thresholds_are_inclusive(spark):
    rules = [Threshold("symbol_ratio", at_most=0.3), Threshold("n_words", at_least=10)]
    docs = [(1, "# # # a b c d e f g"), (2, "# # # a b c d e f")]
    result_df = apply_quality_rules(create_text_df(spark, docs), rules).select(
        "doc_id", "kept", "failed_rules"
    )
    assert_rows_equal(
        result_df, [(1, True, []), (2, False, ["symbol_ratio", "n_words"])]
    )
    with pytest.raises(ValueError, match="Unknown measure"):
        Threshold("beauty")


def test_out_of_place_distance_matches_hand_computed_values(spark):
    profiles = learn_profiles(
        make_df(
            spark, [("x", "aa"), ("y", "b"), ("z", "b")], "lang string, text string"
        ),
        4,
    )
    assert profiles == {
        "x": ["a", " a", "a ", "aa"],
        "y": ["b", " b", "b ", " b "],
        "z": ["b", " b", "b ", " b "],
    }
    predictions_df = identify_language(
        create_text_df(spark, enumerate(["A!", "b", "12 ½"])),
        profiles,
        document_grams=4,
    )
    assert_rows_equal(
        predictions_df.drop("text"), [(0, "x", 0.75), (1, "y", 1.0), (2, "und", 0.0)]
    )


def test_filters_out_unknown_languages(spark):
    labelled_df = make_df(
        spark,
        [(lang, generate_text(1, 500, lang)) for lang in ("en", "de")],
        "lang string, text string",
    )
    docs_df = create_text_df(
        spark,
        enumerate(
            [
                generate_text(2, 5),
                generate_text(3, 50, "de"),
                "совсем другой язык",
                "123",
                None,
            ]
        ),
    )
    assert sorted(
        column(keep_known_languages(docs_df, learn_profiles(labelled_df)), "doc_id")
    ) == [0, 1]
    with pytest.raises(ValueError, match="more than 1"):
        learn_profiles(labelled_df, max_languages=1)


def test_pii_seed_spans_match_reference_regexes(spark):
    rng = random.Random(2)
    parts = [
        *"@@..-_+ 😀é\n(",
        "a",
        "b.c",
        "1",
        "25",
        "1.2.3",
        "256",
        "0007",
        "4111111111111111",
        "+1 (555) 010-9999",
    ]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(400)]
    texts += [
        "a@b.c_d@e.f",
        "+30569309025904",
        "7" * 5_000,
        "a@b" + ".c" * 20_000,
        "é 10.0.0.1 " * 5_000,
    ]
    spans_by_id = dict(
        to_tuples(
            find_personal_data(create_text_df(spark, enumerate(texts))).select(
                "doc_id", "spans"
            )
        )
    )
    for doc_id, text in enumerate(texts):
        spans = [
            (span["kind"], span["start"], span["end"])
            for span in spans_by_id[doc_id]
            if span["kind"] != IDENTIFIER
        ]
        assert spans == brute_force.find_pii_seed_spans(text)


def test_bootstraps_identifiers_from_seed_contexts_in_two_hops(as_if_huge):
    texts = [f"please contact user{n}@mail.test" for n in range(200)]
    texts += [
        f"{prefix} MEMBER{n:04d}"
        for n in range(12)
        for prefix in ("please contact", "badge")
    ]
    texts += [
        "badge QX77421099",
        "I saw MEMBER0003",
        *(f"part number PN{n:08d}" for n in range(20)),
    ]
    spans_by_text = dict(
        to_tuples(
            find_personal_data(create_text_df(as_if_huge, enumerate(texts))).select(
                "text", "spans"
            )
        )
    )
    [first_hop], [second_hop] = (
        spans_by_text["I saw MEMBER0003"],
        spans_by_text["badge QX77421099"],
    )
    assert (first_hop["kind"], first_hop["start"], first_hop["end"]) == (
        IDENTIFIER,
        6,
        16,
    )
    assert (first_hop["score"], second_hop["score"]) == pytest.approx(
        (200 / 213, 200 / 213 * 12 / 14)
    )
    assert spans_by_text["part number PN00000003"] == []


def test_masking_merges_overlapping_pii_spans(spark):
    docs = [
        (1, "😀 me@10.0.0.1, or +1 (555) 010-9999"),
        (2, "version 4.0"),
        (3, None),
        (4, "a@b.test\n"),
    ]
    expected = [
        (1, "😀 [PII], or [PII]"),
        (2, "version 4.0"),
        (3, None),
        (4, "[PII]\n"),
    ]
    assert_rows_equal(mask_personal_data(create_text_df(spark, docs * 2)), expected * 2)
