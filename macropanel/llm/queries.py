"""Queries that run the corpus operators with production settings on the tables in a data directory.

Texts and token lists are reported as SHA-256 digests, so that two runs can be compared without storing them.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm import columns, personal_data, url_rules
from macropanel.llm.jaccard_join import SimilaritySettings, similarity_classes
from macropanel.llm.language_id import identify_language, learn_profiles
from macropanel.llm.neighbours import find_nearest_neighbours
from macropanel.llm.piece_encoding import PieceModel, encode_pieces
from macropanel.llm.quality_rules import BASE_RULES, apply_quality_rules
from macropanel.llm.source_mixing import assign_cyclic_weights, mix_sources
from macropanel.llm.substring_dedup import remove_repeated_windows
from macropanel.llm.suffix_dedup import remove_repeated_bytes
from macropanel.llm.url_rules import ALLOW, BLOCK, SiteRule
from macropanel.sources.tables import Tables

PIECE_MODEL_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (3, 1, 2)
SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def _sha256(value: Column, name: str) -> Column:
    return F.sha2(value, 256).alias(name)


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    return PieceModel.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to rules mined from labelled URLs.

    The trailing number in a page's path is its document id. A page is a negative (``unwanted``) example if that
    document is labelled toxic or low quality.
    """
    tables = Tables(spark, data_dir)
    pages = tables.read("pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        url_rules.extract_path(F.col("url")), r"/([0-9]+)(?:\.html|/)?$", 1
    ).try_cast("long")
    labels = tables.read("labels").selectExpr(
        "doc_id", "quality = 0 OR toxic = 1 AS unwanted"
    )
    examples = pages.withColumn("doc_id", doc_id).join(labels, "doc_id")
    verdicts = url_rules.filter_urls(
        pages, SITE_RULES, url_rules.mine_token_rules(examples)
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "token_rule", "confidence"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later occurrences of 20-word windows and return word counts and a digest of the remaining text."""
    kept_text = F.array_join(columns.words("kept_text"), " ")
    deduped = remove_repeated_windows(
        Tables(spark, data_dir).read("documents"), window=20
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", _sha256(kept_text, "kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts of words, symbols and repeats, and the quality rules that it breaks."""
    verdicts = apply_quality_rules(Tables(spark, data_dir).read("documents"))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.measure for rule in BASE_RULES])
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return verdicts.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", failed_rules
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 400-byte substrings and return counts and a digest of the remaining bytes."""
    deduped = remove_repeated_bytes(
        Tables(spark, data_dir).read("documents"), min_length=400
    )
    n_spans = F.size("removed").cast("long").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        _sha256(F.col("kept_bytes"), "kept_sha256"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    encoded = encode_pieces(
        Tables(spark, data_dir).read("documents"),
        load_piece_model(tokenizer_dir),
        decode=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ","), "ids_sha256"),
        _sha256(F.col("decoded"), "decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components using a 0.9 Jaccard threshold on three-word shingles."""
    components = similarity_classes(
        Tables(spark, data_dir).read("documents"),
        SimilaritySettings(shingle_words=3, threshold=0.9),
    )
    return components.select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's copy count, capped at two, in a mix 1.5 times the size of the corpus."""
    docs = Tables(spark, data_dir).read("documents")
    mixed = mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), volume=1.5, max_copies=2
    )
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII per document: email and IP addresses, card and phone numbers, and identifiers in similar contexts."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    detections = personal_data.find_personal_data(
        Tables(spark, data_dir).read("documents")
    )
    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.SEED_KINDS
        ),
        _sha256(format_spans(filter_spans(*personal_data.SEED_KINDS)), "base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the top 20 neighbours by inner product, using every twentieth vector as a query."""
    vectors = Tables(spark, data_dir).read("embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained with a quarter of the documents held out."""
    docs = Tables(spark, data_dir).read("documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_language(docs, learn_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
