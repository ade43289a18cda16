"""Convert raw documents to token ids: language filtering, deduplication, PII masking, source mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the document schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm.jaccard_join import SimilaritySettings, drop_near_duplicates
from macropanel.llm.language_id import keep_known_languages, learn_profiles
from macropanel.llm.personal_data import mask_personal_data
from macropanel.llm.piece_encoding import encode_pieces
from macropanel.llm.queries import SOURCE_WEIGHTS, load_piece_model
from macropanel.llm.source_mixing import assign_cyclic_weights, build_mixed_corpus
from macropanel.llm.workspace import Workspace
from macropanel.session import build_session
from macropanel.sources.files import write_parquet
from macropanel.sources.tables import Tables


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that match a labelled language's profile. Texts that are null or have no letters are dropped."""
    return keep_known_languages(docs, learn_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on five-word shingles, keeping the lowest id per connected component."""
    return drop_near_duplicates(
        docs, SimilaritySettings(shingle_words=5, threshold=0.8)
    )


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with a mask and count the characters again. Every row stays; a null text stays null."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight to 150% of the word count. Each document appears at most twice and keeps its id."""
    return build_mixed_corpus(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), volume=1.5, max_copies=2
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether its ids decode back to the original text. Null text is treated as empty."""
    encoded = encode_pieces(docs, load_piece_model(), decode=True)
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    is_lossless = (F.col("decoded") == F.coalesce("text", F.lit(""))).alias(
        "is_lossless"
    )
    return encoded.select("doc_id", "lang", "source", "ids", n_tokens, is_lossless)


STAGES = [
    ("language_id", filter_languages),
    ("jaccard_join", remove_near_duplicates),
    ("personal_data", mask_identifiers),
    ("source_mixing", mix_to_weights),
    ("piece_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage for the next."""
    docs = Tables(spark, sf_dir).read("documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in preprocessing_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return workspace.keep(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="where the token ids are written as Parquet")
    options = parser.parse_args()
    write_parquet(run(build_session(), options.data_dir), options.output_dir)
