"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters, in descending order of frequency. A document
is assigned the language whose profile has the smallest out-of-place distance to its own n-grams.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel.llm import columns
from macropanel.llm.batches import make_arrow_udf, slice_batches

UNDETERMINED = "und"

_SPACE_CODE_POINT = ord(" ")
_CODE_POINTS = 0x110000
_CODE_POINT_BITS = 21

Profiles = Mapping[str, Sequence[str]]


class _NgramCounter:
    """Counts the n-grams of lowercased, space-padded words. Each n-gram is packed into one integer."""

    def __init__(self) -> None:
        code_points = np.arange(_CODE_POINTS, dtype="<u4")
        self._letter_or_blank = np.where(
            np.strings.isalpha(code_points.view("<U1")), code_points, _SPACE_CODE_POINT
        )

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        code_points = self._letter_or_blank.take(
            np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        )
        is_letter = code_points != _SPACE_CODE_POINT
        code_points = code_points.astype(np.int64)
        bigrams = code_points[:-1] << _CODE_POINT_BITS | code_points[1:]
        trigrams = bigrams[:-1] << _CODE_POINT_BITS | code_points[2:]
        ngrams = [
            code_points * is_letter,
            bigrams * (is_letter[:-1] | is_letter[1:]),
            trigrams * is_letter[1:-1],
        ]
        unique_ngrams, counts = np.unique(np.concatenate(ngrams), return_counts=True)
        # Drop the first entry, the zero sentinel for all n-grams outside a word.
        return unique_ngrams[1:], counts[1:]


def _decode_ngram(ngram: int) -> str:
    return (
        _decode_ngram(ngram >> _CODE_POINT_BITS) + chr(ngram % 2**_CODE_POINT_BITS)
        if ngram
        else ""
    )


def _number(ngram: str) -> int:
    return _number(ngram[:-1]) << _CODE_POINT_BITS | ord(ngram[-1]) if ngram else 0


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count_ngrams = _NgramCounter()
    for batch in slice_batches(batches, 2**19):
        texts_by_language = defaultdict(list)
        for row in batch.to_pylist():
            texts_by_language[row["lang"]].append(row["text"])
        for language, texts in texts_by_language.items():
            ngrams, counts = count_ngrams(" ".join(texts))
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "times": counts,
                }
            )


def learn_profiles(
    labelled: DataFrame, profile_size: int = 1_000, max_languages: int = 2_000
) -> Profiles:
    """Return the ``profile_size`` most frequent n-grams of each ``lang``, counted over all of its ``text``.

    Rows with a null language or text are ignored, and duplicate rows are all counted. Ties go to the shorter n-gram,
    then by code point. To bound the model size, more than ``max_languages`` labels raise ``ValueError``.
    """
    examples = labelled.select("lang", "text").dropna()
    counts = examples.mapInArrow(
        _count_by_language, "lang string, gram long, times long"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("times"), "gram")
    )
    top_ngrams = totals.withColumn("rank", rank).filter(F.col("rank") <= profile_size)
    sorted_ngrams = F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
    profiles = (
        top_ngrams.groupBy("lang")
        .agg(sorted_ngrams)
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(profiles) > max_languages:
        raise ValueError(
            f"The column lang holds more than {max_languages} different labels."
        )
    return {
        language: [_decode_ngram(ngram) for ngram in ngrams]
        for language, ngrams in profiles
    }


def _make_classifier(
    profiles: Profiles, document_grams: int
) -> Callable[[list[str]], list[tuple[str, float]]]:
    languages = sorted(profiles)
    count_ngrams = _NgramCounter()
    encoded_profiles = [
        [_number(ngram) for ngram in profiles[language]] for language in languages
    ]
    penalty = max([document_grams, *map(len, encoded_profiles)])
    vocabulary = np.unique(
        [
            *(ngram for ngrams in encoded_profiles for ngram in ngrams),
            np.iinfo(np.int64).max,
        ]
    )
    ranks = np.full((len(vocabulary), len(languages)), 2 * penalty, np.int32)
    for language_index, ngrams in enumerate(encoded_profiles):
        ranks[np.searchsorted(vocabulary, ngrams), language_index] = np.arange(
            len(ngrams)
        )

    def classify(text: str) -> tuple[str, float]:
        ngrams, counts = count_ngrams(text)
        if not len(ngrams) or not languages:
            return UNDETERMINED, 0.0
        top_ngrams = ngrams[
            np.sort(np.arange(len(ngrams)) - counts * len(ngrams))[:document_grams]
            % len(ngrams)
        ]
        indices = np.searchsorted(vocabulary, top_ngrams)
        profile_ranks = ranks[np.where(vocabulary[indices] == top_ngrams, indices, -1)]
        distances = np.minimum(
            np.abs(profile_ranks - np.arange(len(top_ngrams))[:, None]), penalty
        ).sum(axis=0)
        return languages[distances.argmin()], 1 - int(distances.min()) / (
            penalty * len(top_ngrams)
        )

    return lambda texts: [classify(text) for text in texts]


def identify_language(
    docs: DataFrame, profiles: Profiles, document_grams: int = 300
) -> DataFrame:
    """Add ``lang_pred``, the nearest language, and ``score``, from 0 (no known n-grams) to 1 (all ranks match).

    Only ``text`` is read, and it is never truncated. Each of its ``document_grams`` most frequent n-grams is
    penalised by the distance to its rank in a profile, or by the profile's length if it is missing. Ties go to the
    language whose name sorts first. The result is 'und' with score 0 if the text is null or has no letters, or if
    there are no profiles. Rows are classified independently, so ids may be null or duplicated.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(dict(profiles))
    return_type = "struct<lang_pred: string, score: double>"
    classify = make_arrow_udf(
        lambda: _make_classifier(broadcast_profiles.value, document_grams), return_type
    )
    return columns.with_struct_fields(docs, classify(columns.null_to_empty("text")))


def keep_known_languages(
    docs: DataFrame, profiles: Profiles, min_score: float = 0.3
) -> DataFrame:
    """Keep documents with an identified language and a score of at least ``min_score``, preserving their columns."""
    classified = identify_language(
        docs.select("text", F.struct("*").alias("row")), profiles
    )
    return classified.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")
