"""Find and mask personal data by bootstrapping from seeds, with built-in functions only.

Validated regular expressions give the seeds: e-mail and IP addresses, card and phone numbers. The words around
each seed, and around every other token that looks like an identifier, are its patterns. Patterns and instances
form a graph whose scores feed each other: a pattern is trusted if its instances are, and an instance is found if
a trusted pattern holds it. A found identifier is then marked wherever it occurs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.llm import columns
from macropanel.llm.columns import bind
from macropanel.llm.workspace import Workspace
from macropanel.operators.skew import join_lookup

SEED_KINDS = ("email", "ip", "card", "phone")
IDENTIFIER = "identifier"

_CONTEXT_CHARS = 48
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = columns.total(
        F.transform(columns.extract_matches(F.reverse(match), "[0-9]"), luhn_term)
    )
    return F.when(F.length(_extract_digits(match)).between(14, 19), checksum % 10 == 0)


def _is_identifier(match: Column) -> Column:
    """Check for at least six digits, or at least eight characters that mix letters and digits."""
    return (F.length(_extract_digits(match)) >= 6) | (
        (F.length(match) >= 8) & match.rlike("[A-Za-z]")
    )


# Regex and validator for each kind. The lookbehinds and possessive quantifiers do not change what matches;
# they keep matching linear and avoid stack overflows on very long runs of letters or digits.
_DETECTORS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
    ),
    "ip": (
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda match: match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(10, 15),
    ),
    IDENTIFIER: (r"(?<![A-Za-z0-9_-])[A-Za-z_-]*+[0-9][A-Za-z0-9_-]*+", _is_identifier),
}


@dataclass(frozen=True)
class BootstrapSettings:
    """A pattern is trusted if it has at least ``min_support`` known instances and reaches ``min_confidence``.

    Confidence is ``sum(scores) / (count + 1)`` over the pattern's distinct instances. Seeds score 1, and a discovered
    instance scores the highest confidence of the patterns that found it, so scores decay along a chain of
    discoveries. Scoring stops when nothing new is found, or after ``iterations`` rounds, which limits semantic drift.
    """

    min_support: int = 3
    min_confidence: float = 0.7
    iterations: int = 3


def _detect_mentions(kind: str, text: Column) -> Column:
    """Return the valid matches of one kind, with offsets from the cumulative lengths of the matches and gaps."""
    pattern, is_valid = _DETECTORS[kind]

    def locate_mentions(segments: Column) -> Column:
        matches = segments["found"]
        gaps = segments["gaps"]

        def build_mention(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(matches[i])).alias("start"),
                F.lit(list(_DETECTORS).index(kind)).alias("precedence"),
                end.alias("end"),
                F.lit(kind).alias("kind"),
                columns.digest(matches[i]).alias("instance"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        ends = columns.prefix_sums(
            F.transform(matches, lambda match, i: F.length(gaps[i]) + F.length(match))
        )
        return F.filter(
            F.transform(ends, build_mention), lambda _, i: is_valid(matches[i])
        )

    def with_gaps(matches: Column) -> Column:
        return F.struct(
            matches.alias("found"),
            F.when(F.size(matches) > 0, F.split(text, pattern)).alias("gaps"),
        )

    return bind(
        bind(columns.extract_matches(text, pattern), with_gaps), locate_mentions
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per seed and per candidate identifier that overlaps no seed. Instances are stored as digests."""

    def drop_overlaps(mentions: Column) -> Column:
        def filter_mentions(ends: Column) -> Column:
            def should_keep(mention: Column, i: Column) -> Column:
                overlaps = (F.get(ends, i - 1) > mention["start"]) | (
                    F.get(mentions, i + 1)["start"] < mention["end"]
                )
                return (mention["kind"] != IDENTIFIER) | ~overlaps.eqNullSafe(True)

            return F.filter(mentions, should_keep)

        return bind(F.sort_array(mentions["end"]), filter_mentions)

    text = F.col("text")
    sorted_mentions = F.sort_array(
        F.concat(*(_detect_mentions(kind, text) for kind in _DETECTORS))
    )
    keyed_docs = docs.filter(text.rlike("[0-9@]")).select(
        columns.document_key().alias("key"), "text"
    )
    return keyed_docs.select("key", F.inline(bind(sorted_mentions, drop_overlaps)))


def _build_pattern_graph(mentions: DataFrame) -> DataFrame:
    """Return distinct ``(pattern, instance)`` edges. A pattern is one or two context tokens around a slot, ``<>``."""
    token_pattern = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"
    context = {
        side: columns.extract_matches(F.lower(side), token_pattern)
        for side in ("before", "after")
    }
    far_left, left = (F.try_element_at("before", F.lit(i)) for i in (-2, -1))
    right, far_right = (F.try_element_at("after", F.lit(i)) for i in (1, 2))
    slot = F.lit("<>")
    templates = (
        (left, slot),
        (far_left, left, slot),
        (left, slot, right),
        (slot, right, far_right),
    )
    complete = F.filter(
        F.array(*(F.array(*template) for template in templates)),
        lambda parts: F.forall(parts, F.isnotnull),
    )
    patterns = F.transform(complete, lambda parts: F.array_join(parts, " "))
    return (
        mentions.withColumns(context)
        .select(F.explode(patterns).alias("pattern"), "instance")
        .distinct()
    )


def _bootstrap_instances(
    mentions: DataFrame, settings: BootstrapSettings, workspace: Workspace
) -> DataFrame:
    """Return ``(instance, score)`` for the seeds and all instances discovered by trusted patterns."""
    graph = workspace.store(_build_pattern_graph(mentions))
    seeds = mentions.filter(F.col("kind") != IDENTIFIER).select(
        "instance", F.lit(1.0).alias("score")
    )
    known_instances = workspace.store(seeds.distinct())
    # Sum the scores as decimals so that confidence does not depend on row order.
    confidence = F.sum(F.col("score").cast("decimal(7, 6)")).cast("double") / (
        F.count("*") + 1
    )
    is_trusted = (F.col("support") >= settings.min_support) & (
        F.col("confidence") >= settings.min_confidence
    )
    for _ in range(settings.iterations):
        scored = join_lookup(graph, known_instances, ["instance"])
        patterns = scored.groupBy("pattern").agg(
            confidence.alias("confidence"), F.count("score").alias("support")
        )
        trusted_patterns = workspace.store(patterns.filter(is_trusted))
        candidates = join_lookup(
            scored.filter(F.isnull("score")), trusted_patterns, ["pattern"], "inner"
        )
        new_instances = workspace.store(
            candidates.groupBy("instance").agg(F.max("confidence").alias("score"))
        )
        if new_instances.isEmpty():
            break
        known_instances = known_instances.unionByName(new_instances)
    return known_instances


def find_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Add ``spans``: each match's ``kind``, ``start``, ``end`` and ``score``, sorted by start and then by kind.

    Offsets are zero-based code point positions, and ends are exclusive. Each of the ``SEED_KINDS`` is matched
    independently, leftmost and without overlap, and a match that fails validation is dropped, not shortened.
    Bootstrapping only adds spans of kind 'identifier' that overlap no seed.

    A null or empty text has no spans, and texts are never truncated. Ids may be null or duplicated.
    Duplicate texts get the same spans and do not affect a pattern's confidence.
    """
    with Workspace(docs.sparkSession) as workspace:
        mentions = workspace.store(_extract_mentions(docs))
        known_instances = _bootstrap_instances(mentions, settings, workspace)
        scored_mentions = join_lookup(
            mentions.drop("before", "after"), known_instances, ["instance"], "inner"
        )
        sorted_spans = F.sort_array(
            F.collect_set(F.struct("start", "precedence", "end", "kind", "score"))
        )
        spans = F.transform(sorted_spans, lambda span: span.dropFields("precedence"))
        doc_spans = workspace.keep(
            scored_mentions.groupBy("key").agg(spans.alias("spans"))
        )
    return columns.attach(docs, columns.document_key(), doc_spans).withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def mask_personal_data(
    docs: DataFrame,
    mask: str = "[PII]",
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Replace the ``find_personal_data`` spans in each text with ``mask``, preserving the input columns.

    Adjacent or overlapping spans get a single mask. Texts without spans, including null texts, are unchanged.
    """

    def mask_spans(characters: Column) -> Column:
        def slice_text(start: Column, length: Column) -> Column:
            return F.array_join(F.slice(characters, start, length), "")

        merged_spans = columns.merge_spans(F.col("spans.start"), F.col("spans.end"))
        return F.array_join(
            columns.map_span_gaps(merged_spans, F.size(characters), slice_text), mask
        )

    packed = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    masked_text = F.when(
        F.size("spans") > 0, bind(F.split("text", ""), mask_spans)
    ).otherwise(F.col("text"))
    annotated = find_personal_data(packed, settings)
    return annotated.select(
        F.col("row").withField("text", masked_text).alias("row")
    ).select("row.*")
