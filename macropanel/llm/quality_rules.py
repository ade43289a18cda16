"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.llm import columns
from macropanel.llm.columns import bind

REPEAT_WINDOW = 8

# The most common function words of English, German, French and Spanish.
STOP_WORDS = tuple("""
    a and are as at be by for from have in is it of on that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au dans de du en est et la le les ne pas pour que qui sur un une
    con del el es las los no para por se su una y
    """.split())

# Each ratio that a rule can bound, as the two counts that it divides.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
}
COUNTS = tuple(dict.fromkeys(count for pair in RATIOS.values() for count in pair))


@dataclass(frozen=True)
class Threshold:
    """One of the ``COUNTS`` or ``RATIOS`` must lie within inclusive bounds, in texts of at least ``from_words``."""

    measure: str
    at_least: float = 0
    at_most: float = float("inf")
    from_words: int = 0

    def __post_init__(self) -> None:
        if self.measure not in (*COUNTS, *RATIOS):
            raise ValueError(
                f"Unknown measure {self.measure!r}; choose from {[*COUNTS, *RATIOS]}."
            )

    def is_broken(self, counts: Column) -> Column:
        """Null, which breaks no rule, for a ratio of nothing."""
        if self.measure in RATIOS:
            value = F.try_divide(*(counts[count] for count in RATIOS[self.measure]))
        else:
            value = counts[self.measure]
        return (counts["n_words"] >= self.from_words) & ~value.between(
            self.at_least, self.at_most
        )


BASE_RULES = (
    Threshold("n_words", at_least=20),
    Threshold("repeat_word_ratio", at_most=0.3),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Threshold("mean_word_length", at_least=2, at_most=14),
    Threshold("symbol_ratio", at_most=0.1),
    Threshold("stop_word_ratio", at_least=0.02, from_words=50),
    Threshold("capital_ratio", at_most=0.4),
    Threshold("dup_line_ratio", at_most=0.5),
)


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice. Only texts that have such a window are sorted."""

    def repeated_starts(ordered: Column) -> Column:
        def has_equal_neighbour(entry: Column, at: Column) -> Column:
            return entry["window"].isin(
                F.get(ordered, at - 1)["window"], F.get(ordered, at + 1)["window"]
            )

        return F.filter(ordered, has_equal_neighbour)["start"]

    def covered(starts: Column) -> Column:
        return columns.span_length(
            columns.merge_spans(
                starts, F.transform(starts, lambda at: at + REPEAT_WINDOW)
            )
        )

    def count(windows: Column) -> Column:
        placed = F.transform(
            windows,
            lambda window, at: F.struct(window.alias("window"), at.alias("start")),
        )
        return F.when(
            _count_duplicates(windows) > 0,
            bind(bind(F.sort_array(placed), repeated_starts), covered),
        )

    firsts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    windows = F.transform(
        firsts, lambda first: F.array_join(F.slice(words, first, REPEAT_WINDOW), " ")
    )
    return F.coalesce(
        F.when(F.size(words) > REPEAT_WINDOW, bind(windows, count)), F.lit(0)
    )


def _compute_text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    def characters(kind: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{kind}]+", ""))

    def count(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": characters("#*$%&|<>"),
            "n_capitals": characters(r"\p{Lu}"),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(spellings))),
            "n_lines": F.size(lines),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    spellings = sorted(
        {
            case(word)
            for word in stop_words
            for case in (str.lower, str.capitalize, str.upper)
        }
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(columns.WORD_PATTERN))
    return bind(
        F.struct(columns.words(text).alias("words"), lines.alias("lines")), count
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Threshold] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNTS``, ``failed_rules`` (the measures of the broken rules, in their order) and ``kept``.

    Words are split at ASCII white space, and characters are code points. Lines count only if they hold a word; a
    duplicate line equals an earlier one. Repeat words lie in a run of eight words that occurs twice in the text,
    its first occurrence included. Nothing is shuffled.

    A null text counts as empty: all its counts are 0, and a ratio with nothing to divide by breaks no rule. A value
    equal to a bound passes. Texts of any length are measured whole, one by one, so ids may be null or repeated.
    """

    def judge(counts: Column) -> Column:
        broken = F.array(
            *(F.when(rule.is_broken(counts), rule.measure) for rule in rules)
        ).cast("array<string>")
        failed = F.filter(broken, F.isnotnull)
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    return columns.with_struct_fields(
        docs,
        bind(_compute_text_counts(columns.null_to_empty("text"), stop_words), judge),
    )
