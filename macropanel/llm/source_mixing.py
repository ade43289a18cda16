"""Mix sources to target weights using replication and Pareto order sampling (Rosén, 1997).

For a source with sampling rate r, every document gets floor(r) guaranteed copies. The remaining word budget is
filled by fixed-size sampling with unequal probabilities: documents are ranked by the ratio of their random odds to
their inclusion odds and selected in that order. The result is one sampling plan row per source, so no text is
shuffled. The plan table is distributed, so sources can be as fine-grained as web domains.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.draws import uniform_draw
from macropanel.llm import columns
from macropanel.llm.workspace import Workspace
from macropanel.operators.ranking import with_position
from macropanel.operators.skew import join_lookup


def _source_key() -> Column:
    """Return a null-safe join key for the source."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)`` rows, assigning weights round-robin to sources in code-point order, nulls last."""
    numbered = with_position(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    return numbered.select(
        "source",
        F.lit(list(weights))[(F.col("position") - 1) % len(weights)].alias("weight"),
    )


def _allocate_target_words(
    sources: DataFrame, volume: float, max_copies: int
) -> Column:
    """Allocate the word budget by weight, redistributing any excess over a source's cap.

    All uncapped sources end up with the same number of words per unit of weight. Each iteration raises that value
    to use the budget left by the sources capped so far. This is Newton's method, so it converges in a few iterations.
    """
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_words = F.sum("source_size") * volume - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_estimate = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_estimate is None or not next_estimate > words_per_weight:
            return F.least(cap.cast("double"), weight * words_per_weight)
        words_per_weight = next_estimate


def _build_sampling_plans(
    doc_stats: DataFrame,
    weights: DataFrame,
    volume: float,
    max_copies: int,
    workspace: Workspace,
) -> DataFrame:
    """Compute each source's target, guaranteed copies and linear mapping from importance to inclusion probability.

    At the word-weighted mean importance, the probability equals the sampling fraction, so the expected word count
    matches the target. It is proportional to importance unless a lower slope is needed to keep it at most 1.
    """
    sources = doc_stats.groupBy("key").agg(
        F.sum("size").alias("source_size"),
        F.try_divide(F.sum(F.col("size") * F.col("importance")), F.sum("size"))
        .cast("float")
        .alias("typical"),
        F.max("importance").alias("greatest"),
        F.ceil(F.sqrt(F.count("*"))).alias("bins"),
    )
    source_weights = weights.groupBy(_source_key().alias("key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted = sources.join(source_weights, "key", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    weighted = workspace.store(weighted)
    targets = weighted.withColumn(
        "target", _allocate_target_words(weighted, volume, max_copies)
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    fraction = rate - F.floor(rate)
    max_above_mean = F.greatest(F.col("greatest") - F.col("typical"), F.lit(0.0))
    slope = F.coalesce(
        F.least(
            F.try_divide(fraction, "typical"),
            F.try_divide(1 - fraction, max_above_mean),
        ),
        F.lit(0.0),
    )
    plan_cols = {"certain": F.floor(rate), "share": fraction, "slope": slope}
    return targets.withColumns(plan_cols).select("key", F.struct("*").alias("plan"))


def _pareto_rank(draw: Column, importance: Column, plan: Column) -> Column:
    """Return Q / (1 + Q), where Q is the draw odds divided by the inclusion odds. This preserves order in [0, 1]."""
    unclamped_prob = plan["share"] + plan["slope"] * (importance - plan["typical"])
    inclusion_prob = F.least(F.greatest(unclamped_prob, F.lit(0.0)), F.lit(1.0))
    return (
        draw
        * (1 - inclusion_prob)
        / (draw * (1 - inclusion_prob) + (1 - draw) * inclusion_prob)
    )


def _with_cutoffs(
    doc_stats: DataFrame, plans: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add to each plan the cutoff rank at which the sample reaches its target, and whether the cutoff is inclusive.

    To avoid sorting a whole source, its n documents are aggregated by rank into about sqrt(n) bins. Only the bin
    containing the cutoff, with about sqrt(n) documents, is sorted.
    """

    def find_cutoff_rows(word_counts: DataFrame, order_col: str) -> DataFrame:
        words_before = F.sum("words").over(
            Window.partitionBy("key").orderBy(order_col)
        ) - F.col("words")
        return word_counts.withColumn("wanted", F.col("wanted") - words_before).filter(
            "0 < wanted AND wanted <= words"
        )

    plan = F.col("plan")
    total_words = F.sum("size").alias("words")
    rank = _pareto_rank(F.col("draw"), F.col("importance"), plan)
    ranked = join_lookup(doc_stats.filter("size > 0"), plans, ["key"]).withColumn(
        "rank", rank
    )
    ranked = ranked.withColumn("bin", F.floor(F.col("rank") * plan["bins"]))
    bins = ranked.groupBy(
        "key", "bin", (plan["share"] * plan["source_size"]).alias("wanted")
    ).agg(total_words)
    cutoff_bins = workspace.store(find_cutoff_rows(bins, "bin").drop("words"))
    ranks = (
        join_lookup(ranked, cutoff_bins, ["key", "bin"], "inner")
        .groupBy("key", "rank", "wanted")
        .agg(total_words)
    )
    cutoff = F.struct(
        "rank", (2 * F.col("wanted") >= F.col("words")).alias("is_taken")
    ).alias("cutoff")
    cutoffs = find_cutoff_rows(ranks, "rank").select("key", cutoff)
    return plans.join(cutoffs, "key", "left").select(
        "key", plan.withField("cutoff", F.col("cutoff")).alias("plan")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    importance: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count in a mix of ``volume`` times the corpus word count.

    ``weights`` has ``source`` and ``weight`` columns; sources missing from it get zero weight. A source's target is
    capped at ``max_copies`` times its word count, and the excess is redistributed. Adds ``size`` (word count),
    ``source_size``, ``target``, ``copies`` and ``taken`` (copies times size). A source's total differs from its
    target by at most half the size of the document at the cutoff. Inclusion probability increases with
    ``importance``, which defaults to ``log1p(size)``; null or negative values are treated as 0. Random draws are
    hash-based, so results are deterministic.

    A null source is treated as a separate source. Null or empty text has size 0 and gets no copies, and texts are
    never truncated. Ids may be null. Rows with the same id and text tie, and are included or excluded together.
    """

    def get_importance(size: Column) -> Column:
        return (
            F.log1p(size)
            if importance is None
            else F.greatest(importance.cast("double"), F.lit(0.0))
        )

    n_words = F.size(columns.words("text")).cast("long")
    draw = uniform_draw(seed, "doc_id", "text")
    key_name, size_name, plan_name = (
        columns.unique_column_name(docs, prefix) for prefix in ("key", "size", "plan")
    )
    size, plan = F.col(size_name), F.col(plan_name)
    sized_docs = docs.withColumns({key_name: _source_key(), size_name: n_words})
    with Workspace(docs.sparkSession) as workspace:
        doc_stats = sized_docs.select(key_name, size, get_importance(size), draw).toDF(
            "key", "size", "importance", "draw"
        )
        doc_stats = workspace.store(doc_stats)
        plans = workspace.store(
            _build_sampling_plans(doc_stats, weights, volume, max_copies, workspace)
        )
        plans = workspace.keep(_with_cutoffs(doc_stats, plans, workspace))

    rank = _pareto_rank(draw, get_importance(size), plan)
    cutoff = plan["cutoff"]
    is_sampled = F.when(cutoff["is_taken"], rank <= cutoff["rank"]).otherwise(
        rank < cutoff["rank"]
    )
    copies = F.when(
        size > 0, plan["certain"] + is_sampled.eqNullSafe(True).cast("int")
    ).otherwise(0)
    output_cols = {
        "size": size,
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": copies,
    }
    mixed = join_lookup(
        sized_docs, plans.toDF(key_name, plan_name), [key_name]
    ).withColumns(output_cols)
    return mixed.withColumn("taken", F.col("copies") * size).drop(
        key_name, size_name, plan_name
    )


def build_mixed_corpus(
    docs: DataFrame, weights: DataFrame, volume: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Replicate each document by its copy count from ``mix_sources``, preserving the input columns."""
    packed = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    mixed = mix_sources(packed, weights, volume, max_copies)
    return mixed.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))
