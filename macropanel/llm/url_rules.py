"""Filter pages by URL, applying curated site rules first, then association rules mined from labelled URLs."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.llm import columns
from macropanel.llm.workspace import Workspace
from macropanel.operators.reshape import union_batches
from macropanel.operators.skew import join_lookup
from macropanel.sizes import task_count
from macropanel.sources.local import create_local_dataframe

ALLOW, BLOCK = "allow", "block"
TOKEN_RULES_SCHEMA = "tokens array<string>, confidence double, support double"

# Sentinel item that marks the transaction of an unwanted URL. All other item IDs are non-negative.
_UNWANTED_ITEM = -1


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a lowercase host and all its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first '://' to '/', '?' or '#'; '' if there is no '://'."""
    return columns.ascii_lower(
        F.regexp_extract(columns.null_to_empty(url), "://([^/?#]*)", 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host to '?' or '#'; '' if there is no '://'."""
    return F.regexp_extract(columns.null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def extract_url_tokens(url: Column) -> Column:
    """Extract distinct lowercase tokens from a URL's host, path and query, such as 'host:casino' and 'query:ref'."""

    def tokenise(prefix: str, text: Column) -> Column:
        return F.transform(
            columns.extract_matches(F.lower(text), r"\p{L}+"),
            lambda word: F.concat(F.lit(f"{prefix}:"), word),
        )

    query = F.regexp_extract(columns.null_to_empty(url), r"://[^?#]*+\??([^#]*)", 1)
    return F.array_distinct(
        F.concat(
            tokenise("host", extract_host(url)),
            tokenise("path", extract_path(url)),
            tokenise("query", query),
        )
    )


def _count_aggregates() -> tuple[Column, Column]:
    """Return aggregates that count a group's unwanted URLs (``hits``) and total URLs (``urls``)."""
    return F.count_if("unwanted").alias("hits"), F.count("*").alias("urls")


def _build_items(tokens: DataFrame, min_count: float) -> DataFrame:
    """Group tokens that occur in the same examples, returning each group's ``item`` ID and ``members``.

    Tokens in fewer than ``min_count`` unwanted URLs are dropped, since they cannot be part of a rule. Example sets
    are compared by their counts and a 128-bit hash. Rarer items get lower IDs.
    """
    fingerprint = F.array(
        *(
            F.bit_xor(F.xxhash64(F.lit(seed), "example", "unwanted"))
            for seed in range(2)
        )
    )
    frequent_tokens = (
        tokens.groupBy("token")
        .agg(*_count_aggregates(), fingerprint.alias("places"))
        .filter(F.col("hits") >= min_count)
    )
    members = F.sort_array(F.collect_list(F.struct("urls", "token")))
    token_groups = frequent_tokens.groupBy("hits", "urls", "places").agg(
        members.alias("members")
    )
    return token_groups.orderBy(F.get("members", 0)).select(
        F.monotonically_increasing_id().alias("item"), "members"
    )


def _build_transactions(tokens: DataFrame, items: DataFrame) -> DataFrame:
    """Build one transaction per example, with its ``unwanted`` label and sorted ``items``."""
    encoded = join_lookup(
        tokens,
        items.select("item", F.explode("members.token").alias("token")),
        ["token"],
        "inner",
    )
    grouped = encoded.groupBy("example", "unwanted")
    return grouped.agg(F.sort_array(F.collect_set("item")).alias("items")).drop(
        "example"
    )


def _with_matching_rules(
    urls: DataFrame, rules: DataFrame, entry: Column, workspace: Workspace
) -> DataFrame:
    """Return one row per URL and indexed token in ``own``, with the sorted matching rule entries in ``fitting``.

    The inverted index keys each rule by its first (rarest) token only, so each URL is tested against few rules.
    """
    index = rules.groupBy(F.get("tokens", 0).alias("token")).agg(
        F.sort_array(F.collect_set(entry)).alias("listed")
    )
    candidates = join_lookup(
        urls.withColumn("token", F.explode("own")),
        workspace.store(index),
        ["token"],
        "inner",
    )
    matching_rules = F.filter(
        "listed", lambda rule: F.size(F.array_except(rule["tokens"], "own")) == 0
    )
    return candidates.select(*urls.columns, matching_rules.alias("fitting"))


def _mine_candidate_rules(
    transactions: DataFrame, min_support: float, min_confidence: float
) -> DataFrame:
    """Run FP-growth and return the antecedent ``items`` of each rule that predicts an unwanted URL."""
    labelled_items = F.when(
        F.col("unwanted"), F.array_append("items", _UNWANTED_ITEM)
    ).otherwise(F.col("items"))
    # FP-growth rounds the minimum support count up, so lower the threshold slightly.
    fp_growth = FPGrowth(
        minSupport=min_support * (1 - 1e-12), minConfidence=min_confidence
    )
    model = fp_growth.setNumPartitions(task_count(transactions)).fit(
        transactions.select(labelled_items.alias("items"))
    )
    block_rules = model.associationRules.filter(
        F.col("consequent")[0] == _UNWANTED_ITEM
    )
    return block_rules.select(F.sort_array("antecedent").alias("items"))


def _count_rule_matches(
    candidates: DataFrame, transactions: DataFrame, workspace: Workspace
) -> DataFrame:
    """Count the total ``urls`` and unwanted ``hits`` that contain all ``items`` of each candidate rule."""
    urls = transactions.withColumnRenamed("items", "own")
    rules = candidates.withColumnRenamed("items", "tokens")
    matches = _with_matching_rules(urls, rules, F.struct("tokens"), workspace).select(
        "unwanted", F.inline("fitting")
    )
    return matches.groupBy(F.col("tokens").alias("items")).agg(*_count_aggregates())


def _prune_redundant_itemsets(itemsets: DataFrame, prev_level: DataFrame) -> DataFrame:
    """Keep itemsets whose immediate subsets are all in ``prev_level`` and all have more false positives.

    An item that eliminates no false positives (wanted URLs) adds no confidence to the itemset or any superset.
    """
    false_positives = F.col("urls") - F.col("hits")
    subsets = prev_level.select(
        F.col("items").alias("shorter"), false_positives.alias("general_wanted")
    )
    improved = (
        _explode_subsets(itemsets)
        .join(subsets, "shorter")
        .filter(false_positives < F.col("general_wanted"))
    )
    return (
        improved.groupBy(*itemsets.columns)
        .count()
        .filter(F.col("count") == F.size("items"))
        .drop("count")
    )


def _explode_subsets(rules: DataFrame) -> DataFrame:
    """Explode each rule into one row per item, with the subset of ``items`` that omits it in ``shorter``."""
    return rules.withColumn(
        "shorter",
        F.explode(F.transform("items", lambda item: F.array_remove("items", item))),
    )


def _count_itemsets_by_level(
    transactions: DataFrame,
    is_long: Column,
    min_count: float,
    min_confidence: float,
    workspace: Workspace,
) -> Iterator[DataFrame]:
    """Yield the itemsets of long unwanted URLs level by level, with ``hits`` and ``urls`` over all transactions.

    An itemset is extended until no superset can be a rule: it has too few hits, has no false positives, contains a
    redundant item, or matches no group of identical transactions that reaches ``min_confidence`` on its own.
    """
    hits, urls = F.col("hits"), F.col("urls")
    deduped = (
        transactions.groupBy("items")
        .agg(*_count_aggregates())
        .withColumn("sought", is_long & (hits > 0))
    )
    initial_cols = {
        "items": F.array().cast("array<long>"),
        "last": F.lit(_UNWANTED_ITEM),
    }
    frontier = workspace.store(
        deduped.withColumnRenamed("items", "own").withColumns(initial_cols)
    )
    prev_level = None
    while True:
        next_items = frontier.withColumn("item", F.explode("own")).filter(
            F.col("item") > F.col("last")
        )
        extended_items = F.array_append("items", F.col("item"))
        candidates = next_items.withColumns(
            {"items": extended_items, "last": F.col("item")}
        ).drop("item")
        is_viable = (
            F.bool_or("sought") & F.bool_or(hits / urls >= min_confidence)
        ).alias("promising")
        counts = candidates.groupBy("items").agg(
            F.sum(hits).alias("hits"), F.sum(urls).alias("urls"), is_viable
        )
        level = counts.filter(F.col("promising") & (hits >= min_count)).drop(
            "promising"
        )
        level = workspace.store(
            level
            if prev_level is None
            else _prune_redundant_itemsets(level, prev_level)
        )
        yield level
        prev_level = level.filter(hits < urls)
        if prev_level.isEmpty():
            return
        frontier = workspace.store(
            join_lookup(candidates, prev_level.select("items"), ["items"], "left_semi"),
            replacing=frontier,
        )


def _expand_to_token_rules(
    rules: DataFrame, items: DataFrame, max_items: int
) -> DataFrame:
    """Expand each rule into the Cartesian product of its items' tokens. Rules have at most ``max_items`` items."""
    rule_items = join_lookup(
        rules.withColumn("item", F.explode("items")), items, ["item"], "inner"
    )
    expanded = rule_items.groupBy(*rules.columns).agg(
        F.collect_list("members").alias("choices")
    )
    choice_cols = [f"choice_{index}" for index in range(max_items)]
    for index, name in enumerate(choice_cols):
        expanded = expanded.withColumn(name, F.explode_outer(F.get("choices", index)))
    tokens = F.sort_array(F.array_compact(F.array(*choice_cols)))["token"]
    return expanded.select(tokens.alias("tokens"), "confidence", "support")


def mine_token_rules(
    labelled: DataFrame,
    min_confidence: float = 0.8,
    min_support: float = 0.001,
    min_count: int = 10,
    max_tokens: int = 10,
) -> DataFrame:
    """Use FP-growth to mine sets of URL tokens that predict an unwanted page.

    ``labelled`` has columns ``url`` and ``unwanted`` (boolean). Each rule is ``(tokens, confidence, support)``, with
    the rarest token first. It must hold for at least ``min_confidence`` of matching URLs, ``min_support`` of all
    examples, and ``min_count`` examples. A rule is pruned if one with a token removed is at least as confident.

    All qualifying rules are found, with exact confidence and support. Tokens that occur in the same URLs are mined as
    one item. Since n items have 2^n subsets, URLs that still have more than ``max_tokens`` frequent items use a
    level-wise search instead, which prunes itemsets that cannot yield a rule. ``max_tokens`` does not affect results.

    All examples are used except those with a null label or no tokens. Rows are deduplicated, and a URL with both
    labels counts once per label. The result is empty if there are too few examples.
    """
    spark = labelled.sparkSession
    deduped = labelled.select("url", "unwanted").dropna().distinct()
    tokenised = deduped.select(
        columns.digest(F.col("url")), "unwanted", extract_url_tokens(F.col("url"))
    )
    with Workspace(spark) as workspace:
        examples = workspace.store(
            tokenised.toDF("example", "unwanted", "tokens")
        ).filter(F.size("tokens") > 0)
        n_examples = examples.count()
        min_hits = max(min_count, min_support * n_examples, 1)
        if n_examples < min_hits:
            return create_local_dataframe(spark, [], TOKEN_RULES_SCHEMA)
        tokens = examples.select(
            "example", "unwanted", F.explode("tokens").alias("token")
        )
        items = workspace.store(_build_items(tokens, min_hits))
        transactions = workspace.store(_build_transactions(tokens, items))
        is_long = F.size("items") > max_tokens
        n_short, n_long_hits = transactions.agg(
            F.count_if(~is_long), F.count_if(is_long & F.col("unwanted"))
        ).first()
        itemset_counts = [
            create_local_dataframe(spark, [], "items array<long>, hits long, urls long")
        ]
        if n_short >= min_hits:
            # A rule matching no long unwanted URL has all its hits in short URLs, where it is at least as confident.
            candidates = _mine_candidate_rules(
                transactions.filter(~is_long), min_hits / n_short, min_confidence
            )
            itemset_counts.append(
                _count_rule_matches(candidates, transactions, workspace)
            )
        if n_long_hits:
            itemset_counts.extend(
                _count_itemsets_by_level(
                    transactions, is_long, min_hits, min_confidence, workspace
                )
            )
        confidence = F.col("hits") / F.col("urls")
        support = F.col("hits") / n_examples
        confident = (
            union_batches(itemset_counts)
            .filter(confidence >= min_confidence)
            .distinct()
        )
        rules = workspace.store(
            confident.select(
                "items", confidence.alias("confidence"), support.alias("support")
            )
        )
        [max_items] = rules.agg(F.max(F.size("items"))).first()
        if max_items is None:
            return create_local_dataframe(spark, [], TOKEN_RULES_SCHEMA)
        subsets = rules.select(
            F.col("items").alias("shorter"),
            F.col("confidence").alias("general_confidence"),
        )
        redundant_rules = (
            _explode_subsets(rules)
            .join(subsets, "shorter")
            .filter("general_confidence >= confidence")
        )
        retained_rules = workspace.store(
            rules.join(redundant_rules.select("items"), "items", "left_anti")
        )
        return workspace.keep(_expand_to_token_rules(retained_rules, items, max_items))


def _match_token_rules(
    pages: DataFrame, token_rules: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the highest-confidence matching rule for each URL ``key``, omitting URLs with no match."""
    sort_key = F.struct(
        (-F.col("confidence")).alias("doubt"), F.size("tokens").alias("size"), "tokens"
    )
    urls = pages.select(
        F.col("url").alias("key"), extract_url_tokens(F.col("url")).alias("own")
    )
    candidates = _with_matching_rules(urls, token_rules, sort_key, workspace)
    matches = candidates.select("key", F.get("fitting", 0).alias("rule")).dropna()
    top_rules = matches.groupBy("key").agg(F.min("rule").alias("rule"))
    confidence = -F.col("rule.doubt")
    return top_rules.select(
        "key",
        F.array_join("rule.tokens", " ").alias("token_rule"),
        confidence.alias("confidence"),
    )


def filter_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], token_rules: DataFrame
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``token_rule``, ``confidence`` and ``verdict``.

    The longest matching site rule takes precedence, with ties broken by list order, and is named in ``rule``. If none
    matches, a page is blocked only if its URL contains all tokens of a mined rule. ``token_rule`` is the matching
    mined rule with the highest confidence (the shortest on ties), and is set even when a site rule overrides it.

    A URL that is null or lacks '://' has an empty host and path and no tokens, and is allowed. Long URLs are not
    truncated. Only ``url`` is read, so other columns may be null, and duplicate rows get the same verdict.
    """
    with Workspace(pages.sparkSession) as workspace:
        matches = workspace.keep(_match_token_rules(pages, token_rules, workspace))
    url = columns.null_to_empty("url")
    parsed = columns.attach(pages, url, matches).withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    )

    def build_verdict(rule_name: str | None, verdict: Column) -> Column:
        return F.struct(
            F.lit(rule_name).cast("string").alias("rule"), verdict.alias("verdict")
        )

    site_verdicts = (
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            build_verdict(rule.name, F.lit(rule.verdict)),
        )
        for rule in sorted(site_rules, key=lambda rule: -len(rule.name))
    )
    token_verdict = build_verdict(
        None, F.when(F.isnull("token_rule"), ALLOW).otherwise(BLOCK)
    )
    return columns.with_struct_fields(parsed, F.coalesce(*site_verdicts, token_verdict))
