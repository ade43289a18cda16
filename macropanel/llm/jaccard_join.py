"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

Identical texts are deduplicated first. The distinct texts are then assigned to blocks so that every similar pair
shares a block, and each block is split into tiles of bounded size. A task builds a signature tree per tile and
traverses two trees, or one against itself, pruning with an overlap upper bound from the nodes' bitmaps and sizes.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.llm import columns
from macropanel.llm.batches import make_arrow_udf, to_numpy_views
from macropanel.llm.components import connected_components
from macropanel.llm.shingles import blocking_keys, hash_shingles
from macropanel.llm.signature_tree import UnionFind, build_tree, build_leaves, traverse
from macropanel.llm.workspace import Workspace

_PROFILE_SCHEMA = "struct<n_shingles: long, levels: array<struct<level: int, spare: int, keys: array<long>>>>"

# Upper bound on the planned number of texts per tile, however short the texts are.
_TILE_MEMBERS = 2_000


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least ``threshold``.

    ``tile_shingles`` is the approximate number of shingles per tree. It bounds task memory without affecting results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tile_shingles: int = 250_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold's decimal value as an exact fraction, so that pairs exactly at the threshold match."""
        return Fraction(str(self.threshold))


def _text_key() -> Column:
    return columns.digest(columns.null_to_empty("text"))


def _distinct_texts(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each distinct text that has words, with a ``node`` id, minimum doc id, shingle count and blocking keys."""
    shingle_words = similarity.shingle_words
    threshold = similarity.ratio

    def compute_profiles(texts: list[bytes]) -> list[tuple]:
        shingle_sets = (hash_shingles(text, shingle_words) for text in texts)
        return [
            (len(shingles), list(blocking_keys(shingles, threshold)))
            for shingles in shingle_sets
        ]

    texts = (
        docs.filter(F.col("text").rlike(columns.WORD_PATTERN))
        .groupBy("text")
        .agg(F.min("doc_id").alias("first_id"))
    )
    profiled = columns.with_struct_fields(
        texts,
        make_arrow_udf(lambda: compute_profiles, _PROFILE_SCHEMA)(
            F.col("text").cast("binary")
        ),
    )
    return profiled.withColumns(
        {"key": _text_key(), "node": F.monotonically_increasing_id()}
    )


def _assign_blocks(
    texts: DataFrame, similarity: SimilaritySettings, workspace: Workspace
) -> DataFrame:
    """Return ``(block, node, load, shingles)`` rows such that any two similar texts share a block.

    All texts with a given key go to the block of the smallest node among them, so a text is replicated to a few
    blocks rather than once per key. Each text first drops its ``spare`` most frequent keys, which typically come
    from boilerplate. This is safe because the rarest key it shares with a similar text is never among them.
    """
    keys = texts.select("node", F.inline("levels")).select(
        "node", "level", "spare", F.explode("keys").alias("key")
    )
    key_counts = keys.groupBy("key").agg(
        F.count("*").alias("holders"), F.min("node").alias("block")
    )
    shared_keys = keys.join(workspace.store(key_counts.filter("holders > 1")), "key")
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "key", "block")))
    ranked = shared_keys.groupBy("node", "level", "spare").agg(
        rarest_first["block"].alias("blocks")
    )
    required_blocks = F.array_distinct(
        F.slice("blocks", 1, F.greatest(F.size("blocks") - F.col("spare"), F.lit(0)))
    )
    assignments = ranked.select("node", F.explode(required_blocks).alias("block"))
    blocks = workspace.store(
        assignments.groupBy("node").agg(F.collect_set("block").alias("blocks"))
    )
    shingle_words = similarity.shingle_words

    def compute_shingles(values: list[bytes]) -> list[np.ndarray]:
        return [hash_shingles(text, shingle_words).view(np.int64) for text in values]

    shingles = make_arrow_udf(lambda: compute_shingles, "array<long>")(
        F.col("text").cast("binary")
    )
    load = F.greatest(
        "n_shingles", F.lit(similarity.tile_shingles // _TILE_MEMBERS)
    ).alias("load")
    candidates = texts.join(blocks, "node").select(
        "blocks", "node", load, shingles.alias("shingles")
    )
    return (
        workspace.store(candidates)
        .withColumn("block", F.explode("blocks"))
        .drop("blocks")
    )


def _tile_count(shingle_count: Column, similarity: SimilaritySettings) -> Column:
    return F.ceil(shingle_count / similarity.tile_shingles)


def _join_tiles(
    members: DataFrame, similarity: SimilaritySettings, spanning: bool
) -> DataFrame:
    """Join each ``tile`` with its ``partner`` and return ``(first, second)`` edges between similar members' labels."""
    threshold = similarity.ratio

    def join_tile_pair(group: pa.Table) -> pa.Table:
        labels = group["label"].to_numpy()
        tiles = group["tile"].to_numpy()
        lower = group["lower"][0].as_py()
        upper = group["upper"][0].as_py()
        leaves = build_leaves(to_numpy_views(group["shingles"]), threshold)
        leaves_by_tile = {
            tile: [leaf for leaf in leaves if tiles[leaf.member] == tile]
            for tile in (lower, upper)
        }
        pairs = []
        if all(leaves_by_tile.values()):
            trees = {
                tile: build_tree(tile_leaves)
                for tile, tile_leaves in leaves_by_tile.items()
            }
            pairs = list(
                traverse(
                    trees[lower],
                    trees[upper],
                    threshold,
                    UnionFind(labels.tolist()) if spanning else None,
                )
            )
        first, second = labels[np.array(pairs, int).reshape(-1, 2).T]
        return pa.table({"first": first, "second": second})

    tile_pair = (
        F.least("tile", "partner").alias("lower"),
        F.greatest("tile", "partner").alias("upper"),
    )
    grouped = members.select("block", *tile_pair, "tile", "label", "shingles").groupBy(
        "block", "lower", "upper"
    )
    return grouped.applyInArrow(join_tile_pair, "first long, second long")


def _find_cross_tile_links(
    members: DataFrame, similarity: SimilaritySettings, workspace: Workspace
) -> DataFrame:
    """Compare all tile pairs in a block, skipping those where both tiles hold only its largest known component."""
    component_sizes = members.groupBy("block", "label").agg(F.sum("load").alias("size"))
    layouts = component_sizes.groupBy("block").agg(
        F.max_by("label", "size").alias("core"),
        _tile_count(F.max("size"), similarity).alias("core_tiles"),
        _tile_count(F.sum("size") - F.max("size"), similarity).alias("other_tiles"),
    )
    in_core = F.col("label") == F.col("core")
    n_core = F.col("core_tiles")
    n_other = F.col("other_tiles")
    tile = F.when(in_core, n_other + F.pmod(F.xxhash64("node"), n_core)).otherwise(
        F.pmod(F.xxhash64("node"), n_other)
    )
    partner_tiles = F.sequence(
        F.lit(0), F.when(in_core, n_other).otherwise(n_other + n_core) - 1
    )
    tiled = members.join(
        workspace.store(layouts.filter("other_tiles > 0")), "block"
    ).withColumn("tile", tile)
    return _join_tiles(
        tiled.withColumn("partner", F.explode(partner_tiles)), similarity, spanning=True
    )


def _count_block_tiles(
    members: DataFrame, similarity: SimilaritySettings, workspace: Workspace
) -> DataFrame:
    """Return the number of ``tiles`` needed for each block with at least two members."""
    tile_count = _tile_count(F.sum("load"), similarity).alias("tiles")
    block_sizes = members.groupBy("block").agg(
        tile_count, F.count("*").alias("members")
    )
    return workspace.store(block_sizes.filter("members > 1").drop("members"))


def _find_components(
    members: DataFrame, similarity: SimilaritySettings, workspace: Workspace
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that has a match.

    Each tile is self-joined first. Members of large blocks are hashed to two tiles, so this pass already connects
    a near-duplicate cluster of any size. Only members still in different components are compared across tiles.
    """
    blocks = _count_block_tiles(members, similarity, workspace)
    tile_ids = F.array_distinct(
        F.array(
            *(F.pmod(F.xxhash64("node", F.lit(salt)), "tiles") for salt in range(2))
        )
    )
    tiled = members.join(blocks, "block").withColumn("tile", F.explode(tile_ids))
    self_paired = tiled.withColumns({"partner": F.col("tile"), "label": F.col("node")})
    components = connected_components(
        _join_tiles(self_paired, similarity, spanning=True), workspace
    )
    large_blocks = blocks.filter("tiles > 1")
    if large_blocks.isEmpty():
        return components
    labelled = members.join(large_blocks, "block", "left_semi").join(
        components, "node", "left"
    )
    labelled = workspace.store(
        labelled.withColumn("label", F.coalesce("component", "node"))
    )
    new_edges = workspace.store(_find_cross_tile_links(labelled, similarity, workspace))
    return (
        components
        if new_edges.isEmpty()
        else connected_components(new_edges.union(components), workspace)
    )


def similarity_classes(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Group documents into connected components of the text similarity graph.

    Adds ``n_shingles``, ``component_id`` (the minimum id in the component) and ``is_first``, which marks the
    component's document with that id as its representative. Words are split on ASCII whitespace, and only A to Z
    are case-folded. Texts are never truncated, and the threshold is inclusive.

    A null text or one without words has no shingles and forms its own component. Null ids sort last, so
    ``component_id`` is null only if every id in the component is null. Ties between different texts with the same
    id are broken by the smallest digest. Rows with the same id and text get the same result.
    """
    with Workspace(docs.sparkSession) as workspace:
        texts = workspace.store(_distinct_texts(docs, similarity))
        components = _find_components(
            _assign_blocks(texts, similarity, workspace), similarity, workspace
        )
        precedence = F.struct(
            F.isnull("first_id").alias("lacks_id"), "first_id", "key"
        ).alias("precedence")
        labelled = texts.join(components, "node", "left").select(
            "key",
            "n_shingles",
            precedence,
            F.coalesce("component", "node").alias("component"),
        )
        labelled = workspace.store(labelled)
        representatives = workspace.store(
            labelled.groupBy("component").agg(F.min("precedence").alias("first"))
        )
        results = labelled.join(representatives, "component").select(
            "key",
            "n_shingles",
            F.col("first.first_id").alias("component_id"),
            (F.col("first.key") == F.col("key")).alias("is_first"),
        )
        joined = columns.attach(docs, _text_key(), workspace.keep(results))
    has_no_words = F.isnull("n_shingles")
    return joined.withColumns(
        {
            "n_shingles": F.coalesce("n_shingles", F.lit(0)),
            "component_id": F.when(has_no_words, F.col("doc_id")).otherwise(
                F.col("component_id")
            ),
            "is_first": has_no_words
            | (F.col("is_first") & F.col("doc_id").eqNullSafe(F.col("component_id"))),
        }
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one representative row per ``similarity_classes`` component, preserving the input columns."""
    packed = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    deduplicated = (
        similarity_classes(packed, similarity)
        .filter("is_first")
        .dropDuplicates(["doc_id", "text"])
    )
    return deduplicated.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and the mapping from documents to texts.

    Returns ``(first_id, second_id)`` and ``(doc_id, text_id)``, where a text is identified by its minimum doc id.
    Texts without words are excluded from both. A cluster of n near-duplicates has n² pairs, so prefer
    ``similarity_classes`` when only the clusters are needed.
    """
    with Workspace(docs.sparkSession) as workspace:
        texts = workspace.store(_distinct_texts(docs, similarity))
        members = _assign_blocks(texts, similarity, workspace)
        tiled = members.join(
            _count_block_tiles(members, similarity, workspace), "block"
        )
        tiled = tiled.withColumns(
            {"tile": F.pmod(F.xxhash64("node"), "tiles"), "label": F.col("node")}
        )
        paired = tiled.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        )
        matches = _join_tiles(paired, similarity, spanning=False)
        edges = (
            matches.select(F.least("first", "second"), F.greatest("first", "second"))
            .toDF("a", "b")
            .distinct()
        )
        for side in ("a", "b"):
            edges = edges.join(
                texts.select(
                    F.col("node").alias(side), F.col("first_id").alias(f"{side}_id")
                ),
                side,
            )
        sorted_ids = F.array_sort(F.array("a_id", "b_id"))
        text_ids = texts.select("key", F.col("first_id").alias("text_id"))
        membership = (
            docs.select("doc_id", _text_key().alias("key"))
            .join(text_ids, "key")
            .drop("key")
        )
        pairs = edges.select(
            sorted_ids[0].alias("first_id"), sorted_ids[1].alias("second_id")
        )
        return workspace.keep(pairs), workspace.keep(membership)
