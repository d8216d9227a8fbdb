"""Near-duplicate document detection using locality-sensitive hashing (LSH) over HyperMinHash sketches.

Documents with identical shingle sets form one *node*. Nodes that match on a band of registers share a *bucket*. Two
nodes in a bucket are linked if their corrected similarity estimate passes the candidate filter and their exact Jaccard
similarity meets the threshold. Bucket sizes are not capped; a two-stage search avoids materializing all their pairs:

1. Compare every member with its bucket's pivot. This takes linear time and merges almost all near-duplicates.
2. If a bucket's non-pivot members still span several groups, split it into tiles and compare only cross-group pairs.
   Tiles of the largest group are never compared with each other. In buckets skewed by a common passage, first prune the
   members with too many unshared shingles. This pruning is exact and takes linear time.

Both stages run in bounded-size *comparison blocks* (the ``meeting`` column), first on sketches and then on the texts of
the candidate pairs. Each block returns a spanning forest of its links.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.dataflow import (
    document_key,
    select_keyed_texts,
    map_batches,
    map_groups,
    map_text_batches,
    materialize,
    unique_column_name,
)
from tickloom.llm.matching import SimilarityMatcher
from tickloom.llm.tiling import meet_in_tiles
from tickloom.operators.frames import join_aggregate
from tickloom.operators.graph import connected_components

# Documents with more shingles than this occupy multiple slots, so fewer of them fit in a tile.
_SHINGLES_PER_SLOT = 512
# A bucket is skewed if it has more than this many tiles outside its largest group.
_SKEWED_BUCKET_TILES = 4
_BANDED_SCHEMA = "node long, size long, buckets array<long>"
_CANDIDATE_SCHEMA = "meeting long, node long, group long, seat int, partners array<int>"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_rows: int = 256,
) -> DataFrame:
    """Return one row per document with its ``key``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Each document is represented by its set of ``shingle_words``-word shingles, with A-Z lowercased; a shorter text is
    a single shingle. Documents are linked if their Jaccard similarity is at least ``threshold``. There are no false
    positives, and the worst-case false negative rate is about ``hyperminhash.MAX_MISS_RATE``. ``component_id`` is the
    smallest id in the connected component, and the document with that id is kept.

    Texts that are null or contain no words are never linked. Duplicate rows get identical results. Different texts with
    the same id are separate documents, with ties broken by text hash. Rows with a null id are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1."
        )
    matcher = SimilarityMatcher(shingle_words, threshold)
    texts = select_keyed_texts(docs)
    schema = f"key {texts.schema['key'].dataType.simpleString()}, size long, digest binary, registers binary"
    sketches = materialize(map_text_batches(texts, matcher.sketch, schema), "sketches")
    nodes = (
        sketches.where("size > 0")
        .groupBy("digest")
        .agg(F.min(F.struct("key", "size", "registers")).alias("first"))
    )
    nodes = materialize(
        nodes.select(
            "digest", "first.*", F.monotonically_increasing_id().alias("node")
        ),
        "nodes",
    )

    linked = nodes.select("node", "digest", "key").join(
        _link_nodes(nodes, texts, matcher, tile_rows), "node", "left"
    )
    linked = materialize(
        linked.select("digest", "key", F.coalesce("group", "node").alias("group")),
        "groups",
    )
    canonical_keys = join_aggregate(
        linked, linked.groupBy("group").agg(F.min("key").alias("leader")), "group"
    )
    canonical_key = F.coalesce("leader", "key")
    return sketches.join(
        canonical_keys.select("digest", "leader"), "digest", "left"
    ).select(
        "key",
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one unmodified row per group found by ``find_near_duplicate_groups``, plus all rows with a null id."""
    groups = find_near_duplicate_groups(docs, shingle_words, threshold)
    canonical_keys = materialize(groups.where("kept").select("key").distinct(), "kept")
    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "number")
    key_window = Window.partitionBy(key_col).orderBy(F.col(key_col)["text_hash"])
    ranked = docs.withColumn(key_col, document_key()).withColumn(
        row_num_col, F.row_number().over(key_window)
    )
    deduplicated = (
        ranked.where(F.col(row_num_col) == 1)
        .join(canonical_keys.toDF(key_col), key_col, "left_semi")
        .drop(key_col, row_num_col)
    )
    return deduplicated.union(docs.where(F.col("doc_id").isNull()))


def _link_nodes(
    nodes: DataFrame, texts: DataFrame, matcher: SimilarityMatcher, tile_rows: int
) -> DataFrame:
    """Assign a ``group`` to each ``node`` that shares a bucket with another node."""
    banded = map_batches(
        nodes.select("node", "size", "registers"), matcher.band, _BANDED_SCHEMA
    )
    entries = banded.select("node", "size", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    shared_buckets = buckets.where("pivot < last").select("bucket", "pivot")
    members = materialize(
        join_aggregate(entries, shared_buckets.hint("merge"), "bucket"), "buckets"
    )
    candidates = nodes.join(members.select("node").distinct(), "node", "left_semi")
    candidates = materialize(
        candidates.join(texts.dropDuplicates(["key"]), "key").drop("key", "digest"),
        "candidates",
    )

    def merge_groups(groups: DataFrame, comparisons: DataFrame) -> DataFrame:
        with_sketches = comparisons.join(
            candidates.select("node", "size", "registers"), "node"
        )
        filtered = map_groups(
            with_sketches, "meeting", matcher.screen, _CANDIDATE_SCHEMA
        )
        with_texts = filtered.hint("merge").join(
            candidates.select("node", "text"), "node"
        )
        edges = materialize(
            map_groups(with_texts, "meeting", matcher.confirm, "a long, b long"),
            "links",
        )
        merged = groups.join(
            connected_components(edges).toDF("group", "united"), "group", "left"
        )
        return materialize(
            merged.select("node", F.coalesce("united", "group").alias("group")),
            "groups",
        )

    non_pivots = members.where("node != pivot")
    groups = merge_groups(
        candidates.selectExpr("node", "node AS group"),
        _build_pivot_comparisons(non_pivots, tile_rows),
    )
    pruned = _prune_skewed_buckets(
        materialize(non_pivots.join(groups, "node"), "buckets"),
        candidates,
        matcher,
        tile_rows,
    )
    return merge_groups(groups, _build_cross_group_comparisons(pruned, tile_rows))


def _build_pivot_comparisons(members: DataFrame, tile_rows: int) -> DataFrame:
    """Build comparison blocks that pair each pivot with the members of all its buckets, one tile per block."""
    pairs = materialize(members.select("pivot", "node", "size").distinct(), "pivots")
    tiles = pairs.groupBy("pivot").agg(
        F.ceil(F.sum(_slots_per_document()) / tile_rows).alias("tiles")
    )
    block_id = F.xxhash64("pivot", F.pmod(F.xxhash64("node"), F.col("tiles"))).alias(
        "meeting"
    )
    sides = F.expr("stack(2, pivot, -1, node, 1) AS (node, side)")
    return (
        join_aggregate(pairs, tiles, "pivot")
        .select(block_id, sides)
        .distinct()
        .withColumn("group", F.col("node"))
    )


def _prune_skewed_buckets(
    members: DataFrame,
    candidates: DataFrame,
    matcher: SimilarityMatcher,
    tile_rows: int,
) -> DataFrame:
    """Remove nodes that cannot meet the similarity threshold from skewed buckets.

    A node is pruned if it shares too few shingles even with all other members of skewed buckets combined.
    """
    skewed_buckets = materialize(
        _compute_tile_layout(members, tile_rows)
        .where(F.col("open_tiles") > _SKEWED_BUCKET_TILES)
        .select("bucket"),
        "crowds",
    )
    if skewed_buckets.isEmpty():
        return members
    skewed_members = members.join(skewed_buckets, "bucket", "left_semi")
    texts = candidates.join(
        skewed_members.select("node").distinct(), "node", "left_semi"
    ).select("node", "text")
    by_shingle = map_text_batches(
        texts, matcher.list_shingles, "node long, shingle long"
    ).groupBy("shingle")
    unshared_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    ).where("holders = 1")
    unshared_counts = skewed_members.join(
        unshared_shingles.groupBy("node").agg(F.count("*").alias("own")), "node"
    )
    below_threshold = unshared_counts.where(
        ~matcher.reaches(F.col("size") - F.col("own"), F.col("size"))
    )
    return materialize(
        members.join(below_threshold, ["bucket", "node"], "left_anti"), "buckets"
    )


def _compute_tile_layout(members: DataFrame, tile_rows: int) -> DataFrame:
    """Find each bucket's ``largest`` group, and count tiles for it (``settled_tiles``) and the rest (``open_tiles``)."""
    group_slots = members.groupBy("bucket", "group").agg(
        F.sum(_slots_per_document()).alias("seats")
    )
    return group_slots.groupBy("bucket").agg(
        F.max(F.struct("seats", "group"))["group"].alias("largest"),
        F.ceil((F.sum("seats") - F.max("seats")) / tile_rows).alias("open_tiles"),
        F.ceil(F.max("seats") / tile_rows).alias("settled_tiles"),
    )


def _build_cross_group_comparisons(members: DataFrame, tile_rows: int) -> DataFrame:
    """Build comparison blocks that cover every pair in a bucket, except pairs within its largest group."""
    other_tiles = F.col("open_tiles")
    largest_group_tiles = F.col("settled_tiles")
    node_hash = F.xxhash64("node")
    tile = F.when(
        F.col("group") == F.col("largest"),
        other_tiles + F.pmod(node_hash, largest_group_tiles),
    )
    tile_columns = {
        "tile": tile.otherwise(F.pmod(node_hash, other_tiles)),
        "tiles": other_tiles + largest_group_tiles,
    }
    tiled = join_aggregate(
        members,
        _compute_tile_layout(members, tile_rows).where(other_tiles > 0),
        "bucket",
    ).withColumns(tile_columns)
    return meet_in_tiles(tiled).select("meeting", "side", "bucket", "node", "group")


def _slots_per_document() -> Column:
    """Return the number of tile slots a document occupies."""
    return F.ceil(F.col("size") / _SHINGLES_PER_SLOT)
