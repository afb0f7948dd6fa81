"""Near-duplicate detection: Order MinHash generates candidates, banded alignment verifies them.

A *node* is a distinct text, so exact duplicates add no comparisons. Nodes that match on a sketch
vector share an LSH *bucket*. Any two similar nodes in a bucket end up in the same cluster, without
enumerating the bucket's pairs:

1. Each node is compared with its *anchor*, the most central node in its buckets, and with a bounded
   block of other nodes assigned to that anchor. Clusters that exclude the anchor are compared across
   blocks through a representative node. This resolves most groups of any size in linear time.
2. A bucket is unresolved if it has nodes from different clusters that have not been compared. Nodes
   outside its leading cluster are flagged ``loose``. In buckets larger than one block (``crowded``),
   shingle counts rule out comparisons in linear time for dissimilar nodes, such as texts that only
   share a passage, and for large distinct clusters, such as duplicates of two versions of a page.
3. The remaining ``loose`` nodes are compared with all nodes in their bucket, block by block.
4. Clusters linked by these comparisons are merged as connected components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    first,
    greatest,
    left,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from versewood.llm.alignment import merge_similar_clusters
from versewood.llm.batches import map_slices, to_struct_array, text_or_empty
from versewood.llm.components import connected_components
from versewood.llm.groups import (
    broadcast_if_small,
    first_by,
    look_up,
    with_group_totals,
    with_row_ids,
)
from versewood.llm.order_minhash import Shingles
from versewood.llm.staging import ScratchTables, store
from versewood.sources import files

# Per-node overhead added to the text size. This caps the number of nodes per block.
_NODE_BYTES = 1024


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity criteria (see :mod:`alignment`) and candidate generation settings.

    Texts with similarity ``s`` share no bucket with a probability of about
    ``(1 - s ** picks) ** vectors``: 3 in 100,000 at 0.8. A comparison group holds at most about
    two blocks of ``block_bytes``.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    vectors: int = 20
    picks: int = 4
    block_bytes: int = 4 << 20
    seed: int = 42


def find_near_duplicates(
    docs: DataFrame,
    folder: str | None = None,
    settings: NearDedupSettings = NearDedupSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each row.

    A cluster contains all rows transitively connected by full-text similarity. Its ``class_id`` is
    its smallest ``doc_id``, and exactly one row with that ID is kept, even with duplicate rows. Null
    IDs sort last. Texts shorter than a shingle match only if their words are equal, so null, empty
    and blank texts form one cluster. Empty input returns no rows. The result is written to the new
    ``folder``, by default under the shared folder.
    """
    return _cluster_documents(docs, folder, settings).drop("node")


def drop_near_duplicates(
    docs: DataFrame,
    folder: str | None = None,
    settings: NearDedupSettings = NearDedupSettings(),
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, unchanged."""
    duplicates = _cluster_documents(docs, folder, settings).filter(
        col("class_size") > 1
    )
    rows = docs.select("doc_id", _node_id(), struct("*").alias("row"))
    singletons = _filter_by_node_and_id(rows, duplicates, "left_anti")
    canonical = _filter_by_node_and_id(
        rows, duplicates.filter("kept"), "left_semi"
    ).dropDuplicates(["node"])
    return singletons.unionByName(canonical).select("row.*")


def _node_id() -> Column:
    """Return the first 128 bits of the text's SHA-256 digest."""
    digest = sha2(coalesce(col("text"), lit("")), 256)
    return unhex(left(digest, lit(32))).alias("node")


def _filter_by_node_and_id(
    rows: DataFrame, staged_keys: DataFrame, how: str
) -> DataFrame:
    """Filter by node and ID. Including the ID in the join key avoids skew from exact duplicates."""
    keys = broadcast_if_small(staged_keys.select(struct("node", "doc_id").alias("key")))
    return rows.join(keys, struct("node", "doc_id") == col("key"), how)


def _cluster_documents(
    docs: DataFrame, folder: str | None, settings: NearDedupSettings
) -> DataFrame:
    spark = docs.sparkSession
    with ScratchTables(spark) as scratch:
        rows = docs.select("doc_id", _node_id(), text_or_empty().alias("text"))
        sketches = scratch.store(
            "sketches", with_row_ids(_compute_sketches(rows, settings))
        )
        candidates = scratch.store("candidates", _find_candidates(sketches))
        texts = (
            _filter_by_node_and_id(rows, candidates, "left_semi")
            .drop("doc_id")
            .dropDuplicates(["node"])
        )
        texts = scratch.store("candidate-texts", texts)

        anchors = scratch.store("anchors", _assign_anchors(candidates))
        labels = _label_nodes_by_anchor(anchors, texts, scratch, settings)
        unresolved = _find_unresolved_members(
            candidates.join(labels, "node"), texts, scratch, settings
        )
        edges = _meet_in_buckets(unresolved, texts, settings).union(
            _build_anchor_edges(labels)
        )
        components = connected_components(edges, scratch).toDF("label", "root")

        root = coalesce("root", "label").alias("root")
        roots = look_up(labels, "label", "node", components).select("node", root)
        clusters = _assign_cluster_ids(sketches, scratch.store("roots", roots))
        return store(clusters, folder or files.new_work_dir(spark, "near-copies"))


def _compute_sketches(rows: DataFrame, settings: NearDedupSettings) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles = Shingles.of(texts, settings.shingle_words)
        keys = shingles.sketch(settings.vectors, settings.picks, settings.seed).view(
            np.int64
        )
        buckets = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * settings.vectors, keys.ravel()
        )
        return to_struct_array(n_shingles=shingles.counts, buckets=buckets)

    sketch_type = "struct<n_shingles long, buckets array<long>>"
    sketches = rows.select(
        "doc_id",
        "node",
        (octet_length("text").cast("long") + _NODE_BYTES).alias("bytes"),
        map_slices(sketch_batch, col("text"), sketch_type).alias("sketch"),
    )
    return sketches.select("doc_id", "node", "bytes", "sketch.*")


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("bucket", explode("buckets")).drop("buckets")


def _find_candidates(sketches: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with the shared ``buckets`` and the sum of their sizes."""
    by_node = sketches.groupBy("node", "bytes", "n_shingles", "buckets")
    nodes = by_node.agg(F.min("doc_id").alias("doc_id"))
    size = count("*").alias("size")
    shared = with_group_totals(
        _explode_buckets(nodes), "bucket", "node", size, having=col("size") > 1
    )
    return shared.groupBy("node", "doc_id", "bytes", "n_shingles").agg(
        collect_list("bucket").alias("buckets"), F.sum("size").alias("centrality")
    )


def _assign_anchors(candidates: DataFrame) -> DataFrame:
    leader = F.max(struct("centrality", "node")).alias("leader")
    members = with_group_totals(_explode_buckets(candidates), "bucket", "node", leader)
    return members.groupBy("node", "bytes", "centrality").agg(
        F.max("leader")["node"].alias("anchor")
    )


def _blocks(node_bytes: Column, settings: NearDedupSettings) -> Column:
    """Return an aggregate expression for the number of blocks needed to hold the nodes."""
    return ceil(coalesce(F.sum(node_bytes), lit(0)) / settings.block_bytes)


def _node_block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _merge_group_clusters(
    meeting: pa.Table, cluster_ids: np.ndarray, settings: NearDedupSettings
) -> np.ndarray:
    shingles = Shingles.of(meeting["text"].combine_chunks(), settings.shingle_words)
    return merge_similar_clusters(shingles, cluster_ids, settings.similarity)


def _label_nodes_by_anchor(
    anchors: DataFrame,
    texts: DataFrame,
    scratch: ScratchTables,
    settings: NearDedupSettings,
) -> DataFrame:
    """Return each node's first comparison group (``meeting``) and ``label``, a node in its cluster.

    Each representative covers at least two nodes, so every pass at least halves the node count.
    """
    latest = labels = scratch.store(
        "labels", _cluster_anchor_groups(anchors, texts, settings)
    )
    while not (representatives := latest.filter("is_delegate")).isEmpty():
        active_nodes = anchors.join(representatives, "node", "left_semi")
        latest = scratch.store(
            "delegates", _cluster_anchor_groups(active_nodes, texts, settings)
        )
        label_updates = latest.select("node", "label").toDF("label", "new_label")
        joined = look_up(
            labels.select("node", "meeting", "label"), "label", "node", label_updates
        )
        label = coalesce("new_label", "label").alias("label")
        labels = scratch.store("labels", joined.select("node", "meeting", label))
    return labels.select("node", "meeting", "label")


def _cluster_anchor_groups(
    anchors: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Label each cluster in a comparison group with the anchor, or else its most central node."""
    sort_keys = [(name, "descending") for name in ("is_anchor", "centrality", "node")]

    def label_group(meeting: pa.Table) -> pa.Table:
        meeting = meeting.sort_by(sort_keys)
        cluster_ids = _merge_group_clusters(meeting, np.arange(len(meeting)), settings)
        is_representative = np.bincount(cluster_ids, minlength=len(meeting)) > 1
        is_representative &= ~meeting["is_anchor"].to_numpy() & (
            meeting["blocks"].to_numpy() > 1
        )
        columns = {
            "node": meeting["node"],
            "meeting": meeting["meeting"],
            "label": meeting["node"].take(cluster_ids),
            "is_delegate": is_representative,
        }
        return pa.table(columns).filter(meeting["is_at_home"])

    num_blocks = _blocks(col("bytes"), settings).alias("blocks")
    block_assignments = with_group_totals(
        anchors, "anchor", "node", num_blocks
    ).withColumns({"block": _node_block_id(col("blocks")), "resident": col("node")})
    group_members = (
        block_assignments.withColumn("node", explode(array("resident", "anchor")))
        .groupBy("anchor", "blocks", "block", "node")
        .agg(
            bool_or(col("node") == col("resident")).alias("is_at_home"),
            F.max("centrality").alias("centrality"),
        )
        .withColumn("is_anchor", col("node") == col("anchor"))
        .withColumn("meeting", xxhash64("anchor", "block"))
    )
    schema = "node binary, meeting long, label binary, is_delegate boolean"
    return (
        group_members.join(texts, "node")
        .groupBy("anchor", "block")
        .applyInArrow(label_group, schema)
    )


def _build_anchor_edges(labels: DataFrame) -> DataFrame:
    """Return an edge from each anchor used as a cluster label to its own label, if different."""
    used_labels = labels.select(col("label").alias("node")).distinct()
    relabelled = labels.filter(col("node") != col("label"))
    return relabelled.join(used_labels, "node", "left_semi").select("node", "label")


def _find_unresolved_members(
    labelled: DataFrame,
    texts: DataFrame,
    scratch: ScratchTables,
    settings: NearDedupSettings,
) -> DataFrame:
    """Return members of unresolved buckets, using shingle counts to reduce the ``loose`` nodes."""
    members = scratch.store(
        "open-buckets", _find_unresolved_buckets(labelled, settings)
    )
    if members.filter("crowded").isEmpty():
        return members
    members = scratch.store(
        "open-buckets", _prune_dissimilar_nodes(members, texts, settings)
    )
    large_clusters = scratch.store(
        "rivals", _find_large_unresolved_clusters(members, settings)
    )
    if large_clusters.isEmpty():
        return members
    return scratch.store(
        "open-buckets",
        _resolve_large_clusters(members, large_clusters, texts, settings),
    )


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _find_unresolved_buckets(
    labelled: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return members of unresolved buckets, with the bucket's minimum shingle count as ``fewest``."""
    members = with_group_totals(
        _explode_buckets(labelled),
        "bucket",
        "node",
        (_has_multiple_values("label") & _has_multiple_values("meeting")).alias(
            "is_open"
        ),
        F.max(struct("centrality", "label"))["label"].alias("leading"),
        (F.sum("bytes") > settings.block_bytes).alias("crowded"),
        F.min("n_shingles").alias("fewest"),
        having=col("is_open"),
    )
    is_unresolved = (col("label") != col("leading")).alias("loose")
    passthrough_cols = (
        "bucket",
        "node",
        "bytes",
        "n_shingles",
        "label",
        "crowded",
        "fewest",
    )
    return members.select(*passthrough_cols, is_unresolved)


def _explode_shingles(texts: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Replace each ``text`` with one row per occurrence-labelled ``shingle``."""

    def compute_shingles(batch: pa.Array) -> pa.Array:
        shingles = Shingles.of(batch, settings.shingle_words)
        return pa.ListArray.from_arrays(
            shingles.offsets, shingles.labelled.view(np.int64)
        )

    shingles = map_slices(compute_shingles, col("text"), "array<long>")
    return texts.withColumn("shingle", explode_outer(shingles)).drop("text")


def _is_provably_dissimilar(settings: NearDedupSettings) -> Column:
    """Flag nodes in oversized buckets that cannot match a member lacking their ``private`` shingles.

    The similarity upper bound assumes that all remaining shingles match and that the other text is
    as short as the bucket allows.
    """
    num_private = zeroifnull("private")
    max_matches = col("n_shingles") - num_private
    upper_bound = max_matches / (num_private + greatest(max_matches, "fewest"))
    return col("crowded") & (upper_bound < settings.similarity - 1e-9)


def _prune_dissimilar_nodes(
    members: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Drop nodes from oversized buckets if they share too few shingles with the other members."""
    private_counts = (
        _explode_shingles(
            texts.join(members.filter("crowded"), "node", "left_semi"), settings
        )
        .groupBy("shingle")
        .agg(count("*").alias("owners"), first("node").alias("node"))
        .filter(col("owners") == 1)
        .groupBy("node")
        .agg(count("*").alias("private"))
    )
    return (
        members.join(private_counts, "node", "left")
        .filter(~_is_provably_dissimilar(settings))
        .drop("private")
    )


def _find_large_unresolved_clusters(
    members: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return ``loose`` nodes in oversized buckets whose total size per cluster exceeds one block."""
    unresolved = members.filter(col("crowded") & col("loose")).select(
        "node", "label", "bytes"
    )
    is_large = (F.sum("bytes") > settings.block_bytes).alias("is_large")
    large_clusters = with_group_totals(
        unresolved.distinct(), "label", "node", is_large, having=col("is_large")
    )
    return large_clusters.select("node", "label")


def _resolve_large_clusters(
    members: DataFrame,
    large_clusters: DataFrame,
    texts: DataFrame,
    settings: NearDedupSettings,
) -> DataFrame:
    """Clear ``loose`` on large-cluster nodes that cannot match any other large or leading cluster.

    Small clusters are excluded so that a few outlier variants cannot weaken the similarity bound.
    They stay ``loose`` and are still compared with every node.
    """
    leading = members.filter(col("crowded") & ~col("loose")).select("node", "label")
    shingles = _explode_shingles(
        texts.join(large_clusters.union(leading).distinct(), "node"), settings
    )
    is_shared = _has_multiple_values("label").alias("is_shared")
    private_shingles = with_group_totals(
        shingles, "shingle", "node", is_shared, having=~col("is_shared")
    )
    with_counts = members.join(
        private_shingles.groupBy("node").agg(count("*").alias("private")),
        "node",
        "left",
    )
    return with_counts.withColumn(
        "loose", col("loose") & ~_is_provably_dissimilar(settings)
    ).drop("private")


def _meet_in_buckets(
    unresolved: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Compare each ``loose`` block with every later block in its bucket and return label edges."""

    def find_edges(meeting: pa.Table) -> pa.Table:
        labels = meeting["label"].combine_chunks().dictionary_encode()
        cluster_ids = labels.indices.to_numpy()
        merged_ids = np.empty(len(labels.dictionary), int)
        merged_ids[cluster_ids] = _merge_group_clusters(meeting, cluster_ids, settings)
        changed = np.flatnonzero(merged_ids != np.arange(len(merged_ids)))
        endpoints = labels.dictionary.take(changed), labels.dictionary.take(
            merged_ids[changed]
        )
        return pa.table(endpoints, ["node", "label"])

    unresolved_blocks = col("loose_blocks")
    resolved_blocks = col("led_blocks")
    block = col("block")
    unresolved_bytes = when(col("loose"), col("bytes"))
    resolved_bytes = when(~col("loose"), col("bytes"))
    members = with_group_totals(
        unresolved,
        "bucket",
        "node",
        _blocks(unresolved_bytes, settings).alias("loose_blocks"),
        greatest(_blocks(resolved_bytes, settings), lit(1)).alias("led_blocks"),
        _has_multiple_values("label").alias("is_open"),
        having=col("is_open") & (unresolved_blocks > 0),
    )
    block_id = when(col("loose"), _node_block_id(unresolved_blocks))
    last_block = (
        when(col("loose"), unresolved_blocks + resolved_blocks).otherwise(
            unresolved_blocks
        )
        - 1
    )
    group_members = (
        members.withColumn(
            "block",
            block_id.otherwise(unresolved_blocks + _node_block_id(resolved_blocks)),
        )
        .withColumn("partner", explode(sequence(lit(0), last_block)))
        .filter(col("partner") != block)
        .select(
            "bucket",
            sort_array(array(block, "partner")).alias("blocks"),
            "node",
            "label",
        )
    )
    block_pairs = group_members.join(texts, "node").groupBy("bucket", "blocks")
    return block_pairs.applyInArrow(find_edges, "node binary, label binary")


def _assign_cluster_ids(sketches: DataFrame, roots: DataFrame) -> DataFrame:
    """Propagate cluster assignments from nodes to rows and mark one row per cluster as ``kept``."""
    rows = look_up(sketches.select("doc_id", "node", "row"), "node", "row", roots)
    rows = rows.withColumn("class", coalesce("root", "node"))
    aggregates = first_by("doc_id", "node", "row").alias("first"), count("*").alias(
        "class_size"
    )
    return with_group_totals(rows, "class", "row", *aggregates).select(
        "doc_id",
        col("first.doc_id").alias("class_id"),
        "class_size",
        (col("row") == col("first.row")).alias("kept"),
        "node",
    )
