"""Near-duplicate detection using an inverted-index join on MinHash signatures.

1. Collapse documents with identical shingle sets into one node, and index it by each token
   (coordinate and value) of its signature.
2. Apply prefix filtering. A node's prefix holds enough of its rarest tokens that two nodes with
   sufficient matches must have overlapping prefixes. This skips the long posting lists of common
   passages and prunes most nodes.
3. Assign each node a leader: the most typical node in one of its posting lists. Nodes with the same
   leader form a cluster (``team``), split into blocks of bounded size. Nodes in a multi-block
   cluster are first compared with the leader; those that match are marked ``is_settled`` and are
   never compared with each other.
4. Probe other clusters that share enough of a node's prefix. Blocks are salted (``shift``) to bound
   the number of probes per bucket. Each bucket counts signature matches, verifies candidates on
   their full shingle sets, and emits only edges that merge groups.
5. Compute connected components from the edges.

Posting lists are never truncated and candidate pairs are never materialized. Many copies of one
text take linear time. Similar texts below the threshold must still be compared, block by block.
"""

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.llm.batches import map_texts, slices
from stormledger.llm.frames import stored
from stormledger.llm.minhash import Block, BlockMember, SimilarityConfig
from stormledger.operators.columns import unique_column_name
from stormledger.operators.components import connected_components
from stormledger.operators.joins import Lookup
from stormledger.workspace import materialize

# Target shingle count per block. A fixed per-document overhead also bounds the document count.
BLOCK_WEIGHT = 2**22
DOCUMENT_WEIGHT = 2**11
VISITORS_PER_SHIFT = 2**13

_EDGES_PER_BATCH = 10_000


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents using ``doc_id`` and ``text``; other columns are ignored.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its connected component) and ``kept`` (whether that id is the row's own).

    A text that is null or has no words has an empty shingle set and matches nothing. Texts are
    never truncated. Rows with duplicate or null ids are treated as separate documents;
    ``component_id`` is null only if every id in the component is null. Empty input returns no rows.
    """
    return _assign_representatives(documents, config).selectExpr(
        "identity.key.doc_id",
        "n_shingles",
        "keeper.key.doc_id AS component_id",
        "identity.key.doc_id <=> keeper.key.doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per ``find_near_duplicate_groups`` group."""
    key = unique_column_name(documents, "key")
    duplicate_keys = materialize(
        _assign_representatives(documents, config)
        .filter("identity.row <> keeper.row")
        .select(
            F.col("identity.key").alias(key),
            F.expr("identity.key = keeper.key AS is_twin"),
        )
        .distinct()
    )
    keyed_df = documents.withColumn(key, _row_key())
    deduped_df = Lookup.of_stored(duplicate_keys.select(key)).join_to(
        keyed_df, [key], "left_anti"
    )
    # The anti join also drops representatives with exact duplicates (same key), so restore one row.
    exact_duplicates = Lookup.of_stored(duplicate_keys.filter("is_twin").select(key))
    if not exact_duplicates.is_empty:
        deduped_df = deduped_df.unionByName(
            exact_duplicates.join_to(keyed_df, [key], "left_semi").dropDuplicates([key])
        )
    return deduped_df.drop(key)


def _row_key() -> Column:
    """Build the join key for looking up a row's text. Using a struct lets null ids match."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _assign_representatives(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each row's ``identity``, ``n_shingles`` and group representative (``keeper``)."""
    identity = F.struct(
        F.isnull("key.doc_id").alias("is_nameless"),
        "key",
        F.monotonically_increasing_id().alias("row"),
    )
    sketches = documents.select(
        _row_key().alias("key"), _build_sketch_column(config).alias("sketch")
    )
    signatures = stored(
        sketches.select(identity.alias("identity"), "sketch.*"), "signatures"
    )
    first_row = F.min(F.struct("identity", "n_shingles", "signature"))
    nodes = stored(
        signatures.filter("n_shingles > 0")
        .groupBy("set_hash")
        .agg(first_row.alias("first"), F.count("*").alias("copies"))
        .selectExpr("first.identity.row AS node", "set_hash", "copies", "first.*"),
        "distinct-sets",
    )

    components = connected_components(_find_duplicate_edges(documents, nodes, config))
    duplicate_nodes = materialize(
        nodes.join(components, "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr("set_hash", "identity", "coalesce(component, node) AS component")
    )
    representatives = Lookup.of(
        duplicate_nodes.groupBy("component").agg(F.min("identity").alias("keeper"))
    )
    representatives_by_set = Lookup.of(
        representatives.join_to(duplicate_nodes, ["component"]).select(
            "set_hash", "keeper"
        )
    )
    return representatives_by_set.join_to(
        signatures.drop("signature"), ["set_hash"]
    ).selectExpr("identity", "n_shingles", "coalesce(keeper, identity) AS keeper")


def _build_sketch_column(config: SimilarityConfig) -> Column:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = list(config.shingle_sets(texts))
        tokens = np.concatenate(
            [config.signature(shingles) for shingles in shingle_sets]
        )
        offsets = np.arange(len(shingle_sets) + 1) * config.coordinates
        columns = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "set_hash": pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            "signature": pa.ListArray.from_arrays(offsets, tokens),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    schema = "n_shingles long, set_hash binary, signature array<long>"
    return map_texts("text", lambda: compute_sketches, schema)


def _find_duplicate_edges(
    documents: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough edges (``a``, ``b``) between nodes to connect every near-duplicate group."""
    texts = documents.select(_row_key().alias("key"), "text")
    candidates = _find_candidate_nodes(nodes, config)
    members = _assign_blocks(candidates.withColumn("is_settled", F.lit(False)))
    multi_block_members = members.filter(_block_count(F.col("team")) > 1)
    if multi_block_members.isEmpty():
        return _match_within_blocks(
            _build_block_memberships(members, config), candidates, texts, config
        )

    leaders = multi_block_members.selectExpr(
        "team.leader AS node", "team", "block", "true AS is_resident"
    )
    leader_memberships = leaders.distinct().unionByName(
        multi_block_members.selectExpr("node", "team", "block", "false AS is_resident")
    )
    leader_edges = materialize(
        _match_within_blocks(
            leader_memberships.withColumn("shift", F.lit(0)), candidates, texts, config
        )
    )
    matched_nodes = leader_edges.selectExpr("a AS node", "true AS is_settled")
    members = _assign_blocks(
        candidates.join(matched_nodes, "node", "left").fillna({"is_settled": False})
    )
    return leader_edges.unionByName(
        _match_within_blocks(
            _build_block_memberships(members, config), candidates, texts, config
        )
    )


def _find_candidate_nodes(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the nodes that may have a near duplicate, each with its ``prefix`` and ``leader``.

    Both sides of each token join come directly from a shuffle, so that adaptive query execution can
    split partitions skewed by a hot token.
    """
    postings = nodes.select("node", F.explode("signature").alias("token"))
    token_counts = materialize(postings.groupBy("token").count().filter("count > 1"))
    suffix_length = config.least_matches - config.prefix_matches
    prefixes = materialize(
        postings.join(token_counts, "token")
        .groupBy("node")
        .agg(
            F.expr("sort_array(collect_list(struct(count, token))) AS shared"),
            F.expr("sum(1 - 1 / count) AS typicality"),
        )
        .filter(F.size("shared") >= config.least_matches)
        .withColumn(
            "prefix", F.slice("shared.token", 1, F.size("shared") - suffix_length)
        )
        .drop("shared")
    )
    leaders = materialize(
        prefixes.withColumn("token", F.explode("prefix"))
        .groupBy("token")
        .agg(F.expr("max_by(node, struct(round(typicality, 9), node)) AS leader"))
    )
    node_metadata = nodes.selectExpr(
        "node", "identity.key", f"n_shingles + {DOCUMENT_WEIGHT} AS weight"
    )
    return materialize(
        prefixes.withColumn("token", F.element_at("prefix", -1))
        .join(leaders, "token")
        .join(node_metadata, "node")
        .select("node", "key", "weight", "prefix", "leader")
    )


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """Assign each node a cluster (``team``, which sorts by weight) and a ``block`` within it."""
    cluster_keys = ["leader", "is_settled"]
    cluster_weights = Lookup.of(
        candidates.groupBy(*cluster_keys).agg(F.sum("weight").alias("weight"))
    )
    cluster = F.struct("weight", *cluster_keys)
    return cluster_weights.join_to(candidates.drop("weight"), cluster_keys).select(
        "node",
        "prefix",
        cluster.alias("team"),
        F.pmod(F.xxhash64("node"), _block_count(cluster)).alias("block"),
    )


def _block_count(cluster: Column) -> Column:
    return F.ceil(cluster["weight"] / BLOCK_WEIGHT)


def _build_block_memberships(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Map each node to the block that indexes it (``is_resident``) and the blocks it probes.

    The lower-weight cluster probes the higher-weight one, and within a cluster later blocks probe
    earlier ones, so each pair of nodes with enough prefix overlap is considered exactly once.
    """
    postings = members.select("node", "team", F.explode("prefix").alias("token"))
    token_clusters = postings.selectExpr("token", "team AS host").distinct()
    cross_cluster = (
        postings.join(token_clusters, "token")
        .filter("team < host")
        .groupBy("node", F.col("host").alias("team"))
        .count()
        .filter(F.col("count") >= config.prefix_matches)
        .withColumn(
            "block", F.explode(F.sequence(F.lit(0), _block_count(F.col("team")) - 1))
        )
        .selectExpr("node", "team", "block", "false AS is_resident")
    )
    within_cluster = members.withColumn(
        "visited", F.expr("explode(sequence(IF(team.is_settled, block, 0), block))")
    ).selectExpr("node", "team", "visited AS block", "visited = block AS is_resident")
    return _salt_block_memberships(
        materialize(cross_cluster.unionByName(within_cluster))
    )


def _salt_block_memberships(memberships: DataFrame) -> DataFrame:
    """Salt each block's probes, replicate its indexed rows per salt, and drop idle blocks."""
    probe_buckets = f"ceil(count_if(NOT is_resident) / {VISITORS_PER_SHIFT})"
    min_buckets = "int(count(*) > 1 AND NOT team.is_settled)"
    bucket_count = F.expr(f"greatest({probe_buckets}, {min_buckets}) AS shifts")
    active_blocks = Lookup.of(
        memberships.groupBy("team", "block").agg(bucket_count).filter("shifts > 0")
    )
    salts = "IF(is_resident, sequence(0, shifts - 1), array(pmod(xxhash64(node, block), shifts)))"
    active_memberships = active_blocks.join_to(memberships, ["team", "block"], "inner")
    return active_memberships.withColumn("shift", F.explode(F.expr(salts))).drop(
        "shifts"
    )


def _match_within_blocks(
    memberships: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Repartition the texts by block and salt, and find near-duplicate edges within each bucket."""

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row_slice in slices(pc.binary_length(batch["text"]).to_numpy()):
                rows = batch[row_slice].drop_columns("text").to_pylist()
                for row, shingles in zip(
                    rows, config.shingle_sets(batch["text"][row_slice])
                ):
                    member = BlockMember(row["node"], row["prefix"], shingles)
                    yield (row["team"], row["block"], row["shift"]), row[
                        "is_resident"
                    ], member

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for (cluster, _, salt), bucket_rows in groupby(
            iter_members(batches), itemgetter(0)
        ):
            block = None
            for is_indexed, rows in groupby(bucket_rows, itemgetter(1)):
                members = map(itemgetter(2), rows)
                if is_indexed:
                    block = Block(list(members), cluster["is_settled"], config)
                    if salt == 0:
                        yield from block.inner_links()
                elif block:
                    for probe in members:
                        yield from block.links_of(probe)

    def iter_edge_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edges in batched(iter_edges(batches), _EDGES_PER_BATCH):
            yield pa.record_batch(list(np.array(edges, np.int64).T), ["a", "b"])

    memberships = materialize(
        memberships.join(candidates.select("node", "key", "prefix"), "node")
    )
    required_keys = Lookup.of(memberships.select("key").distinct())
    return (
        required_keys.join_to(texts, ["key"], "left_semi")
        .dropDuplicates(["key"])
        .join(memberships, "key")
        .drop("key")
        .repartition("team", "block", "shift")
        .sortWithinPartitions("team", "block", "shift", F.desc("is_resident"))
        .mapInArrow(iter_edge_batches, "a long, b long")
    )
