"""Cluster near-duplicate documents with MinHash, without enumerating all pairs in a cluster.

Documents with identical shingle sets are collapsed into one node. Nodes that share an LSH bucket
are partitioned into blocks of bounded size, and a pair of blocks (a tile) is compared only if they
share a bucket. Each tile emits just enough edges to connect its matches. Groups that span several
blocks are first connected through overlapping blocks in linear time, so later comparisons can skip
pairs within them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from reviewlake.llm import tasks
from reviewlake.llm.components import find_connected_components
from reviewlake.llm.minhash import MinHash
from reviewlake.llm.tables import (
    read_documents,
    settle,
    unpack_row,
    join_aggregate,
    pack_row,
)
from reviewlake.operators.skew import fits_broadcast

# A document uses one unit of block capacity per this many shingles, rounded up.
_SHINGLES_PER_PLACE = 4096

_SKETCH_SCHEMA = """
    doc_id long, row_hash long, n_shingles long, digest binary, bands array<long>, signature binary
"""


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-6,
    block_size: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``row_hash``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Texts are linked if the Jaccard similarity of their ASCII-lowercased word shingles is at least
    ``threshold``. Each component is identified by its smallest id, and that document is kept.
    ``block_size`` bounds the work per task and does not affect the result.

    Text shorter than a shingle counts as one shingle. Rows with null or blank text or a null id are
    never linked and always kept. Duplicate rows get identical results, and ``row_hash``
    distinguishes different texts with the same id. Other columns are ignored.
    """
    minhash = MinHash(shingle_words, threshold, miss_probability)
    rows = docs.select(_row_key().alias("key"), col("text").cast("string"))
    rows = rows.select("key.*", "text")
    sketches = settle(tasks.map_partitions(rows, minhash.sketch, _SKETCH_SCHEMA))
    is_eligible = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    nodes = _deduplicate_shingle_sets(sketches.filter(is_eligible))

    buckets = _find_shared_buckets(nodes)
    candidates = settle(nodes.join(_assign_home_buckets(buckets), "node"))
    comparer = _CandidateComparer(minhash, rows, candidates, block_size)
    singletons = candidates.drop("bands", "signature").withColumn("label", col("node"))
    labelled = comparer.link_rest(comparer.link_crowds(singletons), buckets)

    min_doc_ids = labelled.groupBy("label").agg(F.min("doc_id").alias("smallest"))
    node_components = join_aggregate(labelled, min_doc_ids, "label").select(
        "node", "smallest"
    )
    all_nodes = nodes.join(node_components, "node", "left")
    components = all_nodes.select(
        "digest", coalesce("smallest", "doc_id").alias("smallest")
    )
    component_id = when(is_eligible, col("smallest")).otherwise(col("doc_id"))
    return sketches.join(components, "digest", "left").select(
        "doc_id",
        "row_hash",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the original rows kept by ``near_duplicate_groups``, deduplicated on id and text."""
    representatives = near_duplicate_groups(docs, **options).filter("kept")
    keys = representatives.select(struct("doc_id", "row_hash").alias("key")).distinct()
    rows = docs.select(_row_key().alias("key"), pack_row()).dropDuplicates(["key"])
    return unpack_row(rows.join(keys, "key"))


def _row_key() -> Column:
    doc_id = col("doc_id").cast("long")
    return struct(doc_id.alias("doc_id"), xxhash64(doc_id, "text").alias("row_hash"))


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Keep the sketch with the smallest ``doc_id`` per shingle set and assign it a ``node`` id."""
    deduped = sketches.groupBy("digest").agg(
        F.min(struct(*sketches.columns)).alias("first")
    )
    return settle(
        deduped.select("first.*", monotonically_increasing_id().alias("node"))
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return a row per ``node`` and ``bucket`` for buckets with a ``count`` of at least two."""
    entries = nodes.select("node", explode("bands").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter(col("count") > 1)
    return settle(join_aggregate(entries, shared_buckets, "bucket"))


def _assign_home_buckets(buckets: DataFrame) -> DataFrame:
    """Set each node's ``home`` to its neighbours' largest bucket, to co-locate similar nodes."""
    node_max = buckets.groupBy("node").agg(
        F.max(struct("count", "bucket")).alias("best")
    )
    bucket_max = (
        buckets.join(node_max, "node")
        .groupBy("bucket")
        .agg(F.max("best").alias("best"))
    )
    home_candidates = join_aggregate(buckets, bucket_max, "bucket")
    return home_candidates.groupBy("node").agg(F.max("best")["bucket"].alias("home"))


class _CandidateComparer:
    """Compares candidates in tiles and assigns the same ``label`` to connected nodes."""

    def __init__(
        self, minhash: MinHash, rows: DataFrame, candidates: DataFrame, block_size: int
    ):
        self._minhash = minhash
        self._sketches = candidates.select("node", "bands", "signature")
        capacity_units = ceil(col("n_shingles") / _SHINGLES_PER_PLACE)
        self._n_blocks = ceil(F.sum(capacity_units) / block_size)
        row_hashes = candidates.select("row_hash")
        row_hashes = broadcast(row_hashes) if fits_broadcast(row_hashes) else row_hashes
        texts = rows.join(row_hashes, "row_hash", "left_semi").select("text")
        sets = tasks.map_partitions(
            texts, minhash.full_sets, "digest binary, shingles binary"
        )
        node_sets = sets.dropDuplicates(["digest"]).join(candidates, "digest")
        self._sets = settle(node_sets.select("node", "shingles"))

    def link_crowds(self, nodes: DataFrame) -> DataFrame:
        """Split oversized home buckets into blocks under two salts, and link within each block."""
        sizes = nodes.groupBy("home").agg(self._n_blocks.alias("n_blocks"))
        oversized = sizes.filter(col("n_blocks") > 1)
        if oversized.isEmpty():
            return nodes
        tiles = array(
            *(xxhash64("home", lit(salt), _block_index(salt)) for salt in (1, 2))
        )
        assignments = join_aggregate(nodes, oversized, "home").withColumn(
            "tile", explode(tiles)
        )
        return self._relabelled(nodes, assignments.withColumn("side", col("node")))

    def link_rest(self, nodes: DataFrame, buckets: DataFrame) -> DataFrame:
        """Compare all nodes that share a bucket and are not known to be connected.

        A component larger than a block forms its own group and is never compared with itself. All
        other nodes are grouped by home bucket. Each node is compared with every block of the groups
        in its buckets.
        """
        sizes = nodes.groupBy("label").agg((self._n_blocks > 1).alias("linked"))
        key = when(col("linked"), col("label")).otherwise(col("home")).alias("name")
        grouped = join_aggregate(nodes, sizes, "label").withColumn(
            "group", struct("linked", key)
        )
        group_sizes = grouped.groupBy("group").agg(self._n_blocks.alias("n_blocks"))
        node_blocks = join_aggregate(grouped, group_sizes, "group").select(
            "node",
            "label",
            "group",
            "n_blocks",
            xxhash64("group", _block_index(0)).alias("block"),
        )
        entries = settle(buckets.select("node", "bucket").join(node_blocks, "node"))
        groups = entries.select(
            "bucket", struct("group", "n_blocks").alias("other")
        ).distinct()
        comparisons = (
            entries.join(groups, "bucket")
            .filter(~col("group.linked") | (col("group") != col("other.group")))
            .select("node", "label", "block", "other")
            .distinct()
            .withColumn("share", explode(sequence(lit(0), col("other.n_blocks") - 1)))
        )
        block = col("block")
        other_block = xxhash64("other.group", "share")
        tile = xxhash64(least(block, other_block), greatest(block, other_block))
        side = when(block == other_block, col("node")).otherwise(block)
        return self._relabelled(
            nodes, comparisons.withColumns({"tile": tile, "side": side})
        )

    def _relabelled(self, nodes: DataFrame, assignments: DataFrame) -> DataFrame:
        """Prune pairs by sketch, verify only the rest by shingle set, and merge linked labels."""
        sketches = assignments.select("tile", "side", "node", "label").join(
            self._sketches, "node"
        )
        candidates = tasks.map_partitions(
            tasks.grouped(sketches, "tile", "node"),
            self._minhash.screen,
            "tile long, node long, label long, partners binary",
        )
        candidate_sets = tasks.grouped(
            candidates.join(self._sets, "node"), "tile", "node"
        )
        edges = tasks.map_partitions(
            candidate_sets, self._minhash.confirm, "src long, dst long"
        )
        merged = nodes.join(find_connected_components(edges), "label", "left")
        return settle(
            merged.withColumn("label", coalesce("smallest", "label")).drop("smallest")
        )


def _block_index(salt: int) -> Column:
    """Return a node's block index within its group, using a salted hash."""
    return pmod(xxhash64(lit(salt), "node"), col("n_blocks"))


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and 85% similarity."""
    docs = read_documents(spark, data_dir)
    return near_duplicate_groups(docs, shingle_words=3, threshold=0.85).drop("row_hash")
