"""Near-duplicate detection using BagMinHash, LSH banding and exact multiset similarity checks.

1. Identical texts are collapsed into one node, so exact duplicates add no further cost.
2. Nodes whose signatures match on an entire band share a bucket.
3. Buckets are partitioned into blocks of bounded size. Across all its blocks, each node selects
   two candidates: the highest-scoring one and the one with the lowest group label. Pairs that pass
   exact verification merge their groups. This takes linear time and converges in a few rounds for
   a near-duplicate group of any size.
4. In buckets that still contain several groups, every cross-group pair is either pruned by its
   bitmaps or verified exactly, one tile (pair of blocks) at a time. No bucket is capped, so no
   match within a bucket is lost. A tile with many such pairs first emits two candidates per node,
   which usually makes the rest redundant. Only nodes that still have unchecked pairs in a bucket
   take part in its next pass.

Documents that only share a passage can produce an oversized bucket without matching each other.
Before step 4, members with too many unique shingles to have any match are pruned from such buckets.
Low-overlap members, with about half as many unique shingles, are flagged in the ``aloof`` column:
no two of them can match, so they need no tiles of their own.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from windvane.llm.bag_minhash import Bags, find_candidate_pairs
from windvane.llm.frames import pack_rows, pin, unpack_rows, sanitise_text
from windvane.llm.words import sizes_to_bounds, chunk_texts, bounds_to_segment_ids
from windvane.operators.components import connected_components
from windvane.operators.keyed import join_lookup

_ENDPOINT_TYPE = pa.struct({"label": pa.int64(), "node": pa.int64()})
_CANDIDATE_SCHEMA = pa.schema(
    {
        "a": _ENDPOINT_TYPE,
        "b": _ENDPOINT_TYPE,
        "promise": pa.float64(),
        "partial": pa.bool_(),
        "bucket": pa.int64(),
    }
)


@dataclass(frozen=True)
class MatchingConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_rows) ** bands. With
    the defaults, this is three in a million at the threshold and falls quickly above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    # Approximate number of nodes per comparison block. Affects the plan, never the result.
    block: int = 512

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    def is_crowded(self) -> Column:
        """Return whether a bucket has too many nodes outside its core to be tiled directly."""
        return col("outsiders") > 4 * self.block


def _document_key() -> Column:
    return struct("doc_id", unhex(md5(sanitise_text())).alias("digest"))


def _lsh_buckets(text: Column, config: MatchingConfig) -> Column:
    @arrow_udf("array<long>")
    def band_keys(texts: pa.Array) -> pa.Array:
        parts = []
        for chunk in chunk_texts(texts):
            bags = Bags(chunk, config.shingle_words)
            keys = bags.band_keys(config.bands, config.band_rows)[bags.sizes > 0]
            bounds = sizes_to_bounds((bags.sizes > 0) * config.bands).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(bounds, keys.ravel()))
        return pa.concat_arrays(parts)

    return band_keys(text)


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``members`` for multi-node buckets, deduplicated by node set."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("members"), bit_xor(xxhash64("node")).alias("roster")
    )
    by_node_set = buckets.where(col("members") > 1).groupBy("members", "roster")
    unique_buckets = by_node_set.agg(F.min("bucket").alias("bucket")).drop("roster")
    return join_lookup(entries, unique_buckets, "bucket", how="inner")


def _with_bitmaps(texts: DataFrame, config: MatchingConfig) -> DataFrame:
    def add_bitmaps(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            chunk_bags = [
                Bags(chunk, config.shingle_words)
                for chunk in chunk_texts(batch["text"])
            ]
            sizes = pa.array(np.concatenate([bags.sizes for bags in chunk_bags]))
            bitmaps = pa.array(
                [bitmap for bags in chunk_bags for bitmap in bags.bitmaps()]
            )
            yield batch.append_column("size", sizes).append_column("bitmap", bitmaps)

    return texts.mapInArrow(
        add_bitmaps, "node long, text string, size long, bitmap binary"
    )


def _argmin_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum value in each group."""
    minima = np.full(group_ids.max() + 1, values.max())
    np.minimum.at(minima, group_ids, values)
    indices = np.flatnonzero(values == minima[group_ids])
    return indices[np.unique(group_ids[indices], return_index=True)[1]]


def _tile_candidates(
    bucket: int, tile: pa.StructArray, threshold: float, sparing: bool
) -> pa.RecordBatch:
    """Return a tile's candidate pairs as a batch with ``_CANDIDATE_SCHEMA``.

    If ``sparing`` is set and the tile has more than two pairs per node, each node keeps only its
    highest-scoring and lowest-labelled candidates, and the rows are flagged as ``partial``.
    """
    sizes, labels, nodes = (
        tile.field(name).to_numpy() for name in ("size", "label", "node")
    )
    empty = np.empty(0, np.int64)
    candidates = [(empty, empty, np.empty(0))] + [
        (np.full(len(neighbours), index), neighbours, scores)
        for index, neighbours, scores in find_candidate_pairs(
            labels, sizes, tile.field("bitmap").to_pylist(), threshold
        )
    ]
    a, b, scores = map(np.concatenate, zip(*candidates))
    is_partial = sparing and len(a) > 2 * len(nodes)
    a, b, scores = np.append(a, b), np.append(b, a), np.append(scores, scores)
    if is_partial:
        selected = np.union1d(
            _argmin_by_group(a, -scores), _argmin_by_group(a, labels[b])
        )
        a, b, scores = a[selected], b[selected], scores[selected]
    endpoints = (
        pa.StructArray.from_arrays([labels[n], nodes[n]], ["label", "node"])
        for n in (a, b)
    )
    tile_metadata = np.full(len(a), is_partial), np.full(len(a), bucket, np.int64)
    return pa.record_batch([*endpoints, scores, *tile_metadata], _CANDIDATE_SCHEMA)


class _GroupMerger:
    """Merges bucketed nodes into groups. ``labels`` maps each ``node`` to its current group."""

    def __init__(self, texts: DataFrame, config: MatchingConfig):
        self._texts, self._matching = texts, config
        self.labels = texts.select("node", col("node").alias("label"))
        self._moves = None

    def _described(self, members: DataFrame) -> DataFrame:
        """Add ``size`` and ``bitmap``. This join runs before tiling, which replicates the rows."""
        return members.join(self._texts.drop("text"), "node")

    def relabelled(self, df: DataFrame) -> DataFrame:
        """Update each ``label`` using the mapping from the latest merge."""
        if self._moves is None:
            return df
        joined = join_lookup(df, self._moves, "label")
        return joined.withColumn("label", coalesce("target", "label")).drop("target")

    def _offers(self, tiled: DataFrame, sparing: bool) -> DataFrame:
        threshold = self._matching.threshold

        def generate_candidates(batches: Iterator[pa.RecordBatch]):
            for batch in batches:
                tiles = zip(batch["bucket"].to_pylist(), batch["tile"])
                candidates = [
                    _tile_candidates(key, tile.values, threshold, sparing)
                    for key, tile in tiles
                ]
                yield pa.concat_batches(candidates)

        members = sort_array(collect_list(struct("size", "label", "node", "bitmap")))
        tiles = tiled.groupBy("bucket", "place").agg(members.alias("tile"))
        return tiles.drop("place").mapInArrow(
            generate_candidates, from_arrow_schema(_CANDIDATE_SCHEMA)
        )

    def _merge(self, pairs: DataFrame) -> bool:
        """Verify pairs exactly, merge the groups that match, and return whether any did."""
        shingle_words = self._matching.shingle_words
        threshold = self._matching.threshold

        def verify(batches: Iterator[pa.RecordBatch]):
            for batch in batches:
                bags_a, bags_b = (
                    Bags(batch[side], shingle_words) for side in ("text_a", "text_b")
                )
                yield batch.select(["a", "b"]).filter(
                    bags_a.similarities(bags_b) >= threshold
                )

        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        unique_pairs = pairs.select(*endpoints).select("a.*", "b.*").distinct()
        candidates = unique_pairs.toDF("a", "node_a", "b", "node_b")
        for side in "ab":
            texts = self._texts.select("node", "text").toDF(
                f"node_{side}", f"text_{side}"
            )
            candidates = candidates.join(texts, f"node_{side}")
        edges = pin(candidates.mapInArrow(verify, "a long, b long"), "links")
        if edges.isEmpty():
            self._moves = None
            return False
        self._moves = pin(connected_components(edges).toDF("label", "target"), "moves")
        self.labels = pin(self.relabelled(self.labels), "labels")
        return True

    def _blocks(self, node_count: Column) -> Column:
        return ceil(node_count / self._matching.block)

    def link_best(self, members: DataFrame, seed: int) -> bool:
        """Verify two candidates per node and return whether any groups were merged."""
        block_id = pmod(
            xxhash64(lit(seed), "bucket", "node"), self._blocks(col("members"))
        )
        candidates = self._offers(
            self._described(members).withColumn("place", block_id), sparing=True
        )
        best_candidates = array(min_by("b", struct(-col("promise"), "b")), F.min("b"))
        selected = candidates.groupBy("a").agg(best_candidates.alias("partners"))
        return self._merge(selected.withColumn("b", explode("partners")))

    def link_rest(self, members: DataFrame) -> None:
        """Check all cross-group pairs, limiting candidates per node while that still merges groups."""
        sparing = True
        while not members.isEmpty():
            candidates = pin(
                self._offers(self._tiled(self._described(members)), sparing), "offers"
            )
            sparing = self._merge(candidates)
            # Both nodes of an unchecked pair have emitted at least one candidate in its tile.
            pending = candidates.where("partial").select("bucket", "a.node")
            if pending.isEmpty():
                return
            members = members.join(pending, ["bucket", "node"], "left_semi")
            members = self.unsettled(self.relabelled(members))

    def _tiled(self, members: DataFrame) -> DataFrame:
        """Assign a tile id (``place``) to each pair of a bucket's blocks, except within its core."""
        outer_blocks = self._blocks(col("outsiders"))
        core_blocks = self._blocks(col("members") - col("outsiders"))
        in_core = col("in_core")
        node_hash = xxhash64("node")
        block_id = when(in_core, outer_blocks + pmod(node_hash, core_blocks)).otherwise(
            pmod(node_hash, outer_blocks)
        )
        paired_ids = sequence(
            lit(0),
            when(in_core, outer_blocks).otherwise(outer_blocks + core_blocks) - 1,
        )
        # A bucket with two blocks needs only one tile.
        paired_ids = when(
            outer_blocks + core_blocks == 2, array(1 - block_id)
        ).otherwise(paired_ids)
        tile_id = struct(least(block_id, "other"), greatest(block_id, "other"))
        return members.withColumn("other", explode(paired_ids)).withColumn(
            "place", tile_id
        )

    def unsettled(self, members: DataFrame) -> DataFrame:
        """Return members of buckets that may have more matches, with ``in_core`` and ``outsiders``.

        A bucket's *core* is a set of nodes that need not be compared with each other: its largest
        group, or its low-overlap (``aloof``) nodes if there are more of those.
        """
        labelled = members.select("bucket", "node", "aloof", "label")
        groups = labelled.groupBy("bucket", "label").agg(
            F.count("*").alias("count"), count_if("aloof").alias("n_aloof")
        )
        buckets = groups.groupBy("bucket").agg(
            F.sum("count").alias("members"),
            (F.sum("count") - greatest(F.max("count"), F.sum("n_aloof"))).alias(
                "outsiders"
            ),
            max_by("label", struct("count", "label")).alias("largest"),
            (F.sum("n_aloof") > F.max("count")).alias("aloof_core"),
        )
        pending = join_lookup(
            labelled, buckets.where(col("outsiders") > 0), "bucket", how="inner"
        )
        in_largest = col("label") == col("largest")
        in_core = when(col("aloof_core"), col("aloof")).otherwise(in_largest)
        return pin(
            pending.withColumn("in_core", in_core).drop("largest", "aloof_core"),
            "unsettled",
        )

    def without_loners(self, members: DataFrame) -> DataFrame:
        """Prune nodes from oversized buckets if they overlap too little with the other members.

        The overlap of a pair with similarity t is 2t / (1 + t) of its mean size, so at least one
        node shares that fraction of its shingles. Remaining nodes below it are flagged ``aloof``.
        """
        config = self._matching

        def explode_shingles(batches: Iterator[pa.RecordBatch]):
            for batch in batches:
                bags = Bags(batch["text"], config.shingle_words)
                nodes = batch["node"].take(bounds_to_segment_ids(bags.bounds))
                shingles = bags.shingles
                columns = {
                    "node": nodes,
                    "shingle": shingles.view(np.int64),
                    "weight": bags.counts,
                }
                yield pa.record_batch(columns)

        oversized = members.where(config.is_crowded())
        texts = self._texts.select("node", "text").join(oversized, "node", "left_semi")
        shingles = texts.mapInArrow(
            explode_shingles, "node long, shingle long, weight long"
        )
        shingle_stats = shingles.groupBy("shingle").agg(
            F.count("*").alias("nodes"),
            F.min("node").alias("node"),
            F.sum("weight").alias("own"),
        )
        unique_counts = (
            shingle_stats.where(col("nodes") == 1)
            .groupBy("node")
            .agg(F.sum("own").alias("own"))
        )
        overlaps = unique_counts.join(self._texts, "node").select(
            "node", ((col("size") - col("own")) / col("size")).alias("shared")
        )
        overlap = coalesce("shared", lit(1.0))
        threshold = config.threshold
        retained = oversized.join(overlaps, "node", "left").where(overlap >= threshold)
        flagged = retained.withColumn(
            "aloof", overlap < 2 * threshold / (1 + threshold) - 1e-9
        ).drop("shared")
        return self.unsettled(flagged.unionByName(members.where(~config.is_crowded())))


def _label_nodes(
    documents: DataFrame, nodes: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Return the group ``label`` of every ``node`` that shares a bucket with another node."""
    members = pin(_shared_buckets(nodes), "buckets")
    members = members.withColumns({"label": col("node"), "aloof": lit(False)})
    candidates = nodes.select("key", "node").join(members, "node", "left_semi")
    texts = documents.select(
        _document_key().alias("key"), sanitise_text().alias("text")
    ).join(candidates, "key")
    texts = _with_bitmaps(texts.dropDuplicates(["key"]).select("node", "text"), config)
    merger = _GroupMerger(pin(texts, "candidates"), config)

    for seed in count():
        merged = merger.link_best(members, seed)
        members = merger.unsettled(merger.relabelled(members))
        if seed == 0 and not members.where(config.is_crowded()).isEmpty():
            members = merger.without_loners(members)
        if not merged or members.where(config.is_crowded()).isEmpty():
            break
    merger.link_rest(members)
    return merger.labels


def _group_documents(
    documents: DataFrame, config: MatchingConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return row keys, each distinct text's key and label, and each group's canonical key and size."""
    buckets = _lsh_buckets(sanitise_text(), config).alias("buckets")
    signatures = pin(
        documents.select(_document_key().alias("key"), buckets), "signatures"
    )
    unique_texts = signatures.groupBy("key.digest").agg(
        F.min("key.doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        first("buckets").alias("buckets"),
    )
    node = monotonically_increasing_id()
    key = struct("doc_id", "digest")
    nodes = pin(
        unique_texts.select(node.alias("node"), key.alias("key"), "copies", "buckets"),
        "nodes",
    )

    labelled = nodes.join(
        _label_nodes(documents, nodes, config), "node", "left"
    ).select("key", "copies", coalesce("label", "node").alias("label"))
    canonical_key = min_by("key", struct(col("key.doc_id").isNull(), "key")).alias(
        "keeper"
    )
    groups = labelled.groupBy("label").agg(
        canonical_key, F.sum("copies").alias("group_size")
    )
    return signatures.select("key"), labelled, groups


def find_groups(
    documents: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``group_id``, ``group_size`` and ``is_duplicate`` for each document.

    A group is a connected component of documents with identical texts or a similarity at or above
    the threshold. Its id is its lowest ``doc_id``, and all other documents in it are duplicates.
    Singleton groups are included.

    Null and empty texts form one group; other texts without words match only identical texts. Null
    ids sort last. Duplicate rows are each counted and get the same result. Other columns are
    ignored, and empty input returns no rows.
    """
    row_keys, labelled, groups = _group_documents(documents, config)
    by_text = join_lookup(labelled, groups, "label").select(
        "key.digest", "keeper", "group_size"
    )
    return join_lookup(row_keys.select("key", "key.digest"), by_text, "digest").select(
        "key.doc_id",
        col("keeper.doc_id").alias("group_id"),
        "group_size",
        (col("key") != col("keeper")).alias("is_duplicate"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Keep one row with the lowest id from each ``find_groups`` group, preserving all columns."""
    canonical_keys = _group_documents(documents, config)[2].select(
        col("keeper").alias("key")
    )
    canonical_rows = pack_rows(documents, key=_document_key()).join(
        canonical_keys, "key", "left_semi"
    )
    return unpack_rows(canonical_rows.dropDuplicates(["key"]))
