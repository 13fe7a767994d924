"""Group near-duplicate documents into classes: connected components of pairs with high probability Jaccard similarity.

1. Compute ProbMinHash LSH band keys in one pass, and deduplicate documents with identical shingles.
2. Verify each document in a shared bucket against its hub, the highest-degree document it shares a bucket with. This
   resolves most groups in linear time, regardless of size.
3. Exhaustively verify the buckets that still contain multiple classes, comparing cross-class pairs only.

Verification is exact and runs in tiles of bounded size. Each tile emits only the edges that merge classes, so no step
materializes all pairs in a group, and no candidate is skipped because its bucket is too large.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
)

from fleetmuster.llm.arrays import offsets_to_segment_ids, find_run_offsets
from fleetmuster.llm.bloom import build_membership_filter, without
from fleetmuster.llm.probminhash import (
    TOLERANCE,
    ShingleBags,
    compute_band_keys,
    find_spanning_edges,
)
from fleetmuster.llm.tasks import doc_id, text, rebatch_by_group, iter_text_batches
from fleetmuster.operators.graphs import connected_components
from fleetmuster.operators.joins import lookup_join
from fleetmuster.session import get_shuffle_parallelism
from fleetmuster.sources.scratch import ScratchSpace

# A bucket pool is pruned before block pairing if the documents outside its largest class fill more blocks than this.
_CROWDED_BLOCKS = 4
# A tile's cost can be quadratic in its number of texts, so cap blocks at about this many texts, however short.
TEXTS_PER_BLOCK = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares a bucket with probability 0.997, and a pair at 0.85 with
    probability 0.99996. A tile contains two blocks, each with about `block_bytes` of text.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows_per_band: int = 8
    block_bytes: int = 1 << 20


def near_duplicates(
    docs: DataFrame,
    scratch: ScratchSpace,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (the smallest ID in its class) and `kept` (whether the two are equal).

    Texts are compared in full, regardless of length. A row with a null ID, or whose text is null, empty or has no
    words, matches nothing and forms its own class. Rows with the same ID are treated as one document and get the same
    result. Other columns are ignored, and empty input gives empty output. The result reads from `scratch`.
    """
    texts = docs.select(doc_id(), text()).filter(col("doc_id").isNotNull())
    with ScratchSpace(docs.sparkSession, "near-duplicates") as tmp_scratch:
        sketches = tmp_scratch.keep(
            texts.mapInArrow(
                partial(_compute_sketches, similarity),
                "doc_id long, print_a long, print_b long, bytes long, buckets array<long>",
            )
        )
        hash_cols = ["print_a", "print_b"]
        representative = min_by(struct("doc_id", "bytes", "buckets"), "doc_id").alias(
            "original"
        )
        groups = tmp_scratch.keep(
            sketches.groupBy(*hash_cols).agg(
                representative, F.count("*").alias("count")
            )
        )
        duplicates = groups.filter(col("count") > 1).select(
            *hash_cols, "count", col("original.doc_id").alias("b")
        )
        exact_edges = lookup_join(
            sketches.select(*hash_cols, col("doc_id").alias("a")),
            duplicates,
            hash_cols,
            "inner",
            duplicates,
        )
        edges = exact_edges.select("a", "b").union(
            _find_duplicate_edges(
                texts, groups.select("original.*"), similarity, tmp_scratch
            )
        )
        classes = scratch.keep(
            _label_by_min_doc_id(connected_components(edges, tmp_scratch))
        )
    class_id = coalesce("class_id", "doc_id")
    return (
        docs.select(doc_id())
        .join(classes, "doc_id", "left")
        .select(
            "doc_id",
            class_id.alias("class_id"),
            class_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    scratch: ScratchSpace,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return the rows of `docs` that `near_duplicates` marks as kept, with all columns unchanged."""
    duplicates = near_duplicates(docs, scratch, similarity).filter(~col("kept"))
    return without(docs, duplicates, {"doc_id": doc_id()}, scratch)


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_batches(batches):
        bags = ShingleBags.of(texts, similarity.shingle_words)
        keys = compute_band_keys(
            bags.signatures(similarity.bands * similarity.rows_per_band),
            similarity.bands,
        )
        buckets = pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * similarity.bands, keys.ravel()
        )
        columns = [
            rows["doc_id"],
            *bags.fingerprints().view(np.int64).T,
            np.diff(texts.offsets),
            buckets,
        ]
        sketches = pa.record_batch(
            columns, ["doc_id", "print_a", "print_b", "bytes", "buckets"]
        )
        yield sketches.filter(np.diff(bags.offsets) > 0)


def _find_duplicate_edges(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return edges (ID pairs) that span the near-duplicate classes of the documents in `sketches`."""
    entries = sketches.select("doc_id", "bytes", explode("buckets").alias("bucket"))
    shared_buckets, count = scratch.keep_counting(
        entries.groupBy("bucket").count().filter(col("count") > 1), lit(True)
    )
    entries = entries.filter(
        build_membership_filter(shared_buckets.select("bucket"), count)(col("bucket"))
    )
    members = scratch.keep(
        lookup_join(entries, shared_buckets, "bucket", "inner", counts=shared_buckets)
    )
    degrees, count = scratch.keep_counting(
        members.groupBy("doc_id").agg(F.sum("count").alias("mates")), lit(True)
    )
    texts = scratch.keep(
        texts.filter(
            build_membership_filter(degrees.select("doc_id"), count)(col("doc_id"))
        )
    )

    hub_edges = _verified(
        _build_hub_tiles(members, degrees, shared_buckets, similarity, scratch),
        texts,
        similarity,
    )
    classes = connected_components(hub_edges, scratch).toDF("doc_id", "class")
    members = members.join(classes, "doc_id", "left").withColumn(
        "class", coalesce("class", "doc_id")
    )
    return classes.union(
        _verified(
            _build_unresolved_tiles(members, texts, similarity, scratch),
            texts,
            similarity,
        )
    )


def _load(similarity: SimilarityConfig) -> Column:
    """Sum a group's text sizes in bytes, clamping each between `block_bytes // TEXTS_PER_BLOCK` and `block_bytes`."""
    min_bytes = similarity.block_bytes // TEXTS_PER_BLOCK
    return F.sum(least(greatest("bytes", lit(min_bytes)), lit(similarity.block_bytes)))


def _build_hub_tiles(
    members: DataFrame,
    degrees: DataFrame,
    shared_buckets: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Assign each document to a tile with its hub: the highest-degree document in its buckets, likely the original."""
    hubs = (
        members.join(degrees, "doc_id")
        .groupBy("bucket")
        .agg(F.max(struct("mates", "doc_id")).alias("hub"))
    )
    spokes = scratch.keep(
        lookup_join(members, hubs, "bucket", "inner", counts=shared_buckets)
        .groupBy("doc_id")
        .agg(F.max("hub")["doc_id"].alias("hub"), F.max("bytes").alias("bytes"))
        .filter(col("doc_id") != col("hub"))
    )
    n_blocks = ceil(_load(similarity) / similarity.block_bytes)
    hub_stats = spokes.groupBy("hub").agg(
        F.count("*").alias("count"), n_blocks.alias("blocks")
    )
    spoke_blocks = lookup_join(spokes, hub_stats, "hub", "inner", counts=hub_stats)
    spoke_blocks = spoke_blocks.selectExpr(
        "hub", "pmod(hash(doc_id), blocks) AS block", "doc_id"
    )
    hub_blocks = hub_stats.selectExpr(
        "hub", "explode(sequence(0, blocks - 1)) AS block", "hub AS doc_id"
    )
    return hub_blocks.union(spoke_blocks).selectExpr(
        "xxhash64(hub, block) AS tile", "doc_id", "doc_id AS class"
    )


def _build_unresolved_tiles(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Build tiles that pair each document outside a bucket's largest class with every other member of the bucket.

    Buckets with the same largest class contain mostly the same documents in different bands, so they are pooled. Each
    pool is hash-partitioned into blocks, with documents outside its largest class restricted to the first
    `stray_blocks` blocks. A tile is a pair of blocks, at least one of which is in that range.
    """
    class_counts = members.groupBy("bucket", "class").count()
    pool = when(F.count("*") > 1, F.max(struct("count", "class"))["class"])
    mixed_buckets = scratch.keep(
        class_counts.groupBy("bucket")
        .agg(F.sum("count").alias("count"), pool.alias("pool"))
        .dropna()
    )
    pool_members = (
        lookup_join(
            members.drop("count"),
            mixed_buckets,
            "bucket",
            "inner",
            counts=mixed_buckets,
        )
        .drop("bucket", "count")
        .distinct()
    )
    unresolved, n_oversized = _assign_pool_blocks(
        scratch.keep(pool_members), similarity, scratch
    )
    if n_oversized:
        unresolved, _ = _assign_pool_blocks(
            _prune_oversized_pools(unresolved, texts, similarity, scratch),
            similarity,
            scratch,
        )
    return (
        unresolved.withColumn(
            "block",
            expr("pmod(hash(doc_id), IF(class = largest, blocks, stray_blocks))"),
        )
        .withColumn(
            "other",
            expr(
                "explode(sequence(0, IF(block < stray_blocks, blocks, stray_blocks) - 1))"
            ),
        )
        .filter("block != other OR blocks = 1")
        .selectExpr(
            "xxhash64(pool, least(block, other), greatest(block, other)) AS tile",
            "doc_id",
            "class",
        )
    )


def _assign_pool_blocks(
    members: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Return the members of multi-class pools with their pool's block layout, and the number of oversized pools."""
    members = members.select("pool", "doc_id", "class", "bytes")
    class_stats = members.groupBy("pool", "class").agg(
        F.count("*").alias("count"), _load(similarity).alias("load")
    )
    layouts = class_stats.groupBy("pool").agg(
        F.sum("count").alias("count"),
        F.max(struct("load", "class"))["class"].alias("largest"),
        ceil(F.sum("load") / similarity.block_bytes).alias("blocks"),
        ceil((F.sum("load") - F.max("load")) / similarity.block_bytes).alias(
            "stray_blocks"
        ),
    )
    layouts, n_oversized = scratch.keep_counting(
        layouts.filter("stray_blocks > 0"), col("stray_blocks") > _CROWDED_BLOCKS
    )
    return lookup_join(members, layouts, "pool", "inner", counts=layouts), n_oversized


def _prune_oversized_pools(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Drop documents from oversized pools if their overlap with all other classes combined is below the threshold.

    Boilerplate shared by millions of documents fills buckets with otherwise dissimilar documents. Similarity never
    exceeds the fraction of its weight that a document shares with another, so this linear-time filter loses no edges.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text_batch in iter_text_batches(batches):
            bags = ShingleBags.of(text_batch, similarity.shingle_words)
            doc_rows = rows.select(["doc_id", "class"]).take(
                offsets_to_segment_ids(bags.offsets)
            )
            columns = [*doc_rows.columns, bags.shingles.view(np.int64), bags.shares()]
            yield pa.record_batch(columns, ["doc_id", "class", "shingle", "share"])

    members = scratch.keep(members)
    is_oversized = col("stray_blocks") > _CROWDED_BLOCKS
    pool_texts = texts.join(
        members.filter(is_oversized).select("doc_id", "class").distinct(), "doc_id"
    )
    doc_shingles = scratch.keep(
        pool_texts.mapInArrow(
            explode_shingles, "doc_id long, class long, shingle long, share double"
        )
    )
    shingle_stats = doc_shingles.groupBy("shingle").agg(
        F.count("*").alias("count"), (F.min("class") < F.max("class")).alias("common")
    )
    shared_shingles = scratch.keep(shingle_stats.filter("common"))
    candidates = (
        lookup_join(doc_shingles, shared_shingles, "shingle", "inner")
        .groupBy("doc_id")
        .agg(F.sum("share").alias("share"))
        .filter(col("share") >= similarity.threshold - TOLERANCE)
    )
    retained_members = members.filter(is_oversized).join(candidates, "doc_id", "semi")
    return scratch.keep(members.filter(~is_oversized).unionByName(retained_members))


def _verified(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges (`a`, `b`) that span the similar documents in each `tile`."""

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, lambda rows: rows["tile"].to_numpy()):
            ids = batch["doc_id"].to_numpy()
            classes = batch["class"].to_numpy()
            edges = []
            for start, stop in pairwise(find_run_offsets(batch["tile"].to_numpy())):
                bags = ShingleBags.of_column(
                    batch["text"][start:stop], similarity.shingle_words
                )
                pairs = find_spanning_edges(
                    bags, classes[start:stop], similarity.threshold
                )
                edges += [(start + left, start + right) for left, right in pairs]
            yield pa.record_batch(
                list(ids[np.array(edges, int).reshape(-1, 2).T]), ["a", "b"]
            )

    tile_texts = tiles.join(texts, "doc_id").repartition(
        get_shuffle_parallelism(tiles.sparkSession), "tile"
    )
    return tile_texts.sortWithinPartitions("tile").mapInArrow(
        find_tile_edges, "a long, b long"
    )


def _label_by_min_doc_id(components: DataFrame) -> DataFrame:
    min_ids = components.groupBy("component").agg(
        F.min("node").alias("class_id"), F.count("*").alias("count")
    )
    labeled = lookup_join(components, min_ids, "component", "inner", counts=min_ids)
    return labeled.select(col("node").alias("doc_id"), "class_id")
