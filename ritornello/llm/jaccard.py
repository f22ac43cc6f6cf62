"""Jaccard similarity self-join of documents on word n-grams, using MinHash LSH.

The probability that two texts share a MinHash value equals their Jaccard similarity. Values are grouped into bands, and
texts that match on a whole band are candidates. Every candidate pair is verified on its full n-gram sets, so there are
no false positives. The banding is chosen to reach the target recall for pairs at the threshold.

Bucket sizes are not capped and pairs are never materialized as rows. A bucket is identified by its minimum id, its
`leader`. Buckets with the same leader are verified together, so a text is shuffled once per leader rather than once per
band or pair. A pair is checked only under the leader of its first matching band.

The texts of a leader with many members form a large candidate group (`crowd`). Its pairs are skipped when `cores`
proves that they are linked or `strangers` proves that they are not.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    md5,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from ritornello.llm.cores import build_core_links, with_cores
from ritornello.llm.links import TILE_LINKS_SCHEMA, reduce_tile_links, with_clusters
from ritornello.llm.strangers import with_isolated_flag
from ritornello.llm.texts import (
    GOLDEN,
    counts_to_offsets,
    iter_chunks,
    expand_counts,
    to_list_array,
    mix64,
    hash_ngrams,
    make_text_udf,
)
from ritornello.operators.joins import lookup_join, selective_join
from ritornello.operators.ordering import first_row_per_key
from ritornello.sources.files import materialize

# Target block size in bytes of text. A block is also limited to about 512 texts, however short they are.
BLOCK_BYTES, _BLOCK_TEXTS = 2 << 20, 512

# Below this group size, verifying all pairs is cheaper than searching for a core. The result is the same.
_CROWD_TEXTS = 64

_GRAMS_PER_BATCH = 1 << 15
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class JaccardRules:
    """Texts are linked if their n-gram sets (n = `words`) have a Jaccard similarity of at least `threshold`.

    Texts are split on whitespace and A-Z is lowercased. A text with fewer than n words, or none, is a single n-gram.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    """Minimum probability of finding a pair exactly at the threshold. It is higher for more similar pairs."""
    max_hashes: int = 192

    def __post_init__(self) -> None:
        if not (self.words >= 1 and 0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "words must be positive, threshold in (0, 1] and recall in (0, 1)"
            )

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows) that reach `recall` within `max_hashes`, maximizing rows to reduce false candidates."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            for num_bands in range(1, self.max_hashes // rows_per_band + 1):
                if 1 - (1 - self.threshold**rows_per_band) ** num_bands >= self.recall:
                    return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes are too few for a recall of {self.recall}"
        )


def cluster_by_jaccard(
    docs: DataFrame, rules: JaccardRules = JaccardRules()
) -> DataFrame:
    """Cluster near-duplicate documents and return one row per `doc_id`.

    `class_id` is the minimum id in the document's connected component, `n_links` counts the documents linked directly
    to it, and `kept` marks the document with the minimum id.

    Identical texts are linked, as are all texts without words. Rows with a null id are ignored. Rows with the same id
    are treated as one document, using the text with the smallest digest.
    """
    return _cluster_documents(docs, rules, count_links=True).select(
        col("id").alias("doc_id"),
        "class_id",
        "n_links",
        (col("id") == col("class_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rules: JaccardRules = JaccardRules()
) -> DataFrame:
    """Keep one row, with all its columns, for the minimum id in each `cluster_by_jaccard` cluster.

    Rows with a null id belong to no cluster and are all kept. Links are not counted, so this is cheaper than
    `cluster_by_jaccard` when a text has very many near-duplicates.
    """
    is_canonical = col("id") == col("class_id")
    affected = _cluster_documents(docs, rules, count_links=False).where(
        ~is_canonical | (col("rows") > 1)
    )
    decisions = materialize(
        affected.select("id", when(is_canonical, col("digest")).alias("kept_digest"))
    )
    packed = docs.select(_id(), "text", struct("*").alias("document"))
    unaffected = selective_join(
        packed, decisions, ["id"], "left_anti", spread_by=["text"]
    )
    duplicate_ids = decisions.where(col("kept_digest").isNotNull())
    if duplicate_ids.isEmpty():
        return unaffected.select("document.*")
    duplicates = selective_join(
        packed,
        duplicate_ids,
        ["id"],
        where=_text_digest() == col("kept_digest"),
        spread_by=["text"],
    )
    deduped = duplicates.groupBy("id").agg(
        min_by("document", col("document").cast("string")).alias("document")
    )
    return (
        unaffected.select("document")
        .unionByName(deduped.select("document"))
        .select("document.*")
    )


def _id() -> Column:
    return col("doc_id").cast("bigint").alias("id")


def _text_digest() -> Column:
    return unhex(md5(coalesce("text", lit(""))))


def _cluster_documents(
    docs: DataFrame, rules: JaccardRules, *, count_links: bool
) -> DataFrame:
    texts = docs.select(_id(), "text").where(col("id").isNotNull())
    signatures = texts.select(
        "id",
        struct(_text_digest().alias("digest"), _lsh_bands(rules).alias("bands")).alias(
            "signature"
        ),
    )
    documents = materialize(
        signatures.groupBy("id")
        .agg(count("*").alias("rows"), F.min("signature").alias("signature"))
        .select("id", "rows", "signature.*")
    )
    nodes = materialize(
        documents.groupBy("digest").agg(
            F.min("id").alias("node"),
            count("*").alias("copies"),
            first("bands").alias("bands"),
        )
    )
    candidates = materialize(_find_candidates(nodes, texts))
    candidates = with_cores(
        candidates, rules.words, rules.threshold, all_linked=count_links
    )

    def verify_tile(key: tuple, tile: pa.Table) -> pa.Table:
        return _verify(tile.sort_by("block"), *(part.as_py() for part in key), rules)

    tiles = _build_tiles(with_isolated_flag(candidates, rules.words, rules.threshold))
    verified_links = tiles.groupBy("leader", "low", "high").applyInArrow(
        verify_tile, TILE_LINKS_SCHEMA
    )
    clusters = with_clusters(
        documents, nodes, verified_links.unionByName(build_core_links(candidates))
    )
    return clusters if count_links else clusters.drop("n_links")


def _lsh_bands(rules: JaccardRules) -> Column:
    num_bands, rows_per_band = rules.banding()
    multipliers = (
        mix64(
            np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64) * GOLDEN
        ).astype(np.uint32)
        | 1
    )

    def hash_bands(texts: pa.Array) -> pa.Array:
        ngrams, counts = hash_ngrams(texts, rules.words)
        ngrams = ngrams.astype(np.uint32) | 1
        offsets = counts_to_offsets(counts)
        minhashes = np.full(
            (num_bands * rows_per_band, len(texts)), 2**32 - 1, np.uint32
        )
        for start in range(0, len(ngrams), _GRAMS_PER_BATCH):
            batch = ngrams[start : start + _GRAMS_PER_BATCH]
            text_slice = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, start + len(batch)),
            )
            batch_offsets = np.maximum(offsets[text_slice] - start, 0)
            batch_minhashes = [
                np.minimum.reduceat(batch * multiplier, batch_offsets)
                for multiplier in multipliers
            ]
            minhashes[:, text_slice] = np.minimum(
                minhashes[:, text_slice], batch_minhashes
            )
        band_hashes = np.arange(1, num_bands + 1, dtype=np.uint64)[:, None] * GOLDEN
        for row in minhashes.reshape(rows_per_band, num_bands, len(texts)):
            band_hashes = mix64(band_hashes + row)
        return to_list_array(
            band_hashes.T.ravel().view(np.int64), np.full(len(texts), num_bands)
        )

    return make_text_udf(hash_bands, "array<bigint>")("text")


def _find_candidates(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return nodes that share an LSH bucket, with `text`, `copies`, `crowd` and the buckets' `bands` and `leaders`."""
    entries = nodes.select("node", posexplode("bands").alias("band", "bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    shared_buckets = materialize(buckets.where(col("size") > 1).drop("size"))
    members = materialize(
        selective_join(entries, shared_buckets, ["bucket"], spread_by=["node"])
        .groupBy("node")
        .agg(collect_list(struct("band", "leader")).alias("buckets"))
        .join(nodes.select("node", "copies"), "node")
        .select("node", "copies", "buckets.band", "buckets.leader")
        .toDF("id", "copies", "bands", "leaders")
    )
    candidates = selective_join(
        texts, _with_candidate_groups(members), ["id"], spread_by=["text"]
    )
    return first_row_per_key(
        candidates.withColumn("digest", _text_digest()), ["id"], ["digest"]
    ).drop("digest")


def _explode_leaders(members: DataFrame) -> DataFrame:
    return members.withColumn("leader", explode(array_distinct("leaders")))


def _with_candidate_groups(members: DataFrame) -> DataFrame:
    """Add the candidate group id `crowd`, null if all of a node's leaders have fewer than `_CROWD_TEXTS` members.

    Near-duplicates have several large leaders, and not all of them share the largest. Each node therefore votes for its
    largest leader and is assigned to the group with the most votes among that leader's members.
    """
    memberships = _explode_leaders(members).select("id", "leader")
    large_leaders = materialize(
        memberships.groupBy("leader").count().where(col("count") >= _CROWD_TEXTS)
    )
    if large_leaders.isEmpty():
        return members.withColumn("crowd", lit(None).cast("bigint"))
    node_votes = materialize(
        lookup_join(memberships, large_leaders, ["leader"], spread_by=["id"])
        .groupBy("id")
        .agg(
            max_by("leader", struct("count", "leader")).alias("vote"),
            collect_list("leader").alias("leaders"),
        )
    )
    vote_counts = _explode_leaders(node_votes).groupBy("leader", "vote").count()
    leader_groups = (
        vote_counts.groupBy("leader")
        .agg(max_by("vote", struct("count", "vote")))
        .toDF("vote", "crowd")
    )
    node_groups = lookup_join(
        node_votes, leader_groups, ["vote"], spread_by=["id"]
    ).select("id", "crowd")
    return materialize(members.join(node_groups, "id", "left"))


def _build_tiles(candidates: DataFrame) -> DataFrame:
    """Replicate each candidate to every tile (`leader`, `low`, `high`) it belongs to. Most leaders have a single tile.

    `clan` identifies a subgroup whose internal pairs are already resolved: a core, or the isolated texts. If a leader's
    largest subgroup fills a block or contains all its members, it gets dedicated blocks. These are numbered after the
    blocks of the remaining texts (`loose_blocks`) and are compared only against those.
    """
    subgroup = when(col("is_stranger"), "strangers").otherwise(
        col("core").cast("string")
    )
    members = _explode_leaders(
        candidates.select(
            "id", "text", "copies", "bands", "leaders", subgroup.alias("clan")
        )
    )
    block_fraction = least(
        greatest(octet_length("text") / BLOCK_BYTES, lit(1 / _BLOCK_TEXTS)), lit(1)
    )
    subgroup_size = when(col("clan").isNotNull(), col("share"))
    total_size = F.sum("share")
    dedicated_size = when(
        F.max(subgroup_size) >= least(total_size, lit(1)), F.max(subgroup_size)
    ).otherwise(0)
    layouts = materialize(
        members.groupBy("leader", "clan")
        .agg(F.sum(block_fraction).alias("share"))
        .groupBy("leader")
        .agg(
            when(dedicated_size > 0, max_by("clan", subgroup_size)).alias(
                "largest_clan"
            ),
            ceil(dedicated_size).alias("clan_blocks"),
            ceil(total_size - dedicated_size).alias("loose_blocks"),
        )
        .where((col("clan_blocks") > 0) | (col("loose_blocks") > 1))
    )
    regular_blocks = coalesce("loose_blocks", lit(1))
    id_hash = xxhash64("id")
    is_dedicated = col("clan") == col("largest_clan")
    num_tiles = when(is_dedicated, regular_blocks).otherwise(
        regular_blocks + zeroifnull("clan_blocks")
    )
    return (
        lookup_join(members, layouts, ["leader"], "left", spread_by=["id"])
        .where(regular_blocks > 0)
        .withColumn(
            "block",
            when(is_dedicated, regular_blocks + pmod(id_hash, "clan_blocks")).otherwise(
                pmod(id_hash, regular_blocks)
            ),
        )
        .withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("largest_clan", "clan_blocks", "loose_blocks", "other")
    )


def _verify(
    tile: pa.Table, leader: int, low: int, high: int, rules: JaccardRules
) -> pa.Table:
    """Verify this leader's candidate pairs across the tile's two blocks, or within its only one, and return the links."""
    ids = tile["id"].to_numpy()
    low_count = int((tile["block"].to_numpy() == low).sum())
    rows = slice(0, low_count)
    columns = slice(0 if low == high else low_count, None)

    # A node is its own leader in any band where it shares no bucket.
    node_bands, node_leaders = (
        tile[name].combine_chunks() for name in ("bands", "leaders")
    )
    leaders = np.tile(ids, (node_bands.flatten().to_numpy().max() + 1, 1))
    leaders[node_bands.flatten(), node_bands.value_parent_indices()] = (
        node_leaders.flatten()
    )
    pair_mask, seen = np.zeros((2, len(ids[rows]), len(ids[columns])), bool)
    for band_leaders in leaders:
        same_bucket = band_leaders[rows, None] == band_leaders[columns]
        pair_mask |= same_bucket & ~seen & (band_leaders[columns] == leader)
        seen |= same_bucket
    subgroups = (
        tile["clan"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    pair_mask &= (subgroups[rows, None] != subgroups[columns]) | (
        subgroups[columns] < 0
    )
    if low == high:
        pair_mask = np.triu(pair_mask, 1)

    if pair_mask.any():
        sizes, matrices = _build_ngram_matrices(
            tile["text"].combine_chunks(), rules.words
        )
        intersection = sum(
            (matrix[rows] @ matrix[columns].T).astype(np.int64) for matrix in matrices
        )
        pair_mask &= (
            intersection / (sizes[rows, None] + sizes[columns] - intersection)
            >= rules.threshold
        )
    return reduce_tile_links(ids, tile["copies"].to_numpy(), pair_mask)


def _build_ngram_matrices(
    texts: pa.Array, n: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return each text's distinct n-gram count, and column chunks of a binary matrix of texts by shared n-grams."""
    ngrams, counts = map(
        np.concatenate, zip(*(hash_ngrams(chunk, n) for (chunk,) in iter_chunks(texts)))
    )
    ngram_ids = pa.array(ngrams).dictionary_encode().indices.to_numpy().astype(np.int64)
    entries = np.sort(ngram_ids * len(texts) + expand_counts(counts)[0])
    ngram_ids, text_indices = np.divmod(
        entries[np.diff(entries, prepend=-1) > 0], len(texts)
    )
    is_shared = np.bincount(ngram_ids) > 1
    sizes = np.bincount(text_indices)
    num_shared = int(is_shared.sum())
    text_indices, columns = (
        text_indices[is_shared[ngram_ids]],
        (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]],
    )

    def iter_matrices() -> Iterator[np.ndarray]:
        for start in range(0, num_shared, _MATRIX_COLUMNS):
            entry_slice = slice(
                *np.searchsorted(columns, [start, start + _MATRIX_COLUMNS])
            )
            matrix = np.zeros(
                (len(texts), min(_MATRIX_COLUMNS, num_shared - start)), np.float32
            )
            matrix[text_indices[entry_slice], columns[entry_slice] - start] = 1
            yield matrix

    return sizes, iter_matrices()
