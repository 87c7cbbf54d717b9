"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Compute the document frequency of each shingle. A shingle unique to one document only affects
   its set size, so only shared shingles are kept, and most documents have too few to match.
2. Collapse documents with the same size and shared shingles into one node, as they have the same
   matches.
3. Generate candidates with ``heavy_light``: similar sets share two of their rarest shingles.
4. Verify candidates exactly, in tiles of bounded size. Instead of one row per pair, a tile returns
   one row per node, with its link count and one node id that preserves connectivity.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.llm.batches import lengths_to_offsets, run_starts, temp_column_name
from feedmill.llm.corpus_counts import BLOCK_BYTES, map_with_corpus_counts
from feedmill.llm.heavy_light import (
    bundle_sets,
    find_candidate_bundle_pairs,
    choose_heavy_light_boundary,
)
from feedmill.llm.words import TokenizedTexts, extend_hashes
from feedmill.operators.components import connected_components
from feedmill.operators.grouping import lookup, with_group_aggregates
from feedmill.workspace import materialize

# Upper bounds on the average number of sets and shingles on one side of a tile.
TILE_SETS = 512
TILE_SHINGLES = 1 << 19
# Number of shingles per matrix multiplication.
_STRIP_WIDTH = 4096


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
    tile_sets: int = TILE_SETS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link documents with similarity of at least ``threshold`` and find their connected components.

    Each document is a set of ``shingle_words``-word shingles, ASCII-lowercased and compared by
    64-bit hash. A shorter text is a single shingle. A null or wordless text has no shingles and
    no links. ``threshold`` is inclusive and must be greater than 0.5. ``boundary`` overrides the
    heavy/light cutoff between enumerating and scanning; it does not affect the result.

    Returns one row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id in its component, including its own) and ``n_links`` (the number of other rows it links to).
    Duplicate rows link like any other copies, a null id is never chosen as a component's id, and
    other columns are ignored.
    """
    assignments = _assign_similarity_groups(
        documents, shingle_words, threshold, boundary, tile_sets, block_bytes
    )
    return assignments.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0L) AS n_links",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Rows are keyed by id and text, so a text is never dropped just for sharing an id with a
    duplicate. Null ids sort last, and the text hash breaks ties between equal ids. If both are
    equal, an arbitrary row is kept. Null and wordless texts belong to no group and are all kept.
    """
    key_col = temp_column_name()

    def build_row_key(text_hash: Column) -> Column:
        doc_id = F.col("doc_id").cast("long")
        return F.struct(
            doc_id.isNull().alias("no_id"), doc_id.alias("id"), text_hash.alias("text")
        )

    linked = _assign_similarity_groups(documents, shingle_words, threshold).filter(
        "n_links > 0"
    )
    members = linked.groupBy(
        "component", build_row_key(F.col("text_hash")).alias(key_col)
    ).count()
    members = materialize(members, "group-members")
    with_min_key = with_group_aggregates(
        members, "component", key_col, first=(F.min, key_col)
    )
    flagged = with_min_key.withColumn("stays_once", F.col(key_col) == F.col("first"))
    duplicate_keys = flagged.filter("NOT stays_once OR count > 1").select(
        key_col, "stays_once"
    )
    duplicate_keys = materialize(duplicate_keys, "surplus")

    keyed_rows = documents.withColumn(key_col, build_row_key(F.xxhash64("text")))
    repeated_rows = keyed_rows.join(
        duplicate_keys.filter("stays_once"), key_col, "left_semi"
    )
    unaffected_rows = keyed_rows.join(duplicate_keys, key_col, "left_anti")
    return unaffected_rows.union(repeated_rows.dropDuplicates([key_col])).drop(key_col)


def _assign_similarity_groups(
    documents: DataFrame,
    shingle_words: int,
    threshold: float,
    boundary: int | None = None,
    tile_sets: int = TILE_SETS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and ``size``, plus its group columns, if any."""
    if not 0.5 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0.5 and at most 1, and shingle_words positive"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    shingled = map_with_corpus_counts(
        documents.selectExpr(
            "CAST(doc_id AS long)", "xxhash64(text) AS text_hash", "text"
        ),
        partial(_BlockShingles, shingle_words=shingle_words, least=min_similarity),
        "doc_id long, text_hash long, size long, digest binary, n_shared long, shared binary, "
        "rarest array<long>",
        # Collisions are safe: an overcount only keeps a shingle that could have been dropped.
        fingerprint_bytes=4,
        block_bytes=block_bytes,
    )
    sets = materialize(
        shingled.withColumn("row_id", F.monotonically_increasing_id()), "shingles"
    )
    nodes = materialize(_collapse_identical_sets(sets), "nodes")

    bundled = bundle_sets(nodes.selectExpr("node", "size", "rarest AS tokens"))
    boundary = choose_heavy_light_boundary(bundled) if boundary is None else boundary
    candidates = find_candidate_bundle_pairs(bundled, boundary, threshold)
    tile_plan = materialize(
        _plan_tiles(materialize(candidates, "candidates"), tile_sets), "visits"
    )
    node_shingles = sets.filter("digest IS NOT NULL").selectExpr(
        "row_id AS node", "size", "shared"
    )
    weighted = bundled.join(nodes.select("node", "members"), "node")
    tiles = _assign_tiles(weighted, tile_plan, tile_sets).join(node_shingles, "node")

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, min_similarity)

    links = tiles.groupBy("tile").applyInArrow(
        verify, "node long, leader long, links long"
    )
    groups = materialize(
        _find_connected_components(nodes, materialize(links, "links"), min_similarity),
        "groups",
    )
    # Give rows that cannot link a unique join key to avoid skew.
    keyed_rows = sets.selectExpr(
        "row_id",
        "doc_id",
        "text_hash",
        "size",
        "coalesce(digest, unhex(hex(row_id))) AS digest",
    )
    return lookup(keyed_rows, groups, "digest", spread_by="row_id", how="left")


def _is_similar(overlap, size_sum, least: Fraction):
    """Check Jaccard similarity >= ``least`` with integer arithmetic, on arrays or columns."""
    return overlap * least.denominator >= (size_sum - overlap) * least.numerator


class _BlockShingles:
    """Shingle sets for a block of texts, stored as (text index, index into ``keys``) pairs."""

    def __init__(
        self, documents: pa.Table, texts: pa.Array, shingle_words: int, least: Fraction
    ):
        self._documents, self._least = documents, least
        words = TokenizedTexts(pc.ascii_lower(texts))
        hashes = words.hashes()[words.codes]
        words_left = words.bounds[words.text_no + 1] - np.arange(len(hashes))
        shingles = hashes
        for offset in range(1, shingle_words):
            extended = extend_hashes(shingles, np.roll(hashes, -offset))
            shingles = np.where(words_left > offset, extended, shingles)
        is_complete = (
            words_left >= np.minimum(words.counts, shingle_words)[words.text_no]
        )

        self.keys, key_idx = np.unique(shingles[is_complete], return_inverse=True)
        pairs = np.sort(words.text_no[is_complete] * len(self.keys) + key_idx)
        self._text_no, self._key_no = np.divmod(
            pairs[run_starts(pairs)], len(self.keys)
        )
        self.counts = np.bincount(self._key_no, minlength=len(self.keys))

    def result(self, totals: np.ndarray) -> pa.Table:
        """Return each text's set size and, if it can link, its shared shingles, rarest first."""
        is_shared = totals[self._key_no] > 1
        sizes = np.bincount(self._text_no, minlength=len(self._documents))
        n_shared = np.bincount(self._text_no[is_shared], minlength=len(self._documents))
        min_overlap = -(-sizes * self._least.numerator // self._least.denominator)
        is_candidate = (n_shared >= min_overlap) & (sizes > 0)

        key_idx = self._key_no[is_shared]
        offsets = lengths_to_offsets(n_shared)
        digests, shared, rarest = ([None] * len(sizes) for _ in range(3))
        for i in np.flatnonzero(is_candidate):
            doc_key_idx = key_idx[offsets[i] : offsets[i + 1]]
            ordered = self.keys[
                doc_key_idx[np.argsort(totals[doc_key_idx], kind="stable")]
            ].view(np.int64)
            shared[i] = ordered.tobytes()
            digests[i] = xxhash.xxh3_128_digest(shared[i], seed=int(sizes[i]))
            rarest[i] = ordered[: len(ordered) - min_overlap[i] + 2]
        return pa.table(
            {
                "doc_id": self._documents["doc_id"],
                "text_hash": self._documents["text_hash"],
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "n_shared": n_shared,
                "shared": pa.array(shared, pa.binary()),
                "rarest": pa.array(rarest, pa.list_(pa.int64())),
            }
        )


def _collapse_identical_sets(sets: DataFrame) -> DataFrame:
    return (
        sets.filter("digest IS NOT NULL")
        .groupBy("digest", "size", "n_shared", "rarest")
        .agg(
            F.min("row_id").alias("node"),
            F.min("doc_id").alias("least_id"),
            F.count("*").alias("members"),
        )
    )


def _tile_load(n_sets_col: str, max_size_col: str, tile_sets: int) -> Column:
    """Return a bundle's size as a multiple of the capacity of one tile side."""
    return F.col(n_sets_col) * F.greatest(
        F.lit(1 / tile_sets), F.col(max_size_col) / TILE_SHINGLES
    )


def _plan_tiles(candidates: DataFrame, tile_sets: int) -> DataFrame:
    """Return each ``guest``/``host`` bundle pair with the number of splits on each side.

    The host is split into ``parts``, and all its guests together into ``blocks``. Pooling the
    guests avoids shuffling a large bundle once for every small bundle it is paired with.
    """
    loads = candidates.select(
        F.col("guest.bundle").alias("guest"),
        F.col("host.bundle").alias("host"),
        # Integer sums are order-independent, which keeps task retries deterministic.
        F.ceil(
            tile_sets * _tile_load("guest.n_sets", "guest.greatest_size", tile_sets)
        ).alias("load"),
        F.ceil(_tile_load("guest.n_sets", "guest.greatest_size", tile_sets)).alias(
            "guest_parts"
        ),
        F.ceil(_tile_load("host.n_sets", "host.greatest_size", tile_sets)).alias(
            "parts"
        ),
    )
    aggregates = {
        "total_load": (F.sum, "load"),
        "hosts_itself": (F.max, "guest = host"),
    }
    pooled = with_group_aggregates(loads, "host", "guest", **aggregates)
    return pooled.withColumn("blocks", F.ceil(F.col("total_load") / tile_sets))


def _assign_tiles(
    bundled: DataFrame, tile_plan: DataFrame, tile_sets: int
) -> DataFrame:
    """Return one row per node and ``tile``.

    A tile pairs one part of a host (``on_left``) with one block of its guests (``on_right``).
    """
    n_parts = F.ceil(_tile_load("n_sets", "greatest_size", tile_sets))
    nodes = bundled.withColumn("own_part", F.pmod(F.xxhash64("node"), n_parts))
    plan_cols = ["host", "parts", "blocks", "hosts_itself"]
    host_roles = tile_plan.selectExpr(
        "host AS bundle", "parts AS own_parts", "true AS on_left", *plan_cols
    )
    guest_roles = tile_plan.selectExpr("guest", "guest_parts", "false", *plan_cols)
    roles = host_roles.distinct().union(guest_roles)
    roles = roles.withColumn("own_part", F.expr("explode(sequence(0, own_parts - 1))"))
    return (
        nodes.join(roles.hint("merge"), ["bundle", "own_part"])
        .withColumn("own_block", F.expr("pmod(xxhash64(node, host), blocks)"))
        .withColumn(
            "other", F.expr("explode(sequence(0, if(on_left, blocks, parts) - 1))")
        )
        # In the tile for a node's own part and own block, a single row covers both sides.
        .filter("on_left OR bundle <> host OR other <> own_part")
        .selectExpr(
            "node",
            "members",
            "if(on_left, array(host, own_part, other), array(host, other, own_block)) AS tile",
            "on_left",
            "NOT on_left OR hosts_itself AND other = own_block AS on_right",
            "bundle = host AS at_home",
        )
    )


def _verify_tile(tile: pa.Table, least: Fraction) -> pa.Table:
    nodes, sizes, members = (
        tile[name].to_numpy() for name in ("node", "size", "members")
    )
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("on_left", "on_right")
    )
    sets = [np.frombuffer(shared, np.int64) for shared in tile["shared"].to_pylist()]
    is_match = _is_similar(
        _compute_intersection_sizes(sets, left, right),
        sizes[left, None] + sizes[right],
        least,
    )
    # Pairs within the host bundle appear in both orders, so keep only one.
    is_match &= (nodes[left, None] < nodes[right]) | ~tile["at_home"].to_numpy()[right]

    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[np.ix_(left, right)] = is_match
    adjacency |= adjacency.T
    link_counts = adjacency @ members
    result = pa.table(
        {
            "node": nodes,
            "leader": _min_reachable_nodes(adjacency, nodes),
            "links": link_counts,
        }
    )
    return result.filter(link_counts > 0)


def _compute_intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying indicator matrices in column strips."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_idx = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    offsets = np.append(run_starts(shingles[order]), len(shingles))
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(offsets) - 1, _STRIP_WIDTH):
        strip = offsets[start : start + _STRIP_WIDTH + 1]
        indicator = np.zeros((len(sets), len(strip) - 1), np.float32)
        indicator[
            set_idx[strip[0] : strip[-1]],
            np.repeat(np.arange(len(strip) - 1), np.diff(strip)),
        ] = 1
        overlaps += (indicator[left] @ indicator[right].T).astype(np.int64)
    return overlaps


def _min_reachable_nodes(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    labels = nodes.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(nodes):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = nodes[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels


def _find_connected_components(
    nodes: DataFrame, links: DataFrame, least: Fraction
) -> DataFrame:
    """Return ``component``, ``component_id`` and ``n_links`` for each linked ``digest``."""
    edges = links.filter("node <> leader").selectExpr("leader AS a", "node AS b")
    members_match = _is_similar(F.col("n_shared"), 2 * F.col("size"), least)
    intra_node_links = F.when(members_match, F.col("members") - 1).otherwise(0)
    linked = (
        nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(edges), "node", "left")
        .select(
            "digest",
            "least_id",
            F.coalesce("component", "node").alias("component"),
            (F.coalesce("links", F.lit(0)) + intra_node_links).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    labelled = with_group_aggregates(
        materialize(linked, "linked"),
        "component",
        "digest",
        component_id=(F.min, "least_id"),
    )
    return labelled.select("digest", "component", "component_id", "n_links")
