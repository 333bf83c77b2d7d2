"""Exact Jaccard similarity self-join on word shingles, using prefix trees.

1. A fingerprint exchange counts all shingles in the corpus to define a global order, rarest first.
2. Prefix filtering: similar sets must share one of their first few shingles. Most documents have only unique
   shingles in this prefix and are pruned without a shuffle. Identical sets are deduplicated.
3. The most typical set containing each prefix shingle becomes its leader, and each set joins the groups of all its
   leaders. Similar sets therefore share a group, and near-duplicates of any length are replicated to few groups.
4. Groups are split into tiles of bounded size, and each tile is joined using a ``PrefixTree``.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm import fingerprints
from tillhouse.llm.arrays import list_array, lengths_to_offsets
from tillhouse.llm.blocks import map_blocks
from tillhouse.llm.corpus import (
    document_key,
    doc_id_from_key,
    packed,
    text_as_bytes,
    total_text_bytes,
    with_struct_fields,
)
from tillhouse.llm.prefix_tree import PrefixTree, Sets
from tillhouse.llm.shingles import HASH_BITS, shingle_sets
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize, reliable_checkpoint

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Approximate number of shingles per tile side. Each set counts as at least MIN_WEIGHT shingles.
TILE_SHINGLES = 1 << 19
MIN_WEIGHT = 512
FREQUENCY_BITS = 63 - HASH_BITS
BYTES_PER_WORD = 6
MAX_BROADCAST_KEYS = 500_000
ORDERED_SET_SCHEMA = "n_shingles long, is_ordered boolean, digest binary, prefix array<long>, shingles array<long>"


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Documents with identical sets form an equivalence class, represented by its smallest ``doc_id``. Shingles are
    compared by 58-bit hashes; see ``shingle_sets`` for how they are built.

    Null, empty and blank texts have no shingles and are never linked. The threshold is inclusive. Duplicate rows
    are all returned, with the same result. Null ids sort last, and rows that share an id are still linked by text
    only. Other columns are ignored, and empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
        tile_shingles: int = TILE_SHINGLES,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._tile_shingles = tile_shingles
        texts = docs.select("doc_id", "text")
        expected_shingles = total_text_bytes(docs) // BYTES_PER_WORD
        self._sets = _build_ordered_sets(
            texts, shingle_words, self._threshold, expected_shingles
        )
        if not self._sets.filter(~col("is_ordered")).isEmpty():
            # Partitioning changed between the two exchange passes, which can happen when executors are added or lost.
            self._sets = _build_ordered_sets(
                reliable_checkpoint(texts),
                shingle_words,
                self._threshold,
                expected_shingles,
            )
        self._classes = self._distinct_sets()
        self._members = self._group_members()

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``class_id`` per row."""
        id_cols = [
            doc_id_from_key(col(key)).alias(name)
            for key, name in (("root", "component_id"), ("node", "class_id"))
        ]
        return self.keyed_components().select("doc_id", "n_shingles", *id_cols)

    def keyed_components(self) -> DataFrame:
        """Like ``components``, but return the ``document_key`` of each row, its class and its component."""
        rows = self._sets.select("doc_id", "n_shingles", "key", "digest")
        classes = lookup(
            self._classes.select("digest", "node"),
            connected_components(self._spanning_links()),
            "node",
        )
        candidates = lookup(rows.filter(col("digest").isNotNull()), classes, "digest")
        singletons = rows.filter(col("digest").isNull()).withColumn("node", col("key"))
        all_rows = candidates.unionByName(singletons, allowMissingColumns=True)
        return all_rows.select(
            "doc_id",
            "n_shingles",
            "key",
            "node",
            coalesce("root", "node").alias("root"),
        )

    def links(self) -> DataFrame:
        """Return each linked pair of classes once, as ``class_id``, ``other_class_id`` and ``jaccard``.

        Large groups of near-duplicates produce very many pairs. ``components`` does not need to enumerate them.
        """
        tiles = self._own_tiles().unionByName(
            self._cross_tiles(self._members.filter(col("n_parts") > 1))
        )
        links = self._join_tiles(
            tiles, _list_similar_pairs, "node binary, other binary, jaccard double"
        ).distinct()
        return links.select(
            doc_id_from_key(col("node")).alias("class_id"),
            doc_id_from_key(col("other")).alias("other_class_id"),
            "jaccard",
        )

    def link_counts(self) -> DataFrame:
        """Return ``components`` with ``n_links``, the number of other rows linked to each row.

        Classes are identified by ``doc_id``, so ids must be non-null and distinct for different texts.
        """
        rows = materialize(self.components())
        class_sizes = (
            rows.filter(col("n_shingles") > 0)
            .groupBy(col("class_id").alias("other_class_id"))
            .count()
        )
        endpoints = array(
            array("class_id", "other_class_id"), array("other_class_id", "class_id")
        )
        symmetric_links = (
            self.links()
            .select(explode(endpoints).alias("ends"))
            .select(col("ends")[0], col("ends")[1])
        )
        adjacency = class_sizes.select(
            col("other_class_id").alias("class_id"), "other_class_id"
        ).union(symmetric_links)
        totals = (
            lookup(adjacency, class_sizes, "other_class_id")
            .groupBy("class_id")
            .agg((F.sum("count") - 1).alias("n_links"))
        )
        return lookup(rows, totals, "class_id").fillna({"n_links": 0})

    def _distinct_sets(self) -> DataFrame:
        """Return one row per candidate class. ``carrier`` is the ``row_no`` of a stored set holding its shingles."""
        carrier_set = when(
            F.size("prefix") > 0,
            struct(col("row_no").alias("carrier"), "n_shingles", "prefix"),
        )
        classes = self._sets.filter(col("digest").isNotNull()).groupBy("digest")
        return classes.agg(
            F.min("key").alias("node"), F.min(carrier_set).alias("set")
        ).select("digest", "node", "set.*")

    def _group_members(self) -> DataFrame:
        """Return one row per group (``leader``) and member class, with its bucket (``part`` of ``n_parts``)."""
        # The set whose rarest shingles are most frequent has the least unique content, so it is closest to the rest.
        log_count_sum = aggregate(
            "prefix",
            lit(0.0),
            lambda acc, shingle: acc + shiftright(shingle, HASH_BITS),
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        size = col("n_shingles")
        min_overlap = call_function(
            "div", size * numerator + denominator - 1, lit(denominator)
        )
        postings = self._classes.withColumns(
            {
                "typicality": log_count_sum / size,
                "n_shared": F.size("prefix") + min_overlap - 1,
            }
        ).select(
            "carrier",
            "typicality",
            "node",
            "n_shingles",
            "n_shared",
            explode("prefix").alias("shingle"),
        )
        leaders = (
            postings.groupBy("shingle")
            .agg(
                F.max(struct("typicality", "carrier"))["carrier"].alias("leader"),
                count("*").alias("n_sets"),
            )
            .filter(col("n_sets") > 1)
        )
        members = lookup(postings, leaders, "shingle", how="inner").drop(
            "typicality", "shingle", "n_sets"
        )
        members = materialize(members.distinct())
        # Apply the prefix tree's root-level pruning bound early, to avoid shuffling sets that cannot match.
        min_union = size + greatest(col("smallest") - col("n_shared"), lit(0))
        is_candidate = (
            col("n_shared") * denominator >= min_union * numerator
        ) | _is_representative()
        min_sizes = members.groupBy("leader").agg(F.min(size).alias("smallest"))
        members = materialize(
            lookup(members, min_sizes, "leader")
            .filter(is_candidate)
            .drop("n_shared", "smallest")
        )
        return lookup(members, self._n_parts(members, "n_parts"), "leader").withColumn(
            "part", _hash_bucket("n_parts")
        )

    def _n_parts(self, members: DataFrame, output_col: str) -> DataFrame:
        weight = F.sum(greatest("n_shingles", lit(MIN_WEIGHT)))
        return members.groupBy("leader").agg(
            ceil(weight / self._tile_shingles).alias(output_col)
        )

    def _own_tiles(self) -> DataFrame:
        """Build a self-join tile for each bucket of a group. The leader is replicated to every bucket."""
        buckets = when(_is_representative(), _all_buckets("n_parts")).otherwise(
            array("part")
        )
        return _assign_tiles(
            self._members, explode(buckets), lit(-1), is_stored=True, is_probe=True
        )

    def _cross_tiles(self, probes: DataFrame) -> DataFrame:
        """Build tiles that join each member in ``probes`` against every bucket of its group."""
        n_probe_parts = self._n_parts(probes, "n_probe_parts")
        stored = lookup(self._members, n_probe_parts, "leader", how="inner")
        stored = _assign_tiles(
            stored, col("part"), explode(_all_buckets("n_probe_parts")), is_stored=True
        )
        probes = lookup(probes, n_probe_parts, "leader")
        return stored.union(
            _assign_tiles(
                probes,
                explode(_all_buckets("n_parts")),
                _hash_bucket("n_probe_parts"),
                is_probe=True,
            )
        )

    def _join_tiles(
        self,
        tiles: DataFrame,
        join_fn: Callable[[pa.Table, Fraction], pa.Table],
        schema: str,
    ) -> DataFrame:
        threshold = self._threshold
        sets = self._sets.filter(F.size("shingles") > 0)
        sets = sets.select(col("row_no").alias("carrier"), "n_shingles", "shingles")
        by_tile = tiles.join(sets, "carrier").groupBy("leader", "part", "probe_part")
        return by_tile.applyInArrow(
            lambda tile: join_fn(tile.sort_by("node"), threshold), schema
        )

    def _spanning_links(self) -> DataFrame:
        """Return enough links to preserve the connected components.

        Sets connected to the leader within their own bucket are already connected to each other. Only the rest are
        joined against other buckets, so the cost of a huge group of near-duplicates is linear rather than quadratic.
        """
        schema = "leader long, node binary, root binary, reaches_leader boolean"
        edges = materialize(
            self._join_tiles(self._own_tiles(), _build_spanning_edges, schema)
        )
        unconnected = self._members.filter(col("n_parts") > 1).join(
            edges.filter(~col("reaches_leader")), ["leader", "node"], "left_semi"
        )
        unconnected = materialize(unconnected)
        if not unconnected.isEmpty():
            edges = edges.union(
                self._join_tiles(
                    self._cross_tiles(unconnected), _build_spanning_edges, schema
                )
            )
        return edges.select("node", "root")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id in each ``JaccardJoin`` component, with all columns unchanged.

    Rows without words belong to no component and are all kept. Any other retained row is deduplicated to one copy.
    """
    components = (
        JaccardJoin(docs, **options).keyed_components().filter(col("n_shingles") > 0)
    )
    duplicate_keys = materialize(
        components.groupBy("key", (col("key") == col("root")).alias("stays"))
        .count()
        .filter(~col("stays") | (col("count") > 1))
    )
    n_duplicate_keys, n_repeated_roots = duplicate_keys.agg(
        count("*"), count_if("stays")
    ).first()
    if n_duplicate_keys <= MAX_BROADCAST_KEYS:
        duplicate_keys = broadcast(duplicate_keys)
    rows = docs.select(document_key().alias("key"), packed(docs).alias("original"))
    deduped = rows.join(duplicate_keys, "key", "left_anti")
    if n_repeated_roots:
        deduped = deduped.union(
            rows.join(
                duplicate_keys.filter("stays"), "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduped.select("original.*")


def _build_ordered_sets(
    texts: DataFrame, shingle_words: int, threshold: Fraction, expected_shingles: int
) -> DataFrame:
    def hash_shingles(block: pa.Array) -> np.ndarray:
        return shingle_sets(block, shingle_words)[0]

    with fingerprints.exchange(
        texts.select(text_as_bytes()), hash_shingles, expected_shingles, FREQUENCY_BITS
    ) as replies:

        def sort_shingles(block: pa.Array) -> dict:
            hashes, offsets = shingle_sets(block, shingle_words)
            return _sort_block_shingles(
                hashes, offsets, replies.commonness(hashes), threshold
            )

        sets = with_struct_fields(
            texts.withColumn("key", document_key()),
            map_blocks(text_as_bytes(), sort_shingles, ORDERED_SET_SCHEMA),
        )
        return materialize(
            sets.drop("text").withColumn("row_no", monotonically_increasing_id())
        )


def _sort_block_shingles(
    hashes: np.ndarray,
    offsets: np.ndarray,
    log_counts: np.ndarray | None,
    threshold: Fraction,
) -> dict:
    """Sort shingles into the global order by packing each log count above its hash, and drop unique shingles.

    Sets whose prefix has only unique shingles get no digest. Among identical sets, only the first keeps its shingles.
    """
    sizes = np.diff(offsets)
    is_ordered = log_counts is not None
    n_shared = (
        np.diff(lengths_to_offsets(log_counts > 0)[offsets])
        if is_ordered
        else np.zeros_like(sizes)
    )
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_sizes = n_shared - min_overlap + 1
    digests = [None] * len(sizes)
    sets = [np.zeros(0, np.int64)] * len(sizes)
    seen = set()
    for row in np.flatnonzero((prefix_sizes > 0) & (sizes > 0)):
        span = slice(offsets[row], offsets[row + 1])
        digests[row] = xxhash.xxh3_128_digest(hashes[span])
        if digests[row] not in seen:
            seen.add(digests[row])
            sort_keys = log_counts[span].astype(np.int64) << HASH_BITS | (
                hashes[span] >> 64 - HASH_BITS
            ).view(np.int64)
            sets[row] = np.sort(sort_keys)[-n_shared[row] :]
    prefixes = [shingles[:size] for shingles, size in zip(sets, prefix_sizes)]
    return {
        "n_shingles": sizes,
        "is_ordered": np.full(len(sizes), is_ordered),
        "digest": digests,
        "prefix": list_array(
            np.concatenate(prefixes), lengths_to_offsets(list(map(len, prefixes)))
        ),
        "shingles": list_array(
            np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))
        ),
    }


def _is_representative() -> Column:
    return col("carrier") == col("leader")


def _hash_bucket(n_buckets_col: str) -> Column:
    return pmod(xxhash64("carrier"), col(n_buckets_col))


def _all_buckets(n_buckets_col: str) -> Column:
    return sequence(lit(0), col(n_buckets_col) - 1)


def _assign_tiles(
    members: DataFrame,
    part: Column,
    probe_part: Column,
    is_stored: bool = False,
    is_probe: bool = False,
) -> DataFrame:
    tiles = members.select(
        "leader", "carrier", "node", part.alias("part"), probe_part.alias("probe_part")
    )
    return tiles.withColumns({"is_stored": lit(is_stored), "is_probe": lit(is_probe)})


def _find_tile_matches(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each stored row in a tile with its matching probe rows and their Jaccard similarities."""
    shingles = tile["shingles"].combine_chunks()
    sizes = tile["n_shingles"].to_numpy()
    elements = np.split(
        shingles.flatten().to_numpy(),
        lengths_to_offsets(shingles.value_lengths().to_numpy())[1:-1],
    )
    stored, probes = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_stored", "is_probe")
    )
    if len(stored) and len(probes):
        stored_sets, probe_sets = (
            Sets([elements[row] for row in rows], sizes[rows])
            for rows in (stored, probes)
        )
        for stored_idx, probe_indices, overlaps in PrefixTree(stored_sets).join(
            probe_sets, threshold
        ):
            row, matches = stored[stored_idx], probes[probe_indices]
            yield row, matches, overlaps / (sizes[row] + sizes[matches] - overlaps)


def _list_similar_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    pairs += [
        (np.full(len(matches), row), matches, jaccard)
        for row, matches, jaccard in _find_tile_matches(tile, threshold)
    ]
    rows, matches, jaccard = map(np.concatenate, zip(*pairs))
    carriers = tile["carrier"].to_numpy()
    is_canonical = (rows < matches) & (carriers[rows] != carriers[matches])
    nodes = tile["node"]
    return pa.table(
        {
            "node": nodes.take(rows[is_canonical]),
            "other": nodes.take(matches[is_canonical]),
            "jaccard": jaccard[is_canonical],
        }
    )


def _build_spanning_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Link each row to the first row of its connected component within the tile, instead of listing all pairs."""
    roots = np.arange(len(tile))
    for row, matches, _ in _find_tile_matches(tile, threshold):
        roots_to_merge = np.append(roots[matches], roots[row])
        if roots_to_merge.min() < roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    leader_roots = roots[tile["carrier"].to_numpy() == tile["leader"].to_numpy()]
    edges = tile.select(["leader", "node"]).append_column(
        "root", tile["node"].take(roots)
    )
    return edges.append_column("reaches_leader", pa.array(np.isin(roots, leader_roots)))
