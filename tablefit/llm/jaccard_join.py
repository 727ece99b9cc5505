"""An exact Jaccard self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, 2021).

Similar documents are partitioned into small groups, and each group stores the union of its members'
shingles. A query's overlap with that union is an upper bound on its overlap with any member, so most
groups are pruned without comparing their members. Prefix filtering keeps the shingle-by-group matrix
sparse: only a document's rarest shingles are indexed and probed, since two similar sets must share
one of those.

Two optimizations keep large groups of duplicates cheap. Identical sets are deduplicated to one
representative document. When only connected components are needed, sets are first clustered around a
few pivots, and comparisons within a cluster are skipped. Shingles are identified by 64-bit fingerprints.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    min_by,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tablefit.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    segment_ids,
    segment_sums,
)
from tablefit.llm.components import find_connected_components
from tablefit.llm.corpus import filter_documents_by_id
from tablefit.llm.gram_counts import DocumentBlock, BlockedCorpus
from tablefit.llm.scratch import materialize, materialize_with_cleanup
from tablefit.llm.words import hash_ngrams
from tablefit.operators.lookup import Lookup

GROUP_MEMBERS = 32
GROUP_SHINGLES = 32_768
PIVOTS_PER_FAMILY = 4
NO_LIMIT = 2**63 - 1

_SETS = "doc_id long, size long, set_key binary, family long, shingles array<long>"


@dataclass(frozen=True)
class JaccardJoin:
    """A self-join over shingle sets, matching those with a Jaccard similarity of at least `percent`.

    `rows` holds the ``doc_id``, ``size`` and ``set_id`` of every input row. `sets` holds one row per
    distinct set that could have a match, keyed by the smallest ``doc_id`` with that set, which also
    serves as its ``set_id``.
    """

    rows: DataFrame
    sets: DataFrame
    percent: int

    @classmethod
    def of(cls, docs: DataFrame, words: int = 5, percent: int = 80) -> "JaccardJoin":
        """Build the join from each text's distinct ASCII-lowercased shingles of `words` words.

        A shorter text yields a single shingle. A text with no words has no shingles and never matches.
        Duplicate rows match each other, and different texts with the same id are treated as one
        document when computing components.
        """
        if words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity is from 1 to 100 percent"
            )
        corpus = BlockedCorpus.of(docs, lit(True))
        frequencies = corpus.totals(partial(_count_shingles, words))
        rows = corpus.map_with(
            [frequencies], partial(_build_ordered_sets, words, percent), _SETS
        )
        rows = materialize(rows, "shingle-sets")
        by_set_key = rows.filter(col("shingles").isNotNull()).groupBy("set_key")
        sets = materialize(
            by_set_key.agg(min_by(struct("*"), "doc_id").alias("s")).select("s.*"),
            "sets",
        )
        set_ids = Lookup.build(
            sets.select("set_key", col("doc_id").alias("set_id")), ["set_key"]
        )
        return cls(
            set_ids.attach(rows).select("doc_id", "size", "set_id"), sets, percent
        )

    def pairs(self) -> DataFrame:
        """Return each matching pair of distinct sets once, as ids ``a`` < ``b`` and their ``overlap``."""
        sets = self.sets.withColumn("cluster", lit(None).cast("bigint"))
        candidates = self._open_groups(sets.withColumn("below", col("doc_id")), sets)
        matches = candidates.select(
            "query", explode(F.filter("members", self._links)).alias("member")
        )
        a = col("member.doc_id").alias("a")
        b = col("query.doc_id").alias("b")
        return matches.select(
            a, b, _intersection_size(col("member.shingles")).alias("overlap")
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) per row."""
        clusters = Lookup.build(self._clusters_around_pivots(), ["doc_id"])
        sets = clusters.attach(self.sets)
        candidates = self._open_groups(sets.withColumn("below", col("doc_id")), sets)
        # One match is enough to connect to a cluster, so short-circuit at each group's first match.
        cluster_match = when(exists("members", self._links), array("cluster"))
        member_matches = F.filter("members", self._links)["doc_id"]
        neighbors = when(col("cluster").isNull(), member_matches).otherwise(
            cluster_match
        )
        query_node = coalesce("query.cluster", "query.doc_id")
        roots = find_connected_components(
            candidates.select(query_node.alias("a"), explode(neighbors).alias("b"))
        )

        node = coalesce("cluster", "doc_id")
        set_roots = Lookup.build(roots, ["node"]).attach(
            sets.select("doc_id", "cluster"), [node]
        )
        set_roots = set_roots.select(
            "doc_id", coalesce("root", node).alias("root")
        ).distinct()
        set_roots = materialize(set_roots, "rooted-sets")
        min_ids = set_roots.groupBy("root").agg(F.min("doc_id").alias("smallest"))
        component_lookup = Lookup.build(
            Lookup.build(min_ids, ["root"]).attach(set_roots), ["doc_id"]
        )
        return component_lookup.attach(self.rows, [col("set_id")]).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("smallest", "doc_id").alias("component_id"),
        )

    def _clusters_around_pivots(self) -> DataFrame:
        """Assign sets in large families to a matching pivot, if any, whose id becomes their ``cluster``.

        Pivots are members with few shingles unique to them. A set that matches several pivots picks
        one by a global ranking.
        """
        family_sizes = self.sets.groupBy("family").agg(count("*").alias("crowd"))
        large_families = Lookup.build(
            family_sizes.filter(col("crowd") > GROUP_MEMBERS), ["family"]
        )
        sets = large_families.attach(self.sets).filter("crowd IS NOT NULL")
        sets = sets.withColumn("cluster", lit(None).cast("bigint"))
        if large_families.is_empty:
            return sets.select("doc_id", "cluster").limit(0)
        rank = struct(-col("crowd"), col("size") - F.size("shingles"), "doc_id")
        best_pivot = min_by(struct("*"), "rank").alias("pivot")
        bucket = pmod(xxhash64("doc_id"), lit(PIVOTS_PER_FAMILY))
        pivots = (
            sets.withColumn("rank", rank)
            .groupBy("family", bucket)
            .agg(best_pivot)
            .select("pivot.*")
        )
        candidates = self._open_groups(
            materialize(pivots.withColumn("below", lit(NO_LIMIT)), "pivots"), sets
        )
        matched_id = explode(F.filter("members", self._links)["doc_id"]).alias("doc_id")
        matches_by_doc = candidates.select(matched_id, "query.rank").groupBy("doc_id")
        return matches_by_doc.agg(F.min("rank")["doc_id"].alias("cluster"))

    def _open_groups(self, queries: DataFrame, sets: DataFrame) -> DataFrame:
        """Join each ``query`` to the ``cluster`` and ``members`` of the groups that remain after pruning.

        A query only considers ids less than its ``below`` value, and skips its own ``cluster``.
        """
        groups = _build_token_groups(sets)
        postings = self._rarest(groups.select("group", "cluster", inline("members")))
        bound_aggs = [F.min("doc_id").alias("doc_id"), F.min("size").alias("size")]
        bound_aggs.append(F.max("reach").alias("reach"))
        group_index = materialize(
            postings.groupBy("shingle", "cluster", "group").agg(*bound_aggs),
            "token-groups",
        )
        # Probe at cluster level first to avoid producing a row for every group in the query's own cluster.
        cluster_index = group_index.groupBy("shingle", "cluster").agg(*bound_aggs)

        def build_join_condition(alias: str) -> Column:
            return expr(
                f"probe.shingle = {alias}.shingle AND {alias}.doc_id < probe.below"
                f" AND {alias}.size <= probe.reach AND probe.size <= {alias}.reach"
            )

        different_cluster = expr("coalesce(probe.cluster != whole.cluster, true)")
        same_cluster = expr("whole.cluster <=> cell.cluster")
        hits = (
            self._rarest(queries)
            .alias("probe")
            .join(
                cluster_index.alias("whole"),
                build_join_condition("whole") & different_cluster,
            )
            .join(
                group_index.alias("cell"), build_join_condition("cell") & same_cluster
            )
        )
        candidates = hits.select("probe.set_key", "cell.group").distinct()
        query_candidates = candidates.join(
            queries.select("set_key", struct("*").alias("query")), "set_key"
        )
        has_min_overlap = 100 * _intersection_size(col("union")) >= self.percent * col(
            "query.size"
        )
        return query_candidates.join(groups, "group").filter(has_min_overlap)

    def _rarest(self, sets: DataFrame) -> DataFrame:
        """Explode each set's prefix into one row per ``shingle``, for prefix filtering.

        The prefix holds every shingle that could be the rarest one shared with a matching set. Later
        positions allow less overlap, and ``reach`` is the largest set size that can still match.
        """
        n_shared = F.size("shingles").cast("bigint")
        size = col("size")
        prefix_length = (n_shared - ceil(self.percent * size / 100) + 1).cast("int")
        prefix = posexplode(F.slice("shingles", 1, prefix_length)).alias(
            "place", "shingle"
        )
        exploded = (
            sets.withColumn("n_shared", n_shared).select("*", prefix).drop("shingles")
        )
        max_overlap = col("n_shared") - col("place")
        return exploded.withColumn(
            "reach", floor((100 + self.percent) * max_overlap / self.percent) - size
        )

    def _links(self, member: Column) -> Column:
        total_size = col("query.size") + member["size"]
        is_similar = (100 + self.percent) * _intersection_size(
            member["shingles"]
        ) >= self.percent * total_size
        return (member["doc_id"] < col("query.below")) & is_similar


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Compute `JaccardJoin.components` for the documents and clean up the intermediate tables."""

    def compute_components() -> DataFrame:
        return JaccardJoin.of(docs, words, percent).components()

    return materialize_with_cleanup(
        docs.sparkSession, compute_components, "near-duplicates"
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep only the document with the smallest id in each near-duplicate component."""
    return filter_documents_by_id(
        docs, near_duplicates(docs, words, percent).filter("doc_id = component_id")
    )


def _intersection_size(shingles: Column) -> Column:
    return F.size(array_intersect(shingles, "query.shingles")).cast("bigint")


def _build_token_groups(sets: DataFrame) -> DataFrame:
    """Hash the sets of each cluster (or family, if unclustered) into groups and store each group's union."""
    keyed_sets = sets.withColumn("kin", coalesce("cluster", "family"))
    load = F.sum(greatest("size", lit(GROUP_SHINGLES // GROUP_MEMBERS)))
    group_counts = keyed_sets.groupBy("kin").agg(
        ceil(load / GROUP_SHINGLES).alias("n_groups")
    )
    sets_with_counts = Lookup.build(
        group_counts.filter("n_groups > 1"), ["kin"]
    ).attach(keyed_sets)
    group_id = xxhash64("kin", pmod(xxhash64("set_key"), coalesce("n_groups", lit(1))))
    members = collect_list(struct("doc_id", "size", "shingles")).alias("members")
    groups = sets_with_counts.groupBy(group_id.alias("group"), "cluster").agg(members)
    return materialize(
        groups.withColumn("union", array_distinct(flatten("members.shingles"))),
        "groups",
    )


def _extract_shingles(
    block: DocumentBlock, words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct shingles, each document's indices into them, and the set sizes."""
    counts = np.minimum(block.lengths, np.maximum(block.lengths - words + 1, 1))
    end_positions = concat_ranges(np.cumsum(block.lengths) - counts, counts)
    ngrams = hash_ngrams(block.hashes, block.lengths, words)[end_positions]
    distinct, shingle_indices = np.unique(ngrams, return_inverse=True)
    pairs = np.sort(segment_ids(counts) << 32 | shingle_indices)
    pairs = pairs[find_run_offsets(pairs)[:-1]]
    return distinct, pairs & 0xFFFFFFFF, np.bincount(pairs >> 32, minlength=len(counts))


def _count_shingles(words: int, block: DocumentBlock) -> tuple[np.ndarray, np.ndarray]:
    distinct, shingle_indices, _ = _extract_shingles(block, words)
    return distinct, np.bincount(shingle_indices)


def _build_ordered_sets(
    words: int, percent: int, block: DocumentBlock, totals: Sequence[np.ndarray]
) -> pa.Table:
    """Return each document's set size and, if it has enough to match, its shared shingles, rarest first.

    For identical sets within a block, only the one with the smallest id includes its shingles. The
    ``family`` combines two min-hashes; it groups similar sets together and does not affect the result.
    """
    distinct, indices, sizes = _extract_shingles(block, words)
    shingles = distinct.view(np.int64)[indices]
    frequencies = totals[0][indices]
    offsets = lengths_to_offsets(sizes)
    candidates = np.flatnonzero(
        (100 * segment_sums(frequencies > 1, sizes) >= percent * sizes) & (sizes > 0)
    )
    set_keys, families, ordered_shingles = ([None] * len(sizes) for _ in range(3))
    seen_keys = set()
    for i in candidates[np.argsort(block.doc_ids[candidates])]:
        doc_shingles = shingles[offsets[i] : offsets[i + 1]]
        doc_freqs = frequencies[offsets[i] : offsets[i + 1]]
        set_keys[i] = xxhash.xxh3_128_digest(doc_shingles)
        if set_keys[i] not in seen_keys:
            seen_keys.add(set_keys[i])
            shared = doc_shingles[doc_freqs > 1]
            families[i] = shared[0] ^ shared[-1] >> 1
            ordered_shingles[i] = shared[
                np.argsort(doc_freqs[doc_freqs > 1], kind="stable")
            ]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "size": sizes,
            "set_key": pa.array(set_keys, pa.binary()),
            "family": pa.array(families, pa.int64()),
            "shingles": pa.array(ordered_shingles, pa.list_(pa.int64())),
        }
    )
