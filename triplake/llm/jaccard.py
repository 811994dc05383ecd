"""Exact Jaccard similarity join on documents' word n-gram sets, using vertical partitioning.

N-grams are globally ordered by their 63-bit hashes, and evenly spaced pivots split the hash range into fragments. The
part of a set that falls in one fragment is a segment. Partial overlaps are counted per fragment and summed per pair,
so no task needs two complete sets (Rong et al., "Fast and scalable distributed set similarity joins for big
data analytics", 2017).

Overlaps are computed only for candidate pairs that pass these filters, none of which causes false negatives:

* Deduplication: documents with identical sets share one representative.
* Unique n-gram filter: a document with too many n-grams found in no other document cannot have a match. Checking the
  low end of the hash range is enough to prune most of these.
* Prefix and positional filters: matching sets share an n-gram in their prefixes (their rarest n-grams) and have enough
  n-grams remaining after it.
* Bitmap filter: matching sets' parity bitmaps differ in no more bits than the sets may differ in n-grams.

Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``n`` words yields a single
n-gram of all its words. A text that is null or has no words yields none and matches nothing. Long texts are not
truncated. Rows with a null id are dropped, rows are deduplicated by id, other columns are ignored, and empty input
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.batches import (
    offsets_from_counts,
    lists_from_offsets,
    map_batches,
    map_texts,
    concat_ranges,
    iter_row_blocks,
)
from triplake.llm.documents import (
    broadcast_or_salted_join,
    document_texts,
    materialize_and_free_shuffle,
)
from triplake.llm.words import WordSpans
from triplake.operators.graph import connected_components
from triplake.workspace import materialize, scratch_folder, get_parallelism

_MAX_GRAM_HASH = (1 << 63) - 1
_SCREEN_MARGIN = Fraction(3, 20)
_BITMAP_WORDS = 8
_TILE_SIDE = 2048
_SETS_PER_SLICE = 512


def similarity_classes(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, fragments: int = 8
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with a Jaccard similarity of at least ``threshold``.

    Returns one row per document with its ``doc_id``, its set size ``n_shingles``, and ``component_id``, the smallest id
    in its component. Documents that share a prefix n-gram are first compared with one hub document, and then only with
    documents in other components. This keeps the cost of a large near-duplicate cluster linear rather than quadratic.
    """
    with scratch_folder(docs.sparkSession) as folder:
        join = _FragmentJoin(document_texts(docs), n, threshold, fragments, folder)
        hub_links = join.links(join.hub_pairs())
        components = _find_components(hub_links, folder)
        cross_links = join.links(join.pairs_across(components))
        if not cross_links.isEmpty():
            components = _find_components(
                components.union(cross_links.select("left_id", "right_id")), folder
            )
        min_ids = materialize(
            components.groupBy("component").agg(F.min("set_id").alias("smallest")),
            folder,
        )
        labelled = broadcast_or_salted_join(
            join.members,
            broadcast_or_salted_join(components, min_ids, "component"),
            "set_id",
            how="left",
        )
        return materialize(
            labelled.select(
                "doc_id",
                "n_shingles",
                F.coalesce("smallest", "set_id").alias("component_id"),
            )
        )


def find_similar_pairs(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, fragments: int = 8
) -> tuple[DataFrame, DataFrame]:
    """Return ``(links, members)``: all similar pairs of distinct sets, and the document-to-set mapping.

    ``links`` has ``left_id`` < ``right_id``, ``overlap`` and ``similarity``. ``members`` has ``doc_id``,
    ``n_shingles`` and the ``set_id`` that links refer to: the smallest id among the documents with that set.
    """
    with scratch_folder(docs.sparkSession) as folder:
        join = _FragmentJoin(document_texts(docs), n, threshold, fragments, folder)
        empty_components = (
            docs.sparkSession.range(0).select("id", "id").toDF("set_id", "component")
        )
        return materialize(
            join.links(join.pairs_across(empty_components))
        ), materialize(join.members)


class _FragmentJoin:
    """Holds a similarity join's materialized tables and runs candidate generation and verification on them."""

    def __init__(
        self, texts: DataFrame, n: int, threshold: float, fragments: int, folder: str
    ):
        if n < 1 or fragments < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "n and fragments must be positive, and the threshold above 0 and at most 1"
            )
        self._n = n
        self._fragments = fragments
        self._folder = folder
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.members = self._members(texts)
        self._sets = self._shared_grams(
            broadcast_or_salted_join(texts, self._suspects(texts), "doc_id", how="semi")
        )

    def hub_pairs(self) -> DataFrame:
        """Pair the sets that share a prefix n-gram with a hub: the set where its relative position is earliest."""
        postings = self._postings(self._sets).drop("bitmap")
        hub = F.min(
            F.struct(-F.col("rest") / F.col("size"), "set_id", "size", "rest")
        ).alias("other")
        hubs = materialize(postings.groupBy("gram").agg(hub), self._folder)
        pairs = broadcast_or_salted_join(postings, hubs, "gram").filter(
            F.col("set_id") != F.col("other.set_id")
        )
        return pairs.filter(self._has_room()).select("set_id", "other.set_id")

    def pairs_across(self, components: DataFrame) -> DataFrame:
        """Return all candidate pairs of sets in different ``components`` that pass the filters.

        For each prefix n-gram, only sets outside the largest component probe for matches. Long posting lists are split
        into tiles of bounded size so the work can be spread across tasks.
        """
        sets = broadcast_or_salted_join(self._sets, components, "set_id", how="left")
        postings = self._postings(
            sets.withColumn("component", F.coalesce("component", "set_id"))
        )
        postings = broadcast_or_salted_join(
            postings,
            materialize(_find_cross_component_grams(postings), self._folder),
            "gram",
        )
        postings = postings.filter(
            self._reaches(F.col("rest"), F.col("size") + F.col("least_size"))
        )
        postings = materialize(postings, self._folder)
        outside_largest = F.col("component") != F.col("largest")
        probes = _replicate_to_tiles(
            postings.filter(outside_largest), "row", "n_rows", "column", "n_columns"
        )
        targets = _replicate_to_tiles(
            postings, "column", "n_columns", "row", "n_rows"
        ).select(
            "gram",
            "row",
            "column",
            F.struct("set_id", "size", "rest", "component", "bitmap").alias("other"),
        )
        is_canonical = (F.col("other.component") == F.col("largest")) | (
            F.col("other.component") > F.col("component")
        )
        join_keys = ["gram", "row", "column"]
        n_partitions = get_parallelism(postings.sparkSession)
        pairs = probes.repartition(n_partitions, *join_keys).join(
            targets.repartition(n_partitions, *join_keys).hint("merge"), join_keys
        )
        return pairs.filter(
            is_canonical & self._has_room() & self._bitmaps_agree()
        ).select("set_id", "other.set_id")

    def links(self, pairs: DataFrame) -> DataFrame:
        """Sum each candidate pair's per-fragment overlaps and return the pairs that meet the threshold."""
        pairs = pairs.toDF("a", "b").select(
            F.least("a", "b").alias("left_id"), F.greatest("a", "b").alias("right_id")
        )
        pairs = materialize(pairs.distinct(), self._folder)
        candidate_ids = pairs.select(
            F.explode(F.array("left_id", "right_id")).alias("set_id")
        ).distinct()
        segments = materialize(
            self._segments(
                broadcast_or_salted_join(
                    self._sets, candidate_ids, "set_id", how="semi"
                )
            ),
            self._folder,
        )
        pair_fragments = pairs.withColumn(
            "fragment", F.explode(F.sequence(F.lit(0), F.lit(self._fragments - 1)))
        )
        for side in ("left", "right"):
            side_segments = segments.toDF(
                f"{side}_id", f"{side}_size", "fragment", f"{side}_grams"
            )
            pair_fragments = broadcast_or_salted_join(
                pair_fragments, side_segments, f"{side}_id", "fragment"
            )
        overlap, total = F.col("overlap"), F.col("total")
        links = (
            pair_fragments.groupBy(
                "left_id",
                "right_id",
                (F.col("left_size") + F.col("right_size")).alias("total"),
            )
            .agg(
                F.sum(F.size(F.array_intersect("left_grams", "right_grams"))).alias(
                    "overlap"
                )
            )
            .filter(self._reaches(overlap, total))
            .select(
                "left_id",
                "right_id",
                "overlap",
                (overlap / (total - overlap)).alias("similarity"),
            )
        )
        return materialize_and_free_shuffle(links, self._folder)

    def _reaches(self, overlap: Column, total: Column) -> Column:
        """Check in integer arithmetic whether ``overlap`` meets the threshold for sets whose sizes sum to ``total``."""
        return (
            overlap * self._threshold.denominator
            >= (total - overlap) * self._threshold.numerator
        )

    def _may_link(self, n_shared: Column, size: Column) -> Column:
        """Check whether a set meets the threshold in the best case: against a set of only its shared n-grams."""
        return self._reaches(n_shared, size + n_shared)

    def _has_room(self) -> Column:
        return self._reaches(
            F.least("rest", "other.rest"), F.col("size") + F.col("other.size")
        )

    def _bitmaps_agree(self) -> Column:
        xor_words = (
            F.col("bitmap")[i].bitwiseXOR(F.col("other.bitmap")[i])
            for i in range(_BITMAP_WORDS)
        )
        total = F.col("size") + F.col("other.size")
        return self._reaches(
            F.shiftright(total - sum(map(F.bit_count, xor_words)), 1), total
        )

    def _members(self, texts: DataFrame) -> DataFrame:
        n = self._n

        def compute_digests(batch: pa.RecordBatch) -> Sequence:
            grams, offsets = hash_ngram_sets(batch["text"], n)
            digests = [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in np.split(grams, offsets[1:-1])
            ]
            return batch["doc_id"], np.diff(offsets), digests

        sets = materialize(
            map_texts(
                texts,
                compute_digests,
                "doc_id bigint, n_shingles bigint, digest binary",
            ),
            self._folder,
        )
        duplicates = sets.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
        duplicates = materialize(duplicates.filter(F.col("copies") > 1), self._folder)
        members = broadcast_or_salted_join(sets, duplicates, "digest", how="left")
        members = members.select(
            "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("set_id")
        )
        return materialize(members, self._folder)

    def _suspects(self, texts: DataFrame) -> DataFrame:
        """Return the ids of representatives that pass the unique n-gram filter on the low end of the hash range."""
        n = self._n
        pivot = int(min(1, 1 - self._threshold + _SCREEN_MARGIN) * _MAX_GRAM_HASH)

        def select_low_hashes(batch: pa.RecordBatch) -> Sequence:
            grams, offsets = hash_ngram_sets(batch["text"], n)
            in_range = grams <= pivot
            return (
                np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))[in_range],
                grams[in_range],
            )

        unique_counts = (
            map_texts(texts, select_low_hashes, "doc_id bigint, gram bigint")
            .groupBy("gram")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
            .filter(F.col("holders") == 1)
            .groupBy("doc_id")
            .agg(F.count("*").alias("n_private"))
        )
        size = F.col("n_shingles")
        sets = self.members.filter(
            (F.col("doc_id") == F.col("set_id")) & (size > 0)
        ).join(unique_counts, "doc_id", "left")
        return materialize_and_free_shuffle(
            sets.filter(self._may_link(size - F.zeroifnull("n_private"), size)).select(
                "doc_id"
            ),
            self._folder,
        )

    def _shared_grams(self, candidates: DataFrame) -> DataFrame:
        """Return each eligible set's ``size``, ``bitmap`` and ``grams`` shared with other candidates, rarest first."""
        n = self._n

        def build_sets(batch: pa.RecordBatch) -> Sequence:
            grams, offsets = hash_ngram_sets(batch["text"], n)
            return (
                batch["doc_id"],
                np.diff(offsets),
                _parity_bitmaps(grams, offsets),
                lists_from_offsets(grams, offsets),
            )

        schema = "set_id bigint, size bigint, bitmap array<bigint>, grams array<bigint>"
        sets = materialize(map_texts(candidates, build_sets, schema), self._folder)
        grams = sets.select("set_id", F.explode("grams").alias("gram"))
        frequencies = materialize_and_free_shuffle(
            grams.groupBy("gram").count().filter(F.col("count") > 1), self._folder
        )
        by_rarity = F.sort_array(F.collect_list(F.struct("count", "gram")))[
            "gram"
        ].alias("grams")
        shared = (
            broadcast_or_salted_join(grams, frequencies, "gram")
            .repartition("set_id")
            .groupBy("set_id")
            .agg(by_rarity)
        )
        eligible = shared.join(sets.drop("grams"), "set_id").filter(
            self._may_link(_array_size("grams"), F.col("size"))
        )
        return materialize_and_free_shuffle(eligible, self._folder)

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Explode each prefix into one row per ``gram``. ``rest`` counts the set's n-grams from that position on."""
        numerator, denominator = self._threshold.as_integer_ratio()
        min_overlap = F.expr(
            f"(size * {numerator} + {denominator - 1}) div {denominator}"
        )
        prefix = F.slice(
            "grams", 1, (_array_size("grams") - min_overlap + 1).cast("int")
        )
        other_cols = sets.drop("grams").columns
        postings = sets.select(
            *other_cols, _array_size("grams").alias("n_shared"), prefix.alias("prefix")
        )
        postings = postings.select(
            *other_cols, "n_shared", F.posexplode("prefix").alias("place", "gram")
        )
        return postings.select(
            *other_cols, "gram", (F.col("n_shared") - F.col("place")).alias("rest")
        )

    def _segments(self, sets: DataFrame) -> DataFrame:
        """Vertically partition each set's ``grams`` into one row per non-empty ``fragment``."""
        fragments = self._fragments

        def split_sets(batch: pa.RecordBatch) -> Sequence:
            grams = batch["grams"].flatten().to_numpy()
            fragment_ids = np.minimum(
                grams // (_MAX_GRAM_HASH // fragments), fragments - 1
            )
            segment_ids = (
                np.repeat(np.arange(len(batch)), batch["grams"].value_lengths())
                * fragments
                + fragment_ids
            )
            unique_ids, counts = np.unique(segment_ids, return_counts=True)
            set_rows = batch.select(["set_id", "size"]).take(unique_ids // fragments)
            return (
                *set_rows.columns,
                unique_ids % fragments,
                lists_from_offsets(
                    grams[segment_ids.argsort(kind="stable")],
                    offsets_from_counts(counts),
                ),
            )

        schema = "set_id bigint, size bigint, fragment int, grams array<bigint>"
        sets = sets.select("set_id", "size", "grams")
        return map_batches(
            sets,
            lambda batches: map(split_sets, iter_row_blocks(batches, _SETS_PER_SLICE)),
            schema,
        )


def hash_ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes as one flat array, along with the per-text offsets."""
    words = WordSpans(pc.ascii_lower(texts))
    counts = np.where(words.counts >= n, words.counts - n + 1, words.counts > 0)
    grams = words.fingerprints(
        concat_ranges(words.bounds[:-1], counts),
        np.repeat(np.minimum(words.counts, n), counts),
    )
    offsets = offsets_from_counts(counts)
    for hashes in np.split(grams, offsets[1:-1]):
        hashes.sort()
    is_new = np.diff(grams, prepend=-1) != 0
    is_new[offsets[:-1][counts > 0]] = True
    return grams[is_new], offsets_from_counts(is_new)[offsets]


def _array_size(col_name: str) -> Column:
    return F.size(col_name).cast("bigint")


def _parity_bitmaps(grams: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build each set's bitmap by flipping one bit per n-gram (Sandes, Teodoro and Melo, "Bitmap filter", 2020)."""
    n_sets = len(offsets) - 1
    bits = 64 * _BITMAP_WORDS
    flips = np.bincount(
        np.repeat(np.arange(n_sets), np.diff(offsets)) * bits + grams % bits,
        minlength=n_sets * bits,
    )
    return lists_from_offsets(
        np.packbits(flips.astype(np.uint8) & 1).view(np.int64),
        np.arange(n_sets + 1) * _BITMAP_WORDS,
    )


def _find_cross_component_grams(postings: DataFrame) -> DataFrame:
    """Return the prefix n-grams that span multiple components, with the ``largest`` component and tile grid size."""
    component_stats = postings.groupBy("gram", "component").agg(
        F.count("*").alias("sets"), F.min("size").alias("size")
    )
    gram_stats = component_stats.groupBy("gram").agg(
        F.max_by("component", "sets").alias("largest"),
        F.min("size").alias("least_size"),
        F.ceil((F.sum("sets") - F.max("sets")) / _TILE_SIDE).alias("n_rows"),
        F.ceil(F.sum("sets") / _TILE_SIDE).alias("n_columns"),
    )
    return gram_stats.filter(F.col("n_rows") > 0)


def _replicate_to_tiles(
    postings: DataFrame,
    salt_col: str,
    n_salts_col: str,
    replica_col: str,
    n_replicas_col: str,
) -> DataFrame:
    """Hash each posting to one row or column of its tile grid, and replicate it along the other axis."""
    salted = postings.withColumn(
        salt_col, F.pmod(F.xxhash64("set_id"), F.col(n_salts_col))
    )
    return salted.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.col(n_replicas_col) - 1))
    )


def _find_components(links: DataFrame, folder: str) -> DataFrame:
    edges = links.select(*links.columns[:2]).toDF("src", "dst")
    return connected_components(edges, folder).toDF("set_id", "component")
