"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

The global shingle ordering is partitioned into fragments, which splits every document into segments. The overlap of a
candidate pair is counted separately in each fragment, and the counts are summed per pair (Rong et al., "Fast and
Scalable Distributed Set Similarity Joins for Big Data Analytics", 2017). Every candidate filter uses an upper bound
on the overlap, so there are no false negatives.
"""

from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.documents import (
    deduplicate_by_doc_id,
    find_duplicates_by_key,
    index_range,
)
from feedlake.llm.shingles import FRAGMENT_SHIFT, SIGNATURE_WORDS, build_ordered_sets
from feedlake.operators.components import find_connected_components
from feedlake.operators.joins import salted_join
from feedlake.sources.storage import materialize


class JaccardJoin:
    """Link documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Text is lowercased (A-Z only) and split on whitespace. A text with fewer than `width` words is a single shingle. A
    null, empty or blank text has an empty set and never matches. Texts are never truncated, and the threshold is
    inclusive. Rows first go through `deduplicate_by_doc_id`; only `doc_id` and `text` are read.

    The constructor materializes the shingle sets in the shared folder. Documents that share a shingle are compared in
    tiles of about `tile` by `tile`, so a large group is spread over many tasks.
    """

    def __init__(
        self, docs: DataFrame, threshold: float = 0.75, width: int = 5, tile: int = 512
    ) -> None:
        if not 0 < threshold <= 1 or width < 1 or tile < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and width and tile must be positive"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._tile = tile
        texts = deduplicate_by_doc_id(docs.select("doc_id", "text"))
        shingle_sets = materialize(build_ordered_sets(texts, width, self._threshold))
        duplicates = find_duplicates_by_key(
            shingle_sets.select("doc_id", "digest").dropna(), ["digest"]
        )
        self._sizes = shingle_sets.select("doc_id", "n_shingles")
        self._copies = materialize(
            duplicates.filter(F.col("doc_id") != F.col("first")).select(
                "doc_id", "first"
            )
        )
        candidate_sets = shingle_sets.filter(F.col("segments").isNotNull()).drop(
            "digest"
        )
        self._sets = materialize(
            candidate_sets.join(self._copies, "doc_id", "left_anti")
        )

    def members(self) -> DataFrame:
        """Return each `doc_id` with its `n_shingles` and `representative_id` (smallest id with the same shingles)."""
        joined = self._sizes.join(self._copies, "doc_id", "left")
        return joined.select(
            "doc_id",
            "n_shingles",
            F.coalesce("first", "doc_id").alias("representative_id"),
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of representatives: `left_id` < `right_id`, `overlap` and `similarity`.

        The output is quadratic in the number of near duplicates of a text. `components` avoids listing every pair.
        """
        return self._verified(
            self._candidates_across(self._sets.withColumn("component", F.col("doc_id")))
        )

    def components(self) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles`, `component_id` and `representative_id`.

        `component_id` is the smallest id in the connected component. Each document is first compared with a likely
        original, which connects most of a group in linear time. Then only candidates from different components are
        compared, since links within a component cannot change the result.
        """
        roots = find_connected_components(
            materialize(_links_to_edges(self._verified(self._likely_originals())))
        )
        labelled = self._sets.join(roots, F.col("doc_id") == F.col("node"), "left")
        cross_links = self._verified(
            self._candidates_across(
                labelled.withColumn("component", _root_of("doc_id"))
            )
        )
        roots = find_connected_components(
            materialize(roots.unionByName(_links_to_edges(cross_links)))
        )
        roots = roots.withColumnRenamed("node", "representative_id")
        with_roots = salted_join(
            materialize(self.members()), roots, ["representative_id"], "doc_id", "left"
        )
        component_id = _root_of("representative_id").alias("component_id")
        return with_roots.select(
            "doc_id", "n_shingles", component_id, "representative_id"
        )

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        """Check, in integer arithmetic, whether two sets with this overlap and summed size meet the threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap * denominator >= (total_size - overlap) * numerator

    def _likely_originals(self) -> DataFrame:
        """Pair each document with the highest-`commonness` document in each of its MinHash buckets."""
        min_hashes = self._sets.select(
            "doc_id", "commonness", F.explode("min_hashes").alias("min_hash")
        )
        original_id = F.max(F.struct("commonness", "doc_id"))["doc_id"]
        originals = min_hashes.groupBy("min_hash").agg(original_id.alias("original"))
        return _distinct_pairs(
            salted_join(min_hashes, originals, ["min_hash"], "doc_id"),
            "doc_id",
            "original",
        )

    def _prefixes(self, shingle_sets: DataFrame) -> DataFrame:
        """Apply the prefix filter: return a row per shingle that could be the first one shared by a matching pair."""
        numerator, denominator = self._threshold.as_integer_ratio()
        min_overlap = F.expr(
            f"(n_shingles * {numerator} + {denominator - 1}) DIV {denominator}"
        )
        prefix = F.slice(
            F.flatten("segments"), 1, (F.col("n_shared") - min_overlap + 1).cast("int")
        )
        with_previous = F.arrays_zip(
            F.col("rank"), F.array_prepend("rank", F.lit(None)).alias("previous")
        )
        doc_columns = ["doc_id", "component", "n_shingles", "n_shared"]
        exploded = shingle_sets.withColumn("rank", prefix).select(
            *doc_columns, F.posexplode(with_previous)
        )
        remaining = F.col("n_shared") - F.col("pos")
        return exploded.select(
            *doc_columns, "col.*", remaining.alias("remaining")
        ).dropna(subset="rank")

    def _contested(self, shingle_sets: DataFrame) -> DataFrame:
        """Return prefix rows for shingles found in multiple components, with the most frequent component as `leader`.

        A positional filter drops a row if its document could not meet the threshold even against the document with the
        fewest shingles before this one. This avoids pairing documents that merely share a long passage.
        """
        prefixes = self._prefixes(shingle_sets)
        size = F.col("n_shingles")
        remaining = F.col("remaining")
        component_stats = prefixes.groupBy("rank", "component").agg(
            F.count("*").alias("count"), F.min(size - remaining).alias("earlier")
        )
        shingle_stats = component_stats.groupBy("rank").agg(
            F.count("*").alias("components"),
            F.max(F.struct("count", "component"))["component"].alias("leader"),
            F.min("earlier").alias("fewest_earlier"),
        )
        shared_prefixes = salted_join(
            prefixes, shingle_stats.filter(F.col("components") > 1), ["rank"], "doc_id"
        )
        return shared_prefixes.filter(
            self._is_enough(remaining, size + remaining + F.col("fewest_earlier"))
        )

    def _holders(self, shingle_sets: DataFrame) -> DataFrame:
        """Return `_contested` rows for shingles found outside the leader component, with signatures and tile counts."""
        shared_prefixes = materialize(self._contested(shingle_sets))
        tile_counts = shared_prefixes.groupBy("rank").agg(
            F.ceil(F.count("*") / self._tile).alias("holder_tiles"),
            F.ceil(
                F.count_if(F.col("component") != F.col("leader")) / self._tile
            ).alias("outsider_tiles"),
        )
        postings = salted_join(
            shared_prefixes,
            tile_counts.filter(F.col("outsider_tiles") > 0),
            ["rank"],
            "doc_id",
        )
        return postings.join(self._sets.select("doc_id", "signature"), "doc_id")

    def _candidates_across(self, shingle_sets: DataFrame) -> DataFrame:
        """Generate candidate pairs of documents with different `component` values."""
        postings = materialize(self._holders(shingle_sets))
        non_leader_postings = postings.filter(F.col("component") != F.col("leader"))
        pairs = _replicate_to_tiles(non_leader_postings, "outsider", "holder").join(
            _replicate_to_tiles(postings, "holder", "outsider"),
            ["rank", "outsider_tile", "holder_tile"],
        )
        left, right = F.col("outsider"), F.col("holder")
        total_size = left["n_shingles"] + right["n_shingles"]
        # Each differing signature bit implies a shingle counted in `n_shared` that only one of the two documents has.
        hamming_distance = reduce(
            add,
            (
                F.bit_count(left["signature"][i].bitwiseXOR(right["signature"][i]))
                for i in range(SIGNATURE_WORDS)
            ),
        )
        candidates = pairs.filter(
            (
                (right["component"] == right["leader"])
                | (left["component"] < right["component"])
            )
            # If both documents have the same preceding shingle, the pair was already generated for that shingle.
            & F.coalesce(left["previous"] != right["previous"], F.lit(True))
            & self._is_enough(
                F.least(left["remaining"], right["remaining"]), total_size
            )
            & self._is_enough(
                left["n_shared"] + right["n_shared"] - hamming_distance, 2 * total_size
            )
        )
        return _distinct_pairs(candidates, "outsider.doc_id", "holder.doc_id")

    def _segments(self, side: str) -> DataFrame:
        """Return a row per document and fragment with shared shingles, with columns named for one side of the join."""
        segments = self._sets.select("doc_id", "n_shingles", F.explode("segments"))
        fragment = F.shiftright(F.col(f"{side}_segment")[0], FRAGMENT_SHIFT)
        return segments.toDF(
            f"{side}_id", f"{side}_size", f"{side}_segment"
        ).withColumn("fragment", fragment)

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Sum each candidate pair's overlap across fragments and keep the pairs that meet the threshold."""
        pairs = materialize(pairs)
        left = salted_join(pairs, self._segments("left"), ["left_id"], "right_id")
        right = salted_join(pairs, self._segments("right"), ["right_id"], "left_id")
        fragment_overlaps = left.join(
            right, ["left_id", "right_id", "fragment"]
        ).select(
            "left_id",
            "right_id",
            (F.col("left_size") + F.col("right_size")).alias("total_size"),
            F.size(F.array_intersect("left_segment", "right_segment")).alias("overlap"),
        )
        totals = fragment_overlaps.groupBy("left_id", "right_id", "total_size").agg(
            F.sum("overlap").alias("overlap")
        )
        overlap = F.col("overlap")
        total_size = F.col("total_size")
        similarity = (overlap / (total_size - overlap)).alias("similarity")
        return totals.filter(self._is_enough(overlap, total_size)).select(
            "left_id", "right_id", "overlap", similarity
        )


def _replicate_to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
    """Wrap each row in a `side` struct, hash it to one tile on that side, and replicate it across the other's tiles."""
    return df.select(
        "rank",
        F.struct("*").alias(side),
        F.pmod(F.xxhash64("doc_id"), F.col(f"{side}_tiles")).alias(f"{side}_tile"),
        F.explode(index_range(F.col(f"{other_side}_tiles"))).alias(
            f"{other_side}_tile"
        ),
    )


def _distinct_pairs(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    pairs = df.select(
        F.least(first_col, second_col).alias("left_id"),
        F.greatest(first_col, second_col).alias("right_id"),
    )
    return pairs.filter(F.col("left_id") < F.col("right_id")).distinct()


def _links_to_edges(links: DataFrame) -> DataFrame:
    return links.select(
        F.col("right_id").alias("node"), F.col("left_id").alias("parent")
    )


def _root_of(node_col: str) -> Column:
    return F.coalesce("parent", node_col)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each `JaccardJoin` component, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    components = JaccardJoin(docs, threshold, width).components()
    duplicate_ids = components.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    return docs.join(duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti").select(
        docs["*"]
    )
