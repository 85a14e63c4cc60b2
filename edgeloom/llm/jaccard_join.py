"""Near-duplicate detection using an exact, vertically partitioned Jaccard join on word n-grams.

N-grams are globally ordered by ascending frequency and partitioned into fragments, which splits each
document's set into segments. The overlap of two documents is computed per fragment and summed per
pair, so no task needs both full sets (Rong et al., "Fast and Scalable Distributed Set Similarity
Joins for Big Data Analytics", 2017).

All pruning is lossless: identical sets are deduplicated, documents with too many unshared n-grams
are skipped, and ``linking`` generates only candidate pairs that could still merge two components.
N-grams are compared by their 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from edgeloom.llm.columns import column, sanitise_text
from edgeloom.llm.linking import (
    JaccardThreshold,
    merge_similar_components,
    group_equal_sets,
    sort_items_by_frequency,
    build_prefix_postings,
)
from edgeloom.llm.ngrams import to_numpy_views, shingle_sets
from edgeloom.llm.shingle_census import count_unshared_shingles
from edgeloom.llm.sieve import prefilter_by_key
from edgeloom.llm.workers import map_values
from edgeloom.plans.combine import aggregate
from edgeloom.plans.scratch import (
    materialize,
    materialize_and_clean_up,
    materialize_with_metrics,
)


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``width``-word shingle sets meet the ``similarity`` threshold.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than
    ``width`` words yields a single shingle; null or blank text yields none and never matches. Ids
    must be integers. For duplicate ids, the longest text is used. Null ids are never matched.
    """

    similarity: float = 0.8
    width: int = 5
    fragments: int = 8
    id_column: str = "doc_id"
    text_column: str = "text"

    def components(self, documents: DataFrame) -> DataFrame:
        """Return ``id``, ``n_shingles`` and ``component_id`` (the connected component's smallest id)."""
        return self._groups(documents).drop("rows")

    def drop_near_copies(self, documents: DataFrame) -> DataFrame:
        """Keep the row with the smallest id per component, plus all null-id rows, unchanged."""
        components_df = self._groups(documents)
        doc_id = column(self.id_column).cast("bigint")
        keyed_df = documents.select(doc_id.alias("id"), F.struct("*").alias("row"))
        candidates_df, passthrough_df = prefilter_by_key(
            keyed_df, components_df.filter("id <> component_id OR rows > 1"), "id"
        )
        longest_row = F.max_by(
            "row", _text_rank(sanitise_text(F.col("row")[self.text_column]))
        )
        deduped_df = candidates_df.groupBy("id").agg(longest_row.alias("row"))
        representatives_df = deduped_df.join(
            components_df.filter("id = component_id"), "id", "semi"
        )
        return passthrough_df.union(representatives_df).select("row.*")

    def _groups(self, documents: DataFrame) -> DataFrame:
        doc_id = column(self.id_column).cast("bigint")
        text = sanitise_text(self.text_column)
        texts = documents.filter(doc_id.isNotNull()).select(
            doc_id.alias("id"), text.alias("text")
        )
        return materialize_and_clean_up(
            documents.sparkSession, lambda: self._components(texts)
        )

    def _components(self, texts: DataFrame) -> DataFrame:
        threshold = JaccardThreshold.of(self.similarity)
        members_df, total_shingles = self._describe(texts)
        unshared_counts_df = count_unshared_shingles(texts, self.width, total_shingles)
        # Unshared counts are summed over all rows of an id, so they can't prune duplicate ids.
        candidate_filter = (
            f"rows > 1 OR {threshold.reached('size - coalesce(private, 0)', 'size')}"
        )
        representatives_df = members_df.filter("id = component AND size > 0")
        candidates_df = materialize(
            representatives_df.join(unshared_counts_df, "id", "left")
            .filter(candidate_filter)
            .select("id")
        )
        sets_df = materialize(self._shingle(texts, candidates_df))
        ordered_df = materialize(sort_items_by_frequency(sets_df, threshold))
        compute_overlaps = partial(
            sum_partial_overlaps,
            materialize(split_into_segments(ordered_df, self.fragments)),
        )
        components_df = merge_similar_components(
            members_df,
            build_prefix_postings(ordered_df, threshold),
            compute_overlaps,
            threshold,
        )
        return components_df.selectExpr(
            "id", "bigint(size) AS n_shingles", "component AS component_id", "rows"
        )

    def _describe(self, texts: DataFrame) -> tuple[DataFrame, int]:
        """Return each id's set ``size`` and exact-match representative, and the total shingle count."""
        text = F.col("text")
        summarise = partial(_summarise_sets, width=self.width)
        summary = map_values(
            texts.sparkSession, text, summarise, "size int, digest binary"
        )
        summaries_df = texts.select(
            "id", _text_rank(text).alias("rank"), summary.alias("summary")
        )
        summaries_df, metrics = materialize_with_metrics(
            summaries_df, shingles="coalesce(sum(summary.size), 0)"
        )
        deduped_df = aggregate(
            summaries_df, "id", summary="max_by(summary, rank)", rows="count(*)"
        )
        members_df = group_equal_sets(
            deduped_df.select("id", "rows", "summary.*")
        ).drop("digest")
        return materialize(members_df), metrics["shingles"]

    def _shingle(self, texts: DataFrame, ids: DataFrame) -> DataFrame:
        text = F.col("text")
        build_shingles = partial(shingle_sets, width=self.width)
        longest_text = F.max_by(text, _text_rank(text)).alias("text")
        deduped_df = (
            prefilter_by_key(texts, ids, "id").suspects.groupBy("id").agg(longest_text)
        )
        shingles = map_values(texts.sparkSession, text, build_shingles, "array<bigint>")
        return deduped_df.join(ids, "id", "semi").select("id", shingles.alias("items"))


def split_into_segments(ordered_df: DataFrame, num_fragments: int) -> DataFrame:
    """Split globally ordered sets into one row of ``items`` per ``id`` and ``fragment``.

    An item's sort key is its frequency plus its hash scaled to a fraction. By Zipf's law, about
    ``2 / sort_key`` of all shared postings have a larger key, so dividing that fraction evenly
    balances the fragments without collecting statistics.
    """
    sort_key = "x.frequency + x.item / pow(2, 64) + 0.5"
    fragment_ids_expr = f"transform(shared, x -> int({num_fragments} * (1 - 2 / ({sort_key})))) AS numbers"
    assigned_df = ordered_df.selectExpr("id", "shared.item AS items", fragment_ids_expr)
    segment_expr = (
        "struct(n AS fragment, filter(items, (item, i) -> numbers[i] = n) AS items)"
    )
    return assigned_df.selectExpr(
        "id", f"inline(transform(array_distinct(numbers), n -> {segment_expr}))"
    )


def sum_partial_overlaps(segments: DataFrame, pairs: DataFrame) -> DataFrame:
    """Sum per-fragment intersection sizes into the ``overlap`` of each (``a``, ``b``) pair."""
    joined_df = (
        pairs.selectExpr("*", "a.id AS a_id", "b.id AS b_id")
        .join(segments.toDF("a_id", "fragment", "a_items"), "a_id")
        .join(segments.toDF("b_id", "fragment", "b_items"), ["b_id", "fragment"])
    )
    return aggregate(
        joined_df, ["a", "b"], overlap="sum(size(array_intersect(a_items, b_items)))"
    )


def _text_rank(text: Column) -> Column:
    return F.struct(
        F.octet_length(text).alias("length"), F.xxhash64(text).alias("hash")
    )


def _summarise_sets(texts: pa.Array, width: int) -> pa.StructArray:
    sets = shingle_sets(texts, width)
    digests = pa.array(map(xxh3_128_digest, to_numpy_views(sets)), pa.binary())
    return pa.StructArray.from_arrays(
        [sets.value_lengths(), digests], ["size", "digest"]
    )
