"""Near-duplicate document clustering by weighted Jaccard similarity of TF-IDF shingles.

1. Remove exact duplicates and compute each shingle's document frequency over the whole corpus.
2. Keep the texts whose shared shingles carry enough of their weight to reach the threshold. Compute
   their weighted MinHash signatures and assign them to one LSH bucket per band.
3. Verify each text against one hub chosen from its buckets. This connects a group of any size with
   one comparison per member.
4. Compare buckets that still span several clusters pairwise, in tiles of bounded size, skipping
   only the pairs within the largest cluster. No match found by LSH is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    nullif,
    pmod,
    posexplode,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from forecourt.llm import arrays
from forecourt.llm.components import connected_components
from forecourt.llm.corpus import MAX_ID, seniority, stored, text_digest
from forecourt.llm.distinct_texts import DistinctTexts, KeyCountLookup
from forecourt.llm.weighted_sets import WeightedSets, weighted_minhash, count_shingles
from forecourt.operators.joins import join_lookup
from forecourt.operators.ranking import first_per_key

_SKETCH_SCHEMA = (
    "text_no long, bands array<long>, elements array<long>, weights array<double>, total double, "
    "shared_share double, size long"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A shingle's weight is its count in the text times 1 + ln((N + s) / (n + s)), where n of the N
    distinct texts contain it and s is ``smoothing`` times N. This down-weights boilerplate. Without
    smoothing, a large cluster of near duplicates would down-weight the shingles its members share.

    The default bands miss 1 in 20,000 pairs at the threshold, and far fewer above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    smoothing: float = 0.01
    bands: int = 25
    samples_per_band: int = 5
    tile_shingles: int = 1 << 20

    def holds(self, overlap: np.ndarray, weight_sum: np.ndarray) -> np.ndarray:
        """Check whether the weighted Jaccard similarity meets the threshold, within rounding error."""
        return overlap >= (self.threshold - 1e-9) * (weight_sum - overlap)


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, ``class_id`` and ``is_duplicate`` for each row.

    A cluster is a connected component of equal or similar texts. Its ``class_id`` is its smallest
    doc_id (null if all its ids are null), and every document but the first is marked as a duplicate.
    Texts without words, including null and empty ones, match only equal texts. Identical rows get
    the same result.
    """
    rows = docs.select(
        "doc_id", text_digest().alias("digest"), seniority().alias("own")
    )
    return rows.join(_assign_classes(docs, config), "digest").select(
        "doc_id",
        nullif("class_id", lit(MAX_ID)).alias("class_id"),
        (~col("is_first") | (col("own") > col("class_id"))).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, unchanged, choosing one with the smallest doc_id."""
    representatives = _assign_classes(docs, config).filter("is_first")
    keys = ["digest", "class_id"]
    rows = docs.select(struct("*"), text_digest(), seniority()).toDF("row", *keys)
    unique_rows = first_per_key(
        rows, keys, [xxhash64(to_json(col("row").dropFields("text")))]
    )
    return unique_rows.join(representatives, keys, "left_semi").select("row.*")


def _assign_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each distinct text's digest, class_id, and whether it ``is_first`` in its cluster."""
    texts = DistinctTexts.of(docs)
    sketches = stored(_build_sketches(texts, config))
    hub_components = connected_components(_find_hub_edges(sketches, config))
    merged_components = connected_components(
        _find_cross_class_edges(sketches, hub_components, config)
    )
    members = texts.table.select(
        "digest", "seniority", "text_no", col("text_no").alias("class")
    )
    members = stored(
        _relabel_to_roots(_relabel_to_roots(members, hub_components), merged_components)
    )
    representatives = first_per_key(members, ["class"], ["seniority", "digest"])
    representatives = representatives.select("class", "seniority", "text_no").toDF(
        "class", "class_id", "first"
    )
    is_first = (col("text_no") == col("first")).alias("is_first")
    return stored(
        join_lookup(members, representatives, ["class"]).select(
            "digest", "class_id", is_first
        )
    )


def _relabel_to_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "class"), "class", "left")
    return joined.withColumn("class", coalesce("root", "class")).drop("root")


def _build_sketches(texts: DistinctTexts, config: SimilarityConfig) -> DataFrame:
    """Compute the LSH band hashes and shared shingles of the texts that may have a match."""
    text_count = texts.table.count()
    prior = config.smoothing * text_count

    def to_shingles(strings: pa.Array) -> WeightedSets:
        return count_shingles(strings.to_pylist(), config.shingle_words)

    def sketch_batch(
        batch: pa.RecordBatch, lookup_counts: KeyCountLookup
    ) -> pa.RecordBatch:
        sets = to_shingles(batch["text"])
        doc_freq = lookup_counts(sets.elements)
        idf = 1 + np.log((text_count + prior) / (doc_freq + prior))
        sets = sets._replace(weights=sets.weights * idf)
        shared = sets.keep(doc_freq > 1)
        totals = sets.totals()
        max_overlap = shared.totals()
        candidates = np.flatnonzero(
            config.holds(max_overlap, totals + max_overlap) & (max_overlap > 0)
        )
        shared = shared.take(candidates)

        band_width = config.samples_per_band
        signatures = weighted_minhash(sets.take(candidates), config.bands * band_width)
        bands = arrays.rolling_hashes(signatures.ravel(), band_width)[
            ::band_width
        ].astype(np.int64)
        return pa.record_batch(
            {
                "text_no": batch["text_no"].take(candidates),
                "bands": arrays.to_list_array(
                    bands, np.arange(len(candidates) + 1) * config.bands
                ),
                "elements": arrays.to_list_array(
                    shared.elements.view(np.int64), shared.offsets
                ),
                "weights": arrays.to_list_array(shared.weights, shared.offsets),
                "total": totals[candidates],
                "shared_share": max_overlap[candidates] / totals[candidates],
                "size": np.diff(shared.offsets) + config.bands,
            }
        )

    return texts.with_key_counts(
        lambda strings: to_shingles(strings).elements, sketch_batch, _SKETCH_SCHEMA
    )


def _find_hub_edges(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return verified edges from texts to their hubs.

    The hub is the text with the highest fraction of shared weight, so it is likely the original.
    """

    @arrow_udf("boolean")
    def are_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        left, right = map(pa.RecordBatch.from_struct_array, (left, right))
        left_sets = _to_weighted_sets(left)
        right_sets = _to_weighted_sets(right)
        indices = np.arange(len(left))[:, None]
        overlaps = np.array(
            [left_sets.take(idx).overlaps(right_sets.take(idx))[0] for idx in indices]
        )
        return pa.array(config.holds(overlaps, np.add(left["total"], right["total"])))

    hub_priority = struct("shared_share", "text_no").alias("standing")
    entries = sketches.select("text_no", hub_priority, explode("bands").alias("bucket"))
    hubs = entries.groupBy("bucket").agg(F.max("standing").alias("hub"))
    pairs = (
        join_lookup(entries.drop("standing"), hubs, ["bucket"])
        .groupBy("text_no")
        .agg(F.max("hub")["text_no"].alias("hub"))
        .filter("text_no != hub")
    )
    vectors = sketches.select(
        "text_no", struct("elements", "weights", "total").alias("ours")
    )
    return (
        pairs.join(vectors, "text_no")
        .join(vectors.toDF("hub", "theirs"), "hub")
        .filter(are_similar("ours", "theirs"))
        .select("text_no", "hub")
    )


def _find_cross_class_edges(
    sketches: DataFrame, hub_components: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough edges to connect all clusters that have similar texts in the same bucket.

    Each bucket is split into a grid of tiles. Members outside its largest cluster (``is_outsider``)
    are hash-partitioned across the rows, and all members across the columns.
    """
    members = sketches.select("text_no", "bands", "size", col("text_no").alias("class"))
    entries = stored(
        _relabel_to_roots(members, hub_components).select(
            "text_no", "class", "size", posexplode("bands").alias("band", "bucket")
        )
    )

    def num_tiles(size: Column) -> Column:
        return ceil(size / config.tile_shingles)

    grids = (
        entries.groupBy("bucket", "class")
        .agg(F.sum("size").alias("size"))
        .groupBy("bucket")
        .agg(
            F.max(struct("size", "class"))["class"].alias("largest"),
            num_tiles(F.sum("size") - F.max("size")).alias("rows"),
            num_tiles(F.sum("size")).alias("columns"),
        )
        .filter("rows > 0")
    )

    def make_cell(row: Column, column: Column, is_outsider: bool) -> Column:
        side = lit(is_outsider).alias("is_outsider")
        return struct(row.alias("row"), column.alias("column"), side)

    def all_indices(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    def hash_index(count_col: str) -> Column:
        return pmod(xxhash64("text_no"), count_col)

    column_cells = transform(
        all_indices("rows"), lambda row: make_cell(row, hash_index("columns"), False)
    )
    row_cells = transform(
        all_indices("columns"),
        lambda column: make_cell(hash_index("rows"), column, True),
    )
    cells = when(col("class") == col("largest"), column_cells).otherwise(
        concat(column_cells, row_cells)
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        edges = np.array(
            list(_find_tile_edges(tile.sort_by("text_no"), config)), np.int64
        )
        return pa.table(dict(zip(("class", "other"), edges.reshape(-1, 2).T)))

    return (
        join_lookup(entries, grids, ["bucket"], "inner")
        .select("text_no", "class", "band", "bucket", inline(cells))
        .join(sketches.drop("shared_share", "size"), "text_no")
        .groupBy("bucket", "row", "column")
        .applyInArrow(compare_tile, "class long, other long")
    )


def _find_tile_edges(
    tile: pa.Table, config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield edges between clusters that have similar texts in this tile.

    A pair is compared only in the first band it shares, and only while its clusters differ.
    """
    sets = _to_weighted_sets(tile)
    totals = tile["total"].to_numpy()
    shared_weights = sets.totals()
    earlier_bands = arrays.flatten_list_array(tile["bands"])[0].reshape(len(tile), -1)[
        :, : tile["band"][0].as_py()
    ]
    labels = tile["class"].to_numpy().copy()
    is_outsider = tile["is_outsider"].to_numpy()
    for i in np.flatnonzero(is_outsider):
        can_match = config.holds(
            np.minimum(shared_weights, shared_weights[i]), totals + totals[i]
        )
        candidates = np.flatnonzero(can_match & ~is_outsider & (labels != labels[i]))
        candidates = candidates[
            (earlier_bands[candidates] != earlier_bands[i]).all(axis=1)
        ]
        if len(candidates):
            overlaps = sets.take(candidates).overlaps(sets.take(np.array([i])))
            matches = candidates[config.holds(overlaps, totals[candidates] + totals[i])]
            matched_labels = np.unique(labels[matches])
            yield from ((labels[i], other) for other in matched_labels)
            labels[np.isin(labels, matched_labels)] = labels[i]


def _to_weighted_sets(rows: pa.Table | pa.RecordBatch) -> WeightedSets:
    elements, offsets = arrays.flatten_list_array(rows["elements"])
    return WeightedSets(
        elements.view(np.uint64), arrays.flatten_list_array(rows["weights"])[0], offsets
    )
