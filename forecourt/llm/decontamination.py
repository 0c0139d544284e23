"""Detect documents that contain an exact or approximate copy of a benchmark item.

The benchmark is indexed and broadcast, so the corpus is scanned once and never shuffled. A
benchmark above the size limit is indexed in shards of that size, with one corpus scan per shard.
"""

import math
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from forecourt.llm.arrays import batch_slices
from forecourt.llm.corpus import stored, text_digest, text_or_empty
from forecourt.llm.edit_index import EditIndex
from forecourt.operators.joins import join_lookup

_LEAKS_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "n_edits": pa.int32()}))


@dataclass(frozen=True)
class LeakCriteria:
    """Matching thresholds and target recall for detecting benchmark items in a text.

    Up to ``edit_share`` of an item's words may be substituted, inserted or deleted; case,
    punctuation and whitespace are ignored. ``recall`` is the minimum probability of detecting a
    copy with that many edits. Items shorter than ``min_words`` words are ignored because they could
    match by chance.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 5
    index_chars: int = 4 << 20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Add ``leaks``, a sorted array of (item_id, n_edits) for the ``benchmark`` items in each text.

    Null and empty texts have no leaks, and items without text are skipped. Duplicate items are
    reported once. Each row's full text is searched independently, regardless of its id.
    """
    rows = _attach_leaks(docs, benchmark, criteria)
    return rows.select(col("row").withField("leaks", col("leaks")).alias("row")).select(
        "row.*"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return the rows for which ``find_leaks`` reports no leaks, unchanged."""
    return (
        _attach_leaks(docs, benchmark, criteria)
        .where(size("leaks") == 0)
        .select("row.*")
    )


def _attach_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    items = benchmark.select(col("item_id").cast("long"), text_or_empty().alias("text"))
    total_chars = items.select(F.sum(length("text") + 1)).first()[0] or 1
    n_shards = math.ceil(total_chars / criteria.index_chars)

    def find_shard_leaks(shard: int) -> Column:
        return _build_leaks_column(
            items.where(pmod(xxhash64("text"), lit(n_shards)) == shard), criteria
        )

    row = struct(docs["*"]).alias("row")
    digest = text_digest().alias("digest")
    if n_shards == 1:
        return docs.select(row, find_shard_leaks(0).alias("leaks"))
    matches = [
        stored(docs.select(digest, explode(find_shard_leaks(shard))))
        for shard in range(n_shards)
    ]
    leaks_by_digest = (
        reduce(DataFrame.union, matches)
        .groupBy("digest")
        .agg(collect_set("col").alias("all"))
    )
    joined = join_lookup(docs.select(row, digest), leaks_by_digest, ["digest"])
    return joined.select("row", coalesce(sort_array("all"), array()).alias("leaks"))


def _build_leaks_column(items: DataFrame, criteria: LeakCriteria) -> Column:
    table = items.distinct().toArrow()
    index = EditIndex(
        table["text"].to_pylist(),
        criteria.edit_share,
        criteria.recall,
        criteria.min_words,
    )
    item_ids = table["item_id"].to_pylist()

    @arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def search_index(texts: pa.Array) -> pa.Array:
        matches = [[] for _ in range(len(texts))]
        for chunk in batch_slices(pc.binary_length(texts).to_numpy()):
            for (text_idx, item_idx), edits in index.search(
                texts[chunk].to_pylist()
            ).items():
                matches[chunk.start + text_idx].append((item_ids[item_idx], edits))
        return pa.array(matches, _LEAKS_TYPE)

    return sort_array(array_distinct(search_index(text_or_empty())))
