"""Retracing a crawl along its next-page links.

Following one link per job would take as many jobs as the longest chain has pages. Two steps avoid
that. Pages that were fetched one after the other, as most are, are first joined into stretches.
Then each pass squares the links between stretches (pointer jumping), which doubles the length of
the known walks. Even a million pages in random order take twenty passes, and no chain is ever held
in one task.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    when,
)

from forecourt.operators.joins import join_lookup
from forecourt.operators.pages import navigation
from forecourt.operators.ranking import first_per_key
from forecourt.session import run_concurrently
from forecourt.sources.scratch import staged

# A stretch lies within a block of this many page ids, so that its window stays small.
BLOCK_SIZE = 10_000

_WALK_KEY = ["as_of", "start_url"]


def crawl_page_chains(
    result_pages: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """One row per body-type link of a crawl and stored page that is reached from it.

    A walk's last row says how it ended: on the "last_page", at a "missing_page", or in a "loop".
    Of a url fetched twice in a crawl, the later copy counts.
    """
    pages = staged(
        first_per_key(navigation(result_pages), ["as_of", "url"], [desc("page_id")])
    )
    starts = staged(_find_start_pages(pages))
    links = _join_linked_page(
        pages.select("page_id", "as_of", "url", "next_url"), "next_url", pages, "ahead"
    )
    placed = staged(_assign_segments(links, starts, block_size))
    stretches = placed.groupBy("stretch").agg(
        max_by("ahead", "offset").alias("ahead"), count("*").alias("length")
    )
    entered = _traverse_segments(
        starts.withColumnRenamed("page_id", "stretch"), stretches.dropna()
    )

    last_steps = (
        join_lookup(entered, stretches, ["stretch"])
        .groupBy(*_WALK_KEY)
        .agg(F.sum("length").alias("last"))
    )
    step = (col("first_step") + col("offset")).cast("int")
    ending = (
        when(step < col("last"), None)
        .when(col("next_url").isNull(), "last_page")
        .when(col("ahead").isNull(), "missing_page")
        .otherwise("loop")
    )
    visits = join_lookup(entered, last_steps, _WALK_KEY).join(placed, "stretch")
    return visits.select(
        *_WALK_KEY, step.alias("step"), "page_id", "url", ending.alias("ending")
    )


def _find_start_pages(pages: DataFrame) -> DataFrame:
    """Where each walk begins: at the linked page, or at the one behind its "more" link."""
    starts = pages.select("as_of", explode("body_types.url").alias("url")).distinct()
    entrances = pages.join(starts, ["as_of", "url"], "left_semi").select(
        "as_of",
        col("url").alias("start_url"),
        coalesce("more_url", "url").alias("first_url"),
    )
    return (
        _join_linked_page(entrances, "first_url", pages, "page_id")
        .select(*_WALK_KEY, "page_id")
        .dropna()
    )


def _join_linked_page(
    rows: DataFrame, url: str, pages: DataFrame, name: str
) -> DataFrame:
    """Add, as ``name``, the id of the same crawl's page at column ``url``, if it is stored."""
    ids = pages.select("as_of", col("url").alias(url), col("page_id").alias(name))
    return join_lookup(rows, ids, ["as_of", url])


def _assign_segments(links: DataFrame, starts: DataFrame, block_size: int) -> DataFrame:
    """Give each page its ``stretch``, named after the stretch's first page, and its ``offset``.

    A new stretch begins wherever a walk can come in other than from the page fetched just before.
    So every walk passes through a stretch whole or not at all.
    """
    page = col("page_id")
    ahead = col("ahead")
    position = col("position")
    as_fetched = Window.partitionBy("as_of", "block").orderBy(page)
    neighbours = links.withColumn("block", page - page % block_size).withColumns(
        {
            "position": row_number().over(as_fetched),
            "follows_on": lag(ahead).over(as_fetched).eqNullSafe(page),
            "leads_on": lead(page).over(as_fetched).eqNullSafe(ahead),
        }
    )
    jumps = neighbours.filter(~col("leads_on")).select(ahead.alias("page_id"))
    ways_in = (
        jumps.union(starts.select(page)).distinct().withColumn("way_in", lit(True))
    )
    begins = ~col("follows_on") | col("way_in").isNotNull()
    return neighbours.join(ways_in, "page_id", "left").select(
        page,
        "url",
        "next_url",
        ahead,
        F.max(when(begins, page)).over(as_fetched).alias("stretch"),
        (position - F.max(when(begins, position)).over(as_fetched)).alias("offset"),
    )


def _traverse_segments(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Every stretch that each walk enters, with the ``first_step`` at which it does.

    ``links`` leads from a stretch to at most one ``ahead``, which begins ``length`` pages on.
    """
    entered = starts.withColumns({"hop": lit(1), "first_step": lit(1)})
    span = 1
    while not entered.filter(col("hop") == span).isEmpty():
        further = join_lookup(entered, links, ["stretch"], "inner").select(
            *_WALK_KEY,
            col("ahead").alias("stretch"),
            (col("hop") + span).alias("hop"),
            (col("first_step") + col("length")).alias("first_step"),
        )
        earliest = [F.min(name).alias(name) for name in ("hop", "first_step")]
        longer = (
            entered.unionByName(further).groupBy(*_WALK_KEY, "stretch").agg(*earliest)
        )
        entered, links = run_concurrently(
            starts.sparkSession,
            partial(staged, longer),
            partial(staged, _double_links(links)),
        )
        span *= 2
    return entered


def _double_links(links: DataFrame) -> DataFrame:
    onward = links.toDF("ahead", "beyond", "further")
    return join_lookup(links, onward, ["ahead"], "inner").select(
        "stretch",
        col("beyond").alias("ahead"),
        (col("length") + col("further")).alias("length"),
    )
