"""Line-level near-duplicate removal using an exact set-similarity join.

Based on Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
With tokens sorted by ascending frequency, two similar lines must share a prefix token. Candidate
pairs are pruned by the length filter, the positional filter and a bitmap bound on their difference
(Sandes, Teodoro and Melo, 2017), then verified on the actual tokens. None of the filters produces
false negatives. Only built-in Spark functions are used.

One earlier match is enough to remove a line, which keeps large groups of similar lines cheap. Exact
duplicates are reduced to their first occurrence. Semi joins, which stop at the first match, select
the candidate lines. Candidates are first compared with the earliest few lines that have the same
blocking key, and only those still unmatched are compared with all their earlier candidates.
"""

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    array_size,
    bit_count,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_replace,
    shiftleft,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from forecourt.llm.corpus import (
    prefer_hash_joins,
    let,
    seniority,
    session_setting,
    stored,
    text_or_empty,
)
from forecourt.operators.ranking import first_per_key, top_n_per_group

SIMILARITY_THRESHOLD = 0.8

# Tokens are hashed into this many slots for counting, so the frequency table has a fixed size.
# Collisions overestimate a token's frequency, which costs time but never loses a match.
RARITY_BITS = 19
RARITY_SLOTS = 1 << RARITY_BITS
SLOTS_PER_ROW = 1 << 13

# Spark aggregates in a fast hash map until it is full, so size that map to hold every slot.
FAST_HASH_MAP_SETTING = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"

# A task may shuffle a full frequency table however small its input, so each reads several partitions.
PARTITIONS_PER_COUNT = 8

# Number of earliest lines per blocking key that later lines are compared with first.
NUM_LEADERS = 3

# The prefix postings take about twice the bytes of the text. They are split by token into this many
# parts and joined sequentially, so that only one part's shuffle is on disk at a time.
JOIN_PARTS = 2

# Each token flips one bit of a line's 64-bit bitmap. Lines with at least this many tokens would
# saturate it, so they get a second bitmap that covers only half of all tokens.
LONG_LINE_TOKENS = 64

_DOCUMENT_KEY = ["seniority", "text_hash"]
_LINE_KEY = [*_DOCUMENT_KEY, "line_no"]
_BITMAP_COLUMNS = ["bitmap", "half_bitmap"]
_OTHER_WHITESPACE = "\t\v\f\r"


def remove_repeated_lines(
    docs: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Remove from each ``text`` the lines that are similar to any earlier line of the input.

    Lines are split on "\\n", lowercased and tokenized on ASCII whitespace. Two lines are similar if
    their token sets have a Jaccard similarity of at least ``threshold``. Lines are ordered by
    doc_id, then by line number; different texts with the same id are ordered by hash. Adds
    ``n_lines`` and ``n_removed_lines``, which count non-blank lines.

    Blank lines and null texts are preserved, and line length is unlimited. Rows with the same id
    and text are treated as one document, and all get the same result.
    """
    row = col("row")
    for name in ("n_lines", "n_removed_lines"):
        row = row.withField(name, col(name))
    return _deduplicate_lines(docs, threshold).select(row.alias("row")).select("row.*")


def drop_repeated_lines(
    docs: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Like ``remove_repeated_lines``, but omit the counts and drop rows that lost every line."""
    should_keep = (col("n_removed_lines") < col("n_lines")) | (col("n_lines") == 0)
    return _deduplicate_lines(docs, threshold).filter(should_keep).select("row.*")


def _deduplicate_lines(docs: DataFrame, threshold: float) -> DataFrame:
    """Return each input row as a ``row`` struct with deduplicated text, plus its line counts."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    min_jaccard = Fraction(threshold).limit_denominator(1000)
    texts = docs.select(*_document_key_columns(), text_or_empty().alias("text"))
    with prefer_hash_joins(docs.sparkSession):
        sketches = _build_sketches(_distinct_lines(texts), min_jaccard)
        matches = _find_near_duplicate_lines(sketches, texts, min_jaccard)
    retained_line_numbers = (
        sketches.select(_LINE_KEY)
        .unionByName(
            matches.withColumnRenamed("line_no", "matched"), allowMissingColumns=True
        )
        .repartition(*_DOCUMENT_KEY)
        .groupBy(_DOCUMENT_KEY)
        .agg(
            array_except(collect_list("line_no"), collect_list("matched")).alias("kept")
        )
    )
    rows = docs.select(struct("*").alias("row"), *_document_key_columns())
    lines = col("lines")
    blanks = transform(lines, lambda line, line_no: when(~line.rlike(r"\S"), line_no))
    remaining = transform(
        sort_array(concat("kept", "blanks")), lambda line_no: lines[line_no]
    )
    line_count = zeroifnull(array_size(lines) - F.size("blanks")).cast("long")
    return (
        rows.join(retained_line_numbers, _DOCUMENT_KEY, "left")
        .withColumn("lines", split(col("row.text").cast("string"), "\n"))
        .withColumns(
            {"kept": coalesce("kept", array()), "blanks": array_compact(blanks)}
        )
        .select(
            col("row").withField("text", array_join(remaining, "\n")).alias("row"),
            line_count.alias("n_lines"),
            (line_count - F.size("kept")).alias("n_removed_lines"),
        )
    )


def _document_key_columns() -> list[Column]:
    return [
        seniority().alias("seniority"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def _normalized_lines() -> Column:
    text = col("text")
    has_other_spaces = reduce(or_, map(text.contains, _OTHER_WHITESPACE))
    normalized = when(
        has_other_spaces, regexp_replace(text, f"[{_OTHER_WHITESPACE}]", " ")
    )
    return split(lower(normalized.otherwise(text)), "\n")


def _tokenize_line(line: Column) -> Column:
    return array_except(split(line, " "), lit([""]))


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct line's first occurrence, with the ``hashes`` of its distinct tokens."""
    lines = texts.select(
        *_DOCUMENT_KEY, posexplode(_normalized_lines()).alias("line_no", "line")
    )
    hashed = lines.filter(trim("line") != "").select(
        xxhash64("line").alias("line_hash"),
        xxhash64(lit(1), "line").alias("second_hash"),
        *_LINE_KEY,
        transform(_tokenize_line(col("line")), lambda token: F.hash(token)).alias(
            "hashes"
        ),
    )
    return first_per_key(hashed, ["line_hash", "second_hash"], _LINE_KEY).select(
        *_LINE_KEY, "hashes"
    )


def _build_sketches(lines: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Compute each line's ``id``, line key, ``size``, bitmaps and ``rarest`` tokens.

    Counting and ranking run in one query and reuse one shuffle, so texts are tokenized only once.
    """

    def build_sort_keys(frequencies: Column) -> Column:
        def build_sort_key(token_hash: Column) -> Column:
            frequency = get(frequencies, token_hash.bitwiseAND(RARITY_SLOTS - 1)).cast(
                "long"
            )
            # Spark uses a primitive sort only if the array elements are non-nullable.
            return coalesce(shiftleft(frequency, 32) + token_hash, lit(0))

        return transform("hashes", build_sort_key)

    # The frequency table is referenced once, so the optimizer inlines it and no row carries a copy.
    sorted_tokens = sort_array(let(col("rarities"), build_sort_keys))
    # shiftleft uses only the low six bits of the shift distance.
    flip_bit = "bits ^ shiftleft(1L, h)"
    bitmap = expr(f"aggregate(hashes, 0L, (bits, h) -> {flip_bit})")
    half_bitmap = expr(
        f"aggregate(hashes, 0L, (bits, h) -> if(h < 0, {flip_bit}, bits))"
    )
    size = F.size("hashes")
    sketches = lines.withColumn(
        "rarities", _compute_token_frequencies(lines).scalar()
    ).select(
        *_LINE_KEY,
        size.alias("size"),
        bitmap.alias("bitmap"),
        when(size >= LONG_LINE_TOKENS, half_bitmap).alias("half_bitmap"),
        F.slice(sorted_tokens, 1, size - _ceil_fraction(min_jaccard, size) + 2).alias(
            "rarest"
        ),
    )
    with session_setting(lines.sparkSession, FAST_HASH_MAP_SETTING, str(RARITY_BITS)):
        return stored(sketches.select(monotonically_increasing_id().alias("id"), "*"))


def _compute_token_frequencies(lines: DataFrame) -> DataFrame:
    """Return a single array of token counts per hash slot, log-scaled and capped at 127."""

    def collect_sorted(order_by: str, value: Column) -> Column:
        return sort_array(collect_list(struct(order_by, value.alias("value"))))["value"]

    spark = lines.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(
        num_partitions // PARTITIONS_PER_COUNT, spark.sparkContext.defaultParallelism
    )
    counts = (
        lines.coalesce(num_tasks)
        .select(explode("hashes").alias("token"))
        .groupBy(col("token").bitwiseAND(RARITY_SLOTS - 1).alias("slot"))
        .count()
    )
    log_count = least(ceil(3 * log2(zeroifnull("count") + 1)), lit(127)).cast("tinyint")
    return (
        spark.range(RARITY_SLOTS)
        .select(col("id").cast("int").alias("slot"))
        .join(counts, "slot", "left")
        .groupBy(floor(col("slot") / SLOTS_PER_ROW).alias("row"))
        .agg(collect_sorted("slot", log_count).alias("grades"))
        .agg(flatten(collect_sorted("row", col("grades"))).alias("rarities"))
    )


def _ceil_fraction(fraction: Fraction, size: Column) -> Column:
    """Compute ``ceil(fraction * size)`` using integer arithmetic."""
    scaled = size.cast("long") * fraction.numerator + (fraction.denominator - 1)
    return call_function("div", scaled, lit(fraction.denominator)).cast("int")


def _find_near_duplicate_lines(
    sketches: DataFrame, texts: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return the keys of the distinct lines that are similar to an earlier line."""
    next_token = coalesce(get("rarest", col("position") + 1), lit(0))
    parts = [
        stored(_candidate_postings(sketches, min_jaccard, part))
        for part in range(JOIN_PARTS)
    ]
    postings = stored(
        reduce(DataFrame.union, parts)
        .repartition("id")
        .distinct()
        .join(sketches.select("id", *_LINE_KEY, "rarest"), "id")
        .withColumn("next_token", next_token)
        .drop("rarest")
    )
    candidates_by_doc = postings.groupBy(_DOCUMENT_KEY).agg(
        collect_set(struct("id", "line_no")).alias("wanted")
    )
    candidate_lines = stored(
        texts.join(candidates_by_doc, _DOCUMENT_KEY)
        .select(*_DOCUMENT_KEY, "wanted", _normalized_lines().alias("lines"))
        .select(*_DOCUMENT_KEY, "lines", inline("wanted"))
        .select("id", *_LINE_KEY, col("lines")[col("line_no")].alias("line"))
        .dropDuplicates(_LINE_KEY)
    )

    def find_matches(
        later: DataFrame, earlier: DataFrame, *join_keys: str
    ) -> DataFrame:
        same_keys = [col(f"a.{key}") == col(f"b.{key}") for key in join_keys]
        left_key, right_key = (
            struct(*(f"{side}.{name}" for name in _LINE_KEY)) for side in "ab"
        )
        conditions = [*same_keys, _passes_filters(min_jaccard), right_key < left_key]
        pairs = later.alias("a").join(earlier.alias("b"), conditions)
        pairs = pairs.select("a.id", col("b.id").alias("other"))
        return stored(_verify_pairs(pairs, candidate_lines, min_jaccard))

    blocking_key = ("token", "next_token")
    leaders = stored(
        top_n_per_group(postings, blocking_key, _LINE_KEY, NUM_LEADERS, "rank")
    )
    leader_matches = find_matches(postings, leaders, *blocking_key)
    other_matches = find_matches(
        postings.join(leader_matches, "id", "left_anti"), postings, "token"
    )
    return leader_matches.union(other_matches).select(_LINE_KEY)


def _candidate_postings(
    sketches: DataFrame, min_jaccard: Fraction, part: int
) -> DataFrame:
    """Return the prefix postings that share a token with another line and pass the filters.

    The overlap is a larger fraction of the shorter line of a match, so it needs a shorter prefix.
    """

    def explode_prefixes(min_overlap: Fraction) -> DataFrame:
        prefix = F.slice(
            "rarest", 1, col("size") - _ceil_fraction(min_overlap, col("size")) + 1
        )
        # Keep the table's column order so that both joins reuse one shuffle of the short prefixes.
        rows = sketches.select(
            "id",
            "size",
            *_BITMAP_COLUMNS,
            posexplode(prefix).alias("position", "token"),
        )
        return rows.filter(pmod("token", lit(JOIN_PARTS)) == part)

    def semi_join(
        left: DataFrame, right: DataFrame, size_condition: Column
    ) -> DataFrame:
        same_token = expr("a.token = b.token")
        different_line = expr("a.id != b.id")
        conditions = [
            same_token,
            size_condition,
            _passes_filters(min_jaccard),
            different_line,
        ]
        return left.alias("a").join(right.alias("b"), conditions, "left_semi")

    short_prefixes = explode_prefixes(2 * min_jaccard / (1 + min_jaccard))
    # A token's postings are scanned repeatedly, so use a sort-merge join to keep them contiguous.
    longer = semi_join(
        explode_prefixes(min_jaccard),
        short_prefixes.hint("merge"),
        expr("a.size >= b.size"),
    )
    longer = longer.hint("rebalance")
    return longer.union(semi_join(short_prefixes, longer, expr("a.size <= b.size")))


def _passes_filters(min_jaccard: Fraction) -> Column:
    """Check whether lines ``a`` and ``b`` can be similar if this is their first shared token."""
    size_a = col("a.size").cast("long")
    size_b = col("b.size").cast("long")
    full_xor, half_xor = (
        zeroifnull(expr(f"a.{name} ^ b.{name}")) for name in _BITMAP_COLUMNS
    )
    hamming_distance = bit_count(half_xor) + bit_count(full_xor.bitwiseXOR(half_xor))
    length_ok = (
        least(size_a, size_b) * min_jaccard.denominator
        >= greatest(size_a, size_b) * min_jaccard.numerator
    )
    max_overlap = least(size_a - col("a.position"), size_b - col("b.position"))
    bitmap_ok = _meets_jaccard_threshold(
        size_a + size_b - hamming_distance, 2 * (size_a + size_b), min_jaccard
    )
    return (
        length_ok
        & _meets_jaccard_threshold(max_overlap, size_a + size_b, min_jaccard)
        & bitmap_ok
    )


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, min_jaccard: Fraction
) -> Column:
    return (
        overlap * (min_jaccard.numerator + min_jaccard.denominator)
        >= size_sum * min_jaccard.numerator
    )


def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return the ``id`` and key of each line that is similar to an ``other`` it is paired with."""
    tokens, other_tokens = (
        _tokenize_line(col(name)) for name in ("line", "other_line")
    )
    overlap = F.size(array_intersect("ours", "theirs")).cast("long")
    is_match = _meets_jaccard_threshold(
        overlap, F.size("ours").cast("long") + F.size("theirs"), min_jaccard
    )
    return (
        pairs.distinct()
        .join(lines.select("id", "line").toDF("other", "other_line"), "other")
        .join(lines, "id")
        .select("id", *_LINE_KEY, tokens.alias("ours"), other_tokens.alias("theirs"))
        .groupBy("id", *_LINE_KEY)
        .agg(bool_or(is_match).alias("has_match"))
        .filter("has_match")
        .drop("has_match")
    )
