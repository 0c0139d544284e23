"""Small test corpora. All text is synthetic, including the corrupted and junk text."""

import random
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ren tu vé sha or ün pe da xi bo nel ast ri".split()

# Column names that the operators use internally, plus a dotted name that requires quoting.
CONFLICTING_COLUMNS = "row digest seniority document lines kept size spans leaks class_id block a.b".split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def apply_random_edits(
    text: str, num_edits: int, seed: int, edit_types: str = "rid"
) -> str:
    """Randomly replace (r), insert (i) or delete (d) words, as allowed by ``edit_types``."""
    rng, result = random.Random(seed), text.split()
    for pos in sorted(rng.sample(range(len(result)), num_edits), reverse=True):
        new_word = f"new{seed}x{pos}"
        replacements = {"r": [new_word], "i": [new_word, result[pos]], "d": []}
        result[pos : pos + 1] = replacements[rng.choice(edit_types)]
    return " ".join(result)


def edge_case_rows(
    long_text_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return nulls, blanks, duplicate rows and ids, extreme ids, rare characters and a long text."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\r\n"),
        (None, None),
        (None, random_text(901, 70)),
        (None, random_text(902, 70)),
        (904, random_text(902, 70)),
        (905, random_text(903, 80)),
        (905, random_text(903, 80)),
        (905, random_text(904, 60) + "\n" + random_text(903, 80)),
        (-(2**63), "one"),
        (2**62, "one"),
        (
            906,
            "\x00a\x1cb\x85c\u00a0d\u2003e e\u0301 İ ǅ ß 日本語のテキスト 🙂🙂 it's 12½ <|endoftext|>x",
        ),
        (907, "!!! ... ???"),
        (908, "ab" * 400),
        (909, "b" + "ab" * 300),
        (910, random_text(905, long_text_words)),
    ]


def make_documents_df(spark, rows, add_conflicts: bool = True) -> DataFrame:
    """Create a documents DataFrame with a few partitions and optional conflicting columns."""
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return docs_df.select(
        "*",
        *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS if add_conflicts],
    )


def to_multiset(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
