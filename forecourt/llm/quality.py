"""Document quality filtering with two fixed rules and boosted trees over text statistics.

The statistics use no language-specific word lists. Words are split on ASCII whitespace. Only training
collects rows to the driver, and only a bounded sample; scoring is a single pass with no shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from forecourt.llm import arrays
from forecourt.llm.boosting import BoostedTrees
from forecourt.llm.corpus import text_or_empty

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
SHORT_WORD_CHARS = 3

MAX_EXAMPLES = 50_000
MIN_SCORE = 0.5

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each feature is a ratio of two counts: (numerator, denominator, monotonic constraint).
# The constraint on the score is increasing (1), decreasing (-1) or none (0).
FEATURES = (
    ("n_words", "one", 1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_short_words", "n_words", 0),
    ("n_sentence_ends", "n_words", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_symbols", "n_words", -1),
    ("n_exclamations", "n_words", -1),
    ("n_upper_words", "n_words", -1),
    ("n_stutters", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> BoostedTrees | None:
    """Fit boosted trees to ``labels`` (doc_id, quality 0 or 1). Return None if a class is missing.

    At most ``max_examples`` labelled documents are sampled by a hash of the id, which bounds the
    data that is broadcast and collected. Null labels and labels with no matching document are
    ignored, and a document with conflicting labels is treated as low quality.
    """
    sample_order = xxhash64("doc_id"), "doc_id"
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg((F.min(col("quality").cast("int")) > 0).alias("is_good"))
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_examples)
    )

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        features = _build_feature_matrix(compute_text_counts(texts))
        return arrays.to_list_array(
            features.ravel(), np.arange(len(features) + 1) * len(FEATURES)
        )

    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id", "is_good", extract_features(text_or_empty()).alias("features")
        )
        .groupBy("doc_id", "is_good")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    is_good = examples["is_good"].to_numpy()
    if is_good.all() or not is_good.any():
        return None
    features = arrays.flatten_list_array(examples["features"])[0].reshape(
        len(is_good), -1
    )
    return BoostedTrees.fit(
        features, is_good, [constraint for *_, constraint in FEATURES]
    )


def score_quality(
    docs: DataFrame, model: BoostedTrees | None, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, ``base_failed``, the model's ``quality_score`` and the ``kept`` flag.

    A text fails the base rules if it has fewer than 20 words (including null and empty texts) or
    if over 30% of its words are in repeated 8-grams. Otherwise it is kept if it scores at least
    ``min_score``; without a model, every score is 1. Each row is scored independently on its full
    text, regardless of its id.
    """
    verdict = _build_verdict_column(model, min_score)
    output_columns = (*COUNT_COLUMNS, "base_failed", "kept", "quality_score")
    return docs.withColumns({name: verdict[name] for name in output_columns})


def filter_by_quality(
    docs: DataFrame, model: BoostedTrees | None, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, without adding columns."""
    return docs.filter(_build_verdict_column(model, min_score)["kept"])


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all counts used by the rules and features. ``texts`` must not contain nulls."""
    sizes = pc.binary_length(texts).to_numpy()
    chunk_counts = [
        _word_counts(texts[chunk]) | _line_counts(texts[chunk])
        for chunk in arrays.batch_slices(sizes)
    ]
    return {
        name: np.concatenate([counts[name] for counts in chunk_counts])
        for name in chunk_counts[0]
    }


def _build_verdict_column(model: BoostedTrees | None, min_score: float) -> Column:
    count_schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)

    @arrow_udf(
        f"{count_schema}, base_failed boolean, kept boolean, quality_score double"
    )
    def score_texts(texts: pa.Array) -> pa.Array:
        counts = compute_text_counts(texts)
        n_words = counts["n_words"]
        n_repeat_words = counts["n_repeat_words"]
        failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        score = (
            model.chances(_build_feature_matrix(counts))
            if model
            else np.ones(len(texts))
        )
        fields = {name: counts[name] for name in COUNT_COLUMNS}
        fields.update(
            base_failed=failed, kept=~failed & (score >= min_score), quality_score=score
        )
        return pa.record_batch(fields).to_struct_array()

    return score_texts(text_or_empty())


def _build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    counts = counts | {"one": 1}
    return np.column_stack(
        [counts[num] / np.maximum(counts[denom], 1) for num, denom, _ in FEATURES]
    )


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    tokens = pc.ascii_split_whitespace(texts)
    vocabulary, word_ids, text_idx = _dictionary_encode(
        tokens, pc.not_equal(tokens.flatten(), "")
    )
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    vocab_bytes, vocab_offsets = arrays.to_byte_buffer(vocabulary)
    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    word_stats = {
        "word_chars": word_lengths,
        "n_symbols": arrays.sums(np.isin(vocab_bytes, list(SYMBOLS)), vocab_offsets),
        "n_exclamations": arrays.sums(vocab_bytes == ord("!"), vocab_offsets),
        "n_short_words": word_lengths <= SHORT_WORD_CHARS,
        "n_sentence_ends": vocab_bytes[vocab_offsets[1:] - 1] == ord("."),
        "n_upper_words": pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False)
        & (word_lengths > 1),
    }
    return {
        name: arrays.sums(values[word_ids], offsets)
        for name, values in word_stats.items()
    } | {
        "n_words": np.diff(offsets),
        "n_distinct_words": _count_distinct_per_text(word_ids, text_idx, len(texts)),
        "n_stutters": arrays.sums(
            ~(arrays.run_start_mask(word_ids) | arrays.run_start_mask(text_idx)),
            offsets,
        ),
        "n_repeat_words": arrays.sums(
            _is_in_repeated_window(word_ids, text_idx, offsets), offsets
        ),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    _, line_ids, text_idx = _dictionary_encode(
        lines, pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    )
    n_lines = np.bincount(text_idx, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - _count_distinct_per_text(line_ids, text_idx, len(texts)),
    }


def _dictionary_encode(
    tokens: pa.Array, mask: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Encode the tokens selected by ``mask``, returning the dictionary, token ids and text indices."""
    encoded = tokens.flatten().filter(mask).dictionary_encode()
    text_idx = pc.list_parent_indices(tokens).filter(mask)
    return (
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.int64),
        text_idx.to_numpy(),
    )


def _count_distinct_per_text(
    token_ids: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    pairs = np.sort(text_idx << 32 | token_ids)
    return np.bincount(pairs[arrays.run_start_mask(pairs)] >> 32, minlength=n_texts)


def _is_in_repeated_window(
    word_ids: np.ndarray, text_idx: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    starts = arrays.window_starts(offsets, REPEAT_WINDOW)
    window_hashes = arrays.rolling_hashes(
        arrays.splitmix64(text_idx << 32 | word_ids), REPEAT_WINDOW
    )[starts]
    _, inverse, counts = np.unique(
        window_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts[counts[inverse] > 1, None] + np.arange(REPEAT_WINDOW)] = True
    return is_repeated
