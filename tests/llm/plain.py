"""Brute-force reference implementations of the operators, not optimised for speed."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import regex


def place(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def words(text: str | None) -> list[str]:
    cjk_scripts = r"\p{Han}\p{Hiragana}\p{Katakana}"
    word_pattern = rf"(?V1)[{cjk_scripts}]|[[\p{{L}}\p{{M}}\p{{N}}]--[{cjk_scripts}]]+"
    tokens = regex.findall(word_pattern, text or "")
    return ["".join(char.lower()[0] for char in token) for token in tokens]


def edit_distance(pattern, text, anywhere: bool = False) -> int:
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def compute_base_counts(text: str | None) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    tokens = re.findall(word_pattern, text := text or "")
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(tokens[pos : pos + 8]) for pos in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(tokens) < 20 or 100 * num_repeated > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def without_repeated_bytes(rows, length: int):
    """Yield each row's id, size in bytes, removed spans and remaining bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, data in sorted(encoded, key=lambda row: place(row[0])):
        for pos in range(len(data) - length + 1):
            first_seen.setdefault(data[pos : pos + length], place(doc_id))
    for doc_id, data in encoded:
        mask = [False] * len(data)
        for pos in range(len(data) - length + 1):
            if first_seen[data[pos : pos + length]] < place(doc_id):
                mask[pos : pos + length] = [True] * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), mask.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        yield doc_id, len(data), tuple((run[0], run[-1] + 1) for run in runs), remaining


def remove_repeated_lines(documents, threshold: float = 0.8):
    """Yield (id, cleaned text, line count, removed count) for each (id, text) in corpus order."""
    seen_token_sets = set()
    for doc_id, text in documents:
        output_lines, num_lines, num_removed = [], 0, 0
        for line in (text or "").split("\n"):
            tokens = frozenset(re.findall(r"[^\x20\x09-\x0D]+", line.lower()))
            candidates = (
                other
                for other in seen_token_sets
                if len(other) >= threshold * len(tokens) - 1
            )
            is_duplicate = tokens and any(
                len(tokens & c) / len(tokens | c) >= threshold for c in candidates
            )
            num_lines = num_lines + bool(tokens)
            num_removed = num_removed + bool(is_duplicate)
            output_lines += [] if is_duplicate else [line]
            seen_token_sets.add(tokens)
        yield doc_id, text and "\n".join(output_lines), num_lines, num_removed


def cluster_near_duplicates(rows, threshold: float = 0.8, smoothing: float = 0.01):
    """Return each row's id and the smallest id in its near-duplicate cluster."""
    texts = list({text or "" for _, text in rows})
    counts, inverted_index = [], defaultdict(list)
    for idx, tokens in enumerate(map(words, texts)):
        starts = range(max(len(tokens) - 4, bool(tokens)))
        counts.append(Counter(tuple(tokens[pos : pos + 5]) for pos in starts))
        for shingle in counts[-1]:
            inverted_index[shingle].append(idx)

    prior = smoothing * len(texts)
    totals, overlaps = Counter(), Counter()
    for shingle, postings in inverted_index.items():
        idf = 1 + math.log((len(texts) + prior) / (len(postings) + prior))
        totals.update({idx: idf * counts[idx][shingle] for idx in postings})
        for a, b in combinations(postings, 2):
            overlaps[a, b] += idf * min(counts[a][shingle], counts[b][shingle])

    labels = list(range(len(texts)))
    for (a, b), overlap in overlaps.items():
        if (
            labels[a] != labels[b]
            and overlap / (totals[a] + totals[b] - overlap) >= threshold - 1e-9
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    label_by_text = dict(zip(texts, labels))
    min_id_by_label = {}
    for doc_id, text in sorted(rows, key=lambda row: place(row[0])):
        min_id_by_label.setdefault(label_by_text[text or ""], doc_id)
    return [
        (doc_id, min_id_by_label[label_by_text[text or ""]]) for doc_id, text in rows
    ]
