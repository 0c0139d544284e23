"""Test BPE encoding against tiktoken, and decoding against the original text."""

import random
from hashlib import sha256
from unicodedata import category

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import col, lit

from forecourt.llm import arrays, byte_pairs, queries
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    edge_case_rows,
    random_text,
)


@pytest.fixture(scope="module")
def ranks(vocabularies):
    return byte_pairs.read_ranks(vocabularies / queries.RANK_FILE)


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test",
        pat_str=byte_pairs.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    ).encode_ordinary


def run_round_trips(spark, rows, ranks, **options):
    encoded_df = byte_pairs.encode(make_documents_df(spark, rows), ranks, **options)
    decoded_df = encoded_df.withColumn(
        "bytes", byte_pairs.decode(col("token_ids"), ranks)
    )
    return to_multiset(
        (doc_id, tuple(ids), bytes(data)) for doc_id, ids, data in decoded_df.collect()
    )


def expected_round_trips(rows, ranks):
    encode = make_tiktoken_encoder(ranks)
    return to_multiset(
        (doc_id, tuple(encode(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_job_matches_tiktoken_on_sample_data(spark, medium, sample_docs, ranks):
    encode = make_tiktoken_encoder(ranks)
    expected = []
    for doc_id, text in sample_docs:
        joined_ids = ",".join(map(str, ids := encode(text)))
        digests = [sha256(value.encode()).hexdigest() for value in (joined_ids, text)]
        expected.append((doc_id, len(ids), *digests))
    assert to_multiset(queries.byte_bpe(spark, medium)) == to_multiset(expected)


def test_round_trips_edge_cases_and_long_words_across_blocks(spark, ranks):
    limit = byte_pairs.MAX_FOLD_CHARS
    texts = [
        "a" * 20_001,
        " " * 700 + "x",
        random_text(1, 3000).replace(" ", ""),
        "they'LL  \n\n we'll ",
    ]
    texts += [char * count for char in "a=𝔘🙂" for count in (1, 2, 3, limit, limit + 1)]
    rows = edge_case_rows() + list(enumerate(texts))
    assert run_round_trips(
        spark, rows, ranks, block_bytes=5_000
    ) == expected_round_trips(rows, ranks)


def test_round_trips_unicode_whitespace_when_blocks_are_split(
    spark, ranks, monkeypatch
):
    monkeypatch.setattr(byte_pairs, "BLOCK_WORDS", 300)
    monkeypatch.setattr(arrays, "PORTION_BYTES", 500)
    whitespace = [char for char in map(chr, range(0x3001)) if char.isspace()]
    rng = random.Random(0)
    fragments = [*whitespace, *" " * 20, *"aé1!€£" * 3, "'s"]
    rows = [(size, "".join(rng.choices(fragments, k=size))) for size in range(200)]
    assert run_round_trips(spark, rows, ranks) == expected_round_trips(rows, ranks)
    assert run_round_trips(spark, rows[:1], ranks) == expected_round_trips(
        rows[:1], ranks
    )


def test_block_does_not_retain_input_batches_or_texts(ranks):
    text, retained_bytes = random_text(1, 1000), []

    def generate_batches():
        baseline_bytes = pa.total_allocated_bytes()
        for _ in range(8):
            batch = pa.record_batch({"doc_id": range(100), "text": [text] * 100})
            yield pa.ipc.read_record_batch(batch.serialize(), batch.schema)
        retained_bytes.append(pa.total_allocated_bytes() - baseline_bytes)

    (block,) = byte_pairs._iter_blocks(
        ranks, byte_pairs.BLOCK_BYTES, generate_batches()
    )
    assert len(block["docs"].values) == 800
    assert retained_bytes[0] < 800 * len(text) / 2


def test_query_plan_does_not_inline_merge_table(spark, ranks, capsys):
    byte_pairs.encode(make_documents_df(spark, [(1, "some text")]), ranks).explain(
        "formatted"
    )
    plan_chars = len(capsys.readouterr().out)
    assert 0 < plan_chars < 200_000


def test_round_trips_characters_across_unicode(spark, ranks):
    # Skip code points unassigned in Python: whether they are letters depends on each library's
    # Unicode version.
    chars = [
        char
        for char in map(chr, range(0, 0x34000, 7))
        if category(char) not in ("Cn", "Cs")
    ]
    rows = [
        (start, "".join(f"{char}'s" for char in chars[start::20]))
        for start in range(20)
    ]
    assert run_round_trips(spark, rows, ranks) == expected_round_trips(rows, ranks)


def test_ranks_out_of_training_order_match_tiktoken(spark):
    rng = random.Random(0)
    tokens = sorted(
        {"".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(150)}
    )
    rng.shuffle(tokens)
    vocab = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocab)}
    rows = [(size, "".join(rng.choices("abc", k=size))) for size in range(1, 320, 3)]
    assert run_round_trips(spark, rows, ranks) == expected_round_trips(rows, ranks)


def test_merge_buckets_are_small_with_unique_right_token_ids(ranks):
    buckets = [bucket for bucket in byte_pairs._build_merge_buckets(ranks) if bucket]
    sizes = [len(bucket) for bucket in buckets]
    assert [
        len({entry & byte_pairs.FIELD for entry in bucket}) for bucket in buckets
    ] == sizes
    assert sum(size * size for size in sizes) / sum(sizes) < 2


def test_byte_pair_codes_do_not_cross_word_boundaries():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"ab": 256, b"ba": 257}
    start = ~byte_pairs._bucket_mask(ranks)
    a = ~ord("a")
    b = ~ord("b")
    codes = byte_pairs._encode_byte_codes(
        pa.array([b"aba", b"bab", b"ab", b"b"]), ranks
    )
    assert codes.to_pylist() == [
        [start, 0, 1, a],
        [start, 1, 0, b],
        [start, ~256],
        [start, b],
    ]


def test_decode_skips_unknown_token_ids(spark, ranks):
    ids = lit([ranks[b"a"], 999_999, -1, ranks[b"\xff"]])
    assert spark.range(1).select(byte_pairs.decode(ids, ranks)).first()[0] == b"a\xff"


def test_rejects_vocabulary_missing_single_byte_tokens(tmp_path):
    (tmp_path / "few.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every single byte"):
        byte_pairs.read_ranks(tmp_path / "few.tiktoken")
