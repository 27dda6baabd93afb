"""Test lossless sequence packing and compare differencing with a reference implementation on synthetic data."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nutrilake.llm.differencing import partition_balanced, pack_windows
from nutrilake.llm.packing import PackingConfig, pack_sequences, piece_manifest
from nutrilake.llm.queries import VOCABULARY_FILE, corpus_encoder
from nutrilake.llm.tokenizing import Encoder
from tests.llm.corpus import generate_prose, make_parquet_df, with_clashing_columns
from tests.support import assert_same_rows, physical_plan

EDGE_CASE_FRAGMENTS = [*" \t\n\v\x1c\x85\xa0́̌JΣİß'.,1", "'s", "<|endoftext|>", "word"]
encoder = cache(corpus_encoder)


@cache
def tokenizer(name: str = VOCABULARY_FILE) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def plain_ids(text: str | None, *more: int, name: str = VOCABULARY_FILE) -> bytes:
    return np.array(
        [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, *more],
        "<u4",
    ).tobytes()


def reference_differencing(sizes: list[int], count: int) -> list[int]:
    partitions = [[0] * (count - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        *partitions, left, right = sorted(
            partitions, key=lambda sums: sums[-1] - sums[0]
        )
        partitions.append(sorted(a + b for a, b in zip(left, reversed(right))))
    return [total for total in partitions[0] if total]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encoder().encode(pa.array(texts, pa.string())) == list(map(plain_ids, texts))


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    name, text = "byte_bpe_50k.json", "two  words\n"
    bpe_encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    assert bpe_encoder.encode(pa.array([text, None])) == [
        plain_ids(text, name=name),
        b"",
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 7, 40, 70])
def test_differencing_matches_reference(count):
    sizes = random.Random(count).sample(range(1, 10**12), 60)
    windows = partition_balanced(sizes, count)
    assert sorted(total for total, _ in windows) == reference_differencing(sizes, count)
    assert all(
        total == sum(sizes[index] for index in members) for total, members in windows
    )


def test_window_count_increases_until_all_windows_fit_capacity():
    assert sorted(total for total, _ in partition_balanced([8, 7, 6, 5, 4], 2)) == [
        14,
        16,
    ]
    for capacity, count in ((16, 2), (15, 3)):
        windows = pack_windows([8, 7, 6, 5, 4], capacity, max_padding=0.02)
        assert (len(windows), sum(map(len, windows))) == (count, 5)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 25)), st.sampled_from([0.0, 0.02, 0.5]))
def test_packs_each_token_exactly_once_within_capacity(sizes, max_padding):
    windows = pack_windows(sizes, 20, max_padding)
    positions = [
        [
            (item, start + offset)
            for item, start, size in parts
            for offset in range(size)
        ]
        for parts in windows
    ]
    assert all(0 < len(window) <= 20 for window in positions)
    assert sorted(sum(positions, [])) == [
        (item, offset) for item, size in enumerate(sizes) for offset in range(size)
    ]


def test_packing_round_trips_documents_with_low_padding(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        generate_prose("long", 100_000),
        *[generate_prose(n, int(rng.lognormvariate(3, 1))) for n in range(900)],
    ]
    sequences = pack_sequences(
        with_clashing_columns(make_parquet_df(spark, enumerate(texts))),
        encoder(),
        PackingConfig(256, 2, 300),
    )
    assert "Exchange" not in physical_plan(sequences)
    rows = sequences.collect()
    pieces_by_doc = defaultdict(dict)
    manifest = []
    for row in rows:
        next_offset = 0
        for doc_id, start, length, doc_tokens, offset in row.pieces:
            assert offset == next_offset
            pieces_by_doc[doc_id][start] = ids = bytes(
                row.token_ids[4 * offset : 4 * (next_offset := offset + length)]
            )
            manifest.append(
                (
                    doc_id,
                    start,
                    length,
                    zlib.crc32(ids),
                    doc_tokens,
                    row.sequence_id,
                    offset,
                )
            )
        assert next_offset == row.n_tokens == len(row.token_ids) / 4 <= 256

    expected_ids = {doc_id: plain_ids(text, 2) for doc_id, text in enumerate(texts)}
    assert {
        doc_id: b"".join(ids for _, ids in sorted(pieces.items()))
        for doc_id, pieces in pieces_by_doc.items()
    } == expected_ids
    assert all(
        expected_ids[doc_id][4 * start :].startswith(pieces_by_doc[doc_id][start])
        for doc_id, start, *_ in manifest
    )
    assert all(len(expected_ids[piece[0]]) == 4 * piece[4] for piece in manifest)
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert (
        sum(row.n_tokens for row in rows)
        == sum(map(len, expected_ids.values())) / 4
        > 0.98 * 256 * len(rows)
    )
    assert_same_rows(piece_manifest(sequences), manifest)


def test_documents_just_over_half_sequence_length_pack_efficiently(spark):
    docs = make_parquet_df(spark, [(n, "word " * 130) for n in range(400)])
    assert (
        pack_sequences(docs, encoder(), PackingConfig(256)).count()
        < 1.05 * 400 * 131 / 256
    )


def test_packs_duplicate_rows_and_null_ids(spark):
    pieces = piece_manifest(
        pack_sequences(
            make_parquet_df(spark, [(1, "word"), (1, "word"), (None, None)]), encoder()
        ),
        True,
    )
    assert_same_rows(
        pieces.selectExpr("doc_id", "length", "length(token_ids)"),
        [(1, 2, 8), (1, 2, 8), (None, 1, 4)],
    )


def test_handles_empty_input(spark):
    assert pack_sequences(make_parquet_df(spark, []), encoder()).collect() == []


class BatchSizeEncoder:
    """Stub encoder that returns, for each text, one token ID per megabyte of the input batch."""

    def encode(self, texts: pa.Array) -> list[bytes]:
        return [bytes(4 * (texts.get_total_buffer_size() >> 20))] * len(texts)


def test_tokenizer_batch_size_is_bounded_in_new_session(spark):
    docs = (
        spark.newSession()
        .range(0, 3000, 1, 1)
        .selectExpr("id AS doc_id", "repeat('word ', 2000) AS text")
    )
    pieces = piece_manifest(pack_sequences(docs, BatchSizeEncoder()))
    doc_count, max_batch_mb = pieces.selectExpr(
        "count(DISTINCT doc_id)", "max(doc_tokens) - 1"
    ).first()
    assert doc_count == 3000
    assert 1 <= max_batch_mb <= 4
