"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import struct
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from nutrilake.llm.words import lengths_to_offsets

ID_TYPE = np.dtype("<u4")
# Each worker caches words and their token ids until it reaches this size. Frequent words tend to be cached first.
CACHE_BYTES = 32 << 20


class Encoder:
    """A tokenizer that is serialized with the job, so executors do not need access to its vocabulary file.

    Use ``by_word`` for tokenizers that discard whitespace and never use context across it. Their output is the
    concatenation of each word's token ids, so words can be encoded once and cached, which is several times faster.
    """

    def __init__(self, path: str, by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word
        self._known = pa.table(
            {
                "word": pa.array([], pa.large_string()),
                "ids": pa.array([], pa.large_binary()),
            }
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so the library's own threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Encode each text as little-endian 32-bit token ids, adding no special tokens. Nulls are treated as empty."""
        texts = texts.fill_null("")
        if not self._by_word:
            return self._encode_each(texts.to_pylist())
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary.cast(pa.large_string())).take(
            dict_encoded.indices
        )
        data = memoryview(ids.buffers()[2])
        offsets = lengths_to_offsets(pc.binary_length(ids))[
            lengths_to_offsets(pc.list_value_length(words))
        ]
        return [bytes(data[start:end]) for start, end in pairwise(offsets.tolist())]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words))
        uncached_words = words.filter(
            pc.invert(pc.is_in(words, cache_hits["word"].combine_chunks()))
        )
        encoded = self._encode_each(
            uncached_words.to_numpy(zero_copy_only=False).tolist()
        )
        new_entries = pa.table([uncached_words, encoded], schema=self._known.schema)
        if len(new_entries) and self._known.nbytes < CACHE_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])
        lookup = pa.concat_tables([cache_hits, new_entries])
        return (
            lookup["ids"]
            .take(pc.index_in(words, lookup["word"].combine_chunks()))
            .combine_chunks()
        )

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        batches = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batched(texts, 64)
        )
        return [
            _ids_to_bytes(encoding.ids)
            for encodings in batches
            for encoding in encodings
        ]


def _ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
