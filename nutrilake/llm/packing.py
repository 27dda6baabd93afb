"""Pack tokenized documents into training sequences of bounded length with little padding.

Long documents are first split into full-length sequences. The remaining pieces are grouped into blocks, and each block
is partitioned into sequences of near-equal length by multiway differencing. Each task packs its own input rows, so no
shuffle is needed and memory use is bounded by one block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nutrilake.llm.differencing import pack_windows
from nutrilake.llm.tokenizing import ID_TYPE, Encoder
from nutrilake.llm.words import limit_text_batches, slice_by_bytes

_SEQUENCE_SCHEMA = """n_tokens bigint, token_ids binary,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"""
_SEQUENCES_PER_BATCH = 256
_ENCODE_BATCH_BYTES = 3 << 20


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of at most ``capacity`` tokens, with ``end_id`` appended to each document.

    Pieces are balanced in blocks of ``block_pieces``. Larger blocks use more memory and slightly reduce padding. A
    document that fits in one sequence is split only if its block's padding ratio would otherwise exceed ``max_padding``.
    """

    capacity: int = 4096
    end_id: int = 2
    block_pieces: int = 4096
    max_padding: float = 0.02


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, start: int, length: int) -> _Piece:
        ids = self.ids[start * ID_TYPE.itemsize : (start + length) * ID_TYPE.itemsize]
        return self._replace(start=self.start + start, length=length, ids=ids)


def pack_sequences(
    docs: DataFrame, encoder: Encoder, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per packed sequence with a unique ``sequence_id``, ``n_tokens``, ``token_ids`` and ``pieces``.

    Token ids are little-endian 32-bit integers. Each piece maps ``length`` tokens from position ``start`` in a document
    to ``offset`` in the sequence, and every token belongs to exactly one piece. Null or empty text encodes to just the
    end token. All rows are packed, including duplicates and rows with a null id. Length ties are broken by row order.
    """
    limit_text_batches(docs.sparkSession)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    schema = StructType.fromDDL(_SEQUENCE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _pack_pieces(
            _encode_pieces(batches, broadcast_encoder.value, config), config
        )
        for records in batched(
            map(_sequence_to_record, sequences), _SEQUENCES_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(records), arrow_schema)
        # The worker outlives the task, and Arrow's memory pool would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()

    packed = docs.select("doc_id", "text").mapInArrow(pack_partition, schema)
    return packed.select(monotonically_increasing_id().alias("sequence_id"), "*")


def piece_manifest(sequences: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return one row per piece with the CRC-32 of its packed token ids, plus ``token_ids`` if ``with_ids`` is set."""
    bytes_per_id = ID_TYPE.itemsize
    ids_sql = f"substring(token_ids, int(piece.offset) * {bytes_per_id} + 1, int(piece.length) * {bytes_per_id})"
    pieces = sequences.selectExpr(
        "sequence_id",
        f"inline(transform(pieces, piece -> struct(piece, {ids_sql} AS ids)))",
    )
    columns = [
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    manifest = pieces.select("sequence_id", "piece.*", "ids").selectExpr(
        *columns, "ids AS token_ids"
    )
    return manifest if with_ids else manifest.drop("token_ids")


def _encode_pieces(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, config: PackingConfig
) -> Iterator[_Piece]:
    end_token = np.array(config.end_id, ID_TYPE).tobytes()
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], _ENCODE_BATCH_BYTES):
            for doc_id, encoded in zip(
                batch["doc_id"][chunk].to_pylist(), encoder.encode(batch["text"][chunk])
            ):
                num_tokens = len(encoded) // ID_TYPE.itemsize + 1
                document = _Piece(
                    doc_id, 0, num_tokens, num_tokens, encoded + end_token
                )
                for start in range(0, num_tokens, config.capacity):
                    yield document.part(start, min(config.capacity, num_tokens - start))


def _pack_pieces(
    pieces: Iterable[_Piece], config: PackingConfig
) -> Iterator[list[_Piece]]:
    for block in batched(pieces, config.block_pieces):
        yield from ([piece] for piece in block if piece.length == config.capacity)
        short_pieces = [piece for piece in block if piece.length < config.capacity]
        for parts in pack_windows(
            [piece.length for piece in short_pieces],
            config.capacity,
            config.max_padding,
        ):
            yield [
                short_pieces[index].part(start, length)
                for index, start, length in parts
            ]


def _sequence_to_record(sequence: list[_Piece]) -> dict:
    piece_records, offset = [], 0
    for piece in sequence:
        piece_records.append(
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
        )
        offset += piece.length
    return {
        "n_tokens": offset,
        "token_ids": b"".join(piece.ids for piece in sequence),
        "pieces": piece_records,
    }
