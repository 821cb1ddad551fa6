"""SentencePiece encoding and decoding, with chunks deduplicated before encoding.

A chunk is a word with its leading whitespace markers. If no piece spans a word boundary, a text's
token ids are the concatenation of its chunks' ids, so each distinct chunk in the corpus only needs
to be encoded once:

1. Documents are batched into blocks. Each block is dictionary-encoded as its distinct chunks plus
   the chunk index at each position in its texts.
2. Chunks are hash-partitioned into shards. Each shard encodes a chunk on first occurrence and
   caches the result. A block requests each chunk only once, however frequent, which avoids skew.
3. The token ids are shuffled back to their blocks and joined to the positions. Blocks are
   bucketed, so the positions, which make up most of the data, are never shuffled.
"""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from sentencepiece import SentencePieceProcessor

from paperpulse.llm.batches import (
    split_at_offsets,
    lengths_to_offsets,
    slice_by_size,
    split_batches,
    utf8_bytes,
    valid_text,
)
from paperpulse.operators.sizing import get_shuffle_partitions
from paperpulse.session import temporary_settings
from paperpulse.sources.workspace import materialize_bucketed

DEFAULT_MODEL = "piece_bpe_32k.model"
BLOCK_BYTES = 8 * 1024 * 1024

_MARKER = "▁"
_MARKER_BYTES = _MARKER.encode()
_SEPARATOR = b"\xff"  # Never occurs in valid UTF-8
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_SLICE = 512 * 1024
_REQUEST_COMPRESSION_LEVEL = 9
_MAX_TABLE_BYTES = 128 * 1024 * 1024
_BLOCK_COLUMNS = (
    "requests array<struct<shard int, chunks binary>>, shards binary, positions binary, "
    "lengths binary"
)


def default_model_path() -> str:
    """Return the default model's path, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def encode_texts(
    docs: DataFrame,
    model_path: str,
    *,
    round_trip: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace ``text`` with its token ``ids``, without BOS or EOS tokens.

    ``round_trip`` adds the ``decoded`` text. This uses far less memory than applying
    ``decoded_text`` to the result, which needs a second Python process per task.

    Returns one row per input row with the other columns unchanged, so rows with null ids and
    duplicate rows are preserved. Existing columns with the same names as the new ones are
    overwritten. Null or empty text yields no token ids, texts longer than ``block_bytes`` are
    encoded in full, and empty input produces empty output. Row order is preserved within a block,
    but block order is not guaranteed.

    Raises ``ValueError`` if the model's pieces can span whitespace.
    """
    model = Path(model_path).read_bytes()
    _check_splits_at_markers(SentencePieceProcessor(model_proto=model))
    shards = get_shuffle_partitions(docs.sparkSession)
    # The placeholder text keeps the struct non-empty when there are no other columns.
    passthrough = F.struct("*").withField("text", F.lit(""))
    new_fields = StructType.fromDDL(
        "ids array<int>" + (", decoded string" if round_trip else "")
    )
    docs = docs.drop(*new_fields.names)
    texts = docs.select(passthrough.alias("row"), valid_text())
    row_schema = texts.schema["row"].dataType.toNullable()

    block_schema = StructType.fromDDL(_BLOCK_COLUMNS).add("rows", ArrayType(row_schema))
    blocks = texts.mapInArrow(
        partial(_build_blocks, model, shards, block_bytes), block_schema
    )
    blocks = blocks.withColumn("block", F.monotonically_increasing_id())
    with temporary_settings(
        docs.sparkSession, {_BATCH_BYTES_SETTING: str(block_bytes)}
    ):
        blocks = materialize_bucketed(blocks, "block")
    responses = (
        blocks.select(F.col("block").alias("asker"), F.inline("requests"))
        .repartitionById(shards, "shard")
        .mapInArrow(
            partial(_encode_chunks, model),
            "asker long, shard int, ids binary, lengths binary",
        )
    )
    result_schema = StructType([*docs.drop("text").schema.toNullable(), *new_fields])
    positions = blocks.drop("requests").groupBy("block")

    def assemble_rows(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        rows = _join_ids(block, block_responses)
        if not round_trip:
            return rows
        processor = SentencePieceProcessor(model_proto=model)
        return rows.append_column("decoded", _decode(processor, rows["ids"].chunk(0)))

    return positions.cogroup(responses.groupBy("asker")).applyInArrow(
        assemble_rows, result_schema
    )


def decoded_text(ids: Column, model_path: str) -> Column:
    """Decode an array of token ids to text. Null and empty arrays decode to ``""``."""
    model = Path(model_path).read_bytes()

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        return (_decode(processor, batch) for batch in batches)

    return F.arrow_udf(decode, "string")(ids)


def _decode(processor: SentencePieceProcessor, id_lists: pa.Array) -> pa.Array:
    end_offsets = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    sequences = np.split(id_lists.flatten().to_numpy(), end_offsets[:-1])
    return pa.array(
        [processor.decode(ids.tolist()).encode() for ids in sequences], pa.string()
    )


def _check_splits_at_markers(processor: SentencePieceProcessor) -> None:
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    marks_word_starts = (
        processor.normalize("a b") == f"{_MARKER}a{_MARKER}b" and _MARKER in pieces
    )
    if not marks_word_starts or any(
        _MARKER in piece.lstrip(_MARKER) for piece in pieces
    ):
        raise ValueError(
            "The model must mark the start of every word and have no piece across one"
        )


def _build_blocks(
    model: bytes, shards: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=model)
    for batch in split_batches(batches, block_bytes):
        chunks, positions, lengths = _index_chunks(processor, batch["text"])
        shard_ids = np.fromiter(map(xxhash.xxh32_intdigest, chunks), np.uint32) % shards
        order = np.argsort(shard_ids, kind="stable")
        target_shards, offsets = np.unique(shard_ids[order], return_index=True)
        requests = [
            (
                shard,
                zstandard.compress(_SEPARATOR.join(group), _REQUEST_COMPRESSION_LEVEL),
            )
            for shard, group in zip(
                target_shards.tolist(), np.split(chunks[order], offsets[1:])
            )
        ]
        request_type = pa.struct({"shard": pa.int32(), "chunks": pa.binary()})
        yield pa.record_batch(
            {
                "requests": pa.array([requests], pa.list_(request_type)),
                "shards": [_pack(shard_ids)],
                "positions": [_pack(positions)],
                "lengths": [_pack(lengths)],
                "rows": pa.ListArray.from_arrays([0, len(batch)], batch["row"]),
            }
        )


def _index_chunks(
    processor: SentencePieceProcessor, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode the chunks of ``texts``.

    Returns the distinct chunks by descending frequency, the chunk index at each position, and the
    number of chunks per text.
    """
    slices = slice_by_size(pc.binary_length(texts), _BYTES_PER_SLICE)
    chunks, lengths = zip(*(_split_at_markers(processor, texts[slc]) for slc in slices))
    chunks = pa.chunked_array(chunks)
    unique_chunks, counts = pc.value_counts(chunks).flatten()
    # Assign small indices to frequent chunks so that the positions compress well.
    unique_chunks = unique_chunks.take(pc.array_sort_indices(counts, "descending"))
    positions = pc.index_in(chunks, unique_chunks).to_numpy()
    return (
        unique_chunks.to_numpy(zero_copy_only=False),
        positions,
        np.concatenate(lengths),
    )


def _split_at_markers(
    processor: SentencePieceProcessor, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at whitespace markers, returning all chunks and the chunk count per text.

    Each chunk's first marker is stripped because the model adds it back when encoding.
    """
    normalised = [processor.normalize(text.as_py()).encode() for text in texts]
    data, offsets = utf8_bytes(pa.array(normalised, pa.large_binary()))
    marker_offsets = np.flatnonzero(data == _MARKER_BYTES[0])
    for i, byte in enumerate(_MARKER_BYTES[1:], 1):
        marker_offsets = marker_offsets[data[marker_offsets + i] == byte]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_offsets] = True
    is_boundary[marker_offsets + len(_MARKER_BYTES)] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pc.binary_replace_slice(
        split_at_offsets(data, boundaries), 0, len(_MARKER_BYTES), b""
    )
    return chunks.cast(pa.binary()), np.diff(np.searchsorted(boundaries, offsets))


def _encode_chunks(
    model: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode one shard's stream of chunk requests, caching the token ids of each chunk.

    If there are too few shards for the corpus, the cache fills up and is reset. This only affects
    performance.
    """
    processor = SentencePieceProcessor(model_proto=model)
    # A standalone marker arrives as an empty string, to which the model would not add a marker.
    initial_cache = {b"": np.int32(processor.piece_to_id(_MARKER)).tobytes()}
    cache, cache_bytes = dict(initial_cache), 0
    for batch in batches:
        ids, lengths = [], []
        for request in batch["chunks"]:
            if cache_bytes > _MAX_TABLE_BYTES:
                cache, cache_bytes = dict(initial_cache), 0
            chunks = zstandard.decompress(request.as_py()).split(_SEPARATOR)
            cache_misses = [chunk for chunk in chunks if chunk not in cache]
            words = [chunk.decode() for chunk in cache_misses]
            for chunk, token_ids in zip(
                cache_misses, processor.encode(words, num_threads=1)
            ):
                cache[chunk] = np.array(token_ids, np.int32).tobytes()
                cache_bytes += getsizeof(chunk) + getsizeof(cache[chunk])
            encoded_chunks = [cache[chunk] for chunk in chunks]
            ids.append(_pack(np.frombuffer(b"".join(encoded_chunks), np.int32)))
            lengths.append(_pack(np.fromiter(map(len, encoded_chunks), np.int32) // 4))
        yield pa.record_batch(
            {
                "asker": batch["asker"],
                "shard": batch["shard"],
                "ids": ids,
                "lengths": lengths,
            }
        )


def _join_ids(block: pa.Table, responses: pa.Table) -> pa.Table:
    """Return a block's rows with ``ids`` built by concatenating the token ids of their chunks."""
    responses = responses.sort_by("shard")
    chunk_offsets = lengths_to_offsets(_unpack(responses["lengths"]))
    lookup_table = pa.ListArray.from_arrays(chunk_offsets, _unpack(responses["ids"]))
    lookup_indices = np.argsort(np.argsort(_unpack(block["shards"]), kind="stable"))
    ids_by_position = lookup_table.take(lookup_indices[_unpack(block["positions"])])
    text_offsets = ids_by_position.offsets.take(
        lengths_to_offsets(_unpack(block["lengths"]))
    )
    rows = pa.Table.from_struct_array(block["rows"][0].values)
    ids = pa.ListArray.from_arrays(text_offsets, ids_by_position.values)
    return rows.append_column("ids", ids).drop_columns("text")


def _pack(values: np.ndarray) -> bytes:
    """Compress 32-bit integers by byte plane, since the high-order planes are nearly all zeros."""
    planes = values.astype("<i4").view(np.uint8).reshape(-1, 4).T
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    compressed_planes = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(compressed_planes) + compressor.flush()


def _unpack(packed: pa.ChunkedArray) -> np.ndarray:
    """Decompress values produced by ``_pack`` and concatenate them into one int32 array."""
    buffers = [
        np.frombuffer(zstandard.decompress(value.as_py()), np.uint8) for value in packed
    ]
    arrays = [buffer.reshape(4, -1).T.ravel().view("<i4") for buffer in buffers]
    return np.concatenate([np.empty(0, np.int32), *arrays])
