"""Store documents in bounded-size blocks that join to word tables without being exploded.

Joining documents on their words shuffles one row per word per document. Here the documents stay in
their buckets, and each lookup row is sent once to every block that contains its word. A task holds
only one block and its matching lookup rows, so neither input has to fit in memory.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paperpulse.sources.workspace import materialize, materialize_bucketed

WORDS_PER_BLOCK = 2_000_000
_MIN_WORDS_PER_TASK = 250_000

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Block:
    """An in-memory block of ``documents`` and their flattened vocabulary indices (``places``)."""

    def __init__(self, documents: pa.Table):
        self.documents = documents.drop_columns("places")
        self.places = pc.list_flatten(documents["places"]).to_numpy().astype(np.int64)
        self.sizes = (
            pc.list_value_length(documents["places"]).to_numpy().astype(np.int64)
        )
        self.ends = np.cumsum(self.sizes)
        self.vocabulary_size = self.places.max(initial=-1) + 1

    def by_place(
        self, indices: Sequence[int], values: Sequence, missing: int = 0
    ) -> np.ndarray:
        """Scatter ``values`` to ``indices`` in a vocabulary-sized array filled with ``missing``."""
        values = np.asarray(values)
        dense = np.full(self.vocabulary_size, missing, values.dtype)
        dense[np.asarray(indices)] = values
        return dense

    def per_document(
        self, word_values: np.ndarray, reducer: np.ufunc = np.add
    ) -> np.ndarray:
        """Reduce ``word_values`` over each document's words, returning 0 for empty documents."""
        reduced = np.zeros(len(self.sizes), word_values.dtype)
        has_words = self.sizes > 0
        starts = (self.ends - self.sizes)[has_words]
        reduced[has_words] = reducer.reduceat(word_values[self.places], starts)
        return reduced


@dataclass(frozen=True)
class Blocks:
    """Dictionary-encoded ``documents``, keyed by ``block`` and ``row``.

    ``places`` holds each document's block-local word indices, and ``vocabulary`` maps each
    ``(block, place)`` back to its ``word``.
    """

    documents: DataFrame
    vocabulary: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, words_per_block: int | None = None) -> "Blocks":
        """Encode ``tokens`` and materialize the rows in blocks, preserving the other columns."""
        limit = words_per_block or WORDS_PER_BLOCK
        documents = documents.withColumn("tokens", F.coalesce("tokens", F.array()))
        num_words = documents.select(F.sum(F.size("tokens"))).first()[0] or 1
        cores = documents.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            math.ceil(num_words / limit),
            min(math.ceil(num_words / _MIN_WORDS_PER_TASK), cores),
        )

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for index, rows in enumerate(_rebatch_by_word_count(batches, limit)):
                block_id = index * num_tasks + TaskContext.get().partitionId()
                yield from _encode_block(rows, block_id).to_batches()

        new_fields = StructType.fromDDL(
            "block int, row int, places array<int>, words array<string>"
        )
        schema = StructType([*documents.drop("tokens").schema, *new_fields])
        encoded = documents.coalesce(num_tasks).mapInArrow(encode_partition, schema)
        bucketed = materialize_bucketed(encoded, "block", min_buckets=num_tasks)
        vocabulary = bucketed.select(
            "block", F.posexplode("words").alias("place", "word")
        )
        return cls(bucketed.drop("words"), materialize(vocabulary))

    def word_counts(self, *group_columns: str) -> DataFrame:
        """Return the ``count`` of each ``word`` per group of documents."""
        indices = self.documents.select(
            "block", *group_columns, F.explode("places").alias("place")
        )
        counts = indices.groupBy("block", "place", *group_columns).count()
        decoded = counts.join(self.vocabulary, ["block", "place"])
        return decoded.groupBy("word", *group_columns).agg(
            F.sum("count").alias("count")
        )

    def placed(self, lookup: DataFrame) -> DataFrame:
        """Join ``lookup`` to the vocabulary, replacing ``word`` with ``block`` and ``place``."""
        return self.vocabulary.join(lookup, "word").drop("word")

    def meet(
        self,
        lookup: DataFrame,
        function: Callable[[Block, pa.Table], pa.Table],
        schema: StructType | str,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Cogroup each block, including ``columns``, with ``lookup`` and apply ``function``."""
        blocks = self.documents.select("block", "row", "places", *columns).groupBy(
            "block"
        )
        return blocks.cogroup(lookup.groupBy("block")).applyInArrow(
            lambda documents, rows: function(Block(documents), rows), schema
        )


def as_lists(values: pa.Array | np.ndarray, count: int) -> pa.ListArray:
    """Split ``values`` into ``count`` lists of equal length."""
    return pa.ListArray.from_arrays(
        np.arange(count + 1) * (len(values) // max(count, 1)), values
    )


def _rebatch_by_word_count(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables, each ending with the document that brings it to ``limit`` words."""
    buffer, remaining = [], limit
    for batch in batches:
        while len(batch):
            cumulative_words = np.cumsum(
                np.maximum(batch["tokens"].value_lengths().to_numpy(), 1)
            )
            num_rows = min(np.searchsorted(cumulative_words, remaining) + 1, len(batch))
            buffer.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            remaining = remaining - cumulative_words[num_rows - 1]
            if remaining <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining = [], limit
    if buffer:
        yield pa.Table.from_batches(buffer)


def _encode_block(rows: pa.Table, block_id: int) -> pa.Table:
    """Dictionary-encode a block's tokens, storing the vocabulary in its first row."""
    encoded = (
        pc.list_flatten(rows["tokens"]).dictionary_encode("encode").combine_chunks()
    )
    offsets = np.append(0, np.cumsum(pc.list_value_length(rows["tokens"]).to_numpy()))
    vocabulary = encoded.dictionary.cast(pa.string())
    vocabulary_offsets = np.append(0, np.full(len(rows), len(vocabulary)))
    return (
        rows.append_column("block", pa.array(np.full(len(rows), block_id, np.int32)))
        .append_column("row", pa.array(np.arange(len(rows), dtype=np.int32)))
        .append_column("places", pa.ListArray.from_arrays(offsets, encoded.indices))
        .append_column(
            "words", pa.ListArray.from_arrays(vocabulary_offsets, vocabulary)
        )
        .drop_columns("tokens")
    )
