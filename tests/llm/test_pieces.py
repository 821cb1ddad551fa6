import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from paperpulse.llm import pieces
from paperpulse.llm.pieces import decoded_text, default_model_path, encode_texts
from paperpulse.llm.queries import piece_round_trip
from tests.comparing import assert_same_rows, create_df, to_tuples
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    get_executed_plan,
    make_prose,
    read_rows,
)


@pytest.mark.parametrize("block_bytes", [500, pieces.BLOCK_BYTES])
def test_token_ids_match_whole_text_encoding(spark, processor, block_bytes):
    rng = random.Random(1)
    fragments = [*"  ▁▂\n\r\t\x00é😀.", "    ", "the", "ing", "<s>"]
    texts = [None, " ", "a ", " " * 40 + "a", "x" * 3000, make_prose(1, 3000)]
    texts += ["".join(rng.choices(fragments, k=n % 40)) for n in range(300)]
    encoded_df = encode_texts(
        make_documents(spark, texts), default_model_path(), block_bytes=block_bytes
    )
    expected = [processor.encode(text or "") for text in texts]
    assert collect_by_doc_id(encoded_df, "ids") == expected
    decoded_df = encoded_df.withColumn(
        "text", decoded_text(F.col("ids"), default_model_path())
    )
    assert collect_by_doc_id(decoded_df, "text") == [
        (text or "").replace("▁", " ") for text in texts
    ]


def test_each_chunk_is_tokenized_once_across_blocks(monkeypatch):
    tokenized_chunks = []
    original_encode = SentencePieceProcessor.encode

    def spy_encode(self, chunks, **kwargs):
        tokenized_chunks.extend(chunks)
        return original_encode(self, chunks, **kwargs)

    monkeypatch.setattr(SentencePieceProcessor, "encode", spy_encode)
    requests = [["the", "cat"], ["dog", "the"], ["the"]]
    payloads = [
        zstandard.compress(b"\xff".join(map(str.encode, chunks))) for chunks in requests
    ]
    batches = (
        pa.record_batch({"asker": [0], "shard": [0], "chunks": [payload]})
        for payload in payloads
    )
    assert (
        len(
            list(
                pieces._encode_chunks(Path(default_model_path()).read_bytes(), batches)
            )
        )
        == 3
    )
    assert tokenized_chunks == ["the", "cat", "dog"]


def test_only_chunks_and_their_ids_are_shuffled(spark):
    encoded_df = encode_texts(
        create_df(spark, "text string", [("a b",)]), default_model_path()
    )
    assert get_executed_plan(encoded_df).count("Exchange") == 2
    assert encoded_df.columns == ["ids"] and encoded_df.count() == 1


def test_decodes_nulls_control_tokens_and_invalid_utf8(spark, processor):
    id_lists = [[], [1, 264, 2], [processor.piece_to_id("<0xE2>")]]
    ids_df = create_df(spark, "ids array<int>", zip([None, *id_lists]))
    decoded = to_tuples(ids_df.select(decoded_text(F.col("ids"), default_model_path())))
    assert decoded == [("",), *((processor.decode(ids),) for ids in id_lists)]


def test_rejects_model_with_pieces_spanning_word_boundaries(spark, tmp_path):
    # Modify the model so that one piece has a word-boundary marker in the middle.
    model_bytes = Path(default_model_path()).read_bytes()
    modified_path = tmp_path / "crossing.model"
    modified_path.write_bytes(
        model_bytes.replace("▁because".encode(), "be▁cause".encode())
    )
    with pytest.raises(ValueError, match="no piece across"):
        encode_texts(make_documents(spark, ["a"]), str(modified_path))


def test_sample_digests_match_sentencepiece(spark, sample_dir, processor):
    def make_expected_row(document):
        ids = processor.encode(document["text"] or "")
        texts = ",".join(map(str, ids)), processor.decode(ids)
        return (
            document["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    documents = read_rows(sample_dir, "documents")
    assert_same_rows(
        piece_round_trip(spark, sample_dir), map(make_expected_row, documents)
    )
