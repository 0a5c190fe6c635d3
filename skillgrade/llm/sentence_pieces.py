"""SentencePiece encoding and decoding, with byte offsets into the original text for each piece.

Normalisation replaces the longest matching prefix in the model's compiled character map and records the source
offset of every output byte. Pieces of the normalised text are then mapped back through that alignment, so labels,
masks and quotations can be converted between token and byte offsets.

Encoding and decoding each take one pass with no shuffle. The model file is broadcast once, and its size is
independent of the corpus.
"""

import os
from collections.abc import Iterator
from functools import cached_property, partial
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.llm.arrays import (
    CHUNK_BYTES,
    TextBuffer,
    to_binary_array,
    iter_chunks,
    to_list_array,
    slice_by_size,
)
from skillgrade.llm.corpus import select_id_and_text, read_corpus_table
from skillgrade.llm.piece_model import PieceModel
from skillgrade.operators.joins import BROADCAST_BYTES
from skillgrade.session import register_module_by_value

register_module_by_value(__name__)

_ENCODED_SCHEMA = "doc_id long, ids array<int>, starts array<int>, ends array<int>"


def default_piece_model() -> str:
    """Return the path of the SentencePiece model in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    if Path(path).stat().st_size > BROADCAST_BYTES:
        raise ValueError(f"{path} is too large for a SentencePiece model")
    model_proto = Path(path).read_bytes()
    PieceModel(model_proto)
    return spark.sparkContext.broadcast(model_proto)


def encode_pieces(
    docs: DataFrame, model_path: str, with_markers: bool = True
) -> DataFrame:
    """Return each document's ``doc_id``, token ``ids``, and token ``starts`` and ``ends`` as UTF-8 byte offsets.

    The IDs match the ``sentencepiece`` package with sampling disabled. ``with_markers`` adds the BOS and EOS IDs.
    Spans are contiguous. When several pieces come from one source string, such as the byte fallback for a rare
    character, the last gets the span and the others get empty spans. BOS and EOS spans are also empty.

    Null text is treated as empty and yields only the markers. Long texts are encoded in full and need about fifty
    times their size in memory. Rows with a null ``doc_id`` are dropped, duplicate rows are each encoded, extra
    columns are ignored, and empty input returns no rows.
    """
    model = _broadcast_model(docs.sparkSession, model_path)
    return select_id_and_text(docs).mapInArrow(
        partial(_encode_batches, model, with_markers), _ENCODED_SCHEMA
    )


def _encode_batches(
    file: Broadcast, with_markers: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = PieceModel(file.value)
    for chunk in iter_chunks(batches):
        *columns, counts = model.encode(TextBuffer(chunk["text"]), with_markers)
        lists = (to_list_array(values, counts) for values in columns)
        yield pa.record_batch(
            [chunk["doc_id"], *lists], ["doc_id", "ids", "starts", "ends"]
        )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add a ``text`` column decoded from ``ids``, matching the output of the ``sentencepiece`` package.

    Null and empty arrays decode to an empty string, and null or unknown IDs map to the unknown piece. Long arrays
    are decoded in full. All rows and columns are preserved, except that an existing ``text`` column is overwritten.
    Empty input returns no rows.
    """
    decoder = _Decoder(_broadcast_model(encoded.sparkSession, model_path))
    return encoded.withColumn("text", F.arrow_udf(decoder.decode, "string")("ids"))


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


class _Decoder:
    """Decodes token IDs, lazily loading the broadcast model once per task."""

    def __init__(self, file: Broadcast):
        self._file = file

    @cached_property
    def _model(self) -> PieceModel:
        return PieceModel(self._file.value)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        counts = _list_lengths(id_lists)
        texts = [pa.array([], pa.string())]
        for rows in slice_by_size(counts, CHUNK_BYTES // 4):
            texts.append(
                self._model.decode(
                    id_lists[rows].flatten().fill_null(-1).to_numpy(), counts[rows]
                )
            )
        return pa.concat_arrays(texts)


def _checksums(id_lists: pa.Array) -> pa.Array:
    packed = to_binary_array(
        id_lists.flatten().to_numpy().astype("<u4", copy=False), _list_lengths(id_lists)
    )
    return pa.array(
        [sha256(row.as_buffer()).hexdigest() for row in packed], pa.string()
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, checksums of its IDs and decoded text, and the number of bytes spanned."""
    model_path = default_piece_model()
    encoded = encode_pieces(read_corpus_table(spark, data_dir, "documents"), model_path)
    span_length = (F.element_at("ends", -2) - F.element_at("starts", 2)).cast("long")
    decoded = decode_pieces(
        encoded.select("doc_id", "ids", span_length.alias("n_bytes_spanned")),
        model_path,
    )
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_checksums, "string")("ids").alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "n_bytes_spanned",
    )
