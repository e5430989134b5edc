"""Binary files of token IDs, encoded by their frequency rank in the corpus.

The 256 most frequent IDs take one data byte each, and the next 65,280 take two. Each file is
self-contained, and all numbers are little-endian:

    header    magic, token count of all earlier files (8 bytes), document count (4), rank count (4)
    ranks     the token ID of each rank, 4 bytes each
    index     per document: ID (8), null flag for the ID (1), token count (4)
    control   the documents' control bytes; see `vbyte`
    data      the documents' data bytes, followed by one line feed
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from equisift.errors import SettingsError
from equisift.llm import vbyte
from equisift.llm.arrays import (
    lengths_to_offsets,
    pack,
    run_starts,
    text_slices,
    unpack,
)
from equisift.llm.frames import (
    ROW_KEY_TYPE,
    materialize,
    row_key,
    session_setting,
    text_or_empty,
)
from equisift.llm.prefix_sums import PrefixSums
from equisift.llm.tokenizing import TextEncoder

FILE_BYTES = 16 << 20

_MAGIC = b"RANKVB01"
_HEADER_FORMAT = "<8sQII"
_INDEX_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])

_ENCODED_SCHEMA = f"key {ROW_KEY_TYPE}, n_tokens long, control binary, data binary"

# Per-task batch limits. Working arrays are tens of times larger, and neither the Python worker nor
# the JVM's Arrow buffers release memory, so the largest batch determines executor memory usage.
_BATCH_BYTES = 1 << 20
_MAX_IDS_PER_DECODE = 1 << 18
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    output_path: str,
    eos_id: int,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize each document, append `eos_id`, and write the tokens in ascending `doc_id` order.

    Texts are tokenized once, and the materialized IDs are then re-encoded by frequency rank, with
    ties broken by ID. Only the encoded bytes are shuffled. Spark's own writer commits the files,
    so any file system works and failed tasks leave no partial files. `output_path` must not exist.

    Null or empty text produces only the EOS token. Null IDs sort first, rows with the same ID are
    ordered by text hash, and duplicate rows are all written. A file is closed once it reaches
    `file_bytes`, but documents are never split. Empty input gives a directory that reads as empty.
    """
    encoder = TextEncoder(docs.sparkSession, tokenizer_path)
    if not 0 <= eos_id <= encoder.n_ids:
        raise SettingsError(
            "end_id must be one of the tokenizer's ids, or the next free one"
        )
    with session_setting(docs.sparkSession, _ARROW_BATCH_BYTES_CONF, str(_BATCH_BYTES)):
        tokens = _tokenize(docs.select(row_key(), text_or_empty()), encoder, eos_id)
        _write_rank_encoded_files(materialize(tokens, "ids"), output_path, file_bytes)


def _write_rank_encoded_files(
    tokens: DataFrame, output_path: str, file_bytes: int
) -> None:
    ids_by_rank = _sort_ids_by_frequency(tokens.where("token_id IS NOT NULL"))
    docs = tokens.where("token_id IS NULL").drop("token_id")
    prefix_sums = PrefixSums(
        docs.select("key", "n_tokens"), "key", {"start": "n_tokens"}
    )
    encoded_df = prefix_sums.apply(_encode_by_rank(docs, ids_by_rank))

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_size(batches, file_bytes):
            yield pa.record_batch({"content": [_serialize_file(rows, ids_by_rank)]})

    # The text writer copies a string's bytes unchanged, so it can be used as a binary sink.
    files_df = encoded_df.mapInArrow(serialize_batches, "content binary").select(
        col("content").cast("string")
    )
    files_df.write.options(maxRecordsPerFile=1, compression="none").text(output_path)


def read_token_files(spark: SparkSession, input_path: str) -> DataFrame:
    """Return one row per document: doc_id, start, n_tokens and ids (little-endian 32-bit integers).

    `start` is the total number of tokens in all preceding documents.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield from decode_file(content.as_buffer())

    files_df = (
        spark.read.format("binaryFile")
        .load(input_path)
        .where("length > 0")
        .select("content")
    )
    return files_df.mapInArrow(
        decode_batches, "doc_id long, start long, n_tokens long, ids binary"
    )


def decode_file(content: bytes | pa.Buffer) -> Iterator[pa.RecordBatch]:
    """Decode one file into batches with the `read_token_files` schema. Does not require Spark."""
    magic, start, n_docs, n_ranks = struct.unpack_from(_HEADER_FORMAT, content)
    if magic != _MAGIC:
        raise ValueError("this is not a token file")
    section_offsets = np.cumsum(
        [struct.calcsize(_HEADER_FORMAT), 4 * n_ranks, _INDEX_DTYPE.itemsize * n_docs]
    )
    _, ranks, index, payload = np.split(
        np.frombuffer(content, np.uint8), section_offsets
    )
    ids_by_rank = ranks.view("<u4").copy()
    index = index.view(_INDEX_DTYPE)
    lengths = index["n_tokens"].astype(np.int64)
    id_offsets = lengths_to_offsets(lengths)
    control_offsets = lengths_to_offsets(-(-lengths // 4))
    control, data = np.split(payload, [control_offsets[-1]])
    if len(data) != vbyte.compute_data_size(control) + 1:
        raise ValueError("the token file is not as long as its index says")

    for first, end in _iter_decode_ranges(lengths):
        chunk_control = control[control_offsets[first] : control_offsets[end]]
        chunk_data, data = np.split(data, [vbyte.compute_data_size(chunk_control)])
        entries = index[first:end]
        chunk_lengths = lengths[first:end]
        ids = ids_by_rank.take(vbyte.decode(chunk_control, chunk_data, chunk_lengths))
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    entries["doc_id"].copy(), mask=entries["is_null"].copy()
                ),
                "start": start + id_offsets[first:end],
                "n_tokens": chunk_lengths,
                "ids": pack(ids, lengths_to_offsets(chunk_lengths)),
            }
        )


def _tokenize(texts: DataFrame, encoder: TextEncoder, eos_id: int) -> DataFrame:
    """Return one row of encoded IDs per document, plus one count row per task and `token_id`."""
    schema = StructType.fromDDL(f"{_ENCODED_SCHEMA}, token_id long")
    arrow_schema = to_arrow_schema(schema)

    def build_null_padded_batch(columns: dict) -> pa.RecordBatch:
        n_rows = len(columns["n_tokens"])
        arrays = [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in arrow_schema
        ]
        return pa.record_batch(arrays, arrow_schema)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(encoder.n_ids + 1, np.int64)
        for batch in text_slices(batches, _BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"], eos_id)
            counts += np.bincount(ids, minlength=len(counts))
            yield build_null_padded_batch(
                _build_encoded_columns(batch["key"], ids, offsets)
            )
        yield build_null_padded_batch(
            {"token_id": np.flatnonzero(counts), "n_tokens": counts[counts > 0]}
        )

    return texts.mapInArrow(tokenize_batches, schema)


def _build_encoded_columns(
    keys: pa.Array, values: np.ndarray, offsets: np.ndarray
) -> dict:
    control, data = vbyte.encode(values, offsets)
    return {"key": keys, "n_tokens": np.diff(offsets), "control": control, "data": data}


def _sort_ids_by_frequency(uses: DataFrame) -> np.ndarray:
    """Collect the token IDs that occur, most frequent first. The vocabulary bounds the result size."""
    totals = uses.groupBy("token_id").agg(F.sum("n_tokens").alias("uses")).toArrow()
    ranked = totals.sort_by([("uses", "descending"), ("token_id", "ascending")])
    return ranked["token_id"].to_numpy().astype("<u4")


def _encode_by_rank(docs: DataFrame, ids_by_rank: np.ndarray) -> DataFrame:
    def reencode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks_by_id = np.zeros(ids_by_rank.max(initial=0) + 1, np.uint32)
        ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
        for batch in batches:
            for first, end in _iter_decode_ranges(batch["n_tokens"].to_numpy()):
                rows = batch.slice(first, end - first)
                lengths = rows["n_tokens"].to_numpy()
                ids = vbyte.decode(
                    unpack(rows["control"])[0], unpack(rows["data"])[0], lengths
                )
                ranks = ranks_by_id.take(ids)
                yield pa.record_batch(
                    _build_encoded_columns(
                        rows["key"], ranks, lengths_to_offsets(lengths)
                    )
                )

    return docs.mapInArrow(reencode_batches, _ENCODED_SCHEMA)


def _iter_decode_ranges(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over index ranges of whole documents that are small enough to decode at once."""
    return pairwise(
        [
            *run_starts(lengths_to_offsets(lengths)[:-1] // _MAX_IDS_PER_DECODE),
            len(lengths),
        ]
    )


def _rebatch_by_size(
    batches: Iterable[pa.RecordBatch], file_bytes: int
) -> Iterator[pa.Table]:
    """Regroup encoded documents into tables, flushing after the document that reaches `file_bytes`."""
    buffered, remaining_bytes = [], file_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = (unpack(batch["control"])[1] + unpack(batch["data"])[1])[
                1:
            ]
            n_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1, len(batch)
            )
            buffered.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining_bytes = [], file_bytes
    if buffered:
        yield pa.Table.from_batches(buffered)


def _serialize_file(rows: pa.Table, ids_by_rank: np.ndarray) -> bytes:
    doc_ids = rows.flatten()["key.doc_id"]
    index = np.empty(len(rows), _INDEX_DTYPE)
    index["doc_id"] = doc_ids.fill_null(0).to_numpy()
    index["is_null"] = doc_ids.is_null().to_numpy()
    index["n_tokens"] = rows["n_tokens"].to_numpy()
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, rows["start"][0].as_py(), len(rows), len(ids_by_rank)
    )
    sections = [ids_by_rank, index, unpack(rows["control"])[0], unpack(rows["data"])[0]]
    return b"".join([header, *sections])
