"""Binary token files with Elias-Fano encoded document boundaries.

File layout (all little-endian):

1. the documents' concatenated token ids, as 16-bit or 32-bit integers, so a trainer can memory-map them;
2. the document offsets into that array, Elias-Fano encoded: about 12 bits for a document of 1,000 tokens;
3. the document ids, also Elias-Fano encoded;
4. a footer with the byte lengths of those three sections, the bytes per token id and a magic number.

The ``_manifest`` Parquet table in the same folder lists each file with its token offset in the corpus.
"""

import os
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastemill.llm.elias_fano import EliasFano
from tastemill.llm.frames import with_offsets
from tastemill.llm.tokenizing import Encoder
from tastemill.llm.words import (
    sizes_to_offsets,
    to_list_array,
    batch_slices,
    text_batch_slices,
)
from tastemill.operators.arrays import pickle_module_by_value
from tastemill.session import get_partition_count
from tastemill.sources.folders import get_qualified_uri
from tastemill.sources.scratch import materialize

ENCODE_BYTES = 1 << 22
READ_TOKENS = 1 << 21

_FOOTER_FORMAT = "<QQQI4s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_MAGIC = b"TEF1"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 26,
) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` into a new ``folder`` in ascending ``doc_id`` order, and return the manifest.

    ``end_id`` is appended to every document. Files roll over once they reach ``file_tokens`` tokens, but never
    mid-document. Tasks write temporary files and rename them on completion, so a retried task only overwrites its own
    output. The manifest is written last. The folder must be accessible to both Spark and PyArrow.

    A null or empty text produces only ``end_id``, and long texts are not truncated. Rows with a duplicate ``doc_id``
    are all written, ordered by text. Null ids sort last. Other columns are ignored. Empty input gives no token files.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_path)
    # Reserve the folder by creating the staging directory. This fails if a previous export exists.
    spark.range(0).write.parquet(f"{folder}/_drafts")
    id_type = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer.to_str())
    writer = _TokenFileWriter(
        get_qualified_uri(spark, folder),
        tokenizer_broadcast,
        end_id,
        id_type,
        file_tokens,
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    sort_key = F.asc_nulls_last("doc_id")
    ordered = texts.repartitionByRange(
        get_partition_count(spark), sort_key
    ).sortWithinPartitions(sort_key, "text")
    files = materialize(
        ordered.mapInArrow(
            writer.write,
            "part int, piece int, file string, n_docs bigint, n_tokens bigint",
        )
    )
    manifest = with_offsets(files, ["part", "piece"], "n_tokens").select(
        "file", "offset", "n_docs", "n_tokens"
    )
    manifest.write.parquet(f"{folder}/_manifest")
    return _read_manifest(spark, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document in ``folder`` as ``doc_id``, ``start`` (its token offset in the corpus) and ``ids``."""
    return _scan(
        spark,
        folder,
        lambda ids, offsets: {"ids": to_list_array(offsets, ids.astype(np.int64))},
        "ids array<bigint>",
    )


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_token_files`, but replace ``ids`` with ``n_tokens`` and the CRC-32 of the ids as 32-bit integers."""

    def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> dict:
        checksums = [
            zlib.crc32(doc_tokens)
            for doc_tokens in np.split(ids.astype("<u4"), offsets[1:-1])
        ]
        return {
            "n_tokens": np.diff(offsets),
            "ids_crc32": pa.array(checksums, pa.int64()),
        }

    return _scan(spark, folder, compute_checksums, "n_tokens bigint, ids_crc32 bigint")


class TokenFile:
    """Random-access document reader for an open token file. Only the two encoded indexes are held in memory."""

    def __init__(self, source: pa.NativeFile):
        footer = source.read_at(
            _FOOTER_BYTES, max(source.size() - _FOOTER_BYTES, 0)
        ).rjust(_FOOTER_BYTES)
        token_bytes, boundary_bytes, doc_id_bytes, self._width, magic = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        if (
            magic != _MAGIC
            or token_bytes + boundary_bytes + doc_id_bytes + _FOOTER_BYTES
            != source.size()
        ):
            raise ValueError("not a complete token file")
        self._source = source
        self.boundaries = EliasFano.from_bytes(
            source.read_at(boundary_bytes, token_bytes)
        )
        self.doc_ids = EliasFano.from_bytes(
            source.read_at(doc_id_bytes, token_bytes + boundary_bytes)
        )

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index``."""
        return self.ids_between(*self.boundaries.take([index, index + 1]))

    def ids_between(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions ``[start, end)``."""
        content = self._source.read_at(
            int(end - start) * self._width, int(start) * self._width
        )
        return np.frombuffer(content, f"<u{self._width}")


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    schema = "file string, offset bigint, n_docs bigint, n_tokens bigint"
    return spark.read.schema(schema).parquet(f"{folder}/_manifest/*.parquet")


def _scan(
    spark: SparkSession,
    folder: str,
    build_columns: Callable[[np.ndarray, np.ndarray], dict],
    columns_ddl: str,
):
    """Read documents in bounded chunks; ``build_columns`` maps token ids and offsets to the ``columns_ddl`` columns."""
    uri = get_qualified_uri(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{path}/{entry['file']}") as source:
                file = TokenFile(source)
                offsets = file.boundaries.take(np.arange(len(file) + 1))
                non_null_ids = pa.array(
                    file.doc_ids.take(np.arange(file.doc_ids.count))
                )
                doc_ids = pa.concat_arrays(
                    [non_null_ids, pa.nulls(len(file) - len(non_null_ids), pa.int64())]
                )
                for chunk in batch_slices(np.diff(offsets), READ_TOKENS):
                    chunk_offsets = offsets[chunk.start : chunk.stop + 1]
                    columns = build_columns(
                        file.ids_between(chunk_offsets[0], chunk_offsets[-1]),
                        chunk_offsets - chunk_offsets[0],
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids[chunk],
                            "start": entry["offset"] + chunk_offsets[:-1],
                            **columns,
                        }
                    )

    files = _read_manifest(spark, folder).repartition(get_partition_count(spark))
    return files.mapInArrow(
        read_partition, f"doc_id bigint, start bigint, {columns_ddl}"
    )


@dataclass(frozen=True)
class _TokenFileWriter:
    """Writes one sorted partition as a series of token files."""

    uri: str
    definition: Broadcast
    end_id: int
    id_type: str
    file_tokens: int

    def write(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = FileSystem.from_uri(self.uri)
        partition_id = TaskContext.get().partitionId()
        chunks = self._encode(batches)
        for file_index, first_chunk in enumerate(chunks):
            file_name = f"tokens-{partition_id:07d}-{file_index:05d}.bin"
            temp_path = f"{folder}/_drafts/{uuid4().hex}"
            with file_system.open_output_stream(temp_path) as sink:
                n_docs, n_tokens = self._fill(sink, chain([first_chunk], chunks))
            file_system.move(temp_path, f"{folder}/{file_name}")
            sort_keys = {
                "part": np.int32([partition_id]),
                "piece": np.int32([file_index]),
            }
            yield pa.record_batch(
                {
                    **sort_keys,
                    "file": [file_name],
                    "n_docs": [n_docs],
                    "n_tokens": [n_tokens],
                }
            )

    def _encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (non-null document ids, token counts, concatenated token ids) for each chunk of documents."""
        # Disable tokenizer parallelism by default, since each task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(self.definition.value)
            for chunk in text_batch_slices(
                batch["text"], min(ENCODE_BYTES, self.file_tokens)
            ):
                ids, offsets = encoder.encode(batch["text"][chunk])
                terminated_ids = np.insert(
                    ids.astype(self.id_type), offsets[1:], self.end_id
                )
                yield batch["doc_id"][chunk].drop_null().to_numpy().copy(), np.diff(
                    offsets
                ) + 1, terminated_ids

    def _fill(self, sink: pa.NativeFile, chunks: Iterator) -> tuple[int, int]:
        """Write chunks until the file is full or the input is exhausted, and return the document and token counts."""
        all_doc_ids, all_sizes, n_tokens = [], [], 0
        for doc_ids, sizes, ids in chunks:
            sink.write(ids.tobytes())
            all_doc_ids.append(doc_ids)
            all_sizes.append(sizes)
            n_tokens += len(ids)
            if n_tokens >= self.file_tokens:
                break
        offsets = sizes_to_offsets(np.concatenate(all_sizes))
        width = np.dtype(self.id_type).itemsize
        indexes = [
            EliasFano.encode(values).to_bytes()
            for values in (offsets, np.concatenate(all_doc_ids))
        ]
        sink.write(
            b"".join(indexes)
            + struct.pack(
                _FOOTER_FORMAT, n_tokens * width, *map(len, indexes), width, _MAGIC
            )
        )
        return len(offsets) - 1, n_tokens


pickle_module_by_value(__name__)
