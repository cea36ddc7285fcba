"""Token ids of a corpus as flat binary files that training jobs map into memory.

A corpus is a folder of shards in ascending document order. Shard ``x`` has three files:

* ``x.bin``: the ids of all its documents, as little-endian unsigned 16-bit integers when
  the vocabulary fits them, else 32-bit;
* ``x.idx``: little-endian unsigned 64-bit offsets into them, one more than documents;
* ``x.doc``: the document ids, as little-endian signed 64-bit integers.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.documents import filesystem, read_documents, texts_by_id, tokenizer_path
from ledgerline.llm.tokens import tokenizer_encoder
from ledgerline.session import require_checkpoint_dir

SHARD_SCHEMA = "partition int, shard string, documents long, tokens long"
READ_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
TEXTS_AT_ONCE = 2000


@dataclass(frozen=True)
class TokenCorpus:
    """A written corpus: its folder, id type, and per shard (name, documents, first token's number)."""

    folder: str
    dtype: str
    shards: list[tuple[str, int, int]]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> TokenCorpus:
    """Encodes ``docs`` (``doc_id``, ``text``) and writes them under ``folder``, a store all executors share.

    Every document ends with ``end_id``. Rows without a ``doc_id`` are left out, a missing
    text counts as empty, and rows that repeat an id all stay, ordered by their text. Texts
    move once, into ranges of ``doc_id``; each task encodes and writes its own shard. A task
    that is run again writes under a new name, and only shards of tasks that succeeded are
    part of the corpus. What comes back to the caller is one row per shard, from whose counts
    prefix sums give each shard's first token number.
    """
    dtype = "<u2" if _vocabulary_size(tokenizer, end_id) <= 1 << 16 else "<u4"
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = tokenizer_encoder(tokenizer)
        partition = TaskContext.get().partitionId()
        shard = f"{partition:06d}-{uuid.uuid4().hex}"
        store, path = filesystem(folder)
        ids_of, offsets = [], [np.zeros(1, "<u8")]
        with store.open_output_stream(f"{path}/{shard}.bin") as out:
            for batch in batches:
                for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    part = batch.slice(at, TEXTS_AT_ONCE)
                    encoded = [x + end for x in encoder.encode(part.column(1).to_pylist())]
                    out.write(np.frombuffer(b"".join(encoded), "<u4").astype(dtype).tobytes())
                    lengths = np.array([len(x) // 4 for x in encoded], "<u8")
                    offsets.append(offsets[-1][-1] + np.cumsum(lengths, dtype="<u8"))
                    ids_of.append(part.column(0).to_numpy().astype("<i8"))
        index = np.concatenate(offsets)
        for name, array in ((f"{shard}.idx", index), (f"{shard}.doc", np.concatenate(ids_of or [np.zeros(0, "<i8")]))):
            with store.open_output_stream(f"{path}/{name}") as out:
                out.write(array.tobytes())
        yield pa.RecordBatch.from_pydict({
            "partition": pa.array([partition], pa.int32()), "shard": [shard],
            "documents": [len(index) - 1], "tokens": [int(index[-1])]})

    store, path = filesystem(folder)
    store.create_dir(path, recursive=True)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = (texts_by_id(docs).repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "text")
              .mapInArrow(write, SHARD_SCHEMA).collect())
    shards.sort(key=lambda s: s.partition)
    bases = np.cumsum([0] + [s.tokens for s in shards])
    return TokenCorpus(folder, dtype, [(s.shard, s.documents, int(b)) for s, b in zip(shards, bases)])


def _vocabulary_size(tokenizer: str, end_id: int) -> int:
    from tokenizers import Tokenizer

    return max(Tokenizer.from_file(tokenizer).get_vocab_size(with_added_tokens=True), end_id + 1)


def _open(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """The file as an array, mapped into memory where the store is a file system."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r") if store.get_file_info(path).size else np.zeros(0, dtype)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)


def read_token_files(spark: SparkSession, corpus: TokenCorpus) -> DataFrame:
    """One row per document of ``corpus``: ``doc_id``, ``start`` (tokens before it in the whole corpus),
    ``n_tokens`` and ``ids_crc32``, the checksum of its ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = filesystem(corpus.folder)
        for batch in batches:
            for k in batch.column(0).to_pylist():
                shard, documents, base = corpus.shards[k]
                if not documents:
                    continue
                ids = _open(store, f"{path}/{shard}.bin", corpus.dtype)
                index = _open(store, f"{path}/{shard}.idx", "<u8").astype(np.int64)
                checks = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(index[:-1], index[1:])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": np.array(_open(store, f"{path}/{shard}.doc", "<i8")), "start": base + index[:-1],
                    "n_tokens": np.diff(index), "ids_crc32": np.array(checks, np.int64)})

    n = len(corpus.shards)
    return spark.range(0, n, 1, max(n, 1)).mapInArrow(read, READ_SCHEMA)


def token_file_index(spark: SparkSession, base: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Writes the ``documents`` under ``base`` as token files and returns what the files hold, per document."""
    folder = f"{require_checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    tokenizer = tokenizer or tokenizer_path("byte_bpe_50k.json")
    return read_token_files(spark, write_token_files(read_documents(spark, base), folder, tokenizer, end_id))
