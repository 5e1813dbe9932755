"""Token ids of a table of documents as flat binary files that training jobs map into memory.

A folder of token files holds, for each part of the documents in ascending id
order,

* ``<name>.ids``: the ids of all its documents, end to end, as little-endian
  unsigned integers of 16 bits (vocabularies up to 65,536) or 32 bits;
* ``<name>.offsets``: where each document starts in the ``.ids`` file, counted
  in ids, and at last the file's length, as little-endian 64-bit integers;
* ``<name>.documents``: the documents' ids as little-endian 64-bit integers,
  a null id as the smallest of them;

and ``parts``, a Parquet table that names the parts in order with their number
of documents, of ids, and ``base``: the number of ids in all parts before.
Every attempt of a task writes files of its own name, and only those of the
attempt that succeeded are named in ``parts``, so a lost executor leaves at most
files that nobody reads.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.llm.batches import small
from lakeward.llm.tokens import encoder, text_batches

NULL_ID = -(2**63)
_PARTS = "part int, name string, width int, documents long, ids long"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address, and its path there."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(use_mmap=True), folder) if folder.startswith("/") else fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encodes every whole ``text`` of ``docs`` and writes the token files of ``folder``.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer`` is the path of a
    tokenizer file that every executor has; ``end_id`` closes each document.  A
    null text counts as empty, null ids come first, and rows of one id are
    ordered by a hash of their text.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, (store, path) = encoder(tokenizer), _store(folder)
        width = 2 if max(encode.vocabulary, end_id + 1) <= 1 << 16 else 4
        part, name, end = TaskContext.get().partitionId(), uuid4().hex, np.array([end_id], "<u4").tobytes()
        lengths, keys = [np.zeros(1, "<i8")], []
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in small(batches, 1024):
                texts = batch.column("text").to_pylist()
                keys.append(batch.column("doc_id").cast(pa.int64()).fill_null(NULL_ID).to_numpy(zero_copy_only=False).astype("<i8"))
                for start, stop in text_batches(texts):
                    ids = [x + end for x in encode.encode(texts[start:stop])]
                    lengths.append(np.array([len(x) // 4 for x in ids], "<i8"))
                    out.write(np.frombuffer(b"".join(ids), "<u4").astype(f"<u{width}").tobytes())
        offsets = np.cumsum(np.concatenate(lengths))
        for kind, numbers in (("offsets", offsets), ("documents", np.concatenate([np.zeros(0, "<i8"), *keys]))):
            with store.open_output_stream(f"{path}/{name}.{kind}") as out:
                out.write(numbers.astype("<i8").tobytes())
        if len(offsets) > 1:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "name": [name], "width": pa.array([width], pa.int32()), "documents": [len(offsets) - 1], "ids": [int(offsets[-1])]})

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    parts = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, _PARTS)
    parts.write.parquet(f"{folder}/written")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    base = F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base")
    docs.sparkSession.read.schema(_PARTS).parquet(f"{folder}/written").select("*", base).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in a folder of token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers in a binary column.  Files on a local or mounted
    disk are mapped into memory.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for batch in batches:
            for part in batch.to_pylist():
                offsets, documents, ids = (
                    np.frombuffer(store.open_input_file(f"{path}/{part['name']}.{kind}").read_buffer(), dtype)
                    for kind, dtype in (("offsets", "<i8"), ("documents", "<i8"), ("ids", f"<u{part['width']}"))
                )
                for first in range(0, len(documents), 500):
                    keys, at = documents[first : first + 500], offsets[first : first + 501]
                    found = [ids[a:b].astype("<u4").tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(keys, pa.int64(), mask=keys == NULL_ID),
                        "start": pa.array(at[:-1] + part["base"], pa.int64()),
                        "n_tokens": pa.array(np.diff(at), pa.int64()),
                        "ids": pa.array(found, pa.binary()),
                    })

    parts = spark.read.schema(f"{_PARTS}, base long").parquet(f"{folder}/parts")
    return parts.repartition(max(1, parts.count()), "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
