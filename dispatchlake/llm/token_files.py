"""Token ids of a corpus in binary files, ordered by document id.

A file holds the ids of consecutive documents as one array of little-endian
unsigned integers (two bytes each if the vocabulary allows, else four), then the
documents' end offsets and their ids, both Elias-Fano coded, and a fixed-length
tail with the sizes. Files are written by the tasks that encode the text, each
under a name of its own attempt; only the files of successful attempts enter the
list of files, which Spark commits as a table. A lost executor therefore leaves at
most an unlisted file behind.

Text is split where the tokenizer always splits it, before a space that follows a
visible character, and each word is encoded once by the tokenizers library and
remembered (`REMEMBERED_WORDS` at most per worker).

Defined results: a null or empty text has the end id alone; documents without id
come first; equal ids keep together in any order; other columns are ignored.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dispatchlake import session
from dispatchlake.llm.elias_fano import EliasFano, encode

REMEMBERED_WORDS = 1_200_000
END_ID = 0
_TAIL = "<4sBQQQQ"
_MAGIC = b"IDS1"
_SPLIT = re.compile(r"(?<=\S)(?= )")

FILES_TYPE = "part bigint, file string, n_docs bigint, n_ids bigint"


class IdEncoder:
    """Ids of texts by the tokenizers library, packed as bytes."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # Ids whose text starts with a space, which byte-level vocabularies write as this letter.
        self.spaced = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.spaced[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True
        self.kind = "H" if self.dtype.itemsize == 2 else "I"
        self.words: dict[str, bytes] = {}  # ids of each word with the space before it
        self.older: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, without special tokens."""
        first, *words = text.split(" ")
        new = set(words).difference(self.words)
        if any(not word or word[-1].isspace() for word in new) or not first or first[-1].isspace():
            # A space after white space belongs to that run, so this text is cut elsewhere.
            return b"".join(self._packed(_SPLIT.split(text)))
        if len(self.words) + len(new) > REMEMBERED_WORDS // 2:
            # Words in use come back from the older half; the others are forgotten with it.
            self.words, self.older, new = {}, self.words, set(words)
        if new:
            self.words.update((word, self.older[word]) for word in new if word in self.older)
            new = new.difference(self.older)
            self.words.update(self._spaced(list(new)))
        return self._packed([first])[0] + b"".join(map(self.words.__getitem__, words))

    def _spaced(self, words: list[str]) -> Iterable[tuple[str, bytes]]:
        """Words with their ids after a space, all encoded as one text."""
        if not words:
            return ()
        ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)[0].ids, self.dtype)
        starts = np.flatnonzero(self.spaced[ids])
        if len(starts) != len(words):
            return zip(words, self._packed([f" {word}" for word in words]), strict=True)
        data, width = ids.tobytes(), self.dtype.itemsize
        ends = [*(starts[1:] * width).tolist(), len(data)]
        return zip(words, [data[a:b] for a, b in zip((starts * width).tolist(), ends, strict=True)], strict=True)

    def _packed(self, pieces: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [array(self.kind, piece.ids).tobytes() for piece in found]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> IdEncoder:
    """One encoder per worker process, which keeps its words from task to task."""
    return IdEncoder(tokenizer_json)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", end_id: int = END_ID
) -> DataFrame:
    """Write the ids of all documents under a new folder; returns the list of its files.

    ``folder`` must be one that driver and executors reach: a path or a URI that
    pyarrow knows. Rows of the list: part (in order of document ids), file, documents, ids.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoder(tokenizer_json)
        end = np.array([end_id], encoder.dtype).tobytes()
        part, name = TaskContext.get().partitionId(), f"ids-{uuid.uuid4().hex}.bin"
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        ids, lengths, blank = [], [], 0
        with store.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                blank += batch.column(0).null_count
                ids += [i for i in batch.column(0).to_pylist() if i is not None]
                for value in batch.column(1):
                    packed = encoder.encode(value.as_py() or "") + end
                    lengths.append(len(packed) // encoder.dtype.itemsize)
                    out.write(packed)
            ends, keys = encode(np.cumsum(lengths)), encode(np.array(ids, np.int64))
            out.write(ends + keys + struct.pack(_TAIL, _MAGIC, encoder.dtype.itemsize, sum(lengths), len(ends), len(keys), blank))
        if lengths:
            yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "n_docs": len(lengths), "n_ids": sum(lengths)}])

    ordered = docs.select(F.col(doc_id).cast("bigint"), F.col(text)).repartitionByRange(doc_id).sortWithinPartitions(doc_id)
    ordered.mapInArrow(write, FILES_TYPE).write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def open_token_file(folder: str, name: str) -> tuple[fs.FileSystem, str, np.dtype, int, EliasFano, EliasFano, int]:
    """A file's store and path, kind and number of ids, document ends and ids, and documents without id."""
    store, root = fs.FileSystem.from_uri(folder)
    path = f"{root}/{name}"
    with store.open_input_file(path) as file:
        size, tail = file.size(), struct.calcsize(_TAIL)
        magic, width, n_ids, ends, keys, blank = struct.unpack(_TAIL, file.read_at(tail, size - tail))
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a file of token ids")
        index = file.read_at(ends + keys, size - tail - ends - keys)
    return store, path, np.dtype(f"<u{width}"), n_ids, EliasFano(index[:ends]), EliasFano(index[ends:]), blank


def read_document(folder: str, name: str, number: int) -> np.ndarray:
    """The ids of one document of a file, found through its coded ends."""
    store, path, dtype, _, ends, _, _ = open_token_file(folder, name)
    first = ends.select(number - 1) if number else 0
    with store.open_input_file(path) as file:
        width = dtype.itemsize
        return np.frombuffer(file.read_at((ends.select(number) - first) * width, first * width), dtype)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, read from the files: its id, start among all ids, length and checksum."""
    files = spark.read.parquet(f"{folder}/files")
    in_order = Window.orderBy("part")  # one small row per file
    before = F.sum("n_ids").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    files = files.withColumns({"start": F.coalesce(before, F.lit(0)), "number": F.row_number().over(in_order) - 1})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, path, dtype, _, ends, keys, blank = open_token_file(folder, row["file"])
            stops = ends.decode()
            starts = np.concatenate(([0], stops[:-1]))
            sums = []
            with store.open_input_stream(path) as file:
                for length in stops - starts:
                    ids = np.frombuffer(file.read(int(length) * dtype.itemsize), dtype)
                    sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([None] * blank + keys.decode().tolist(), pa.int64()),
                "start": pa.array(starts + row["start"], pa.int64()),
                "n_tokens": pa.array(stops - starts, pa.int64()),
                "ids_crc32": pa.array(sums, pa.int64()),
            })

    spread = files.repartitionById(max(1, files.count()), "number")
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_report(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents to files, and say per document what stands in them."""
    tokenizer_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    target = session.run_dir(spark, "token-ids")
    target = target if ":/" in target else f"file://{os.path.abspath(target)}"
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), target, tokenizer_file)
    return read_documents(spark, target)
