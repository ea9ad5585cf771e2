"""SentencePiece ids with the place of every piece in the original text.

A model first normalises a text: at each place the longest key of its compiled
character map that fits is replaced, and everything else is kept. `CharacterMap`
walks that map and records, for every byte of the normalised text, the byte of
the original it comes from. The ids are the sentencepiece library's own; the
lengths of their pieces, laid over this alignment, give each piece its span of
original bytes.

In a model whose pieces hold the word mark only at their start, and which does
not rewrite text, no piece crosses the start of a word. Words are then encoded
once and remembered, with equal results: within `REMEMBERED_BYTES` in each worker, and
only as long as it works for the same query.

Defined results: a null or empty text has no pieces and decodes to an empty text.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from dispatchlake import session

REMEMBERED_BYTES = 48 << 20
WORD_MARK = "▁"
_MARK = WORD_MARK.encode()
_WORD_START = re.compile("(?<=[^ ]) ")

PIECES_TYPE = "struct<ids:array<int>, starts:array<int>, ends:array<int>>"
DIGEST_TYPE = "struct<n_tokens:bigint, ids_sha256:string, decoded_sha256:string, n_bytes:bigint>"
_ARROW_DIGEST = pa.struct([
    ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string()), ("n_bytes", pa.int64()),
])


class CharacterMap:
    """The compiled character map of a model: a double-array trie and its replacements."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob[4 : 4 + size], "<u4").tolist()
        self.replacements = blob[4 + size :]

    def longest_prefix(self, data: bytes, at: int) -> tuple[int, int] | None:
        """Length of the longest key at a place, and where its replacement starts."""
        found, node = None, 0
        node ^= _child_offset(self.units[0])
        for length, byte in enumerate(data[at:], 1):
            node ^= byte
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != byte:
                break
            node ^= _child_offset(unit)
            if unit >> 8 & 1:
                found = length, self.units[node] & 0x7FFFFFFF
        return found

    def normalise(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """The rewritten bytes, and for each of them and the end its original place."""
        if not self.units:
            return data, np.arange(len(data) + 1)
        out, places, at = bytearray(), [], 0
        while at < len(data):
            found = self.longest_prefix(data, at)
            if found:
                length, start = found
                new = self.replacements[start : self.replacements.index(0, start)]
                places += [at] * len(new)
            else:
                length = 1 + sum(1 for b in data[at + 1 : at + 4] if b & 0xC0 == 0x80) if data[at] > 0x7F else 1
                new = data[at : at + length]
                places += range(at, at + length)
            out += new
            at += length
        return bytes(out), np.array([*places, len(data)])


def _child_offset(unit: int) -> int:
    return unit >> 10 << ((unit & 0x200) >> 6)


class PieceCodec:
    """Encodes and decodes like the library's processor, and tells each piece's span."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        self.processor = SentencePieceProcessor(model_proto=model)
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.squeezes, self.prefixed = rules.remove_extra_whitespaces, rules.add_dummy_prefix
        names = [p.piece for p in proto.pieces]
        single = [p.type == p.BYTE for p in proto.pieces]
        self.unknown = self.processor.unk_id()
        # Bytes of the normalised text under each piece; the word mark stands for one space.
        self.lengths = np.array([1 if b else len(n.replace(WORD_MARK, " ").encode()) for n, b in zip(names, single, strict=True)])
        self.by_word = (
            not self.map.units and self.prefixed and not self.squeezes and rules.escape_whitespaces and any(single)
            and WORD_MARK in names and not any(re.search(f"[^{WORD_MARK}]{WORD_MARK}", n) for n in names)
        )
        self.model = model
        self.words: dict[str, bytes] = {}
        self.held = 0
        self.lone_mark = [self.processor.piece_to_id(WORD_MARK)]

    def __reduce__(self) -> tuple:
        return PieceCodec, (self.model,)

    def encode(self, text: str) -> np.ndarray:
        """The library's ids of a text."""
        if not self.by_word or not text or WORD_MARK in text:
            return np.array(self.processor.encode(text), np.int32)
        words = text.split(" ")
        if "" in words:
            words = _WORD_START.split(text)
        new = list(set(words).difference(self.words))
        if self.held > REMEMBERED_BYTES:
            self.words, self.held = {}, 0
            new = list(set(words))
        self.held += 250 * len(new) + 6 * sum(map(len, new))
        for word, ids in zip(new, self.processor.encode(new, num_threads=1), strict=True):
            # An empty last word stands for the space that ends the text.
            self.words[word] = array("i", ids if word else self.lone_mark).tobytes()
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each piece in the bytes of the original text."""
        if self.squeezes or (not self.by_word and self.unknown in ids) or WORD_MARK in text:
            return self._library_spans(text)
        ends = np.cumsum(self.lengths[ids]) - self.prefixed
        starts = np.concatenate(([0], ends[:-1])) if len(ids) else ends
        if self.map.units:
            places = self.map.normalise(text.encode())[1]
            starts, ends = places[np.maximum(starts, 0)], places[ends]
        return np.maximum(starts, 0), ends

    def _library_spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """For models that drop spaces, unknown pieces and written word marks: no table holds their length."""
        pieces = self.processor.encode(text, return_type="proto").pieces
        return np.array([p.begin for p in pieces], int), np.array([p.end for p in pieces], int)

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids)


def _shared_codec(model_file: str) -> Broadcast[PieceCodec]:
    """A codec that every worker builds once, and drops with its words when it turns to another query."""
    with open(model_file, "rb") as file:
        return session.configure(SparkSession.active()).sparkContext.broadcast(PieceCodec(file.read()))


def encode_pieces(text: Column, model_file: str) -> Column:
    """Ids of a text column with the original byte span of every piece."""
    shared = _shared_codec(model_file)

    @F.arrow_udf(PIECES_TYPE)
    def encode(texts: pa.Array) -> pa.Array:
        # All columns grow in place, as the spans of a batch take several times its text.
        codec, offsets, columns = shared.value, [0], (bytearray(), bytearray(), bytearray())
        for value in texts:
            text = value.as_py() or ""
            ids = codec.encode(text)
            offsets.append(offsets[-1] + len(ids))
            for column, numbers in zip(columns, (ids, *codec.spans(text, ids)), strict=True):
                column += numbers.astype(np.int32).tobytes()
        numbers = [pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(column)]) for column in columns]
        lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), column) for column in numbers]
        return pa.StructArray.from_arrays(lists, ["ids", "starts", "ends"])

    return encode(text)


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text of a column of id arrays; null gives an empty text."""
    shared = _shared_codec(model_file)

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(ids or []) for ids in arrays.to_pylist()], pa.string())

    return decode(ids)


def digest_pieces(text: Column, model_file: str) -> Column:
    """Counts and hashes of the same encoding and its decoding, without the ids themselves.

    ``n_bytes`` is where the last piece ends in the original text: its whole length
    if the pieces cover the text.
    """
    shared = _shared_codec(model_file)

    @F.arrow_udf(DIGEST_TYPE)
    def digest(texts: pa.Array) -> pa.Array:
        codec, rows = shared.value, []
        decimal = [str(i) for i in range(len(codec.lengths))]
        for text in texts:
            text = text.as_py() or ""
            ids = codec.encode(text)
            ends = codec.spans(text, ids)[1]
            ids = ids.tolist()
            rows.append({
                "n_tokens": len(ids),
                "ids_sha256": hashlib.sha256(",".join([decimal[i] for i in ids]).encode()).hexdigest(),
                "decoded_sha256": hashlib.sha256(codec.decode(ids).encode()).hexdigest(),
                "n_bytes": int(ends[-1]) if len(ids) else 0,
            })
        return pa.array(rows, _ARROW_DIGEST)

    return digest(text)


def piece_report(spark, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: the number and hash of its ids, and the hash of their decoding."""
    model_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", digest_pieces(F.col("text"), model_file).alias("pieces")).select("doc_id", "pieces.*")
