"""Secret scans that also look inside encoded text.

A text is searched for assigned passwords and tokens, cloud access keys and long
hexadecimal strings. Whatever is encoded in it is then unwrapped and searched
again, layer by layer: percent and Unicode escapes over the whole layer, so that a
secret may mix plain and escaped characters, and each base64 run on its own, with
gzip and zlib data inflated. Lines of wrapped base64 are joined first. Data need not be
text: bytes outside UTF-8 stand for one character each, and wide characters (UTF-16,
UTF-32) are read without their null bytes. The work list ends when no layer unwraps to a text
that was not seen before at its place, so data that decodes to itself cannot loop
and a repeated run is opened wherever it stands.

Every character of a layer knows the range of the original text it stands for, and
a find is reported there, in code points. Finds of inner layers are named
``decoded_`` and the kind. An inner find that covers the same range as one of the
same kind in an outer layer is not repeated.

Defined results: a null or empty text has no finds. Inflated data of any size is read, in
pieces of ``PIECE`` bytes; broken data up to its fault.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Unpacked data is read in pieces of this size, which overlap so that no secret is cut.
PIECE, OVERLAP = 1 << 25, 1 << 16
KINDS = ("assign", "access", "hex")

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGNED_CHARS = 6
NAMES = ("passw", "secret", "token", "api")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Escaped escape signs in front are undone at once, so that a long chain of them is one step.
PERCENT = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+")
PERCENT_BYTE = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})")
_SLASH, _AND = r"\\(?:u005[Cc]|x5[Cc])*", r"&(?:#x26;|#38;)*"
ESCAPE = re.compile(
    rf"{_SLASH}u([0-9A-Fa-f]{{4}})|{_SLASH}u\{{([0-9A-Fa-f]{{1,6}})\}}|{_SLASH}x([0-9A-Fa-f]{{2}})"
    rf"|{_AND}#x([0-9A-Fa-f]{{1,6}});|{_AND}#([0-9]{{1,7}});"
)
BASE64 = re.compile(r"(?!(?<=\\)[nrt])[A-Za-z0-9+/_-]{16,}={0,2}")
_STANDARD = str.maketrans("-_", "+/")
#: A further line of wrapped base64, after a line break or its escape; no word of a sentence.
NEXT_LINE = re.compile(r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*([A-Za-z0-9+/_-]++={0,2})(?![ \t]*[\w.,:=])")
#: Wrapped text has lines of at least this length by custom; shorter ones may also be separate values.
WRAPPED_CHARS = 60
WIDE = re.compile(r"(?:[^\0]\0){4,}|(?:[^\0]\0{3}){4,}")

FINDS_TYPE = "array<struct<kind:string, start:int, end:int>>"
_ARROW_FINDS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


class Layer(NamedTuple):
    """A text with the range of the original text behind each of its characters."""

    text: str
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def origin(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None:
            return start, end
        return int(self.starts[start:end].min()), int(self.ends[start:end].max())


def plain_finds(text: str) -> Iterator[tuple[str, int, int]]:
    """Secrets that stand in a text as it is."""
    lower = text.lower()
    if any(name in lower for name in NAMES):
        for match in ASSIGNED.finditer(text):
            if len(match[2]) >= ASSIGNED_CHARS:
                yield "assign", *match.span()
    if "AKIA" in text:
        for match in ACCESS_KEY.finditer(text):
            yield "access", *match.span()
    for match in HEX.finditer(text):
        yield "hex", *match.span()


def _replaced(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with all matches decoded; ``decode`` gives characters with their ranges in the match."""
    texts, starts, ends, at = [], [], [], 0
    base_starts = layer.starts if layer.starts is not None else np.arange(len(layer.text))
    base_ends = layer.ends if layer.ends is not None else np.arange(1, len(layer.text) + 1)
    for match in pattern.finditer(layer.text):
        first = match.start()
        texts.append(layer.text[at:first])
        starts.append(base_starts[at:first])
        ends.append(base_ends[at:first])
        chars = decode(match)
        texts.append("".join(c for c, _, _ in chars))
        starts.append(np.array([base_starts[first + s] for _, s, _ in chars], int))
        ends.append(np.array([base_ends[first + e - 1] for _, _, e in chars], int))
        at = match.end()
    if not texts:
        return None
    texts.append(layer.text[at:])
    return Layer("".join(texts), np.concatenate([*starts, base_starts[at:]]), np.concatenate([*ends, base_ends[at:]]))


def _percent_chars(match: re.Match) -> list[tuple[str, int, int]]:
    escapes = list(PERCENT_BYTE.finditer(match[0]))
    data = bytes(int(escape[1], 16) for escape in escapes)
    try:
        text, width = data.decode(), lambda c: len(c.encode())
    except UnicodeDecodeError:
        text, width = data.decode("latin-1"), lambda c: 1
    chars, at = [], 0
    for char in text:
        first, at = at, at + width(char)
        chars.append((char, escapes[first].start(), escapes[at - 1].end()))
    return chars


def _escaped_char(match: re.Match) -> list[tuple[str, int, int]]:
    code = int(match[5]) if match[5] else int(next(g for g in match.groups() if g), 16)
    char = chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else "�"
    return [(char, 0, len(match[0]))]


def _narrow_chars(match: re.Match) -> list[tuple[str, int, int]]:
    width = 4 if match[0][2] == "\0" else 2
    return [(match[0][at], at, at + width) for at in range(0, len(match[0]), width)]


def _is_packed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2]) % 31 == 0)


def _inflated(data: bytes) -> Iterator[bytes]:
    """What gzip or zlib data holds, all members one after the other, in overlapping pieces.

    Nothing if it is no such data; broken data gives what comes before the fault.
    """
    piece, fresh = b"", False
    while _is_packed(data):
        inflater = zlib.decompressobj(zlib.MAX_WBITS | 32)
        while not inflater.eof:
            try:
                new = inflater.decompress(data, PIECE)
            except zlib.error:
                new, data = b"", b""
            else:
                data = inflater.unconsumed_tail
            if not new and not data:
                break
            piece, fresh = piece + new, True
            if len(piece) >= PIECE:
                yield piece
                piece, fresh = piece[-OVERLAP:], False
        data = inflater.unused_data
    if fresh:
        yield piece


def _opened(data: bytes) -> Iterator[tuple[bytes, bool]]:
    """Data with everything unpacked that is packed in it, and whether it was."""
    packed = False
    for piece in _inflated(data):
        packed = True
        yield from ([(piece, True)] if piece == data else ((inner, True) for inner, _ in _opened(piece)))
    if not packed:
        yield data, False


def _runs(text: str) -> Iterator[tuple[str, np.ndarray]]:
    """Base64 runs with the places of their characters; the lines of a wrapped one are joined."""
    joined = 0
    for match in BASE64.finditer(text):
        if match.start() < joined:
            continue
        lines, width = [match.span()], len(match[0])
        while width % 4 == 0 and lines[-1][1] - lines[-1][0] == width and text[lines[-1][1] - 1] != "=":
            line = NEXT_LINE.match(text, lines[-1][1])
            if not line or len(line[1]) > width:
                break
            lines.append(line.span(1))
        if len(lines) > 1:
            joined = lines[-1][1]
            yield "".join(text[a:b] for a, b in lines), np.concatenate([np.arange(a, b) for a, b in lines])
        if len(lines) == 1 or width < WRAPPED_CHARS:
            for start, end in lines:
                yield text[start:end], np.arange(start, end)


def _unpacked(layer: Layer) -> Iterator[Layer]:
    """The texts inside the base64 runs of a layer."""
    for run, places in _runs(layer.text):
        run = run.rstrip("=").translate(_STANDARD)
        if len(run) % 4 == 1:
            continue
        data = base64.b64decode(run + "=" * (-len(run) % 4))
        if _is_packed(data):  # any character may depend on any part of the data
            start, end = layer.origin(int(places[0]), int(places[-1]) + 1)
            for piece, inflated in _opened(data):
                text = piece.decode("utf-8", "surrogateescape")
                if inflated and text:
                    yield Layer(text, np.broadcast_to(start, len(text)), np.broadcast_to(end, len(text)))
                elif text:
                    break
            else:
                continue
        text = data.decode("utf-8", "surrogateescape")
        if not text:
            continue
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        escaped = (points >= 0xDC80) & (points < 0xDD00)
        stops = np.cumsum(np.where(escaped, 1, 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)))
        begins = np.concatenate(([0], stops[:-1]))
        first, last = places[begins * 8 // 6], places[-(-stops * 8 // 6) - 1]
        if layer.starts is None:
            yield Layer(text, first, last + 1)
        else:
            yield Layer(text, layer.starts[first], layer.ends[last])


def unwrapped(layer: Layer) -> Iterator[Layer]:
    """The layers one step inside a layer."""
    if "%" in layer.text and (inner := _replaced(layer, PERCENT, _percent_chars)):
        yield inner
    if ("\\" in layer.text or "&#" in layer.text) and (inner := _replaced(layer, ESCAPE, _escaped_char)):
        yield inner
    if "\0" in layer.text and (inner := _replaced(layer, WIDE, _narrow_chars)):
        yield inner
    yield from _unpacked(layer)


def all_finds(text: str | None) -> list[dict]:
    """Secrets of a text and of all that is encoded in it, by start, then kind."""
    finds: dict[tuple[str, int, int], str] = {}
    work, seen, outer = [Layer(text or "")], {(text or "", 0, len(text or ""))}, True
    while work:
        layer = work.pop()
        for kind, start, end in plain_finds(layer.text):
            finds.setdefault((kind, *layer.origin(start, end)), kind if outer else f"decoded_{kind}")
        outer = False
        for inner in unwrapped(layer):
            place = (inner.text, *inner.origin(0, len(inner.text)))
            if place not in seen:
                seen.add(place)
                work.append(inner)
    order = sorted(finds, key=lambda f: (f[1], finds[f] != f[0], KINDS.index(f[0]), f[2]))
    return [{"kind": finds[f], "start": f[1], "end": f[2]} for f in order]


def find_secrets(text: Column) -> Column:
    """All finds in a text column: kind, start and end in code points."""

    @F.arrow_udf(FINDS_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([all_finds(text.as_py()) for text in texts], _ARROW_FINDS)

    return find(text)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kind(finds: Column, *kinds: str) -> Column:
    return F.filter(finds, lambda find: find["kind"].isin(*kinds))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: plain secrets by kind, their places, and the places of encoded ones as well."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = docs.select("doc_id", find_secrets(F.col("text")).alias("finds"))
    plain = of_kind(F.col("finds"), *KINDS)
    counts = [F.size(of_kind(F.col("finds"), k)).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(plain), 256).alias("base_sha256"), span_list(F.col("finds")).alias("spans"))
