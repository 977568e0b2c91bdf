"""Secret scan: patterns for plain credentials, structure for encoded ones.

Assignments to secret-like names, access keys and long hexadecimal strings are
found by their look. Encoded keys and signed tokens are decoded first and reported
only if their inside holds together: a private key's nested lengths must fill it
exactly, and a token's header must be JSON that names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import ship_package

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
# Runs of these characters are found whole, so asking for the length at once finds the same ones.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
BASE_KINDS = ("assign", "access", "hex")
# Kinds that structure confirms: DER or OpenSSH private keys, in base64 or hexadecimal, and signed tokens.
KINDS = (*BASE_KINDS, "der", "openssh", "signed")

# How the keys begin in base64: a DER sequence, or the OpenSSH mark.
_KEY_START = re.compile(r"M[A-I]|b3Bl")
_LINE = re.compile(r"[A-Za-z0-9+/]+")
# Between lines of a key: line breaks, also written as \n in a quoted string, and indentation.
_BREAK = re.compile(r"[\x20\t]*(?:\\+[rn]|[\r\n])(?:\\+[rnt]|[\x20\t\r\n])*")
_PADDING = re.compile(r"={0,2}")
# Bytes of the shortest key that is looked at.
_SHORTEST = 16
_HEX_BYTES = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){16,}(?![0-9A-Fa-f])")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")
_SEQUENCE, _INTEGER, _CONSTRUCTED, _DEEPEST = 0x30, 0x02, 0x20, 16


def _decode(text: str, url_safe: bool = False) -> bytes:
    text = re.sub(r"\s", "", text).rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), b"-_" if url_safe else None, validate=True)
    except (binascii.Error, ValueError):
        return b""


def _elements(data: bytes, start: int, end: int) -> list[tuple[int, int, int]] | None:
    """Tag, first and end position of each element of a DER value, if they fill it exactly."""
    found = []
    while start < end:
        if end - start < 2:
            return None
        tag, size, start = data[start], data[start + 1], start + 2
        if size & 0x80:
            more = size & 0x7F
            if not 1 <= more <= 4 or end - start < more:
                return None
            size, start = int.from_bytes(data[start : start + more], "big"), start + more
        if size > end - start:
            return None
        found.append((tag, start, start + size))
        start += size
    return found


def is_der_key(data: bytes) -> bool:
    """Whether ``data`` is one DER sequence that starts with version 0 or 1, as private keys do, and is whole inside.

    Keys are a few levels deep; a value of more than ``_DEEPEST`` levels isn't taken for one.
    """
    top = _elements(data, 0, len(data)) if data[:1] == bytes([_SEQUENCE]) else None
    inner = _elements(data, *top[0][1:]) if top and len(top) == 1 else None
    if not inner or len(inner) < 2 or inner[0][0] != _INTEGER or data[inner[0][1] : inner[0][2]] not in (b"\0", b"\1"):
        return False
    level = inner
    for _ in range(_DEEPEST):
        below = [_elements(data, a, b) for tag, a, b in level if tag & _CONSTRUCTED]
        if None in below:
            return False
        level = [x for elements in below for x in elements]
        if not level:
            return True
    return False


def _openssh_size(read: Callable[[int, int], bytes], limit: int) -> int:
    """Bytes of an OpenSSH key: its mark and length-prefixed fields; 0 if there is none within ``limit``.

    ``read(first, size)`` gives bytes of it; only the lengths are read, not what they span.
    """
    mark = b"openssh-key-v1\0"
    if read(0, len(mark)) != mark:
        return 0
    at, keys = len(mark), None
    fields = 3
    while fields:
        at, fields = at + 4 + int.from_bytes(read(at, 4), "big"), fields - 1
        if at > limit:
            return 0
        if not fields and keys is None:
            keys = int.from_bytes(read(at, 4), "big")
            at, fields = at + 4, keys + 1
            if fields > limit:
                return 0
    return at


def is_openssh_key(data: bytes) -> bool:
    """Whether ``data`` has the OpenSSH mark and length-prefixed fields that fill it exactly."""
    return 0 < _openssh_size(lambda first, size: data[first : first + size], len(data)) == len(data)


def is_signed_token(header: str, payload: str) -> bool:
    """Whether both parts are JSON objects and the header names an algorithm."""
    try:
        parts = [json.loads(_decode(x, url_safe=True)) for x in (header, payload)]
    except (ValueError, RecursionError):
        return False
    return all(isinstance(p, dict) for p in parts) and isinstance(parts[0].get("alg"), str)


def _key_kind(data: bytes) -> str | None:
    return "der" if is_der_key(data) else "openssh" if is_openssh_key(data) else None


class Lines:
    """Lines of base64 that follow one another from ``at`` on, read once, with access to any part of what they hold."""

    def __init__(self, text: str, at: int):
        self.starts, self.offsets, lines, n = [], [], [], 0
        while line := _LINE.match(text, at):
            self.starts.append(at)
            self.offsets.append(n)
            lines.append(line[0])
            n, self.end = n + len(line[0]), line.end()
            if not (gap := _BREAK.match(text, self.end)):
                break
            at = gap.end()
        self.chars = "".join(lines)

    def place(self, start: int) -> int:
        """Where the character at position ``start`` of the text comes among those of all lines."""
        line = bisect_right(self.starts, start) - 1
        return self.offsets[line] + start - self.starts[line]

    def read(self, place: int, first: int, size: int) -> bytes:
        """``size`` bytes, from byte ``first`` on, of the value that begins at ``place``; fewer where the lines end."""
        place, skip = place + first // 3 * 4, first % 3
        part = self.chars[place : place - (-(skip + size) * 4 // 3)]
        # A single character beyond whole bytes belongs to what follows the key.
        return _decode(part[:-1] if len(part) % 4 == 1 else part)[skip : skip + size]

    def end_of(self, place: int, size: int) -> int:
        """Position in the text where ``size`` bytes from ``place`` on end."""
        last = min(len(self.chars), place - (-size * 4 // 3))
        line = bisect_left(self.offsets, last) - 1
        return self.starts[line] + last - self.offsets[line]


def _der_size(data: bytes) -> int:
    """Bytes of the DER value that ``data`` begins with, by its header."""
    more = data[1] & 0x7F if data[1] & 0x80 else 0
    return 2 + more + (int.from_bytes(data[2 : 2 + more], "big") if more else data[1])


def _base64_keys(text: str) -> Iterator[tuple[str, int, int]]:
    """Private keys in base64, on one line or many; their own lengths tell where they end.

    Keys of fewer than ``_SHORTEST`` bytes, which hold no secret worth the name, are
    passed over.
    """
    done, lines = 0, None
    for m in _KEY_START.finditer(text):
        start, before = m.start(), text[max(0, m.start() - 2) : m.start()]
        if start < done or (_LINE.match(before[-1:]) and before not in ("\\n", "\\r", "\\t")):
            continue
        if lines is None or start >= lines.end:
            lines = Lines(text, start)
        place = lines.place(start)
        head = lines.read(place, 0, 15)
        if len(head) < 15:
            continue
        if head[0] == _SEQUENCE:
            # Version 0 or 1 comes first in a private key; words that look like base64 end here.
            size = _der_size(head) if re.match(rb"0(?:[\0-\x7f]|\x81.|\x82..|\x83...|\x84....)\x02\x01[\0\1]", head, re.DOTALL) else 0
        else:
            size = _openssh_size(lambda first, n: lines.read(place, first, n), (len(lines.chars) - place) * 3 // 4)
        end = lines.end_of(place, size)
        if size < _SHORTEST or _LINE.match(text, end):
            continue
        data = lines.read(place, 0, size)
        if len(data) == size and (kind := _key_kind(data)):
            done = _PADDING.match(text, end).end()
            yield kind, start, done


def _confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    yield from _base64_keys(text)
    for m in _HEX_BYTES.finditer(text):
        if kind := _key_kind(bytes.fromhex(m[0])):
            yield kind, *m.span()
    for m in _SIGNED.finditer(text):
        if is_signed_token(m[1], m[2]):
            yield "signed", *m.span()


def spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in code points) of every secret, by start, then kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += _confirmed(text)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan(docs: DataFrame) -> DataFrame:
    """Secrets in every text: ``doc_id`` and ``spans``, an array of (kind, start, end).

    One row per row of ``docs``; a null text counts as empty, and without secrets
    the array is empty.
    """
    ship_package(docs.sparkSession)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = ([dict(zip(("kind", "start", "end"), s)) for s in spans(t.as_py())] for t in batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: int, end: int>>"
    )


def written(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
