"""Finding credentials in texts.

Plain patterns find assigned passwords and tokens, access-key ids and long hexadecimal
strings.  Encoded credentials look like any other long run of letters, so a base64 or
hexadecimal candidate is decoded and its structure read before it is reported: the
nested lengths of a DER private key, the length-prefixed fields of an OpenSSH key, or
the JSON header and payload of a signed token.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcast.session import ship_package

# In the order in which spans that start together are listed.
PATTERN_KINDS = ["assign", "access", "hex"]
CONFIRMED_KINDS = ["der", "openssh", "jwt"]
KINDS = PATTERN_KINDS + CONFIRMED_KINDS

Span = tuple[str, int, int]  # kind, start, end (exclusive) in code points

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Lines of a key may be indented, and in a quoted string their breaks are written out as \n or \r\n.
_BREAK = re.compile(r"(?:\r?\n|(?:\\+r)?\\+n)[ \t]*")
_BASE64_LINES = re.compile(rf"[A-Za-z0-9+/]+(?:{_BREAK.pattern}[A-Za-z0-9+/]+)*={{0,2}}")
# A DER sequence starts with byte 0x30: "M" and one of the first 16 letters in base64.
_DER_BASE64 = re.compile(r"M(?:(?<![A-Za-z0-9+/]M)|(?<=\\nM))[A-P][A-Za-z0-9+/]{30}")
_DER_HEX = re.compile(r"(?<![0-9A-Fa-f])30(?:[0-9A-Fa-f]{2}){22,}")
_OPENSSH = re.compile(r"b3BlbnNzaC1rZXktdjEA")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")


def _patterns(text: str) -> Iterator[Span]:
    if ":" in text or "=" in text:
        for m in _ASSIGN.finditer(text):
            if len(m[2]) >= 6:
                yield "assign", *m.span()
    for m in _ACCESS.finditer(text):
        yield "access", *m.span()
    for m in _HEX.finditer(text):
        yield "hex", *m.span()


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the content of the DER element at ``at``; None if malformed."""
    if at + 2 > len(data):
        return None
    size, start = data[at + 1], at + 2
    if size > 127:
        n = size & 127
        if not 1 <= n <= 4 or start + n > len(data):
            return None
        size, start = int.from_bytes(data[start:start + n], "big"), start + n
    return (data[at], start, start + size) if start + size <= len(data) else None


def der_private_key(data: bytes) -> int:
    """Length of the DER private key that ``data`` starts with, 0 if it is none.

    The elements inside must fill the outer sequence exactly and come in the order of an
    RSA key (nine integers), a wrapped key (integer, sequence, octets) or an elliptic-curve
    key (integer, octets).
    """
    outer = _element(data, 0)
    if not outer or outer[0] != 0x30:
        return 0
    tags, at = [], outer[1]
    while at < outer[2]:
        inner = _element(data, at)
        if not inner or inner[2] > outer[2]:
            return 0
        tags.append(inner[0])
        at = inner[2]
    known = tags[:9] == [2] * 9 or tags[:3] == [2, 0x30, 4] or tags[:2] == [2, 4]
    return outer[2] if known else 0


def openssh_private_key(data: bytes) -> int:
    """Length of the OpenSSH private key that ``data`` starts with, 0 if it is none."""
    at = len(b"openssh-key-v1\0")

    def number(at: int) -> int:
        return int.from_bytes(data[at:at + 4], "big") if at + 4 <= len(data) else len(data)

    for _ in range(3):  # cipher, key derivation and its options
        at += 4 + number(at)
    keys = number(at)
    at += 4
    if not 1 <= keys <= 16:
        return 0
    for _ in range(keys + 1):  # public keys, then the private part
        at += 4 + number(at)
    return at if at <= len(data) else 0


def _decoded(text: str) -> bytes:
    """Base64 of either alphabet; an incomplete last group is ignored."""
    text = _BREAK.sub("", text).translate({45: "+", 95: "/"}).rstrip("=")
    text = text[:-1] if len(text) % 4 == 1 else text
    return base64.b64decode(text + "=" * (-len(text) % 4))


def _base64_end(text: str, start: int, end: int, size: int) -> int:
    """Where the base64 of the first ``size`` bytes ends in ``text[start:end]``, padding included."""
    left = -(-size * 4 // 3)
    for line in [*_BREAK.finditer(text, start, end), None]:
        stop = line.start() if line else end
        if left <= stop - start:
            start += left
            while start < end and text[start] == "=":
                start += 1
            return start
        left -= stop - start
        start = line.end() if line else end
    return end


def _keys(text: str, kind: str, starts: re.Pattern, size_of: Callable[[bytes], int]) -> Iterator[Span]:
    end = 0
    for m in starts.finditer(text):
        if m.start() >= end:
            lines = _BASE64_LINES.match(text, m.start())
            if size := size_of(_decoded(lines[0])):
                end = _base64_end(text, *lines.span(), size)
                yield kind, m.start(), end


def _is_object(part: str, name: str | None = None) -> bool:
    try:
        value = json.loads(_decoded(part))
    except (ValueError, RecursionError, binascii.Error):
        return False
    return isinstance(value, dict) and (name is None or isinstance(value.get(name), str))


def _confirmed(text: str) -> Iterator[Span]:
    yield from _keys(text, "der", _DER_BASE64, der_private_key)
    for m in _DER_HEX.finditer(text):
        if size := der_private_key(bytes.fromhex(m[0])):
            yield "der", m.start(), m.start() + 2 * size
    yield from _keys(text, "openssh", _OPENSSH, openssh_private_key)
    for m in _SIGNED.finditer(text):
        if _is_object(m[1], "alg") and _is_object(m[2]):
            yield "jwt", *m.span()


def find_secrets(text: str | None) -> list[Span]:
    """Spans of all credentials by start, then by the order of ``KINDS``; kinds may overlap."""
    text = text or ""
    return sorted([*_patterns(text), *_confirmed(text)], key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str | None, mark: str = "[SECRET]") -> str | None:
    """The text with every credential, overlapping ones together, replaced by ``mark``."""
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def secrets(df: DataFrame, text: str = "text") -> Column:
    """Column with an array of (kind, start, end) per text; empty for null texts."""
    ship_package(df.sparkSession)
    names = ["kind", "start", "end"]

    @F.arrow_udf("array<struct<kind string, start int, end int>>")
    def spans(texts: pa.Array) -> pa.Array:
        kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([[dict(zip(names, s)) for s in find_secrets(t.as_py())] for t in texts], kinds)

    return spans(F.col(text))


def redacted(df: DataFrame, text: str = "text") -> Column:
    """Column with the texts after ``redact``; null stays null."""
    ship_package(df.sparkSession)

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([redact(t.as_py()) for t in texts], pa.string())

    return clean(F.col(text))
