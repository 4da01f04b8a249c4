"""Secret scanning with structural confirmation.

Plain patterns find credentials by their look: assignments to telling names, access key ids
and long hexadecimal runs. Encoded candidates are reported only once their structure holds:
base64 or hexadecimal text must decode to a private key whose nested lengths all fit, and a
signed token must open with a JSON header that names its algorithm. Base64 may be wrapped, with
real line breaks or with escaped ones as in JSON and source strings.

Defined cases: a null or empty text has no spans. The time for a very long text grows in proportion
to its length. Spans are in code points, end exclusive.
"""

from __future__ import annotations

import binascii
import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

KINDS = ("assign", "access", "hex", "token", "key")
BASE_KINDS = KINDS[:3]

NAMES = (b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
SIGNED = re.compile(r"(?<![\w-])([A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]{2,})\.[A-Za-z0-9_-]*", re.A)
BLOCK = re.compile(r"-----BEGIN ([A-Z0-9]+ )*PRIVATE KEY-----((?:[A-Za-z0-9+/=\s]|\\+[nr/])+)-----END ([A-Z0-9]+ )*PRIVATE KEY-----")
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])(?:(?<=\\)[nr])?([A-Za-z0-9+/_-]{40,}={0,2})")
NEXT_LINE = re.compile(r"[ \t]*(?:\r?\n|(?:\\+r)?\\+n)[ \t]*([A-Za-z0-9+/_-]+={0,2})")
# How base64 of a private key starts: an ASN.1 sequence or the name of the OpenSSH format.
KEY_STARTS = re.compile(r"M[A-P]|b3BlbnNzaC1rZXktdjE")
HEX_TEXT = re.compile(r"([0-9a-f]{2})+|([0-9A-F]{2})+")

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with or without padding, line breaks and escapes; empty
    if it isn't valid."""
    data = re.sub(r"\s|\\+[nr]?", "", text).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return binascii.a2b_base64(data + "=" * (-len(data) % 4), strict_mode=True)
    except binascii.Error:
        return b""


def elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tag-length-value elements that fill ``data`` exactly; None if the lengths don't fit."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size >= 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size = int.from_bytes(data[at : at + width], "big")
            at += width
        if at + size > len(data):
            return None
        found.append((tag, data[at : at + size]))
        at += size
    return found


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a private key: an ASN.1 structure of one of the usual layouts, or
    an OpenSSH key file with its length-prefixed fields."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation, its options
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 <= len(data) and int.from_bytes(data[at : at + 4], "big") >= 1
    outer = elements(data) if data[:1] == b"\x30" else None
    parts = elements(outer[0][1]) if outer and len(outer) == 1 else None
    if not parts or len(parts) < 2:
        return False
    tags = [tag for tag, _ in parts]

    def algorithm(part: bytes) -> bool:
        inner = elements(part)
        return bool(inner) and inner[0][0] == OBJECT_ID

    if tags[0] == INTEGER and parts[0][1] in (b"\0", b"\1"):
        if tags[1] == OCTETS:  # elliptic-curve key
            return len(parts[1][1]) >= 16
        if tags[1] == SEQUENCE:  # algorithm, then the wrapped key
            return len(tags) > 2 and tags[2] == OCTETS and algorithm(parts[1][1])
        return len(tags) >= 6 and set(tags) <= {INTEGER, SEQUENCE}  # numbers of an RSA or DSA key
    return tags == [SEQUENCE, OCTETS] and algorithm(parts[0][1])  # encrypted key


def is_signed_token(header: str, body: str) -> bool:
    """Whether the first two parts of a dotted token decode to a header naming an algorithm and
    a JSON object."""
    try:
        head, claims = json.loads(from_base64(header)), json.loads(from_base64(body))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(claims, dict)


def _confirmed(text: str) -> Iterator[tuple[int, int, str]]:
    if "." in text:
        for m in SIGNED.finditer(text):
            if is_signed_token(m[1], m[2]):
                yield m.start(), m.end(), "token"
    framed = []
    if "PRIVATE KEY-----" in text:
        framed = [m.span() for m in BLOCK.finditer(text) if is_private_key(from_base64(m[2]))]
        yield from ((*span, "key") for span in framed)
    passed, end, lines = 0, 0, None
    for m in ENCODED.finditer(text):
        start = m.start(1)
        while passed < len(framed) and framed[passed][1] <= start:
            passed += 1
        if start < end or (passed < len(framed) and framed[passed][0] <= start):
            continue
        if HEX_TEXT.fullmatch(m[1]):
            found = m.end() if is_private_key(bytes.fromhex(m[1])) else None
        elif KEY_STARTS.match(m[1]):
            if lines is None or start not in lines.offsets:
                lines = WrappedText(text, m)
            found = lines.key_end(start)
        else:
            found = None
        if found:
            end = found
            yield start, end, "key"


class WrappedText:
    """Consecutive lines of base64 from the match ``first`` on, read once however many of them look
    like the start of a key. A key says how long it is, so it's found whatever follows it."""

    def __init__(self, text: str, first: re.Match):
        self.offsets: dict[int, int] = {}  # where a line starts in the text -> its place in the data
        self.ends: dict[int, int] = {}  # where a line ends in the data -> its end in the text
        parts, size, start, end = [], 0, first.start(1), first.end(1)
        while True:
            data = text[start:end].rstrip("=")
            self.offsets[start] = size
            size += len(data)
            self.ends[size] = end
            parts.append(data)
            line = NEXT_LINE.match(text, end) if text[end - 1] != "=" else None
            if not line:
                break
            start, end = line.span(1)
        self.data = "".join(parts)

    def key_end(self, start: int) -> int | None:
        """Where in the text the private key ends whose first line starts at ``start``, if there is one."""
        first = self.offsets[start]

        def read(at: int, size: int) -> bytes:
            group = first + at // 3 * 4
            return from_base64(self.data[group : group + (at % 3 + size + 2) // 3 * 4])[at % 3 : at % 3 + size]

        last = first + -(-key_size(read, (len(self.data) - first) * 3 // 4) * 4 // 3)
        end = self.ends.get(last) if last > first else None
        return end if end and is_private_key(from_base64(self.data[first:last])) else None


def key_size(read: Callable[[int, int], bytes], available: int) -> int:
    """How many bytes a private key takes by its own lengths; 0 if it doesn't start like one.
    ``read`` returns bytes by place and number."""
    number = lambda at, size=4: int.from_bytes(read(at, size), "big")
    if read(0, 1) == b"\x30":
        width = max(number(1, 1) - 0x80, 0)
        size = 2 + width + (number(2, width) if width else number(1, 1))
        opening = read(2 + width, 3)
        return size if opening[:1] == b"\x30" or opening in (b"\x02\x01\0", b"\x02\x01\x01") else 0
    at = 15
    for _ in range(3):  # cipher, key derivation, its options
        at += 4 + number(at)
    sections, at = number(at) + 1, at + 4  # the public keys and the private part
    while sections and at < available:
        at += 4 + number(at)
        sections -= 1
    return 0 if sections else at


def spans_of(text: str | None) -> list[tuple[int, int, str]]:
    """All findings in one text as ``(start, end, kind)``, by start and then by kind."""
    if not text:
        return []
    found = []
    folded = text.encode().lower()
    if any(name in folded for name in NAMES):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    found += _confirmed(text)
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


SPANS = "array<struct<start: bigint, end: bigint, kind: string>>"


def _scan(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    rows = ([{"start": a, "end": b, "kind": k} for a, b, k in spans_of(t.as_py())] for t in texts)
    return pa.array(rows, kind)


def find_secrets(text: Column) -> Column:
    """The findings in a text column, as an array of ``(start, end, kind)``."""
    return F.arrow_udf(_scan, SPANS).asNondeterministic()(text)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets found in every document: counts per plain kind, a digest of the plain spans and
    the list of all spans."""
    docs = read_table(spark, base, "documents").select("doc_id", find_secrets(F.col("text")).alias("found"))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    plain = "filter(found, s -> s.kind in ({}))".format(", ".join(f"'{k}'" for k in BASE_KINDS))
    return docs.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(found, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(F.expr(listed.format(plain)), 256).alias("base_sha256"),
        F.expr(listed.format("found")).alias("spans"),
    )
