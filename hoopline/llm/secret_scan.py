"""Finding credentials in texts: patterns first, then structure.

Patterns find assignments (``password = ...``), access key ids and long hex
strings.  On top of them, every base64 or hex candidate is decoded and kept
only if what comes out is built like a credential:

``pem``    a private key block whose body is a DER structure or an OpenSSH key,
           or whose header lines say that the body is encrypted
``key``    bare base64 (on one or many lines) or hex text that decodes to such
           a private key
``token``  a signed web token whose header is JSON and names an algorithm
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame

from hoopline.llm.texts import per_text

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "pem", "key", "token")

ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
# One cheap test for the words above spares most texts the slower pattern.
ASSIGNED_WORD = re.compile(r"passw|secret|token|api_?key", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# Line breaks may be written out as \\n, and "Name: value" lines may stand before the body, but no other mark.
PEM = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----"
                 r"((?:(?:\s|\\[nr])*+[A-Za-z][A-Za-z0-9-]*+:(?:(?!-----)[^\r\n\\])*+)*+)"
                 r"([A-Za-z0-9+/=\s\\]+)-----END \1-----")
ENCRYPTED = re.compile(r"Proc-Type:\x20*4\x20*,\x20*ENCRYPTED")
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
# DER structures start with the byte 0x30 ("MI", "MH", "MC" and so on), OpenSSH keys with their name.
BASE64_KEY = re.compile(r"(?<![A-Za-z0-9+/])(?:M[A-P][A-Za-z0-9+/]{14}|b3BlbnNzaC1rZXkt)")
DIGITS = re.compile(r"[A-Za-z0-9+/]+")
LINE_BREAK = re.compile(r"[ \t]*+(?:[\r\n]|\\[nr])(?:\s|\\[nr])*+")
KEY_END = re.compile(r"(?![A-Za-z0-9+/])={0,2}")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{62,}")

OPENSSH_NAME = b"openssh-key-v1\x00"
ITEMS = 16


def _decoded(text: str, url_safe: bool = False) -> bytes | None:
    """The bytes of base64 text with or without its padding, None if it has none."""
    body = text.rstrip("=")
    if len(body) % 4 == 1:
        return None
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), b"-_" if url_safe else None, validate=True)
    except binascii.Error:
        return None


Read = Callable[[int, int], bytes]


def _items(read: Read, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """(tag, start, end) of the DER items that fill a stretch exactly, None if their lengths do not add up.

    Only their headers are read.  Nothing in a private key has more than ``ITEMS`` parts.
    """
    items = []
    while at < end:
        head = read(at, 6)
        if len(head) < 2 or len(items) == ITEMS:
            return None
        size, at = head[1], at + 2
        if size & 0x80:
            wide = size & 0x7F
            if not 1 <= wide <= 4 or len(head) < 2 + wide:
                return None
            size, at = int.from_bytes(head[2:2 + wide]), at + wide
        items.append((head[0], at, at + size))
        at += size
    return items if at == end else None


def _openssh_size(read: Read) -> int:
    """How many bytes an OpenSSH key takes, the last of its parts perhaps cut off; 0 if it is none."""
    at = len(OPENSSH_NAME)
    for _ in range(3):  # cipher, key derivation and its options, each after its length
        size = int.from_bytes(read(at, 4))
        if size > 255:
            return 0
        at += 4 + size
    count = read(at, 4)
    at, left = at + 4, int.from_bytes(count) + 1  # public keys, then the private part
    if len(count) < 4 or not 2 <= left <= 65:
        return 0
    while left and len(size := read(at, 4)) == 4:
        at, left = at + 4 + int.from_bytes(size), left - 1
    return at


def key_size(read: Read) -> int:
    """How many bytes a private key takes that starts at 0: PKCS#1, PKCS#8 (plain or encrypted), SEC 1 or OpenSSH.

    ``read(at, n)`` gives ``n`` bytes, fewer at the end.  Only a few short
    stretches are read, however long the key says it is.  0 if there is none.
    """
    if read(0, len(OPENSSH_NAME)) == OPENSSH_NAME:
        return _openssh_size(read)
    head = read(0, 6)
    wide = head[1] & 0x7F if len(head) == 6 and head[1] & 0x80 else 0
    if len(head) < 6 or head[0] != 0x30 or wide > 4:
        return 0
    start = 2 + wide
    end = start + (int.from_bytes(head[2:start]) if wide else head[1])
    inner = _items(read, start, end)
    if not inner or not read(end - 1, 1):
        return 0
    tags = [tag for tag, _, _ in inner]
    sizes = [b - a for _, a, b in inner]
    if tags[0] == 0x02 and sizes[0] == 1:  # a version comes first
        if tags[1:3] == [0x30, 0x04]:  # algorithm, then the wrapped key
            found = bool(_items(read, *inner[1][1:]))
        elif tags[1:2] == [0x04]:  # the number of an elliptic curve key
            found = sizes[1] >= 16
        else:
            found = len(tags) >= 6 and set(tags[1:]) <= {0x02, 0x30} and sizes[1] >= 16
    elif tags == [0x30, 0x04]:  # encrypted: algorithm with parameters, then the cipher text
        algorithm = _items(read, *inner[0][1:])
        found = bool(algorithm) and algorithm[0][0] == 0x06 and len(algorithm) == 2
    else:
        found = False
    return end if found else 0


def is_private_key(data: bytes) -> bool:
    """Whether bytes are one private key."""
    size = key_size(lambda at, n: data[at:at + n])
    return size == len(data) or size > 0 and data.startswith(OPENSSH_NAME)


class _Lines:
    """Base64 digits from a place in a text on, over line breaks and indentation, joined once for all keys in them."""

    def __init__(self, text: str, at: int) -> None:
        parts, self.starts, self.before, count = [], [], [], 0
        while run := DIGITS.match(text, at):
            parts.append(run[0])
            self.starts.append(at)
            self.before.append(count)
            count += len(run[0])
            self.end = at = run.end()
            if not (line_break := LINE_BREAK.match(text, at)):
                break
            at = line_break.end()
        self.digits = "".join(parts)

    def number(self, place: int) -> int:
        """Which digit stands at a place of the text."""
        line = bisect_right(self.starts, place) - 1
        return self.before[line] + place - self.starts[line]

    def place_after(self, number: int) -> int:
        """The place in the text behind the digit before ``number``."""
        line = bisect_right(self.before, number - 1) - 1
        return self.starts[line] + number - self.before[line]

    def reader(self, first: int) -> Read:
        """Reads the bytes that the digits from ``first`` on stand for."""
        def read(at: int, n: int) -> bytes:
            group = at // 3
            digits = self.digits[first + 4 * group:first + 4 * -(-(at + n) // 3)]
            digits = digits[:len(digits) - (len(digits) % 4 == 1)]
            return (_decoded(digits) or b"")[at - 3 * group:at - 3 * group + n]
        return read


def base64_keys(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of private keys in bare base64, on one line or wrapped."""
    lines, done = None, 0
    for m in BASE64_KEY.finditer(text):
        if m.start() < done:
            continue
        if lines is None or m.start() >= lines.end:
            lines = _Lines(text, m.start())
        first = lines.number(m.start())
        size = key_size(lines.reader(first))
        if size:
            end = lines.place_after(min(first - (-size * 4 // 3), len(lines.digits)))
            if after := KEY_END.match(text, end):
                done = after.end()
                yield m.start(), done


def is_token_header(part: str) -> bool:
    """Whether the first part of a signed token is a JSON object that names an algorithm."""
    data = _decoded(part, url_safe=True)
    try:
        header = json.loads(data) if data else None
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def base_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, kind) of what the three plain patterns find."""
    if ASSIGNED_WORD.search(text):
        for m in ASSIGNMENT.finditer(text):
            if len(m[1]) >= 8:
                yield m.start(), m.end(), "assign"
    for m in ACCESS_KEY.finditer(text):
        yield m.start(), m.end(), "access"
    for m in HEX.finditer(text):
        yield m.start(), m.end(), "hex"


def confirmed_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, kind) of candidates whose decoded structure is that of a credential."""
    blocks = []
    if "-----BEGIN " in text:
        for m in PEM.finditer(text):
            data = _decoded(re.sub(r"\\[nr]|\s", "", m[3]))
            if data and (ENCRYPTED.search(m[2]) or is_private_key(data)):
                blocks.append(m.span())
                yield *m.span(), "pem"
    for start, end in base64_keys(text):
        block = bisect_right(blocks, (start, len(text)))
        if not block or start >= blocks[block - 1][1]:
            yield start, end, "key"
    for m in HEX_KEY.finditer(text):
        if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0])):
            yield *m.span(), "key"
    if "eyJ" in text:
        for m in SIGNED_TOKEN.finditer(text):
            if is_token_header(m[1]):
                yield *m.span(), "token"


def _listed(spans: list[tuple[int, int, str]]) -> str:
    spans.sort(key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_text(text: str | None) -> tuple[int, int, int, str, str]:
    """Counts of the three plain kinds, the list of their spans, and the list of all spans."""
    text = text or ""
    base = list(base_spans(text))
    kinds = [s[2] for s in base]
    return (kinds.count("assign"), kinds.count("access"), kinds.count("hex"), _listed(base),
            _listed([*base, *confirmed_spans(text)]))


FOUND = "n_assign bigint, n_access bigint, n_hex bigint, base_spans string, spans string"


def find_secrets(documents: DataFrame) -> DataFrame:
    """Credentials in every whole text of ``documents`` (``doc_id, text``).

    Returns a row per input row: ``doc_id``, ``n_assign, n_access, n_hex``,
    ``base_spans`` (what the plain patterns found) and ``spans`` (those and
    the structurally confirmed ones), both as ``kind:start:end`` in code
    points, ends exclusive, ordered by start.  A missing text counts as an
    empty one and has no spans; repeated rows are reported each.
    """
    scan = per_text(lambda: scan_text, FOUND)
    return documents.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with a mark in place of every span that was found; overlapping spans get one."""
    if text is None:
        return None
    out, at = [], 0
    for start, end in sorted((s[0], s[1]) for s in (*base_spans(text), *confirmed_spans(text))):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redacted(text: str) -> Column:
    """A text column without its credentials.  A missing text stays missing."""
    return per_text(lambda: lambda t: (redact(t),), "text string")(text)["text"]
