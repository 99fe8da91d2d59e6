"""Byte-level BPE: encoding with a transducer built while it runs, and streaming decoding.

Merging pairs by rank looks at a piece of text again and again.  The same
tokens come out of one pass from left to right, because a sequence of tokens
is what BPE produces exactly when each token can follow the one before it
(BPE of the two joined gives the two back).  That makes a transducer whose
states are tokens: an arc reads the bytes of the next token and emits it.
Several arcs may match the same bytes, but every prefix of a text has only
one sequence of tokens, so one state belongs to each position and the
machine is determinised as it reads.  Arcs are worked out when first needed
and kept.  What was read is emitted once no token can still begin before it,
a bounded number of bytes later.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import regex
from pyspark.sql import DataFrame

from hoopline.llm.texts import in_blocks, per_text

# How byte-level vocabularies of this family cut a text into pieces that are encoded on their own.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens and ranks of a file with a base64 token and its rank in every line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_by_rank(piece: bytes, ranks: dict[bytes, int], least: int = 1) -> list[int]:
    """BPE as it is defined: joins the neighbours of lowest rank, leftmost first, while any can be joined.

    Stops early when ``least`` parts are left.
    """
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while len(parts) > least:
        rank, at = min((ranks.get(parts[i] + parts[i + 1], len(ranks) + 256), i) for i in range(len(parts) - 1))
        if parts[at] + parts[at + 1] not in ranks:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[p] for p in parts]


class Transducer:
    """Encodes bytes from left to right.  ``max_arcs`` bounds the arcs kept in memory."""

    def __init__(self, ranks: dict[bytes, int], max_arcs: int = 1_000_000):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.never = max(ranks.values()) + 1
        self.joins: dict[bytes, tuple[bytes, bytes]] = {}
        self.arcs: dict[int, bool] = {}
        self.max_arcs = max_arcs

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts that BPE joins last to make a token."""
        if token not in self.joins:
            first, second = merge_by_rank(token, self.ranks, 2)
            self.joins[token] = self.tokens[first], self.tokens[second]
        return self.joins[token]

    def _follows(self, last: int, token: int) -> bool:
        """Whether BPE can put ``token`` right after ``last``: no join across their border comes first.

        Goes through what stands left and right of the border while the two
        tokens are made, in the order of the joins.
        """
        lefts, rights = [self.tokens[last]], [self.tokens[token]]
        while len(lefts[-1]) > 1:
            lefts.append(self._halves(lefts[-1])[1])
        while len(rights[-1]) > 1:
            rights.append(self._halves(rights[-1])[0])
        while True:
            across = self.ranks.get(lefts[-1] + rights[-1], self.never)
            next_left = self.ranks[lefts[-2]] if len(lefts) > 1 else self.never
            next_right = self.ranks[rights[-2]] if len(rights) > 1 else self.never
            if across < next_left and across <= next_right:
                return across == self.never
            if next_left == next_right == self.never:
                return True
            (lefts if next_left <= next_right else rights).pop()

    def encode(self, piece: bytes) -> list[int]:
        """The tokens of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        out: list[int] = []
        get, arcs, never, longest = self.ranks.get, self.arcs, self.never, self.longest
        states, begins = [never], [0]  # the last token of each prefix, and where it begins
        at, end = 0, 1
        while at + end <= len(piece):
            for begin in range(end - 1, max(-1, end - longest - 1), -1):
                token = get(piece[at + begin:at + end])
                if token is None:
                    continue
                last = states[begin]
                if last == never:
                    break
                arc = arcs.get(last * never + token)
                if arc is None:
                    if len(arcs) >= self.max_arcs:
                        arcs.clear()
                    arc = arcs[last * never + token] = self._follows(last, token)
                if arc:
                    break
            states.append(token)
            begins.append(begin)
            if end >= 4 * longest and (sure := self._certain(begins)):
                out += _way(states, begins, sure)
                states, begins = states[sure:], [max(0, b - sure) for b in begins[sure:]]
                at, end = at + sure, end - sure
            end += 1
        return out + _way(states, begins, len(begins) - 1)

    def _certain(self, begins: list[int]) -> int:
        """The last position that the tokens of every possible continuation pass."""
        open_ends = set(range(len(begins) - self.longest, len(begins)))
        while len(open_ends) > 1:
            latest = max(open_ends)
            open_ends.remove(latest)
            open_ends.add(begins[latest])
        return open_ends.pop()


def _way(states: list[int], begins: list[int], end: int) -> list[int]:
    """The tokens that lead from the first position to ``end``."""
    tokens = []
    while end:
        tokens.append(states[end])
        end = begins[end]
    return tokens[::-1]


class _Pieces(dict):
    """The tokens of pieces seen before; starts anew when it holds ``most`` pieces."""

    def __init__(self, transducer: Transducer, most: int):
        self.transducer, self.most = transducer, most

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= self.most:
            self.clear()
        tokens = self[piece] = tuple(self.transducer.encode(piece.encode("utf-8", "replace")))
        return tokens


def encoder(ranks: dict[bytes, int], pattern: str = PIECES, remembered: int = 400_000) -> Callable[[str], list[int]]:
    """A function from a text to its token ids.  It remembers the tokens of up to ``remembered`` pieces."""
    pieces, find = _Pieces(Transducer(ranks), remembered), regex.compile(pattern).findall
    return lambda text: list(chain.from_iterable(map(pieces.__getitem__, find(text))))


def decode_stream(ids: Iterable[int], tokens: dict[int, bytes], step: int = 8192) -> Iterator[str]:
    """The text of token ids, piece by piece.

    A character may be spread over several tokens; an incremental UTF-8
    decoder holds its first bytes back until the rest arrives, so every piece
    is whole characters.  Bytes that are not UTF-8 become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for block in in_blocks(ids, step):
        yield decoder.decode(b"".join(map(tokens.__getitem__, block)))
    yield decoder.decode(b"", True)


def encode_documents(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The token ids of every whole text of ``documents`` (``doc_id, text``).

    Returns ``doc_id, ids`` (array of int), a row per input row.  A missing
    text has no tokens, as an empty one.  ``ranks`` must hold every byte.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def start():
        encode = encoder(shared.value)
        return lambda text: (encode(text or ""),)

    return documents.select("doc_id", per_text(start, "ids array<int>")("text").alias("e")).select("doc_id", "e.*")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The texts of token ids: ``doc_id, ids`` to ``doc_id, text``.  Missing ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def start():
        tokens = shared.value
        return lambda ids: ("".join(decode_stream([] if ids is None else ids, tokens)),)

    return encoded.select("doc_id", per_text(start, "text string")("ids").alias("d")).select("doc_id", "d.*")
