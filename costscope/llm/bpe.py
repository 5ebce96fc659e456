"""Exact byte-level BPE encoding by dynamic programming over prefixes, and decoding.

BPE has a useful property: every prefix of a piece of text has exactly one last token in
its encoding. A token that ends a prefix is that last token if it may follow the last
token of the shorter prefix before it. So one pass over a piece, from left to right,
stores the last token of each prefix, and following them back from the end gives the ids.
An automaton over the vocabulary names the tokens that are suffixes of the prefix read so
far. Two tokens may stand side by side if the merge rules leave their joined text apart.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import cached_property
from itertools import chain

import ahocorasick
import regex
from pyspark.sql import DataFrame

from costscope.llm.frames import map_texts

#: How the vocabulary's pre-tokenizer splits text into pieces.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: At about 250 bytes each, the caches take under 100 MB of a Python worker. Larger ones save little time.
CACHED_PIECES = 150_000
CACHED_PAIRS = 200_000
CACHED_PIECE_LENGTH = 64


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


class KnownPieces(dict):
    """Ids by piece, worked out when first asked for; it starts anew when it is full."""

    def __init__(self, encode_piece):
        self.encode_piece = encode_piece

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.encode_piece(piece)
        if len(piece) <= CACHED_PIECE_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class Vocabulary:
    """Token ids, merge rules and special tokens of a byte-level BPE tokenizer file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        self.ids: dict[str, int] = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rank = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.parts = {self.ids[a + b]: (rank, self.ids[a], self.ids[b]) for rank, (a, b) in reversed([*enumerate(pairs)])}
        self.special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        symbols = byte_symbols()
        self.symbols = dict(enumerate(symbols))
        byte_of = {s: b for b, s in enumerate(symbols)}
        self.bytes = {i: bytes(byte_of[c] for c in token) for token, i in self.ids.items()}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}
        self.pieces = regex.compile(PIECES)
        self.known = KnownPieces(self.encode_piece)
        self.together: dict[tuple[int, int], bool] = {}

    @cached_property
    def suffixes(self) -> ahocorasick.Automaton:
        """Yields, for each position of a piece, the tokens that end there.

        Tokens that the merge rules can never make are left out.
        """
        automaton = ahocorasick.Automaton()
        reachable: dict[int, bool] = {}
        for token, i in sorted(self.ids.items(), key=lambda item: len(item[0])):
            rank, left, right = self.parts.get(i, (-1, -1, -1))
            reachable[i] = len(token) == 1 or (
                rank >= 0 and reachable[left] and reachable[right] and self.stay_apart(left, right, rank)
            )
            if reachable[i]:
                automaton.add_word(token, (i, len(token)))
        automaton.make_automaton()
        return automaton

    def stay_apart(self, left: int, right: int, before: int | None = None) -> bool:
        """True if no merge of a rank under ``before`` (None: any) crosses the border of two tokens.

        Merges are undone from the latest to the earliest. At each moment the tokens that
        touch the border are known, and so is the rank below which they stood there: a rule
        for the two with a lower rank would have joined them.
        """
        limit = len(self.rank) if before is None else before
        while True:
            if self.rank.get((left, right), limit) < limit:
                return False
            left_made, right_made = self.parts.get(left), self.parts.get(right)
            if left_made is None and right_made is None:
                return True
            if right_made is None or (left_made is not None and left_made[0] >= right_made[0]):
                limit, left = min(limit, left_made[0]), left_made[2]
            else:
                # Of merges of one rank the left one comes first, so the left token already stands.
                limit, right = min(limit, right_made[0] + 1), right_made[1]

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Ids of one piece: the last token of every prefix, then the way back."""
        text = piece.encode("utf-8").decode("latin-1").translate(self.symbols)
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        together = self.together
        for end, found in self.suffixes.iter(text):
            token, length = found
            start = end + 1 - length
            if last[end + 1] is not None:
                continue
            if start:
                if (before := last[start]) is None:
                    continue
                pair = (before[0], token)
                if (fits := together.get(pair)) is None:
                    if len(together) >= CACHED_PAIRS:
                        together.clear()
                    fits = together[pair] = self.stay_apart(*pair)
                if not fits:
                    continue
            last[end + 1] = found
        ids, at = [], len(text)
        while at:
            token, length = last[at]
            ids.append(token)
            at -= length
        return tuple(reversed(ids))

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text. A special token's own text gives that token's id."""
        ids: list[int] = []
        rest = text
        while rest:
            at, token = min(((rest.find(t), t) for t in self.special if t in rest), default=(len(rest), ""))
            ids += chain.from_iterable(map(self.known.__getitem__, self.pieces.findall(rest, 0, at)))
            if token:
                ids.append(self.special[token])
            rest = rest[at + len(token) :]
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


_LOADED: dict[int, Vocabulary] = {}


def _loaded(definition: str) -> Vocabulary:
    """The vocabulary of a definition, built once in each Python worker."""
    key = hash(definition)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Vocabulary(definition)
    return _LOADED[key]


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, ids, decoded) for each row of ``docs``: token ids and the text they decode to.

    ``definition`` is the content of a tokenizer file; it is broadcast, so executors need
    no copy of the file. A null text counts as empty and gives no ids. Other columns of
    ``docs`` are not used. Repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def prepare():
        vocabulary = _loaded(shared.value)

        def tokens(text: str | None) -> tuple[list[int], str]:
            ids = vocabulary.encode(text or "")
            return ids, vocabulary.decode(ids)

        return tokens

    return map_texts(docs, "ids array<int>, decoded string", prepare)
