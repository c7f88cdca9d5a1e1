"""Token ids of texts, with each distinct space-separated piece encoded once per task."""

from __future__ import annotations

import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: A space after white space doesn't start a piece of its own: the tokenizer's pattern can join the two.
RUN_OF_SPACE = re.compile(r"\s ")
#: The same for Arrow, whose \s is ASCII white space alone.
ARROW_RUN_OF_SPACE = r"[\t-\r\x1c-\x1f\x{85}\p{Z}] "
PIECE_START = re.compile(r"(?<=\S) ")
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Letters, and then signs other than an apostrophe, which the split pattern takes as one match.
LETTERS_AND_SIGNS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]+)")


def byte_characters() -> list[str]:
    """The character that stands for each byte value in a byte-level vocabulary.

    Printable bytes stand for themselves; the others take the code points from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


BYTE_CHARACTERS = dict(enumerate(byte_characters()))


class PieceIds(dict):
    """Packed ids (little-endian unsigned 32-bit) of a piece as it stands after a space.

    A piece ends before a space that follows something other than white space.
    No token and no match of the tokenizer's split pattern crosses such a
    place, so the ids of a text are those of its pieces in order. Pieces of
    letters alone go straight to the tokenizer's BPE model; with signs after
    them, or with capitals where case is ignored, they are put together from the plain word's ids. `limit` bounds the pieces that are remembered.
    """

    def __init__(self, tokenizer: Tokenizer, spaced: bool, lower: bool, limit: int = 600_000):
        super().__init__()
        self.tokenizer, self.limit = tokenizer, limit
        self.model, self.spaced, self.lower = tokenizer.model, " " if spaced else "", lower
        self.lead = BYTE_CHARACTERS[32] if spaced else ""
        self.signs = lru_cache(maxsize=10_000)(self.encode)

    def encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha() and LETTERS.fullmatch(piece):
            if self.lower and piece != (small := piece.lower()):
                packed = self[small]
            else:
                text = piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)
                tokens = [t.id for t in self.model.tokenize(self.lead + text)]
                packed = struct.pack(f"<{len(tokens)}I", *tokens)
        elif both := LETTERS_AND_SIGNS.fullmatch(piece):
            packed = self[both[1]] + self.signs(both[2])
        elif "\n" in piece and not self.spaced:
            return b"".join(map(self.__getitem__, piece.split("\n")))
        else:
            packed = self.encode(self.spaced + piece)
        if len(self) < self.limit:
            self[piece] = packed
        return packed

    def of(self, text: str) -> bytes:
        """The packed ids of a whole text."""
        first, *rest = PIECE_START.split(text) if RUN_OF_SPACE.search(text) else text.split(" ")
        return b"".join([self.encode(first), *map(self.__getitem__, rest)])

    def of_all(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of whole texts (null: empty) on end, and where each text's begin, with the last one's end.

        A piece that the texts hold many times is looked up once.
        """
        column = pa.array(texts, pa.large_binary()).fill_null(b"").cast(pa.large_string())
        odd = pc.match_substring_regex(column, ARROW_RUN_OF_SPACE)
        split = pc.split_pattern(pc.if_else(odd, "", column), " ")
        edges, pieces = split.offsets.to_numpy(), split.values.dictionary_encode()
        distinct, which = pieces.dictionary.to_pylist(), pieces.indices.to_numpy().astype(np.int64)
        # A text's first piece follows no space; a text with runs of space is a single piece here.
        first = [distinct[i] for i in which[edges[:-1]]]
        leads = [self.of(text.decode()) if runs else self.encode(piece) for text, runs, piece in zip(texts, odd.to_pylist(), first)]
        which[edges[:-1]] = len(distinct) + np.arange(len(leads))
        packed = [*map(self.__getitem__, distinct), *leads]
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        starts, length = np.cumsum(sizes) - sizes, sizes[which]
        ends = np.cumsum(length)
        ids = np.frombuffer(b"".join(packed), "<u4")[np.repeat(starts[which] - ends + length, length) + np.arange(length.sum())]
        return ids, np.concatenate([[0], ends])[edges]


@lru_cache(maxsize=2)
def piece_ids(definition: str, spaced: bool, lower: bool, limit: int = 600_000) -> PieceIds:
    """One memo for each tokenizer definition in a worker process."""
    return PieceIds(Tokenizer.from_str(definition), spaced, lower, limit)
