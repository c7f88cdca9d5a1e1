"""Byte-level BPE from a rank file: texts to ids with offsets, and ids back to bytes."""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from shopmetrics.llm.pieces import BYTE_CHARACTERS, piece_ids
from shopmetrics.llm.texts import map_texts

#: Contractions, words, numbers and other signs with the space before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct pieces that a task remembers the ids of: about 100 MB.
REMEMBERED = 300_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens by id, from lines of base64 token and rank."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def tokenizer_of(tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """A tokenizer that merges two neighbours whenever their union has a rank, lowest rank first."""
    shown = lambda token: token.decode("latin-1").translate(BYTE_CHARACTERS)
    ranks = {token: rank for rank, token in enumerate(tokens) if token}
    merges = [(shown(token[:i]), shown(token[i:]))
              for token in tokens for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
    tokenizer = Tokenizer(models.BPE(vocab={shown(t): r for t, r in ranks.items()}, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ])
    return tokenizer


def token_offsets(text: bytes, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The character in which each token starts; tokens that split a character share it."""
    starts = np.cumsum(lengths[ids]) - lengths[ids]
    leads = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    return np.cumsum(leads)[starts] - 1 if len(ids) else starts


def shared_vocabulary(docs: DataFrame, rank_file: str, pattern: str):
    """For the tasks: the tokenizer's definition, and the tokens by id (a vocabulary takes a few MB)."""
    tokens = read_ranks(rank_file)
    return docs.sparkSession.sparkContext.broadcast((tokenizer_of(tokens, pattern).to_str(), tokens))


def bytes_of(ids: bytes | None, tokens: list[bytes]) -> bytes:
    """What packed token ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def encode(docs: DataFrame, rank_file: str, text: str = "text", key: str = "doc_id", pattern: str = SPLIT_PATTERN,
           offsets: bool = False, decoded: bool = False) -> DataFrame:
    """Per row of `docs`: the key and `ids`, the text's token ids packed as little-endian unsigned 32-bit integers.

    With `offsets`, also `starts`: per token, the character of the text in
    which it starts. With `decoded`, also `bytes`, what the ids stand for, to
    verify a vocabulary without a second pass. Special strings are ordinary
    text. Null and empty texts have no ids; repeated rows stay; other columns
    are ignored. The split pattern must keep a space that follows a non-space
    together with what comes after it.
    """
    shared = shared_vocabulary(docs, rank_file, pattern)

    def start():
        definition, tokens = shared.value
        memo = piece_ids(definition, True, False, REMEMBERED)
        lengths = np.array([len(t) for t in tokens]) if offsets else None

        def work(values):
            made = [[memo.of((v or b"").decode()) for v in values]]
            if offsets:
                made.append([token_offsets(v or b"", np.frombuffer(i, "<u4"), lengths) for v, i in zip(values, made[0], strict=True)])
            if decoded:
                made.append([bytes_of(i, tokens) for i in made[0]])
            return made

        return work

    return map_texts(docs, text, [key], "ids binary" + ", starts array<long>" * offsets + ", bytes binary" * decoded, start)


def decode(encoded: DataFrame, rank_file: str, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Per row: the columns `keep`, the `bytes` that the packed `ids` stand for, and `text`.

    The bytes are exact. In `text`, a character split over tokens is put
    together again, and bytes that form no character become U+FFFD.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def start():
        tokens = shared.value

        def work(values):
            decoded = [bytes_of(v, tokens) for v in values]
            return decoded, [d.decode("utf-8", "replace") for d in decoded]

        return work

    return map_texts(encoded, "ids", keep, "bytes binary, text string", start)


def decode_stream(parts: Iterable[list[int]], tokens: list[bytes]) -> Iterator[str]:
    """Text of each part of an id stream; a character whose bytes are split waits for its last byte."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in parts:
        yield decoder.decode(b"".join(tokens[i] for i in ids))
    yield decoder.decode(b"", final=True)
