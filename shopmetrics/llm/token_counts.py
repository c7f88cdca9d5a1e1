"""Exact token counts of texts of any length from overlapping chunks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shopmetrics.llm.pieces import piece_ids
from shopmetrics.llm.texts import map_texts


class Chunk:
    """The encoding of text[start:end]: where its words start, and the tokens before each."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, end: int):
        coded = tokenizer.encode(text[start:end], add_special_tokens=False)
        words = np.array([-1 if w is None else w for w in coded.word_ids], np.int64)
        self.end, self.tokens = end, len(words)
        self.before = np.flatnonzero(np.diff(words, prepend=-2))
        offsets = coded.offsets
        self.starts = start + np.array([offsets[i][0] for i in self.before], np.int64)

    def tokens_before(self, place: int) -> int:
        return int(self.before[np.searchsorted(self.starts, place)])


def spliced_count(tokenizer: Tokenizer, text: str, chunk_chars: int, overlap: int, guard: int = 32) -> int:
    """The number of tokens of `text`, as if encoded whole, with about a chunk in memory.

    Neighbouring chunks overlap. A word start that both encodings report, at
    least `guard` characters before the earlier chunk's end, is a boundary of
    the whole text's encoding too: the earlier chunk has seen all that decides
    it, and what follows a word start depends on later text only. (`guard` is
    longer than any special token.) There the counts are spliced. When an
    overlap holds no such place, it is widened, up to the last splice.
    """
    left, spliced, total = Chunk(tokenizer, text, 0, min(chunk_chars, len(text))), 0, 0
    while left.end < len(text):
        width = overlap
        while True:
            start = max(spliced, left.end - width)
            right = Chunk(tokenizer, text, start, min(len(text), start + max(chunk_chars, 2 * width)))
            common = np.intersect1d(left.starts[left.starts <= left.end - guard], right.starts)
            common = common[common >= start]
            if len(common):
                place = int(common[0])
                break
            if start == spliced:  # the later chunk starts at a proven boundary itself
                place = spliced
                break
            width *= 2
        total += left.tokens_before(place) - left.tokens_before(spliced)
        left, spliced = right, place
    return total + left.tokens - (left.tokens_before(spliced) if left.tokens else 0)


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", key: str = "doc_id",
                 chunk_chars: int = 32_768, overlap: int = 256) -> DataFrame:
    """Per row of `docs`: the key, n_bytes (UTF-8) and n_tokens as the tokenizer gives for the whole text.

    Texts beyond `chunk_chars` are encoded in overlapping chunks; shorter ones
    are a single chunk. Special strings inside texts count as the tokenizer
    treats them by default. Null and empty texts have 0 bytes and 0 tokens;
    repeated rows stay; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:  # a vocabulary: a few MB
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        memo = piece_ids(definition.value, True, False)

        def work(values):
            long = [i for i, v in enumerate(values) if v and len(v) > chunk_chars and len(v.decode()) > chunk_chars]
            short = dict(enumerate(values)) | dict.fromkeys(long)
            counts = np.diff(memo.of_all(list(short.values()))[1])
            for i in long:
                counts[i] = spliced_count(memo.tokenizer, values[i].decode(), chunk_chars, overlap)
            return [len(v or b"") for v in values], counts

        return work

    return map_texts(docs, text, [key], "n_bytes long, n_tokens long", start)
