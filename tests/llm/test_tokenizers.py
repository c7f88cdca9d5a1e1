"""Token operators against the tokenizer libraries themselves, on odd texts made up for the tests."""

import os
import random
import struct

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from shopmetrics.llm import byte_bpe, curve_packing, token_counts
from shopmetrics.llm.texts import map_texts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PARTS = [" ", "  ", "\n", " \n", "\t", " ", "\x1c", "a", "Hello", "ÉTÉ", "ß", "'s", "it's", "<|endoftext|>", ".", ",", "!!", "12", "漢字", "🙂", "é"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    odd = ["".join(pick.choice(PARTS) for _ in range(pick.randrange(1, 40))) for _ in range(150)]
    return [None, "", " ", "word " * 30_000, "x" * 50_000, *odd, odd[0]]


def test_counts_equal_the_library(documents, texts):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for chunk, overlap in ((32_768, 256), (40, 3)):
        rows = token_counts.count_tokens(documents(texts), path, chunk_chars=chunk, overlap=overlap).collect()
        assert len(rows) == len(texts)
        for row in rows:
            text = texts[row.doc_id] or ""
            assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False)))


def test_encoding_equals_the_library_and_decodes(documents, texts):
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    tokens = byte_bpe.read_ranks(path)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    texts = [t for t in texts if t is None or len(t) < 1000]
    encoded = byte_bpe.encode(documents(texts), path, offsets=True, decoded=True)
    for row in encoded.collect():
        text = texts[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert list(struct.unpack(f"<{len(row.ids) // 4}I", row.ids)) == ids
        assert list(row.starts) == (library.decode_with_offsets(ids)[1] if ids else [])
        assert "".join(byte_bpe.decode_stream([[i] for i in ids], tokens)) == text and row.bytes == text.encode()
    for row in byte_bpe.decode(encoded, path).collect():
        assert row.text == (texts[row.doc_id] or "") and row.bytes == row.text.encode()


def test_packing_holds_every_token_once(documents, texts):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = curve_packing.pack(documents(texts), path, length=64, range_tokens=500).collect()
    whole, filled = {}, {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert row.start == len(whole.get(row.doc_id, b"")) // 4 and len(row.ids) == 4 * row.length
        whole[row.doc_id] = whole.get(row.doc_id, b"") + row.ids
        filled.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert whole[i] == struct.pack(f"<{len(ids)}I", *ids)
    sizes = []
    for pieces in filled.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]]
        sizes.append(ends[-1])
    assert sum(n != 64 for n in sizes) <= 1 and max(sizes) == 64


def test_neighbours_on_the_curve_are_neighbours_in_the_grid():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = curve_packing.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_empty_tables(documents):
    nothing = documents(["x"]).where("false")
    assert token_counts.count_tokens(nothing, os.path.join(FOLDER, "byte_bpe_50k.json")).count() == 0
    assert curve_packing.pack(nothing, os.path.join(FOLDER, "word_bpe_49k.json")).count() == 0
    ranks = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    assert byte_bpe.decode(byte_bpe.encode(nothing, ranks), ranks).count() == 0


def test_texts_are_worked_on_in_small_parts(spark):
    docs = spark.range(0, 3_000, 1, 1).selectExpr("id doc_id", "if(id % 7 = 0, null, repeat('ab ', 100)) text")
    given = lambda: lambda values: ([len(v or b"") for v in values], [sum(len(v or b"") for v in values)] * len(values))
    rows = map_texts(docs, "text", ["doc_id"], "size long, together long", given, at_once=100_000).collect()
    assert [(r.doc_id, r.size) for r in rows] == [(i, 300 if i % 7 else 0) for i in range(3_000)]
    assert 0 < max(r.together for r in rows) <= 100_000
