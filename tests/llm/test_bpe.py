"""Token ids and decoded texts against the ``tokenizers`` library."""

from __future__ import annotations

import random
import weakref
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import SCHEMA, odd_texts, prose
from wardline.llm import bpe, tokens, worker
from wardline.llm.queries import tokenizer_file
from wardline.llm.words import text_blocks

CHARACTERS = " \n\t 　\u0085ab'sé,.-1<|́日1!\x1c\x00ΣςS ''lrevmdt١Ⅷ\U0001d518\U0001f389"


def texts() -> list[str]:
    """Every kind of character, contractions, added tokens whole and in parts, and long words."""
    pick = random.Random(1)
    mixed = ["".join(pick.choices(CHARACTERS, k=pick.randint(0, 30))) for _ in range(5000)]
    everything = ["".join(map(chr, range(a, a + 256))) for a in range(0, 0x110000, 256) if not 0xD800 <= a < 0xE000]
    special = ["a <|endoftext|> b<|endoftext|>", "<|endoftext|>", "x<|endof", "text|>y", "I'll've 's", "don't'S"]
    return mixed + everything + special + ["", " ", "x" * 3000, "ab" * 999 + "日本" * 500, " " * 999, prose(1, 3000)]


def encoded(encode, rows: list[str]) -> list[list[int]]:
    out = []
    for block in text_blocks(pa.array(rows, pa.string())):
        ids, bounds = encode(block)
        out += [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return out


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_pieces_give_the_ids_of_whole_texts(name):
    path = tokenizer_file(name)
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts(), add_special_tokens=False)]
    assert encoded(tokens.Encoder(path).encode, texts()) == expected


def test_ranked_pairs_give_the_same_ids(byte_tokenizer):
    expected = [e.ids for e in Tokenizer.from_file(byte_tokenizer).encode_batch(texts(), add_special_tokens=False)]
    assert encoded(bpe.BytePairs(byte_tokenizer).encode, texts()) == expected


def test_memory_that_is_full_starts_anew():
    seen = []

    def encode(pieces):
        seen.extend(pieces)
        return np.concatenate([np.frombuffer(p, np.uint8) for p in pieces]), np.array([len(p) for p in pieces])

    memory = tokens.Memory(encode, limit=40)
    for i in range(9):
        block = next(text_blocks(pa.array([prose(i % 3, 30)])))
        start = np.arange(0, len(block.data), 5)
        ids, _ = memory.ids(block, start, np.append(start[1:], len(block.data)))
        assert ids.tolist() == block.data.tolist()
    assert len(seen) > len(set(seen))


def test_encoding_and_decoding_of_odd_rows(spark, documents, byte_tokenizer):
    docs = documents(odd_texts())
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    rows = bpe.decode_ids(bpe.encode_texts(docs, byte_tokenizer), byte_tokenizer).select("doc_id", "text", "ids", "decoded").collect()
    assert sorted(((r.doc_id, r.text) for r in rows), key=repr) == sorted(odd_texts(), key=repr)
    for r in rows:
        assert r.ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids and r.decoded == (r.text or "")
    once = bpe.round_trips(docs, byte_tokenizer).select("doc_id", "text", "ids", "decoded")
    assert sorted(map(repr, once.collect())) == sorted(map(repr, rows))
    empty = bpe.encode_texts(spark.createDataFrame([], SCHEMA), byte_tokenizer)
    assert bpe.decode_ids(empty, byte_tokenizer).count() == 0


def test_decoding_of_any_ids(spark, byte_tokenizer):
    pick = random.Random(2)
    lists = [[pick.randrange(50257) for _ in range(9)] for _ in range(500)]
    frame = spark.createDataFrame([(i, ids) for i, ids in enumerate(lists)] + [(-1, None), (-2, [None, 64, -5, 10**6])], "row int, ids array<int>")
    got = {r.row: r.decoded for r in bpe.decode_ids(frame, byte_tokenizer).collect()}
    expected = Tokenizer.from_file(byte_tokenizer).decode_batch(lists, skip_special_tokens=False)
    assert [got[i] for i in range(500)] == expected and got[-1] == "" and got[-2] == "a"


def test_tokenizers_are_kept_for_one_stage_only(monkeypatch, byte_tokenizer):
    stage = SimpleNamespace(stageId=lambda: 1)
    monkeypatch.setattr(worker.TaskContext, "get", lambda: stage)
    first = weakref.ref(tokens.encoder(byte_tokenizer))
    list(text_blocks(pa.array(["next task"])))
    assert tokens.encoder(byte_tokenizer) is first()
    stage.stageId = lambda: 2
    list(text_blocks(pa.array(["next stage"])))
    assert first() is None
