"""Token counts, the id coder and the token files."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from corpus import documents, pairs, words
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wafertrace.llm.id_coder import decode_block, encode_block
from wafertrace.llm.token_files import END_OF_TEXT, WordIds, id_blocks, read_blocks
from wafertrace.llm.token_lengths import context_limits, encoding, length_histogram


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 60_000) | st.integers(0, 3), max_size=400))
def test_any_ids_survive_the_coder(ids):
    assert decode_block(encode_block(np.array(ids, np.int64))).tolist() == ids


def test_repetition_is_compressed_and_damage_is_noticed():
    ids = np.tile(np.random.default_rng(1).integers(0, 49_408, 1000), 60)
    block = encode_block(ids)
    assert len(block) < len(ids)
    middle = len(block) // 2
    for damaged in (block[:-1], b"", block[:middle] + bytes([block[middle] ^ 1]) + block[middle + 1 :]):
        with pytest.raises(ValueError):
            decode_block(damaged)


@pytest.mark.parametrize(
    "text",
    [
        "It's 'quoted' don't DON'T we'll, <|endoftext|> x",
        "<|STARTOFTEXT|> a<|b|",
        "É́te, ﬁn… «été.» naïve; İstanbul ΣΑΣ. b c\x85d x\x1cy",
        "...!!? 12.5 a1b2 日本語, テスト。 ß, œuvre. ÿ! × à÷,",
        "\x00 a\x00b, it,'s a's, b'll' c'd.",
    ],
)
def test_words_give_the_ids_of_the_whole_text(text):
    ids = WordIds(tokenizer_file("word_bpe_49k.json"))
    assert ids.of(text.encode()) == ids.encode(text.encode())


@pytest.mark.parametrize("kept_bytes", [0, 2000, 1_000_000])
def test_words_are_encoded_together_and_once_while_kept(monkeypatch, kept_bytes):
    monkeypatch.setattr("wafertrace.llm.token_files.TOGETHER", 500)
    monkeypatch.setattr("wafertrace.llm.token_files.JOINED_WORDS", 7)
    monkeypatch.setattr("wafertrace.llm.token_files.KEPT_BYTES", kept_bytes)
    ids = WordIds(tokenizer_file("word_bpe_49k.json"))
    encoded, encode = [], ids.of_new
    monkeypatch.setattr(ids, "of_new", lambda parts: encoded.extend(parts.to_pylist()) or encode(parts))
    rng = random.Random(2)
    found = [" ".join(words(rng, n)) + end for n, end in [(0, ""), (90, ", ka."), (1, "!"), (60, " <|x"), (200, " É́t 7é,"), (90, "")]]
    found = [text.encode() for text in [*found, " \n", *found[::-1]]]
    assert list(ids.of_each(found)) == [ids.encode(text) for text in found]
    if kept_bytes == 1_000_000:
        assert len(encoded) == len(set(encoded))


def test_files_hold_every_document_in_order(spark, monkeypatch):
    monkeypatch.setattr("wafertrace.llm.token_files.BLOCK_IDS", 500)
    docs = documents(spark)
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    found = sorted(read_blocks(id_blocks(docs, tokenizer_file("word_bpe_49k.json"))).collect(), key=lambda r: r.start)
    start = 0
    for row, (name, text) in zip(found, sorted(pairs(docs), key=lambda r: r[0]), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [END_OF_TEXT]
        assert (row.doc_id, row.start, row.n_tokens) == (name, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    assert read_blocks(id_blocks(docs.limit(0), tokenizer_file("word_bpe_49k.json"))).count() == 0


def test_context_limits_follow_from_the_lengths(spark):
    docs, ranks = documents(spark), tokenizer_file("byte_bpe_50k.tiktoken")
    lengths = [len(encoding(ranks).encode_ordinary(t)) if t else 0 for _, t in pairs(docs)]
    found = {r.n_tokens: r for r in context_limits(length_histogram(docs, ranks)).collect()}
    assert {n: r.n_documents for n, r in found.items()} == Counter(lengths)
    for limit, row in found.items():
        assert row.documents_from == sum(n >= limit for n in lengths)
        assert row.tokens_from == sum(n for n in lengths if n >= limit)
        assert row.tokens_if_cut == sum(min(n, limit) for n in lengths)
        assert row.share_within == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    assert context_limits(length_histogram(docs.limit(0), ranks)).count() == 0
