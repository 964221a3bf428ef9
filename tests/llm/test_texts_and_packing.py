"""Packing keeps every token once, and word keys and tables agree with plain Python."""

from __future__ import annotations

import os
from collections import Counter
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from geoharmony.llm import corpus_queries, packing
from geoharmony.llm.texts import KeyTable, word_keys


def test_word_keys_tell_words_apart():
    words = ["a", "b", "ab", "eightabc", "eightabcd", "sixteencharacter", "sixteencharacters", "é", "x" * 40, "x" * 41]
    text = "  A\tb\nab " + " ".join(words[3:]) + " a "
    keys = np.concatenate(list(word_keys(text.encode())))
    assert len(keys) == len(words) + 1 and len(set(keys.tolist())) == len(words)
    assert keys[0] == keys[-1]
    assert not len(np.concatenate([np.zeros(0), *word_keys(b" \n ")]))
    table = KeyTable(keys[:-1])
    assert table.find(np.append(keys, [np.uint64(5), np.uint64(0)])).tolist() == [*range(len(words)), 0, -1, -1]


def test_packing_cuts_and_places_every_token(spark):
    texts = ["", None, "one", "one", "two words", "long " * 40, "<|endoftext|> is text", "two<|endoftext|> <|endoftext|>  ends \n<|endoftext|>", "ünï 数字 \n\n x"]
    docs = spark.createDataFrame([(i // 2, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, length string")
    rows = packing.pack_documents(docs, corpus_queries.vocabulary(), sequence_tokens=16).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        want.update((i // 2, at, len(ids[at : at + 16]), crc32(ids[at : at + 16]), len(ids)) for at in range(0, len(ids), 16))
    assert Counter(tuple(row)[:5] for row in rows) == want
    filled = {}
    for row in sorted(rows, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(filled.values()) <= 16


def test_slots_cover_each_rank_once_and_never_overflow():
    histogram = {16: 3, 9: 5, 7: 4, 3: 11, 1: 2}
    slots = packing.plan_slots(histogram, 16)
    ranks, used = Counter(), Counter()
    for length, first, end, sequence, offset in slots:
        for rank in range(first, end):
            ranks[length, rank] += 1
            assert used[sequence + rank - first] == offset
            used[sequence + rank - first] += length
    assert set(ranks.values()) == {1} and len(ranks) == sum(histogram.values())
    assert max(used.values()) <= 16
