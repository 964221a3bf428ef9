"""Token groups and links equal those found by comparing all byte ranges of two independent tokenizations."""

from __future__ import annotations

import os
from collections import Counter
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from geoharmony.llm import alignment, corpus_queries


@pytest.fixture(scope="module")
def piece_model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], corpus_queries.PIECE_FILE), "rb") as file:
        return file.read()


def tokenized(texts: list[str | None], model: bytes):
    """Ids and end offsets of both tokenizations, without any of the operator's shortcuts."""
    import sentencepiece
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    spelled = [alignment.byte_level_tokenizer(corpus_queries.vocabulary()).tokens, alignment.piece_tokenizer(model).tokens]
    for text in texts:
        sides = [whole.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)] if text else [[], []]
        if any(b"".join(tokens[i] for i in ids) != (" " + text).encode() for tokens, ids in zip(spelled, sides) if text):
            sides = [[], []]
        yield sides, [np.cumsum([len(tokens[i]) for i in ids]).tolist() for tokens, ids in zip(spelled, sides)]


def expected(texts: list[str | None], model: bytes) -> list[tuple]:
    rows, counts = [], Counter()
    for (a, b), (a_ends, b_ends) in tokenized(texts, model):
        ranges = list(zip(b, [0, *b_ends], b_ends))
        links = [(x, y) for x, start, end in zip(a, [0, *a_ends], a_ends) for y, other_start, other_end in ranges if start < other_end and other_start < end]
        counts.update(links)
        shared = sorted(set(a_ends) & set(b_ends))
        group = lambda ids, ends, low, high: ",".join(str(i) for i, end in zip(ids, ends) if low < end <= high)
        written = ";".join(f"{group(a, a_ends, low, high)}|{group(b, b_ends, low, high)}" for low, high in zip([0, *shared], shared))
        rows.append((len(a), len(b), len(shared), links, sha256(written.encode()).hexdigest() if a else ""))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(n_a, n_b, groups, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest) for n_a, n_b, groups, links, digest in rows]


@pytest.mark.parametrize("sent_pairs", [alignment.SENT_PAIRS, 40, 0])
def test_alignment_equals_comparing_all_ranges(spark, tiny_dir, piece_model, sent_pairs):
    given = [row["text"][:600] for row in spark.read.parquet(f"{tiny_dir}/documents.parquet").orderBy("doc_id").limit(40).collect()]
    # Made-up texts: special tokens as text, runs of white space, signs both tokenizers spell as bytes, a sign the second one can't spell.
    odd = [None, "", " ", "  ", "a ", "a  b", "a \n\n b\t c ", "\n", "don't 's  'll", "<|endoftext|> </s> <s>", "🙂 ŵyl 漢字漢 é", "a▁b", "x" * 300, "a  b  c", "\x1c \x85 x"]
    texts = given + odd + odd[-4:]
    docs = spark.createDataFrame([(n, text, n) for n, text in enumerate(texts)], "doc_id long, text string, pairs long").repartition(3)
    tokenizers = partial(alignment.byte_level_tokenizer, corpus_queries.vocabulary()), partial(alignment.piece_tokenizer, piece_model)
    found = alignment.align_tokenizers(docs, *tokenizers, sent_pairs=sent_pairs).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in found] == expected(texts, piece_model)
    if not sent_pairs:
        assert alignment.align_tokenizers(docs.where(F.lit(False)), *tokenizers).count() == 0


def test_long_texts_are_aligned_in_blocks(piece_model, monkeypatch):
    aligner = lambda: alignment.Aligner(alignment.byte_level_tokenizer(corpus_queries.vocabulary()), alignment.piece_tokenizer(piece_model))
    text = "The weathered stonemason, unhurried, rebuilt  the wall; " * 20
    whole = aligner().align(text)
    monkeypatch.setattr(alignment, "BLOCK_WORDS", 7)
    parts = aligner().align(text)
    assert whole[:5] == parts[:5]
    assert all((a == b).all() for a, b in zip(whole[5:], parts[5:]))


def test_known_words_are_not_tokenized_again(piece_model):
    given = []
    sides = alignment.byte_level_tokenizer(corpus_queries.vocabulary()), alignment.piece_tokenizer(piece_model)
    noted = [alignment.Tokenizer(lambda text, side=side: given.append(text) or side.encode(text), side.tokens) for side in sides]
    aligner = alignment.Aligner(*noted)
    text = "The weathered stonemason rebuilt the wall. Привет, мир; the unhurried stonemason rebuilt it again."
    aligner.align(text)
    found = aligner.align(f"{text} Twice {text}")
    assert given[2:] == ["Twice"] * 2
    assert found[:5] == alignment.Aligner(*sides).align(f"{text} Twice {text}")[:5]


def test_id_pairs_are_passed_on_a_few_rows_at_a_time(spark, piece_model):
    tokenizers = partial(alignment.byte_level_tokenizer, corpus_queries.vocabulary()), partial(alignment.piece_tokenizer, piece_model)
    aligner = alignment.Aligner(*(tokenizer() for tokenizer in tokenizers))
    parts = list(aligner.align_rows(pa.array(["one wall", None] * alignment.PASSED_ROWS)))
    assert [len(part) for part in parts] == [alignment.PASSED_ROWS] * 2

    found = alignment.align_tokenizers(spark.createDataFrame([(1, "one wall")], "doc_id long, text string"), *tokenizers)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Scan parquet" in plan and "EvalPython" not in plan
