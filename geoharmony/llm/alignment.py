"""How the tokens of two tokenizers correspond over the same texts.

Both tokenizations of a text cover the same bytes, so places where tokens of
both end cut the text into groups. Between two neighbouring ends of either kind
lies one token of each, and these are all pairs of overlapping tokens.

Links between overlapping tokens are counted for each pair of ids over the
whole corpus, to tell which token usually stands for which.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from geoharmony.llm.packing import SPLIT_PATTERN
from geoharmony.sources.tables import stored_table

# A space after another sign than white space. Texts are cut there if no token reaches across its left side.
WORD_START = re.compile(r" (?<=\S )")
REMEMBERED_WORDS = 1 << 17
LONGEST_REMEMBERED = 64
BLOCK_WORDS = 1 << 16
PASSED_ROWS = 64
SENT_PAIRS = 1 << 18


@dataclass(frozen=True)
class Tokenizer:
    """``encode`` gives the ids of a space followed by a text, ``tokens`` the bytes of each id."""

    encode: Callable[[str], list[int]]
    tokens: list[bytes]


def byte_level_tokenizer(vocabulary: dict[bytes, int]) -> Tokenizer:
    """A byte-level BPE tokenizer; strings of special tokens are ordinary text."""
    import tiktoken

    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, rank in vocabulary.items():
        tokens[rank] = token
    return Tokenizer(lambda text: encoding.encode_ordinary(" " + text), tokens)


def piece_tokenizer(model: bytes) -> Tokenizer:
    """A sentence-piece tokenizer that puts a space before each text and spells unknown signs as bytes."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    spelled = lambda i, piece: bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
    return Tokenizer(pieces.encode, [spelled(i, pieces.id_to_piece(i)) for i in range(pieces.vocab_size())])


def align_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut two tokenizations of the same bytes, given as the end offsets of their tokens, into groups.

    Returns for each side which tokens end a group, and all links between
    overlapping tokens as two index arrays.
    """
    a_marked, b_marked = np.zeros(a_ends[-1] + 1, dtype=bool), np.zeros(a_ends[-1] + 1, dtype=bool)
    a_marked[a_ends], b_marked[b_ends] = True, True
    ends = np.flatnonzero(a_marked | b_marked)
    links = (marked[ends].cumsum() - marked[ends] for marked in (a_marked, b_marked))
    return b_marked[a_ends], a_marked[b_ends], *links


def group_order(a_last: np.ndarray, b_last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of both sides' tokens when the groups are written one after the other, first side first."""
    a_groups, b_groups = a_last.cumsum() - a_last, b_last.cumsum() - b_last
    b_before = np.append(0, np.flatnonzero(b_last) + 1)
    return np.arange(len(a_last)) + b_before[a_groups], np.arange(len(b_last)) + np.flatnonzero(a_last)[b_groups] + 1


def spaced_words(text: str) -> list[str]:
    """Cut a text at word starts, without the space there, so that each part is tokenized alike on its own."""
    words = WORD_START.split(text)
    if len(words) > 1 and not words[-1]:
        words[-2:] = [words[-2] + " "]
    return words


class Aligner:
    """Aligns whole texts under two tokenizers, a bounded number of words at a time."""

    def __init__(self, first: Tokenizer, second: Tokenizer):
        self.sides = first, second
        self.lengths = [np.array([len(token) for token in side.tokens], dtype=np.int64) for side in self.sides]
        self.by_word = not any(WORD_START.search(token.decode(errors="replace")) for side in self.sides for token in side.tokens)
        self.marks = np.array([f"{i}{mark}" for side, marks in zip(self.sides, (",|", ",;")) for i in range(len(side.tokens)) for mark in marks], dtype=bytes)
        self.remembered: dict[str, tuple[bytes, bytes]] = {}

    def learn(self, words: list[str]) -> bool:
        """Remember the ids, as 32-bit numbers, of a space and each word; false if a tokenizer doesn't spell them exactly.

        All words are tokenized as one text. Only the last may end in white space.
        """
        text = " " + " ".join(words)
        wanted, word_ends, slices = text.encode(), np.cumsum([len(word.encode()) + 1 for word in words]), []
        for side, lengths in zip(self.sides, self.lengths):
            ids = side.encode(text[1:])
            if b"".join(map(side.tokens.__getitem__, ids)) != wanted:
                return False
            ids = np.array(ids, dtype=np.int32)
            cuts = (4 * lengths[ids].cumsum().searchsorted(word_ends) + 4).tolist()
            slices.append(map(ids.tobytes().__getitem__, map(slice, [0, *cuts], cuts)))
        self.remembered.update(zip(words, zip(*slices)))
        return True

    def encoded(self, words: list[str]) -> list[np.ndarray] | None:
        """Ids of successive words under both tokenizers; None unless both spell them exactly."""
        if len(self.remembered) >= REMEMBERED_WORDS:
            self.remembered.clear()
        new = [word for word in dict.fromkeys(words) if word not in self.remembered]
        if new and not self.learn(new):
            return None
        ids = [np.frombuffer(b"".join(side), dtype=np.int32).astype(np.int64) for side in zip(*map(self.remembered.__getitem__, words))]
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del self.remembered[word]
        return ids

    def written(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> bytes:
        """All groups in order, as in ``1,2|3;4|5,6;``."""
        marks = np.empty(len(a) + len(b), dtype=np.int64)
        a_places, b_places = group_order(a_last, b_last)
        marks[a_places] = 2 * a + a_last
        marks[b_places] = 2 * (b + len(self.lengths[0])) + b_last
        padded = self.marks[marks].view(np.uint8)
        return padded[padded != 0].tobytes()

    def align(self, text: str) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
        """Numbers of tokens of both kinds, groups and links, the digest of the groups, distinct id pairs and how often each is linked."""
        nothing = 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not text:
            return nothing
        words, counts, digest, pairs, times = spaced_words(text) if self.by_word else [text], np.zeros(4, dtype=np.int64), sha256(), [], []
        for at in range(0, len(words), BLOCK_WORDS):
            ids = self.encoded(words[at : at + BLOCK_WORDS])
            if ids is None:
                return nothing
            a, b = ids
            a_last, b_last, a_linked, b_linked = align_ends(self.lengths[0][a].cumsum(), self.lengths[1][b].cumsum())
            counts += len(a), len(b), np.count_nonzero(a_last), len(a_linked)
            groups = self.written(a, b, a_last, b_last)
            digest.update(groups if at + BLOCK_WORDS < len(words) else groups[:-1])
            pair, linked = np.unique(a[a_linked] * len(self.lengths[1]) + b[b_linked], return_counts=True)
            pairs.append(pair)
            times.append(linked)
        if len(pairs) > 1:
            pair, place = np.unique(np.concatenate(pairs), return_inverse=True)
            linked = np.bincount(place, weights=np.concatenate(times)).astype(np.int64)
        return *counts.tolist(), digest.hexdigest(), pair, linked

    def align_rows(self, texts: pa.Array) -> Iterator[pa.StructArray]:
        """``align`` of each text as structs, a few rows at a time, because the id pairs take more room than the texts."""
        types = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2
        names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
        for at in range(0, len(texts), PASSED_ROWS):
            rows = [self.align(text) for text in texts.slice(at, PASSED_ROWS).fill_null("").to_pylist()]
            yield pa.StructArray.from_arrays([pa.array(list(values), kind) for values, kind in zip(zip(*rows), types)], names=names)


def alignment(text: Column | str, first: Callable[[], Tokenizer], second: Callable[[], Tokenizer]) -> Column:
    """``Aligner.align`` of each text, as a struct."""

    @arrow_udf("struct<n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string,pairs:array<bigint>,times:array<bigint>>")
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(first(), second())
        for batch in batches:
            yield from aligner.align_rows(batch)

    return aligned(text)


def align_tokenizers(
    docs: DataFrame,
    first: Callable[[], Tokenizer],
    second: Callable[[], Tokenizer],
    sent_pairs: int = SENT_PAIRS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Align the tokens of two tokenizers over every text and weigh the links by their counts in the corpus.

    ``first`` and ``second`` build the tokenizers inside the tasks; both
    encode a space followed by the text. One row per input row: the id column,
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of
    overlapping tokens), ``n_best`` (links whose id pair is the most frequent
    one of its second id in the corpus, ties included), ``count_sum`` (corpus
    counts of the id pairs, summed over the links) and ``groups_sha256`` (digest
    of all groups, ids in decimal as in ``1,2|3;4|5,6``).

    Texts that are null or empty, or that a tokenizer doesn't spell exactly,
    have no tokens: their numbers are zero and their digest is empty. Rows that
    share an id stay apart. The ``sent_pairs`` most frequent id pairs are sent to
    all tasks; all others are joined, with the same result.
    """
    second_ids = len(second().tokens)
    rows = stored_table(docs.select(F.col(id_column), F.monotonically_increasing_id().alias("_row"), alignment(F.col(text_column), first, second).alias("_aligned")).select(id_column, "_row", "_aligned.*"))
    links = rows.select("_row", "times", F.posexplode("pairs").alias("_place", "pair")).select("_row", "pair", F.col("times")[F.col("_place")].alias("times"))
    counted = stored_table(links.groupBy("pair").agg(F.sum("times").alias("count")))
    other = (F.col("pair") % second_ids).alias("other")
    highest = counted.groupBy(other).agg(F.max("count").alias("highest"))  # one row for each id of the second vocabulary at most
    counted = counted.withColumn("other", other).join(F.broadcast(highest), "other").select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))

    sent = F.broadcast(counted.orderBy(F.desc("count"), "pair").limit(sent_pairs))
    sums = lambda weighed: weighed.groupBy("_row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    scores = sums(links.join(sent, "pair")).union(sums(links.join(sent, "pair", "left_anti").join(counted, "pair")))
    scores = scores.groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    total = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return rows.join(scores, "_row", "left").select(id_column, "n_a", "n_b", "n_groups", "n_links", total("n_best"), total("count_sum"), "groups_sha256")
