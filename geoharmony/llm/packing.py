"""Packing of tokenized documents into fixed-length training sequences.

Documents are cut into pieces of at most one sequence. Only the histogram of
piece lengths, which has as many bins as a sequence has tokens, is packed on
the driver: lengths are placed longest first into the packs that are shortest
so far. The resulting slots are then joined back to the pieces by each
piece's rank among those of its length.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from geoharmony.session import materialize

# How byte-level BPE splits a text before merging: contractions, words,
# numbers, other signs, white space.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
SPECIAL_TOKEN = "<|endoftext|>"
RANKED_ROWS_PER_TASK = 200_000


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file with one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_chunks(text: Column | str, vocabulary: dict[bytes, int], sequence_tokens: int, end_id: int) -> Column:
    """Tokenize whole texts and cut them into chunks of one sequence, the last one shorter.

    Returns a struct of ``doc_tokens``, with the end id that closes every
    document, and ``chunk_crcs``, the crc32 of each chunk's ids as
    little-endian 32-bit numbers. A null text counts as empty. The string of
    the special token, whose id follows those of the vocabulary, becomes that id.
    """

    @arrow_udf("struct<doc_tokens:bigint,chunk_crcs:array<bigint>>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import tiktoken

        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={SPECIAL_TOKEN: len(vocabulary)})
        encode = lambda text: encoding.encode(text, allowed_special="all") if SPECIAL_TOKEN in text else encoding.encode_ordinary(text)
        for batch in batches:
            totals, crcs = [], []
            for text in batch.fill_null("").to_pylist():
                ids = np.array([*encode(text), end_id], dtype="<u4")
                totals.append(len(ids))
                crcs.append([crc32(ids[at : at + sequence_tokens]) for at in range(0, len(ids), sequence_tokens)])
            yield pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(crcs, pa.list_(pa.int64()))], names=["doc_tokens", "chunk_crcs"])

    return tokenize(text)


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pack a histogram of lengths, longest first, each time into the shortest pack so far.

    Packs with equal contents are kept as one entry with a count, so the work
    depends on the number of lengths and not on the number of pieces. Returns
    slots ``(length, first_rank, end_rank, first_sequence, offset)``: the
    pieces of that length with these ranks go to consecutive sequences at the
    same offset.
    """
    slots: list[tuple[int, int, int, int, int]] = []
    packs: list[tuple[int, int, int]] = []  # used tokens, first sequence, number of sequences
    sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if packs and packs[0][0] + length <= capacity:
                used, first, count = heapq.heappop(packs)
            else:
                used, first, count = 0, sequences, -(-left // (capacity // length))
                sequences += count
            taken = min(count, left)
            slots.append((length, rank, rank + taken, first, used))
            heapq.heappush(packs, (used + length, first, taken))
            if taken < count:
                heapq.heappush(packs, (used, first + taken, count - taken))
            rank, left = rank + taken, left - taken
    return slots


def pack_documents(docs: DataFrame, vocabulary: dict[bytes, int], sequence_tokens: int = 2048, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Assign every token of every document to a place in a training sequence.

    One row per piece: the id column, ``start`` (tokens of its document before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset``. Pieces fill a sequence from offset 0 without gaps. Empty and
    null texts are packed as their end id. Rows that share an id are packed
    one by one. An empty table gives no pieces.
    """
    tokens = docs.select(F.col(id_column), token_chunks(F.col(text_column), vocabulary, sequence_tokens, end_id).alias("_tokens"))
    chunks = tokens.select(id_column, "_tokens.doc_tokens", F.posexplode("_tokens.chunk_crcs").alias("_chunk", "ids_crc32"))
    start = F.col("_chunk").cast("long") * sequence_tokens
    pieces = materialize(chunks.select(id_column, start.alias("start"), F.least(F.lit(sequence_tokens), F.col("doc_tokens") - start).cast("long").alias("length"), "ids_crc32", "doc_tokens"))
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}

    slots = docs.sparkSession.createDataFrame(
        plan_slots(histogram, sequence_tokens), "length long, first_rank long, end_rank long, first_sequence long, offset long"
    )
    ranked = rank_within_length(pieces, histogram, id_column)
    placed = ranked.join(F.broadcast(slots), (ranked["length"] == slots["length"]) & (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("end_rank")))
    sequence = F.col("first_sequence") + F.col("_rank") - F.col("first_rank")
    return placed.select(id_column, "start", ranked["length"], "ids_crc32", "doc_tokens", sequence.alias("sequence_id"), "offset")


def rank_within_length(pieces: DataFrame, histogram: dict[int, int], id_column: str) -> DataFrame:
    """Number the pieces of each length from 0 in ``_rank``.

    A frequent length is split into groups of bounded size; a group's ranks
    start after those of the groups before it.
    """
    groups = [(length, -(-count // RANKED_ROWS_PER_TASK)) for length, count in histogram.items()]
    groups_of = F.broadcast(pieces.sparkSession.createDataFrame(groups, "length long, _groups long"))
    dealt = pieces.join(groups_of, "length").withColumn("_group", F.pmod(F.xxhash64(id_column, "start"), "_groups")).drop("_groups")
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("length", "_group").count()
    offsets = counts.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    local = F.row_number().over(Window.partitionBy("length", "_group").orderBy(id_column, "start"))
    return dealt.withColumn("_local", local).join(offsets, ["length", "_group"]).withColumn("_rank", F.col("_before") + F.col("_local") - 1)
