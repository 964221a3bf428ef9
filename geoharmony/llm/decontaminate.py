"""Search of whole documents for passages of a benchmark.

Test strings are windows of consecutive words. All of them are searched at
once: a table tells for each block of eight bytes how far the search may skip
ahead, blocks that end a test string lead to a bucket of candidates, and
candidates are compared directly. Skips make the cost per document nearly
independent of the number of test strings.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from geoharmony.llm.texts import eight_byte_reads, mix, utf8_rows
from geoharmony.session import materialize

BLOCK_BYTES = 8
LANE_BYTES = 4096
BENCHMARK_BYTES = 32 << 20

# Lower-cases A-Z and turns all other ASCII signs but digits and letters into spaces.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

HITS = "struct<n_words:bigint,spans:array<struct<first:bigint,end:bigint>>,items:array<string>>"


def spaced_words(text: bytes) -> bytes:
    """The words of a text with one space before, between and after them; one space if there are none."""
    return b" ".join([b"", *text.translate(WORD_BYTES).split(), b""])


class PassageSearch:
    """Shift table and buckets for test strings of similar length."""

    def __init__(self, strings: list[bytes]):
        """``strings`` begin and end with a space."""
        self.length = min(map(len, strings))
        self.block = min(BLOCK_BYTES, self.length)
        self.bits = np.uint64(max(12, min(22, (len(strings) * self.length).bit_length() + 3)))
        self.shifts = np.full(1 << int(self.bits), self.length - self.block + 1, dtype=np.int32)
        self.buckets: dict[int, list[bytes]] = defaultdict(list)
        heads = np.frombuffer(b"".join(s[: self.length] + bytes(BLOCK_BYTES) for s in strings), dtype=np.uint8)
        reads, starts = eight_byte_reads(heads), np.arange(len(strings)) * (self.length + BLOCK_BYTES)
        for at in range(self.length - self.block + 1):
            blocks = self.masked(reads[starts + at])
            np.minimum.at(self.shifts, self.slot(blocks), self.length - self.block - at)
        for block, string in zip(blocks.tolist(), strings):
            self.buckets[block].append(string)

    def masked(self, reads: np.ndarray) -> np.ndarray:
        """Eight-byte reads cut to the block length."""
        return reads & np.uint64((1 << 8 * self.block) - 1)

    def slot(self, blocks: np.ndarray) -> np.ndarray:
        return mix(blocks) >> (np.uint64(64) - self.bits)

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Every ``(start, test string)`` that occurs in ``text``, with at least eight spare bytes at its end.

        The text is searched in many lanes at once; each holds the positions
        at which its share of the blocks start.
        """
        reads = eight_byte_reads(np.frombuffer(text, dtype=np.uint8))
        first, last = self.length - self.block, len(text) - BLOCK_BYTES
        at = np.arange(first, last, LANE_BYTES)
        ends = np.minimum(at + LANE_BYTES, last)
        while len(at):
            blocks = self.masked(reads[at])
            shifts = self.shifts[self.slot(blocks)]
            for i in np.flatnonzero(shifts == 0):
                start = int(at[i]) - first
                for string in self.buckets.get(int(blocks[i]), ()):
                    if text.startswith(string, start):
                        yield start, string
            at = at + np.maximum(shifts, 1)
            going = at < ends
            at, ends = at[going], ends[going]


class Benchmark:
    """Windows of a benchmark's items, ready to be searched for."""

    def __init__(self, items: list[tuple[str, str]], window_words: int):
        self.items_of: dict[bytes, set[str]] = defaultdict(set)
        for item_id, text in items:
            words = spaced_words((text or "").encode()).split()
            for at in range(max(min(1, len(words)), len(words) - window_words + 1)):
                self.items_of[b" ".join([b"", *words[at : at + window_words], b""])].add(item_id)
        by_size = defaultdict(list)
        for string in self.items_of:
            by_size[len(string).bit_length()].append(string)
        self.searches = [PassageSearch(strings) for strings in by_size.values()]

    def hits(self, texts: list[bytes]) -> tuple[list[int], list[list[tuple[int, int]]], list[list[str]]]:
        """Per text: its words, the merged word ranges inside occurrences, and the ids of the items that occur."""
        spaced = [spaced_words(text) for text in texts]
        starts = np.cumsum([0, *map(len, spaced)])
        joined = b"".join(spaced) + bytes(BLOCK_BYTES + 1)
        found = defaultdict(list)
        for search in self.searches:
            for start, string in search.find(joined):
                found[int(np.searchsorted(starts, start, side="right")) - 1].append((start, string))
        spans, items = [[] for _ in texts], [[] for _ in texts]
        for row, places in found.items():
            spaces = np.flatnonzero(np.frombuffer(spaced[row], dtype=np.uint8) == 32)
            for start, string in sorted(places):
                first = int(np.searchsorted(spaces, start - starts[row]))
                end = first + string.count(b" ") - 1
                if spans[row] and first <= spans[row][-1][1]:
                    spans[row][-1] = (spans[row][-1][0], max(end, spans[row][-1][1]))
                else:
                    spans[row].append((first, end))
            items[row] = sorted(set().union(*(self.items_of[string] for _, string in places)))
        return [text.count(b" ") - 1 for text in spaced], spans, items


def passage_hits(text: Column | str, benchmark: list[tuple[str, str]], window_words: int = 10) -> Column:
    """Where a text repeats windows of the benchmark's items, given as ``(item id, text)``.

    Returns a struct: ``n_words``; ``spans``, the ranges of word numbers inside
    an occurrence, ends exclusive, in order and not touching; and ``items``,
    the sorted ids of the items that occur. An item with fewer words than a
    window counts whole; one without words never occurs.
    """

    @arrow_udf(HITS)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prepared = Benchmark(benchmark, window_words)
        span = pa.struct([("first", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            n_words, spans, items = prepared.hits(utf8_rows(batch))
            columns = [pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(items, pa.list_(pa.string()))]
            yield pa.StructArray.from_arrays(columns, names=["n_words", "spans", "items"])

    return search(text)


def find_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text", into: str = "passages") -> DataFrame:
    """Add the struct column ``into`` with what ``passage_hits`` finds in each document.

    A benchmark of more than ``BENCHMARK_BYTES`` is searched for in blocks of
    about that size, one job each, so no task ever holds more of it. An empty
    benchmark has no hits. Items that share an id count as one item.
    """
    items = benchmark.select(F.coalesce(F.col(item_id_column).cast("string"), F.lit("")).alias("id"), F.coalesce(item_text_column, F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BENCHMARK_BYTES
    for block in range(blocks):
        part = [tuple(row) for row in items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()]
        hits = passage_hits(F.col(text_column), part, window_words)
        if block == 0:
            docs = docs.withColumn(into, hits)
        else:
            both = materialize(docs).withColumn("_more", hits)
            spans = F.array_sort(F.concat(f"{into}.spans", "_more.spans"))
            merged = F.struct(F.col(f"{into}.n_words"), spans.alias("spans"), F.array_sort(F.array_union(f"{into}.items", "_more.items")).alias("items"))
            docs = both.withColumn(into, merged).drop("_more")
    return docs


def covered_words(spans: Column) -> Column:
    """How many words lie in sorted ranges that may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end"))

    def extend(done: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0).cast("long"), span["end"] - F.greatest(done["end"], span["first"]))
        return F.struct((done["words"] + new).alias("words"), F.greatest(done["end"], span["end"]).alias("end"))

    return F.aggregate(spans, start, extend)["words"]
