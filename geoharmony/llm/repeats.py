"""Exact removal of long byte strings that occur more than once in a corpus.

A window is a string of the given length. Every window has one landmark: the
short string inside it with the lowest hash. Equal windows have equal
landmarks, so neighbouring windows with the same landmark form a run, and runs
are compared only with runs of the same landmark. Where all those hold the same
text, that settles it. The texts of all others are dealt into shards by
landmark. Each shard is sorted into a suffix array by Larsson and Sadakane's
refinement, and Kasai's common prefixes tell which windows repeat.

A landmark with more text than a shard holds is spread over several shards,
whose windows are then merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from geoharmony.llm.texts import eight_byte_reads, utf8_rows
from geoharmony.sources.tables import stored_table

CHUNK_WINDOWS = 1 << 15
OUTPUT_ROWS = 1 << 16
SHARD_BYTES = 1 << 20
LANES = 8192
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the string of ``length`` bytes, eight or more, that starts at each byte of ``data``."""
    hashes, span = eight_byte_reads(data), 8
    while span < length:
        step = min(span, length - span)
        hashes = hashes[:-step] * SPREAD + (hashes[step:] ^ (hashes[step:] >> np.uint64(29)))
        hashes ^= hashes >> np.uint64(32)
        span += step
    return hashes * SPREAD


def window_runs(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of windows with the same landmark: first window, number of windows, landmark hash and hash of the run's text.

    Each window start is in exactly one run, and a run has one landmark at one place.
    """
    from xxhash import xxh3_64_intdigest

    size = 1 << ((length // 2).bit_length() - 1)
    for at in range(0, len(text) - length + 1, CHUNK_WINDOWS):
        part = text[at : at + CHUNK_WINDOWS + length - 1]
        hashes = string_hashes(np.frombuffer(part, dtype=np.uint8), size)
        lowest = (hashes & ~np.uint64(0xFFFF)) | np.arange(len(hashes), dtype=np.uint64)
        reach, span = length - size + 1, 1
        while span < reach:
            step = min(span, reach - span)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            span += step
        first = np.concatenate([[0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1])
        end = np.append(first[1:], len(lowest))
        digests = [xxh3_64_intdigest(part[a:b]) for a, b in zip(first.tolist(), (end + length - 1).tolist())]
        yield at + first, end - first, hashes[(lowest[first] & np.uint64(0xFFFF)).astype(np.int64)].view(np.int64), np.array(digests, dtype=np.uint64).view(np.int64)


def runs_of(texts: DataFrame, length: int) -> DataFrame:
    """All window runs of a table of texts with the two halves of their fingerprints."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, parts, rows = ["text1", "text2", "first", "windows", "landmark", "digest"], [], 0

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*parts)], names=names)

        for batch in batches:
            for text1, text2, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8_rows(batch.column(2))):
                for run in window_runs(text, length):
                    parts.append((np.full(len(run[0]), text1), np.full(len(run[0]), text2), *run))
                    rows += len(run[0])
                    if rows >= OUTPUT_ROWS:
                        yield table()
                        parts, rows = [], 0
        if parts:
            yield table()

    return texts.mapInArrow(find, "text1 long, text2 long, first long, windows long, landmark long, digest long")


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Suffix array of ``data``: groups of equal beginnings are refined by the ranks further on, twice as far each time."""
    n = len(data)
    head = eight_byte_reads(np.concatenate([data, np.zeros(7, dtype=np.uint8)])).byteswap()
    order = np.argsort(head)
    key, active, rank, reach = head[order], np.arange(n), np.full(n + 1, -1), 8
    while True:
        starts = np.concatenate([[True], key[1:] != key[:-1], [True]])
        rank[order[active]] = active[np.maximum.accumulate(np.where(starts[:-1], np.arange(len(active)), 0))]
        active = active[~(starts[:-1] & starts[1:])]
        if not len(active):
            return order
        suffixes = order[active]
        key = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + reach, n)] + 1
        by_key = np.argsort(key)
        order[active], key = suffixes[by_key], key[by_key]
        reach *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Bytes, up to ``most``, that each suffix in ``order`` shares with the one before it.

    Going through the text, a suffix shares at most one byte less than the one
    that starts before it. Many stretches of the text are gone through at once.
    """
    n = len(data)
    before, shared = np.full(n, -1), np.zeros(n, dtype=np.int64)
    before[order[1:]] = order[:-1]
    reads = eight_byte_reads(np.concatenate([data, np.zeros(most + 16, dtype=np.uint8)]))
    stretch = -(-n // LANES)
    at = np.arange(0, n, stretch)
    end, length = np.minimum(at + stretch, n), np.zeros(len(at), dtype=np.int64)
    while len(at):
        other = before[at]
        differ = reads[at + length] ^ reads[np.maximum(other, 0) + length]
        lowest = (differ & (~differ + np.uint64(1))).astype(np.float64)
        same = np.where(differ == 0, 8, (np.frexp(lowest)[1] - 1) >> 3)
        limit = np.where(other < 0, 0, np.minimum(most, n - np.maximum(at, other)))
        length = np.minimum(length + same, limit)
        done = (same < 8) | (length == limit)
        shared[at[done]] = length[done]
        length = np.where(done, np.maximum(length - 1, 0), length)
        at = at + done
        left = at < end
        at, end, length = at[left], end[left], length[left]
    return shared[order]


def repeated_windows(texts: list[bytes], copies: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the windows that occur more than once in ``texts``, where each text stands for so many copies.

    Returns, for each byte of the joined texts, whether a window starts there,
    whether that is a repeated one, and whether it is the first of its kind.
    """
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sizes = np.array([len(text) for text in texts])
    own = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data)) >= length
    order = suffix_order(data)
    kind = np.cumsum(common_prefixes(data, order, length) < length) - 1
    kind, order = kind[own[order]], order[own[order]]
    often = np.bincount(kind, weights=np.repeat(copies, sizes)[order]) > 1
    repeated, first = np.zeros(len(data), dtype=bool), np.zeros(len(data), dtype=bool)
    repeated[order] = often[kind]
    first[order[np.unique(kind, return_index=True)[1]]] = True
    return own, repeated, first


def search_shards(length: int):
    """Task code that finds repeated windows in runs sorted by landmark and part, one shard after the other.

    Emits stretches of repeated windows as ``at`` and ``windows`` of a run.
    For landmarks of several parts it also emits the first window of each kind
    with its ``hash``, which is null otherwise.
    """
    names = ["landmark", "digest", "at", "windows", "hash"]

    def shard(rows: list[tuple]) -> pa.RecordBatch:
        landmark, digest, copies, parts, texts = (list(column) for column in zip(*rows))
        own, repeated, first = repeated_windows(texts, np.array(copies), length)
        sizes = np.array([len(text) for text in texts])
        begin, run = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(texts)), sizes)
        edges = np.flatnonzero(np.diff(repeated, prepend=False, append=False))
        start, end = edges[0::2], edges[1::2]
        hashes = pa.nulls(len(start), pa.int64())
        if max(parts) > 1:
            open_windows = np.flatnonzero(first)
            data = np.frombuffer(b"".join(texts), dtype=np.uint8)
            hashes = pa.concat_arrays([hashes, pa.array(string_hashes(data, length)[open_windows].view(np.int64))])
            start, end = np.concatenate([start, open_windows]), np.concatenate([end, open_windows + 1])
        at = run[start]
        columns = np.array(landmark)[at], np.array(digest)[at], start - begin[at], end - start
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), hashes], names=names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for landmark, part, parts, digest, copies, text in zip(*(column.to_pylist() for column in batch.columns)):
                if held and (landmark, part) != last and (size >= SHARD_BYTES or parts > 1 or held[-1][3] > 1):
                    yield shard(held)
                    held, size = [], 0
                last = landmark, part
                held.append((landmark, digest, copies, parts, text))
                size += len(text)
        if held:
            yield shard(held)

    return search


def merge_shards(windows: pa.Table) -> pa.Table:
    """Keep the windows whose hash occurs more than once, by binary search among all sorted hashes."""
    hashes = windows["hash"].to_numpy()
    ordered = np.sort(hashes)
    often = np.searchsorted(ordered, hashes, "right") - np.searchsorted(ordered, hashes, "left") > 1
    return windows.filter(pa.array(often)).drop_columns(["bucket"])


def cut_out(text: Column | str, first: Column | str, length: Column) -> Column:
    """Bytes of a text from ``first`` on."""
    return F.substring(F.encode(text, "UTF-8"), F.col(first).cast("int") + 1, length.cast("int"))


def repeated_runs(runs: DataFrame, texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Stretches of repeated windows (``at``, ``windows``) in runs whose landmark also occurs with other text."""
    place = F.min(F.struct("text1", "text2", "first", "windows")).alias("place")
    variants = stored_table(runs.groupBy("landmark", "digest").agg(F.count("*").alias("copies"), place).select("landmark", "digest", "copies", "place.*"))
    size = F.col("windows") + length - 1
    parts = variants.groupBy("landmark").agg(F.ceil(F.sum(size) / shard_bytes).alias("parts"))
    dealt = variants.join(parts, "landmark").withColumn("part", F.pmod("digest", "parts"))

    one_of_each = texts.groupBy("text1", "text2").agg(F.first("text").alias("text"))
    found = dealt.join(one_of_each, ["text1", "text2"]).select("landmark", "part", "parts", "digest", "copies", cut_out("text", "first", size).alias("run"))
    shards = found.repartition("landmark", "part").sortWithinPartitions("landmark", "part")
    searched = stored_table(shards.mapInArrow(search_shards(length), "landmark long, digest long, at long, windows long, hash long"))

    spread = searched.where("hash is not null")
    buckets = 1 + spread.count() // shard_bytes
    merged = spread.withColumn("bucket", F.pmod("hash", F.lit(buckets))).groupBy("bucket").applyInArrow(merge_shards, searched.schema)
    return searched.where("hash is null").union(merged).drop("hash")


def removed_spans(docs: DataFrame, length: int = 200, shard_bytes: int = SHARD_BYTES, text_column: str = "text", into: str = "spans") -> DataFrame:
    """Add the parts of each text that are covered by strings of ``length`` bytes occurring elsewhere too.

    ``into`` becomes an array of structs ``start`` and ``end``, byte offsets
    into the UTF-8 text, in order and neither overlapping nor touching. Elsewhere
    is any other place in the same or another text, overlapping ones included;
    all occurrences are marked, the first one too. Strings don't reach across
    texts. Null, empty and shorter texts have no spans. A column that is called
    like ``into`` is replaced, all others stay. ``length`` is at least 16.
    """
    if length < 16:
        raise ValueError("length must be at least 16")
    text = F.coalesce(F.col(text_column), F.lit(""))
    keys = {"_text1": F.xxhash64(text), "_text2": F.xxhash64(F.lit(length), text)}
    texts = docs.select(keys["_text1"].alias("text1"), keys["_text2"].alias("text2"), text.alias("text")).where(F.octet_length("text") >= length)
    runs = runs_of(texts, length)
    counts = runs.groupBy("landmark").agg(F.count("*").alias("n"), (F.min("digest") != F.max("digest")).alias("mixed"))
    again = stored_table(runs.join(stored_table(counts.where("n > 1").drop("n")), "landmark"))

    same, mixed = again.where("not mixed"), again.where("mixed")
    stretches = repeated_runs(mixed, texts, length, shard_bytes).withColumnRenamed("windows", "n")
    some = mixed.join(stretches, ["landmark", "digest"]).select("text1", "text2", (F.col("first") + F.col("at")).alias("start"), F.col("n"))
    covered = same.select("text1", "text2", F.col("first").alias("start"), F.col("windows").alias("n")).union(some)
    span = F.struct("start", (F.col("start") + F.col("n") + length - 1).alias("end"))
    by_text = stored_table(covered.groupBy("text1", "text2").agg(F.collect_set(span).alias("_found"))).withColumnsRenamed({"text1": "_text1", "text2": "_text2"})
    rows = docs.select(F.struct(*(name for name in docs.columns if name.lower() != into.lower())).alias("_row"), *(key.alias(name) for name, key in keys.items()))
    return rows.join(by_text, ["_text1", "_text2"], "left").select("_row.*", merged_spans("_found").alias(into))


def merged_spans(spans: Column | str) -> Column:
    """Join spans that overlap or touch, in order."""

    @arrow_udf("array<struct<start:bigint,end:bigint>>")
    def merge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for found in batch:
                start, end = (found.values.field(i).to_numpy() for i in range(2)) if found.is_valid else (np.zeros(0, np.int64),) * 2
                by_start = np.argsort(start)
                start, end = start[by_start], np.maximum.accumulate(end[by_start])
                opens = np.concatenate([[True], start[1:] > end[:-1]])[: len(start)]
                rows.append([{"start": a, "end": b} for a, b in zip(start[opens].tolist(), end[np.append(opens[1:], True)[: len(end)]].tolist())])
            yield pa.array(rows, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))

    return merge(spans)


def without_spans(text: Column | str, spans: Column | str) -> Column:
    """The UTF-8 bytes of a text outside ``spans``; a cut may split a code point."""

    @arrow_udf("binary")
    def keep(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            rows = []
            for text, cuts in zip(utf8_rows(texts), spans.to_pylist()):
                edges = [0, *(at for cut in cuts or [] for at in (cut["start"], cut["end"])), len(text)]
                rows.append(b"".join(text[a:b] for a, b in zip(edges[0::2], edges[1::2])))
            yield pa.array(rows, pa.binary())

    return keep(text, spans)
