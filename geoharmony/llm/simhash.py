"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found by a generalised pigeonhole:
the 64 bits are grouped into partitions of correlated bits, and each partition
gets its own number of bits that may differ, so that every pair within the
maximum distance agrees with at least one of these thresholds. The thresholds
are chosen by dynamic programming over the expected cost of the candidates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from geoharmony.llm.graph import connected_components, join_labels
from geoharmony.llm.texts import mix, utf8_rows
from geoharmony.session import materialize
from geoharmony.sources.tables import stored_table

BITS = 64
HASH_SEED = 42
GROUP_ROWS = 4096
SLICE_BYTES = 1 << 20
WHITE_SPACE = re.compile(rb"[ \t-\r]")
# Cost of moving one row to its group, in comparisons of two fingerprints.
ROW_COST = 200


def shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """XXH64 digests, as rows of eight bytes, of all word shingles of a text, a bounded slice at a time."""
    from xxhash import xxh64_digest

    words, at, whole = [], 0, True
    while at < len(text):
        space = WHITE_SPACE.search(text, at + SLICE_BYTES)
        end = space.start() if space else len(text)
        words += text[at:end].lower().split()
        at = end
        if len(words) >= shingle_words or (whole and words and at == len(text)):
            joined = b" ".join(words)
            spaces = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32)
            starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(joined)]
            hashes = b"".join([xxh64_digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1 :])])
            yield np.frombuffer(hashes, dtype=np.uint8).reshape(-1, BITS // 8)
            words, whole = words[len(words) - shingle_words + 1 :], False


def simhash(text: bytes, shingle_words: int) -> bytes:
    """Big-endian fingerprint of one text; see ``fingerprint``."""
    votes, shingles = np.zeros(BITS, dtype=np.int64), 0
    for hashes in shingle_hashes(text, shingle_words):
        votes += np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
        shingles += len(hashes)
    return np.packbits(2 * votes > shingles).tobytes()


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """SimHash of the word shingles of a text, as a long.

    Words are separated by white space, ``A-Z`` count as ``a-z``, and every
    occurrence of a shingle votes with the bits of its XXH64. A text with
    fewer words than a shingle votes whole; one without words has fingerprint
    zero.
    """

    @arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            prints = b"".join([simhash(text, shingle_words) for text in utf8_rows(batch)])
            yield pa.array(np.frombuffer(prints, dtype=">i8").astype(np.int64))

    return hashed(text)


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have both bit i and bit j set, for all i and j, counted over the whole table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(">i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    counts = np.zeros(BITS * BITS)
    for cell, n in cells.collect():
        counts[cell] = n
    return counts.reshape(BITS, BITS)


def correlated_order(share: np.ndarray) -> list[int]:
    """Order the bits so that each follows the one it is most correlated with among those before it."""
    p = share.diagonal()
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    strength = np.abs(share - np.outer(p, p)) / np.outer(spread, spread)
    order = [int(np.argmax(np.triu(strength, 1).max(axis=1)))]
    while len(order) < BITS:
        order.append(int(max(set(range(BITS)) - set(order), key=lambda bit: (strength[order[-1], bit], -bit))))
    return order


def difference_rates(share: np.ndarray, bits: list[int]) -> np.ndarray:
    """Estimated probability that two fingerprints differ in exactly 0, 1, ... of ``bits``.

    Each bit's agreement depends on that of the bit before it, as far as the
    counts of bit pairs tell.
    """
    p = share[bits[0], bits[0]]
    chain = np.zeros((len(bits) + 1, 2))  # differing bits so far, whether the last one differs
    chain[0, 0], chain[1, 1] = p * p + (1 - p) ** 2, 2 * p * (1 - p)
    for a, b in zip(bits, bits[1:]):
        joint = np.array([[1 - share[a, a] - share[b, b] + share[a, b], share[b, b] - share[a, b]], [share[a, a] - share[a, b], share[a, b]]])
        same, cross = (joint**2).sum(), 2 * (joint[0, 0] * joint[1, 1] + joint[0, 1] * joint[1, 0])
        only_a, only_b = 2 * (joint[0] * joint[1]).sum(), 2 * (joint[:, 0] * joint[:, 1]).sum()
        from_same, from_other = chain[:, 0] / max(same + only_b, 1e-12), chain[:, 1] / max(cross + only_a, 1e-12)
        chain[:, 0] = from_same * same + from_other * only_a
        chain[1:, 1] = (from_same * only_b + from_other * cross)[:-1]
    return chain.sum(axis=1)


def plan_partitions(counts: np.ndarray, rows: int, most_bits: int) -> list[tuple[list[int], int]]:
    """Partitions of the bits with the number of bits that may differ in each, at the least expected cost.

    With ``t`` allowed differences a partition uses ``t + 1`` units of the
    ``most_bits + 1`` that the partitions must use together; then a pair that
    exceeds all thresholds differs in more than ``most_bits`` bits. A partition
    with no units is not searched.
    """
    share = counts / max(rows, 1)
    order = correlated_order(share)
    plans = []
    for parts in range(2, most_bits + 3):
        cuts = [round(BITS * i / parts) for i in range(parts + 1)]
        best: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for bits in (order[a:b] for a, b in zip(cuts, cuts[1:])):
            rates, longer = difference_rates(share, bits), dict(best)
            for used, (cost, chosen) in best.items():
                for units in range(1, most_bits + 2 - used):
                    keys = comb(len(bits), units - 1)
                    pairs = sum(rates[d] * comb(len(bits) - d, units - 1 - d) for d in range(units)) * rows / 2
                    total = cost + keys * ROW_COST + pairs
                    if used + units not in longer or total < longer[used + units][0]:
                        longer[used + units] = (total, [*chosen, (bits, units - 1)])
            best = longer
        plans.append(best[most_bits + 1])
    return min(plans, key=lambda plan: plan[0])[1]


def compared_bits(plan: list[tuple[list[int], int]]) -> list[int]:
    """Bit masks such that each pair within a partition's threshold agrees under one of them."""
    weight = lambda bits: sum(1 << (BITS - 1 - bit) for bit in bits)
    return [weight(set(bits) - set(spared)) for bits, threshold in plan for spared in combinations(bits, threshold)]


def linked_rows(keys: np.ndarray, prints: np.ndarray, most_bits: int) -> np.ndarray:
    """Group the rows of each run of equal keys by distance; returns each row's group, its first row."""
    ends = np.searchsorted(keys, keys, side="right")
    labels, apart = np.arange(len(keys)), 1
    rows = np.flatnonzero(ends - labels > 1)
    while len(rows):
        near = (np.bitwise_count((prints[rows] ^ prints[rows + apart]).view(np.uint64)) <= most_bits) & (labels[rows] != labels[rows + apart])
        if near.any():
            labels = join_labels(labels, rows[near], rows[near] + apart)
        apart += 1
        rows = rows[rows + apart < ends[rows]]
    return labels


def link_groups(most_bits: int):
    """Task code that compares rows of equal keys, sorted by key.

    Emits links from each fingerprint to one of its group, never all pairs.
    Runs of over ``GROUP_ROWS`` rows are cut into blocks and sent on, once for
    each pair of blocks, under new keys.
    """

    def table(keys: np.ndarray | None, a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
        columns = [pa.nulls(len(a), pa.int64()) if x is None else pa.array(x.astype(np.int64)) for x in (keys, a, b)]
        return pa.RecordBatch.from_arrays(columns, names=["key", "a", "b"])

    def compare(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        cuts = np.flatnonzero(np.diff(keys)) + 1
        bounds = np.array([0, *cuts, len(keys)])
        large = np.flatnonzero(np.diff(bounds) > 2 * GROUP_ROWS)
        small = np.ones(len(keys), dtype=bool)
        for run in large:
            small[bounds[run] : bounds[run + 1]] = False
            members = prints[bounds[run] : bounds[run + 1]]
            blocks = -(-len(members) // GROUP_ROWS)
            own = np.arange(len(members)) // GROUP_ROWS
            for other in range(blocks):
                pair = np.minimum(own, other) * blocks + np.maximum(own, other)
                yield table(mix(pair.astype(np.uint64) ^ mix(keys[bounds[run] : bounds[run] + 1].astype(np.uint64))), members, None)
        keys, prints = keys[small], prints[small]
        labels = linked_rows(keys, prints, most_bits)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        yield table(None, prints[linked], prints[labels[linked]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = prints = np.zeros(0, dtype=np.int64)
        for batch in batches:
            new_keys, new_prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            keys, prints = np.concatenate([keys, new_keys]), np.concatenate([prints, new_prints])
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            if whole:
                yield from compare(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
        if len(keys):
            yield from compare(keys, prints)

    return run


def near_links(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``most_bits`` bits of each other, directly or by way of others.

    ``prints`` has distinct values in ``fingerprint``.
    """
    masks = np.array(compared_bits(plan_partitions(bit_counts(prints), prints.count(), most_bits)), dtype=np.uint64)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for number, mask in enumerate(masks):
                keys = mix((values.view(np.uint64) & mask) ^ mix(np.full(1, number + 1, dtype=np.uint64)))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(values)], names=["key", "a"])

    def compared(rows: DataFrame) -> DataFrame:
        return materialize(rows.repartition("key").sortWithinPartitions("key", "a").mapInArrow(link_groups(most_bits), "key long, a long, b long"))

    first = compared(prints.select("fingerprint").mapInArrow(keyed, "key long, a long"))
    rest = compared(first.where("key is not null").select("key", "a").distinct())
    return first.where("key is null").select("a", "b").union(rest.select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, most_bits: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint and near-duplicate class of every document.

    Documents whose fingerprints differ in at most ``most_bits`` bits are
    linked. Returns the id column, ``fingerprint`` (long), ``component_id``,
    the smallest id reachable by links, and ``class_fingerprint``, the smallest
    fingerprint reachable, one row per input row. Null ids are ignored in the
    minimum; a class without ids has none.
    """
    hashed = materialize(docs.select(F.col(id_column), fingerprint(F.col(text_column), shingle_words).alias("fingerprint")))
    prints = materialize(hashed.groupBy("fingerprint").agg(F.min(id_column).alias("_first")))
    roots = connected_components(near_links(prints, most_bits)).select(F.col("node").alias("fingerprint"), F.col("root").alias("_root"))
    grouped = stored_table(prints.join(roots, "fingerprint", "left").withColumn("_root", F.coalesce("_root", "fingerprint")))
    # Both sides of the join are read from tables, so Spark can split a class that holds very many fingerprints.
    firsts = stored_table(grouped.groupBy("_root").agg(F.min("_first").alias("component_id")))
    classes = grouped.join(firsts, "_root").select("fingerprint", "component_id", F.col("_root").alias("class_fingerprint"))
    return hashed.join(classes, "fingerprint").select(id_column, "fingerprint", "component_id", "class_fingerprint")


def keep_one_of_each(docs: DataFrame, classes: DataFrame, shingle_words: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest id, with all its columns.

    ``classes`` comes from ``near_duplicates``, with the same ``shingle_words``.
    Documents that share an id, or have none, are told apart by their
    fingerprints, so different texts stay whatever their ids are.
    """
    first = F.min(F.struct(F.col(id_column).isNull(), F.col(id_column).alias("id"), "fingerprint")).alias("_first")
    chosen = classes.groupBy("class_fingerprint").agg(first).select(F.col("_first.id").alias("_kept"), F.col("_first.fingerprint").alias("_kept_print"))
    sizes = classes.groupBy(F.col(id_column).alias("_id")).agg(F.count("*").alias("_rows"))
    kept = materialize(chosen.join(sizes, F.col("_kept").eqNullSafe(F.col("_id"))).drop("_id"))
    same = F.col(id_column).eqNullSafe(F.col("_kept"))
    single, several = kept.where("_rows = 1"), kept.where("_rows > 1")
    printed = docs.join(several, same, "left_semi").withColumn("_print", fingerprint(F.col(text_column), shingle_words))
    told_apart = printed.join(several, same & (F.col("_print") == F.col("_kept_print")), "left_semi").dropDuplicates([id_column, "_print"])
    return docs.join(single, same, "left_semi").union(told_apart.drop("_print"))
