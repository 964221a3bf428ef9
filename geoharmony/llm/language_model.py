"""Smoothed n-gram language model, applied as a weighted backoff automaton.

All words and n-grams of the training texts are counted, however rare. They
are the states: a state's arcs carry the log-probability of the next word, and
its failure arc carries a backoff weight and leads to the state without the
oldest word.

A table of all states would be larger than the texts, so none is kept. Texts are
packed a few megabytes at a time. Each pack asks for the n-grams that it holds:
Spark deals the questions out by first word, the tasks add up the counts of all
packs, and answer each. One question is about the longest n-gram that starts at
a word and all shorter ones within it, so each is sent once. From its answers a
pack builds the part of the automaton that its own texts reach, and runs it over
them. Questions are dealt out in several passes, so that only a part of them is
on disk at a time.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from geoharmony.llm.texts import KeyTable, mix, utf8_rows, word_keys
from geoharmony.session import materialize

END_WORD = b"\xff"  # not part of any UTF-8 text
END_KEY = next(word_keys(END_WORD))[0]
NO_CONTEXT = np.uint64(1)  # stands before every word when words are counted alone
GROUP_BYTES = 4 << 20
ADDED = 0.1
DISCOUNT = 0.5
LEAST_COUNT = 1
SENT_WORDS = 1 << 14
SENT_NGRAMS = 1 << 14
PART_TOKENS = 1 << 18
PASSES = 4
TOTALS = -1  # in place of a pack: an n-gram whose followers are spread over several parts

ANSWERS = "pack long, part long, found array<binary>, length int, key long, context long, n long, followers long, dropped long"


def token_groups(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Word keys of consecutive rows, each row closed by ``END_KEY``, with the number of rows, a few megabytes at a time."""
    group, size = [], 0
    for text in utf8_rows(column):
        group.append(text)
        size += len(text)
        if size >= GROUP_BYTES:
            yield len(group), np.concatenate([*word_keys((b" " + END_WORD + b" ").join([*group, b""]))])
            group, size = [], 0
    if group:
        yield len(group), np.concatenate([*word_keys((b" " + END_WORD + b" ").join([*group, b""]))])


def longer_keys(context: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Keys of the n-grams of ``length`` words that consist of ``context`` and one more word."""
    return mix(mix(context + np.uint64(length)) ^ words)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, and where each distinct key begins in it.

    Numbers sort several times faster than places by their number, so each
    place is put into the low bits of its key. The full order is only needed if
    keys differ in these bits alone.
    """
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    heads = np.sort(keys & ~low | np.arange(len(keys), dtype=np.uint64))
    order = (heads & low).astype(np.int64)
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    if np.any(new[1:] & ((heads[1:] ^ heads[:-1]) <= low)):
        order = np.argsort(keys)
        new[1:] = keys[order[1:]] != keys[order[:-1]]
    return order, np.flatnonzero(new)


def numbered(order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each key given to ``distinct``, which of the distinct ones it is."""
    number = np.empty(len(order), dtype=np.int32)
    number[order] = np.repeat(np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(order)))
    return number


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Keys of pairs of whole numbers from 0 on, in the order of the pairs; their low bits are left free for ``distinct``."""
    high, low = (int(x.max(initial=0)).bit_length() for x in (first, second))
    return (first.astype(np.uint64) << np.uint64(low) | second.astype(np.uint64)) << np.uint64(min(63, 64 - high - low))


def compressed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on, compressed: first their lowest bytes, then the next ones, which are mostly zero."""
    short = values.astype(np.min_scalar_type(values.max(initial=0))).ravel()
    planes = short.view(np.uint8).reshape(-1, short.itemsize).T
    return bytes([short.itemsize]) + len(short).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def restored(data: bytes) -> np.ndarray:
    """The numbers that ``compressed`` was given."""
    itemsize, size = data[0], int.from_bytes(data[1:9], "little")
    planes = np.frombuffer(pa.decompress(pa.py_buffer(data)[9:], itemsize * size, codec="zstd"), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(itemsize, -1).T).view(f"<u{itemsize}").ravel()


def binary_rows(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary row for each stretch of ``values`` between two ``bounds``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def pack_texts(docs: DataFrame, id_column: str | None, text_column: str, learnt: Column) -> DataFrame:
    """Write texts as word keys, and the place of each token among them, many documents to a row.

    ``learnt`` tells from which documents the model learns. Without an id
    column the texts are only learnt from, never scored.
    """
    number, ids = (F.lit(-1).cast("long"), F.lit(None).cast("long")) if id_column is None else (F.monotonically_increasing_id(), F.col(id_column))
    rows = docs.select(number.alias("pack"), ids.alias("ids"), F.coalesce(learnt, F.lit(False)).alias("learnt"), F.col(text_column).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for size, tokens in token_groups(batch.column(3)):
                order, starts = distinct(tokens)
                by_count = np.argsort(-np.diff(starts, append=len(tokens)))  # small numbers for frequent words, which compress well
                rank = np.empty(len(starts), dtype=np.int32)
                rank[by_count] = np.arange(len(starts))
                part = batch.slice(at, size)
                flags = part.column(2).to_numpy(zero_copy_only=False).astype(np.uint8)
                lengths = np.diff(np.flatnonzero(tokens == END_KEY), prepend=-1)
                columns = [
                    part.column(0)[:1],
                    pa.ListArray.from_arrays(pa.array([0, size], pa.int32()), part.column(1)),
                    pa.array([flags.tobytes()]),
                    pa.array([tokens[order[starts[by_count]]].tobytes()]),
                    pa.array([compressed(rank[numbered(order, starts)])]),
                    pa.array([len(tokens)]),
                    pa.array([int(lengths[flags != 0].sum())]),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)
                at += size

    kinds = {"pack": LongType(), "ids": ArrayType(rows.schema["ids"].dataType), "learnt": BinaryType(), "words": BinaryType(), "codes": BinaryType(), "n_tokens": LongType(), "n_learnt": LongType()}
    names = list(kinds)
    return materialize(rows.mapInArrow(pack, StructType([StructField(name, kind) for name, kind in kinds.items()])))


def unpacked(words: bytes, codes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a pack's distinct words, and the number of the word at each token."""
    return np.frombuffer(words, dtype=np.uint64), restored(codes).astype(np.int32)


@dataclass
class Dealing:
    """How questions are dealt out to parts, which are counted one at a time.

    All n-grams with the same first word go to one part, which so knows what
    follows it. Those that begin with a frequent n-gram are spread over the
    parts by their next word; what the parts count for it is summed up and sent
    to the tasks.
    """

    order: int
    passes: int
    parts: int  # of each pass
    frequent: np.ndarray  # each without its last word is frequent too

    def __post_init__(self):
        self.table = KeyTable(self.frequent)
        self.slots = np.zeros(1 << 16, dtype=bool)
        self.slots[self.frequent >> np.uint64(48)] = True

    def is_frequent(self, grams: np.ndarray) -> np.ndarray:
        """Which n-grams have their followers spread over several parts."""
        found = self.slots[grams >> np.uint64(48)]
        maybe = np.flatnonzero(found)
        found[maybe] = self.table.find(grams[maybe]) >= 0
        return found

    def turn(self, keys: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
        """In which pass the n-gram that starts at each token is counted."""
        turns = (keys % np.uint64(self.passes)).astype(np.uint8)
        found, spread = turns[words[0]], self.is_frequent(keys)[words[0]]
        return (found + spread * turns[words[:2][-1]]) % np.uint8(self.passes)

    def part(self, keys: np.ndarray, words: list[np.ndarray], turn: np.ndarray | int) -> np.ndarray:
        """Part of the n-grams that begin with these words."""
        route = keys[words[0]]
        at = np.flatnonzero(self.is_frequent(keys)[words[0]])
        for length in range(2, self.order + 1):
            route[at] = longer_keys(route[at], keys[words[length - 1][at]], length)
            at = at[self.is_frequent(route[at])] if length < self.order else at
        return ((route >> np.uint64(32)) * np.uint64(self.parts) >> np.uint64(32)).astype(np.int64) + turn * np.int64(self.parts)


def words_from(keys: np.ndarray, codes: np.ndarray, order: int) -> list[np.ndarray]:
    """For each token, the number of its word and of those after it, ``order`` in all; the end of a text is repeated."""
    end = np.flatnonzero(keys == END_KEY)[0].astype(codes.dtype)
    words = [codes]
    for ahead in range(1, order):
        words.append(np.where(words[-1] == end, end, np.append(codes[ahead:], np.full(min(ahead, len(codes)), end))))
    return words


def beginnings(words: list[np.ndarray], first: np.ndarray) -> list[np.ndarray]:
    """For each length, where n-grams in a row begin with other words than the one before; ``first`` marks where a row starts."""
    found, new = [], first.copy()
    for column in words:
        new[1:] |= column[1:] != column[:-1]
        found.append(np.flatnonzero(new))
    return found


def by_part(part: np.ndarray) -> np.ndarray:
    """The order that sorts by part and leaves the rest as it is."""
    small = part - part.min(initial=0)
    return np.argsort(small.astype(np.min_scalar_type(small.max(initial=0))), kind="stable")  # short numbers sort faster


def frequent_ngrams(packs: DataFrame, order: int, size: int) -> np.ndarray:
    """N-grams shorter than ``order`` that make up a large share of all tokens.

    Each pack tells those that are frequent in it. An n-gram with twice the
    share asked for is always found, since it is frequent in some packs, and
    these hold at least half of it.
    """
    sent = [SENT_WORDS, *[SENT_NGRAMS] * (order - 2)][: order - 1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, codes in zip(*(column.to_pylist() for column in batch.columns)):
                keys, codes = unpacked(keys, codes)
                words, at = words_from(keys, codes, order), np.arange(len(codes))
                context = np.full(len(codes), NO_CONTEXT)
                for length, most in enumerate(sent, 1):
                    gram = keys[codes] if length == 1 else longer_keys(context, keys[words[length - 1][at]], length)
                    ordered, starts = distinct(gram)
                    n = np.diff(starts, append=len(gram))
                    often, one = n * most >= len(codes), ordered[starts]
                    columns = [np.full(often.sum(), length), gram[one[often]].view(np.int64), context[one[often]].view(np.int64), n[often]]
                    yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names=["length", "key", "context", "n"])
                    more = often[numbered(ordered, starts)]
                    at, context = at[more], gram[more]

    told = packs.select("words", "codes").mapInArrow(count, "length long, key long, context long, n long")
    least = F.element_at(F.array(*[F.lit(size / most if most else math.inf) for most in sent]), F.col("length").cast("int")) if sent else F.lit(math.inf)
    found = told.groupBy("length", "key", "context").agg(F.sum("n").alias("n")).where(F.col("n") >= least).toArrow()
    frequent = np.array([NO_CONTEXT])
    for length in range(1, order):
        key, context = (found.filter(pc.equal(found["length"], length))[name].to_numpy().view(np.uint64) for name in ("key", "context"))
        frequent = np.concatenate([frequent, key[np.isin(context, frequent)]])
    return frequent


def distinct_ngrams(words: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Number the n-grams of each length that start at each token, in the order of their words' numbers.

    Also returns the order that sorts the longest, and where each begins in it.
    """
    numbers = [words[0]]
    for column in words[1:] or [np.zeros_like(words[0])]:
        order, starts = distinct(pair_keys(numbers[-1], column))
        numbers.append(numbered(order, starts))
    return numbers[: len(words)], order, starts


def ask(packs: DataFrame, dealing: Dealing, only: int) -> DataFrame:
    """The distinct n-grams of each pack that belong to one pass, with their counts in the texts that are learnt from."""

    def questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack, learnt, keys, codes in zip(*(column.to_pylist() for column in batch.columns)):
                keys, codes = unpacked(keys, codes)
                words = words_from(keys, codes, dealing.order)
                at = np.flatnonzero(dealing.turn(keys, words) == only)
                if not len(at):
                    continue
                words = [column[at] for column in words]
                part = dealing.part(keys, words, only)
                ends = np.flatnonzero(codes == np.flatnonzero(keys == END_KEY)[0])
                counted = np.repeat(np.frombuffer(learnt, dtype=np.uint8), np.diff(ends, prepend=-1))
                _, order, starts = distinct_ngrams(words)
                n = np.add.reduceat(counted[at[order]], starts, dtype=np.int32)
                one = order[starts]
                dealt = by_part(part[one])
                one, n = one[dealt], n[dealt]
                bounds = np.flatnonzero(np.diff(part[one], prepend=-1, append=-1))
                columns = [pa.array(part[one][bounds[:-1]]), pa.array(np.full(len(bounds) - 1, pack)), binary_rows(n, bounds)]
                yield pa.RecordBatch.from_arrays([*columns, *(binary_rows(keys[column[one]], bounds) for column in words)], names=names)

    names = ["part", "pack", "n", *(f"word_{place}" for place in range(dealing.order))]
    kinds = [LongType(), LongType(), *[BinaryType()] * (dealing.order + 1)]
    return packs.select("pack", "learnt", "words", "codes").mapInArrow(questions, StructType([StructField(name, kind) for name, kind in zip(names, kinds)]))


def answer(questions: DataFrame, dealing: Dealing, least_count: int) -> DataFrame:
    """Count n-grams of all lengths over all packs, and tell every pack about those that it asked for, in its order.

    An answer holds three numbers for each n-gram: its count; how many
    different n-grams are one word longer and occur ``least_count`` times or
    more; and the sum of the counts of those that don't. The longest have only
    a count.
    """

    def count(table: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind)
        words, n = [joined(f"word_{place}", np.uint64) for place in range(dealing.order)], joined("n", np.int32)
        grams = [np.full(len(n), NO_CONTEXT), words[0]]
        for length in range(2, dealing.order + 1):
            grams.append(longer_keys(grams[-1], words[length - 1], length))
        order, starts = distinct(grams[-1])
        number, one, total = numbered(order, starts), order[starts], np.add.reduceat(n[order], starts, dtype=np.int64)
        spread, found, totals = np.zeros(len(one), dtype=bool), [(number, total[None])], []
        for length in range(dealing.order - 1, -1, -1):
            order, starts = distinct(grams[length][one])
            of, kept = numbered(order, starts), total >= (least_count if length else 1)
            sums = np.stack([np.bincount(of, weights=x).astype(np.int64) for x in (total, kept & ~spread, total * ~(kept | spread))])
            number, one, total = of[number], one[order[starts]], sums[0]
            spread = dealing.is_frequent(grams[length][one])
            context = grams[max(0, length - 1)][one[spread]]
            totals.append([np.full(len(context), length), grams[length][one[spread]].view(np.int64), context.view(np.int64), *sums[:, spread]])
            found.append((number, sums))
        ends = np.cumsum(pc.binary_length(table["n"]).to_numpy() // n.itemsize)
        first = np.zeros(len(n), dtype=bool)
        first[np.append(0, ends[:-1])] = True
        columns = []
        for (number, sums), at in zip(found[-2::-1], beginnings(words, first)):
            bounds, values = np.searchsorted(at, np.append(0, ends)), sums[:, number[at]]
            columns.append([compressed(values[:, start:end]) if pack >= 0 else None for pack, start, end in zip(table["pack"].to_pylist(), bounds[:-1], bounds[1:])])
        asked = pa.table({"pack": table["pack"], "part": table["part"], "found": pa.array(list(zip(*columns)), pa.list_(pa.binary()))})
        totals = pa.table([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*totals)], names=["length", "key", "context", "n", "followers", "dropped"])
        totals = totals.append_column("pack", pa.array(np.full(len(totals), TOTALS)))
        return pa.concat_tables([asked.filter(pc.greater_equal(asked["pack"], 0)), totals], promote_options="default").select(names).cast(schema)

    names = [part.split()[0] for part in ANSWERS.split(", ")]
    schema = pa.schema([(name, pa.list_(pa.binary()) if name == "found" else pa.int32() if name == "length" else pa.int64()) for name in names])
    return questions.groupBy("part").applyInArrow(count, ANSWERS)


def summed_totals(answers: DataFrame, least_count: int) -> dict[str, np.ndarray]:
    """What all parts together counted for each frequent n-gram."""
    sums = answers.where(F.col("pack") == TOTALS).groupBy("length", "key", "context").agg(*[F.sum(name).alias(name) for name in ("n", "followers", "dropped")]).toArrow()
    totals = {name: column.to_numpy().astype(np.int64) for name, column in zip(sums.column_names, sums.columns)}
    inner = np.flatnonzero(totals["length"])
    context = KeyTable(totals["key"].view(np.uint64)).find(totals["context"][inner].view(np.uint64))
    n = totals["n"][inner]
    kept = n >= np.where(totals["length"][inner] > 1, least_count, 1)
    np.add.at(totals["followers"], context, kept)  # no single part knows the count of a frequent follower
    np.add.at(totals["dropped"], context, n * ~kept)
    return totals


@dataclass
class LanguageModel:
    """Packed training texts, and how n-grams are learnt from them."""

    packs: DataFrame
    order: int
    least_count: int


def train(texts: DataFrame, order: int = 3, least_count: int = LEAST_COUNT) -> LanguageModel:
    """Learn from all rows of the one text column of ``texts``.

    Words are separated by white space, ``A-Z`` count as ``a-z``, and every
    text ends with a token of its own. A word's own probability adds
    ``ADDED`` to its count. Longer n-grams count if they occur ``least_count``
    times or more, by default all; they subtract ``DISCOUNT`` and leave the rest to the next
    shorter one, so the probabilities after any context sum to one.

    The texts are packed here; n-grams are counted when texts are scored.
    """
    return LanguageModel(pack_texts(texts, None, texts.columns[0], F.lit(True)), order, least_count)


def score_documents(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every whole text under the model and under word counts alone.

    One row per input row: the id column, ``n_tokens`` (the end counts),
    ``n_known`` (tokens seen in training), ``base_score`` (words taken as
    independent), ``score`` and ``train_tokens`` (the size of the training
    texts). Null and empty texts hold only their end.
    """
    packs = pack_texts(docs, id_column, text_column, F.lit(False))
    return score_packs(packs, packs.drop("ids").union(model.packs.drop("ids")), model.order, model.least_count, id_column)


def train_and_score(docs: DataFrame, learnt: Column, order: int = 3, least_count: int = LEAST_COUNT, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``score_documents`` for all rows, with a model trained on those where ``learnt`` holds; each text is read once."""
    packs = pack_texts(docs, id_column, text_column, learnt)
    return score_packs(packs, packs, order, least_count, id_column)


def drop_unused_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of tables that are no longer referred to.

    Spark does so when the driver's JVM collects its garbage, which a driver
    with little to do puts off; used between passes that each shuffle much.
    Python lets go of its own references first, which reach the JVM with the
    next call.
    """
    gc.collect()
    for _ in range(2):
        spark.sparkContext._jvm.System.gc()


def score_packs(packs: DataFrame, corpus: DataFrame, order: int, least_count: int, id_column: str) -> DataFrame:
    """Score the documents of ``packs`` by the n-grams of ``corpus``, which holds these packs too."""
    size, tokens = corpus.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_learnt"), F.lit(0))).first()
    passes = PASSES if size > PART_TOKENS else 1
    dealing = Dealing(order, passes, -(-size // (PART_TOKENS * passes)) or 1, frequent_ngrams(corpus, order, size))
    found = []
    for only in range(passes):
        found.append(materialize(answer(ask(corpus, dealing, only), dealing, least_count)))
        drop_unused_shuffles(packs.sparkSession)
    answers = reduce(DataFrame.union, found)
    totals = summed_totals(answers, least_count)
    drop_unused_shuffles(packs.sparkSession)
    total = tokens + ADDED * (int(totals["followers"][totals["length"] == 0].sum()) + 1)
    names = [id_column, "n_tokens", "n_known", "base_score", "score", "train_tokens"]

    def score(table: pa.Table) -> pa.Table:
        pack = table.filter(pc.is_valid(table["codes"]))
        keys, codes = unpacked(pack["words"][0].as_py(), pack["codes"][0].as_py())
        ends = keys[codes] == END_KEY
        row = np.cumsum(ends) - ends
        found = table.filter(pc.is_valid(table["found"])).select(["part", "found"]).sort_by("part")["found"].to_pylist()
        states = known_states(keys, codes, dealing, totals, found, total, least_count)
        sums = [np.bincount(row, weights=x) for x in (np.ones(len(row)), states[0].n[states[0].at] > 0, np.log10(states[0].p)[states[0].at], traverse(states))]
        ids = pack["ids"].combine_chunks().flatten()
        whole = [pa.array(x.astype(np.int64)) for x in sums[:2]]
        return pa.table([ids, *whole, *map(pa.array, sums[2:]), pa.array(np.full(len(ids), tokens, dtype=np.int64))], names=names)

    kinds = [packs.schema["ids"].dataType.elementType, LongType(), LongType(), DoubleType(), DoubleType(), LongType()]
    rows = answers.where(F.col("pack") >= 0).select("pack", "part", "found").unionByName(packs.select("pack", "ids", "words", "codes"), allowMissingColumns=True)
    return rows.groupBy("pack").applyInArrow(score, StructType([StructField(name, kind) for name, kind in zip(names, kinds)]))


@dataclass
class States:
    """The states of one order that some texts reach."""

    at: np.ndarray  # for each token, the state of the n-gram that ends there; -1 without one
    inside: np.ndarray  # whether an n-gram of this order can end at the token
    n: np.ndarray
    p: np.ndarray  # of the last word after the words before it
    left: np.ndarray  # backoff weight of the failure arc


def asked_ngrams(keys: np.ndarray, words: list[np.ndarray], dealing: Dealing) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Numbers of the n-grams of each length that start at each token, and a token where each starts, in the order of the answers."""
    part = dealing.part(keys, words, dealing.turn(keys, words))
    numbers, order, starts = distinct_ngrams(words)
    one = order[starts]
    one = one[by_part(part[one])].astype(np.int32)
    return numbers, [one[at] for at in beginnings([column[one] for column in words], np.diff(part[one], prepend=-1) != 0)]


def known_states(keys: np.ndarray, codes: np.ndarray, dealing: Dealing, totals: dict[str, np.ndarray], answers: list[list[bytes]], total: float, least_count: int) -> list[States]:
    """Build the states of all orders from the answers about them."""
    words = words_from(keys, codes, dealing.order)
    numbers, asked = asked_ngrams(keys, words, dealing)
    table, end, gram, states = KeyTable(totals["key"].view(np.uint64)), np.flatnonzero(keys == END_KEY)[0], keys, []
    for length, (number, at, data) in enumerate(zip(numbers, asked, zip(*answers)), 1):
        longest = length == dealing.order
        found = np.empty((1 if longest else 3, number.max() + 1), dtype=np.int64)
        found[:, number[at]] = np.concatenate([restored(x).reshape(len(found), -1) for x in data], axis=1)
        first = np.empty(found.shape[1], dtype=np.int32)
        first[number[at]] = at
        n, left = found[0], np.ones(0)  # the longest are no context
        if not longest:
            gram = gram if length == 1 else longer_keys(gram[numbers[length - 2][first]], keys[words[length - 1][first]], length)
            spread = np.flatnonzero(dealing.is_frequent(gram))
            found[:, spread] = [totals[name][table.find(gram[spread])] for name in ("n", "followers", "dropped")]
            left = np.where(found[1] > 0, (found[2] + DISCOUNT * found[1]) / np.maximum(n, 1), 1.0)
        if length == 1:
            states.append(States(number, np.ones(len(codes), dtype=bool), n, (n + ADDED) / total, left))
            continue
        context, last = numbers[length - 2][first], numbers[length - 2][np.minimum(first + 1, len(codes) - 1)]
        known = n >= least_count
        p = np.where(known, n - DISCOUNT, 0) / np.maximum(states[-1].n[context], 1) + states[-1].left[context] * states[-1].p[last]
        starts = np.flatnonzero(words[length - 2] != end)
        inside, places = np.zeros(len(codes), dtype=bool), np.full(len(codes), -1, dtype=np.int32)
        inside[starts + length - 1] = True
        places[starts + length - 1] = np.where(known[number[starts]], number[starts], -1)
        states.append(States(places, inside, n, p, left))
    return states


def traverse(states: list[States]) -> np.ndarray:
    """Run the automaton over a token sequence, left to right.

    The state before a word is the longest known n-gram that ends there, so it
    follows from the words before it and all positions are read at once.
    Returns the log-probability of each word, from the arcs on its way.
    """
    p, open_ = np.ones(len(states[0].at)), np.arange(len(states[0].at))
    for length in range(len(states) - 1, -1, -1):
        arc = states[length].at[open_]
        p[open_[arc >= 0]] *= states[length].p[arc[arc >= 0]]
        open_ = open_[arc < 0]
        if length:
            inside = open_[states[length].inside[open_]]
            state = states[length - 1].at[inside - 1]
            p[inside[state >= 0]] *= states[length - 1].left[state[state >= 0]]
    return np.log10(p)
