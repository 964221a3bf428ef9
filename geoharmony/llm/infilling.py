"""Fill-in-the-middle examples: texts cut into prefix, middle and suffix, and put into another order.

Cuts are given as numbers of units, such as characters or words. A text is
split into blocks of fixed length, and a Fenwick tree over the blocks holds how
many units and code points each one starts. A descent by halving steps finds
the block of a cut; only that block is then searched for the exact place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from geoharmony.llm.texts import WHITE_SPACE, utf8_rows

BLOCK_BYTES = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def code_point_starts(data: np.ndarray) -> np.ndarray:
    """Which bytes of a UTF-8 text start a code point."""
    return (data & 0xC0) != 0x80


def word_starts(data: np.ndarray) -> np.ndarray:
    """Which bytes of a UTF-8 text start a word, that is, follow white space or nothing."""
    space = WHITE_SPACE[data]
    return ~space & np.concatenate([[True], space[:-1]])[: len(data)]


UNITS = {"character": code_point_starts, "word": word_starts}


class BlockCounts:
    """Fenwick tree over the blocks of a text with the units and code points that start in each."""

    def __init__(self, text: bytes, unit: str):
        self.data = np.frombuffer(text, dtype=np.uint8)
        self.starts = UNITS[unit]
        blocks = [self.data[at : at + BLOCK_BYTES] for at in range(0, len(text), BLOCK_BYTES)]
        before = [text[max(0, at - 1) : at] for at in range(0, len(text), BLOCK_BYTES)]
        self.tree = [(0, 0)] + [(self.in_block(block, last).sum().item(), code_point_starts(block).sum().item()) for block, last in zip(blocks, before)]
        for node in range(1, len(self.tree)):
            parent = node + (node & -node)
            if parent < len(self.tree):
                self.tree[parent] = tuple(x + y for x, y in zip(self.tree[parent], self.tree[node]))

    def in_block(self, block: np.ndarray, last: bytes) -> np.ndarray:
        """Which bytes of a block start a unit, given the byte before it."""
        return self.starts(np.concatenate([np.frombuffer(last, dtype=np.uint8), block]))[len(last) :]

    def totals(self) -> tuple[int, int]:
        """Units and code points of the whole text."""
        node, units, points = len(self.tree) - 1, 0, 0
        while node:
            units, points, node = units + self.tree[node][0], points + self.tree[node][1], node & (node - 1)
        return units, points

    def cut(self, units: int) -> tuple[int, int]:
        """Bytes and code points before the start of the unit that has ``units`` others before it; the ends of the text for none or all."""
        if not units:
            return 0, 0
        node, points, left = 0, 0, units
        for step in (1 << bit for bit in reversed(range(len(self.tree).bit_length()))):
            if node + step < len(self.tree) and self.tree[node + step][0] <= left:
                node += step
                left -= self.tree[node][0]
                points += self.tree[node][1]
        at = node * BLOCK_BYTES
        block = self.data[at : at + BLOCK_BYTES]
        if not len(block):
            return len(self.data), points
        places = np.flatnonzero(self.in_block(block, self.data[max(0, at - 1) : at].tobytes()))
        end = int(places[left]) if left < len(places) else len(block)
        return at + end, points + int(code_point_starts(block[:end]).sum())


def arranged(text: Column, form: Column, first: Column, second: Column, unit: str) -> Column:
    """Cut each text after ``first`` and ``second`` modulo its units plus one, and arrange the parts in the given form."""

    @arrow_udf("struct<n:bigint,prefix_chars:bigint,middle_chars:bigint,output:string>")
    def arrange(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, forms, firsts, seconds in batches:
            rows = []
            for text, form, *cuts in zip(utf8_rows(texts), forms.to_pylist(), firsts.to_pylist(), seconds.to_pylist()):
                blocks = BlockCounts(text, unit)
                n = blocks.totals()[0]
                if form == "plain":
                    rows.append((n, None, None, text))
                    continue
                (start, before), (end, through) = map(blocks.cut, sorted(cut % (n + 1) for cut in cuts))
                prefix, middle, suffix = PREFIX.encode() + text[:start], MIDDLE.encode() + text[start:end], SUFFIX.encode() + text[end:]
                rows.append((n, before, through - before, (suffix + prefix if form == "spm" else prefix + suffix) + middle))
            columns = list(zip(*rows)) or [[]] * 4
            numbers = [pa.array(values, pa.int64()) for values in columns[:3]]
            yield pa.StructArray.from_arrays([*numbers, pa.array(columns[3], pa.binary()).cast(pa.string())], names=["n", "prefix_chars", "middle_chars", "output"])

    return arrange(text, form, first, second)


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    unit: str = "character",
    percent_cut: int = 90,
    percent_suffix_first: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Turn every document into a fill-in-the-middle example.

    Adds to the id column: ``n`` (units of the text), ``form``, ``prefix_chars``
    and ``middle_chars`` (code points) and ``output``. The form is ``psm`` for
    prefix, suffix, middle, ``spm`` for suffix, prefix, middle, and ``plain`` for
    texts left as they are: ``100 - percent_cut`` per cent of all, empty and
    null texts, and those that hold a marker already. ``percent_suffix_first``
    per cent of the others are ``spm``.

    All choices follow from the sha256 of ``seed:id``, so they don't depend on
    how rows are dealt out; rows that share an id share their choices, and a
    null id counts as empty text. White space before the first word belongs to
    it where words are counted.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    number = lambda place: F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")
    text = F.coalesce(F.col(text_column), F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = F.when((text == "") | marked | (number(2) % 100 >= percent_cut), "plain").when(number(3) % 100 < percent_suffix_first, "spm").otherwise("psm")
    chosen = docs.select(F.col(id_column), text.alias("_text"), form.alias("form"), number(0).alias("_first"), number(1).alias("_second"))
    made = chosen.withColumn("_made", arranged(F.col("_text"), F.col("form"), F.col("_first"), F.col("_second"), unit))
    return made.select(id_column, "_made.n", "form", "_made.prefix_chars", "_made.middle_chars", "_made.output")


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that an example was made from."""
    output, form = (F.col(x) if isinstance(x, str) else x for x in (output, form))
    parts = F.split(output, "<[PSM]>", -1)
    joined = lambda *places: F.concat(*(F.get(parts, F.lit(place)) for place in places))
    return F.when(form == "psm", joined(1, 3, 2)).when(form == "spm", joined(2, 3, 1)).otherwise(output)
