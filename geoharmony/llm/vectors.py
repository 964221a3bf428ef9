"""Near-duplicate vectors by an exact metric range join.

The angle between two vectors is a metric. Every vector lives in the cell of
its nearest pivot; by the triangle inequality a cell can only hold partners of
a vector if its pivot is no farther away than the cell's radius plus the join
angle. Vectors visit those cells, and cells are joined independently of each
other. Large cells are cut into tiles, and the visitors of a tile into shares,
so no task has to hold or compare an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from geoharmony.llm.graph import connected_components, join_labels
from geoharmony.session import materialize

CELL_ROWS = 4096
MOST_PIVOTS = 256
SHARE_ROWS = 1 << 18
BATCH_ROWS = 1024
ROUNDING = 1e-4


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and all its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column, all of the same length, in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def directions(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaled by their largest component first, so that squares neither vanish nor overflow."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pivot_angles(vector: Column | str, pivots: np.ndarray) -> Column:
    """Angles in radians between a vector and each pivot."""

    @arrow_udf("array<double>")
    def angles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            near = directions(matrix(batch)) @ pivots.T if len(batch) else np.zeros((0, len(pivots)))
            yield pa.array(list(np.arccos(np.clip(near, -1, 1))), pa.list_(pa.float64()))

    return angles(vector)


def join_units(least: float):
    """Task code that joins the residents of each unit with each other and with its visitors, sorted by unit and residents first.

    Emits for each vector how many others it is linked to (``b`` is null), and
    links ``a``, ``b`` that connect all linked ones, never all pairs.
    """

    def pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        cosines = left.astype(np.float32) @ right.astype(np.float32).T
        linked = cosines >= least
        a, b = np.nonzero(np.abs(cosines - least) < ROUNDING)
        linked[a, b] = np.einsum("ij,ij->i", left[a], right[b]) >= least
        return linked

    def table(a: np.ndarray, b: np.ndarray | None, n: np.ndarray | None) -> pa.RecordBatch:
        columns = [pa.array(a), *(pa.nulls(len(a), pa.int64()) if x is None else pa.array(x.astype(np.int64)) for x in (b, n))]
        return pa.RecordBatch.from_arrays(columns, names=["a", "b", "n"])

    def compare(residents, others, own: bool) -> Iterator[pa.RecordBatch]:
        nodes, copies, rows = residents
        for at in range(0, len(others[0]), BATCH_ROWS):
            new_nodes, new_copies, new_rows = (x[at : at + BATCH_ROWS] for x in others)
            linked = pairs(new_rows, rows)
            if own:
                linked &= np.arange(len(rows)) > np.arange(at, at + len(new_rows))[:, None]
            a, b = np.nonzero(linked)
            if len(a):
                both, weight = np.concatenate([nodes, new_nodes]), np.concatenate([copies, new_copies])
                ends = np.concatenate([a + len(nodes), b]), np.concatenate([b, a + len(nodes)])
                n = np.bincount(ends[0], weights=weight[ends[1]], minlength=len(both))
                yield table(both[n > 0], None, n[n > 0])
                labels = join_labels(np.arange(len(both)), a + len(nodes), b)
                moved = np.flatnonzero(labels != np.arange(len(both)))
                yield table(both[moved], both[labels[moved]], None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, residents = None, None
        for batch in batches:
            units, shares, visits, nodes, copies = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(5))
            rows = directions(matrix(batch.column(5))) if len(batch) else np.zeros((0, 0))
            parts = np.stack([units, shares, visits.astype(np.int64)], axis=1)
            cuts = [0, *(np.flatnonzero((np.diff(parts, axis=0) != 0).any(axis=1)) + 1), len(batch)]
            for first, end in zip(cuts, cuts[1:]):
                if first == end:
                    continue
                part = nodes[first:end], copies[first:end], rows[first:end]
                if unit != (now := (units[first], shares[first])):
                    unit, residents = now, None
                if visits[first]:
                    if residents is not None:
                        yield from compare(residents, part, False)
                    continue
                if now[1] == 0:
                    if residents is not None:
                        yield from compare(residents, part, False)
                    yield from compare(part, part, True)
                residents = part if residents is None else tuple(np.concatenate(x) for x in zip(residents, part))

    return run


def similar_pairs(distinct: DataFrame, least: float) -> DataFrame:
    """Links and link counts among distinct vectors with columns ``node``, ``copies`` and ``vector``; see ``join_units``."""
    rows = distinct.count()
    count = min(MOST_PIVOTS, -(-rows // CELL_ROWS))
    chosen = distinct.orderBy(F.xxhash64("vector"), "node").limit(max(1, count)).select("vector").toArrow()["vector"].combine_chunks()
    if not len(chosen):
        return distinct.sparkSession.createDataFrame([], "a long, b long, n long")
    angles = distinct.withColumn("angles", pivot_angles("vector", directions(matrix(chosen))))
    placed = materialize(angles.withColumn("cell", F.array_position("angles", F.array_min("angles")) - 1))
    nearest = F.array_min("angles")
    cells = {row["cell"]: row for row in placed.groupBy("cell").agg(F.max(nearest).alias("radius"), F.count("*").alias("n")).collect()}
    tiles = {cell: -(-row["n"] // CELL_ROWS) for cell, row in cells.items()}

    reach = float(np.arccos(least)) + 1e-6
    shares = -(-rows // SHARE_ROWS)
    by_cell = lambda values: F.array(*(F.lit(values.get(cell, 0)) for cell in range(len(chosen))))
    radii, tile_counts = by_cell({cell: float(row["radius"]) for cell, row in cells.items()} | {c: 0.0 for c in range(len(chosen)) if c not in cells}), by_cell(tiles)
    tile = F.pmod(F.xxhash64("node"), F.get(tile_counts, F.col("cell").cast("int")))
    visited = F.filter(F.sequence(F.lit(0), F.col("cell").cast("int")), lambda c: (c < F.col("cell")) & (F.get("angles", c) <= F.get(radii, c) + reach) & (F.get(tile_counts, c) > 0))
    unit = lambda cell, number: cell.cast("long") * (1 << 32) + number
    others = F.flatten(F.transform(visited, lambda c: F.transform(F.sequence(F.lit(0), F.get(tile_counts, c) - 1), lambda t: unit(c, t))))
    own = F.filter(F.transform(F.sequence(F.lit(0).cast("long"), F.col("tile")), lambda t: unit(F.col("cell"), t)), lambda u: u < unit(F.col("cell"), F.col("tile")))
    at_home = placed.withColumn("tile", tile)
    residents = at_home.select(unit(F.col("cell"), F.col("tile")).alias("unit"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), F.lit(False).alias("visits"), "node", "copies", "vector")
    visitors = at_home.select(F.explode(F.concat(others, own)).alias("unit"), F.pmod("node", F.lit(shares)).cast("int").alias("share"), F.lit(True).alias("visits"), "node", "copies", "vector")
    units = residents.union(visitors).repartition("unit", "share").sortWithinPartitions("unit", "share", "visits")
    return materialize(units.mapInArrow(join_units(least), "a long, b long, n long"))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Link all vectors whose cosine is at least ``least`` and group them.

    One row per input row: the id column, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reachable) and ``kept``
    (whether that is its own). Vectors that are null or zero, or hold a null or
    non-finite component, link with nothing. Only vectors of equal length are
    compared, each length in a join of its own.
    """
    given = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    good = given.where(usable(F.col("vector")))
    lengths = [row["length"] for row in good.select(F.size("vector").alias("length")).distinct().collect()]
    none = good.limit(0).select("vector", F.col("id").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    classes = reduce(DataFrame.union, [vector_classes(good.where(F.size("vector") == length), least) for length in sorted(lengths)], none)
    labelled = given.join(classes, "vector", "left")
    component = F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return labelled.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def vector_classes(good: DataFrame, least: float) -> DataFrame:
    """Class and link count of every distinct vector of a table whose vectors have the same length."""
    distinct = materialize(good.groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))).withColumn("node", F.monotonically_increasing_id())
    found = similar_pairs(distinct.select("node", "copies", "vector"), least)
    degrees = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    roots = connected_components(found.where("b is not null").select("a", "b"))
    grouped = distinct.join(degrees, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return grouped.join(firsts, "root").select("vector", "component_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
