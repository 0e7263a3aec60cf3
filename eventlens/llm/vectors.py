"""Near-duplicate embeddings by an exact range join over metric cells.

Angles between vectors are a metric. Pivots drawn from the table divide it into
cells: a vector's home is the cell of its nearest pivot. By the triangle
inequality, a vector can have a partner at home in another cell only if its
angle to that cell's pivot exceeds neither its angle to its own pivot by more
than twice the largest linking angle, nor the cell's radius by more than that
angle. Only then is it copied there, and every cell joins on its own.

Cells are cut into blocks, so a cell may hold any share of the table. A task
keeps one block in memory and reads the visitors a batch at a time. Links are
counted where they are found and never listed; each block passes on one link
per vector, which is enough to connect it with its group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.staging import hashed_sample, prepare_workers, staged
from eventlens.sources.tables import read_table

BLOCK_ROWS = 8_192
MOST_PIVOTS = 4_096
# Rounding may move an angle by this much; copies are made a little more freely for it.
SLACK = 1e-6
# Rows of a block that meet a batch at once.
AT_ONCE = 256


def _unit(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of extreme values neither vanish nor overflow
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _usable(vector: str) -> F.Column:
    """Whether a vector has a direction: all its components are finite and one isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _pivots(vectors: DataFrame, rows: int, block_rows: int, angle: float, width: int) -> np.ndarray:
    """About one pivot per block of vectors, none of them near copies of each other."""
    wanted = min(MOST_PIVOTS, max(1, math.ceil(rows / block_rows)))
    drawn = hashed_sample(vectors, "id", 2 * wanted).select("vector").toArrow()
    units = _unit(drawn.column(0).combine_chunks(), width)
    chosen: list[int] = []
    for i in range(len(units)):
        if len(chosen) < wanted and not (units[chosen] @ units[i] > math.cos(angle)).any():
            chosen.append(i)
    return units[chosen]


def _angles(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(units @ pivots.T, -1.0, 1.0))


def _with_home(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Each vector with the number of its nearest pivot and the angle to it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                angles = _angles(_unit(batch.column(2), pivots.shape[1]), pivots)
                home = angles.argmin(axis=1)
                more = [pa.array(home, pa.int32()), pa.array(angles[np.arange(len(home)), home])]
                yield pa.RecordBatch.from_arrays(batch.columns + more, ["id", "copies", "vector", "home", "away"])

    return vectors.mapInArrow(find, f"{_schema(vectors)}, home int, away double")


def _schema(df: DataFrame) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in df.schema)


def _with_visitors(homed: DataFrame, pivots: np.ndarray, cells: dict[int, tuple[int, float]], angle: float) -> DataFrame:
    """Rows by the block they go to: once to their own, and to later ones that may hold a partner.

    ``cells`` has each cell's number of blocks and radius. A pair meets in the
    later of its two blocks alone.
    """
    blocks = np.array([cells.get(i, (0, 0.0))[0] for i in range(len(pivots))])
    radius = np.array([cells.get(i, (0, 0.0))[1] for i in range(len(pivots))])
    first = np.concatenate([[0], np.cumsum(blocks)])
    cell_of = np.repeat(np.arange(len(pivots)), blocks)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            home, away, spread = (batch.column(i).to_numpy() for i in (3, 4, 5))
            angles = _angles(_unit(batch.column(2), pivots.shape[1]), pivots)
            reached = (angles <= away[:, None] + 2 * angle + SLACK) & (angles <= radius + angle + SLACK)
            own = first[home] + spread % blocks[home]
            goes = reached[:, cell_of] & (np.arange(len(cell_of)) > own[:, None])
            row, block = goes.nonzero()
            rows = np.concatenate([np.arange(len(own)), row])
            kept = batch.select([0, 1, 2]).take(pa.array(rows))
            more = [pa.array(np.concatenate([own, block]), pa.int32()), pa.array(np.arange(len(rows)) >= len(own))]
            yield pa.RecordBatch.from_arrays(kept.columns + more, ["id", "copies", "vector", "block", "visits"])

    spread = homed.withColumn("spread", F.pmod(F.xxhash64("id", "vector"), F.lit(2**31)))
    return spread.mapInArrow(deal, f"{_schema(homed.select('id', 'copies', 'vector'))}, block int, visits boolean")


class _Block:
    """The vectors at home in one block, with their links and groups so far."""

    def __init__(self, cosine: float, width: int):
        self.cosine, self.width = cosine, width
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.ready = False

    def settle(self) -> None:
        """Link the block's own vectors, once all are there."""
        self.ready = True
        self.ids, self.copies, self.units = (np.concatenate(part) for part in zip(*self.parts))
        self.links = np.zeros(len(self.ids), np.int64)
        self.group = np.arange(len(self.ids))
        for at in range(0, len(self.ids), AT_ONCE):
            near = self.units[at : at + AT_ONCE] @ self.units[at:].T >= self.cosine
            near[:, : len(near)] &= ~np.tri(len(near), dtype=bool)  # each pair once, none with itself
            linked = near.any(axis=1).nonzero()[0]
            self.links[at + linked] += near[linked] @ self.copies[at:]
            self.links[at:] += self.copies[at + linked] @ near[linked]
            for row in linked:
                self._join(np.append(near[row].nonzero()[0], row) + at)

    def _join(self, members: np.ndarray) -> None:
        groups = np.unique(self.group[members])
        if len(groups) > 1:
            self.group[np.isin(self.group, groups)] = groups[0]

    def visit(self, ids: np.ndarray, copies: np.ndarray, units: np.ndarray) -> list[np.ndarray]:
        """Link visitors; returns those with links, how many they have, and a partner of each."""
        near = units @ self.units.T >= self.cosine
        linked = near.any(axis=1).nonzero()[0]
        near = near[linked]
        self.links += copies[linked] @ near
        for partners in near:
            self._join(partners.nonzero()[0])
        return [ids[linked], near @ self.copies, self.ids[near.argmax(axis=1)]]

    def found(self) -> list[np.ndarray]:
        linked = self.links > 0
        return [self.ids[linked], self.links[linked], self.ids[self.group[linked]]]


def _join_blocks(dealt: DataFrame, blocks: int, cosine: float, width: int) -> DataFrame:
    """(``id``, ``links``, ``peer``): links found in a block and a vector of the same group."""
    names = ["id", "links", "peer"]

    def as_batch(found: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in found], names)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, number = None, None
        for batch in batches:
            numbers, visits = batch.column(3).to_numpy(), batch.column(4).to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero((np.diff(numbers) != 0) | (visits[1:] != visits[:-1])) + 1), len(numbers)]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                if numbers[start] != number:
                    if block:
                        if not block.ready:
                            block.settle()
                        yield as_batch(block.found())
                    block, number = _Block(cosine, width), numbers[start]
                part = batch.slice(start, end - start)
                ids, copies = part.column(0).to_numpy(), part.column(1).to_numpy()
                units = _unit(part.column(2), width)
                if not visits[start]:
                    block.parts.append((ids, copies, units))
                    continue
                if not block.ready:
                    block.settle()
                for at in range(0, len(ids), AT_ONCE):
                    to = at + AT_ONCE
                    yield as_batch(block.visit(ids[at:to], copies[at:to], units[at:to]))
        if block:
            if not block.ready:
                block.settle()
            yield as_batch(block.found())

    in_order = dealt.repartitionById(blocks, "block").sortWithinPartitions("block", "visits")
    return in_order.mapInArrow(join, "id long, links long, peer long")


def link_vectors(table: DataFrame, id_column: str = "vec_id", vector: str = "embedding", cosine: float = 0.9,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per row the number of other vectors within ``cosine``, and the group that links connect it to.

    Returns the id, ``n_links``, ``component_id`` (the smallest id of the
    group) and ``kept`` (whether the row's id names its group). ``cosine`` must
    be above 0. Vectors that are null, empty or all zero, hold null or
    non-finite components, or have no id link with nothing; so do vectors of
    different lengths with each other. Equal vectors are linked and compared
    once. A repeated row counts as another vector; an id that comes with
    different vectors may join their groups. Other columns are left out.
    """
    spark = table.sparkSession
    prepare_workers(spark)
    rows = table.select(F.col(id_column).alias("id"), F.col(vector).alias("vector"))
    usable = rows.filter(F.col("id").isNotNull() & _usable("vector"))
    classes = staged(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
                     .select("id", "copies", "vector"), "vector-classes")
    found = None
    for width, n in sorted(classes.groupBy(F.size("vector")).count().collect()):
        part = _links_of_width(classes.filter(F.size("vector") == width), width, n, cosine, block_rows)
        found = part if found is None else found.union(part)
    if found is None:
        found = spark.createDataFrame([], "id long, links long, peer long")
    found = staged(found, "vector-links")

    groups = connected_components(found.filter("id != peer").select(F.col("id").alias("a"), F.col("peer").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    others = classes.filter("copies > 1").select("vector", F.col("id").alias("first"), "copies")
    named = rows.join(others, "vector", "left").select(
        "id", F.coalesce("first", "id").alias("class"), (F.coalesce("copies", F.lit(1)) - 1).alias("equal"))
    joined = named.join(links.withColumnRenamed("id", "class"), "class", "left").join(
        groups.withColumnRenamed("id", "class"), "class", "left")
    component = F.coalesce("component", "class")
    return joined.select(
        F.col("id").alias(id_column),
        (F.col("equal") + F.coalesce("links", F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def _links_of_width(vectors: DataFrame, width: int, n: int, cosine: float, block_rows: int) -> DataFrame:
    """The range join over vectors of one length."""
    angle = math.acos(min(1.0, cosine))
    pivots = _pivots(vectors, n, block_rows, angle, width)
    homed = staged(_with_home(vectors, pivots), "vector-homes")
    sizes = homed.groupBy("home").agg(F.count(F.lit(1)), F.max("away")).collect()  # a row per pivot at most
    cells = {home: (math.ceil(rows / block_rows), radius) for home, rows, radius in sizes}
    blocks = sum(blocks for blocks, _ in cells.values())
    return _join_blocks(_with_visitors(homed, pivots, cells, angle), blocks, cosine, width)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.9 or more, one row per vector."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
