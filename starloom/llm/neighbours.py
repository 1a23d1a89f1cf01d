"""Find the vectors with the largest inner products by multiprobe p-stable hashing.

Each table hashes a vector by a few random Gaussian projections, cut into cells of one width. A query
visits the cells of each table in the order of the estimated chance that a near vector lies there,
until those chances add up to ``reach`` and the cells hold enough vectors. All vectors in the visited cells are compared exactly, and
the tables' candidates merged. Vectors are first put on a sphere with one more component, so that the
largest inner product becomes the smallest distance.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Projections of a table, the width of their cells, and cells on each side of zero.
PROJECTIONS, WIDTH, SIDE = 3, 0.9, 2
#: Cosine at which the chances are estimated.
NEAR = 0.4
#: Vectors compared in one task at most; a fuller cell is dealt out over several.
CELL_ROWS = 50_000
#: Lengths, from short to long, that stand for those of all vectors when the chances are estimated.
LENGTHS = 8


def _usable(vector: str):
    """Neither null nor zero, and all components finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 4, reach: float = 0.6, seed: int = 11,
            id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (inner product) for each query's k nearest.

    Both tables have the two named columns. A vector is no neighbour of the query with its own id.
    Equal scores go by the smaller id. Vectors that are null, zero, or hold null or non-finite
    components take no part; all others must have the same length. More ``tables`` and ``reach`` find
    more of the true neighbours; with ``reach`` 1 the search is exhaustive. Each query gets ``k`` rows, or
    all other vectors if there are fewer.
    """
    def plain(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        return df.where(F.col("id").isNotNull() & _usable("vector"))

    vectors, queries = plain(vectors), plain(queries)
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    shape = vectors.agg(F.max(F.size("vector")), F.max(square),
                        F.percentile_approx(F.sqrt(square), [(i + 0.5) / LENGTHS for i in range(LENGTHS)])).first()
    size, longest = shape[0] or 1, (shape[1] or 1.0) ** 0.5 * (1 + 1e-12)
    lengths, often = np.unique(np.round(np.array(shape[2] or [1.0]) / longest, 4), return_counts=True)
    random = np.random.default_rng(seed)
    lines = random.standard_normal((tables, size + 1, PROJECTIONS))
    shift = random.uniform(0, WIDTH, (tables, PROJECTIONS))
    cells = np.array(list(product(range(2 * SIDE + 2), repeat=PROJECTIONS)))
    base = (2 * SIDE + 2) ** np.arange(PROJECTIONS)
    edges = np.concatenate([[-np.inf], np.arange(-SIDE, SIDE + 1) * WIDTH, [np.inf]])

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def place(batches):
        """The cell of each vector in each table."""
        for batch in batches:
            x = matrix(batch["vector"]) / longest
            x = np.hstack([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(1)))[:, None]])
            for t in range(tables):
                cell = np.searchsorted(edges, x @ lines[t] + shift[t] - WIDTH / 2, side="right") - 1
                yield pa.RecordBatch.from_arrays([pa.array(t * len(cells) + cell @ base), batch["id"], batch["vector"]], ["cell", "id", "vector"])

    def probe(batches):
        """The cells that each query visits, the likeliest first."""
        from math import erf

        chance_below = np.vectorize(lambda z: 0.5 * (1 + erf(z / 2**0.5)))
        for batch in batches:
            x = matrix(batch["vector"])
            x = x / np.sqrt((x * x).sum(1))[:, None]
            for t in range(tables):
                joint = np.zeros((len(x), len(cells)))
                for length, share in zip(lengths, often / often.sum()):
                    # The shorter a vector, the nearer it lies to the axis of the added component.
                    middle = length * NEAR * (x @ lines[t][:-1]) + np.sqrt(1 - length**2) * lines[t][-1] + shift[t] - WIDTH / 2
                    spread = max(length, 1e-4) * np.sqrt(1 - NEAR**2)
                    chance = np.diff(chance_below((edges[None, None, :] - middle[:, :, None]) / spread), axis=2)
                    joint += share * np.prod([chance[:, d, cells[:, d]] for d in range(PROJECTIONS)], axis=0)
                order = np.argsort(-joint, axis=1, kind="stable")
                likely, rows_in = np.take_along_axis(joint, order, 1), held[t * len(cells) + cells @ base][order]
                # One row more than asked for, as the query itself may be among them.
                more = (np.cumsum(likely, axis=1) - likely < reach) | (np.cumsum(rows_in, axis=1) - rows_in < k + 1)
                row, at = np.nonzero(more & (rows_in > 0))
                rows = pa.array(row)
                yield pa.RecordBatch.from_arrays([pa.array(t * len(cells) + cells[order[row, at]] @ base), batch["id"].take(rows),
                                                  batch["vector"].take(rows)], ["cell", "id", "vector"])

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(held):
            held = held.sort_by("id")
            ids, x = held["id"].to_numpy(), matrix(held["vector"].combine_chunks())
            asking, q = asked["id"].to_numpy(), matrix(asked["vector"].combine_chunks())
            step = max(1, 4_000_000 // len(ids))
            # Equal vectors are multiplied once, so that their scores tie to the last bit.
            rows = np.ascontiguousarray(x).view(np.dtype((np.void, x.shape[1] * 8))).ravel()
            _, first, copy_of = np.unique(rows, return_index=True, return_inverse=True)
            for at in range(0, len(q), step):
                part = q[at: at + step]
                score = (part @ x[first].T)[:, copy_of]
                score[asking[at: at + step, None] == ids[None, :]] = -np.inf
                top = np.argsort(-score, axis=1, kind="stable")[:, :k]
                row = np.repeat(np.arange(len(part)), top.shape[1])
                top = top.ravel()
                own = score[row, top] > -np.inf
                row, top = row[own], top[own]
                found.append(pa.table({"query_id": asking[at + row], "vec_id": ids[top], "score": (part[row] * x[top]).sum(1)}))
        return pa.concat_tables(found) if found else pa.schema(
            [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]).empty_table()

    columns = "cell bigint, id bigint, vector array<double>"
    placed = vectors.mapInArrow(place, columns)
    # As many rows as there are cells.
    counts = placed.groupBy("cell").agg(F.count("*").alias("rows"), F.count_distinct("id").alias("ids")).collect()
    fill = {r["cell"]: -(-r["rows"] // CELL_ROWS) for r in counts}
    held = np.zeros(tables * len(cells), np.int64)
    held[[r["cell"] for r in counts]] = [r["ids"] for r in counts]
    parts = F.element_at(F.lit([fill.get(c, 1) for c in range(tables * len(cells))]), F.col("cell").cast("int") + 1)
    placed = placed.withColumn("part", F.pmod(F.xxhash64("id"), parts))
    probes = queries.mapInArrow(probe, columns).withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts.cast("bigint") - 1)))
    found = (probes.groupBy("cell", "part").cogroup(placed.groupBy("cell", "part"))
             .applyInArrow(compare, "query_id bigint, vec_id bigint, score double").distinct())
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
