"""Exact and approximate cosine top-k between vector tables.

Items are grouped into cells of similar vectors.  For exact top-k, each query
first takes its k best items from its nearest cell.  The widest angle between
a cell's centre and its items limits how similar any of them can be to the
query, and only cells that may hold an item as good as the k-th one found are
searched.  Every cell is scored in blocks with NumPy matrix products, so the
memory of one task stays bounded however large the tables grow, and only items
that may be among the k best leave it.  When the query side fits in one block (a checked
row count) it is broadcast instead, and every item partition is scored where
it lies without any shuffle of the items.

Approximate top-k, for corpora too large even for that, scores each query
against the items of its nearest cells only.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hireflow.functions.numeric import round_half_up
from hireflow.sources.sinks import materialize

DIM = 64
DEFAULT_MODEL = "enc-mini-64"
BLOCK_ROWS = 4096
# Scores are rounded to this many decimals before ranking, so vectors with the
# same direction tie exactly and the tie is settled by id, whatever the
# floating-point evaluation order.
SCORE_DECIMALS = 12

_CAND_SCHEMA = "qid STRING, iid STRING, score DOUBLE"

# Queries and items that are multiplied at a time, so that the products stay in the processor's cache.
_TILE_QUERIES, _TILE_ITEMS = 512, 8192
# More than the rounding error of a cosine in single precision.
_SINGLE_SLACK = 2e-5


def usable_vectors(vectors: DataFrame, owner_type: str, model: str = DEFAULT_MODEL,
                   dim: int = DIM) -> DataFrame:
    """(owner_id, embedding) of vectors of one owner type and model with full length and non-zero norm."""
    emb = F.col("embedding")
    return (vectors.filter((F.col("owner_type") == owner_type) & (F.col("model_id") == model)
                           & emb.isNotNull() & (F.size(emb) == dim)
                           & F.exists(emb, lambda x: x != 0))
            .select("owner_id", "embedding"))


def _first_copies(ids: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    """Rows without those that have ``count`` exact copies at smaller ids; no top list of that length has room for them."""
    _, group = np.unique(np.ascontiguousarray(vectors).view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_inverse=True)
    return np.flatnonzero(pd.Series(ids).groupby(group).cumcount() < count)


def _exact_scores(q: np.ndarray, it: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Rounded cosines of pairs of rows."""
    scores = np.empty(len(rows))
    for start in range(0, len(rows), 100_000):  # bounds the copied vectors
        part = slice(start, start + 100_000)
        a, b = q[rows[part]].astype(np.float64), it[cols[part]].astype(np.float64)
        scores[part] = (a * b).sum(1) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))
    return np.round(scores, SCORE_DECIMALS)


def _topk_block(k: int, exclude_self: bool):
    """Task that finds the k best items of each query in one block.

    Single-precision products find the few items that may be among the k best;
    only those are scored exactly.  With ``least`` in the queries, items below
    that score don't count.
    """
    def run(key, q: pd.DataFrame, it: pd.DataFrame) -> pd.DataFrame:
        if q.empty or it.empty:
            return pd.DataFrame({"qid": [], "iid": [], "score": []})
        it = it.sort_values("iid", ignore_index=True)
        qids, iids = q["qid"].to_numpy(), it["iid"].to_numpy()
        qm, im = np.stack(q["vec"].to_numpy()), np.stack(it["vec"].to_numpy())
        if "before_day" not in q:
            own = it.groupby("iid").size().max() if exclude_self else 0
            kept = _first_copies(iids, im, k + own)
            iids, im = iids[kept], im[kept]
        unit_q, unit_i = ((m / np.linalg.norm(m.astype(np.float64), axis=1, keepdims=True)).astype(np.float32) for m in (qm, im))
        known = q["least"].fillna(-np.inf).to_numpy(np.float64) if "least" in q else np.full(len(q), -np.inf)
        own_from, own_to = (np.searchsorted(iids, qids, side) for side in ("left", "right"))
        found = []
        for start in range(0, len(q), _TILE_QUERIES):
            chunk = slice(start, start + _TILE_QUERIES)
            kth = known[chunk].copy()
            rows, cols, scores = np.empty(0, int), np.empty(0, int), np.empty(0)
            for left in range(0, len(iids), _TILE_ITEMS):
                near = unit_q[chunk] @ unit_i[left:left + _TILE_ITEMS].T
                if exclude_self:
                    for row in np.flatnonzero((own_to[chunk] > np.maximum(own_from[chunk], left)) & (own_from[chunk] < left + _TILE_ITEMS)):
                        near[row, max(own_from[start + row] - left, 0):own_to[start + row] - left] = -np.inf
                if "before_day" in q:
                    early = it["day"].to_numpy()[None, left:left + _TILE_ITEMS] < q["before_day"].to_numpy()[chunk, None]
                    near[~early] = -np.inf
                least, unknown = kth.copy(), np.flatnonzero(np.isneginf(kth))
                if len(unknown):
                    kk = min(k, near.shape[1])
                    least[unknown] = -np.partition(-near[unknown], kk - 1, axis=1)[:, kk - 1]
                limit = np.maximum(least - _SINGLE_SLACK, -2).astype(np.float32)
                place = np.flatnonzero(near >= limit[:, None])
                if not len(place):
                    continue
                r, c = place // near.shape[1], place % near.shape[1] + left
                rows, cols = np.concatenate([rows, r]), np.concatenate([cols, c])
                scores = np.concatenate([scores, _exact_scores(qm[chunk], im, r, c)])
                order = np.lexsort((cols, -scores, rows))  # items are sorted by id, so smaller ids win ties
                order = order[np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k]
                rows, cols, scores = rows[order], cols[order], scores[order]
                full = np.flatnonzero(np.bincount(rows, minlength=len(kth)) == k)
                kth[full] = np.maximum(kth[full], scores[np.searchsorted(rows, full, "right") - 1])
            good = scores >= known[chunk][rows]
            found.append(pd.DataFrame({"qid": qids[chunk][rows[good]], "iid": iids[cols[good]], "score": scores[good]}))
        return pd.concat(found)
    return run


#: Items found by a task that are reduced to the best of each query at a time.
_FOUND_ROWS = 2_000_000


def _best_rows(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best items of each query, smaller ids first on ties."""
    query, item = pd.factorize(found["qid"])[0], pd.factorize(found["iid"], sort=True)[0]
    order = np.lexsort((item, -found["score"].to_numpy(), query))
    query = query[order]
    return found.iloc[order[np.arange(len(order)) - np.searchsorted(query, query) < k]]


def _topk_region(k: int, exclude_self: bool):
    """Task that finds the k best items of each query in one region.

    A query meets only items whose ``own`` cell is among its ``cells``.  The
    best scores of the cells behind limit what is looked for in the next ones.
    """
    search = _topk_block(k, exclude_self)

    def run(key, q: pd.DataFrame, it: pd.DataFrame) -> pd.DataFrame:
        if q.empty or it.empty:
            return search(key, q, it)
        asked = np.concatenate(q["cells"].to_numpy())
        order = np.argsort(asked, kind="stable")
        asked, rows = asked[order], np.repeat(np.arange(len(q)), q["cells"].map(len))[order]
        query, ids = pd.factorize(q["qid"])
        q, ids, best = q.drop(columns="cells"), pd.Index(ids), np.full((len(ids), k), -np.inf)
        found = [search(key, q[:0], it)]
        for cell, held in it.groupby("own"):
            asking = rows[np.searchsorted(asked, cell):np.searchsorted(asked, cell, "right")]
            if not len(asking):
                continue
            near = _best_rows(search(key, q.iloc[asking].assign(least=best[query[asking]].min(axis=1)), held), k)
            of = ids.get_indexer(near["qid"])  # a query's rows are together, so its first one tells their places
            first = np.flatnonzero(np.diff(of, prepend=-1))
            scores = np.full((len(first), k), -np.inf)
            row = np.repeat(np.arange(len(first)), np.diff(first, append=len(of)))
            scores[row, np.arange(len(of)) - first[row]] = near["score"]
            best[of[first]] = np.sort(np.hstack([best[of[first]], scores]), axis=1)[:, k:]
            found.append(near)
            if sum(map(len, found)) > _FOUND_ROWS + k * len(q):
                found = [_best_rows(pd.concat(found), k)]
        return _best_rows(pd.concat(found), k)
    return run


def cosine_topk(queries: DataFrame, items: DataFrame, k: int | Column, *, max_k: int | None = None,
                exclude_self: bool = False, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Exact cosine top-k per query: (qid, iid, score, rank), ties by item id.

    ``queries`` has (qid, vec), ``items`` (iid, vec).  ``k`` may be a column of
    ``queries`` (per-query k); ``max_k`` then bounds it.  Scores are the dot
    product over both norms, in double precision.
    """
    per_query_k = isinstance(k, Column)
    kmax = int(max_k if per_query_k else k)
    q = queries.select(F.col("qid").cast("string").alias("qid"), F.col("vec").alias("vec"),
                       *([k.alias("_k")] if per_query_k else []))
    it = items.select(F.col("iid").cast("string").alias("iid"), F.col("vec").alias("vec"))
    nq, ni = q.count(), it.count()
    if nq == 0 or ni == 0 or kmax <= 0:
        return q.sparkSession.createDataFrame([], "qid STRING, iid STRING, score DOUBLE, rank INT")
    if nq <= block_rows:
        ranked = _broadcast_topk(q, it, kmax, exclude_self)
    else:
        ranked = _bounded_topk(q.select("qid", "vec"), it, ni, kmax, exclude_self, block_rows)
    if per_query_k:
        ranked = ranked.join(q.select("qid", "_k"), "qid").filter(F.col("rank") <= F.col("_k")).drop("_k")
    return ranked


def _rank(cand: DataFrame, kmax: int) -> DataFrame:
    w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("iid").asc())
    return cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= kmax)


def _broadcast_topk(q: DataFrame, it: DataFrame, kmax: int, exclude_self: bool) -> DataFrame:
    """Query side of at most one block: broadcast it and score every item partition in place.

    The item table is never shuffled; each task emits at most k candidates
    (plus ties) per query, and a final ranking over those picks the top k.
    """
    sc = q.sparkSession.sparkContext
    rows = q.select("qid", "vec").collect()
    qids = np.array([r["qid"] for r in rows], dtype=object)
    qm = np.array([r["vec"] for r in rows], dtype=np.float64)
    shared = sc.broadcast((qids, qm))
    kernel = _topk_block(kmax, exclude_self)

    def run(batches):
        ids, mat = shared.value
        qdf = pd.DataFrame({"qid": ids, "vec": list(mat)})
        for pdf in batches:
            if len(pdf):
                yield kernel(None, qdf, pdf)

    cand = it.mapInPandas(run, _CAND_SCHEMA)
    return _rank(cand, kmax)


#: Items of a cell in exact search, as a multiple of ``block_rows``.
CELL_BLOCKS = 16
# Angles near zero lose half of their digits, so cells within this much of the limit are searched too.
_ANGLE_SLACK = 1e-6


def _bounded_topk(q: DataFrame, it: DataFrame, ni: int, kmax: int, exclude_self: bool, block_rows: int) -> DataFrame:
    """Search each query's own cell, then the others that may hold a better item.

    A query is sent to a cell as a whole, so cells are as large as a task can
    hold: even if none can be skipped, there are few copies of each query.
    """
    block_rows *= CELL_BLOCKS
    centres = _cell_centres(it, ni, min(MAX_CELLS, math.ceil(ni / block_rows)))
    it = _nearest_cells(it, "iid", centres, 1)
    own = _nearest_cells(q, "qid", centres, 1)
    found = materialize(search_cells(own, it, kmax, exclude_self=exclude_self, block_rows=block_rows))
    least = found.where(F.col("rank") == kmax).select("qid", F.col("score").alias("least"))
    reach = cells_in_reach(own.withColumnRenamed("cell", "own").join(least, "qid", "left"), it, centres).where("cell != own").drop("own")
    rest = search_cells(reach, it, kmax, exclude_self=exclude_self, block_rows=block_rows)
    return _rank(found.drop("rank").unionByName(rest.drop("rank")), kmax)


def _angles(vectors: pd.Series, centres: np.ndarray) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return np.arccos(np.clip(rows @ centres.T / np.linalg.norm(rows, axis=1, keepdims=True), -1, 1))


def cells_in_reach(q: DataFrame, it: DataFrame, centres: np.ndarray) -> DataFrame:
    """One row of ``q`` with a ``cell`` for each cell that may hold an item with a cosine of ``least`` or more.

    ``q`` has (qid, vec, least), where NULL asks for every cell with items;
    ``it`` has (iid, vec, cell).  An item lies at most the cell's widest angle
    from its centre, so its angle to the query is at least the difference.
    """
    @F.pandas_udf("double")
    def from_centre(vectors: pd.Series, cell: pd.Series) -> pd.Series:
        own = centres[cell.to_numpy()]
        rows = np.stack(vectors.to_numpy()).astype(np.float64)
        return pd.Series(np.arccos(np.clip((rows * own).sum(axis=1) / np.linalg.norm(rows, axis=1), -1, 1)))

    widest = np.full(len(centres), -np.inf)  # empty cells are never in reach
    for cell, angle in it.groupBy("cell").agg(F.max(from_centre("vec", "cell"))).collect():  # one row per cell
        widest[cell] = angle

    @F.pandas_udf("array<int>")
    def in_reach(vectors: pd.Series, least: pd.Series) -> pd.Series:
        furthest = np.arccos(np.clip(least.fillna(-1).to_numpy(dtype=np.float64), -1, 1))
        cells = []
        for start in range(0, len(vectors), 1000):  # bounds the table of angles
            part = slice(start, start + 1000)
            near = _angles(vectors.iloc[part], centres) - widest <= furthest[part, None] + _ANGLE_SLACK
            cells += [np.flatnonzero(row).astype(np.int32) for row in near]
        return pd.Series(cells)

    return q.select("*", F.explode(in_reach("vec", "least")).alias("cell"))


# ------------------------------------------------------------------ approximate


#: Vectors that the cells are fitted on, at most, and the most cells there are.
CELL_SAMPLE = 200_000
MAX_CELLS = 4096


def cell_plan(items: int) -> tuple[int, int]:
    """(cells, cells searched per query) for a number of items.

    The cells grow with the root of the items.  The share of them that a query
    searches falls slowly: the best items of a large table are spread over more
    cells, and with the root of the cells too many were missed.
    """
    cells = max(1, min(MAX_CELLS, math.isqrt(items)))
    return cells, min(cells, math.ceil(math.sqrt(cells) * max(1.35, 0.55 * cells ** 0.2)))


def _cell_centres(items: DataFrame, n: int, cells: int) -> np.ndarray:
    """Unit vectors at the middle of each cell, by k-means over a sample chosen by hash."""
    keep = F.pmod(F.xxhash64("iid"), F.lit(1_000_000)) < math.ceil(1_000_000 * min(1.0, CELL_SAMPLE / n))
    sample = items.where(keep).select(array_to_vector("vec").alias("features")).persist(StorageLevel.MEMORY_AND_DISK)
    model = KMeans(k=max(2, cells), maxIter=8, initSteps=1, seed=42, distanceMeasure="cosine").fit(sample)
    sample.unpersist()
    centres = np.array(model.clusterCenters())
    return centres / np.linalg.norm(centres, axis=1, keepdims=True)


def _side_by_side(centres: np.ndarray, size: int) -> np.ndarray:
    """The centres in an order in which each run of ``size`` lies close together."""
    if len(centres) <= size:
        return centres
    half = size * math.ceil(len(centres) / size / 2)
    widest = np.linalg.svd(centres - centres.mean(axis=0), full_matrices=False)[2][0]
    order = np.argsort(centres @ widest, kind="stable")
    return np.concatenate([_side_by_side(centres[order[:half]], size), _side_by_side(centres[order[half:]], size)])


def _nearest_cells(rows: DataFrame, id_col: str, centres: np.ndarray, count: int) -> DataFrame:
    """One row (id, vec, cell) for each of the ``count`` nearest cells of a vector.

    Each vector is stored once with the list of its cells; the copies for the
    cells arise only when they are read.
    """
    return _with_cells(rows, id_col, centres, count).select(id_col, "vec", F.explode("cells").alias("cell"))


def _with_cells(rows: DataFrame, id_col: str, centres: np.ndarray, count: int) -> DataFrame:
    """Stored rows (id, vec, cells) with the ``count`` nearest cells of each vector."""
    @F.pandas_udf("array<int>")
    def nearest(vectors: pd.Series) -> pd.Series:
        cells = []
        for start in range(0, len(vectors), 1000):  # bounds the table of products
            near = np.stack(vectors.iloc[start:start + 1000].to_numpy()).astype(np.float64) @ centres.T
            cells += list(np.argpartition(-near, min(count, len(centres)) - 1, axis=1)[:, :count].astype(np.int32))
        return pd.Series(cells)

    return materialize(rows.select(id_col, "vec", nearest("vec").alias("cells")))


#: Regions that approximate search makes at least, so that small tables are shared by several tasks too.
MIN_REGIONS = 16


def cosine_topk_approx(queries: DataFrame, items: DataFrame, k: int, *, exclude_self: bool = False,
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Approximate cosine top-k: (qid, iid, score, rank) with exact scores, ties by item id.

    Items lie in their nearest cell, and neighbouring cells form a region.  A
    query is sent once to each region that holds some of its cells, however
    many they are, and only its k best items of the region leave the task.
    Crowded regions are shared by several tasks.
    """
    q = queries.select(F.col("qid").cast("string").alias("qid"), "vec")
    it = items.select(F.col("iid").cast("string").alias("iid"), F.col("vec").alias("vec"))
    n = it.count()
    if n == 0:
        return q.sparkSession.createDataFrame([], "qid STRING, iid STRING, score DOUBLE, rank INT")
    cells, searched = cell_plan(n)
    block_rows *= CELL_BLOCKS
    centres = _cell_centres(it, n, cells)
    size = math.ceil(len(centres) / max(MIN_REGIONS, math.ceil(n / block_rows)))
    centres = _side_by_side(centres, size)
    region = lambda cell: F.floor(cell / size).cast("int")
    q = (_with_cells(q, "qid", centres, searched).select("*", F.explode(F.array_distinct(F.transform("cells", region))).alias("cell"))
         .withColumn("cells", F.filter("cells", lambda cell: region(cell) == F.col("cell"))))
    it = _nearest_cells(it, "iid", centres, 1).select("iid", "vec", F.col("cell").alias("own"), region(F.col("cell")).alias("cell"))
    return search_cells(q, it, k, exclude_self=exclude_self, block_rows=block_rows)


def search_cells(q: DataFrame, it: DataFrame, k: int, *, exclude_self: bool = False, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k best items per query among those that share a ``cell`` with it: (qid, iid, score, rank).

    ``q`` has (qid, vec, cell) with a row per cell to search, ``it`` (iid, vec,
    cell); both should be stored.  With ``before_day`` in ``q`` and ``day`` in
    ``it``, only items of earlier days count.  With ``cells`` in ``q`` and
    ``own`` in ``it``, a ``cell`` is a region of smaller cells, and a query
    meets only the items whose own cell it lists.
    """
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias(name))

    sizes = F.broadcast(blocks(q, "q_blocks").join(blocks(it, "i_blocks"), "cell"))  # one row per cell, so vectors are moved once
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    one = lambda id_col, count: F.pmod(F.xxhash64(id_col), F.col(count))
    key = ["cell", "qb", "ib"]
    qs = q.join(sizes, "cell").withColumn("qb", one("qid", "q_blocks")).withColumn("ib", every("i_blocks")).drop("q_blocks", "i_blocks")
    its = it.join(sizes, "cell").withColumn("ib", one("iid", "i_blocks")).withColumn("qb", every("q_blocks")).drop("q_blocks", "i_blocks")
    task = _topk_region if "cells" in q.columns else _topk_block
    tasks = int(q.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # small blocks may take long, so Spark shan't merge them
    found = qs.repartition(tasks, *key).groupBy(key).cogroup(its.repartition(tasks, *key).groupBy(key)).applyInPandas(task(k, exclude_self), _CAND_SCHEMA)
    return _rank(found, k)


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two equal-length arrays, accumulated in double."""
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                      F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    na = F.sqrt(F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    return dot / (na * nb)


def score6(col: Column) -> Column:
    """Similarity rounded half-up to 6 decimals."""
    return round_half_up(col, 6)
