"""Exact top-k inner products of integer vectors, pruned by length and by partial sums.

Vectors are turned by the singular vectors of the whole table, so that the first few of their new components
carry most of every product.  Candidates come in descending order of length.  A candidate is multiplied out only
if its partial product plus the product of both remaining lengths, an upper bound by Cauchy-Schwarz, reaches the
query's k-th score so far.  Scores themselves are exact integer products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichgate.session import ship_package

SCALE = 256
HEAD = 16  # turned components in the partial sums
QUERY_BLOCK = 32_768
CANDIDATE_BLOCK = 131_072
STEP = 4_096  # candidates compared at once
SLACK = 1e-6
LONGEST = 1e145  # sums of squares over a whole table stay finite doubles
LONG = np.iinfo(np.int64)


def integer_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id``, ``v``, each component x as floor(256 x), and ``norm2``, the squared length, of the rows that take part.

    Null ids and vectors and null or non-finite components are left out, and so are vectors longer than
    ``LONGEST``, far beyond what single-precision components give.  Whole numbers are held as doubles, which is exact.
    """
    x = F.col(vector_column)
    scaled = F.transform(x, lambda c: c.cast("double") * SCALE)
    # Doubles from 2^53 on are whole, and some are beyond what floor can return.
    whole = F.transform(scaled, lambda c: F.when(F.abs(c) < 2.0**53, F.floor(c).cast("double")).otherwise(c))
    rows = vectors.where(F.col(id_column).isNotNull() & x.isNotNull() & F.forall(x, lambda c: c.isNotNull()))
    rows = rows.select(F.col(id_column).cast("long").alias("id"), whole.alias("v"))
    rows = rows.withColumn("norm2", F.aggregate("v", F.lit(0.0), lambda a, c: a + c * c))
    return rows.where(F.col("norm2") < LONGEST**2)  # NaN counts as greater


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of whole numbers, shorter vectors filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for k, v in enumerate(vectors):
        out[k, : len(v)] = v
    return out


def wrapped(whole: np.ndarray) -> np.ndarray:
    """Whole numbers as 64-bit integers, those out of range shifted by multiples of 2^64."""
    low = np.fmod(whole, 2.0**64)
    return np.where(low >= 2.0**63, low - 2.0**64, np.where(low < -(2.0**63), low + 2.0**64, low)).astype(np.int64)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of the rows of two matrices of whole numbers; one beyond 64 bits becomes the nearest integer that fits."""
    about = a @ b.T
    size = np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
    if size.max(initial=0) < 2.0**52:
        return about.astype(np.int64)
    # Integer products are right up to multiples of 2^64; the rounded product tells which multiple, if it is close enough.
    product = wrapped(a) @ wrapped(b).T
    error = size * a.shape[1] * 2.0**-51
    beyond = np.abs(about) >= 2.0**63 + error
    unsure = ~beyond & (error >= 2.0**62)
    beyond |= np.abs(about - product) >= 2.0**63
    product = np.where(beyond, np.where(about > 0, LONG.max, LONG.min), product)
    for i, j in np.argwhere(unsure):
        score = sum(int(x) * int(y) for x, y in zip(a[i], b[j], strict=True))
        product[i, j] = min(max(score, LONG.min), LONG.max)
    return product


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of the whole table, strongest first, from its second moments."""

    def moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for frame in frames:
            m = matrix(frame["v"], width)
            total += m.T @ m
        yield pd.DataFrame({"m": [total.tobytes()]})

    parts = vectors.select("v").mapInPandas(moments, "m binary")

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum((np.frombuffer(m) for f in frames for m in f["m"]), np.zeros(width * width))
        yield pd.DataFrame({"m": [total.tobytes()]})

    # One small matrix for each partition is added up in one task.
    total = np.frombuffer(parts.repartition(1).mapInPandas(add, "m binary").collect()[0]["m"]).reshape(width, width)
    return np.linalg.eigh(total)[1][:, ::-1]


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids, in that order."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        chosen = np.flatnonzero(scores >= least)
    else:
        chosen = np.arange(len(scores))
    return chosen[np.lexsort((ids[chosen], -scores[chosen]))[:k]]


def search_block(queries: pd.DataFrame, candidates: pd.DataFrame, turn: np.ndarray, k: int) -> pd.DataFrame:
    """The k best candidates of one block for each query of another."""
    width = len(turn)
    candidates = candidates.sort_values(["norm2", "id"], ascending=[False, True])
    qid, cid = queries["id"].to_numpy(), candidates["id"].to_numpy()
    q, c = matrix(queries["v"], width), matrix(candidates["v"], width)
    q_length, c_length = np.sqrt(queries["norm2"].to_numpy()), np.sqrt(candidates["norm2"].to_numpy())

    def partial(m: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Leading turned components, the length of the rest, and the whole length to allow for rounding."""
        turned = m @ turn
        return np.column_stack([turned[:, :HEAD], np.sqrt((turned[:, HEAD:] ** 2).sum(axis=1)), lengths * SLACK**0.5])

    q_partial = partial(q, q_length)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(q)
    floor = np.full(len(q), -np.inf)
    for at in range(0, len(c), STEP):
        block, ids = c[at : at + STEP], cid[at : at + STEP]
        open_ = np.flatnonzero(q_length * c_length[at] * (1 + SLACK) + 1 >= floor)
        if not len(open_):
            break  # all further candidates are shorter still
        c_partial = partial(block, c_length[at : at + STEP])
        for rows in np.array_split(open_, -(-len(open_) // 512)):
            reach = q_partial[rows] @ c_partial.T + 1 >= floor[rows, None]
            some = np.flatnonzero(reach.any(axis=0))
            if not len(some):
                continue
            scores = exact_products(q[rows], block[some])
            for r, s in zip(rows, scores, strict=True):
                hit = np.flatnonzero((s >= floor[r]) & (ids[some] != qid[r]))
                if len(hit):
                    all_s = np.concatenate([found[r][0], s[hit]])
                    all_i = np.concatenate([found[r][1], ids[some[hit]]])
                    top = best(all_s, all_i, k)
                    found[r] = (all_s[top], all_i[top])
                    floor[r] = all_s[top[-1]] if len(top) == k else -np.inf
    sizes = [len(s) for s, _ in found]
    return pd.DataFrame({
        "query_id": np.repeat(qid, sizes),
        "vec_id": np.concatenate([i for _, i in found] or [cid[:0]]),
        "score": np.concatenate([s for s, _ in found] or [cid[:0]]),
    })


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: each query's k highest inner products.

    Both tables come from :func:`integer_vectors`.  A candidate with the query's own id is no candidate; ties go
    to the smaller id; exact repetitions of a row count once; shorter vectors count as filled up with zeros.  A score
    beyond 64 bits counts as the greatest or least integer of 64 bits.
    Every block of queries meets every block of candidates; a block's size doesn't depend on the tables.
    """
    ship_package(queries.sparkSession)
    queries, candidates = queries.dropDuplicates(["id", "v"]), candidates.dropDuplicates(["id", "v"])
    size = candidates.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    asked = queries.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    width = max(size["width"] or 0, asked["width"] or 0, 1)
    turn = rotation(candidates, width) if size["n"] else np.eye(width)
    n_q, n_c = -(-asked["n"] // QUERY_BLOCK) or 1, -(-size["n"] // CANDIDATE_BLOCK) or 1
    # At least as many pairs of blocks as there are partitions, so that small tables use the whole cluster.
    n_c = max(n_c, int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")) // n_q)

    def dealt(rows: DataFrame, own: int, others: int, names: list[str]) -> DataFrame:
        block = F.pmod(F.xxhash64("id", "v"), F.lit(own)).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return rows.withColumn(names[0], block).withColumn(names[1], other)

    def search(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(c):
            return pd.DataFrame({n: pd.Series(dtype="int64") for n in ("query_id", "vec_id", "score")})
        return search_block(q, c, turn, k)

    q = dealt(queries, n_q, n_c, ["q_block", "c_block"]).groupBy("q_block", "c_block")
    c = dealt(candidates, n_c, n_q, ["c_block", "q_block"]).groupBy("q_block", "c_block")
    near = q.cogroup(c).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
