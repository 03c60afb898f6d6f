"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the vectors of a label at the median of a random projection,
again and again, until a leaf is small. Vectors close to the split go to both
sides, so a linked pair is parted only if its projections lie unusually far
apart; several trees with their own directions catch those. Vectors are
compared within leaves, in double precision, and links are united.

All trees grow level by level in the same Spark jobs, which move row numbers
and projections only; the vectors join their leaves at the end. A cloud of
close vectors that no split can part stays one leaf, which is compared in
pairs of blocks. Equal vectors are one vector with a weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.groups import in_block_pairs, per_group
from dimforge.llm.vectors import matrix, usable
from dimforge.operators.graph import connected_components
from dimforge.session import materialize

NO_ID = (1 << 63) - 1


def _units(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    x = matrix(column)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _projected(vectors: DataFrame, trees: int, levels: int, distance: float) -> DataFrame:
    """`row, place, at`: every vector at the root of each tree, with its places
    along the directions of all levels. The unit is one standard deviation of
    how far the projections of two vectors differ that are `distance` apart."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_numpy()
            for n in np.unique(size).tolist():
                own = batch.take(pa.array(np.flatnonzero(size == n)))
                ways = np.random.default_rng(n).normal(size=(n, trees * levels))
                ways *= math.sqrt(n) / distance / np.linalg.norm(ways, axis=0)
                at = (_units(own.column("embedding")) @ ways).astype(np.float32)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(at.ravel()), levels)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(own.column("row").to_numpy(), trees)),
                     pa.array(np.repeat(own.column("key").to_numpy(), trees)),
                     pa.array(np.tile(np.arange(trees, dtype=np.int32), len(own))),
                     lists.cast(pa.list_(pa.float32()))], ["row", "key", "tree", "at"])

    return (vectors.select("row", "key", "size", "embedding")
            .mapInArrow(project, "row long, key long, tree int, at array<float>")
            .select("row", F.xxhash64("tree", "key").alias("place"), "at"))


def _leaves(vectors: DataFrame, trees: int, leaf: int, distance: float) -> DataFrame:
    """`row, place`: every vector with each leaf that holds it."""
    # A split leaves at most three quarters of a node on one side.
    levels = 2 + math.ceil(math.log(max(vectors.count() / leaf, 1), 4 / 3))
    growing = materialize(_projected(vectors, trees, levels, distance))
    done = []
    for _ in range(levels):
        here = F.col("at")[0]
        nodes = growing.groupBy("place").agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(here, [0.25, 0.5, 0.75], 1000).alias("q")).select(
            "place", F.when((F.col("n") > leaf) & (F.col("q")[2] - F.col("q")[0] >= 2), F.col("q")[1]).alias("cut"))
        sides = F.when(F.col("cut").isNull(), F.array(F.lit(None).cast("int"))).otherwise(
            F.array_compact(F.array(F.when(here < F.col("cut") + 1, 0), F.when(here >= F.col("cut") - 1, 1))))
        grown = materialize(growing.join(nodes, "place").withColumn("side", F.explode(sides)).select(
            "row", F.when(F.col("side").isNull(), F.col("place"))
            .otherwise(F.xxhash64("place", "side")).alias("place"),
            F.when(F.col("side").isNotNull(), F.slice("at", 2, levels)).alias("at")))
        done.append(grown.where(F.col("at").isNull()).select("row", "place"))
        growing = grown.where(F.col("at").isNotNull())
        if growing.isEmpty():
            break
    out = growing.select("row", "place")
    for part in done:
        out = out.unionByName(part)
    return out


def similar_vectors(vectors: DataFrame, cosine: float = 0.98, trees: int = 4,
                    leaf: int = 1000) -> DataFrame:
    """Link vectors of the same label whose cosine is `cosine` or more.

    Takes `vec_id`, `embedding` and `label`; other columns are ignored.
    Returns one row per input row: `vec_id`, `n_links` (rows it links with
    directly), `component_id` (smallest vec_id that links reach, its own
    included) and `kept` (vec_id = component_id). Rows with a NULL label, and
    vectors that are NULL, zero, or hold NULL or non-finite components, link
    with nothing, as do vectors of different lengths. Repeated rows link with
    each other. A NULL vec_id is allowed and names no component.
    """
    vector = F.col("embedding")
    if vectors.schema["embedding"].dataType.simpleString() != "array<float>":
        vector = vector.cast("array<double>")
    # Two hashes with their own seeds make a fingerprint of 128 bits.
    code = F.struct(*[F.xxhash64(F.lit(seed), "label", "embedding").alias(f"h{seed}") for seed in (1, 2)])
    rows = vectors.select(F.col("vec_id").cast("long"), "label", vector.alias("embedding")).withColumn(
        "code", F.when(F.col("label").isNotNull() & usable("embedding"), code))
    distinct = materialize(
        rows.where(F.col("code").isNotNull()).groupBy("code")
        .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("weight"),
             F.any_value("embedding").alias("embedding"), F.any_value("label").alias("label"))
        .select(F.monotonically_increasing_id().alias("row"),
                F.struct(F.coalesce("first", F.lit(NO_ID)).alias("first"), "code").alias("node"),
                F.size("embedding").alias("size"), "weight",
                F.xxhash64("label", F.size("embedding")).alias("key"), "embedding"))
    # A pair that shares several leaves counts in the one with the smallest number.
    shared = (_leaves(distinct, trees, leaf, max(2 - 2 * cosine, 1e-12) ** 0.5)
              .groupBy("row").agg(F.collect_set("place").alias("leaves")))
    placed = materialize(distinct.join(shared, "row").select("node", "weight", "embedding", "leaves"))
    work = in_block_pairs(placed.select("*", F.explode("leaves").alias("leaf")), "leaf", F.col("node"), leaf)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in per_group(batches, "work"):
            x = _units(group["embedding"])
            near = x @ x.T >= cosine
            np.fill_diagonal(near, False)
            if not near.any():
                continue
            some = np.flatnonzero(near.any(1))
            near = near[np.ix_(some, some)]
            group = group.take(pa.array(some))
            block = group["block"].to_numpy()
            counted = near & ((block[:, None] != block) if block.min() != block.max() else True)
            counted &= ~_met_before(group)
            links = counted @ group["weight"].to_numpy().astype(np.float64)
            first = _first_reached(near)
            nodes = group["node"].combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [nodes, nodes.take(pa.array(first)), pa.array(links.astype(np.int64))],
                ["node", "other", "links"])

    node = distinct.schema["node"].dataType.simpleString()
    found = materialize(work.select("work", "block", "node", "leaf", "leaves", "embedding", "weight")
                        .mapInArrow(compare, f"node {node}, other {node}, links long"))
    united = connected_components(found.select(F.col("node").alias("src"), F.col("other").alias("dst"))
                                  .distinct())
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    result = (distinct.select("node", "weight").join(counts, "node", "left")
              .join(united, "node", "left")
              .select(F.col("node.code").alias("code"),
                      (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"),
                      F.coalesce("component.first", "node.first").alias("component")))
    component = F.when(F.col("component").isNull(), F.col("vec_id")).otherwise(
        F.nullif("component", F.lit(NO_ID)))
    return (rows.select("vec_id", "code").join(result, "code", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"),
                    F.col("vec_id").eqNullSafe(component).alias("kept")))


def _met_before(group: pa.Table) -> np.ndarray:
    """Pairs of rows that share a leaf with a smaller number than this one."""
    leaves = group["leaves"].combine_chunks()
    owner = np.repeat(np.arange(len(leaves)), np.diff(leaves.offsets.to_numpy()))
    values = leaves.flatten().to_numpy()
    earlier = values < group["leaf"][0].as_py()
    numbers, at = np.unique(values[earlier], return_inverse=True)
    holds = np.zeros((len(leaves), len(numbers)), np.float32)
    holds[owner[earlier], at] = 1
    return holds @ holds.T > 0


def _first_reached(near: np.ndarray) -> np.ndarray:
    """For each row of a link matrix the first row that links reach."""
    first = np.full(len(near), -1)
    for root in range(len(near)):
        if first[root] < 0:
            first[root] = root
            queue = [root]
            while queue:
                new = np.flatnonzero(near[queue.pop()] & (first < 0))
                first[new] = root
                queue.extend(new.tolist())
    return first
