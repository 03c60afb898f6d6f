"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch is its `KEPT`
smallest values. Documents with equal shingle sets are one text from the
start. Inverted lists of the retained values find texts that overlap; the
union of two sketches estimates their similarity and drops most of these;
the rest is decided on the full shingle sets.

Common passages would make huge lists. Two similar texts share most of their
sketches, so each text is entered only under its rarest retained values: as
many as leave fewer than the shared ones out. A passage that many texts have
is then never looked up, unless a text is little else. Lists with the same
members are compared once. Groups of any size are cut into pairs of blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.groups import in_block_pairs, linked_to_first, per_group
from dimforge.llm.words import shingle_sets
from dimforge.operators.graph import connected_components
from dimforge.session import materialize

#: Hash values retained of each document.
KEPT = 64
#: Texts whose estimated similarity is this far below the threshold are still
#: compared in full; at 64 values that is 4.5 standard deviations.
MARGIN = 0.23
#: Members of an inverted list, and shingles of a group of texts, in a block.
LIST_BLOCK, TEXT_BLOCK = 2000, 1_000_000
NO_ID = (1 << 63) - 1


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """`doc_id, text_hash, n_shingles, set_id, sketch` of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, digest, low = [], [], []
            for s in shingle_sets(batch.column("text"), words):
                size.append(len(s))
                digest.append(_digest(s))
                low.append(s[:KEPT].astype(np.int64))
            ends = np.concatenate(([0], np.cumsum([len(x) for x in low]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(size, pa.int64()),
                 pa.array(digest, pa.binary()),
                 pa.ListArray.from_arrays(ends, np.concatenate(low) if low else [])],
                ["doc_id", "text_hash", "n_shingles", "set_id", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                       F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, text_hash long, n_shingles long, set_id binary, sketch array<long>")


def _candidates(sets: DataFrame, least: float) -> DataFrame:
    """Links `src, dst` between texts whose sketches look alike; every text
    that may have a similar one hangs together with it."""
    entries = sets.select("set_id", F.size("sketch").alias("k"), F.explode("sketch").alias("value"))
    lists = (entries.groupBy("value").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("members"))
        .where(F.col("n") > 1))
    # Values that no other text retains come first in the order and need no list.
    reach = (F.col("k") - F.ceil(F.col("k") * F.lit(least)) + 1
             - (F.col("k") - F.size("found"))).cast("int")
    rare = F.slice(F.sort_array("found"), F.lit(1), F.greatest(reach, F.lit(0)))
    entered = (entries.join(lists, "value").groupBy("set_id", "k")
               .agg(F.collect_list(F.struct("n", "value", "members")).alias("found"))
               .select("set_id", F.explode(F.array_distinct(F.transform(
                   rare, lambda x: F.xxhash64(x["n"], x["members"])))).alias("list")))
    work = in_block_pairs(entered.join(sets.select("set_id", "sketch"), "set_id"),
                          "list", F.col("set_id"), LIST_BLOCK)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in per_group(batches, "work"):
            if group.num_rows < 2:
                continue
            column = group["sketch"].combine_chunks()
            at = column.offsets.to_numpy()
            values = column.values.to_numpy()
            low = [values[a:b] for a, b in zip(at[:-1], at[1:])]
            # A sketch with room left is the full set: nothing lies beyond it.
            last = np.array([s[-1] if len(s) == KEPT else np.iinfo(np.int64).max for s in low])

            def alike(i, others, shared):
                upto = np.minimum(last[others], last[i])
                union = np.searchsorted(low[i], upto, side="right") - shared
                union += np.array([np.searchsorted(low[o], u, side="right")
                                   for o, u in zip(others, upto)])
                return shared >= least * union

            yield _edges(group["set_id"], linked_to_first(low, alike))

    return work.select("work", "set_id", "sketch").mapInArrow(compare, "src binary, dst binary")


def _edges(ids: pa.ChunkedArray, first: np.ndarray) -> pa.RecordBatch:
    linked = np.flatnonzero(first != np.arange(len(first)))
    ids = ids.combine_chunks()
    return pa.RecordBatch.from_arrays([ids.take(pa.array(linked)), ids.take(pa.array(first[linked]))],
                                      ["src", "dst"])


def _verified(docs: DataFrame, sets: DataFrame, groups: DataFrame, words: int,
              percent: int) -> DataFrame:
    """Links `src, dst` between texts of a group that hold on full sets."""
    chosen = (groups.join(sets.select(F.col("set_id").alias("node"), "n_shingles", "first"), "node"))
    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), F.col("text").cast("string"))
    found = chosen.join(texts, F.nullif("first.id", F.lit(NO_ID)).eqNullSafe(F.col("_id"))
                        & (F.col("first.text_hash") == F.xxhash64("text")))
    work = in_block_pairs(found.select("component", "node", "n_shingles", "text"), "component",
                          F.col("node"), TEXT_BLOCK, F.col("n_shingles"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in per_group(batches, "work"):
            if group.num_rows < 2:
                continue
            full = list(shingle_sets(group["text"], words))
            size = np.array([len(s) for s in full])

            def similar(i, others, shared):
                return 100 * shared >= percent * (size[i] + size[others] - shared)

            yield _edges(group["node"], linked_to_first(full, similar))

    return work.select("work", "node", "text").mapInArrow(compare, "src binary, dst binary")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of `words`-word shingles have a Jaccard
    similarity of `percent` or more, directly or through others.

    Takes `doc_id` and `text`; further columns are ignored. Returns per
    document `doc_id`, `n_shingles` (size of its set), `component_id` (the
    smallest doc_id of its group), `kept` (doc_id = component_id) and
    `text_hash` (xxhash64 of the text) and `is_first`, which is true for one
    text of each group even where doc_ids repeat. A document with fewer words than a shingle has its whole word
    sequence as one; without words, or with NULL text, it has an empty set
    and is its own group. A NULL doc_id is allowed: it only names a group
    that has no other id. Repeated rows are all returned, with equal results.

    A link at the threshold itself is missed with a probability under one in
    100,000 (when its sketches differ by over 4 standard deviations).
    """
    least = percent / 100 - MARGIN
    marked = materialize(sketches(docs, words))
    sets = materialize(
        marked.where(F.col("n_shingles") > 0).groupBy("set_id")
        .agg(F.min(_named("doc_id")).alias("first"), F.any_value("sketch").alias("sketch"),
             F.any_value("n_shingles").alias("n_shingles")))
    groups = connected_components(_candidates(sets, least))
    links = connected_components(_verified(docs, sets, groups, words, percent))
    named = sets.join(links.withColumnRenamed("node", "set_id"), "set_id", "left")
    names = (named.where(F.col("component").isNotNull()).groupBy("component")
             .agg(F.min("first").alias("_name")))
    named = named.join(names, "component", "left").select("set_id", F.coalesce("_name", "first").alias("name"))
    own = F.col("n_shingles") == 0
    component = F.when(own, F.col("doc_id")).otherwise(F.nullif("name.id", F.lit(NO_ID)))
    return (marked.drop("sketch").join(named, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept"), "text_hash",
                    (own | (F.col("name") == _named("doc_id"))).alias("is_first")))


def _named(doc_id: str) -> Column:
    """Documents in the order in which they may name a group."""
    return F.struct(F.coalesce(doc_id, F.lit(NO_ID)).alias("id"), "text_hash")


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one document of each group of near-duplicates, the one with
    the smallest doc_id. Of fully repeated rows (same doc_id and text) one
    stays. Documents without words are only removed as repeated rows."""
    found = materialize(near_duplicates(docs, words, percent).select("doc_id", "text_hash", "is_first"))
    extra = materialize(found.where(~F.col("is_first")).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct())
    kept = docs.join(extra, F.col("doc_id").eqNullSafe(F.col("_id"))
                     & (F.xxhash64(F.col("text").cast("string")) == F.col("_hash")), "left_anti")
    repeated = found.where("is_first").groupBy("doc_id", "text_hash").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])
