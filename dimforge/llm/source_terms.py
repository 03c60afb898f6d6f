"""How the words of a language differ between its sources.

Words are found by chunk factorization. Texts are cut at white space into
chunks, which are counted per document; the letters of a chunk are taken apart
once its counts have come together, and its terms then inherit them. A corpus
has far fewer distinct chunks than words, so little text is searched.

A term counts in a language that has it in at least DOCS documents. Chunks and
terms therefore travel with the numbers of so many documents, not of all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.session import materialize

#: Letters, and every character outside ASCII, in UTF-8 with A-Z lower-cased.
TERM = re.compile(rb"[a-z\x80-\xff]+")
DOCS = 3
#: Shares are whole numbers of this unit.
UNIT = 1_000_000_000
#: Text that is cut into chunks at a time, chunk rows of a task that are put
#: together before they leave it, and matrix cells at a time.
SLICE_BYTES, SLICE_ROWS, SLICE_CELLS = 1 << 21, 1 << 19, 1 << 21

PACKED = "text string, lang int, sources array<int>, counts array<long>, docs array<long>"


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows with so much text together, or one longer text."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, before + SLICE_BYTES, "right")), first + 1)
        yield batch.slice(first, last - first)
        first = last


def _places(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each `begin` on, `size` of them."""
    return np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)


def _lists(keys: np.ndarray, of: np.ndarray, values: np.ndarray) -> pa.Array:
    """For each of the sorted `keys` the list of its `values`; `of` has their keys."""
    return pa.ListArray.from_arrays(pa.array(np.append(np.searchsorted(of, keys), len(of)).astype(np.int32)),
                                    pa.array(values))


def _pack(texts: pa.Array, langs: int, counts: tuple, docs: tuple) -> pa.RecordBatch:
    """One row for each text and language, with its occurrences in each source and
    the numbers of DOCS documents at most.

    `counts` holds the columns key, source and number, `docs` key and document. A
    key is the place in `texts` times `langs` plus the language.
    """
    key, source, n = counts
    order = np.lexsort((source, key))
    key, source, n = key[order], source[order], n[order]
    new = np.flatnonzero((np.diff(key, prepend=-1) != 0) | (np.diff(source, prepend=-1) != 0))
    n = np.add.reduceat(n, new) if len(new) else n
    key, source = key[new], source[new]
    of, document = docs
    order = np.lexsort((document, of))
    of, document = of[order], document[order]
    other = (np.diff(of, prepend=-1) != 0) | (np.diff(document, prepend=-1) != 0)
    of, document = of[other], document[other]
    few = np.arange(len(of)) - np.searchsorted(of, of) < DOCS
    keys = np.unique(key)
    return pa.RecordBatch.from_arrays(
        [texts.take(pa.array(keys // langs)), pa.array((keys % langs).astype(np.int32)),
         _lists(keys, key, source.astype(np.int32)), _lists(keys, key, n), _lists(keys, of[few], document[few])],
        ["text", "lang", "sources", "counts", "docs"])


def _repack(rows: pa.Table, texts: pa.Array, row: np.ndarray, text: np.ndarray, langs: int) -> pa.RecordBatch:
    """Put packed rows together under new texts: `row[i]` counts for `text[i]`."""
    key = text * langs + rows["lang"].to_numpy()[row]
    lists = {c: rows[c].combine_chunks() for c in ("sources", "counts", "docs")}
    found = []
    for name in ("sources", "docs"):
        ends = lists[name].offsets.to_numpy().astype(np.int64)
        size = np.diff(ends)[row]
        found.append((np.repeat(key, size), _places(ends[row], size)))
    (of, at), (of_docs, at_docs) = found
    source, n, document = (lists[c].values.to_numpy() for c in ("sources", "counts", "docs"))
    return _pack(texts, langs, (of, source[at], n[at]), (of_docs, document[at_docs]))


def _merge(rows: pa.Table, langs: int) -> pa.RecordBatch:
    """One row for each text and language."""
    text = rows["text"].combine_chunks().dictionary_encode()
    return _repack(rows, text.dictionary, np.arange(rows.num_rows), text.indices.to_numpy().astype(np.int64), langs)


def _terms(batches: Iterator[pa.RecordBatch], langs: int) -> Iterator[pa.RecordBatch]:
    """Pass the counts of chunks, which come sorted, on to their terms."""
    for batch in batches:
        chunk = batch.column("text").dictionary_encode()
        terms = [TERM.findall(c.encode().lower()) for c in chunk.dictionary.to_pylist()]
        size = np.array([len(t) for t in terms], np.int64)
        term = pa.array([t for some in terms for t in some], pa.binary()).cast(pa.string()).dictionary_encode()
        at = chunk.indices.to_numpy()
        text = term.indices.to_numpy().astype(np.int64)[_places((np.cumsum(size) - size)[at], size[at])]
        yield _repack(pa.Table.from_batches([batch]), term.dictionary,
                      np.repeat(np.arange(len(at)), size[at]), text, langs)


def language_terms(docs: DataFrame) -> DataFrame:
    """The terms that at least DOCS documents of a language hold: `lang, term` and
    `by_source`, the occurrences in each source that has it.

    Takes `lang`, `source` and `text`, NULL being the empty string. Every row is
    a document of its own. The names of languages and sources pass through the
    driver; a comparison of sources has a row for every two of them.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    pairs = docs.select("lang", "source").distinct().collect()
    langs, sources = (pa.array(sorted({r[c] for r in pairs}), pa.string()) for c in ("lang", "source"))
    n_langs = max(len(langs), 1)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, found = TaskContext.get().partitionId() << 33, []
        for batch in batches:
            for rows in _slices(batch):
                words = pc.ascii_split_whitespace(rows.column("text"))
                chunk = words.flatten().dictionary_encode()
                by_document = pa.table({"row": pc.list_parent_indices(words), "chunk": chunk.indices}).group_by(
                    ["row", "chunk"], use_threads=False).aggregate([([], "count_all")])
                row = by_document["row"].to_numpy()
                lang, source = (pc.index_in(rows.column(c), names).to_numpy()[row]
                                for c, names in (("lang", langs), ("source", sources)))
                key = by_document["chunk"].to_numpy().astype(np.int64) * n_langs + lang
                found.append(_pack(chunk.dictionary, n_langs, (key, source, by_document["count_all"].to_numpy()),
                                   (key, row + number)))
                number += rows.num_rows
                if sum(f.num_rows for f in found) > SLICE_ROWS:
                    yield _merge(pa.Table.from_batches(found), n_langs)
                    found = []
                    pa.default_memory_pool().release_unused()
        if found:
            yield _merge(pa.Table.from_batches(found), n_langs)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def named(rows: pa.RecordBatch) -> pa.RecordBatch:
            rows = rows.filter(pc.greater_equal(pc.list_value_length(rows.column("docs")), DOCS))
            at = rows.column("sources")
            by_source = pa.StructArray.from_arrays(
                [sources.take(at.flatten()), rows.column("counts").flatten()], ["source", "n"])
            ends = np.append(0, np.cumsum(pc.list_value_length(at).to_numpy())).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [langs.take(rows.column("lang")), rows.column("text"), pa.ListArray.from_arrays(pa.array(ends), by_source)],
                ["lang", "term", "by_source"])

        open_ = []
        for batch in batches:
            rows = _merge(pa.Table.from_batches([*open_, batch]), n_langs)
            # More rows of the last term may follow.
            last = pc.equal(rows.column("text"), batch.column("text")[-1])
            open_ = [rows.filter(last)]
            yield named(rows.filter(pc.invert(last)))
        yield from map(named, open_)

    return (docs.mapInArrow(chunks, PACKED)
            .repartition("text").sortWithinPartitions("text")
            .mapInArrow(lambda batches: _terms(batches, n_langs), PACKED)
            .repartition("text").sortWithinPartitions("text")
            .mapInArrow(finish, "lang string, term string, by_source array<struct<source: string, n: long>>"))


def _share(n: str | Column, size: str) -> Column:
    """1 + floor(UNIT * (n + 1) / size), exactly."""
    n = F.col(n) if isinstance(n, str) else n
    parts = F.lit(UNIT).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", parts, F.col(size).cast("decimal(20,0)"))


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divergence of every source from every other one, summed over the terms of
    a batch. Each row stands for `n` terms with the same shares; sources that
    lack a term have the share in `absent`."""
    for batch in batches:
        for lang in pc.unique(batch.column("lang")):
            rows = batch.filter(pc.equal(batch.column("lang"), lang))
            absent = np.array(rows.column("absent")[0].as_py(), np.int64)
            size = len(absent)
            total = np.zeros((size, size), np.int64)
            step = max(SLICE_CELLS // size, 1)
            for first in range(0, rows.num_rows, step):
                some = rows.slice(first, step)
                present = some.column("shares")
                share = np.tile(absent, (some.num_rows, 1))
                at = present.flatten()
                share[pc.list_parent_indices(present).to_numpy(), at.field("place").to_numpy()] = \
                    at.field("share").to_numpy()
                n = some.column("n").to_numpy()
                for one in range(size):
                    total[one] += n @ ((share[:, one:one + 1] - share) ** 2 // share)
            one, other = np.indices((size, size), np.int32).reshape(2, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang.as_py()] * size ** 2, pa.string()), pa.array(one), pa.array(other),
                 pa.array(total.ravel())], ["lang", "place", "other_place", "value"])


def source_divergence(docs: DataFrame, top: int = 200) -> DataFrame:
    """Compare the term frequencies of every source with those of the others.

    Takes `lang`, `source` and `text`; other columns are ignored, NULL is the
    empty string, and every row is a document of its own. Frequencies are whole
    billionths p = 1 + floor(10^9 (n + 1) / (N + V)), with n of the source's N
    occurrences for one of the language's V terms; the divergence of p from q is
    floor((p - q)^2 / q). Returns `lang, source, part, item, value, rank`:

    - part `pair`: `item` is another source of the language, `value` the divergence
      from it, summed over all V terms (0 if the language has none);
    - part `term`: `item` is one of the `top` terms that diverge most from the
      whole language, among those that the source uses more than the language.

    Ranks follow the value, then the item. An empty table gives an empty result.
    """
    terms = materialize(language_terms(docs))
    found = terms.select("lang", "term", F.inline("by_source"))
    # Few rows from here on: one for each source of each language.
    words = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    pairs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    sizes = pairs.join(found.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left").join(
        words, "lang", "left").fillna(0, ["n", "terms"])
    by_lang = Window.partitionBy("lang")
    sources = materialize(sizes.select(
        "lang", "source", (F.row_number().over(by_lang.orderBy("source")) - 1).alias("place"),
        (F.col("n") + F.col("terms")).alias("size"), (F.sum("n").over(by_lang) + F.col("terms")).alias("lang_size")))

    whole = F.aggregate("by_source", F.lit(0).cast("long"), lambda total, s: total + s["n"])
    shares = (terms.select("lang", "term", whole.alias("lang_n"), F.inline("by_source"))
              .join(sources, ["lang", "source"])
              .withColumn("share", _share("n", "size")))
    p, q = F.col("share"), F.col("expected")
    over = (shares.withColumn("expected", _share("lang_n", "lang_size")).where(p > q)
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                    F.call_function("div", (p - q) * (p - q), q).alias("value")))

    absent = sources.where("size > 0").groupBy("lang").agg(F.sort_array(F.collect_list(
        F.struct("place", _share(F.lit(0), "size").alias("share")))).getField("share").alias("absent"))
    # Most terms are rare, and many have the same shares everywhere.
    alike = (shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("place", "share"))).alias("shares"))
             .groupBy("lang", "shares").agg(F.count(F.lit(1)).alias("n")))
    sums = (alike.join(absent, "lang").mapInArrow(_pair_sums, "lang string, place int, other_place int, value long")
            .groupBy("lang", "place", "other_place").agg(F.sum("value").alias("value")))
    others = sources.select("lang", F.col("source").alias("item"), F.col("place").alias("other_place"))
    apart = (sources.join(others, "lang").where("place != other_place")
             .join(sums, ["lang", "place", "other_place"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (over.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .unionByName(apart.withColumn("rank", F.row_number().over(order))))
