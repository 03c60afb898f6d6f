"""Token ids of a corpus in compact files, by canonical Huffman codes.

A stored corpus is a folder with two Parquet tables:

- `codes`: the length of the code of every id. Lengths alone fix canonical
  codes, and none is longer than `LONGEST` bits, so one table lookup decodes an id.
- `blocks`: the documents in ascending order of doc_id. A block holds whole
  documents and is decoded by itself: `file` and `first` say where it begins,
  `bits` holds the codes one after the other, and `marks` the bits of every
  `LANE` ids. They give the place of every 64th id, from where ids are decoded
  side by side.

Spark's own writer commits the files, so a lost executor leaves no half of one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.functions.columns import UNICODE_WHITESPACE
from dimforge.llm.packing import BYTE_SIGNS
from dimforge.session import materialize

LONGEST = 18
LANE = 64
#: Ids of a block, which ends with a document, and of a file.
BLOCK_IDS, FILE_IDS = 1 << 18, 1 << 26
#: Words whose ids a worker remembers.
REMEMBERED = 1_000_000
#: White space up to the last character before a word, or to the end. Byte-level
#: tokenizers take it as one piece, and never join text across a space or line
#: feed that precedes a word.
RUN = re.compile(f"([{UNICODE_WHITESPACE}]+(?![^{UNICODE_WHITESPACE}]))")
#: A Latin word with the space before it, and ASCII punctuation after it. Each of
#: the three groups is tokenized by itself.
WORD = re.compile(r"(\n?)( ?[A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\u02AF]+)([!-/:-@\[-`{-~]*)")
#: How the model spells each byte.
SIGNS = [chr(BYTE_SIGNS.get(byte, byte)) for byte in range(256)]
BLOCKS = ("file int, first long, doc_ids array<long>, lengths array<long>, marks binary, bits binary")

_workers: dict[str, "ByteTokenizer"] = {}


class ByteTokenizer:
    """Ids of texts as bytes, by a byte-level tokenizer. Each distinct word is
    tokenized once and remembered."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.type = id_type(self.tokenizer.get_vocab_size())
        self.known: dict[str, bytes] = {}

    @classmethod
    def shared(cls, path: str) -> "ByteTokenizer":
        """One per Python worker, so that its tasks share the remembered words."""
        if path not in _workers:
            _workers[path] = cls(path)
        return _workers[path]

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.type).tobytes()

    def _word(self, key: str) -> bytes:
        """Ids of a remembered word. Its key lacks the space before it, or has one
        if the word has none."""
        text = key[1:] if key[:1] == " " else key if key[:1] == "\n" else " " + key
        simple = WORD.fullmatch(text)
        if not simple:
            return self._encode(text)
        return b"".join([self._part(part) for part in simple.groups() if part])

    def _part(self, part: str) -> bytes:
        key = part[1:] if part[0] == " " else " " + part
        if key not in self.known:
            spelled = "".join([SIGNS[byte] for byte in part.encode()])
            self.known[key] = np.array([t.id for t in self.tokenizer.model.tokenize(spelled)], self.type).tobytes()
        return self.known[key]

    def ids(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self._encode(text)
        keys: list[str] = []
        for i, some in enumerate(RUN.split(text)):
            first = len(keys)
            keys += [some] if i % 2 else some.replace("\n", " \n").split(" ")
            keys[first] = " " + keys[first]
        try:
            return b"".join(map(self.known.__getitem__, keys))
        except KeyError:
            pass
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for key in set(keys).difference(self.known):
            self.known[key] = self._word(key)
        return b"".join(map(self.known.__getitem__, keys))


def id_type(size: int) -> str:
    """The narrowest little-endian type for ids below `size`."""
    return "<u2" if size <= 1 << 16 else "<u4"


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """`doc_id`, `part` and `nth` (the place of the row in its task) and `ids`."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer.shared(tokenizer_path)
        end = np.array([end_id], tokenizer.type).tobytes()
        part, seen = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [tokenizer.ids(text.as_py() or "") + end for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([part] * len(ids), pa.int32()),
                 pa.array(np.arange(seen, seen + len(ids))), pa.array(ids, pa.binary())],
                ["doc_id", "part", "nth", "ids"])
            seen += len(ids)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, part int, nth long, ids binary")


def _values(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a binary column, and where each row's begin (and the last ends)."""
    column = column.cast(pa.large_binary())
    _, where, data = column.buffers()
    ends = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return data.view(kind), (ends - ends[0]) // np.dtype(kind).itemsize


def count_ids(documents: DataFrame, size: int) -> np.ndarray:
    """How often each id below `size` occurs in the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(_values(batch.column("ids"), id_type(size))[0], minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["id", "n"])

    counts = np.zeros(size, np.int64)
    for row in documents.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits of the best prefix code with no code over `longest` bits (0 for ids
    that don't occur), by package-merge."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = merged = counts[used]
    levels = [np.ones(len(used), bool)]
    for _ in range(longest - 1):
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([leaves, packages])
        order = np.argsort(merged, kind="stable")
        merged = merged[order]
        levels.append(order < len(leaves))
    taken = 2 * len(used) - 2
    for is_leaf in reversed(levels):
        n = int(is_leaf[:taken].sum())
        lengths[used[:n]] += 1
        taken = 2 * (taken - n)
    return lengths


def _canonical(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The ids in the order of their codes, the first table place of each, and
    the bits that index the table. A code of n bits fills 2^(bits - n) places."""
    ids = np.flatnonzero(lengths)
    ids = ids[np.lexsort((ids, lengths[ids]))]
    bits = int(lengths.max(initial=1))
    return ids, np.cumsum(np.append(0, 1 << (bits - lengths[ids]))), bits


def encode_ids(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, bytes]:
    """The codes of `ids` one after the other, and the bits of every LANE ids."""
    size = lengths[ids]
    ends = np.cumsum(size)
    begin = ends - size
    # Every code lies in a window of 64 bits that begins with a 32-bit word.
    window = codes[ids].astype(np.uint64) << (64 - (begin & 31) - size).astype(np.uint64)
    word, total = begin >> 5, int(ends[-1] >> 5) + 2 if len(ids) else 0
    # Codes don't overlap, so sums are exact (below 2^32) and set single bits.
    bits = np.bincount(word, window >> np.uint64(32), total) + np.bincount(
        word + 1, window & np.uint64(0xFFFFFFFF), total)
    marks = np.add.reduceat(size, np.arange(0, len(ids), LANE)) if len(ids) else size
    return marks.astype("<u2").tobytes(), bits.astype(">u4").tobytes()


def decode_ids(marks: bytes, bits: bytes, n: int, ids: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """The `n` ids of a block. `ids` and `sizes` say for every `width` bits which
    id they begin with and how long its code is."""
    lanes = np.frombuffer(marks, "<u2").astype(np.int64)
    at = np.cumsum(lanes) - lanes
    data = np.frombuffer(bits + bytes(LANE * 4), np.uint8).astype(np.uint32)
    words = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    found = np.empty((LANE, len(lanes)), np.uint32)
    for i in range(LANE):
        # The last lane may be shorter; what it reads beyond its end is cut off.
        place = words[np.minimum(at >> 3, len(words) - 1)] << (at & 7).astype(np.uint32) >> np.uint32(32 - width)
        found[i] = ids[place]
        at += sizes[place]
    return found.T.reshape(-1)[:n]


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, end_id: int) -> None:
    """Tokenize `text` and store the ids of all documents under `path`, which
    must not exist.

    Takes `doc_id` and `text`; other columns are ignored. Every document ends
    with `end_id`; a NULL or empty text has that id alone. Repeated rows are kept,
    and rows without doc_id come first.
    """
    spark = docs.sparkSession
    from tokenizers import Tokenizer
    size = max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id + 1)
    kind = id_type(size)
    documents = materialize(tokenized(docs, tokenizer_path, end_id))
    counts = count_ids(documents, size)
    lengths = code_lengths(counts, max(LONGEST, size.bit_length()))
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)],
                          "id long, bits int").coalesce(1).write.parquet(f"{path}/codes")
    ordered, places, width = _canonical(lengths)
    codes = np.zeros(size, np.int64)
    codes[ordered] = places[:-1] >> (width - lengths[ordered])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, ends = _values(batch.column("ids"), kind)
            a = 0
            while a < batch.num_rows:
                b = min(int(np.searchsorted(ends, ends[a] + BLOCK_IDS)), batch.num_rows)
                marks, bits = encode_ids(ids[ends[a]:ends[b]], lengths, codes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file], pa.int32()), pa.array([first]),
                     pa.array([batch.column("doc_id").slice(a, b - a).to_pylist()], pa.list_(pa.int64())),
                     pa.array([np.diff(ends[a:b + 1])]), pa.array([marks]), pa.array([bits])],
                    ["file", "first", "doc_ids", "lengths", "marks", "bits"])
                first += int(ends[b] - ends[a])
                a = b

    files = max(int(counts.sum()) // FILE_IDS + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = ["doc_id", "part", "nth"]
    (documents.repartitionByRange(files, *order).sortWithinPartitions(*order)
     .mapInArrow(blocks, BLOCKS).write.parquet(f"{path}/blocks"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents stored under `path`: `doc_id`, `start` (the ids of all
    documents before it) and `ids` (little-endian, 32 bits each)."""
    code = spark.read.schema("id long, bits int").parquet(f"{path}/codes").toPandas()
    lengths = np.zeros(int(code["id"].max()) + 1 if len(code) else 1, np.int64)
    lengths[code["id"]] = code["bits"]
    ordered, places, width = _canonical(lengths)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = np.zeros(1 << width, np.uint32)
        ids[:places[-1]] = np.repeat(ordered, np.diff(places))
        sizes = lengths[ids]
        for batch in batches:
            for row in range(batch.num_rows):
                first, doc_ids, n, marks, bits = (batch.column(c)[row] for c in (
                    "first", "doc_ids", "lengths", "marks", "bits"))
                ends = np.append(0, np.cumsum(n.values.to_numpy()))
                found = decode_ids(marks.as_py(), bits.as_py(), int(ends[-1]), ids, sizes, width)
                data = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [
                    None, pa.py_buffer(ends * 4), pa.py_buffer(np.ascontiguousarray(found, "<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(ends[:-1] + first.as_py()), data.cast(pa.binary())],
                    ["doc_id", "start", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row for each file, which holds tens of millions of ids.
    files = blocks.groupBy("file").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = files.select("file", F.coalesce(F.sum("n").over(
        Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return (blocks.join(before, "file")
            .select((F.col("first") + F.col("before")).alias("first"), "doc_ids", "lengths", "marks", "bits")
            .mapInArrow(decode, "doc_id long, start long, ids binary"))
