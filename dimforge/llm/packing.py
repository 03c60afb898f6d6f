"""Packing tokenized documents into training sequences of fixed capacity.

A document over the capacity is cut into full pieces and a remainder. Pieces
are packed by length alone, so the plan is made from a histogram with one
count per length, whatever the number of documents:

1. Pieces above a third of the capacity fit at most twice into a sequence.
   They are matched greedily, the longest with the longest that still fits.
2. Shorter pieces go, longest first, where the least room is left over.

The plan says for the r-th piece of each length where it goes. Pieces are
numbered within their length as they are tokenized, and look up their place.

A stream whose order matters is packed stretch by stretch, each by its own
histogram, and its sequences follow the order of the stream.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.session import materialize

#: Words whose ids a worker remembers.
REMEMBERED = 1_000_000
MARK = "\x01"
#: Byte-level vocabularies write the bytes that have no visible Latin-1
#: character as the characters from U+0100 on, in order.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SIGNS = {byte: 0x100 + i for i, byte in enumerate(_HIDDEN)}

_workers: dict[str, "WordTokenizer"] = {}


class WordTokenizer:
    """Ids of texts as little-endian 32-bit bytes, by a tokenizer that never
    joins text across a space or line feed. Each distinct word is tokenized
    once and remembered."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # New words are tokenized together, with a mark between them that has
        # an id of its own; texts that hold the mark are tokenized as they are.
        self.special.append(MARK)
        self.mark_id, = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}

    @classmethod
    def shared(cls, path: str) -> "WordTokenizer":
        """One per Python worker, so that its tasks share the remembered words."""
        if path not in _workers:
            _workers[path] = cls(path)
        return _workers[path]

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        rest = []
        for word in words:
            core = word.rstrip(".,;:!?")
            # A word of Latin letters needs no more than lower case before the
            # merges; ending punctuation is a token sequence of its own.
            if core.isalpha() and max(core) < "\u0130":
                end = word[len(core):]
                if core not in self.known:
                    spelled = core.lower().encode().decode("latin-1").translate(BYTE_SIGNS)
                    self.known[core] = np.array(
                        [t.id for t in self.tokenizer.model.tokenize(spelled)], "<u4").tobytes()
                if end:
                    if end not in self.known:
                        self.known[end] = self._encode(end).tobytes()
                    self.known[word] = self.known[core] + self.known[end]
            else:
                rest.append(word)
        for i in range(0, len(rest), 1000):
            some = rest[i:i + 1000]
            ids = self._encode(f" {MARK} ".join(some))
            ends = np.append(np.flatnonzero(ids == self.mark_id), len(ids)).tolist()
            start = 0
            for word, end in zip(some, ends):
                self.known[word] = ids[start:end].tobytes()
                start = end + 1

    def ids(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self._encode(text).tobytes()
        words = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            pass
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn(list(set(words).difference(self.known)))
        return b"".join(map(self.known.__getitem__, words))


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """The pieces of every document: `doc_id, piece, start, length, ids_crc32`,
    and `part, nth`, which number the pieces of each length within a task.
    Whole numbers in the columns `keep` are passed on.

    A NULL text counts as empty; every document ends with `end_id`.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.shared(tokenizer_path)
        part = TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            row, piece, length, crc, nth = [], [], [], [], []
            for i, text in enumerate(batch.column("text")):
                ids = tokenizer.ids(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    chunk = ids[at:at + 4 * capacity]
                    n = len(chunk) // 4
                    row.append(i)
                    piece.append(k)
                    length.append(n)
                    crc.append(zlib.crc32(chunk))
                    nth.append(seen[n])
                    seen[n] += 1
            start = np.array(piece, np.int64) * capacity
            row = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(row), pa.array(piece, pa.int32()),
                 pa.array(start), pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                 pa.array([part] * len(row), pa.int32()), pa.array(nth, pa.int64()),
                 *[batch.column(c).take(row) for c in keep]],
                ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth", *keep])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       *[F.col(c).cast("long") for c in keep]).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
             + "".join(f", {c} long" for c in keep))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place `counts[length]` pieces of each length into sequences.

    Returns `(length, nth, number, sequence, offset)`: pieces nth to
    nth + number - 1 of that length go to as many neighbouring sequences, from
    `sequence` on, at `offset`. Its size depends on the capacity, not on the
    counts, as equal sequences are filled together.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    used = dict.fromkeys(left, 0)
    plan: list[tuple[int, int, int, int, int]] = []
    rooms: list[int] = []                       # distinct rooms left, ascending
    open_: dict[int, list[tuple[int, int]]] = {}  # room: runs of (sequence, number)
    n_sequences = 0

    def place(length: int, number: int, sequence: int, room: int) -> None:
        plan.append((length, used[length], number, sequence, capacity - room))
        used[length] += number
        left[length] -= number
        if room > length:
            if room - length not in open_:
                insort(rooms, room - length)
                open_[room - length] = []
            open_[room - length].append((sequence, number))

    def start(length: int, number: int) -> None:
        nonlocal n_sequences
        place(length, number, n_sequences, capacity)
        n_sequences += number

    def fill(length: int, room: int) -> None:
        sequence, number = open_[room].pop()
        taken = min(number, left[length])
        if taken < number:
            open_[room].append((sequence + taken, number - taken))
        if not open_[room]:
            del open_[room]
            rooms.remove(room)
        place(length, taken, sequence, room)

    large = sorted(n for n in left if 3 * n > capacity)
    for length in reversed(large):
        while left[length]:
            mate = next((m for m in reversed(large) if m <= min(length, capacity - length)
                         and left[m] > (m == length)), None)
            if mate is None:
                start(length, left[length])
                break
            number = left[length] // 2 if mate == length else min(left[length], left[mate])
            first = n_sequences
            start(length, number)
            room = capacity - length
            open_[room].pop()
            if not open_[room]:
                del open_[room]
                rooms.remove(room)
            place(mate, number, first, room)
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            i = bisect_left(rooms, length)
            if i == len(rooms):
                each = capacity // length
                start(length, -(-left[length] // each))
            else:
                fill(length, rooms[i])
    return plan


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Pack every document into sequences of at most `capacity` tokens.

    Takes `doc_id` and `text` (other columns are ignored). Returns per piece
    `doc_id`, `piece` (from 0), `start` (ids of the document before it),
    `length`, `ids_crc32` (of its little-endian 32-bit ids), `sequence_id` and
    `offset` (its place there; sequences are filled without gaps from 0).
    Repeated rows and rows without doc_id are packed like any other; an
    empty text is one end token; an empty table gives an empty result.
    """
    pieces = materialize(token_pieces(docs, tokenizer_path, capacity))
    numbered = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = numbered.select("length", "part", F.coalesce(F.sum("n").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in
              pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 5)
    # The plan is sorted by (length, nth), so one number orders its rows.
    most = max(counts.values(), default=0) + 1
    keys = plan[:, 0] * most + plan[:, 1]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nth = batch.column("nth").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() * most + nth, "right") - 1
            sequence = plan[at, 3] + nth - plan[at, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(plan[at, 4])],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    return (pieces.join(before, ["length", "part"])
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("nth") + F.col("before")).alias("nth"))
            .mapInArrow(look_up, "doc_id long, piece int, start long, length long, "
                                 "ids_crc32 long, sequence_id long, offset long"))


def pack_stream(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, stretch: int = 256) -> DataFrame:
    """Pack a mixed stream so that its sequences, read by `sequence_id`, keep the mix.

    Takes `doc_id`, `text`, `mix_slot` and `mix_offset` and returns the columns
    of `pack_documents`. Documents share sequences only with others of the same
    `stretch` slots. Within a stretch, sequences are in the order of their first
    pieces in the stream.
    """
    pieces = token_pieces(docs, tokenizer_path, capacity, keep=("mix_slot", "mix_offset"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("mix_slot", "mix_offset", "piece")])
        length = table["length"].to_numpy()
        size, number = np.unique(length, return_counts=True)
        plan = sorted(plan_sequences(dict(zip(size.tolist(), number.tolist())), capacity))
        # The plan is sorted by length and covers every piece once. Equal lengths
        # are shuffled, so that the pieces that lead sequences are spread evenly.
        by_length = np.lexsort((np.random.default_rng(0).permutation(len(length)), length))
        sequence, offset = np.empty_like(length), np.empty_like(length)
        sequence[by_length] = np.concatenate([np.arange(first, first + n) for _, _, n, first, _ in plan])
        offset[by_length] = np.repeat([at for *_, at in plan], [n for _, _, n, _, _ in plan])
        leading = sequence[offset == 0]
        order = np.empty_like(leading)
        order[leading] = np.arange(len(leading))
        return (table.select([*columns, "stretch"]).append_column("sequence", pa.array(order[sequence]))
                .append_column("offset", pa.array(offset)))

    packed = materialize(
        pieces.select(*columns, "mix_slot", "mix_offset", F.floor(F.col("mix_slot") / stretch).alias("stretch"))
        .groupBy("stretch").applyInArrow(
            pack, "doc_id long, piece int, start long, length long, ids_crc32 long, stretch long, "
                  "sequence long, offset long"))
    # Totals of many stretches first, so that no task sums over all of them.
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    sizes = (packed.where("offset = 0").groupBy("stretch").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("run", F.floor(F.col("stretch") / 4096)))
    runs = sizes.groupBy("run").agg(F.sum("n").alias("total"))
    runs = runs.select("run", F.sum("total").over(earlier.orderBy("run")).alias("before_run"))
    starts = sizes.join(runs, "run").select("stretch", (
        F.coalesce("before_run", F.lit(0))
        + F.coalesce(F.sum("n").over(earlier.partitionBy("run").orderBy("stretch")), F.lit(0))).alias("before"))
    return packed.join(starts, "stretch").select(
        *columns, (F.col("before") + F.col("sequence")).alias("sequence_id"), "offset")
