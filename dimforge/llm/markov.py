"""A hidden Markov language model over words.

Each word comes from a hidden state, and each state prefers certain
successors. Every word of the training texts has a probability of its own in
every state. Tasks keep those of the frequent words at hand. The others share one
symbol while the states are found; then one more pass counts each of them by state.
These counts stay in a table, which is joined to the texts to be scored, so the
vocabulary may grow without bound.

Training is Baum-Welch: tasks compute the expected counts of their texts,
Spark adds them up, and the weights are set anew. A first sweep over the training
texts is cut into folds that double in size, so the states part early. The final
weights come from a pass in which all training texts count alike. A text's
likelihood is exact, by the scaled forward recursion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.words import text_groups, word_hashes
from dimforge.session import materialize

#: Words with a symbol of their own. Two symbols follow: for other words and the end.
FREQUENT = 65_534
STATES = 8
#: Each fold has one in so many training texts; together they have all. The last
#: pass takes all texts again.
FOLDS = [128, 128, 64, 32, 16, 8, 4, 2]
WHOLE = 1
#: Tokens that a task works on at a time.
AT_ONCE = 400_000
SMOOTH = 0.1
#: A word without a symbol counts as seen so many times more, in the usual states.
LEAN = 2.0


@dataclass
class Model:
    start: np.ndarray  # (state)
    moves: np.ndarray  # (state, next state)
    words: np.ndarray  # (symbol, state)


def _steps(texts: list[np.ndarray]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Texts in groups of bounded size, longest first, laid out by position:
    text numbers, symbols (position after position) and texts at each position."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    group: list[int] = []
    tokens = 0
    for i in [*order, None]:
        if group and (i is None or tokens + len(texts[i]) > AT_ONCE):
            size = np.array([len(texts[g]) for g in group])
            position = np.concatenate([np.arange(n) for n in size])
            symbols = np.concatenate([texts[g] for g in group])[np.argsort(position, kind="stable")]
            yield group, symbols, len(group) - np.searchsorted(size[::-1], np.arange(size[0]), "right")
            group, tokens = [], 0
        if i is not None:
            group.append(i)
            tokens += len(texts[i])


def forward(model: Model, symbols: np.ndarray, active: np.ndarray, trace: list | None = None
            ) -> np.ndarray:
    """Natural log-likelihood of each text of a group made by `_steps`."""
    total = np.zeros(active[0])
    a, at = None, 0
    for n in active.tolist():
        seen = model.words[symbols[at:at + n]]
        a = (model.start if a is None else a[:n] @ model.moves) * seen
        scale = a.sum(1, keepdims=True)
        a = a / scale
        total[:n] += np.log(scale[:, 0])
        if trace is not None:
            trace.append((a, scale, seen))
        at += n
    return total


def expected_counts(model: Model, symbols: np.ndarray, active: np.ndarray) -> Model:
    """Expected starts, moves and emissions of a group of texts."""
    trace: list = []
    forward(model, symbols, active, trace)
    moves = np.zeros_like(model.moves)
    held = np.empty((len(symbols), STATES))
    b, at = np.ones((0, STATES)), len(symbols)
    for t in range(len(active) - 1, -1, -1):
        a, n = trace[t][0], active[t]
        if len(b) < n:  # texts that end here
            b = np.concatenate([b, np.ones((n - len(b), STATES))])
        at -= n
        held[at:at + n] = a * b
        if t:
            _, scale, seen = trace[t]
            ahead = seen * b / scale
            moves += trace[t - 1][0][:n].T @ ahead
            b = ahead @ model.moves.T
    words = np.stack([np.bincount(symbols, h, len(model.words)) for h in held.T], 1)
    return Model(held[:active[0]].sum(0), moves * model.moves, words)


def encode(docs: DataFrame, held_out: Column, frequent: np.ndarray, rare: int) -> DataFrame:
    """Texts as 16-bit symbols, with the fingerprints of their other words, whose
    symbol is `rare`; the end is the next one. `row` numbers all rows."""
    order = np.argsort(frequent)
    ordered = np.append(frequent[order], np.uint64(0))

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            coded, others, size = [], [], []
            for _, data, ends in text_groups(batch.column("text")):
                words, at = word_hashes(data, ends)
                place = np.searchsorted(ordered[:-1], words)
                known = ordered[place] == words
                known &= place < len(order)
                code = np.full(len(words), rare, np.uint16)
                code[known] = order[place[known]]
                for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
                    coded.append(np.append(code[a:b], np.uint16(rare + 1)).tobytes())
                    others.append(words[a:b][~known[a:b]].astype(np.int64))
                    size.append(b - a + 1)
            ends = np.concatenate(([0], np.cumsum([len(x) for x in others]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(coded))), batch.column("doc_id"), batch.column("held_out"),
                 batch.column("fold"), pa.array(coded, pa.binary()), pa.array(size, pa.int64()),
                 pa.ListArray.from_arrays(ends, np.concatenate(others) if others else [])],
                ["row", "doc_id", "held_out", "fold", "symbols", "n_tokens", "others"])
            row += len(coded)

    fold = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(max(FOLDS)))
    return docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), fold.alias("fold"),
                       F.col("text").cast("string")).mapInArrow(
        symbols, "row long, doc_id long, held_out boolean, fold long, symbols binary, "
                 "n_tokens long, others array<long>")


def word_counts(texts: DataFrame) -> DataFrame:
    """`word, n`: how often each word occurs in the column `text`, by fingerprint."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_hashes(data, ends)[0] for _, data, ends in text_groups(batch.column("text"))]
            word, n = np.unique(np.concatenate(words) if words else np.zeros(0, np.uint64),
                                return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.astype(np.int64)), pa.array(n)], ["word", "n"])

    return (texts.select(F.col("text").cast("string")).mapInArrow(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _symbols(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint16) for x in column]


def train(encoded: DataFrame, counts: np.ndarray, seed: int = 0) -> Model:
    """Baum-Welch over the training texts. `counts` has each symbol's number of
    occurrences and sets the first guess, which is the same in all states but
    for noise."""
    rng = np.random.default_rng(seed)
    share = (counts + SMOOTH) / (counts + SMOOTH).sum()
    words = share[:, None] * rng.uniform(0.5, 1.5, (len(counts), STATES))
    moves = np.full((STATES, STATES), 0.2 / STATES) + 0.8 * np.eye(STATES)
    model = Model(np.full(STATES, 1 / STATES), moves, words / words.sum(0))
    total, first = None, 0
    for part in [*FOLDS, WHOLE]:
        if part == WHOLE:
            total, first = None, 0
        last = first + max(FOLDS) // part
        now = model

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = Model(np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((len(counts), STATES)))
            for batch in batches:
                for _, symbols, active in _steps(_symbols(batch.column("symbols"))):
                    new = expected_counts(now, symbols, active)
                    sums.start += new.start
                    sums.moves += new.moves
                    sums.words += new.words
            # Rows by symbol; the starts and the moves follow the last symbol.
            table = np.concatenate([sums.words, sums.start[None], sums.moves])
            at = np.flatnonzero(table.any(1))
            table = table.astype(np.float32).astype(float)  # shuffled in fewer bytes
            yield pa.RecordBatch.from_arrays(
                [pa.array(at.astype(np.int32)), *map(pa.array, np.ascontiguousarray(table[at].T))],
                ["at", *[f"s{k}" for k in range(STATES)]])

        columns = [f"s{k}" for k in range(STATES)]
        rows = (encoded.where(~F.col("held_out") & (F.col("fold") >= first) & (F.col("fold") < last))
                .select("symbols").mapInArrow(expect, "at int, " + ", ".join(f"{c} double" for c in columns))
                .groupBy("at").agg(*[F.sum(c).alias(c) for c in columns]).toArrow())
        table = np.zeros((len(counts) + 1 + STATES, STATES))
        if rows.num_rows:
            table[rows["at"].to_numpy()] = np.stack([rows[c].to_numpy() for c in columns], 1)
        total = table if total is None else total * 0.5 + table
        first = last
        # States lean on the common shares for words they have hardly seen.
        words = total[:len(counts)] + share[:, None] * (10 + 0.02 * total[:len(counts)].sum(0))
        start, moves = total[len(counts)] + 1, total[len(counts) + 1:] + 1
        model = Model(start / start.sum(), moves / moves.sum(1, keepdims=True), words / words.sum(0))
    return model


def _numbered(batch: pa.RecordBatch, rare: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Texts in which other words have symbols too, after the end's, in the order
    of the second result, their sorted fingerprints."""
    coded = _symbols(batch.column("symbols"))
    symbols = np.concatenate([np.zeros(0, np.uint16), *coded]).astype(np.int32)
    words, place = np.unique(batch.column("others").flatten().to_numpy(), return_inverse=True)
    symbols[symbols == rare] = rare + 2 + place
    return np.split(symbols, np.cumsum([len(c) for c in coded])[:-1]) if coded else [], words


def _with_words(model: Model, words: np.ndarray) -> Model:
    return Model(model.start, model.moves, np.concatenate([model.words, words]))


def count_by_state(encoded: DataFrame, model: Model) -> DataFrame:
    """`word, s0, s1, ...`: expected occurrences in each state of the words without
    a symbol, over all training texts. They are in 255ths, as whole numbers that add
    up to 255 times the word's occurrences."""
    rare = len(model.words) - 2
    columns = [f"s{k}" for k in range(STATES)]

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, words = _numbered(batch, rare)
            more = _with_words(model, np.repeat(model.words[[rare]], len(words), 0))
            held = np.zeros((len(words), STATES))
            for _, symbols, active in _steps(texts):
                held += expected_counts(more, symbols, active).words[rare + 2:]
            parts = np.rint(held * 255).astype(np.int64)
            missing = np.rint(held.sum(1)).astype(np.int64) * 255 - parts.sum(1)
            parts[np.arange(len(words)), held.argmax(1)] += missing
            yield pa.RecordBatch.from_arrays(
                [pa.array(words), *map(pa.array, np.ascontiguousarray(parts.T))], ["word", *columns])

    return (encoded.where(~F.col("held_out") & (F.size("others") > 0)).select("symbols", "others")
            .mapInArrow(expect, "word long, " + ", ".join(f"{c} long" for c in columns))
            .groupBy("word").agg(*[F.sum(c).alias(c) for c in columns]))


@dataclass
class OtherWords:
    """Probabilities of the words without a symbol, given that it is one of them.

    `table` has `word`, its occurrences `n` and `shares`, how they divide among the
    states: one byte for each, the first state's lowest. A new word counts as SMOOTH
    occurrences, divided as `usual` says."""
    table: DataFrame
    usual: np.ndarray  # (state)
    total: np.ndarray  # (state)

    @staticmethod
    def learn(encoded: DataFrame, model: Model) -> OtherWords:
        found = materialize(count_by_state(encoded, model))
        states = [F.col(f"s{k}") for k in range(STATES)]
        sums = found.agg(*[F.coalesce(F.sum(s), F.lit(0)) for s in states], F.count(F.lit(1))).first()
        usual = np.array(sums[:STATES], float) / 255 + 1
        usual /= usual.sum()
        n = reduce(lambda a, b: a + b, states) / 255
        parts = [F.round((s + 255 * LEAN * float(u)) / (n + LEAN)).cast("long") for s, u in zip(states, usual)]
        table = found.select("word", n.cast("long").alias("n"), reduce(
            lambda a, b: a.bitwiseOR(b), [F.shiftleft(p, 8 * k) for k, p in enumerate(parts)]).alias("shares"))
        byte = [F.shiftright("shares", 8 * k).bitwiseAND(F.lit(255)) for k in range(STATES)]
        whole = reduce(lambda a, b: a + b, byte)
        total = table.agg(*[F.coalesce(F.sum(F.col("n") * b / whole), F.lit(0.0)) for b in byte]).first()
        return OtherWords(table, usual, np.array(total) + SMOOTH * usual * (sums[STATES] + 1))

    def probabilities(self, n: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """(word, state) for words of the table, or new ones, whose `n` is 0."""
        part = shares.astype("<i8").view(np.uint8).reshape(-1, STATES).astype(float)
        part *= (n / np.maximum(part.sum(1), 1))[:, None]
        return (part + SMOOTH * self.usual) / self.total


def score_texts(docs: DataFrame, held_out: Column, frequent: int = FREQUENT) -> DataFrame:
    """Log10 probability of every whole text, learned from those not held out.

    Takes `doc_id` and `text`; other columns are ignored. A text is its words,
    A-Z in lower case, and one end token; a NULL text has just the end. Returns
    per row `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens that occur in
    training), `train_tokens`, `base_score` (by word frequencies alone, with
    0.1 added to each count) and `score` (by this model). Repeated rows get
    equal scores. Without any training text all tokens are unknown. Tasks keep the
    weights of the `frequent` (65,534 at most) commonest words in memory and get
    those of all others by a join.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    training = docs.where(~held_out)
    counts = materialize(word_counts(training))
    texts = training.count()
    size = counts.agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(frequent).toArrow()
    n_top = top["n"].to_numpy()
    tokens, distinct = (size["n"] or 0) + texts, size["words"] + (texts > 0)
    rare = tokens - texts - int(n_top.sum())
    below = tokens + SMOOTH * (distinct + 1)

    encoded = materialize(encode(docs, held_out, top["word"].to_numpy().astype(np.uint64), frequent))
    seen = np.zeros(frequent + 2)
    seen[:len(n_top)] = n_top
    seen[frequent:] = rare, texts
    model = train(encoded, seen)
    others = OtherWords.learn(encoded, model)
    table, others.table = others.table, None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded, words = _numbered(batch, frequent)
            own = batch.column("own").flatten()
            word, times, parts = (own.field(i).to_numpy() for i in range(3))
            place = np.searchsorted(words, word)
            n, shares = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
            n[place], shares[place] = times, parts
            more = _with_words(model, model.words[frequent] * others.probabilities(n, shares))
            count = np.concatenate([seen, n])
            base = np.log10((count + SMOOTH) / below)
            total = np.zeros(len(coded))
            for group, symbols, active in _steps(coded):
                total[group] = forward(more, symbols, active) / np.log(10)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([int((count[c] > 0).sum()) for c in coded], pa.int64()),
                 pa.array(np.full(len(coded), tokens)), pa.array([float(base[c].sum()) for c in coded], pa.float64()),
                 pa.array(total)],
                [*batch.schema.names[:3], "n_known", "train_tokens", "base_score", "score"])

    # Words that training has not seen are in no row of `own`.
    own = (encoded.select("row", F.explode(F.array_distinct("others")).alias("word")).join(table, "word")
           .groupBy("row").agg(F.collect_list(F.struct("word", "n", "shares")).alias("own")))
    return encoded.join(own, "row", "left").select(
        "doc_id", "held_out", "n_tokens", "symbols", "others", "own").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")
