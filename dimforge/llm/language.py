"""Language identification by a small bidirectional recurrent network.

Gated recurrent units read the UTF-8 bytes of a text in both directions and
label every position with a language; a document's probabilities are the mean
over its positions. The network is trained here, in numpy, by backpropagation
through time on a bounded sample of labelled snippets; it then labels every
byte of every text in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.words import text_groups

#: Bytes that the network reads at a time, and its hidden units per direction.
SPAN, UNITS = 128, 8
UNKNOWN = "und"


@dataclass
class Network:
    """Weights of the forward (0) and backward (1) reader and of the labels."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    def probabilities(self, spans: np.ndarray) -> np.ndarray:
        """(position, span, language) for spans given as (position, span) bytes."""
        w = self.weights
        hidden = (_read(w["in0"], w["hid0"], spans), _read(w["in1"], w["hid1"], spans[::-1])[::-1])
        return _softmax(hidden[0] @ w["out0"] + hidden[1] @ w["out1"] + w["bias"])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _read(inputs: np.ndarray, recurrent: np.ndarray, spans: np.ndarray,
          trace: list | None = None) -> np.ndarray:
    """Hidden states of one reader after each position, starting from zero."""
    n = recurrent.shape[0]
    h = np.zeros((spans.shape[1], n), inputs.dtype)
    out = np.empty((*spans.shape, n), inputs.dtype)
    for t, byte in enumerate(spans):
        x = inputs[byte]
        a = h @ recurrent
        gates = 0.5 * np.tanh(0.5 * (x[:, :2 * n] + a[:, :2 * n])) + 0.5
        keep, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(x[:, 2 * n:] + reset * a[:, 2 * n:])
        if trace is not None:
            trace.append((h, a[:, 2 * n:], keep, reset, new))
        h = new + keep * (h - new)
        out[t] = h
    return out


def _backward(inputs: np.ndarray, recurrent: np.ndarray, spans: np.ndarray, trace: list,
              above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of a reader's weights, given those of its hidden states."""
    n = recurrent.shape[0]
    d_rec = np.zeros_like(recurrent)
    into = np.empty((*spans.shape, 3 * n), inputs.dtype)
    dh = np.zeros_like(above[0])
    for t in range(len(spans) - 1, -1, -1):
        h, a, keep, reset, new = trace[t]
        dh = dh + above[t]
        d_new = dh * (1 - keep) * (1 - new * new)
        d_keep = dh * (h - new) * keep * (1 - keep)
        d_reset = d_new * a * reset * (1 - reset)
        through = np.concatenate([d_keep, d_reset, d_new * reset], 1)
        into[t] = np.concatenate([d_keep, d_reset, d_new], 1)
        d_rec += h.T @ through
        dh = dh * keep + through @ recurrent.T
    flat = spans.ravel()
    d_in = [np.bincount(flat, x, len(inputs)) for x in into.reshape(-1, 3 * n).T]
    return np.stack(d_in, 1).astype(inputs.dtype), d_rec


def loss_and_gradients(w: dict[str, np.ndarray], spans: np.ndarray, target: np.ndarray
                       ) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy over all positions, and its gradients."""
    traces: tuple[list, list] = ([], [])
    reverse = spans[::-1]
    h0 = _read(w["in0"], w["hid0"], spans, traces[0])
    h1 = _read(w["in1"], w["hid1"], reverse, traces[1])[::-1]
    p = _softmax(h0 @ w["out0"] + h1 @ w["out1"] + w["bias"])
    at = (slice(None), np.arange(len(target)), target)
    loss = -np.log(p[at] + 1e-12).mean()
    d = p / (p.shape[0] * p.shape[1])
    d[at] -= 1 / (p.shape[0] * p.shape[1])
    g = {"out0": np.einsum("tbh,tbc->hc", h0, d), "out1": np.einsum("tbh,tbc->hc", h1, d),
         "bias": d.sum((0, 1))}
    g["in0"], g["hid0"] = _backward(w["in0"], w["hid0"], spans, traces[0], d @ w["out0"].T)
    g["in1"], g["hid1"] = _backward(w["in1"], w["hid1"], reverse, traces[1],
                                    (d @ w["out1"].T)[::-1])
    return float(loss), g


def initial_weights(n_languages: int, rng: np.random.Generator, dtype=np.float32
                    ) -> dict[str, np.ndarray]:
    shapes = {"in0": (256, 3 * UNITS), "in1": (256, 3 * UNITS), "hid0": (UNITS, 3 * UNITS),
              "hid1": (UNITS, 3 * UNITS), "out0": (UNITS, n_languages),
              "out1": (UNITS, n_languages)}
    w = {k: rng.normal(0, 0.3, s).astype(dtype) for k, s in shapes.items()}
    return w | {"bias": np.zeros(n_languages, dtype)}


def train(texts: list[str], langs: list[str], steps: int = 250, batch: int = 128,
          seed: int = 0) -> Network:
    """Fit a network to snippets with known languages (Adam, equal shares of
    every language in a batch)."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(langs))
    w = initial_weights(len(languages), rng)
    pools = [[np.frombuffer(t.encode(), np.uint8) for t, x in zip(texts, langs) if x == lang]
             for lang in languages]
    m = {k: np.zeros_like(v) for k, v in w.items()}
    v = {k: np.zeros_like(x) for k, x in w.items()}
    for step in range(1, steps + 1 if len(languages) > 1 else 1):
        target = rng.integers(len(languages), size=batch)
        spans = np.full((SPAN // 2, batch), 32, np.uint8)
        for i, lang in enumerate(target):
            text = pools[lang][rng.integers(len(pools[lang]))]
            start = rng.integers(max(len(text) - len(spans), 0) + 1)
            part = text[start:start + len(spans)]
            spans[:len(part), i] = part
        _, g = loss_and_gradients(w, spans, target)
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for k in w:
            m[k] = 0.9 * m[k] + 0.1 * g[k]
            v[k] = 0.98 * v[k] + 0.02 * g[k] ** 2
            w[k] -= rate * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.98 ** step)) + 1e-8)
    return Network(languages, w)


def learn_languages(docs: DataFrame, learn: Column, per_language: int = 1000,
                    snippet: int = 400) -> Network | None:
    """Train on `text` and `lang` of the documents for which `learn` is true.

    The sample is bounded: at most `per_language` documents of each language,
    chosen by a hash, each with `snippet` characters from a hashed place.
    Returns None when no document has both a text with letters and a language.
    """
    size = F.greatest(F.length("text") - snippet, F.lit(1))
    order = F.xxhash64("doc_id", F.length("text"))
    labelled = (docs.where(learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
                .select("lang", order.alias("_order"),
                        F.substr("text", (F.pmod(order, size) + 1).cast("int"), F.lit(snippet))
                        .alias("text")))
    # Groups of tasks choose first, so that the last choice is among a bounded
    # number of rows, however many documents a language has.
    chosen = labelled.withColumn("_group", F.spark_partition_id() % 256)
    for among in (("lang", "_group"), ("lang",)):
        place = F.row_number().over(Window.partitionBy(*among).orderBy("_order", "text"))
        chosen = chosen.withColumn("_n", place).where(F.col("_n") <= per_language)
    chosen = chosen.orderBy("lang", "_order", "text").collect()
    if not chosen:
        return None
    return train([r.text for r in chosen], [r.lang for r in chosen])


def _spans(begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the spans that cover a text, and how many bytes of each an
    earlier span has labelled (the last span reaches back to be full)."""
    starts = np.arange(begin, end, SPAN)
    shifted = np.maximum(np.minimum(starts, end - SPAN), begin)
    return shifted, starts - shifted


def identify_languages(docs: DataFrame, network: Network | None) -> DataFrame:
    """`docs` with `lang_pred` and `score`, the mean probability (0 to 1) of
    that language over the bytes of the whole text.

    A NULL text, or one without a letter, gets `und` with score 0; so does
    every text when there is no network. Equal probabilities go to the
    language that sorts first. Only `text` is read for the prediction, and
    columns named like the results are replaced.
    """
    keep = [c for c in docs.columns if c not in ("lang_pred", "score")]
    # The columns travel in a struct, so their names cannot clash with ours.
    rows = docs.select(F.struct(*keep).alias("row"), F.col("text").cast("string").alias("text"),
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros((batch.num_rows, len(network.languages)))
            for first, data, ends in text_groups(batch.column("text")):
                if not len(data):
                    continue
                parts = [_spans(a, b) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                owner = np.repeat(np.arange(len(parts)), [len(s) for s, _ in parts])
                starts = np.concatenate([s for s, _ in parts])
                seen = np.concatenate([o for _, o in parts])
                at = starts + np.arange(SPAN)[:, None]
                inside = at < ends[1:][owner]
                spans = np.where(inside, data[np.minimum(at, len(data) - 1)], 32)
                for i in range(0, len(starts), 1024):
                    part = slice(i, i + 1024)
                    p = network.probabilities(spans[:, part])
                    new = inside[:, part] & (np.arange(SPAN)[:, None] >= seen[part])
                    np.add.at(total, first + owner[part], np.einsum("tbc,tb->bc", p, new))
            best = total.argmax(1)
            score = total.max(1) / np.maximum(total.sum(1), 1e-9)
            letters = batch.column("letters").to_numpy(zero_copy_only=False)
            names = [network.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(names, pa.string()),
                 pa.array(np.where(letters, np.minimum(score, 1.0), 0.0))],
                ["row", "lang_pred", "score"])

    if network is None:
        found = rows.select("row", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    else:
        found = rows.mapInArrow(label, f"row {rows.schema['row'].dataType.simpleString()}, "
                                       "lang_pred string, score double")
    return found.select("row.*", "lang_pred", "score")
