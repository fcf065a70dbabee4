"""Language identification with a small convolutional network over bytes.

A window of bytes is embedded, filters of several widths slide over it, the largest
answer of each filter is kept, and a softmax layer turns these into language
probabilities.  The network is trained in numpy on a bounded sample of labelled
texts.  A text is cut into windows that cover it whole, and its score is the mean
over all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.corpus import documents, hashed_sample, map_texts

WINDOW, EMBEDDED, FILTERS, WIDTHS = 128, 8, 12, (2, 3, 4)
#: Labelled texts used for training at most, and passes over their windows.
SAMPLE_ROWS, EPOCHS = 1_500, 2
#: Windows scored at a time, so that their arrays stay in the processor's cache.
BATCH = 64
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """Weights of the network; ``labels`` names the columns of its output."""

    labels: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def new(cls, labels: list[str], seed: int = 7) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        def normal(*shape: int) -> np.ndarray:
            return (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

        return cls(labels, rng.normal(size=(256, EMBEDDED)).astype(np.float32) * np.float32(0.5),
                   [normal(width * EMBEDDED, FILTERS) for width in WIDTHS],
                   [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
                   normal(FILTERS * len(WIDTHS), len(labels)), np.zeros(len(labels), np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, *self.biases, self.output, self.output_bias]

    def features(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest answer of every filter for each row of bytes, and where it was."""
        embedded = self.embedding[windows]
        best, places = [], []
        for width, weights, bias in zip(WIDTHS, self.filters, self.biases, strict=True):
            spans = WINDOW - width + 1
            patches = np.concatenate([embedded[:, i:i + spans] for i in range(width)], axis=2)
            answers = (patches.reshape(-1, width * EMBEDDED) @ weights).reshape(len(windows), spans, FILTERS)
            places.append(answers.argmax(axis=1))
            best.append(np.take_along_axis(answers, places[-1][:, None], axis=1)[:, 0] + bias)
        return np.maximum(np.concatenate(best, axis=1), 0), places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """One row of language probabilities for each row of ``WINDOW`` bytes."""
        parts = []
        for start in range(0, len(windows), BATCH):
            scores = self.features(windows[start:start + BATCH])[0] @ self.output + self.output_bias
            grown = np.exp(scores - scores.max(axis=1, keepdims=True))
            parts.append(grown / grown.sum(axis=1, keepdims=True))
        return np.concatenate(parts)

    def gradients(self, windows: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy, in the order of :meth:`parameters`."""
        features, places = self.features(windows)
        scores = features @ self.output + self.output_bias
        error = np.exp(scores - scores.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(truth)), truth] -= 1
        error /= len(truth)
        back = (error @ self.output.T) * (features > 0)
        embedding, filters, biases = np.zeros_like(self.embedding), [], []
        rows = np.arange(len(windows))[:, None]
        for i, (width, weights) in enumerate(zip(WIDTHS, self.filters, strict=True)):
            own = back[:, i * FILTERS:(i + 1) * FILTERS]
            chosen = windows[rows[:, :, None], places[i][:, :, None] + np.arange(width)]  # row, filter, byte
            patches = self.embedding[chosen].reshape(len(windows), FILTERS, -1)
            filters.append(np.einsum("nfk,nf->kf", patches, own))
            biases.append(own.sum(axis=0))
            np.add.at(embedding, chosen, (own[:, :, None] * weights.T).reshape(len(windows), FILTERS, width, EMBEDDED))
        return [embedding, *filters, *biases, features.T @ error, error.sum(axis=0)]


def train(texts: list[bytes], labels: list[str], epochs: int = EPOCHS, seed: int = 7) -> ByteNetwork:
    """Fit a network to all windows of texts and their languages with Adam; equal input gives an equal network."""
    network = ByteNetwork.new(sorted(set(labels)) or [UNKNOWN], seed)
    if not texts:
        return network
    windows, firsts = cut(texts)
    counts = np.diff(np.append(firsts, len(windows)))
    truth = np.repeat([network.labels.index(label) for label in labels], counts)
    rng, step = np.random.default_rng(seed), 0
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in network.parameters()]
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), BATCH):
            part, step = order[start:start + BATCH], step + 1
            for value, slope, (mean, square) in zip(network.parameters(), network.gradients(windows[part], truth[part]),
                                                    state, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= 0.005 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return network


def cut(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as windows, the last of each padded with zero bytes, and each text's first window."""
    counts = [max(1, -(-len(t) // WINDOW)) for t in texts]
    padded = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts, strict=True))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), np.concatenate(([0], np.cumsum(counts[:-1]))).astype(int)


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
        sample_rows: int = SAMPLE_ROWS) -> ByteNetwork:
    """Train on every window of at most ``sample_rows`` labelled texts, chosen by a hash of key and text.

    Rows without a language, or without a text, teach nothing; without any row to learn
    from, every text is ``und``.
    """
    rows = docs.filter(F.col(lang).isNotNull() & (F.char_length(text) > 0)).select(
        F.xxhash64(key, text).alias("order"), F.col(lang).alias("label"), F.col(text).alias("body"))
    chosen = hashed_sample(rows, "order", sample_rows).collect()
    return train([row["body"].encode() for row in chosen], [row["label"] for row in chosen])


def identify(docs: DataFrame, network: ByteNetwork, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, lang_pred, score`` for every row; texts that are null or have no letter are ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(texts: pa.Array) -> dict[str, object]:
        model, values = shared.value, texts.to_pylist()
        known = [i for i, t in enumerate(values) if t and any(map(str.isalpha, t))]
        labels, scores = [UNKNOWN] * len(values), [0.0] * len(values)
        for at in range(0, len(known), BATCH):
            group = known[at:at + BATCH]
            windows, firsts = cut([values[i].encode() for i in group])
            sums = np.add.reduceat(model.probabilities(windows), firsts, axis=0)
            means = sums / sums.sum(axis=1, keepdims=True)
            for i, row in zip(group, means, strict=True):
                labels[i], scores[i] = model.labels[int(row.argmax())], min(1.0, float(row.max()))
        return {"lang_pred": pa.array(labels, pa.string()), "score": pa.array(scores, pa.float64())}

    return map_texts(docs, key, text, "lang_pred string, score double", run)


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether a row belongs to the part that training never sees, by the CRC-32 of its id."""
    return F.crc32(key.cast("string")) % parts == part


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every stored document, learned from three quarters of the labelled ones."""
    docs = documents(spark, folder, "doc_id", "text", "lang")
    network = fit(docs.filter(~held_out(F.col("doc_id"), 4, 2)))
    return identify(docs, network).select(
        "doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score")
