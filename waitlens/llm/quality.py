"""A text quality classifier: random-indexing token vectors, pooled per document, and a small network.

Tokens are runs of word characters or of punctuation. Each has a fixed random index vector; its
token vector is the sum of the index vectors that stood near it in the training texts. A document
is the mean of its tokens' vectors, and a two-layer network with a calibrated temperature turns it
into a probability. The model is fitted on a bounded sample of labelled rows and then scores every
document where it lies.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitlens.llm import hashing
from waitlens.llm.frames import as_bytes, with_arrow_column

#: Labelled rows that the model is fitted on at most.
TRAINING_ROWS = 4000
#: Documents below this score count as bad text.
GOOD_SCORE = 0.3
VECTOR_SIZE, HIDDEN, VOCABULARY_BITS, NEAR = 32, 32, 16, 2
STEPS, BATCH, RATE, DECAY = 1500, 256, 0.01, 1e-4

#: Byte classes: 0 space, 1 letters, digits and bytes of characters beyond ASCII, 2 punctuation.
CLASSES = np.array([0 if b in b" \t\n\r\x0b\x0c" else 1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)], dtype=np.int8)
#: What a byte adds to the shape of its token: upper case, lower case, digit, beyond ASCII or itself.
SHAPES = np.array([1 if 65 <= b <= 90 else 2 if 97 <= b <= 122 else 4 if 48 <= b <= 57 else 8 if b > 127 else 16 for b in range(256)], dtype=np.int64)


def tokens(text: bytes) -> np.ndarray:
    """Two vocabulary numbers per token: its text's and its shape's (kinds of characters, length, repetition)."""
    raw = np.frombuffer(text, dtype=np.uint8)
    kinds = np.concatenate([[0], CLASSES[raw], [0]])
    edges = np.flatnonzero(np.diff(kinds))
    starts = edges[kinds[edges + 1] > 0]
    if not len(starts):
        return np.zeros((0, 2), dtype=np.int64)
    ends = edges[kinds[edges] > 0]
    codes = hashing.word_codes(raw, starts, ends) >> np.uint64(64 - VOCABULARY_BITS)
    shapes = np.bitwise_or.reduceat(SHAPES[raw], starts) if len(raw) else starts
    shape = hashing.mix((shapes * 64 + np.minimum(ends - starts, 30)).astype(np.uint64)) >> np.uint64(64 - VOCABULARY_BITS)
    for step in range(1, NEAR + 1):  # a token that its near predecessor repeats
        shape[step:][codes[step:] == codes[:-step]] = step
    return np.stack([codes, shape], axis=1).astype(np.int64)


@dataclass
class Model:
    """Token vectors, the scale of pooled documents, the two layers and the temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def pool(self, text: bytes) -> np.ndarray:
        own = tokens(text)
        if not len(own):
            return np.zeros(2 * self.vectors.shape[1], dtype=np.float32)
        return np.concatenate([self.vectors[own[:, 0]].mean(axis=0), self.vectors[own[:, 1]].mean(axis=0)])

    def forward(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, shift, second, bias = self.layers
        hidden = np.maximum(((pooled - self.mean) / self.scale) @ first + shift, 0)
        return hidden, hidden @ second + bias

    def score(self, pooled: np.ndarray) -> np.ndarray:
        """Probabilities of label 1."""
        return 1 / (1 + np.exp(-np.clip(self.forward(pooled)[1] / self.temperature, -30, 30)))


def _token_vectors(texts: list[bytes]) -> np.ndarray:
    """Random indexing: sum, per token, of the index vectors of its neighbours, scaled to length one."""
    rng = np.random.default_rng(7)
    size = 1 << VOCABULARY_BITS
    index = rng.choice(np.array([-1, 0, 0, 0, 0, 0, 0, 1], dtype=np.float32), (size, VECTOR_SIZE))
    vectors = 0.5 * index
    for text in texts:
        own = tokens(text)
        alone = index[own].sum(axis=1)
        near = np.zeros_like(alone)
        for step in range(1, NEAR + 1):
            near[step:] += alone[:-step]
            near[:-step] += alone[step:]
        for column in (0, 1):
            np.add.at(vectors, own[:, column], near)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def train(texts: list[bytes], labels: np.ndarray) -> Model:
    """Fit the model; a fifth of the rows is left out of the network's fit to set the temperature."""
    vectors = _token_vectors(texts)
    rng = np.random.default_rng(11)
    width = 2 * VECTOR_SIZE
    model = Model(vectors, np.zeros(width), np.ones(width), [
        rng.standard_normal((width, HIDDEN)) * np.sqrt(2 / width), np.zeros(HIDDEN),
        rng.standard_normal(HIDDEN) * np.sqrt(1 / HIDDEN), np.zeros(1)])
    if not texts:
        return model
    pooled, labels = np.array([model.pool(x) for x in texts], dtype=np.float64), labels.astype(np.float64)
    model.mean, model.scale = pooled.mean(axis=0), pooled.std(axis=0) + 1e-3
    fit = np.arange(len(texts)) % 5 > 0 if len(texts) >= 50 else np.ones(len(texts), dtype=bool)
    rows, moments = np.flatnonzero(fit), [(np.zeros_like(x), np.zeros_like(x)) for x in model.layers]
    for step in range(1, STEPS + 1):
        own = rng.choice(rows, min(BATCH, len(rows)))
        hidden, logits = model.forward(pooled[own])
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[own]) / len(own)
        back = np.outer(error, model.layers[2]) * (hidden > 0)
        inputs = (pooled[own] - model.mean) / model.scale
        slopes = [inputs.T @ back, back.sum(axis=0), hidden.T @ error, np.array([error.sum()])]
        for i, slope in enumerate(slopes):
            slope = slope + DECAY * model.layers[i]
            first, second = (0.9 * moments[i][0] + 0.1 * slope, 0.999 * moments[i][1] + 0.001 * slope**2)
            moments[i] = (first, second)
            model.layers[i] = model.layers[i] - RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    held = ~fit if (~fit).any() else fit
    logits = model.forward(pooled[held])[1]

    def loss(temperature: float) -> float:
        return float(np.mean(np.logaddexp(0, logits / temperature) - labels[held] * logits / temperature))

    model.temperature = min(np.geomspace(0.25, 16, 40), key=loss)
    return model


def fit_quality_model(documents: DataFrame, labels: DataFrame, usable: Column | None = None,
                      id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
                      rows: int = TRAINING_ROWS) -> Model:
    """Fit on at most `rows` labelled documents, drawn by a hash of the id among those `usable` accepts.

    Rows without a label are not used. Without any usable row every text scores the same.
    """
    usable = F.lit(True) if usable is None else usable
    chosen = labels.where(usable & F.col(label_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(rows)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    found = sorted(texts.join(F.broadcast(chosen), "id").collect(), key=lambda x: zlib.crc32(str(x.id).encode()))
    return train([bytes(x.text or b"") for x in found], np.array([x.label for x in found]))


def score_quality(documents: DataFrame, model: Model, text_column: str = "text", name: str = "score") -> DataFrame:
    """Every row with the probability, from 0 to 1, that its text is of good quality.

    Only the text is read. Null, empty and blank texts share the score of a document without tokens.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.Array:
        pooled = [shared.value.pool(text) for text in as_bytes(batch[text_column])]
        return pa.array(shared.value.score(np.array(pooled)) if pooled else [], pa.float64())

    return with_arrow_column(documents, name, "double", score)
