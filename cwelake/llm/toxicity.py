"""Toxicity scores: logistic regression over hashed words, word pairs and skip pairs, trained by FTRL-proximal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cwelake.llm.common import ascii_lower

#: Features are hashed into 2**BITS places, which bounds the model.
BITS = 20
#: Documents whose features a task works out at once.
SLICE = 512


def word_hashes(text):
    """Hashes of the words (runs of letters and digits) of a text, in order."""
    words = F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", -1), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def hashed_grams(hashes: np.ndarray, doc: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(feature, document) of all words, neighbouring pairs and pairs with one word between."""
    h = hashes.view(np.uint64)
    mix, shift = np.uint64(0x9E3779B97F4A7C15), np.uint64(64 - BITS)
    grams = [((h * mix) >> shift, doc)]
    for gap, salt in ((1, np.uint64(0x517CC1B727220A95)), (2, np.uint64(0x2545F4914F6CDD1D))):
        inside = doc[gap:] == doc[:-gap]
        pairs = ((h[:-gap] * salt + h[gap:]) * mix >> shift)[inside]
        grams.append((pairs, doc[gap:][inside]))
    return [(g.astype(np.int64), d) for g, d in grams]


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(lists.offsets.to_numpy())  # of this slice alone, like the values that flatten gives
    return lists.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(sizes)), sizes)


def ftrl(features: list[np.ndarray], labels: np.ndarray, alpha: float = 1.0, beta: float = 1.0, l1: float = 4.0,
         l2: float = 1.0, epochs: int = 3) -> np.ndarray:
    """Weights by FTRL-proximal with a learning rate of its own for each feature; place 0 is the bias.

    Weights whose gathered gradient stays within ``l1`` are exactly zero.
    """
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(i):
        w = (np.sign(z[i]) * l1 - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2)
        return np.where(np.abs(z[i]) <= l1, 0.0, w)

    for _ in range(epochs):
        for x, y in zip(features, labels):
            w = weights(x)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - y
            rate = (np.sqrt(n[x] + slope * slope) - np.sqrt(n[x])) / alpha
            z[x] += slope - rate * w
            n[x] += slope * slope
    return weights(np.arange(len(z)))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> np.ndarray:
    """Weights learnt from at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Rows without a label are left out, and a document labelled twice takes the
    higher label.  Without any labelled document all weights are zero.  One task
    trains, on a sample of bounded size; the chosen ids and the weights are
    small enough to broadcast for the same reason.
    """
    chosen = (labels.filter(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("_id"))
              .agg(F.max(label_col).alias("_label")).orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    sample = (docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id"))
              .select("_id", "_label", word_hashes(F.col(text_col)).alias("_words")))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, features = [], [], []
        for batch in (b.slice(at, SLICE) for b in batches for at in range(0, b.num_rows, SLICE)):
            hashes, doc = _flat(batch.column(2))
            keys = np.concatenate([d << (BITS + 1) | g + 1 for g, d in hashed_grams(hashes, doc)] or [[]])
            keys = np.unique(np.concatenate([keys, np.arange(batch.num_rows) << (BITS + 1)]))
            cuts = np.searchsorted(keys, np.arange(1, batch.num_rows) << (BITS + 1))
            features += np.split((keys & ((1 << (BITS + 1)) - 1)).astype(np.int32), cuts)
            ids += batch.column(0).to_pylist()
            labels += batch.column(1).to_pylist()
        order = np.lexsort((ids, pd.util.hash_array(np.array(ids, np.int64)))) if ids else []
        w = ftrl([features[i] for i in order], np.array(labels, float)[order] if ids else np.empty(0))
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(w[at])], ["place", "weight"])

    rows = sample.repartition(1).mapInArrow(fit, "place long, weight double").toArrow()
    weights = np.zeros((1 << BITS) + 1)
    weights[rows["place"].to_numpy()] = rows["weight"].to_numpy()
    return weights


def score_toxicity(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, the probability (0 to 1) that a text is toxic.

    Each distinct feature of a text counts once, so length alone says nothing.
    Null and empty texts get the score of a text without known features.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @F.pandas_udf("double")
    def score(words: pd.Series) -> pd.Series:
        return pd.concat([part(words[at:at + SLICE]) for at in range(0, len(words), SLICE)] or [pd.Series(dtype=float)])

    def part(words: pd.Series) -> pd.Series:
        w = shared.value
        sizes = words.str.len().to_numpy(np.int64)
        total = np.full(len(words), float(w[0]))
        if sizes.sum():
            hashes, doc = np.concatenate(words.to_numpy()).astype(np.int64), np.repeat(np.arange(len(words)), sizes)
            keys = []
            for gram, d in hashed_grams(hashes, doc):
                hit = w[gram + 1] != 0
                keys.append(d[hit] << (BITS + 1) | gram[hit] + 1)
            keys = np.unique(np.concatenate(keys))
            total += np.bincount(keys >> (BITS + 1), w[keys & ((1 << (BITS + 1)) - 1)], len(words))
        return pd.Series(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return docs.withColumn("toxicity", score(word_hashes(F.col(text_col))))
