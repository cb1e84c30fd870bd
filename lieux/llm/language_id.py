"""Language of a text from averaged subword embeddings and a linear softmax, trained by gradient descent.

Subwords are runs of three and four bytes inside a word and its borders, hashed into buckets. Averaging
and the linear layer commute, so a trained model scores a text by summing one row of class scores per
subword, whatever the text's length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lieux.llm import textmap

BUCKETS = 1 << 15
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # (buckets, languages): embeddings times the linear layer, over the temperature
    bias: np.ndarray
    accept_from: float  # smallest probability at which a prediction counts as sure


def subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, text) of every subword; none runs from one text into the next."""
    letters = LETTERS[data].astype(np.uint32)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    buckets, owners = [], []
    for n in (3, 4):
        if len(data) < n:
            continue
        m = len(data) - n + 1
        code = np.full(m, n, np.uint32)
        keep = owner[:m] == owner[n - 1:]
        for k in range(n):
            part = letters[k:k + m]
            code = code * np.uint32(0x01000193) + part
            if 0 < k < n - 1:
                keep &= part != 32
        keep = np.flatnonzero(keep)
        buckets.append((code[keep] * np.uint32(0x9E3779B1)) >> np.uint32(17))
        owners.append(owner[keep])
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *buckets]).astype(np.int64), np.concatenate([empty, *owners])


def train(docs: DataFrame, text_col: str, lang_col: str, rows_per_language: int = 500, epochs: int = 5,
          width: int = 16, seed: int = 7) -> LanguageModel:
    """Fit on about ``rows_per_language`` distinct texts of each language, drawn by a hash of the text.

    Rows without a text or language are passed over, and copies of a text count once. A fifth of the
    sample is kept back to set the temperature of the probabilities and the smallest one that is right
    99 times in 100; at least one text of each language is trained on.
    """
    docs = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"), F.xxhash64(text_col).alias("draw"))
    counts = {r["lang"]: r["count"] for r in docs.select("lang", "draw").distinct().groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(["und"], np.zeros((BUCKETS, 1), np.float32), np.zeros(1), 1.0)
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, rows_per_language / n).otherwise(share)
    drawn = docs.where(F.pmod("draw", F.lit(1_000_003)) / 1_000_003.0 < share).distinct()

    def count(texts: pa.Array) -> list[pa.Array]:
        rows: list[tuple] = []
        for data, offsets in textmap.pieces(texts):
            bucket, owner = subwords(data, offsets)
            split = np.searchsorted(owner, np.arange(1, len(offsets) - 1))
            rows += [np.unique(x, return_counts=True) for x in np.split(bucket, split)]
        return [pa.array([r[0].astype(np.int32) for r in rows], pa.list_(pa.int32())),
                pa.array([(r[1] / max(1, r[1].sum())).astype(np.float32) for r in rows], pa.list_(pa.float32()))]

    fields = [T.StructField("buckets", T.ArrayType(T.IntegerType())), T.StructField("shares", T.ArrayType(T.FloatType()))]
    table = textmap.map_text(drawn, "text", ["lang", "draw"], fields, count).toArrow()
    languages = sorted(counts)
    target = np.searchsorted(languages, table["lang"].to_pylist())
    rows = [(b.values.to_numpy(), s.values.to_numpy()) for b, s in zip(table["buckets"], table["shares"], strict=True)]
    random = np.random.default_rng(seed)
    order = random.permutation(np.lexsort((target, table["draw"].to_numpy())))  # however the table was read
    needed = np.unique(target[order], return_index=True)[1]  # one text of each language
    order = np.concatenate([np.delete(order, needed), order[needed]])
    n_held = min(len(order) // 5, len(order) - len(needed))
    held, kept = order[:n_held], order[n_held:]

    def dense(batch: np.ndarray) -> np.ndarray:
        out = np.zeros((len(batch), BUCKETS), np.float32)
        for x, i in zip(out, batch, strict=True):
            x[rows[i][0]] = rows[i][1]
        return out

    embed = random.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    linear, bias = random.normal(0, 0.3, (width, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        rate = 1 - epoch / epochs
        for batch in np.array_split(random.permutation(kept), max(1, len(kept) // 32)):
            x = dense(batch)
            hidden = x @ embed
            error = _softmax(hidden @ linear + bias)
            error[np.arange(len(batch)), target[batch]] -= 1
            error /= max(1, len(batch))
            embed_step = x.T @ (error @ linear.T)
            linear -= rate * hidden.T @ error
            bias -= 0.1 * rate * error.sum(axis=0)
            embed -= 200 * rate * embed_step
    scores = embed @ linear
    held = held if len(held) else kept
    logits = np.concatenate([dense(b) @ scores + bias for b in np.array_split(held, len(held) // 64 + 1)])
    heat = min(np.geomspace(0.2, 20, 60), key=lambda t: -np.log(_softmax(logits / t)[np.arange(len(held)), target[held]] + 1e-9).mean())
    chance = _softmax(logits / heat)
    right = chance.argmax(axis=1) == target[held]
    order = np.argsort(-chance.max(axis=1), kind="stable")
    sure = np.flatnonzero(np.cumsum(right[order]) >= 0.99 * np.arange(1, len(order) + 1))
    accept = float(chance.max(axis=1)[order[sure[-1]]]) if len(sure) else 1.0
    return LanguageModel(languages, (scores / heat).astype(np.float32), bias / heat, accept)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep`` of every text, then lang_pred, score and sure.

    The whole text counts. A null text or one without any letter is ``und`` with score 0. ``sure`` is
    false where the score lies under the model's calibrated limit; callers may reject such rows.
    """
    def run(texts: pa.Array) -> list[pa.Array]:
        chances = []
        for data, offsets in textmap.pieces(texts, 1 << 20):
            bucket, owner = subwords(data, offsets)
            n = np.bincount(owner, minlength=len(offsets) - 1)
            sums = np.stack([np.bincount(owner, model.scores[bucket, k], len(n)) for k in range(len(model.languages))], axis=1)
            chances.append(_softmax(sums / np.maximum(n, 1)[:, None] + model.bias))
        chances = np.concatenate(chances)
        return [pa.array([model.languages[i] for i in chances.argmax(axis=1)]), pa.array(chances.max(axis=1).astype(np.float64))]

    flag, pred, score, sure = (textmap.fresh_name(docs, n) for n in ("_has_letter", "lang_pred", "score", "sure"))
    fields = [T.StructField(pred, T.StringType()), T.StructField(score, T.DoubleType())]
    made = textmap.map_text(docs.withColumn(flag, has_letter(F.col(text_col))), text_col, [*keep, flag], fields, run)
    return made.select(*keep, F.when(F.col(flag), F.col(pred)).otherwise("und").alias(pred),
                       F.when(F.col(flag), F.col(score)).otherwise(0.0).alias(score),
                       (F.col(flag) & (F.col(score) >= model.accept_from)).alias(sure))
