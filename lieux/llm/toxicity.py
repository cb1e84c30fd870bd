"""Severity of toxic language by cumulative-link ordinal regression on the words of a text.

One weight per word serves all grades; ordered thresholds part the grades. The expected severity is the
sum of the chances of lying above each threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lieux.llm import textmap


@dataclass
class SeverityModel:
    words: np.ndarray  # hashes in ascending order
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one fewer than grades


SKETCH = 4  # minima over runs of five words; near copies share at least one of them


def fit_thresholds(features: list[np.ndarray], grades: np.ndarray, n_words: int, ridge: float = 1e-5,
                   steps: int = 4000) -> tuple[np.ndarray, np.ndarray]:
    """Word weights and ordered thresholds by gradient descent on the cumulative-link likelihood."""
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    col = np.concatenate([np.zeros(0, np.int64), *features]).astype(np.int64)
    n_cuts = int(grades.max())
    weights, cuts = np.zeros(n_words), np.arange(n_cuts) * 1.0
    gain_w, gain_c = np.full(n_words, 1e-8), np.full(n_cuts, 1e-8)
    for _ in range(steps):
        eta = np.bincount(row, weights[col], len(features))
        over = np.hstack([np.ones((len(eta), 1)), 1 / (1 + np.exp(-np.clip(eta[:, None] - cuts, -30, 30))), np.zeros((len(eta), 1))])
        i = np.arange(len(eta))
        chance = np.maximum(over[i, grades] - over[i, grades + 1], 1e-9)
        slope = over * (1 - over)
        up, down = slope[i, grades] / chance, slope[i, grades + 1] / chance
        step_w = np.bincount(col, (down - up)[row], n_words) / len(eta) + ridge * weights
        step_c = np.zeros(n_cuts)
        np.add.at(step_c, grades[grades > 0] - 1, up[grades > 0])
        np.add.at(step_c, grades[grades < n_cuts], -down[grades < n_cuts])
        step_c /= len(eta)
        gain_w += step_w ** 2
        gain_c += step_c ** 2
        weights -= 0.5 * step_w / np.sqrt(gain_w)
        cuts = np.maximum.accumulate(cuts - 0.2 * step_c / np.sqrt(gain_c))
    return weights, cuts


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic",
          max_rows: int = 20_000) -> SeverityModel:
    """Fit on about ``max_rows`` labelled documents, drawn by a hash of the id.

    Labels say only whether a document is toxic. Words found in a fiftieth or more of the toxic texts
    and twenty times as often there as elsewhere mark how severe it is: grade 1 for toxic texts with
    few of them, 2 and 3 for the middle and upper third. Of near copies one is
    used, so that no word gains weight by being copied. Rows without id, text or label are passed over.
    """
    labels = labels.where(F.col(id_col).isNotNull() & F.col(toxic_col).isNotNull()).groupBy(id_col).agg(
        F.max(F.col(toxic_col).cast("int")).alias("toxic"))
    share = min(1.0, max_rows / max(1, labels.count()))
    sample = labels.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_003)) < share * 1_000_003)
    texts = (docs.where(F.col(text_col).isNotNull()).select(id_col, F.col(text_col).alias("text"))
             .join(F.broadcast(sample), id_col).select("toxic", "text"))

    def gather(column: pa.Array) -> list[pa.Array]:
        rows, sketches = [], []
        for data, offsets in textmap.pieces(column):
            hashes, bounds = textmap.words(data, offsets, textmap.ALNUM)
            joined, ends = textmap.shingles(hashes, bounds, 5)
            sketches += [[int(textmap.mix(x + np.uint64(k)).min().view(np.int64)) for k in range(SKETCH)] if len(x) else []
                         for x in np.split(joined, ends[1:-1])]
            words, bounds = textmap.distinct(hashes, bounds)
            rows += [x.view(np.int64) for x in np.split(words, bounds[1:-1])]
        return [pa.array(rows, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))]

    longs = T.ArrayType(T.LongType())
    table = textmap.map_text(texts, "text", ["toxic"], [T.StructField("words", longs), T.StructField("sketch", longs)], gather).toArrow()
    rows, seen = {}, set()
    order = sorted((s.as_py(), t.as_py(), i) for i, (s, t) in enumerate(zip(table["sketch"], table["toxic"], strict=True)) if len(s))
    for sketch, toxic, i in order:
        if not seen.intersection(sketch):
            rows[toxic, i] = table["words"][i].values.to_numpy().view(np.uint64)
        seen.update(sketch)
    keys = sorted(rows)
    toxic = np.array([k[0] > 0 for k in keys], dtype=bool)
    if not toxic.any() or toxic.all():
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([np.inf]))
    flat, owner = np.concatenate([rows[k] for k in keys]), np.repeat(np.arange(len(keys)), [len(rows[k]) for k in keys])
    vocabulary, number = np.unique(flat, return_inverse=True)
    in_toxic, in_all = np.bincount(number, toxic[owner]), np.bincount(number)
    rate = (in_toxic / toxic.sum()) / ((in_all - in_toxic + 0.5) / (~toxic).sum())
    marker = (in_toxic >= max(2, 0.02 * toxic.sum())) & (rate >= 20)
    marks = np.bincount(owner, marker[number], len(keys))
    cuts = np.quantile(marks[toxic & (marks > 0)], [1 / 3, 2 / 3]) if (toxic & (marks > 0)).any() else np.array([np.inf, np.inf])
    grades = np.where(toxic, 1 + (marks > cuts[0]) + (marks > cuts[1]), 0)
    grades = np.unique(grades, return_inverse=True)[1]
    # Words whose link with the label is too strong to be one chance find among so many words.
    base, share = toxic.mean(), in_toxic / in_all
    gain = 2 * in_all * (share * np.log(np.maximum(share, 1e-12) / base) + (1 - share) * np.log(np.maximum(1 - share, 1e-12) / (1 - base)))
    used = np.flatnonzero(gain > 2 * np.log(len(vocabulary)) + 4)
    place = np.full(len(vocabulary), -1)
    place[used] = np.arange(len(used))
    numbers = place[number]
    split = np.searchsorted(owner, np.arange(1, len(keys)))
    weights, thresholds = fit_thresholds([x[x >= 0] for x in np.split(numbers, split)], grades, len(used))
    return SeverityModel(vocabulary[used], weights, thresholds)


def grade(docs: DataFrame, model: SeverityModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep`` of every text, then severity (expected grade, from 0) and toxic.

    ``toxic`` holds where a grade above 0 is likelier than not. The whole text counts, each distinct word
    once. A null text or one without words has severity 0 and is not toxic.
    """
    def run(texts: pa.Array) -> list[pa.Array]:
        severity, toxic = [], []
        for data, offsets in textmap.pieces(texts):
            hashes, bounds = textmap.words(data, offsets, textmap.ALNUM)
            eta = np.zeros(len(bounds) - 1)
            if len(model.words) and len(hashes):
                slot = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
                hit = np.flatnonzero(model.words[slot] == hashes)
                pair = np.unique((np.searchsorted(bounds, hit, "right") - 1) * len(model.words) + slot[hit])
                eta = np.bincount(pair // len(model.words), model.weights[pair % len(model.words)], len(eta))
            over = 1 / (1 + np.exp(np.clip(model.thresholds - eta[:, None], -30, 30))) * (np.diff(bounds) > 0)[:, None]
            severity.append(over.sum(axis=1))
            toxic.append(over[:, 0] > 0.5)
        return [pa.array(np.concatenate(severity)), pa.array(np.concatenate(toxic))]

    fields = [T.StructField(textmap.fresh_name(docs, "severity"), T.DoubleType()),
              T.StructField(textmap.fresh_name(docs, "toxic"), T.BooleanType())]
    return textmap.map_text(docs, text_col, keep, fields, run)
