"""Benchmark passages in training documents, found with an FM-index per shard of documents.

A benchmark item is searched as all its windows of 13 consecutive words; a shorter item is one window.
A shard is one Arrow batch of documents. Only stretches whose every run of a few words also occurs in
the benchmark can hold a window, so only these go into the shard's index; the rest is passed over
without loss. Documents never leave their partition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lieux.llm import textmap
from lieux.llm.fm_index import FMIndex

GRAM = 4
BLOCK_CHARS = 20_000_000  # benchmark text that is sent to the tasks at once

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


class _Windows:
    """Distinct windows of a block of benchmark items, as rows of vocabulary numbers."""

    def __init__(self, items: list[tuple[str, str]], width: int):
        self.names = [name for name, _ in items]
        hashes, bounds = [], [0]
        for data, offsets in textmap.pieces(pa.array([text for _, text in items], pa.string())):
            h, b = textmap.words(data, offsets, textmap.ALNUM)
            hashes.append(h)
            bounds += (b[1:] + bounds[-1]).tolist()
        hashes, bounds = np.concatenate([np.zeros(0, np.uint64), *hashes]), np.array(bounds)
        self.vocabulary = np.unique(hashes)
        numbers = np.searchsorted(self.vocabulary, hashes) + 1
        found: dict[bytes, set[int]] = {}
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            for at in range(a, max(b - width, a if b > a else a - 1) + 1):
                found.setdefault(numbers[at:min(at + width, b)].astype(np.int64).tobytes(), set()).add(i)
        self.lengths = np.array([len(k) // 8 for k in found], dtype=np.int64)
        self.rows = np.zeros((len(found), width), dtype=np.int64)
        for row, key in zip(self.rows, found, strict=True):
            row[:len(key) // 8] = np.frombuffer(key, dtype=np.int64)
        self.items = [sorted(x) for x in found.values()]
        self.gram = min([GRAM, *self.lengths.tolist()])
        self.grams = np.unique(textmap.shingles(hashes, bounds, self.gram)[0]) if len(hashes) else hashes


def _candidates(windows: _Windows, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word positions, their texts) in stretches that could hold a window."""
    grams, at = textmap.shingles(hashes, bounds, windows.gram)
    slot = np.minimum(np.searchsorted(windows.grams, grams), len(windows.grams) - 1)
    hit = np.flatnonzero(windows.grams[slot] == grams)
    text = np.searchsorted(at, hit, "right") - 1
    start = hit - at[text] + bounds[text]
    cover = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(cover, start, 1)
    np.add.at(cover, np.minimum(start + windows.gram, bounds[text + 1]), -1)
    kept = np.flatnonzero(np.cumsum(cover[:-1]))
    return kept, np.searchsorted(bounds, kept, "right") - 1


def _search(windows: _Windows, texts: pa.Array) -> list[pa.Array]:
    """Per text: n_words, merged spans of hit words, and the items found."""
    n_words, stretches, text_of, word_of = [], [], [], []
    seen = 0
    for data, offsets in textmap.pieces(texts):
        hashes, bounds = textmap.words(data, offsets, textmap.ALNUM)
        n_words.append(np.diff(bounds))
        if len(hashes) and len(windows.grams):
            kept, text = _candidates(windows, hashes, bounds)
            number = np.searchsorted(windows.vocabulary, hashes[kept])
            stretches.append(np.where(windows.vocabulary[np.minimum(number, len(windows.vocabulary) - 1)] == hashes[kept], number + 1, 0))
            text_of.append(text + seen)
            word_of.append(kept - bounds[text])
        seen += len(offsets) - 1
    spans: list[list] = [[] for _ in range(seen)]
    items: list[set] = [set() for _ in range(seen)]
    if sum(map(len, stretches)):
        symbols, text, word = np.concatenate(stretches), np.concatenate(text_of), np.concatenate(word_of)
        breaks = np.flatnonzero((np.diff(text) != 0) | (np.diff(word) != 1)) + 1
        index = FMIndex(np.insert(symbols, breaks, 0))
        low, high = index.search(windows.rows, windows.lengths)
        count = high - low
        window = np.repeat(np.arange(len(low)), count)
        rows = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        place = index.locate(rows)
        place -= np.searchsorted(breaks + np.arange(len(breaks)), place)  # without the breaks
        cover = np.zeros(len(symbols) + 1, dtype=np.int64)
        np.add.at(cover, place, 1)
        np.add.at(cover, place + windows.lengths[window], -1)
        hit = np.flatnonzero(np.cumsum(cover[:-1]))
        edges = np.flatnonzero((np.diff(text[hit]) != 0) | (np.diff(word[hit]) != 1)) + 1
        for run in np.split(hit, edges) if len(hit) else []:
            spans[text[run[0]]].append({"start": int(word[run[0]]), "end": int(word[run[-1]]) + 1})
        pairs = np.unique(np.stack([text[place], window], axis=1), axis=0)
        for t, w in pairs.tolist():
            items[t].update(windows.items[w])
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return [pa.array(np.concatenate(n_words), pa.int64()), pa.array(spans, kind),
            pa.array([[windows.names[i] for i in x] for x in items], pa.list_(pa.string()))]


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str], text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", width: int = 13) -> DataFrame:
    """Columns ``keep`` of every document, then n_words, n_hit, removal_spans, items and contaminated.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowered. ``removal_spans``
    are the merged word ranges of all windows found (from 0, end exclusive), n_hit the words in them,
    ``items`` the distinct ids of items found, as text. A document is contaminated when a twentieth or
    more of its words are hit. A null or blank text has no words; items without words or id are never
    found. The benchmark goes to the tasks in blocks of bounded size, one pass over the documents each.
    """
    items = benchmark.where(F.col(item_text_col).isNotNull() & F.col(item_col).isNotNull()).select(
        F.col(item_col).cast("string"), F.col(item_text_col))
    blocks = 1 + (items.agg(F.sum(F.length(item_text_col))).first()[0] or 0) // BLOCK_CHARS
    result, spans, found = docs, [], []
    names = [textmap.fresh_name(docs, n) for n in ("n_words", "n_hit", "removal_spans", "items", "contaminated")]
    for i in range(blocks):
        rows = items.where(F.pmod(F.xxhash64(*items.columns), F.lit(blocks)) == i).collect()
        windows = _Windows([tuple(r) for r in rows], width)
        made = [names[0], *(textmap.fresh_name(docs, f"{n}_{i}") for n in ("_spans", "_items"))]
        last = i == blocks - 1
        carried = [c for c in (keep if last else docs.columns)] + spans + found
        result = textmap.map_text(result.select(*dict.fromkeys([*carried, text_col])), text_col, carried, [
            T.StructField(made[0], T.LongType()), T.StructField(made[1], SPANS), T.StructField(made[2], T.ArrayType(T.StringType()))],
            lambda texts, windows=windows: _search(windows, texts))
        if not last:
            result = result.drop(made[0])
        spans.append(made[1])
        found.append(made[2])
    merged = F.col(spans[0]) if blocks == 1 else _merge(F.array_sort(F.concat(*spans)))
    return (result.withColumn(names[2], merged)
            .withColumn(names[1], F.aggregate(names[2], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]))
            .select(*keep, names[0], names[1], names[2], F.array_sort(F.array_distinct(F.concat(*found))).alias(names[3]),
                    ((F.col(names[1]) > 0) & (F.col(names[1]) * 20 >= F.col(names[0]))).alias(names[4])))


def _merge(spans):
    """Sorted spans with overlapping and touching ones joined."""
    def add(done, span):
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (last["end"] >= span["start"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
                      ).otherwise(F.concat(done, F.array(span)))
    return F.aggregate(spans, F.array().cast(SPANS), add)
