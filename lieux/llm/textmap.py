"""Arrow batches of texts: mapping a function over them and cutting them into words as numpy arrays.

A text column arrives as UTF-8 bytes with offsets. Words are found and hashed for a whole piece of a
batch at once, so no Python object is made per word. Every separator the library uses is an ASCII
character, and UTF-8 keeps ASCII bytes apart from all others, so byte positions give exact words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PIECE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def _fold(keep: Callable[[int], bool]) -> np.ndarray:
    """Byte table: 0 for separators, else the byte with A-Z lowered."""
    return np.array([(b + 32 if 65 <= b <= 90 else b) if keep(b) else 0 for b in range(256)], dtype=np.uint8)


# Runs of letters, digits and non-ASCII characters.
ALNUM = _fold(lambda b: b >= 128 or chr(b).isalnum())
# Runs of anything but ASCII white space; byte 0 is kept apart from the separator value.
NON_SPACE = _fold(lambda b: b != 32 and not 9 <= b <= 13)
NON_SPACE[0] = 1
NON_SPACE[1] = 32
# The same, but punctuation that ends a phrase separates words too.
PHRASE = _fold(lambda b: b != 32 and not 9 <= b <= 13 and chr(b) not in ".,;:!?")
PHRASE[0] = 1
PHRASE[1] = 32


def map_text(df: DataFrame, text_col: str, keep: list[str], fields: list[T.StructField],
             fn: Callable[[pa.Array], list[pa.Array]], slice_bytes: int | None = None) -> DataFrame:
    """Columns ``keep`` of every row plus the columns that ``fn`` derives from its batch of texts.

    Rows stay where they are: no shuffle, and one Arrow batch at a time in memory. With
    ``slice_bytes``, ``fn`` gets a batch in slices of about that much text.
    """
    names = [f.name for f in fields]
    order = list(dict.fromkeys([*keep, text_col]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in sliced(whole, order.index(text_col), slice_bytes):
                made = fn(batch.column(order.index(text_col)))
                yield pa.RecordBatch.from_arrays([*(batch.column(order.index(k)) for k in keep), *made],
                                                 names=[*keep, *names])

    schema = T.StructType([*(df.schema[k] for k in keep), *fields])
    return df.select(*order).mapInArrow(run, schema)


def sliced(batch: pa.RecordBatch, column: int, max_bytes: int | None) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch``, with about ``max_bytes`` of text in ``column`` at a time."""
    if not max_bytes or not batch.num_rows:
        yield from [batch] if batch.num_rows else []
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + max_bytes, "right")))
        yield batch.slice(at, to - at)
        at = to


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def pieces(texts: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets) of consecutive texts, about ``max_bytes`` at a time; a null counts as empty.

    A longer text makes a piece of its own: texts are never cut.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def _powers(base: int, n: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2**64, ``n`` of them or a few more."""
    def run(step: int, count: int) -> np.ndarray:
        out = np.full(count, step, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return np.multiply.outer(run(pow(base, 2048, 1 << 64), n // 2048 + 1), run(base, 2048)).reshape(-1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


def words(data: np.ndarray, offsets: np.ndarray, fold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word, and where each text's words start (one more entry than texts)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    folded = fold[data]
    inside = folded != 0
    edge = np.ones(len(data) + 1, dtype=bool)  # whether a word may not run on into this byte
    edge[1:-1] = ~inside[:-1]
    edge[offsets[offsets < len(data)]] = True
    begins = np.flatnonzero(inside & edge[:-1])
    after = edge[1:].copy()
    after[:-1] |= ~inside[1:]
    ends = np.flatnonzero(inside & after) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(folded * _powers(_BASE, len(data))[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * _powers(pow(_BASE, -1, 1 << 64), len(data))[begins]), np.searchsorted(begins, offsets)


def shingles(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``n`` words, a shorter text being one run; and their bounds."""
    counts = np.diff(bounds)
    made = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(made)])
    if not len(hashes):
        return np.zeros(0, np.uint64), out_bounds
    starts = np.arange(out_bounds[-1]) - np.repeat(out_bounds[:-1] - bounds[:-1], made)
    length = np.repeat(np.minimum(counts, n), made)
    out = length.astype(np.uint64)
    for k in range(n):
        nxt = hashes[np.minimum(starts + k, len(hashes) - 1)]
        out = np.where(k < length, (out ^ nxt) * np.uint64(_BASE) + (nxt >> np.uint64(31)), out)
    return mix(out), out_bounds


def distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and their bounds."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, owner))
    hashes = hashes[order]
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[first], np.concatenate([[0], np.cumsum(np.bincount(owner[first], minlength=len(bounds) - 1))])


def hash_word(text: str, fold: np.ndarray = ALNUM) -> int:
    """The hash that ``words`` gives the first word of ``text``."""
    raw = text.encode("utf-8")
    return int(words(np.frombuffer(raw, dtype=np.uint8), np.array([0, len(raw)]), fold)[0][0])
