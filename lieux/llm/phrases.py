"""Phrases whose words stand together far more often than apart, mined with stripes.

A stripe belongs to a prefix and counts the words that follow it; the stripe of the empty prefix counts
single words and, under the empty word, all of them. Tasks build stripes from slices of text, and stripes
of one prefix are merged word by word, so not even the stripe of a very common word has to fit in one task.
Merged stripes of all lengths make one table. An entry of it is an extension's count, the total of the
prefix made by joining prefix and word, and, by its maximum over a prefix, what decides whether a longer
phrase has taken the prefix over.

Lengths are counted one after the other. A phrase can only be frequent if both phrases one word shorter
are, and those are known by then: a bit map of fixed size, in which hashes of the frequent ones are
marked, keeps nearly all others out of the shuffle. Where hashes collide, a phrase is counted for nothing,
never lost; the counts themselves are of the words, not of hashes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lieux.llm import textmap
from lieux.session import shared_dir

LONGEST = 4
MARKS = 27  # the bit map has 2**27 bits: 16 MB for the driver and each worker
SLICE_BYTES = 4 << 20
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])


def _language_hashes(langs: pa.Array) -> np.ndarray:
    coded = langs.dictionary_encode()
    known = np.array([int.from_bytes(hashlib.blake2b(x.encode("utf-8"), digest_size=8).digest(), "little")
                      for x in coded.dictionary.to_pylist()] or [0], dtype=np.uint64)
    return known[coded.indices.to_numpy(zero_copy_only=False)]


def _strings(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The pieces of ``data`` between ``begins`` and ``ends`` as an Arrow column."""
    offsets = np.concatenate([[0], np.cumsum(ends - begins)])
    at = np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], ends - begins)
    return pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at])).cast(pa.string())


def _read(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Of the words of some texts: hash, text number, length, piece number; and their letters, each word with a space."""
    hashes, bounds = textmap.words(data, offsets, textmap.PHRASE)
    inside = textmap.PHRASE[data] != 0
    goes_on = np.zeros(len(data) + 1, dtype=bool)  # whether the word before runs on into this byte
    goes_on[1:-1] = inside[1:] & inside[:-1]
    goes_on[offsets[1:]] = False
    begins = np.flatnonzero(inside & ~goes_on[:-1])
    lengths = np.flatnonzero(inside & ~goes_on[1:]) + 1 - begins
    letters = np.ones(int(np.sum(lengths + 1)), dtype=bool)
    letters[np.cumsum(lengths + 1) - 1] = False
    text = np.full(len(letters), 0x20, dtype=np.uint8)
    text[letters] = _LOWER[data[inside]]
    return [hashes, np.repeat(np.arange(len(offsets) - 1), np.diff(bounds)), lengths, np.cumsum(_BREAK[data], dtype=np.int64)[begins], text]


class _Words:
    """The words of some texts, and the texts rebuilt as lower-case words one space apart."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        coded = langs.dictionary_encode()
        seeds = np.array([int.from_bytes(hashlib.blake2b(x.encode("utf-8"), digest_size=8).digest(), "little")
                          for x in coded.dictionary.to_pylist()], dtype=np.uint64)
        parts, at = [], 0
        for data, offsets in textmap.pieces(texts):
            parts.append(_read(data, offsets))
            parts[-1][1] += at
            at += len(offsets) - 1
        self.hashes, self.owner, lengths, piece, self.text = (np.concatenate(x) for x in zip(*parts, strict=True))
        self.seeds = seeds[coded.indices.to_numpy()][self.owner]
        self.ends = np.cumsum(lengths + 1) - 1
        self.begins = self.ends - lengths
        # Whether the next word follows in the same piece of the same text.
        self.runs_on = (piece[1:] == piece[:-1]) & (self.owner[1:] == self.owner[:-1])

    def phrases(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First words of all phrases of ``n`` words, their hashes, and those of the phrases without the last word."""
        count = max(0, len(self.hashes) - n + 1)
        whole = prefix = self.seeds[:count]
        unbroken = np.ones(count, dtype=bool)
        for k in range(n):
            prefix = whole
            whole = textmap.mix((whole ^ self.hashes[k:k + count]) * np.uint64(0x9E3779B97F4A7C15))
            if k:
                unbroken &= self.runs_on[k - 1:k - 1 + count]
        at = np.flatnonzero(unbroken)
        return at, whole[at], prefix[at]

    def strings(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """The words from ``first`` to ``last``, one space apart; none where ``last`` lies before ``first``."""
        begins = self.begins[first]
        lengths = np.where(last < first, 0, self.ends[last] - begins)
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        kind = np.int32 if max(offsets[-1], len(self.text)) < 1 << 31 else np.int64
        letters = self.text[np.arange(offsets[-1], dtype=kind) + np.repeat((begins - offsets[:-1]).astype(kind), lengths)]
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))


def _stripes(words: _Words, langs: pa.Array, n: int, marks: np.ndarray | None) -> list[pa.Array]:
    """Columns lang, prefix and followers of the phrases of ``n`` words whose shorter parts are marked."""
    at, whole, prefix = words.phrases(n)
    if marks is not None:
        frequent = np.zeros(len(words.hashes) + 1, dtype=bool)
        shorter, hashes, _ = words.phrases(n - 1)
        bit = hashes >> np.uint64(64 - MARKS)
        frequent[shorter] = (marks[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
        both = frequent[at] & frequent[at + 1]
        at, whole, prefix = at[both], whole[both], prefix[both]
    order = np.lexsort((whole, prefix))
    at, whole, prefix = at[order], whole[order], prefix[order]
    new = np.flatnonzero(np.diff(whole, prepend=~whole[:1]))
    counts = np.diff(new, append=len(at))
    at, whole, prefix = at[new], whole[new], prefix[new]
    stripe = np.flatnonzero(np.diff(prefix, prepend=~prefix[:1]))
    followers = pa.StructArray.from_arrays([words.strings(at + n - 1, at + n - 1), pa.array(counts)], names=["word", "count"])
    return [langs.take(pa.array(words.owner[at[stripe]])), words.strings(at[stripe], at[stripe] + n - 2),
            pa.ListArray.from_arrays(pa.array(np.append(stripe, len(at)).astype(np.int32)), followers)]


def _totals(words: _Words, langs: pa.Array) -> list[pa.Array]:
    """Stripes of the empty prefix that count all words of a language under the empty word."""
    found = pa.table({"lang": langs.take(pa.array(words.owner))}).group_by("lang").aggregate([([], "count_all")])
    none = pa.array([""] * len(found), pa.string())
    alone = pa.StructArray.from_arrays([none, found["count_all"].combine_chunks()], names=["word", "count"])
    return [found["lang"].combine_chunks(), none, pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32)), alone)]


def _mark_bits(entries: DataFrame, n: int) -> np.ndarray:
    """The bit map, 64 marks to a number, in which the phrases of ``n`` words in ``entries`` are marked."""

    def marks(batches):
        for batch in batches:
            if batch.num_rows:
                hashes = _Words(batch.column(0), batch.column(1)).phrases(n)[1]
                yield pa.RecordBatch.from_arrays([pa.array((hashes >> np.uint64(64 - MARKS)).astype(np.int32))], names=["mark"])

    phrase = F.ltrim(F.concat("prefix", F.lit(" "), "word"))
    filled = (entries.select(phrase, "lang").mapInArrow(marks, "mark int").groupBy(F.shiftright("mark", 6).alias("at"))
              .agg(F.bit_or(F.expr("shiftleft(1L, mark & 63)")).alias("bits")).toArrow())
    bits = np.zeros(1 << MARKS - 6, dtype=np.uint64)
    bits[filled["at"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return bits


def merged_stripes(texts: DataFrame, n: int, shorter: DataFrame | None, least: int) -> DataFrame:
    """Entries (prefix, word, lang, count) of stripes whose prefixes have ``n - 1`` words, if ``least`` or more.

    ``texts`` has text and lang; ``shorter`` holds the entries for phrases one word shorter. The stripes of
    the empty prefix also count all words of a language, under the empty word and however few.
    """
    shared = texts.sparkSession.sparkContext.broadcast(None if shorter is None else _mark_bits(shorter, n - 1))

    def build(batches):
        for whole in batches:
            for batch in textmap.sliced(whole, 0, SLICE_BYTES):
                words, langs = _Words(batch.column(0), batch.column(1)), batch.column(1)
                if len(words.hashes):
                    for columns in [_stripes(words, langs, n, shared.value), *([_totals(words, langs)] if n == 1 else [])]:
                        yield pa.RecordBatch.from_arrays(columns, names=["lang", "prefix", "followers"])

    built = texts.mapInArrow(build, "lang string, prefix string, followers array<struct<word: string, count: bigint>>")
    # Shuffled as one short text that starts like its neighbours, which compresses well. Neither prefixes nor words hold a line end.
    entry = F.concat_ws("\n", "lang", "prefix", "word").alias("entry")
    front = F.expr("left(entry, length(entry) - length(word) - 1)")
    return (built.select("lang", "prefix", F.inline("followers")).groupBy(entry).agg(F.sum("count").alias("count"))
            .where((F.col("count") >= least) | F.endswith("entry", F.lit("\n")))
            .withColumn("word", F.substring_index("entry", "\n", -1)).withColumn("front", front)
            .withColumn("prefix", F.substring_index("front", "\n", -1))
            .select("prefix", "word", F.expr("left(front, length(front) - length(prefix) - 1)").alias("lang"), "count"))


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, covered_percent: int = 80) -> DataFrame:
    """Phrases of two to four words that occur ``least`` times or more in a language, unless a longer one covers them.

    Returns lang, phrase (words one space apart), a (its occurrences), l and r (those of its two parts at its
    weakest cut), n (all words of the language) and score: 2,000,000 a / (l + r), rounded down. The weakest
    cut has the lowest score; of equals, the one with the shortest first part. A phrase is covered if it
    stands inside a longer one that occurs ``covered_percent`` of its times or more.

    A-Z count as a-z. Phrases do not cross ``.,;:!?`` or line ends; words end at spaces and tabs. A null text
    is empty, a null language is ``und``. Repeated rows count each time. Other columns are not read.
    """
    shared_dir(docs.sparkSession)  # so that a checkpoint folder is set
    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(lang_col, F.lit("und")).alias("lang"))
    levels = []
    for n in range(1, LONGEST + 1):
        levels.append(merged_stripes(texts, n, levels[-1].where("word <> ''") if levels else None, least).checkpoint())
    phrase = F.when(F.col("prefix") == "", F.col("word")).otherwise(F.concat_ws(" ", "prefix", "word"))
    known = [level.select("lang", phrase.alias("phrase"), "count") for level in levels]

    # What extends a phrase by one word decides: a phrase inside a still longer one is inside one of these too.
    without_first = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    longer = [level.select("lang", "count", F.explode(F.array("prefix", without_first)).alias("phrase"))
              for level in (x.withColumn("phrase", phrase) for x in levels[2:])]
    covers = _union(longer).groupBy("lang", "phrase").agg(F.max("count").alias("most"))
    kept = (_union(known[1:]).join(covers, ["lang", "phrase"], "left")
            .where(F.col("most").isNull() | (100 * F.col("most") < covered_percent * F.col("count"))))

    cuts = (kept.select("lang", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("words"))
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
                    F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest")))
    parts = _union(known[:-1])
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
              .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr("cast(a as decimal(19, 0)) * 2000000 div (l + r)")))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    totals = levels[0].where("word = ''").select("lang", F.col("count").alias("n"))
    return weakest.join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for table in tables[1:]:
        out = out.union(table)
    return out
