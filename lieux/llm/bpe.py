"""Byte-pair encoding with a tokenizer file, and decoding.

Handles files whose model ends words with a suffix, drops white space and has no decoder of its own.
Text is normalised and cut as the file's tokenizer does; each distinct piece between white space is
encoded once and remembered.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lieux.llm import textmap

REMEMBERED = 500_000  # pieces kept by a worker before it starts afresh, and twice as many words
WHITE_SPACE = "\t-\r \x85\xa0  -     　"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Encoder(dict):
    """Token ids (int32 bytes) of pieces of text without white space, encoded when first asked for."""

    def __init__(self, model: dict):
        super().__init__()
        self.vocab, self.suffix = model["model"]["vocab"], model["model"]["end_of_word_suffix"] or ""
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"])
        self.ranks, self.joined = {}, []  # pair of ids, as one number, to its rank; rank to the joined id
        for rank, (a, b) in enumerate(merges):
            self.ranks[self.vocab[a] << 32 | self.vocab[b]] = rank
            self.joined.append(self.vocab[a + b])
        self.known: dict[str, bytes] = {}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.strings = {i: s for s, i in [*self.vocab.items(), *self.special.items()]}
        steps = model["pre_tokenizer"]["pretokenizers"]
        self.word = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        self.marks = regex.compile("(" + "|".join(regex.escape(t) for t in self.special) + ")") if self.special else None
        self.space = regex.compile(f"[{WHITE_SPACE}]+")
        letters = byte_letters()
        self.inner, self.final = [self.vocab[c] for c in letters], [self.vocab[c + self.suffix] for c in letters]

    def merge(self, word: str) -> list[int]:
        """Ids of one word: the best-ranked neighbours join first, the leftmost of equals."""
        ranks, joined = self.ranks, self.joined
        raw = word.encode("utf-8")
        symbols = [self.inner[b] for b in raw]
        symbols[-1] = self.final[raw[-1]]
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        # A queue entry is one number, the rank above the place, so that numbers sort as pairs would.
        queue = [ranks[pair] << 32 | i for i in range(end - 1) if (pair := symbols[i] << 32 | symbols[i + 1]) in ranks]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            if j >= end or ranks.get(symbols[i] << 32 | symbols[j]) != rank:
                continue  # stale: one of the two has joined another symbol since
            symbols[i], symbols[j] = joined[rank], -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (found := ranks.get(symbols[i] << 32 | symbols[k])) is not None:
                    heapq.heappush(queue, found << 32 | i)
            if (h := before[i]) >= 0 and (found := ranks.get(symbols[h] << 32 | symbols[i])) is not None:
                heapq.heappush(queue, found << 32 | h)
        return [s for s in symbols if s >= 0]

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if len(self.known) >= 2 * REMEMBERED:
            self.known.clear()
        # Lowered letter by letter: a final sigma is no special case.
        plain = piece.lower() if piece.isascii() else unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        ids = b""
        for word in self.word.findall(plain):
            if (found := self.known.get(word)) is None:
                found = self.known[word] = array("i", self.merge(word)).tobytes()
            ids += found
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self.marks and "<" in text and self.marks.search(text):
            parts = self.marks.split(text)
            return b"".join(np.int32(self.special[p]).tobytes() if i % 2 else self.encode(p) for i, p in enumerate(parts))
        odd = any(c in text for c in "\x1c\x1d\x1e\x1f")  # white space to str.split alone
        return b"".join(map(self.__getitem__, self.space.split(text) if odd else text.split()))

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.strings.__getitem__, ids))


def encode_and_decode(docs: DataFrame, tokenizer_file: str, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep`` of every document, then token_ids and decoded.

    Ids equal those of the file's own tokenizer without added start and end tokens; ``decoded`` joins
    the vocabulary strings of the ids. A null or blank text has no ids. The file is read where the
    job is started and travels with the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        # A Python worker keeps the value between its tasks, and with it the pieces encoded so far.
        shared = docs.sparkSession.sparkContext.broadcast({"model": json.load(f)})

    def run(texts: pa.Array) -> list[pa.Array]:
        encoder = shared.value.get("encoder")
        if encoder is None:
            encoder = shared.value["encoder"] = Encoder(shared.value.pop("model"))
        ids = [np.frombuffer(encoder.encode(t or ""), dtype=np.int32) for t in texts.to_pylist()]
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids))),
                pa.array([encoder.decode(x.tolist()) for x in ids], pa.string())]

    fields = [T.StructField(textmap.fresh_name(docs, "token_ids"), T.ArrayType(T.IntegerType())),
              T.StructField(textmap.fresh_name(docs, "decoded"), T.StringType())]
    return textmap.map_text(docs, text_col, keep, fields, run, slice_bytes=4 << 20)
