"""How many tokens texts have, without making the tokens.

Merging two neighbours leaves one symbol fewer, so a word has as many tokens as it has bytes, less the
merges it allows. Works with files whose model ends words with a suffix and drops white space.
"""

from __future__ import annotations

import heapq
import json
import unicodedata

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lieux.llm import textmap
from lieux.llm.bpe import WHITE_SPACE, byte_letters

REMEMBERED_BYTES = 64 << 20  # text of words whose counts a worker keeps before it starts afresh
LONG = 200  # bytes from which a word is counted anew each time


class TokenCounter(dict):
    """Number of tokens of a piece of text without white space, counted when first asked for."""

    def __init__(self, tokenizer: dict):
        super().__init__()
        model = tokenizer["model"]
        self.letters, self.suffix = byte_letters(), model["end_of_word_suffix"] or ""
        pairs = (tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        steps = tokenizer["pre_tokenizer"]["pretokenizers"]
        self.word = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        special = [regex.escape(t["content"]) for t in tokenizer["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.space = regex.compile(f"[{WHITE_SPACE}]+")
        self.remembered = 0

    def merges(self, symbols: list[str]) -> int:
        """How often two neighbours of ``symbols`` join, the best-ranked first and the leftmost of equals."""
        ranks, end = self.ranks, len(symbols)
        following, preceding = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in ranks]
        heapq.heapify(heap)
        done = 0
        while heap:
            rank, i = heapq.heappop(heap)
            j = following[i]
            if j == end or ranks.get((symbols[i], symbols[j])) != rank:
                continue  # one of the two has joined another neighbour since
            done += 1
            symbols[i] += symbols[j]
            symbols[j] = ""
            k = following[i] = following[j]
            if k < end:
                preceding[k] = i
            for left, right in ((preceding[i], i), (i, k)):
                if left >= 0 and right < end and (rank := ranks.get((symbols[left], symbols[right]))) is not None:
                    heapq.heappush(heap, (rank, left))
        return done

    def __missing__(self, piece: str) -> int:
        # Lowered letter by letter: a final sigma is no special case.
        plain = piece.lower() if piece.isascii() else unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        count = 0
        for word in self.word.findall(plain):
            symbols = [self.letters[b] for b in word.encode("utf-8")]
            symbols[-1] += self.suffix
            count += len(symbols) - self.merges(symbols)
        if len(piece) < LONG:
            self.remembered += len(piece) + 100  # a dictionary entry takes about this much besides its text
            if self.remembered > REMEMBERED_BYTES:
                self.clear()
                self.remembered = 0
            self[piece] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token's string in it is one token."""
        if self.special and "<" in text and (found := len(self.special.findall(text))):
            return found + sum(map(self.count, self.special.split(text)))
        odd = any(c in text for c in "\x1c\x1d\x1e\x1f")  # white space to str.split alone
        return sum(map(self.__getitem__, self.space.split(text) if odd else text.split()))


def count_tokens(docs: DataFrame, tokenizer_file: str, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep`` of every document, then n_tokens (bigint).

    Counts equal those of the file's own tokenizer without added start and end tokens. A null, empty or
    blank text has none. Other columns are not read; where ``docs`` has a column n_tokens, the result's is
    named _n_tokens. The file is read where the job is started and travels with the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        # A Python worker keeps the value between its tasks, and with it the counts so far.
        shared = docs.sparkSession.sparkContext.broadcast({"file": json.load(f)})

    def run(texts: pa.Array) -> list[pa.Array]:
        if "counter" not in shared.value:
            shared.value["counter"] = TokenCounter(shared.value.pop("file"))
        count = shared.value["counter"].count
        return [pa.array([count(t) if t else 0 for t in texts.to_pylist()], pa.int64())]

    return textmap.map_text(docs, text_col, keep, [T.StructField(textmap.fresh_name(docs, "n_tokens"), T.LongType())], run, slice_bytes=4 << 20)
