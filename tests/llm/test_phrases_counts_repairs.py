"""Phrase mining, token counts and conversation repair against brute force and the tokenizers library.

All texts and chat turns here are made up for the tests.
"""

import heapq
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from lieux.llm import chat_repair, jobs, phrases, token_counts

DOC = "doc_id long, text string, lang string, phrase string, n_tokens string"


def phrase_rows(rows, least, covered):
    """The rules of phrase mining in plain Python: {(lang, phrase): (a, l, r, n, score)}."""
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = {}
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= covered * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            cuts = [(2000000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            out[lang, " ".join(p)] = (a, found[p[:k]], found[p[k:]], sizes[lang], score)
    return out


@pytest.mark.parametrize("slice_bytes", [4 << 20, 40])
def test_phrases_equal_brute_force(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(phrases, "SLICE_BYTES", slice_bytes)
    rnd = random.Random(2)
    words = ["la", "Tour", "tour", "été", "Eiffel", "\x00", "\x01", "a-b", "日本", "\xa0", "x"]
    rows = [(None, "fr"), ("", "fr"), (" \t ", None), ("...", ""), ("one", "xx"), ("la Tour Eiffel", None)]
    for _ in range(150):
        text = "".join(rnd.choice(words) + rnd.choices([" ", "\t ", ", ", ".", "\n", "\r\n"], [30, 3, 1, 1, 1, 1])[0] for _ in range(rnd.randrange(1, 30)))
        rows += [(text + rnd.choice(["", "la tour eiffel!", "bon appétit et bonne route"]), rnd.choice(["fr", "fr", "en", "", None]))] * rnd.choice([1, 1, 1, 6])
    docs = spark.createDataFrame([(i, t, lang, "clash", None) for i, (t, lang) in enumerate(rows)], DOC).repartition(5)
    got = phrases.mine_phrases(docs, least=8).collect()
    want = phrase_rows(rows, 8, 80)
    assert len(want) > 100 and {(r["lang"], r["phrase"]): tuple(r)[2:] for r in got} == want and len(got) == len(want)


def test_phrases_of_an_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], DOC)).collect() == []


def test_phrase_job_ranks_each_language(spark, small):
    got = jobs.document_phrases(spark, small, best=50).collect()
    rows = [(r["text"], r["lang"]) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    want = defaultdict(list)
    for (lang, phrase), (a, left, right, n, score) in phrase_rows(rows, 30, 80).items():
        want[lang].append((-score, -a, phrase.encode(), left, right, n))
    assert want and {(r["lang"], r["rank"]): (-r["score"], -r["a"], r["phrase"].encode(), r["l"], r["r"], r["n"]) for r in got} == {
        (lang, i): row for lang, found in want.items() for i, row in enumerate(sorted(found)[:50], 1)}


def test_token_counts_equal_the_library(spark, small):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    library.no_truncation()
    library.no_padding()
    texts = [None, "", " \n\t", "a", "don't we'll", "ΟΔΟΣ Σ", "été ́x", "<|endoftext|>a<|startoftext|> <|endof", "a\x1cb\x1fc", "日本語 🙂👍🏽 ½", "İstanbul",
             "aa" * 5000 + " " + "ab" * 3000, "the " * 3000, "x<|endoftext|>" * 50]
    texts += [r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    docs = spark.createDataFrame([(i, t, None, None, "clash") for i, t in enumerate(texts)], DOC)
    got = token_counts.count_tokens(docs, file, ["doc_id", "n_tokens"]).collect()
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["_n_tokens"] for r in got} == want and {r["n_tokens"] for r in got} == {"clash"}
    counted = {r["doc_id"]: tuple(r)[1:] for r in jobs.document_token_counts(spark, small).collect()}
    for r in spark.read.parquet(f"{small}/documents.parquet").collect():
        n = len(library.encode(r["text"] or "", add_special_tokens=False).ids)
        assert counted[r["doc_id"]] == (len((r["text"] or "").encode()), n, n > 2048)


def cheapest(rows):
    """Cost and edits by trying states in order of (cost, edits)."""
    following = {"": "su", "s": "u", "u": "a", "a": "u"}
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, last = heapq.heappop(queue)
        if i == len(rows) and last in ("", "a"):
            return cost, edits
        if (i, last) in done:
            continue
        done.add((i, last))
        made = following[last][-1]
        steps = [(cost + 3, edits + "I", i, made)]
        if i < len(rows):
            steps.append((cost + 4, edits + "D", i + 1, last))
            if rows[i] != "x":
                role, cut = rows[i].lower(), 3 * rows[i].isupper()
                steps.append((cost + cut + 3, edits + "R", i + 1, made))
                if role in following[last]:
                    steps.append((cost + cut, edits + "K", i + 1, role))
        for entry in steps:
            heapq.heappush(queue, entry)


def test_edits_are_the_first_of_the_cheapest():
    rnd = random.Random(4)
    for n in [*range(12)] * 60 + [49, 50, 51, 52, 100, 101, 102, 777]:
        rows = "".join(rnd.choices("suaoxSUAO", [2, 6, 6, 1, 2, 1, 2, 2, 1], k=n))
        assert chat_repair.cheapest_edits(rows) == cheapest(rows), rows


def test_conversations_are_repaired(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 3, "user", "Where?"), (2, 3, "user", "Where?"), (2, 7, "assistant", "Over there"), (2, 8, "assistant", " \n"),
        (3, None, "assistant", "Late."), (3, 5, None, "Who?"), (3, 6, "user", None),
        (4, 1, "user", ""), (None, 1, "user", "One."), (None, 2, "assistant", "Two.\n"),
        (5, 1, "user", "A."), (5, 2, "user", "B."), (5, 3, "user", "C.\u0085"),
    ]
    got = chat_repair.repair_conversations(spark.createDataFrame(
        [(*t, "clash") for t in turns], "conv_id long, turn long, role string, text string, cost string"))
    assert {r["conv_id"]: (*tuple(r)[1:8], [tuple(t) for t in r["repaired"]]) for r in got.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello!")]),
        2: (3, 1, 1, 1, 2, 11, "KDKD", [("user", "Where?"), ("assistant", "Over there")]),
        3: (0, 1, 0, 0, 2, 10, "RRD", [("user", "Late."), ("assistant", "Who?")]),
        4: (0, 1, 0, 0, 0, 4, "D", []),
        None: (0, 0, 0, 0, 0, 0, "KK", [("user", "One."), ("assistant", "Two.\n")]),
        5: (0, 0, 0, 1, 2, 7, "KRD", [("user", "A."), ("assistant", "B.")]),
    }
    assert chat_repair.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []

