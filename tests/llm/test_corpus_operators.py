"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows with odd cases.

All texts, credentials and chat turns here are made up for the tests.
"""

import collections
import hashlib
import os
import random
import re
from importlib import resources

import numpy as np
import pytest
from pyspark.sql import functions as F

from lieux.llm import (bpe, chat_tree, decontamination, language_id, license_templates, near_duplicates, neighbours,
                       secrets_scan, sharding, toxicity)
from lieux.llm.fm_index import FMIndex

DOC = "doc_id long, text string, source string, n_words string"
WORDS = [a + b for a in "ba ce di fo gu la me ni".split() for b in "ra te vi so lu xe".split()]


def document_rows(spark, texts, sources=None):
    """Documents with a column whose name clashes with a result's."""
    return spark.createDataFrame([(i, t, (sources or {}).get(i, f"s{i}"), "clash") for i, t in enumerate(texts)], DOC)


def prose(rnd, n):
    return " ".join(rnd.choices(WORDS, k=n))


def test_near_duplicates_equal_all_pairs(spark):
    rnd = random.Random(3)
    texts = [None, "", " \t", "one two", "One TWO", "one two three"]
    for _ in range(12):
        base = prose(rnd, 60).split()
        for edits in (0, 0, 1, 2, 3, 3, 4):  # similarities on both sides of the threshold
            copy = list(base)
            for at in rnd.sample(range(60), edits):
                copy[at] = rnd.choice(WORDS)
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = near_duplicates.near_duplicate_components(document_rows(spark, texts), n_words=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


PAIR_ROWS = "key long, rep long, n_shingles long, bits array<long>, component long, cluster long"


def test_buckets_split_by_size_lose_no_pair(spark):
    sizes = [1, 2, 4, 5, 8, 10, 64, 79, 80, 100, 101, 125, 126, 1000, 1250, 1251]
    rows = [(k, i, n, [7] * 4, i, i // 2) for k in (1, 2) for i, n in enumerate(sizes)]
    got = near_duplicates.pairs_across_clusters(spark.createDataFrame(rows, PAIR_ROWS), 80).collect()
    want = {(i, j) for i, x in enumerate(sizes) for j, y in enumerate(sizes[:i]) if i // 2 != j // 2 and 100 * min(x, y) >= 80 * max(x, y)}
    assert sorted((max(r["a"], r["b"]), min(r["a"], r["b"])) for r in got) == sorted(want)


@pytest.mark.parametrize("block_chars", [20_000_000, 300])
def test_contamination_equals_brute_force(spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    rnd = random.Random(5)
    items = [prose(rnd, n) for n in (30, 20, 13, 14, 5, 1)] + [None, "...", ""]
    texts = [None, "", "!?", items[0], f"{prose(rnd, 30)} {items[1].upper()}, {prose(rnd, 9)}", items[4], prose(rnd, 400) + " " + items[2],
             " ".join(items[0].split()[4:20]) * 2, prose(rnd, 50)]
    windows = collections.defaultdict(set)
    for k, item in enumerate(items):
        w = re.findall("[a-z]+", (item or "").lower())
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i:i + 13])].add(str(k))
    want = {}
    for i, t in enumerate(texts):
        w = re.findall("[a-z]+", (t or "").lower())
        hit, found = set(), set()
        for a in range(len(w)):
            for n in range(1, 14):
                if a + n <= len(w) and tuple(w[a:a + n]) in windows:
                    hit.update(range(a, a + n))
                    found |= windows[tuple(w[a:a + n])]
        want[i] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontamination.find_passages(document_rows(spark, texts), bench, ["doc_id"]).collect()
    assert {r[0]: (r[1], r[2], r[4], r[5]) for r in got} == want


def test_fm_index_locates_every_occurrence():
    rnd = np.random.default_rng(1)
    text = rnd.integers(0, 4, 500)
    index = FMIndex(text)
    for n in (1, 2, 5):
        phrase = rnd.integers(1, 4, (1, n))
        low, high = index.search(phrase, np.array([n]))
        want = [i for i in range(len(text) - n + 1) if (text[i:i + n] == phrase[0]).all()]
        assert sorted(index.locate(np.arange(low[0], high[0])).tolist()) == want


def test_license_templates(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "licensed under the terms of the apache license version 2.0",
             "Licensed under the Apache Licence, Version 2.0.", "Copyright 2020 some people. ALL RIGHTS RESERVED", "cc by, cc-by", None, "",
             "general public", "license"]
    got = license_templates.find_licenses(document_rows(spark, texts), ["doc_id"]).collect()
    labels = {r["doc_id"]: sorted((m["label"], m["start"], m["end"]) for m in r["matches"]) for r in got}
    assert labels == {0: [("apache-2.0", 0, 8)], 1: [("apache-2.0", 0, 11)], 2: [],
                      3: [("copyright-notice", 0, 7), ("reserved", 4, 7)], 4: [("cc-by", 0, 2), ("cc-by", 2, 4)], 5: [], 6: [], 7: [], 8: []}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED.  IN NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE."""


def test_whole_licenses_and_notices(spark):
    stored = {n: (resources.files("lieux.llm") / "licenses" / f"{n}.txt").read_text() for n in ("apache-2.0", "gpl-2.0", "gpl-3.0")}
    terms = {n: t[:t.index("END OF TERMS AND CONDITIONS") + 27] for n, t in stored.items()}
    notice = {n: t[t.index(a):t.index(b) + len(b)] for n, a, b in (
        ("apache-2.0", "Licensed under the Apache", "limitations under the License"), ("gpl-2.0", "This program is free software", "02110-1301 USA."),
        ("gpl-3.0", "This program is free software", "www.gnu.org/licenses/")) for t in [stored[n]]}
    two_clauses = BSD[:BSD.index("3. Neither")] + BSD[BSD.index("THIS SOFTWARE IS"):]
    # label, text, least words the match covers, and a mandatory word with what replaces it
    cases = [("mit", MIT, 160, "sublicense", "lease"), ("mit", MIT, 160, "DEALINGS", "DEEDS"), ("bsd", BSD, 200, "LOSS", "GAIN"),
             ("bsd", two_clauses, 170, "must reproduce", "may reproduce"), ("bsd", BSD, 200, "endorse", "sell"), ("apache-2.0", terms["apache-2.0"], 1300, "perpetual", "yearly"),
             ("gpl-2.0", terms["gpl-2.0"], 2400, "verbatim copies of the Program", "altered copies of the Program"),
             ("gpl-3.0", terms["gpl-3.0"], 4900, "irrevocable", "revocable"), ("apache-2.0", notice["apache-2.0"], 70, "Apache", "Other"),
             ("gpl-2.0", notice["gpl-2.0"], 80, "modify", "sell"), ("gpl-3.0", notice["gpl-3.0"], 80, "modify", "sell")]
    texts = [t for _, text, _, old, new in cases for t in (text, text.replace(old, new, 1))]
    assert len(set(texts)) > len(cases)
    got = {r["doc_id"]: r["matches"] for r in license_templates.find_licenses(document_rows(spark, texts), ["doc_id"]).collect()}
    for i, (label, _, least, _, _) in enumerate(cases):
        assert any(m["label"] == label and m["end"] - m["start"] >= least for m in got[2 * i]), (i, label)
        assert not any(m["label"] == label for m in got[2 * i + 1]), (i, label)


def test_secrets_equal_python_matches(spark):
    value = "a1B2c3D4e5F6"
    texts = [f'é😀 password = "{value}" and TOKEN:{value}x', "password: secret: abcdefghi", "AKIA" + "A1" * 6 + " AKIAshort", "0123456789abcdef" * 2 + "ff",
             None, "", "secret=" + "ab" * 20 + "\ntoken = short", *[f"api_key: {'example0' * 2}"] * 3]
    patterns = [("assign", r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
                ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]
    got = {r["doc_id"]: r for r in secrets_scan.scan(document_rows(spark, texts)).withColumn("all", secrets_scan.joined_spans("spans")).collect()}
    for i, t in enumerate(texts):
        want = sorted((m.start(), k, n, m.end()) for k, (n, p, g, least) in enumerate(patterns) for m in re.finditer(p, t or "") if len(m[g]) >= least)
        assert got[i]["all"] == ",".join(f"{n}:{a}:{b}" for a, _, n, b in want)
    assert (got[0]["n_live"], got[0]["n_copied"]) == (2, 0) and all((got[i]["n_live"], got[i]["n_copied"]) == (0, 1) for i in (7, 8, 9))


def test_private_keys_are_taken_whole(spark):
    rnd = random.Random(6)
    lines = [["".join(rnd.choices("ABCDwxyz0189+/", k=n)) for n in (64, 64, 22)] for _ in range(4)]  # made-up keys
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    whole = [f"{begin}\n" + "\n".join(k) + f"\n{end}" for k in lines]
    fields = f"{begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n" + "\n".join(lines[3])
    texts = [f"a {whole[0]} b", f"a {whole[1]} b", f"a {whole[2]} b", *[f"a {begin}\\n" + "\\n".join(lines[3]) + f"\\n{end} b"] * 2, f"a {begin}\n" + "\r\n".join(lines[3]) + f"\n{end} b",
             f"a {begin}\n" + "\n".join(lines[0]) + "\n\nNo end, but more text.", f"a {fields}\n", f"{begin} opens a key.", f"a {begin}\n{''.join(rnd.choices('ABCDwxyz0189+/', k=80000))}\n{end} b"]
    found = secrets_scan.scan(document_rows(spark, texts))
    masked = secrets_scan.mask(F.col("text"), F.col("spans"), F.col("examples"))
    got = {r[0]: tuple(r)[1:] for r in found.join(document_rows(spark, texts).select("doc_id", "text"), "doc_id").select("doc_id", masked, "n_live", "n_copied").collect()}
    assert got == {**{i: ("a [secret] b", 1, 0) for i in (0, 1, 2, 9)}, **{i: ("a [example secret] b", 0, 1) for i in (3, 4, 5)},
                   6: ("a [secret]\n\nNo end, but more text.", 1, 0), 7: ("a [secret]\n", 1, 0), 8: (texts[8], 0, 0)}


def test_only_random_looking_secrets_are_live(spark):
    digest = hashlib.sha256(b"a file").hexdigest()
    live = ["password = q7RkZ2vLx9", "AKIA" + "Q7RKZ2VLX9TB", f"api_key: {digest}", digest[:36]]  # made-up values
    dull = ["password = changeme", "token: xxxxxxxx12", "secret=11111111", digest, digest[:32], "AKIA" + "X" * 16]
    got = {r["doc_id"]: r for r in secrets_scan.scan(document_rows(spark, live + dull)).collect()}
    assert [got[i]["n_live"] for i in range(len(live + dull))] == [1] * len(live) + [0] * len(dull)
    assert all(r["spans"] and r["n_copied"] == 0 for r in got.values())


def test_shards_are_exact_and_repeatable(spark):
    rows = document_rows(spark, [f"t{i}" for i in range(1003)]).select("doc_id", "text")
    got = sharding.shuffle_into_shards(rows, "doc_id", 8).collect()
    by = collections.defaultdict(list)
    for r in got:
        by[r["shard"]].append(r["slot"])
    assert sorted(map(len, by.values())) == [125] * 5 + [126] * 3 and all(sorted(v) == list(range(len(v))) for v in by.values())
    assert sorted(got) == sorted(sharding.shuffle_into_shards(rows.repartition(5), "doc_id", 8).collect())
    matrix = sharding.communication_matrix([5, 0, 30, 7], 4, 1)
    assert matrix.sum(axis=1).tolist() == [5, 0, 30, 7] and matrix.sum(axis=0).tolist() == [11, 11, 10, 10]
    assert sharding.shuffle_into_shards(rows.limit(0), "doc_id", 8).count() == 0


def test_bpe_equals_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", " \n", "It's  ΟΔΟΣ Σ 2²½", "<|startoftext|>Hi<|endoftext|>", "a\x1cb", "é́ 🎉 İ", "x" * 5000, "hello hello world"]
    library = tokenizers.Tokenizer.from_file(path)
    for r in bpe.encode_and_decode(document_rows(spark, texts), path, ["doc_id"]).collect():
        ids = library.encode(texts[r[0]] or "", add_special_tokens=False).ids
        assert (r["token_ids"], r["decoded"]) == (ids, library.decode(ids, skip_special_tokens=False))


def test_chat_tree_reads_back_and_shares_beginnings(spark):
    hard = "\\### Assistant: </turn>\n ok \\"
    chats = {1: [("user", "hi"), ("assistant", "yes")], 2: [("user", "hi"), ("assistant", "no"), ("user", hard)], 3: [("user", "hi"), ("assistant", "yes")],
             4: [("user", None), ("odd: role", hard), ("assistant", "")]}
    rows = spark.createDataFrame([(c, i, r, t) for c, v in chats.items() for i, (r, t) in enumerate(v)], "conv_id long, turn long, role string, text string")
    nodes, paths = chat_tree.prefix_tree(rows)
    back = {r["conv_id"]: [(t["role"], t["text"]) for t in r["turns"]] for r in chat_tree.read_back(nodes, paths).collect()}
    assert back == {c: [(r, t or "") for r, t in v] for c, v in chats.items()}
    stream = nodes.orderBy("start").collect()
    assert len(stream) == 7 and all(a["start"] + a["length"] == b["start"] for a, b in zip(stream, stream[1:], strict=False))
    assert all(sum(s["end"] - s["start"] for s in n["attends"]) == n["position"] for n in stream)


def test_long_roles_are_read_back(spark):
    role = "long: role\\ " * 2000  # made up
    rows = spark.createDataFrame([(1, 0, role, "hi")], "conv_id long, turn long, role string, text string")
    back = chat_tree.read_back(*chat_tree.prefix_tree(rows)).first()
    assert (back["turns"][0]["role"], back["turns"][0]["text"]) == (role, "hi")


def test_chat_layout_equals_a_walk_of_the_tree(spark):
    rnd = random.Random(8)
    chats = {c: [(("user", "assistant")[i % 2], rnd.choice(["a", "bb"])) for i in range(rnd.randint(1, 7))] for c in range(40)}
    rows = spark.createDataFrame([(c, i, r, t) for c, v in chats.items() for i, (r, t) in enumerate(v)], "conv_id long, turn long, role string, text string")
    nodes, paths = (x.collect() for x in chat_tree.prefix_tree(rows))
    by_node, by_chat = {n["node"]: n for n in nodes}, collections.defaultdict(dict)
    for p in paths:
        by_chat[p["conv_id"]][p["depth"]] = by_node[p["node"]]
    assert len(nodes) == len({(*v[:i + 1],) for v in chats.values() for i in range(len(v))})
    for path in by_chat.values():
        merged, position = [], 0
        for depth in range(len(path)):
            n = path[depth]
            assert ([tuple(a) for a in n["attends"]], n["position"]) == (merged, position)
            joined = merged and merged[-1][1] == n["start"]
            merged = [*merged[:-1], (merged[-1][0], n["start"] + n["length"])] if joined else [*merged, (n["start"], n["start"] + n["length"])]
            position += n["length"]
    digests = {r["conv_id"]: r["layout_sha256"] for r in chat_tree.conversation_digests(rows).collect()}
    for c, path in by_chat.items():
        turns = [f"{n['start']} {n['position']} " + ",".join(f"{a}-{b}" for a, b in n["attends"]) for _, n in sorted(path.items())]
        assert digests[c] == hashlib.sha256("\n".join(hashlib.sha256(t.encode()).hexdigest() for t in turns).encode()).hexdigest()


def test_neighbours_reach_the_true_ones(spark):
    rnd = np.random.default_rng(2)
    points = rnd.normal(size=(3000, 16)).astype(np.float32)
    points[5] = points[9]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [1.0]]
    table = [(i, p.tolist()) for i, p in enumerate(points)] + [(3000 + i, v) for i, v in enumerate(odd)]
    rows = spark.createDataFrame(table, "vec_id long, embedding array<float>").repartition(2)
    found = collections.defaultdict(dict)
    for r in neighbours.nearest(rows, rows.where("vec_id % 100 = 0 or vec_id = 9"), share=0.2, least=300).collect():
        found[r["query_id"]][r["rank"]] = r["vec_id"]
    far = {q: ((points.astype(float) - points[q]) ** 2).sum(axis=1) for q in found}
    hits = sum(len({*np.argsort(d, kind="stable")[:11]} - {q} & {*found[q].values()}) for q, d in far.items())
    assert set(found) == {*range(0, 3000, 100), 9} and found[9][1] == 5 and hits >= 0.9 * 10 * len(found)


def test_queries_of_another_length_find_nothing(spark):
    table = [(i, [float(i), 1.0]) for i in range(20)] + [(100, [1.0, 2.0, 3.0])]
    rows = spark.createDataFrame(table, "vec_id long, embedding array<float>")
    assert neighbours.nearest(rows, rows.where("vec_id = 100")).count() == 0
    assert {r["vec_id"] for r in neighbours.nearest(rows, rows.where("vec_id in (0, 100)"), k=2).collect()} == {1, 2}


def test_languages_and_toxicity_on_held_out_texts(spark):
    rnd = random.Random(4)
    speech = {"aa": ["ba", "lo", "mi", "ra"], "bb": ["sch", "ung", "ein", "er"]}
    rows = [(i, " ".join("".join(rnd.choices(speech[lang], k=3)) for _ in range(30)), lang) for i in range(400) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 300"), "text", "lang", rows_per_language=150)
    odd = spark.createDataFrame([(1000, None, "aa"), (1001, "12 !?", "aa"), (1002, "", None)], docs.schema)
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.predict(docs.union(odd), model, ["doc_id"]).collect()}
    assert sum(got[i] == lang for i, _, lang in rows[300:]) >= 98 and {got[i] for i in (1000, 1001, 1002)} == {"und"}

    bad = ["vile", "nasty", "rotten"]
    texts = [(i, prose(rnd, 40) + (" " + " ".join(rnd.choices(bad, k=1 + i % 4)) if i % 5 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame([*texts, (9000, None), (9001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(7, None), (None, 1)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.grade(docs, toxicity.train(docs, labels), ["doc_id"]).collect()}
    assert all(got[i]["toxic"] == (i % 5 == 0) for i, _ in texts[400:]) and got[9000]["severity"] == got[9001]["severity"] == 0


def test_languages_of_a_few_copied_texts_are_learnt(spark):
    rnd = random.Random(9)
    speech = {"aa": ["ba", "lo", "mi", "ra"], "bb": ["sch", "ung", "ein", "er"]}
    texts = {lang: [" ".join("".join(rnd.choices(parts, k=3)) for _ in range(30)) for _ in range(n)] for (lang, parts), n in zip(speech.items(), (60, 6), strict=True)}
    rows = [(t, "aa") for t in texts["aa"]] + [(t, "bb") for t in texts["bb"] for _ in range(2000)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), "text", "lang", rows_per_language=60)
    fresh = document_rows(spark, [" ".join("".join(rnd.choices(speech[lang], k=3)) for _ in range(30)) for lang in ("aa", "bb") * 10])
    assert [r["lang_pred"] for r in language_id.predict(fresh, model, ["doc_id"]).orderBy("doc_id").collect()] == ["aa", "bb"] * 10
