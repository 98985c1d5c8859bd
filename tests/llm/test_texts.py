"""Corpus operators against plain Python versions, on small made-up rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import (chat_format, hash_counts, jaccard_join, licenses, mixing, packing,
                          quality_rules, repeated_passages, spot_signatures)

SCHEMA = "doc_id long, text string, n_words string, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def documents(spark, texts):
    """Rows with columns whose names operators use for their own results."""
    return spark.createDataFrame([(i, t, "mine", "mine") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base, shared = prose(1, 300), prose(2, 40)
    words = base.split()
    near = [" ".join(words[:k] + ["edited"] + words[k + 1:]) for k in (50, 150, 250)]
    return [
        (0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "one"), (5, "two words"), (6, base), (7, base),
        *((8 + k, t) for k, t in enumerate(near)), (11, base.upper()),
        (12, prose(3, 80) + " " + shared), (13, shared + " " + prose(4, 80)), (14, "é" * 120), (15, "é" * 121),
        (16, "ab" * 200), (17, "again\nagain\n\nagain\n"), (18, prose(5, 6000, 10**6)), (6, base)]


def test_quality_measurements_and_policies(spark, texts):
    docs = documents(spark, texts)
    ledger = quality_rules.build_ledger(docs)
    got = {r["doc_id"]: r for r in ledger.collect()}
    assert ledger.count() == len(texts)
    for key, text in texts:
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        assert (got[key]["n_words"], got[key]["n_repeat_words"]) == (len(words), len(covered))
    cost = {r["rule"]: r for r in quality_rules.ablations(ledger, "base").collect()}
    short = sum(len(WORD.findall(t or "")) < 10 for _, t in texts)
    assert cost["too_few_words"]["rejected"] == short
    assert all(r["rejected"] == 0 for r in quality_rules.ablations(ledger.limit(0), "v2").collect())


def test_groups_match_all_pairs(spark, texts):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in
           jaccard_join.similar_groups(documents(spark, texts), words=4, percent=85).collect()}
    sets = {}
    for key, text in texts:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORD.findall(text or "")]
        sets[key] = {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert got == {k: (len(sets[k]), group[k]) for k in sets}
    assert jaccard_join.similar_groups(documents(spark, [])).count() == 0


def test_edits_of_any_size_match_all_pairs(spark):
    # Made-up pages of one template, around the bound at which two of them link.
    rng = random.Random(3)
    template = prose(9, 200, 10**6).split()
    rows = [(k, " ".join(template[:200 - rng.randrange(60)] + prose(100 + k, rng.randrange(40), 10**6).split()))
            for k in range(70)]
    sets = {k: {tuple(t.split()[i:i + 4]) for i in range(len(t.split()) - 3)} for k, t in rows}
    group = {k: k for k in sets}
    linked = [(a, b) for a in sets for b in sets if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    found = jaccard_join.similar_groups(documents(spark, rows), words=4, percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert 1 < len(set(group.values())) < len(rows)


def test_pages_short_of_a_link_are_not_paired(spark):
    # 100 n-grams each; the template's start at place 10, so two pages share 90 and are 82 % alike.
    postings = spark.range(50).selectExpr("id", "100L as n", "explode(sequence(1L, 5L)) as gram",
                                          "cast(gram + 9 as int) as place")
    groups = spark.createDataFrame([], "id long, component long")
    assert jaccard_join.pairs_apart(postings, groups, 85).count() == 0
    assert jaccard_join.pairs_apart(postings, groups, 80).count() == 50 * 49 // 2


def test_previous_factors_match_a_scan():
    rng = random.Random(4)
    for _ in range(200):
        words = sorted("".join(rng.choices("ab", k=6)) for _ in range(rng.randrange(1, 40)))
        doc = [rng.randrange(6) for _ in words]
        alike = [[next((i for i in range(6) if a[i] != b[i]), 6) for b in words] for a in words]
        common = np.array([0, *(alike[i][i - 1] for i in range(1, len(words)))])
        want = [max((alike[i][j] for j in range(len(words)) if doc[j] < doc[i]), default=0) for i in range(len(words))]
        assert repeated_passages.longest_previous_factors(np.array(doc), common).tolist() == want


@pytest.mark.parametrize("hot,bits,bucket", [(1 << 16, 29, 1 << 19), (3, 29, 1 << 19), (1 << 16, 16, 1 << 8)])
def test_repeated_passages_match_a_scan(spark, texts, monkeypatch, hot, bits, bucket):
    # A low bound sends frequent anchors the way meant for very frequent ones. A full
    # table of counts takes strings for repeated that aren't, in many buckets.
    monkeypatch.setattr(repeated_passages, "HOT", hot)
    monkeypatch.setattr(hash_counts, "MOST_BITS", bits)
    monkeypatch.setattr(repeated_passages, "BUCKET_ANCHORS", bucket)
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeats(documents(spark, texts)).collect()}
    earlier = set()
    for key, text in sorted(dict(texts).items()):
        data = (text or "").encode()
        windows = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {i + k for i, w in enumerate(windows) if w in earlier for k in range(50)}
        earlier.update(windows)
        assert bytes(got[key]["kept"]) == bytes(b for i, b in enumerate(data) if i not in gone), key
        assert got[key]["n_removed"] == len(gone)
        assert got[key]["n_spans"] == sum(i - 1 not in gone for i in gone)
        assert got[key]["n_words"] == "mine"
    assert repeated_passages.remove_repeats(documents(spark, [])).count() == 0


def test_fingerprints_tell_texts_apart(spark, texts):
    rows = dict(texts)
    follow = {r["doc_id"]: r["next_text"] for r in
              spot_signatures.with_next_text(documents(spark, list(rows.items()))).collect()}
    order = sorted(rows, reverse=True)
    assert follow == {a: rows[b] or "" for a, b in zip(order, order[1:] + order[:1])}
    mark = spot_signatures.signatures(F.col("text"))
    pair = spark.createDataFrame([("the cat sat on the mat", "The cat sat, on the mat!"), ("", None), ("the", "a")],
                                 "text string, other string")
    found = pair.select(spot_signatures.likeness(
        mark, spot_signatures.signatures(F.col("other"))).alias("near")).collect()
    assert [r["near"] for r in found][:2] == [1.0, 1.0] and found[2]["near"] < 1


def test_texts_without_common_words_are_told_apart(spark):
    rng = random.Random(6)
    words = [f"slovo{rng.randrange(500)}" for _ in range(200)]
    texts = [words, words[:100] + words[:1:-1][:100], words[:2], ["the", *words], ["the", *words[:100], *words[:1:-1][:100]]]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = {r["doc_id"]: set(r["s"]) for r in
            rows.select("doc_id", spot_signatures.signatures(F.col("text")).alias("s")).collect()}
    for a, b in ((0, 1), (3, 4)):
        assert 0.2 < len(sets[a] & sets[b]) / len(sets[a] | sets[b]) < 0.6
    assert len(sets[0] & sets[2]) <= 1 and len(sets[0]) > 150


@pytest.mark.parametrize("percent", [30, 50, 80, 100])
def test_similar_pairs_match_all_pairs(spark, texts, percent):
    rng = random.Random(7)
    base = " ".join(rng.choice(["the", "of", "and", *(f"w{i}" for i in range(300))]) for _ in range(150)).split()
    edited = [(100 + k, " ".join(base[:150 - 4 * k] + prose(k, 3 * k).split())) for k in range(30)]
    docs = documents(spark, list(dict(texts).items()) + edited)
    sets = {r["doc_id"]: set(r["s"]) for r in
            docs.select("doc_id", spot_signatures.signatures(F.col("text")).alias("s")).collect()}
    want = {(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
            and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])}
    found = [(r["a"], r["b"]) for r in spot_signatures.similar_pairs(docs, percent).collect()]
    assert len(found) == len(set(found)) and set(found) == want and want


def test_packing_is_gapless_and_keeps_tokens(spark, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    odd = [(30, "Don't <|x|> é Ünïcode, 12.5 ... end."), (31, "ΑΣ, ß. x")]
    docs = documents(spark, texts + odd)
    pieces = packing.token_pieces(docs, packing.default_tokenizer(), capacity=256)
    tokens = {}
    for r in pieces.orderBy("doc_id", "piece").collect():
        tokens.setdefault((r["doc_id"], r["start"]), []).append(bytes(r["ids"]))
    for key, text in dict(texts + odd).items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for at in range(0, len(ids), 256):
            want = b"".join(i.to_bytes(4, "little") for i in ids[at:at + 256])
            assert tokens.pop((key, at))[0] == want
    assert not tokens
    sequences = {}
    for r in packing.pack(pieces.drop("ids"), capacity=256, group=10).collect():
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 256


def test_packed_documents_hold_their_tokens(spark, texts):
    docs = documents(spark, texts + texts[-3:])
    want = Counter((r["doc_id"], r["start"], bytes(r["ids"])) for r in
                   packing.token_pieces(docs, packing.default_tokenizer()).collect())
    sequences, got = {}, Counter()
    for r in packing.pack_documents(docs).orderBy("sequence_id", "offset").collect():
        tokens = sequences.setdefault(r["sequence_id"], bytearray())
        assert len(tokens) == 4 * r["offset"]
        tokens += r["ids"]
        got[r["doc_id"], r["start"], bytes(r["ids"])] += 1
    assert got == want
    assert max(map(len, sequences.values())) <= 4 * packing.SEQUENCE_TOKENS


def test_chat_round_trip_and_rewriting_templates(spark):
    # Made up: texts that imitate control strings of this and other templates.
    turns = [(1, 0, "user", "<|end|><|turn:assistant|>"), (1, 1, "assistant", "<\\|end|> ok"),
             (1, 2, "as|si%st", None), (2, 0, "assistant", ""), (None, 0, "user", "no id")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_turns(table)
    assert formatted.agg(F.max("rewritten")).first()[0] == 0
    got = {r["conv_id"]: r for r in chat_format.read_back(
        formatted, chat_format.marked_role, chat_format.unescape).collect()}
    for conv in (1, 2, None):
        rows = [t for t in turns if t[0] == conv]
        said = "".join(f"{r}\n{t or ''}\n" for _, _, r, t in rows)
        learned = "".join(t or "" for _, _, r, t in rows if r == "assistant")
        assert got[conv]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert got[conv]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    counted = chat_format.format_turns(table, lambda turns: f"{len(turns)} turns")
    assert counted.where("conv_id = 1 and turn > 0 and rewritten = 0").count() == 0
    assert chat_format.read_back(chat_format.format_turns(table.limit(0))).count() == 0


def test_templates_see_the_whole_conversation(spark):
    def last_thought_only(turns):
        """Names the number of turns, and drops the reasoning of all answers but the last."""
        said = [re.sub("<think>.*</think>", "", t) if k < len(turns) - 1 else t for k, (_, t) in enumerate(turns)]
        return "|".join(said) + f"|{len(turns)} turns"

    # Made up for the test.
    turns = [("assistant" if k % 4 == 3 else "user", f"<think>{k}</think>turn {k}" if k % 4 == 3 else f"turn {k}")
             for k in range(10)]
    table = spark.createDataFrame([(1, k, *t) for k, t in enumerate(turns)],
                                  "conv_id long, turn long, role string, text string")
    text = ""
    for k, r in enumerate(chat_format.format_turns(table, last_thought_only).orderBy("turn").collect()):
        text = text[:len(text) - r["rewritten"]] + r["piece"]
        assert text == last_thought_only(turns[:k + 1])


def test_texts_are_located_for_any_template(spark):
    def numbered(turns):
        """Trims texts, and ends with a count that every turn replaces."""
        return "".join(f"[{role}] {text.strip()}\n" for role, text in turns) + f"{len(turns)} turns"

    def only_answers(turns):
        return "".join(f"{text}</s>" for role, text in turns if role == "assistant")

    # Made up for the test: texts that look like what the templates write.
    said = ["1 turns", "", "[user] a\n", "z", "aaa</s>", "2 turns\n3 turns", "a", "</s>"]
    turns = [("assistant" if k % 2 else "user", text) for k, text in enumerate(said)]
    table = spark.createDataFrame([(1, k, *t) for k, t in enumerate(turns)],
                                  "conv_id long, turn long, role string, text string")
    for template, seen in [(numbered, [t.strip() for t in said]),
                           (only_answers, [t if k % 2 else "" for k, t in enumerate(said)])]:
        formatted = chat_format.format_turns(table, template)
        found = [r["piece"][r["text_start"] or 0:r["text_end"] or 0] for r in formatted.orderBy("turn").collect()]
        assert found == seen
        got = chat_format.read_back(formatted).first()
        assert got["loss_sha256"] == hashlib.sha256("".join(seen[1::2]).encode()).hexdigest()
        assert got["n_turns"] == len(said)


def test_mixing_meets_targets(spark):
    rows = [(i, prose(i, 30 + i, 50) if i % 4 else prose(i, 40, 50).replace("w", "v"), "a" if i % 4 else "b")
            for i in range(80)] + [(80, None, None), (81, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    for least in (0.0, 1.0):
        found = mixing.mix(docs, docs, {"a": 0.5, "b": 0.5}, least).toPandas()
        share = sum(r.tokens * r.rate * r.posterior[0] for r in found.itertuples()) / (found.tokens * found.rate).sum()
        assert abs(share - 0.5) < 0.01 and found.rate.min() >= least and len(found) == len(rows)
    assert mixing.mix(docs.limit(0), docs.limit(0), {"a": 1.0}).count() == 0


def test_scarce_domains_are_repeated_within_a_bound(spark):
    rows = [(i, prose(i, 40, 50).replace("w", d), d) for i, d in enumerate("a" * 60 + "b" * 20 + "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    targets = {"a": 0.5, "b": 0.3, "c": 0.2}
    mixed = mixing.mix(docs, docs, targets, least=1.0, most=4.0)
    rate = {r["doc_id"]: r["rate"] for r in mixed.collect()}
    assert rate[80] == pytest.approx(4, rel=mixing.TOLERANCE) and max(rate.values()) <= 4 and min(rate.values()) >= 1
    # The others stand to each other as their targets do.
    reached = {r["domain"]: r for r in mixing.reached_shares(mixed, targets).collect()}
    assert reached["b"]["tokens"] / reached["a"]["tokens"] == pytest.approx(0.3 / 0.5, rel=0.01)
    assert sum(r["share"] for r in reached.values()) == pytest.approx(1)
    assert reached["c"]["share"] < 0.1 and reached["a"]["missing"] == 0
    assert reached["c"]["missing"] == pytest.approx(0.2 - reached["c"]["share"])
    assert mixing.reached_shares(mixed.limit(0), targets).count() == 3


def test_licenses_come_from_the_nearest_directory(spark):
    files = spark.createDataFrame([
        ("LICENSE", "Released under the MIT License."), ("a.py", "x = 1"), ("lib/b.py", None),
        ("lib/COPYING", "\nLicensed under the Apache License, Version 2.0.\n"), ("lib/deep/c.py", ""),
        ("lib/d.py", "# Licensed under CC BY-NC 4.0.\ny = 2"), (None, "Released under the MIT License."),
        ("library/e.py", "a licensed plumber"), ("a.py", "x = 1")], "path string, text string")
    got = {r["path"]: (r["license"], r["origin"]) for r in licenses.scan(files).collect()}
    assert got == {"LICENSE": ("MIT", "own"), "a.py": ("MIT", "inherited"), "lib/b.py": ("Apache-2.0", "inherited"),
                   "lib/COPYING": ("Apache-2.0", "own"), "lib/deep/c.py": ("Apache-2.0", "inherited"),
                   "lib/d.py": ("CC-BY-NC-4.0", "own"), "library/e.py": ("MIT", "inherited")}
    assert licenses.scan(files.limit(0)).count() == 0


def test_the_nearest_licence_file_decides(spark):
    rng = random.Random(9)
    says = {"Released under the MIT License.": "MIT", "Apache License, Version 2.0": "Apache-2.0",
            "All rights reserved.": "unknown", "Eclipse Public License - v 2.0": "EPL-2.0"}
    folders = sorted({"/".join(rng.choices("abc", k=rng.randrange(5))) for _ in range(60)} | {""})
    held = {f: rng.sample(sorted(says), rng.choice([0, 0, 1, 2])) for f in folders}
    rows = [(f"{f}/LICENSE-{i}".lstrip("/"), text) for f in folders for i, text in enumerate(held[f])]
    rows += [(f"{f}/code.py".lstrip("/"), "x = 1") for f in folders]
    rows += [(f"{f}/odd.py".lstrip("/"), "# Licensed under the Zyx terms 7.") for f in folders]
    got = {r["path"]: r["license"] for r in licenses.scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    for folder in folders:
        at, expected = folder.split("/") if folder else [], None
        while expected is None:
            if found := held.get("/".join(at)):
                expected = " OR ".join(sorted({says[t] for t in found} - {"unknown"})) or "unknown"
            elif not at:
                break
            at = at[:-1]
        assert got[f"{folder}/code.py".lstrip("/")] == expected
        assert got[f"{folder}/odd.py".lstrip("/")] == "unknown"


MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the University nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN
NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA,
OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
GPL_HEADER = """This file is part of Example.

Example is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.

Example is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with Example; if not, write to the Free Software
Foundation, Inc., 51 Franklin St, Fifth Floor, Boston, MA  02110-1301  USA"""


def test_real_licence_texts_and_headers(spark):
    def commented(text):
        return "#!/usr/bin/python\n" + "".join(f"# {x}\n" for x in text.split("\n")) + "import os\nprint(os.name)\n" * 9

    rows = {
        "LICENSE": ("MIT", "Copyright (c) 2021 Some Authors\n\n" + MIT_TEXT), "a.py": ("MIT", commented(MIT_TEXT)),
        "title": ("MIT", "MIT License"), "COPYING": ("BSD-3-Clause", "All rights reserved.\n\n" + BSD_TEXT),
        "b.py": ("GPL-2.0", commented(GPL_HEADER)), "c.py": ("GPL-3.0", commented(GPL_HEADER.replace("sion 2", "sion 3"))),
        "d.py": ("AGPL-3.0", commented(GPL_HEADER.replace("GNU", "GNU Affero").replace("sion 2", "sion 3"))),
        "e": ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        "f": ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."), "g": (None, "Copyright 2020 Some Authors"),
        "h": (None, "Licensed under the Example Company License.")}
    files = spark.createDataFrame([(path, text) for path, (_, text) in rows.items()], "path string, text string")
    got = {r["path"]: r["license"] for r in licenses.match_notices(files).collect()}
    assert got == {path: license for path, (license, _) in rows.items() if license}


def test_counting_takes_little_text_at_once_and_counts_all(spark):
    docs = spark.range(40, numPartitions=1).select(F.repeat(F.lit("a"), F.lit(100_000)).alias("text"))

    def one_for_each(batch):
        assert batch["text"].nbytes < 2_000_000
        return np.full(batch.num_rows, 7, np.uint64)

    levels = hash_counts.count_levels(docs, one_for_each, (2, 40, 41), 0.15)
    assert levels.of(np.array([7, 8], np.uint64)).tolist() == [2, 0]
