"""Personal data, ranked search and the manifest against plain Python versions."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.llm import lexical_search, merkle, personal_data

SCHEMA = "doc_id long, text string, spans string, score string"

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def scanned(text):
    """Spans of the four base kinds, by scanning the text once for each."""
    found = [("email", *m.span()) for m in EMAIL.finditer(text)]
    found += [("ip", *m.span()) for m in ADDRESS.finditer(text)
              if all(float(p) <= 255 for p in m.group().split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m.group())
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text)
              if 10 <= len(re.sub("[^0-9]", "", m.group())) <= 15]
    return sorted(found, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


# Made up for the test: none of these belongs to a person.
PERSONAL = ["a@b.c@d.e", "x@y@mail.example.com", "1.2.3.4.5.6.7.8", "1.2.3", "300.1.1.1.9", "001.002.003.0004",
            "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999 .", "+1+2 345 678 90 12", "@@", "+", "é@é.é",
            "user.name+tag@mail-1.example.co.uk.", "9" * 4400, "4" * 16 + ".1.1.1"]


def test_base_kinds_match_a_scan_of_the_text():
    rng = random.Random(3)
    pieces = PERSONAL + list("0123456789.+-@ ()aé") * 3
    for text in PERSONAL + ["".join(rng.choices(pieces[:-1], k=rng.randrange(1, 40))) for _ in range(3000)]:
        got = [s for s in personal_data.find(text) if s[0] in personal_data.BASE_KINDS]
        assert got == scanned(text), text


@pytest.mark.parametrize("text, kind, value", [
    ("IBAN: DE89 3704 0044 0532 0130 00 AND more", "account", "DE89 3704 0044 0532 0130 00"),
    ("Account no. 1234-5678 was closed", "account", "1234-5678"),
    ("see https://forum.example.org/users/jane.doe, please", "profile", "https://forum.example.org/users/jane.doe"),
    ("ftp://jane:pw@files.example.org/x", "profile", "ftp://jane:pw@files.example.org/x"),
])
def test_cues_and_schemes_lead_to_more(text, kind, value):  # made-up accounts and names
    assert (kind, value) in [(k, text[s:e]) for k, s, e in personal_data.find(text)]


def test_plain_links_and_words_are_left_alone():
    for text in ["https://example.org/docs/a.html", "accountant 123456", "a good account of 12 days", "v1.2.3"]:
        assert personal_data.find(text) == []


def test_personal_data_of_odd_rows(spark):
    rows = [(1, None, "mine", "mine"), (2, "", "mine", "mine"), (3, "Ünï a@b.cc 10.0.0.1", "mine", "mine"),
            (3, "Ünï a@b.cc 10.0.0.1", "mine", "mine"), (None, "x " * 300_000 + "a@b.cc", None, None)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["doc_id", "text", "spans", "score"]
    got = [(r["doc_id"], [tuple(s) for s in r["spans"]]) for r in found.collect()]
    both = [("email", 4, 10), ("ip", 11, 19)]
    assert got == [(1, []), (2, []), (3, both), (3, both), (None, [("email", 600_000, 600_006)])]
    counted = personal_data.digest_spans(found).where("doc_id = 3").first()
    assert counted[1:5] == (1, 1, 0, 0) and counted["spans"] == "email:4:10,ip:11:19"
    assert counted["base_sha256"] == digest("email:4:10,ip:11:19")
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(found).collect()}
    assert clean[1] is None and clean[3] == "Ünï <email> <ip>" and clean[None].endswith("x <email>")
    assert personal_data.find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, items, k):
    """Every document scored for every item."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    result = []
    for item, text in items:
        scores = []
        for i, c in counts:
            length = 25 + 75 * sum(c.values()) * n_docs // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in terms(text) if c[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        result += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result)


def test_search_matches_scoring_every_document(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"W{int(rng.paretovariate(0.5))}é" for _ in range(3000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 60)))) for i in range(600)]
    docs += [(600 + i, docs[7][1]) for i in range(15)] + [(700, None), (701, ""), (702, " .,"), (None, docs[3][1]),
                                                         (703, "w1é " * 50_000)]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(30)]
    items += [(50, docs[7][1]), (51, None), (52, "nowhere"), (53, "w1é"), (53, "w1é W2é w2É")]
    monkeypatch.setattr(lexical_search, "BATCH_BYTES", 2_000)
    rows = spark.createDataFrame([(i, t, "mine", "mine") for i, t in docs], SCHEMA).repartition(3)
    sought = spark.createDataFrame(items, "item_id long, text string")
    for size in (lexical_search.BLOCK_CHARS, 500):
        got = lexical_search.search(rows, sought, 10, size).collect()
        assert sorted(map(tuple, got)) == ranked(docs, items, 10)
    assert lexical_search.search(rows.limit(0), sought).count() == 0
    assert lexical_search.search(rows, sought.limit(0)).count() == 0


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climbed(level):
    """All levels of one tree, and for each leaf the nodes it passes with its siblings."""
    levels = [level]
    while len(levels[-1]) > 1:
        row = levels[-1]
        levels.append([digest(*row[i:i + 16]) for i in range(0, len(row), 16)])
    return levels


def siblings(levels, i):
    found = []
    for row in levels[:-1]:
        start = i // 16 * 16
        found += row[start:i] + row[i + 1:start + 16]
        i //= 16
    return found


def test_manifest_matches_trees_built_in_memory(spark):
    rng = random.Random(5)
    sizes = {None: 1, "": 17, "a": 4_500, "b": 16, "é": 300, **{f"s{i:02}": 1 for i in range(20)}}
    rows = [(i * 7 % 10_007, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rng.shuffle(rows)
    records = (spark.createDataFrame([(i, s, "mine") for i, s in rows], "doc_id long, source string, leaf string")
               .withColumn("leaf", merkle.record_digest(F.col("doc_id"), F.col("source")))
               .withColumn("found", F.when(F.col("doc_id") % 5 == 0, F.sha2(F.lit("changed"), 256))))
    got = {r["doc_id"]: r for r in merkle.verify(records).collect()}
    assert len(got) == len(rows)
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees, members = {}, {}
    for s in order:
        members[s] = sorted(i for i, own in rows if own == s)
        trees[s] = climbed([digest(f"{len(str(i))}:{i}", "-" if s is None else f"{len(s.encode())}:{s}")
                            for i in members[s]])
    top = climbed([trees[s][-1][0] for s in order])
    for g, s in enumerate(order):
        for place, i in enumerate(members[s]):
            r = got[i]
            assert (r["leaf"], r["subroot"], r["root"]) == (trees[s][0][place], trees[s][-1][0], top[-1][0])
            assert r["proof_sha256"] == digest(*siblings(trees[s], place), *siblings(top, g))
            assert r["verified"] == (r["folded_root"] == r["root"]) == (i % 5 != 0)
    # One changed leaf, followed to the root by building the trees again.
    i = next(i for i in members["a"] if i % 5 == 0)
    level = list(trees["a"][0])
    level[members["a"].index(i)] = digest("changed")
    again = climbed([climbed(level)[-1][0] if s == "a" else trees[s][-1][0] for s in order])
    assert got[i]["folded_root"] == again[-1][0]


def test_manifest_of_few_and_repeated_rows(spark):
    schema = "doc_id long, source string, leaf string, found string"
    assert merkle.verify(spark.createDataFrame([], schema)).count() == 0
    leaf = digest("x")
    alone = merkle.verify(spark.createDataFrame([(None, None, leaf, None)], schema)).first()
    assert (alone["subroot"], alone["root"], alone["folded_root"], alone["verified"]) == (leaf, leaf, leaf, True)
    assert alone["proof_sha256"] == digest()
    twice = merkle.verify(spark.createDataFrame([(1, "a", leaf, leaf)] * 2, schema)).collect()
    assert len(twice) == 2 and {r["root"] for r in twice} == {digest(leaf, leaf)} and all(r["verified"] for r in twice)
