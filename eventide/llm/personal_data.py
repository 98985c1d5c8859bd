"""Personal data in texts, found from anchors.

One automaton finds every character or word that personal data cannot do
without: at-signs, plus signs, digits, the schemes of links and cues such as
"IBAN" or "account". A small parser for each kind then expands from the anchor
to both boundaries and validates what lies between them. Text without anchors is
never looked at again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from eventide.llm.shared import read_documents

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "profile")
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

SCHEMES = ("http://", "https://", "ftp://")
CUES = ("account", "iban", "konto", "compte", "cuenta", "passport", "ssn", "customer id", "user id")

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])*")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LINK = re.compile(r"[^\s<>\"']+")
# A link names a person by credentials or by a path such as /users/name or /~name.
PERSON = re.compile(r"[^/@]+@[^/@]+|[^/]+/(?:.*/)?(?:(?:user|users|profile|people|in)/[^/?#]+|[~@][^/?#]+)")
AFTER_CUE = re.compile(r"(?: ?(?:number|no|nr|num)\b\.?)? ?[:#=]? ?(?=[A-Z0-9])")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9]){5,19}(?![0-9A-Za-z])")


@cache
def anchors() -> ahocorasick.Automaton:
    """Finds anchors; its values are (group, length)."""
    found = ahocorasick.Automaton()
    for mark in ("@", "+"):
        found.add_word(mark, (mark, 1))
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    for scheme in SCHEMES:
        found.add_word(scheme, ("link", len(scheme)))
    for cue in CUES:
        for spelling in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(spelling, ("cue", len(cue)))
    found.make_automaton()
    return found


def email_at(text: str, at: int, free: int) -> tuple[int, int] | None:
    """The address around the at-sign at ``at``, starting at ``free`` or later."""
    start = at
    while start > free and text[start - 1] in LOCAL_PART:
        start -= 1
    domain = DOMAIN.match(text, at + 1)
    return (start, domain.end()) if domain and start < at else None


def is_card(digits: str) -> bool:
    """14 to 19 digits whose Luhn sum is a multiple of ten."""
    if not 14 <= len(digits) <= 19:
        return False
    own = [int(d) for d in reversed(digits)]
    return (sum(own[::2]) + sum(sum(divmod(2 * d, 10)) for d in own[1::2])) % 10 == 0


def is_address_part(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or "0") <= 255


def addresses_in(chain: re.Match) -> Iterator[tuple[int, int]]:
    """Each four parts in a row of a dotted chain of numbers that are an IP address."""
    start, parts = chain.start(), chain.group().split(".")
    for i in range(0, len(parts) - 3, 4):
        four = parts[i:i + 4]
        end = start + sum(map(len, four)) + 3
        if all(map(is_address_part, four)):
            yield start, end
        start = end + 1


def account_after(text: str, at: int) -> tuple[int, int] | None:
    """The bank account or identifier that a cue ending at ``at`` announces."""
    lead = AFTER_CUE.match(text, at)
    if not lead:
        return None
    start = lead.end()
    if found := IBAN.match(text, start):
        # The next word may look like a part of it, so the check digits find the end.
        for end in range(found.end(), start + 14, -1):
            code = text[start:end].replace(" ", "")
            if (text[end - 1] != " " and not text[end:end + 1].isalnum()
                    and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1):
                return start, end
    found = NUMBER.match(text, start)
    return found.span() if found else None


def find(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in ``text``, in order; offsets in code points.

    Matches of one kind never overlap; those of different kinds may. What looks
    like a kind but fails its validation is passed over as a whole.
    """
    spans = []
    free = dict.fromkeys(("email", "ip", "card"), 0)  # where the next match may start
    for last, (group, length) in anchors().iter(text or ""):
        at = last - length + 1
        if group == "digit":
            if at >= free["ip"]:
                chain = DOTTED.match(text, at)
                spans += [("ip", *span) for span in addresses_in(chain)]
                free["ip"] = chain.end()
            if at >= free["card"]:
                chain = DIGIT_GROUPS.match(text, at)
                if is_card(chain.group().replace(" ", "").replace("-", "")):
                    spans.append(("card", *chain.span()))
                free["card"] = chain.end()
        elif group == "@":
            if span := email_at(text, at, free["email"]):
                spans.append(("email", *span))
                free["email"] = span[1]
        elif group == "+":
            found = PHONE.match(text, at)
            if found and 10 <= sum(c.isdigit() for c in found.group()) <= 15:
                spans.append(("phone", *found.span()))
        elif text[at - 1:at].isalnum():
            continue  # the end of a longer word
        elif group == "link":
            link = LINK.match(text, last + 1)
            if link and PERSON.match(named := link.group().rstrip(".,;:!?)")):
                spans.append(("profile", at, link.start() + len(named)))
        elif span := account_after(text, last + 1):
            spans.append(("account", *span))
    return sorted(set(spans), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


@F.arrow_udf(from_arrow_type(SPAN_TYPE))
def personal_spans(texts: pa.Array) -> pa.Array:
    """All spans of each whole text; none for null and empty ones."""
    return pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in find(text)]
                     for text in texts.to_pylist()], SPAN_TYPE)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: kind, start and end of all personal data in ``text``.

    Only the texts go to Python, and only the spans come back. A column that is
    already named ``spans`` is replaced; repeated rows keep their own spans.
    """
    return docs.withColumn("spans", personal_spans("text"))


def redact(found: DataFrame) -> DataFrame:
    """``found`` with each span in ``text`` replaced by its kind in angle brackets.

    Of overlapping spans the first one counts, and the text up to the end of the
    last of them goes.
    """
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))

    def step(done: Column, span: Column) -> Column:
        clear = span["start"] >= done["end"]
        before = F.substring(F.col("text"), done["end"] + 1, span["start"] - done["end"])
        return F.struct(
            F.when(clear, F.concat(done["text"], before, F.lit("<"), span["kind"], F.lit(">")))
            .otherwise(done["text"]).alias("text"),
            F.greatest(done["end"], span["end"]).alias("end"))

    def finish(done: Column) -> Column:
        rest = F.substring(F.col("text"), done["end"] + 1, F.char_length("text"))
        return F.concat(done["text"], rest)
    return found.withColumn("text", F.when(F.size("spans") > 0, F.aggregate("spans", start, step, finish))
                            .otherwise(F.col("text")))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def digest_spans(found: DataFrame) -> DataFrame:
    """Counts of the base kinds, a digest of their places, and all spans as text."""
    return found.select("doc_id", *(F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
                        F.sha2(written(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document, as counts, a digest and places."""
    return digest_spans(find_personal_data(read_documents(spark, folder).select("doc_id", "text")))
