"""Licence scan of a file tree.

What a file says of licensing is compared with the texts, headers and names of
known licences as weighted word vectors: each line that speaks of it, each block
of such lines, and the whole text where it may be a licence. A file that names no
licence takes that of the nearest directory above it which has a licence file. A
licence that isn't known is reported as ``unknown``, and never replaced by one
from further up.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import cache
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.shared import land, let

# Names by which files call these licences.
NAMES = {
    "MIT": ["MIT"],
    "ISC": ["ISC"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "BSD", "BSD-style license that can be found in the LICENSE file", "New BSD"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "MPL-1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL-2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
    "Unlicense": ["The Unlicense", "This is free and unencumbered software released into the public domain"],
    "EPL-1.0": ["Eclipse Public License - v 1.0", "EPL-1.0"],
    "EPL-2.0": ["Eclipse Public License - v 2.0", "EPL-2.0"],
    "CDDL-1.0": ["Common Development and Distribution License", "CDDL"],
    "BSL-1.0": ["Boost Software License - Version 1.0", "BSL-1.0"],
    "BUSL-1.1": ["Business Source License 1.1", "BUSL-1.1"],
    "EUPL-1.2": ["European Union Public Licence v. 1.2", "EUPL-1.2", "EUPL"],
    "GPL": ["GNU General Public License", "GPL"],  # of no stated version
    "LGPL": ["GNU Lesser General Public License", "LGPL"],
    "AGPL-3.0": ["GNU Affero General Public License", "AGPL"],  # the only version of that name
}
GNU = {"GPL": ("GNU General Public License", ("1", "2", "3")),
       "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
       "AGPL": ("GNU Affero General Public License", ("3",))}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You
should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."""
HEADERS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
]
# Section 13 is what sets the Affero licence's text apart from GPL-3.0.
REMOTE_USE = """Remote Network Interaction; if you modify the Program, your modified version must prominently offer all
users interacting with it remotely through a computer network (if your version supports such interaction) an
opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a
network server at no charge, through some standard or customary means of facilitating copying of software."""

LICENSE_FILE = r"(?i)^(un)?(licen[cs]e|copying|notice)([.-].*)?$"
NOTICE_FILE = r"(?i)^notice"  # may speak of other things than the licence
NAMES_ONE = r"(?i)\blicen[cs]ed under (?!.*\b(licen[cs]e|copying) file\b)|SPDX-License-Identifier:"
UNKNOWN = "unknown"
SPEAKS_OF_IT = (r"(?i)licen[cs]|copyright|governed by|subject to the terms|permission|redistribut|warrant|liab(le|ility)"
                r"|public domain|free software|creative ?commons|\bCC0?[ -](BY|1)|as is\b")
APART = 8  # lines between two that speak of licensing, from which they are in different blocks
MANY = 10  # such lines in a text that may be a licence, whatever its file's name
LEAST_COSINE = 0.6
TEXT_WORDS, TEXT_COSINE = 40, 0.75  # long parts must match better, as licences share much of their wording
SURE_COSINE = 0.85  # from which the longest part of a file decides
WORD = r"[^\p{L}\p{N}]+"
# Words of sentences around a licence's name, which say nothing of the licence.
PLAIN_WORDS = frozenset(
    "a an and are as at be for from in is it of on or that the this to with you under released licensed license "
    "licence licenses work file project software source code use governed terms subject distributed available see "
    "covered program spdx identifier only later".split())


def known_texts() -> list[tuple[str, str]]:
    """(licence, text) of everything that parts of files are compared with."""
    full = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8")
            for f in resources.files("eventide.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")}
    affero = full["GPL-3.0"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    found = [*full.items(), ("AGPL-3.0", affero + REMOTE_USE), *HEADERS]
    found += [(license, name) for license, names in NAMES.items() for name in names]
    for short, (name, versions) in GNU.items():
        for v in versions:
            license = f"{short}-{v if '.' in v else v + '.0'}"
            found += [(license, GNU_HEADER.format(name=name, version=v)), (license, f"{name}, version {v}"),
                      (license, f"{name} v{v}"), (license, f"{short}v{v}"), (license, license)]
    for short, name in CREATIVE_COMMONS.items():
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found += [(f"CC-{short}-{v}", text) for text in (
                f"CC {short} {v}", f"Creative Commons {name} {v} International Public License",
                f"Creative Commons {name} {v}", f"{name} {v} International", f"Creative Commons {name} {v} Unported")]
    return found


@cache
def vocabulary() -> tuple[list[tuple], float]:
    """(word, weight, uses) of all words of the known texts, and the weight of any other word.

    ``uses`` holds (text, license, share), the word's part in each text's vector
    of length 1. Words are weighted by how rare they are among the known texts,
    so what a file is found to say does not depend on other files.
    """
    texts = known_texts()
    counts = [Counter(w for w in re.findall(r"[^\W_]+", text.lower()) if w not in PLAIN_WORDS) for _, text in texts]
    among = Counter(w for c in counts for w in c)
    weight = {w: math.log(1 + len(texts) / n) for w, n in among.items()}
    uses: dict[str, list] = {w: [] for w in among}
    for k, ((license, _), c) in enumerate(zip(texts, counts)):
        vector = {w: (1 + math.log(n)) * weight[w] for w, n in c.items()}
        norm = math.sqrt(sum(x * x for x in vector.values()))
        for w, x in vector.items():
            uses[w].append((k, license, x / norm))
    return [(w, weight[w], uses[w]) for w in among], math.log(1 + len(texts))


def notices_of(path: Column, text: Column) -> Column:
    """The parts of a text to compare: lines, blocks of lines, and all of it."""
    def parts(lines: Column, at: Column) -> Column:
        first = F.filter(at, lambda i, k: (k == 0) | (i - F.get(at, k - 1) > APART))
        last = F.filter(at, lambda i, k: (k == F.size(at) - 1) | (F.get(at, k + 1) - i > APART))
        blocks = F.zip_with(first, last, lambda a, b: F.array_join(F.slice(lines, a + 1, b - a + 1), "\n"))
        may_be_one = F.element_at(F.split(path, "/"), -1).rlike(LICENSE_FILE) | (F.size(at) >= MANY)
        return F.array_distinct(F.concat(F.transform(at, lambda i: F.get(lines, i)), blocks,
                                         F.when(may_be_one, F.array(text)).otherwise(F.array().cast("array<string>"))))

    def speaking(lines: Column) -> Column:
        return F.filter(F.transform(lines, lambda x, i: F.when(x.rlike(SPEAKS_OF_IT), i)), lambda i: i.isNotNull())

    return let(F.split(text, "\n"), lambda lines: let(speaking(lines), lambda at: parts(lines, at)))


def match_notices(files: DataFrame) -> DataFrame:
    """(path, license, cosine): the best match of each path's texts, where good enough.

    Of parts that match almost word for word the longest decides, as licences
    mention others; else the highest cosine does. Equal ones go to the licence
    that comes first by name.
    """
    spark = files.sparkSession
    rows, other = vocabulary()
    known = F.broadcast(spark.createDataFrame(
        rows, "word string, weight double, uses array<struct<text: int, license: string, share: double>>"))
    found = land(files.where(F.col("text").rlike(SPEAKS_OF_IT)).select(
        "path", F.explode(notices_of(F.col("path"), F.col("text"))).alias("notice"))
        .select("path", "notice", F.md5("notice").alias("id")), "notices")
    # Many files share their notices, so each is compared once.
    words = (found.select("id", "notice").dropDuplicates(["id"])
             .select("id", F.explode(F.split(F.lower("notice"), WORD)).alias("word"))
             .where((F.col("word") != "") & ~F.col("word").isin(*PLAIN_WORDS))
             .groupBy("id", "word").agg(F.count("*").alias("n")))
    parts = land(words.join(known, "word", "left").select(
        "id", "n", ((1 + F.log("n")) * F.coalesce("weight", F.lit(other))).alias("x"), "uses"), "notice_words")
    norms = parts.groupBy("id").agg(F.sqrt(F.sum(F.col("x") ** 2)).alias("norm"), F.sum("n").alias("words"))
    best = (parts.select("id", "x", F.inline("uses")).groupBy("id", "text", "license")
            .agg(F.sum(F.col("x") * F.col("share")).alias("dot")).join(norms, "id")
            .withColumn("cosine", F.round(F.col("dot") / F.col("norm"), 6))
            .where(F.col("cosine") >= F.when(F.col("words") >= TEXT_WORDS, TEXT_COSINE).otherwise(LEAST_COSINE))
            .groupBy("id").agg(F.min(F.struct(
                F.when(F.col("cosine") >= SURE_COSINE, -F.col("words")).otherwise(0).alias("sure"),
                (-F.col("cosine")).alias("c"), "license")).alias("best")))
    return (found.select("path", "id").join(best, "id").groupBy("path").agg(F.min("best").alias("best"))
            .select("path", F.col("best.license").alias("license"), (-F.col("best.c")).alias("cosine")))


def directories(path):
    """All directories above a path, from its own to the root (the empty string)."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.size(parts) - 1, F.lit(0), F.lit(-1)),
                       lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def stated_licenses(files: DataFrame) -> DataFrame:
    """(path, license, cosine) of every distinct path; a null license where it states none.

    A text that names a licence which matches none is ``unknown``, and so is a
    licence file with any words.
    """
    name = F.element_at(F.split("path", "/"), -1)
    speaks = (F.col("text").rlike(NAMES_ONE)
              | (name.rlike(LICENSE_FILE) & ~name.rlike(NOTICE_FILE) & F.col("text").rlike(r"\p{L}")))
    tree = files.groupBy("path").agg(F.coalesce(F.bool_or(speaks), F.lit(False)).alias("speaks"))
    return tree.join(match_notices(files), "path", "left").select(
        "path", F.coalesce("license", F.when(F.col("speaks"), UNKNOWN)).alias("license"), "cosine")


def scan(files: DataFrame) -> DataFrame:
    """(path, license, cosine, origin, inherited_from) for every distinct path.

    ``origin`` is ``own``, ``inherited`` or ``none``. Rows without a path are
    left out; a null text has no notice. A path that occurs twice has the best
    match of all its texts. Where a directory has files for several licences, all
    are named, joined by OR. An ``unknown`` licence has no cosine.
    """
    stated = land(stated_licenses(files.where("path is not null").select("path", "text")), "own_licenses")
    parts = F.split("path", "/")
    parent = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    known = F.array_sort(F.collect_set(F.when(F.col("license") != UNKNOWN, F.col("license"))))
    granted = (stated.where(F.element_at(parts, -1).rlike(LICENSE_FILE) & F.col("license").isNotNull())
               .groupBy(parent.alias("directory")).agg(known.alias("known"), F.max("cosine").alias("cosine"))
               .select("directory", F.struct(F.when(F.size("known") > 0, F.array_join("known", " OR "))
                                             .otherwise(UNKNOWN).alias("license"), "cosine").alias("grant")))
    # Directories are few beside files, so the search upwards is made once for each.
    above = (stated.select(parent.alias("home")).distinct()
             .select("home", F.explode(directories(F.concat("home", F.lit("/")))).alias("directory"))
             .join(granted, "directory").groupBy("home")
             .agg(F.max_by(F.struct("directory", "grant"), F.length("directory")).alias("near")))
    is_own = F.col("license").isNotNull()
    return (stated.withColumn("home", parent).join(above, "home", "left")
            .select("path", F.coalesce("license", "near.grant.license").alias("license"),
                    F.when(is_own, F.col("cosine")).otherwise(F.col("near.grant.cosine")).alias("cosine"),
                    F.when(is_own, "own").when(F.col("near").isNotNull(), "inherited").otherwise("none").alias("origin"),
                    F.when(~is_own, F.col("near.directory")).alias("inherited_from")))
