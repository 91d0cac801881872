"""License names and notices in documents, by votes of word groups on diagonals.

Every pair of neighbouring words of every document is hashed and joined to the places of
the same pair in a fixed list of license texts. A license text that stands in a document
puts its pairs on one diagonal (place in the document minus place in the license text), so
votes are counted by diagonal. Short names must be complete. For notices, neighbouring
diagonals are merged, because a word left out or put in shifts the rest, and enough of the
notice must be found. Whole license texts, with their conditions and disclaimers, vote by
groups of four words, and any long enough part of one counts, wherever it begins.
Everything is plain DataFrame work, and only hits are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from progmon.llm.words import words_of

#: Names that count wherever their words stand together.
NAMES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: Passages of well-known license notices; a part of one is enough.
NOTICES = (
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("permission to use copy modify and or distribute this software for any purpose", "isc"),
    ("licensed under the apache license version 2 0", "apache"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("mozilla public license", "mpl"),
    ("creative commons attribution", "cc"),
    ("creativecommons org licenses", "cc"),
    ("cc by", "cc"),  # also begins cc by sa, cc by nc, cc by nd and cc by nc sa
    ("cc0 1 0", "cc"),
    ("bsd license", "bsd"),
    ("2 clause bsd", "bsd"),
    ("3 clause bsd", "bsd"),
    ("bsd 2 clause", "bsd"),
    ("bsd 3 clause", "bsd"),
    ("isc license", "isc"),
    ("gnu gpl", "gpl"),
    ("gnu lgpl", "lgpl"),
    ("gnu agpl", "agpl"),
    ("mpl 2 0", "mpl"),
)

#: Whole license texts or notices; any part of LEAST_GROUPS word groups is enough.
TEXTS = (
    ("""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
    persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
    this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
    "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
    MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS
    BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""", "mit"),
    ("""Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE
    COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
    IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
    HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
    (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
    INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
    NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
    DAMAGE.""", "bsd"),
    ("""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
    provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS"
    AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
    AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
    DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
    TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""", "isc"),
    ("""Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
    License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable
    law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES
    OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
    limitations under the License.""", "apache"),
    ("""This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
    License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
    version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
    warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details. You
    should have received a copy of the GNU General Public License along with this program.""", "gpl"),
    ("""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
    distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""", "mpl"),
    ("""You are free to: Share - copy and redistribute the material in any medium or format. Adapt - remix, transform, and build
    upon the material for any purpose, even commercially. The licensor cannot revoke these freedoms as long as you follow the
    license terms. Under the following terms: Attribution - You must give appropriate credit, provide a link to the license, and
    indicate if changes were made. You may do so in any reasonable manner, but not in any way that suggests the licensor endorses
    you or your use.""", "cc"),
)
GROUP = 4  # words
LEAST_GROUPS = 8
LEAST_SHARE = 0.75
MOST_SHIFT = 3  # words that may be missing or added between neighbouring diagonals


def words(text: Column) -> Column:
    """Lower-case runs of ASCII letters, digits and all non-ASCII characters; NULL has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[\x00-/:-`{-\x7f]+"), "")


def license_groups(spark: SparkSession) -> DataFrame:
    """(pair, w0 to w3, number, label, exact, place, groups, least): each word group of each license text.

    Names and notices have groups of two words, and w2 and w3 are NULL. ``least`` groups must
    be found. Groups that stand in whole texts of several licenses tell nothing and are left out.
    """
    rows, licenses = [], {}
    cut = lambda text, size: list(zip(*(words_of(text)[i:] for i in range(size))))
    for text, label in TEXTS:
        for group in cut(text, GROUP):
            licenses.setdefault(group, set()).add(label)
    every = [(text, label, True, 2) for text, label in NAMES] + [(text, label, False, 2) for text, label in NOTICES] \
        + [(text, label, False, GROUP) for text, label in TEXTS]
    for number, (text, label, exact, size) in enumerate(every):
        groups = [(i, g) for i, g in enumerate(cut(text, size)) if size == 2 or len(licenses[g]) == 1]
        least = len(groups) if exact else LEAST_SHARE * len(groups) if size == 2 else LEAST_GROUPS
        rows += [(*(w.decode() for w in g), *[None] * (GROUP - size), number, label, exact, i, len(groups), float(least)) for i, g in groups]
    table = spark.createDataFrame(rows, "w0 string, w1 string, w2 string, w3 string, number int, label string, exact boolean, "
                                        "place int, groups int, least double")
    return table.withColumn("pair", F.xxhash64("w0", "w1"))


def license_spans(docs: DataFrame) -> DataFrame:
    """(key, label, exact, start, share) of each license text found in ``docs`` (key, text).

    ``start`` is the word, from 0, at which it begins; ``share`` is the part of its word
    groups found, 1 for names.
    """
    w = words(F.col("text"))
    later = [F.slice("w", F.lit(i + 1), F.greatest(F.size("w") - i, F.lit(0))).alias(n) for i, n in enumerate("abcd") if i]
    pairs = docs.select("key", w.alias("w")).select("key", F.posexplode(F.arrays_zip(F.col("w").alias("a"), *later)).alias("at", "p"))
    pairs = pairs.select("key", "at", "p.*").where("b IS NOT NULL")
    known = license_groups(docs.sparkSession)
    # The license texts are constants of this module, about a thousand word groups.
    same = ((F.xxhash64("a", "b") == F.col("pair")) & (F.col("a") == F.col("w0")) & (F.col("b") == F.col("w1"))
            & (F.col("w2").isNull() | ((F.col("c") == F.col("w2")) & (F.col("d") == F.col("w3")))))
    hits = pairs.join(F.broadcast(known), same).withColumn("diagonal", F.col("at") - F.col("place"))
    text = ["key", "exact", "number", "label", "groups", "least"]
    votes = hits.groupBy(*text, "diagonal").agg(F.collect_set("place").alias("places"))
    names = votes.where("exact AND size(places) = groups").select("key", "label", "exact", F.col("diagonal").alias("start"), F.lit(1.0).alias("share"))
    order = Window.partitionBy(*text).orderBy("diagonal")
    notices = (votes.where("NOT exact")
               .withColumn("new", (F.col("diagonal") - F.lag("diagonal", 1, -1_000_000).over(order) > MOST_SHIFT).cast("int"))
               .withColumn("span", F.sum("new").over(order))
               .groupBy(*text, "span").agg(F.min("diagonal").alias("start"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"))
               .where(F.col("found") >= F.col("least"))
               .select("key", "label", "exact", F.greatest("start", F.lit(0)).alias("start"), (F.col("found") / F.col("groups")).alias("share")))
    return names.unionByName(notices)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """What licenses each row of ``docs`` (doc_id, text) names or quotes.

    Returns doc_id, n_words, n_base (places of names), first_word and last_word (where the
    first and last name start, from word 0; NULL without one), base_labels and labels (from
    names; from notices too: distinct, sorted, comma-joined), and score (0 to 1, the
    largest part of a license text found). NULL and blank texts have no words. Other columns
    are ignored. Rows that are equal in doc_id and text get the same result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("key", F.struct(F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("version")))
    base = F.when(F.col("exact"), F.col("start"))
    joined = lambda column: F.array_join(F.array_sort(F.collect_set(column)), ",")
    found = (license_spans(rows.distinct()).groupBy("key").agg(
        F.count(base).alias("n_base"), F.min(base).cast("long").alias("first_word"), F.max(base).cast("long").alias("last_word"),
        joined(F.when(F.col("exact"), F.col("label"))).alias("base_labels"), joined("label").alias("labels"), F.max("share").alias("score")))
    counted = rows.select("doc_id", "key", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return (counted.join(found, "key", "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
                    F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))
