"""Licence notices in documents, by Dice coefficient over word bigrams."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
"""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""
_GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.
You should have received a copy of the GNU General Public License along with this program. If not, see <https://www.gnu.org/licenses/>."""
_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

#: Common licence notices and texts. The long licences (Apache, GPL, MPL) hold their notice, and the
#: Creative Commons ones their title, so their full texts are found by these. By SPDX identifier
#: where there is one. Any other set can be passed.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        _APACHE,
    ),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License.", _BSD + _WARRANTY),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        _BSD + _NO_ENDORSEMENT + _WARRANTY,
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "Creative Commons Attribution 4.0 International Public License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        _GPL,
    ),
    "MIT": (
        "Released under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction.',
        _MIT,
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", _MPL),
    "all-rights-reserved": ("All rights reserved.",),
}


def normalised_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def bigrams(words: Column) -> Column:
    """The distinct pairs of neighbouring words; a single word is a pair with nothing."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.when(F.size(words) > 1, F.slice(pairs, 1, F.size(words) - 1)).otherwise(words))


def telling_words(grams: list[str], ratio: float) -> list[str]:
    """Words of a template of which every similar passage has one.

    A similar passage shares at least ``ratio`` of the bigrams. So words are added, the longest
    first, until the bigrams without any of them are fewer than that.
    """
    chosen: list[str] = []
    for word in sorted({w for g in grams for w in g.split()}, key=lambda w: (-len(w), w)):
        if sum(not set(g.split()) & set(chosen) for g in grams) < ratio * len(grams):
            break
        chosen.append(word)
    return chosen


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _nearest_passage(grams: Column, start: Column, notice: Column) -> Column:
    """Of the passages from ``start``, the one most similar to a notice: similarity, shared bigrams, minus its length."""

    def kinds(window: Column) -> Column:
        # 0: had before in the window, 1: new, 2: new and in the notice.
        return F.transform(
            window, lambda g, i: F.when(F.array_position(window, g) <= i, 0).otherwise(F.when(F.array_contains(notice["grams"], g), 2).otherwise(1))
        )

    def longer(state: Column, kind: Column) -> Column:
        size, shared, length = state["size"] + (kind > 0).cast("int"), state["shared"] + (kind == 2).cast("int"), state["length"] + 1
        here = F.struct((2 * shared / (size + F.size(notice["grams"]))).alias("similarity"), shared.alias("shared"), (-length).alias("less"))
        return F.struct(size.alias("size"), shared.alias("shared"), length.alias("length"), F.greatest(state["best"], here).alias("best"))

    none = F.struct(F.lit(0.0).alias("similarity"), F.lit(0).alias("shared"), F.lit(0).alias("less"))
    zero = F.struct(F.lit(0).alias("size"), F.lit(0).alias("shared"), F.lit(0).alias("length"), none.alias("best"))
    return F.aggregate(_with(F.slice(grams, start, notice["longest"]), kinds), zero, longer, lambda state: state["best"])


def license_lines(docs: DataFrame, templates: dict[str, tuple[str, ...]] | None = None, similarity: float = 0.8) -> DataFrame:
    """Find passages that state a licence, within a line or over many.

    A passage is any run of words. It counts if the Dice coefficient of its distinct word bigrams
    and those of a template reaches ``similarity`` and it has all the template's numbers, so that
    another version is not taken for it. Passages are at most so much longer than the template as
    the coefficient allows. Of overlapping passages, the one that shares most with its template
    is taken, then the more similar one, then the first licence by name.

    Returns one row per document id and licence found: ``doc_id``, ``license``, ``similarity`` (of
    the nearest passage) and ``line`` (that passage as it stands in the text). Null and empty texts
    and texts without words give nothing. Other columns are ignored.
    """
    spark = docs.sparkSession
    flat = [(name, text) for name, texts in sorted((templates or TEMPLATES).items()) for text in texts]
    known = spark.createDataFrame(flat, "license string, notice string").select("license", normalised_words(F.col("notice")).alias("words"))
    known = [tuple(r) for r in known.select("license", "words", bigrams(F.col("words")).alias("grams")).collect()]
    # 2 * min(a, b) / (a + b) reaches the similarity s only if neither is under s / (2 - s) times the other.
    ratio = similarity / (2 - similarity)

    telling = {w for _, _, grams in known for w in telling_words(grams, ratio)}
    telling = sorted(w for w in telling if not any(other in w for other in telling - {w}))
    text = F.col("text")
    # The array makes one lower-cased copy for all words.
    may_fit = F.exists(F.array(F.lower(text)), lambda t: reduce(Column.__or__, [t.contains(w) for w in telling]))

    notices = F.array(
        *[
            F.struct(
                F.lit(-i).alias("order"),
                F.lit(name).alias("license"),
                F.array(*map(F.lit, grams)).alias("grams"),
                F.array(*map(F.lit, sorted({w for w in words if w.isdigit()}))).cast("array<string>").alias("numbers"),
                F.lit(int(len(words) / ratio) + 1).alias("longest"),
                F.lit(len(words) == 1).alias("single"),
            )
            for i, (name, words, grams) in enumerate(known)
        ]
    )

    def units(notice: Column) -> Column:
        """What is compared: bigrams, or words if the notice is a single one."""
        return F.when(notice["single"], F.col("words")).otherwise(F.col("pairs"))

    def enough(grams: Column, notice: Column) -> Column:
        return F.size(F.array_intersect(grams, notice["grams"])) >= F.size(notice["grams"]) * ratio

    def passages(notice: Column) -> Column:
        def search(grams: Column) -> Column:
            shared = lambda i: F.coalesce(F.array_contains(notice["grams"], F.get(grams, i)), F.lit(False))
            # A passage after a shared bigram is no less similar with that one, so only the first of a run can start one.
            starts = F.filter(
                F.sequence(F.lit(1), F.size(grams)), lambda i: shared(i - 1) & ~shared(i - 2) & enough(F.slice(grams, i, notice["longest"]), notice)
            )
            return F.transform(starts, lambda i: found(i, _nearest_passage(grams, i, notice)))

        def found(start: Column, nearest: Column) -> Column:
            return _with(
                nearest,
                lambda n: F.struct(
                    n["shared"].alias("shared"),
                    n["similarity"].alias("similarity"),
                    notice["order"].alias("order"),
                    start.alias("start"),
                    (F.when(notice["single"], 0).otherwise(1) - n["less"]).alias("n_words"),
                    notice["license"].alias("license"),
                    notice["numbers"].alias("numbers"),
                ),
            )

        return _with(units(notice), search)

    def counts(p: Column) -> Column:
        return (p["similarity"] >= similarity) & F.forall(p["numbers"], lambda n: F.array_contains(F.slice("words", p["start"], p["n_words"]), n))

    def bettered(p: Column) -> Column:
        """Whether a better passage overlaps with this one."""
        overlap = lambda q: (q["start"] < p["start"] + p["n_words"]) & (p["start"] < q["start"] + q["n_words"])
        rank = lambda x: F.struct(x["shared"], x["similarity"], x["order"])
        return F.exists("passages", lambda q: overlap(q) & (rank(q) > rank(p)))

    def step(rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add a column behind a one-row explode, which keeps later uses from computing it again."""
        return rows.select("*", F.explode(F.array(value)).alias(name))

    rows = docs.where(may_fit).select("doc_id", "text")
    rows = step(rows, "words", F.transform(F.array_remove(F.split(text, r"[^\p{L}\p{N}]+"), ""), F.lower))
    words = F.col("words")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    rows = step(rows, "pairs", F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0))))
    rows = step(rows, "near", F.filter(notices, lambda n: enough(units(n), n))).where(F.size("near") > 0)
    rows = step(rows, "passages", F.filter(F.flatten(F.transform("near", passages)), counts)).where(F.size("passages") > 0)
    best = rows.select("doc_id", "text", F.filter("passages", lambda p: ~bettered(p)).alias("best"))
    # Each piece is a word with what follows it up to the next one.
    pieces = F.filter(F.split(text, r"(?<![\p{L}\p{N}])(?=[\p{L}\p{N}])"), lambda x: x.rlike(r"^[\p{L}\p{N}]"))
    best = step(best, "pieces", pieces).select("doc_id", "pieces", F.explode("best").alias("best"))
    line = F.rtrim(F.array_join(F.slice("pieces", F.col("best.start"), F.col("best.n_words")), ""))
    best = best.select("doc_id", "best.license", "best.similarity", line.alias("line"))
    return best.groupBy("doc_id", "license").agg(F.max("similarity").alias("similarity"), F.max_by("line", F.struct("similarity", "line")).alias("line"))
