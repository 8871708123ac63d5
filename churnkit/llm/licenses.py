"""Licence scans: passages of a document compared with licence templates by their word pairs.

The likeness of a passage and a template is the Dice coefficient of their
sets of word pairs.  Two sets of sizes a and b cannot reach a likeness t
unless ``t / (2 - t) <= a / b <= (2 - t) / t``, which rules out most templates
by size alone.  A passage that reaches t must also hold one of any
``b - min_overlap + 1`` pairs of the template; the pairs with the longest words
serve as these anchors, and texts without any anchor word are passed over.
Besides lines and paragraphs, passages are runs of words that lie around an anchor
pair as the template does, so a licence is found inside longer text as well.
Licences share much of their wording: where passages overlap, only the closest
licence is kept.  Everything happens inside the document's row, so nothing is
shuffled.
"""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.text import lower_ascii

#: (licence, template): the usual notices of common licences, and the short licence texts.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License.",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        'Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
        "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT "
        "SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION "
        "OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE "
        'IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED '
        "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
        "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER "
        "IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
        "PERFORMANCE OF THIS SOFTWARE.",
    ),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    (
        "GPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
        "Free Software Foundation; either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "GPL-2.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
        "Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    (
        "LGPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
        "by the Free Software Foundation; either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "LGPL-2.1",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
        "by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ),
    (
        "AGPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published "
        "by the Free Software Foundation; either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "
        '"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF '
        "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR "
        "CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES "
        "(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR "
        "BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR "
        "TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF "
        "THE POSSIBILITY OF SUCH DAMAGE.",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software without specific prior "
        'written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS '
        "OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR "
        "A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
        "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
        "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
        "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
        "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH "
        "DAMAGE.",
    ),
    # Passages that stand in the full text of one licence only, for copies without their title.
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software and other kinds of works."),
    (
        "AGPL-3.0",
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
        "specifically designed to ensure cooperation with the community in the case of network server software.",
    ),
    (
        "GPL-2.0",
        "The licenses for most software are designed to take away your freedom to share and change it. By contrast, the "
        "GNU General Public License is intended to guarantee your freedom to share and change free software--to make sure "
        "the software is free for all its users.",
    ),
    (
        "LGPL-2.1",
        "This license, the Lesser General Public License, applies to some specially designated software packages--typically "
        "libraries--of the Free Software Foundation and other authors who decide to use it.",
    ),
    (
        "LGPL-3.0",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the "
        "GNU General Public License, supplemented by the additional permissions listed below.",
    ),
    (
        "MPL-2.0",
        "Each Contributor hereby grants You a world-wide, royalty-free, non-exclusive license: under intellectual property "
        "rights (other than patent or trademark) Licensable by such Contributor to use, reproduce, make available, modify, "
        "display, perform, distribute, and otherwise exploit its Contributions, either on an unmodified basis, with "
        "Modifications, or as part of a Larger Work",
    ),
    (
        "Apache-2.0",
        "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, "
        "non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, "
        "publicly display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or "
        "Object form.",
    ),
]

#: Lengths of the compared runs of words, relative to the template: a copy may have gained or lost words.
STRETCHES = (0.7, 0.8, 0.9, 1.0, 1.12, 1.25, 1.4)

#: Characters for private use that stand for the ends of lines and paragraphs among the words.
LINE_END, PARAGRAPH_END = "\ue000", "\ue001"

def _template_rows(templates: list[tuple[str, str]], likeness: float) -> tuple[list[dict], dict[str, list[list[int]]]]:
    """Templates with their word pairs; and for each anchor pair, the templates and the places where it stands in them."""
    rows, anchors = [], {}
    for number, (licence, text) in enumerate(templates):
        words = re.findall(r"[^\W_]+", text.lower())
        sequence = [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
        pairs = sorted(set(sequence))
        if not pairs:
            raise ValueError(f"template of {licence} has fewer than two words")
        rows.append({"license": licence, "pairs": pairs, "length": len(sequence)})
        needed = math.ceil(likeness / (2 - likeness) * len(pairs))
        by_rarity = sorted(pairs, key=lambda p: (-max(map(len, p.split())), p))
        for pair in by_rarity[: len(pairs) - needed + 1]:
            anchors.setdefault(pair, []).extend([number, i] for i, p in enumerate(sequence) if p == pair)
    return rows, anchors


def _tokens(text: Column) -> Column:
    """The words of a text in lower case, with a mark wherever a line or a paragraph ends."""
    plain = F.translate(text, LINE_END + PARAGRAPH_END, "  ")
    marked = F.regexp_replace(plain, r"\n[ \t-\r]*\n", f" {PARAGRAPH_END} ")
    marked = F.regexp_replace(marked, r"\n", f" {LINE_END} ")
    return F.array_remove(F.split(lower_ascii(marked), rf"[^\p{{L}}\p{{N}}{LINE_END}{PARAGRAPH_END}]+"), "")


def _spans(ends: Column, n_words: Column) -> Column:
    """The stretches of words between ``ends``, from the first word to the last."""
    ends = F.concat(ends, F.array(n_words))
    return F.transform(ends, lambda end, i: F.struct(F.coalesce(F.get(ends, i - 1), F.lit(0)).alias("start"), end.alias("end")))


HIT = "struct<start: int, end: int, likeness: double, license: string>"


def _closest(hits: Column) -> Column:
    """The licences of those hits that no closer hit of about the same words outdoes.

    Hits are visited by their place.  Two compete if they share more than half of
    the longer one's words, so a short notice inside a long passage counts beside it.
    Only hits that reach the current place are kept at hand, which are few.
    """

    def competes(a: Column, b: Column) -> Column:
        shared = F.least(a["end"], b["end"]) - F.greatest(a["start"], b["start"])
        return 2 * shared > F.greatest(a["end"] - a["start"], b["end"] - b["start"])

    def rank(hit: Column) -> Column:
        return F.struct(hit["likeness"], hit["end"] - hit["start"], hit["license"])

    def visit(state: Column, hit: Column) -> Column:
        past = F.filter(state["open"], lambda other: other["end"] <= hit["start"])
        near = F.filter(state["open"], lambda other: other["end"] > hit["start"])
        outdone = F.exists(near, lambda other: competes(other, hit) & (rank(other) >= rank(hit)))
        left = F.filter(near, lambda other: ~competes(other, hit))
        return F.struct(
            F.when(outdone, near).otherwise(F.concat(left, F.array(hit))).alias("open"),
            F.array_union(state["found"], past["license"]).alias("found"),
        )

    start = F.from_json(F.lit('{"open": [], "found": []}'), f"struct<open: array<{HIT}>, found: array<string>>")
    return F.aggregate(F.array_sort(hits), start, visit, lambda state: F.array_sort(F.array_union(state["found"], state["open"]["license"])))


def scan_licenses(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, likeness: float = 0.8
) -> DataFrame:
    """``doc_id, licenses, license, likeness``: all licences found in a document, and the closest one.

    Passages are the whole text, its paragraphs (between blank lines), its lines,
    and runs of about a template's length around each anchor pair, across lines and
    paragraphs.  Where passages like different licences overlap, the closest one
    counts, so a notice of one version does not name the others.  Documents without
    a licence, null and empty texts have an empty list and nulls.  The templates
    travel inside the plan; they are a short list made by hand, not data.
    """
    rows, anchors = _template_rows(templates, likeness)
    known = F.from_json(F.lit(json.dumps(rows)), "array<struct<license: string, pairs: array<string>, length: int>>")
    places = F.from_json(F.lit(json.dumps(anchors)), "map<string, array<array<int>>>")
    most_pairs = math.ceil(max(len(r["pairs"]) for r in rows) * (2 - likeness) / likeness)
    anchor_words = F.array(*[F.lit(word) for word in sorted({max(pair.split(), key=len) for pair in anchors})])
    ratio = likeness / (2 - likeness)

    tokens = docs.select("doc_id", _tokens(F.coalesce(F.col("text"), F.lit(""))).alias("_tokens"))
    tokens = tokens.withColumn("_tokens", F.when(F.arrays_overlap("_tokens", anchor_words), F.col("_tokens")).otherwise(F.array()))
    is_mark = F.array(F.lit(LINE_END), F.lit(PARAGRAPH_END))
    marks = F.filter(
        F.transform("_tokens", lambda t, i: F.when(F.array_contains(is_mark, t), F.struct(t.alias("mark"), i.alias("at")))),
        lambda mark: mark.isNotNull(),
    )
    worded = tokens.select(
        "doc_id",
        F.filter("_tokens", lambda t: ~F.array_contains(is_mark, t)).alias("_words"),
        # A mark's place among the words: without the marks before it.
        F.transform(marks, lambda mark, i: F.struct(mark["mark"].alias("mark"), (mark["at"] - i).alias("at"))).alias("_marks"),
    )
    n_words = F.size("_words")
    paragraphs = F.filter("_marks", lambda mark: mark["mark"] == PARAGRAPH_END)["at"]
    passages = F.array_distinct(
        F.concat(_spans(F.array().cast("array<int>"), n_words), _spans(paragraphs, n_words), _spans(F.col("_marks")["at"], n_words))
    )
    paired = worded.select(
        "doc_id",
        F.transform(F.slice("_words", 2, F.greatest(n_words - 1, F.lit(0))), lambda word, i: F.concat_ws(" ", F.get("_words", i), word)).alias("_pairs"),
        F.filter(
            passages, lambda p: F.arrays_overlap(F.slice("_words", p["start"] + 1, p["end"] - p["start"]), anchor_words)
        ).alias("_passages"),
    )

    def hit(pairs: Column, template: Column, start: Column, end: Column) -> Column:
        common = F.size(F.array_intersect(pairs, template["pairs"]))
        closeness = 2.0 * common / (F.size(pairs) + F.size(template["pairs"]))
        return F.struct(start.alias("start"), end.alias("end"), closeness.alias("likeness"), template["license"].alias("license"))

    def compare(passage: Column) -> Column:
        pairs = passage["pairs"]
        fitting = F.filter(
            known,
            lambda t: (F.size(pairs) >= F.size(t["pairs"]) * ratio) & (F.size(pairs) * ratio <= F.size(t["pairs"])),
        )
        return F.transform(fitting, lambda t: hit(pairs, t, passage["start"], passage["end"]))

    def compare_runs(sequence: Column) -> Column:
        anchored = F.filter(F.transform(sequence, lambda pair, i: F.when(pair.isin(*anchors), F.struct(pair.alias("pair"), i.alias("at")))), lambda a: a.isNotNull())
        # A run is its start times the number of templates, plus the template's number.
        runs = F.flatten(
            F.transform(anchored, lambda a: F.transform(places[a["pair"]], lambda p: F.greatest(a["at"] - p[1], F.lit(0)).cast("long") * len(rows) + p[0]))
        )

        def stretched(run: Column) -> Column:
            start, template = F.floor(run / len(rows)).cast("int"), known[(run % len(rows)).cast("int")]
            lengths = F.array_distinct(F.array(*[F.round(template["length"] * stretch).cast("int") for stretch in STRETCHES]))
            return F.transform(
                lengths,
                lambda n: hit(F.array_distinct(F.slice(sequence, start + 1, n)), template, start, F.least(start + n, F.size(sequence)) + 1),
            )

        return F.flatten(F.transform(F.array_distinct(runs), stretched))

    def with_pairs(passage: Column) -> Column:
        pairs = F.slice("_pairs", passage["start"] + 1, F.greatest(passage["end"] - passage["start"] - 1, F.lit(0)))
        return F.struct(passage["start"].alias("start"), passage["end"].alias("end"), F.array_distinct(pairs).alias("pairs"))

    small = F.filter(F.transform("_passages", with_pairs), lambda p: F.size(p["pairs"]).between(1, most_pairs))
    hits = F.concat(F.flatten(F.transform(small, compare)), compare_runs(F.col("_pairs")))
    found = F.filter(hits, lambda hit: hit["likeness"] >= likeness).cast(f"array<{HIT}>")
    best = F.array_max(F.transform("_found", lambda hit: F.struct(hit["likeness"].alias("likeness"), hit["license"].alias("license"))))
    return paired.select("doc_id", found.alias("_found")).select(
        "doc_id",
        _closest(F.col("_found")).alias("licenses"),
        best["license"].alias("license"),
        best["likeness"].alias("likeness"),
    )
