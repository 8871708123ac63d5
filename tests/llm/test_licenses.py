"""Licence scans against a plain comparison of every passage with every template."""

import re

from churnkit.llm.licenses import STRETCHES, TEMPLATES, scan_licenses
from tests.llm.samples import ODD, documents, prose


def pairs(text):
    words = re.findall(r"[^\W_]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
    return set(zip(words, words[1:], strict=False))


def plain(text, likeness=0.8):
    """Every passage and every run of words against every template; the closest of competing hits are kept."""
    text, hits = text or "", set()
    words = re.findall(r"[^\W_]+", text.lower())

    def compare(start, end, licence, b):
        a = set(zip(words[start : end - 1], words[start + 1 : end], strict=True))
        if a and (score := 2 * len(a & b) / (len(a) + len(b))) >= likeness:
            hits.add((score, end - start, licence, start, end))

    spans = {(0, len(words))}
    for pattern in (r"\n[ \t-\r]*\n", r"\n"):
        at = 0
        for part in re.split(pattern, text):
            n = len(re.findall(r"[^\W_]+", part))
            spans.add((at, at + n))
            at += n
    for licence, template in TEMPLATES:
        size, b = len(re.findall(r"[^\W_]+", template)), pairs(template.lower())
        for start, end in spans:
            compare(start, end, licence, b)
        for n in {round((size - 1) * stretch) for stretch in STRETCHES}:
            for start in range(len(words) - 1 if set(words) & {"license", "licensed", "software"} else 0):
                compare(start, min(start + n + 1, len(words)), licence, b)
    kept = []
    for hit in sorted(hits, reverse=True):
        if all(2 * (min(hit[4], k[4]) - max(hit[3], k[3])) <= max(hit[1], k[1]) for k in kept):
            kept.append(hit)
    return sorted({hit[2] for hit in kept})


def test_matches_plain_scan(spark):
    mit, isc = TEMPLATES[9][1], TEMPLATES[10][1]
    wrapped = re.sub(r"((?:\S+ ){9}\S+) ", r"\1\n", mit)
    texts = [*ODD, *[t for _, t in TEMPLATES], wrapped, f"{prose(1, 50)}\n\n{wrapped}\n \n{prose(2, 50)}"]
    texts += [isc.replace("software", "program"), isc[:300], mit.upper(), "the License", f"{prose(3, 400)}\n  released UNDER the mit license!!\n{prose(4, 9)}"]
    texts += ["Licensed under the Apache License, Version 2.0, by us all here today.", prose(5, 3000)]
    got = {r.doc_id: r for r in scan_licenses(documents(spark, texts, extra=True)).collect()}
    assert {i: r.licenses for i, r in got.items()} == {i: plain(t) for i, t in enumerate(texts)}
    assert all((r.license in r.licenses) if r.licenses else (r.license is None) for r in got.values())


def test_licences_inside_longer_text(spark):
    mit, isc = TEMPLATES[9][1], TEMPLATES[10][1]
    bsd = next(t for name, t in reversed(TEMPLATES) if name == "BSD-3-Clause")
    # As in the real files, blank lines divide the conditions from the disclaimer.
    parted = [re.sub(r" (The above copyright|THE SOFTWARE IS|THIS SOFTWARE IS|[123]\. )", r"\n\n\1", t) for t in (mit, isc, bsd)]
    texts = [f"{prose(i, 90)}\n\n{t}\n\n{prose(i + 9, 400)}" for i, t in enumerate(parted)]
    texts += [f"{prose(20, 30)} this text is released under the MIT License and {prose(21, 40)}", prose(22, 400)]
    texts += [f"/* {prose(23, 9)} This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not\n"
              f" * distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/. */ {prose(24, 99)}"]
    got = {r.doc_id: r.license for r in scan_licenses(documents(spark, texts)).collect()}
    assert got == {0: "MIT", 1: "ISC", 2: "BSD-3-Clause", 3: "MIT", 4: None, 5: "MPL-2.0"}


def test_one_licence_for_each_notice(spark):
    notices = {name: text for name, text in TEMPLATES if text.startswith("you can redistribute")}
    names = sorted(notices)
    texts = [f"{prose(i, 60)}\nThis program is free software: {notices[name]}\n{prose(i + 9, 60)}" for i, name in enumerate(names)]
    expected = [[name] for name in names]
    for name in ("BSD-3-Clause", "BSD-2-Clause"):
        texts.append(max((t for n, t in TEMPLATES if n == name), key=len))
        expected.append([name])
    texts.append(f"{texts[0]}\n\n{texts[-2]} Released under the MIT License.")
    expected.append(sorted([names[0], "BSD-3-Clause", "MIT"]))
    got = {r.doc_id: r.licenses for r in scan_licenses(documents(spark, texts)).collect()}
    assert got == dict(enumerate(expected))


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
