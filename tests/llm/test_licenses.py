"""Test license matching against dense cosine similarity, and license inheritance in a synthetic file tree."""

import math
import re
import textwrap
from collections import Counter

import pytest

from funnelcast.llm.license_templates import TEMPLATES, load_common_templates
from funnelcast.llm.licenses import find_best_templates, scan_licenses
from tests.llm.corpora import (
    to_sorted_tuples,
    generate_sentence,
    table,
    with_conflicting_columns,
)

FILES_SCHEMA = "path STRING, text STRING"
TEMPLATES_SCHEMA = "license STRING, text STRING"
LICENSE_TEXTS = dict(TEMPLATES)

# Published license headers with their standard line wrapping. The copyright holder is fictitious.
MPL_HEADER = """\
This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/."""
BSD_THIRD_CLAUSE = """\
    * Neither the name of Example Inc. nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission.
"""
BSD_HEADER = f"""\
Copyright 2008, Example Inc.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are
met:

    * Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer.
    * Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the
distribution.
{BSD_THIRD_CLAUSE}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
OWNER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def comment_out(text, prefix):
    return textwrap.indent(text, prefix, lambda line: True)


def count_terms(text):
    words = re.findall("[a-z0-9]+", text.lower())
    return Counter(words + [" ".join(bigram) for bigram in zip(words, words[1:])])


def test_sparse_cosine_similarity_matches_dense(spark):
    doc_freq = Counter(term for _, text in TEMPLATES for term in count_terms(text))

    def compute_tfidf(text):
        idf = {
            term: 1 + math.log((1 + len(TEMPLATES)) / (1 + max(doc_freq[term], 1)))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    passages = [
        "Released under the MIT License.",
        "GNU General Public License, version 2",
        LICENSE_TEXTS["ISC"][:90],
    ]
    indexed_passages = table(spark, enumerate(passages), "content INT, text STRING")
    matches = find_best_templates(
        indexed_passages, table(spark, TEMPLATES, TEMPLATES_SCHEMA)
    )
    template_vectors = [(name, compute_tfidf(text)) for name, text in TEMPLATES]
    for passage_vector, (_, name, similarity) in zip(
        map(compute_tfidf, passages), to_sorted_tuples(matches), strict=True
    ):
        best_match = max(
            (
                sum(weight * vector[term] for term, weight in passage_vector.items()),
                name,
            )
            for name, vector in template_vectors
        )
        assert (similarity, name) == (pytest.approx(best_match[0]), best_match[1])


@pytest.mark.usefixtures("either_size")
def test_files_use_own_notice_or_inherit_nearest_license_file(spark):
    header = textwrap.indent(textwrap.fill(LICENSE_TEXTS["Apache-2.0"], 72), "# ")
    cases = [
        (
            "app/LICENSE",
            f"Copyright 2020 Someone\n\n{textwrap.fill(LICENSE_TEXTS['MIT'])}",
            "MIT",
            "own",
            None,
        ),
        ("app/src/deep/main.py", "print(1)", "MIT", "inherited", "app"),
        ("app/src/deep/main.py", "print(1)", "MIT", "inherited", "app"),
        ("app/src/deep/main.py", f"{header}\nimport os", "Apache-2.0", "own", None),
        ("app/license.py", "def check_license(key): pass", "MIT", "inherited", "app"),
        (
            "app/long.txt",
            f"{generate_sentence(1, 80_000)}\n// SPDX-License-Identifier: MPL-2.0",
            "MPL-2.0",
            "own",
            None,
        ),
        ("app/vendor/COPYING.txt", LICENSE_TEXTS["GPL-3.0"], "GPL-3.0", "own", None),
        (
            "app/vendor/LICENSE-BSD",
            LICENSE_TEXTS["BSD-3-Clause"],
            "BSD-3-Clause",
            "own",
            None,
        ),
        (
            "app/vendor/lib/x.c",
            None,
            "BSD-3-Clause AND GPL-3.0",
            "inherited",
            "app/vendor",
        ),
        ("app/vendored/y.c", "", "MIT", "inherited", "app"),
        ("app/odd/licence.md", "Ask us first.", "NOASSERTION", "inherited", "app/odd"),
        ("app/odd/z.c", "", "NOASSERTION", "inherited", "app/odd"),
        ("other/readme", "My driving licence has expired.", None, None, None),
        (None, "All rights reserved.", "LicenseRef-All-Rights-Reserved", "own", None),
        (None, None, None, None, None),
    ]
    files = with_conflicting_columns(
        table(spark, cases, FILES_SCHEMA), "license own _own directory content _lines"
    )
    actual = scan_licenses(files, load_common_templates(spark))
    actual = actual.select("path", "license", "license_origin", "license_directory")
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (path, *expected) for path, _, *expected in cases
    )


def test_multiline_headers_are_matched_in_full(spark):
    filler = textwrap.fill(generate_sentence("filler", 400))
    layouts = {
        "slashes": lambda text: f"{comment_out(text, '// ')}\n{filler}",
        "stars": lambda text: f"{filler}\n/*\n{comment_out(text, ' * ')}\n */\n{filler}",
        "unmarked": lambda text: f"/* {text} */\n{comment_out(filler, '#include ')}",
        "markup": lambda text: f"{filler}\n<!-- {text} -->\n{filler}",
        "docstring": lambda text: f'"""{text}"""\n{filler}',
        "long_comment": lambda text: comment_out(f"{filler}\n\n{text}", "# ")
        + f"\n{filler}",
        "plain": lambda text: f"{filler}\n\n{text}\n\n{filler}".replace("\n", "\r\n"),
        "spaced": lambda text: text.replace("    * ", "\n"),
        "alone/LICENSE": lambda text: text,
    }
    headers = {
        "MPL-2.0": MPL_HEADER,
        "BSD-3-Clause": BSD_HEADER,
        "BSD-2-Clause": BSD_HEADER.replace(BSD_THIRD_CLAUSE, ""),
    }
    cases = [
        (f"{name}/{layout}", render(text), name)
        for name, text in headers.items()
        for layout, render in layouts.items()
    ]
    cases += [
        (
            "tagged",
            comment_out(
                f"SPDX-License-Identifier: MIT\n{filler}\nNeeds write permission.",
                "// ",
            ),
            "MIT",
        ),
        (
            "pointer",
            comment_out(
                "All rights reserved.\n\nThe licence is in a file at the top of this tree.",
                "# ",
            ),
            None,
        ),
        ("many", "/* permission\n\n\n\n\n" * 20_000 + MPL_HEADER, "MPL-2.0"),
    ]
    by_path = {
        row.path: row
        for row in scan_licenses(
            table(spark, cases, FILES_SCHEMA), load_common_templates(spark)
        ).collect()
    }
    assert {path: row.license for path, row in by_path.items()} == {
        path: name for path, _, name in cases
    }
    assert (
        len({by_path[f"MPL-2.0/{layout}"].license_similarity for layout in layouts})
        == 1
    )


def test_handles_tied_templates_and_empty_inputs(spark):
    files = table(spark, [("LICENSE", "Do as you like"), ("a/b", "")], FILES_SCHEMA)
    tied_templates = table(
        spark,
        [("B", "do as you like"), ("A", "Do as you like!"), (None, "x"), ("C", None)],
        TEMPLATES_SCHEMA,
    )
    assert to_sorted_tuples(scan_licenses(files, tied_templates).select("license")) == [
        ("A",),
        ("A",),
    ]
    assert (
        to_sorted_tuples(
            scan_licenses(files, table(spark, [], TEMPLATES_SCHEMA)).select("license")
        )
        == [("NOASSERTION",)] * 2
    )
    assert scan_licenses(table(spark, [], FILES_SCHEMA), tied_templates).isEmpty()
