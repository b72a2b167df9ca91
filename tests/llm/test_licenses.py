"""Test the pruned license scan against a brute-force comparison of every passage and window with every template."""

import random
import re
from itertools import pairwise

import pytest

from moodmarket.llm.license_templates import TEMPLATES
from moodmarket.llm.licenses import scan_licenses
from tests.compare import rows_of
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def bigrams(text):
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def reference_passages(text, threshold, templates):
    passages = [
        text,
        *(
            part
            for delimiter in (r"\n\W*\n", r"\n", r"[.!?]\s|\n", r"[.!?]\s")
            for part in re.split(delimiter, text)
        ),
    ]
    best_matches = [
        min(
            (-2 * len(passage & template) / (len(passage) + len(template)), name)
            for name, template in templates
        )
        for passage in map(bigrams, passages)
    ]
    return [match for match in best_matches if -match[0] >= threshold]


def reference_windows(text, threshold, templates):
    text_bigrams = list(pairwise(re.findall(r"[^\W_]+", text.lower())))
    windows = []
    covered = set()
    for name, template in templates:
        for first in (
            n
            for n, bigram in enumerate(text_bigrams)
            if bigram in template and (n == 0 or text_bigrams[n - 1] not in template)
        ):
            window_bigrams, overlap, candidates = set(), 0, []
            for last, bigram in enumerate(text_bigrams[first:], first):
                overlap += bigram in template and bigram not in window_bigrams
                window_bigrams.add(bigram)
                if (
                    dice := 2
                    * overlap
                    / (len(template) + max(len(window_bigrams), len(template)))
                ) >= threshold:
                    candidates.append((-overlap * dice, name, first, last, dice))
            windows += sorted(candidates)[:1]
    for _, name, first, last, dice in sorted(windows):
        if covered.isdisjoint(range(first, last + 1)):
            covered.update(range(first, last + 1))
            yield -dice, name


def reference_scan(doc_id, text, threshold, templates):
    matches = sorted(
        [
            *reference_passages(text, threshold, templates),
            *reference_windows(text, threshold, templates),
        ]
    )
    return (
        doc_id,
        *((matches[0][1], -matches[0][0]) if matches else (None, None)),
        sorted({name for _, name in matches}),
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruned_scan_matches_brute_force(spark, threshold):
    rng, rows = random.Random(1), []
    # Synthetic test data: license texts with random word deletions and insertions.
    for doc_id in range(300):
        words = [
            word for word in rng.choice(TEMPLATES)[1].split(" ") if rng.random() > 0.1
        ]
        words.insert(
            rng.randint(0, len(words)), rng.choice(["", "", "also", "as it were"])
        )
        rows.append(
            (
                doc_id,
                rng.choice(["{1}", "{0}\n{1}", "{0} {1} {0}"]).format(
                    generate_text(doc_id, 20), " ".join(words)
                ),
            )
        )
    templates = [(name, bigrams(text)) for name, text in TEMPLATES]
    expected = [reference_scan(*row, threshold, templates) for row in rows]
    assert (
        rows_of(scan_licenses(documents(spark, rows), threshold=threshold)) == expected
    )
    assert 20 < sum(row[1] is not None for row in expected) < 295


@pytest.mark.parametrize(
    "layout",
    ["{0} {1} {0}", "{0} and so {1} and so {0}", "{0} Copyright 2020 Nobody, {1} {0}"],
)
def test_detects_every_template_embedded_in_single_line_text(spark, layout):
    texts = [
        layout.format(generate_text(n, 300), text.strip().rstrip("."))
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    matches_df = scan_licenses(
        documents(spark, [(n, " ".join(text.split())) for n, text in enumerate(texts)])
    )
    assert rows_of(matches_df) == [
        (n, name, 1.0, [name]) for n, (name, _) in enumerate(TEMPLATES)
    ]


def test_window_matching_detects_licenses_without_false_positives(spark):
    bsd = " ".join(
        max(
            (text for name, text in TEMPLATES if name == "BSD-3-Clause"), key=len
        ).split()
    )
    # Synthetic notices and modified license texts.
    expected_by_text = {
        "This project is licensed under the MIT License - see the file beside it for details": [
            "MIT"
        ],
        "All rights reserved "
        + bsd.replace("the copyright holder", "Nobody"): [
            "All-Rights-Reserved",
            "BSD-3-Clause",
        ],
        "licensed under CC BY-NC 4.0 licensed under CC BY 4.0 "
        * 2000: ["CC-BY-4.0", "CC-BY-NC-4.0"],
        "so this work is licensed under the GNU General Public License, only version 3, as said": [
            "GPL-3.0"
        ],
        bsd.replace("2.", "la " * 2000): ["BSD-3-Clause"],
        "This work is licensed under the terms that we agreed on": [],
        "SPDX-License-Identifier: Unlicense": [],
    }
    rows = [
        (n, f"{generate_text(1, 300)} {text} {generate_text(2, 300)}")
        for n, text in enumerate(expected_by_text)
    ]
    matches_df = scan_licenses(documents(spark, rows))
    assert rows_of(matches_df.select("doc_id", "licenses")) == list(
        enumerate(expected_by_text.values())
    )


def test_detects_license_after_copyright_statement(spark):
    # Synthetic notices.
    docs_df = documents(
        spark,
        [
            (1, "© 2021 Nobody, share and enjoy"),
            (2, "© 2021 Nobody, under the MIT License"),
        ],
    )
    matches_df = scan_licenses(docs_df, [*TEMPLATES, ("Own", "Share and enjoy")])
    assert rows_of(matches_df.select("doc_id", "licenses")) == [
        (1, ["Own"]),
        (2, ["MIT"]),
    ]


def test_distinguishes_notices_regardless_of_position(spark):
    mit = max((text for name, text in TEMPLATES if name == "MIT"), key=len)
    expected_by_text = {
        f"Copyright (c) 2020 A Made-Up Name\n{mit}": ["MIT"],
        f"{generate_text(1, 400)}\n\n"
        + mit.replace("\n", "\n * ")
        + f"\n{generate_text(2, 400)}": ["MIT"],
        f"{generate_text(3, 40)} Licensed under CC BY-NC 4.0. {generate_text(4, 40)}": [
            "CC-BY-NC-4.0"
        ],
        "© 2021 Nobody. ALL RIGHTS RESERVED\nLicenced under CC BY 4.0": [
            "All-Rights-Reserved",
            "CC-BY-4.0",
        ],
        "This work is licensed under the GNU General Public License, version 2.": [
            "GPL-2.0"
        ],
        "She lost her driving license under the bridge, and reserved all rights to complain.": [],
    }
    matches_df = scan_licenses(documents(spark, enumerate(expected_by_text)))
    assert rows_of(matches_df.select("doc_id", "licenses")) == list(
        enumerate(expected_by_text.values())
    )


def test_edge_case_rows_have_no_license(spark):
    matches_df = scan_licenses(
        with_clashing_columns(documents(spark, edge_case_rows()))
    )
    assert rows_of(matches_df.drop("doc_id")) == [(None, None, [])] * len(
        edge_case_rows()
    )


def test_custom_templates_break_ties_by_name_and_allow_empty_list(spark):
    docs_df = documents(spark, [(1, "Share and enjoy!")])
    assert rows_of(
        scan_licenses(docs_df, [("B", "share and enjoy"), ("A", "Share, and enjoy")])
    ) == [(1, "A", 1.0, ["A"])]
    assert rows_of(scan_licenses(docs_df, [])) == [(1, None, None, [])]
