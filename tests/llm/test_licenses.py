import random
import re
import textwrap
from collections import Counter
from itertools import combinations, pairwise

import pytest

from mentionmill.llm import licenses, queries
from mentionmill.llm.license_templates import Template, standard_templates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_documents,
)
from tests.support import assert_same_rows, rows

LICENSE_STATEMENTS = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}


def run_license_matching(spark, texts, *scan_args):
    results = rows(
        licenses.scan_licenses(
            make_documents_df(spark, list(enumerate(texts))), *scan_args
        ),
        "doc_id",
        "matches",
    )
    return [
        [tuple(match.values()) for match in matches] for _, matches in sorted(results)
    ]


def test_detects_sample_licenses_without_false_positives(spark, medium_export):
    licenses_by_doc = dict(
        rows(
            queries.document_licenses(spark, medium_export).selectExpr(
                "doc_id", "matches.license_id"
            )
        )
    )
    for doc_id, text, *_ in read_documents(medium_export):
        assert {
            LICENSE_STATEMENTS[line]
            for line in text.split("\n")
            if line in LICENSE_STATEMENTS
        } <= set(licenses_by_doc[doc_id])
        assert not licenses_by_doc[doc_id] or re.search(
            "licen|reserved|released", text, re.IGNORECASE
        )
    assert sum(map(bool, licenses_by_doc.values())) > 10


def test_detects_every_template_in_wrapped_comment(spark):
    templates = standard_templates()
    comments = [
        textwrap.indent(textwrap.fill(template.text.strip(), 50), " * ").upper()
        for template in templates
    ]
    actual = run_license_matching(
        spark,
        [
            f"{generate_text(1, 9)}\n{comment}\n{generate_text(2, 9)}"
            for comment in comments
        ],
    )
    for template, comment, matches in zip(templates, comments, actual):
        assert matches == [
            (template.license_id, template.category, 1.0, 2, 2 + comment.count("\n"))
        ]


def test_detects_notices_inside_sentences(spark):
    # These notices are synthetic test data.
    expected = {
        "Copyright 2024 Acme, all rights reserved.": ["All-Rights-Reserved"],
        "This repository is licensed under the MIT License.": ["MIT"],
        "Code is released under the MIT License and data licensed under CC BY 4.0 since May.": [
            "MIT",
            "CC-BY-4.0",
        ],
        "The fish were released under the bridge.": [],
        "The fish were released under the\nbridge.": [],
        "This repository is licensed under the Acme License.": [],
    }
    assert [
        [match[0] for match in matches]
        for matches in run_license_matching(spark, list(expected))
    ] == list(expected.values())


def test_detects_every_template_in_long_sentence(spark):
    templates = standard_templates()
    notices = (" ".join(template.text.split()).rstrip(".") for template in templates)
    actual = run_license_matching(
        spark,
        [
            f"{generate_text(1, 90)} {notice} {generate_text(2, 90)}"
            for notice in notices
        ],
    )
    assert actual == [
        [(template.license_id, template.category, 1.0, 1, 1)] for template in templates
    ]


def reference_matches(text, templates, min_dice):
    words, candidates = text.split(), {}
    line_numbers = [
        number for number, line in enumerate(text.split("\n"), 1) for _ in line.split()
    ] + [None]
    tokenized_templates = sorted(
        ((list(pairwise(template.text.split())), template) for template in templates),
        key=lambda pair: len(pair[0]),
    )
    known_bigrams = {bigram for bigrams, _ in tokenized_templates for bigram in bigrams}
    for first, last in combinations(range(len(words)), 2):
        span_bigrams = list(pairwise(words[first : last + 1]))
        starts_line = line_numbers[first - 1] != line_numbers[first]
        ends_line = line_numbers[last] != line_numbers[last + 1]
        for template_bigrams, template in (
            tokenized_templates
            if starts_line or span_bigrams[0] in known_bigrams
            else []
        ):
            if (starts_line and ends_line) or span_bigrams[-1] == template_bigrams[-1]:
                overlap = (Counter(span_bigrams) & Counter(template_bigrams)).total()
                dice = 2 * overlap / (len(span_bigrams) + len(template_bigrams))
                if dice >= min_dice and dice * overlap > candidates.get(first, [0])[0]:
                    candidates[first] = (
                        dice * overlap,
                        first,
                        last,
                        template.license_id,
                        template.category,
                        dice,
                    )
    selected_matches = []
    for _, *match in sorted(candidates.values(), key=lambda candidate: -candidate[0]):
        if all(
            match[1] < other[0] or other[1] < match[0] for other in selected_matches
        ):
            selected_matches.append(match)
    return [
        (*match, line_numbers[first], line_numbers[last])
        for first, last, *match in sorted(selected_matches)
    ]


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruning_does_not_drop_matches(spark, min_dice):
    rng = random.Random(6)

    def random_line(max_words):
        return " ".join(rng.choices("abcd", k=rng.randint(1, max_words)))

    templates = [
        Template(f"L{n}", "permissive", f"a {random_line(16)}") for n in range(12)
    ]
    texts = [
        "\n".join(
            rng.choice([random_line(6), random_line(6), "zz zz"]) for _ in range(12)
        )
        for _ in range(150)
    ]
    expected = [reference_matches(text, templates, min_dice) for text in texts]
    assert (
        run_license_matching(spark, texts, templates, min_dice) == expected
        and sum(map(len, expected)) > 20
    )


def test_handles_edge_cases_and_selects_most_restrictive_license(spark):
    dual_license_text = (
        "Released under the “MIT” licence. Some words! Licensed under CC BY-NC 4.0"
    )
    long_text = f"{generate_text(1, 200_000)}. All rights reserved"
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, dual_license_text),
        (20, long_text),
        (20, long_text),
        (21, "Released under the bridge."),
    ]
    result_df = licenses.scan_licenses(make_documents_df(spark, records))
    assert result_df.count() == len(records)
    expected = [
        (None, "CC-BY-NC-4.0", "noncommercial", 2),
        *[(20, "All-Rights-Reserved", "reserved", 1)] * 2,
    ]
    exact_matches_df = result_df.filter("dice = 1").selectExpr(
        "doc_id", "license_id", "category", "size(matches)"
    )
    assert_same_rows(rows(exact_matches_df), expected)
    assert run_license_matching(spark, []) == [] and run_license_matching(
        spark, [None]
    ) == [[]]
