import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinsift.llm.licenses import NEGATIVE_LABEL, RULES, WORD_PATTERN, scan_licenses
from kinsift.llm.queries import license_report
from tests.llm.corpus import edge_case_rows, make_documents_df, sorted_rows

BASE_LICENSES = {"gnu general public license": "gpl", "apache license": "apache"}
BASE_LICENSES |= {"cc by": "cc-by", "mit license": "mit"}

LICENSE_CASES = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa-4.0"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU General Public License as published by\n * the Foundation; either version 2": [
        "gpl-2.0"
    ],
    "Dual: MIT License or Apache License, Version 2.0. All rights reserved.": [
        "mit",
        "apache-2.0",
        "all-rights-reserved",
    ],
    "This is not licensed under the MIT license.": [],
    "Submit licenses; the Apache helicopter; acc by": [],
}


def lowercase_words(text):
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def brute_force_matches(text):
    """Return all rule matches without keyword prefiltering, and the detections left after overlap resolution."""
    normalized_text = "".join(f" {word}" for word in lowercase_words(text))
    matches = []
    for rule_index, rule in enumerate(RULES):
        pattern = rule.pattern.replace("... ", "(?:[^ ]+ ){0,12}?")
        for match in re.finditer(f" (?:{pattern})(?![^ ])", normalized_text):
            first_word, last_word = (
                normalized_text.count(" ", 0, offset) - 1
                for offset in (match.start() + 1, match.end())
            )
            matches.append(
                (first_word, last_word, rule_index, rule.label, rule.priority)
            )

    def supersedes(candidate, other):
        if candidate[4] != other[4]:
            return (
                candidate[4] > other[4]
                and candidate[0] <= other[1]
                and other[0] <= candidate[1]
            )
        contains_other = candidate[0] <= other[0] and other[1] <= candidate[1]
        return contains_other and (
            candidate[:2] != other[:2] or candidate[2] < other[2]
        )

    matches.sort()
    return matches, [
        m
        for m in matches
        if m[3] != NEGATIVE_LABEL and not any(supersedes(o, m) for o in matches)
    ]


@pytest.fixture(scope="module")
def phrases():
    """Generate a few matching phrases for each rule."""
    examples = []
    for rule in RULES:

        @settings(max_examples=4, derandomize=True, database=None, deadline=None)
        @given(st.from_regex(rule.pattern.replace("... ", "(then )?"), fullmatch=True))
        def draw(phrase):
            examples.append(phrase)

        draw()
    return examples


def test_corpus_report_counts_base_license_phrases(spark, corpus_dir, corpus_rows):
    expected = []
    for doc_id, text in corpus_rows:
        words = lowercase_words(text)
        ngrams = (
            (start, " ".join(words[start : start + n]))
            for start in range(len(words))
            for n in (2, 4)
        )
        label_by_position = {
            start: BASE_LICENSES[ngram]
            for start, ngram in ngrams
            if ngram in BASE_LICENSES
        }
        position_range = (
            min(label_by_position, default=None),
            max(label_by_position, default=None),
        )
        labels = ",".join(sorted(set(label_by_position.values())))
        expected.append(
            (doc_id, len(words), len(label_by_position), *position_range, labels)
        )
    report = license_report(spark, corpus_dir).collect()
    assert sorted_rows(row[:6] for row in report) == sorted_rows(expected)
    for row in report:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_most_specific_match_takes_precedence(spark):
    result_df = scan_licenses(
        make_documents_df(spark, enumerate(LICENSE_CASES))
    ).orderBy("doc_id")
    labels = [row.label for row in result_df.select("detections.label").collect()]
    assert labels == list(LICENSE_CASES.values())


def test_prefiltering_and_windowing_match_brute_force(spark, phrases):
    sampled_phrases = random.Random(0).sample(phrases, 300)
    rows = [
        *edge_case_rows(),
        *enumerate([*phrases, " ".join(sampled_phrases), "cc by " * 500], 100),
    ]
    actual = [
        (
            row.doc_id,
            row.n_words,
            [*map(tuple, row.matches)],
            [*map(tuple, row.detections)],
        )
        for row in scan_licenses(make_documents_df(spark, rows)).collect()
    ]
    assert sorted_rows(actual) == sorted_rows(
        (i, len(lowercase_words(t)), *brute_force_matches(t)) for i, t in rows
    )
    assert {match[2] for row in actual for match in row[2]} == set(range(len(RULES)))


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
