"""Detect license statements with ordered signature rules, using only Spark SQL functions."""

from __future__ import annotations

import string
from collections.abc import Sequence
from importlib import resources
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)

from kinsift.llm.columns import nested_literal, select_id_and_text, let

# In lowercased text, a word is a run of letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Label for rules that only suppress other matches.
NEGATIVE_LABEL = "-"

_RULE_SCHEMA = (
    "rule: int, label: string, priority: int, keywords: array<string>, regex: string"
)


class LicenseRule(NamedTuple):
    """A license signature rule. See ``license_rules.txt`` for the field definitions."""

    label: str
    priority: int
    keywords: tuple[str, ...]
    pattern: str

    @property
    def regex(self) -> str:
        """The regex for text in which each word is prefixed by a space and ends in ``:<index>``."""
        body = self.pattern.replace("... ", r"(?:[^\x20:]++ ){0,12}?").replace(
            " ", r"(?::\d+ )"
        )
        return rf" (?:{body}):\d+"


def parse_rules(text: str) -> list[LicenseRule]:
    lines = (
        line.split(maxsplit=3) for line in text.splitlines() if not line.startswith("#")
    )
    return [
        LicenseRule(label, int(priority), tuple(keywords.split(",")), pattern)
        for label, priority, keywords, pattern in filter(None, lines)
    ]


RULES = parse_rules(
    (resources.files("kinsift.llm") / "license_rules.txt").read_text("utf-8")
)


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches`` and ``detections`` per row, without a shuffle.

    A single pass finds the keywords in each text, and only the rules they trigger are evaluated.
    ``matches`` lists all hits in text order, with ``first_word``, ``last_word``, ``rule`` (its
    index in ``rules``), ``label`` and ``priority``. ``detections`` excludes negative-rule matches,
    matches that overlap one of higher priority, and matches contained in a longer or earlier-listed
    one of equal priority.

    A null or empty text has no words and no matches, and long texts are not truncated. Duplicate
    rows and rows with null ids are preserved; other columns are ignored. Empty input returns no
    rows.
    """
    rule_table = nested_literal(
        [
            rule._asdict() | {"rule": i, "regex": rule.regex}
            for i, rule in enumerate(rules)
        ],
        f"array<struct<{_RULE_SCHEMA}>>",
    )
    keywords = nested_literal(
        sorted({word for rule in rules for word in rule.keywords}), "array<string>"
    )
    text = coalesce("text", lit(""))

    def scan_keywords(words: Column) -> Column:
        found_keywords = array_intersect(words, keywords)
        return struct(
            size(words).cast("long").alias("n_words"), found_keywords.alias("keywords")
        )

    # Unicode lowercasing is much faster than ASCII-only, and can only trigger additional rules.
    scanned_df = select_id_and_text(docs).withColumn(
        "skim", let(_extract_words(lower(text)), scan_keywords)
    )
    candidate_rules = F.filter(
        rule_table, lambda rule: arrays_overlap(rule["keywords"], "skim.keywords")
    )
    words = _extract_words(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    matches = when(
        size("skim.keywords") > 0, _find_matches(words, candidate_rules)
    ).otherwise(array())
    matched_df = scanned_df.select("doc_id", "skim.n_words", matches.alias("matches"))
    return matched_df.withColumn("detections", _drop_suppressed_matches(col("matches")))


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _find_matches(words: Column, rules: Column) -> Column:
    """Return all rule matches in text order.

    ``regexp_extract_all`` does not report match positions, so each word is tagged with its index.
    """

    def tag_with_index(word: Column, index: Column) -> Column:
        return concat(lit(" "), word, lit(":"), index.cast("string"))

    def to_match_struct(rule: Column, match: Column) -> Column:
        return struct(
            regexp_extract(match, r":(\d+)", 1).cast("long").alias("first_word"),
            substring_index(match, ":", -1).cast("long").alias("last_word"),
            *(rule[name].alias(name) for name in ("rule", "label", "priority")),
        )

    def apply_rule(tagged_text: Column, rule: Column) -> Column:
        raw_matches = regexp_extract_all(tagged_text, rule["regex"], 0)
        return transform(raw_matches, lambda match: to_match_struct(rule, match))

    matches_by_rule = let(
        array_join(transform(words, tag_with_index), ""),
        lambda tagged_text: transform(
            rules, lambda rule: apply_rule(tagged_text, rule)
        ),
    )
    return sort_array(flatten(matches_by_rule))


def _drop_suppressed_matches(matches: Column) -> Column:
    """Drop negative-rule matches and matches suppressed by an overlapping match.

    Each match is compared only with neighbors close enough to overlap it, not with all others.
    """

    def suppresses(other: Column, match: Column) -> Column:
        first = match["first_word"]
        last = match["last_word"]
        overlaps = (other["first_word"] <= last) & (other["last_word"] >= first)
        contains = (other["first_word"] <= first) & (other["last_word"] >= last)
        is_longer = other["last_word"] - other["first_word"] > last - first
        wins_tie = contains & (is_longer | (other["rule"] < match["rule"]))
        priority_diff = other["priority"] - match["priority"]
        return overlaps & ((priority_diff > 0) | ((priority_diff == 0) & wins_tie))

    def has_no_overlap_at(distance: Column) -> Column:
        shifted = F.slice(matches, distance + 1, size(matches))
        overlaps = zip_with(
            matches, shifted, lambda a, b: b["first_word"] <= a["last_word"]
        )
        return ~coalesce(array_contains(overlaps, True), lit(False))

    def filter_matches(radius: Column) -> Column:
        def should_keep(match: Column, index: Column) -> Column:
            neighbors = F.slice(
                matches, greatest(index + 1 - radius, lit(1)), 2 * radius + 1
            )
            return (match["label"] != NEGATIVE_LABEL) & ~exists(
                neighbors, lambda other: suppresses(other, match)
            )

        return F.filter(matches, should_keep)

    distances = array(*(lit(4**power) for power in range(1, 15)))
    radius = F.filter(distances, has_no_overlap_at)[0]
    return when(size(matches) > 0, let(radius, filter_matches)).otherwise(matches)
