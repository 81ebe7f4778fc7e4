"""License detection with ordered rules, using native expressions and no shuffle.

One set intersection per text finds its keywords, and only the rules for those keywords are
evaluated. Overlapping detections are then resolved, so "CC BY-NC" is not also reported as "CC BY".
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    replace,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from starloom.llm.expressions import (
    let,
    find_matches,
    prefix_scan,
    text_or_empty,
    with_struct_fields,
)
from starloom.llm.license_rules import RULES, Priority, Rule
from starloom.operators.projection import array_literal

# Digits, lowercase letters and all non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_TYPE = "array<struct<rule int, label string, priority int, keyword string, pattern string>>"


def scan_licenses(
    documents: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add `n_words`, `detections`, `licenses` (sorted unsuppressed labels) and `confidence`.

    A detection has word offsets `start` and `end` (exclusive), its rule's index, `label` and
    `priority`, and a `suppressed` flag. It is suppressed if it overlaps a higher-priority detection
    or is contained in one of equal priority; ties go to the earlier rule. Confidence is the highest
    detected priority divided by the maximum possible, or 0 without detections, as for empty or null
    text. Rows are scanned independently, with no truncation.
    """

    def build_result(words: Column, detections: Column) -> Column:
        unsuppressed = F.filter(detections, lambda detection: ~detection["suppressed"])
        top_priority = coalesce(array_max(detections["priority"]), lit(0))
        return struct(
            size(words).cast("long").alias("n_words"),
            detections.alias("detections"),
            sort_array(array_distinct(unsuppressed["label"])).alias("licenses"),
            (top_priority / int(max(Priority))).alias("confidence"),
        )

    def scan(words: Column) -> Column:
        resolved = let(_match_rules(words, rules), _resolve_overlaps)
        return let(resolved, lambda detections: build_result(words, detections))

    lower_text = translate(
        text_or_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return with_struct_fields(
        documents, let(regexp_extract_all(lower_text, lit(_WORD_PATTERN), 0), scan)
    )


def _match_rules(words: Column, rules: Sequence[Rule]) -> Column:
    """Return all rule matches, sorted so that each follows any match that contains it."""
    # Use a single array literal so the query plan does not grow with the number of rules.
    indexed_rules = [
        asdict(rule) | {"rule": index, "pattern": f" (?:{rule.pattern})(?= )"}
        for index, rule in enumerate(rules)
    ]
    rule_array = array_literal(indexed_rules, _RULE_TYPE)
    keywords = array_literal(sorted({rule.keyword for rule in rules}), "array<string>")

    def count_spaces(segment: Column) -> Column:
        return length(segment) - length(replace(segment, lit(" ")))

    def match_rule(rule: Column, text: Column) -> Column:
        return transform(
            find_matches(text, rule["pattern"], count_spaces),
            lambda match: struct(
                array(match["start"], -match["end"], rule["rule"]).alias("order"),
                struct(
                    *[match[name].alias(name) for name in ("start", "end")],
                    *[rule[name].alias(name) for name in ("rule", "label", "priority")],
                ).alias("detection"),
            ),
        )

    def match_candidate_rules(hits: Column) -> Column:
        candidates = F.filter(
            rule_array, lambda rule: array_contains(hits, rule["keyword"])
        )
        # Every word is prefixed with a space, so the spaces before a match give its word offset.
        matches = let(
            concat(lit(" "), array_join(words, " "), lit(" ")),
            lambda text: flatten(
                transform(candidates, lambda rule: match_rule(rule, text))
            ),
        )
        return when(size(hits) > 0, sort_array(matches)["detection"]).otherwise(array())

    return let(array_intersect(words, keywords), match_candidate_rules)


def _resolve_overlaps(detections: Column) -> Column:
    """Flag suppressed detections, using two scans per priority to avoid pairwise comparisons."""

    def compute_bounds(level: Column) -> Column:
        def get_offsets(field: str) -> Column:
            return transform(
                detections, lambda d: when(d["priority"] >= level, d[field])
            )

        return struct(
            prefix_scan(get_offsets("end"), greatest).alias("furthest_end"),
            reverse(prefix_scan(reverse(get_offsets("start")), least)).alias(
                "next_start"
            ),
        )

    def flag_suppressed(bounds: Column) -> Column:
        def flag_detection(detection: Column, i: Column) -> Column:
            at_or_above = bounds[detection["priority"] - 1]
            above = bounds[detection["priority"]]
            suppressed = (
                (get(at_or_above["furthest_end"], i - 1) >= detection["end"])
                | (above["furthest_end"][i] > detection["start"])
                | (above["next_start"][i] < detection["end"])
            )
            return detection.withField("suppressed", coalesce(suppressed, lit(False)))

        return transform(detections, flag_detection)

    levels = sequence(lit(int(min(Priority))), lit(int(max(Priority)) + 1))
    resolved = let(transform(levels, compute_bounds), flag_suppressed)
    return when(size(detections) > 0, resolved).otherwise(array())
