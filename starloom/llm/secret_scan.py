"""Finding and redacting secrets in native expressions, without a shuffle.

Three patterns catch the usual forms of credentials. Beyond those, each long run of a key alphabet
is a candidate, and is reported if some window of it has a high Shannon entropy and the allow list
does not explain it.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    char,
    col,
    concat,
    exists,
    length,
    lit,
    overlay,
    position,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from starloom.llm.expressions import (
    let,
    find_matches,
    merged_spans,
    replace_spans,
    text_or_empty,
    with_struct_fields,
)

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 6
_KEY_PATTERNS = {"access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}

PATTERN_KINDS = ("assign", *_KEY_PATTERNS)


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII alphabet of keys, and the bits per character from which a window looks random.

    A `fallback` class reports only spans that no pattern or earlier class has reported.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    fallback: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.window < 128 or not self.alphabet.isascii():
            raise ValueError("A window holds 1 to 127 characters of an ASCII alphabet")


# A random window falls below its class's threshold a few times in a hundred.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 24, 3.6),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
    CharacterClass(
        "entropy_lower", string.ascii_lowercase + string.digits, 16, 3.1, True
    ),
    CharacterClass(
        "entropy_short", string.ascii_letters + string.digits + "+/_-", 16, 3.3, True
    ),
)

# Patterns of candidates that are varied but harmless.
ALLOW_LIST = (
    # A word or a number.
    r"^(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)$",
    # Names and paths made of words, perhaps with short numbers: snake_case, camelCase, v2/docs.
    # Lower-case letters with several numbers and no separator are more likely a key.
    r"^(?!(?:[a-z]*+[0-9]++){2}[a-z0-9]*+$)"
    r"(?:[A-Z]?[a-z]{3,}+|[A-Z][a-z]++|[+/_-]"
    r"|(?<![A-Za-z0-9])(?:[a-z]++|[A-Z]++)?+[0-9]{0,8}+(?![A-Za-z0-9])[+/_-]?"
    r"|(?<=[a-z]{3})[0-9]{1,4}+)++$",
    # Short names with an acronym: ThreadingTCPServer.
    r"^(?=.{0,23}$)(?:[A-Z]?[a-z]{3,}+|[A-Z][a-z]{2}|_)*+[A-Z]{1,6}(?:[A-Z][a-z]{2,}+)*+$",
    # Digits in groups, perhaps with an exponent.
    r"^[0-9+/_-]++(?:[eE][+-][0-9]++)?$",
    # A UUID.
    r"(?i)^[a-z/_-]*[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}[a-z/_-]*$",
    # Placeholders, and alphabets written out.
    r"(?i)example|placeholder|changeme|redacted|xxxxxx|abcdefgh|01234567|12345678|qwertyui",
    # Subresource integrity digests.
    r"^sha(?:256|384|512)-",
)


def scan_secrets(
    documents: DataFrame,
    text: str = "text",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add `secrets`: structs of `kind`, `start`, `end` and `value_start`, in code points.

    They are ordered by start, then by kind as in `PATTERN_KINDS` and `classes`. The end is
    exclusive, and `value_start` is after the name in an assignment. Findings of different kinds
    may overlap. The allow list only suppresses entropy findings. An empty or null text has none.
    Every row is scanned on its own and in full.
    """
    found = _detect_secrets(text_or_empty(text), classes, allow_list)
    return with_struct_fields(documents, struct(found.alias("secrets")))


def redact_secrets(
    documents: DataFrame,
    text: str = "text",
    placeholder: str = "[SECRET]",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace the values that `scan_secrets` finds, overlapping ones by a single placeholder.

    All other text stays as it is, a null text included, and no row or column is added or lost.
    """
    values = transform(
        _detect_secrets(text_or_empty(text), classes, allow_list),
        lambda secret: struct(
            secret["value_start"].alias("start"), secret["end"].alias("end")
        ),
    )
    redacted = replace_spans(col(text), let(values, merged_spans), placeholder)
    return documents.withColumn(text, redacted)


def peak_entropy(candidate: Column, character_class: CharacterClass) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of a candidate.

    The entropy of a window of w characters is log w - sum(c log c) / w over their counts c. As the
    window slides, one count falls and one rises, so the sum is corrected by just two terms.
    """
    window = character_class.window
    alphabet = character_class.alphabet
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    gains = lit([after - before for before, after in pairwise(terms)])

    def state(counts: Column, total: Column, least: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), least.alias("least")
        )

    # The counts are one byte per character of the alphabet, so that one is set in a single step.
    def count_of(counts: Column, symbol: Column) -> Column:
        return F.ascii(substring(counts, symbol, 1).cast("string"))

    def changed(counts: Column, symbol: Column, by: int) -> Column:
        return overlay(
            counts, char(count_of(counts, symbol) + by).cast("binary"), symbol, 1
        )

    def least_total(symbols: Column) -> Column:
        def leave(before: Column, at: Column) -> Column:
            counts = before["counts"]
            symbol = symbols[at - window]
            total = before["total"] - gains[count_of(counts, symbol) - 1]
            return when(at < window, before).otherwise(
                state(changed(counts, symbol, -1), total, before["least"])
            )

        def enter(before: Column, at: Column) -> Column:
            counts, symbol = before["counts"], symbols[at]
            total = before["total"] + gains[count_of(counts, symbol)]
            least = F.least(before["least"], when(at >= window - 1, total))
            return state(changed(counts, symbol, 1), total, least)

        def slide(before: Column, at: Column) -> Column:
            return let(leave(before, at), lambda shortened: enter(shortened, at))

        empty = state(lit(bytes(len(alphabet))), lit(0.0), lit(terms[-1]))
        return aggregate(sequence(lit(0), size(symbols) - 1), empty, slide)["least"]

    numbered = transform(
        split(candidate, ""), lambda each: position(each, lit(alphabet))
    )
    return math.log2(window) - let(numbered, least_total) / window


def _detect_secrets(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    # Most texts have no long run of any alphabet, which one pass tells for all classes.
    alphabets = "".join(c.alphabet for c in classes)
    windows = [c.window for c in classes]
    has_runs = (
        text.rlike(_build_run_pattern(alphabets, min(windows)))
        if classes
        else lit(False)
    )
    suspect = when(has_runs, text).otherwise("")
    return let(
        suspect, lambda bound: _collect_findings(text, bound, classes, allow_list)
    )


def _collect_findings(
    text: Column,
    suspect: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
) -> Column:
    groups = [
        ("assign", _find_assignments(text)),
        *(
            (kind, find_matches(text, lit(pattern)))
            for kind, pattern in _KEY_PATTERNS.items()
        ),
        *(
            (each.kind, _find_high_entropy_strings(suspect, each, allow_list))
            for each in classes
        ),
    ]

    def labelled(order: int, kind: str, found: Column) -> Column:
        def finding(match: Column) -> Column:
            secret = struct(
                lit(kind).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                (match["end"] - length(match["text"])).alias("value_start"),
            )
            place = array(match["start"], lit(order))
            return struct(place.alias("place"), secret.alias("secret"))

        return transform(found, finding)

    findings = concat(*[labelled(order, *group) for order, group in enumerate(groups)])
    fallbacks = [each.kind for each in classes if each.fallback]

    def without_repeats(ordered: Column) -> Column:
        def is_new(own: Column, at: Column) -> Column:
            # Findings with one start are neighbours, and each group has at most one of them.
            reach = F.least(at, lit(len(groups)))
            return ~own["kind"].isin(fallbacks) | ~exists(
                F.slice(ordered, at - reach + 1, reach),
                lambda other: (other["start"] == own["start"])
                & (other["end"] == own["end"]),
            )

        return F.filter(ordered, is_new)

    return let(sort_array(findings)["secret"], without_repeats)


def _find_assignments(text: Column) -> Column:
    """Matches whose `text` is cut down to the value. One with a short value still uses up text."""
    valued = transform(
        find_matches(text, lit(_ASSIGNMENT_PATTERN)),
        lambda match: match.withField(
            "text", regexp_extract(match["text"], _ASSIGNMENT_PATTERN, 2)
        ),
    )
    return F.filter(valued, lambda match: length(match["text"]) >= _MIN_ASSIGNED_CHARS)


def _find_high_entropy_strings(
    text: Column, character_class: CharacterClass, allowed: Sequence[str]
) -> Column:
    def looks_random(match: Column) -> Column:
        is_varied = (
            peak_entropy(match["text"], character_class) >= character_class.min_bits
        )
        if not allowed:
            return is_varied
        return (
            ~match["text"].rlike("|".join(f"(?:{pattern})" for pattern in allowed))
            & is_varied
        )

    candidates = _build_run_pattern(character_class.alphabet, character_class.window)
    return F.filter(find_matches(text, lit(candidates)), looks_random)


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    """The pattern of whole runs of an alphabet that have at least this length."""
    members = "".join(rf"\x{ord(character):02X}" for character in sorted(set(alphabet)))
    return f"(?<![{members}])[{members}]{{{min_length},}}"
