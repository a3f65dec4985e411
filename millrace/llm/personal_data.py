"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

Regexes match the standard formats. A tagger, trained on labelled spans and reformatted variants of
them, adds what the regexes miss, such as ``name [at] host [dot] org`` or a phone number without
its country code.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import (
    with_arrow_columns,
    map_partitions,
    sanitize_text,
    temp_column_name,
)
from millrace.llm.tagger import Span, Tagger, to_batch

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(len(KINDS))

SPANS = "array<struct<kind: string, start: int, end: int>>"

# Group 1 captures the standard format of each kind. A second alternative consumes runs where no
# match can start, which keeps the search linear on long runs of letters or digits.
_PATTERNS = (
    re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
    ),
    re.compile(r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]+)|[0-9]+"),
    re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
)
# Every valid number is in a run that starts with as many digits and separators as the shortest IP
# address. A run extends to the next word, so a table of numbers is searched as a single range.
_NUMERIC_RUN = re.compile(r"[+0-9][ ().+0-9-]{6}[\W0-9]*")
_DIGIT_OR_AT = re.compile("[0-9@]")
_NUMBER = re.compile("[0-9]+")
# At-sign variants, each keyed by a character that any match must contain.
_AT_SIGNS = {"@": "@", "[": r"\[at[\])]", "(": r"\(at[\])]", "T": " AT "}
_SPELLED_AT = re.compile(rf"\w\s*(?:{'|'.join(_AT_SIGNS.values())})\s*\w")
_SPELLED_DOT = re.compile(r"\w(?:\.|\s*[\[(]dot[\])]\s*| DOT )\w")
# A valid value has an at sign or at least as many digits as the shortest IP address. Searching for
# each at-sign variant separately is faster than using regex alternation.
_ANCHORS = {
    chars: re.compile(pattern)
    for chars, pattern in (
        *_AT_SIGNS.items(),
        (string.digits, "[0-9](?:[^0-9]*+[0-9]){3}"),
    )
}
# Texts without an anchor have no spans. Filtering them out keeps the tagger's batches full, and a
# batch costs nearly the same for few windows as for many. RE2 needs no possessive quantifiers.
_ANY_ANCHOR = "|".join(anchor.pattern for anchor in _ANCHORS.values()).replace(
    "*+", "*"
)

# Alternative separators and formats used to augment the tagger's training data.
_AT_AND_DOT = (
    (" [at] ", " [dot] "),
    ("[at]", "[dot]"),
    (" (at) ", " (dot) "),
    ("(at)", "."),
    (" [at] ", "."),
    (" AT ", " DOT "),
    (" @ ", "."),
)
_IP_DOTS = "[.]", "(.)", " . "
_CARD_BREAKS = " ", "-", ".", " - "
_PHONE_FORMS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## ### ####",
    "+## ### #######",
)
# Hard negatives: numbers and symbols that are not PII.
_DECOYS = (
    "####-##-##",
    "##.##.####",
    "##/##/####",
    "##:##:##",
    "#.#.##",
    "$#,###.##",
    "#,###,###",
    "####-####",
    "(####)",
    "#####",
    "####",
    "###",
    "##%",
    "#.#",
    "@",
)

_SNIPPET_CHARS = 72
_CONTEXT_CHARS = 40

# A training snippet: left context, labelled value, right context, and kind (-1 for negatives).
_Snippet = tuple[str, str, str, int]


def _passes_luhn(digits: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def _is_valid(kind: int, value: str) -> bool:
    """Return whether ``value`` is valid for ``kind``, regardless of its formatting."""
    if kind == EMAIL:
        at_match = _SPELLED_AT.search(value)
        return bool(at_match and _SPELLED_DOT.search(value, at_match.end() - 1))
    numbers = _NUMBER.findall(value)
    if kind == IP:
        octets = [number.lstrip("0").zfill(3) for number in numbers]
        return len(octets) == 4 and all(
            len(octet) == 3 and octet <= "255" for octet in octets
        )
    digits = "".join(numbers)
    if kind == CARD:
        return 12 <= len(digits) <= 19 and _passes_luhn(digits)
    return 9 <= len(digits) <= 15


def _contains_any(text: str, chars: str) -> bool:
    """Return whether ``text`` contains any of ``chars``. Much faster than a regex on a miss."""
    return any(char in text for char in chars)


def _candidates(text: str) -> Iterator[Span]:
    """Yield the ranges that may hold a valid match of each kind. No match crosses their bounds."""
    end = 0
    while (at_pos := text.find("@", end)) >= 0:
        space_pos = text.find(" ", at_pos)
        end = space_pos if space_pos >= 0 else len(text)
        yield text.rfind(" ", 0, at_pos) + 1, end, EMAIL
    if _contains_any(text, string.digits):
        for run in _NUMERIC_RUN.finditer(text):
            yield from ((*run.span(), kind) for kind in (IP, CARD, PHONE))


def _find_regex_spans(text: str) -> Iterator[Span]:
    for start, end, kind in _candidates(text):
        for match in _PATTERNS[kind].finditer(text, start, end):
            if match[1]:
                yield *match.span(), kind


def _sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span[0], span[2]))


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping regex matches of each kind, excluding invalid values."""
    valid_spans = [
        (start, end, kind)
        for start, end, kind in _find_regex_spans(text)
        if kind == EMAIL or _is_valid(kind, text[start:end])
    ]
    return _sort_spans(valid_spans)


def _validate_span(text: str, span: Span) -> Span | None:
    """Return a predicted span if it is a complete, valid value, correcting misclassified cards."""
    start, end, kind = span
    value = text[start:end]
    adjacent_chars = text[max(start - 1, 0) : start] + text[end : end + 1]
    if any(char.isascii() and char.isalnum() for char in adjacent_chars):
        return None
    if kind != EMAIL and any(map(str.isalpha, value)):
        return None
    return next(
        (
            (start, end, candidate)
            for candidate in (kind, CARD)
            if _is_valid(candidate, value)
        ),
        None,
    )


def _anchors(text: str) -> Iterator[int]:
    """Yield the position of each at sign and every fourth digit. A valid span must cover one."""
    patterns = (
        pattern for chars, pattern in _ANCHORS.items() if _contains_any(text, chars)
    )
    return (match.end() - 1 for pattern in patterns for match in pattern.finditer(text))


def _label_spans(spans: list[Span]) -> list[tuple[str, int, int]]:
    return [(KINDS[kind], start, end) for start, end, kind in spans]


def _extract_snippets(
    text: str, spans: list[Span]
) -> Iterator[tuple[str, str, str, int, int]]:
    """Yield each span with its context, plus up to two negative snippets, each with its stratum."""
    spans = sorted(spans)
    gaps, prev_end = [], 0
    for start, end, _ in [*spans, (len(text), len(text), -1)]:
        gaps.append(text[prev_end:start])
        prev_end = max(prev_end, end)
    for (start, end, kind), before, after in zip(spans, gaps, gaps[1:]):
        if 0 < end - start <= _SNIPPET_CHARS:
            yield before[-_CONTEXT_CHARS:], text[start:end], after[
                :_CONTEXT_CHARS
            ], kind, kind
    longest_gap = max(gaps, key=len)
    sample_pos = xxhash.xxh32_intdigest(longest_gap[:_SNIPPET_CHARS].encode()) % (
        len(longest_gap) + 1
    )
    digit_or_at = _contains_any(
        longest_gap, f"{string.digits}@"
    ) and _DIGIT_OR_AT.search(longest_gap)
    for stratum, pos in (
        (-1, sample_pos),
        *([(-2, digit_or_at.start())] if digit_or_at else []),
    ):
        before = longest_gap[max(pos - _SNIPPET_CHARS, 0) : pos]
        after = longest_gap[pos : pos + _SNIPPET_CHARS]
        yield before, "", after, -1, stratum


def _fill_digit_template(template: str, rng: random.Random) -> str:
    return "".join(
        rng.choice(string.digits) if char == "#" else char for char in template
    )


def _randomize_format(value: str, kind: int, rng: random.Random) -> str:
    if kind == EMAIL:
        at_sign, dot = rng.choice(_AT_AND_DOT)
        local_part, _, domain = value.rpartition("@")
        if rng.random() < 0.5:
            local_part = local_part.strip(string.digits + ".") or local_part
            domain = ".".join(domain.split(".")[-2:])
        return local_part + at_sign + domain.replace(".", dot)
    if kind == IP:
        return value.replace(".", rng.choice(_IP_DOTS))
    if kind == CARD:
        return _fill_digit_template(rng.choice(_CARD_BREAKS).join(["####"] * 4), rng)
    return _fill_digit_template(rng.choice(_PHONE_FORMS), rng)


def _make_training_example(
    snippet: _Snippet, rng: random.Random
) -> tuple[str, list[Span]]:
    """Randomly augment a snippet: reformat it or insert a hard negative, then crop its context."""
    before, value, after, kind = snippet
    if rng.random() < 0.5:
        hard_negative = f" {_fill_digit_template(rng.choice(_DECOYS), rng)} "
        value = (_randomize_format(value, kind, rng) if value else hard_negative)[
            :_SNIPPET_CHARS
        ]
    # Values can also appear at the start or end of a text, line or sentence.
    if rng.random() < 0.2:
        before = rng.choice(["", f"{before.rstrip()}\n", f"{before.rstrip()}: "])
    if rng.random() < 0.3:
        after = rng.choice(["", f"\n{after.lstrip()}", f".{after}", f",{after}"])
    prefix_len = min(rng.randint(0, _SNIPPET_CHARS - len(value)), len(before))
    text = (before[len(before) - prefix_len :] + value + after)[:_SNIPPET_CHARS]
    return text, [(prefix_len, prefix_len + len(value), kind)] if kind >= 0 else []


def _redact(text: str, spans: list[Span]) -> str:
    parts, prev_end = [], 0
    for start, end, kind in spans:
        if start >= prev_end:
            parts += text[prev_end:start], f"[{KINDS[kind].upper()}]"
        prev_end = max(prev_end, end)
    return "".join([*parts, text[prev_end:]])


@dataclass(frozen=True)
class PersonalDataDetector:
    tagger: Tagger

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: str | None = None,
        max_snippets: int = 1000,
        steps: int = 300,
        batch_size: int = 32,
    ) -> PersonalDataDetector:
        """Train on ``text`` and the ``labels`` column (type ``SPANS``, offsets in code points).

        Missing or null labels fall back to regex matches. Spans that are null, out of bounds or of
        a kind not in ``KINDS`` are ignored. Snippets are extracted from all rows, then sampled by
        hash, up to ``max_snippets`` per stratum: each kind, plain text, and text with non-PII
        numbers. If there are no spans at all, the tagger stays untrained and finds nothing.
        """

        def extract_partition_snippets(batches):
            for batch in batches:
                snippets = []
                for text, row_labels in zip(*batch.to_pydict().values()):
                    spans = [
                        (s["start"], s["end"], KINDS.index(s["kind"]))
                        for s in row_labels or ()
                    ]
                    snippets += _extract_snippets(
                        text, pattern_spans(text) if row_labels is None else spans
                    )
                yield list(zip(*snippets))

        def is_valid_label(span):
            in_bounds = span.start.between(0, span.end - 1) & (
                span.end <= F.length("text")
            )
            return span.kind.isin(*KINDS) & in_bounds

        fields = "before", "written", "after", "kind"
        valid_labels = (
            F.filter(labels, is_valid_label) if labels else F.lit(None).cast(SPANS)
        )
        training_docs = docs.select(
            sanitize_text("text").alias("text"), valid_labels.alias("spans")
        )
        schema = "before string, written string, after string, kind int, stratum int"
        # Keep the lowest-hash snippet per bucket to avoid shuffling a whole stratum to one task.
        bucket = F.pmod(F.xxhash64(*fields), F.lit(max_snippets)).alias("slot")
        min_hash_snippet = F.min_by(F.struct(*fields), F.xxhash64(*fields))
        sample = (
            map_partitions(training_docs, schema, extract_partition_snippets)
            .groupBy("stratum", bucket)
            .agg(min_hash_snippet)
        )
        strata: dict[int, list[_Snippet]] = {}
        for stratum, _, snippet in sorted(sample.collect()):
            strata.setdefault(stratum, []).append(snippet)

        tagger = Tagger.untrained(len(KINDS))
        if any(stratum >= 0 for stratum in strata):
            tagger.train(cls._batches(list(strata.values()), batch_size), steps)
        return cls(tagger)

    @staticmethod
    def _batches(strata: list[list[_Snippet]], size: int) -> Iterator[tuple]:
        rng = random.Random(0)
        while True:
            snippets = (rng.choice(rng.choice(strata)) for _ in range(size))
            yield to_batch(
                [_make_training_example(snippet, rng) for snippet in snippets],
                _SNIPPET_CHARS,
            )

    def _find(self, texts: list[str]) -> Iterator[tuple[list[Span], list[Span]]]:
        for text, tagger_spans in zip(
            texts, self.tagger.find_spans(texts, map(_anchors, texts))
        ):
            regex_spans = pattern_spans(text)
            regex_mask = bytearray(len(text) if tagger_spans else 0)
            for start, end, _ in regex_spans if tagger_spans else ():
                regex_mask[start:end] = b"\1" * (end - start)
            extra_spans = (
                _validate_span(text, span)
                for span in tagger_spans
                if not any(regex_mask[span[0] : span[1]])
            )
            yield regex_spans, _sort_spans([*regex_spans, *filter(None, extra_spans)])

    def find(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``pattern_spans`` and ``spans`` with code point offsets, sorted by start, then kind.

        ``spans`` holds the regex spans plus any tagger spans that do not overlap them and are
        valid for their kind. Rows are processed independently, including duplicates, and null text
        is treated as empty.
        """

        def find_in_batch(texts: pa.Array) -> list[list]:
            return [
                list(map(_label_spans, column))
                for column in zip(*self._find(texts.to_pylist()))
            ]

        schema = f"pattern_spans {SPANS}, spans {SPANS}"
        return with_arrow_columns(
            docs, sanitize_text(text), schema, find_in_batch, only=_ANY_ANCHOR
        )

    def redact(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace each detected span with a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans are merged and use the first span's placeholder. Texts with no spans
        (including nulls) and all other columns are left unchanged.
        """

        def redact_batch(texts: pa.Array) -> list[list[str | None]]:
            originals = texts.to_pylist()
            detections = zip(originals, self._find(originals))
            return [
                [
                    _redact(original, spans) if spans else None
                    for original, (_, spans) in detections
                ]
            ]

        redacted_col = temp_column_name()
        redacted_docs = with_arrow_columns(
            docs,
            sanitize_text(text),
            f"{redacted_col} string",
            redact_batch,
            only=_ANY_ANCHOR,
        )
        return redacted_docs.withColumn(text, F.coalesce(redacted_col, text)).drop(
            redacted_col
        )
