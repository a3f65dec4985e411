# All addresses and numbers in this file are synthetic test data.

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import personal_data
from millrace.llm.frames import iter_slices
from millrace.llm.personal_data import SPANS, PersonalDataDetector, pattern_spans
from millrace.llm.tagger import (
    Tagger,
    viterbi_decode,
    crf_loss,
    viterbi_decode_chunked,
    to_batch,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, rows

CARD_NUMBER = "4111111111111111"


def is_luhn_valid(digits):
    values = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


def find_pii_brute_force(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    validators = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": lambda m: True,
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)": lambda m: max(map(int, m.split(".")))
        <= 255,
        r"[0-9]([\x20-]?[0-9])+": lambda m: 12 <= len(extract_digits(m)) <= 19
        and is_luhn_valid(extract_digits(m)),
        r"\+[0-9][\x20().0-9-]+[0-9]": lambda m: 9 <= len(extract_digits(m)) <= 15,
    }
    matches = [
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(validators.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(start, end, kind) for start, kind, end in sorted(matches)]


def test_pattern_spans_match_brute_force():
    rng = random.Random(0)
    fragments = [
        *"01259..  -+(@a_é٣",
        "255.",
        "256",
        "0007.",
        "a@b.c",
        "+41 79 555",
        CARD_NUMBER,
        "1.2.3.4",
    ]
    for _ in range(5000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert pattern_spans(text) == find_pii_brute_force(text), text


def test_pattern_matching_takes_linear_time_on_repeated_characters():
    assert (
        pattern_spans("a" * 10**6 + "@ " + "7" * 10**6 + ".1.1.1 " + "7" * 10**6) == []
    )


def test_crf_matches_exhaustive_path_enumeration():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(5, 3, 1))
    transitions = rng.normal(size=(3, 3))
    paths = np.array(list(itertools.product(range(3), repeat=5)))
    scores = emissions[np.arange(5), paths, 0].sum(1) + transitions[
        paths[:, :-1], paths[:, 1:]
    ].sum(1)
    assert (
        viterbi_decode(emissions, transitions)[:, 0] == paths[scores.argmax()]
    ).all()
    loss, _, _ = crf_loss(emissions, transitions, paths[77][:, None])
    assert loss == pytest.approx(np.log(np.exp(scores).sum()) - scores[77])


def test_chunked_viterbi_matches_full_sequence_decoding():
    rng = np.random.default_rng(0)
    transitions = 2 * rng.normal(size=(3, 3))
    outside_emissions = np.array([[0, -np.inf, -np.inf]])
    segments = [list(rng.normal(size=(num_chunks, 4, 3))) for num_chunks in (1, 500, 2)]
    for segment, tags in zip(
        segments, viterbi_decode_chunked(segments, transitions), strict=True
    ):
        full_emissions = np.concatenate(
            [outside_emissions, *segment, outside_emissions]
        )[:, :, None]
        assert (tags == viterbi_decode(full_emissions, transitions)[1:-1, 0]).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = [
        rng.normal(size=w.shape) / 2 for w in Tagger.untrained(2, hidden=3).weights
    ]
    batch = to_batch([("ab 12é", [(3, 5, 1)]), ("x@y", [(0, 3, 0)])], 7)
    _, gradients = Tagger(*weights).gradients(*batch)
    for i, gradient in enumerate(gradients):
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            Tagger(*weights[:i], weights[i] + delta, *weights[i + 1 :]).gradients(
                *batch
            )[0]
            for delta in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


@pytest.fixture(scope="module")
def finder(spark):
    rng = random.Random(0)

    def generate_digits(length):
        return "".join(rng.choices("0123456789", k=length))

    def generate_pii_values():
        yield f"{generate_text(rng, 2).replace(' ', '.')}@{generate_text(rng, 1)}.example.org"
        yield ".".join(str(rng.randrange(256)) for _ in range(4))
        yield next(
            card
            for _ in itertools.count()
            if is_luhn_valid(card := generate_digits(16))
        )
        yield f"+1 ({generate_digits(3)}) 555-{generate_digits(4)}"

    texts = [
        f"{generate_text(rng, 30)} {v} {generate_text(rng, 30)}"
        for _ in range(80)
        for v in generate_pii_values()
    ]
    return PersonalDataDetector.fit(documents(spark, texts))


def test_redacts_alternative_pii_formats_and_preserves_non_pii_numbers(spark, finder):
    cases = {
        "komi [at] rasu [dot] org": "[EMAIL]",
        "tako(at)example.org": "[EMAIL]",
        "192[.]0[.]2[.]17": "[IP]",
        "(202) 555-0143": "[PHONE]",
        "202-555-0143": "[PHONE]",
        "4111.1111.1111.1111": "[CARD]",
        f"a@example.org, {CARD_NUMBER}": "[EMAIL], [CARD]",
        "+1 192.0.2.177": "[PHONE]",
    }
    cases |= {
        text: text
        for text in ("2024-10-27", "$1,299.00", "4111111111111112", "1.2.3.999")
    }
    docs = documents(spark, [f"tako mira {text} sune lopi" for text in cases])
    redacted = [text for _, text in rows(finder.redact(docs))]
    assert redacted == [f"tako mira {text} sune lopi" for text in cases.values()]


def test_spans_are_not_split_at_window_boundaries(finder):
    filler = generate_text(random.Random(1), 400)
    phone = "(202) 555-0143"
    offsets = [*range(340, 430), 1500]
    actual = finder.tagger.find_spans(
        [f"{filler[-offset + 1 :]} {phone} {filler}" for offset in offsets]
    )
    assert actual == [[(offset, offset + len(phone), 3)] for offset in offsets]


def test_patterns_search_only_around_at_signs_and_long_numbers():
    filler = generate_text(random.Random(5), 2000)
    # The email and IP addresses are synthetic.
    text = f"{filler} komi@rasu.org {filler} in 1984, {filler} 10.0.0.1, {filler}"
    candidates = {text[start:end] for start, end, _ in personal_data._candidates(text)}
    assert candidates == {"komi@rasu.org", "10.0.0.1, "}


def test_candidate_search_matches_full_text_scan(monkeypatch):
    rng = random.Random(6)
    # Synthetic values, concatenated without separators to produce adjacent and overlapping matches.
    fragments = [
        "a@b.c",
        "1.2.3.4",
        "+1 (202) 555-0143",
        CARD_NUMBER,
        "256",
        *"@. -+()_17a\n😀",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    actual = list(map(pattern_spans, texts))
    assert {kind for spans in actual for *_, kind in spans} == {0, 1, 2, 3}
    monkeypatch.setattr(
        personal_data,
        "_candidates",
        lambda text: [(0, len(text), kind) for kind in range(4)],
    )
    assert actual == list(map(pattern_spans, texts))


@pytest.fixture
def scored(monkeypatch):
    """Record the number of windows in each batch scored by a tagger in this process."""
    batch_sizes = []
    original_emissions = Tagger.emissions

    def emissions_spy(tagger, symbols):
        batch_sizes.append(symbols.shape[1])
        return original_emissions(tagger, symbols)

    monkeypatch.setattr(Tagger, "emissions", emissions_spy)
    return batch_sizes


def test_scores_only_windows_around_pii_candidates(finder, scored):
    filler = generate_text(random.Random(3), 5000)
    phone = "(202) 555-0143"
    actual = list(finder._find([filler, "", f"{filler} {phone} {filler}"]))
    assert [spans for _, spans in actual] == [
        [],
        [],
        [(len(filler) + 1, len(filler) + 15, 3)],
    ]
    assert sum(scored) <= 8


def test_anchored_detection_matches_tagging_every_window(finder, monkeypatch):
    rng = random.Random(4)
    at_signs = "@", " @ ", " [at] ", "(at)", "[at)", "(at]", " AT "
    fragments = [
        f"komi{sign}rasu{dot}org"
        for sign in at_signs
        for dot in (".", " [dot] ", " DOT ")
    ]
    fragments += [
        "1[.]2[.]3[.]4",
        "202-555-0143",
        "4111.1111.1111.1111",
        f"a.{CARD_NUMBER}.b",
        "7",
        "😀\n",
    ]
    fragments += ["ta.ko" * 200, "12 " * 300]
    texts = [
        " ".join(
            f"{fragment} {generate_text(rng, rng.randrange(200))}"
            for fragment in sample
        ).strip()
        for sample in (rng.choices(fragments, k=rng.randrange(5)) for _ in range(400))
    ]
    actual = list(finder._find(texts))
    assert {
        kind
        for regex_spans, spans in actual
        for *_, kind in set(spans) - set(regex_spans)
    } == {0, 1, 2, 3}
    monkeypatch.setattr(personal_data, "_anchors", lambda text: range(len(text)))
    assert actual == list(finder._find(texts))


def test_long_span_expands_from_one_anchor_in_few_passes(scored):
    tagger, text = Tagger.untrained(1), "a" * 100_000
    tagger.tag_bias[2] = 10
    assert tagger.find_spans([text, text], [[70_000], []]) == [[(0, len(text), 0)], []]
    assert len(scored) <= 10


def test_only_texts_with_anchors_count_toward_slice_size():
    # Synthetic test data.
    at_signs = "@", "[at]", "[at)", "(at)", "(at]", " AT "
    anchored = [
        *(f"komi{sign}rasu.org" for sign in at_signs),
        "1.2.3.4",
        "1\n2 😀 3\0 and 4",
    ]
    unanchored = ["", "1.2.3", "at home (always) " * 100_000]
    assert all(list(personal_data._anchors(text)) for text in anchored)
    [text_slice] = iter_slices(
        pa.array([*unanchored, *anchored] * 3), only=personal_data._ANY_ANCHOR
    )
    assert text_slice.to_pylist() == ["", "", "", *anchored] * 3
    long_texts = pa.array([f"{unanchored[-1]}@"] * 3)
    assert [
        len(text_slice)
        for text_slice in iter_slices(long_texts, only=personal_data._ANY_ANCHOR)
    ] == [1, 1, 1]


def test_redaction_handles_null_empty_and_duplicate_rows(spark, finder):
    # A synthetic phone number that only the tagger detects.
    phone_text = "tako (202) 555-0143"
    assert not pattern_spans(phone_text)
    records = [(1, None), (2, ""), (3, phone_text), (3, phone_text), (None, phone_text)]
    redacted_df = finder.redact(create_df(spark, "doc_id bigint, text string", records))
    assert rows(redacted_df) == [
        (None, "tako [PHONE]"),
        *records[:2],
        *[(3, "tako [PHONE]")] * 2,
    ]


def test_edge_case_texts_are_unchanged_and_offsets_count_code_points(spark, finder):
    long_text = "😀 " + generate_text(random.Random(2), 60_000)
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, f"{long_text} (202) 555-0143"]), "spans"
    )
    *edge_case_rows, (_, spans) = rows(finder.find(docs), "doc_id", "spans")
    assert not any(spans for _, spans in edge_case_rows)
    assert spans == [
        {"kind": "phone", "start": len(long_text) + 1, "end": len(long_text) + 15}
    ]
    assert rows(finder.redact(docs), "doc_id", "text") == [
        *enumerate([*EDGE_CASE_TEXTS, f"{long_text} [PHONE]"])
    ]


@pytest.mark.parametrize(
    "spans", [[], [None, [None], [("name", 0, 1), ("ip", 2, 99), ("ip", None, 1)]]]
)
def test_pattern_redaction_works_without_valid_labels(spark, spans):
    labelled_df = create_df(
        spark,
        f"text string, spans {SPANS}",
        [("abc", row_spans) for row_spans in spans],
    )
    redacted_df = PersonalDataDetector.fit(labelled_df, "spans").redact(
        documents(spark, [f"pay {CARD_NUMBER}"])
    )
    assert rows(redacted_df) == [(0, "pay [CARD]")]
