"""Test plain PII against reference regexes, and obfuscated PII on fixed cases. All identifiers are synthetic."""

import re
import time

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm.disguises import PREFILTER_PATTERN, deobfuscate
from patronage.llm.pii import find_pii, find_pii_spans, redact_pii
from tests.llm.corpus import documents, add_conflicting_columns

OBFUSCATED_PII = [
    ("email", "ann [at] example [dot] com"),
    ("email", "ann(AT)mail.example(.)org"),
    ("email", "ann dot lee at example dot co dot uk"),
    ("email", "ann.55 at mail4.example.com"),
    ("email", "ann.lee at example.com"),
    ("email", "ann @ example.com"),
    ("email", "ann@example.соm"),
    ("phone", "+49 30 5550 12 three four"),
    ("email", "ann_at_example_dot_com"),
    ("email", "ana arroba ejemplo punto es"),
    ("email", "ann&#64;example.com"),
    ("email", "аnn＠exаmple．cоm"),
    ("email", "an​n@exam­ple.com"),
    ("email", "oﬃce@example.com"),
    ("ip", "192[.]0[.]2[.]17"),
    ("email", "ann @ example . com"),
    ("ip", "one nine two dot zero dot two dot one-seven"),
    ("ip", "192 . 0 . 2 . 17"),
    ("ip", "192 dot 0 dot 2 dot seven"),
    ("ip", "１９２。０。２。１７"),
    ("card", "four one one one 1111 1111 one one one ONE"),
    ("card", "4111–1111 1111‑١١١١"),
    ("phone", "plus four nine three zero five five five zero one two three"),
    ("phone", "+vier neun drei null fünf fünf fünf null eins zwei"),
]
TEXTS_WITHOUT_PII = [
    "Look at example.com for one or two ideas.",
    "We met at noon. The dot on the map",
    "dos " * 17,
    "Version 1.2.3 at 10 point 5",
    "Привет, мир",
    "4111 1111 1111 1112",
    "256.1.1.1",
    "room 12 at night. Then",
    "we met at noon . then we left",
    "one, two, three, four, five, six, seven, eight, nine",
]


def is_luhn_valid(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(number[::-1])
        )
        % 10
        == 0
    )


def find_pii_spans_with_regex(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *"a@.-+ (é0",
    "a@b",
    "b.c",
    "1.",
    "255",
    "256",
    "0000",
    "4111 1111",
    "+49",
    "1.2.3.4",
    " at ",
    " dot ",
    "[at]",
    " one",
    " two",
    "ﬃ",
    "​",
    "４",
    " plus",
    "(dot)",
    " punkt de",
    "(at)",
    "_dot_",
]


@settings(max_examples=3000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
def test_plain_spans_match_reference_regexes(text):
    spans = find_pii_spans(text)
    assert [
        span[:3] for span in spans if not span.disguised
    ] == find_pii_spans_with_regex(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert (
        not spans
        or pc.match_substring_regex(pa.scalar(text), PREFILTER_PATTERN).as_py()
    )


def test_obfuscated_spans_use_source_offsets(spark):
    rows = [
        (doc_id, f"😀 ﬁrst​ two: {text}, then")
        for doc_id, (_, text) in enumerate(OBFUSCATED_PII)
    ]
    for row in find_pii(documents(spark, rows)).collect():
        assert [
            (s.kind, row.text[s.start : s.end]) for s in row.pii if s.disguised
        ] == [OBFUSCATED_PII[row.doc_id]]


def test_detects_obfuscated_pii_without_other_prefilter_matches(spark):
    # The extra cases are synthetic and use plain ASCII with no digits.
    cases = [
        ("email", "ann at example[.]com"),
        ("email", "ann at example(.)org"),
        ("email", "ann AT example { . } org"),
        ("email", "ana arroba ejemplo<.>es"),
        ("email", "ann at example&period;com"),
        ("email", "ann&commat;example&period;com"),
        ("email", "ann at example . com"),
        ("email", "ann[.]lee at example.com"),
        ("email", "ann.one two at example.com"),
        ("ip", "one&period;two&period;three&period;four"),
        *OBFUSCATED_PII,
    ]
    df = documents(
        spark,
        [(doc_id, f"See: {text}, then") for doc_id, (_, text) in enumerate(cases)],
    )
    actual = [
        [(s.kind, row.text[s.start : s.end]) for s in row.pii if s.disguised]
        for row in find_pii(df).collect()
    ]
    assert actual == [[case] for case in cases]
    assert [row.text for row in redact_pii(df).collect()] == [
        f"See: [{kind.upper()}], then" for kind, _ in cases
    ]


@pytest.mark.parametrize("text", TEXTS_WITHOUT_PII)
def test_no_false_positives_in_clean_text(text):
    assert find_pii_spans(text) == []


def test_complete_phone_number_excludes_adjacent_number_word():
    assert find_pii_spans("+1 (017) 555-0100. One more") == [("phone", 0, 17, False)]


def test_deobfuscation_preserves_source_offsets():
    deobfuscated = deobfuscate("ﬃ​ seven [dot] x")
    assert deobfuscated.text == "ffi 7.x"
    assert [deobfuscated.source_span(i, i + 1) for i in (0, 2, 3, 4, 5, 6)] == [
        (0, 1),
        (0, 1),
        (2, 3),
        (3, 8),
        (8, 15),
        (15, 16),
    ]


@pytest.mark.parametrize(
    "unit", ["a", "1", "a@", "1.", "+1 ", " at a", " ", "one ", "a."]
)
def test_long_adversarial_input_runs_in_linear_time(unit):
    start_time = time.process_time()
    find_pii_spans(unit * 100_000 + "@")
    assert time.process_time() - start_time < 5


def test_redacts_pii_and_handles_edge_case_rows(spark):
    expected = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        "é ann [at] example [dot] com, +1 (017) 555-0100.": "é [EMAIL], [PHONE].",
        "+1 (017) 555-0100 4111111111111111 5555555555554444 192.0.2.1": "[PHONE] [CARD] [CARD] [IP]",
        "ann@192.0.2.1": "[EMAIL]",
        "x " * 700_000 + "ann@example.com": "x " * 700_000 + "[EMAIL]",
    }
    df = add_conflicting_columns(
        documents(spark, [(None, text) for text in expected] * 2), "pii"
    )
    redacted_df = redact_pii(df)
    assert redacted_df.columns == df.columns
    assert [row.text for row in redacted_df.collect()] == [*expected.values()] * 2
    assert not any(row.pii for row in find_pii(redacted_df).collect())
    assert find_pii(documents(spark, [])).collect() == []
