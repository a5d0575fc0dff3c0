"""Test PII detection against simple reference regexes. All PII in these tests is synthetic."""

import hashlib
import random
import re

import pytest

from gablemark.llm import queries
from gablemark.llm.pii import PiiSettings, detect_pii
from tests.helpers import index_by_key, physical_plan, records
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, of_texts, stored_rows

CARD_NUMBER = "4111 1111 1111 1111"

MASKING_CASES = {
    "😀 to ann@mail.example, é 10.0.0.255.": "😀 to <EMAIL>, é <IP>.",
    f"{CARD_NUMBER} or 4111 1111 1111 1112": "<CARD> or 4111 1111 1111 1112",
    "1.2.3.256 and 99999999999.1.1.1": "1.2.3.256 and 99999999999.1.1.1",
    "call +1 (555) 555-0100 now": "call <PHONE> now",
    "GB82 WEST 1234 5698 7654 32 AND DE89370400440532013000": "<IBAN> AND <IBAN>",
    "BE68 5390 0754 7034 THEN": "<IBAN> THEN",
    "DE89370400440532013001": "DE89370400440532013001",
    "身份证11010519491231002X。": "身份证<RESIDENT_ID>。",
    "11010519491231003X": "11010519491231003X",
    "SSN: 123-45-6789": "SSN: <SSN>",
    "part 123-45-6789": "part 123-45-6789",
    "SSN: 666-45-6789": "SSN: 666-45-6789",
    "Téléphone (555) 555-0100": "Téléphone <LOCAL_PHONE>",
    "hotel 555-555-0100": "hotel 555-555-0100",
    "call about order 555-555-0100": "call about order 555-555-0100",
    "from 2001:db8::8a2e:7334 at 12:30:45": "from <IPV6> at 12:30:45",
    "root@10.0.0.1﻿a@b.example": "<EMAIL>﻿<EMAIL>",
}


def is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(re.sub("[ -]", "", match))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= sum(map(str.isdigit, match)) <= 15,
    ),
}


def reference_pii_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def run_pii_detection(spark, texts: list[str], **options) -> list[dict]:
    rows_by_id = index_by_key(
        detect_pii(of_texts(spark, texts), PiiSettings(**options)), "doc_id"
    )
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


def test_detected_spans_match_reference_regexes(spark):
    fragments = [
        *"a_@..--+  (07é😀\n",
        "a@b.c",
        "1.2.3.4",
        "0255",
        "256",
        "+1 555",
        "555-0100",
        CARD_NUMBER,
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(3000)]
    for text, row in zip(texts, run_pii_detection(spark, texts), strict=True):
        spans = [(span["kind"], span["start"], span["end"]) for span in row["spans"]]
        assert [
            span for span in spans if span[0] in REFERENCE_PII_RULES
        ] == reference_pii_spans(text)


def test_masking_depends_on_checksums_and_context(spark):
    assert [
        row["masked"] for row in run_pii_detection(spark, list(MASKING_CASES))
    ] == list(MASKING_CASES.values())


def test_context_adjusts_score_but_high_confidence_types_bypass_min_score(spark):
    texts = [
        f"Visa {CARD_NUMBER}",
        CARD_NUMBER,
        f"{CARD_NUMBER} (order)",
        f"visa {'.' * 50} {CARD_NUMBER}",
        f"card 12: {CARD_NUMBER}",
    ]
    scores = [
        row["spans"][0]["score"]
        for row in run_pii_detection(spark, texts, min_score=0.9)
    ]
    assert scores == pytest.approx([1.0, 0.7, 0.4, 0.7, 1.0])


def test_handles_pathological_inputs_and_many_spans(spark):
    pathological_texts = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1-" * 200_000,
        "+1" + " " * 300_000,
    ]
    *pathological_rows, long_domain_row, many_spans_row = run_pii_detection(
        spark, [*pathological_texts, "a@" + "b." * 200_000, "é a@b.c " * 30_000]
    )
    assert [row["masked"] for row in pathological_rows] == pathological_texts
    assert (long_domain_row["masked"], many_spans_row["masked"]) == (
        "<EMAIL>.",
        "é <EMAIL> " * 30_000,
    )


def test_handles_edge_case_documents(spark):
    actual = records(detect_pii(documents(spark, EDGE_CASE_DOCUMENTS)))
    assert [row["spans"] for row in actual] == [[]] * len(EDGE_CASE_DOCUMENTS)
    texts = {row["doc_id"]: row["text"] for row in EDGE_CASE_DOCUMENTS}
    assert {row["doc_id"]: row["masked"] for row in actual} == texts
    assert detect_pii(documents(spark, [])).isEmpty()


def test_pii_query_on_sample_data(spark, sample_dir):
    report_df = queries.personal_data_report(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(report_df))
    rows_by_id = index_by_key(report_df, "doc_id")
    for doc in stored_rows(sample_dir, "documents"):
        spans, row = reference_pii_spans(doc["text"]), rows_by_id.pop(doc["doc_id"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row["spans"] == serialized_spans
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == serialized_spans.count(f"{kind}:")
            for kind in REFERENCE_PII_RULES
        )
    assert not rows_by_id
