"""Tests for secret detection and redaction. All credentials are fake and grant no access."""

import hashlib
import random
import re
from collections import Counter

from repotally.llm import queries
from repotally.llm.secrets import find_secrets, redact_secrets
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    make_edge_case_rows,
    uses_python_worker,
    read_sample_rows,
)

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_HEX_SECRET = "0123456789abcdef" * 2
FAKE_RANDOM_SECRET = "madeUp0/madeUp1+madeUp2madeUp3"

ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
BASE_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]+)", 24),
)


def expected_base_spans(text, group=1):
    spans = [
        (kind, *match.span(group))
        for kind, pattern, min_length in BASE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_base_spans_match_reference_on_random_text_and_edge_cases(spark):
    rng = random.Random(6)
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n\n",
        "abc",
        "AKIA",
    ]
    fragments += [
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:-1],
        FAKE_HEX_SECRET[:23],
        FAKE_HEX_SECRET[:24],
        "secret=",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=25))) for n in range(400)]
    rows += [
        (400, f"😀 {FAKE_HEX_SECRET} " * 5000),
        (400, FAKE_HEX_SECRET),
        (None, FAKE_HEX_SECRET),
        (None, FAKE_HEX_SECRET),
        *make_edge_case_rows(),
    ]
    base_kinds = [kind for kind, _, _ in BASE_RULES]
    actual = Counter(
        (
            row.doc_id,
            tuple(tuple(span) for span in row.spans if span.kind in base_kinds),
        )
        for row in find_secrets(make_documents_df(spark, rows)).collect()
    )
    assert actual == Counter(
        (doc_id, expected_base_spans(text)) for doc_id, text in rows
    )


def test_low_confidence_matches_require_nearby_supporting_match(spark):
    cases = {
        "user: ann": [],
        "pwd=x1!y": [],
        f"{FAKE_RANDOM_SECRET} is at https://db.example": [],
        "user: ann, host: db.example": [],
        "user: ann\npwd=x1!y": [("account", "ann"), ("passphrase", "x1!y")],
        "user: ann\n \npwd=x1!y": [],
        "user: ann\n[second]\npwd=x1!y": [],
        f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_RANDOM_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("random", FAKE_RANDOM_SECRET),
        ],
        f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_RANDOM_SECRET}": [
            ("access", FAKE_ACCESS_KEY)
        ],
        "😀 host=db:5432 token=abcdef": [("endpoint", "db:5432"), ("assign", "abcdef")],
        "sql://ann:x1!y@db.example/a": [
            ("account", "ann"),
            ("passphrase", "x1!y"),
            ("endpoint", "db.example"),
        ],
    }
    texts = list(cases)
    actual = {
        texts[doc_id]: [(kind, texts[doc_id][start:end]) for kind, start, end in spans]
        for doc_id, spans in find_secrets(
            make_documents_df(spark, list(enumerate(texts)))
        ).collect()
    }
    assert actual == cases


def test_redaction_masks_each_span_once_and_preserves_other_text(spark):
    cases = {
        f'😀 token = "{FAKE_HEX_SECRET}"﻿ é': '😀 token = "#"﻿ é',
        f"{FAKE_ACCESS_KEY}{FAKE_HEX_SECRET}": "#",
        f"{FAKE_HEX_SECRET}﻿ and {FAKE_ACCESS_KEY}": "#﻿ and #",
        f"secret=X{FAKE_HEX_SECRET}X{FAKE_HEX_SECRET}X!": "secret=#!",
    }
    docs = make_documents_df(spark, [*enumerate(cases), *make_edge_case_rows()])
    expected = make_documents_df(
        spark, [*enumerate(cases.values()), *make_edge_case_rows()]
    )
    assert collect_multiset(redact_secrets(docs, "#")) == collect_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents_df(spark, [])).isEmpty()


def test_query_includes_key_name_in_assignment_spans(spark, tmp_path):
    cases = [
        (f'😀 token = "{FAKE_HEX_SECRET}"', (1, 0, 1), "assign:2:43,hex:11:43", ""),
        (f"my_API_KEY':{FAKE_ACCESS_KEY}", (1, 1, 0), "assign:3:32,access:12:32", ""),
        ("secret=abcde secret=abcdef", (1, 0, 0), "assign:13:26", ""),
        ("token=abcdef host=db", (1, 0, 0), "assign:0:12", ",endpoint:18:20"),
        (None, (0, 0, 0), "", ""),
    ]
    docs = make_documents_df(spark, [(n, case[0]) for n, case in enumerate(cases)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_multiset(queries.secret_scan(spark, str(tmp_path))) == Counter(
        (
            n,
            *counts,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            base_spans + extra_spans,
        )
        for n, (_, counts, base_spans, extra_spans) in enumerate(cases)
    )


def test_query_matches_reference_on_sample(spark, sample_dir):
    expected = Counter()
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        spans = expected_base_spans(text, group=0)
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind, _, _ in BASE_RULES]
        expected[
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ] += 1
    result = queries.secret_scan(spark, sample_dir)
    assert collect_multiset(result) == expected
    assert not uses_python_worker(result)
