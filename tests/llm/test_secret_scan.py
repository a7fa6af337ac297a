"""All credentials in these tests are fake and grant no access."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from string import ascii_letters, digits

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, collect_rows
from yearbook.llm import queries
from yearbook.llm.secret_scan import find_common_identifiers, find_secrets

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_texts(spark, texts: list[str], **options) -> list[list[tuple[str, str]]]:
    result = dict(
        collect_rows(
            find_secrets(create_documents_df(spark, list(enumerate(texts))), **options)
        )
    )
    return [
        [(span["kind"], text[span["start"] : span["end"]]) for span in result[doc_id]]
        for doc_id, text in enumerate(texts)
    ]


def generate_fake_keys(*lengths: int) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(ascii_letters + digits, k=length)) for length in lengths
    ]


def novel_findings(tokens: list[str]) -> list[tuple[str, str]]:
    return [("novel", token) for token in tokens]


def test_patterns_enforce_minimum_lengths(spark):
    access_key = "AKIA" + "TEST" * 4
    digest = "0a" * 12
    texts = [
        f"😀 Token = '{digest}' and {access_key}",
        f"{access_key[:-1]} {digest[:-1]} passwd: short ſecret=abcdef",
        'token=token = abcdefg {"API_KEY":"abcdef"}',
    ]
    assert scan_texts(spark, texts) == [
        [("assign", digest), ("hex", digest), ("access", access_key)],
        [],
        [("assign", "abcdef")],
    ]


def test_flags_random_strings_only_in_sensitive_context(spark):
    rng = random.Random(0)
    alphabets = [
        ascii_letters + digits,
        ascii_letters + digits + "+/",
        ascii_letters[26:] + digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in (20, 32, 64)
    ]
    texts = [
        f"{generate_text(seed, 300 * (seed % 2))}\nAuthorization: Bearer {key}\ncopy: {key}"
        for seed, key in enumerate(keys)
    ]
    assert scan_texts(spark, texts) == [[("novel", key)] for key in keys]
    assert not any(scan_texts(spark, [f"the key\nimage id {key}" for key in keys]))


def test_sensitive_context_covers_entire_line(spark):
    keys = generate_fake_keys(*[40] * 30)
    texts = [
        "keys " + ", ".join(keys),
        "the password " + "and so on " * 500 + " or ".join(keys),
        " ".join(keys) + " # old credentials",
    ]
    assert scan_texts(spark, texts) == [novel_findings(keys)] * len(texts)


def test_detects_every_jwt_segment(spark):
    # The claims and signature are fake test data.
    claims = (
        b'{"alg":"HS256","typ":"JWT"}',
        b'{"sub":"4711","name":"Nobody","iat":1700000000}',
    )
    segments = [
        base64.urlsafe_b64encode(segment).decode().rstrip("=") for segment in claims
    ]
    segments += generate_fake_keys(43)
    texts = [
        f"Authorization: Bearer{separator}{'.'.join(segments)}"
        for separator in (" ", "\n")
    ]
    assert scan_texts(spark, texts) == [novel_findings(segments)] * len(texts)


def test_detects_every_line_of_pem_body(spark):
    # The key blocks are fake: random characters in PEM format.
    *body, non_secret = generate_fake_keys(*[64] * 25, 12, 40)
    header = "-----BEGIN RSA PRIVATE KEY-----"
    footer = "-----END RSA PRIVATE KEY-----"
    texts = [
        "\n".join([header, *body, footer, f"image id {non_secret}"]),
        "\r\n".join(
            [header, "Proc-Type: 4,ENCRYPTED", "Comment: made up", "", *body, footer]
        ),
        "\n".join(f"log line: {line}" for line in [header, *body, footer]),
        "\n".join([header, *body[:-1]]),
    ]
    assert scan_texts(spark, texts, identifiers=[]) == [novel_findings(body)] * 3 + [
        novel_findings(body[:-1])
    ]


def test_sensitive_context_extends_to_values_on_following_lines(spark):
    *keys, non_secret = generate_fake_keys(40, 40, 40, 40)
    templates = [
        "my passwords\n\n{}\n{}\n{}",
        "keys:\n- {}\n- none\n# no longer used\n- {}\n- {}",
        "keys:\nfirst one {}\nsecond one {}\nthird one {}",
        'keys = [\n  "{}",\n  # no longer used\n  b"{}",\n  "{}",\n]',
        "credentials:\n  live:\n    user: me\n    value: {}\n  test: {}\n  old: {}\nname: shop",
        "cookie {}\r\n{}\r\n{}",
        'name = "API_KEY"\nvalue = "{}"\nold = "{}"\nolder = "{}"',
    ]
    texts = [
        f"{template.format(*keys)}\nsee the picture\n{non_secret}"
        for template in templates
    ]
    loop_snippet = f"for key in table:\n    count += 1\n    show('{non_secret}')"
    assert scan_texts(spark, [*texts, loop_snippet]) == [novel_findings(keys)] * len(
        texts
    ) + [[]]


def test_sensitive_keywords_inside_long_tokens(spark):
    key, *chunks = generate_fake_keys(32, 38, 35, 76, 76)
    accidental_match = f"{chunks[0]}key{chunks[1]}"
    texts = [
        f"send secret_{key}",
        f"jukeboxWaltzNymphKey = '{key}'",
        f"<img src='data:image/png;base64,{accidental_match}'>",
        "\n".join([accidental_match, *chunks[2:]]),
    ]
    assert scan_texts(spark, texts) == [
        novel_findings([f"secret_{key}"]),
        novel_findings([key]),
        [],
        [],
    ]


def test_ignores_identifiers_and_placeholders(spark):
    texts = [
        "Authorization: Bearer YOUR_API_KEY_HERE",
        "credential " + "x" * 40,
        "def fetch_quixotic(): return zymurgy_backlog\nauth = fetch_quixotic_zymurgy_backlog",
        f"{generate_text(1, 200)}\nkey = load(DATABASE_PASSWORD_environment_variable)",
    ]
    assert scan_texts(spark, texts, identifiers=[]) == [[]] * len(texts)


def test_ignores_identifiers_common_across_documents(spark):
    name = "JukeboxWaltzNymphQuartzVex"
    texts = [f"session = {name}()", f"class {name}: pass", f"import {name}, uncommonly"]
    assert find_common_identifiers(
        create_documents_df(spark, list(enumerate(texts)))
    ) == [name]
    assert scan_texts(spark, texts, identifiers=[])[0] == [("novel", name)]
    assert scan_texts(spark, texts)[0] == []


def test_edge_case_rows(spark):
    assert_rows_equal(
        find_secrets(create_edge_case_documents(spark)),
        [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS],
    )
    assert scan_texts(spark, [generate_text(1, 200_000) + " secret=hunter22"]) == [
        [("assign", "hunter22")]
    ]
    assert find_secrets(create_documents_df(spark, [])).isEmpty()


def test_query_starts_assignment_span_at_keyword(spark, tmp_path):
    texts = [f"😀 Token = '{'0a' * 12}'", "my_api_key:abcdef passwd=short", None]
    create_documents_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        ((1, 0, 1), "assign:2:35,hex:11:35"),
        ((1, 0, 0), "assign:3:17"),
        ((0, 0, 0), ""),
    ]
    assert_rows_equal(
        queries.secret_spans(spark, str(tmp_path)),
        [
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
            for doc_id, (counts, serialized_spans) in enumerate(expected)
        ],
    )


def test_query_matches_reference_regexes(spark, larger_data):
    texts = dict(read_sample_rows(larger_data))
    result = collect_rows(queries.secret_spans(spark, larger_data))
    assert len(result) == len(texts) and any(row[1] for row in result)
    for doc_id, *counts, digest, serialized_spans, _ in result:
        spans = pattern_spans(texts[doc_id])
        kinds, expected_spans = [span[0] for span in spans], [
            ":".join(map(str, span)) for span in spans
        ]
        assert counts == [kinds.count(kind) for kind in ("assign", "access", "hex")]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(serialized_spans.split(","))
