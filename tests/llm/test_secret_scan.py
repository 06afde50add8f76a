"""All credentials in this module are dummy test values, mostly built from a few repeated characters."""

import base64
import hashlib
import random
import re
import zlib

import pytest

from faultlake.llm import checksums
from faultlake.llm.secret_scan import SecretScanner, redact_secrets, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    add_conflicting_columns,
)

GENERIC_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def whole_text_search(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in GENERIC_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_prefiltered_scan_matches_full_regex_scan():
    rng, scanner = random.Random(1), SecretScanner()
    fragments = [
        "token",
        "ToKeN=",
        "toKen",
        "passwd: ",
        "api_key",
        "apikey",
        "AKIA",
        "akia",
        "X1" * 3,
        "0a" * 8,
        "f" * 15,
    ]
    texts = [
        "".join(rng.choices([*fragments, *"=:\"' \né😀İ"], k=rng.randrange(25)))
        for _ in range(20_000)
    ]
    actual = [[finding[:3] for finding in scanner.scan(text)] for text in texts]
    assert actual == list(map(whole_text_search, texts))
    assert {span[0] for spans in actual for span in spans} == set(GENERIC_RULES)


def encode_base_n(value, alphabet, length):
    return "".join(
        alphabet[value // len(alphabet) ** exponent % len(alphabet)]
        for exponent in reversed(range(length))
    )


def make_crc_token(prefix):
    return (
        prefix + "Xy" * 15 + encode_base_n(zlib.crc32(b"Xy" * 15), checksums.BASE62, 6)
    )


def make_wallet_key():
    data = bytes.fromhex("0488ade4") + bytes(74)
    checksum = hashlib.sha256(hashlib.sha256(data).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(data + checksum), checksums.BASE58, 111)


@pytest.mark.parametrize(
    "kind, token",
    [
        ("github", make_crc_token("ghp_")),
        ("npm", make_crc_token("npm_")),
        ("wallet", make_wallet_key()),
        ("age", "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"),
    ],
)
def test_token_detection_requires_valid_checksum(kind, token):
    assert SecretScanner().scan(f"é {token}.") == [
        (kind, 2, 2 + len(token), 2, 2 + len(token))
    ]
    assert SecretScanner().scan(f"{token[:20]}K{token[21:]}") == []


def test_jwt_and_pem_detection_requires_valid_structure():
    def make_jwt(header):
        return (
            base64.urlsafe_b64encode(header).decode().rstrip("=") + ".e30." + "x" * 20
        )

    def make_pem_block(body):
        return "-----BEGIN {0}-----\n{1}\n-----END {0}-----".format(
            "RSA PRIVATE KEY", body
        )

    texts = [
        make_jwt(b'{"alg":"none"}'),
        make_jwt(b'{"other":1}'),
        make_pem_block("X" * 64),
        make_pem_block("your key"),
    ]
    assert [
        [finding.kind for finding in SecretScanner().scan(text)] for text in texts
    ] == [["jwt"], [], ["pem"], []]


def test_scans_and_redacts_full_documents(spark):
    secret = f'token = "{"ab" * 20}"'
    long_text = prose(200_000, 1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, secret),
        (50, f"{long_text} {secret}"),
        (50, f"{long_text} {secret}"),
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows), "findings")
    actual = [
        (row.doc_id, [finding.start for finding in row.findings])
        for row in scan_secrets(docs_df).collect()
    ]
    assert len(actual) == len(rows)
    long_doc_findings = (50, [len(long_text) + 1, len(long_text) + 10])
    assert sorted((row for row in actual if row[1]), key=str) == [
        long_doc_findings,
        long_doc_findings,
        (None, [0, 9]),
    ]

    redacted_df = redact_secrets(docs_df)
    expected = [
        (doc_id, text and text.replace("ab" * 20, "[REDACTED]"))
        for doc_id, text in rows
    ]
    assert redacted_df.columns == docs_df.columns
    assert sorted((row[:2] for row in redacted_df.collect()), key=str) == sorted(
        expected, key=str
    )
    assert scan_secrets(redacted_df).filter("size(findings) > 0").count() == 0
    assert scan_secrets(make_documents_df(spark, [])).count() == 0
