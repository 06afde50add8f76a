"""Detect and redact credentials in text, in three stages that progressively narrow the candidates.

An Aho-Corasick automaton finds the keywords of all rules in one pass, regardless of the number of rules. A rule's regex
runs only on keyword hits, anchored at the hit. Matches must then pass the rule's check, such as an embedded checksum.
No shuffle is required.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.llm import checksums
from faultlake.llm.batches import limit_arrow_batch_size, map_texts, ship_library


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. Every match of `pattern` must start with one of the `keywords` (case-insensitive).

    Secrets without a prefix use `alphabet` instead: any `min_length` consecutive characters from it act as the keyword.
    `secret_group` is the capture group of the secret, which needs at least `min_length` characters and must pass
    `check`. Non-ASCII characters are replaced with question marks before matching.
    """

    kind: str
    pattern: str
    keywords: tuple[str, ...] = ()
    alphabet: str = ""
    secret_group: int = 0
    min_length: int = 1
    check: Callable[[str], bool] | None = None


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        secret_group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", ("AKIA",), min_length=16),
    SecretRule("hex", r"[0-9a-f]+", alphabet="0123456789abcdef", min_length=32),
    # Provider-specific rules, based on published credential formats.
    SecretRule(
        "github",
        r"\bgh[pousr]_[A-Za-z0-9]{36}\b",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        check=checksums.has_crc32_suffix,
    ),
    SecretRule(
        "npm", r"\bnpm_[A-Za-z0-9]{36}\b", ("npm_",), check=checksums.has_crc32_suffix
    ),
    SecretRule(
        "age",
        rf"AGE-SECRET-KEY-1[{checksums.BECH32.upper()}]{{58}}\b",
        ("AGE-SECRET-KEY-1",),
        check=checksums.is_bech32,
    ),
    SecretRule(
        "wallet",
        rf"\b[xyz]prv[{checksums.BASE58}]{{107}}\b",
        ("xprv", "yprv", "zprv"),
        check=checksums.is_base58check,
    ),
    SecretRule(
        "jwt",
        r"(?<![\w-])eyJ[\w-]+\.[\w-]+\.[\w-]{16,}",
        ("eyJ",),
        check=checksums.has_jwt_header,
    ),
    SecretRule(
        "slack", r"\bxox[abp]-\d{8,}-[A-Za-z0-9-]{16,}", ("xoxa-", "xoxb-", "xoxp-")
    ),
    SecretRule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{24,}", ("sk_live_", "rk_live_")),
    SecretRule(
        "pem",
        r"-----BEGIN [A-Z ]{0,12}PRIVATE KEY-----(?:(?!-----)[\w\s+/=:,\\-]){40,}-----END [A-Z ]{0,12}PRIVATE KEY-----",
        ("-----BEGIN ",),
    ),
)

PLACEHOLDER = "[REDACTED]"


class Finding(NamedTuple):
    """The spans of a match and its secret group, as end-exclusive code point offsets."""

    kind: str
    start: int
    end: int
    secret_start: int
    secret_end: int


class SecretScanner:
    def __init__(self, rules: tuple[SecretRule, ...] = RULES):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        keywords_by_table: dict[bytes, dict[str, list[int]]] = {}
        for rule_index, rule in enumerate(rules):
            table, keywords = self._view_and_keywords(rule)
            for keyword in keywords:
                keywords_by_table.setdefault(table, {}).setdefault(keyword, []).append(
                    rule_index
                )
        self._automata = {
            table: self._automaton(keywords)
            for table, keywords in keywords_by_table.items()
        }

    @staticmethod
    def _view_and_keywords(rule: SecretRule) -> tuple[bytes, list[str]]:
        """Return the rule's byte translation table and keywords. The table lowercases or flags alphabet membership."""
        if rule.alphabet:
            return bytes(b"01"[chr(byte) in rule.alphabet] for byte in range(256)), [
                "1" * rule.min_length
            ]
        return bytes(range(256)).lower(), [keyword.lower() for keyword in rule.keywords]

    @staticmethod
    def _automaton(keywords: dict[str, list[int]]) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for keyword, rule_indices in keywords.items():
            automaton.add_word(keyword, (len(keyword), rule_indices))
        automaton.make_automaton()
        return automaton

    def _hits(self, ascii_bytes: bytes) -> Iterator[tuple[int, int]]:
        for table, automaton in self._automata.items():
            for last_index, (length, rule_indices) in automaton.iter(
                ascii_bytes.translate(table).decode()
            ):
                for rule_index in rule_indices:
                    yield last_index + 1 - length, rule_index

    def scan(self, text: str) -> list[Finding]:
        """Return findings sorted by start offset, then by rule order.

        Each rule's matches are leftmost and non-overlapping. A match that fails `min_length` or `check` still consumes
        its span.
        """
        ascii_bytes = text.encode("ascii", "replace")
        ascii_text = ascii_bytes.decode()
        match_ends = [0] * len(self._rules)
        findings = []
        for start, rule_index in sorted(self._hits(ascii_bytes)):
            if start >= match_ends[rule_index] and (
                match := self._patterns[rule_index].match(ascii_text, start)
            ):
                rule, match_ends[rule_index] = self._rules[rule_index], match.end()
                secret = match[rule.secret_group]
                if len(secret) >= rule.min_length and (
                    rule.check is None or rule.check(secret)
                ):
                    findings.append(
                        Finding(
                            rule.kind, *match.span(), *match.span(rule.secret_group)
                        )
                    )
        return findings

    def redact(self, text: str, placeholder: str = PLACEHOLDER) -> str:
        """Replace each secret with `placeholder`, merging overlapping spans."""
        parts, cursor = [], 0
        for start, end in sorted(
            (finding.secret_start, finding.secret_end) for finding in self.scan(text)
        ):
            if start >= cursor:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


@lru_cache(maxsize=4)
def _get_scanner(rules: tuple[SecretRule, ...]) -> SecretScanner:
    return SecretScanner(rules)


def scan_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Scan each row's full text and return `doc_id` and `findings`. Findings hold offsets, never secret values.

    Null or empty text has no findings. Duplicate rows are each scanned, ids may be null, and other columns are ignored.
    """

    def scan_batch(texts: pa.Array) -> list:
        return [list(map(_get_scanner(rules).scan, texts.to_pylist()))]

    schema = "findings array<struct<kind: string, start: int, end: int, secret_start: int, secret_end: int>>"
    return map_texts(docs, "text", scan_batch, schema, keep=["doc_id"])


def redact_secrets(
    docs: DataFrame,
    rules: tuple[SecretRule, ...] = RULES,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Redact secrets in `text`, preserving all rows and columns of `docs`. Null text stays null."""
    ship_library(docs.sparkSession.sparkContext)
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        scanner = _get_scanner(rules)
        return pa.array(
            (
                scanner.redact(t.as_py(), placeholder) if t.is_valid else None
                for t in texts
            ),
            pa.string(),
        )

    return docs.withColumn("text", redact_batch("text"))
