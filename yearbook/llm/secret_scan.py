"""Detect credentials using regex patterns and a compression-based entropy estimate.

The patterns cover only a few formats, so any long token is also a candidate if it appears on a line
with a sensitive keyword, on a continuation of that line, or in a PEM key block. Zstandard, with a
dictionary of the corpus's common identifiers, compresses the surrounding code with and without the
candidate. An identifier or placeholder adds few bytes because it matches the dictionary or the
context, whereas a random string adds nearly its full length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.functions.batches import chunked_udf, values
from yearbook.llm import corpus

SECRET_KINDS = ("assign", "access", "hex", "novel")
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f][0-9a-f]{23,}")

_CANDIDATE = re.compile("[A-Za-z0-9+/_-][A-Za-z0-9+/_-]{15,}={0,2}")
_SENSITIVE_KEYWORD = re.compile(
    "auth(?!or)|authori[sz]|bearer|cookie|credential|key|passphrase|passw|private|pwd|secret"
    "|session|signature|token",
    re.ASCII | re.IGNORECASE,
)
_BASE64_RUN = re.compile("[A-Za-z0-9+/]{60,}")
_NATURAL_WORDS = re.compile(r"\b(?:[A-Z]?[a-z]{2,}+[0-9]?|[A-Z]{3,}+)++\b")
_ASSIGNED_NAME = re.compile(r"""[A-Za-z_-]++["']?(?:\s*[:(]|\s+=|=["'\w$])""")
_LABEL = re.compile(r"""\b[^\W\d_]\w*+["']?[\s:=(]""")
_CODE_BLOCK = re.compile(
    r"(?:async|class|def|elif|except|for|function|if|while|with)[ (]"
)
_CONTINUATION_SUFFIXES = tuple(":=([{\\")
_COMMENT_PREFIXES = ("#", "//")
_KEY_BLOCK = re.compile(
    r"-----BEGIN (?=[A-Z0-9 ]*KEY)[A-Z0-9 ]++-----((?s:(?!-----).)*+)-----END"
)
_KEY_FRAGMENT = re.compile(
    _CANDIDATE.pattern
    + r"""|(?<![\w+/])[A-Za-z0-9+/]++={0,2}(?=["']?\x20*[\r\n]|\\[rn])"""
)
_CONTEXT_CHARS = 512
_IDENTIFIER = r"\b[A-Za-z_]{8,40}+\b"

# Corpus-independent placeholders and identifiers that often appear in place of a credential.
_DEFAULT_IDENTIFIERS = """
    abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 01234567890 placeholder example changeme
    your_api_key_here YOUR_API_KEY_HERE your-api-key-here replace_with_your REPLACE_WITH_YOUR
    access_token ACCESS_TOKEN AccessToken refresh_token client_secret CLIENT_SECRET private_key
    secret_access_key SECRET_ACCESS_KEY password PASSWORD authentication authorization credentials
    configuration environment_variable EnvironmentVariable database DATABASE default provider
""".split()


def find_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] | None = None,
    min_bits: float = 4.5,
    whole_assignments: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, ordered by start, then ``SECRET_KINDS``.

    A span covers only the secret, which for an assignment is the value; with ``whole_assignments``
    it starts at the keyword. Offsets are in code points, and ends are exclusive. A candidate is
    reported as ``novel`` if it adds at least ``min_bits`` compressed bits per character and is not
    already covered by pattern matches. The compression dictionary is built from ``identifiers``,
    which defaults to ``find_common_identifiers(docs)``.

    Rows are scanned independently, so duplicate rows and null ids are preserved. Null or empty
    text has no spans.
    """
    vocabulary = find_common_identifiers(docs) if identifiers is None else identifiers
    dict_data = " ".join([*vocabulary, *_DEFAULT_IDENTIFIERS]).encode()
    scan_udf = chunked_udf(
        lambda: _SecretScanner(dict_data, min_bits, whole_assignments).scan,
        SPANS_SCHEMA,
    )
    return docs.select("doc_id", scan_udf(corpus.text()).alias("spans"))


def find_common_identifiers(docs: DataFrame, limit: int = 4000) -> list[str]:
    """Return the top identifiers by document frequency, with the most frequent last.

    Matches at the end of the dictionary are the cheapest to encode. Identifiers with digits are
    excluded so that a widely copied key does not enter the dictionary and escape detection.
    """
    identifiers = F.array_distinct(
        F.regexp_extract_all(corpus.text(), F.lit(_IDENTIFIER), 0)
    )
    counts = docs.select(F.explode(identifiers).alias("name")).groupBy("name").count()
    most_common = (
        counts.filter(F.col("count") > 1).orderBy(F.desc("count"), "name").limit(limit)
    )
    # Aggregate first, since collecting directly would fetch the top rows of every partition.
    sorted_counts = F.sort_array(F.collect_list(F.struct("count", "name")))
    return most_common.agg(sorted_counts["name"]).first()[0]


class _SecretScanner:
    def __init__(
        self, dict_data: bytes, min_bits: float, whole_assignments: bool
    ) -> None:
        dictionary = zstandard.ZstdCompressionDict(
            dict_data, zstandard.DICT_TYPE_RAWCONTENT
        )
        self.compressor = zstandard.ZstdCompressor(
            19, dictionary, write_content_size=False
        )
        self.min_bits = min_bits
        self.whole_assignments = whole_assignments

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        return [self._spans(text) for text in values(texts)]

    def _spans(self, text: str) -> list[tuple[str, int, int]]:
        spans = list(_pattern_spans(text, self.whole_assignments))
        match_mask = bytearray(len(text))
        for _, start, end in spans:
            match_mask[start:end] = b"\1" * (end - start)
        for start, end in _sensitive_tokens(text):
            if (
                0 in match_mask[start:end]
                and self._bits_per_char(text, start, end) >= self.min_bits
            ):
                spans.append(("novel", start, end))
        return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))

    def _bits_per_char(self, text: str, start: int, end: int) -> float:
        """Return the compressed bits per character that the token adds to its context.

        Other occurrences of the token are removed from the context first.
        """
        token = text[start:end]
        prefix = text[max(start - _CONTEXT_CHARS, 0) : start]
        context = (text[end : end + _CONTEXT_CHARS] + prefix).replace(token, "")
        # Pad the context: Zstandard stores incompressible frames raw, which would hide any saving.
        context = context.rjust(2 * _CONTEXT_CHARS + 64)
        return 8 * (self._size(context + token) - self._size(context)) / len(token)

    def _size(self, text: str) -> int:
        return len(self.compressor.compress(text.encode()))


def _pattern_spans(
    text: str, whole_assignments: bool
) -> Iterator[tuple[str, int, int]]:
    for match in _ASSIGNMENT.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
            yield "assign", *match.span(0 if whole_assignments else 2)
    for kind, pattern in (("access", _ACCESS_KEY), ("hex", _HEX)):
        for match in pattern.finditer(text):
            yield kind, *match.span()


def _sensitive_tokens(text: str) -> set[tuple[int, int]]:
    """Return spans of long tokens on sensitive lines and of PEM key fragments, even short tails."""
    if not _CANDIDATE.search(text):
        return set()
    spans = set()
    for start, end in _sensitive_lines(text):
        keyword = _SENSITIVE_KEYWORD.search(text, start, end)
        for token in _CANDIDATE.finditer(text, start, end):
            # Skip the name that a secret is assigned to, as it is not a secret itself.
            contains_keyword = (
                keyword and token.start() <= keyword.start() < token.end()
            )
            if not (
                contains_keyword and _ASSIGNED_NAME.match(text, token.start(), end)
            ):
                spans.add(token.span())
    for block in _KEY_BLOCK.finditer(text):
        if first_token := _CANDIDATE.search(text, *block.span(1)):
            fragments = _KEY_FRAGMENT.finditer(text, first_token.start(), block.end(1))
            spans.update(fragment.span() for fragment in fragments)
    return spans


def _sensitive_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of lines with a sensitive keyword and of all their continuation lines.

    A line is a continuation if it follows an unterminated line or is indented under a keyword line
    that does not start a code block. Unlabelled values, further list entries and an assignment
    after a keyword line with no value also count. Blank lines and comments do not end a
    continuation.
    """
    end, base_indent = -1, None
    is_unterminated = in_list = expects_value = False
    for line in text.split("\n"):
        start, end = end + 1, end + 1 + len(line)
        content = line.strip()
        has_keyword = _has_sensitive_keyword(content)
        if not content or (base_indent is None and not has_keyword):
            continue
        indent = len(line) - len(line.lstrip())
        tokens = _CANDIDATE.findall(content)
        is_continuation = base_indent is not None and (
            is_unterminated
            or indent > base_indent
            or not _LABEL.search(content.partition(tokens[0])[0] if tokens else content)
            or (in_list and bool(tokens))
            or (expects_value and (":" in content or "=" in content))
        )
        if has_keyword:
            keyword_indent = math.inf if _CODE_BLOCK.match(content) else indent
            base_indent = (
                min(base_indent, keyword_indent) if is_continuation else keyword_indent
            )
        elif content.startswith(_COMMENT_PREFIXES) and not tokens:
            continue
        elif not is_continuation:
            base_indent = None
            continue
        is_unterminated = content.endswith(_CONTINUATION_SUFFIXES)
        in_list = is_continuation and bool(tokens)
        expects_value = has_keyword and all(map(_SENSITIVE_KEYWORD.search, tokens))
        yield start, end


def _has_sensitive_keyword(line: str) -> bool:
    """Check whether the line has a sensitive keyword, ignoring chance matches in base64 data."""
    if not _SENSITIVE_KEYWORD.search(line):
        return False
    cleaned = _BASE64_RUN.sub(
        lambda match: " ".join(_NATURAL_WORDS.findall(match[0])), line
    )
    return bool(_SENSITIVE_KEYWORD.search(cleaned))
