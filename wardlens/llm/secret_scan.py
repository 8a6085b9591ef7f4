"""Secret detection using regex patterns and compression-based novelty scoring.

Three patterns match common secret formats. In addition, any long token that follows a sensitive
keyword is a candidate. Zstandard, with a dictionary of common identifiers, compresses the
surrounding text with and without the token. Names, paths and placeholders consist of substrings
already in the dictionary or the surrounding code, so they add few bytes. A random key adds almost
its full length and is reported.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from wardlens.llm.batches import annotate

# Formats that are always reported: credential assignments, access key ids and long hex strings.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
NOVEL = "novel"

# Shorter assigned values are ignored. They are still consumed, so they cannot start another match.
MIN_VALUE_LENGTH = 12

# Matches keywords that precede a credential, and the username before the password in a URL.
SENSITIVE_KEYWORD_PATTERN = (
    r"(?i)passw(or)?d|passphrase|pwd|secret|token|credential|authorization|auth\b|bearer"
    r"|signature|session|cookie|key\b|://[^\s:/@]{1,64}:"
)

# Common components of variable, setting and placeholder names.
IDENTIFIERS = (
    "access account admin api application auth authentication authorization bearer bucket cache "
    "certificate change changeme client config configuration connection content context cookie "
    "credentials current database default development dummy encryption endpoint environ "
    "environment example expires factory field file format from generate get goes handler header "
    "here host identifier index insert local localhost location manager message name number "
    "options parameter password path placeholder primary private process production provider "
    "public read redacted refresh replace request required response sample secret security self "
    "server service session settings signature signing storage store string system test the "
    "timeout token undefined update user username value variable with your"
).split()

# Zstandard skips matching in the last bytes of an input, and searches less after a long literal run.
_PADDING = "\0" * 12 + "\1" * 12

Span = tuple[str, int, int]


@dataclass(frozen=True)
class NoveltyRule:
    """Thresholds for reporting a token that matches no known pattern as a secret.

    The token must have at least ``min_length`` characters, contain a digit or a lowercase letter
    followed by an uppercase one, and start at most ``reach`` characters after a sensitive keyword
    on the same line. Compressed with ``context`` characters from either side, it must add at least
    ``min_bytes_per_char``. Add project-specific names to ``identifiers``.
    """

    min_length: int = 16
    reach: int = 24
    context: int = 512
    min_bytes_per_char: float = 0.85
    identifiers: Sequence[str] = tuple(IDENTIFIERS)


def find_secrets(docs: DataFrame, novelty: NoveltyRule = NoveltyRule()) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) that is empty for null text.

    Offsets are in code points, end exclusive. A pattern's span covers its whole match. Spans are
    sorted by start, then by kind in ``PATTERNS`` order, with ``novel`` last. Spans of different
    kinds may overlap, but a novel span is never contained in another span.
    """
    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return annotate(docs, partial(SecretScanner, novelty), schema)


class SecretScanner:
    """Per-task scanner that holds the compiled patterns and the dictionary compressor."""

    def __init__(self, novelty: NoveltyRule):
        self._novelty = novelty
        self._patterns = {
            kind: re.compile(regex, re.ASCII) for kind, regex in PATTERNS.items()
        }
        self._sensitive = re.compile(SENSITIVE_KEYWORD_PATTERN, re.ASCII)
        token_char = "[A-Za-z0-9+/_.-]"
        last_char = "[A-Za-z0-9+/_-]"
        self._token = re.compile(
            f"(?<!{token_char}){token_char}{{{novelty.min_length - 1},}}{last_char}=*"
        )
        self._unlike_a_word = re.compile("[0-9]|[a-z][A-Z]")
        variants = (
            f"_{w}_{w.title()}.{w}._{w.upper()}_/{w}/-{w}-" for w in novelty.identifiers
        )
        dictionary = zstandard.ZstdCompressionDict(
            "".join(variants).encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        # These settings leave literals uncompressed, so a key's alphabet does not affect its score.
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=4, hash_log=16
        )
        self._compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )

    def __call__(self, texts: list[str]) -> list[tuple[list[Span]]]:
        # Prefilter with a single finite-automaton pass to skip the many texts that cannot match.
        prefilter = "|".join(
            f"(?:{regex})" for regex in (*PATTERNS.values(), SENSITIVE_KEYWORD_PATTERN)
        )
        hits = pc.match_substring_regex(
            pa.array(texts, pa.large_string()), prefilter
        ).to_pylist()
        return [(self.scan(text) if hit else [],) for text, hit in zip(texts, hits)]

    def scan(self, text: str) -> list[Span]:
        """Return all secret spans in the text, sorted by start offset."""
        spans = [
            (kind, *match.span())
            for kind, pattern in self._patterns.items()
            for match in pattern.finditer(text)
            if kind != "assign" or len(match[2]) >= MIN_VALUE_LENGTH
        ]
        matched_mask = bytearray(len(text))
        for _, start, end in spans:
            matched_mask[start:end] = b"\1" * (end - start)
        spans += [(NOVEL, start, end) for start, end in self._novel(text, matched_mask)]
        return sorted(spans, key=lambda span: span[1])

    def bytes_per_char(self, token: str, context: str) -> float:
        """Return the bytes per character that the token adds to its context's compressed size."""
        size_with_token, baseline_size = (
            len(
                self._compressor.compress(
                    f"{context}{_PADDING}{payload}{_PADDING}".encode()
                )
            )
            for payload in (token, "")
        )
        return (size_with_token - baseline_size) / len(token)

    def _novel(self, text: str, matched_mask: bytearray) -> Iterator[tuple[int, int]]:
        candidates = list(self._candidates(text))
        # Mask all candidates in the context, or a repeated key would compress well and be missed.
        parts, position = [], 0
        for start, end in candidates:
            parts += text[position:start], " " * (end - start)
            position = end
        masked_text = "".join(parts) + text[position:]
        width = self._novelty.context
        for start, end in candidates:
            if not all(matched_mask[start:end]):
                context = (
                    masked_text[max(start - width, 0) : start]
                    + masked_text[end : end + width]
                )
                cost = self.bytes_per_char(text[start:end], context)
                if cost >= self._novelty.min_bytes_per_char:
                    yield start, end

    def _candidates(self, text: str) -> Iterator[tuple[int, int]]:
        follows_keyword = bytearray(len(text) + 1)
        for keyword in self._sensitive.finditer(text):
            rest = text[keyword.end() : keyword.end() + self._novelty.reach].partition(
                "\n"
            )[0]
            follows_keyword[keyword.end() : keyword.end() + len(rest) + 1] = b"\1" * (
                len(rest) + 1
            )
        for token in self._token.finditer(text):
            if follows_keyword[token.start()] and self._unlike_a_word.search(token[0]):
                yield token.span()
