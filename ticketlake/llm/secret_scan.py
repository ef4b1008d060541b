"""Scan of texts for credentials.

Three patterns find assigned passwords and tokens, access keys and long hexadecimal strings.  Beside
them, a token-efficiency test finds random strings of any form: a vocabulary learnt from prose needs
many tokens for them, so they have few characters per token.  Digests and identifiers of well-known
forms are random too, but public, and are left out of that test.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
#: Every match of ASSIGN holds one of these; finding them is much faster than the pattern.
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings for the token-efficiency test.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: What may join a random string to words that hide it, from the outermost on.
SEPARATORS = "=/+_-"
#: Public strings that look random: MD5, SHA-1, SHA-2 and git digests, and UUIDs.
KNOWN = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})", re.IGNORECASE
)
KINDS = ("assign", "access", "hex", "random")

SPANS = "array<struct<kind: string, start: int, end: int>>"


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the three patterns find, kind as an index into KINDS."""
    found = []
    low = text.lower()
    if any(word in low for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def find_secrets(text: Column, ranks: Broadcast, max_chars_per_token: float = 2.0) -> Column:
    """The spans of a text that look like secrets, ordered by start and kind.

    Positions count code points, end exclusive.  `ranks` is a tiktoken rank file as `load_ranks`
    gives it.  A string of 20 or more characters is random if it has at most `max_chars_per_token`
    characters for each of its tokens.  If it has more, its parts between separators are tested alike,
    so that a path or name before a random string doesn't hide it.  Strings that a pattern has
    found already are not listed again.  Null and empty texts have no spans."""

    def batches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _encoder(ranks.value)

        def random_parts(word: str, at: int, found: list, separators: str = SEPARATORS) -> Iterator[tuple[int, int, int]]:
            if not CANDIDATE.fullmatch(word) or KNOWN.fullmatch(word):
                return
            apart = not any(start < at + len(word) and at < end for start, _, end in found)
            if apart and len(word) <= max_chars_per_token * len(encode(word)):
                yield at, 3, at + len(word)
                return
            for k, separator in enumerate(separators, 1):
                if separator in word:
                    for part in word.split(separator):
                        yield from random_parts(part, at, found, separators[k:])
                        at += len(part) + 1
                    return

        def spans(text: str) -> list[dict]:
            found = base_spans(text)
            found += [span for m in CANDIDATE.finditer(text) for span in random_parts(m.group(), m.start(), found)]
            return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(found)]

        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in texts:
            yield pa.array([spans(t or "") for t in batch.to_pylist()], kind)

    return F.arrow_udf(batches, SPANS)(text)


def _encoder(rank_file: bytes):
    import base64

    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
    pattern = r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
