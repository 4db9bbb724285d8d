"""Secrets in texts: known shapes of credentials, and strings that no tokenizer expects.

A tokenizer packs ordinary text into few tokens, while random strings fall
apart into short ones. Long strings of mixed characters with a low number of
characters per token are therefore marked, after known digests and
identifiers are set aside.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.spans import merged_spans, replace_spans, with_text
from wardline.llm.worker import kept_for_stage

#: Shapes in the order in which spans with the same start are listed, and the least characters of the given group.
SHAPES = {
    "assign": (
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Long strings with all that may belong to a host name, an e-mail address or a path.
STRING = re.compile(r"(?<![A-Za-z0-9+/_=.@-])[A-Za-z0-9+/_=.@-]{16,}")
#: Strings that slashes cut into names: those that begin with a host name or end with a file name.
PATH = re.compile(r"(?://)?(?:[a-z0-9-]+\.)+[a-z]{2,}/.*|[^@]*/[^/@]*\.[a-z][a-z0-9]{1,3}")
#: What stands before the password in an address such as ``scheme://name:password@host``, which is no e-mail address.
LOGIN = re.compile(r"//[^\s/@:]*:\Z")
NAME = re.compile(r"[^/]{16,}")
#: Parts of strings that may be random: long enough, and with a digit and a letter. Dots join them, as in web tokens.
PART = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
CANDIDATE = re.compile(rf"{PART.pattern}(?:\.{PART.pattern})*")
MIXED = re.compile(r"(?=[A-Za-z+/_=-]*\d)(?=[\d+/_=-]*[A-Za-z])")
#: Digests in hexadecimal (MD5, SHA-1, SHA-2), UUIDs, names made of plain words and numbers, host names, e-mail addresses and file names.
KNOWN = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|(?:[A-Za-z][a-z]*|[A-Z]{2,}|\d+)(?:[-_/+=.](?:[A-Za-z][a-z]*|[A-Z]{2,}|\d+))*"
    r"|(?://)?(?:[a-z0-9-]+\.)+[a-z]{2,}"
    r"|[A-Za-z0-9+_=.-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
    r"|[A-Za-z0-9+_=.-]+\.[a-z][a-z0-9]{1,3})"
)
#: A string with fewer characters per token than this is taken to be random.
MIN_CHARS_PER_TOKEN = 2.0

#: How a byte-level tokenizer of 50,256 ranks cuts text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_FIELDS = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])


@kept_for_stage
def _vocabulary(ranks: str):
    import tiktoken

    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=merges, special_tokens={})


def _candidates(text: str) -> Iterator[re.Match]:
    """Strings that may be random, outside of known names."""
    for m in STRING.finditer(text):
        start, end = m.start(), m.start() + len(m[0].rstrip("."))
        for name in NAME.finditer(text, start, end) if PATH.fullmatch(text, start, end) else [m]:
            login = "@" in name[0] and LOGIN.search(text, max(0, start - 100), start)
            if login or not KNOWN.fullmatch(text, name.start(), min(name.end(), end)):
                yield from CANDIDATE.finditer(text, *name.span())


def text_secrets(text: str, ranks: str, min_chars_per_token: float = MIN_CHARS_PER_TOKEN) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the secrets in a text, by start, then in the order of ``SHAPES``."""
    lower = text.lower()
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(SHAPES.items()):
        if kind == "assign" and not any(word in lower for word in KEYWORDS):
            continue
        found += [(*m.span(), order, kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    shaped = list(found)
    few = lambda part: len(part) < min_chars_per_token * len(_vocabulary(ranks).encode_ordinary(part))
    for m in _candidates(text):
        parts = [p for p in PART.finditer(text, *m.span()) if not any(a < p.end() and p.start() < b for a, b, *_ in shaped)]
        if any(MIXED.match(p[0]) and not KNOWN.fullmatch(p[0]) and few(p[0]) for p in parts):
            found.append((parts[0].start(), parts[-1].end(), len(SHAPES), "random"))
    return [(a, b, kind) for a, b, _, kind in sorted(found, key=lambda s: (s[0], s[2]))]


def find_secrets(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """Add ``secrets``, an array of ``start, end, kind`` in code points; null texts have none.

    ``ranks`` is the path of a tiktoken rank file on every node. A column
    ``secrets`` of ``docs`` is replaced.
    """

    def find(texts: pa.Array) -> pa.Array:
        rows = [[{"start": a, "end": b, "kind": k} for a, b, k in text_secrets(t.as_py() or "", ranks)] for t in texts]
        return pa.array(rows, pa.list_(_FIELDS))

    return docs.withColumn("secrets", F.arrow_udf(find, "array<struct<start: int, end: int, kind: string>>")(text))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, ranks: str, by: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced; ``n_chars``, if there, follows the new text."""
    found = find_secrets(docs.withColumn("_text", F.col("text")), ranks, "_text")
    spans = merged_spans(F.col("secrets"))
    return with_text(found, replace_spans(F.col("text"), spans, by), F.size("secrets") > 0).select(*docs.columns)
