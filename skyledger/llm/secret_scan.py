"""Secrets in texts: fixed patterns, and random strings that a tokenizer gives away.

A byte-pair vocabulary covers ordinary words and names with few tokens.  A random string
falls apart into short pieces, so few characters per token mark keys and passwords of any
format.  Digests of usual lengths, UUIDs, times and paths of words and dates are no secrets
and are left out of that test.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex", "random")
#: What random strings stay below.  Long compounds and words in capitals have short tokens too, so strings of letters only
#: need fewer characters per token: the second limit is for small letters, the third for capitals.
CHARS_PER_TOKEN = (2.2, 2.15, 2.0)
#: The same limits for strings under 20 and under 16 characters: the fewer tokens, the more their length varies.
SHORT_CHARS_PER_TOKEN = (1.8, 1.8, 1.8)
SHORTEST_CHARS_PER_TOKEN = (1.8, 1.6, 1.6)

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
_DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})")
_INTEGRITY = re.compile(r"sha(?:256|384|512)-[A-Za-z0-9+/]+=*")
_UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
_LETTER = re.compile(r"[A-Za-z]")
_MIXED = re.compile(r"(?=.*[0-9])|(?=.*[a-z][A-Z].*[a-z][A-Z])")
_TIME = re.compile(r"[12][0-9]{3}-?[0-9]{2}-?[0-9]{2}T[0-9-]*Z?")
#: How byte-level vocabularies of this family split a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _vocabulary(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def _is_path(string: str) -> bool:
    """Whether a string with slashes has only words and numbers of up to four digits between its separators."""
    parts = re.split("[/_=-]+", string)
    return "/" in string and len(parts) > 2 and all(p.isdigit() and len(p) < 5 or p.isalpha() and p[1:].islower() or len(p) < 2 for p in parts)


def find_secrets(text: str, vocabulary) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets in characters, by start and then in the order of KINDS."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6] if "=" in text or ":" in text else []
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    base, passed, reached = sorted(found), 0, 0
    for m in _CANDIDATE.finditer(text):
        # Both lists are in order: of the spans that begin before this string ends, the farthest end tells.
        while passed < len(base) and base[passed][0] < m.end():
            reached = max(reached, base[passed][1])
            passed += 1
        if reached > m.start() or not _LETTER.search(m[0]):
            continue
        if any(known.fullmatch(m[0]) for known in (_DIGEST, _INTEGRITY, _UUID, _TIME)) or _is_path(m[0]):
            continue
        limits = SHORTEST_CHARS_PER_TOKEN if len(m[0]) < 16 else SHORT_CHARS_PER_TOKEN if len(m[0]) < 20 else CHARS_PER_TOKEN
        if len(m[0]) < limits[0 if _MIXED.match(m[0]) else 1 + m[0].isupper()] * len(vocabulary.encode_ordinary(m[0])):
            found.append((m.start(), m.end(), "random"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def secret_spans(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) of every document; spans are structs of kind, start and end (exclusive) in characters.

    `vocabulary` is the path of a tiktoken rank file that every executor has.  NULL texts have
    no spans.  A random string is reported only where no fixed pattern matches.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _vocabulary(vocabulary)
        for batch in batches:
            spans = [[{"kind": k, "start": s, "end": e} for s, e, k in find_secrets(text.as_py() or "", known)] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, span)], names=[id_col, "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(scan, f"`{id_col}` {kind}, spans array<struct<kind:string,start:int,end:int>>")
