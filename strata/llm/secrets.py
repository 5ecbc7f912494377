"""Secrets in texts, and credentials whose parts are only telling together.

Three patterns are certain enough to report alone: a value assigned to a secret's name,
an access key id, and a long hexadecimal string. Other parts are weak: an account name,
a random-looking token or a service address means nothing by itself. Weak parts are
reported only where they complete each other: within one scope (a block of text between
blank lines), an identifier and a secret whose spans lie at most ``reach`` characters
apart form a credential, and an address in reach of both joins it. An address can hold
such parts itself: a user, a password, or a token in its path or query.

The parts of a document lie in one text, so the interval join runs over the sorted
spans of that text, next to the scan, and nothing is shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGN, ACCESS, HEX = "assign", "access", "hex"
IDENTIFIER, TOKEN, ENDPOINT = "identifier", "token", "endpoint"
KINDS = (ASSIGN, ACCESS, HEX, IDENTIFIER, TOKEN, ENDPOINT)
REACH = 300
SPANS = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_IDENTIFIER = re.compile(r"""(?<![A-Za-z0-9])(?:access_?key_?id|client_?id|account|user(?:_?name)?|login)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]{3,})""", re.I | re.A)
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}={0,2}")
_ENDPOINT = re.compile(r"\b[a-z][a-z0-9+]{1,20}://[^\s\"'<>/?#]*([^\s\"'<>]*)|\b(?:host|endpoint|server)[\"']?\x20*[:=]\x20*[\"']?(?![a-z0-9+]+://)[A-Za-z0-9.-]+(?::[0-9]+)?", re.I | re.A)
# User and password of an address. A password may hold slashes, but a port with a path is none.
_LOGIN = re.compile(r"://([^\s\"'<>:/?#@\[]*)(?::(?!\d{0,5}(?:[/?#\s]|$))([^\s\"'<>/?#]+|(?![${])(?:(?!://)[^\s\"'<>@])+))?@")
# Parts of a path end at a slash, values in a query don't.
_PART = re.compile(r"(?<==)[A-Za-z0-9+/_%-]{20,}={0,2}|(?<![A-Za-z0-9+_%-])[A-Za-z0-9+_%-]{20,}")
_MIXED = re.compile(r"(?=[^A-Z]*[A-Z])(?=[^a-z]*[a-z])(?=[^0-9]*[0-9])")
_TITLE = re.compile(r"(?:(?:[A-Z]?[a-z]+|[A-Z]*)[0-9]*(?:[+/_-]|%[0-9A-Fa-f]{2}|$))+")
_BLANK_LINE = re.compile(r"\n[ \t\r]*\n")

Span = tuple[str, int, int]


def strong_spans(text: str) -> list[Span]:
    """Spans that count alone; those of one kind don't overlap."""
    found = [(HEX, *m.span()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [(ACCESS, *m.span()) for m in _ACCESS.finditer(text)]
    if ":" in text or "=" in text:
        found += [(ASSIGN, *m.span()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    return found


def _random(part: str) -> bool:
    """Whether a part of an address looks like a token, not like a title made of words and numbers."""
    return _MIXED.match(part) is not None and _TITLE.fullmatch(part) is None


def _logins(text: str) -> tuple[list[Span], list[Span]]:
    """Users and passwords in addresses. Where one of them stands alone, the other is an empty span."""
    users, passwords = [], []
    for m in _LOGIN.finditer(text) if "://" in text else ():
        if m[2] is not None:
            users.append((IDENTIFIER, *m.span(1)))
            passwords.append((TOKEN, *m.span(2)))
        elif len(m[1]) >= 20 and _random(m[1]):
            users.append((IDENTIFIER, m.start(1), m.start(1)))
            passwords.append((TOKEN, *m.span(1)))
        elif m[1]:
            users.append((IDENTIFIER, *m.span(1)))
    return users, passwords


def linked_spans(text: str, strong: list[Span], reach: int = REACH) -> list[Span]:
    """Weak parts of ``text`` that complete a credential within their scope."""
    if ":" not in text and "=" not in text and not strong:
        return []
    users, passwords = _logins(text)
    logins = _merged(users + passwords)
    weak = users + [(IDENTIFIER, *m.span()) for m in _IDENTIFIER.finditer(text) if not _near(logins, *m.span(), 0)]
    names = weak + [s for s in strong if s[0] == ACCESS]
    if not names:
        return []
    addresses = list(_ENDPOINT.finditer(text))
    endpoints = [(ENDPOINT, *m.span()) for m in addresses]
    taken = _merged(strong + weak + endpoints)
    tokens = [(TOKEN, *m.span()) for m in _TOKEN.finditer(text) if not _near(taken, *m.span(), 0)]
    taken = _merged(strong + weak + passwords)
    parts = [m for a in addresses if a[1] for m in _PART.finditer(text, *a.span(1)) if _random(m[0])]
    tokens += passwords + [(TOKEN, *m.span()) for m in parts if not _near(taken, *m.span(), 0)]
    values = tokens + [s for s in strong if s[0] != ACCESS]
    breaks = [m.start() for m in _BLANK_LINE.finditer(text)]

    def partners(spans: list[Span]) -> dict[int, list[tuple[int, int]]]:
        scopes: dict[int, list[Span]] = {}
        for span in spans:
            scopes.setdefault(bisect_left(breaks, span[1]), []).append(span)
        return {scope: _merged(own) for scope, own in scopes.items()}

    def joined(spans: list[Span], *others: dict[int, list[tuple[int, int]]]) -> list[Span]:
        return [s for s in spans if all(_near(other.get(bisect_left(breaks, s[1]), []), s[1], s[2], reach) for other in others)]

    by_name, by_value = partners(names), partners(values)
    weak = [s for s in weak if s[1] < s[2]]
    return joined(weak, by_value) + joined(tokens, by_name) + joined(endpoints, by_name, by_value)


def _merged(spans: list[Span]) -> list[tuple[int, int]]:
    """The spans' intervals in order, overlapping ones as one."""
    out: list[tuple[int, int]] = []
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _near(intervals: list[tuple[int, int]], start: int, end: int, reach: int) -> bool:
    """Whether one of the disjoint sorted intervals lies less than ``reach`` + 1 from the span."""
    at = bisect_left(intervals, (end + reach, 0))
    return at > 0 and intervals[at - 1][1] + reach > start


def find_spans(text: str | None, reach: int = REACH) -> list[Span]:
    """All spans of ``text`` by start, then in the order of ``KINDS``."""
    if not text:
        return []
    strong = strong_spans(text)
    return sorted(strong + linked_spans(text, strong, reach), key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(text: Column, reach: int = REACH) -> Column:
    """Spans of secrets in the whole ``text``, in code points, ends exclusive.

    Spans of different kinds may overlap. NULL and empty texts have none.
    """

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        found = (find_spans(text.as_py(), reach) for text in texts)
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found], pa.list_(kind))

    return find(text)


def redact_secrets(text: Column, reach: int = REACH, mask: str = "[REDACTED]") -> Column:
    """``text`` with every run of overlapping secret spans replaced by ``mask``; NULL stays NULL.

    Of addresses only users, passwords and tokens are masked: without them the rest gives nothing away.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([redacted(text.as_py(), reach, mask) for text in texts], pa.string())

    return redact(text)


def redacted(text: str | None, reach: int = REACH, mask: str = "[REDACTED]") -> str | None:
    spans = [s for s in find_spans(text, reach) if s[0] != ENDPOINT]
    if not spans:
        return text
    parts, at = [], 0
    for start, end in _merged(spans):
        parts += [text[at:start], mask]
        at = end
    return "".join([*parts, text[at:]])
