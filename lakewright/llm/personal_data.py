"""Personal data in texts: fixed patterns, and credentials found by weak supervision.

E-mail addresses, IP addresses, card and phone numbers follow fixed patterns and are
always reported. Credentials have no such pattern: any long string of letters and
digits may be one. Labelers that look at its form, at known issuers and at the words
before it vote on each such candidate. Expectation-maximisation over the votes of the
whole corpus tells how reliable each labeler is, and the resulting probabilities train
the classifier that decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits gives the same answer from each of its digits, so only its first is tried.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_OPAQUE = re.compile(r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{16,}+")
_HEX = re.compile(r"[0-9a-f]{16,}|[0-9A-F]{16,}")
_CODE = re.compile(r"[A-Z0-9]{16,}")
_FIELD = re.compile(r"(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|credential)s?"
                    r"[\"']?\s{0,3}[=:]\s{0,3}[\"']?$", re.IGNORECASE)
_PATH = re.compile(r"(?:https?:|www\.|[/?&.#])\S{0,40}$")
#: How keys of well-known services begin.
_ISSUERS = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "github_pat_", "glpat-", "sk_live_", "sk-", "xoxb-", "xoxp-", "eyJ")
#: Characters before a candidate that the context labeler reads.
_CONTEXT = 48

YES, NO, ABSTAIN = 1, 0, 2
LABELERS = ("form", "issuer", "context", "mixture")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, done = text.find("@"), 0
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _LOCAL:
            begin -= 1
        found = _DOMAIN.match(text, at) if begin < at else None
        done = found.end() if found else at + 1
        if found:
            yield begin, done
        at = text.find("@", done)


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of every e-mail, IP, card and phone number, sorted.

    Matches of one kind do not overlap; the leftmost wins. A match with an address part
    over 255, a wrong count of digits or a wrong check digit is dropped.
    """
    spans = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return sorted(spans)
    for found in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found[0].split(".")):
            spans.append((found.start(), 1, found.end()))
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 12:
            digits = found[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                spans.append((found.start(), 2, found.end()))
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, found[0])) <= 15:
                spans.append((found.start(), 3, found.end()))
    return sorted(spans)


def _votes(text: str, begin: int, end: int) -> tuple[int, ...]:
    """What each labeler says about the candidate, then its length class."""
    value, before = text[begin:end], text[max(0, begin - _CONTEXT):begin]
    form = YES if _HEX.fullmatch(value) or _CODE.fullmatch(value) else NO if "/" in value else ABSTAIN
    issuer = YES if value.startswith(_ISSUERS) else ABSTAIN
    context = YES if _FIELD.search(before) else NO if _PATH.search(before) else ABSTAIN
    kinds = [c.isdigit() for c in value]
    mixture = YES if sum(a != b for a, b in zip(kinds, kinds[1:])) >= 3 else NO
    return form, issuer, context, mixture, min(len(value) // 16, 4)


def _candidates(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, tuple[int, ...]]]:
    """Long strings with letters and digits that no fixed span touches, with their votes."""
    if not _DIGIT.search(text):
        return
    for found in _OPAQUE.finditer(text):
        begin, end = found.span()
        if (_DIGIT.search(found[0]) and any(map(str.isalpha, found[0]))
                and not any(a < end and begin < b for a, _, b in taken)):
            yield begin, end, _votes(text, begin, end)


def _design(votes: np.ndarray) -> np.ndarray:
    """One column for each yes and each no of a labeler, the length class and a constant."""
    said = votes[:, :len(LABELERS)]
    return np.c_[said == YES, said == NO, votes[:, -1] / 4, np.ones(len(votes))].astype(float)


def _reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability that each vote pattern is a credential, by expectation-maximisation.

    Each labeler has its own chance of every answer for true and for false candidates.
    """
    votes = votes[:, :len(LABELERS)]
    truth = np.clip(0.5 + 0.25 * ((votes == YES).sum(1) - (votes == NO).sum(1)), 0.05, 0.95)
    for _ in range(100):
        evidence = np.zeros((2, len(votes)))
        for k, weight in enumerate((counts * (1 - truth), counts * truth)):
            evidence[k] = np.log(weight.sum() + 1)
            for labeler in votes.T:
                # Added counts lean towards labelers that are right more often than not.
                prior = np.array([1.0, 3.0, 2.0]) if k else np.array([3.0, 1.0, 2.0])
                chance = np.bincount(labeler, weight, 3) + prior
                evidence[k] += np.log(chance / chance.sum())[labeler]
        new = 1 / (1 + np.exp(np.clip(evidence[0] - evidence[1], -50, 50)))
        if np.abs(new - truth).max() < 1e-6:
            break
        truth = new
    return truth


def fit_secrets(documents: DataFrame) -> tuple[float, ...]:
    """Weights of the span classifier, learned from the candidates of all documents.

    Only the count of each vote pattern reaches the driver, a few hundred at most.
    Without any candidate the classifier accepts nothing.
    """
    @F.arrow_udf("array<array<int>>")
    def votes(texts: pa.Array) -> pa.Array:
        found = ([v for _, _, v in _candidates(t, fixed_spans(t))] if t else [] for t in texts.to_pylist())
        return pa.array(list(found), pa.list_(pa.list_(pa.int32())))

    patterns = documents.select(F.explode(votes("text")).alias("votes")).groupBy("votes").count().collect()
    if not patterns:
        return (*[0.0] * (2 * len(LABELERS) + 1), -1.0)
    said = np.array([r.votes for r in sorted(patterns)])
    counts = np.array([r["count"] for r in sorted(patterns)], float)
    truth = _reliabilities(said, counts)
    x, w = _design(said), np.zeros(2 * len(LABELERS) + 2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (counts * (p - truth)) + 0.1 * w
        w -= np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return tuple(w.tolist())


def find_spans(text: str, weights: tuple[float, ...]) -> list[tuple[int, int, int]]:
    """Start, kind and end of all fixed spans and accepted credentials, sorted."""
    spans = fixed_spans(text)
    found = list(_candidates(text, spans))
    if found:
        accepted = _design(np.array([v for _, _, v in found])) @ np.array(weights) > 0
        spans += [(a, KINDS.index("secret"), b) for (a, b, _), yes in zip(found, accepted) if yes]
    return sorted(spans)


def personal_data(text: Column, weights: tuple[float, ...]) -> Column:
    """All spans of a text as an array of kind, first and last (code points, end exclusive).

    They are sorted by start, then by the order of ``KINDS``. A null text has none.
    """
    @F.arrow_udf("array<struct<kind string, first long, last long>>")
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("first", pa.int64()), ("last", pa.int64())])
        return pa.array([[{"kind": KINDS[k], "first": a, "last": b} for a, k, b in find_spans(t, weights)]
                         if t else [] for t in texts.to_pylist()], pa.list_(kind))
    return find(text)


def redact(text: Column, weights: tuple[float, ...]) -> Column:
    """The text with each span replaced by its kind, such as ``[EMAIL]``; null stays null.

    Of spans that overlap, the first gives the name and all are replaced together.
    """
    def clean(text: str) -> str:
        parts, done = [], 0
        for begin, kind, end in find_spans(text, weights):
            if begin >= done:
                parts += text[done:begin], f"[{KINDS[kind].upper()}]"
            done = max(done, end)
        return "".join([*parts, text[done:]])

    @F.arrow_udf("string")
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([t and clean(t) for t in texts.to_pylist()], pa.string())
    return apply(text)
