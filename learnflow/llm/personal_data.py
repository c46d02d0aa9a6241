"""Personal data in texts: fixed formats, and more candidates that boosted trees decide on.

E-mail and IP addresses, payment cards and international phone numbers have
formats that can be checked, and are always reported. Other personal data
looks like any number or phrase: a ten-digit number may be a phone or an
order. For these, generators propose every span of the right shape, which may
overlap, boosted trees judge each by its format and the words before it, and
a threshold per kind, calibrated on held-out examples, selects what to redact.
"""

from __future__ import annotations

import bisect
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnflow.operators import boosting

BASE = ("email", "ip", "card", "phone")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++){3,}+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: What each generator proposes. They are meant to find too much.
PROPOSED = {
    "local_phone": re.compile(r"(?<![\w+(-])\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![\w-])"),
    "national_id": re.compile(r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"),
    "bank_account": re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    "spelled_email": re.compile(r"(?<![\w.-])[\w.-]{1,64} ?[\[(]at[\])] ?[\w-]{1,64}(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]{1,64})+"),
}
#: Words before a span that speak for a kind, and words that speak for an ordinary number.
CONTEXT = {
    "local_phone": ("phone", "call", "tel", "mobile", "cell", "fax", "reach"),
    "national_id": ("ssn", "social", "security", "taxpayer", "insurance"),
    "bank_account": ("iban", "account", "bank", "transfer", "deposit"),
    "spelled_email": ("mail", "contact", "write", "reach", "email"),
}
ORDINARY = ("order", "invoice", "version", "part", "serial", "isbn", "item", "page", "ticket", "model", "code", "chapter")
CONTEXT_CHARACTERS = 40

#: The fit: examples, how many of them are held out, trees, and the precision that a threshold must reach.
EXAMPLES, HELD_OUT, ROUNDS, DEPTH, RATE = 4_000, 0.3, 40, 3, 0.3
PRECISION = 0.98


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def fixed_formats(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of e-mail and IP addresses, cards and phones; each kind from the left, without overlaps."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append((0, start, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    for m in _DOTTED.finditer(text):
        parts, start = m[0].split("."), m.start()
        for k in range(0, len(parts) - 3, 4):
            end = start + sum(map(len, parts[k : k + 4])) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts[k : k + 4]):
                found.append((1, start, end))
            start = end + 1
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def candidates(text: str) -> list[tuple[int, int, int]]:
    """(generator, start, end) of every proposed span."""
    return [(k, *m.span()) for k, p in enumerate(PROPOSED.values()) for m in p.finditer(text)]


def features(text: str, kind: int, start: int, end: int) -> list[float]:
    """Format and context of one candidate."""
    span, before = text[start:end], text[max(0, start - CONTEXT_CHARACTERS) : start].lower()
    digits = [c for c in span if c.isdigit()]
    nearest = lambda words: max((before.rfind(w) for w in words), default=-1)
    own, other = nearest(CONTEXT[list(CONTEXT)[kind]]), nearest(ORDINARY)
    return [
        kind, len(span), len(digits), len(set(digits)), sum(c in " .-()" for c in span), span.count("("), span.count("-"), sum(c.isupper() for c in span),
        float(own >= 0), float(own > other), float(other > own), float(before.rstrip(" ").endswith((":", "#", "="))), float(before[-1:] == "\n" or not before),
    ]


def examples(n: int = EXAMPLES, seed: int = 5) -> list[tuple[str, int, int, int, int]]:
    """Made-up labelled candidates (text, generator, start, end, personal): random numbers after telling, ordinary or no words."""
    rng = np.random.default_rng(seed)
    pick = lambda options: options[int(rng.integers(len(options)))]
    number = lambda k: "".join(map(str, rng.integers(0, 10, k)))
    syllables = ("an", "the", "ri", "lo", "men", "de", "sta", "ou", "ver", "tion", "ka")
    word = lambda: "".join(pick(syllables) for _ in range(rng.integers(1, 4)))
    shapes = (
        lambda: pick(("{} {} {}", "{}-{}-{}", "({}) {}-{}", "{}.{}.{}", "{}{}{}")).format(number(3), number(3), number(4)),
        lambda: pick(("{}-{}-{}", "{} {} {}", "{}{}{}")).format(number(3), number(2), number(4)),
        lambda: pick(("DE", "FR", "ES", "GB")) + number(2) + "".join(pick((" ", "")) + number(4) for _ in range(rng.integers(3, 6))),
        lambda: f"{word()}.{word()} {pick(('(at)', '[at]'))} {word()} {pick(('(dot)', '[dot]'))} com",
    )
    out = []
    while len(out) < n:
        kind, sort = int(rng.integers(len(shapes))), int(rng.integers(4))
        told = pick(CONTEXT[list(CONTEXT)[kind]]) if sort < 2 else pick(ORDINARY)
        # What stands further off, here of any kind, must not decide.
        further = pick((word(), pick(ORDINARY), pick(CONTEXT[list(CONTEXT)[kind]])))
        if sort == 3:  # nothing is told at all
            further = told = word()
        lead = f"{further} {number(int(rng.integers(1, 9)))} {word()} {told}{pick((' ', ': ', ' is ', ' number '))}"
        text = lead + shapes[kind]() + " " + word()
        # A spelled-out address is one whatever stands before it.
        out += [(text, k, a, b, int(sort < 2 or kind == 3)) for k, a, b in candidates(text) if k == kind]
    return out[:n]


@lru_cache(maxsize=1)
def model() -> tuple[boosting.BoostedTrees, tuple[float, ...]]:
    """The trees and, per generator, the lowest probability at which held-out examples reach ``PRECISION``."""
    rows = examples()
    x, y = np.array([features(*r[:4]) for r in rows], float), np.array([r[4] for r in rows], float)
    held = np.random.default_rng(1).random(len(rows)) < HELD_OUT
    trees = boosting.fit(x[~held], y[~held], np.ones((~held).sum()), ROUNDS, DEPTH, RATE)
    scores, least = boosting.probability(trees.margins(x[held])), []
    for kind in range(len(PROPOSED)):
        own = x[held, 0] == kind
        s, hit = scores[own], y[held][own]
        good = min((t for t in np.unique(s) if t > 0.5 and hit[s >= t].mean() >= PRECISION), default=2.0)
        # Halfway to the next lower score, so that a like example just below still counts.
        least.append(float(good + max(s[s < good], default=0.5)) / 2)
    return trees, tuple(least)


def select(text: str, fixed: list[tuple[int, int, int]], trees: boosting.BoostedTrees, least: tuple[float, ...]) -> list[tuple[int, int, int]]:
    """The proposed spans to redact: likely enough, free of fixed formats, and the likeliest where they overlap."""
    if not (rows := candidates(text)):
        return []
    scores = boosting.probability(trees.margins(np.array([features(text, *r) for r in rows], float)))
    likely = sorted((-s, *r) for s, r in zip(scores.tolist(), rows) if s >= least[r[0]])
    chosen, starts, ends = [], [], []
    # Taken spans never overlap, so only the last one that starts before a candidate's end can touch it.
    for a, b in sorted((a, b) for _, a, b in fixed):
        if ends and a < ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    for _, kind, a, b in likely:
        at = bisect.bisect_left(starts, b)
        if not at or ends[at - 1] <= a:
            chosen.append((len(BASE) + kind, a, b))
            starts.insert(at, a)
            ends.insert(at, b)
    return sorted(chosen)


def personal_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs`` with the personal data in its whole text.

    ``doc_id``; ``n_email``, ``n_ip``, ``n_card``, ``n_phone``;
    ``base_sha256`` of these spans; ``spans``, all of them with those the
    trees select, as ``kind:start:end`` joined by commas, by kind and then
    start; ``n_selected``, how many the trees added. Places count code points,
    the end is exclusive. NULL counts as an empty text. Extra columns are
    ignored; repeated rows each get a row; an empty table gives an empty
    result.
    """
    trees, least = model()
    names = [*BASE, *PROPOSED]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined = lambda spans: ",".join(f"{names[k]}:{a}:{b}" for k, a, b in spans)
        for batch in batches:
            rows = []
            for value in batch.column(1):
                whole = value.as_py() or ""
                fixed = fixed_formats(whole)
                more = select(whole, fixed, trees, least)
                counts = [sum(k == n for k, _, _ in fixed) for n in range(len(BASE))]
                rows.append((*counts, hashlib.sha256(joined(fixed).encode()).hexdigest(), joined(fixed + more), len(more)))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(list(c)) for c in zip(*rows)]], names=columns)

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_selected long"
    columns = [c.split()[0] for c in schema.split(", ")]
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)
