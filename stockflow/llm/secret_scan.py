"""Secrets in texts: known shapes, and tokens that only a random source explains.

Tokens that look like an encoding of random bytes take a battery of tests
against uniform randomness in that encoding. Those that pass are reported when
the odds of random over ordinary text are high enough for their number in the
whole corpus, which keeps the share of false discoveries below a set level.
"""

from __future__ import annotations

import math
from bisect import bisect_left
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.folders import stored

#: Expected share of false finds among the random tokens reported.
FALSE_DISCOVERIES = 0.01
#: A token is not random when the battery's joint p-value is below this.
RANDOM_P = 1e-3

_ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")

_ALPHANUMERIC = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
#: Encodings of random bytes, narrowest first.
_ALPHABETS = {
    "hex": "0123456789abcdef",
    "hex_upper": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base36_upper": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base62": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "base64_url": _ALPHANUMERIC + "-_",
    "joined": _ALPHANUMERIC + "+/-_",  # a key with a name or path before or after it
}
_PLACES = {name: {c: i for i, c in enumerate(letters)} for name, letters in _ALPHABETS.items()}
_KINDS = [(str.islower, 26), (str.isupper, 26), (str.isdigit, 10), (lambda c: True, 4)]
#: In ordinary text the next character is mostly of the same kind: lower case, upper case, digit or sign.
_SAME_KIND, _OTHER_KIND = math.log(0.9), math.log(0.1 / 3)

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
_RANDOM = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("odds", pa.float64())])
_SPAN_SQL = "array<struct<kind:string,start:bigint,end:bigint>>"


def encoding_of(token: str) -> str | None:
    """The narrowest encoding whose alphabet holds the token; None if it has no digit or no letter."""
    if not any(c.isdigit() for c in token) or not any(c.isalpha() for c in token):
        return None
    return next(name for name, places in _PLACES.items() if all(c in places for c in token))


def _normal_tail(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _chi_squared_tail(x: float, k: int) -> float:
    """Upper tail of chi-squared with k degrees of freedom (Wilson-Hilferty)."""
    z = ((x / k) ** (1 / 3) - (1 - 2 / (9 * k))) / math.sqrt(2 / (9 * k))
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(token: str, encoding: str) -> float:
    """Joint p-value of a token under uniform randomness in its encoding.

    Chi-squared uniformity over the alphabet, a runs test around its middle,
    and lag-one serial correlation; the smallest of the three, corrected for
    taking three.
    """
    places, size, n = _PLACES[encoding], len(_ALPHABETS[encoding]), len(token)
    codes = np.array([places[c] for c in token])
    expected = n / size
    chi = sum((k - expected) ** 2 for k in Counter(token).values()) / expected + (size - len(set(token))) * expected
    high = codes >= size / 2
    ones = int(high.sum())
    mean = 2 * ones * (n - ones) / n + 1
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    runs = 1 + int((high[1:] != high[:-1]).sum())
    centred = codes - codes.mean()
    serial = float(centred[1:] @ centred[:-1]) / max(float(centred @ centred), 1e-9)
    tails = [_chi_squared_tail(chi, size - 1), _normal_tail((runs - mean) / spread), _normal_tail(serial * math.sqrt(n))]
    return min(1.0, 3 * min(tails))


def random_odds(token: str, encoding: str) -> float:
    """Log odds of a random source over ordinary text; grows with length."""
    text, last = 0.0, None
    for c in token:
        kind, (_, size) = next((i, k) for i, k in enumerate(_KINDS) if k[0](c))
        text += (math.log(0.25) if last is None else _SAME_KIND if kind == last else _OTHER_KIND) - math.log(size)
        last = kind
    return -len(token) * math.log(len(_ALPHABETS[encoding])) - text


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the known shapes: assigned credentials, access key ids and long hex strings."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def _random_tokens(text: str, known: list[tuple[str, int, int]]) -> list[tuple[int, int, float]]:
    found, taken = [], sorted((s, e) for _, s, e in known)
    starts, reach = [s for s, _ in taken], list(accumulate((e for _, e in taken), max))
    for m in _TOKEN.finditer(text):
        before = bisect_left(starts, m.end())  # known spans that start before the token ends
        encoding = encoding_of(m[0])
        if encoding and not (before and reach[before - 1] > m.start()) and randomness(m[0], encoding) >= RANDOM_P:
            found.append((*m.span(), random_odds(m[0], encoding)))
    return found


def least_odds(candidates: DataFrame) -> float:
    """The odds from which random tokens are reported, by the e-value form of Benjamini-Hochberg.

    ``candidates`` has one row per candidate of the whole corpus with its log
    ``odds``. Of n candidates, the k with the highest odds are reported when
    the least of these is at least n / (level * k). Odds are counted by tenths,
    so the table that decides has a bounded number of rows.
    """
    bins = candidates.groupBy(F.floor(F.least(F.col("odds"), F.lit(500.0)) * 10).alias("tenth")).count().collect()
    total, above, best = sum(b["count"] for b in bins), 0, math.inf
    for b in sorted(bins, key=lambda b: -b["tenth"]):
        above += b["count"]
        if b["tenth"] / 10 >= math.log(total / (FALSE_DISCOVERIES * above)):
            best = b["tenth"] / 10
    return best


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find secrets in every text.

    Returns one row per document: ``doc_id``, ``known`` (spans of known shapes)
    and ``secrets`` (those and random tokens), both arrays of ``kind``,
    ``start`` and ``end`` in characters, end exclusive, by start. Null and
    empty texts have no secrets; repeated rows are scanned each; an empty table
    gives no rows. Other columns are not read.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, tokens = [], []
            for text in (t.as_py() or "" for t in batch.column("text")):
                spans = known_spans(text)
                tokens.append([dict(zip(("start", "end", "odds"), t, strict=True)) for t in _random_tokens(text, spans)])
                known.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans])
            arrays = [batch.column("doc_id"), pa.array(known, pa.list_(_SPAN)), pa.array(tokens, pa.list_(_RANDOM))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "known", "tokens"])

    kind = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, known {_SPAN_SQL}, tokens array<struct<start:bigint,end:bigint,odds:double>>"
    found = stored(source.mapInArrow(scan, schema), "secrets")
    least = least_odds(found.select(F.explode("tokens.odds").alias("odds")))
    reported = F.transform(
        F.filter("tokens", lambda t: t["odds"] >= least),
        lambda t: F.struct(F.lit("random").alias("kind"), t["start"].alias("start"), t["end"].alias("end")),
    )
    return found.select("doc_id", by_start(F.col("known")).alias("known"), by_start(F.concat("known", reported)).alias("secrets"))


def by_start(spans):
    """Spans ordered by start, then by kind in the order assign, access, hex, random."""
    order = F.array(*[F.lit(k) for k in ("assign", "access", "hex", "random")])
    keyed = F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s.alias("span"))
    )
    return F.transform(F.array_sort(keyed), lambda k: k["span"])
