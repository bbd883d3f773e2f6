"""Personal data in texts by weak supervision.

Candidate spans come from strict and from loose patterns. Three labelers vote
on each: its pattern, a gazetteer and its context. Expectation-maximisation
over the votes of the whole corpus estimates how reliable each labeler is;
the labels it infers train a span classifier that decides on loose candidates.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stockflow.llm.folders import stored

_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
#: Two or more labels: up to a dot without a label after it, or any other character.
_DOMAIN = rf"{_HOST}++\.{_HOST}[A-Za-z0-9.-]*?(?=\.(?!{_HOST})|[^A-Za-z0-9.-]|\z)"

#: Matches of one pattern added up at a time.
PART = 200
#: kind: (pattern, whether the pattern alone is enough). Patterns that could
#: start anywhere in a run of characters start at its beginning, or where the
#: match before ended, so that long runs are read once. Only single characters
#: repeat without bound, as Java's matcher recurses for each round of a group.
PATTERNS = {
    "email": (rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_DOMAIN}", True),
    "ip": (r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", True),
    "card": (r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}(?![\x20-]?[0-9])", True),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", True),
    "hidden_email": (rf"(?<!{_LOCAL}){_LOCAL}++ ?[\[(]at[\])] ?{_HOST}++(?: ?[\[(]dot[\])] ?{_HOST}++){{1,5}}", False),
    "local_phone": (r"(?<![0-9+().-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])", False),
    "id_number": (r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", False),
}
_GAZETTEER = {
    "email": r"(?i)\.(com|org|net|edu|gov|io|co|de|fr|es|uk|example|test)$",
    "hidden_email": r"(?i)(com|org|net|edu|gov|io|co|de|fr|es|uk|example|test)$",
    "ip": r"^(?!0\.|255\.|127\.|1\.[0-9]\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+(1|7|2[07]|3[0-4]|36|39|4|5[1-8]|6[0-6]|8[1246]|9)",
    "local_phone": r"^\(?[2-9][0-9]{2}\)?[\x20.-][2-9]",
    "id_number": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
}
_CONTEXT = r"(?i)(mail|contact|write to|reach|phone|tel|call|fax|mobile|card|visa|pay|ssn|social|address|login|from|ip)\W*$"
_SPAN = "struct<kind:string,start:bigint,end:bigint,strict:boolean,votes:int>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, n - i, 1).cast("int") * (1 + i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    """Checks of a match that its pattern cannot express."""
    if kind == "ip":  # long digit runs are no numbers at all, so compare without leading zeros
        part = F.split(match, r"\.")
        return F.forall(part, lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        digits = _digits(match)
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _evaluated(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _candidates(text: Column, kind: str) -> Column:
    """Spans of one pattern with their votes.

    The pieces between matches and the matches themselves add up to each
    match's place in the text. They are added up in parts and the parts then put
    in place: adding to a long array copies it, so one pass over a text with
    many matches would take time with their square.
    """
    pattern, strict = PATTERNS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        match, first = piece["match"], state["at"] + F.length(piece["gap"])
        last = first + F.length(match)
        votes = (
            F.lit(1 if strict else 0)
            + match.rlike(_GAZETTEER[kind]).cast("int") * 2
            + F.substring(piece["gap"], -24, 24).rlike(_CONTEXT).cast("int") * 4
        )
        span = F.struct(
            F.lit(kind).alias("kind"), first.alias("start"), last.alias("end"), F.lit(strict).alias("strict"), votes.alias("votes")
        )
        found = F.when(match.isNotNull() & _valid(kind, match), F.array(span)).otherwise(F.array().cast(f"array<{_SPAN}>"))
        return F.struct(F.coalesce(last, first).alias("at"), F.concat(state["spans"], found).alias("spans"))

    def parts(pieces: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(pieces), F.lit(1)), F.lit(PART))
        return F.transform(firsts, lambda first: F.aggregate(F.slice(pieces, first, PART), start, add))

    def placed(parts: Column) -> Column:
        after = lambda ends, part: F.concat(ends, F.array(F.element_at(ends, -1) + part["at"]))
        places = F.aggregate(parts, F.array(F.lit(0).cast("long")), after)
        return F.flatten(F.zip_with(parts, F.slice(places, 1, F.size(parts)), moved))

    def moved(part: Column, place: Column) -> Column:
        return F.transform(part["spans"], lambda s: s.withField("start", s["start"] + place).withField("end", s["end"] + place))

    spans = _evaluated(_evaluated(pieces, parts), placed)
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def personal_share(counts: Iterable[Row], rounds: int = 50) -> dict[tuple[str, int], float]:
    """Chance that a candidate is personal data, per kind and votes.

    ``counts`` has ``kind``, ``votes`` (a bit per labeler) and ``n``. A
    two-class latent model with independent labelers is fitted by
    expectation-maximisation, strict patterns taken as certain, from the prior
    (ten candidates) that a labeler rarely votes for other text. Its inferred
    labels then fit the final classifier: naive Bayes over the votes and the kind.
    """
    rows = [(r["kind"], r["votes"], r["n"]) for r in counts]
    belief = {(k, v): 0.99 if v & 1 else 0.2 + 0.25 * (v >> 1 & 1) + 0.25 * (v >> 2) for k, v, _ in rows}
    for _ in range(rounds):
        weight = {c: sum(n * (belief[k, v] if c else 1 - belief[k, v]) for k, v, n in rows) + 10 for c in (0, 1)}
        hit = {
            (c, b): (sum(n * (belief[k, v] if c else 1 - belief[k, v]) for k, v, n in rows if v >> b & 1) + (5 if c else 1)) / weight[c]
            for c in (0, 1)
            for b in (1, 2)
        }

        def log_odds(votes: int, hit=hit) -> float:
            return sum(
                math.log(hit[1, b] / hit[0, b]) if votes >> b & 1 else math.log((1 - hit[1, b]) / (1 - hit[0, b])) for b in (1, 2)
            )

        belief = {(k, v): 0.99 if v & 1 else 1 / (1 + math.exp(-log_odds(v))) for k, v, _ in rows}
    share = {}
    for kind in {k for k, _, _ in rows}:
        own = [(v, n) for k, v, n in rows if k == kind]
        prior = (sum(n * belief[kind, v] for v, n in own) + 1) / (sum(n for _, n in own) + 2)
        for v, _ in own:
            share[kind, v] = 1 / (1 + math.exp(-log_odds(v)) * (1 - prior) / prior)
    return share


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find personal data in every text.

    Returns one row per document: ``doc_id`` and ``spans``, an array of
    ``kind``, ``start``, ``end`` (characters, end exclusive), ``strict`` and
    ``votes``, by kind in the order of ``PATTERNS`` and then by start. Matches
    of strict patterns are always kept, those of loose ones when the classifier
    finds them more likely personal than not and no strict match overlaps them. Null and empty texts have no
    spans; repeated rows are read each; an empty table gives no rows. Other
    columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    spans = F.concat(*[_candidates(text, kind) for kind in PATTERNS])
    found = stored(docs.select(F.col(id_column).alias("doc_id"), spans.alias("spans")), "personal-data")
    counts = found.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes").agg(F.count(F.lit(1)).alias("n"))
    share = personal_share(counts.collect())  # at most eight rows per kind
    likely = [f"{kind}:{votes}" for (kind, votes), p in share.items() if p > 0.5]
    chosen = F.array(*[F.lit(x) for x in likely]).cast("array<string>")
    strict = F.filter("spans", lambda s: s["strict"])
    found = found.withColumn("strict", strict)

    def reported(span: Column) -> Column:
        inside = F.exists("strict", lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))
        return span["strict"] | (F.array_contains(chosen, F.concat_ws(":", span["kind"], span["votes"])) & ~inside)

    keep = F.filter("spans", reported)
    return found.select("doc_id", keep.alias("spans"))
