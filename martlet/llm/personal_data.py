"""Personal data in texts, by weak supervision, as Spark expressions only.

Patterns propose spans.  Labelers then vote on each: the strict pattern, a
check of the value (checksum, number ranges), a gazetteer (top-level domains,
card issuers, dialling codes) and the words before it.  None is always right,
so expectation-maximisation estimates from the pattern of agreement alone how
reliable each is, which gives every combination of votes a probability.  A
naive Bayes classifier trained on these decides about spans that the strict
patterns do not settle.

Only counts of vote combinations reach the Spark driver: at most a few
hundred rows, whatever the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")
LABELERS = ("pattern", "value", "gazetteer", "context")

DOMAINS = "com org net edu gov io info biz eu de fr es uk us ch at it nl be pl se no dk fi ie pt ca au jp br mx ar cl".split()
DIAL_CODES = "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 54 55 56 57 61 64 81 82 86 90 91".split()
WORDS_BEFORE = {
    "email": "mail|write|contact|correo|courriel|schreib",
    "ip": "address|server|host|login|from",
    "card": "card|visa|master|credit|carte|karte|tarjeta",
    "phone": "phone|call|tel|mobile|fax|whatsapp|anruf",
    "secret": "token|secret|passw|key",
}
WORDS_AGAINST = r"version|isbn|order|token|section|\bno\.?$|#$"


@dataclass(frozen=True)
class Proposal:
    """A pattern that proposes spans of a kind in texts that meet ``gate``."""

    kind: str
    strict: bool
    gate: str
    pattern: str


# Possessive quantifiers keep matching linear; they change no match, since what follows each run is not in it.
PROPOSALS = (
    Proposal("email", True, "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Proposal("ip", True, r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    Proposal("card", True, r"[0-9](?:[ -]?[0-9]){11}", r"[0-9](?:[ -]?[0-9])++"),
    Proposal("phone", True, r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
    Proposal("email", False, r"[\[(]at[\])]", r"\b[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"),
    Proposal("phone", False, r"[0-9]{3}[ .-][0-9]{4}", r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])"),
    Proposal("secret", False, r"(?i)(?:token|secret|passw(?:or)?d|key)['\"]? ?[:=]", r"(?<=[:=] ?['\"]?)(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{16,}+"),
)
CHUNK = 200  # matches of a text that are handled at a time
BLOCK = 4096  # characters of a text that are cut at a time
SPAN = "struct<start:int,kind:int,end:int,strict:boolean,votes:array<int>,shape:int>"


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _scanned(
    items: Column, zero: Column, add: Callable[[Column, Column], Column], emit: Callable[[Column, Column], Column], returns: str
) -> Column:
    """For every item the array ``emit(sum, item)``, all joined; ``sum`` adds up the items before it.

    An array grows only by copying it.  So the items are taken in chunks, whose
    own sums come first, and a text with very many of them takes little longer
    for each.
    """

    def in_chunks(chunks: Column) -> Column:
        def joined(sums: Column) -> Column:
            def of_chunk(chunk: Column, i: Column) -> Column:
                start = F.struct(
                    F.when(i > 0, sums[i - 1]).otherwise(zero).alias("sum"), F.array().cast(returns).alias("all")
                )
                return F.aggregate(
                    chunk, start,
                    lambda seen, x: F.struct(add(seen["sum"], x).alias("sum"), F.concat(seen["all"], emit(seen["sum"], x)).alias("all")),
                    lambda seen: seen["all"],
                )

            return F.flatten(F.transform(chunks, of_chunk))

        start = F.struct(zero.alias("sum"), F.array().cast("array<int>").alias("all"))
        sums = F.aggregate(
            chunks, start,
            lambda seen, chunk: _named(
                F.aggregate(chunk, seen["sum"], add), lambda x: F.struct(x.alias("sum"), F.concat(seen["all"], F.array(x)).alias("all"))
            ),
            lambda seen: seen["all"],
        )
        return _named(sums, joined)

    def cut(all_items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_items), F.lit(1)), F.lit(CHUNK))
        return _named(F.transform(starts, lambda at: F.slice(all_items, at, F.lit(CHUNK))), in_chunks)

    return _named(items, cut)


def _found(text: Column, proposal: Proposal) -> Column:
    """Matches of a pattern in order, with their place and the text since the match before."""
    between = F.split(text, proposal.pattern, -1)
    matched = F.regexp_extract_all(text, F.lit(proposal.pattern), F.lit(0))

    def place(at: Column, pair: Column) -> Column:
        first = at + F.length(pair["between"])
        last = first + F.length(pair["value"])
        return F.array(F.struct(
            first.alias("start"), last.alias("end"), pair["value"].alias("value"), F.right(pair["between"], F.lit(30)).alias("before")
        ))

    pairs = _named(matched, lambda all_: F.zip_with(
        all_, F.slice(between, F.lit(1), F.size(all_)), lambda m, b: F.struct(m.alias("value"), b.alias("between"))
    ))
    return _scanned(
        pairs, F.lit(0), lambda at, pair: at + F.length(pair["between"]) + F.length(pair["value"]), place,
        "array<struct<start:int,end:int,value:string,before:string>>",
    )


def _valid(kind: str, value: Column) -> Column:
    """Whether a value can be what its form says."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "secret":
        return value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return F.lit(True)


def _known(kind: str, value: Column) -> Column:
    """Whether a gazetteer lists the part of the value that tells its origin."""
    if kind == "email":
        return F.lower(F.regexp_extract(value, r"([A-Za-z0-9-]+)$", 1)).isin(DOMAINS)
    if kind == "card":
        return value.rlike("^(?:4|5[1-5]|3[47]|6011)")
    if kind == "phone":
        return value.rlike(rf"^\+(?:{'|'.join(DIAL_CODES)})[^0-9]")
    if kind == "secret":
        return value.rlike("^(?:AKIA|gh[a-z]_|sk-|xox)|^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$")
    return ~value.rlike(r"^0|\.0\.0$")


def _voted(proposal: Proposal) -> Callable[[Column], Column]:
    """A function from a match of the proposal's pattern to a span with its votes."""

    def vote(m: Column) -> Column:
        before = F.lower(m["before"])
        votes = [
            F.lit(int(proposal.strict)),
            F.when(_valid(proposal.kind, m["value"]), 1).otherwise(-1),
            F.when(_known(proposal.kind, m["value"]), 1).otherwise(0),
            F.when(before.rlike(WORDS_BEFORE[proposal.kind]), 1).when(before.rlike(WORDS_AGAINST), -1).otherwise(0),
        ]
        return F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(proposal.kind)).alias("kind"), m["end"].alias("end"),
            F.lit(proposal.strict).alias("strict"), F.array(*votes).alias("votes"),
            F.least(F.lit(5), (F.length(m["value"]) / 6).cast("int")).alias("shape"),
        )

    return vote


def candidates(text: Column) -> Column:
    """All proposed spans of a text with their votes: 1 for, -1 against, 0 undecided."""
    none = F.array().cast(f"array<{SPAN}>")
    found = [
        F.when(text.rlike(p.gate), F.transform(_found(text, p), _voted(p)).cast(f"array<{SPAN}>")).otherwise(none)
        for p in PROPOSALS
    ]
    return F.coalesce(F.concat(*found), none)


def estimate(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a span with given votes is right, by expectation-maximisation over vote combinations.

    Each labeler has its own distribution of votes on right and on wrong
    spans.  The first guess is the share of votes in favour.
    """
    right = {votes: (1 + sum(v > 0 for v in votes)) / (2 + sum(v != 0 for v in votes)) for votes in counts}
    for _ in range(rounds):
        total = [1e-9, 1e-9]
        table: list[dict] = [defaultdict(lambda: 0.5), defaultdict(lambda: 0.5)]
        for votes, n in counts.items():
            for side, weight in enumerate((n * (1 - right[votes]), n * right[votes])):
                total[side] += weight
                for labeler, vote in enumerate(votes):
                    table[side][labeler, vote] += weight
        for votes in counts:
            odds = math.log(total[1] / total[0])
            for labeler, vote in enumerate(votes):
                odds += math.log(table[1][labeler, vote] / (total[1] + 1.5)) - math.log(table[0][labeler, vote] / (total[0] + 1.5))
            right[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return right


def learn_spans(docs: DataFrame) -> dict[str, float]:
    """Weights of the span classifier: log-odds per feature, learned from all spans in ``docs``."""
    spans = docs.select(F.explode(candidates(F.col("text"))).alias("s"))
    rows = spans.groupBy("s.kind", "s.votes", "s.shape").count().collect()  # a few hundred combinations at most
    by_kind: dict[int, dict[tuple[int, ...], int]] = defaultdict(lambda: defaultdict(int))
    for row in rows:
        by_kind[row["kind"]][tuple(row["votes"])] += row["count"]
    right = {kind: estimate(counts) for kind, counts in by_kind.items()}
    seen: dict[str, list[float]] = defaultdict(lambda: [1.0, 1.0])
    for row in rows:
        p = right[row["kind"]][tuple(row["votes"])]
        for feature in feature_names(row["kind"], row["votes"], row["shape"]):
            seen[feature][0] += row["count"] * (1 - p)
            seen[feature][1] += row["count"] * p
    prior = {k: math.log(seen[f"{k}"][1] / seen[f"{k}"][0]) for k in by_kind}
    return {f: math.log(b / a) - (prior[int(f.split("|")[0])] if "|" in f else 0.0) for f, (a, b) in seen.items()}


def feature_names(kind: int, votes: list[int], shape: int) -> list[str]:
    """Features of a span: its kind, and each vote and its length within the kind."""
    return [f"{kind}", f"{kind}|shape{shape}", *(f"{kind}|{name}{vote}" for name, vote in zip(LABELERS, votes))]


def with_spans(rows: DataFrame, text: str, weights: dict[str, float]) -> DataFrame:
    """``rows`` with the column ``spans``: valid strict ones, and others that the classifier accepts.

    A span that overlaps a valid strict one is not added.  The steps are
    columns of their own, so that Spark computes each of them once.
    """
    table = F.create_map(*(F.lit(x) for item in (weights or {"": 0.0}).items() for x in item))

    def likely(s: Column) -> Column:
        kind = s["kind"].cast("string")
        names = [kind, F.concat(kind, F.lit("|shape"), s["shape"].cast("string"))]
        names += [F.concat(kind, F.lit(f"|{name}"), s["votes"][i].cast("string")) for i, name in enumerate(LABELERS)]
        return sum((F.coalesce(table[name], F.lit(0.0)) for name in names), F.lit(0.0)) > 0

    def meets(s: Column, t: Column) -> Column:
        return (t["start"] < s["end"]) & (s["start"] < t["end"])

    def free(s: Column) -> Column:
        return ~F.exists("stretches", lambda all_: meets(s, all_) & F.exists(all_["spans"], lambda t: meets(s, t)))

    def stretch(spans: Column) -> Column:
        return F.struct(
            F.element_at(spans, 1)["start"].alias("start"), F.array_max(F.transform(spans, lambda t: t["end"])).alias("end"), spans.alias("spans")
        )

    proposed = rows.select(*rows.columns, candidates(F.col(text)).alias("proposed"))
    settled = proposed.withColumn("strict_spans", F.array_sort(F.filter("proposed", lambda s: s["strict"] & (s["votes"][1] == 1))))
    starts = F.filter(F.sequence(F.lit(1), F.size("strict_spans") + 1, F.lit(CHUNK)), lambda at: at <= F.size("strict_spans"))
    settled = settled.withColumn("stretches", F.transform(starts, lambda at: stretch(F.slice("strict_spans", at, F.lit(CHUNK)))))
    more = F.filter("proposed", lambda s: ~s["strict"] & free(s) & likely(s))
    return settled.withColumn("spans", F.array_sort(F.concat("strict_spans", more))).drop("proposed", "strict_spans", "stretches")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of e-mail addresses, IP addresses, card and phone numbers, and secrets in every document.

    Returns one row per row of ``docs``: ``doc_id`` and ``spans``, an array of
    structs in order of ``start`` with ``kind`` (its place in ``KINDS``),
    ``end`` (exclusive; both in characters) and ``strict`` (found by a strict
    pattern and valid, whatever the classifier says).  A null or empty text
    has none.  Other columns are not read.
    """
    return with_spans(docs.select("doc_id", "text"), "text", learn_spans(docs)).select("doc_id", "spans")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    size = F.length(text)

    def from_blocks(blocks: Column) -> Column:
        def piece(start: Column, end: Column) -> Column:
            """Characters ``start`` to ``end``; Spark counts them from the start of a text, so from that of a block."""
            first, last = F.floor(start / BLOCK).cast("int"), F.floor(end / BLOCK).cast("int")
            near = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
            return F.substring(near, start % BLOCK + 1, end - start)

        def cut(at: Column, s: Column) -> Column:
            return F.when(s["start"] >= at, F.array(piece(at, s["start"]), names[s["kind"]])).otherwise(F.array().cast("array<string>"))

        last = F.array_max(F.transform(spans, lambda s: s["end"]))
        parts = _scanned(spans, F.lit(0), lambda at, s: F.greatest(at, s["end"]), cut, "array<string>")
        return F.array_join(F.concat(parts, F.array(piece(last, size))), "")

    blocks = F.transform(F.sequence(F.lit(1), F.greatest(size, F.lit(1)), F.lit(BLOCK)), lambda at: F.substring(text, at, F.lit(BLOCK)))
    return F.when(F.size(spans) > 0, _named(blocks, from_blocks)).otherwise(text)


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; ``n_chars``, if there is one, follows.

    All rows and columns are returned; a null text stays null.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("whole"))
    found = with_spans(rows, "whole", learn_spans(docs)).select("row", redact(F.col("whole"), F.col("spans")).alias("text"))
    changed = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(changed.alias("row")).select("row.*")
