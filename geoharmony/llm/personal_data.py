"""Personal data in texts: exact patterns, and a classifier for doubtful matches.

Patterns find candidates of each kind. Those that pass their kind's check are
personal data for certain. For the others, three labelers vote: the pattern
check, a gazetteer of prefixes, and the words before the match.
Expectation-maximisation estimates from all votes of the corpus how reliable
each labeler is, and the resulting labels train a naive Bayes classifier over
features of the match. Everything that touches texts is a Spark expression;
only counts of votes and features, whose number is fixed, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import log, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoharmony.session import materialize

CONTEXT = 24
EM_ROUNDS = 50
LABELERS = ("check", "gazetteer", "context")


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data is found.

    ``pattern`` must take time linear in the text: it starts at the beginning
    of a run of its signs, or where the last match ended, and never gives back
    what it took. ``hint`` is a cheap test that all texts with a match pass.
    """

    name: str
    hint: Callable[[Column], Column]
    pattern: str
    check: Callable[[Column], Column]
    gazetteer: str
    context: str


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the checksum of up to 19 digits ends in zero."""
    reverse = F.reverse(number)
    doubled = F.translate(reverse, "0123456789", "0246813579")
    digit = lambda i: F.coalesce(F.substring(doubled if i % 2 == 0 else reverse, i, 1).try_cast("int"), F.lit(0))
    return sum((digit(i) for i in range(2, 20)), digit(1)) % 10 == 0


def octets(address: Column) -> Column:
    """Whether all numbers between the dots are at most 255."""
    short = lambda part: F.regexp_replace(part, "^0+(?=.)", "")
    return F.forall(F.split(address, r"\."), lambda part: (F.length(short(part)) <= 3) & (F.substring(short(part), 1, 3).cast("int") <= 255))


KINDS = (
    Kind(
        "email",
        lambda text: F.contains(text, F.lit("@")),
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        r"\.(?:com|org|net|edu|gov|info|de|fr|es|uk)$",
        r"(?i)\b(?:e-?mail|mail|contact|write)\b",
    ),
    Kind(
        "ip",
        lambda text: F.contains(text, F.lit(".")) & text.rlike("[0-9]"),
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        octets,
        r"^(?!0|10\.|127\.|192\.168\.)",
        r"(?i)\b(?:ip|address|host|server|from)\b",
    ),
    Kind(
        "card",
        lambda text: text.rlike("[0-9]"),
        r"[0-9](?:[ -]?[0-9])++",
        lambda match: F.length(digits(match)).between(12, 19) & luhn(digits(match)),
        r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
        r"(?i)\b(?:card|visa|credit|debit|account|iban)\b",
    ),
    Kind(
        "phone",
        lambda text: F.contains(text, F.lit("+")),
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(digits(match)).between(9, 15),
        r"^\+(?:1|33|34|44|49)",
        r"(?i)\b(?:phone|tel|call|mobile|fax)\b",
    ),
    Kind(
        "secret",
        lambda text: text.rlike("[0-9]"),
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+",
        lambda match: F.lit(False),
        r"^(?:[0-9A-Fa-f]{32,}|AKIA|gh[pousr]_|sk[-_])",
        r"(?i)\b(?:token|key|secret|password|passwd|auth)\b",
    ),
)
CERTAIN = tuple(kind.name for kind in KINDS if kind.name != "secret")


def pieces(text: Column, kind: Kind) -> Column:
    """The text cut at the matches of a kind: structs of ``gap`` (text before a match) and ``match``, null in the last one."""
    text = F.coalesce(text, F.lit(""))
    whole = F.array(F.struct(text.alias("gap"), F.lit(None).cast("string").alias("match")))
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    cut = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), matches.alias("match"))
    return F.when(kind.hint(text), cut).otherwise(whole)


def matches(text: Column, kind: Kind) -> Column:
    """The matches of a kind as structs: its name, their number, the length of the gap before, the match and the characters before it."""
    return F.filter(
        F.transform(
            pieces(text, kind),
            lambda piece, i: F.struct(
                F.lit(kind.name).alias("kind"), i.alias("i"), F.length(piece["gap"]).alias("gap"), piece["match"].alias("match"), F.substring(piece["gap"], -CONTEXT, CONTEXT).alias("before")
            ),
        ),
        lambda piece: piece["match"].isNotNull(),
    )


def votes(kind: Kind, match: Column, before: Column) -> dict[str, Column]:
    """Each labeler's vote on a match: 1 for personal, 0 for not, null for no opinion."""
    return {
        "check": F.when(kind.check(match), 1).otherwise(0),
        "gazetteer": F.when(match.rlike(kind.gazetteer), 1).otherwise(0),
        "context": F.when(before.rlike(kind.context), 1),
    }


def features(kind: Kind, match: Column, before: Column) -> list[Column]:
    """Features of a match for the classifier, each with few values."""
    return [
        F.concat(F.lit(f"{kind.name} length "), F.least(F.length(digits(match)), F.lit(40)).cast("string")),
        F.concat(F.lit(f"{kind.name} grouped "), match.rlike("[ ().-]").cast("string")),
        F.concat(F.lit(f"{kind.name} letters "), match.rlike("[A-Za-z]").cast("string")),
        F.concat(F.lit(f"{kind.name} prefix "), match.rlike(kind.gazetteer).cast("string")),
        F.concat(F.lit(f"{kind.name} named "), before.rlike(kind.context).cast("string")),
        F.concat(F.lit(f"{kind.name} after "), F.regexp_extract(before, r"([=:#/.,]?)[\s\"']*$", 1)),
    ]


def by_kind(make: Callable[[Kind], Column]) -> Column:
    """The expression of the row's own ``kind``."""
    column = F.lit(None)
    for kind in KINDS:
        column = F.when(F.col("kind") == kind.name, make(kind)).otherwise(column)
    return column


def candidates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All matches in whole texts, and one row with a null ``kind`` for each document without any.

    Columns: ``row`` (a number for each input row), the id column, ``kind``,
    ``start`` and ``end`` in characters, ``match``, ``before`` (the characters
    before it) and ``certain`` (it passes its kind's check).
    """
    found = F.flatten(F.array(*(matches(F.col(text_column), kind) for kind in KINDS)))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column), found.alias("found"))
    rows = materialize(rows.select("row", id_column, F.explode_outer("found").alias("found")).select("row", id_column, "found.*"))
    end = F.expr("sum(gap + length(match)) over (partition by row, kind order by i)")
    placed = rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("match"))
    return placed.withColumn("certain", F.coalesce(by_kind(lambda kind: kind.check(F.col("match"))), F.lit(False)))


@dataclass
class SpanClassifier:
    """Prior log-odds per kind and the log-ratio of each feature value."""

    prior: dict[str, float]
    ratios: dict[str, float]

    def accepts(self, kind: Kind, match: Column, before: Column) -> Column:
        """Whether a match of the kind is personal data: certain ones always, others if the odds favour it."""
        known = [item for name, ratio in self.ratios.items() if name.startswith(kind.name + " ") for item in (F.lit(name), F.lit(ratio))]
        if not known:
            return kind.check(match)
        table = F.create_map(*known)
        odds = sum((F.coalesce(F.try_element_at(table, feature), F.lit(0.0)) for feature in features(kind, match, before)), F.lit(self.prior.get(kind.name, 0.0)))
        return kind.check(match) | (odds > 0)


def estimate_votes(counts: dict[tuple, int]) -> dict[tuple, float]:
    """Probability that a match is personal, for each pattern ``(kind, vote, vote, ...)``, by expectation-maximisation.

    The labelers are taken as independent given the truth; each has its own
    rates of votes for true and for false matches, estimated together with the
    share of true matches of each kind. The first guess is the mean vote.
    """
    opinions = lambda pattern: [vote for vote in pattern[1:] if vote is not None]
    truth = {pattern: (1 + sum(opinions(pattern))) / (2 + len(opinions(pattern))) for pattern in counts}
    for _ in range(EM_ROUNDS):
        weight = lambda side, keep: sum(n * (truth[p] if side else 1 - truth[p]) for p, n in counts.items() if keep(p))
        rates = {}
        for side in (True, False):
            total = weight(side, lambda p: True)
            for i, vote in {(i, p[i]) for p in counts for i in range(1, len(p))}:
                rates[side, i, vote] = (weight(side, lambda p: p[i] == vote) + 1) / (total + 3)
        share = {kind: (weight(True, lambda p: p[0] == kind) + 1) / (sum(n for p, n in counts.items() if p[0] == kind) + 2) for kind in {p[0] for p in counts}}
        for pattern in counts:
            true, false = (odds * prod(rates[side, i, vote] for i, vote in enumerate(pattern) if i) for side, odds in ((True, share[pattern[0]]), (False, 1 - share[pattern[0]])))
            truth[pattern] = true / (true + false)
    return truth


def train(found: DataFrame) -> SpanClassifier:
    """Learn from the votes on all candidates of a corpus; without candidates only certain matches are accepted later."""
    match, before = F.col("match"), F.col("before")
    described = found.where("kind is not null").select(
        "kind",
        *(by_kind(lambda kind, name=name: votes(kind, match, before)[name]).alias(name) for name in LABELERS),
        by_kind(lambda kind: F.array(*features(kind, match, before))).alias("features"),
    )
    counts = described.select("kind", *LABELERS, F.explode("features").alias("feature")).groupBy("kind", *LABELERS, "feature").count().collect()
    values = len(features(KINDS[0], match, before))
    patterns: dict[tuple, int] = {}
    for row in counts:
        patterns[tuple(row[:4])] = patterns.get(tuple(row[:4]), 0) + row["count"]
    truth = estimate_votes({pattern: n // values for pattern, n in patterns.items()})

    sums: dict[str, list[float]] = {}
    totals: dict[str, list[float]] = {}
    for row in counts:
        personal = truth[tuple(row[:4])] * row["count"]
        for sides, weight in ((sums.setdefault(row["feature"], [1.0, 1.0]), 1), (totals.setdefault(row["kind"], [1.0, 1.0]), values)):
            sides[0] += personal / weight
            sides[1] += (row["count"] - personal) / weight
    odds = {kind: log(sides[0] / sides[1]) for kind, sides in totals.items()}
    return SpanClassifier(odds, {feature: log(sides[0] / sides[1]) - odds[feature.split(" ")[0]] for feature, sides in sums.items()})


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data of every document.

    One row per input row: the id column and ``spans``, an array of ``start``,
    ``rank`` (of the kind), ``end``, ``kind`` and ``certain``, in this order.
    Null and empty texts have none.
    """
    found = materialize(candidates(docs, id_column, text_column))
    model = train(found)
    rank = by_kind(lambda kind: F.lit(KINDS.index(kind)))
    accepted = by_kind(lambda kind: model.accepts(kind, F.col("match"), F.col("before")))
    span = F.when(accepted, F.struct("start", rank.alias("rank"), "end", "kind", "certain"))
    return found.groupBy("row", id_column).agg(F.array_sort(F.collect_list(span)).alias("spans")).drop("row")


def mask_personal_data(text: Column, model: SpanClassifier) -> Column:
    """The text with every accepted match replaced by its kind in angle brackets; null stays null."""
    for kind in KINDS:
        text = mask_kind(text, kind, model)
    return text


def mask_kind(text: Column, kind: Kind, model: SpanClassifier) -> Column:
    """The text with the accepted matches of one kind replaced."""

    def kept(piece: Column) -> Column:
        match, before = piece["match"], F.substring(piece["gap"], -CONTEXT, CONTEXT)
        return F.concat(piece["gap"], F.when(match.isNull(), "").when(model.accepts(kind, match, before), f"<{kind.name}>").otherwise(match))

    # Inside the outer transform the text is a variable, so it is computed once however often it is used.
    whole = lambda text: F.when(kind.hint(text), F.array_join(F.transform(pieces(text, kind), kept), "")).otherwise(text)
    return F.transform(F.array(text), whole)[0]
