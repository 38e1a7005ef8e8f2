"""Personal data in text: fixed formats, and look-alikes chosen by boosted trees.

Fixed formats (e-mail and IP addresses, payment cards, international phone
numbers) are always spans. Generous generators propose further stretches: long
numbers and long codes. Trees score each by its format and by what stands before
it; those above a calibrated threshold become spans of their own kinds.

The trees learn from a bounded sample of the text at hand, by weak signals that are
no input of theirs, so that they find the same forms elsewhere. A number counts as
personal if a word for a phone, account or card introduces it; phone and card numbers
of the fixed formats show how such numbers look, too. A code counts as personal if
a credential word introduces it or if it begins as issued keys do. Other proposals,
and made-up dates, amounts and names of things, are examples of harmless ones.
What is introduced is a span in any case, also where a text has too little of it to
learn from. Trees become column expressions, so texts are only ever read by built-in
functions.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In front of a class that repeats: only where a run of it begins, or right after
# the last match. It changes no match, and long runs are read once.
_EMAIL_START = r"(?:(?<![A-Za-z0-9._%+-])|\G)"
_NUMBER_START = r"(?:(?<![0-9])|\G)"

#: Kind: pattern, and a quick test without which the pattern can't match.
BASE = {
    "email": (_EMAIL_START + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (_NUMBER_START + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){15}"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
}
PROPOSED = {
    # Six characters at least, up to the last digit before other text.
    "number": (
        _NUMBER_START + r"[0-9](?=[0-9\x20().-]{4,}?[0-9])(?:[\x20().-]*+[0-9])++",
        r"[0-9][0-9\x20().-]{4,}?[0-9]",
    ),
    "code": (
        r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])[A-Za-z0-9_]{16,}+",
        r"[A-Za-z0-9_]{16}",
    ),
}
KINDS = (*BASE, *PROPOSED)
#: Words that introduce a personal proposal, by its kind.
INTRODUCED = {
    "number": r"(?iU)(?<!\p{L})(?:(?:mobile |cell )?phone|t[eé]l[eé](?:phone|fono?)|tel|mobile|fax|call"
    r"|account|iban|konto|num[eé]ro de compte|n[uú]mero de cuenta|card|karten?|carte|tarjeta)"
    r"(?:nummer)?(?:\W+(?:number|no|nr|is))*\W*$",
    "code": r"(?i)(?:token|secret|password|passwd|api_?key)\W*$",
}
#: How keys of common services begin.
ISSUED_KEY = r"^(?:AKIA|ASIA|AIza|gh[opsu]_|glpat_|sk_live_|sk_test_|xox[abp]_)"
CONTEXT = 24
#: Elements, and characters of text, that are walked together.
_BLOCK = 256
_TEXT_BLOCK = 4096
_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def _with(value: Column, use) -> Column:
    """`use(value)` with `value` computed once, however often `use` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, start: Column, combine) -> Column:
    """For each place of an array, what `combine` makes of all values before it.

    Arrays can only grow by being copied, so this is done in blocks, then in each block."""

    def grown(values: Column, first: Column) -> Column:
        return F.aggregate(
            values, F.array(first), lambda done, v: F.concat(done, F.array(combine(F.element_at(done, -1), v)))
        )

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, start, combine))
        return _with(
            grown(totals, start),
            lambda heads: F.flatten(
                F.transform(
                    blocks, lambda block, i: F.slice(grown(block, F.get(heads, i)), F.lit(1), F.size(block))
                )
            ),
        )

    starts = F.sequence(F.lit(0), F.floor(F.size(values) / _BLOCK).cast("int"))
    return _with(F.transform(starts, lambda i: F.slice(values, i * _BLOCK + 1, F.lit(_BLOCK))), joined)


def _matches(text: Column, pattern: str, hint: str) -> Column:
    """Leftmost non-overlapping matches with their place in code points.

    The text between matches gives the places: each match begins after all gaps
    and matches before it."""
    none = F.expr(f"cast(array() as {_SPANS})")
    pieces = F.filter(
        F.zip_with(
            F.split(text, pattern, -1),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
            lambda gap, value: F.struct(
                F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT)).alias("before"),
                value.alias("value"),
            ),
        ),
        lambda piece: piece.value.isNotNull(),
    )

    def placed(pieces: Column) -> Column:
        lengths = F.transform(pieces, lambda p: p.gap + F.length(p.value))

        def span(piece: Column, before: Column) -> Column:
            start = before + piece.gap
            return F.struct(
                start.alias("start"), (start + F.length(piece.value)).alias("end"),
                piece.value.alias("value"), piece.before.alias("before"),
            )

        return F.zip_with(pieces, _running(lengths, F.lit(0), lambda total, own: total + own), span)

    found = text.contains(hint) if hint == "@" else text.rlike(hint)
    return F.when(found, _with(pieces, placed)).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the checksum of a card number holds."""

    def weighed(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        double = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(i % 2 == 1, double).otherwise(digit)

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + weighed(i)) % 10 == 0


def _is_valid(kind: str, span: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(span.value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return _with(
            _digits(span.value), lambda d: F.length(d).between(16, 19) & _luhn(d)
        )
    if kind == "phone":
        return F.length(_digits(span.value)).between(8, 15)
    return F.lit(True)


def _features(span: Column) -> list[Column]:
    """Format of a proposed span and what stands before it, as numbers. Nothing here
    tells whether a word or a known beginning marks the span as personal."""
    value, before = span.value, span.before
    return [
        F.length(value),
        F.length(_digits(value)),
        F.length(F.regexp_replace(value, "[0-9A-Za-z]", "")),
        F.size(F.array_distinct(F.split(value, ""))),
        F.length(F.regexp_replace(value, "[^A-Z]", "")),
        F.length(F.regexp_replace(value, "[^AEIOUaeiou]", "")),
        F.array_max(F.transform(F.split(value, "[^A-Za-z]+"), F.length)),
        F.array_max(F.transform(F.split(value, "[^0-9]+"), F.length)),
        before.rlike(r"(?i)(?:version|page|figure|section|chapter|isbn|no|year)\W*$").cast("int"),
        before.rlike(r"[A-Za-z0-9_+]$").cast("int"),
    ]


def _harmless(kind: str) -> list[str]:
    """Made-up values of the same length that are nobody's: dates, spans of years and
    amounts; names of files, variables and chapters."""
    if kind == "number":
        dates = [f"{1950 + 7 * i % 90}-{1 + i % 12:02}-{1 + i % 28:02}" for i in range(60)]
        turned = [f"{1 + i % 28}.{1 + i % 12}.{1950 + 11 * i % 90}" for i in range(60)]
        years = [f"{1800 + 3 * i}-{1810 + 3 * i}" for i in range(60)]
        return dates + turned + years + [f"{1 + i % 900}.{i * 37 % 1000:03}.000" for i in range(60)]
    words = ("report", "chapter", "figure", "version", "customer", "table", "final", "summary", "index", "value")
    return [f"{a}_{b}_{(7 * i + k) % 2030}" for i, a in enumerate(words) for k, b in enumerate(words) for _ in range(2)]


@dataclass
class BoostedTrees:
    """Trees of two levels: (feature, cut, ((feature, cut, low, high), (…))).
    Their sum is a log-odds; spans at or above `threshold` are personal data.
    `precision` is the share of personal ones among the examples so chosen that the
    trees were not fitted on."""

    trees: list[tuple]
    threshold: float
    precision: float | None = None

    @classmethod
    def fit(
        cls, x: np.ndarray, y: np.ndarray, rounds: int = 20, rate: float = 0.4, precision: float = 0.9
    ) -> BoostedTrees:
        """Boosts on two thirds of the rows. The threshold is the lowest score of a
        personal one among the rest from which on `precision` of them are personal."""
        x, y = np.asarray(x, float), np.asarray(y, float)
        held = np.arange(len(y)) % 3 == 2
        if not len(y) or not 0 < y[~held].sum() < (~held).sum():
            return cls([], float("inf"))
        score, trees = np.zeros(len(y)), []
        for _ in range(rounds):
            chance = 1 / (1 + np.exp(-score))
            slope, curve = np.where(held, 0, y - chance), np.where(held, 0, chance * (1 - chance))
            feature, cut = _best_cut(x, slope, curve, np.ones(len(y), bool))
            sides = []
            for side in (x[:, feature] <= cut, x[:, feature] > cut):
                below, at = _best_cut(x, slope, curve, side)
                leaves = []
                for leaf in (side & (x[:, below] <= at), side & (x[:, below] > at)):
                    step = round(float(rate * slope[leaf].sum() / (curve[leaf].sum() + 1)), 6)
                    score[leaf] += step
                    leaves.append(step)
                sides.append((below, at, *leaves))
            trees.append((feature, cut, tuple(sides)))
        ranked, personal = np.sort(score[held]), np.sort(score[held & (y == 1)])
        for cut in np.unique(personal):
            chosen = len(ranked) - np.searchsorted(ranked, cut)
            right = len(personal) - np.searchsorted(personal, cut)
            if right >= precision * chosen:
                return cls(trees, float(cut) - 1e-6, float(right / chosen))
        return cls(trees, float("inf"))

    def chooses(self, features: list[Column]) -> Column:
        """The trees as one column expression."""
        if not self.trees or np.isinf(self.threshold):
            return F.lit(False)

        def choice(feature: int, cut: float, low: Column, high: Column) -> Column:
            return F.when(features[feature] <= cut, low).otherwise(high)

        total = F.lit(0.0)
        for feature, cut, sides in self.trees:
            low, high = (choice(f, c, F.lit(a), F.lit(b)) for f, c, a, b in sides)
            total = total + choice(feature, cut, low, high)
        return total >= self.threshold


def _best_cut(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, rows: np.ndarray):
    best = (-1.0, 0, 0.0)
    for feature in range(x.shape[1]):
        for cut in np.unique(x[rows, feature])[:-1]:
            low, high = rows & (x[:, feature] <= cut), rows & (x[:, feature] > cut)
            gain = sum(slope[s].sum() ** 2 / (curve[s].sum() + 1) for s in (low, high))
            best = max(best, (float(gain), feature, float(cut)))
    return best[1:]


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda other: (other.start < span.end) & (span.start < other.end))


def _proposals(docs: DataFrame, text: str, column: str = "found") -> DataFrame:
    """`docs` with the spans of each base kind and the proposals of each generator."""
    whole = F.coalesce(F.col(text), F.lit(""))
    found = F.struct(
        *(
            F.filter(_matches(whole, *BASE[kind]), lambda s: _is_valid(kind, s)).alias(kind)
            for kind in BASE
        ),
        *(_matches(whole, *PROPOSED[kind]).alias(kind) for kind in PROPOSED),
    )
    return docs.withColumn(column, found)


def _all_base(found: Column) -> Column:
    return F.concat(*(found[kind] for kind in BASE))


def _examples(rows: DataFrame, kind: str) -> DataFrame:
    """(span, personal) from the proposals of the drawn documents and the made-up ones."""
    found, introduced = F.col("found"), INTRODUCED[kind]

    def weakly(span: Column) -> Column:
        signal = span.before.rlike(introduced)
        return signal | span.value.rlike(ISSUED_KEY) if kind == "code" else signal

    # The trees never decide on a proposal that touches a base span.
    proposals = F.filter(found[kind], lambda s: ~_overlaps(s, _all_base(found)))
    labelled = F.transform(proposals, lambda s: F.struct(s.alias("span"), weakly(s).alias("personal")))
    if kind == "number":
        known = F.transform(
            F.concat(found.phone, found.card),
            lambda s: F.struct(
                s.withField("value", F.regexp_replace(s.value, r"^\+", "")).alias("span"), F.lit(True).alias("personal")
            ),
        )
        labelled = F.concat(labelled, known)
    made = rows.sparkSession.createDataFrame([(value,) for value in _harmless(kind)], "value string")
    nobody = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.col("value"), F.lit(" ").alias("before"))
    return rows.select(F.explode(labelled).alias("e")).select("e.span", "e.personal").unionAll(
        made.select(nobody.alias("span"), F.lit(False).alias("personal"))
    )


def train_on(
    docs: DataFrame, text: str = "text", documents: int = 4000, examples: int = 20_000
) -> dict[str, BoostedTrees]:
    """Trees per generator, fitted on the driver from at most `examples` different
    examples in about `documents` documents, both drawn by hashes, so that the same
    documents give the same trees. Copies of a text count once."""
    share = documents / max(1, docs.count())
    drawn = docs.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < 1_000_000 * share)
    rows = _proposals(drawn.select(text).distinct(), text)
    models = {}
    for kind in PROPOSED:
        found = _examples(rows, kind).select(F.array(*_features(F.col("span"))).alias("x"), "span.value", "personal")
        drawn = found.distinct().orderBy(F.xxhash64("value"), "x", "personal").limit(examples)
        sample = [(tuple(r["x"]), r["personal"]) for r in drawn.collect()]
        models[kind] = BoostedTrees.fit([x for x, _ in sample], [y for _, y in sample])
    return models


def personal_spans(
    docs: DataFrame, models: dict[str, BoostedTrees], text: str = "text"
) -> DataFrame:
    """`docs` with `spans` (in place of any column of that name): an array per kind, in
    the order of KINDS, of structs (start, end) in code points, end exclusive. Null
    texts have none.

    A proposal that touches a span of an earlier kind is dropped."""

    def is_personal(kind: str, span: Column) -> Column:
        return models[kind].chooses(_features(span)) | span.before.rlike(INTRODUCED[kind])

    def places(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end")))

    column = f"found_{uuid.uuid4().hex[:8]}"
    rows = _proposals(docs, text, column)
    taken, chosen = _all_base(F.col(column)), []
    for kind in PROPOSED:
        own = F.filter(
            F.col(f"{column}.{kind}"),
            lambda s: is_personal(kind, s) & ~_overlaps(s, taken),
        )
        chosen.append(places(own).alias(kind))
    spans = F.struct(*(places(F.col(f"{column}.{kind}")).alias(kind) for kind in BASE), *chosen)
    return rows.withColumn("spans", spans).drop(column)


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets. Spans that
    overlap become one."""
    tagged = F.sort_array(
        F.concat(
            *(
                F.transform(
                    spans[kind],
                    lambda s: F.struct(
                        s.start.alias("start"), s.end.alias("end"), F.lit(kind).alias("kind")
                    ),
                )
                for kind in KINDS
            )
        )
    )

    def rebuild(tagged: Column, blocks: Column, ends: Column) -> Column:
        def between(begin: Column, end: Column) -> Column:
            """A part of the text, cut from the blocks that hold it."""
            first = F.floor(begin / _TEXT_BLOCK).cast("int")
            count = F.floor(F.greatest(end - 1, begin) / _TEXT_BLOCK).cast("int") - first + 1
            held = F.array_join(F.slice(blocks, first + 1, count), "")
            return F.substring(held, begin - first * _TEXT_BLOCK + 1, F.greatest(end - begin, F.lit(0)))

        def piece(s: Column, done: Column) -> Column:
            tag = F.concat(F.lit("<"), s.kind, F.lit(">"))
            return F.concat(between(done, s.start), F.when(s.start >= done, tag).otherwise(""))

        last = F.array_max(F.transform(tagged, lambda e: e.end))
        return F.concat(F.array_join(F.zip_with(tagged, ends, piece), ""), between(last, F.length(text)))

    starts = F.sequence(F.lit(0), F.floor(F.length(text) / _TEXT_BLOCK).cast("int"))
    blocks = F.transform(starts, lambda i: F.substring(text, i * _TEXT_BLOCK + 1, F.lit(_TEXT_BLOCK)))

    def clean(tagged: Column) -> Column:
        ends = _running(F.transform(tagged, lambda e: e.end), F.lit(0), lambda most, end: F.greatest(most, end))
        return _with(blocks, lambda b: _with(ends, lambda e: rebuild(tagged, b, e)))

    return F.when(F.size(tagged) > 0, _with(tagged, clean)).otherwise(text)
