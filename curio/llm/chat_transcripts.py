"""Roles and canonical turns recovered from plain-text transcripts.

A transcript is lines of text in which speakers are marked in many ways, or not
at all. A hidden Markov model over the lines has the speakers' roles as states.
What it sees of a line is its speaker marker and a few features: length,
question mark, place after a blank line. The most probable path of roles
(Viterbi) joins lines to turns, which are then written in one canonical form.

The model is counted from labelled turns by a distributed aggregation and has
less than a hundred numbers.

A long transcript may come in parts. What a part does to the probabilities of a path
is a small matrix, whatever its length, so parts are read side by side and only the
matrices are followed in order; the roles are those of the transcript as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from curio.session import run_dir

ROLES = ("system", "user", "assistant")
#: Usual names of speakers, by role.
SPEAKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "question", "q", "customer", "me"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "agent", "model"),
}
_NAMES = "|".join(sorted((n for names in SPEAKERS.values() for n in names), key=len, reverse=True))
#: A name in brackets, before a colon, or alone on a line under heading marks.
_MARKER = regex.compile(
    rf"\s*(?:[\[<]\|?(?P<name>{_NAMES})\|?[\]>]:?|[#*]*\s*(?P<name>{_NAMES})\s*\*{{0,2}}[:>]\*{{0,2}}"
    rf"|[#*]+\s*(?P<name>{_NAMES})[\s*]*$)\s*",
    regex.IGNORECASE,
)
_ROLE_OF = {name: role for role, names in SPEAKERS.items() for name in names}
#: Probability that a marker names the role that speaks.
MARKER_TRUST = 0.98


def read_line(line: str) -> tuple[str | None, str]:
    """The role that a line's marker names, and the rest of the line."""
    match = _MARKER.match(line)
    if match is None:
        return None, line
    return _ROLE_OF[match["name"].lower()], line[match.end() :]


def features(text: str, after_blank: bool) -> int:
    """One number for the features of a line without its marker: 0 to 15."""
    size = 0 if len(text) < 40 else 1 if len(text) < 120 else 2 if len(text) < 300 else 3
    return size * 4 + 2 * text.rstrip().endswith("?") + after_blank


def read_lines(transcript: str | None) -> tuple[list[tuple[str | None, int]], list[str]]:
    """(marker, features) of each line that has text, and the texts, which keep the
    blank lines after them. A marker alone on a line names the speaker of the next."""
    own, texts, after_blank, heading = [], [], False, None
    for line in (transcript or "").split("\n"):
        if not line.strip():
            after_blank = True
            if texts:
                texts[-1] += "\n"
            continue
        marker, text = read_line(line)
        if marker is not None and not text:
            heading = marker
            continue
        own.append((marker or heading, features(text, after_blank)))
        texts.append(text)
        after_blank, heading = False, None
    return own, texts


def _only(role: int) -> np.ndarray:
    """Log-probabilities where `role` is certain."""
    return np.where(np.arange(len(ROLES)) == role, 0.0, -np.inf)


@dataclass
class RoleModel:
    """Log-probabilities over ROLES: of the first turn, of the next turn's role by
    the last one's, of a further line in the same turn, and of a line's features."""

    first: np.ndarray = field(default_factory=lambda: np.log([0.2, 0.7, 0.1]))
    follows: np.ndarray = field(
        default_factory=lambda: np.log([[0.01, 0.98, 0.01], [0.01, 0.04, 0.95], [0.01, 0.95, 0.04]])
    )
    stays: np.ndarray = field(default_factory=lambda: np.log([0.5, 0.5, 0.7]))
    seen: np.ndarray = field(default_factory=lambda: np.log(np.full((3, 16), 1 / 16)))

    def _steps(self, lines: list[tuple[str | None, int]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each line: log-probabilities of its role by that of the line before, and
        of what is seen of it by its role. A marked line begins a turn; any other goes
        on or begins one."""
        turn = self.follows + np.log1p(-np.exp(self.stays))[:, None]
        unmarked = np.where(np.eye(len(ROLES), dtype=bool), self.stays[:, None], turn)
        doubt = np.log((1 - MARKER_TRUST) / 2)
        for marker, feature in lines:
            if marker is None:
                yield unmarked, self.seen[:, feature]
            else:
                named = np.arange(len(ROLES)) == ROLES.index(marker)
                yield turn, self.seen[:, feature] + np.where(named, np.log(MARKER_TRUST), doubt)

    def decode(
        self, lines: list[tuple[str | None, int]], before: int | None = None, after: int | None = None
    ) -> np.ndarray:
        """The most probable role of each line, given its marker and features; for a part
        of a transcript, between the role `before` it and that of its last line, `after`."""
        back = np.zeros((len(lines), len(ROLES)), np.int8)
        score = self.first if before is None else _only(before)
        for i, (change, seen) in enumerate(self._steps(lines)):
            if i or before is not None:
                ways = score[:, None] + change
                back[i] = ways.argmax(axis=0)
                score = ways.max(axis=0)
            score = score + seen
        path = np.zeros(len(lines), np.int8)
        if lines:
            path[-1] = score.argmax() if after is None else after
            for i in range(len(lines) - 1, 0, -1):
                path[i - 1] = back[i, path[i]]
        return path

    def passage(self, lines: list[tuple[str | None, int]]) -> np.ndarray:
        """Log-probability of the best path through `lines` from each role before them to
        each role of the last line. A last row and column stand for no line yet."""
        none_yet = len(ROLES)
        through = np.full((none_yet + 1, none_yet + 1), -np.inf)
        if not lines:
            np.fill_diagonal(through, 0)
            return through
        scores = np.array([_only(role) for role in range(len(ROLES))])
        start = None
        for change, seen in self._steps(lines):
            scores = (scores[:, :, None] + change).max(axis=1) + seen
            start = (self.first if start is None else (start[:, None] + change).max(axis=0)) + seen
        through[:none_yet, :none_yet], through[none_yet, :none_yet] = scores, start
        return through

    def turns(
        self, transcript: str | None, before: int | None = None, after: int | None = None
    ) -> list[tuple[str, str]]:
        """(role, text) of each turn. A marker always begins a turn; lines without
        one belong to the turn before unless the role changes."""
        own, texts = read_lines(transcript)
        turns: list[tuple[str, list[str]]] = []
        for (marker, _), text, state in zip(own, texts, self.decode(own, before, after)):
            role = ROLES[state]
            if marker is not None or not turns or turns[-1][0] != role:
                turns.append((role, []))
            turns[-1][1].append(text)
        return [(role, "\n".join(lines).strip()) for role, lines in turns]


def render(turns: list[tuple[str, str]]) -> str:
    """Canonical form: `<|role|>`, the turn's text and `<|end|>`, each on lines of
    their own. The marks inside a text are broken up, so that none can be forged."""
    return "".join(
        f"<|{role}|>\n{text.replace('<|', '< |')}\n<|end|>\n" for role, text in turns
    )


def train_on(turns: DataFrame, span: int = 1000) -> RoleModel:
    """A model counted over all labelled `turns` (conv_id, turn, role, text).

    Rows with a null or unknown role, text or turn are no examples. Successions are
    counted within stretches of `span` turns, so no conversation is too long."""
    known = turns.where(F.col("role").isin(*ROLES) & F.col("text").isNotNull() & F.col("turn").isNotNull())
    stretch = Window.partitionBy("conv_id", F.floor(F.col("turn") / span)).orderBy("turn", "role", "text")
    rows = known.select("role", "text", F.lag("role").over(stretch).alias("last"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, follows, stays, seen = (np.zeros(s) for s in (3, (3, 3), (3, 2), (3, 16)))
        for batch in batches:
            for row in batch.to_pylist():
                role = ROLES.index(row["role"])
                if row["last"] is None:
                    first[role] += 1
                else:
                    follows[ROLES.index(row["last"]), role] += 1
                blank, lines = False, 0
                for line in row["text"].split("\n"):
                    if line.strip():
                        seen[role, features(read_line(line)[1], blank)] += 1
                        lines += 1
                    blank = not line.strip()
                stays[role] += max(0, lines - 1), 1
        counts = np.concatenate([c.ravel() for c in (first, follows, stays, seen)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(counts))), pa.array(counts)], ["cell", "times"]
        )

    counts = np.ones(3 + 9 + 6 + 48)
    summed = rows.mapInArrow(count, "cell long, times double").groupBy("cell").sum("times")
    for cell, times in summed.collect():
        counts[cell] += times
    shares = [
        c / c.sum(axis=-1, keepdims=True)
        for c in (
            counts[:3], counts[3:12].reshape(3, 3), counts[12:18].reshape(3, 2),
            counts[18:].reshape(3, 16),
        )
    ]
    return RoleModel(
        np.log(shares[0]), np.log(shares[1]), np.log(shares[2][:, 0]), np.log(shares[3])
    )


def parse_transcripts(
    transcript: Column, model: RoleModel, before: Column | None = None, after: Column | None = None
) -> Column:
    """Struct (roles, chat) of each transcript: its turns' roles and canonical text.
    A null or blank transcript has no turns. `before` and `after` are, for a part of a
    longer one, the numbers in ROLES that its path comes from and ends with, or null."""

    @F.arrow_udf(
        StructType([StructField("roles", ArrayType(StringType())), StructField("chat", StringType())])
    )
    def parse(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            turns = [model.turns(*row) for row in zip(*(c.to_pylist() for c in columns))]
            yield pa.StructArray.from_arrays(
                [
                    pa.array([[role for role, _ in t] for t in turns], pa.list_(pa.string())),
                    pa.array([render(t) for t in turns], pa.string()),
                ],
                names=["roles", "chat"],
            )

    unknown = F.lit(None).cast("int")
    return parse(transcript, unknown if before is None else before, unknown if after is None else after)


def parse_in_parts(parts: DataFrame, model: RoleModel) -> DataFrame:
    """`parts` (conv_id, part, transcript and any other columns) with `parsed`, the struct
    of parse_transcripts, where the parts of a conversation are read as one transcript.

    Parts follow each other by number, repeated ones as often as they occur; rows without
    a conv_id are one conversation. Parts should be cut between turns: a turn that runs
    over a cut is continued as a turn of the same role, and a marker alone at the end of
    a part names no line. No task holds more of a conversation than one part's text, or
    sixteen numbers for each of its parts."""
    spark = parts.sparkSession
    folder = run_dir(spark, "transcripts")
    # Numbers that the stored rows keep, whichever task reads them again.
    numbered = parts.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row"))
    numbered.write.parquet(f"{folder}/parts")
    stored = spark.read.parquet(f"{folder}/parts")
    own = stored.select("number", "row.conv_id", "row.part", "row.transcript")
    several = own.groupBy(F.col("conv_id").alias("long_id")).agg(F.count("*").alias("parts")).where("parts > 1")
    # Both tables that texts are joined with are stored, so that Spark knows their size
    # and shuffles the texts only if they are large.
    several.write.parquet(f"{folder}/several")
    several = spark.read.parquet(f"{folder}/several")
    cut = own.join(several, F.expr("conv_id <=> long_id"), "left_semi")

    @F.arrow_udf("array<double>")
    def passage(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for transcripts in batches:
            found = [model.passage(read_lines(t.as_py())[0]).ravel() for t in transcripts]
            yield pa.array(found, pa.list_(pa.float64()))

    passages = cut.select("number", "conv_id", "part", passage("transcript").alias("passage"))
    ends = passages.groupBy("conv_id").applyInArrow(_follow, "number long, before int, after int")
    ends.write.parquet(f"{folder}/ends")
    ends = spark.read.parquet(f"{folder}/ends")
    return stored.join(ends, "number", "left").select(
        "row.*", parse_transcripts(F.col("row.transcript"), model, F.col("before"), F.col("after")).alias("parsed")
    )


def _follow(parts: pa.Table) -> pa.Table:
    """The roles between which the best path through a conversation crosses each part."""
    parts = parts.sort_by([("part", "ascending"), ("number", "ascending")])
    states = len(ROLES) + 1
    passages = parts["passage"].combine_chunks().flatten().to_numpy().reshape(-1, states, states)
    score = np.where(np.arange(states) == len(ROLES), 0.0, -np.inf)
    back = np.zeros((len(passages), states), np.int8)
    for i, through in enumerate(passages):
        ways = score[:, None] + through
        back[i], score = ways.argmax(axis=0), ways.max(axis=0)
    path = np.zeros(len(passages) + 1, np.int32)
    path[-1] = score.argmax()
    for i in range(len(passages), 0, -1):
        path[i - 1] = back[i - 1, path[i]]
    none_yet = path == len(ROLES)
    return pa.table(
        {
            "number": parts["number"],
            "before": pa.array(path[:-1], mask=none_yet[:-1]),
            "after": pa.array(path[1:], mask=none_yet[1:]),
        }
    )
