"""Byte-level BPE encoding and decoding of text columns.

The vocabulary is compiled into a finite-state transducer that reads one byte
at a time. A state holds every way the bytes read so far can still continue:
the unfinished token and the token before it. States are built when first
reached (a lazy subset construction) and forgotten together once there are too
many, so memory stays bounded on any text. Tokens are written at the end of a
match, in long ones as soon as a bounded lookahead shows that all continuations
agree on them.

Decoding runs the other way: a state is the unfinished character left by the
tokens so far, and every (state, token) pair yields finished text.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: How text is split before merging; merges never cross these matches.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

#: Bytes after which a long match writes the tokens that are settled.
LOOKAHEAD = 4096
MAX_STATES = 350_000
#: Short matches remembered, in each of two generations.
MAX_REMEMBERED = 300_000
REMEMBERED_BYTES = 48


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of `base64 rank` lines."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in rank_file.splitlines() if line.strip())
    }


def merge_by_rank(data: bytes, ranks: dict[bytes, int], parts_left: int = 1) -> list[bytes]:
    """The defining procedure: join the adjacent pair of lowest rank, leftmost
    first, until no pair is in the vocabulary or `parts_left` parts remain.
    Takes quadratic time, so it is for single tokens and short strings."""
    parts = [data[i : i + 1] for i in range(len(data))]
    joined = [ranks.get(data[i : i + 2]) for i in range(len(data) - 1)]
    while len(parts) > parts_left and (known := [r for r in joined if r is not None]):
        at = joined.index(min(known))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
        del joined[at]
        for i in (at - 1, at):
            if 0 <= i < len(joined):
                joined[i] = ranks.get(parts[i] + parts[i + 1])
    return parts


class _State:
    """`paths` has (unfinished token, token before it); the path with nothing
    unfinished tells the last token of what was read so far."""

    __slots__ = ("paths", "moves", "token", "size")

    def __init__(self, paths: tuple, token: int, size: int):
        self.paths = paths
        self.token = token
        self.size = size
        self.moves: dict[int, _State] = {}


class Transducer:
    """Encodes bytes to token ids; equal to merging by rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        #: The two tokens whose join makes each token; None for single bytes.
        self.halves: dict[int, tuple[int, int] | None] = {}
        #: Beginnings of tokens, with the token that each one is by merging, or -1.
        self.prefixes = {token[:n]: -1 for token in ranks for n in range(1, len(token))}
        for token, rank in ranks.items():
            parts = merge_by_rank(token, ranks, 2)
            self.prefixes[token] = rank if len(parts) <= 2 else -1
            self.halves[rank] = tuple(ranks[p] for p in parts) if len(parts) == 2 else None
        self.start = _State(((b"", -1),), -1, 0)
        self.states: dict[tuple, _State] = {}

    def _may_follow(self, last: int, token: int) -> bool:
        """Whether merging leaves the border between the two tokens in place. An
        encoding is the merged one exactly if this holds at each border.

        Takes the joins on both sides back, latest first. At each moment the
        tokens at the border must not have formed a pair that was due earlier.
        """
        if last < 0:
            return True
        ranks, bytes_of, halves = self.ranks, self.bytes_of, self.halves
        left, right, due = last, token, len(ranks) + 1.0
        while True:
            across = ranks.get(bytes_of[left] + bytes_of[right])
            if across is not None and across < due:
                return False
            left_halves, right_halves = halves[left], halves[right]
            if left_halves and (not right_halves or left > right):
                left, due = left_halves[1], left
            elif right_halves:
                # Of equal ranks the leftmost pair is joined first.
                right, due = right_halves[0], right + 0.5
            else:
                return True

    def _step(self, state: _State, byte: int) -> _State:
        paths, last_token, size = [], -1, 0
        for unfinished, last in state.paths:
            grown = unfinished + bytes((byte,))
            token = self.prefixes.get(grown)
            if token is None:
                continue
            if token >= 0 and self._may_follow(last, token):
                last_token, size = token, len(grown)
            paths.append((grown, last))
        key = (*paths, (b"", last_token))
        if len(self.states) >= MAX_STATES:
            for old in self.states.values():
                old.moves.clear()
            self.states.clear()
            self.start.moves.clear()
        following = self.states.get(key)
        if following is None:
            following = self.states[key] = _State(key, last_token, size)
        state.moves[byte] = following
        return following

    def encode(self, data: bytes) -> list[int]:
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        ids: list[int] = []
        state, ends = self.start, [self.start]
        for byte in data:
            state = state.moves.get(byte) or self._step(state, byte)
            ends.append(state)
            if len(ends) >= LOOKAHEAD:
                ends = self._write(ends, {len(ends) - 1 - len(p) for p, _ in state.paths}, ids)
        self._write(ends, {len(ends) - 1}, ids)
        return ids

    @staticmethod
    def _write(ends: list[_State], starts: set[int], ids: list[int]) -> list[_State]:
        """Writes the tokens that all of `starts` have behind them, and returns the
        states from there on."""
        while len(starts) > 1:
            last = max(starts)
            starts = starts - {last} | {last - ends[last].size}
        at = agreed = starts.pop()
        tokens = []
        while at > 0:
            tokens.append(ends[at].token)
            at -= ends[at].size
        ids += reversed(tokens)
        return ends[agreed:]


class TextEncoder:
    """Splits text and encodes each match, remembering short frequent ones."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.transducer = Transducer(ranks)
        self.pattern = regex.compile(pattern)
        self.recent: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def _encode(self, piece: str) -> tuple[int, ...]:
        found = self.older.get(piece)
        if found is None:
            found = tuple(self.transducer.encode(piece.encode()))
        if len(piece) <= REMEMBERED_BYTES:
            if len(self.recent) >= MAX_REMEMBERED:
                self.older, self.recent = self.recent, {}
            self.recent[piece] = found
        return found

    def append(self, text: str, ids: array) -> None:
        for match in self.pattern.finditer(text):
            piece = match[0]
            ids.extend(self.recent.get(piece) or self._encode(piece))


class StreamDecoder:
    """Turns token ids into text piece by piece. Bytes that are no UTF-8 become
    U+FFFD; a character split over tokens appears with its last token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.moves: dict[tuple, tuple] = {}
        #: Text of tokens that begin and end between characters.
        self.whole: dict[int, str] = {}
        self.machine = codecs.getincrementaldecoder("utf-8")("replace")
        self.machine.reset()
        self.fresh = self.machine.getstate()

    def _step(self, state: tuple, token: int) -> tuple:
        self.machine.setstate(state)
        text = self.machine.decode(self.bytes_of[token])
        move = self.moves[(state, token)] = self.machine.getstate(), text
        if state == move[0] == self.fresh:
            self.whole[token] = text
        return move

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        state, moves, whole, fresh = self.fresh, self.moves, self.whole, self.fresh
        for token in ids:
            if state is fresh and token in whole:
                yield whole[token]
                continue
            move = moves.get((state, token)) or self._step(state, token)
            state = fresh if move[0] == fresh else move[0]
            if move[1]:
                yield move[1]
        self.machine.setstate(state)
        if rest := self.machine.decode(b"", True):
            yield rest


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes, pattern: str) -> TextEncoder:
    return TextEncoder(parse_ranks(rank_file), pattern)


@lru_cache(maxsize=2)
def _decoder(rank_file: bytes) -> StreamDecoder:
    return StreamDecoder(parse_ranks(rank_file))


def encode_text(text: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of each text, as array<int>; null and empty texts have none.

    `rank_file` is the content of a rank file, a few MB at most; it travels
    with the task."""

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(rank_file, pattern)
        for texts in batches:
            ids, ends = array("i"), [0]
            for value in texts:
                encoder.append(value.as_py() or "", ids)
                ends.append(len(ids))
            yield pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32))
            )

    return encode(text)


def encode_and_decode(text: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Struct (ids, decoded) of each text: its tokens and what they decode to, for
    checks that need both at once."""

    @F.arrow_udf(
        StructType([StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())])
    )
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = _encoder(rank_file, pattern), _decoder(rank_file)
        for texts in batches:
            ids, ends, decoded = array("i"), [0], []
            for value in texts:
                encoder.append(value.as_py() or "", ids)
                decoded.append("".join(decoder.decode(ids[ends[-1] :])))
                ends.append(len(ids))
            lists = pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32))
            )
            yield pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], names=["ids", "decoded"])

    return both(text)


def decode_tokens(ids: Column, rank_file: bytes) -> Column:
    """Text of each array of token ids; null ids give null."""

    @F.arrow_udf(StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _decoder(rank_file)
        for lists in batches:
            yield pa.array(
                (
                    "".join(decoder.decode(one.values.to_numpy(zero_copy_only=False).tolist()))
                    if one.is_valid
                    else None
                    for one in lists
                ),
                pa.string(),
            )

    return decode(ids)
