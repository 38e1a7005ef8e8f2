"""Token counts of whole texts without building the tokens.

Most words of a text are themselves one vocabulary entry. Which entries encode
to exactly themselves is proved once, before any text is read, by running the
tokenizer over the vocabulary. A text is then normalised and split as the
tokenizer does it; matching pieces count one, and only the remaining distinct
pieces go through the merges.
"""

from __future__ import annotations

import json
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

MAX_REMEMBERED = 400_000
REMEMBERED_CHARS = 48


def _split_pattern(definition: dict) -> str:
    """The pattern whose matches are encoded separately."""
    steps = definition["pre_tokenizer"].get("pretokenizers", [definition["pre_tokenizer"]])
    for step in steps:
        if step["type"] == "Split" and step["behavior"] == "Removed" and step["invert"]:
            return step["pattern"]["Regex"]
    raise ValueError("the tokenizer must split text by a pattern that names the pieces to keep")


def _only_lower_cases(definition: dict) -> bool:
    """Whether normalising composes characters (NFC), joins white space and
    lower-cases, and nothing else."""
    steps = (definition["normalizer"] or {}).get("normalizers", [])
    return [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"] and (
        steps[1]["pattern"] == {"Regex": r"\s+"} and steps[1]["content"] == " "
    )


class TokenCounter:
    """Counts the tokens of texts as the tokenizer of `definition` gives them,
    without begin, end or other added tokens. Strings of special tokens inside
    a text count as that token."""

    def __init__(self, definition: str, whole: frozenset[str] | None = None):
        parsed = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.plain = _only_lower_cases(parsed)
        self.pieces = regex.compile(_split_pattern(parsed))
        special = sorted((t["content"] for t in parsed["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.to_symbols = ByteLevel(add_prefix_space=False, use_regex=False)
        self.whole = self.prove_whole(parsed) if whole is None else whole
        self.remembered: dict[str, int] = {}

    def merged(self, piece: str) -> int:
        """Tokens of one piece by the merges."""
        symbols = "".join(part for part, _ in self.to_symbols.pre_tokenize_str(piece))
        return len(self.tokenizer.model.tokenize(symbols))

    def prove_whole(self, definition: dict) -> frozenset[str]:
        """Vocabulary entries that are one piece of text and encode as one token."""
        suffix = definition["model"].get("end_of_word_suffix") or ""
        symbol_of = {b: self.to_symbols.pre_tokenize_str(chr(b))[0][0] for b in range(128)}
        byte_of = {s: chr(b) for b, s in symbol_of.items()}
        found = set()
        for entry in definition["model"]["vocab"]:
            word = entry.removesuffix(suffix) if entry.endswith(suffix) else ""
            piece = "".join(byte_of.get(s, "\0") for s in word)
            if word and "\0" not in piece and self.pieces.fullmatch(piece):
                if self.merged(piece) == 1:
                    found.add(piece)
        return frozenset(found)

    def _normalised(self, text: str) -> str:
        """The text as the tokenizer normalises it, but for runs of white space,
        which are in no piece."""
        if self.plain and unicodedata.is_normalized("NFC", text):
            # Character by character: no special form of a final sigma.
            return text.replace("\u03a3", "\u03c3").lower()
        return self.tokenizer.normalizer.normalize_str(text)

    def _count_plain(self, text: str) -> int:
        counts = Counter(self.pieces.findall(self._normalised(text)))
        total, whole, remembered = 0, self.whole, self.remembered
        for piece, times in counts.items():
            if piece in whole:
                total += times
                continue
            tokens = remembered.get(piece)
            if tokens is None:
                tokens = self.merged(piece)
                if len(piece) <= REMEMBERED_CHARS:
                    if len(remembered) >= MAX_REMEMBERED:
                        remembered.clear()
                    remembered[piece] = tokens
            total += times * tokens
        return total

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self.special is None:
            return self._count_plain(text)
        specials = sum(1 for _ in self.special.finditer(text))
        parts = self.special.split(text) if specials else [text]
        return specials + sum(self._count_plain(part) for part in parts if part)


@lru_cache(maxsize=2)
def _counter(definition: str, whole: frozenset[str]) -> TokenCounter:
    return TokenCounter(definition, whole)


def count_tokens(text: Column, definition: str) -> Column:
    """Number of tokens of each whole text; null and empty texts have 0.

    `definition` is the content of a tokenizer's JSON file, a few MB at most;
    it and the proved entries travel with the task."""
    whole = TokenCounter(definition).whole

    @F.arrow_udf(LongType())
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(definition, whole)
        for texts in batches:
            yield pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return count(text)
