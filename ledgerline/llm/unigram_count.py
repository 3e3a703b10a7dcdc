"""Count the tokens of texts under a unigram piece vocabulary, without building the tokens.

An Aho-Corasick automaton lists the pieces that end at each character; dynamic
programming then carries only the best score and its number of pieces.  No
piece crosses from a word to the space before the next word, so texts are
counted word by word and each word's count is remembered.

The rules are those of the sentencepiece library's unigram model: a later
candidate replaces the best one only with a higher score, candidates that
start earlier come first, and a character that is no piece itself costs ten
more than the rarest piece and counts as its UTF-8 bytes.  Scores are added
exactly; the library adds them in single precision over the whole text, so its
choice between nearly equal splits may differ in very long texts.

A vocabulary made for merging has scores of -1,000,000,000 on runs of spaces,
which aren't probabilities.  After one of them single precision has no digits
left for other scores, and the library's splits become arbitrary.  Scores below
``LEAST_SCORE`` are therefore raised to it; :func:`model_with_floor` gives the
library the same vocabulary.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

UNKNOWN_COST, LEAST_SCORE = 10, -40000.0
#: Remembered words per worker, and the longest word that is remembered.
CACHED_WORDS, CACHED_LENGTH = 1_000_000, 64
SPACE = "▁"
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
NORMAL, USER_DEFINED, BYTE = 1, 4, 6


def model_with_floor(path: str) -> bytes:
    """A sentencepiece model file as a unigram model, its scores raised to ``LEAST_SCORE`` at least."""
    proto = model_pb2.ModelProto()
    with open(path, "rb") as model:
        proto.ParseFromString(model.read())
    proto.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        piece.score = max(piece.score, LEAST_SCORE)
    return proto.SerializeToString()


class PieceCounter(dict):
    """Piece counts of words; a missing word is counted when it is asked for."""

    def __init__(self, model: bytes):
        super().__init__()
        proto = model_pb2.ModelProto()
        proto.ParseFromString(model)
        self.normalise = sentencepiece.SentencePieceProcessor(model_proto=model).normalize
        self.pieces = ahocorasick.Automaton()
        normal = [piece.score for piece in proto.pieces if piece.type == NORMAL]
        if not proto.trainer_spec.byte_fallback or not normal:
            raise ValueError("the vocabulary must spell unknown characters in bytes")
        for piece in proto.pieces:
            if SPACE in piece.piece.lstrip(SPACE):
                raise ValueError("a piece runs over the end of a word")
            if piece.type in (NORMAL, USER_DEFINED):
                length = len(piece.piece)
                score = piece.score if piece.type == NORMAL else len(piece.piece.encode()) * max(normal) - 0.1
                self.pieces.add_word(piece.piece, (length, score))
        self.pieces.make_automaton()
        self.unknown = min(normal) - UNKNOWN_COST

    def count(self, word: str) -> int:
        """Pieces in the best split of a word."""
        ending: list[list] = [[] for _ in word]
        for end, piece in self.pieces.iter(word):  # the longest first, so the earliest start
            ending[end].append(piece)
        scores, counts = [0.0], [0]
        for end, pieces in enumerate(ending):
            best, many, single = None, 0, False
            for length, score in pieces:
                single |= length == 1
                score += scores[end + 1 - length]
                if best is None or score > best:
                    best, many = score, counts[end + 1 - length] + 1
            if not single and (best is None or scores[end] + self.unknown > best):
                best, many = scores[end] + self.unknown, counts[end] + len(word[end].encode("utf-8", "surrogatepass"))
            scores.append(best)
            counts.append(many)
        return counts[-1]

    def __missing__(self, word: str) -> int:
        many = self.count(word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = many
        return many

    def text(self, text: str) -> int:
        """Pieces in the best split of a text."""
        return sum(map(self.__getitem__, _WORDS.findall(self.normalise(text))))


@lru_cache(2)
def counter(path: str) -> PieceCounter:
    """The counter of a sentencepiece model file; its pieces and scores are used as a unigram vocabulary."""
    return PieceCounter(model_with_floor(path))


def token_count(text: Column, model: str) -> Column:
    """Tokens (bigint) of a text column; null and empty texts have none.  ``model``: a path that every worker can open."""

    @F.arrow_udf("bigint")
    def counts(texts: pa.Array) -> pa.Array:
        own = counter(model)
        return pa.array([own.text(text.as_py()) if text.is_valid else 0 for text in texts], pa.int64())

    return counts(text)
