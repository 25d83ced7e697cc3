"""Exact encoding and decoding with merge-type (BPE) SentencePiece models.

A text is encoded left to right, taking the longest piece that fits and going
back when none does.  A piece fits after another when merging the two pieces'
characters again gives just these two; a sequence whose neighbours all fit is
the one that merging the whole text would give.
"""

from __future__ import annotations

import codecs
import re
from functools import lru_cache
from itertools import chain

import ahocorasick
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from meterflow.llm.batches import map_rows, text_rows

SPACE = "▁"
_PROBE = "Merge  types,\n\ttabs éß 日本 ﬁ \U0001f600 x" + SPACE + " <s> "
#: Word encodings and pair checks that a task remembers before it starts afresh.
CACHE_SIZE = 400_000


def _each_invalid_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("each-invalid-byte", _each_invalid_byte)


class PieceEncoder(dict):
    """A model's vocabulary; as a mapping, the remembered ids of each word.

    Words are a run of spaces with what follows up to the next one.  No piece
    has a space after another character, so words are encoded independently.
    """

    def __init__(self, vocabulary: tuple[tuple[str, float, str], ...]):
        super().__init__()
        self.rank: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.bytes: dict[int, int] = {}
        self.surface: list[bytes] = []
        for i, (piece, score, kind) in enumerate(vocabulary):
            if kind == "normal":
                self.rank[piece], self.ids[piece] = -score, i
            elif kind == "byte":
                self.bytes[int(piece[3:5], 16)] = i
            self.surface.append(
                piece.replace(SPACE, " ").encode() if kind == "normal" else
                bytes([int(piece[3:5], 16)]) if kind == "byte" else
                " ⁇ ".encode() if kind == "unknown" else b"")
        self.spaced = {i for piece, i in self.ids.items() if piece.startswith(SPACE)}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merged(piece) == [piece]:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        # A character that no piece holds stands alone; splitting at line ends keeps words short.
        alone = "".join(c for c in "\n\r\t" if c not in self.ids)
        self.words = re.compile(f"{SPACE}+[^{SPACE}{alone}]*|[^{SPACE}{alone}]+|[{alone or SPACE}]")

    def merged(self, text: str) -> list[str]:
        """``text`` after merging, again and again, the leftmost best-ranked neighbours."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, float("inf")) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == float("inf"):
                break
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        pair = (left, right)
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= CACHE_SIZE:
                self.pairs.clear()
            known = self.pairs[pair] = self.merged(left + right) == [left, right]
        return known

    def pieces(self, text: str) -> list[str]:
        """The pieces of ``text``; characters outside the vocabulary stand for themselves."""
        options: list[list[str]] = [[] for _ in text]
        for end, piece in self.automaton.iter(text):
            options[end + 1 - len(piece)].append(piece)
        failed = bytearray(len(text) + 1)
        chosen: list[str] = []
        tried: list[int] = []
        at = 0
        choice = None
        while at < len(text):
            here = options[at] or [text[at]]
            choice = len(here) - 1 if choice is None else choice
            while choice >= 0 and (failed[at + len(here[choice])] or
                                   chosen and not self.fits(chosen[-1], here[choice])):
                choice -= 1
            if choice >= 0:
                chosen.append(here[choice])
                tried.append(choice)
                at += len(here[choice])
                choice = None
            else:
                failed[at] = 1
                at -= len(chosen.pop())
                choice = tried.pop() - 1
        return chosen

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids: list[int] = []
        for piece in self.pieces(word):
            i = self.ids.get(piece)
            ids += [i] if i is not None else [self.bytes[b] for b in piece.encode()]
        if len(self) >= CACHE_SIZE:
            self.clear()
        if len(word) <= 64:
            self[word] = tuple(ids)
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        words = self.words.findall(SPACE + text.replace(" ", SPACE))
        return list(chain.from_iterable(map(self.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; each byte that is not valid text gives U+FFFD."""
        data = b"".join(map(self.surface.__getitem__, ids))
        first = next((i for i in ids if self.surface[i]), None)
        if first in self.spaced:
            data = data[1:]
        return data.decode("utf-8", "each-invalid-byte")


def read_vocabulary(model_file: str) -> tuple[tuple[str, float, str], ...]:
    """(piece, score, kind) of a model file, in the order of ids.

    Raises ValueError for models that encode differently: other than merge
    type, without byte fallback, or with rules that change characters first.
    """
    model = SentencePieceProcessor(model_file=model_file)
    vocabulary = tuple((model.id_to_piece(i), model.get_score(i),
                   "byte" if model.is_byte(i) else "unknown" if model.is_unknown(i) else
                   "control" if model.is_control(i) else "normal")
                  for i in range(model.get_piece_size()))
    try:
        same = PieceEncoder(vocabulary).encode(_PROBE) == model.encode(_PROBE)
    except KeyError:
        same = False
    if not same or any(SPACE in piece.lstrip(SPACE) for piece, _, _ in vocabulary):
        raise ValueError(f"{model_file} is not a plain merge-type model with byte fallback")
    return vocabulary


@lru_cache(maxsize=1)
def _encoder(vocabulary: tuple[tuple[str, float, str], ...]) -> PieceEncoder:
    """One encoder per Python process, so tasks share what it remembers."""
    return PieceEncoder(vocabulary)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Token ids of each whole text, and the text that they decode to.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returned are
    ``doc_id``, ``ids`` (array<int>, no begin or end ids) and ``decoded``.  A null
    or empty text has no ids and decodes to an empty text.  The vocabulary is
    read once, on the driver, and broadcast: its size is that of the model file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))

    def rows(ids: list, texts: list):
        encoder = _encoder(shared.value)
        for doc_id, text in zip(ids, texts):
            tokens = encoder.encode((text or b"").decode("utf-8", "each-invalid-byte"))
            yield doc_id, tokens, encoder.decode(tokens)

    return map_rows(text_rows(docs, "doc_id"), rows,
                    "doc_id long, ids array<int>, decoded string")
