"""Segmentations under a SentencePiece model of the merging (BPE) kind.

Such a model starts from characters and joins the neighbours whose piece has the best score, until none
can be joined. A row of pieces is its result exactly if every two neighbours, taken alone, stay apart.
So a forward pass suffices: an allowed step scores 0, any other minus infinity, and each place of a text
has one piece that the result of the text up to there ends with. Words share their beginnings: sorted
words walk a trie in depth-first order, and a shared beginning is computed once. Characters that no
piece covers become byte pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from runalerts.llm.text_arrays import Encoded, Texts, slices

SPACE = "▁"
PAIRS = 1 << 18
_NEVER = float("inf")


class Pieces:
    """Ranks and ids of the ordinary pieces, ids of the byte pieces, and the bytes that each id stands for."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        self.ranks: dict[str, float] = {}
        self.numbers: dict[str, int] = {}
        self.bytes, self.text = np.zeros(256, np.uint32), []
        for i in range(processor.get_piece_size()):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.text.append(bytes([int(piece[3:5], 16)]))
            elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
                self.text.append(b"")
            else:
                self.ranks[piece], self.numbers[piece] = -processor.get_score(i), i
                self.text.append(piece.replace(SPACE, " ").encode())
        self.longest = max(map(len, self.ranks))
        self.endings = {piece[i:] for piece in self.ranks for i in range(len(piece))}
        self.edges: dict[str, tuple[list[tuple[str, float]], list[tuple[str, float]]]] = {"": ([("", _NEVER)],) * 2}
        self.known, self.counts = Encoded(), Encoded()
        self.apart = lru_cache(maxsize=PAIRS)(self._apart)

    def _edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """What stands at the start and at the end of ``piece`` while it is joined up, each with the rank that ends it."""
        if piece not in self.edges:
            parts, first, last = list(piece), [], []
            while len(parts) > 1:
                rank, at = min((self.ranks.get(parts[i] + parts[i + 1], _NEVER), i) for i in range(len(parts) - 1))
                if rank == _NEVER:
                    break
                if at == 0:
                    first.append((parts[0], rank))
                if at == len(parts) - 2:
                    last.append((parts[-1], rank))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.edges[piece] = [*first, (parts[0], _NEVER)], [*last, (parts[-1], _NEVER)]
        return self.edges[piece]

    def _apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces stay as they are: nothing joins over their border before it is gone."""
        ends, starts, i, j = self._edges(left)[1], self._edges(right)[0], 0, 0
        while True:
            (a, a_gone), (b, b_gone) = ends[i], starts[j]
            rank = self.ranks.get(a + b, _NEVER) if a and b else _NEVER
            # Of equal ranks the one further left is joined first.
            if rank < a_gone and rank <= b_gone and rank < _NEVER:
                return False
            if a_gone == b_gone == _NEVER:
                return True
            if a_gone <= b_gone:
                i += 1
            else:
                j += 1

    def extend(self, text: str, last: list[str | None], counts: list[int]) -> None:
        """Carry on to the end of ``text``: the last piece and the number of ids up to each place, None if there is no way."""
        endings, ranks, apart = self.endings, self.ranks, self.apart
        for end in range(len(last), len(text) + 1):
            at = end - 1
            while at and text[at - 1 : end] in endings:
                at -= 1
            # The longest piece that fits is nearly always the one.
            for start in range(at, end):
                part = text[start:end]
                if part in ranks and last[start] is not None and apart(last[start], part):
                    last.append(part)
                    counts.append(counts[start] + 1)
                    break
            else:
                single = text[end - 1]
                unknown = single not in ranks and last[end - 1] is not None
                last.append(single if unknown else None)
                counts.append(counts[end - 1] + len(single.encode()))

    def forward(self, words: Iterable[str]) -> Iterator[tuple[str, list[str | None], int]]:
        """Each distinct word with the last pieces up to each of its places, and its number of ids."""
        before, last, counts = "", [""], [0]
        for word in sorted(words):
            shared = len(commonprefix((before, word))) + 1
            del last[shared:], counts[shared:]
            self.extend(word, last, counts)
            yield word, last, counts[-1]
            before = word

    def ids(self, last: list[str | None]) -> np.ndarray:
        """Follow the last pieces from the end to the start."""
        out, end = [], len(last) - 1
        while end:
            piece = last[end]
            out += [self.numbers[piece]] if piece in self.numbers else self.bytes[list(piece.encode())][::-1].tolist()
            end -= len(piece)
        return np.array(out[::-1], np.uint32)


@lru_cache(maxsize=2)
def load(model: bytes) -> Pieces:
    """The pieces of a model file's content, parsed once per process."""
    return Pieces(model)


def units(texts: Texts) -> np.ndarray:
    """Start of each word with the spaces before it. No piece has a space after another character."""
    if not len(texts.data):
        return np.zeros(0, np.int64)
    begins = (texts.data == 32) & np.concatenate(([True], texts.data[:-1] != 32))
    begins[texts.bounds[:-1][np.diff(texts.bounds) > 0]] = True
    return np.flatnonzero(begins)


def words_of(new: list[bytes]) -> list[str]:
    return [unit.decode().replace(" ", SPACE) for unit in new]


def with_front(column: pa.Array) -> pa.Array:
    """Texts with the space in front that the model expects; empty and NULL texts stay empty."""
    column = column.fill_null("")
    return pc.binary_join_element_wise(pc.if_else(pc.equal(column, ""), "", " "), column, "")


def prefixed(column: pa.Array) -> Iterator[Texts]:
    """The texts with their space in front, in slices."""
    return slices(with_front(column))
