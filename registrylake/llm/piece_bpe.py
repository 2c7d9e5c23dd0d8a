"""SentencePiece encoding and decoding of whole texts for merge-type (BPE) vocabularies.

The library normalises a text (spaces become U+2581). The text is then merged here: all adjacent
pairs of symbols whose union is a piece wait in an agenda, best score first and the leftmost of
equals first; each merge puts the new neighbours on the agenda, until none is left. Characters
without a piece become byte pieces. No merge crosses a place that no piece spans, such as the one between a
word and the space after it, so texts are cut there; the ids of parts seen before are remembered.

In each Arrow batch the newly merged parts are checked against the sentencepiece library, which
also decodes the ids. A vocabulary that merging does not reproduce is refused with an error.

Odd input: a NULL or empty text is the begin and end ids alone and decodes to an empty text; a
column that has the output's name is replaced; all other columns and repeated rows stay.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from registrylake.llm.byte_bpe import text_runs

_SPACE = "▁"
#: Ways to cut normalised text, finest first: spaces with the letters or the other characters after
#: them; spaces with all up to the next space; not at all.
_CUTS = [re.compile(p.replace("S", _SPACE), re.DOTALL) for p in (r"S*(?:[^\W\d_¹²³]+|(?:(?!S)[\W\d_¹²³])+)|S+", "S*[^S]+|S+", ".+")]
_PLACE_BITS = 32
_PLACE = (1 << _PLACE_BITS) - 1
#: Parts whose ids a worker remembers, twice over.
_REMEMBERED = 500_000


class PieceEncoder:
    """Encodes and decodes with one ``.model`` file. Ids are little-endian unsigned 32-bit integers."""

    def __init__(self, model_path: str):
        self.library = model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        # Control, unknown and byte pieces never come from merging.
        own = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self._ids = {model.id_to_piece(i): i for i in own}
        places = {score: n << _PLACE_BITS for n, score in enumerate(sorted({model.get_score(i) for i in own}, reverse=True))}
        self._order = {piece: places[model.get_score(i)] for piece, i in self._ids.items()}
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._apart = next(c for c in map(chr, range(10, 32)) if not any(c in piece for piece in self._ids))
        self._cut = next(cut for cut in _CUTS if all(map(cut.fullmatch, self._ids)))
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def merge(self, word: str) -> bytes:
        """Ids of normalised text by its agenda: a pair is one integer, its order in the high bits and
        the place of its left symbol in the low ones."""
        symbols, order = list(word), self._order
        count = len(symbols)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        agenda = [order[pair] | i for i, pair in enumerate(map(add, symbols, symbols[1:])) if pair in order]
        heapify(agenda)
        while agenda:
            best = heappop(agenda)
            left = best & _PLACE
            right = after[left]
            # A pair is gone when either symbol has joined another since.
            if right == count or not symbols[left]:
                continue
            piece = symbols[left] + symbols[right]
            if order.get(piece) != best - left:
                continue
            symbols[left], symbols[right] = piece, ""
            further = after[left] = after[right]
            if further < count:
                before[further] = left
                if piece + symbols[further] in order:
                    heappush(agenda, order[piece + symbols[further]] | left)
            nearer = before[left]
            if nearer >= 0 and symbols[nearer] + piece in order:
                heappush(agenda, order[symbols[nearer] + piece] | nearer)
        ids = array("I")
        for symbol in filter(None, symbols):
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids.extend([self._bytes[b] for b in symbol.encode("utf-8")])
        return ids.tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, each between the begin and end ids."""
        begin, end = (array("I", [i]).tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        recent, merged, out = self._recent, [], []
        for normal in self.library.normalize(texts):
            parts = self._cut.findall(normal)
            for part in set(parts).difference(recent):
                known = self._older.get(part)
                if known is None:
                    known = self.merge(part)
                    merged.append(part)
                recent[part] = known
            out.append(b"".join([begin, *map(recent.__getitem__, parts), end]))
        self._check(merged)
        if len(recent) > _REMEMBERED:
            self._recent, self._older = {}, recent
        return out

    def _check(self, merged: list[str]) -> None:
        """Compares the ids of newly merged parts with the library's for all of them in one text,
        kept apart by a character that no piece holds."""
        text = "".join([self._apart + part for part in merged])
        apart = self.merge(self._apart)
        own = b"".join([apart + self._recent[part] for part in merged])
        if merged and not array("I", self.library.encode(text)).tobytes().endswith(own):
            raise ValueError("this vocabulary does not follow from merging pairs by score")

    def decode(self, ids: list[bytes]) -> list[str]:
        return self.library.decode([array("I", i).tolist() for i in ids], num_threads=1)


@lru_cache(maxsize=2)
def _encoder(model_path: str) -> PieceEncoder:
    return PieceEncoder(model_path)


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text", out: str = "tokens") -> DataFrame:
    """``docs`` with ``out``: a struct of the text's token ``ids`` (binary, four little-endian bytes
    each, begin and end ids included) and the text they decode to (``decoded``). Every executor must
    be able to open ``model_path``."""

    @F.pandas_udf("ids binary, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(model_path)
        for texts in batches:
            for part in text_runs(texts):
                ids = encoder.encode([t or "" for t in part])
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": encoder.decode(ids)})

    return docs.withColumn(out, encode(F.col(text)))
