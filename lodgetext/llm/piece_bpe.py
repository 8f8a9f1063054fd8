"""SentencePiece BPE encoding in one forward pass, and decoding, over whole corpora."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgetext.llm.tokenizers_io import TokenizerFile
from lodgetext.session import ship_library

SPACE = "▁"
REMEMBERED = 300_000  # encoded units, and tested pairs, that one Python worker keeps


class Remembered(dict):
    """Values of a function by its argument; when half of ``most`` are new, the unused ones go."""

    def __init__(self, function: Callable, most: int):
        super().__init__()
        self.function, self.half, self.older = function, most // 2, {}

    def __missing__(self, key):
        value = self.older.pop(key, None)
        if value is None:
            value = self.function(key)
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class PieceEncoder:
    """Encodes and decodes like the SentencePiece library does with the same BPE model.

    For each prefix of a unit the last token of its encoding is unique.  It is the one
    token that ends there, by the automaton's matches, and that goes with the last token
    of the prefix before it: a pair goes together if BPE leaves the two joined strings as
    just these two tokens.  With the last token of every prefix known, the ids are read
    off backwards.

    A unit is a run of spaces with the characters up to the next space; no piece crosses
    its borders (``split_by_whitespace``), so units are encoded once and remembered.
    """

    def __init__(self, file: TokenizerFile):
        self.model = model = sentencepiece.SentencePieceProcessor(model_proto=file.content)
        self.end = model.eos_id()
        normal = [i for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.piece = {i: model.id_to_piece(i) for i in normal}
        self.score = {self.piece[i]: model.get_score(i) for i in normal}
        if any(c not in self.score for p in self.score for c in p) or any(
                SPACE in p.lstrip(SPACE) for p in self.score):
            raise ValueError(f"{file.name}: a piece crosses a space or has a character that is no piece")
        self.pieces = model.get_piece_size()
        self.byte = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for i in normal:
            self.automaton.add_word(self.piece[i], (len(self.piece[i]), i))
        self.automaton.make_automaton()
        self.go_together = Remembered(self._go_together, REMEMBERED)
        self.unit_ids = Remembered(self._unit_ids, REMEMBERED)
        # Line ends are no pieces in most models; units then end there too and repeat more.
        lines = "" if "\n" in self.score else "\n"
        self.split = re.compile(f" *[^ {lines}]+| +" + (f"|{lines}" if lines else "")).findall
        self.text = [self.piece.get(i, "").replace(SPACE, " ").encode() for i in range(self.pieces)]
        for b, i in enumerate(self.byte):
            self.text[i] = bytes([b])

    def merged(self, text: str) -> list[str]:
        """Plain BPE for short strings: join the best pair, the leftmost of equals, until none is left."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _go_together(self, pair: int) -> bool:
        """True if BPE leaves two tokens side by side; ``pair`` is (left + 1) * pieces + right, left -1 a border."""
        left, right = divmod(pair, self.pieces)
        tokens = [self.piece[i] for i in (left - 1, right) if i >= 0]
        return self.merged("".join(tokens)) == tokens

    def encode_unit(self, unit: str) -> list[int]:
        last: list[int | None] = [None] * (len(unit) + 1)  # the last token of each prefix
        last[0] = -1
        for end, (size, token) in self.automaton.iter(unit):
            if last[end + 1] is None:
                before = last[end + 1 - size]
                if before is None:
                    if unit[end - size] in self.score:
                        continue
                    before = -1  # a character that is no piece stays alone, as a border for its neighbours
                if self.go_together[(before + 1) * self.pieces + token]:
                    last[end + 1] = token
        ids: list[int] = []
        at = len(unit)
        while at:
            token = last[at]
            if token is not None:
                ids.append(token)
                at -= len(self.piece[token])
            else:
                at -= 1
                ids += [self.byte[b] for b in reversed(unit[at].encode())]
        return ids[::-1]

    def _unit_ids(self, unit: str) -> bytes:
        return np.array(self.encode_unit(unit.replace(" ", SPACE)), np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without begin or end id, as 32-bit integers."""
        # Plain spaces keep the units of most texts at one byte a character.
        units = self.split(" " + text.replace(SPACE, " ")) if text else ()
        return np.frombuffer(b"".join(map(self.unit_ids.__getitem__, units)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids; ids that no text encodes to are left to the library."""
        table = self.text
        try:
            if self.model.unk_id() not in ids:
                text = b"".join([table[i] for i in ids.tolist()]).decode()
                return text[1:] if len(ids) and table[ids[0]].startswith(b" ") else text
        except UnicodeDecodeError:
            pass
        return self.model.decode(ids.tolist())


# Texts that a model changes before encoding if it has normalisation rules of its own.
_CHANGED_BY_RULES = ["a  b", " a", "a ", "ﬁ", "Ａ", "A", "\t", "a\nb"]


@lru_cache(maxsize=2)
def piece_encoder(file: TokenizerFile) -> PieceEncoder:
    """The encoder of a model, which must take texts as they are."""
    encoder = PieceEncoder(file)
    for text in _CHANGED_BY_RULES:
        if encoder.encode(text).tolist() != encoder.model.encode(text):
            raise ValueError(f"{file.name}: the model changes {text!r} before encoding, which this encoder does not do")
    return encoder


def encode_documents(docs: DataFrame, tokenizer: TokenizerFile, id_col: str = "doc_id",
                     text_col: str = "text", end_id: bool = True) -> DataFrame:
    """``id`` and ``ids`` (token ids, with a final end id) of every whole text; null is empty.

    Repeated rows get a row each.  No shuffle: each task encodes its own rows.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shared.value)
        end = np.array([encoder.end] * end_id, np.int32)
        for batch in batches:
            for at in range(0, len(batch), 256):  # bounds the ids held at once
                some = batch.slice(at, 256)
                ids = [np.concatenate([encoder.encode(t.as_py()), end]) for t in some.column("text")]
                starts = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                values = np.concatenate(ids)
                yield pa.RecordBatch.from_arrays(
                    [some.column("id"), pa.ListArray.from_arrays(pa.array(starts), pa.array(values))],
                    ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Adds ``text``, decoded from ``ids``, to the rows of ``encode_documents``; null ids give null."""
    ship_library(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shared.value)
        for batch in batches:
            texts = pa.array([None if x.values is None else encoder.decode(x.values.to_numpy())
                              for x in batch.column("ids")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])

    rows = encoded.select("id", "ids")
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, text string")
