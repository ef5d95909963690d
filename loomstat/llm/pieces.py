"""SentencePiece encoding by an Aho-Corasick automaton, and decoding.

One automaton holds the UTF-8 bytes of all pieces.  It reads each unit of text
once; at every position its output links give the pieces that end there, and
each relaxes the best score of a segmentation up to that position (Viterbi).
Many units advance together, one byte at a time, as columns of NumPy arrays.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loomstat.llm.space_units import unit_values
from loomstat.llm.text_arrays import flat_bytes, slices
from loomstat.llm.worker_cache import kept

MARK = "▁"  # stands for a space inside pieces
#: What a character without a piece scores below the worst piece.
UNKNOWN_PENALTY = 10.0
_CELLS = 1 << 18


class PieceAutomaton:
    """Pieces and scores of a SentencePiece model as an automaton over bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        if source.normalize(" a  b ") != f"{MARK}{MARK}a{MARK}{MARK}b{MARK}":
            raise ValueError("the model changes more of a text than its spaces")
        ids = range(source.get_piece_size())
        self.byte_ids = np.full(256, source.unk_id(), dtype=np.int32)
        words = []
        for i in ids:
            if source.is_byte(i):
                self.byte_ids[int(source.id_to_piece(i)[3:5], 16)] = i
            elif not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i)):
                words.append((source.id_to_piece(i).encode(), i))
        self.scores = np.array([source.get_score(i) for i in ids], dtype=np.float64)
        self.lengths = np.zeros(len(ids), dtype=np.int64)
        for word, i in words:
            self.lengths[i] = len(word)
        self.unknown = min(self.scores[i] for _, i in words) - UNKNOWN_PENALTY
        self.units: dict[str, bytes] = {}
        self._build(words)

    def _build(self, words: list[tuple[bytes, int]]) -> None:
        children: list[dict[int, int]] = [{}]
        piece, levels = [-1], [[0]]
        for word, i in words:
            state = 0
            for depth, byte in enumerate(word, 1):
                if byte not in children[state]:
                    children[state][byte] = len(children)
                    children.append({})
                    piece.append(-1)
                    if depth == len(levels):
                        levels.append([])
                    levels[depth].append(len(children) - 1)
                state = children[state][byte]
            piece[state] = i
        # a state without children goes where its suffix goes, so it shares that one's row
        self.row = np.zeros(len(children), dtype=np.int32)
        self.next = np.zeros((sum(map(bool, children)) + 1, 256), dtype=np.int32)
        self.piece = np.array(piece)
        self.link = np.zeros(len(children), dtype=np.int32)  # next shorter suffix that is a piece; 0: none
        fail = np.zeros(len(children), dtype=np.int32)
        rows = 0
        for level in levels:
            for state in level:
                self.row[state] = self.row[fail[state]]
                if children[state]:
                    row = self.next[self.row[state]].copy()
                    for byte, child in children[state].items():
                        fail[child] = row[byte] if state else 0
                        row[byte] = child
                    self.row[state], self.next[rows] = rows, row
                    rows += 1
                self.link[state] = fail[state] if self.piece[fail[state]] >= 0 else self.link[fail[state]]
        self.head = np.where(self.piece >= 0, np.arange(len(piece)), self.link).astype(np.int32)

    def encode_units(self, units: Sequence[str]) -> list[bytes]:
        """The best pieces of each unit, as little-endian 32-bit ids."""
        data, offsets = flat_bytes(pa.array([u.replace(" ", MARK) for u in units], pa.string()))
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        found, row = [], 0
        while row < len(order) and sizes[order[row]]:
            rows = order[row:row + max(1, _CELLS // int(sizes[order[row]] + 1))]
            rows = rows[sizes[rows] > 0]
            found.append(self._segment(data, offsets[rows], sizes[rows], rows))
            row += len(rows)
        if not found:
            return [b""] * len(units)
        unit, start, length, piece = np.concatenate(found, axis=1)
        by_place = np.lexsort((start, unit))
        unit, start, length, piece = unit[by_place], start[by_place], length[by_place], piece[by_place]
        copies = np.where(piece < 0, length, 1)  # a character without a piece becomes its bytes
        token = np.repeat(np.arange(len(unit)), copies)
        inside = np.arange(len(token)) - np.repeat(np.cumsum(copies) - copies, copies)
        ids = np.where(piece[token] < 0, self.byte_ids[data[np.minimum(start[token] + inside, len(data) - 1)]], piece[token])
        ends = 4 * np.cumsum(np.bincount(unit[token], minlength=len(units)))
        blob = ids.astype("<i4").tobytes()
        return [blob[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def _segment(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Tokens of units sorted by falling size: their unit, start in ``data``, length and piece."""
        width, longest = len(sizes), int(sizes[0])
        best = np.full((longest + 1, width), -np.inf)
        best[0] = 0
        back = np.zeros((longest + 1, width), dtype=np.int32)
        ended = np.full((longest + 1, width), -1, dtype=np.int32)
        state = np.zeros(width, dtype=np.int32)
        character = np.zeros(width, dtype=np.int32)  # bytes read of the current character
        active = np.searchsorted(-sizes, -np.arange(longest), side="left")
        for at in range(longest):
            n = active[at]
            byte = data[starts[:n] + at]
            state = self.next[self.row[state[:n]], byte]
            character = np.where((byte & 0xC0) == 0x80, character[:n] + 1, 1)
            full = character == np.where(byte < 0x80, 1, 0)
            later = np.flatnonzero(byte >= 0x80)
            if len(later):  # the lead byte tells how long its character is
                lead = data[starts[later] + at - character[later] + 1]
                full[later] = character[later] == 2 + (lead >= 0xE0) + (lead >= 0xF0)
            single = np.zeros(n, dtype=bool)
            node, who = self.head[state], np.arange(n)
            while True:
                going = node > 0
                node, who = node[going], who[going]
                if not len(who):
                    break
                piece = self.piece[node]
                length = self.lengths[piece]
                score = best[at + 1 - length, who] + self.scores[piece]
                single[who] |= length == character[who]
                better = score > best[at + 1, who]
                to = who[better]
                best[at + 1, to], back[at + 1, to], ended[at + 1, to] = score[better], length[better], piece[better]
                node = self.link[node]
            alone = np.flatnonzero(full & ~single)
            if len(alone):
                score = best[at + 1 - character[alone], alone] + self.unknown
                better = score > best[at + 1, alone]
                to = alone[better]
                best[at + 1, to], back[at + 1, to], ended[at + 1, to] = score[better], character[to], -1
        tokens, who, place = [], np.arange(width), sizes.copy()
        while len(who):
            length = back[place, who]
            tokens.append(np.stack([rows[who], starts[who] + place - length, length, ended[place, who]]))
            place = place - length
            who, place = who[place > 0], place[place > 0]
        return np.concatenate(tokens, axis=1)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        marked = [" " + t if t else "" for t in texts]
        return [b"".join(v) for v in unit_values(self.units, marked, self.encode_units)]


def piece_bytes(model: bytes) -> list[bytes]:
    """What each piece spells: its text with spaces, its byte, or nothing for control pieces."""
    from sentencepiece import SentencePieceProcessor

    source = SentencePieceProcessor(model_proto=model)
    spelled = []
    for i in range(source.get_piece_size()):
        piece = source.id_to_piece(i)
        silent = source.is_control(i) or source.is_unknown(i) or source.is_unused(i)
        spelled.append(bytes([int(piece[3:5], 16)]) if source.is_byte(i) else
                       b"" if silent else piece.replace(MARK, " ").encode())
    return spelled


def spell(spelled: list[bytes], ids: Sequence[int]) -> str:
    """The text of a document's pieces, without the space that encoding puts before it."""
    return b"".join(map(spelled.__getitem__, ids)).decode("utf-8", errors="replace").removeprefix(" ")


def _shared_model(docs: DataFrame, model_file: str | None) -> tuple[str, Broadcast]:
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        return path, docs.sparkSession.sparkContext.broadcast(file.read())


def encode_pieces(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: id, text and its ``pieces``, the ids of the best-scoring segmentation.

    Characters without a piece become their bytes.  A null or empty text has no
    pieces.  ``model_file`` defaults to ``$TOKENIZER_DIR/piece_bpe_32k.model``
    and is read on the driver.  Repeated rows and null ids keep their rows.
    """
    path, model = _shared_model(docs, model_file)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = kept(f"pieces-{path}", lambda: PieceAutomaton(model.value))
        for batch in batches:
            offsets = flat_bytes(batch.column(1))[1]
            for a, b in slices(offsets, 1 << 21):
                part = batch.slice(a, b - a)
                ids = automaton.encode([t or "" for t in part.column(1).to_pylist()])
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), lists], names=["id", "text", "pieces"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encoded, f"id {kind}, text string, pieces array<int>").select(
        F.col("id").alias(id_col), F.col("text").alias(text_col), "pieces")


def decode_pieces(encoded: DataFrame, model_file: str | None = None, pieces_col: str = "pieces",
                  into: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its pieces spell; null pieces spell an empty text.

    A column that is called like ``into`` is replaced.
    """
    path, model = _shared_model(encoded, model_file)
    encoded = encoded.drop(into)
    at = encoded.columns.index(pieces_col)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = kept(f"spelled-{path}", lambda: piece_bytes(model.value))
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [spell(spelled, ids.as_py() or ()) for ids in part.column(at)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=[*part.schema.names, into])

    return encoded.mapInArrow(decoded, StructType([*encoded.schema.fields]).add(into, "string"))
