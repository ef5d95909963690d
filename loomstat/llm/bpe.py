"""Byte-level BPE encoding by forced boundaries, and decoding.

No token can reach across two neighbouring bytes that stand side by side in no
token of the vocabulary.  Texts are cut at all such places; what is left
between them repeats a lot, so each distinct fragment of a batch is encoded
once and the ids are put together in the order of the texts.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.llm.text_arrays import flat_bytes, slices
from loomstat.llm.token_counts import byte_symbols
from loomstat.llm.worker_cache import kept

#: Fragments a worker keeps.  Frequent ones come early; later ones are encoded for each batch that has them.
MOST_FRAGMENTS = 300_000
#: Bytes of text that are encoded together.
SLICE = 1 << 21


def forced_cuts(definition: dict) -> np.ndarray:
    """For each pair of bytes, first times 256 plus second, whether a text may always be cut between them.

    Besides pairs within tokens, these are no cuts: those inside a character;
    after white space, since what follows decides how a run of it is split; and
    before an apostrophe, which could begin a contraction only where text is cut.
    """
    model, pre, added = definition["model"], definition.get("pre_tokenizer") or {}, definition.get("added_tokens") or []
    if (model["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space")
            or definition.get("normalizer") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
        raise ValueError("not a plain byte-level BPE tokenizer")
    to_byte = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    cuts = np.ones((256, 256), dtype=bool)
    for token in [*model["vocab"], *(t["content"] for t in added)]:
        inside = [to_byte[c] for c in token] if all(c in to_byte for c in token) else list(token.encode())
        cuts[inside[:-1], inside[1:]] = False
    cuts[list({chr(c).encode()[-1] for c in range(0x3001) if chr(c).isspace()})] = False
    cuts[:, [*range(0x80, 0xC0), ord("'")]] = False
    return cuts.ravel()


class FragmentEncoder:
    """Token ids of whole batches of texts, as a tokenizer file of the tokenizers library gives them."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.cuts = forced_cuts(json.loads(definition))
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}

    def fragments(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the fragments of all texts begin in their bytes."""
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[1:-1] = self.cuts[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        begins[offsets] = True
        return np.flatnonzero(begins[:-1])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the offsets where each text's ids begin (nulls: none)."""
        data, offsets = flat_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), offsets
        starts = self.fragments(data, offsets)
        edges = np.append(starts, len(data))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(data)])
        numbered = pieces.dictionary_encode()
        distinct = numbered.dictionary.to_pylist()
        missing = [f for f in distinct if f not in self.known]
        coded = self.tokenizer.encode_batch_fast([f.decode() for f in missing], add_special_tokens=False)
        self.known.update((f, array("I", c.ids).tobytes()) for f, c in zip(missing, coded))
        ids = [self.known[f] for f in distinct]
        if len(self.known) > MOST_FRAGMENTS:
            for fragment in missing:
                del self.known[fragment]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        place = numbered.indices.to_numpy()
        counts = sizes[place]
        ends = np.append(0, np.cumsum(counts))
        at = np.repeat((np.cumsum(sizes) - sizes)[place] - ends[:-1], counts) + np.arange(ends[-1])
        return np.frombuffer(b"".join(ids), np.uint32)[at], ends[np.searchsorted(starts, offsets)]


def read_tokenizer(tokenizer_file: str | None) -> tuple[str, str]:
    """Path and content of a tokenizer file; ``$TOKENIZER_DIR/byte_bpe_50k.json`` unless named."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return path, file.read()


def encode_bpe(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """One row per document: its id, and ``ids``, the token ids of its whole text.

    The ids equal those of the tokenizers library without special tokens at the
    ends, truncation or padding; strings of special tokens inside a text become
    those tokens.  The file must describe a plain byte-level BPE tokenizer and
    is read on the driver.  Null and empty texts have no ids; repeated rows and
    null ids keep their rows.
    """
    path, content = read_tokenizer(tokenizer_file)
    definition = docs.sparkSession.sparkContext.broadcast(content)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(f"fragments-{path}", lambda: FragmentEncoder(definition.value))
        for batch in batches:
            for a, b in slices(flat_bytes(batch.column(1))[1], SLICE):
                ids, ends = encoder.encode(batch.column(1).slice(a, b - a))
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), lists], names=["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_bpe(coded: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id",
               ids_col: str = "ids") -> DataFrame:
    """One row per document: id, ids and ``decoded``, the text of its token ids, special tokens included.

    Bytes that make no character become U+FFFD, as in the tokenizers library.
    Ids that the vocabulary lacks, and nulls, stand for nothing.
    """
    path, content = read_tokenizer(tokenizer_file)
    definition = coded.sparkSession.sparkContext.broadcast(content)

    def token_bytes() -> dict[int | None, bytes]:
        described = json.loads(definition.value)
        to_byte = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        tokens = described["model"]["vocab"] | {t["content"]: t["id"] for t in described.get("added_tokens") or []}
        return {number: bytes(to_byte[c] for c in token) if all(c in to_byte for c in token) else token.encode()
                for token, number in tokens.items()}

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = kept(f"token-bytes-{path}", token_bytes)
        for batch in batches:
            edges = np.append(0, np.cumsum(batch.column(1).value_lengths().fill_null(0).to_numpy()))
            for a, b in slices(edges, SLICE // 4):
                part = batch.slice(a, b - a)
                found = [table.get(i, b"") for i in part.column(1).flatten().to_pylist()]
                ends = (edges[a:b + 1] - edges[a]).tolist()
                texts = [b"".join(found[x:y]).decode("utf-8", "replace") for x, y in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["id", "ids", "decoded"])

    rows = coded.select(F.col(id_col).alias("id"), F.col(ids_col).cast("array<int>").alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decoded, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)
