"""Token counts of whole texts by rank-synchronous merging.

All pre-tokens of a batch lie in one flat array of symbols.  In each round
every pre-token merges its lowest-ranked pair at the same time, until no pair
of any pre-token has a rank; the symbols left are its tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.llm.space_units import unit_values
from loomstat.llm.text_arrays import flat_bytes, slices
from loomstat.llm.worker_cache import kept

#: How byte-level vocabularies of this kind cut a text into pre-tokens.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NO_RANK = np.iinfo(np.int64).max
_SIDE = 20  # bits of a symbol id within a pair's key


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class MergeTable:
    """The merges of a byte-level BPE tokenizer file, ready for whole arrays of symbols."""

    def __init__(self, definition: dict):
        model, pre = definition["model"], definition.get("pre_tokenizer") or {}
        added = definition.get("added_tokens") or []
        if (model["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space")
                or definition.get("normalizer") or model.get("ignore_merges")
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError("not a plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([(vocab[a] << _SIDE) | vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.first_symbols = np.array([vocab[s] for s in byte_symbols()], dtype=np.int64)
        self.pre_token = regex.compile(PRE_TOKEN)
        contents = sorted((t["content"] for t in added), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, contents))) if contents else None
        self.unit_counts: dict[str, int] = {}

    def _pair_ranks(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Rank of each symbol with the next one; none where the pre-token ends or no merge exists."""
        key = (symbols << _SIDE) | np.append(symbols[1:], 0)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & ~last, self.ranks[at], _NO_RANK)

    def merge(self, pre_tokens: Sequence[str]) -> np.ndarray:
        """Number of tokens of each pre-token."""
        data, offsets = flat_bytes(pa.array(pre_tokens, pa.string()))
        sizes = np.diff(offsets)
        left, counts = np.flatnonzero(sizes), sizes.copy()
        symbols, sizes = self.first_symbols[data], sizes[left]
        while len(left) and len(self.keys):
            owner = np.repeat(np.arange(len(left)), sizes)
            starts = np.cumsum(sizes) - sizes
            last = np.zeros(len(symbols), dtype=bool)
            last[starts + sizes - 1] = True
            ranks = self._pair_ranks(symbols, last)
            lowest = np.minimum.reduceat(ranks, starts)
            hits = np.flatnonzero((ranks == lowest[owner]) & (ranks != _NO_RANK))
            # in a run such as "aaaa" pairs overlap: every other one merges, from the left
            new_run = np.diff(hits, prepend=-2) != 1
            run_start = np.maximum.accumulate(np.where(new_run, hits, 0))
            hits = hits[(hits - run_start) % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            stay = np.ones(len(symbols), dtype=bool)
            stay[hits + 1] = False
            sizes = sizes - np.bincount(owner[hits], minlength=len(left))
            counts[left] = sizes
            going = lowest != _NO_RANK
            symbols = symbols[stay & going[owner]]
            left, sizes = left[going], sizes[going]
        return counts

    def _split(self, unit: str) -> list[str]:
        """The unit's pre-tokens; one symbol stands for each added token."""
        parts = self.added.split(unit) if self.added else [unit]
        return [t for part in parts for t in self.pre_token.findall(part)] + ["!"] * (len(parts) - 1)

    def count_units(self, units: Sequence[str]) -> list[int]:
        """Number of tokens of each unit of text."""
        split = [[u] if u[:1] == " " and u[1:].isalpha() else self._split(u) for u in units]
        distinct = list(set(chain.from_iterable(split)))
        counts = dict(zip(distinct, self.merge(distinct).tolist()))
        return [counts[tokens[0]] if len(tokens) == 1 else sum(map(counts.__getitem__, tokens)) for tokens in split]


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None, limit: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    Counts equal those of the tokenizers library for the same file without
    special tokens at the ends.  ``tokenizer_file`` defaults to
    ``$TOKENIZER_DIR/byte_bpe_50k.json`` and is read on the driver.  A null
    text counts as empty; repeated rows and null ids keep their rows.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = kept(f"merges-{path}", lambda: MergeTable(json.loads(content.value)))
        for batch in batches:
            offsets = flat_bytes(batch.column(1))[1]
            for a, b in slices(offsets, 1 << 22):
                texts = [t or "" for t in batch.column(1).slice(a, b - a).to_pylist()]
                counts = [sum(v) for v in unit_values(table.unit_counts, texts, table.count_units)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a).cast(pa.int64()), pa.array(np.diff(offsets[a:b + 1])),
                     pa.array(counts, pa.int64())], names=["id", "n_bytes", "n_tokens"])

    return (docs.select(F.col(id_col).cast("long"), text_col)
            .mapInArrow(counted, "id long, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
