"""Allow or block web pages by their address.

Rules for hosts and paths come first.  All other addresses are judged by their
words: concatenated host names are split into the likeliest words by a unigram
model (Viterbi), and multinomial naive Bayes scores the words of host and path.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.llm.worker_cache import kept
from loomstat.session import materialize

#: (host, path, verdict): a rule fits the host and its subdomains where the path begins with the rule's.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: Words that mark an address as unwanted for the training of the word model.
UNWANTED = ("adult", "ads", "bets", "casino", "gambling", "pills", "porn", "sex", "spam", "viagra", "warez")
#: Most frequent words that each worker holds; the weights of rarer ones are joined as a table.
VOCABULARY = 50_000
#: The splitter knows every word that makes up at least one in so many of all words, so at most as many words.
KNOWN_WORDS = 500_000
LONGEST_WORD = 24
_PARTS = re.compile(r"[^\W\d_]+|\d+")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lowered, F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits; null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, kind in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, F.lit(rule_host + rule_path)).otherwise(name)
        verdict = F.when(fits, F.lit(kind)).otherwise(verdict)
    return name, verdict


class Segmenter:
    """Splits run-together words by unigram counts."""

    def __init__(self, counts: dict[str, int]):
        self.total = sum(counts.values()) + 1
        self.costs = {word: -log(n / self.total) for word, n in counts.items()}
        self.known: dict[str, list[str]] = {}

    def _cost(self, word: str) -> float:
        # an unknown word is the less likely the longer it is
        return self.costs.get(word) or log(self.total) + 2.5 * len(word)

    def words(self, name: str) -> list[str]:
        """The likeliest words of ``name``, by the best split of each of its beginnings."""
        if name not in self.known:
            best, back = [0.0], [0]
            for end in range(1, len(name) + 1):
                cost, start = min((best[s] + self._cost(name[s:end]), s) for s in range(max(0, end - LONGEST_WORD), end))
                best.append(cost)
                back.append(start)
            found, end = [], len(name)
            while end:
                found.append(name[back[end]:end])
                end = back[end]
            if len(self.known) > VOCABULARY:
                self.known.clear()
            self.known[name] = found[::-1]
        return self.known[name]

    def tokens(self, host: str, path: str) -> list[str]:
        """Words of the host's names, then of the path with its numbers as ``#``; the last host part is left out."""
        names = [p for p in _PARTS.findall(host.rpartition(".")[0]) if not p.isdigit()]
        return [w for name in names for w in self.words(name)] + [
            "/#" if p.isdigit() else "/" + p.lower() for p in _PARTS.findall(path)]


def _word_counts(addresses: DataFrame, titles: DataFrame, unwanted: Sequence[str]) -> dict[str, int]:
    """Counts of the unwanted and all but very rare words of hyphenated host names and page titles; other names may be run together."""
    names = addresses.select(F.explode(F.split("host", "[.]")).alias("name")).where(F.col("name").contains("-"))
    parts = names.select(F.explode(F.regexp_extract_all("name", F.lit(r"(\p{L}+)"), 1)).alias("word"))
    spoken = titles.select(F.explode(F.regexp_extract_all(F.lower("title"), F.lit(r"(\p{L}+)"), 1)).alias("word"))
    counts = materialize(
        parts.unionByName(spoken).where(F.length("word") <= LONGEST_WORD).groupBy("word").count(), "url-words")
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    known = counts.where((F.col("count") * KNOWN_WORDS >= total) | F.col("word").isin(*unwanted))
    return {row["word"]: row["count"] for row in known.collect()}


def _train(addresses: DataFrame, segmenter: Segmenter, unwanted: Sequence[str]) -> tuple[DataFrame, int, float]:
    """Log odds of each token (token, n, weight), the number of tokens, and the odds of an address before any."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted_counts, unwanted_counts = Counter(), Counter()
        for batch in batches:
            for host, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = segmenter.tokens(host, path)
                into = unwanted_counts if any(t in unwanted for t in tokens) else wanted_counts
                into.update(["", *tokens])
        names = list(wanted_counts | unwanted_counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([unwanted_counts[t] for t in names], pa.int64()),
             pa.array([wanted_counts[t] for t in names], pa.int64())], names=["token", "bad", "good"])

    totals = materialize(addresses.mapInArrow(counted, "token string, bad long, good long").groupBy("token")
                         .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")), "url-tokens")
    bad_rows, good_rows = totals.where("token = ''").select("bad", "good").first() or (0, 0)
    tokens = totals.where("token != ''")
    n, bad, good = tokens.agg(F.count("*"), F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    weight = F.log((F.col("bad") + 1) / max(bad + n, 1)) - F.log((F.col("good") + 1) / max(good + n, 1))
    return (tokens.select("token", (F.col("bad") + F.col("good")).alias("n"), weight.alias("weight")), n,
            log((bad_rows + 1) / (good_rows + 1)))


def _rare_weights(addresses: DataFrame, segmenter: Segmenter, weights: DataFrame, frequent: dict[str, float]) -> DataFrame:
    """Summed log odds of the tokens of each address that aren't ``frequent``: host, path, rare."""
    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(host, path, t) for host, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                     for t in segmenter.tokens(host, path) if t not in frequent]
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in found], pa.string()) for k in range(3)],
                                             names=["host", "path", "token"])

    tokens = addresses.mapInArrow(rare, "host string, path string, token string")
    return tokens.join(weights, "token").groupBy("host", "path").agg(F.sum("weight").alias("rare"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, unwanted: Sequence[str] = UNWANTED,
                id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, host, path, rule (null if none fits) and verdict, ``allow`` or ``block``.

    The longest fitting rule decides.  The word model decides the rest; it
    learns from all distinct addresses, where those with an ``unwanted`` word
    in the host count as bad examples, so that words which go with them weigh
    too.  An address without words is allowed.  Repeated rows and null ids keep
    their rows.
    """
    host, path = host_and_path(F.col(url_col))
    title = F.regexp_extract(html_col, r"(?is)<title[^>]*>([^<]*)", 1)
    located = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    distinct = located.select("host", "path").where("host != ''").distinct()
    segmenter = Segmenter(_word_counts(distinct.select("host").distinct(), pages.select(title.alias("title")), unwanted))
    weights, n_tokens, prior = _train(distinct, segmenter, frozenset(unwanted))
    odds = {r["token"]: r["weight"] for r in weights.orderBy(F.desc("n"), "token").limit(VOCABULARY).collect()}
    if n_tokens > VOCABULARY:
        weighed = located.join(_rare_weights(distinct, segmenter, weights, odds), ["host", "path"], "left").select(
            "id", "host", "path", F.coalesce("rare", F.lit(0.0)).alias("rare"))
    else:
        weighed = located.withColumn("rare", F.lit(0.0))
    name = uuid.uuid4().hex

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = kept("url-words", lambda: segmenter, name)
        for batch in batches:
            verdicts = []
            for host, path, rare in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
                scores = [odds.get(t, 0.0) for t in splitter.tokens(host, path)]
                verdicts.append("block" if scores and prior + sum(scores) + rare > 0 else "allow")
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(verdicts, pa.string())],
                                             names=["id", "host", "path", "judged"])

    kind = pages.schema[id_col].dataType.simpleString()
    scored = weighed.mapInArrow(judged, f"id {kind}, host string, path string, judged string")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    return scored.select(F.col("id").alias(id_col), "host", "path", rule.alias("rule"),
                         F.coalesce(verdict, "judged").alias("verdict"))
