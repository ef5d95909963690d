"""Collocations against plain counting.  All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from loomstat.llm import collocations as module
from loomstat.llm.collocations import collocations

LOWER = {c: c + 32 for c in range(65, 91)}


def plainly(rows, least, most):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(found)
            for size in (1, 2, 3):
                counts.update((lang or "und", *found[i:i + size]) for i in range(len(found) - size + 1))
    out = []
    for (lang, *p), a in counts.items():
        longer = [q for q in counts if len(q) == 4 and q[0] == lang and tuple(p) in (q[1:3], q[2:4]) and counts[q] >= least]
        if len(p) > 1 and a >= least and not any(100 * counts[q] >= 50 * a for q in longer):
            cuts = [(counts[(lang, *p[:k])], counts[(lang, *p[k:])]) for k in range(1, len(p))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            out.append((lang, " ".join(p), a, l, r, totals[lang], score))
    out.sort(key=lambda x: (x[0], -x[6], -x[2], x[1].encode()))
    ranks = Counter()
    return [(x[0], ranks[x[0]], *x[1:]) for x in out if not ranks.update([x[0]]) and ranks[x[0]] <= most]


def made_up_rows():
    rng = random.Random(3)
    words = ["the", "The", "of", "new", "york", "city", "Zoë", "\x01", "a-b", "漢字", "\xa0", "x", "y", "z", "und", "'s"]
    ends = [" "] * 12 + ["\t", "  ", ", ", ".", "\n", "!", " ; "]
    rows = []
    for i in range(400):
        text = "".join(rng.choice(words[:rng.choice([4, 16])]) + rng.choice(ends) for _ in range(rng.randrange(1, 60)))
        rows.append((text, [None, "en", "en", "en", "de", "e"][i % 6]))
    return rows + [("only here " * 500, "en"), (None, "en"), ("", None), ("...", "fr"), (rows[0][0], "en"), ("once", "it")]


@pytest.mark.parametrize("chunk", [1 << 20, 97])
def test_collocations_match_plain_counting(spark, monkeypatch, chunk):
    monkeypatch.setattr(module, "CHUNK_WORDS", chunk)
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, n int, phrase int").repartition(3)
    got = sorted(map(tuple, collocations(table, 10, 40).collect()))
    want = sorted(plainly(rows, 10, 40))
    assert len(want) > 60 and got == want


def test_nothing_to_count(spark):
    table = spark.createDataFrame([(None, "en"), ("a b c", None)], "text string, lang string")
    assert collocations(table).count() == collocations(table.limit(0)).count() == 0
