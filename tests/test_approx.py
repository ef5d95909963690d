"""Approximate catalogue queries against exact answers."""

import math

import numpy as np

from conftest import data_dir
from loomstat.plans import music
from loomstat.sources import landed


def test_play_quantiles_within_one_percent_of_rank(spark):
    cat = landed.artist_catalog(spark, data_dir("sf0.01"))
    got = music.plays_quantiles(cat).collect()
    pdf = cat.select("country_lastfm", "scrobbles_lastfm").toPandas()
    pdf = pdf[pdf["scrobbles_lastfm"].notna()]
    pdf["g"] = pdf["country_lastfm"].map(lambda s: None if s is None else s.split("; ")[0])
    for r in got:
        vals = np.sort(pdf[pdf["g"].isna()]["scrobbles_lastfm"].to_numpy() if r.country is None
                       else pdf[pdf["g"] == r.country]["scrobbles_lastfm"].to_numpy())
        assert r.n == len(vals)
        target = math.ceil(r.p * r.n)
        lo = np.searchsorted(vals, r.value, side="left") + 1
        hi = np.searchsorted(vals, r.value, side="right")
        assert lo - 0.01 * r.n - 1 <= target <= hi + 0.01 * r.n + 1


def test_country_artist_counts_within_five_percent(spark):
    cat = landed.artist_catalog(spark, data_dir("sf0.01"))
    got = {r.country: r for r in music.country_artist_counts(cat).collect()}
    pdf = cat.select("country_lastfm", "artist_lastfm").toPandas()
    exact_rows, exact_names = {}, {}
    for c, a in zip(pdf["country_lastfm"], pdf["artist_lastfm"]):
        if c is None:
            continue
        for item in c.split("; "):
            exact_rows[item] = exact_rows.get(item, 0) + 1
            if a is not None:
                exact_names.setdefault(item, set()).add(a.lower())
    assert set(got) == set(exact_rows)
    for item, r in got.items():
        assert r.rows == exact_rows[item]
        n = len(exact_names.get(item, ()))
        assert abs(r.approx_artists - n) <= max(1, 0.05 * n)
