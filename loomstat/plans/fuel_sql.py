"""Expected-result SQL (DuckDB dialect) for the fuel profiling and distribution jobs."""

from __future__ import annotations

import math

from loomstat.functions.labels import correlation_strength_sql
from loomstat.functions.normal import _ERFC_COEFFS

CAR_COLUMNS = ["mpg", "cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year", "origin"]
PREDICTORS = CAR_COLUMNS[1:]
CONTINUOUS = ["mpg", "displacement", "horsepower", "weight", "acceleration"]


def normal_cdf_sql(x: str) -> str:
    """Phi(x) with the same erfc approximation as the Spark expression."""
    z = f"(abs({x}) / {math.sqrt(2.0)!r})"
    t = f"(1.0 / (1.0 + 0.5 * {z}))"
    poly = repr(_ERFC_COEFFS[-1])
    for c in reversed(_ERFC_COEFFS[:-1]):
        poly = f"({poly} * {t} + {c!r})"
    tail = f"(0.5 * {t} * exp(-{z} * {z} + {poly}))"
    return f"(CASE WHEN {x} >= 0 THEN 1.0 - {tail} ELSE {tail} END)"


_PARSE = r"""
tok AS (
    SELECT line_id, regexp_extract_all(coalesce(line, ''), '(".*?"|\S+)', 1) AS t FROM car_lines
),
parsed AS (
    SELECT line_id,
           TRY_CAST(t[1] AS DOUBLE) AS mpg,
           CAST(trunc(TRY_CAST(t[2] AS DOUBLE)) AS INTEGER) AS cylinders,
           TRY_CAST(t[3] AS DOUBLE) AS displacement,
           TRY_CAST(t[4] AS DOUBLE) AS horsepower,
           TRY_CAST(t[5] AS DOUBLE) AS weight,
           TRY_CAST(t[6] AS DOUBLE) AS acceleration,
           CAST(trunc(TRY_CAST(t[7] AS DOUBLE)) AS INTEGER) AS model_year,
           CAST(trunc(TRY_CAST(t[8] AS DOUBLE)) AS INTEGER) AS origin,
           t[9] AS car_name
    FROM tok
    WHERE len(t) = 9
      AND TRY_CAST(t[1] AS DOUBLE) IS NOT NULL AND TRY_CAST(t[2] AS DOUBLE) IS NOT NULL
      AND TRY_CAST(t[3] AS DOUBLE) IS NOT NULL
      AND (TRY_CAST(t[4] AS DOUBLE) IS NOT NULL OR t[4] = '?')
      AND TRY_CAST(t[5] AS DOUBLE) IS NOT NULL AND TRY_CAST(t[6] AS DOUBLE) IS NOT NULL
      AND TRY_CAST(t[7] AS DOUBLE) IS NOT NULL AND TRY_CAST(t[8] AS DOUBLE) IS NOT NULL
      AND length(t[9]) >= 2 AND starts_with(t[9], '"') AND ends_with(t[9], '"')
),
cars AS (
    SELECT * FROM parsed
    WHERE mpg IS NOT NULL AND cylinders IS NOT NULL AND displacement IS NOT NULL AND horsepower IS NOT NULL
      AND weight IS NOT NULL AND acceleration IS NOT NULL AND model_year IS NOT NULL AND origin IS NOT NULL
      AND car_name IS NOT NULL
)"""


def _long(source: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS variable, CAST({c} AS DOUBLE) AS value FROM {source}" for c in columns)


CAR_RECORDS_SQL = "WITH " + _PARSE + "\nSELECT * FROM parsed"

DESCRIBE_SQL = "WITH " + _PARSE + ", long AS (" + _long("cars", CAR_COLUMNS) + """)
SELECT variable, count(value) AS n, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS sd, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM long GROUP BY variable"""

QUANTILES_SQL = "WITH " + _PARSE + """,
v AS (SELECT mpg AS x, row_number() OVER (ORDER BY mpg) AS k, count(*) OVER () AS n FROM cars),
ps AS (SELECT unnest([0.025, 0.1, 0.25, 0.5, 0.75, 0.9, 0.975]::DOUBLE[]) AS p),
pos AS (
    SELECT p, 1 + p * (n - 1) AS lin, least(greatest(n * p + 0.4 + 0.2 * p, 1.0), n) AS cun
    FROM ps, (SELECT DISTINCT n FROM v)
)
SELECT p,
       (SELECT x FROM v WHERE k = floor(lin)) + (lin - floor(lin))
           * ((SELECT x FROM v WHERE k = ceil(lin)) - (SELECT x FROM v WHERE k = floor(lin))) AS linear,
       (SELECT x FROM v WHERE k = floor(cun)) + (cun - floor(cun))
           * ((SELECT x FROM v WHERE k = ceil(cun)) - (SELECT x FROM v WHERE k = floor(cun))) AS cunnane
FROM pos"""

NULL_MODEL_SQL = "WITH " + _PARSE + """
SELECT count(mpg) AS n, avg(mpg) AS mean, stddev_pop(mpg) AS pop_sd,
       avg(mpg) - 1.96 * stddev_pop(mpg) AS lower, avg(mpg) + 1.96 * stddev_pop(mpg) AS upper,
       stddev_samp(mpg) AS sample_sd, quantile_cont(mpg, 0.025) AS p2_5, quantile_cont(mpg, 0.975) AS p97_5
FROM cars"""

CORRELATIONS_SQL = "WITH " + _PARSE + ", long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS predictor, line_id, CAST({c} AS DOUBLE) AS x, mpg AS y FROM cars" for c in PREDICTORS) + """),
ranked AS (
    SELECT predictor, x, y,
           rank() OVER (PARTITION BY predictor ORDER BY x) + (count(*) OVER (PARTITION BY predictor, x) - 1) / 2.0
               AS rx,
           rank() OVER (PARTITION BY predictor ORDER BY y) + (count(*) OVER (PARTITION BY predictor, y) - 1) / 2.0
               AS ry
    FROM long
),
r AS (
    SELECT predictor,
           CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
           CASE WHEN var_pop(rx) > 0 AND var_pop(ry) > 0 THEN corr(rx, ry) END AS spearman
    FROM ranked GROUP BY predictor
)
SELECT predictor, pearson, spearman, """ + correlation_strength_sql("pearson") + """ AS strength FROM r"""

FD_HISTOGRAM_SQL = "WITH " + _PARSE + ", long AS (" + _long("cars", CONTINUOUS) + """),
v AS (SELECT variable, value, row_number() OVER (PARTITION BY variable ORDER BY value) AS k,
             count(*) OVER (PARTITION BY variable) AS n FROM long),
pos AS (
    SELECT variable, n, p, least(greatest(n * p + 0.4 + 0.2 * p, 1.0), n) AS m
    FROM (SELECT DISTINCT variable, n FROM v), (SELECT unnest([0.25, 0.75]) AS p)
),
qv AS (
    SELECT pos.variable, pos.p,
           lo.value + (m - floor(m)) * (hi.value - lo.value) AS q
    FROM pos
    JOIN v lo ON lo.variable = pos.variable AND lo.k = floor(pos.m)
    JOIN v hi ON hi.variable = pos.variable AND hi.k = ceil(pos.m)
),
spec0 AS (
    SELECT l.variable, count(*) AS n, min(value) AS vmin, max(value) AS vmax,
           any_value(q1.q) AS q1, any_value(q3.q) AS q3
    FROM long l
    JOIN qv q1 ON q1.variable = l.variable AND q1.p = 0.25
    JOIN qv q3 ON q3.variable = l.variable AND q3.p = 0.75
    GROUP BY l.variable
),
spec1 AS (
    SELECT variable, n, vmax, floor(vmin) AS e0, floor(vmax) AS top,
           greatest(1.0, floor(2 * (q3 - q1) / pow(n, 1.0 / 3.0))) AS h
    FROM spec0
),
spec AS (
    SELECT *, edges - 1 AS bins, e0 + (edges - 1) * h AS last_edge FROM (
        SELECT *, greatest(1, CAST(ceil((top - e0) / h) AS INTEGER)) AS edges FROM spec1)
),
binned AS (
    SELECT l.variable,
           CASE WHEN value > last_edge THEN bins
                WHEN value = last_edge THEN greatest(bins - 1, 0)
                ELSE least(CAST(floor((value - e0) / h) AS INTEGER), bins - 1) END AS bin
    FROM long l JOIN spec s ON s.variable = l.variable
),
counts AS (SELECT variable, bin, count(*) AS c FROM binned GROUP BY variable, bin),
grid AS (SELECT variable, n, e0, h, bins, last_edge, vmax, unnest(generate_series(0, bins)) AS bin FROM spec)
SELECT g.variable, CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN g.bin = g.bins THEN g.last_edge ELSE g.e0 + g.bin * g.h END AS lower,
       CASE WHEN g.bin = g.bins THEN g.vmax ELSE g.e0 + (g.bin + 1) * g.h END AS upper,
       coalesce(c.c, 0) AS count,
       coalesce(c.c, 0) / g.n AS share,
       g.bin = g.bins AS overflow
FROM grid g LEFT JOIN counts c ON c.variable = g.variable AND c.bin = g.bin"""


EQUAL_WIDTH_HISTOGRAM_SQL = "WITH fd AS (" + FD_HISTOGRAM_SQL + "), " + _PARSE[1:] + """,
e AS (SELECT count(*) AS edges FROM fd WHERE variable = 'mpg'),
ks AS (SELECT unnest([greatest(1, CAST(floor(edges / 2) AS INTEGER)), CAST(edges AS INTEGER),
                      CAST(2 * edges AS INTEGER)]) AS k FROM e),
st AS (SELECT min(mpg) AS lo, max(mpg) AS hi, count(*) AS n FROM cars),
spec AS (SELECT k, lo, hi, n, (hi - lo) / k AS w FROM ks, st),
binned AS (
    SELECT k, CASE WHEN hi <= lo THEN 0 ELSE least(greatest(CAST(floor((mpg - lo) / w) AS INTEGER), 0), k - 1) END
               AS bin
    FROM cars, spec
),
counts AS (SELECT k, bin, count(*) AS c FROM binned GROUP BY k, bin),
grid AS (SELECT k, lo, w, n, unnest(generate_series(0, k - 1)) AS bin FROM spec)
SELECT CAST(g.k AS INTEGER) AS k, CAST(g.bin AS INTEGER) AS bin, g.lo + g.bin * g.w AS lower,
       g.lo + (g.bin + 1) * g.w AS upper, coalesce(c.c, 0) AS count, coalesce(c.c, 0) / g.n AS share,
       CASE WHEN g.w > 0 THEN coalesce(c.c, 0) / g.n / g.w END AS density
FROM grid g LEFT JOIN counts c ON c.k = g.k AND c.bin = g.bin"""

BOX_STATS_SQL = "WITH " + _PARSE + ", long AS (" + _long("parsed", CONTINUOUS) + """),
q AS (
    SELECT variable, count(value) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM long WHERE value IS NOT NULL GROUP BY variable
),
w AS (
    SELECT q.variable, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
           min(value) FILTER (WHERE value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS low_whisker,
           max(value) FILTER (WHERE value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS high_whisker,
           count(*) FILTER (WHERE value < q.q1 - 1.5 * (q.q3 - q.q1) OR value > q.q3 + 1.5 * (q.q3 - q.q1))
               AS n_outliers
    FROM long JOIN q USING (variable) WHERE value IS NOT NULL
    GROUP BY q.variable, q.n, q.q1, q.median, q.q3
)
SELECT variable, n, q1, median, q3, iqr, low_whisker, high_whisker, n_outliers FROM w"""


def _bin10(c: str) -> str:
    return (f"CASE WHEN hi_{c} <= lo_{c} THEN 0 ELSE "
            f"least(CAST(floor((CAST({c} AS DOUBLE) - lo_{c}) / ((hi_{c} - lo_{c}) / 10)) AS INTEGER), 9) END")


PAIR_GRID_SQL = "WITH " + _PARSE + ", st AS (SELECT " + ", ".join(
    f"min(CAST({c} AS DOUBLE)) AS lo_{c}, max(CAST({c} AS DOUBLE)) AS hi_{c}" for c in CAR_COLUMNS) + \
    " FROM cars), b AS (SELECT " + ", ".join(f"{_bin10(c)} AS b_{c}" for c in CAR_COLUMNS) + \
    " FROM cars, st), cells AS (" + " UNION ALL ".join(
        f"SELECT '{x}' AS x_var, '{y}' AS y_var, b_{x} AS x_bin, b_{y} AS y_bin FROM b"
        for i, x in enumerate(CAR_COLUMNS) for y in CAR_COLUMNS[i + 1:]) + """)
SELECT x_var, y_var, CAST(x_bin AS INTEGER) AS x_bin, CAST(y_bin AS INTEGER) AS y_bin, count(*) AS n
FROM cells GROUP BY x_var, y_var, x_bin, y_bin"""

_BINS11 = """,
st AS (SELECT min(mpg) AS lo, max(mpg) AS hi, count(*) AS n, avg(mpg) AS mu, stddev_pop(mpg) AS sigma FROM cars),
spec AS (SELECT lo, hi, n, mu, sigma, (hi - lo) / 11 AS w FROM st),
binned AS (
    SELECT CASE WHEN hi <= lo THEN 0 ELSE least(greatest(CAST(floor((mpg - lo) / w) AS INTEGER), 0), 10) END AS bin
    FROM cars, spec
),
counts AS (SELECT bin, count(*) AS c FROM binned GROUP BY bin),
grid AS (SELECT lo, w, n, mu, sigma, unnest(generate_series(0, 10)) AS bin FROM spec),
h AS (
    SELECT CAST(g.bin AS INTEGER) AS bin, g.lo + g.bin * g.w AS lower, g.lo + (g.bin + 1) * g.w AS upper,
           coalesce(c.c, 0) / g.n AS share, g.mu, g.sigma, g.lo AS vmin
    FROM grid g LEFT JOIN counts c ON c.bin = g.bin
)"""

NORMAL_FIT_GAP_SQL = "WITH " + _PARSE + _BINS11 + """,
f AS (
    SELECT bin, lower, upper, share AS observed,
           sum(share) OVER (ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_observed,
           """ + normal_cdf_sql("(upper - mu) / sigma") + " - " + normal_cdf_sql("(lower - mu) / sigma") + """
               AS expected,
           """ + normal_cdf_sql("(upper - mu) / sigma") + " - " + normal_cdf_sql("(vmin - mu) / sigma") + """
               AS cum_model
    FROM h
)
SELECT bin, lower, upper, observed, cum_observed, expected, cum_model, cum_model - cum_observed AS gap,
       sum(abs(cum_model - cum_observed)) OVER () AS total_abs_gap
FROM f"""

UNIFORM_GAP_SQL = "WITH " + _PARSE + _BINS11 + """
SELECT bin, share, 1.0 / 11 AS uniform, share - 1.0 / 11 AS gap, sum(abs(share - 1.0 / 11)) OVER () AS total_abs_gap
FROM h"""

NORMAL_PROBABILITIES_SQL = "WITH " + _PARSE + """,
g AS (SELECT model_year, count(mpg) AS n, avg(mpg) AS mu, stddev_pop(mpg) AS sigma FROM cars GROUP BY ROLLUP (model_year))
SELECT CAST(model_year AS INTEGER) AS model_year, n, mu, sigma,
       CASE WHEN sigma > 0 THEN 1 - """ + normal_cdf_sql("(30.0 - mu) / sigma") + """ END AS p_above_30,
       CASE WHEN sigma > 0 THEN """ + normal_cdf_sql("(20.0 - mu) / sigma") + " - " + \
    normal_cdf_sql("(15.0 - mu) / sigma") + """ END AS p_15_20,
       CASE WHEN sigma > 0 THEN """ + normal_cdf_sql("(25.0 - mu) / sigma") + " - " + \
    normal_cdf_sql("(20.0 - mu) / sigma") + """ END AS p_20_25,
       CASE WHEN sigma > 0 THEN mu + sigma * -1.2815515655446004 END AS q10
FROM g"""
