"""Reference SQL for the jobs, written independently of their Spark plans.

Each constant states in plain DuckDB SQL what one job returns, over views
named like the stored tables (coin_history, coin_registry, ...). The forms
differ on purpose from the Spark code: ranking windows instead of struct
maxima, correlated subqueries instead of running windows, a self-join
instead of the blocked correlation. Tests compare each job with its SQL.
"""

from __future__ import annotations

# A decimal number written as text (JSON strings that count as numbers).
_DECIMAL = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def _strict(doc: str) -> str:
    """The document when it is strict JSON (no NaN or Infinity), else NULL."""
    return (
        f"CASE WHEN json_valid({doc}) AND NOT regexp_matches({doc}, '(NaN|Infinity)') "
        f"THEN {doc} END"
    )


def _num(doc: str, path: str) -> str:
    """A JSON number, or a string holding a decimal number, as DOUBLE."""
    s = f"json_extract_string({doc}, '{path}')"
    return (
        f"(CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN "
        f"CASE WHEN regexp_full_match({s}, '{_DECIMAL}') THEN TRY_CAST(trim({s}) AS DOUBLE) END "
        f"WHEN json_type({doc}, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') "
        f"THEN TRY_CAST({s} AS DOUBLE) END)"
    )


def _int(doc: str, path: str) -> str:
    return f"TRY_CAST(round_even({_num(doc, path)}, 0) AS INTEGER)"


def _typed_ctes(source: str = "coin_history") -> str:
    return f"""
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY asset, date
    ORDER BY loaded_at DESC, market_data DESC NULLS LAST, developer_data DESC NULLS LAST,
             public_interest_stats DESC NULLS LAST, id DESC NULLS LAST, symbol DESC NULLS LAST,
             name DESC NULLS LAST) AS rn
  FROM {source}
),
best AS (
  SELECT asset, date, id, symbol, name,
         {_strict('market_data')} AS md,
         {_strict('developer_data')} AS dd,
         {_strict('public_interest_stats')} AS ps
  FROM ranked WHERE rn = 1
),
typed AS (
  SELECT asset, date, id, symbol, name,
         {_num('md', '$.current_price.usd')} AS current_price_usd,
         {_num('md', '$.market_cap.usd')} AS market_cap_usd,
         {_int('dd', '$.forks')} AS forks,
         {_int('dd', '$.stars')} AS stars,
         {_int('ps', '$.alexa_rank')} AS alexa_rank
  FROM best
)"""


TYPED = "SELECT asset, date, id, symbol, name, current_price_usd, market_cap_usd, forks, stars, alexa_rank FROM typed"

_PANEL_CTES = _typed_ctes() + """,
panel AS (
  SELECT asset, date, current_price_usd AS price, market_cap_usd AS market_cap
  FROM typed WHERE asset IN (SELECT asset FROM coin_registry)
),
adates AS (
  SELECT DISTINCT date FROM panel WHERE asset IN (SELECT asset FROM coin_registry WHERE is_anchor)
),
anchored AS (
  SELECT * FROM panel WHERE date IN (SELECT date FROM adates)
)"""

BUILD_TYPED_HISTORY_SQL = f"WITH {_typed_ctes()}\n{TYPED}"

ENTITY_KEYS_SQL = f"""WITH {_typed_ctes()}
SELECT asset, date, coalesce(id, '') || '_' || strftime(date, '%Y-%m-%d') AS entity_key FROM typed"""

BUILD_LONG_PANEL_SQL = f"WITH {_PANEL_CTES}\nSELECT asset, date, price, market_cap FROM panel"

ALIGN_TO_ANCHOR_SQL = f"WITH {_PANEL_CTES}\nSELECT asset, date, price, market_cap FROM anchored"

SELECT_PRICE_SERIES_SQL = f"""WITH {_PANEL_CTES}
SELECT r.asset, d.date, r.asset || '_current_price_usd' AS series, a.price
FROM coin_registry r CROSS JOIN adates d
LEFT JOIN anchored a ON a.asset = r.asset AND a.date = d.date"""

ANCHOR_COVERAGE_BY_ASSET_SQL = f"""WITH {_PANEL_CTES}
SELECT r.asset,
       (SELECT count(*) FROM adates) AS anchor_dates,
       (SELECT count(a.price) FROM anchored a WHERE a.asset = r.asset) AS covered,
       (SELECT min(p.date) FROM panel p WHERE p.asset = r.asset) AS first_date,
       (SELECT max(p.date) FROM panel p WHERE p.asset = r.asset) AS last_date
FROM coin_registry r"""


def _start(col: str, grain: str) -> str:
    return col if grain == "day" else f"CAST(date_trunc('{grain}', {col}) AS DATE)"


def _end(col: str, grain: str) -> str:
    step = {"day": None, "week": "INTERVAL 6 DAY", "month": "INTERVAL 1 MONTH", "quarter": "INTERVAL 3 MONTH", "year": "INTERVAL 1 YEAR"}[grain]
    if grain == "day":
        return col
    if grain == "week":
        return f"CAST({col} + {step} AS DATE)"
    return f"CAST({col} + {step} - INTERVAL 1 DAY AS DATE)"


def _metrics_ctes(grain: str) -> str:
    """Per registry asset and period of ``grain``: the eight moments, the
    running first/last means and the growth rates (view ``per_asset``)."""
    return _PANEL_CTES + f""",
periods AS (SELECT DISTINCT {_start('date', grain)} AS p FROM adates),
grid AS (SELECT r.asset, r.ordinal, p.p FROM coin_registry r CROSS JOIN periods p),
agg AS (
  SELECT asset, {_start('date', grain)} AS p,
         avg(price) AS ap, avg(price * price) AS ap2, avg(market_cap) AS ac, avg(market_cap * market_cap) AS ac2,
         var_pop(price) AS vp, var_pop(market_cap) AS vc, stddev_pop(price) AS sp, stddev_pop(market_cap) AS sc
  FROM anchored GROUP BY 1, 2
),
running AS (
  SELECT g.asset, g.ordinal, g.p,
    coalesce((SELECT avg(a.price) FROM anchored a WHERE a.asset = g.asset AND a.date <= g.p), 0) AS first_price_usd,
    coalesce((SELECT avg(a.price) FROM anchored a WHERE a.asset = g.asset AND a.date <= {_end('g.p', grain)}), 0) AS last_price_usd,
    coalesce((SELECT avg(a.market_cap) FROM anchored a WHERE a.asset = g.asset AND a.date <= g.p), 0) AS first_market_cap_usd,
    coalesce((SELECT avg(a.market_cap) FROM anchored a WHERE a.asset = g.asset AND a.date <= {_end('g.p', grain)}), 0) AS last_market_cap_usd
  FROM grid g
),
per_asset AS (
  SELECT g.asset, g.ordinal, g.p,
         a.ap AS average_price_usd, a.ap2 AS average_price_usd_sq,
         a.ac AS average_market_cap_usd, a.ac2 AS average_market_cap_usd_sq,
         a.vp AS price_variance, a.vc AS market_cap_variance,
         CASE WHEN a.ap <> 0 THEN a.sp / a.ap END AS price_volatility,
         coalesce(CASE WHEN a.ac <> 0 THEN a.sc / a.ac END, 0) AS market_cap_volatility,
         r.first_market_cap_usd, r.last_market_cap_usd,
         CASE WHEN r.first_market_cap_usd <> 0
              THEN (r.last_market_cap_usd - r.first_market_cap_usd) / r.first_market_cap_usd * 100 ELSE 0 END
           AS market_cap_growth_rate,
         r.first_price_usd, r.last_price_usd,
         CASE WHEN r.first_price_usd <> 0
              THEN (r.last_price_usd - r.first_price_usd) / r.first_price_usd * 100 ELSE 0 END
           AS price_growth_rate
  FROM grid g
  LEFT JOIN agg a ON a.asset = g.asset AND a.p = g.p
  JOIN running r ON r.asset = g.asset AND r.p = g.p
)"""


_MOMENTS = (
    "average_price_usd, average_price_usd_sq, average_market_cap_usd, average_market_cap_usd_sq, "
    "price_variance, market_cap_variance, price_volatility, market_cap_volatility"
)
_SCORECARD = (
    _MOMENTS + ", first_market_cap_usd, last_market_cap_usd, market_cap_growth_rate, "
    "first_price_usd, last_price_usd, price_growth_rate"
)


def asset_moments_sql(grain: str) -> str:
    return f"WITH {_metrics_ctes(grain)}\nSELECT asset, p AS metric_time__{grain}, {_MOMENTS} FROM per_asset"


def scorecard_sql(grain: str) -> str:
    return f"WITH {_metrics_ctes(grain)}\nSELECT asset, p AS metric_time__{grain}, {_SCORECARD} FROM per_asset"


ASSET_MOMENTS_DAILY_SQL = asset_moments_sql("day")
ASSET_MOMENTS_WEEKLY_SQL = asset_moments_sql("week")
ASSET_MOMENTS_MONTHLY_SQL = asset_moments_sql("month")
ASSET_MOMENTS_QUARTERLY_SQL = asset_moments_sql("quarter")
ASSET_MOMENTS_YEARLY_SQL = asset_moments_sql("year")
MONTHLY_ASSET_SCORECARD_SQL = scorecard_sql("month")
WEEKLY_ASSET_SCORECARD_SQL = scorecard_sql("week")

ASSET_MOMENTS_OVERALL_SQL = f"""WITH {_PANEL_CTES}
SELECT r.asset, avg(a.price) AS average_price_usd, avg(a.price * a.price) AS average_price_usd_sq,
       avg(a.market_cap) AS average_market_cap_usd, avg(a.market_cap * a.market_cap) AS average_market_cap_usd_sq,
       var_pop(a.price) AS price_variance, var_pop(a.market_cap) AS market_cap_variance,
       CASE WHEN avg(a.price) <> 0 THEN stddev_pop(a.price) / avg(a.price) END AS price_volatility,
       coalesce(CASE WHEN avg(a.market_cap) <> 0 THEN stddev_pop(a.market_cap) / avg(a.market_cap) END, 0)
         AS market_cap_volatility
FROM coin_registry r LEFT JOIN anchored a ON a.asset = r.asset
GROUP BY r.asset"""

PERIOD_FIRST_LAST_MONTHLY_SQL = f"""WITH {_metrics_ctes('month')}
SELECT asset, p AS metric_time__month, first_price_usd, last_price_usd, first_market_cap_usd, last_market_cap_usd
FROM per_asset"""

GROWTH_RATES_MONTHLY_SQL = f"""WITH {_metrics_ctes('month')}
SELECT asset, p AS metric_time__month, price_growth_rate, market_cap_growth_rate FROM per_asset"""

GROWTH_RATES_OBSERVED_MONTHLY_SQL = f"""WITH {_metrics_ctes('month')},
obs AS (
  SELECT asset, {_start('date', 'month')} AS p,
         arg_min(price, date) FILTER (WHERE price IS NOT NULL) AS fp,
         arg_max(price, date) FILTER (WHERE price IS NOT NULL) AS lp,
         arg_min(market_cap, date) FILTER (WHERE market_cap IS NOT NULL) AS fc,
         arg_max(market_cap, date) FILTER (WHERE market_cap IS NOT NULL) AS lc
  FROM anchored GROUP BY 1, 2
)
SELECT g.asset, g.p AS metric_time__month,
       CASE WHEN o.fp <> 0 THEN (o.lp - o.fp) / o.fp * 100 ELSE 0 END AS price_growth_rate,
       CASE WHEN o.fc <> 0 THEN (o.lc - o.fc) / o.fc * 100 ELSE 0 END AS market_cap_growth_rate
FROM grid g LEFT JOIN obs o ON o.asset = g.asset AND o.p = g.p"""

METRICS_BY_SYMBOL_SQL = f"""WITH {_PANEL_CTES}
SELECT asset, {_start('date', 'month')} AS metric_time__month, symbol,
       avg(current_price_usd) AS average_price_usd, var_pop(current_price_usd) AS price_variance,
       CASE WHEN avg(current_price_usd) <> 0 THEN stddev_pop(current_price_usd) / avg(current_price_usd) END
         AS price_volatility
FROM typed
WHERE asset IN (SELECT asset FROM coin_registry) AND date IN (SELECT date FROM adates)
GROUP BY 1, 2, 3"""

YEARLY_STATS_SQL = f"""WITH {_typed_ctes()}
SELECT asset, CAST(year(date) AS INTEGER) AS analysis_date, count(*) AS record_count,
       avg(current_price_usd) AS avg_current_price_usd, var_samp(current_price_usd) AS current_price_variance,
       avg(market_cap_usd) AS avg_market_cap_usd, var_samp(market_cap_usd) AS market_cap_variance
FROM typed WHERE asset IN (SELECT asset FROM coin_registry)
GROUP BY 1, 2 ORDER BY 1, 2"""

# The calendar of daily metrics: 3,650 days back and 30 ahead of its last day.
_SPINE = """spine AS (
  SELECT CAST(d AS DATE) AS date_day
  FROM generate_series(DATE '2025-12-31' - INTERVAL 3650 DAY, DATE '2025-12-31' + INTERVAL 30 DAY, INTERVAL 1 DAY) t(d)
)"""

EXPANDING_MEAN_DAILY_SQL = f"""WITH {_PANEL_CTES}, {_SPINE}
SELECT r.asset, s.date_day AS metric_time__day,
       coalesce(avg(a.price), 0) AS cumulative_price, coalesce(avg(a.market_cap), 0) AS cumulative_market_cap
FROM coin_registry r CROSS JOIN spine s
LEFT JOIN anchored a ON a.asset = r.asset AND a.date <= s.date_day
GROUP BY 1, 2"""

FILL_ON_SPINE_SQL = f"""WITH {_PANEL_CTES}, {_SPINE},
months AS (SELECT DISTINCT {_start('date_day', 'month')} AS m FROM spine)
SELECT r.asset, m.m AS metric_time__month, coalesce(avg(a.price), 0) AS average_price_usd
FROM coin_registry r CROSS JOIN months m
LEFT JOIN anchored a ON a.asset = r.asset AND {_start('a.date', 'month')} = m.m
GROUP BY 1, 2"""

_MA_CTES = _PANEL_CTES + """,
ma_days AS (
  SELECT DISTINCT CAST(d.date + INTERVAL (k) DAY AS DATE) AS day
  FROM adates d CROSS JOIN range(0, 7) t(k)
),
ma AS (
  SELECT r.asset, m.day AS metric_time__day, avg(a.price) AS price_moving_average_7d
  FROM coin_registry r CROSS JOIN ma_days m
  LEFT JOIN anchored a ON a.asset = r.asset AND a.date BETWEEN m.day - INTERVAL 6 DAY AND m.day
  GROUP BY 1, 2
)"""

PRICE_MOVING_AVERAGE_7D_SQL = f"WITH {_MA_CTES}\nSELECT * FROM ma"

PRICE_MOVING_AVERAGE_WEEKLY_SQL = f"""WITH {_MA_CTES},
ranked_ma AS (
  SELECT *, row_number() OVER (PARTITION BY asset, {_start('metric_time__day', 'week')} ORDER BY metric_time__day) AS rn
  FROM ma
)
SELECT asset, {_start('metric_time__day', 'week')} AS metric_time__week, price_moving_average_7d
FROM ranked_ma WHERE rn = 1"""


def _holder(value: str, pick: str) -> str:
    if pick == "max":
        return f"first(asset ORDER BY {value} DESC, ordinal) FILTER (WHERE {value} IS NOT NULL)"
    return f"first(asset ORDER BY {value}, ordinal) FILTER (WHERE {value} <> 0)"


CROSS_ASSET_EXPRESSIONS = {
    "max_price_all_coins": "max(average_price_usd)",
    "min_price_all_coins": "min(average_price_usd)",
    "min_price_volatility_all_coins": "min(price_volatility)",
    "max_price_volatility_all_coins": "max(price_volatility)",
    "min_market_cap_volatility_all_coins": "coalesce(min(market_cap_volatility) FILTER (WHERE market_cap_volatility <> 0), 0)",
    "max_market_cap_volatility_all_coins": "max(market_cap_volatility)",
    "coin_with_max_market_cap_volatility": _holder("market_cap_volatility", "max"),
    "coin_with_max_price_volatility": _holder("price_volatility", "max"),
    "coin_with_min_price_volatility": _holder("price_volatility", "min"),
    "coin_with_min_market_cap_volatility": _holder("market_cap_volatility", "min"),
    "max_market_cap_growth_rate": "max(market_cap_growth_rate)",
    "coin_with_max_market_cap_growth_rate": _holder("market_cap_growth_rate", "max"),
    "min_market_cap_growth_rate": "min(market_cap_growth_rate)",
    "coin_with_min_market_cap_growth_rate": _holder("market_cap_growth_rate", "min"),
    "max_price_growth_rate": "max(price_growth_rate)",
    "coin_with_max_price_growth_rate": _holder("price_growth_rate", "max"),
    "min_price_growth_rate": "min(price_growth_rate)",
    "coin_with_min_price_growth_rate": _holder("price_growth_rate", "min"),
}

_VOLATILITY = [
    "min_price_volatility_all_coins", "max_price_volatility_all_coins", "min_market_cap_volatility_all_coins",
    "max_market_cap_volatility_all_coins", "coin_with_max_market_cap_volatility", "coin_with_max_price_volatility",
    "coin_with_min_price_volatility", "coin_with_min_market_cap_volatility",
]
_PRICE = ["max_price_all_coins", "min_price_all_coins"]
_MCG = ["max_market_cap_growth_rate", "coin_with_max_market_cap_growth_rate", "min_market_cap_growth_rate",
        "coin_with_min_market_cap_growth_rate"]
_PG = ["max_price_growth_rate", "coin_with_max_price_growth_rate", "min_price_growth_rate",
       "coin_with_min_price_growth_rate"]


def cross_asset_sql(grain: str, metrics: list[str], tail: str = "") -> str:
    cols = ",\n       ".join(f"{CROSS_ASSET_EXPRESSIONS[m]} AS {m}" for m in metrics)
    return f"WITH {_metrics_ctes(grain)}\nSELECT p AS metric_time__{grain},\n       {cols}\nFROM per_asset GROUP BY p{tail}"


VOLATILITY_EXTREMES_MONTHLY_SQL = cross_asset_sql("month", _VOLATILITY)
PRICE_EXTREMES_MONTHLY_SQL = cross_asset_sql("month", _PRICE)
MARKET_CAP_GROWTH_EXTREMES_MONTHLY_SQL = cross_asset_sql("month", _MCG)
PRICE_GROWTH_EXTREMES_MONTHLY_SQL = cross_asset_sql("month", _PG)
MARKET_SUMMARY_WEEKLY_SQL = cross_asset_sql("week", list(CROSS_ASSET_EXPRESSIONS))
MARKET_SUMMARY_MONTHLY_SQL = cross_asset_sql("month", list(CROSS_ASSET_EXPRESSIONS))
MARKET_SUMMARY_QUARTERLY_SQL = cross_asset_sql("quarter", list(CROSS_ASSET_EXPRESSIONS))
MARKET_SUMMARY_YEARLY_SQL = cross_asset_sql("year", list(CROSS_ASSET_EXPRESSIONS))
VOLATILITY_REPORT_SQL = cross_asset_sql("month", _VOLATILITY, "\nORDER BY p DESC LIMIT 10")
GROWTH_REPORT_SQL = cross_asset_sql("week", _PG, "\nORDER BY p DESC LIMIT 24")

ZERO_FILLED_EXTREMES_MONTHLY_SQL = f"""WITH {_metrics_ctes('month')}
SELECT p AS metric_time__month,
       max(coalesce(average_price_usd, 0)) AS max_price_all_coins,
       min(coalesce(average_price_usd, 0)) AS min_price_all_coins,
       min(coalesce(price_volatility, 0)) AS min_price_volatility_all_coins,
       max(coalesce(price_volatility, 0)) AS max_price_volatility_all_coins,
       max(coalesce(market_cap_volatility, 0)) AS max_market_cap_volatility_all_coins
FROM per_asset GROUP BY p"""

DAILY_PRICE_LEADER_SQL = f"""WITH {_PANEL_CTES},
wide AS (
  SELECT d.date, r.asset, r.ordinal, a.price, a.market_cap
  FROM adates d CROSS JOIN coin_registry r
  LEFT JOIN anchored a ON a.asset = r.asset AND a.date = d.date
)
SELECT date,
       first(asset ORDER BY price DESC, ordinal) FILTER (WHERE price IS NOT NULL) AS top_price_asset,
       max(price) AS top_price,
       first(asset ORDER BY market_cap DESC, ordinal) FILTER (WHERE market_cap IS NOT NULL) AS top_market_cap_asset,
       max(market_cap) AS top_market_cap
FROM wide GROUP BY date"""

DAILY_LEAST_NONZERO_PRICE_SQL = f"""WITH {_PANEL_CTES},
wide AS (
  SELECT d.date, r.asset, r.ordinal, a.price
  FROM adates d CROSS JOIN coin_registry r
  LEFT JOIN anchored a ON a.asset = r.asset AND a.date = d.date
)
SELECT date,
       first(asset ORDER BY price, ordinal) FILTER (WHERE price <> 0) AS least_price_asset,
       coalesce(min(price) FILTER (WHERE price <> 0), 0) AS least_nonzero_price
FROM wide GROUP BY date"""


def _correlation_sql(kinds: list[str]) -> str:
    labels = {
        "overall": "CAST(NULL AS VARCHAR)",
        "yearly": "CAST(year(date) AS VARCHAR)",
        "quarterly": "CAST(year(date) AS VARCHAR) || 'Q' || CAST(quarter(date) AS VARCHAR)",
    }
    tagged = " UNION ALL ".join(
        f"SELECT asset, date, price, '{k}' AS ptype, {labels[k]} AS period FROM anchored" for k in kinds
    )
    return f"""WITH {_PANEL_CTES},
tagged AS ({tagged}),
periods AS (SELECT DISTINCT ptype, period FROM tagged),
pairs AS (
  SELECT x.ptype, x.period, x.asset AS a, y.asset AS b, x.price AS px, y.price AS py
  FROM tagged x JOIN tagged y
    ON x.date = y.date AND x.ptype = y.ptype AND x.period IS NOT DISTINCT FROM y.period
  WHERE x.price IS NOT NULL AND y.price IS NOT NULL
),
stats AS (
  SELECT ptype, period, a, b,
         CASE WHEN count(*) < 2 OR min(px) = max(px) OR min(py) = max(py) THEN NULL ELSE corr(px, py) END AS c
  FROM pairs GROUP BY 1, 2, 3, 4
)
SELECT r1.asset || '_current_price_usd' AS coin1, r2.asset || '_current_price_usd' AS coin2,
       CASE WHEN isnan(s.c) THEN NULL ELSE s.c END AS correlation,
       p.ptype AS time_period_type, p.period AS time_period
FROM periods p CROSS JOIN coin_registry r1 CROSS JOIN coin_registry r2
LEFT JOIN stats s ON s.ptype = p.ptype AND s.period IS NOT DISTINCT FROM p.period AND s.a = r1.asset AND s.b = r2.asset"""


CORRELATION_OVERALL_SQL = _correlation_sql(["overall"])
CORRELATION_YEARLY_SQL = _correlation_sql(["yearly"])
CORRELATION_QUARTERLY_SQL = _correlation_sql(["quarterly"])
CORRELATION_TABLE_SQL = _correlation_sql(["overall", "yearly", "quarterly"])

PAYLOAD_QUALITY_BY_ASSET_SQL = f"""WITH rows AS (
  SELECT asset, market_data,
         {_strict('market_data')} AS md
  FROM coin_history
)
SELECT asset, count(*) AS row_count,
       count(*) FILTER (WHERE market_data IS NULL OR regexp_full_match(market_data, '\\s*\\{{\\s*\\}}\\s*')) AS null_market_data,
       count(*) FILTER (WHERE market_data IS NOT NULL AND md IS NULL) AS invalid_market_data,
       count(*) FILTER (WHERE {_num('md', '$.current_price.usd')} IS NULL) AS null_price,
       count(*) FILTER (WHERE {_num('md', '$.current_price.usd')} <= 0) AS nonpositive_price,
       count(*) FILTER (WHERE json_type(md, '$.current_price.usd') = 'VARCHAR') AS text_price
FROM rows GROUP BY asset"""

ID_MISMATCH_REPORT_SQL = """SELECT h.asset, h.id, r.api_id, count(*) AS row_count, count(DISTINCT h.date) AS days
FROM coin_history h JOIN coin_registry r ON r.asset = h.asset
WHERE h.id IS DISTINCT FROM r.api_id
GROUP BY 1, 2, 3"""

DUPLICATE_SNAPSHOTS_SQL = """SELECT asset, date, count(*) AS copies,
       count(DISTINCT (id, symbol, name, market_data, developer_data, public_interest_stats)) AS distinct_payloads,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM coin_history GROUP BY asset, date HAVING count(*) >= 2"""

_TOP_CTES = _PANEL_CTES + """,
cand AS (
  SELECT p.asset, p.date, r.ordinal, r.api_id AS coin_id, t.name AS coin_name, p.price AS current_price, p.market_cap,
         CASE WHEN e.price <> 0 THEN (p.price - e.price) / e.price * 100 END AS price_change_7d
  FROM panel p
  JOIN coin_registry r ON r.asset = p.asset
  LEFT JOIN typed t ON t.asset = p.asset AND t.date = p.date
  LEFT JOIN panel e ON e.asset = p.asset AND e.date = p.date - INTERVAL 7 DAY
  WHERE p.market_cap IS NOT NULL
)"""

TOP_MARKETS_SQL = f"""WITH {_TOP_CTES}
SELECT coin_id, coin_name, current_price, market_cap, price_change_7d FROM cand
WHERE date = (SELECT max(date) FROM panel)
ORDER BY market_cap DESC, ordinal LIMIT 5"""

BEST_MOVER_SQL = f"""WITH {_TOP_CTES},
top AS (
  SELECT coin_name, price_change_7d FROM cand WHERE date = (SELECT max(date) FROM panel)
  ORDER BY market_cap DESC, ordinal LIMIT 5
)
SELECT coin_name, avg(price_change_7d) AS avg_price_change_7d FROM top
GROUP BY coin_name HAVING avg(price_change_7d) IS NOT NULL
ORDER BY avg_price_change_7d DESC, coin_name LIMIT 1"""

DAILY_TOP_MARKETS_SQL = f"""WITH {_TOP_CTES},
by_cap AS (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY market_cap DESC, ordinal) AS market_rank FROM cand
)
SELECT date, CAST(market_rank AS INTEGER) AS market_rank, coin_id, coin_name, current_price, market_cap, price_change_7d
FROM by_cap WHERE market_rank <= 5"""


def _chart_sql(drop_last: bool) -> str:
    last = "- 1" if drop_last else ""
    return f"""WITH parsed AS (
  SELECT asset, chart_id, fetched_at,
         TRY_CAST(prices AS DOUBLE[][]) AS p,
         TRY_CAST(market_caps AS DOUBLE[][]) AS m,
         TRY_CAST(total_volumes AS DOUBLE[][]) AS v
  FROM market_chart
),
points AS (
  SELECT asset, chart_id, fetched_at, i,
         make_timestamp(CAST(round_even(CAST(p[i][1] AS DECIMAL(20, 0)) / 1000, 0) AS BIGINT) * 1000000) AS date,
         p[i][2] AS price, m[i][2] AS market_cap, v[i][2] AS total_volume
  FROM parsed, range(1, len(p) + 1 {last}) t(i)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY asset, date ORDER BY fetched_at DESC, chart_id DESC, i) AS rn FROM points
)
SELECT asset, date, price, market_cap, total_volume FROM ranked WHERE rn = 1"""


EXPLODE_MARKET_CHART_SQL = _chart_sql(True)
EXPLODE_MARKET_CHART_ALL_POINTS_SQL = _chart_sql(False)

_ITEMS = """items AS (
  SELECT run_id, pos, trim(item) AS api_id
  FROM fetch_runs, unnest(string_split(coins_arg, ',')) WITH ORDINALITY AS u(item, pos)
  WHERE trim(item) <> ''
)"""

NORMALIZE_ASSET_LISTS_SQL = f"""WITH {_ITEMS}
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY pos) AS INTEGER) AS position,
       api_id, replace(api_id, '-', '_') AS asset
FROM items"""

PLAN_MISSING_DAYS_SQL = f"""WITH {_ITEMS},
wanted AS (
  SELECT DISTINCT i.run_id, i.api_id AS requested_id, CAST(d AS DATE) AS date
  FROM items i JOIN fetch_runs r ON r.run_id = i.run_id,
       generate_series(r.as_of - INTERVAL (r.days) DAY, CAST(r.as_of AS TIMESTAMP), INTERVAL 1 DAY) t(d)
)
SELECT w.run_id, w.requested_id, replace(w.requested_id, '-', '_') AS asset, w.date
FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM coin_history h WHERE h.id = w.requested_id AND h.date = w.date)"""

FETCH_RUN_OUTCOMES_SQL = """WITH one AS (SELECT DISTINCT * FROM history_responses)
SELECT run_id, count(*) AS requests,
       count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status = 429) AS rate_limited,
       count(*) FILTER (WHERE status = 404) AS not_found,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_error,
       count(*) FILTER (WHERE status IS NULL) AS failed,
       count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN (200, 429, 404) AND NOT status BETWEEN 500 AND 599) AS other,
       sum(attempts) AS attempts,
       count(*) FILTER (WHERE attempts > 1) AS retried,
       count(DISTINCT (requested_id, requested_date)) FILTER (WHERE status = 200) AS days_ok
FROM one GROUP BY run_id"""

READ_SELECTED_HISTORY_SQL = f"""WITH {_ITEMS},
latest AS (SELECT run_id FROM fetch_runs ORDER BY started_at DESC, run_id DESC LIMIT 1)
SELECT h.* FROM coin_history h
WHERE h.asset IN (SELECT replace(api_id, '-', '_') FROM items WHERE run_id IN (SELECT run_id FROM latest))"""

_CUTOFF = "TIMESTAMP '2025-12-17 00:00:00'"

def _typed_named(prefix: str, where: str) -> str:
    body = _typed_ctes(f"(SELECT * FROM coin_history WHERE {where})")
    for name in ("ranked", "best", "typed"):
        body = body.replace(f"{name} AS (", f"{prefix}_{name} AS (").replace(f"FROM {name} ", f"FROM {prefix}_{name} ")
        body = body.replace(f"FROM {name}\n", f"FROM {prefix}_{name}\n")
    return body


_TWO_LOADS = _typed_named("t1", f"loaded_at < {_CUTOFF}") + "," + _typed_named("t2", f"loaded_at >= {_CUTOFF}")

ROWS_AFTER_WATERMARK_SQL = f"""WITH {_TWO_LOADS},
marks AS (SELECT asset, max(date) AS mark FROM t1_typed GROUP BY asset)
SELECT s.asset, s.date, s.id, s.symbol, s.name, s.current_price_usd, s.market_cap_usd, s.forks, s.stars, s.alexa_rank
FROM t2_typed s LEFT JOIN marks m ON m.asset = s.asset
WHERE m.mark IS NULL OR s.date > m.mark"""

INCREMENTAL_TYPED_LOAD_SQL = f"""WITH {_TWO_LOADS},
marks AS (SELECT asset, max(date) AS mark FROM t1_typed GROUP BY asset)
SELECT asset, date, id, symbol, name, current_price_usd, market_cap_usd, forks, stars, alexa_rank FROM t1_typed
UNION ALL
SELECT s.asset, s.date, s.id, s.symbol, s.name, s.current_price_usd, s.market_cap_usd, s.forks, s.stars, s.alexa_rank
FROM t2_typed s LEFT JOIN marks m ON m.asset = s.asset
WHERE m.mark IS NULL OR s.date > m.mark"""


# The fifteen per-asset metric names and the eighteen cross-asset names.
_ASSET_METRIC_NAMES = [
    "average_price_usd", "average_price_usd_sq", "average_market_cap_usd", "average_market_cap_usd_sq",
    "price_variance", "market_cap_variance", "price_volatility", "market_cap_volatility",
    "first_market_cap_usd", "last_market_cap_usd", "market_cap_growth_rate",
    "first_price_usd", "last_price_usd", "price_growth_rate", "price_moving_average_7d",
]
_TIME_ITEMS = ["metric_time", "metric_time__day", "metric_time__week", "metric_time__month",
               "metric_time__quarter", "metric_time__year"]


def _sql_list(values: list[str]) -> str:
    return "[" + ", ".join(f"'{v}'" for v in values) + "]"


VALIDATE_METRIC_REQUESTS_SQL = f"""WITH catalog AS (
  SELECT list(name) AS names FROM (
    SELECT r.asset || '_' || m AS name FROM coin_registry r, unnest({_sql_list(_ASSET_METRIC_NAMES)}) t(m)
    UNION ALL SELECT unnest({_sql_list(list(CROSS_ASSET_EXPRESSIONS))})
  )
),
req AS (
  SELECT request_id,
         CASE WHEN json_valid(arguments) AND json_type(arguments) = 'OBJECT' THEN CAST(arguments AS JSON) END AS j
  FROM metric_requests
),
f AS (
  SELECT request_id, j,
         json_type(j, '$.metrics') AS mt, json_type(j, '$.groupBy') AS gt,
         json_type(j, '$.orderBy') AS ot, json_type(j, '$.limit') AS lt,
         CASE WHEN json_type(j, '$.metrics') = 'ARRAY' THEN json_extract_string(j, '$.metrics[*]') END AS metrics,
         CASE WHEN json_type(j, '$.groupBy') = 'ARRAY' THEN json_extract_string(j, '$.groupBy[*]') ELSE [] END AS gb,
         CASE WHEN json_type(j, '$.orderBy') = 'ARRAY' THEN json_extract_string(j, '$.orderBy[*]') ELSE [] END AS ob,
         CASE WHEN json_type(j, '$.limit') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              AND CAST(json_extract_string(j, '$.limit') AS DOUBLE) >= 0
              THEN CAST(json_extract_string(j, '$.limit') AS DOUBLE) END AS lim
  FROM req
),
checked AS (
  SELECT request_id, lim,
    CASE
      WHEN j IS NULL THEN 'malformed'
      WHEN mt IS DISTINCT FROM 'ARRAY' OR len(metrics) = 0 THEN 'no_metrics'
      WHEN len(list_filter(metrics, lambda x: NOT list_contains(names, x))) > 0 THEN 'unknown_metric'
      WHEN (gt IS NOT NULL AND gt <> 'ARRAY')
           OR len(list_filter(gb, lambda x: NOT list_contains({_sql_list(_TIME_ITEMS)}, x))) > 0
           OR len(gb) > 1 THEN 'bad_group_by'
      WHEN (ot IS NOT NULL AND ot <> 'ARRAY')
           OR len(list_filter(ob, lambda x: NOT (
                list_contains(metrics, CASE WHEN starts_with(x, '-') THEN x[2:] ELSE x END)
                OR list_contains(gb, CASE WHEN starts_with(x, '-') THEN x[2:] ELSE x END)
                OR ((CASE WHEN starts_with(x, '-') THEN x[2:] ELSE x END) = 'metric_time'
                    AND len(list_filter(gb, lambda g: list_contains({_sql_list(_TIME_ITEMS)}, g))) > 0)))) > 0
           THEN 'bad_order_by'
      WHEN lt IS NOT NULL AND lim IS NULL THEN 'bad_limit'
    END AS reason
  FROM f CROSS JOIN catalog
)
SELECT request_id, reason IS NULL AS is_valid, reason, CAST(trunc(lim) AS BIGINT) AS limit_rows FROM checked"""

# Reference SQL by job name.
REFERENCE_SQL = {
    "build_typed_history": BUILD_TYPED_HISTORY_SQL,
    "entity_keys": ENTITY_KEYS_SQL,
    "build_long_panel": BUILD_LONG_PANEL_SQL,
    "align_to_anchor": ALIGN_TO_ANCHOR_SQL,
    "select_price_series": SELECT_PRICE_SERIES_SQL,
    "anchor_coverage_by_asset": ANCHOR_COVERAGE_BY_ASSET_SQL,
    "asset_moments_daily": ASSET_MOMENTS_DAILY_SQL,
    "asset_moments_weekly": ASSET_MOMENTS_WEEKLY_SQL,
    "asset_moments_monthly": ASSET_MOMENTS_MONTHLY_SQL,
    "asset_moments_quarterly": ASSET_MOMENTS_QUARTERLY_SQL,
    "asset_moments_yearly": ASSET_MOMENTS_YEARLY_SQL,
    "asset_moments_overall": ASSET_MOMENTS_OVERALL_SQL,
    "metrics_by_symbol": METRICS_BY_SYMBOL_SQL,
    "yearly_stats": YEARLY_STATS_SQL,
    "period_first_last_monthly": PERIOD_FIRST_LAST_MONTHLY_SQL,
    "growth_rates_monthly": GROWTH_RATES_MONTHLY_SQL,
    "growth_rates_observed_monthly": GROWTH_RATES_OBSERVED_MONTHLY_SQL,
    "monthly_asset_scorecard": MONTHLY_ASSET_SCORECARD_SQL,
    "weekly_asset_scorecard": WEEKLY_ASSET_SCORECARD_SQL,
    "expanding_mean_daily": EXPANDING_MEAN_DAILY_SQL,
    "fill_on_spine": FILL_ON_SPINE_SQL,
    "price_moving_average_7d": PRICE_MOVING_AVERAGE_7D_SQL,
    "price_moving_average_weekly": PRICE_MOVING_AVERAGE_WEEKLY_SQL,
    "volatility_extremes_monthly": VOLATILITY_EXTREMES_MONTHLY_SQL,
    "price_extremes_monthly": PRICE_EXTREMES_MONTHLY_SQL,
    "market_cap_growth_extremes_monthly": MARKET_CAP_GROWTH_EXTREMES_MONTHLY_SQL,
    "price_growth_extremes_monthly": PRICE_GROWTH_EXTREMES_MONTHLY_SQL,
    "market_summary_weekly": MARKET_SUMMARY_WEEKLY_SQL,
    "market_summary_monthly": MARKET_SUMMARY_MONTHLY_SQL,
    "market_summary_quarterly": MARKET_SUMMARY_QUARTERLY_SQL,
    "market_summary_yearly": MARKET_SUMMARY_YEARLY_SQL,
    "zero_filled_extremes_monthly": ZERO_FILLED_EXTREMES_MONTHLY_SQL,
    "daily_price_leader": DAILY_PRICE_LEADER_SQL,
    "daily_least_nonzero_price": DAILY_LEAST_NONZERO_PRICE_SQL,
    "volatility_report": VOLATILITY_REPORT_SQL,
    "growth_report": GROWTH_REPORT_SQL,
    "correlation_overall": CORRELATION_OVERALL_SQL,
    "correlation_yearly": CORRELATION_YEARLY_SQL,
    "correlation_quarterly": CORRELATION_QUARTERLY_SQL,
    "correlation_table": CORRELATION_TABLE_SQL,
    "payload_quality_by_asset": PAYLOAD_QUALITY_BY_ASSET_SQL,
    "id_mismatch_report": ID_MISMATCH_REPORT_SQL,
    "duplicate_snapshots": DUPLICATE_SNAPSHOTS_SQL,
    "top_markets": TOP_MARKETS_SQL,
    "best_mover": BEST_MOVER_SQL,
    "daily_top_markets": DAILY_TOP_MARKETS_SQL,
    "explode_market_chart": EXPLODE_MARKET_CHART_SQL,
    "explode_market_chart_all_points": EXPLODE_MARKET_CHART_ALL_POINTS_SQL,
    "normalize_asset_lists": NORMALIZE_ASSET_LISTS_SQL,
    "plan_missing_days": PLAN_MISSING_DAYS_SQL,
    "fetch_run_outcomes": FETCH_RUN_OUTCOMES_SQL,
    "read_selected_history": READ_SELECTED_HISTORY_SQL,
    "rows_after_watermark": ROWS_AFTER_WATERMARK_SQL,
    "incremental_typed_load": INCREMENTAL_TYPED_LOAD_SQL,
    "validate_metric_requests": VALIDATE_METRIC_REQUESTS_SQL,
    "stream_validate_metric_requests": VALIDATE_METRIC_REQUESTS_SQL,
}
