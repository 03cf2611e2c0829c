"""Reference SQL, for DuckDB over the landed tables (views nav_payloads, catalog_payloads, fund_types).

Each statement restates what a query returns in plain SQL, independently of
the Spark plan: the metrics use a materialised daily calendar with row lags,
where the Spark job uses as-of RANGE frames, so agreement checks both.  The
statements share one chain of common table expressions.
"""

from __future__ import annotations

from fundlake import schemas
from fundlake.operators.catalog import BACK_END_MARK
from fundlake.sources import payloads as pl


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _between(col: str, start: str, end: str) -> str:
    """Text after the first ``start`` in ``col`` and before the next ``end``."""
    s, e, n = _q(start), _q(end), len(start)
    body = f"substr({col}, strpos({col}, {s}) + {n})"
    return (
        f"CASE WHEN strpos({col}, {s}) > 0 AND strpos({body}, {e}) > 0 "
        f"THEN substr({col}, strpos({col}, {s}) + {n}, strpos({body}, {e}) - 1) END"
    )


_INT = "('BIGINT', 'UBIGINT')"
_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE')"

CTE_CATALOG = f"""
cat_chunks AS (
  SELECT chunk_id, fetched_at,
         regexp_extract(payload, '(?s)^\\s*var r = (.*);\\s*$', 1) AS body
  FROM catalog_payloads
  WHERE regexp_full_match(payload, '(?s)\\s*var r = (.*);\\s*') AND json_valid(regexp_extract(payload, '(?s)^\\s*var r = (.*);\\s*$', 1))
    AND json_type(regexp_extract(payload, '(?s)^\\s*var r = (.*);\\s*$', 1)) = 'ARRAY'
),
cat_elems AS (
  SELECT chunk_id, fetched_at, unnest(json_extract(body, '$[*]')) AS rec,
         generate_subscripts(json_extract(body, '$[*]'), 1) - 1 AS pos
  FROM cat_chunks
),
cat_records AS (
  SELECT chunk_id, fetched_at, CAST(pos AS INTEGER) AS pos,
         CASE WHEN json_type(rec) = 'ARRAY' THEN json_extract_string(rec, '$[0]') END AS fund,
         CASE WHEN json_type(rec) = 'ARRAY' THEN json_extract_string(rec, '$[2]') END AS name,
         CASE WHEN json_type(rec) = 'ARRAY' THEN json_extract_string(rec, '$[3]') END AS label
  FROM cat_elems
),
cat_coded AS (
  SELECT r.*, t.type_code, t.category
  FROM cat_records r LEFT JOIN fund_types t
    ON regexp_replace(r.label, '^\\s+|\\s+$', '', 'g') = t.label
),
catalog AS (
  SELECT DISTINCT fund, name, type_code, category
  FROM cat_coded
  WHERE fund IS NOT NULL AND name IS NOT NULL AND label IS NOT NULL AND type_code IS NOT NULL
    AND NOT contains(name, '{BACK_END_MARK}')
),
worklist AS (
  SELECT DISTINCT category, fund FROM catalog WHERE category IS NOT NULL
)"""

_T = "t"
CTE_PAYLOADS = f"""
scan AS (
  SELECT DISTINCT ON (fetch_id) fetch_id,
         regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\\.js$', '') AS fund,
         fetched_at, status, payload
  FROM nav_payloads
),
txt AS (
  SELECT fetch_id, fund, fetched_at, status,
         CASE WHEN starts_with(payload, chr(65279)) THEN substr(payload, 2) ELSE payload END AS t
  FROM scan
),
sliced AS (
  SELECT fetch_id, fund, fetched_at,
         (t IS NULL OR regexp_full_match(t, '\\s*')) AS blank,
         {_between(_T, pl.HEADER_START, pl.HEADER_END)} AS h,
         {_between(_T, pl.UNIT_START, pl.UNIT_END)} AS u_txt,
         {_between(_T, pl.ACC_START, pl.ACC_END)} AS a_txt
  FROM txt
),
checked AS (
  SELECT fetch_id, fund, fetched_at, blank, u_txt, a_txt,
         CASE WHEN regexp_full_match(h, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
              THEN CAST(try_strptime(h, '%Y-%m-%d %H:%M:%S') AS DATE) END AS hdr_date,
         coalesce(CASE WHEN json_valid(u_txt) THEN json_type(u_txt) = 'ARRAY' AND json_array_length(u_txt) > 0
           AND list_bool_and(list_transform(json_extract(u_txt, '$[*]'),
                 lambda e: json_type(e) = 'OBJECT' AND json_type(e, '$.x') IN {_INT} AND json_type(e, '$.y') IN {_NUM})) END, false) AS unit_ok,
         coalesce(CASE WHEN json_valid(a_txt) THEN json_type(a_txt) = 'ARRAY' AND json_array_length(a_txt) > 0
           AND list_bool_and(list_transform(json_extract(a_txt, '$[*]'),
                 lambda e: json_type(e) = 'ARRAY' AND json_array_length(e) = 2
                      AND json_type(e, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))) END, false) AS acc_ok
  FROM sliced
),
validation AS (
  SELECT fetch_id, fund, fetched_at,
         CASE WHEN NOT blank THEN hdr_date END AS as_of,
         CASE WHEN blank THEN 'missing_payload'
              WHEN hdr_date IS NULL THEN 'bad_header'
              WHEN NOT unit_ok THEN 'bad_unit_series'
              WHEN NOT acc_ok THEN 'bad_acc_series' END AS reason,
         u_txt, a_txt
  FROM checked
)"""

CTE_NAV = """
choice AS (
  SELECT category, fund, fetch_id, as_of, fetched_at FROM (
    SELECT w.category, v.fund, v.fetch_id, v.as_of, v.fetched_at,
           row_number() OVER (PARTITION BY w.category, v.fund ORDER BY v.as_of DESC, v.fetched_at DESC, v.fetch_id DESC) AS rn
    FROM validation v JOIN worklist w ON v.fund = w.fund
    WHERE v.reason IS NULL)
  WHERE rn = 1
),
chosen_lists AS (
  SELECT c.category, c.fund, c.fetch_id,
         CASE WHEN v.reason IS NULL THEN
           list_transform(json_extract(v.u_txt, '$[*]'), lambda e: CAST(json_extract_string(e, '$.x') AS BIGINT)) END AS xs,
         CASE WHEN v.reason IS NULL THEN
           list_transform(json_extract(v.u_txt, '$[*]'), lambda e: CAST(json_extract_string(e, '$.y') AS DOUBLE)) END AS ys,
         CASE WHEN v.reason IS NULL THEN
           list_transform(json_extract(v.a_txt, '$[*]'), lambda e: TRY_CAST(json_extract_string(e, '$[1]') AS DOUBLE)) END AS accs
  FROM choice c JOIN validation v ON c.fetch_id = v.fetch_id
),
aligned AS (
  SELECT category, fund, fetch_id, CAST(i - 1 AS INTEGER) AS pos,
         DATE '1970-01-01' + CAST(floor((xs[i] + 28800000) / 86400000.0) AS INTEGER) AS date,
         ys[i] AS unit_nav,
         CASE WHEN i <= len(accs) THEN accs[i] END AS acc_nav
  FROM (SELECT *, generate_subscripts(xs, 1) AS i FROM chosen_lists)
),
last_points AS (
  SELECT category, fund, date, unit_nav, acc_nav FROM (
    SELECT *, row_number() OVER (PARTITION BY category, fund, date ORDER BY pos DESC) AS rn FROM aligned)
  WHERE rn = 1
),
repaired AS (
  SELECT category, fund, date, unit_nav, acc_nav AS acc_nav_reported,
         coalesce(acc_nav,
                  last_value(acc_nav IGNORE NULLS) OVER w
                    + (unit_nav - last_value(CASE WHEN acc_nav IS NOT NULL THEN unit_nav END IGNORE NULLS) OVER w),
                  unit_nav) AS acc_nav,
         acc_nav IS NULL AS repaired
  FROM last_points
  WINDOW w AS (PARTITION BY category, fund ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
grown AS (
  SELECT category, fund, date, unit_nav, acc_nav,
         CASE WHEN lag(unit_nav) OVER w IS NULL THEN 0.0
              WHEN lag(unit_nav) OVER w = 0 THEN NULL
              ELSE (acc_nav - lag(acc_nav) OVER w) / lag(unit_nav) OVER w END AS growth
  FROM repaired
  WHERE date >= DATE '2015-01-01'
  WINDOW w AS (PARTITION BY category, fund ORDER BY date)
),
nav AS (
  SELECT category, fund, date, unit_nav, acc_nav, growth FROM grown WHERE date > DATE '2015-01-01'
),
latest AS (SELECT category, max(date) AS latest FROM nav GROUP BY category)"""


def _metric_select() -> str:
    cols = []
    for h in schemas.HORIZONS:
        cols.append(
            f"CASE WHEN i >= {h} THEN (acc_nav - lag(acc_nav, {h}) OVER w) / NULLIF(lag(acc_nav, {h}) OVER w, 0) END AS ret_{h}d"
        )
    for q, lag in schemas.QUARTER_LAGS:
        a, b = f"lag(acc_nav, {lag}) OVER w", f"lag(acc_nav, {lag + 90}) OVER w"
        cols.append(f"CASE WHEN i >= {lag + 90} THEN ({a} - {b}) / NULLIF({b}, 0) END AS ret_{q}")

    def var(end_lag: int, n: int) -> str:
        s1 = f"(coalesce(lag(s1, {end_lag}) OVER w, 0) - coalesce(lag(s1, {end_lag + n}) OVER w, 0))" if end_lag else f"(s1 - coalesce(lag(s1, {n}) OVER w, 0))"
        s2 = f"(coalesce(lag(s2, {end_lag}) OVER w, 0) - coalesce(lag(s2, {end_lag + n}) OVER w, 0))" if end_lag else f"(s2 - coalesce(lag(s2, {n}) OVER w, 0))"
        # The numerator is an exact integer; converting it through its decimal text rounds it correctly.
        return f"CAST(CAST({n} * {s2} - {s1} * {s1} AS VARCHAR) AS DOUBLE) / {float(n * (n - 1))} / (1e24 / 100.0)"

    for h in schemas.HORIZONS:
        cols.append(f"CASE WHEN i >= {h} THEN {var(0, h + 1)} END AS var_{h}d")
    for q, lag in schemas.QUARTER_LAGS:
        cols.append(f"CASE WHEN i >= {lag + 90} THEN {var(lag, 91)} END AS var_{q}")
    for h in schemas.HORIZONS:
        cols.append(f"CASE WHEN i >= {h} THEN ({h + 1} - (lose - coalesce(lag(lose, {h + 1}) OVER w, 0))) / {float(h + 1)} END AS pos_{h}d")
    return ",\n         ".join(cols)


CTE_METRICS = f"""
active AS (
  SELECT n.category, n.fund, min(n.date) AS first_date, l.latest
  FROM nav n JOIN latest l ON n.category = l.category
  GROUP BY n.category, n.fund, l.latest
  HAVING max(n.date) = l.latest
),
calendar AS (
  SELECT category, fund, CAST(unnest(generate_series(first_date, latest, INTERVAL 1 DAY)) AS DATE) AS date FROM active
),
dense AS (
  SELECT c.category, c.fund, c.date, n.date IS NOT NULL AS observed,
         last_value(n.acc_nav IGNORE NULLS) OVER (PARTITION BY c.category, c.fund ORDER BY c.date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS acc_nav,
         CASE WHEN n.date IS NOT NULL THEN coalesce(n.growth, 0.0) ELSE 0.0 END AS g
  FROM calendar c LEFT JOIN nav n ON c.category = n.category AND c.fund = n.fund AND c.date = n.date
),
summed AS (
  SELECT *,
         row_number() OVER (PARTITION BY category, fund ORDER BY date) - 1 AS i,
         sum(CAST(round(g * 1e12) AS HUGEINT)) OVER r AS s1,
         sum(CAST(round(g * 1e12) AS HUGEINT) * CAST(round(g * 1e12) AS HUGEINT)) OVER r AS s2,
         sum(CASE WHEN g < 0 THEN 1 ELSE 0 END) OVER r AS lose
  FROM dense
  WINDOW r AS (PARTITION BY category, fund ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
metric_rows AS (
  SELECT category, fund, date, observed, i,
         {_metric_select()}
  FROM summed
  WINDOW w AS (PARTITION BY category, fund ORDER BY date)
),
metrics AS (
  SELECT category, fund, date, {", ".join(schemas.METRIC_COLUMNS)}
  FROM metric_rows WHERE observed AND i >= 7 AND date > DATE '2015-01-01'
)"""


def _rank_select(columns) -> str:
    out = []
    for m in columns:
        order = f"{m} DESC NULLS LAST" if m.startswith("var_") else f"{m} ASC NULLS FIRST"
        frame = f"(PARTITION BY category, date ORDER BY {order} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
        rank = f"count({m}) OVER {frame}"
        n = f"count({m}) OVER (PARTITION BY category, date)"
        out.append(f"CASE WHEN {m} IS NOT NULL THEN {rank} END AS {m}_rank")
        out.append(f"CASE WHEN {m} IS NOT NULL THEN CAST({rank} AS DOUBLE) / {n} END AS {m}_pct")
    return ",\n         ".join(out)


CTE_RANKS = f"""
ranks AS (
  SELECT category, fund, date,
         {_rank_select(schemas.RANKED_COLUMNS)}
  FROM metrics
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


CATALOG_BUILD_SQL = _with(CTE_CATALOG) + "\nSELECT fund, name, type_code, category FROM catalog"
FUND_WORKLIST_SQL = _with(CTE_CATALOG) + "\nSELECT category, fund FROM worklist"
CATALOG_PARSE_SQL = _with(CTE_CATALOG) + "\nSELECT chunk_id, pos, fund, name, label FROM cat_records"
PAYLOAD_VALIDATE_SQL = _with(CTE_PAYLOADS) + "\nSELECT fetch_id, fund, fetched_at, as_of, reason FROM validation"
LATEST_PAYLOADS_SQL = _with(CTE_CATALOG, CTE_PAYLOADS, CTE_NAV) + "\nSELECT category, fund, fetch_id, as_of, fetched_at FROM choice"
NAV_BUILD_SQL = _with(CTE_CATALOG, CTE_PAYLOADS, CTE_NAV) + "\nSELECT category, fund, date, unit_nav, acc_nav, growth FROM nav"
ACC_NAV_REPAIR_SQL = (
    _with(CTE_CATALOG, CTE_PAYLOADS, CTE_NAV)
    + "\nSELECT category, fund, date, unit_nav, acc_nav_reported, acc_nav, repaired FROM repaired"
)
INGEST_REJECTS_SQL = _with(CTE_CATALOG, CTE_PAYLOADS) + """
SELECT w.category, w.fund,
       CASE WHEN v.n IS NULL THEN 'missing_payload' ELSE v.latest_reason END AS reason
FROM worklist w LEFT JOIN (
  SELECT fund, count(*) AS n, bool_or(reason IS NULL) AS readable,
         arg_max(reason, (fetched_at, fetch_id)) AS latest_reason
  FROM validation GROUP BY fund) v ON w.fund = v.fund
WHERE v.n IS NULL OR NOT v.readable"""
METRICS_BUILD_SQL = _with(CTE_CATALOG, CTE_PAYLOADS, CTE_NAV, CTE_METRICS) + f"\nSELECT category, fund, date, {', '.join(schemas.METRIC_COLUMNS)} FROM metrics"
RANKS_BUILD_SQL = _with(CTE_CATALOG, CTE_PAYLOADS, CTE_NAV, CTE_METRICS, CTE_RANKS) + "\nSELECT * FROM ranks"
LATEST_30D_RETURN_RANK_SQL = _with(CTE_CATALOG, CTE_PAYLOADS, CTE_NAV, CTE_METRICS, CTE_RANKS) + """
SELECT r.category, r.fund, r.date, m.ret_30d, r.ret_30d_rank, r.ret_30d_pct
FROM ranks r JOIN metrics m ON r.category = m.category AND r.fund = m.fund AND r.date = m.date
JOIN latest l ON r.category = l.category AND r.date = l.latest"""
CATEGORY_WATERMARKS_SQL = _with(CTE_CATALOG, CTE_PAYLOADS, CTE_NAV) + "\nSELECT category, max(date) AS latest FROM nav GROUP BY category"


_NAVC = (CTE_CATALOG, CTE_PAYLOADS, CTE_NAV)
_METC = (*_NAVC, CTE_METRICS)
_RANKC = (*_METC, CTE_RANKS)

CTE_UNIT_LISTS = """
unit_lists AS (
  SELECT fetch_id, fund, reason,
         CASE WHEN reason IS NULL OR reason = 'bad_acc_series' THEN
           list_transform(json_extract(u_txt, '$[*]'), lambda e: CAST(json_extract_string(e, '$.x') AS BIGINT)) END AS xs,
         CASE WHEN reason IS NULL OR reason = 'bad_acc_series' THEN
           list_transform(json_extract(u_txt, '$[*]'), lambda e: CAST(json_extract_string(e, '$.y') AS DOUBLE)) END AS ys,
         CASE WHEN reason IS NULL THEN
           list_transform(json_extract(a_txt, '$[*]'), lambda e: TRY_CAST(json_extract_string(e, '$[1]') AS DOUBLE)) END AS accs
  FROM validation WHERE reason IS NULL OR reason = 'bad_acc_series'
),
unit_points AS (
  SELECT fetch_id, fund, reason, CAST(i - 1 AS INTEGER) AS pos, xs[i] AS epoch_ms, ys[i] AS unit_nav,
         DATE '1970-01-01' + CAST(floor((xs[i] + 28800000) / 86400000.0) AS INTEGER) AS date,
         CASE WHEN i <= len(accs) THEN accs[i] END AS acc_nav
  FROM (SELECT *, generate_subscripts(xs, 1) AS i FROM unit_lists)
)"""

CTE_WATERMARKS = """
fund_wm AS (
  SELECT w.category, w.fund,
         coalesce(max(n.date) FILTER (WHERE n.date <= DATE '2026-11-30'), DATE '2015-01-01') AS watermark
  FROM worklist w LEFT JOIN nav n ON w.category = n.category AND w.fund = n.fund
  GROUP BY w.category, w.fund
)"""

CTE_LATEST_RANKED = """
latest_ranked AS (
  SELECT m.*, r.* EXCLUDE (category, fund, date)
  FROM metrics m JOIN ranks r ON m.category = r.category AND m.fund = r.fund AND m.date = r.date
  JOIN latest l ON m.category = l.category AND m.date = l.latest
)"""


def _cols(prefix_cols) -> str:
    return ", ".join(prefix_cols)


TYPE_ENCODE_SQL = _with(CTE_CATALOG) + "\nSELECT DISTINCT label, type_code FROM cat_coded WHERE label IS NOT NULL"
CATALOG_REJECTS_SQL = _with(CTE_CATALOG) + f"""
, flagged AS (
  SELECT chunk_id, pos, fund, name, type_code,
         CASE WHEN fund IS NULL OR name IS NULL OR label IS NULL THEN 'missing_field'
              WHEN type_code IS NULL THEN 'unknown_label'
              WHEN contains(name, '{BACK_END_MARK}') THEN 'back_end_share' END AS reason
  FROM cat_coded
)
SELECT chunk_id, pos, fund, reason FROM flagged WHERE reason IS NOT NULL
UNION ALL
SELECT chunk_id, pos, fund, 'duplicate' FROM (
  SELECT *, row_number() OVER (PARTITION BY fund, name, type_code ORDER BY chunk_id, pos) AS copy
  FROM flagged WHERE reason IS NULL)
WHERE copy > 1"""
CATALOG_NAME_CHANGES_SQL = _with(CTE_CATALOG) + """
SELECT fund, count(DISTINCT name) AS n_names, list_sort(list_distinct(list(name))) AS names
FROM catalog GROUP BY fund HAVING count(DISTINCT name) >= 2"""
CATALOG_CATEGORY_COUNTS_SQL = _with(CTE_CATALOG) + """
SELECT type_code, category, count(DISTINCT fund) AS n_funds FROM catalog GROUP BY type_code, category"""
ORPHAN_PAYLOADS_SQL = _with(CTE_CATALOG, CTE_PAYLOADS) + """
SELECT fund, n_fetches, fund IN (SELECT fund FROM catalog) AS in_catalog, last_fetched_at
FROM (SELECT fund, count(*) AS n_fetches, max(fetched_at) AS last_fetched_at FROM scan
      WHERE fund NOT IN (SELECT fund FROM worklist) GROUP BY fund)"""
PAYLOAD_SCAN_SQL = _with(CTE_PAYLOADS) + "\nSELECT fetch_id, fund, fetched_at, status, payload FROM scan"
UNIT_NAV_EXTRACT_SQL = _with(CTE_PAYLOADS, CTE_UNIT_LISTS) + "\nSELECT fetch_id, fund, pos, epoch_ms, unit_nav FROM unit_points"
ACC_NAV_EXTRACT_SQL = _with(CTE_PAYLOADS) + """
SELECT fetch_id, fund, CAST(i - 1 AS INTEGER) AS pos, accs[i] AS acc_nav FROM (
  SELECT *, generate_subscripts(accs, 1) AS i FROM (
    SELECT fetch_id, fund,
           CASE WHEN reason IS NULL THEN
             list_transform(json_extract(a_txt, '$[*]'), lambda e: TRY_CAST(json_extract_string(e, '$[1]') AS DOUBLE)) END AS accs
    FROM validation WHERE reason IS NULL))"""
NAV_ALIGN_SQL = _with(CTE_PAYLOADS, CTE_UNIT_LISTS) + "\nSELECT fetch_id, fund, pos, date, unit_nav, acc_nav FROM unit_points WHERE reason IS NULL"
EPOCH_TO_TRADE_DATE_SQL = _with(CTE_PAYLOADS, CTE_UNIT_LISTS) + "\nSELECT DISTINCT epoch_ms, date FROM unit_points"
STALE_PAYLOADS_SQL = _with(CTE_PAYLOADS) + """
, readable AS (
  SELECT fetch_id, fund, fetched_at, as_of,
         DATE '1970-01-01' + CAST(floor((epoch_us(fetched_at) + 28800000000) / 86400000000.0) AS INTEGER) AS fetched_date
  FROM validation WHERE reason IS NULL
)
SELECT fetch_id, fund, fetched_date, as_of, CAST(fetched_date - as_of AS INTEGER) AS lag_days,
       EXISTS (SELECT 1 FROM readable o WHERE o.fund = r.fund AND o.fetched_at < r.fetched_at AND o.as_of > r.as_of) AS superseded
FROM readable r
WHERE fetched_date - as_of > 1
   OR EXISTS (SELECT 1 FROM readable o WHERE o.fund = r.fund AND o.fetched_at < r.fetched_at AND o.as_of > r.as_of)"""
FETCH_SUMMARY_SQL = _with(CTE_PAYLOADS) + """
SELECT fund, count(*) AS n_fetches, count(*) FILTER (WHERE reason IS NULL) AS n_readable,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       max(as_of) FILTER (WHERE reason IS NULL) AS max_as_of
FROM validation GROUP BY fund"""
FUND_WATERMARKS_SQL = _with(*_NAVC, CTE_WATERMARKS) + "\nSELECT category, fund, watermark FROM fund_wm"
FRESHNESS_GATE_SQL = _with(*_NAVC, CTE_WATERMARKS) + """
SELECT w.category, w.fund, v.fetch_id, v.as_of, w.watermark
FROM fund_wm w JOIN validation v ON v.fund = w.fund
WHERE v.reason IS NULL AND w.watermark < v.as_of - 1"""
DUPLICATE_DATES_REPORT_SQL = _with(*_NAVC) + """
SELECT category, fund, date, count(*) AS n_points, count(DISTINCT unit_nav) AS n_values, arg_max(unit_nav, pos) AS kept_unit_nav
FROM aligned GROUP BY category, fund, date HAVING count(*) >= 2"""
SERIES_MISMATCH_REPORT_SQL = _with(*_NAVC) + """
SELECT category, fund, fetch_id, CAST(len(xs) AS BIGINT) AS n_unit, CAST(len(accs) AS BIGINT) AS n_acc,
       CAST(greatest(len(xs) - len(accs), 0) AS BIGINT) AS filled, CAST(greatest(len(accs) - len(xs), 0) AS BIGINT) AS dropped
FROM chosen_lists WHERE len(xs) <> len(accs)"""
NAV_REVISION_REPORT_SQL = _with(*_NAVC, CTE_UNIT_LISTS) + """
, per_payload AS (
  SELECT w.category, p.fund, p.fetch_id, p.date, arg_max(p.unit_nav, p.pos) AS unit_nav
  FROM unit_points p JOIN worklist w ON p.fund = w.fund
  WHERE p.reason IS NULL
  GROUP BY w.category, p.fund, p.fetch_id, p.date
), ranked AS (
  SELECT pp.*, row_number() OVER (PARTITION BY pp.category, pp.fund, pp.date
                                  ORDER BY v.as_of DESC, v.fetched_at DESC, v.fetch_id DESC) AS rn
  FROM per_payload pp JOIN validation v ON pp.fetch_id = v.fetch_id
)
SELECT category, fund, date, count(*) AS n_payloads, count(DISTINCT unit_nav) AS n_values,
       min(unit_nav) AS min_unit_nav, max(unit_nav) AS max_unit_nav, max(unit_nav) FILTER (WHERE rn = 1) AS latest_unit_nav
FROM ranked GROUP BY category, fund, date HAVING count(DISTINCT unit_nav) >= 2"""
FUND_COVERAGE_SQL = _with(*_NAVC) + """
SELECT g.category, g.fund, min(g.date) AS first_date, max(g.date) AS last_date, count(*) AS n_rows,
       CAST(coalesce(max(g.gap), 0) AS INTEGER) AS max_gap_days, max(g.date) = l.latest AS active
FROM (SELECT *, date - lag(date) OVER (PARTITION BY category, fund ORDER BY date) AS gap FROM nav) g
JOIN latest l ON g.category = l.category
GROUP BY g.category, g.fund, l.latest"""
NAV_GAPS_SQL = _with(*_NAVC) + """
SELECT category, fund, gap_start, gap_end, CAST(gap_end - gap_start AS INTEGER) AS gap_days FROM (
  SELECT category, fund, lag(date) OVER (PARTITION BY category, fund ORDER BY date) AS gap_start, date AS gap_end FROM nav)
WHERE gap_end - gap_start > 14"""
ORDERED_HISTORY_SQL = _with(*_NAVC) + """
SELECT *, row_number() OVER (PARTITION BY category, fund ORDER BY date) AS seq FROM nav ORDER BY category, fund, date"""
FUND_HISTORY_LOOKUP_SQL = _with(*_NAVC) + "\nSELECT * FROM nav WHERE fund = '008888' ORDER BY date, category"
ACTIVE_FUNDS_SQL = _with(*_NAVC) + """
SELECT DISTINCT n.category, n.fund, l.latest AS latest_date FROM nav n JOIN latest l ON n.category = l.category AND n.date = l.latest"""
INACTIVE_FUNDS_SQL = _with(*_NAVC) + """
SELECT n.category, n.fund, max(n.date) AS last_date, CAST(l.latest - max(n.date) AS INTEGER) AS days_behind
FROM nav n JOIN latest l ON n.category = l.category
GROUP BY n.category, n.fund, l.latest HAVING max(n.date) < l.latest"""
JDBC_ROUNDTRIP_SQL = NAV_BUILD_SQL
CLUSTERED_WRITE_SQL = NAV_BUILD_SQL
DENSE_DAILY_NAV_SQL = _with(*_METC) + "\nSELECT category, fund, date, acc_nav, g AS growth, observed FROM dense"
TRAILING_RETURNS_SQL = _with(*_METC) + f"\nSELECT category, fund, date, {_cols(schemas.RETURN_COLUMNS)} FROM metrics"
ROLLING_VARIANCES_SQL = _with(*_METC) + f"\nSELECT category, fund, date, {_cols(schemas.VARIANCE_COLUMNS)} FROM metrics"
POSITIVE_RATES_SQL = _with(*_METC) + f"\nSELECT category, fund, date, {_cols(schemas.POSITIVE_COLUMNS)} FROM metrics"
CROSS_SECTION_LOOKUP_SQL = _with(*_METC) + """
SELECT * FROM metrics WHERE category = 'index' AND date = (SELECT latest FROM latest WHERE category = 'index')"""
METRICS_UPDATE_SQL = _with(*_METC) + "\nSELECT * FROM metrics WHERE date > DATE '2026-11-30'"
RETURN_RANKS_SQL = _with(*_RANKC) + "\nSELECT " + ", ".join(schemas.return_ranks_columns()) + " FROM ranks"
VARIANCE_RANKS_SQL = _with(*_RANKC) + "\nSELECT " + ", ".join(schemas.variance_ranks_columns()) + " FROM ranks"
RANKS_RERANK_RANGE_SQL = _with(*_RANKC) + "\nSELECT * FROM ranks WHERE date >= DATE '2026-12-01'"
_RANKED_UNTIL = """
, ranked_until AS (
  SELECT c.category, coalesce(max(m.date) FILTER (WHERE m.date <= DATE '2026-11-30'), DATE '2015-01-01') AS w
  FROM (SELECT DISTINCT category FROM metrics) c LEFT JOIN metrics m ON c.category = m.category GROUP BY c.category
)"""
RANKS_UPDATE_SQL = _with(*_RANKC) + _RANKED_UNTIL + """
SELECT r.* FROM ranks r JOIN ranked_until u ON r.category = u.category WHERE r.date > u.w"""
PENDING_RANK_DATES_SQL = _with(*_METC) + _RANKED_UNTIL + """
SELECT DISTINCT m.category, m.date FROM metrics m JOIN ranked_until u ON m.category = u.category WHERE m.date > u.w"""
PEER_COUNTS_SQL = _with(*_METC) + f"""
, counts AS (SELECT category, date, {", ".join(f"count({m}) AS {m}" for m in schemas.RANKED_COLUMNS)} FROM metrics GROUP BY category, date)
SELECT category, date, metric, n FROM (UNPIVOT counts ON {_cols(schemas.RANKED_COLUMNS)} INTO NAME metric VALUE n)"""
_LONG_RETURNS = f"""
, long_returns AS (
  SELECT category, date, metric, value FROM (UNPIVOT (SELECT category, date, {_cols(schemas.RETURN_COLUMNS)} FROM metrics)
    ON {_cols(schemas.RETURN_COLUMNS)} INTO NAME metric VALUE value)
  WHERE value IS NOT NULL
)"""
CATEGORY_DAILY_STATS_SQL = _with(*_METC) + _LONG_RETURNS + """
SELECT category, date, metric, count(*) AS n, avg(value) AS mean, min(value) AS min_value, max(value) AS max_value
FROM long_returns GROUP BY category, date, metric"""
CATEGORY_MEDIAN_RETURNS_SQL = _with(*_METC) + _LONG_RETURNS + """
SELECT category, date, metric, count(*) AS n, median(value) AS median FROM long_returns GROUP BY category, date, metric"""
MARKET_WIDE_RETURN_RANK_SQL = _with(*_METC) + """
, v AS (SELECT DISTINCT fund, date, ret_366d AS value FROM metrics WHERE ret_366d IS NOT NULL)
SELECT fund, date, value,
       count(*) OVER (PARTITION BY date ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS market_rank,
       CAST(count(*) OVER (PARTITION BY date ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / count(*) OVER (PARTITION BY date) AS market_pct,
       count(*) OVER (PARTITION BY date) AS n
FROM v"""
RANK_MOMENTUM_SQL = _with(*_RANKC, CTE_LATEST_RANKED) + """
SELECT category, fund, date, ret_90d_pct AS pct_now, ret_q2_pct AS pct_prev, ret_90d_pct - ret_q2_pct AS change
FROM latest_ranked WHERE ret_90d_pct IS NOT NULL AND ret_q2_pct IS NOT NULL"""
CONSISTENT_TOP_QUARTILE_SQL = _with(*_RANKC, CTE_LATEST_RANKED) + """
SELECT category, fund, date, least(ret_90d_pct, ret_q2_pct, ret_q3_pct, ret_q4_pct) AS min_pct
FROM latest_ranked
WHERE ret_90d_pct >= 0.75 AND ret_q2_pct >= 0.75 AND ret_q3_pct >= 0.75 AND ret_q4_pct >= 0.75"""
LOW_RISK_HIGH_RETURN_SQL = _with(*_RANKC, CTE_LATEST_RANKED) + """
SELECT category, fund, ret_366d, var_366d, ret_366d_pct, var_366d_pct
FROM latest_ranked WHERE ret_366d_pct >= 0.5 AND var_366d_pct >= 0.5"""
FUND_SCORECARD_SQL = _with(*_RANKC, CTE_LATEST_RANKED) + """
SELECT category, fund, date, ret_30d, ret_366d, var_366d, pos_366d, ret_30d_pct, ret_366d_pct, var_366d_pct FROM latest_ranked"""
CATEGORY_LEADERS_SQL = _with(*_RANKC, CTE_LATEST_RANKED) + """
SELECT category, CAST(position AS INTEGER) AS position, fund, ret_366d, ret_366d_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY ret_366d DESC, fund ASC) AS position
  FROM latest_ranked WHERE ret_366d IS NOT NULL)
WHERE position <= 10"""
FULL_REBUILD_SQL = _with(*_RANKC) + """
, rejects AS (
  SELECT w.category, w.fund FROM worklist w
  LEFT JOIN (SELECT fund, bool_or(reason IS NULL) AS readable FROM validation GROUP BY fund) v ON w.fund = v.fund
  WHERE v.readable IS NULL OR NOT v.readable
)
SELECT 'catalog' AS "table", count(*) AS row_count FROM catalog
UNION ALL SELECT 'nav', count(*) FROM nav
UNION ALL SELECT 'rejects', count(*) FROM rejects
UNION ALL SELECT 'returns', count(*) FROM metrics
UNION ALL SELECT 'variances', count(*) FROM metrics
UNION ALL SELECT 'positive_rates', count(*) FROM metrics
UNION ALL SELECT 'return_ranks', count(*) FROM ranks
UNION ALL SELECT 'variance_ranks', count(*) FROM ranks"""

ORACLE_QUERIES: dict[str, str] = {
    "catalog_parse": CATALOG_PARSE_SQL,
    "catalog_build": CATALOG_BUILD_SQL,
    "fund_worklist": FUND_WORKLIST_SQL,
    "payload_validate": PAYLOAD_VALIDATE_SQL,
    "latest_payloads": LATEST_PAYLOADS_SQL,
    "ingest_rejects": INGEST_REJECTS_SQL,
    "nav_build": NAV_BUILD_SQL,
    "acc_nav_repair": ACC_NAV_REPAIR_SQL,
    "category_watermarks": CATEGORY_WATERMARKS_SQL,
    "metrics_build": METRICS_BUILD_SQL,
    "ranks_build": RANKS_BUILD_SQL,
    "latest_30d_return_rank": LATEST_30D_RETURN_RANK_SQL,
    "type_encode": TYPE_ENCODE_SQL,
    "catalog_rejects": CATALOG_REJECTS_SQL,
    "catalog_name_changes": CATALOG_NAME_CHANGES_SQL,
    "catalog_category_counts": CATALOG_CATEGORY_COUNTS_SQL,
    "orphan_payloads": ORPHAN_PAYLOADS_SQL,
    "payload_scan": PAYLOAD_SCAN_SQL,
    "unit_nav_extract": UNIT_NAV_EXTRACT_SQL,
    "acc_nav_extract": ACC_NAV_EXTRACT_SQL,
    "nav_align": NAV_ALIGN_SQL,
    "epoch_to_trade_date": EPOCH_TO_TRADE_DATE_SQL,
    "stale_payloads": STALE_PAYLOADS_SQL,
    "fetch_summary": FETCH_SUMMARY_SQL,
    "fund_watermarks": FUND_WATERMARKS_SQL,
    "freshness_gate": FRESHNESS_GATE_SQL,
    "duplicate_dates_report": DUPLICATE_DATES_REPORT_SQL,
    "series_mismatch_report": SERIES_MISMATCH_REPORT_SQL,
    "nav_revision_report": NAV_REVISION_REPORT_SQL,
    "fund_coverage": FUND_COVERAGE_SQL,
    "nav_gaps": NAV_GAPS_SQL,
    "ordered_history": ORDERED_HISTORY_SQL,
    "fund_history_lookup": FUND_HISTORY_LOOKUP_SQL,
    "active_funds": ACTIVE_FUNDS_SQL,
    "inactive_funds": INACTIVE_FUNDS_SQL,
    "dense_daily_nav": DENSE_DAILY_NAV_SQL,
    "trailing_returns": TRAILING_RETURNS_SQL,
    "rolling_variances": ROLLING_VARIANCES_SQL,
    "positive_rates": POSITIVE_RATES_SQL,
    "cross_section_lookup": CROSS_SECTION_LOOKUP_SQL,
    "metrics_update": METRICS_UPDATE_SQL,
    "return_ranks": RETURN_RANKS_SQL,
    "variance_ranks": VARIANCE_RANKS_SQL,
    "ranks_rerank_range": RANKS_RERANK_RANGE_SQL,
    "ranks_update": RANKS_UPDATE_SQL,
    "pending_rank_dates": PENDING_RANK_DATES_SQL,
    "peer_counts": PEER_COUNTS_SQL,
    "category_daily_stats": CATEGORY_DAILY_STATS_SQL,
    "category_median_returns": CATEGORY_MEDIAN_RETURNS_SQL,
    "market_wide_return_rank": MARKET_WIDE_RETURN_RANK_SQL,
    "rank_momentum": RANK_MOMENTUM_SQL,
    "consistent_top_quartile": CONSISTENT_TOP_QUARTILE_SQL,
    "low_risk_high_return": LOW_RISK_HIGH_RETURN_SQL,
    "fund_scorecard": FUND_SCORECARD_SQL,
    "category_leaders": CATEGORY_LEADERS_SQL,
}
