"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the tables registered as views under
their own names. Tests run them in DuckDB and compare with the Spark jobs;
they are a second, independent statement of the rules, not an execution path.
"""

# Landing lines typed and judged: symbol from the file name, prices without
# thousands separators, time without a trailing "*" or ".0", first failing
# check as reason.
LANDING_JUDGED = r"""
parsed AS (
  SELECT file_name, line, o, h, l, c, t, v,
         coalesce(regexp_full_match(file_name, '(.+)_([0-9]+)_([0-9]+)\.csv'), false) AS name_ok,
         regexp_extract(file_name, '^(.+)_([0-9]+)_([0-9]+)\.csv$', 1) AS sym_txt,
         regexp_replace(replace(o, ',', ''), '^\s+|\s+$', '', 'g') AS o_txt,
         regexp_replace(replace(h, ',', ''), '^\s+|\s+$', '', 'g') AS h_txt,
         regexp_replace(replace(l, ',', ''), '^\s+|\s+$', '', 'g') AS l_txt,
         regexp_replace(replace(c, ',', ''), '^\s+|\s+$', '', 'g') AS c_txt,
         regexp_replace(v, '^\s+|\s+$', '', 'g') AS v_txt,
         regexp_replace(regexp_replace(regexp_replace(t, '^\s+|\s+$', '', 'g'), '\*$', ''), '\.0$', '') AS t_txt
  FROM landing_candles
),
typed AS (
  SELECT *,
    CASE WHEN name_ok THEN sym_txt END AS symbol,
    CASE WHEN regexp_full_match(o_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND NOT isinf(TRY_CAST(o_txt AS DOUBLE)) THEN TRY_CAST(o_txt AS DOUBLE) END AS open,
    CASE WHEN regexp_full_match(h_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND NOT isinf(TRY_CAST(h_txt AS DOUBLE)) THEN TRY_CAST(h_txt AS DOUBLE) END AS high,
    CASE WHEN regexp_full_match(l_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND NOT isinf(TRY_CAST(l_txt AS DOUBLE)) THEN TRY_CAST(l_txt AS DOUBLE) END AS low,
    CASE WHEN regexp_full_match(c_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND NOT isinf(TRY_CAST(c_txt AS DOUBLE)) THEN TRY_CAST(c_txt AS DOUBLE) END AS close,
    CASE WHEN regexp_full_match(v_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND NOT isinf(TRY_CAST(v_txt AS DOUBLE)) THEN TRY_CAST(v_txt AS DOUBLE) END AS volume,
    CASE WHEN regexp_full_match(t_txt, '[+-]?[0-9]+') THEN TRY_CAST(t_txt AS BIGINT) END AS t_num
  FROM parsed
),
judged AS (
  SELECT file_name, line, o, h, l, c, t, v, symbol, open, high, low, close, volume,
    CASE WHEN t_num BETWEEN 0 AND 9999999999 THEN t_num END AS timestamp,
    CASE WHEN NOT name_ok THEN 'bad_name'
         WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'bad_price'
         WHEN t_num IS NULL OR t_num NOT BETWEEN 0 AND 9999999999 THEN 'bad_time'
         WHEN volume IS NULL THEN 'bad_volume' END AS reason
  FROM typed
),
good AS (SELECT * FROM judged WHERE reason IS NULL),
clean AS (
  SELECT DISTINCT symbol, timestamp, open, high, low, close, volume FROM good
)
"""

# Resampling of ``clean`` to 300-second buckets, first and last by full candle order.
CLEAN_BUCKETS = r"""
ranked AS (
  SELECT *, timestamp - timestamp % 300 AS bucket,
    row_number() OVER (PARTITION BY symbol, timestamp - timestamp % 300
                       ORDER BY timestamp, open, high, low, close, volume) AS rn_first,
    row_number() OVER (PARTITION BY symbol, timestamp - timestamp % 300
                       ORDER BY timestamp DESC, open DESC, high DESC, low DESC, close DESC, volume DESC) AS rn_last
  FROM clean
),
buckets AS (
  SELECT symbol, bucket, min(timestamp) AS timestamp,
         max(CASE WHEN rn_first = 1 THEN open END) AS open,
         max(high) AS high, min(low) AS low,
         max(CASE WHEN rn_last = 1 THEN close END) AS close,
         avg(volume) AS volume, sum(volume) AS volume_sum, count(*) AS candles
  FROM ranked GROUP BY symbol, bucket
)
"""

CLEAN_LANDING_ROWS = f"""
WITH {LANDING_JUDGED}
SELECT symbol, timestamp, open, high, low, close, volume, '1min' AS resolution FROM clean
"""

REJECTED_LANDING_LINES = f"""
WITH {LANDING_JUDGED}
SELECT file_name, line, reason, o, h, l, c, t, v FROM judged WHERE reason IS NOT NULL
"""

DUPLICATE_LANDING_LINES = f"""
WITH {LANDING_JUDGED}
SELECT symbol, timestamp, open, high, low, close, volume,
       count(*) AS copies, count(DISTINCT file_name) AS files
FROM good GROUP BY symbol, timestamp, open, high, low, close, volume
HAVING count(*) >= 2
"""

REVISED_CANDLES = f"""
WITH {LANDING_JUDGED}
SELECT symbol, timestamp,
       count(DISTINCT [open, high, low, close, volume]) AS versions,
       min(close) AS min_close, max(close) AS max_close,
       min(volume) AS min_volume, max(volume) AS max_volume,
       count(DISTINCT file_name) AS files
FROM good GROUP BY symbol, timestamp
HAVING count(DISTINCT [open, high, low, close, volume]) > 1
"""

LANDING_FILE_QUALITY = f"""
WITH {LANDING_JUDGED},
per_file AS (
  SELECT file_name, count(*) AS lines,
         count(*) FILTER (WHERE reason IS NULL) AS good,
         count(*) FILTER (WHERE reason = 'bad_price') AS bad_price,
         count(*) FILTER (WHERE reason = 'bad_time') AS bad_time,
         count(*) FILTER (WHERE reason = 'bad_volume') AS bad_volume,
         min(timestamp) FILTER (WHERE reason IS NULL) AS min_t,
         max(timestamp) FILTER (WHERE reason IS NULL) AS max_t
  FROM judged GROUP BY file_name
),
named AS (
  SELECT *,
    CASE WHEN regexp_full_match(file_name, '(.+)_([0-9]+)_([0-9]+)\\.csv')
         THEN regexp_extract(file_name, '^(.+)_([0-9]+)_([0-9]+)\\.csv$', 1) END AS name_symbol,
    CASE WHEN regexp_full_match(file_name, '(.+)_([0-9]+)_([0-9]+)\\.csv')
         THEN TRY_CAST(regexp_extract(file_name, '^(.+)_([0-9]+)_([0-9]+)\\.csv$', 2) AS BIGINT) END AS name_end,
    CASE WHEN regexp_full_match(file_name, '(.+)_([0-9]+)_([0-9]+)\\.csv')
         THEN TRY_CAST(regexp_extract(file_name, '^(.+)_([0-9]+)_([0-9]+)\\.csv$', 3) AS BIGINT) END AS name_max_t
  FROM per_file
)
SELECT file_name, lines, good, bad_price, bad_time, bad_volume, min_t, max_t,
       name_symbol, name_end, name_max_t, name_max_t = max_t AS name_matches
FROM named
"""

BATCH_EXTENT = f"""
WITH {LANDING_JUDGED}
SELECT c.symbol, c.candles, c.first_t, c.last_t, f.files
FROM (SELECT symbol, count(*) AS candles, min(timestamp) AS first_t, max(timestamp) AS last_t
      FROM clean GROUP BY symbol) c
JOIN (SELECT symbol, count(DISTINCT file_name) AS files FROM good GROUP BY symbol) f USING (symbol)
"""

SPLIT_BUCKETS = f"""
WITH {LANDING_JUDGED}
SELECT symbol, timestamp - timestamp % 300 AS bucket,
       count(DISTINCT file_name) AS files,
       count(DISTINCT [timestamp, open, high, low, close, volume]) AS candles,
       min(timestamp) AS first_t, max(timestamp) AS last_t
FROM good GROUP BY symbol, timestamp - timestamp % 300
HAVING count(DISTINCT file_name) >= 2
"""

RESAMPLE_OHLCV = f"""
WITH {LANDING_JUDGED}, {CLEAN_BUCKETS}
SELECT symbol, bucket, timestamp, open, high, low, close, volume, candles FROM buckets
"""

RESAMPLE_MARKET_CONVENTION = f"""
WITH {LANDING_JUDGED}, {CLEAN_BUCKETS}
SELECT symbol, bucket AS timestamp, open, high, low, close, volume_sum AS volume, candles FROM buckets
"""

ONE_MINUTE_SERIES = f"""
WITH {LANDING_JUDGED},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, timestamp ORDER BY open, high, low, close, volume) AS rn,
         count(*) OVER (PARTITION BY symbol, timestamp) AS versions
  FROM clean
)
SELECT symbol, timestamp, open, high, low, close, volume, versions FROM ranked WHERE rn = 1
"""

TRANSFORM_LANDING_BATCH = f"""
WITH {LANDING_JUDGED}, {CLEAN_BUCKETS}
SELECT symbol, '1min' AS resolution, timestamp, open, high, low, close, volume FROM clean
UNION ALL
SELECT symbol, '5min' AS resolution, timestamp, open, high, low, close, volume FROM buckets
"""

DETECT_GAPS = f"""
WITH {LANDING_JUDGED},
times AS (SELECT DISTINCT symbol, timestamp FROM clean),
paired AS (
  SELECT symbol, timestamp, lag(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp) AS prev FROM times
)
SELECT symbol, prev + 60 AS gap_from, timestamp - 60 AS gap_to, (timestamp - prev - 1) // 60 AS missing
FROM paired WHERE timestamp - prev > 60
"""

GAP_SUMMARY_DAILY = f"""
WITH {LANDING_JUDGED},
times AS (SELECT DISTINCT symbol, timestamp, timestamp // 86400 AS dn FROM clean),
paired AS (
  SELECT *, (timestamp - lag(timestamp) OVER (PARTITION BY symbol, dn ORDER BY timestamp) - 1) // 60 AS gap
  FROM times
),
agg AS (
  SELECT symbol, dn, count(*) AS present, (max(timestamp) - min(timestamp)) // 60 + 1 AS expected,
         coalesce(max(gap), 0) AS longest_gap
  FROM paired GROUP BY symbol, dn
)
SELECT symbol, CAST(to_timestamp(dn * 86400) AT TIME ZONE 'UTC' AS DATE) AS day, present, expected,
       greatest(expected - present, 0) AS missing, longest_gap
FROM agg
"""

SYMBOL_CURSOR = """
SELECT symbol, max("to") AS cursor, count(*) AS requests,
       count(*) FILTER (WHERE result = 'no_data') AS no_data, max("at") AS last_at
FROM fetch_ledger GROUP BY symbol
"""

PLAN_FETCH_RANGES = """
WITH cur AS (SELECT symbol, max("to") AS cursor FROM fetch_ledger GROUP BY symbol)
SELECT s.symbol, coalesce(cur.cursor + 1, 1767225600 - 8053600) AS range_from,
       CAST(1767225600 - 60 AS BIGINT) AS range_to, '1' AS resolution
FROM (SELECT DISTINCT symbol FROM symbol_catalog) s LEFT JOIN cur ON cur.symbol = s.symbol
"""

LEDGER_FILE_RECONCILE = """
WITH e AS (
  SELECT symbol, "at", "to", count(*) AS rows,
         replace(symbol, ':', '-') || '_' || CAST("at" AS VARCHAR) || '_' || CAST("to" AS VARCHAR) || '.csv' AS expected_file
  FROM fetch_ledger WHERE result = 'ok' GROUP BY symbol, "at", "to"
)
SELECT symbol, "at", "to" AS range_to, expected_file, rows FROM e
WHERE expected_file NOT IN (SELECT file_name FROM landing_files)
"""

# Provider answers with their outcome.
ANSWER_OUTCOME = """
judged AS (
  SELECT *,
    CASE WHEN s IS NULL THEN 'client_error'
         WHEN s = 'no_data' THEN 'no_data'
         WHEN s <> 'ok' THEN 'unknown_status'
         WHEN t IS NULL OR len(t) = 0 THEN 'empty'
         WHEN o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL OR v IS NULL
              OR len(o) <> len(t) OR len(h) <> len(t) OR len(l) <> len(t)
              OR len(c) <> len(t) OR len(v) <> len(t) THEN 'ragged'
         ELSE 'ok' END AS outcome
  FROM api_responses
)
"""

ROUTE_FETCH_STATUS = f"""
WITH {ANSWER_OUTCOME}
SELECT request_id, req_to AS "at", req_from AS range_from,
       CASE WHEN outcome = 'ok' THEN list_max(t) ELSE req_to END AS range_to,
       symbol, resolution, s AS result
FROM judged WHERE outcome IN ('ok', 'no_data')
"""

FETCH_FAILURES = f"""
WITH {ANSWER_OUTCOME}
SELECT request_id, symbol, req_from, req_to, outcome AS reason, error
FROM judged WHERE outcome NOT IN ('ok', 'no_data')
"""

FETCH_OUTCOME_DAILY = f"""
WITH {ANSWER_OUTCOME}
SELECT symbol, CAST(to_timestamp(req_to // 86400 * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS answers,
       count(*) FILTER (WHERE outcome = 'ok') AS ok,
       count(*) FILTER (WHERE outcome = 'no_data') AS no_data,
       count(*) FILTER (WHERE outcome NOT IN ('ok', 'no_data')) AS failed,
       coalesce(sum(len(t)) FILTER (WHERE outcome = 'ok'), 0) AS candles
FROM judged GROUP BY 1, 2
"""

EXTRACT_ROUND = f"""
WITH {ANSWER_OUTCOME},
ok AS (SELECT * FROM judged WHERE outcome = 'ok'),
pos AS (SELECT ok.*, unnest(range(1, len(t) + 1)) AS i FROM ok)
SELECT replace(symbol, ':', '-') AS symbol, req_to AS request_end, t[i] AS timestamp,
       o[i] AS open, h[i] AS high, l[i] AS low, c[i] AS close, v[i] AS volume,
       replace(symbol, ':', '-') || '_' || CAST(req_to AS VARCHAR) || '_' || CAST(list_max(t) AS VARCHAR) || '.csv' AS label
FROM pos
"""

LANDING_MANIFEST = r"""
WITH counts AS (SELECT file_name, count(*) AS lines FROM landing_candles GROUP BY file_name)
SELECT f.file_name,
       coalesce(regexp_full_match(f.file_name, '(.+)_([0-9]+)_([0-9]+)\.csv'), false) AS valid,
       CASE WHEN regexp_full_match(f.file_name, '(.+)_([0-9]+)_([0-9]+)\.csv')
            THEN regexp_extract(f.file_name, '^(.+)_([0-9]+)_([0-9]+)\.csv$', 1) END AS symbol,
       CASE WHEN regexp_full_match(f.file_name, '(.+)_([0-9]+)_([0-9]+)\.csv')
            THEN TRY_CAST(regexp_extract(f.file_name, '^(.+)_([0-9]+)_([0-9]+)\.csv$', 2) AS BIGINT) END AS request_end,
       CASE WHEN regexp_full_match(f.file_name, '(.+)_([0-9]+)_([0-9]+)\.csv')
            THEN TRY_CAST(regexp_extract(f.file_name, '^(.+)_([0-9]+)_([0-9]+)\.csv$', 3) AS BIGINT) END AS name_max_t,
       f.size_bytes, f.modified_at, coalesce(counts.lines, 0) AS lines
FROM landing_files f LEFT JOIN counts USING (file_name)
"""

UNREADABLE_FILES = r"""
SELECT file_name, regexp_extract(file_name, '^(.+)_([0-9]+)_([0-9]+)\.csv$', 1) AS symbol, size_bytes
FROM landing_files
WHERE regexp_full_match(file_name, '(.+)_([0-9]+)_([0-9]+)\.csv')
  AND file_name NOT IN (SELECT file_name FROM landing_candles)
"""

ARCHIVABLE_FILES = r"""
SELECT f.file_name, regexp_extract(f.file_name, '^(.+)_([0-9]+)_([0-9]+)\.csv$', 1) AS symbol, c.lines
FROM landing_files f
JOIN (SELECT file_name, count(*) AS lines FROM landing_candles GROUP BY file_name) c USING (file_name)
WHERE regexp_full_match(f.file_name, '(.+)_([0-9]+)_([0-9]+)\.csv')
"""

AUDIT_LOG_SUMMARY = r"""
SELECT server_id, CAST(create_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE starts_with(message, 'Traceback') OR regexp_full_match(message, '[0-9]+')) AS errors,
       max(length(message)) AS longest, min(create_time) AS first_at, max(create_time) AS last_at
FROM audit_logs GROUP BY 1, 2
"""

RECEIVED_COUNTS_FROM_LOGS = r"""
WITH hits AS (
  SELECT regexp_extract(message, '^([0-9]+) new records received for symbol:(\S+)$', 2) AS symbol,
         CAST(create_time AT TIME ZONE 'UTC' AS DATE) AS day,
         CAST(regexp_extract(message, '^([0-9]+) new records received for symbol:(\S+)$', 1) AS DECIMAL(38, 0)) AS n
  FROM audit_logs
  WHERE server_id = 1 AND regexp_full_match(message, '([0-9]+) new records received for symbol:(\S+)')
)
SELECT symbol, day, count(*) AS reports, CAST(sum(n) AS BIGINT) AS received,
       count(*) FILTER (WHERE n = 0) AS empty_reports
FROM hits GROUP BY symbol, day
"""

MARK_LOADED = """
SELECT id, CASE WHEN isloaded = false THEN true ELSE isloaded END AS isloaded FROM staged_candles
"""

OHLC_CONSISTENCY = """
WITH f AS (
  SELECT id,
    coalesce(NOT isnan(low) AND NOT isnan(open) AND NOT isnan(close) AND low > least(open, close), false) AS low_above_body,
    coalesce(NOT isnan(high) AND NOT isnan(open) AND NOT isnan(close) AND high < greatest(open, close), false) AS high_below_body,
    coalesce(NOT isnan(low) AND NOT isnan(high) AND low > high, false) AS low_above_high,
    coalesce(NOT isnan(volume) AND volume < 0, false) AS negative_volume,
    coalesce(timestamp % 60 <> 0, false) AS off_grid
  FROM fact_candles
)
SELECT * FROM f WHERE low_above_body OR high_below_body OR low_above_high OR negative_volume OR off_grid
"""

ENFORCE_CONSTRAINTS = """
SELECT id,
  CASE WHEN symbol IS NULL THEN 'null_symbol'
       WHEN length(symbol) > 100 THEN 'long_symbol'
       WHEN length(resolution) > 100 THEN 'long_resolution'
       WHEN timestamp IS NULL THEN 'null_timestamp' END AS reject_reason
FROM staged_candles
"""

APPROX_ACTIVE_SYMBOLS_EXACT = """
SELECT CAST(year(d) * 100 + month(d) AS INTEGER) AS year_month, count(*) AS facts,
       count(DISTINCT symbol_id) AS symbols
FROM (SELECT *, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS d FROM fact_candles)
GROUP BY 1
"""

MONTH_PARTITIONED_FACTS = """
SELECT id, CAST(year(d) * 100 + month(d) AS INTEGER) AS year_month
FROM (SELECT id, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS d FROM fact_candles)
"""


LATE_FILES = r"""
WITH f AS (
  SELECT file_name, regexp_extract(file_name, '^(.+)_([0-9]+)_([0-9]+)\.csv$', 1) AS symbol,
         TRY_CAST(regexp_extract(file_name, '^(.+)_([0-9]+)_([0-9]+)\.csv$', 3) AS BIGINT) AS name_max_t,
         modified_at
  FROM landing_files WHERE regexp_full_match(file_name, '(.+)_([0-9]+)_([0-9]+)\.csv')
)
SELECT a.file_name, a.symbol, a.name_max_t, a.modified_at, count(*) AS newer
FROM f a JOIN f b ON a.symbol = b.symbol AND b.name_max_t > a.name_max_t AND b.modified_at < a.modified_at
GROUP BY a.file_name, a.symbol, a.name_max_t, a.modified_at
"""


# Warehouse series: facts with both keys resolved and all prices present; the
# smallest fact id per (symbol, resolution, timestamp).
FACT_SERIES_CTE = """
named AS (
  SELECT f.id, f.open, f.high, f.low, f.close, f.volume, f.timestamp, s.symbol, r.resolution
  FROM fact_candles f
  JOIN dim_symbols s ON s.id = f.symbol_id
  JOIN dim_resolutions r ON r.id = f.resolution_id
  WHERE f.open IS NOT NULL AND NOT isnan(f.open) AND f.high IS NOT NULL AND NOT isnan(f.high)
    AND f.low IS NOT NULL AND NOT isnan(f.low) AND f.close IS NOT NULL AND NOT isnan(f.close)
),
ranked_facts AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, resolution, timestamp ORDER BY id) AS rn,
         count(*) OVER (PARTITION BY symbol, resolution, timestamp) AS copies
  FROM named
),
series AS (
  SELECT symbol, resolution, timestamp, id AS fact_id, open, high, low, close, volume, copies
  FROM ranked_facts WHERE rn = 1
)
"""

FACT_SERIES = f"""
WITH {FACT_SERIES_CTE}
SELECT * FROM series
"""

SMA = f"""
WITH {FACT_SERIES_CTE}
SELECT symbol, resolution, timestamp, close,
  CASE WHEN count(*) OVER w = 20 THEN avg(close) OVER w END AS sma
FROM series
WINDOW w AS (PARTITION BY symbol, resolution ORDER BY timestamp ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

CANDLESTICK_PATTERNS = f"""
WITH {FACT_SERIES_CTE},
p AS (
  SELECT *, lag(open) OVER w AS po, lag(close) OVER w AS pc,
         abs(close - open) AS body, high - greatest(open, close) AS upper,
         least(open, close) - low AS lower, high - low AS rng
  FROM series WINDOW w AS (PARTITION BY symbol, resolution ORDER BY timestamp)
),
f AS (
  SELECT symbol, resolution, timestamp,
    coalesce(rng > 0 AND body <= 0.1 * rng, false) AS doji,
    coalesce(body > 0 AND lower >= 2 * body AND upper <= body, false) AS hammer,
    coalesce(body > 0 AND upper >= 2 * body AND lower <= body, false) AS shooting_star,
    coalesce(pc < po AND close > open AND open < pc AND close > po, false) AS bullish_engulfing,
    coalesce(pc > po AND close < open AND open > pc AND close < po, false) AS bearish_engulfing
  FROM p
)
SELECT * FROM f WHERE doji OR hammer OR shooting_star OR bullish_engulfing OR bearish_engulfing
"""

SMA_CROSSOVER_SIGNALS = f"""
WITH {FACT_SERIES_CTE},
m AS (
  SELECT symbol, resolution, timestamp, close,
    CASE WHEN count(*) OVER ws = 20 THEN avg(close) OVER ws END AS short_sma,
    CASE WHEN count(*) OVER wl = 50 THEN avg(close) OVER wl END AS long_sma
  FROM series
  WINDOW ws AS (PARTITION BY symbol, resolution ORDER BY timestamp ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         wl AS (PARTITION BY symbol, resolution ORDER BY timestamp ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
d AS (
  SELECT *, short_sma - long_sma AS d,
         lag(short_sma - long_sma) OVER (PARTITION BY symbol, resolution ORDER BY timestamp) AS pd
  FROM m
)
SELECT symbol, resolution, timestamp,
       CASE WHEN pd <= 0 AND d > 0 THEN 'golden' ELSE 'death' END AS signal,
       close, short_sma, long_sma
FROM d WHERE (pd <= 0 AND d > 0) OR (pd >= 0 AND d < 0)
"""

DAILY_RETURNS_CTE = """
minutes AS (
  SELECT symbol, timestamp, close, DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS day
  FROM series WHERE resolution = '1min' AND close > 0
),
moves AS (
  SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol, day ORDER BY timestamp)) AS r FROM minutes
),
daily AS (
  SELECT symbol, day, arg_max(close, timestamp) AS close,
         sqrt(coalesce(sum(r * r), 0)) AS realized_vol, count(*) AS minutes
  FROM moves GROUP BY symbol, day
),
returns AS (
  SELECT a.symbol, a.day, a.close, ln(a.close / b.close) AS day_return, a.realized_vol, a.minutes
  FROM daily a LEFT JOIN daily b ON a.symbol = b.symbol AND b.day = a.day - 1
)
"""

DAILY_RETURNS_VOLATILITY = f"""
WITH {FACT_SERIES_CTE}, {DAILY_RETURNS_CTE}
SELECT * FROM returns
"""

RETURN_CORRELATION = f"""
WITH {FACT_SERIES_CTE}, {DAILY_RETURNS_CTE},
r AS (SELECT symbol, day, day_return FROM returns WHERE day_return IS NOT NULL),
pairs AS (
  SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, a.day_return AS x, b.day_return AS y
  FROM r a JOIN r b ON a.day = b.day AND a.symbol < b.symbol
)
SELECT symbol_a, symbol_b, count(*) AS days,
       CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN NULL ELSE corr(x, y) END AS correlation
FROM pairs GROUP BY symbol_a, symbol_b HAVING count(*) >= 30
"""

TOP_MOVERS_DAILY = f"""
WITH {FACT_SERIES_CTE},
d AS (
  SELECT symbol, DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS day,
         arg_min(open, timestamp) AS first_open, arg_max(close, timestamp) AS last_close
  FROM series WHERE resolution = '1min' GROUP BY 1, 2
),
c AS (
  SELECT *, (last_close - first_open) / first_open AS change FROM d WHERE first_open <> 0
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY abs(change) DESC, symbol) AS rank FROM c
)
SELECT day, CAST(rank AS INTEGER) AS rank, symbol, first_open, last_close, change FROM r WHERE rank <= 10
"""

VWAP_DAILY = f"""
WITH {FACT_SERIES_CTE},
d AS (
  SELECT symbol, DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS day,
         sum((high + low + close) / 3 * volume) AS pv, sum(volume) AS volume, count(*) AS minutes
  FROM series
  WHERE resolution = '1min' AND volume IS NOT NULL AND NOT isnan(volume) AND volume >= 0
  GROUP BY 1, 2
)
SELECT symbol, day, CASE WHEN volume <> 0 THEN pv / volume END AS vwap, volume, minutes FROM d
"""

PRICE_SPIKE_DETECTION = f"""
WITH {FACT_SERIES_CTE},
m AS (
  SELECT symbol, timestamp,
         ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY timestamp)) AS r
  FROM series WHERE resolution = '1min' AND close > 0
),
t AS (SELECT symbol, median(abs(r)) AS typical FROM m WHERE r IS NOT NULL GROUP BY symbol)
SELECT m.symbol, m.timestamp, m.r, t.typical, abs(m.r) / t.typical AS ratio
FROM m JOIN t USING (symbol)
WHERE m.r IS NOT NULL AND t.typical > 0 AND abs(m.r) > 10 * t.typical
"""

LATEST_CANDLES = f"""
WITH {FACT_SERIES_CTE}
SELECT symbol, resolution, max(timestamp) AS timestamp, arg_max(close, timestamp) AS close,
       arg_max_null(volume, timestamp) AS volume, count(*) AS candles,
       1767225600 - max(timestamp) AS lag_seconds
FROM series GROUP BY symbol, resolution
"""

HISTORY_REPORT = """
WITH f AS (
  SELECT f.*, s.symbol, DATE '1970-01-01' + CAST(floor(f.timestamp / 86400) AS INTEGER) AS day
  FROM fact_candles f JOIN dim_symbols s ON s.id = f.symbol_id
  WHERE f.resolution_id IN (SELECT id FROM dim_resolutions WHERE resolution = '1min')
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, day ORDER BY timestamp, id) AS rf,
            row_number() OVER (PARTITION BY symbol, day ORDER BY timestamp DESC, id DESC) AS rl
  FROM f
)
SELECT symbol, day, max(CASE WHEN rf = 1 THEN open END) AS open, max(high) AS high, min(low) AS low,
       max(CASE WHEN rl = 1 THEN close END) AS close, sum(volume) AS volume, count(*) AS candles
FROM r GROUP BY symbol, day
"""

CANDLE_RANGE_READ = """
SELECT id, timestamp, open, high, low, close, volume FROM fact_candles
WHERE symbol_id IN (SELECT id FROM dim_symbols WHERE symbol = 'ZEPHEX-VOLTUSDT')
  AND resolution_id IN (SELECT id FROM dim_resolutions WHERE resolution = '1min')
  AND timestamp >= 1388534400 AND timestamp < 1767225600
"""

KEY_INTEGRITY = """
SELECT 'null_symbol_id' AS kind, id FROM fact_candles WHERE symbol_id IS NULL
UNION ALL SELECT 'null_resolution_id', id FROM fact_candles WHERE resolution_id IS NULL
UNION ALL SELECT 'orphan_symbol_id', id FROM fact_candles
  WHERE symbol_id IS NOT NULL AND symbol_id NOT IN (SELECT id FROM dim_symbols WHERE id IS NOT NULL)
UNION ALL SELECT 'orphan_resolution_id', id FROM fact_candles
  WHERE resolution_id IS NOT NULL AND resolution_id NOT IN (SELECT id FROM dim_resolutions WHERE id IS NOT NULL)
UNION ALL SELECT 'duplicate_candle', id FROM (
  SELECT id, min(id) OVER (PARTITION BY symbol_id, resolution_id, timestamp) AS first FROM fact_candles
) WHERE id > first
"""

STAGING_REPLAYS = """
SELECT id, first_id, isloaded FROM (
  SELECT id, isloaded, first_value(id) OVER (
    PARTITION BY symbol, resolution, timestamp, open, high, low, close, volume
    ORDER BY create_time IS NULL, create_time, id) AS first_id
  FROM staged_candles
) WHERE id <> first_id
"""

FACT_STAGING_RECONCILE = """
WITH both_sides AS (
  SELECT symbol, resolution, timestamp, open, high, low, close, volume, 1 AS d
  FROM staged_candles WHERE isloaded = true
  UNION ALL
  SELECT s.symbol, r.resolution, f.timestamp, f.open, f.high, f.low, f.close, f.volume, -1 AS d
  FROM fact_candles f
  LEFT JOIN dim_symbols s ON s.id = f.symbol_id
  LEFT JOIN dim_resolutions r ON r.id = f.resolution_id
),
diff AS (
  SELECT symbol, resolution, timestamp, open, high, low, close, volume, sum(d) AS n
  FROM both_sides GROUP BY ALL
)
SELECT CASE WHEN n > 0 THEN 'staging' ELSE 'fact' END AS side,
       symbol, resolution, timestamp, open, high, low, close, volume, abs(n) AS rows
FROM diff WHERE n <> 0
"""

# New dimension members: staged values missing from the dimension, numbered after its maximum id.
DIM_SYMBOLS_REFRESH = """
WITH fresh AS (
  SELECT DISTINCT symbol FROM staged_candles
  WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM dim_symbols WHERE symbol IS NOT NULL)
)
SELECT (SELECT coalesce(max(id), 0) FROM dim_symbols) + row_number() OVER (ORDER BY symbol) AS id, symbol
FROM fresh
"""

DIM_RESOLUTIONS_REFRESH = """
WITH fresh AS (
  SELECT DISTINCT resolution FROM staged_candles
  WHERE resolution IS NOT NULL
    AND resolution NOT IN (SELECT resolution FROM dim_resolutions WHERE resolution IS NOT NULL)
)
SELECT (SELECT coalesce(max(id), 0) FROM dim_resolutions) + row_number() OVER (ORDER BY resolution) AS id,
       resolution
FROM fresh
"""

MEMBER_LOOKUP = """
sym_new AS (
  SELECT (SELECT coalesce(max(id), 0) FROM dim_symbols) + row_number() OVER (ORDER BY symbol) AS id, symbol
  FROM (SELECT DISTINCT symbol FROM keyed_input WHERE symbol IS NOT NULL
        AND symbol NOT IN (SELECT symbol FROM dim_symbols WHERE symbol IS NOT NULL))
),
res_new AS (
  SELECT (SELECT coalesce(max(id), 0) FROM dim_resolutions) + row_number() OVER (ORDER BY resolution) AS id,
         resolution
  FROM (SELECT DISTINCT resolution FROM keyed_input WHERE resolution IS NOT NULL
        AND resolution NOT IN (SELECT resolution FROM dim_resolutions WHERE resolution IS NOT NULL))
),
sym_ids AS (
  SELECT symbol, min(id) AS id FROM dim_symbols WHERE symbol IS NOT NULL GROUP BY symbol
  UNION ALL SELECT symbol, id FROM sym_new
),
res_ids AS (
  SELECT resolution, min(id) AS id FROM dim_resolutions WHERE resolution IS NOT NULL GROUP BY resolution
  UNION ALL SELECT resolution, id FROM res_new
)
"""

WAREHOUSE_LOAD = f"""
WITH keyed_input AS (SELECT * FROM staged_candles), {MEMBER_LOOKUP}
SELECT c.id AS staged_id, s.id AS symbol_id, r.id AS resolution_id, c.open, c.high, c.low, c.close,
       c.volume, c.timestamp,
       CAST(year(DATE '1970-01-01' + CAST(floor(c.timestamp / 86400) AS INTEGER)) * 100
            + month(DATE '1970-01-01' + CAST(floor(c.timestamp / 86400) AS INTEGER)) AS INTEGER) AS year_month
FROM staged_candles c
LEFT JOIN sym_ids s ON s.symbol = c.symbol
LEFT JOIN res_ids r ON r.resolution = c.resolution
WHERE c.isloaded = false
"""

END_TO_END_FACTS = f"""
WITH {LANDING_JUDGED}, {CLEAN_BUCKETS},
keyed_input AS (
  SELECT symbol, '1min' AS resolution, timestamp, open, high, low, close, volume FROM clean
  UNION ALL
  SELECT symbol, '5min', timestamp, open, high, low, close, volume FROM buckets
),
{MEMBER_LOOKUP}
SELECT s.id AS symbol_id, r.id AS resolution_id, k.timestamp, k.open, k.high, k.low, k.close, k.volume,
       CAST(year(DATE '1970-01-01' + CAST(floor(k.timestamp / 86400) AS INTEGER)) * 100
            + month(DATE '1970-01-01' + CAST(floor(k.timestamp / 86400) AS INTEGER)) AS INTEGER) AS year_month
FROM keyed_input k
LEFT JOIN sym_ids s ON s.symbol = k.symbol
LEFT JOIN res_ids r ON r.resolution = k.resolution
"""

EVENT_TICKS = """
ticks AS (
  SELECT 'DEMO:' || upper(event_type) AS symbol,
         CAST(epoch(date_trunc('minute', ts)) AS BIGINT) AS t, ts, event_id, value
  FROM events
  WHERE ts IS NOT NULL AND event_type IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
),
ranked_ticks AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, t ORDER BY ts, event_id, value) AS rf,
            row_number() OVER (PARTITION BY symbol, t ORDER BY ts DESC, event_id DESC, value DESC) AS rl
  FROM ticks
),
candles AS (
  SELECT symbol, t, max(CASE WHEN rf = 1 THEN value END) AS o, max(value) AS h, min(value) AS l,
         max(CASE WHEN rl = 1 THEN value END) AS c, CAST(count(*) AS DOUBLE) AS v
  FROM ranked_ticks GROUP BY symbol, t
)
"""

EVENT_TICK_CANDLES = f"""
WITH {EVENT_TICKS}
SELECT * FROM candles
"""

EVENT_ENTRY_FACTS = f"""
WITH {EVENT_TICKS},
clean AS (
  SELECT replace(symbol, ':', '-') AS symbol, t AS timestamp, o AS open, h AS high, l AS low, c AS close,
         v AS volume FROM candles
),
{CLEAN_BUCKETS},
rows AS (
  SELECT symbol, '1min' AS resolution, timestamp, open, high, low, close, volume FROM clean
  UNION ALL
  SELECT symbol, '5min', timestamp, open, high, low, close, volume FROM buckets
),
ids AS (SELECT symbol, row_number() OVER (ORDER BY symbol) AS symbol_id FROM (SELECT DISTINCT symbol FROM rows))
SELECT ids.symbol_id, CASE WHEN resolution = '1min' THEN 1 ELSE 2 END AS resolution_id,
       timestamp, open, high, low, close, volume
FROM rows JOIN ids USING (symbol)
"""

CATALOG_CHECK = r"""
WITH c AS (
  SELECT id, symbol, regexp_replace(symbol, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g') AS trimmed
  FROM symbol_catalog
),
f AS (SELECT *, min(id) OVER (PARTITION BY trimmed) AS first FROM c)
SELECT id, symbol, 'untrimmed' AS problem FROM f WHERE trimmed <> symbol
UNION ALL SELECT id, symbol, 'bad_form' FROM f WHERE NOT regexp_full_match(trimmed, '[A-Za-z0-9]+:[A-Za-z0-9_]+')
UNION ALL SELECT id, symbol, 'duplicate' FROM f WHERE id > first
"""

PAYLOAD_ANOMALIES = f"""
WITH {ANSWER_OUTCOME},
ok AS (SELECT * FROM judged WHERE outcome = 'ok'),
flags AS (
  SELECT request_id,
    len(list_filter(t, lambda x: x < req_from)) > 0 AS before_range,
    len(list_filter(t, lambda x: x > req_to)) > 0 AS after_range,
    len(list_filter(range(2, len(t) + 1), lambda i: t[i] <= t[i - 1])) > 0 AS unsorted,
    (len(list_filter(o, lambda x: x IS NULL OR isnan(x))) + len(list_filter(h, lambda x: x IS NULL OR isnan(x)))
     + len(list_filter(l, lambda x: x IS NULL OR isnan(x))) + len(list_filter(c, lambda x: x IS NULL OR isnan(x)))
     + len(list_filter(v, lambda x: x IS NULL OR isnan(x)))) > 0 AS missing_values,
    CAST(len(t) AS INTEGER) AS candles
  FROM ok
)
SELECT * FROM flags WHERE before_range OR after_range OR unsorted OR missing_values
"""

FILES_BY_SYMBOL = r"""
SELECT regexp_extract(file_name, '^(.+)_([0-9]+)_([0-9]+)\.csv$', 1) AS symbol, count(*) AS files,
       min(file_name) AS first_file, list(file_name ORDER BY file_name) AS files_list
FROM landing_files WHERE regexp_full_match(file_name, '(.+)_([0-9]+)_([0-9]+)\.csv')
GROUP BY 1
"""

MULTI_RESOLUTION_CANDLES = f"""
WITH {LANDING_JUDGED},
widths(resolution, width) AS (VALUES ('5min', 300), ('15min', 900), ('1h', 3600), ('4h', 14400), ('1d', 86400)),
b AS (SELECT c.*, w.resolution, c.timestamp - c.timestamp % w.width AS bucket FROM clean c, widths w),
r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, resolution, bucket
                               ORDER BY timestamp, open, high, low, close, volume) AS rf,
            row_number() OVER (PARTITION BY symbol, resolution, bucket
                               ORDER BY timestamp DESC, open DESC, high DESC, low DESC, close DESC, volume DESC) AS rl
  FROM b
)
SELECT symbol, resolution, bucket AS timestamp, max(CASE WHEN rf = 1 THEN open END) AS open,
       max(high) AS high, min(low) AS low, max(CASE WHEN rl = 1 THEN close END) AS close,
       sum(volume) AS volume, count(*) AS candles
FROM r GROUP BY symbol, resolution, bucket
"""

FILL_GAPS = f"""
WITH {LANDING_JUDGED},
one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, timestamp ORDER BY open, high, low, close, volume) AS rn
    FROM clean) WHERE rn = 1
),
p AS (
  SELECT *, lag(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp) AS pt,
            lag(close) OVER (PARTITION BY symbol ORDER BY timestamp) AS pc,
            min(timestamp) OVER (PARTITION BY symbol) AS t0
  FROM one
),
g AS (SELECT *, pt + 60 - ((pt - t0) % 60 + 60) % 60 AS nxt FROM p)
SELECT symbol, timestamp, open, high, low, close, volume, false AS is_filled FROM g
WHERE ((timestamp - t0) % 60 + 60) % 60 = 0
UNION ALL
SELECT symbol, unnest(range(nxt, timestamp, 60)) AS timestamp, pc, pc, pc, pc, 0.0, true
FROM g WHERE nxt < timestamp
"""

LEDGER_POINTS = """
ranges AS (SELECT symbol, "from" AS lo, "to" AS hi FROM fetch_ledger WHERE "from" <= "to"),
deltas AS (
  SELECT symbol, lo AS point, 1 AS d FROM ranges UNION ALL SELECT symbol, hi + 1, -1 FROM ranges
),
points AS (SELECT symbol, point, sum(d) AS d FROM deltas GROUP BY symbol, point),
cover AS (
  SELECT symbol, point,
         sum(d) OVER (PARTITION BY symbol ORDER BY point ROWS UNBOUNDED PRECEDING) AS covering,
         lead(point) OVER (PARTITION BY symbol ORDER BY point) AS next_point
  FROM points
)
"""

LEDGER_COVERAGE_GAPS = f"""
WITH {LEDGER_POINTS}
SELECT symbol, point AS gap_from, next_point - 1 AS gap_to, next_point - point AS seconds
FROM cover WHERE covering = 0 AND next_point IS NOT NULL
"""

LEDGER_OVERLAPS = f"""
WITH {LEDGER_POINTS},
req AS (SELECT symbol, count(*) AS requests, sum(hi - lo + 1) AS requested_seconds FROM ranges GROUP BY symbol),
cov AS (SELECT symbol, sum(next_point - point) AS covered_seconds FROM cover WHERE covering > 0 GROUP BY symbol)
SELECT req.symbol, requests, requested_seconds, coalesce(covered_seconds, 0) AS covered_seconds,
       requested_seconds - coalesce(covered_seconds, 0) AS overlap_seconds
FROM req LEFT JOIN cov USING (symbol)
"""

TRANSFORMED_CSV_EXPORT = f"""
WITH {LANDING_JUDGED}, {CLEAN_BUCKETS},
rows AS (
  SELECT symbol, '1min' AS resolution, timestamp, open, high, low, close, volume FROM clean
  UNION ALL
  SELECT symbol, '5min', timestamp, open, high, low, close, volume FROM buckets
),
ext AS (SELECT symbol, min(timestamp) AS f, max(timestamp) AS l FROM clean GROUP BY symbol)
SELECT symbol || '_' || CAST(f AS VARCHAR) || '_' || CAST(l AS VARCHAR) || '.csv' AS label,
       symbol, resolution, timestamp, open, high, low, close, volume
FROM rows JOIN ext USING (symbol)
"""


STREAM_RESAMPLE = f"""
WITH {LANDING_JUDGED}, {CLEAN_BUCKETS}
SELECT symbol, bucket AS window_start, timestamp, open, high, low, close, volume FROM buckets
"""


STAGED_FIVE_MINUTE_CHECK = """
WITH one AS (
  SELECT DISTINCT symbol, timestamp, open, high, low, close, volume
  FROM staged_candles WHERE resolution = '1min'
),
ranked AS (
  SELECT *, timestamp - timestamp % 300 AS bucket,
    row_number() OVER (PARTITION BY symbol, timestamp - timestamp % 300
                       ORDER BY timestamp, open, high, low, close, volume) AS rf,
    row_number() OVER (PARTITION BY symbol, timestamp - timestamp % 300
                       ORDER BY timestamp DESC, open DESC, high DESC, low DESC, close DESC, volume DESC) AS rl
  FROM one
),
expected AS (
  SELECT symbol, bucket, min(timestamp) AS e_ts, max(CASE WHEN rf = 1 THEN open END) AS e_open,
         max(high) AS e_high, min(low) AS e_low, max(CASE WHEN rl = 1 THEN close END) AS e_close,
         avg(volume) AS e_volume
  FROM ranked GROUP BY symbol, bucket
),
five AS (
  SELECT DISTINCT symbol, timestamp, open, high, low, close, volume
  FROM staged_candles WHERE resolution = '5min'
),
staged AS (
  SELECT symbol, timestamp - timestamp % 300 AS bucket, count(*) AS staged_rows,
         min(timestamp) AS s_ts, min(open) AS s_open, min(high) AS s_high, min(low) AS s_low,
         min(close) AS s_close, min(volume) AS s_volume
  FROM five GROUP BY 1, 2
),
j AS (
  SELECT coalesce(e.symbol, s.symbol) AS symbol, coalesce(e.bucket, s.bucket) AS bucket, e.*, s.*
  FROM expected e FULL JOIN staged s ON e.symbol = s.symbol AND e.bucket = s.bucket
),
judged AS (
  SELECT symbol, bucket, staged_rows,
    CASE WHEN staged_rows IS NULL THEN 'missing'
         WHEN e_ts IS NULL THEN 'extra'
         WHEN staged_rows >= 2 THEN 'split'
         WHEN e_ts <> s_ts OR (e_ts IS NULL) <> (s_ts IS NULL)
           OR (e_open IS NULL) <> (s_open IS NULL)
           OR coalesce(NOT (isnan(e_open) AND isnan(s_open)) AND (isnan(e_open) <> isnan(s_open) OR abs(e_open - s_open) > 1e-9 * greatest(abs(e_open), abs(s_open))), false)
           OR (e_high IS NULL) <> (s_high IS NULL)
           OR coalesce(NOT (isnan(e_high) AND isnan(s_high)) AND (isnan(e_high) <> isnan(s_high) OR abs(e_high - s_high) > 1e-9 * greatest(abs(e_high), abs(s_high))), false)
           OR (e_low IS NULL) <> (s_low IS NULL)
           OR coalesce(NOT (isnan(e_low) AND isnan(s_low)) AND (isnan(e_low) <> isnan(s_low) OR abs(e_low - s_low) > 1e-9 * greatest(abs(e_low), abs(s_low))), false)
           OR (e_close IS NULL) <> (s_close IS NULL)
           OR coalesce(NOT (isnan(e_close) AND isnan(s_close)) AND (isnan(e_close) <> isnan(s_close) OR abs(e_close - s_close) > 1e-9 * greatest(abs(e_close), abs(s_close))), false)
           OR (e_volume IS NULL) <> (s_volume IS NULL)
           OR coalesce(NOT (isnan(e_volume) AND isnan(s_volume)) AND (isnan(e_volume) <> isnan(s_volume) OR abs(e_volume - s_volume) > 1e-9 * greatest(abs(e_volume), abs(s_volume))), false)
           THEN 'mismatch' END AS status
  FROM j
)
SELECT symbol, bucket, status, coalesce(staged_rows, 0) AS staged_rows FROM judged WHERE status IS NOT NULL
"""

# Calendar rows for the minutes holding facts; date_dim_id is the minute's
# position from 1970-01-01 00:00 UTC, counted from 1.
DIM_TIMES = """
WITH m AS (SELECT DISTINCT timestamp - timestamp % 60 AS ts FROM fact_candles),
c AS (SELECT ts, DATE '1970-01-01' + CAST(ts // 86400 AS INTEGER) AS d, ts % 86400 AS sod FROM m)
SELECT ts // 60 + 1 AS date_dim_id, ts AS timestamp, d AS date_actual,
  lpad(CAST(sod // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST(sod % 3600 // 60 AS VARCHAR), 2, '0') || ':00' AS time_actual,
  CAST(d AS TIMESTAMP) + to_seconds(sod) AS datetime,
  CAST(sod // 3600 AS INTEGER) AS hour_actual, CAST(sod % 3600 // 60 AS INTEGER) AS minute_actual,
  CAST(sod // 60 AS INTEGER) AS minute_of_day,
  CAST(day(d) AS VARCHAR) || CASE WHEN day(d) % 100 BETWEEN 11 AND 13 THEN 'th'
                                  WHEN day(d) % 10 = 1 THEN 'st' WHEN day(d) % 10 = 2 THEN 'nd'
                                  WHEN day(d) % 10 = 3 THEN 'rd' ELSE 'th' END AS day_suffix,
  dayname(d) AS day_name, CAST(isodow(d) AS INTEGER) AS day_of_week, CAST(day(d) AS INTEGER) AS day_of_month,
  CAST(dayofyear(d) AS INTEGER) AS day_of_year, CAST((day(d) - 1) // 7 + 1 AS INTEGER) AS week_of_month,
  CAST(week(d) AS INTEGER) AS week_of_year,
  CAST(isoyear(d) AS VARCHAR) || '-W' || lpad(CAST(week(d) AS VARCHAR), 2, '0') || '-' || CAST(isodow(d) AS VARCHAR) AS week_of_year_iso,
  CAST(month(d) AS INTEGER) AS month_actual, monthname(d) AS month_name, left(monthname(d), 3) AS month_name_abbreviated,
  CAST(quarter(d) AS INTEGER) AS quarter_actual,
  ['First', 'Second', 'Third', 'Fourth'][quarter(d)] AS quarter_name, CAST(year(d) AS INTEGER) AS year_actual,
  d - CAST(isodow(d) - 1 AS INTEGER) AS first_day_of_week, d + CAST(7 - isodow(d) AS INTEGER) AS last_day_of_week,
  CAST(date_trunc('month', d) AS DATE) AS first_day_of_month, last_day(d) AS last_day_of_month,
  CAST(date_trunc('quarter', d) AS DATE) AS first_day_of_quarter,
  last_day(CAST(date_trunc('quarter', d) + INTERVAL 2 MONTH AS DATE)) AS last_day_of_quarter,
  CAST(date_trunc('year', d) AS DATE) AS first_day_of_year, make_date(year(d), 12, 31) AS last_day_of_year,
  strftime(d, '%m%Y') AS mmyyyy, strftime(d, '%m%d%Y') AS mmddyyyy, isodow(d) >= 6 AS weekend_indr
FROM c
"""


# Query name -> SQL, for the jobs whose result the SQL states exactly. A stream
# consumed as one arrival and stopped ends with exactly the batch result, so
# streams share their batch counterpart's SQL.
FETCH_OUTAGES = f"""
WITH failures AS ({FETCH_FAILURES}),
answers AS (
  SELECT symbol, request_id, received_at, request_id IN (SELECT request_id FROM failures) AS failed FROM api_responses
),
placed AS (
  SELECT *, lead(received_at) OVER in_order AS following,
         row_number() OVER in_order - row_number() OVER (PARTITION BY symbol, failed ORDER BY received_at, request_id) AS run
  FROM answers WINDOW in_order AS (PARTITION BY symbol ORDER BY received_at, request_id)
)
SELECT symbol, first(request_id ORDER BY received_at, request_id) AS first_request_id, min(received_at) AS started_at,
       max(received_at) AS last_failed_at, count(*) AS failures, last(following ORDER BY received_at, request_id) AS recovered_at
FROM placed WHERE failed GROUP BY symbol, run
"""

TRADING_HOURS_PROFILE = f"""
WITH series AS ({FACT_SERIES}),
timed AS (SELECT *, make_timestamp(timestamp * 1000000) AS moment FROM series WHERE resolution = '1min')
SELECT symbol, isodow(moment)::INT AS day_of_week, hour(moment)::INT AS hour_actual, count(*) AS candles,
       count(DISTINCT moment::DATE) AS days, avg(volume) FILTER (NOT isnan(volume)) AS mean_volume, avg(high - low) AS mean_range
FROM timed GROUP BY 1, 2, 3
"""

CANDLE_LINEAGE_DAILY = f"""
WITH answered AS (SELECT DISTINCT symbol, timestamp FROM ({EXTRACT_ROUND})),
landed AS (SELECT DISTINCT symbol, timestamp FROM ({CLEAN_LANDING_ROWS})),
staged AS (SELECT DISTINCT symbol, timestamp FROM staged_candles WHERE resolution = '1min'),
loaded AS (SELECT DISTINCT symbol, timestamp FROM ({FACT_SERIES}) WHERE resolution = '1min'),
minutes AS (
  SELECT symbol, timestamp, max(stage = 1) AS a, max(stage = 2) AS l, max(stage = 3) AS s, max(stage = 4) AS f
  FROM (SELECT *, 1 AS stage FROM answered UNION ALL SELECT *, 2 FROM landed UNION ALL SELECT *, 3 FROM staged UNION ALL SELECT *, 4 FROM loaded)
  WHERE timestamp BETWEEN 0 AND 9999999999 GROUP BY symbol, timestamp
)
SELECT symbol, make_timestamp(timestamp * 1000000)::DATE AS day,
       count(*) FILTER (a) AS answered, count(*) FILTER (l) AS landed, count(*) FILTER (s) AS staged, count(*) FILTER (f) AS loaded,
       count(*) FILTER (a AND NOT l) AS not_landed, count(*) FILTER (l AND NOT s) AS not_staged, count(*) FILTER (s AND NOT f) AS not_loaded
FROM minutes GROUP BY 1, 2
"""

BY_QUERY = {
    "fetch_outages": FETCH_OUTAGES,
    "trading_hours_profile": TRADING_HOURS_PROFILE,
    "candle_lineage_daily": CANDLE_LINEAGE_DAILY,
    "clean_landing_rows": CLEAN_LANDING_ROWS,
    "rejected_landing_lines": REJECTED_LANDING_LINES,
    "duplicate_landing_lines": DUPLICATE_LANDING_LINES,
    "revised_candles": REVISED_CANDLES,
    "landing_file_quality": LANDING_FILE_QUALITY,
    "batch_extent": BATCH_EXTENT,
    "split_buckets": SPLIT_BUCKETS,
    "resample_ohlcv": RESAMPLE_OHLCV,
    "resample_market_convention": RESAMPLE_MARKET_CONVENTION,
    "one_minute_series": ONE_MINUTE_SERIES,
    "transform_landing_batch": TRANSFORM_LANDING_BATCH,
    "detect_gaps": DETECT_GAPS,
    "gap_summary_daily": GAP_SUMMARY_DAILY,
    "symbol_cursor": SYMBOL_CURSOR,
    "plan_fetch_ranges": PLAN_FETCH_RANGES,
    "ledger_file_reconcile": LEDGER_FILE_RECONCILE,
    "route_fetch_status": ROUTE_FETCH_STATUS,
    "fetch_failures": FETCH_FAILURES,
    "fetch_outcome_daily": FETCH_OUTCOME_DAILY,
    "extract_round": EXTRACT_ROUND,
    "mark_loaded": MARK_LOADED,
    "ohlc_consistency": OHLC_CONSISTENCY,
    "enforce_constraints": ENFORCE_CONSTRAINTS,
    "month_partitioned_facts": MONTH_PARTITIONED_FACTS,
    "fact_series": FACT_SERIES,
    "sma": SMA,
    "candlestick_patterns": CANDLESTICK_PATTERNS,
    "sma_crossover_signals": SMA_CROSSOVER_SIGNALS,
    "daily_returns_volatility": DAILY_RETURNS_VOLATILITY,
    "return_correlation": RETURN_CORRELATION,
    "top_movers_daily": TOP_MOVERS_DAILY,
    "vwap_daily": VWAP_DAILY,
    "price_spike_detection": PRICE_SPIKE_DETECTION,
    "latest_candles": LATEST_CANDLES,
    "history_report": HISTORY_REPORT,
    "candle_range_read": CANDLE_RANGE_READ,
    "key_integrity": KEY_INTEGRITY,
    "staging_replays": STAGING_REPLAYS,
    "fact_staging_reconcile": FACT_STAGING_RECONCILE,
    "dim_symbols_refresh": DIM_SYMBOLS_REFRESH,
    "dim_resolutions_refresh": DIM_RESOLUTIONS_REFRESH,
    "warehouse_load": WAREHOUSE_LOAD,
    "end_to_end_facts": END_TO_END_FACTS,
    "event_tick_candles": EVENT_TICK_CANDLES,
    "event_entry_facts": EVENT_ENTRY_FACTS,
    "catalog_check": CATALOG_CHECK,
    "payload_anomalies": PAYLOAD_ANOMALIES,
    "multi_resolution_candles": MULTI_RESOLUTION_CANDLES,
    "fill_gaps": FILL_GAPS,
    "ledger_coverage_gaps": LEDGER_COVERAGE_GAPS,
    "ledger_overlaps": LEDGER_OVERLAPS,
    "transformed_csv_export": TRANSFORMED_CSV_EXPORT,
    "stream_dedup": CLEAN_LANDING_ROWS,
    "stream_resample": STREAM_RESAMPLE,
    "stream_ingest": TRANSFORM_LANDING_BATCH,
    "stream_gap_alerts": DETECT_GAPS,
    "stream_warehouse_load": WAREHOUSE_LOAD,
    "staged_five_minute_check": STAGED_FIVE_MINUTE_CHECK,
    "dim_times": DIM_TIMES,
}
