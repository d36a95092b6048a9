"""Independent DuckDB statements of what the jobs return.

Each constant is a complete DuckDB query over the landed tables registered as
views under their own names (intraday_bars, dim_company, ...). Tests run them
next to the Spark jobs and compare results; the Spark code never uses them.
Averages and percentiles come out as DOUBLE here, so comparisons allow for
floating-point rounding. NaN is tested through its text form because DuckDB's
isnan misses some NaN bit patterns found in the landed files.
"""

# The price fact a load of intraday_bars produces against dim_company:
# cleaned values, symbol match ignoring case and outer spaces, times rounded
# half up to whole seconds, and the largest _seq per (stock_sk, price_time).
PRICE_FACT_CTE = """
cleaned AS (
    SELECT
        upper(trim(ticker)) AS ticker,
        date_trunc('second', bar_time + INTERVAL 500 MILLISECOND) AS price_time,
        CASE WHEN open_price::VARCHAR ILIKE '%nan%' OR isinf(open_price) THEN NULL ELSE open_price END AS open_price,
        CASE WHEN high_price::VARCHAR ILIKE '%nan%' OR isinf(high_price) THEN NULL ELSE high_price END AS high_price,
        CASE WHEN low_price::VARCHAR ILIKE '%nan%' OR isinf(low_price) THEN NULL ELSE low_price END AS low_price,
        CASE WHEN close_price::VARCHAR ILIKE '%nan%' OR isinf(close_price) THEN NULL ELSE close_price END AS close_price,
        CASE WHEN volume::VARCHAR ILIKE '%nan%' OR isinf(volume) THEN NULL ELSE volume END AS volume,
        CASE WHEN dividends::VARCHAR ILIKE '%nan%' OR isinf(dividends) THEN NULL ELSE dividends END AS dividends,
        CASE WHEN stock_splits::VARCHAR ILIKE '%nan%' OR isinf(stock_splits) THEN NULL ELSE stock_splits END AS stock_splits,
        _seq
    FROM intraday_bars
),
resolved AS (
    SELECT d.stock_sk, c.*
    FROM cleaned c JOIN dim_company d ON upper(trim(d.stock_symbol)) = c.ticker
    WHERE NOT (c.open_price IS NULL AND c.high_price IS NULL AND c.low_price IS NULL
               AND c.close_price IS NULL AND c.volume IS NULL AND c.dividends IS NULL
               AND c.stock_splits IS NULL)
),
fact AS (
    SELECT stock_sk, price_time,
        CAST(open_price AS DECIMAL(18,6)) AS open_price,
        CAST(high_price AS DECIMAL(18,6)) AS high_price,
        CAST(low_price AS DECIMAL(18,6)) AS low_price,
        CAST(close_price AS DECIMAL(18,6)) AS close_price,
        CAST(volume AS BIGINT) AS volume,
        CAST(dividends AS DECIMAL(18,6)) AS dividends,
        CAST(stock_splits AS DECIMAL(18,6)) AS stock_splits,
        CAST(price_time AS DATE) AS trade_date
    FROM resolved
    QUALIFY row_number() OVER (PARTITION BY stock_sk, price_time ORDER BY _seq DESC) = 1
)
"""

PRICE_FACT_SQL = "WITH " + PRICE_FACT_CTE + """
SELECT stock_sk, price_time, open_price, high_price, low_price, close_price, volume,
       dividends, stock_splits, TIMESTAMP '2026-03-02 00:00:00' AS inserted_at, trade_date
FROM fact
"""

PRICE_PROFILE_SQL = "WITH " + PRICE_FACT_CTE + """
SELECT stock_sk, date_trunc('hour', price_time) AS hour, open_price, count(*) AS bars, CAST(sum(volume) AS BIGINT) AS volume
FROM fact WHERE open_price IS NOT NULL GROUP BY ALL
"""

HOURLY_STATS_CTE = PRICE_FACT_CTE + """,
stats AS (
    SELECT c.stock_symbol, c.company_name,
        strftime(date_trunc('hour', f.price_time), '%Y-%m-%d %H:%M') AS price_hour,
        avg(CAST(f.open_price AS DOUBLE)) AS avg_open,
        quantile_cont(CAST(f.open_price AS DOUBLE), 0.05) AS open_price_p5,
        quantile_cont(CAST(f.open_price AS DOUBLE), 0.95) AS open_price_p95
    FROM fact f JOIN dim_company c ON f.stock_sk = c.stock_sk
    GROUP BY c.stock_symbol, c.company_name, date_trunc('hour', f.price_time)
)
"""

HOURLY_STATS_SQL = "WITH " + HOURLY_STATS_CTE + "SELECT * FROM stats"

MOVING_AVERAGE_SQL = "WITH " + PRICE_FACT_CTE + """
SELECT c.stock_symbol, c.company_name,
    strftime(f.price_time, '%Y-%m-%d %H:%M:%S') AS price_time,
    f.open_price,
    avg(CAST(f.open_price AS DOUBLE)) OVER (
        PARTITION BY f.stock_sk ORDER BY f.price_time
        ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) AS mvg_avg_1hr
FROM fact f JOIN dim_company c ON f.stock_sk = c.stock_sk
"""

HOURLY_RETURN_SQL = "WITH " + HOURLY_STATS_CTE + """,
latest AS (SELECT max(price_hour) AS l FROM stats),
lat AS (
    SELECT stock_symbol, max(avg_open) AS latest_avg_open
    FROM stats WHERE price_hour = (SELECT l FROM latest) GROUP BY stock_symbol
)
SELECT s.*, lat.latest_avg_open,
    round((s.avg_open - lat.latest_avg_open) / NULLIF(lat.latest_avg_open, 0) * 100, 2) AS hourly_return
FROM stats s LEFT JOIN lat USING (stock_symbol)
"""

TRAILING_HOURS_SQL = "WITH " + HOURLY_STATS_CTE + """
SELECT * FROM stats
WHERE strptime(price_hour, '%Y-%m-%d %H:%M') >=
      (SELECT max(strptime(price_hour, '%Y-%m-%d %H:%M')) FROM stats) - INTERVAL 2 HOUR
"""

TOP_PERFORMERS_SQL = "WITH " + HOURLY_STATS_CTE + """,
kept AS (
    SELECT * FROM stats
    WHERE strptime(price_hour, '%Y-%m-%d %H:%M') >=
          (SELECT max(strptime(price_hour, '%Y-%m-%d %H:%M')) FROM stats) - INTERVAL 2 HOUR
)
SELECT stock_symbol, company_name, price_hour, avg_open, open_price_p5,
    CAST(rank() OVER (ORDER BY avg_open DESC NULLS FIRST) AS BIGINT) AS rank_highest_avg,
    CAST(rank() OVER (ORDER BY open_price_p5 ASC NULLS LAST) AS BIGINT) AS rank_lowest_p5
FROM kept
"""

LATEST_HOUR_SQL = "WITH " + HOURLY_STATS_CTE + """
SELECT strptime(max(price_hour), '%Y-%m-%d %H:%M') AS latest_hour,
    (SELECT count(DISTINCT stock_symbol) FROM stats
     WHERE price_hour = (SELECT max(price_hour) FROM stats)) AS symbols
FROM stats
"""

TOP_PERFORMERS_PER_HOUR_SQL = "WITH " + HOURLY_STATS_CTE + """
SELECT price_hour, stock_symbol, company_name, avg_open, rank_in_hour FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY price_hour ORDER BY avg_open DESC) AS BIGINT) AS rank_in_hour
    FROM stats WHERE avg_open IS NOT NULL
) WHERE rank_in_hour <= 3
"""

STALE_SYMBOLS_SQL = "WITH " + HOURLY_STATS_CTE + """
SELECT stock_symbol, max(price_hour) AS last_hour,
    CAST(date_diff('hour', strptime(max(price_hour), '%Y-%m-%d %H:%M'),
        (SELECT strptime(max(price_hour), '%Y-%m-%d %H:%M') FROM stats)) AS BIGINT) AS hours_behind
FROM stats GROUP BY stock_symbol
HAVING max(price_hour) < (SELECT max(price_hour) FROM stats)
"""

HOUR_OVER_HOUR_RETURN_SQL = "WITH " + HOURLY_STATS_CTE + """
SELECT stock_symbol, company_name, price_hour, avg_open, prev_avg_open,
    round((avg_open - prev_avg_open) / NULLIF(prev_avg_open, 0) * 100, 2) AS return_pct
FROM (
    SELECT *, lag(avg_open) OVER (PARTITION BY stock_symbol, company_name ORDER BY price_hour) AS prev_avg_open
    FROM stats
)
"""

HOURLY_OHLCV_SQL = "WITH " + PRICE_FACT_CTE + """
SELECT stock_sk, date_trunc('hour', price_time) AS hour,
    arg_min(open_price, price_time) FILTER (WHERE open_price IS NOT NULL) AS open,
    max(high_price) AS high, min(low_price) AS low,
    arg_max(close_price, price_time) FILTER (WHERE close_price IS NOT NULL) AS close,
    CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM fact GROUP BY stock_sk, date_trunc('hour', price_time)
"""

DAILY_OHLCV_CTE = PRICE_FACT_CTE + """,
daily AS (
    SELECT stock_sk, trade_date,
        arg_min(open_price, price_time) FILTER (WHERE open_price IS NOT NULL) AS open,
        max(high_price) AS high, min(low_price) AS low,
        arg_max(close_price, price_time) FILTER (WHERE close_price IS NOT NULL) AS close,
        CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
    FROM fact GROUP BY stock_sk, trade_date
)
"""

DAILY_OHLCV_SQL = "WITH " + DAILY_OHLCV_CTE + "SELECT * FROM daily"

HOURLY_VWAP_SQL = "WITH " + PRICE_FACT_CTE + """
SELECT stock_sk, date_trunc('hour', price_time) AS hour,
    sum((CAST(high_price AS DOUBLE) + CAST(low_price AS DOUBLE) + CAST(close_price AS DOUBLE)) / 3 * volume)
        FILTER (WHERE high_price IS NOT NULL AND low_price IS NOT NULL AND close_price IS NOT NULL AND volume > 0)
    / sum(volume) FILTER (WHERE high_price IS NOT NULL AND low_price IS NOT NULL AND close_price IS NOT NULL AND volume > 0) AS vwap,
    CAST(coalesce(sum(volume) FILTER (WHERE high_price IS NOT NULL AND low_price IS NOT NULL
        AND close_price IS NOT NULL AND volume > 0), 0) AS BIGINT) AS volume
FROM fact GROUP BY stock_sk, date_trunc('hour', price_time)
"""

DAILY_RETURN_CTE = PRICE_FACT_CTE + """,
last_close AS (
    SELECT stock_sk, trade_date,
        arg_max(close_price, price_time) FILTER (WHERE close_price IS NOT NULL) AS last_close
    FROM fact GROUP BY stock_sk, trade_date
),
daily_return AS (
    SELECT stock_sk, trade_date, last_close, prev_close,
        CAST(last_close - prev_close AS DOUBLE) / NULLIF(CAST(prev_close AS DOUBLE), 0) * 100 AS return_pct
    FROM (
        SELECT *, last(last_close IGNORE NULLS) OVER (PARTITION BY stock_sk ORDER BY trade_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_close
        FROM last_close
    )
)
"""

DAILY_RETURN_SQL = "WITH " + DAILY_RETURN_CTE + "SELECT * FROM daily_return"

INTRADAY_VOLATILITY_SQL = "WITH " + PRICE_FACT_CTE + """,
r AS (
    SELECT stock_sk, trade_date,
        CAST(close_price AS DOUBLE) / CAST(lag(close_price) OVER (PARTITION BY stock_sk, trade_date ORDER BY price_time) AS DOUBLE) - 1 AS r
    FROM fact WHERE close_price IS NOT NULL
),
days AS (SELECT DISTINCT stock_sk, trade_date FROM fact)
SELECT d.stock_sk, d.trade_date, count(r.r) AS returns,
    CASE WHEN count(r.r) >= 2 THEN stddev_samp(r.r) END AS volatility
FROM days d LEFT JOIN r USING (stock_sk, trade_date)
GROUP BY d.stock_sk, d.trade_date
"""

MOVING_AVERAGE_60MIN_SQL = "WITH " + PRICE_FACT_CTE + """
SELECT stock_sk, price_time, open_price,
    count(*) OVER w AS window_bars,
    avg(CAST(open_price AS DOUBLE)) OVER w AS mvg_avg_60min
FROM fact
WINDOW w AS (PARTITION BY stock_sk ORDER BY price_time
    RANGE BETWEEN INTERVAL 3599 SECOND PRECEDING AND CURRENT ROW)
"""

SECTOR_HOURLY_STATS_SQL = "WITH " + PRICE_FACT_CTE + """
SELECT c.sector, date_trunc('hour', f.price_time) AS hour,
    count(DISTINCT f.stock_sk) AS companies,
    avg(CAST(f.open_price AS DOUBLE)) AS avg_open,
    CAST(sum(f.volume) AS BIGINT) AS total_volume
FROM fact f JOIN dim_company c ON f.stock_sk = c.stock_sk
GROUP BY c.sector, date_trunc('hour', f.price_time)
"""

SECTOR_LEADERS_SQL = "WITH " + DAILY_RETURN_CTE + """
SELECT sector, stock_sk, stock_symbol, return_pct, rank FROM (
    SELECT c.sector, r.stock_sk, c.stock_symbol, r.return_pct,
        CAST(rank() OVER (PARTITION BY c.sector ORDER BY r.return_pct DESC) AS BIGINT) AS rank
    FROM daily_return r JOIN dim_company c ON r.stock_sk = c.stock_sk
    WHERE r.trade_date = (SELECT max(trade_date) FROM fact) AND r.return_pct IS NOT NULL
) WHERE rank <= 3
"""

VOLUME_LEADERS_DAILY_SQL = "WITH " + PRICE_FACT_CTE + """
SELECT trade_date, stock_sk, stock_symbol, volume, rank FROM (
    SELECT f.trade_date, f.stock_sk, c.stock_symbol, CAST(sum(f.volume) AS BIGINT) AS volume,
        CAST(rank() OVER (PARTITION BY f.trade_date ORDER BY sum(f.volume) DESC) AS BIGINT) AS rank
    FROM fact f JOIN dim_company c ON f.stock_sk = c.stock_sk
    GROUP BY f.trade_date, f.stock_sk, c.stock_symbol
    HAVING sum(f.volume) IS NOT NULL
) WHERE rank <= 10
"""

DIVIDEND_EVENTS_SQL = "WITH " + PRICE_FACT_CTE + """
SELECT stock_sk, trade_date, price_time, dividends, open_price FROM fact WHERE dividends > 0
"""

SPLIT_EVENTS_SQL = "WITH " + PRICE_FACT_CTE + """
SELECT stock_sk, trade_date, price_time, stock_splits AS ratio FROM fact WHERE stock_splits > 0
"""

SPLIT_ADJUSTED_PRICES_SQL = "WITH " + PRICE_FACT_CTE + """,
factors AS (
    SELECT d.stock_sk, d.trade_date,
        coalesce((SELECT product(CAST(s.stock_splits AS DOUBLE)) FROM fact s
                  WHERE s.stock_sk = d.stock_sk AND s.trade_date > d.trade_date AND s.stock_splits > 0), 1.0) AS factor
    FROM (SELECT DISTINCT stock_sk, trade_date FROM fact) d
)
SELECT f.stock_sk, f.price_time,
    CAST(f.open_price AS DOUBLE) / x.factor AS adj_open,
    CAST(f.high_price AS DOUBLE) / x.factor AS adj_high,
    CAST(f.low_price AS DOUBLE) / x.factor AS adj_low,
    CAST(f.close_price AS DOUBLE) / x.factor AS adj_close,
    CAST(f.volume AS DOUBLE) * x.factor AS adj_volume
FROM fact f JOIN factors x USING (stock_sk, trade_date)
"""

MOVING_AVERAGE_BACKTEST_SQL = "WITH adjusted AS (" + SPLIT_ADJUSTED_PRICES_SQL + """),
steps AS (
    SELECT stock_sk, price_time, adj_open AS x,
        avg(adj_open) OVER (PARTITION BY stock_sk ORDER BY price_time ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) AS average,
        lead(adj_open) OVER (PARTITION BY stock_sk ORDER BY price_time) / adj_open AS gain
    FROM adjusted WHERE adj_open > 0
)
SELECT stock_sk, count(gain) AS bars,
    count(*) FILTER (gain IS NOT NULL AND x - average > average * 1e-9) AS held_bars,
    coalesce(product(gain) FILTER (x - average > average * 1e-9), 1.0) AS rule_growth,
    arg_max(x, price_time) / arg_min(x, price_time) AS hold_growth
FROM steps GROUP BY stock_sk HAVING count(*) > 1
"""

SESSION_GRID_CTE = """,
grid_dates AS (SELECT DISTINCT trade_date FROM fact),
grid AS (
    SELECT trade_date, CAST(trade_date AS TIMESTAMP) + INTERVAL 570 MINUTE + INTERVAL 5 MINUTE * i AS slot_time
    FROM grid_dates, range(78) t(i)
),
on_grid AS (
    SELECT f.* FROM fact f JOIN grid g ON f.price_time = g.slot_time
)
"""

BAR_GAPS_SQL = "WITH " + PRICE_FACT_CTE + SESSION_GRID_CTE + """
SELECT o.stock_sk, o.trade_date, count(*) AS present, 78 - count(*) AS missing,
    (SELECT min(g.slot_time) FROM grid g WHERE g.trade_date = o.trade_date
       AND g.slot_time NOT IN (SELECT price_time FROM on_grid x
                               WHERE x.stock_sk = o.stock_sk AND x.trade_date = o.trade_date)) AS first_missing
FROM on_grid o GROUP BY o.stock_sk, o.trade_date
"""

GAP_FILLED_BARS_SQL = "WITH " + PRICE_FACT_CTE + SESSION_GRID_CTE + """,
spans AS (SELECT stock_sk, min(price_time) AS first_t, max(price_time) AS last_t FROM on_grid GROUP BY stock_sk),
cells AS (
    SELECT s.stock_sk, g.slot_time AS price_time FROM spans s JOIN grid g
    ON g.slot_time BETWEEN s.first_t AND s.last_t
)
SELECT c.stock_sk, c.price_time,
    CASE WHEN f.stock_sk IS NULL THEN carry.close_price ELSE f.open_price END AS open_price,
    CASE WHEN f.stock_sk IS NULL THEN carry.close_price ELSE f.high_price END AS high_price,
    CASE WHEN f.stock_sk IS NULL THEN carry.close_price ELSE f.low_price END AS low_price,
    CASE WHEN f.stock_sk IS NULL THEN carry.close_price ELSE f.close_price END AS close_price,
    CASE WHEN f.stock_sk IS NULL THEN 0 ELSE f.volume END AS volume,
    f.stock_sk IS NULL AS filled
FROM cells c
LEFT JOIN fact f ON f.stock_sk = c.stock_sk AND f.price_time = c.price_time
LEFT JOIN LATERAL (
    SELECT close_price FROM fact p
    WHERE p.stock_sk = c.stock_sk AND p.price_time < c.price_time AND p.close_price IS NOT NULL
    ORDER BY p.price_time DESC LIMIT 1
) carry ON true
"""

BAR_ANOMALY_DETECTION_SQL = "WITH " + PRICE_FACT_CTE + """,
scored AS (
    SELECT stock_sk, price_time, open_price,
        avg(CAST(open_price AS DOUBLE)) OVER w AS m,
        stddev_pop(CAST(open_price AS DOUBLE)) OVER w AS s,
        count(*) OVER w AS n
    FROM fact WHERE open_price IS NOT NULL
    WINDOW w AS (PARTITION BY stock_sk ORDER BY price_time ROWS BETWEEN 78 PRECEDING AND 1 PRECEDING)
)
SELECT stock_sk, price_time, open_price, (CAST(open_price AS DOUBLE) - m) / s AS z
FROM scored WHERE n >= 20 AND s > 0 AND abs((CAST(open_price AS DOUBLE) - m) / s) >= 6
"""

# Landing-side reports.

_BAR_KEYS = """
    upper(trim(ticker)) AS tkey,
    date_trunc('second', bar_time + INTERVAL 500 MILLISECOND) AS price_time
"""

_EMPTY_BAR = """(
    (open_price IS NULL OR open_price::VARCHAR ILIKE '%nan%') AND
    (high_price IS NULL OR high_price::VARCHAR ILIKE '%nan%') AND
    (low_price IS NULL OR low_price::VARCHAR ILIKE '%nan%') AND
    (close_price IS NULL OR close_price::VARCHAR ILIKE '%nan%') AND
    (volume IS NULL OR volume::VARCHAR ILIKE '%nan%') AND
    (dividends IS NULL OR dividends::VARCHAR ILIKE '%nan%') AND
    (stock_splits IS NULL OR stock_splits::VARCHAR ILIKE '%nan%'))"""

ROUND_BAR_TIMES_SQL = """
SELECT upper(trim(ticker)) AS ticker,
    date_trunc('second', bar_time + INTERVAL 500 MILLISECOND) AS price_time,
    count(*) AS landed, count(DISTINCT bar_time) AS distinct_times
FROM intraday_bars GROUP BY 1, 2
"""

LATEST_BAR_PER_KEY_SQL = "WITH " + PRICE_FACT_CTE.split("resolved AS")[0].rstrip().rstrip(",") + """
SELECT ticker, price_time, open_price, high_price, low_price, close_price, volume, dividends, stock_splits, _seq
FROM cleaned
WHERE NOT (open_price IS NULL AND high_price IS NULL AND low_price IS NULL AND close_price IS NULL
           AND volume IS NULL AND dividends IS NULL AND stock_splits IS NULL)
QUALIFY row_number() OVER (PARTITION BY ticker, price_time ORDER BY _seq DESC) = 1
"""

SANITIZE_PROFILES_SQL = """
SELECT nullif(lower(stock_symbol), '') AS stock_symbol, nullif(lower(shortName), '') AS shortName,
    nullif(lower(address1), '') AS address1, nullif(lower(city), '') AS city,
    nullif(lower(state), '') AS state, nullif(lower(zip), '') AS zip,
    nullif(lower(country), '') AS country, nullif(lower(phone), '') AS phone,
    nullif(lower(website), '') AS website, nullif(lower(industry), '') AS industry,
    nullif(lower(sector), '') AS sector, _seq
FROM company_profiles
"""

BAR_SANITY_VIOLATIONS_SQL = """
WITH b AS (
    SELECT bar_time, ticker, _seq,
        CASE WHEN open_price::VARCHAR ILIKE '%nan%' THEN NULL ELSE open_price END AS o,
        CASE WHEN high_price::VARCHAR ILIKE '%nan%' THEN NULL ELSE high_price END AS h,
        CASE WHEN low_price::VARCHAR ILIKE '%nan%' THEN NULL ELSE low_price END AS l,
        CASE WHEN close_price::VARCHAR ILIKE '%nan%' THEN NULL ELSE close_price END AS c,
        CASE WHEN volume::VARCHAR ILIKE '%nan%' THEN NULL ELSE volume END AS v
    FROM intraday_bars
)
SELECT bar_time, ticker, _seq, 'high_below_low' AS "check" FROM b WHERE h < l
UNION ALL SELECT bar_time, ticker, _seq, 'open_outside_range' FROM b WHERE o < l OR o > h
UNION ALL SELECT bar_time, ticker, _seq, 'close_outside_range' FROM b WHERE c < l OR c > h
UNION ALL SELECT bar_time, ticker, _seq, 'non_positive_price' FROM b WHERE o <= 0 OR h <= 0 OR l <= 0 OR c <= 0
UNION ALL SELECT bar_time, ticker, _seq, 'bad_volume' FROM b WHERE v < 0 OR isinf(v) OR (NOT isinf(v) AND v <> floor(v))
"""

LATE_BAR_ARRIVALS_SQL = """
WITH k AS (SELECT """ + _BAR_KEYS + """, _seq FROM intraday_bars),
s AS (
    SELECT tkey, price_time,
        max(price_time) OVER (PARTITION BY tkey ORDER BY _seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM k
)
SELECT tkey AS ticker, count(*) AS landed_rows,
    count(*) FILTER (WHERE seen > price_time) AS late_rows,
    coalesce(max(epoch_us(seen) - epoch_us(price_time)) FILTER (WHERE seen > price_time) / 60000000.0, 0.0)
        AS max_lateness_minutes
FROM s GROUP BY tkey
"""

BAR_REVISIONS_SQL = """
WITH k AS (
    SELECT """ + _BAR_KEYS + """, _seq,
        CASE WHEN open_price::VARCHAR ILIKE '%nan%' THEN NULL ELSE open_price END AS o,
        CASE WHEN high_price::VARCHAR ILIKE '%nan%' THEN NULL ELSE high_price END AS h,
        CASE WHEN low_price::VARCHAR ILIKE '%nan%' THEN NULL ELSE low_price END AS l,
        CASE WHEN close_price::VARCHAR ILIKE '%nan%' THEN NULL ELSE close_price END AS c,
        CASE WHEN volume::VARCHAR ILIKE '%nan%' THEN NULL ELSE volume END AS v,
        CASE WHEN dividends::VARCHAR ILIKE '%nan%' THEN NULL ELSE dividends END AS d,
        CASE WHEN stock_splits::VARCHAR ILIKE '%nan%' THEN NULL ELSE stock_splits END AS s
    FROM intraday_bars
)
SELECT tkey AS ticker, price_time, count(DISTINCT _seq) AS versions,
    count(DISTINCT (o, h, l, c, v, d, s)) AS value_sets,
    min(_seq) AS first_seq, max(_seq) AS last_seq,
    arg_max_null(o, _seq) - arg_min_null(o, _seq) AS open_change
FROM k GROUP BY 1, 2 HAVING count(DISTINCT _seq) > 1
"""

DUPLICATE_LANDINGS_SQL = """
SELECT 'intraday_bars' AS table_name, count(*) AS total_rows, count(DISTINCT _seq) AS distinct_rows,
    count(*) - count(DISTINCT _seq) AS repeated FROM intraday_bars
UNION ALL SELECT 'watchlist_panels', count(*), count(DISTINCT _seq), count(*) - count(DISTINCT _seq) FROM watchlist_panels
UNION ALL SELECT 'company_profiles', count(*), count(DISTINCT _seq), count(*) - count(DISTINCT _seq) FROM company_profiles
UNION ALL SELECT 'cash_flow_statements', count(*), count(DISTINCT _seq), count(*) - count(DISTINCT _seq) FROM cash_flow_statements
"""

SYMBOL_COVERAGE_DAILY_SQL = """
WITH k AS (SELECT CAST(bar_time AS DATE) AS trade_date, upper(trim(ticker)) AS tkey FROM intraday_bars),
known AS (SELECT DISTINCT upper(trim(stock_symbol)) AS tkey FROM dim_company)
SELECT trade_date, count(*) AS landed_rows, count(DISTINCT k.tkey) AS distinct_tickers,
    count(DISTINCT known.tkey) AS resolved_tickers,
    count(DISTINCT k.tkey) - count(DISTINCT known.tkey) AS unknown_tickers
FROM k LEFT JOIN known USING (tkey) GROUP BY trade_date
"""

PROFILE_COMPLETENESS_SQL = """
WITH latest AS (
    SELECT * FROM company_profiles
    QUALIFY row_number() OVER (PARTITION BY lower(stock_symbol) ORDER BY _seq DESC) = 1
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS field, count(*) AS companies, count(*) FILTER (WHERE trim({f}, ' ') <> '') AS filled, "
    f"count(*) FILTER (WHERE trim({f}, ' ') <> '') / count(*) AS filled_share FROM latest"
    for f in ("shortName", "address1", "city", "state", "zip", "country", "phone", "website", "industry", "sector")
)

REJECTED_BARS_SQL = """
WITH known AS (SELECT DISTINCT upper(trim(stock_symbol)) AS tkey FROM dim_company)
SELECT bar_time, ticker, _seq,
    CASE WHEN upper(trim(ticker)) NOT IN (SELECT tkey FROM known) THEN 'unknown_ticker' ELSE 'empty' END AS reason
FROM intraday_bars
WHERE upper(trim(ticker)) NOT IN (SELECT tkey FROM known) OR """ + _EMPTY_BAR + """
"""

REJECTED_STATEMENTS_SQL = """
WITH s AS (SELECT lower(stock_symbol) AS sym, periods FROM cash_flow_statements
           WHERE lower(stock_symbol) NOT IN (SELECT stock_symbol FROM dim_company))
SELECT sym AS stock_symbol, count(*) AS statement_rows,
    (SELECT count(DISTINCT k) FROM (SELECT unnest(map_keys(periods)) AS k FROM s s2 WHERE s2.sym = s.sym)) AS fiscal_dates
FROM s GROUP BY sym
"""

RESOLVE_BAR_TICKERS_SQL = """
SELECT b.ticker, d.stock_sk, d.stock_symbol, b.bars FROM
    (SELECT ticker, count(*) AS bars FROM intraday_bars GROUP BY ticker) b
JOIN dim_company d ON upper(trim(d.stock_symbol)) = upper(trim(b.ticker))
"""

RESOLVE_STATEMENT_SYMBOLS_SQL = """
SELECT s.stock_symbol, d.stock_sk FROM (SELECT DISTINCT stock_symbol FROM cash_flow_statements) s
LEFT JOIN dim_company d ON d.stock_symbol = lower(s.stock_symbol)
"""

_CLEAN_PROFILES = """
clean AS (
    SELECT nullif(lower(stock_symbol), '') AS stock_symbol, nullif(lower(shortName), '') AS company_name,
        nullif(lower(address1), '') AS address1, nullif(lower(city), '') AS city,
        nullif(lower(state), '') AS state, nullif(lower(zip), '') AS zip,
        nullif(lower(country), '') AS country, nullif(lower(phone), '') AS phone,
        nullif(lower(website), '') AS website, nullif(lower(industry), '') AS industry,
        nullif(lower(sector), '') AS sector, _seq
    FROM company_profiles
),
batch AS (
    SELECT * FROM clean WHERE stock_symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_symbol ORDER BY _seq DESC) = 1
)
"""

MERGE_ACTIONS_SQL = "WITH " + _CLEAN_PROFILES + """
SELECT coalesce(t.stock_symbol, b.stock_symbol) AS stock_symbol,
    CASE WHEN t.stock_symbol IS NOT NULL AND b.stock_symbol IS NOT NULL THEN 'updated'
         WHEN b.stock_symbol IS NOT NULL THEN 'inserted' ELSE 'untouched' END AS action,
    CASE WHEN t.stock_symbol IS NOT NULL AND b.stock_symbol IS NOT NULL THEN NOT (
        t.company_name IS NOT DISTINCT FROM b.company_name AND t.address1 IS NOT DISTINCT FROM b.address1
        AND t.city IS NOT DISTINCT FROM b.city AND t.state IS NOT DISTINCT FROM b.state
        AND t.zip IS NOT DISTINCT FROM b.zip AND t.country IS NOT DISTINCT FROM b.country
        AND t.phone IS NOT DISTINCT FROM b.phone AND t.website IS NOT DISTINCT FROM b.website
        AND t.industry IS NOT DISTINCT FROM b.industry AND t.sector IS NOT DISTINCT FROM b.sector)
    ELSE false END AS changed
FROM dim_company t FULL OUTER JOIN batch b ON t.stock_symbol = b.stock_symbol
"""

_CASH_CELLS = """
cells AS (
    SELECT lower(stock_symbol) AS stock_symbol, replace(upper(line_item), ' ', '_') AS line_item,
        CAST(e.key AS DATE) AS fiscal_date,
        CASE WHEN e.value::VARCHAR ILIKE '%nan%' THEN NULL ELSE e.value END AS amount, _seq
    FROM (SELECT *, unnest(map_entries(periods)) AS e FROM cash_flow_statements)
),
latest AS (
    SELECT stock_symbol, line_item, fiscal_date, amount FROM cells
    QUALIFY row_number() OVER (PARTITION BY stock_symbol, line_item, fiscal_date ORDER BY _seq DESC) = 1
),
fact_cells AS (
    SELECT d.stock_sk, l.stock_symbol, l.fiscal_date, l.line_item, CAST(l.amount AS DECIMAL(24,2)) AS amount
    FROM latest l JOIN dim_company d ON d.stock_symbol = l.stock_symbol
),
by_company AS (
    SELECT f.stock_sk, d.stock_symbol, d.company_name, d.sector, f.fiscal_date, f.line_item, f.amount
    FROM fact_cells f JOIN dim_company d USING (stock_sk) WHERE f.amount IS NOT NULL
),
items AS (
    SELECT stock_sk, fiscal_date,
        max(amount) FILTER (WHERE line_item = 'OPERATING_CASH_FLOW') AS op,
        max(amount) FILTER (WHERE line_item = 'CAPITAL_EXPENDITURE') AS capex,
        max(amount) FILTER (WHERE line_item = 'FREE_CASH_FLOW') AS fcf
    FROM fact_cells GROUP BY stock_sk, fiscal_date
)
"""

CASH_FLOW_BY_COMPANY_SQL = "WITH " + _CASH_CELLS + "SELECT * FROM by_company"

FREE_CASH_FLOW_SQL = "WITH " + _CASH_CELLS + """
SELECT stock_sk, fiscal_date, op AS operating, capex, op + capex AS computed_fcf, fcf AS reported_fcf,
    fcf - (op + capex) AS difference FROM items
"""

TRAILING_TWELVE_MONTH_CASH_FLOW_SQL = "WITH " + _CASH_CELLS + """
SELECT stock_sk, fiscal_date, count(*) OVER w AS quarters,
    CASE WHEN count(*) OVER w = 4 AND fiscal_date - min(fiscal_date) OVER w <= 280 AND count(op) OVER w = 4
         THEN sum(op) OVER w END AS ttm_operating,
    CASE WHEN count(*) OVER w = 4 AND fiscal_date - min(fiscal_date) OVER w <= 280 AND count(capex) OVER w = 4
         THEN sum(capex) OVER w END AS ttm_capex,
    CASE WHEN count(*) OVER w = 4 AND fiscal_date - min(fiscal_date) OVER w <= 280 AND count(fcf) OVER w = 4
         THEN sum(fcf) OVER w END AS ttm_fcf
FROM items
WINDOW w AS (PARTITION BY stock_sk ORDER BY fiscal_date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""

CASH_FLOW_QOQ_CHANGE_SQL = "WITH " + _CASH_CELLS + """
SELECT stock_sk, line_item, fiscal_date, amount, prev_amount, amount - prev_amount AS change,
    CAST(amount - prev_amount AS DOUBLE) / NULLIF(abs(CAST(prev_amount AS DOUBLE)), 0) * 100 AS change_pct
FROM (SELECT *, lag(amount) OVER (PARTITION BY stock_sk, line_item ORDER BY fiscal_date) AS prev_amount
      FROM by_company)
"""

SECTOR_CASH_FLOW_TOTALS_SQL = "WITH " + _CASH_CELLS + """
SELECT sector, fiscal_date, count(DISTINCT stock_sk) AS companies,
    sum(amount) FILTER (WHERE line_item = 'OPERATING_CASH_FLOW') AS operating,
    sum(amount) FILTER (WHERE line_item = 'FREE_CASH_FLOW') AS fcf
FROM by_company WHERE line_item IN ('OPERATING_CASH_FLOW', 'FREE_CASH_FLOW')
GROUP BY sector, fiscal_date
"""

LATEST_CASH_FLOW_ASOF_SQL = "WITH " + DAILY_OHLCV_CTE + "," + _CASH_CELLS + """
SELECT d.stock_sk, d.trade_date, d.close, q.fiscal_date, q.op AS operating, q.fcf
FROM daily d ASOF LEFT JOIN items q ON d.stock_sk = q.stock_sk AND q.fiscal_date <= d.trade_date
"""

RETURN_CORRELATION_SQL = "WITH " + PRICE_FACT_CTE + """,
r AS (
    SELECT stock_sk, price_time,
        CAST(close_price AS DOUBLE) / CAST(lag(close_price) OVER (PARTITION BY stock_sk, trade_date ORDER BY price_time) AS DOUBLE) - 1 AS r
    FROM fact WHERE close_price IS NOT NULL
)
SELECT a.stock_sk AS stock_sk_a, b.stock_sk AS stock_sk_b, count(*) AS n, corr(a.r, b.r) AS correlation
FROM r a JOIN r b ON a.price_time = b.price_time AND a.stock_sk < b.stock_sk
WHERE a.r IS NOT NULL AND b.r IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 30
"""

PRICE_LOAD_BALANCE_SQL = """
WITH once AS (SELECT *, row_number() OVER (PARTITION BY _seq) AS copy,
        date_trunc('second', bar_time + INTERVAL 500 MILLISECOND) AS price_time, upper(trim(ticker)) AS key FROM intraday_bars),
companies AS (SELECT upper(trim(stock_symbol)) AS key, count(*) AS n FROM dim_company GROUP BY ALL),
judged AS (SELECT once.*, n, CASE WHEN copy > 1 THEN 'copy' WHEN n IS NULL THEN 'unknown'
        WHEN coalesce(isfinite(open_price), false) OR coalesce(isfinite(high_price), false) OR coalesce(isfinite(low_price), false)
            OR coalesce(isfinite(close_price), false) OR coalesce(isfinite(volume), false) OR coalesce(isfinite(dividends), false)
            OR coalesce(isfinite(stock_splits), false) THEN 'usable' ELSE 'empty' END AS state
    FROM once LEFT JOIN companies USING (key)),
ranked AS (SELECT *, state = 'usable' AND _seq < max(_seq) FILTER (state = 'usable') OVER (PARTITION BY key, price_time) AS late FROM judged)
SELECT CAST(price_time AS DATE) AS trade_date, count(*) AS landed_rows, count(*) FILTER (state = 'copy') AS copies,
    count(*) FILTER (state = 'unknown') AS unknown_ticker, count(*) FILTER (state = 'empty') AS empty,
    count(*) FILTER (late) AS superseded, count(*) FILTER (state = 'usable' AND NOT late) AS written,
    CAST(coalesce(sum(n) FILTER (state = 'usable' AND NOT late), 0) AS BIGINT) AS fact_rows
FROM ranked GROUP BY trade_date
"""

_CASH_FIGURES = """
figures AS (SELECT DISTINCT lower(stock_symbol) AS stock_symbol, replace(upper(line_item), ' ', '_') AS line_item,
        CAST(p.key AS DATE) AS fiscal_date, TRY_CAST(p.value AS DECIMAL(24,2)) AS amount, _seq
    FROM (SELECT *, unnest(map_entries(periods)) AS p FROM cash_flow_statements))
"""

CASH_FLOW_RESTATEMENTS_SQL = "WITH " + _CASH_FIGURES + """,
steps AS (SELECT *, amount <> lag(amount) OVER (PARTITION BY stock_symbol, line_item, fiscal_date ORDER BY _seq) AS changed
    FROM figures WHERE amount IS NOT NULL)
SELECT stock_symbol, line_item, fiscal_date, arg_min(amount, _seq) AS first_amount, arg_max(amount, _seq) AS last_amount,
    count(*) FILTER (changed) AS restatements
FROM steps GROUP BY stock_symbol, line_item, fiscal_date HAVING restatements > 0
"""

#: The amounts of the cash-flow fact in long form, whenever they were written.
CASH_FLOW_AMOUNTS_SQL = "WITH " + _CASH_FIGURES + """,
latest AS (SELECT stock_symbol, line_item, fiscal_date, max(_seq) AS _seq FROM figures GROUP BY ALL)
SELECT stock_sk, fiscal_date, line_item, amount FROM figures JOIN latest USING (stock_symbol, line_item, fiscal_date, _seq)
JOIN dim_company USING (stock_symbol) WHERE amount IS NOT NULL
"""
