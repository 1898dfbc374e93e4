WITH long AS (
    UNPIVOT (SELECT Date, COLUMNS('^(Open|High|Low|Close|Volume)_.+$')::DOUBLE FROM wide_bars)
    ON COLUMNS('^(Open|High|Low|Close|Volume)_.+$') INTO NAME col VALUE v
), parts AS (
    SELECT Date, split_part(col, '_', 1) AS field, upper(substr(col, strpos(col, '_') + 1)) AS symbol, v
    FROM long
), wide_long AS (
    SELECT symbol, CAST(Date AS TIMESTAMP) AS ts,
           max(v) FILTER (WHERE field = 'Open') AS open, max(v) FILTER (WHERE field = 'High') AS high,
           max(v) FILTER (WHERE field = 'Low') AS low, max(v) FILTER (WHERE field = 'Close') AS close,
           CAST(max(v) FILTER (WHERE field = 'Volume') AS BIGINT) AS volume
    FROM parts GROUP BY symbol, Date
    HAVING max(v) FILTER (WHERE field = 'Close') IS NOT NULL
), complete AS (
    SELECT * FROM wide_long
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
), pos AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i, count(*) OVER (PARTITION BY symbol) AS n,
           lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev_close
    FROM complete
), ret AS (
    SELECT *, close / prev_close - 1 AS returns FROM pos
), enriched AS (
    SELECT *,
           CASE WHEN i >= 19 THEN avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sma_20,
           CASE WHEN i >= 49 THEN avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS sma_50,
           CASE WHEN count(returns) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20 THEN stddev_samp(returns) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS v20
    FROM ret
), var AS (
    SELECT symbol, 100 * quantile_cont(returns, 0.05) AS var_95 FROM ret WHERE n >= 50 GROUP BY symbol
)
SELECT e.symbol, e.ts AS last_ts, e.close AS last_close,
       CASE WHEN e.prev_close IS NULL THEN 0.0 ELSE 100 * (e.close - e.prev_close) / e.prev_close END AS change_pct,
       e.sma_20, e.sma_50,
       CASE WHEN e.close > e.sma_20 AND e.sma_20 > e.sma_50 THEN 'Golden Cross'
            WHEN e.close < e.sma_20 AND e.sma_20 < e.sma_50 THEN 'Death Cross' ELSE 'None' END AS trend,
       100 * e.v20 AS volatility,
       CASE WHEN 100 * e.v20 > 3 THEN 'High' WHEN 100 * e.v20 > 1.5 THEN 'Moderate' ELSE 'Low' END AS regime,
       v.var_95
FROM enriched e LEFT JOIN var v USING (symbol)
WHERE e.i = e.n - 1 AND e.n >= 50
