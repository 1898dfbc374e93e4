WITH cleaned AS (
    SELECT upper(regexp_replace(symbol, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS symbol,
           Datetime, Open, High, Low, Close, Volume, received_at
    FROM intraday_bars
), valid AS (
    SELECT * FROM cleaned
    WHERE Datetime IS NOT NULL AND symbol <> '' AND Open > 0 AND High > 0 AND Low > 0 AND Close > 0
      AND Low <= least(Open, Close) AND High >= greatest(Open, Close) AND Volume >= 0
), bars AS (
    SELECT symbol, Datetime AS ts, Open AS open, High AS high, Low AS low, Close AS close, Volume AS volume
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol, Datetime
                                       ORDER BY received_at DESC, Close DESC, High DESC, Low DESC,
                                                Open DESC, Volume DESC) AS rn
          FROM valid)
    WHERE rn = 1
), pos AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i,
           count(*) OVER (PARTITION BY symbol) AS n,
           lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev_close
    FROM bars
)
, ret AS (
    SELECT *, close / prev_close - 1 AS returns FROM pos
)
, enriched AS (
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
