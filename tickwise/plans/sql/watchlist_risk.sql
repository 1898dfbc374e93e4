WITH cleaned AS (
    SELECT upper(regexp_replace(symbol, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS symbol,
           Date, Open, High, Low, Close, Volume, Dividends, Stock_Splits, received_at
    FROM daily_bars
), valid AS (
    SELECT * FROM cleaned
    WHERE Date IS NOT NULL AND symbol <> '' AND Open > 0 AND High > 0 AND Low > 0 AND Close > 0
      AND Low <= least(Open, Close) AND High >= greatest(Open, Close) AND Volume >= 0
), bars AS (
    SELECT symbol, CAST(Date AS TIMESTAMP) AS ts, Open AS open, High AS high, Low AS low,
           Close AS close, Volume AS volume, Dividends AS dividends, Stock_Splits AS stock_splits
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol, Date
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
, own AS (
    SELECT symbol, 100 * quantile_cont(returns, 0.05) AS own_var FROM ret WHERE n >= 30 GROUP BY symbol
), watched AS (
    SELECT DISTINCT user_id, upper(regexp_replace(ticker, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS symbol
    FROM watch_requests
    WHERE upper(regexp_replace(ticker, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) IN (SELECT symbol FROM bars)
), lists AS (
    SELECT w.user_id, count(*) AS n_symbols, avg(o.own_var) AS avg_symbol_var
    FROM watched w LEFT JOIN own o USING (symbol) GROUP BY w.user_id
), basket AS (
    SELECT w.user_id, r.ts, avg(r.returns) AS returns,
           row_number() OVER (PARTITION BY w.user_id ORDER BY r.ts DESC) AS back
    FROM watched w JOIN ret r USING (symbol)
    WHERE r.returns IS NOT NULL
    GROUP BY w.user_id, r.ts
), figures AS (
    SELECT user_id, count(*) AS n_days, 100 * stddev_samp(CASE WHEN back <= 20 THEN returns END) AS volatility,
           100 * quantile_cont(returns, 0.05) AS var_95
    FROM basket GROUP BY user_id HAVING count(*) >= 29
)
SELECT user_id, n_symbols, n_days, volatility,
       CASE WHEN volatility > 3 THEN 'High' WHEN volatility > 1.5 THEN 'Moderate' ELSE 'Low' END AS regime,
       var_95, avg_symbol_var
FROM figures JOIN lists USING (user_id)
