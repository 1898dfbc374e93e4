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
, periods AS (
    SELECT * FROM (VALUES ('1mo', 1), ('3mo', 3), ('6mo', 6), ('1y', 12), ('2y', 24), ('5y', 60)) AS t(period, m)
), windows AS (
    SELECT b.symbol, p.period, b.i, b.n, b.returns,
           (SELECT min(a.i) FROM ret a WHERE a.symbol = b.symbol AND a.ts >= b.ts - to_months(p.m)) AS first
    FROM ret b, periods p
), figures AS (
    SELECT w.symbol, w.period, w.i, w.n, w.returns,
           CASE WHEN w.i - w.first >= 29 THEN 100 * quantile_cont(a.returns, 0.05) END AS var_95
    FROM windows w LEFT JOIN ret a ON a.symbol = w.symbol AND a.i > w.first AND a.i <= w.i
    GROUP BY w.symbol, w.period, w.i, w.n, w.first, w.returns
), tested AS (
    SELECT *, lag(var_95) OVER (PARTITION BY symbol, period ORDER BY i) AS before FROM figures
)
SELECT symbol, period, max(CASE WHEN i = n - 1 THEN var_95 END) AS var_95, count(before) AS n_tested,
       count(CASE WHEN 100 * returns < before - 1e-9 THEN 1 END) AS n_breaches,
       count(CASE WHEN 100 * returns < before - 1e-9 THEN 1 END) / nullif(count(before), 0) AS breach_rate
FROM tested
GROUP BY symbol, period
HAVING max(CASE WHEN i = n - 1 THEN var_95 END) IS NOT NULL
