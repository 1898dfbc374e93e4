WITH RECURSIVE cleaned AS (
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
), path AS (
    SELECT symbol, CAST(n - 1 - i AS INTEGER) AS step,
           max(ts) OVER (PARTITION BY symbol) + to_days(CAST(n - 1 - i AS INTEGER)) AS date,
           first_value(close) OVER (PARTITION BY symbol ORDER BY ts DESC) AS current,
           close * CASE WHEN n - 1 - i = 4 THEN 0.01 WHEN n - 1 - i >= 6 THEN 100.0 ELSE 1.0 END AS raw
    FROM pos
    WHERE n >= 40 AND i >= n - 11
), steps AS (
    SELECT * FROM path WHERE step >= 1
), clamped(symbol, step, price) AS (
    SELECT symbol, step, greatest(0.5 * current, least(2.0 * current, raw)) FROM steps WHERE step = 1
    UNION ALL
    SELECT s.symbol, s.step, greatest(0.5 * c.price, least(2.0 * c.price, s.raw))
    FROM clamped c JOIN steps s ON s.symbol = c.symbol AND s.step = c.step + 1
), clamp_path AS (
    SELECT s.symbol, s.step, s.date, s.current, s.raw, c.price
    FROM steps s JOIN clamped c USING (symbol, step)
)
SELECT symbol, step, date, current, raw, price FROM clamp_path
