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
SELECT symbol, ts, CASE WHEN close < open THEN 'red' ELSE 'green' END AS direction
FROM pos
