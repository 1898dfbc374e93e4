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
)
SELECT symbol, ts, open, high, low, close, volume FROM bars
