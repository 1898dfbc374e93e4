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
)
SELECT symbol, ts, open, high, low, close, volume FROM wide_long
