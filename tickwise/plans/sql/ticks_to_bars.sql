WITH valid AS (
    SELECT * FROM ticks WHERE price > 0 AND size > 0
), trades AS (
    SELECT symbol, ts, seq, price, size, venue
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol, seq
                                       ORDER BY received_at DESC, price DESC, ts DESC, size DESC, venue DESC NULLS LAST) AS rn
          FROM valid)
    WHERE rn = 1
)
, intervals AS (
    SELECT * FROM (VALUES ('5m', 300), ('15m', 900), ('30m', 1800), ('1h', 3600), ('1d', 86400)) AS t(interval, secs)
), bucketed AS (
    SELECT t.*, i.interval,
           make_timestamp(epoch_us(t.ts) - (epoch_us(t.ts) % (CAST(i.secs AS BIGINT) * 1000000))) AS bucket
    FROM trades t, intervals i
)
SELECT symbol, interval, bucket AS ts, arg_min(price, seq) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, seq) AS close, sum(size) AS volume, count(*) AS trades
FROM bucketed
GROUP BY symbol, interval, bucket
