"""Declared schemas of the stored inputs.  Reading with a schema avoids a
footer scan for inference and fixes column types whatever the files say."""

DAILY_BARS = (
    "symbol string, Date date, Open double, High double, Low double, Close double, "
    "Volume bigint, Dividends double, Stock_Splits double, received_at timestamp"
)
INTRADAY_BARS = (
    "symbol string, Datetime timestamp, Open double, High double, Low double, Close double, "
    "Volume bigint, received_at timestamp"
)
TICKS = ("symbol string, ts timestamp, seq bigint, price double, size bigint, venue string, "
         "received_at timestamp")
FEEDS = "topic string, fetched_at timestamp, xml string"
LEXICON = "token string, valence double, kind string"
WATCH_REQUESTS = (
    "request_id bigint, user_id bigint, requested_at timestamp, ticker string, period string, "
    "interval string, display_range string, model string, horizon_days int, confidence_pct int, "
    "seed bigint, indicators array<string>, news_topic string, refresh_s int"
)

# Clean bars: one row per (symbol, ts).
BARS = ("symbol string, ts timestamp, open double, high double, low double, close double, "
        "volume bigint")
