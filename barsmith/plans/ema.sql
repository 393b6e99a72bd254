-- EMA of close over 10 bars: plain means for the first 10 rows, then e + (c - e) * 2 / 11.
WITH RECURSIVE offline AS (
    SELECT product_id, bar_seq, start_time, end_time, open, high, low, close, volume,
        tick_imbalance, ticks, cumulative_trade_amount, net_buy_ratio, bar_formation_time_seconds,
        trade_intensity, max_buy_run, max_sell_run, price_volatility, inter_bar_gap_seconds,
        (epoch_us(start_time) // 1000)::BIGINT AS start_timestamp_unix,
        (epoch_us(end_time) // 1000)::BIGINT AS end_timestamp_unix
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id, start_time ORDER BY seq DESC) AS rn FROM bar_feed)
    WHERE rn = 1
),
series AS (
    SELECT *, row_number() OVER w - 1 AS i,
        lag(close) OVER w AS prev_close
    FROM offline WINDOW w AS (PARTITION BY product_id ORDER BY end_time, bar_seq)
),
rec AS (
    SELECT product_id, i, start_time, close, close AS total, close AS e FROM series WHERE i = 0
    UNION ALL
    SELECT s.product_id, s.i, s.start_time, s.close, r.total + s.close,
        CASE WHEN s.i < 10 THEN (r.total + s.close) / (s.i + 1) ELSE r.e + (s.close - r.e) * 2.0 / 11 END
    FROM rec r JOIN series s ON s.product_id = r.product_id AND s.i = r.i + 1
)
SELECT product_id, start_time, e AS ema_10 FROM rec
