-- RSI over 14 bars: 50 before row 7, simple mean gains and losses up to row 14, then Wilder
-- smoothing; 0 when gains and losses are both zero.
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
moves AS (
    SELECT *, greatest(coalesce(close - prev_close, 0), 0) AS gain,
        greatest(coalesce(prev_close - close, 0), 0) AS loss
    FROM series
),
rec AS (
    SELECT product_id, i, start_time, 0.0::DOUBLE AS gs, 0.0::DOUBLE AS ls, 0.0::DOUBLE AS g, 0.0::DOUBLE AS l
    FROM moves WHERE i = 0
    UNION ALL
    SELECT m.product_id, m.i, m.start_time, r.gs + m.gain, r.ls + m.loss,
        CASE WHEN m.i <= 14 THEN (r.gs + m.gain) / m.i ELSE (r.g * 13 + m.gain) / 14 END,
        CASE WHEN m.i <= 14 THEN (r.ls + m.loss) / m.i ELSE (r.l * 13 + m.loss) / 14 END
    FROM rec r JOIN moves m ON m.product_id = r.product_id AND m.i = r.i + 1
)
SELECT product_id, start_time,
    CASE WHEN i < 7 THEN 50.0 WHEN g + l = 0 THEN 0.0 ELSE 100 * g / (g + l) END AS rsi_14
FROM rec
