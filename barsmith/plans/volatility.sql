-- Sample standard deviation of percent changes over the last 14 rows, never row 0.
WITH offline AS (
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
pct AS (SELECT *, CASE WHEN i = 0 THEN 0.0 ELSE (close / nullif(prev_close, 0) - 1) * 100 END AS pct_change FROM series)
SELECT product_id, start_time, CASE WHEN i < 2 THEN 0.0 ELSE stddev_samp(CASE WHEN i > 0 THEN pct_change END) OVER (PARTITION BY product_id ORDER BY end_time, bar_seq ROWS 13 PRECEDING) END AS volatility_14
FROM pct
