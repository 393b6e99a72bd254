-- Bias-corrected excess kurtosis of one-bar log returns over the last 10 rows.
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
lr AS (SELECT *, CASE WHEN close > 0 AND first_value(close) OVER (PARTITION BY product_id ORDER BY end_time, bar_seq ROWS 1 PRECEDING) > 0 THEN ln(close / first_value(close) OVER (PARTITION BY product_id ORDER BY end_time, bar_seq ROWS 1 PRECEDING)) END AS x FROM series),
stats AS (SELECT *, count(x) OVER (PARTITION BY product_id ORDER BY end_time, bar_seq ROWS 9 PRECEDING) AS m, var_pop(x) OVER (PARTITION BY product_id ORDER BY end_time, bar_seq ROWS 9 PRECEDING) AS vp,
    skewness(x) OVER (PARTITION BY product_id ORDER BY end_time, bar_seq ROWS 9 PRECEDING) AS sk, kurtosis(x) OVER (PARTITION BY product_id ORDER BY end_time, bar_seq ROWS 9 PRECEDING) AS ku FROM lr)
SELECT product_id, start_time, CASE WHEN m < 4 THEN 3.0 WHEN vp = 0 THEN 0.0 ELSE ku END AS kurtosis
FROM stats
