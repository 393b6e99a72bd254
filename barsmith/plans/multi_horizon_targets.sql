-- Forward percent changes 1, 3 and 5 bars ahead within each split and product.
WITH offline AS (
    SELECT product_id, bar_seq, start_time, end_time, open, high, low, close, volume,
        tick_imbalance, ticks, cumulative_trade_amount, net_buy_ratio, bar_formation_time_seconds,
        trade_intensity, max_buy_run, max_sell_run, price_volatility, inter_bar_gap_seconds,
        (epoch_us(start_time) // 1000)::BIGINT AS start_timestamp_unix,
        (epoch_us(end_time) // 1000)::BIGINT AS end_timestamp_unix
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id, start_time ORDER BY seq DESC) AS rn FROM bar_feed)
    WHERE rn = 1
),
training AS (
    SELECT * FROM offline
    WHERE product_id IN ('BTC-USD', 'ETH-USD')
      AND end_time BETWEEN TIMESTAMPTZ '2024-01-21 00:00:00+00' AND TIMESTAMPTZ '2024-04-20 00:00:00+00'
),
split AS (
    SELECT t.*, CASE WHEN t.end_time < c.cutoff THEN 'train' ELSE 'test' END AS split
    FROM training t, (SELECT max(end_time) - INTERVAL 240 HOUR AS cutoff FROM training) c
),
ahead AS (
    SELECT *, lead(close, 1) OVER w AS c1, lead(close, 3) OVER w AS c3, lead(close, 5) OVER w AS c5
    FROM split WINDOW w AS (PARTITION BY split, product_id ORDER BY end_time, bar_seq)
)
SELECT product_id, start_time, split, (c1 / nullif(close, 0) - 1) * 100 AS target_1,
    (c3 / nullif(close, 0) - 1) * 100 AS target_3, (c5 / nullif(close, 0) - 1) * 100 AS target_5
FROM ahead
