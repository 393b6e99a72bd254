-- Offline table after publishing every bar message: newest seq per (product_id, start_time).
WITH offline AS (
    SELECT product_id, bar_seq, start_time, end_time, open, high, low, close, volume,
        tick_imbalance, ticks, cumulative_trade_amount, net_buy_ratio, bar_formation_time_seconds,
        trade_intensity, max_buy_run, max_sell_run, price_volatility, inter_bar_gap_seconds,
        (epoch_us(start_time) // 1000)::BIGINT AS start_timestamp_unix,
        (epoch_us(end_time) // 1000)::BIGINT AS end_timestamp_unix
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id, start_time ORDER BY seq DESC) AS rn FROM bar_feed)
    WHERE rn = 1
)
SELECT * FROM offline
