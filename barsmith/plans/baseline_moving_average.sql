-- Mean of the last 10 test closes as the next close, as a percent change.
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
numbered AS (
    SELECT *, row_number() OVER w - 1 AS j, lead(close, 1) OVER w AS ahead, lag(close, 1) OVER w AS back
    FROM split WINDOW w AS (PARTITION BY split, product_id ORDER BY end_time, bar_seq)
),
labelled AS (
    SELECT *, (ahead / nullif(close, 0) - 1) * 100 AS target,
        CASE WHEN j < 1 THEN 0.0 ELSE (close / nullif(back, 0) - 1) * 100 END AS pct_change
    FROM numbered WHERE ahead IS NOT NULL
),
ma AS (
    SELECT *, avg(close) OVER (PARTITION BY product_id ORDER BY start_time, bar_seq ROWS 9 PRECEDING) AS cf
    FROM labelled WHERE split = 'test'
)
SELECT product_id, start_time, cf AS close_forecast_1, (cf - close) / close * 100 AS forecast_1 FROM ma
