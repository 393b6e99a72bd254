-- Stored bars with the 19 default features; rows with any NULL dropped after computing.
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
    SELECT *, row_number() OVER w - 1 AS i, lag(close) OVER w AS prev_close
    FROM offline WINDOW w AS (PARTITION BY product_id ORDER BY end_time, bar_seq)
),
simple AS (
    SELECT *,
        CASE WHEN i = 0 THEN 0.0 ELSE (close / nullif(prev_close, 0) - 1) * 100 END AS pct_change,
        CASE WHEN close > 0 AND first_value(close) OVER (w ROWS 1 PRECEDING) > 0
             THEN ln(close / first_value(close) OVER (w ROWS 1 PRECEDING)) END AS log_return_1,
        CASE WHEN close > 0 AND first_value(close) OVER (w ROWS 5 PRECEDING) > 0
             THEN ln(close / first_value(close) OVER (w ROWS 5 PRECEDING)) END AS log_return_5,
        close - first_value(close) OVER (w ROWS 14 PRECEDING) AS momentum_14,
        (close - open) / nullif(open, 0) AS cumulative_price_change,
        (high - low) / nullif(low, 0) AS high_low_pct,
        sum(close * volume) OVER (w ROWS UNBOUNDED PRECEDING)
            / nullif(sum(volume) OVER (w ROWS UNBOUNDED PRECEDING), 0) AS vwap,
        volume / nullif(abs(tick_imbalance), 0) AS average_trade_size,
        ((close - low) - (high - close)) * volume / (high - low + 0.00001) AS adi,
        avg(close) OVER (w ROWS 2 PRECEDING) AS moving_avg_3,
        greatest(coalesce(close - prev_close, 0), 0) AS gain,
        greatest(coalesce(prev_close - close, 0), 0) AS loss
    FROM series WINDOW w AS (PARTITION BY product_id ORDER BY end_time, bar_seq)
),
second AS (
    SELECT *,
        CASE WHEN i < 2 THEN 0.0 ELSE stddev_samp(CASE WHEN i > 0 THEN pct_change END) OVER (w ROWS 13 PRECEDING) END
            AS volatility_14,
        count(log_return_1) OVER (w ROWS 9 PRECEDING) AS m,
        var_pop(log_return_1) OVER (w ROWS 9 PRECEDING) AS vp,
        skewness(log_return_1) OVER (w ROWS 9 PRECEDING) AS sk,
        kurtosis(log_return_1) OVER (w ROWS 9 PRECEDING) AS ku
    FROM simple WINDOW w AS (PARTITION BY product_id ORDER BY end_time, bar_seq)
),
rec AS (
    SELECT product_id, i, close AS total, close AS e, 0.0::DOUBLE AS gs, 0.0::DOUBLE AS ls,
        0.0::DOUBLE AS g, 0.0::DOUBLE AS l
    FROM simple WHERE i = 0
    UNION ALL
    SELECT s.product_id, s.i, r.total + s.close,
        CASE WHEN s.i < 10 THEN (r.total + s.close) / (s.i + 1) ELSE r.e + (s.close - r.e) * 2.0 / 11 END,
        r.gs + s.gain, r.ls + s.loss,
        CASE WHEN s.i <= 14 THEN (r.gs + s.gain) / s.i ELSE (r.g * 13 + s.gain) / 14 END,
        CASE WHEN s.i <= 14 THEN (r.ls + s.loss) / s.i ELSE (r.l * 13 + s.loss) / 14 END
    FROM rec r JOIN simple s ON s.product_id = r.product_id AND s.i = r.i + 1
),
features AS (
    SELECT b.*,
        (isodow(b.end_time AT TIME ZONE 'UTC') - 1)::INTEGER AS weekday,
        day(b.end_time AT TIME ZONE 'UTC')::INTEGER AS month_day,
        hour(b.end_time AT TIME ZONE 'UTC')::INTEGER AS hour,
        minute(b.end_time AT TIME ZONE 'UTC')::INTEGER AS minute,
        CASE WHEN b.i < 7 THEN 50.0 WHEN x.g + x.l = 0 THEN 0.0 ELSE 100 * x.g / (x.g + x.l) END AS rsi_14,
        x.e AS ema_10,
        CASE WHEN b.m < 3 OR b.vp = 0 THEN 0.0 ELSE b.sk END AS skewness,
        CASE WHEN b.m < 4 THEN 3.0 WHEN b.vp = 0 THEN 0.0 ELSE b.ku END AS kurtosis
    FROM second b JOIN rec x ON x.product_id = b.product_id AND x.i = b.i
)
SELECT product_id, bar_seq, start_time, end_time, open, high, low, close, volume, tick_imbalance,
    ticks, cumulative_trade_amount, net_buy_ratio, bar_formation_time_seconds, trade_intensity,
    max_buy_run, max_sell_run, price_volatility, inter_bar_gap_seconds, start_timestamp_unix,
    end_timestamp_unix, weekday, month_day, hour, minute, pct_change, log_return_1, log_return_5,
    rsi_14, momentum_14, volatility_14, cumulative_price_change, high_low_pct, vwap,
    average_trade_size, adi, moving_avg_3, ema_10, skewness, kurtosis
FROM features
WHERE product_id IS NOT NULL AND bar_seq IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL AND tick_imbalance IS NOT NULL AND ticks IS NOT NULL AND cumulative_trade_amount IS NOT NULL AND net_buy_ratio IS NOT NULL AND bar_formation_time_seconds IS NOT NULL AND trade_intensity IS NOT NULL AND max_buy_run IS NOT NULL AND max_sell_run IS NOT NULL AND price_volatility IS NOT NULL AND inter_bar_gap_seconds IS NOT NULL AND start_timestamp_unix IS NOT NULL AND end_timestamp_unix IS NOT NULL AND weekday IS NOT NULL AND month_day IS NOT NULL AND hour IS NOT NULL AND minute IS NOT NULL AND pct_change IS NOT NULL AND log_return_1 IS NOT NULL AND log_return_5 IS NOT NULL AND rsi_14 IS NOT NULL AND momentum_14 IS NOT NULL AND volatility_14 IS NOT NULL AND cumulative_price_change IS NOT NULL AND high_low_pct IS NOT NULL AND vwap IS NOT NULL AND average_trade_size IS NOT NULL AND adi IS NOT NULL AND moving_avg_3 IS NOT NULL AND ema_10 IS NOT NULL AND skewness IS NOT NULL AND kurtosis IS NOT NULL
