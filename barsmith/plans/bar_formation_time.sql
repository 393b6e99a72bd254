-- Per closed imbalance bar: bar_formation_time_seconds.
WITH valid AS (
    SELECT t.seq, m.product_id, t.side, t.price, t.volume, t.trade_ts
    FROM (SELECT DISTINCT * FROM trade_events) t
    JOIN symbol_map m ON t.product_id = m.symbol
    WHERE t.product_id IS NOT NULL AND t.side IN ('buy', 'sell') AND t.price IS NOT NULL
      AND t.volume IS NOT NULL AND t.trade_ts IS NOT NULL AND t.exchange IS NOT NULL
),
sized AS (
    SELECT v.*, greatest(1, ceil(s.threshold))::BIGINT AS tt
    FROM valid v JOIN bar_settings s ON s.product_id = v.product_id AND s.bar_type = 'tick imbalance'
),
running AS (
    SELECT *, sum(CASE WHEN side = 'buy' THEN 1 ELSE -1 END) OVER (
        PARTITION BY product_id ORDER BY trade_ts, seq ROWS UNBOUNDED PRECEDING) AS s
    FROM sized
),
levels AS (
    SELECT *, CASE WHEN s % tt = 0 THEN s END AS lvl FROM running
),
prev AS (
    SELECT *, coalesce(last_value(lvl IGNORE NULLS) OVER (
        PARTITION BY product_id ORDER BY trade_ts, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prev_lvl
    FROM levels
),
closes AS (
    SELECT *, CASE WHEN lvl IS NOT NULL AND lvl <> prev_lvl THEN 1 ELSE 0 END AS is_close FROM prev
),
numbered AS (
    SELECT *,
        coalesce(sum(is_close) OVER (PARTITION BY product_id ORDER BY trade_ts, seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS bar_seq,
        sum(is_close) OVER (PARTITION BY product_id) AS total,
        lag(trade_ts) OVER (PARTITION BY product_id ORDER BY trade_ts, seq) AS prev_ts
    FROM closes
),
assigned AS (SELECT * FROM numbered WHERE bar_seq < total), islands AS (
    SELECT *, row_number() OVER (PARTITION BY product_id, bar_seq ORDER BY trade_ts, seq)
            - row_number() OVER (PARTITION BY product_id, bar_seq, side ORDER BY trade_ts, seq) AS island
    FROM assigned
),
runs AS (
    SELECT product_id, bar_seq,
        coalesce(max(CASE WHEN side = 'buy' THEN n END), 0)::BIGINT AS max_buy_run,
        coalesce(max(CASE WHEN side = 'sell' THEN n END), 0)::BIGINT AS max_sell_run
    FROM (SELECT product_id, bar_seq, side, island, count(*) AS n FROM islands GROUP BY ALL)
    GROUP BY ALL
),
agg AS (
    SELECT product_id, bar_seq,
        min(trade_ts) AS start_time, max(trade_ts) AS end_time,
        first(price ORDER BY trade_ts, seq) AS open, max(price) AS high, min(price) AS low,
        last(price ORDER BY trade_ts, seq) AS close,
        sum(CAST(CAST(volume AS VARCHAR) AS DECIMAL(38, 8))) AS vol,
        sum(CAST(CAST(volume AS VARCHAR) AS DECIMAL(38, 8)) * CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 8))) AS amt,
        count(*)::BIGINT AS ticks,
        sum(CASE WHEN side = 'buy' THEN 1 ELSE -1 END)::BIGINT AS tick_imbalance,
        count(*) FILTER (WHERE side = 'buy') AS buys,
        stddev_pop(price) AS sd,
        first(prev_ts ORDER BY trade_ts, seq) AS prev_end
    FROM assigned GROUP BY ALL
),
bars AS (
    SELECT a.product_id, a.bar_seq, start_time, end_time, open, high, low, close,
        round_even(vol, 4)::DOUBLE AS volume, tick_imbalance, ticks,
        round_even(amt, 4)::DOUBLE AS cumulative_trade_amount,
        -- half-to-even rounding of the exact fraction (2 * buys - ticks) / ticks to 4 places
        (sign(2 * buys - ticks) * (
            (abs(2 * buys - ticks) * 10000) // ticks
            + CASE WHEN 2 * ((abs(2 * buys - ticks) * 10000) % ticks) > ticks THEN 1
                   WHEN 2 * ((abs(2 * buys - ticks) * 10000) % ticks) = ticks
                        AND ((abs(2 * buys - ticks) * 10000) // ticks) % 2 = 1 THEN 1
                   ELSE 0 END) / 10000.0)::DOUBLE AS net_buy_ratio,
        round_even(CAST(epoch_us(end_time) - epoch_us(start_time) AS DECIMAL(38, 0)) * 0.000001, 4)::DOUBLE
            AS bar_formation_time_seconds,
        CASE WHEN epoch_us(end_time) > epoch_us(start_time) THEN (
            ((ticks::HUGEINT * 10000000000) // (epoch_us(end_time) - epoch_us(start_time))
            + CASE WHEN 2 * ((ticks::HUGEINT * 10000000000) % (epoch_us(end_time) - epoch_us(start_time)))
                        > (epoch_us(end_time) - epoch_us(start_time)) THEN 1
                   WHEN 2 * ((ticks::HUGEINT * 10000000000) % (epoch_us(end_time) - epoch_us(start_time)))
                        = (epoch_us(end_time) - epoch_us(start_time))
                        AND ((ticks::HUGEINT * 10000000000) // (epoch_us(end_time) - epoch_us(start_time))) % 2 = 1
                   THEN 1 ELSE 0 END) / 10000.0)::DOUBLE
        ELSE 0.0 END AS trade_intensity,
        max_buy_run, max_sell_run,
        round_even(coalesce(sd, 0.0), 4) AS price_volatility,
        CASE WHEN a.bar_seq = 0 THEN 0.0
             ELSE (epoch_us(start_time) - epoch_us(prev_end)) / 1000000.0 END AS inter_bar_gap_seconds
    FROM agg a JOIN runs r ON a.product_id = r.product_id AND a.bar_seq = r.bar_seq
)
SELECT product_id, bar_seq, bar_formation_time_seconds FROM bars
