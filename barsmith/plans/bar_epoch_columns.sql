-- Epoch milliseconds (rounded down) of each bar message's start and end.
SELECT DISTINCT seq, (epoch_us(start_time) // 1000)::BIGINT AS start_timestamp_unix,
    (epoch_us(end_time) // 1000)::BIGINT AS end_timestamp_unix
FROM bar_feed
