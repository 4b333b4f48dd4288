WITH candles AS (
    SELECT *, coalesce(
        open_price > 0 AND high_price > 0 AND low_price > 0 AND close_price > 0
        AND open_price BETWEEN low_price AND high_price AND close_price BETWEEN low_price AND high_price, false
    ) AS sound
    FROM ${latest_candles}
)
SELECT asset_id, provider, recorded_hour::DATE AS price_date,
    first(open_price ORDER BY recorded_hour) FILTER (sound) AS open_price,
    max(high_price) FILTER (sound) AS high_price, min(low_price) FILTER (sound) AS low_price,
    last(close_price ORDER BY recorded_hour) FILTER (sound) AS close_price,
    count(*) FILTER (sound) AS sound_hours, count(*) FILTER (NOT sound) AS unsound_hours
FROM candles
GROUP BY 1, 2, 3
