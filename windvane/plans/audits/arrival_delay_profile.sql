WITH deliveries AS (
    SELECT station_id,
           CAST(floor((epoch_us(received_at) - epoch_us(observation_timestamp)) / 1e6) AS BIGINT)
               AS delay,
           max(observation_timestamp) OVER (
               PARTITION BY station_id ORDER BY load_seq
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) > observation_timestamp AS is_behind
    FROM observation_batches
    WHERE station_id IS NOT NULL AND observation_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, observation_timestamp ORDER BY load_seq, pos
    ) = 1
)
SELECT station_id,
       count(*) AS readings,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_seconds,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay_seconds,
       max(delay) AS max_delay_seconds,
       count(*) FILTER (is_behind) AS out_of_order_readings
FROM deliveries
GROUP BY station_id
