-- The freshness and disorder of each day's ingestion.
WITH messages AS (
    SELECT kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, ingested_at,
           (epoch_us(ingested_at) - epoch_us(kafka_timestamp)) / 1e6 AS lag_seconds,
           count(*) OVER message - 1 AS extra_rows
    FROM vacancies_raw
    WINDOW message AS (PARTITION BY kafka_topic, kafka_partition, kafka_offset)
    QUALIFY row_number() OVER (message ORDER BY ingested_at) = 1
), ordered AS (
    SELECT *, max(kafka_timestamp) OVER (PARTITION BY kafka_topic, kafka_partition ORDER BY kafka_offset) AS latest
    FROM messages
)
SELECT make_timestamp(epoch_us(ingested_at))::DATE AS ingested_date,
       count(*) AS messages_count,
       sum(extra_rows)::BIGINT AS extra_rows_count,
       count(*) - count(kafka_timestamp) AS no_timestamp_count,
       count(*) FILTER (kafka_timestamp < latest) AS out_of_order_count,
       avg(lag_seconds) AS avg_lag_seconds,
       max(lag_seconds) AS max_lag_seconds
FROM ordered
GROUP BY 1
