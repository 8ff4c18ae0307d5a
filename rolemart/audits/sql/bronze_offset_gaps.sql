-- The stretches of offsets that are missing between two stored ones.
SELECT kafka_topic, kafka_partition,
       lag(kafka_offset) OVER (PARTITION BY kafka_topic, kafka_partition ORDER BY kafka_offset) + 1 AS first_missing,
       kafka_offset - 1 AS last_missing,
       kafka_offset - first_missing AS missing_count,
       min(ingested_at) AS resumed_at
FROM vacancies_raw
GROUP BY kafka_topic, kafka_partition, kafka_offset
QUALIFY missing_count > 0
