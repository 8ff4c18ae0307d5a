-- The market per source and specialization.
SELECT * EXCLUDE (kind) RENAME (item_key AS specialization_key, name AS specialization_name)
FROM {item_demand}
WHERE kind = 'specialization'
