-- The market per source and location.
SELECT * EXCLUDE (kind) RENAME (item_key AS location_key, name AS location_name)
FROM {item_demand}
WHERE kind = 'location'
