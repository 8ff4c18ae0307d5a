-- The market per source and skill.
SELECT * EXCLUDE (kind) RENAME (item_key AS skill_key, name AS skill_name)
FROM {item_demand}
WHERE kind = 'skill'
