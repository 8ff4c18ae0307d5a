-- The pay bands, each from its lower edge up to but excluding its upper one.
SELECT salary_bucket, lower_edge::DOUBLE * 1000 AS lower_edge, upper_edge::DOUBLE * 1000 AS upper_edge
FROM (VALUES
    ('<50k', NULL, 50), ('50k-100k', 50, 100), ('100k-150k', 100, 150), ('150k-200k', 150, 200),
    ('200k-250k', 200, 250), ('250k-300k', 250, 300), ('300k-400k', 300, 400), ('400k+', 400, NULL)
) bands (salary_bucket, lower_edge, upper_edge)
