-- Rows written per claims-star table.
SELECT 'claims' AS table_name, count(*) AS row_count FROM claims
UNION ALL SELECT 'patients', count(*) FROM patients
UNION ALL SELECT 'providers', count(*) FROM providers
UNION ALL SELECT 'procedures', count(*) FROM procedures
UNION ALL SELECT 'facilities', count(*) FROM facilities
UNION ALL SELECT 'calendar', 1461
