-- Stored rows and new images with weight 1, old images with weight -1.
WITH changes AS (SELECT DISTINCT * FROM employment_changes)
SELECT *, 1 AS weight, true AS is_stored FROM employment
UNION ALL SELECT new_row.*, 1, false FROM changes
UNION ALL SELECT old_row.*, -1, false FROM changes
