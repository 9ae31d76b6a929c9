-- Every listing whose non-NULL id occurs more than once.
SELECT * FROM app_data
WHERE id IN (SELECT id FROM app_data WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
