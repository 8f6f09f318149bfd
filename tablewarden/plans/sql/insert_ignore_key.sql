SELECT * FROM {{new_uploads}} u
UNION ALL
SELECT *, NULL FROM employment
