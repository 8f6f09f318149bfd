WITH marked AS (SELECT *, position = 'Dispatcher' AND share > 0 AND share <= 0.50 AS updated FROM employment)
SELECT * FROM marked WHERE NOT updated
UNION ALL
SELECT * REPLACE (round(share * 1.5, 2)::DECIMAL(6, 2) AS share,
                  coalesce(nullif(descriptor, ''), 'none') || ' (was ' || marked.share || ')' AS descriptor)
FROM marked WHERE updated
