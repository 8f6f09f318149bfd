SELECT * EXCLUDE (raw_dept_no, raw_share),
       concat_ws(',', CASE WHEN dept_no IS NULL AND raw_dept_no IS NOT NULL THEN 'dept_no' END,
                      CASE WHEN share IS NULL AND raw_share IS NOT NULL THEN 'share' END) AS bad_columns
FROM {{typed_uploads}} u
