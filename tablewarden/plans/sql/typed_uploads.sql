-- Uploaded assignments under the declared types, with the text of the converted columns.
SELECT seq, batch_id, fio, dept_name,
       CASE WHEN regexp_full_match(f.dept_no, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(f.dept_no AS INTEGER) END AS dept_no,
       CASE WHEN regexp_full_match(f.share, ' *[+-]?[0-9]+(\.[0-9]+)? *')
             AND abs(TRY_CAST(f.share AS DECIMAL(18, 2))) <= 9999.99
            THEN CAST(CAST(f.share AS DECIMAL(18, 2)) AS DECIMAL(6, 2)) END AS share,
       position, descriptor, f.dept_no AS raw_dept_no, f.share AS raw_share
FROM employment_feed f
