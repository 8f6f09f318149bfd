-- Grant and revoke statements, one row per privilege and column; a null column is the whole object.
SELECT seq, issued_on, effect, grantee, object_name, one AS privilege,
       unnest(CASE WHEN column_names IS NULL THEN [NULL] ELSE list_distinct(column_names) END) AS column_name
FROM (SELECT *, unnest(CASE privilege WHEN 'all' THEN ['select', 'insert', 'update', 'delete']
                                      ELSE [privilege] END) AS one
      FROM grant_statements)
