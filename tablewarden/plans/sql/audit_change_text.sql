SELECT seq, change FROM {{audit_entries}} e
