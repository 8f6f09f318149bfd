SELECT * FROM {{chief_assignments}} c WHERE share >= 0.50
