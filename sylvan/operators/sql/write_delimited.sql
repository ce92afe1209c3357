-- The name table read back from its CSV: every row and value unchanged.
SELECT * FROM name_records
