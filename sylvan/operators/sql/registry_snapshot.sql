-- The registry dump with a digits-only integer year and zone-less timestamps
-- cut at the first '+'.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(publication_year_i, '[0-9]+') THEN TRY_CAST(publication_year_i AS INTEGER) END AS publication_year_i,
    TRY_STRPTIME(nullif(split_part(date_created_date, '+', 1), ''), '%Y-%m-%d %H:%M:%S') AS date_created_date,
    TRY_STRPTIME(nullif(split_part(date_last_modified_date, '+', 1), ''), '%Y-%m-%d %H:%M:%S') AS date_last_modified_date
)
FROM registry_records
