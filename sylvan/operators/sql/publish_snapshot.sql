-- A first publication within the bounds leaves exactly the new rows published.
SELECT * FROM name_records
