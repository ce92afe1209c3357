-- Placement rows of the greatest well-formed snapshot stamp.
SELECT * FROM family_placements
WHERE snapshot = (
    SELECT max(snapshot) FROM family_placements
    WHERE regexp_full_match(snapshot, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(snapshot, '%Y-%m-%d') IS NOT NULL
)
