-- Name documents of the current classification version.
SELECT * FROM name_docs WHERE classification_id_s = '2025-06'
