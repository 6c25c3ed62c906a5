-- The pool entries of all fetch days under the ids that staging would give them.
SELECT *, row_number() OVER (ORDER BY response_id, pos) AS id FROM {{stage_pools}}
