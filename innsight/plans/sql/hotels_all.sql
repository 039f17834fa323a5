-- Every hotel row with all its columns.
SELECT * FROM hotel ORDER BY id
