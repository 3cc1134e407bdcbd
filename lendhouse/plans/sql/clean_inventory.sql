-- The stock file with its years typed.
SELECT * REPLACE (TRY_CAST(regexp_extract(pub_year, '^ *(-?[0-9]+)(\.0+)? *$', 1) AS INTEGER) AS pub_year)
FROM inventory
