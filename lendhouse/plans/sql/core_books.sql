-- The books under every id of their author's name.
-- uses: core_authors
SELECT DISTINCT
    author_id,
    book_id,
    title,
    TRY_CAST(regexp_extract(pub_year, '^ *(-?[0-9]+)(\.0+)? *$', 1) AS INTEGER) AS pub_year,
    genre
FROM inventory
JOIN core_authors ON inventory.author IS NOT DISTINCT FROM core_authors.author
