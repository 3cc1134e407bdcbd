-- Every customer record of the file and of the registration topic, cleaned.
-- uses: decode_customers
WITH raw AS (
    SELECT 'file' AS source_kind, row_no AS source_pos, * EXCLUDE (row_no) FROM existing_customers
    UNION ALL BY NAME
    SELECT
        'stream' AS source_kind,
        seq AS source_pos,
        TRY_CAST(regexp_extract(customer_id, '^ *(-?[0-9]+)(\.0+)? *$', 1) AS BIGINT) AS customer_id,
        * EXCLUDE (seq, action_type, customer_id, source_id)
    FROM decode_customers
), trimmed AS (
    SELECT
        source_pos,
        customer_id,
        nullif(regexp_replace(trim(COLUMNS(* EXCLUDE (source_pos, customer_id)), ' '), '^(None|nan|NaN)$', ''), ''),
        '\d{4}[-/]\d\d?[-/]\d\d?|\d\d?[-/.]\d\d?[-/.]\d{4}' AS date_shape
    FROM raw
    WHERE raw.source_kind = 'file' OR customer_id IS NOT NULL
)
SELECT
    source_kind,
    source_pos,
    customer_id,
    NULL::BIGINT AS tier_id,
    TRY_CAST(regexp_extract(customer_no, '^ *(-?[0-9]+)(\.0+)? *$', 1) AS BIGINT) AS customer_no,
    first_name,
    middle_name,
    last_name,
    replace(replace(salutation, 'Fr.', 'Frau'), 'Hr.', 'Herr') AS salutation,
    honorific,
    repeat('0', greatest(5 - length(postcode), 0)) || postcode AS postcode,
    regexp_replace(street, ' +[0-9]+$', '') AS street,
    TRY_CAST(
        regexp_extract(coalesce(house_number, regexp_extract(street, ' ([0-9]+)$', 1)), '^(-?[0-9]+)(\.0+)?$', 1)
        AS INTEGER
    ) AS house_number,
    email,
    phone,
    CASE WHEN gender IN ('w', 'W') THEN 'Weiblich' WHEN gender IN ('m', 'M') THEN 'Männlich' ELSE gender END AS gender,
    CASE
        WHEN regexp_full_match(split_part(birth_date, ' ', 1), date_shape)
            AND split_part(birth_date, ' ', 1) NOT LIKE '%0000%'
        THEN try_strptime(
            split_part(birth_date, ' ', 1),
            ['%Y-%m-%d', '%Y/%m/%d', '%d.%m.%Y', '%d/%m/%Y', '%d-%m-%Y', '%m/%d/%Y']
        )::DATE
    END AS birth_date,
    occupation,
    id_card_no,
    CASE
        WHEN regexp_full_match(split_part(id_card_valid_to, ' ', 1), date_shape)
            AND split_part(id_card_valid_to, ' ', 1) NOT LIKE '%0000%'
        THEN try_strptime(
            split_part(id_card_valid_to, ' ', 1),
            ['%Y-%m-%d', '%Y/%m/%d', '%d.%m.%Y', '%d/%m/%Y', '%d-%m-%Y', '%m/%d/%Y']
        )::DATE
    END AS id_card_valid_to,
    NULL::DATE AS member_since,
    NULL::DATE AS member_until
FROM trimmed
