-- The transaction messages with over eleven fields, read from both ends, whose middle is a title of their copy.
WITH staged AS (
    SELECT
        seq,
        list_transform(
            parts[1:5] || [array_to_string(parts[6:-6], ';')] || parts[-5:], lambda part: trim(part, ' ')
        ) AS fields
    FROM (SELECT seq, string_split(msg_value, ';') AS parts FROM topic_messages WHERE topic = 'Transaktion')
    WHERE len(parts) > 11
), known AS (
    SELECT
        seq,
        list_transform(fields, lambda text: CASE WHEN text NOT IN ('', 'None', 'nan', 'NaN') THEN text END) AS texts,
        list_transform(fields, lambda text: regexp_extract(text, '^(-?[0-9]+)(\.0+)?$', 1)) AS digits,
        fields[2] AS time,
        fields[3] AS flag
    FROM staged
), typed AS (
    SELECT
        seq,
        texts[1] AS action_type,
        CASE
            WHEN regexp_full_match(time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND time >= '0001'
            THEN TRY_CAST(time AS TIMESTAMP)
        END AS event_ts,
        CASE
            WHEN regexp_matches(flag, 'None|False') THEN false WHEN contains(flag, 'True') THEN true
        END AS interlibrary,
        TRY_CAST(digits[4] AS BIGINT) AS customer_id,
        TRY_CAST(digits[5] AS BIGINT) AS copy_id,
        texts[6] AS title,
        texts[7] AS author,
        TRY_CAST(digits[8] AS INTEGER) AS pub_year,
        texts[9] AS genre,
        texts[10] AS copy_label,
        texts[11] AS copy_location
    FROM known
)
SELECT *
FROM typed
WHERE customer_id IS NOT NULL
    AND event_ts IS NOT NULL
    AND EXISTS (FROM inventory WHERE inventory.copy_id = typed.copy_id AND trim(inventory.title, ' ') = typed.title)
