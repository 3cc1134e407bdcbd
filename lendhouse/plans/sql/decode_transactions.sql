-- The transaction messages with eleven fields, as trimmed text.
SELECT
    seq,
    trim(parts[1], ' ') AS action_type,
    trim(parts[2], ' ') AS event_ts,
    trim(parts[3], ' ') AS interlibrary,
    trim(parts[4], ' ') AS customer_id,
    trim(parts[5], ' ') AS copy_id,
    trim(parts[6], ' ') AS title,
    trim(parts[7], ' ') AS author,
    trim(parts[8], ' ') AS pub_year,
    trim(parts[9], ' ') AS genre,
    trim(parts[10], ' ') AS copy_label,
    trim(parts[11], ' ') AS copy_location
FROM (SELECT seq, string_split(msg_value, ';') AS parts FROM topic_messages WHERE topic = 'Transaktion')
WHERE len(parts) = 11
