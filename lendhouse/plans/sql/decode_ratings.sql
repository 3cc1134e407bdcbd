-- The rating messages as trimmed text. The review is all that follows the fourth semicolon.
SELECT
    seq,
    trim(parts[1], ' ') AS action_type,
    trim(parts[2], ' ') AS customer_id,
    trim(parts[3], ' ') AS book_id,
    trim(parts[4], ' ') AS score,
    trim(array_to_string(parts[5:], ';'), ' ') AS review
FROM (SELECT seq, string_split(msg_value, ';') AS parts FROM topic_messages WHERE topic = 'Bewertung')
WHERE len(parts) >= 5
