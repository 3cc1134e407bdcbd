-- The messages of the three topics, counted from 1 in order of arrival.
SELECT row_number() OVER (ORDER BY seq) AS seq, arrived_at, topic, msg_key, msg_value
FROM topic_messages
WHERE topic IN ('Transaktion', 'Bewertung', 'Neukunden')
