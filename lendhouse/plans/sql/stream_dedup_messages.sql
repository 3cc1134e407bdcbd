-- The first arrival of each message of the three topics.
SELECT seq, topic, msg_key, msg_value, arrived_at
FROM topic_messages
WHERE topic IN ('Transaktion', 'Bewertung', 'Neukunden')
QUALIFY seq = min(seq) OVER (PARTITION BY topic, msg_key, msg_value)
