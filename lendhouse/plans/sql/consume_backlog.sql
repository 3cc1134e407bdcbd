-- What each cycle takes from each topic, and the loans that are open once it has.
-- uses: message_rejects, booked_moves
WITH placed AS (
    SELECT
        topic, seq,
        row_number() OVER (PARTITION BY topic ORDER BY seq) AS place,
        count(*) OVER (PARTITION BY topic) AS topic_size
    FROM topic_messages
    WHERE topic IN ('Transaktion', 'Bewertung', 'Neukunden')
), cycles AS (
    SELECT
        ((place - 1) // cycle_limit + 1)::INTEGER AS cycle_no,
        topic,
        min(seq) AS first_seq,
        max(seq) AS last_seq,
        count(*) AS message_count,
        count(reason) AS rejected_count,
        min(topic_size - place) AS backlog_count
    FROM (SELECT *, greatest(60, (max(topic_size) OVER () + 9) // 10) AS cycle_limit FROM placed)
    LEFT JOIN message_rejects USING (topic, seq)
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN topic = 'Transaktion' THEN (
        SELECT count(*) FILTER (outcome = 'opened') - count(*) FILTER (outcome = 'closed')
        FROM booked_moves
        WHERE history = 'messages' AND seq <= last_seq
    ) END AS open_loan_count
FROM cycles
