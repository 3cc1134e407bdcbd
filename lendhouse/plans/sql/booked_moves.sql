-- The ledger rule, applied one event at a time to three histories: the log, the messages, and the log followed by the
-- messages.
-- uses: logged_moves, clean_transactions
WITH RECURSIVE moves AS (
    SELECT
        'log' AS source, seq, action_type, event_ts,
        coalesce(interlibrary, false) AS interlibrary, customer_id, copy_id
    FROM logged_moves
    UNION ALL
    SELECT 'messages', seq, action_type, event_ts, interlibrary, customer_id, copy_id
    FROM clean_transactions
    WHERE action_type IN ('Leihe', 'Rückgabe')
), turns AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY history, customer_id, copy_id ORDER BY source, seq) AS turn
    FROM (SELECT unnest([source, 'both']) AS history, * FROM moves)
), states AS (
    SELECT
        history, customer_id, copy_id,
        0::BIGINT AS turn, '' AS outcome, 0::BIGINT AS open_count, NULL::BIGINT AS loan_seq
    FROM turns
    WHERE turns.turn = 1
    UNION ALL
    SELECT
        move.history,
        move.customer_id,
        move.copy_id,
        move.turn,
        CASE
            WHEN move.action_type = 'Leihe' THEN 'opened'
            WHEN state.open_count = 1 THEN 'closed'
            WHEN state.open_count = 0 THEN 'orphan'
            ELSE 'ambiguous'
        END,
        state.open_count + CASE WHEN move.action_type = 'Leihe' THEN 1 WHEN state.open_count = 1 THEN -1 ELSE 0 END,
        CASE WHEN move.action_type = 'Leihe' THEN move.seq WHEN state.open_count = 1 THEN state.loan_seq END
    FROM states AS state
    JOIN turns AS move
        ON move.history = state.history
        AND move.customer_id = state.customer_id
        AND move.copy_id = state.copy_id
        AND move.turn = state.turn + 1
)
SELECT * FROM turns JOIN states USING (history, customer_id, copy_id, turn)
