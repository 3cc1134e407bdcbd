-- The registration messages with nineteen fields, as trimmed text.
SELECT
    seq,
    trim(parts[1], ' ') AS action_type,
    trim(parts[2], ' ') AS customer_id,
    trim(parts[3], ' ') AS source_id,
    trim(parts[4], ' ') AS customer_no,
    trim(parts[5], ' ') AS first_name,
    trim(parts[6], ' ') AS middle_name,
    trim(parts[7], ' ') AS last_name,
    trim(parts[8], ' ') AS salutation,
    trim(parts[9], ' ') AS postcode,
    trim(parts[10], ' ') AS street,
    trim(parts[11], ' ') AS house_number,
    trim(parts[12], ' ') AS email,
    trim(parts[13], ' ') AS phone,
    trim(parts[14], ' ') AS gender,
    trim(parts[15], ' ') AS birth_date,
    trim(parts[16], ' ') AS occupation,
    trim(parts[17], ' ') AS honorific,
    trim(parts[18], ' ') AS id_card_no,
    trim(parts[19], ' ') AS id_card_valid_to
FROM (SELECT seq, string_split(msg_value, ';') AS parts FROM topic_messages WHERE topic = 'Neukunden')
WHERE len(parts) = 19
