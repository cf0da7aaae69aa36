SELECT record_id, source_path, make_timestamp(epoch_us(loaded_at)) AS loaded_at
FROM ticket_records AS ticket
WHERE NOT EXISTS (
    SELECT 1
    FROM model_replies AS reply
    WHERE stage = 'gate'
        AND reply.source_path = ticket.source_path
        AND generated_text IS NOT NULL
        AND epoch_us(replied_at) - epoch_us(ticket.loaded_at) BETWEEN 0 AND 3600000000
)
