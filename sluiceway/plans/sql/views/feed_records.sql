-- The usable records of the feed, with repeated deliveries marked.
SELECT *,
       row_number() OVER (
           PARTITION BY id, event_timestamp, event_name, change_id
           ORDER BY arrived_at, line_id, piece_no) > 1 AS is_repeat
FROM parsed_pieces
WHERE error_type IS NULL
