SELECT line_id, piece_no, error_type, arrived_at::DATE AS arrival_date, piece
FROM parsed_pieces
WHERE error_type IS NOT NULL
