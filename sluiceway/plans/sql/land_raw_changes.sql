SELECT if(error_type = 'not_object', 'errors', 'raw') AS zone,
       year(arrived_at)::INTEGER AS year,
       month(arrived_at)::INTEGER AS month,
       day(arrived_at)::INTEGER AS day,
       count(*) AS records,
       sum(length(piece))::BIGINT AS characters
FROM parsed_pieces
GROUP BY ALL
