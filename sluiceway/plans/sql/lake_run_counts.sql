WITH imaged AS (
    SELECT arg_max(is_deleted, version_no) AS is_deleted, max(event_timestamp) AS event_timestamp
    FROM numbered_changes
    WHERE has_image
    GROUP BY id
)
SELECT (SELECT count(*) FROM change_lines) AS line_count,
       count(*) AS pieces,
       count(error_type) AS bad_pieces,
       count(*) - count(error_type) AS records,
       count(*) FILTER (error_type IS NULL AND NOT has_image) AS without_image,
       count(*) FILTER (error_type IS NULL AND has_image) - (SELECT count(*) FROM imaged)
           AS superseded,
       (SELECT count(*) FROM imaged WHERE is_deleted) AS dropped,
       (SELECT count(*) FROM imaged WHERE NOT is_deleted) AS silver_rows,
       (SELECT count(DISTINCT event_timestamp // 86400000) FROM imaged WHERE NOT is_deleted)
           AS silver_days
FROM parsed_pieces
