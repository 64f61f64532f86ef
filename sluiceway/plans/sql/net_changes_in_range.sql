SELECT id,
       if(is_deleted, 'DELETE', 'UPSERT') AS operation,
       event_timestamp,
       if(is_deleted, NULL, event_type) AS event_type,
       if(is_deleted, NULL, payload) AS payload,
       count(*) OVER (PARTITION BY id) AS records
FROM numbered_changes
WHERE arrived_at::DATE BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY version_no DESC) = 1
