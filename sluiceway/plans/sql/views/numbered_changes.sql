-- The feed's records, numbered within each id in the order in which the changes were made.
SELECT *,
       coalesce(event_name = 'REMOVE', true) AS is_deleted,
       dense_rank() OVER (
           PARTITION BY id
           ORDER BY event_timestamp,
                    coalesce(list_position(['INSERT', 'MODIFY', 'REMOVE'], event_name), 0),
                    change_id NULLS FIRST) AS version_no
FROM feed_records
