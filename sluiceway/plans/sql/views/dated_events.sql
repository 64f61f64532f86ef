-- Stored events with the instant of their creation, null where it cannot be read.
SELECT *,
       CASE WHEN regexp_full_match(
                created_at,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?'
                || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
            THEN make_timestamp(epoch_us(try_cast(
                regexp_replace(created_at, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ)))
       END AS created
FROM stored_events
