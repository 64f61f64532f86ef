-- Every piece of the feed with the fields of its record. Records repeat no member names.
WITH documents AS MATERIALIZED (
    SELECT line_id, piece_no, piece, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
           CASE WHEN piece LIKE '{%' AND json_valid(piece) THEN piece::JSON END AS document
    FROM split_change_lines JOIN change_lines USING (line_id)
),
extracted AS (
    SELECT *,
           list_transform(
               json_extract(document, [
                   '$.eventID', '$.eventName', '$.dynamodb.Keys.id.S', '$.dynamodb.NewImage.id.S',
                   '$.dynamodb.NewImage.client_id.S', '$.dynamodb.NewImage.event_id.S',
                   '$.dynamodb.NewImage.payload.S', '$.dynamodb.NewImage.event_type.S',
                   '$.dynamodb.OldImage.client_id.S', '$.dynamodb.OldImage.payload.S']),
               lambda one: CASE WHEN json_type(one) = 'VARCHAR' THEN one ->> '$' END) AS texts,
           document -> '$.dynamodb.ApproximateCreationDateTime' AS time
    FROM documents
)
SELECT line_id, piece_no, piece, arrived_at,
       texts[1] AS change_id,
       texts[2] AS event_name,
       coalesce(texts[4], texts[3]) AS id,
       texts[4] IS NOT NULL AS has_image,
       texts[5] AS client_id,
       texts[6] AS event_id,
       texts[7] AS payload,
       texts[8] AS event_type,
       texts[9] AS old_client_id,
       texts[10] AS old_payload,
       CASE WHEN json_type(time) IN ('BIGINT', 'UBIGINT') THEN try_cast(time AS BIGINT) END
           AS event_timestamp,
       CASE WHEN document IS NULL THEN 'not_object'
            WHEN id IS NULL THEN 'no_id'
            WHEN event_timestamp BETWEEN 0 AND 253402300799999 THEN NULL
            ELSE 'no_time' END AS error_type
FROM extracted
