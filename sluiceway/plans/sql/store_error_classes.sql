SELECT code AS error_code,
       code IN ('DeadlineExceeded', 'NetworkTimeout', 'ProvisionedThroughputExceeded',
                'RequestLimitExceeded', 'Throttling', 'InternalServerError') AS retryable,
       if(retryable, 'RETRY', 'TO_DLQ') AS decision,
       count(*) AS faults,
       count(DISTINCT message_id) AS messages,
       count(DISTINCT nullif(client_id, '')) AS client_count
FROM (SELECT DISTINCT message_id, receive_no, coalesce(error_code, '') AS code
      FROM call_faults
      WHERE callee = 'STORE')
JOIN flat_messages USING (message_id)
GROUP BY code
