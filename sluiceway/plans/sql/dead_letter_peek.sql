SELECT (row_number() OVER (ORDER BY sent_at, message_id))::INTEGER AS place,
       message_id,
       make_timestamp(epoch_us(sent_at)) AS sent_at,
       body,
       coalesce(array_to_string(list_transform(
           list_sort(map_keys(attributes)),
           lambda name: concat(
               name, '=', attributes[name].data_type, ':',
               coalesce(attributes[name].string_value, hex(attributes[name].binary_value)))
       ), ';'), '') AS attribute_text,
       count(*) OVER () AS depth
FROM (SELECT DISTINCT ON (message_id) * FROM dead_letter_messages)
QUALIFY place <= 5
