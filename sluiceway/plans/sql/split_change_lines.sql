WITH cut AS (
    SELECT line_id,
           list_filter(
               list_transform(
                   -- A line break goes between records; strings are matched only to be skipped.
                   regexp_split_to_array(
                       regexp_replace(
                           regexp_replace(
                               line_text,
                               '("(?:\\[^\r\n]|[^"\\\r\n])*"?)|(\})[ \t]*(\{)',
                               '\1\2' || chr(1) || '\3', 'g'),
                           '\}\x01\{', '}' || chr(10) || '{', 'g'),
                       '[\r\n]'),
                   lambda part: trim(replace(part, chr(1), ''), ' ' || chr(9))),
               lambda part: part != '') AS pieces
    FROM change_lines
)
SELECT line_id, generate_subscripts(pieces, 1)::INTEGER AS piece_no, unnest(pieces) AS piece
FROM cut
