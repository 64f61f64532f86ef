SELECT arrival_date,
       count(*) AS line_count,
       count(DISTINCT file_name) AS file_count,
       max(arrival_date) OVER () - arrival_date > 60 AS expired,
       if(expired, 0, line_count) AS lines_left
FROM (SELECT file_name, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date
      FROM change_lines)
GROUP BY arrival_date
