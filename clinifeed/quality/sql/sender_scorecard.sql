SELECT regexp_extract(file_name, '(?s)^(.*)/', 1) AS sender, count(*) AS files,
    count(*) FILTER (status <> 'loaded') AS refused_files,
    sum(data_lines)::BIGINT AS data_lines, sum(staged_rows)::BIGINT AS staged_rows,
    sum(data_lines - staged_rows) / nullif(sum(data_lines), 0) AS lost_share
FROM ({{quality/screen_deliveries}})
GROUP BY sender
