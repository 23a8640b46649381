SELECT previous_code AS from_code, country_code AS to_code, count(*) AS moves,
    count(DISTINCT customer_id) AS customers, avg(day - previous_day) AS mean_gap_days
FROM ({{history/country_days}}) WHERE previous_code <> country_code GROUP BY ALL
