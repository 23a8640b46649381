WITH doctors AS (
    SELECT country_code, trim(dr_name, {{functions/white_space}}) AS doctor,
        count(DISTINCT customer_id) AS customers, count(*) AS consultations
    FROM ({{operators/routable_rows}}) WHERE doctor <> '' GROUP BY ALL
)
SELECT country_code,
    (row_number() OVER (
        PARTITION BY country_code ORDER BY customers DESC, consultations DESC, doctor
    ))::INTEGER AS place,
    doctor AS dr_name, customers, consultations
FROM doctors QUALIFY place <= 10
