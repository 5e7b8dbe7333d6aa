WITH records AS (
    SELECT * REPLACE (CASE SeniorCitizen WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' END AS SeniorCitizen,
                      CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS MonthlyCharges,
                      regexp_replace(TotalCharges, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS TotalCharges)
    FROM subscriber_extract WHERE customerID IS NOT NULL
), typed AS (
    SELECT * REPLACE (coalesce(CASE WHEN regexp_full_match(TotalCharges, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TotalCharges AS DOUBLE) END,
                               tenure::DOUBLE * MonthlyCharges, 0) AS TotalCharges),
           first_value(MonthlyCharges) OVER (PARTITION BY customerID ORDER BY extracted_at, row_id) AS first_charge
    FROM records
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(extracted_at)), date_trunc('month', max(extracted_at)), INTERVAL 1 MONTH))::DATE AS month
    FROM records
), latest AS (
    SELECT month, customerID, arg_max(row_id, struct_pack(extracted_at, row_id)) AS row_id
    FROM months JOIN records ON extracted_at < month + INTERVAL 1 MONTH GROUP BY month, customerID
), states AS (
    SELECT l.month, t.* FROM latest l JOIN typed t USING (row_id)
)
SELECT s.month, s.customerID, s.gender, s.SeniorCitizen, s.Partner, s.Dependents, s.tenure, s.PhoneService, s.MultipleLines, s.InternetService,
       s.OnlineSecurity, s.OnlineBackup, s.DeviceProtection, s.TechSupport, s.StreamingTV, s.StreamingMovies, s.Contract, s.PaperlessBilling,
       s.PaymentMethod, s.MonthlyCharges, s.TotalCharges, (last_day(s.month) - s.extracted_at::DATE)::INT AS days_since_record,
       s.MonthlyCharges - s.first_charge AS charge_change, (n.Churn IS NOT DISTINCT FROM 'Yes')::INT AS left_next
FROM states s JOIN states n ON n.customerID = s.customerID AND n.month = s.month + INTERVAL 1 MONTH
WHERE s.Churn IS DISTINCT FROM 'Yes'
