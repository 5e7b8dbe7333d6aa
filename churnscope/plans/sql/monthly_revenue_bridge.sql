WITH records AS (
    SELECT customerID, extracted_at, row_id, Churn IS DISTINCT FROM 'Yes' AS active,
           CASE WHEN isfinite(MonthlyCharges) THEN MonthlyCharges ELSE 0 END AS charge
    FROM subscriber_extract WHERE customerID IS NOT NULL
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(extracted_at)), date_trunc('month', max(extracted_at)), INTERVAL 1 MONTH))::DATE AS month
    FROM records
), ends AS (
    SELECT month, customerID, arg_max(struct_pack(active, charge), struct_pack(extracted_at, row_id)) AS s
    FROM months JOIN records ON extracted_at < month + INTERVAL 1 MONTH GROUP BY month, customerID
), steps AS (
    SELECT e.month, e.s.active AS is_on, e.s.charge AS charge, p.customerID IS NOT NULL AS known,
           coalesce(p.s.active, false) AS was_on, p.s.charge AS was_charge
    FROM ends e LEFT JOIN ends p ON p.customerID = e.customerID AND p.month = e.month - INTERVAL 1 MONTH
), sums AS (
    SELECT month,
           sum(CASE WHEN is_on AND NOT known THEN charge ELSE 0 END) AS new_revenue,
           sum(CASE WHEN is_on AND known AND NOT was_on THEN charge ELSE 0 END) AS won_back,
           sum(CASE WHEN is_on AND was_on THEN greatest(charge - was_charge, 0) ELSE 0 END) AS expansion,
           sum(CASE WHEN is_on AND was_on THEN greatest(was_charge - charge, 0) ELSE 0 END) AS contraction,
           sum(CASE WHEN NOT is_on AND was_on THEN was_charge ELSE 0 END) AS lost,
           sum(CASE WHEN is_on THEN charge ELSE 0 END) AS closing,
           count_if(is_on)::BIGINT AS active_subscribers
    FROM steps GROUP BY month
)
SELECT month, round(coalesce(lag(closing) OVER (ORDER BY month), 0), 2) AS opening, round(new_revenue, 2) AS new_revenue,
       round(won_back, 2) AS won_back, round(expansion, 2) AS expansion, round(contraction, 2) AS contraction,
       round(lost, 2) AS lost, round(closing, 2) AS closing, active_subscribers
FROM sums
