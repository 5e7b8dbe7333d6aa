WITH records AS (
    SELECT customerID, extracted_at, row_id, Contract, InternetService, PaymentMethod,
           CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS MonthlyCharges, Churn
    FROM subscriber_extract WHERE customerID IS NOT NULL
), starts AS (
    SELECT *, CASE WHEN row_number() OVER w = 1
                     OR Contract IS DISTINCT FROM lag(Contract) OVER w
                     OR InternetService IS DISTINCT FROM lag(InternetService) OVER w
                     OR PaymentMethod IS DISTINCT FROM lag(PaymentMethod) OVER w
                     OR MonthlyCharges IS DISTINCT FROM lag(MonthlyCharges) OVER w
                     OR Churn IS DISTINCT FROM lag(Churn) OVER w THEN 1 ELSE 0 END AS starts
    FROM records WINDOW w AS (PARTITION BY customerID ORDER BY extracted_at, row_id)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY customerID ORDER BY extracted_at, row_id) AS version FROM starts
), runs AS (
    SELECT customerID, version::BIGINT AS version, min(extracted_at) AS valid_from, first(Contract) AS Contract,
           first(InternetService) AS InternetService, first(PaymentMethod) AS PaymentMethod,
           first(MonthlyCharges) AS MonthlyCharges, first(Churn) AS Churn, count(*) AS records
    FROM numbered GROUP BY customerID, version
)
SELECT customerID, version, valid_from, lead(valid_from) OVER (PARTITION BY customerID ORDER BY version) AS valid_to,
       Contract, InternetService, PaymentMethod, MonthlyCharges, Churn, records
FROM runs
