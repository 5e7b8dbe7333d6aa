-- Cleaned and featured subscriber tables, as common table expressions.
WITH keyed AS (
  SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY row_id) AS _rn
  FROM subscriber_extract
  WHERE customerID IS NOT NULL
),
first_rows AS (
  SELECT * FROM keyed WHERE _rn = 1
),
typed AS (
  SELECT customerID, gender,
         CASE WHEN SeniorCitizen = 0 THEN 'No' WHEN SeniorCitizen = 1 THEN 'Yes' END AS SeniorCitizen,
         Partner, Dependents, CAST(tenure AS INTEGER) AS tenure, PhoneService, MultipleLines, InternetService,
         OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract,
         PaperlessBilling, PaymentMethod,
         CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS MonthlyCharges,
         regexp_replace(TotalCharges, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS tc_text,
         Churn
  FROM first_rows
),
cleaned AS (
  SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines,
         InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV,
         StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges,
         coalesce(CASE WHEN regexp_full_match(tc_text, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(tc_text AS DOUBLE) END,
                  CAST(tenure AS DOUBLE) * MonthlyCharges, 0.0) AS TotalCharges,
         Churn
  FROM typed
),
quartiles AS (
  SELECT quantile_cont(MonthlyCharges, 0.25) AS q25, quantile_cont(MonthlyCharges, 0.5) AS q50,
         quantile_cont(MonthlyCharges, 0.75) AS q75
  FROM cleaned
),
f1 AS (
  SELECT c.*,
    CASE WHEN tenure IS NULL THEN NULL WHEN tenure <= 6 THEN '0-6 months' WHEN tenure <= 12 THEN '7-12 months'
         WHEN tenure <= 24 THEN '13-24 months' WHEN tenure <= 48 THEN '25-48 months' ELSE '49-72 months' END AS TenureBucket,
    CASE WHEN MonthlyCharges IS NULL THEN NULL WHEN MonthlyCharges <= q.q25 THEN 'Low' WHEN MonthlyCharges <= q.q50 THEN 'Medium'
         WHEN MonthlyCharges <= q.q75 THEN 'High' ELSE 'Premium' END AS SpendingCategory,
    CASE WHEN tenure IS NULL OR TotalCharges IS NULL THEN NULL
         ELSE round_even(TotalCharges / CAST(greatest(tenure, 1) AS DOUBLE) * 100, 0) / 100 END AS AvgMonthlySpend,
    CAST((PhoneService IS NOT DISTINCT FROM 'Yes')::INT + (MultipleLines IS NOT DISTINCT FROM 'Yes')::INT
       + (OnlineSecurity IS NOT DISTINCT FROM 'Yes')::INT + (OnlineBackup IS NOT DISTINCT FROM 'Yes')::INT
       + (DeviceProtection IS NOT DISTINCT FROM 'Yes')::INT + (TechSupport IS NOT DISTINCT FROM 'Yes')::INT
       + (StreamingTV IS NOT DISTINCT FROM 'Yes')::INT + (StreamingMovies IS NOT DISTINCT FROM 'Yes')::INT
       + (InternetService IS DISTINCT FROM 'No')::INT AS INTEGER) AS ServiceCount,
    CASE WHEN tenure IS NULL THEN NULL ELSE least(tenure / 72.0, 1.0) END AS tf,
    coalesce(contains(lower(PaymentMethod), 'automatic'), false) AS auto_pay,
    q.q75 AS q75
  FROM cleaned c, quartiles q
),
f2 AS (
  SELECT *,
    CASE WHEN tf IS NULL THEN NULL ELSE CAST(printf('%.1f', least((ServiceCount / 9.0) * 40 + tf * 25
        + CASE WHEN Contract IS NOT DISTINCT FROM 'Month-to-month' THEN 5 WHEN Contract IS NOT DISTINCT FROM 'One year' THEN 15
               WHEN Contract IS NOT DISTINCT FROM 'Two year' THEN 20 ELSE 0 END
        + CASE WHEN PaperlessBilling IS NOT DISTINCT FROM 'Yes' THEN 5 ELSE 0 END
        + CASE WHEN auto_pay THEN 10 ELSE 0 END, 100.0)) AS DOUBLE) END AS EngagementScore,
    CASE WHEN tf IS NULL THEN NULL ELSE CAST(printf('%.1f', least(tf * 30
        + CASE WHEN Contract IS NOT DISTINCT FROM 'Month-to-month' THEN 5 WHEN Contract IS NOT DISTINCT FROM 'One year' THEN 18
               WHEN Contract IS NOT DISTINCT FROM 'Two year' THEN 25 ELSE 0 END
        + (ServiceCount / 9.0) * 20
        + (((OnlineSecurity IS NOT DISTINCT FROM 'Yes')::INT + (OnlineBackup IS NOT DISTINCT FROM 'Yes')::INT
           + (DeviceProtection IS NOT DISTINCT FROM 'Yes')::INT + (TechSupport IS NOT DISTINCT FROM 'Yes')::INT) / 4.0) * 15
        + CASE WHEN auto_pay THEN 10 WHEN PaymentMethod IS NOT DISTINCT FROM 'Mailed check' THEN 6 ELSE 3 END, 100.0)) AS DOUBLE)
      END AS CustomerHealthIndex,
    CASE WHEN MonthlyCharges IS NULL OR tf IS NULL THEN NULL ELSE
    CAST(printf('%.1f', greatest(least(50.0
        + CASE WHEN Contract IS NOT DISTINCT FROM 'Two year' THEN 20 WHEN Contract IS NOT DISTINCT FROM 'One year' THEN 10 ELSE 0 END
        + tf * 15 + (ServiceCount / 9.0) * 10
        + CASE WHEN OnlineSecurity IS NOT DISTINCT FROM 'Yes' THEN 3 ELSE 0 END
        + CASE WHEN TechSupport IS NOT DISTINCT FROM 'Yes' THEN 3 ELSE 0 END
        + CASE WHEN auto_pay THEN 4 ELSE 0 END
        - CASE WHEN Contract IS NOT DISTINCT FROM 'Month-to-month' THEN 10 ELSE 0 END
        - CASE WHEN PaymentMethod IS NOT DISTINCT FROM 'Electronic check' THEN 5 ELSE 0 END
        - CASE WHEN MonthlyCharges > q75 THEN 3 ELSE 0 END
        - CASE WHEN tenure <= 6 THEN 8 ELSE 0 END
        - CASE WHEN InternetService IS NOT DISTINCT FROM 'Fiber optic' AND ServiceCount < 4 THEN 5 ELSE 0 END,
        100.0), 0.0)) AS DOUBLE) END AS RetentionScore
  FROM f1
),
f3 AS (
  SELECT *,
    CASE WHEN RetentionScore IS NULL THEN NULL WHEN RetentionScore >= 65 THEN 'Low Risk'
         WHEN RetentionScore >= 40 THEN 'Medium Risk' ELSE 'High Risk' END AS RiskCategory,
    CASE WHEN MonthlyCharges IS NULL THEN NULL WHEN MonthlyCharges <= 30 THEN 'Low Revenue'
         WHEN MonthlyCharges <= 55 THEN 'Medium Revenue' WHEN MonthlyCharges <= 85 THEN 'High Revenue'
         ELSE 'Premium Revenue' END AS RevenueSegment,
    CASE WHEN tenure IS NULL THEN NULL WHEN tenure <= 6 THEN 'New' WHEN tenure <= 18 THEN 'Growing'
         WHEN tenure <= 48 THEN 'Loyal' ELSE 'Champion' END AS LoyaltySegment,
    CASE WHEN RetentionScore IS NULL THEN NULL
         ELSE CAST(greatest(round_even(36.0 * (RetentionScore / 50.0), 0), 1) AS INTEGER) END AS ExpectedRemainingTenure
  FROM f2
),
featured AS (
  SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines,
         InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV,
         StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn,
         TenureBucket, SpendingCategory, AvgMonthlySpend, ServiceCount, EngagementScore, CustomerHealthIndex,
         RetentionScore, RiskCategory, RevenueSegment, LoyaltySegment, ExpectedRemainingTenure,
         round_even(MonthlyCharges * (tenure + ExpectedRemainingTenure) * 100, 0) / 100 AS CLV_Estimate,
         CASE WHEN Churn IS NOT DISTINCT FROM 'Yes' THEN 1 ELSE 0 END AS y
  FROM f3
)
