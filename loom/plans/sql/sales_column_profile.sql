-- Per ledger column: nulls, distinct values, and whether it is uninformative.
SELECT 'time' AS "column", CAST(count(*) FILTER (WHERE "Time" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Time") AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE "Time" IS NULL) = count(*)
         OR (count(*) FILTER (WHERE "Time" IS NULL) = 0 AND count(DISTINCT "Time") = 1) AS dropped
FROM sales_ledger
UNION ALL
SELECT 'entity' AS "column", CAST(count(*) FILTER (WHERE "Entity" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Entity") AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE "Entity" IS NULL) = count(*)
         OR (count(*) FILTER (WHERE "Entity" IS NULL) = 0 AND count(DISTINCT "Entity") = 1) AS dropped
FROM sales_ledger
UNION ALL
SELECT 'scenario' AS "column", CAST(count(*) FILTER (WHERE "Scenario" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Scenario") AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE "Scenario" IS NULL) = count(*)
         OR (count(*) FILTER (WHERE "Scenario" IS NULL) = 0 AND count(DISTINCT "Scenario") = 1) AS dropped
FROM sales_ledger
UNION ALL
SELECT 'account' AS "column", CAST(count(*) FILTER (WHERE "Account" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Account") AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE "Account" IS NULL) = count(*)
         OR (count(*) FILTER (WHERE "Account" IS NULL) = 0 AND count(DISTINCT "Account") = 1) AS dropped
FROM sales_ledger
UNION ALL
SELECT 'parent' AS "column", CAST(count(*) FILTER (WHERE "Parent" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Parent") AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE "Parent" IS NULL) = count(*)
         OR (count(*) FILTER (WHERE "Parent" IS NULL) = 0 AND count(DISTINCT "Parent") = 1) AS dropped
FROM sales_ledger
UNION ALL
SELECT 'cons' AS "column", CAST(count(*) FILTER (WHERE "Cons" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Cons") AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE "Cons" IS NULL) = count(*)
         OR (count(*) FILTER (WHERE "Cons" IS NULL) = 0 AND count(DISTINCT "Cons") = 1) AS dropped
FROM sales_ledger
UNION ALL
SELECT 'view' AS "column", CAST(count(*) FILTER (WHERE "View" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "View") AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE "View" IS NULL) = count(*)
         OR (count(*) FILTER (WHERE "View" IS NULL) = 0 AND count(DISTINCT "View") = 1) AS dropped
FROM sales_ledger
UNION ALL
SELECT 'flow' AS "column", CAST(count(*) FILTER (WHERE "Flow" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Flow") AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE "Flow" IS NULL) = count(*)
         OR (count(*) FILTER (WHERE "Flow" IS NULL) = 0 AND count(DISTINCT "Flow") = 1) AS dropped
FROM sales_ledger
UNION ALL
SELECT 'origin' AS "column", CAST(count(*) FILTER (WHERE "Origin" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Origin") AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE "Origin" IS NULL) = count(*)
         OR (count(*) FILTER (WHERE "Origin" IS NULL) = 0 AND count(DISTINCT "Origin") = 1) AS dropped
FROM sales_ledger
UNION ALL
SELECT 'ic' AS "column", CAST(count(*) FILTER (WHERE "IC" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "IC") AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE "IC" IS NULL) = count(*)
         OR (count(*) FILTER (WHERE "IC" IS NULL) = 0 AND count(DISTINCT "IC") = 1) AS dropped
FROM sales_ledger
UNION ALL
SELECT 'ud1' AS "column", CAST(count(*) FILTER (WHERE "UD1" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "UD1") AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE "UD1" IS NULL) = count(*)
         OR (count(*) FILTER (WHERE "UD1" IS NULL) = 0 AND count(DISTINCT "UD1") = 1) AS dropped
FROM sales_ledger
UNION ALL
SELECT 'ud2' AS "column", CAST(count(*) FILTER (WHERE "UD2" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "UD2") AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE "UD2" IS NULL) = count(*)
         OR (count(*) FILTER (WHERE "UD2" IS NULL) = 0 AND count(DISTINCT "UD2") = 1) AS dropped
FROM sales_ledger
UNION ALL
SELECT 'ud3' AS "column", CAST(count(*) FILTER (WHERE "UD3" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "UD3") AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE "UD3" IS NULL) = count(*)
         OR (count(*) FILTER (WHERE "UD3" IS NULL) = 0 AND count(DISTINCT "UD3") = 1) AS dropped
FROM sales_ledger
UNION ALL
SELECT 'ud4' AS "column", CAST(count(*) FILTER (WHERE "UD4" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "UD4") AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE "UD4" IS NULL) = count(*)
         OR (count(*) FILTER (WHERE "UD4" IS NULL) = 0 AND count(DISTINCT "UD4") = 1) AS dropped
FROM sales_ledger
UNION ALL
SELECT 'ud5' AS "column", CAST(count(*) FILTER (WHERE "UD5" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "UD5") AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE "UD5" IS NULL) = count(*)
         OR (count(*) FILTER (WHERE "UD5" IS NULL) = 0 AND count(DISTINCT "UD5") = 1) AS dropped
FROM sales_ledger
UNION ALL
SELECT 'ud6' AS "column", CAST(count(*) FILTER (WHERE "UD6" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "UD6") AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE "UD6" IS NULL) = count(*)
         OR (count(*) FILTER (WHERE "UD6" IS NULL) = 0 AND count(DISTINCT "UD6") = 1) AS dropped
FROM sales_ledger
UNION ALL
SELECT 'ud7' AS "column", CAST(count(*) FILTER (WHERE "UD7" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "UD7") AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE "UD7" IS NULL) = count(*)
         OR (count(*) FILTER (WHERE "UD7" IS NULL) = 0 AND count(DISTINCT "UD7") = 1) AS dropped
FROM sales_ledger
UNION ALL
SELECT 'ud8' AS "column", CAST(count(*) FILTER (WHERE "UD8" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "UD8") AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE "UD8" IS NULL) = count(*)
         OR (count(*) FILTER (WHERE "UD8" IS NULL) = 0 AND count(DISTINCT "UD8") = 1) AS dropped
FROM sales_ledger
UNION ALL
SELECT 'amount' AS "column", CAST(count(*) FILTER (WHERE "Amount" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Amount") AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE "Amount" IS NULL) = count(*)
         OR (count(*) FILTER (WHERE "Amount" IS NULL) = 0 AND count(DISTINCT "Amount") = 1) AS dropped
FROM sales_ledger
UNION ALL
SELECT 'hasdata' AS "column", CAST(count(*) FILTER (WHERE "HasData" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "HasData") AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE "HasData" IS NULL) = count(*)
         OR (count(*) FILTER (WHERE "HasData" IS NULL) = 0 AND count(DISTINCT "HasData") = 1) AS dropped
FROM sales_ledger
UNION ALL
SELECT 'annotation' AS "column", CAST(count(*) FILTER (WHERE "Annotation" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Annotation") AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE "Annotation" IS NULL) = count(*)
         OR (count(*) FILTER (WHERE "Annotation" IS NULL) = 0 AND count(DISTINCT "Annotation") = 1) AS dropped
FROM sales_ledger
UNION ALL
SELECT 'assumptions' AS "column", CAST(count(*) FILTER (WHERE "Assumptions" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Assumptions") AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE "Assumptions" IS NULL) = count(*)
         OR (count(*) FILTER (WHERE "Assumptions" IS NULL) = 0 AND count(DISTINCT "Assumptions") = 1) AS dropped
FROM sales_ledger
UNION ALL
SELECT 'auditcomment' AS "column", CAST(count(*) FILTER (WHERE "AuditComment" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "AuditComment") AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE "AuditComment" IS NULL) = count(*)
         OR (count(*) FILTER (WHERE "AuditComment" IS NULL) = 0 AND count(DISTINCT "AuditComment") = 1) AS dropped
FROM sales_ledger
UNION ALL
SELECT 'footnote' AS "column", CAST(count(*) FILTER (WHERE "Footnote" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "Footnote") AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE "Footnote" IS NULL) = count(*)
         OR (count(*) FILTER (WHERE "Footnote" IS NULL) = 0 AND count(DISTINCT "Footnote") = 1) AS dropped
FROM sales_ledger
UNION ALL
SELECT 'varianceexplanation' AS "column", CAST(count(*) FILTER (WHERE "VarianceExplanation" IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT "VarianceExplanation") AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE "VarianceExplanation" IS NULL) = count(*)
         OR (count(*) FILTER (WHERE "VarianceExplanation" IS NULL) = 0 AND count(DISTINCT "VarianceExplanation") = 1) AS dropped
FROM sales_ledger
