"""Plain-SQL statements of what the main batch jobs compute.

They are written in portable SQL over the input tables registered as views
under their own names, and serve as independent checks of the DataFrame jobs
(the test-suite runs them on DuckDB and compares results).
"""

CUSTOMER_LOAD_SQL = """
SELECT customer_id, country, customer_age, customer_gender FROM (
  SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY country ASC NULLS LAST, customer_age ASC NULLS LAST, customer_gender ASC NULLS LAST) AS rn
  FROM customer_profiles WHERE customer_id IS NOT NULL) ranked
WHERE rn = 1
"""

RATE_LOAD_SQL = """
SELECT to_currency, effective_date, min(rate) AS rate
FROM exchange_rates
WHERE from_currency = 'GBP' AND effective_date IS NOT NULL AND rate IS NOT NULL AND rate <> 1
GROUP BY to_currency, effective_date
HAVING count(DISTINCT rate) = 1
"""

EUR_FACTS_SQL = f"""
WITH c AS ({CUSTOMER_LOAD_SQL}), q AS ({RATE_LOAD_SQL})
SELECT t.transaction_id, t.customer_id, t.transaction_date, c.country,
       CASE WHEN t.currency = 'EUR' THEN CAST(t.amount AS DOUBLE)
            WHEN t.currency = 'GBP' THEN CAST(t.amount AS DOUBLE) * CAST(e.rate AS DOUBLE)
            ELSE CAST(t.amount AS DOUBLE) / CAST(NULLIF(s.rate, 0) AS DOUBLE) * CAST(e.rate AS DOUBLE)
       END AS eur_amount
FROM account_transactions t
JOIN c ON c.customer_id = t.customer_id
JOIN q e ON e.to_currency = 'EUR' AND e.effective_date = t.transaction_date
LEFT JOIN q s ON s.to_currency = t.currency AND s.effective_date = t.transaction_date
"""

MONTHLY_COUNTRY_SUMMARY_SQL = f"""
WITH f AS ({EUR_FACTS_SQL})
SELECT CAST(month(transaction_date) AS INTEGER) AS month, CAST(year(transaction_date) AS INTEGER) AS year,
       count(*) AS number_of_transactions, min(country) AS country,
       count(DISTINCT customer_id) AS number_of_customers,
       CAST(sum(CAST(floor(eur_amount * 100 + 0.5) AS DECIMAL(38, 0))) AS DOUBLE) / 100 AS total_amount_eur
FROM f WHERE transaction_date IS NOT NULL
GROUP BY year(transaction_date), month(transaction_date), lower(rtrim(country))
"""

RATE_EVOLUTION_SQL = f"""
WITH q AS ({RATE_LOAD_SQL})
SELECT a.to_currency AS currency, a.effective_date AS today_date, CAST(a.rate AS DOUBLE) AS today_rate,
       b.effective_date AS next_date, CAST(b.rate AS DOUBLE) AS next_rate,
       round_even((CAST(a.rate AS DOUBLE) - CAST(b.rate AS DOUBLE)) / NULLIF(CAST(a.rate AS DOUBLE), 0), 5)
         AS rate_evolution_percentage
FROM q a JOIN q b ON b.to_currency = a.to_currency AND b.effective_date = a.effective_date + INTERVAL 15 DAY
"""

CUSTOMER_CONFLICTS_SQL = """
SELECT customer_id, count(*) AS row_count,
       count(DISTINCT (country, customer_age, customer_gender)) AS distinct_rows,
       count(DISTINCT (country, customer_age, customer_gender)) > 1 AS conflicting,
       list_sort(list_distinct(list(country))) AS countries
FROM customer_profiles GROUP BY customer_id HAVING count(*) >= 2
"""

CURRENCY_NET_POSITION_SQL = """
SELECT currency, CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'in'), 0) AS DECIMAL(28, 2)) AS amount_in,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'out'), 0) AS DECIMAL(28, 2)) AS amount_out,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'in'), 0)
            - coalesce(sum(amount) FILTER (WHERE transaction_type = 'out'), 0) AS DECIMAL(28, 2)) AS net_amount,
       count(*) AS transactions
FROM account_transactions
WHERE transaction_date IS NOT NULL AND amount IS NOT NULL AND transaction_type IN ('in', 'out')
GROUP BY ALL
"""

CUSTOMERS_WITHOUT_TRANSACTIONS_SQL = f"""
WITH c AS ({CUSTOMER_LOAD_SQL})
SELECT customer_id, country FROM c
WHERE NOT EXISTS (SELECT 1 FROM account_transactions t WHERE t.customer_id = c.customer_id)
"""

DAILY_COUNTRY_TOTALS_SQL = f"""
WITH f AS ({EUR_FACTS_SQL})
SELECT transaction_date, min(country) AS country, count(*) AS number_of_transactions,
       count(DISTINCT customer_id) AS number_of_customers,
       CAST(sum(CAST(floor(eur_amount * 100 + 0.5) AS DECIMAL(38, 0))) AS DOUBLE) / 100 AS total_amount_eur
FROM f WHERE transaction_date IS NOT NULL
GROUP BY transaction_date, lower(rtrim(country))
"""

CUSTOMER_EUR_TOTALS_SQL = f"""
WITH f AS ({EUR_FACTS_SQL})
SELECT customer_id, min(country) AS country, count(*) AS number_of_transactions,
       CAST(sum(CAST(floor(eur_amount * 100 + 0.5) AS DECIMAL(38, 0))) AS DOUBLE) / 100 AS total_amount_eur,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM f GROUP BY customer_id
"""

MONTHLY_MEDIAN_AMOUNT_SQL = f"""
WITH f AS ({EUR_FACTS_SQL})
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       min(country) AS country, count(*) AS amounts, median(eur_amount) AS median_eur, avg(eur_amount) AS mean_eur
FROM f WHERE transaction_date IS NOT NULL AND eur_amount IS NOT NULL
GROUP BY year(transaction_date), month(transaction_date), lower(rtrim(country))
"""

MONTHLY_RATE_STATS_SQL = f"""
WITH q AS ({RATE_LOAD_SQL})
SELECT to_currency AS currency, CAST(year(effective_date) AS INTEGER) AS year,
       CAST(month(effective_date) AS INTEGER) AS month, count(*) AS quoted_days,
       min(CAST(rate AS DOUBLE)) AS min_rate, max(CAST(rate AS DOUBLE)) AS max_rate,
       avg(CAST(rate AS DOUBLE)) AS mean_rate, arg_min(CAST(rate AS DOUBLE), effective_date) AS first_rate,
       arg_max(CAST(rate AS DOUBLE), effective_date) AS last_rate
FROM q GROUP BY ALL
"""

UNCONVERTED_TRANSACTIONS_SQL = f"""
WITH c AS ({CUSTOMER_LOAD_SQL}), q AS ({RATE_LOAD_SQL})
SELECT * FROM (
  SELECT t.*,
    CASE WHEN c.customer_id IS NULL THEN 'unknown_customer'
         WHEN e.rate IS NULL THEN 'no_eur_quote'
         WHEN t.amount IS NULL THEN 'null_amount'
         WHEN t.currency IS NULL OR (t.currency NOT IN ('EUR', 'GBP') AND s.rate IS NULL) THEN 'no_source_quote'
         WHEN t.currency NOT IN ('EUR', 'GBP') AND s.rate = 0 THEN 'zero_source_quote'
    END AS reason
  FROM account_transactions t
  LEFT JOIN c ON c.customer_id = t.customer_id
  LEFT JOIN q e ON e.to_currency = 'EUR' AND e.effective_date = t.transaction_date
  LEFT JOIN q s ON s.to_currency = t.currency AND s.effective_date = t.transaction_date) x
WHERE reason IS NOT NULL
"""

REPEATED_TRANSACTION_IDS_SQL = """
SELECT transaction_id, count(*) AS row_count,
       count(DISTINCT (customer_id, transaction_type, amount, currency, transaction_date)) AS distinct_rows,
       count(DISTINCT coalesce(CAST(amount AS VARCHAR), '<null>')) >= 2 AS amounts_differ,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM account_transactions GROUP BY transaction_id HAVING count(*) >= 2
"""

ROLLING_ACTIVE_CUSTOMERS_SQL = f"""
WITH f AS ({EUR_FACTS_SQL}),
active AS (SELECT DISTINCT lower(rtrim(country)) AS k, customer_id, transaction_date FROM f),
labels AS (SELECT lower(rtrim(country)) AS k, min(country) AS country FROM f GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY)) AS DATE) AS day FROM f)
SELECT day, country, count(DISTINCT customer_id), count(DISTINCT customer_id) FILTER (WHERE transaction_date > day - 7)
FROM days JOIN active ON transaction_date BETWEEN day - 29 AND day JOIN labels ON labels.k IS NOT DISTINCT FROM active.k
GROUP BY day, labels.k, country
"""

PASS_THROUGH_ACCOUNTS_SQL = f"""
WITH f AS ({EUR_FACTS_SQL.replace("c.country,", "t.transaction_type,")}),
c AS (SELECT customer_id, transaction_date, transaction_type, CAST(floor(eur_amount * 100 + 0.5) AS HUGEINT) AS cents
      FROM f WHERE eur_amount > 0),
received AS (SELECT customer_id, transaction_date, sum(cents) AS cents FROM c WHERE transaction_type = 'in' GROUP BY ALL),
both_ways AS (
  SELECT r.customer_id, r.transaction_date, r.cents AS received, sum(s.cents) AS sent
  FROM received r JOIN c s ON s.customer_id = r.customer_id AND s.transaction_type = 'out'
    AND s.transaction_date BETWEEN r.transaction_date AND r.transaction_date + 6
  GROUP BY ALL)
SELECT customer_id, transaction_date, received / 100, sent / 100 FROM both_ways
WHERE received >= 10000 AND sent * 10 BETWEEN received * 9 AND received * 11
"""

ACCOUNT_STATEMENTS_SQL = f"""
WITH q AS ({RATE_LOAD_SQL}),
t AS (SELECT * FROM (SELECT DISTINCT * FROM account_transactions) QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1),
m AS (
  SELECT customer_id, currency, last_day(transaction_date) AS month_end,
         coalesce(sum(amount) FILTER (WHERE transaction_type = 'in'), 0) AS amount_in,
         coalesce(sum(amount) FILTER (WHERE transaction_type = 'out'), 0) AS amount_out
  FROM t WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND transaction_date IS NOT NULL AND transaction_type IN ('in', 'out')
  GROUP BY ALL),
b AS (SELECT *, sum(amount_in - amount_out) OVER (PARTITION BY customer_id, currency ORDER BY month_end) AS closing FROM m)
SELECT customer_id, currency, year(month_end), month(month_end), closing - amount_in + amount_out, amount_in, amount_out, closing,
       CASE WHEN currency = 'EUR' THEN CAST(closing AS DOUBLE)
            WHEN currency = 'GBP' THEN CAST(closing AS DOUBLE) * CAST(e.rate AS DOUBLE)
            ELSE CAST(closing AS DOUBLE) / CAST(nullif(s.rate, 0) AS DOUBLE) * CAST(e.rate AS DOUBLE) END
FROM b ASOF LEFT JOIN (SELECT 1 AS one, * FROM q WHERE to_currency = 'EUR') e ON e.one = 1 AND b.month_end >= e.effective_date
ASOF LEFT JOIN q s ON s.to_currency = b.currency AND b.month_end >= s.effective_date
"""

CUSTOMER_ACTIVITY_SESSIONS_SQL = """
WITH gaps AS (
  SELECT *, coalesce(published_at - lag(published_at) OVER w >= INTERVAL 7 DAY, true) AS begins
  FROM activity WINDOW w AS (PARTITION BY customer_id ORDER BY published_at)),
numbered AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY customer_id ORDER BY published_at) AS session FROM gaps)
SELECT customer_id, min(published_at), max(published_at), count(*), sum(floor(eur_amount * 100 + 0.5)) / 100
FROM numbered GROUP BY customer_id, session
"""

RATE_SERIES_SQL = f"""
WITH q AS ({RATE_LOAD_SQL})
SELECT s.to_currency, s.effective_date, d.effective_date - s.effective_date, d.effective_date, s.rate, d.rate,
       round_even((CAST(s.rate AS DOUBLE) - CAST(d.rate AS DOUBLE)) / nullif(CAST(s.rate AS DOUBLE), 0), 5)
FROM q s JOIN q d ON d.to_currency = s.to_currency AND d.effective_date BETWEEN s.effective_date AND s.effective_date + 15
WHERE s.effective_date = DATE '2023-03-01'
"""

ROLLING_RATE_VOLATILITY_SQL = f"""
WITH q AS ({RATE_LOAD_SQL}),
r AS (SELECT a.to_currency, a.effective_date, ln(CAST(a.rate AS DOUBLE) / CAST(b.rate AS DOUBLE)) AS change
      FROM q a JOIN q b ON b.to_currency = a.to_currency AND b.effective_date = a.effective_date - 1 WHERE a.rate > 0 AND b.rate > 0)
SELECT q.to_currency, q.effective_date, count(change), stddev_samp(change)
FROM q LEFT JOIN r ON r.to_currency = q.to_currency AND r.effective_date BETWEEN q.effective_date - 29 AND q.effective_date
GROUP BY q.to_currency, q.effective_date
"""

CROSS_RATES_SQL = f"""
WITH q AS ({RATE_LOAD_SQL}),
g AS (SELECT to_currency, effective_date, rate FROM q UNION ALL SELECT DISTINCT 'GBP', effective_date, 1 FROM q)
SELECT a.effective_date, a.to_currency, b.to_currency, CAST(b.rate AS DOUBLE) / nullif(CAST(a.rate AS DOUBLE), 0)
FROM g a JOIN g b ON a.effective_date = b.effective_date AND a.to_currency <> b.to_currency
"""

RATE_GAP_FILL_SQL = f"""
WITH q AS ({RATE_LOAD_SQL}),
d AS (SELECT to_currency, CAST(unnest(generate_series(min(effective_date), max(effective_date), INTERVAL 1 DAY)) AS DATE) AS day
      FROM q GROUP BY to_currency)
SELECT d.to_currency, d.day, q.rate, q.effective_date, d.day - q.effective_date
FROM d ASOF JOIN q ON q.to_currency = d.to_currency AND d.day >= q.effective_date
"""

RATE_CANDIDATES_SQL = """
SELECT * FROM exchange_rates WHERE from_currency = 'GBP' AND effective_date IS NOT NULL AND rate IS NOT NULL AND rate <> 1
"""

MISSING_RATE_DAYS_SQL = f"""
WITH q AS ({RATE_LOAD_SQL}), c AS ({RATE_CANDIDATES_SQL}),
d AS (SELECT CAST(unnest(generate_series(min(effective_date), max(effective_date), INTERVAL 1 DAY)) AS DATE) AS day FROM q)
SELECT u.to_currency, day, CASE WHEN EXISTS (FROM c WHERE c.to_currency = u.to_currency AND c.effective_date = day)
                                THEN 'conflict' ELSE 'missing' END
FROM (SELECT DISTINCT to_currency FROM q) u CROSS JOIN d
WHERE NOT EXISTS (FROM q WHERE q.to_currency = u.to_currency AND q.effective_date = day)
"""

RATE_CONFLICTS_SQL = f"""
SELECT to_currency, effective_date, count(DISTINCT rate), count(*), min(rate), max(rate), list_sort(list(DISTINCT exchange_rate_id))
FROM ({RATE_CANDIDATES_SQL}) GROUP BY to_currency, effective_date HAVING count(DISTINCT rate) > 1
"""

RATE_JUMP_ALERTS_SQL = f"""
WITH q AS (SELECT to_currency, effective_date, CAST(rate AS DOUBLE) AS rate FROM ({RATE_LOAD_SQL}))
SELECT a.to_currency, a.effective_date, b.rate, a.rate, (a.rate - b.rate) / b.rate
FROM q a JOIN q b ON b.to_currency = a.to_currency AND b.effective_date = a.effective_date - 1
WHERE b.rate <> 0 AND abs((a.rate - b.rate) / b.rate) > 0.02
"""

MONTHLY_GROWTH_SQL = f"""
WITH m AS (SELECT *, lower(rtrim(country)) AS k, year * 12 + month AS n FROM ({MONTHLY_COUNTRY_SUMMARY_SQL}))
SELECT a.year, a.month, a.country, a.total_amount_eur, b.total_amount_eur, a.number_of_transactions, b.number_of_transactions,
       (a.total_amount_eur - b.total_amount_eur) / nullif(b.total_amount_eur, 0)
FROM m a LEFT JOIN m b ON b.k IS NOT DISTINCT FROM a.k AND b.n = a.n - 1
"""

YTD_COUNTRY_TOTALS_SQL = f"""
WITH m AS (SELECT *, lower(rtrim(country)) AS k FROM ({MONTHLY_COUNTRY_SUMMARY_SQL}))
SELECT a.year, a.month, a.country, sum(b.number_of_transactions), sum(b.total_amount_eur)
FROM m a JOIN m b ON b.k IS NOT DISTINCT FROM a.k AND b.year = a.year AND b.month <= a.month
GROUP BY a.year, a.month, a.country, a.k
"""

AMOUNT_HISTOGRAM_SQL = f"""
WITH c AS (SELECT CAST(floor(eur_amount * 100 + 0.5) AS HUGEINT) AS cents FROM ({EUR_FACTS_SQL}) WHERE eur_amount IS NOT NULL)
SELECT CASE WHEN cents < 0 THEN 'negative' WHEN cents = 0 THEN 'zero' ELSE 'positive' END AS amount_sign,
       CASE WHEN cents = 0 THEN 0 ELSE 10.0 ** (length(CAST(abs(cents) AS VARCHAR)) - 3) END AS bucket_low, count(*), sum(cents) / 100
FROM c GROUP BY ALL
"""

CUSTOMER_DEMOGRAPHICS_SQL = f"""
SELECT min(country), customer_gender, count(*), min(customer_age), max(customer_age), avg(customer_age)
FROM ({CUSTOMER_LOAD_SQL}) GROUP BY lower(rtrim(country)), customer_gender
"""
