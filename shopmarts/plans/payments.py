"""Payment reports over the operational payment table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPLETED = "completed"


def completed_paid(payments: DataFrame) -> DataFrame:
    """(order_id, paid_amount): sum of completed payments per order."""
    return (payments.where(F.col("transaction_status") == COMPLETED)
            .groupBy("order_id").agg(F.sum("transaction_amount").alias("paid_amount")))


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order's header total against its completed payments, classified."""
    headers = orders.groupBy("order_id").agg(F.max("total_amount").alias("order_amount"))
    paid = F.coalesce(F.col("paid_amount"), F.lit(0)).cast("decimal(28,2)")
    out = headers.join(completed_paid(payments), "order_id", "left").select(
        "order_id", "order_amount", paid.alias("paid_amount"))
    diff = (F.col("paid_amount") - F.col("order_amount")).cast("decimal(29,2)")
    state = (F.when(F.col("order_amount").isNull(), "unknown")
             .when((F.col("paid_amount") == 0) & (F.col("order_amount") > 0), "unpaid")
             .when(F.col("difference") == 0, "matched")
             .when(F.col("difference") < 0, "underpaid")
             .otherwise("overpaid"))
    return out.withColumn("difference", diff).withColumn("state", state)


def order_payment_status(payments: DataFrame) -> DataFrame:
    """Per order: payment attempts and the latest attempt's status, method and time
    (latest transaction_timestamp, ties by highest transaction_id)."""
    latest = F.max_by(
        F.struct("transaction_status", "payment_method", "transaction_timestamp"),
        F.struct("transaction_timestamp", "transaction_id"))
    return (payments.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("attempts"), latest.alias("_last"))
            .select("order_id", F.col("attempts").cast("long"),
                    F.col("_last.transaction_status").alias("last_status"),
                    F.col("_last.payment_method").alias("last_method"),
                    F.col("_last.transaction_timestamp").alias("last_at")))


def payment_method_daily(payments: DataFrame) -> DataFrame:
    """Transactions and amount per day, method and status (as stored)."""
    return (payments.groupBy(F.to_date("transaction_timestamp").alias("payment_date"),
                             "payment_method", "transaction_status")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum("transaction_amount").cast("decimal(28,2)").alias("amount")))


def payment_failure_rate(payments: DataFrame) -> DataFrame:
    """Monthly attempts, failed attempts and failure rate per payment method."""
    return (payments.groupBy("payment_method",
                             F.trunc(F.to_date("transaction_timestamp"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(F.col("transaction_status") == "failed", F.lit(1))).alias("failed"))
            .select("payment_method", "month", F.col("attempts").cast("long"), F.col("failed").cast("long"),
                    (F.col("failed") / F.col("attempts")).cast("double").alias("failure_rate")))


def decline_code(response: Column) -> Column:
    """The string in field "code" of a processor's JSON answer, as stored.

    NULL unless the text is one whole JSON object with a string there. The text is parsed as the
    first of two elements of an array, so text that is cut short or goes on behind its object fails."""
    parsed = F.try_parse_json(F.concat(F.lit("["), response, F.lit(',"end of answer"]')))
    code = F.try_variant_get(parsed, "$[0].code", "variant")
    whole = F.try_variant_get(parsed, "$[1]", "string") == "end of answer"
    return F.when(whole & (F.schema_of_variant(code) == "STRING"), F.try_variant_get(parsed, "$[0].code", "string"))


def declined_payments(payments: DataFrame) -> DataFrame:
    """Per decline code: failed payments, their amount and orders, and how many of these orders
    have a completed payment later than their first decline with the code."""
    declined = (payments.where(F.col("transaction_status") == "failed")
                .groupBy(decline_code(F.col("processor_response")).alias("code"), "order_id")
                .agg(F.count("*").alias("declines"), F.sum("transaction_amount").alias("amount"),
                     F.min("transaction_timestamp").alias("first_decline")))
    paid = (payments.where(F.col("transaction_status") == COMPLETED)
            .groupBy("order_id").agg(F.max("transaction_timestamp").alias("last_paid")))
    return (declined.join(paid, "order_id", "left").groupBy("code")
            .agg(F.sum("declines").alias("declines"), F.sum("amount").cast("decimal(28,2)").alias("declined_amount"),
                 F.count("*").alias("orders"), F.count_if(F.col("last_paid") > F.col("first_decline")).alias("recovered_orders"))
            .withColumn("recovery_rate", F.col("recovered_orders") / F.col("orders")))


# Reference SQL (DuckDB) stating what each report returns, over the raw tables as views.
PAYMENT_RECONCILIATION_SQL = """
WITH h AS (SELECT order_id, max(total_amount) AS order_amount FROM shop_orders GROUP BY order_id),
p AS (SELECT order_id, sum(transaction_amount) AS paid FROM payment_transactions
      WHERE transaction_status = 'completed' GROUP BY order_id),
j AS (SELECT h.order_id, h.order_amount, CAST(coalesce(p.paid, 0) AS DECIMAL(28,2)) AS paid_amount
      FROM h LEFT JOIN p USING (order_id))
SELECT order_id, order_amount, paid_amount, CAST(paid_amount - order_amount AS DECIMAL(29,2)) AS difference,
       CASE WHEN order_amount IS NULL THEN 'unknown'
            WHEN paid_amount = 0 AND order_amount > 0 THEN 'unpaid'
            WHEN paid_amount - order_amount = 0 THEN 'matched'
            WHEN paid_amount - order_amount < 0 THEN 'underpaid'
            ELSE 'overpaid' END AS state
FROM j
"""

ORDER_PAYMENT_STATUS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY transaction_timestamp DESC, transaction_id DESC) AS rn,
         count(*) OVER (PARTITION BY order_id) AS attempts
  FROM payment_transactions)
SELECT order_id, attempts, transaction_status AS last_status, payment_method AS last_method,
       transaction_timestamp AS last_at
FROM r WHERE rn = 1
"""

PAYMENT_METHOD_DAILY_SQL = """
SELECT CAST(transaction_timestamp AS DATE) AS payment_date, payment_method, transaction_status,
       count(*) AS transactions, CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS amount
FROM payment_transactions GROUP BY 1, 2, 3
"""

PAYMENT_FAILURE_RATE_SQL = """
SELECT payment_method, CAST(date_trunc('month', transaction_timestamp) AS DATE) AS month, count(*) AS attempts,
       count(*) FILTER (WHERE transaction_status = 'failed') AS failed,
       CAST(count(*) FILTER (WHERE transaction_status = 'failed') AS DOUBLE) / count(*) AS failure_rate
FROM payment_transactions GROUP BY 1, 2
"""


def _wall_seconds(time: str) -> F.Column:
    """Seconds since 1970 on the wall clock, whatever the session's time zone."""
    return (F.datediff(time, F.lit("1970-01-01").cast("date")).cast("decimal(20,6)") * 86400 + F.hour(time) * 3600
            + F.minute(time) * 60 + F.date_part(F.lit("SECOND"), F.col(time)))


def payment_settlement_lag(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Time from an order to its first completed payment, per payment method and month."""
    ordered = orders.groupBy("order_id").agg(F.min("order_timestamp").alias("ordered")).where("ordered is not null")
    settled = (payments.where(F.col("transaction_status") == COMPLETED).groupBy("order_id")
               .agg(F.min(F.struct("transaction_timestamp", "transaction_id", "payment_method")).alias("first"))
               .select("order_id", F.col("first.transaction_timestamp").alias("settled"), "first.payment_method"))
    lag = (_wall_seconds("settled") - _wall_seconds("ordered")).cast("double")
    return (ordered.join(settled, "order_id").withColumn("lag", lag)
            .groupBy("payment_method", F.trunc("settled", "month").alias("month"))
            .agg(F.count("*").alias("orders"), F.avg("lag").alias("mean_lag_seconds"),
                 F.median("lag").alias("median_lag_seconds"), F.max("lag").alias("max_lag_seconds")))


PAYMENT_SETTLEMENT_LAG_SQL = """
WITH o AS (SELECT order_id, min(order_timestamp) AS ordered FROM shop_orders GROUP BY order_id),
p AS (
  SELECT order_id, payment_method, transaction_timestamp AS settled FROM payment_transactions
  WHERE transaction_status = 'completed'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY transaction_timestamp, transaction_id) = 1
), l AS (SELECT p.*, date_diff('microsecond', ordered, settled) / 1e6 AS lag FROM o JOIN p USING (order_id) WHERE ordered IS NOT NULL)
SELECT payment_method, CAST(date_trunc('month', settled) AS DATE) AS month, count(*) AS orders,
       avg(lag) AS mean_lag_seconds, median(lag) AS median_lag_seconds, max(lag) AS max_lag_seconds
FROM l GROUP BY ALL
"""

DECLINED_PAYMENTS_SQL = """
WITH failed AS (
  SELECT order_id, transaction_amount, transaction_timestamp,
         CASE WHEN json_valid(processor_response) AND json_type(processor_response) = 'OBJECT'
                   AND json_type(processor_response, '$.code') = 'VARCHAR'
              THEN json_extract_string(processor_response, '$.code') END AS code
  FROM payment_transactions WHERE transaction_status = 'failed'
), firsts AS (
  SELECT code, order_id, min(transaction_timestamp) AS first_decline FROM failed GROUP BY ALL
), recovered AS (
  SELECT code, count(*) AS orders, count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM payment_transactions p WHERE p.order_id = f.order_id
           AND p.transaction_status = 'completed' AND p.transaction_timestamp > f.first_decline)) AS recovered_orders
  FROM firsts f GROUP BY code
), sums AS (
  SELECT code, count(*) AS declines, CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS declined_amount FROM failed GROUP BY code
)
SELECT s.code, declines, declined_amount, orders, recovered_orders, recovered_orders / orders AS recovery_rate
FROM sums s JOIN recovered r ON s.code IS NOT DISTINCT FROM r.code
"""
