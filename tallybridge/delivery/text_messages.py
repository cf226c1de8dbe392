"""Send SMS messages to field staff from a CSV list of phone numbers and messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit, regexp_replace, when

from tallybridge.delivery.dispatch import Courier
from tallybridge.delivery.receipt_log import ReceiptLog
from tallybridge.session import checkpoint

GATEWAY_PATH = "/api/sms/outbound"

_MESSAGE_COLUMNS = ["phone", "message"]


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``phone`` and ``message`` columns from CSV files, as strings to preserve leading zeros."""
    df = spark.read.csv(
        path, header=True, multiLine=True, escape='"', enforceSchema=False
    )
    if missing := [name for name in _MESSAGE_COLUMNS if name not in df.columns]:
        raise ValueError(f"The message list lacks these columns: {', '.join(missing)}")
    return df.select(_MESSAGE_COLUMNS)


def normalize_phone_number(phone: Column | str, country_code: int) -> Column:
    """Return the number in E.164 format, or null if invalid. A single leading 0 is replaced by ``country_code``."""
    stripped = regexp_replace(phone, r"[\s().-]", "")
    number = regexp_replace(
        regexp_replace(stripped, "^00", "+"), "^0", f"+{country_code}"
    )
    return when(number.rlike(r"^\+[1-9][0-9]{7,14}$"), number)


def send_messages(
    messages: DataFrame, country_code: int, dispatcher: Courier, receipt_log: ReceiptLog
) -> DataFrame:
    """Deduplicate messages by phone number and text, and send those not already logged as sent.

    Returns each distinct message with its input row count and its ``outcome``:
    sent, failed, already_sent, bad_number or no_text. Use one log per campaign. Executor loss
    can cause duplicate requests, so each carries an ``id`` that a gateway can use as an idempotency key.
    """
    number = normalize_phone_number("phone", country_code)
    validation_error = when(number.isNull(), "bad_number").when(
        expr("coalesce(trim(message), '') = ''"), "no_text"
    )
    deduplicated = messages.groupBy(
        coalesce(number, "phone").alias("phone"),
        "message",
        validation_error.alias("outcome"),
    ).agg(count("*").alias("n_rows"))
    succeeded = col("http_status").between(200, 299)
    if receipt_log.exists():
        already_sent = (
            receipt_log.read()
            .filter(succeeded)
            .select(*_MESSAGE_COLUMNS, lit("already_sent").alias("earlier"))
            .distinct()
        )
        deduplicated = deduplicated.join(
            already_sent, _MESSAGE_COLUMNS, "left"
        ).withColumn("outcome", coalesce("outcome", "earlier"))
    deduplicated = checkpoint(
        deduplicated.select(*_MESSAGE_COLUMNS, "n_rows", "outcome")
    )

    body = "to_json(struct(sha2(phone || ' ' || message, 256) AS id, array(phone) AS recipients, message))"
    requests = deduplicated.filter("outcome IS NULL").selectExpr(
        *_MESSAGE_COLUMNS,
        "n_rows",
        "'POST' AS method",
        f"'{GATEWAY_PATH}' AS path",
        f"{body} AS body",
    )
    receipts = dispatcher.deliver(requests, receipt_log, batch=_MESSAGE_COLUMNS)
    outcome = when(succeeded, "sent").otherwise("failed")
    return deduplicated.filter("outcome IS NOT NULL").union(
        receipts.select(*_MESSAGE_COLUMNS, "n_rows", outcome)
    )
