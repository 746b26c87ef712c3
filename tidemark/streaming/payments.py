"""Payment routing stream: every message goes to exactly one route.

Routes: ``fraud`` (amount at or above 900, any currency), ``legit``, or
``dead`` (not a JSON object, or amount missing, null or not a number) with
the raw value kept. The rule is the same Column expression the batch report
uses, so a stream equals its batch. The query is stateless (no shuffle, no
watermark: messages carry no event time) and checkpointed, so a restart
resumes where it stopped; the file sink commits each micro-batch once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.reports import is_suspicious, parse_payments, payment_fields
from tidemark.session import stable_token, work_dir
from tidemark.sources.tables import stream_table

FRAUD_TOPIC = "streaming.transactions.fraud"
LEGIT_TOPIC = "streaming.transactions.legit"

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("value", T.StringType()),
])


def route_of(doc: Column) -> Column:
    """Route of a parsed message (see ``plans.reports.parse_payments``)."""
    amount = payment_fields(doc)["amount"]
    return (F.when(amount.isNull(), F.lit("dead"))
             .when(is_suspicious(amount), F.lit("fraud"))
             .otherwise(F.lit("legit")))


def topic_of(route: Column) -> Column:
    return (F.when(route == F.lit("fraud"), F.lit(FRAUD_TOPIC))
             .when(route == F.lit("legit"), F.lit(LEGIT_TOPIC)))


def route_messages(messages: DataFrame) -> DataFrame:
    """msg_offset, route and the unchanged value of each message (batch or stream)."""
    return parse_payments(messages).select("msg_offset", route_of(F.col("_doc")).alias("route"),
                                           "value")


def kafka_messages(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The payment topic as a stream of (msg_offset, value)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return raw.select(F.col("offset").alias("msg_offset"), F.col("value").cast("string"))


def start_kafka_routing(messages: DataFrame, servers: str, checkpoint: str) -> StreamingQuery:
    """Publish fraud and legit messages to their topics (at-least-once);
    dead letters go to a third topic named by the caller's checkpoint."""
    routed = route_messages(messages)
    out = routed.select(
        F.coalesce(topic_of(F.col("route")), F.lit("streaming.transactions.dead")).alias("topic"),
        F.col("msg_offset").cast("string").alias("key"), F.col("value"))
    return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
               .option("checkpointLocation", checkpoint).start())


def start_file_routing(messages: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Write each routed message to ``sink``/route=<route>/ as Parquet.

    The file sink records committed files in its log, so readers of the sink
    folder never see a partial or repeated micro-batch.
    """
    writer = (route_messages(messages).writeStream.format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint)
              .partitionBy("route").outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def payment_fraud_routing(spark: SparkSession, root: str) -> DataFrame:
    """Route the stored payment topic as a stream and return the sink's rows."""
    base = work_dir(spark, "payments", stable_token(root))
    # Routing is per message, so micro-batch boundaries do not change the result.
    source = stream_table(spark, root, "payment_messages", MESSAGE_SCHEMA, files_per_batch=64)
    query = start_file_routing(source, f"{base}/routes", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/routes").select("msg_offset", "route", "value")
