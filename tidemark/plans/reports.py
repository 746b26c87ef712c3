"""Operational reports: vehicle incidents, ticket sales, forum answers,
payment flags, log errors and account ledgers.

Each report is a grouped aggregate or a keyed join; groups are reduced
map-side before any shuffle, so skewed keys (popular makes, busy questions)
do not concentrate raw rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import as_timestamp_literal
from tidemark.functions.text import is_one_json_value
from tidemark.operators.maintenance import insert_if_absent
from tidemark.operators.temporal import latest_per_key
from tidemark.session import stable_token, work_dir
from tidemark.sources.sinks import read_or_empty
from tidemark.sources.tables import read_table

# Vehicle incidents ---------------------------------------------------------------


def sale_masters(incidents: DataFrame) -> DataFrame:
    """Per VIN, make and year of its sale (I) row with the latest date, then
    greatest id. One aggregate per VIN: rows are reduced before the shuffle."""
    sales = incidents.where(F.col("incident_type") == F.lit("I"))
    best = F.max_by(F.struct("make", "year"), F.struct("incident_date", "incident_id"))
    return sales.groupBy("vin").agg(best.alias("m")).select(
        "vin", F.col("m.make").alias("make"), F.col("m.year").alias("year"))


def accidents_per_make_year(incidents: DataFrame) -> DataFrame:
    """Accident (A) rows per make and year of the vehicle's sale record; VINs
    without a sale fall under null make and year."""
    per_vin = (incidents.where(F.col("incident_type") == F.lit("A"))
                        .groupBy("vin").agg(F.count(F.lit(1)).alias("n")))
    return (per_vin.join(sale_masters(incidents), on="vin", how="left")
                   .groupBy("make", "year").agg(F.sum("n").alias("accidents")))


def vehicles_per_make_year(incidents: DataFrame) -> DataFrame:
    """Distinct VINs per make and year, with or without accidents."""
    vins = incidents.select("vin").distinct()
    return (vins.join(sale_masters(incidents), on="vin", how="left")
                .groupBy("make", "year").agg(F.count(F.lit(1)).alias("vehicles")))


# Ticket sales ----------------------------------------------------------------------

SALE_COLUMNS = ["ticket_id", "trans_date", "event_id", "event_name", "event_date",
                "event_type", "event_city", "customer_id", "price", "num_tickets"]


def first_sale_per_ticket(batches: DataFrame) -> DataFrame:
    """The row each ticket gets when batches are applied in batch order and
    known tickets are ignored: earliest batch, then smallest price, then
    fewest tickets."""
    return latest_per_key(batches, ["ticket_id"],
                          [F.col("batch_no").asc(), F.col("price").asc_nulls_last(),
                           F.col("num_tickets").asc_nulls_last()]).select(*SALE_COLUMNS)


def load_sales(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """The sales table after loading ``batches``: unseen tickets are appended,
    stored tickets are left alone."""
    return insert_if_absent(stored.select(*SALE_COLUMNS), first_sale_per_ticket(batches),
                            ["ticket_id"])


def top_events(sales: DataFrame, k: int = 3, since: str | dt.datetime | None = None) -> DataFrame:
    """The k event names with the most sale rows; ties by smaller event id."""
    if since is not None:
        sales = sales.where(F.col("trans_date") >= as_timestamp_literal(since))
    g = sales.groupBy("event_name").agg(F.count(F.lit(1)).alias("sale_rows"),
                                        F.min("event_id").alias("first_event_id"))
    return g.orderBy(F.col("sale_rows").desc(), F.col("first_event_id").asc()).limit(k)


# Forum answers ---------------------------------------------------------------------


def answers_by_question_month(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Answers per question and month of year, with the question's date and
    title. Aggregating answers before the join shrinks the shuffled side."""
    counts = answers.groupBy("question_id", F.month("creation_date").alias("month")).agg(
        F.count(F.lit(1)).alias("cnt"))
    qs = questions.select("question_id", "creation_date", "title").distinct()
    return counts.join(qs, on="question_id", how="inner").select(
        "question_id", "creation_date", "title", "month", "cnt")


# Payments --------------------------------------------------------------------------

SUSPICIOUS_AMOUNT = 900.0


def is_suspicious(amount: Column, threshold: float = SUSPICIOUS_AMOUNT) -> Column:
    """The fraud rule shared by the batch report and the stream: amount at or
    above the threshold, in any currency."""
    return amount >= F.lit(threshold)


_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


def _json_field(doc: Column, name: str, kinds: tuple[str, ...], to: str) -> Column:
    """Field ``name`` of a parsed JSON document, only when its JSON type is
    one of ``kinds`` (so a number where text is expected reads as null)."""
    raw = F.try_variant_get(doc, f"$.{name}", "variant")
    kind = F.schema_of_variant(raw)
    ok = kind.isin(*kinds) | F.lit(False)
    for k in kinds:
        ok = ok | kind.startswith(k + "(")
    return F.when(ok, F.try_variant_get(doc, f"$.{name}", to))


def parse_payments(messages: DataFrame) -> DataFrame:
    """``messages`` with each value parsed once into ``_doc`` (a VARIANT,
    null when the text is not JSON), so later fields reuse one parse."""
    return messages.withColumn("_doc", F.when(
        is_one_json_value(F.col("value")), F.try_parse_json(F.col("value"))))


def payment_fields(doc: Column) -> Column:
    """The payment fields of a parsed message: all null unless it is a JSON
    object; a field is null when absent, null or of the wrong type."""
    is_object = F.schema_of_variant(doc).startswith("OBJECT")
    fields = F.struct(
        _json_field(doc, "source", ("STRING",), "string").alias("source"),
        _json_field(doc, "target", ("STRING",), "string").alias("target"),
        _json_field(doc, "amount", _NUMBER_TYPES, "double").alias("amount"),
        _json_field(doc, "currency", ("STRING",), "string").alias("currency"))
    return F.when(is_object, fields)


def flag_payments(messages: DataFrame) -> DataFrame:
    p = parse_payments(messages).select("msg_offset", payment_fields(F.col("_doc")).alias("p"))
    return p.select("msg_offset", "p.source", "p.target", "p.amount", "p.currency",
                    is_suspicious(F.col("p.amount")).alias("is_suspicious"))


# Logs ------------------------------------------------------------------------------


def log_lines(spark: SparkSession, root: str, glob: str = "*.log") -> DataFrame:
    """Lines of every matching file below ``root`` with the file's path and
    modification time (one distributed text scan, any Hadoop file system).
    Files and folders whose names start with '_' or '.' are skipped by Spark."""
    df = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
               .text(root))
    return df.select(F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_modification_time").cast("timestamp_ntz")
                      .alias("modified_at"),
                     F.col("value").alias("line"))


def error_signature(line: Column) -> Column:
    """The message after the first ERROR, with numbers as ``#``, so that repeats of one fault are equal."""
    message = F.substring(line, F.instr(line, "ERROR") + 5, F.length(line))
    return F.btrim(F.regexp_replace(message, "[0-9]+", "#"), F.lit(" -"))


def error_signatures(logs: DataFrame, as_of: str | dt.datetime | None = None, hours: int = 120) -> DataFrame:
    """Recurring messages among the error lines of recent files.

    Per signature: lines, distinct files and the latest of their times. A file counts if
    its time is at or after ``as_of`` (default: the latest file's) minus ``hours``.
    Lines are counted per file first, so a frequent message never meets in one task.
    """
    files = logs.groupBy("path").agg(F.max("modified_at").alias("modified_at"))
    latest = files.agg(F.max("modified_at")).scalar() if as_of is None else as_timestamp_literal(as_of)
    recent = files.where(F.col("modified_at") >= latest - F.make_dt_interval(F.lit(0), F.lit(hours)))
    per_file = (logs.where(F.contains("line", F.lit("ERROR")))
                .groupBy(error_signature(F.col("line")).alias("signature"), "path").agg(F.count(F.lit(1)).alias("n")))
    return (per_file.join(recent, "path").groupBy("signature")
            .agg(F.sum("n").alias("error_lines"), F.count("path").alias("files"),
                 F.max("modified_at").alias("last_modified")))


def recent_error_lines(logs: DataFrame, as_of: str | dt.datetime, hours: int = 120) -> DataFrame:
    """Lines containing 'ERROR' (case-sensitive) of files modified at or
    after as_of minus ``hours``. The window tests the file's time."""
    cutoff = as_timestamp_literal(as_of) - F.make_dt_interval(F.lit(0), F.lit(hours))
    return logs.where((F.col("modified_at") >= cutoff) & F.col("line").contains("ERROR")) \
               .select("path", "modified_at", "line")


def error_counts(errors: DataFrame) -> DataFrame:
    """Error lines per file plus one total row (null path); the total is 0
    when nothing matches."""
    per_file = errors.groupBy("path", "modified_at").agg(F.count(F.lit(1)).alias("error_lines"))
    total = errors.agg(F.count(F.lit(1)).alias("error_lines")).select(
        F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("timestamp_ntz").alias("modified_at"), "error_lines")
    return per_file.unionByName(total)


# Accounts --------------------------------------------------------------------------

LOAN_BANDS = [(12, 3.0), (36, 4.0), (120, 5.0)]  # (term up to months, rate %) for loans
LOAN_TOP_RATE = 6.0  # loans above the last band
SAVINGS_RATE = 0.25


def rates(accounts: DataFrame) -> DataFrame:
    """Interest rate of each account: loans by term band, savings flat."""
    loan = None
    for limit, rate in LOAN_BANDS:
        cond = F.col("term_months") <= F.lit(limit)
        loan = F.when(cond, F.lit(rate)) if loan is None else loan.when(cond, F.lit(rate))
    loan = loan.otherwise(F.lit(LOAN_TOP_RATE))
    rate = F.when(F.col("account_type") == F.lit("loan"), loan) \
            .when(F.col("account_type") == F.lit("savings"), F.lit(SAVINGS_RATE))
    return accounts.select("account_id", "account_type", "term_months", rate.alias("rate_pct"))


def running_balances(accounts: DataFrame, ledger: DataFrame, chunk: str = "day") -> DataFrame:
    """Balance after each ledger entry: opening balance plus deposits minus
    withdrawals and payments, in (posted_at, entry_id, kind, amount) order.

    A distributed prefix sum, so one account with a very long ledger is not
    summed in one task: entries are cut into time chunks (``chunk``, a
    ``date_trunc`` unit) that follow the entry order; each chunk is summed
    on its own, the small table of chunk totals gives every chunk its
    starting balance, and that offset is added back.
    """
    signed = (F.when(F.col("kind") == F.lit("deposit"), F.col("amount"))
               .otherwise(-F.col("amount"))).cast("decimal(18,2)")
    entries = (ledger.join(accounts.select("account_id", "opening_balance"), on="account_id",
                           how="inner")
                     .withColumn("_chunk", F.date_trunc(chunk, F.col("posted_at")))
                     .withColumn("_signed", signed))
    within = (Window.partitionBy("account_id", "_chunk")
              .orderBy("posted_at", "entry_id", "kind", "amount")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = entries.groupBy("account_id", "_chunk").agg(F.sum("_signed").alias("_total"))
    before = (Window.partitionBy("account_id").orderBy("_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("account_id", "_chunk",
                            F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    running = entries.withColumn("_run", F.sum("_signed").over(within))
    return running.join(offsets, on=["account_id", "_chunk"], how="inner").select(
        "entry_id", "account_id", "posted_at", "kind",
        F.col("amount").cast("decimal(18,2)").alias("amount"),
        (F.col("opening_balance") + F.col("_offset") + F.col("_run"))
        .cast("decimal(18,2)").alias("balance"))


# Jobs over a table folder ----------------------------------------------------------


def _dir(spark: SparkSession, root: str, *parts: str) -> str:
    return work_dir(spark, "reports", stable_token(root), *parts)


def accidents_by_make_year(spark: SparkSession, root: str) -> DataFrame:
    return accidents_per_make_year(read_table(spark, root, "incidents"))


def vehicles_by_make_year(spark: SparkSession, root: str) -> DataFrame:
    return vehicles_per_make_year(read_table(spark, root, "incidents"))


def _empty_sales(spark: SparkSession, like: DataFrame) -> DataFrame:
    return spark.createDataFrame([], like.select(*SALE_COLUMNS).schema)


def unseen_sales(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows of tickets the stored sales table does not hold yet."""
    return first_sale_per_ticket(batches).join(stored.select("ticket_id"), on="ticket_id",
                                               how="left_anti")


def ticket_sales_load(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The sales table after loading all staged batches.

    It starts empty, unless ``table`` names the folder of a stored one: then only
    tickets that it lacks are appended, so reloading a batch, or rerunning after a
    stop, adds nothing twice. One load at a time may append to a table.
    """
    batches = read_table(spark, root, "ticket_sales")
    if table is None:
        return first_sale_per_ticket(batches)
    schema = batches.select(*SALE_COLUMNS).schema
    unseen_sales(read_or_empty(spark, table, schema), batches).write.mode("append").parquet(table)
    return read_or_empty(spark, table, schema).select(*SALE_COLUMNS)


def popular_events(spark: SparkSession, root: str, k: int = 3, since: str | None = None
                   ) -> DataFrame:
    batches = read_table(spark, root, "ticket_sales")
    sales = load_sales(_empty_sales(spark, batches), batches)
    return top_events(sales, k, since)


def answers_per_question_month(spark: SparkSession, root: str) -> DataFrame:
    return answers_by_question_month(read_table(spark, root, "questions"),
                                     read_table(spark, root, "answers"))


def payment_flags_batch(spark: SparkSession, root: str) -> DataFrame:
    return flag_payments(read_table(spark, root, "payment_messages"))


def task_error_signatures(spark: SparkSession, root: str, as_of: str | dt.datetime | None = None,
                          hours: int = 120) -> DataFrame:
    """Messages that recur in the error lines of recent task logs."""
    return error_signatures(read_table(spark, root, "task_log_lines"), as_of, hours)
