"""Declared schemas of the input tables and the published waits table."""

from pyspark.sql import types as T

ACCT_RECORDS = T.StructType([
    T.StructField("job_number", T.LongType()),
    T.StructField("task_number", T.LongType()),
    T.StructField("owner", T.StringType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("qname", T.StringType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("granted_pe", T.StringType()),
    T.StructField("slots", T.IntegerType()),
    T.StructField("options", T.StringType()),
    T.StructField("pe_taskid", T.StringType()),
    T.StructField("ux_submission_time", T.LongType()),
    T.StructField("ux_start_time", T.LongType()),
    T.StructField("ux_end_time", T.LongType()),
    T.StructField("failed", T.IntegerType()),
    T.StructField("exit_status", T.IntegerType()),
    T.StructField("ru_wallclock", T.DoubleType()),
    T.StructField("cpu", T.DoubleType()),
    T.StructField("maxvmem", T.LongType()),
    T.StructField("acct_year", T.IntegerType()),
    T.StructField("logged_at", T.TimestampType()),
])
ACCT_COLUMNS = [f.name for f in ACCT_RECORDS.fields]

QUEUE_INFO = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("queuename", T.StringType()),
    T.StructField("class_user", T.StringType()),
    T.StructField("class_own", T.StringType()),
    T.StructField("hosts", T.IntegerType()),
    T.StructField("gpu_model", T.StringType()),
    T.StructField("max_wall_h", T.IntegerType()),
    T.StructField("notes", T.StringType()),
])

LEGACY_WAITS = T.StructType([
    T.StructField("src_year", T.IntegerType()),
    T.StructField("job_type", T.StringType()),
    T.StructField("class_user", T.StringType()),
    T.StructField("class_own", T.StringType()),
    T.StructField("first_job_waiting_time", T.LongType()),
    T.StructField("month", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("job_number", T.LongType()),
    T.StructField("slots", T.IntegerType()),
])

REPORT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("page", T.StringType()),
    T.StructField("year_text", T.StringType()),
    T.StructField("month_text", T.StringType()),
    T.StructField("queue_mode", T.StringType()),
    T.StructField("classes", T.ArrayType(T.StringType())),
    T.StructField("wait_lo", T.DoubleType()),
    T.StructField("wait_hi", T.DoubleType()),
    T.StructField("wait_unit", T.StringType()),
    T.StructField("core_groups", T.ArrayType(T.StringType())),
])

# The nine columns of a yearly wait extract, in their file order.
EXPORT_COLUMNS = ["job_type", "class_user", "class_own", "first_job_waiting_time", "month",
                  "year", "day", "job_number", "slots"]

# The published waits table: the nine export columns plus the class, queue and month number.
WAITS_COLUMNS = EXPORT_COLUMNS + ["job_class", "qname", "month_num"]

WAITS = T.StructType([
    T.StructField("job_type", T.StringType()),
    T.StructField("class_user", T.StringType()),
    T.StructField("class_own", T.StringType()),
    T.StructField("first_job_waiting_time", T.LongType()),
    T.StructField("month", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("job_number", T.LongType()),
    T.StructField("slots", T.IntegerType()),
    T.StructField("job_class", T.StringType()),
    T.StructField("qname", T.StringType()),
    T.StructField("month_num", T.IntegerType()),
])

EXPORT_SCHEMA = T.StructType([WAITS[c] for c in EXPORT_COLUMNS])
