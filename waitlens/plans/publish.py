"""Publishing the waits table W: all years, cleaned, partitioned by year and class.

W unions the first-job waits extracted from accounting records with the earlier yearly
extracts (`legacy_waits`) of years that have no accounting records, decodes the legacy rows'
text-typed fields, and drops rows with a negative or null wait, a null year or a null label.
Every report reads W.

W is stored in versions (see `waitlens.sources.versions`) with one folder per year, so that readers
always see a whole table. Its files also keep each first job's owner, by which late records find the
rows they change; readers of W don't see it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from waitlens.functions import calendar, classify
from waitlens.plans.extract import extract_first_job_waits
from waitlens.plans.lookup import queue_class_lookup
from waitlens.sources import versions
from waitlens.sources.paths import partition_values
from waitlens.sources.schemas import EXPORT_COLUMNS, EXPORT_SCHEMA, WAITS, WAITS_COLUMNS

FIRST_HISTORY_YEAR = 2013

# Export names and the label prefix each one holds.
CLASS_EXPORTS = [("GPU", "GPU"), ("MPI", "MPI"), ("OMP", "OMP"), ("OneP", "1-p")]


def legacy_as_waits(legacy: DataFrame, keep_src_year: bool = False) -> DataFrame:
    """Legacy extract rows in the published layout, before cleaning (optionally with the
    extract file's year, `src_year`)."""
    label = F.when(F.col("job_type") != "", F.col("job_type"))
    return legacy.select(
        label.alias("job_type"),
        F.col("class_user"), F.col("class_own"),
        F.col("first_job_waiting_time").cast("long").alias("first_job_waiting_time"),
        F.col("month"),
        calendar.whole_number(F.col("year")).alias("year"),
        calendar.whole_number(F.col("day")).alias("day"),
        F.col("job_number"), F.col("slots"),
        classify.class_from_label(label).alias("job_class"),
        classify.queue_from_prefixed_label(label).alias("qname"),
        calendar.month_number(F.col("month")).alias("month_num"),
        *([F.col("src_year")] if keep_src_year else []),
    )


def clean_waits(waits: DataFrame) -> DataFrame:
    """Drop rows with a negative or null wait, a null year or a null label."""
    return waits.where((F.col("first_job_waiting_time") >= 0) & F.col("year").isNotNull()
                       & F.col("job_type").isNotNull())


def legacy_years_without_accounting(legacy: DataFrame, raw: DataFrame) -> DataFrame:
    """Legacy rows whose file year has no accounting records (those years are re-extracted)."""
    years = raw.select(F.col("acct_year").alias("src_year")).distinct()
    return legacy.join(years, "src_year", "left_anti")


def published_waits(raw: DataFrame, queue_info: DataFrame, legacy: DataFrame, with_owner: bool = False) -> DataFrame:
    """W: extracted waits of every accounting year plus legacy years, cleaned; repeats kept.

    `with_owner` adds the owner of each first job; legacy rows have none.
    """
    owner = ["owner"] if with_owner else []
    extracted = extract_first_job_waits(raw, queue_info, keep=owner)
    old = legacy_as_waits(legacy_years_without_accounting(legacy, raw))
    return clean_waits(extracted.unionByName(old, allowMissingColumns=True)).select(*WAITS_COLUMNS, *owner)


def missing_years(raw: DataFrame, legacy: DataFrame, first_year: int = FIRST_HISTORY_YEAR) -> DataFrame:
    """Years from `first_year` to the latest year that has input, for which there is no input."""
    years = raw.select(F.col("acct_year").alias("year")).union(legacy.select("src_year")).distinct()
    bounds = years.agg(F.max("year").alias("hi")).where(F.col("hi") >= first_year)
    every = bounds.select(F.explode(F.sequence(F.lit(first_year), F.col("hi"))).alias("year"))
    return every.join(years, "year", "left_anti")


def write_years(waits: DataFrame, root: str) -> dict[str, str]:
    """Write rows of W to a new folder under `root`, partitioned by year and job class, and return the
    folder of each year. No reader sees them before a version names these folders.

    Rows are gathered per (year, class), and Spark splits what is large by its measured size, so
    small classes get one file and large ones as many tasks and files as they need. Within a file
    they stand by month, so that a reader of one month skips most of its year.
    """
    folder = versions.new_folder()
    (waits.hint("rebalance", "year", "job_class").sortWithinPartitions("year", "job_class", "month_num")
     .write.partitionBy("year", "job_class").parquet(f"{root.rstrip('/')}/{folder}"))
    years = partition_values(waits.sparkSession, f"{root.rstrip('/')}/{folder}", "year")
    return {str(year): f"{folder}/year={year}" for year in years}


def write_published(waits: DataFrame, root: str, notes: dict | None = None) -> versions.Version:
    """Publish rows as the whole of W, in a new version."""
    before = versions.read_version(waits.sparkSession, root)
    return versions.add_version(waits.sparkSession, root, before, write_years(waits, root), notes)


def read_stored(spark: SparkSession, root: str, version: versions.Version, years: list[int] | None = None) -> DataFrame:
    """The rows of a version with their owner, of all years or of those given."""
    schema = StructType([*WAITS.fields, StructField("owner", StringType())])
    folders = [folder for year, folder in version.folders.items() if years is None or int(year) in years]
    if not folders:
        return spark.createDataFrame([], schema)
    paths = [f"{root.rstrip('/')}/{folder}" for folder in folders]
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).select(schema.names)


def read_published(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Read the latest published W, or an earlier version by number; filters on year and job_class
    prune partitions."""
    found = versions.read_version(spark, root, version)
    if found is None:
        raise FileNotFoundError(f"no waits table has been published at {root}")
    return read_stored(spark, root, found).select(*WAITS_COLUMNS)


def latest_month(spark: SparkSession, root: str) -> tuple[int, int]:
    """The latest year and month with rows in the published W, (0, 0) if there are none.

    The version names its years, so only the latest year is read, or the latest that has a known month.
    """
    version = versions.read_version(spark, root)
    for year in sorted(map(int, version.folders if version else ()), reverse=True):
        month = read_stored(spark, root, version, [year]).agg(F.max("month_num")).first()[0]
        if month:
            return year, month
    return 0, 0


def export_rows(waits: DataFrame) -> DataFrame:
    """Every W row once for export 'ALL' and once more for its class export, nine columns each.

    The class export follows the label prefix ('GPU', 'MPI', 'OMP', '1-p', case-sensitive), so
    a row whose label has none of them is only in 'ALL'.
    """
    label = F.col("job_type")
    class_export = None
    for name, prefix in CLASS_EXPORTS:
        cond = label.startswith(prefix)
        class_export = (F.when(cond, F.lit(name)) if class_export is None
                        else class_export.when(cond, F.lit(name)))
    exports = F.filter(F.array(F.lit("ALL"), class_export), lambda e: e.isNotNull())
    return waits.select(F.explode(exports).alias("export"), *EXPORT_COLUMNS)


def write_exports(waits: DataFrame, root: str) -> dict[str, dict[str, int]]:
    """Write each export as CSV with a header and as Feather files, read each back, and return the
    row counts per export and format. Readers of an earlier export see the new one once it is whole.

    One pass tags rows with their exports; each export is then written from that tagged
    table, partitioned by export, so W is scanned once per format.
    """
    from waitlens.sources.feather import read_feather, write_feather

    spark = waits.sparkSession
    tagged = export_rows(waits)
    csv_root = f"{root}/csv"
    feather_root = f"{root}/feather"
    folder = versions.new_folder()
    tagged.write.partitionBy("export").option("header", True).csv(f"{csv_root}/{folder}")
    versions.add_version(spark, csv_root, versions.read_version(spark, csv_root), {"exports": folder})
    write_feather(tagged, feather_root, partition_col="export")
    expected = {r["export"]: r["rows"] for r in
                tagged.groupBy("export").agg(F.count(F.lit(1)).alias("rows")).collect()}
    csv_back = (read_csv_exports(spark, csv_root)
                .groupBy("export").agg(F.count(F.lit(1)).alias("rows")).collect())
    feather_back = (read_feather(spark, feather_root)
                    .groupBy("export").agg(F.count(F.lit(1)).alias("rows")).collect())
    out = {name: {"rows": n, "csv": 0, "feather": 0} for name, n in expected.items()}
    for r in csv_back:
        out.setdefault(r["export"], {"rows": 0, "csv": 0, "feather": 0})["csv"] = r["rows"]
    for r in feather_back:
        out.setdefault(r["export"], {"rows": 0, "csv": 0, "feather": 0})["feather"] = r["rows"]
    bad = {k: v for k, v in out.items() if not (v["rows"] == v["csv"] == v["feather"])}
    if bad:
        raise RuntimeError(f"export read-back counts differ: {bad}")
    return out


def read_csv_exports(spark: SparkSession, csv_root: str) -> DataFrame:
    """The latest CSV exports, with the name of each row's export."""
    folder = versions.read_version(spark, csv_root).folders["exports"]
    schema = StructType([*EXPORT_SCHEMA.fields, StructField("export", StringType())])
    return spark.read.schema(schema).option("header", True).csv(f"{csv_root}/{folder}")


def queue_classes_digest(queue_info: DataFrame) -> int:
    """A checksum of the queues' current classes: rows published under other classes are out of date."""
    line = F.to_json(F.struct("queuename", "class_user", "class_own"))
    return queue_class_lookup(queue_info).agg(F.coalesce(F.bit_xor(F.xxhash64(line)), F.lit(0))).first()[0]


def publish_all(spark: SparkSession, raw: DataFrame, queue_info: DataFrame, legacy: DataFrame, root: str) -> versions.Version:
    """Publish W from all records, and note how far the log was read."""
    log = raw.agg(F.unix_micros(F.max("logged_at")).alias("until"), F.sort_array(F.collect_set("acct_year")).alias("years")).first()
    notes = {"logged_until": log.until, "accounting_years": log.years, "queue_classes": queue_classes_digest(queue_info)}
    return write_published(published_waits(raw, queue_info, legacy, with_owner=True), root, notes)


def publish(spark: SparkSession, raw: DataFrame, queue_info: DataFrame, legacy: DataFrame,
            root: str, export_root: str | None = None) -> dict:
    """The publish job: build W, write it, count its waits for reports, report missing years, optionally export."""
    from waitlens.plans.counts import update_counts

    publish_all(spark, raw, queue_info, legacy, root)
    update_counts(spark, root)
    published = read_published(spark, root)
    report = {"missing_years": sorted(r["year"] for r in missing_years(raw, legacy).collect())}
    if export_root:
        report["exports"] = write_exports(published, export_root)
    return report


def write_waits_csv(waits: DataFrame, path: str) -> None:
    """Write waits as CSV with a header, in the nine export columns, replacing `path`."""
    waits.select(*EXPORT_COLUMNS).write.mode("overwrite").option("header", True).csv(path)


def filter_class_years(waits: DataFrame, label_prefix: str, years: list[int] | None = None) -> DataFrame:
    """Rows whose label starts with `label_prefix`, in `years` (none or empty: every year)."""
    out = waits.where(F.col("job_type").startswith(label_prefix))
    return out.where(F.col("year").isin(*years)) if years else out
