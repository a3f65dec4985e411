"""Schemas and readers for job input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from millrace.operators.sizing import estimate_size_bytes
from millrace.session import configure
from millrace.storage import Location

# Either a folder containing each table as a file or folder named "<name>.parquet", or a mapping
# of table names to DataFrames from any source that match the schemas below.
Tables = str | Mapping[str, DataFrame]

_LOG_METADATA_SCHEMA = "log_offset bigint, partition_no int, record_ts timestamp"

SCHEMAS = {
    "vehicle_tracking": f"""{_LOG_METADATA_SCHEMA}, row_key string, source_system string, event_ms bigint,
        vehicle_id bigint, driver_id bigint, route_id bigint, event_type string,
        latitude double, longitude double, correlation_id string""",
    "driver_changes": f"""{_LOG_METADATA_SCHEMA}, driver_id bigint, driver_row struct<first_name: string,
        last_name: string, available: string, birthdate: int, last_update: timestamp>""",
    "shipment_changes": """log_pos bigint, op string, shipment_id bigint, vehicle_id bigint,
        target_wkt string, create_ts timestamp, update_ts timestamp""",
    "device_messages": "message_id bigint, received_at timestamp, topic string, payload string",
    "landed_files": "file_path string, modified_at timestamp, file_bytes binary",
    "topic_records": f"""{_LOG_METADATA_SCHEMA}, topic string, msg_key binary, msg_value binary,
        headers array<struct<key: string, value: binary>>""",
    "cdc_events": f"{_LOG_METADATA_SCHEMA}, topic string, msg_key string, envelope string",
    "outbox_events": """event_id string, aggregate_id bigint, created_at timestamp,
        event_type string, payload_json string""",
    "person_loads": """person_id bigint, load_no int, loaded_at timestamp, first_name string,
        last_name string, rating string""",
    "social_feed": f"{_LOG_METADATA_SCHEMA}, payload string",
    "wiki_frames": "frame_id bigint, received_at timestamp, event_name string, event_data string",
    "wiki_captures": "capture_id bigint, closed_at timestamp, capture_bytes binary",
    "airports": """iata string, airport string, city string, state_code string, country string,
        latitude double, longitude double""",
    "customer": "c_custkey bigint, c_mktsegment string",
    "orders": """o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz,
        o_orderpriority string""",
    "lineitem": """l_orderkey bigint, l_extendedprice double, l_discount double,
        l_shipdate timestamp_ntz""",
}

# Below this size, the shuffle cost outweighs the gain from parallel parsing.
_MIN_REPARTITION_BYTES = 512 << 10
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data: Tables, name: str) -> DataFrame:
    """Read the current snapshot of an input table."""
    configure(spark)
    if isinstance(data, Mapping):
        return data[name]
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data}/{name}.parquet")


def create_file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that reads each new file once, regardless of modification time."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader


def stream_table(
    spark: SparkSession, data: Tables, name: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    configure(spark)
    if isinstance(data, Mapping):
        return data[name]
    path = f"{data}/{name}.parquet"
    if Location(spark, path).is_file():
        # File streams require a folder or a glob, so wrap the single file name in a glob.
        path = f"{data}/{{{name}.parquet}}"
    return (
        create_file_stream_reader(spark, max_files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(path)
    )


def repartition_for_parallelism(df: DataFrame, data: Tables, name: str) -> DataFrame:
    """Repartition ``df`` across all cores if the table ``name`` has fewer row groups than cores.

    Useful before expensive parsing. Large tables are never shuffled. Rows are hash-partitioned
    by their first two columns.
    """
    if isinstance(data, Mapping):
        return df
    spark = df.sparkSession
    table = read_table(spark, data, name)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        not _MIN_REPARTITION_BYTES
        < estimate_size_bytes(table)
        < num_cores * _ROW_GROUP_BYTES
    ):
        return df
    files = table.inputFiles()
    if len(files) * _count_row_groups(spark, files[0]) >= num_cores:
        return df
    return df.repartition(num_cores, *df.columns[:2])


def _count_row_groups(spark: SparkSession, uri: str) -> int:
    apache = spark._jvm.org.apache
    path = apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    hadoop_conf = spark._jsc.hadoopConfiguration()
    footer = apache.parquet.hadoop.ParquetFileReader.readFooter(hadoop_conf, path)
    return footer.getBlocks().size()


def read_raw_table(spark: SparkSession, data: Tables, name: str) -> DataFrame:
    """Like ``read_table``, but repartition if needed to parse payloads on all cores."""
    return repartition_for_parallelism(read_table(spark, data, name), data, name)
