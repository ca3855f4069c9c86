"""Read published JSON documents of both layouts back into rows."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.operators.groups import spread
from pulsefold.sources.folders import list_files
from pulsefold.sources.records import map_records
from pulsefold.storage import open_filesystem, qualify_path, store

# More than twice the size of a flat document with a year of per-minute data.
MAX_DOCUMENT_BYTES = 256 << 20

_PEEK_BYTES = 1024

DOCUMENT_SCHEMA = """
    pwid string,
    deviceid string,
    metadata struct<units: struct<acceleration: string>>,
    data array<struct<
        timestamp: timestamp,
        heart_rate: bigint,
        acceleration: struct<x: double, y: double, z: double>,
        step_count: bigint
    >>,
    unparsed string"""


def read_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the path and text of each document in a folder of JSON Lines files."""
    return spark.read.text(folder).selectExpr(
        "_metadata.file_path AS path", "value AS text", "string(NULL) AS fault"
    )


def read_document_files(
    spark: SparkSession,
    folder: str,
    excluded_paths: DataFrame,
    max_bytes: int = MAX_DOCUMENT_BYTES,
) -> DataFrame:
    """Read the path and text of files of any name under `folder`, except `excluded_paths`.

    Files that do not start with a JSON object or exceed `max_bytes` are flagged in `fault`, and
    their text is truncated to the first `_PEEK_BYTES` bytes.
    """
    uri = qualify_path(spark, folder)

    def read_partition(files: Iterator[dict]) -> Iterator[dict]:
        filesystem, base_path = open_filesystem(uri)
        for file in files:
            with filesystem.open_input_file(f"{base_path}/{file['path']}") as stream:
                content, error = stream.read(_PEEK_BYTES), None
                if content.lstrip()[:1] != b"{":
                    error = "not_a_document"
                elif stream.size() > max_bytes:
                    error = "too_large"
                else:
                    content += stream.read()
            yield {
                "path": file["path"],
                "text": content.decode(errors="replace"),
                "fault": error,
            }

    files = (
        list_files(spark, folder)
        .select("path")
        .join(excluded_paths, "path", "left_anti")
    )
    schema = "path string, text string, fault string"
    return map_records(spread(files, "path"), read_partition, schema, batch_size=1)


def parse_documents(raw_documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the per-minute rows of valid documents, and the invalid documents with their `fault`.

    The input is read and parsed only once.
    """
    document = F.from_json(
        "text", DOCUMENT_SCHEMA, {"columnNameOfCorruptRecord": "unparsed"}
    )
    error_sql = """coalesce(fault, CASE
        WHEN unparsed IS NOT NULL THEN 'unparsable'
        WHEN coalesce(pwid, deviceid) IS NULL THEN 'no_identity' END)"""
    # Use the inline generator so that Catalyst doesn't reparse the JSON for each field checked.
    parsed = store(
        raw_documents.select("*", F.inline(F.array(document)))
        .withColumn("fault", F.expr(error_sql))
        .withColumn("text", F.expr("nvl2(fault, text, NULL)"))
        .drop("unparsed")
    )
    entries = parsed.filter("fault IS NULL").selectExpr(
        "if(pwid IS NULL, 'flat', 'grouped') AS layout",
        "coalesce(pwid, deviceid) AS device_id",
        "metadata.units.acceleration AS acceleration_unit",
        "posexplode(data) AS (position, entry)",
    )
    minutes = entries.selectExpr(
        "* EXCEPT (entry)",
        "entry.timestamp AS minute",
        "entry.heart_rate",
        "entry.step_count",
        "entry.acceleration.*",
    )
    return minutes, parsed.filter("fault IS NOT NULL").select("path", "fault", "text")
