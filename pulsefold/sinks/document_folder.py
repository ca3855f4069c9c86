"""A folder of named documents, with a manifest that tracks which files are current.

Documents are never deleted. A document becomes stale when its recording is published under another
name or rejected by a later run, which is recorded only in the manifest.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.columns import alias_columns
from pulsefold.functions.paths import normalize_relative_path
from pulsefold.layouts import Layout
from pulsefold.operators.documents import indented_parts
from pulsefold.operators.groups import first_per_group, join_back
from pulsefold.sinks.change_log import ChangeLog
from pulsefold.sinks.named_files import write_named_files
from pulsefold.storage import materialize

_MANIFEST_SCHEMA = (
    "layout string, path string, document string, refusal string, run bigint"
)


class DocumentFolder:
    """Stores documents in `<root>/<layout>`, with the manifest and staging folders next to `root`.

    For each run and recording, the manifest records the `document` written, relative to `root`, or
    a `refusal` explaining why an accepted recording could not be written.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.manifest = ChangeLog(
            spark, f"{self.root}_manifest", _MANIFEST_SCHEMA, key=[]
        )

    def publish(
        self, layout: Layout, minutes: DataFrame, report: DataFrame
    ) -> DataFrame:
        """Write the documents listed in `report` and return it with `written` and `refusal` added.

        If several names resolve to the same file, such as a.json and ./a.json, only the recording
        whose `path` sorts first is written.
        """
        requested = report.withColumn(
            "document", normalize_relative_path("output_file")
        )
        owners = requested.groupBy("document").agg(F.min("path").alias("owner"))
        conflict = F.expr(
            "if(path != owner, 'Another name for the document of ' || owner, NULL)"
        )
        resolved = materialize(
            join_back(requested, owners, ["document"], "left").withColumn(
                "refusal", conflict
            )
        )
        write_errors = write_named_files(
            indented_parts(
                minutes, resolved.filter("refusal IS NULL"), layout.document
            ),
            "recording_id",
            f"{self.root}/{layout.name}",
            drafts=f"{self.root}_drafts",
        )
        results = (
            resolved.join(write_errors, "output_file", "left")
            .withColumn("refusal", F.coalesce("refusal", "error"))
            .withColumn("written", F.expr("status = 'ok' AND refusal IS NULL"))
        )
        run_id = self.manifest.next_batch()
        manifest_columns = alias_columns(
            layout=F.lit(layout.name),
            path="path",
            document=f"if(written, '{layout.name}/' || document, NULL)",
            refusal="refusal",
            run=f"bigint({run_id})",
        )
        self.manifest.upsert(results.select(manifest_columns), run_id)
        return results.select(*report.columns, "written", "refusal")

    def stale_documents(self) -> DataFrame:
        """Return each `document` whose latest source was since published elsewhere or rejected."""
        entries = self.manifest.read()
        latest_first = [F.desc("run")]
        written = first_per_group(
            entries.filter("document IS NOT NULL"), ["document"], latest_first
        )
        current = first_per_group(entries, ["layout", "path"], latest_first)
        return written.join(current, ["path", "document"], "left_anti").select(
            "document"
        )
