"""Bring snoozed alerts back when their snooze ends, from the stream of users' requests.

Requests are copied from the stream exactly once, by the checkpoint in ``out_dir``; what they do to the
alerts is then worked out from all of them, in the order in which they were received. So a restart, a
late file or a repeated request never reopens an alert a second time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.merges import reopen_snoozed
from ledgerflow.plans.context import as_time
from ledgerflow.schemas import SOURCE_SCHEMAS
from ledgerflow.session import work_dir
from ledgerflow.sources.tables import Books, join_path, new_location, table_path, write_new

OUTPUT = ["alert_id", "client_id", "status", "reopen_count", "reopened_at"]


def reopen_snoozed_alerts(spark: SparkSession, root: str, now="2027-01-20T00:00:00Z", out_dir: str | None = None,
                          landing: str | None = None) -> DataFrame:
    """Every alert's status at ``now``, snoozes that have ended being over.

    Requests are streamed from the folder ``landing``, by default from the request log of ``root``. A later call
    with the same ``out_dir`` goes on from there. The next alerts table is written to a new location.
    """
    out = out_dir or work_dir(spark, "snoozes", uuid.uuid4().hex)
    schema, path = SOURCE_SCHEMAS["api_requests"], landing or table_path(root, "api_requests")
    # As a glob on its own name the path may be a single file.
    requests = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(path[:-1] + "[" + path[-1] + "]")
    copy = (requests.where(F.col("kind") == "alert_status").writeStream.format("parquet").trigger(availableNow=True)
            .option("checkpointLocation", join_path(out, "checkpoint")).start(join_path(out, "requests")))
    copy.awaitTermination()
    received = spark.read.schema(schema).parquet(join_path(out, "requests"))
    alerts = reopen_snoozed(Books(spark, root).alerts, received, F.lit(as_time(now)))
    return write_new(alerts, new_location(spark, "alerts")).select(*OUTPUT)
