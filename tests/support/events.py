"""Helpers for reading scan metrics from the Spark event log."""

import json
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path


def _iter_scans(node):
    if node["nodeName"].startswith("Scan parquet"):
        for metric in node["metrics"]:
            if metric["name"] == "number of output rows":
                yield metric["accumulatorId"], node["metadata"]["Location"]
    for child in node["children"]:
        yield from _iter_scans(child)


@contextmanager
def rows_scanned(spark):
    """Yield a function that counts the rows scanned from a path; call it after the block exits."""
    sc = spark.sparkContext
    log_dir = Path(spark.conf.get("spark.eventLog.dir"))

    def flush_event_log():
        # Run a trivial job, since Spark flushes the event log whenever a job ends.
        spark.range(1).selectExpr(f"'{uuid.uuid4()}'").collect()
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return next(log_dir.glob(f"{sc.applicationId}*"))

    start_offset = flush_event_log().stat().st_size
    rows_by_location = Counter()
    yield lambda path: sum(
        count for location, count in rows_by_location.items() if path in location
    )

    scan_locations = {}
    rows_by_accumulator = Counter()
    with flush_event_log().open("rb") as stream:
        stream.seek(start_offset)
        for line in stream:
            event = json.loads(line)
            if "sparkPlanInfo" in event:
                scan_locations.update(_iter_scans(event["sparkPlanInfo"]))
            elif event["Event"] == "SparkListenerTaskEnd":
                for metric in event["Task Info"]["Accumulables"]:
                    if metric["Name"] == "number of output rows":
                        rows_by_accumulator[metric["ID"]] += int(metric["Update"])
    for accumulator_id, location in scan_locations.items():
        rows_by_location[location] += rows_by_accumulator[accumulator_id]
