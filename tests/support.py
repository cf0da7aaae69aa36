"""Helpers for building small inputs and comparing rows."""

from __future__ import annotations

import json
import math
import re
import uuid
from contextlib import contextmanager
from datetime import datetime
from decimal import Context, Decimal

import numpy as np
from pyspark.sql import functions as F

from deskmill.models.backends import load_stand_in
from deskmill.models.chat import BatchedModel
from deskmill.models.encoders import BatchedEncoder
from deskmill.schemas import TABLES
from deskmill.sources.tables import literal_rows

# JSON string columns that are compared by parsed value, ignoring formatting.
_JSON_COLUMNS = ("ticket_json", "object_json")


def table(spark, name, rows):
    return literal_rows(spark, rows, TABLES[name])


def collect_rows(df):
    return df.toArrow().to_pylist()


def apply_column_function(spark, column_fn, values, data_type="string"):
    """Apply ``column_fn`` to a column of ``values`` and return the results in input order."""
    df = literal_rows(
        spark, enumerate(values), f"place int, value {data_type}"
    ).repartition(2)
    rows = collect_rows(df.select("place", column_fn(F.col("value")).alias("result")))
    return [row["result"] for row in sorted(rows, key=lambda row: row["place"])]


def sorted_column_values(df, column):
    """Return the sorted values of one column."""
    return sorted(df.select(column).toArrow()[0].to_pylist())


def shuffled_columns(df):
    """Return the input column names of each shuffle in the physical plan."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", names))
        for names in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


def write_tree(root, files):
    """Write ``files``, a mapping of relative paths to text or bytes, under ``root``."""
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(root)


def snapshot_mtimes(root):
    """Map each file under ``root`` to its modification time."""
    return {path: path.stat().st_mtime_ns for path in root.rglob("*") if path.is_file()}


class ModelSpy:
    """Factory for models that record each input batch from inside their Spark tasks."""

    def __init__(self, base_dir):
        self.folder = base_dir / f"witness-{uuid.uuid4().hex}"
        self.folder.mkdir()

    def _noting(self, load, fail_on):
        log_dir = self.folder

        def load_with_recording():
            log_path = log_dir / uuid.uuid4().hex
            predict = load()

            def record_and_predict(batch):
                if fail_on and fail_on in json.dumps(batch):
                    raise RuntimeError("The model went away.")
                with log_path.open("a") as file:
                    print(json.dumps(batch), file=file)
                return predict(batch)

            return record_and_predict

        return load_with_recording

    def model(self, load=load_stand_in, fail_on=None, **options):
        return BatchedModel(self._noting(load, fail_on), name="witness", **options)

    def encoder(self, fail_on=None, **options):
        """Return an encoder that embeds text as the counts of three fixed words."""

        def load():
            return lambda texts: np.array(
                [
                    [text.count(word) for word in ("disk", "tape", "vpn")]
                    for text in texts
                ]
            )

        return BatchedEncoder("three-words", self._noting(load, fail_on), **options)

    def loads(self):
        return len(list(self.folder.iterdir()))

    def batches(self):
        return [
            json.loads(line)
            for log_path in self.folder.iterdir()
            for line in log_path.read_text().splitlines()
        ]

    def items(self):
        return [item for batch in self.batches() for item in batch]

    def prompts(self, schema_title):
        requests = (
            request
            for request in self.items()
            if schema_title in request["response_schema"]
        )
        return [request["messages"][1]["content"] for request in requests]


def parse_json_exact(text):
    """Parse JSON, representing each number by its exact digits and exponent."""

    def parse_number(literal):
        return ["number", str(Decimal(literal).normalize(Context(prec=len(literal))))]

    return json.loads(text, parse_int=parse_number, parse_float=parse_number)


def _normalize_row(row):
    parsed = {
        name: parse_json_exact(row[name]) for name in _JSON_COLUMNS if row.get(name)
    }
    utc_times = {
        name: value.utctimetuple()[:6]
        for name, value in row.items()
        if isinstance(value, datetime)
    }
    return (
        row
        | utc_times
        | {name: json.dumps(value, sort_keys=True) for name, value in parsed.items()}
    )


def _contains_float(value):
    return isinstance(value, float) or (
        isinstance(value, list) and any(map(_contains_float, value))
    )


def _is_close(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, abs_tol=1.1e-6)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring row order. Expected rows may be tuples in the actual column order."""
    expected = list(expected)
    assert len(actual) == len(expected)
    expected_dicts = (
        row if isinstance(row, dict) else dict(zip(actual[0], row, strict=True))
        for row in expected
    )
    sorted_rows = [
        sorted(
            map(_normalize_row, rows),
            key=lambda row: repr([v for v in row.values() if not _contains_float(v)]),
        )
        for rows in (actual, expected_dicts)
    ]
    for left, right in zip(*sorted_rows):
        assert list(left) == list(right)
        mismatches = {
            name: (left[name], right[name])
            for name in left
            if not _is_close(left[name], right[name])
        }
        assert not mismatches, f"in row {str(left)[:200]}"


def track_parquet_rows_read(spark):
    """Return a context manager yielding a list that, on exit, holds the number of rows the block read from files."""
    return stage_total(spark, "inputRecords")


@contextmanager
def stage_total(spark, metric):
    """Yield a list that, on exit, holds the sum of a task metric over all stages run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    total = []
    sc.setJobGroup(job_group, "counted")
    try:
        yield total
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    total.append(
        sum(getattr(store.lastStageAttempt(stage), metric)() for stage in stages)
    )
