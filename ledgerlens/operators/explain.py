"""Breakdown text, explanation requests and batch completion over them.

Text is assembled with built-in array functions per anomaly; a group holds one
entry per flagged segment of one date and metric, which is bounded by the
number of level members, not by the number of payments.

Completion runs a caller-supplied function from prompt text to answer text
inside mapInPandas. Answers are stored per prompt in a shared folder as the
calls finish, so a retried task, a rerun job or a later step reads them back
instead of calling again; failures are kept in an error column.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from ledgerlens.functions import two_decimals
from ledgerlens.operators.drilldown import ranked_segments


def _threshold_text(threshold: float) -> str:
    return str(int(threshold)) if float(threshold).is_integer() else str(threshold)


def breakdown_lines(drill: DataFrame) -> DataFrame:
    """Per anomaly: its score, entry count and one line per ranked segment."""
    ranked = ranked_segments(drill)
    line = F.format_string("%s | %s | %s", F.col("level"), F.col("dimension_value"), two_decimals("dimension_zscore"))
    grouped = ranked.groupBy("transaction_date", "metric").agg(
        F.max("daily_zscore").alias("daily_zscore"),
        F.count(F.lit(1)).cast("int").alias("entries"),
        F.array_sort(F.collect_list(F.struct(F.col("rank"), line.alias("line")))).alias("_lines"),
    )
    return grouped.select(
        "transaction_date",
        "metric",
        "daily_zscore",
        "entries",
        F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("breakdown"),
    )


def breakdown_text(drill: DataFrame) -> DataFrame:
    """One text block per anomaly with a breakdown, lines in rank order."""
    return breakdown_lines(drill).select("transaction_date", "metric", "daily_zscore", "entries", "breakdown")


PROMPT_TEMPLATE = (
    "A daily payments monitor flagged the metric %s on %s with a z-score of %s "
    "(the alert threshold is %s standard deviations from the trailing baseline).\n"
    "Segments flagged on the same day and metric, as level | segment | z-score, strongest first:\n"
    "%s\n"
    "Give a brief hypothesis of the likely cause, naming the most affected segments."
)


def explanation_prompts(drill: DataFrame, threshold: float = 3.0, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """One request per total anomaly that has at least one drill-down row.

    The template receives metric, date (yyyy-MM-dd), zscore (2 decimals),
    threshold and the breakdown lines, in that order.
    """
    lines = breakdown_lines(drill)
    prompt = F.format_string(
        template,
        F.col("metric"),
        F.date_format("transaction_date", "yyyy-MM-dd"),
        two_decimals("daily_zscore"),
        F.lit(_threshold_text(threshold)),
        F.col("breakdown"),
    )
    return lines.select(
        "transaction_date",
        "metric",
        "daily_zscore",
        F.col("entries").cast("long").alias("breakdown_rows"),
        prompt.alias("prompt"),
    )


EXPLANATION_SCHEMA = StructType(
    [
        StructField("transaction_date", DateType()),
        StructField("metric", StringType()),
        StructField("daily_zscore", DoubleType()),
        StructField("prompt", StringType()),
        StructField("hypothesis", StringType()),
        StructField("error", StringType()),
    ]
)


INTERRUPTED = "interrupted before the answer was stored"


class _Answers:
    """Outcomes of calls, one JSON file per prompt in a folder given as a path or URI."""

    def __init__(self, folder: str):
        self.files, self.root = pafs.FileSystem.from_uri(folder)
        self.files.create_dir(self.root)

    def _path(self, prompt: str) -> str:
        return f"{self.root}/{hashlib.sha256(prompt.encode('utf-8')).hexdigest()}.json"

    def get(self, prompt: str) -> dict | None:
        path = self._path(prompt)
        if self.files.get_file_info(path).type == pafs.FileType.NotFound:
            return None
        with self.files.open_input_stream(path) as stream:
            text = stream.read()
        try:
            return json.loads(text)
        except ValueError:  # the task was lost while it wrote this file
            return {"hypothesis": None, "error": INTERRUPTED}

    def put(self, prompt: str, hypothesis: str | None, error: str | None) -> dict:
        outcome = {"hypothesis": hypothesis, "error": error}
        with self.files.open_output_stream(self._path(prompt)) as stream:
            stream.write(json.dumps(outcome).encode("utf-8"))
        return outcome


def _complete_batches(complete: Callable[[str], str], answers_dir: str):
    def outcome(answers: _Answers, prompt: str) -> dict:
        if (known := answers.get(prompt)) is not None:
            return known
        answers.put(prompt, None, INTERRUPTED)  # stands if this task is lost during the call
        try:
            return answers.put(prompt, complete(prompt), None)
        except Exception as exc:  # the failure is data, not a job failure
            return answers.put(prompt, None, f"{type(exc).__name__}: {exc}")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        answers = _Answers(answers_dir)
        for pdf in batches:
            found = [outcome(answers, prompt) for prompt in pdf["prompt"]]
            kept = pdf[["transaction_date", "metric", "daily_zscore", "prompt"]]
            yield kept.assign(hypothesis=[f["hypothesis"] for f in found], error=[f["error"] for f in found])

    return run


def explain_with_function(prompts: DataFrame, complete: Callable[[str], str], answers_dir: str) -> DataFrame:
    """Answers of `complete` for every prompt, calling it once per prompt.

    answers_dir is a path or URI that every executor can reach. A prompt is noted there
    before its call and its outcome afterwards, so task retries and reruns never repeat
    a paid call. A call whose task was lost meanwhile has an error that says so; delete
    its file to ask again. Run it without speculative execution. Write the result to a
    table once and read it from there in later steps.
    """
    _ship_by_value(complete)
    return prompts.select("transaction_date", "metric", "daily_zscore", "prompt").mapInPandas(
        _complete_batches(complete, answers_dir), EXPLANATION_SCHEMA
    )


def _ship_by_value(complete: Callable[[str], str]) -> None:
    """Send this module's code, and that of the completion function's module
    unless it is an installed package, to the Python workers inside the
    pickled task, so executors need not have either installed."""
    import sys
    import sysconfig

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    module = sys.modules.get(getattr(complete, "__module__", "") or "")
    path = getattr(module, "__file__", None) or ""
    installed = (sysconfig.get_paths()["purelib"], sysconfig.get_paths()["stdlib"])
    if module is not None and module.__name__ != "__main__" and path and not path.startswith(installed):
        cloudpickle.register_pickle_by_value(module)


def top_segment_hypothesis(prompt: str) -> str:
    """A deterministic stand-in for a language model, for offline runs.

    It names the first (strongest) segment line of the request, which is what
    an analyst would check first.
    """
    for line in prompt.splitlines():
        parts = [p.strip() for p in line.split(" | ")]
        if len(parts) == 3:
            level, segment, score = parts
            return f"Most likely driven by {segment} ({level}), z-score {score}."
    return "No segment moved with this anomaly."


ANSWER = "struct<content: array<struct<type: string, text: string>>>"


def explain_with_replies(prompts: DataFrame, replies: DataFrame) -> DataFrame:
    """The recorded answer of a hosted model to each prompt.

    `replies` has reply_id, transaction_date, metric, http_status (null: timed
    out) and body (JSON whose first content text is the hypothesis). The first
    reply with a text counts. Without one, hypothesis is null and error tells what
    became of the last reply, or that there is none.
    """
    text = F.from_json("body", ANSWER)["content"]
    hypothesis = F.when(F.col("http_status") == 200, F.nullif(F.trim(F.get(text, F.lit(0))["text"]), F.lit("")))
    error = (
        F.when(F.col("http_status").isNull(), "timed out")
        .when(F.col("http_status") != 200, F.concat(F.lit("HTTP "), F.col("http_status").cast("string")))
        .otherwise("no text in the answer")
    )
    read = replies.select("transaction_date", "metric", "reply_id", hypothesis.alias("hypothesis"), error.alias("error"))
    outcome = read.groupBy("transaction_date", "metric").agg(
        F.min_by("hypothesis", F.when(F.col("hypothesis").isNotNull(), F.col("reply_id"))).alias("hypothesis"),
        F.max_by("error", "reply_id").alias("error"),
    )
    explained = prompts.join(outcome, ["transaction_date", "metric"], "left")
    failed = F.when(F.col("hypothesis").isNull(), F.coalesce("error", F.lit("no reply")))
    return explained.withColumn("error", failed).select(*EXPLANATION_SCHEMA.fieldNames())
