"""Explanation requests: every prompt goes to the completion function once."""

import os

from ledgerlens.operators import explain as ex
from ledgerlens.plans import jobs


def flaky_completion(prompt: str) -> str:
    # A made-up completion service that fails for latency anomalies.
    if "avg_latency" in prompt:
        raise ValueError("made-up outage of the completion service")
    return "answer: " + prompt.splitlines()[0][:40]


def never_called(prompt: str) -> str:
    raise AssertionError("called a second time")


def test_each_prompt_is_answered_once_and_failures_are_kept(spark, sf001, tmp_path):
    prompts = jobs.explanation_prompts(spark, sf001)
    cache = str(tmp_path / "calls")
    first = ex.explain_with_function(prompts, flaky_completion, cache).collect()
    assert len(first) == prompts.count() > 0
    for r in first:
        if r.metric == "avg_latency":
            assert r.hypothesis is None and "made-up outage" in r.error
        else:
            assert r.error is None and r.hypothesis.startswith("answer: ")
    assert len(os.listdir(cache)) == len(first)
    again = ex.explain_with_function(prompts, never_called, cache).collect()
    assert sorted(again) == sorted(first)


def test_lost_calls_are_not_repeated(spark, tmp_path):
    prompts = spark.sql("select date'2025-01-02' as transaction_date, 'm' as metric, 4d as daily_zscore, 'why?' as prompt")
    folder = tmp_path / "calls"
    ex._Answers(folder.as_uri()).put("why?", None, ex.INTERRUPTED)  # the task ended during its call
    found = ex.explain_with_function(prompts, never_called, folder.as_uri()).first()
    assert found.hypothesis is None and found.error == ex.INTERRUPTED
    next(folder.iterdir()).write_text('{"hypo')
    assert ex.explain_with_function(prompts, never_called, str(folder)).first().error == ex.INTERRUPTED


def test_offline_hypothesis_names_the_top_segment():
    prompt = "intro line\ndaily_payment_method | ach | 91.40\ndaily_region | west | 6.20\nclosing"
    assert ex.top_segment_hypothesis(prompt) == "Most likely driven by ach (daily_payment_method), z-score 91.40."
