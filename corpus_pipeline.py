"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its decisions take
effect: what quality rules reject, copies and near copies go, sources are mixed by
weight, and what is left is packed. `run` does it all; STAGES has the single stages for
callers that store results themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.exact_dedup import drop_exact_duplicates
from ledgerlens.llm.jaccard_join import drop_near_duplicates
from ledgerlens.llm.mixing import mix_documents
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.quality_rules import keep_good_documents
from ledgerlens.llm.tables import read_corpus, recording, remove_stored, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Intermediate tables of the stage that ran last.
_intermediate: list[str] = []


def _stage(operator: Callable[[DataFrame], DataFrame]) -> Stage:
    """A stage that first deletes the intermediate tables of the stage before, whose
    result must be stored by then."""

    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove_stored(spark, _intermediate)
        with recording() as made:
            try:
                return operator(docs)
            finally:
                _intermediate.extend(made)

    return run


def _good_documents(docs: DataFrame) -> DataFrame:
    return keep_good_documents(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", _stage(_good_documents)),
    ("exact duplicates", _stage(drop_exact_duplicates)),
    ("near duplicates", _stage(drop_near_duplicates)),
    ("source mixing", _stage(mix_documents)),
    ("packing", _stage(pack_documents)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus in `sf_dir` as pieces of training sequences: doc_id, piece, start, length,
    token_ids, sequence_id and offset."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
