"""Build training shards from raw documents: clean, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes
the full output of the previous stage. All stages return the columns of `documents`; the last adds
`shard` and `slot`. The first stage drops null and empty texts, and empty input gives empty output.
Extra columns pass through, including nulls, and duplicate rows are kept or dropped together.
"""

from pyspark.sql import DataFrame, SparkSession

from nightmart.llm.decontamination import decontaminate
from nightmart.llm.jaccard import drop_near_duplicates
from nightmart.llm.mixing import assign_cyclic_weights, mix_sources
from nightmart.llm.quality import clean_documents
from nightmart.llm.sharding import assign_shards
from nightmart.llm.tables import read_table
from nightmart.sources.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest doc_id in each cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Copies keep their doc_id."""
    return mix_sources(docs, assign_cyclic_weights(docs))


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a slot in one of eight shards of roughly equal byte size."""
    return assign_shards(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
