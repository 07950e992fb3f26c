"""Convert raw documents to token ids for training: filter, deduplicate, sanitise and encode.

Each stage takes a session, the previous stage's output and the corpus directory.
Stages accept null ids and texts, duplicate rows and empty tables, and all but the last preserve
every input column.
"""

from pyspark.sql import DataFrame, SparkSession

from semestra.llm import bpe, decontamination, pii, quality, simhash
from semestra.llm.corpus import read_benchmark, read_documents, read_labels
from semestra.llm.queries import corpus_tokenizer
from semestra.sources.scratch import materialise


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank documents and those rejected by a classifier trained on quality labels."""
    return quality.drop_low_quality(docs, read_labels(spark, sf_dir, "quality"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, read_benchmark(spark, sf_dir))


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and terms that could reveal it. No documents are dropped."""
    return pii.sanitise(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and the ``decoded`` text a model sees."""
    tokenizer = corpus_tokenizer()
    return bpe.encode_documents(docs, tokenizer).withColumn(
        "decoded", tokenizer.decode("ids")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", sanitise),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
