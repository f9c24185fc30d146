"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are written to Parquet and read back, so losing
an executor recomputes at most part of one stage. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from skylag.llm.exact_dedup import drop_exact_duplicates
from skylag.llm.packing import pack_documents
from skylag.llm.queries import build_corpus_mix, fit_corpus_toxicity_model
from skylag.llm.simhash import drop_near_duplicates
from skylag.llm.tokenizer import default_tokenizer_path
from skylag.sources.filesystem import join_path
from skylag.sources.scratch import new_scratch_path
from skylag.sources.tables import load_table, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic rows using a model fitted on the labelled documents in ``sf_dir``.

    Each row is scored independently on its full text, so ids may be null or duplicated. Null text is treated as empty.
    There is no limit on text length, and empty input produces empty output.
    """
    return fit_corpus_toxicity_model(spark, sf_dir).drop_toxic(docs, threshold=0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Null and empty texts are duplicates of each other. Rows with a null id are dropped, and rows sharing an id count once.
    Texts are compared in full regardless of length, and empty input produces empty output.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster.

    Documents are linked when the SimHash fingerprints of their 3-word shingles are within a Hamming distance of 3.
    Null and empty texts are duplicates of each other. Rows with a null id are dropped, and rows sharing an id count once.
    Texts are compared in full regardless of length, and empty input produces empty output.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document zero to three times, keeping its id, so that the sources reach their target weights.

    A null source is treated as a separate source. Null or empty text has zero weight, and every row is counted.
    Long texts are never truncated, and empty input produces empty output.
    """
    return build_corpus_mix(docs).apply(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the resulting chunks into sequences of at most 1024 tokens.

    An upsampled document is packed once per occurrence, and null text yields only the end-of-text token.
    Long texts span as many sequences as needed, and empty input produces no chunks.
    """
    return pack_documents(docs, default_tokenizer_path(), capacity=1024, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Stage outputs remain in the shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(join_path(scratch_dir, name))
        docs = load_table(spark, join_path(scratch_dir, name))
    return docs
