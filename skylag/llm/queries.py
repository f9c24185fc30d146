"""Corpus queries that run each operator with production settings, given a Spark session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.embedding_dedup import find_similar_embeddings
from skylag.llm.exact_dedup import find_exact_duplicates
from skylag.llm.html_extraction import extract_main_text
from skylag.llm.mixing import MixPlan, plan_mix, assign_round_robin_weights
from skylag.llm.packing import pack_pieces, compute_piece_stats, tokenise_into_pieces
from skylag.llm.personal_data import (
    BASIC_PII_KINDS,
    find_personal_data,
    format_spans,
    filter_spans_by_kind,
)
from skylag.llm.quality import fit_quality_model
from skylag.llm.simhash import find_near_duplicates
from skylag.llm.substring_dedup import remove_repeated_passages
from skylag.llm.tokenizer import default_tokenizer_path
from skylag.llm.toxicity import ToxicityModel, fit_toxicity_model
from skylag.sources.tables import read_table

SOURCE_WEIGHTS = (1, 2, 3)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being good, holding out a quarter of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, 4)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return model.score(docs, 0.7).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic, holding out a fifth of the labels for evaluation."""
    scores = fit_corpus_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents"), 0.5
    )
    return scores.select(
        "doc_id", _is_in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among those with identical text, ignoring whitespace."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), with_digest=True
    ).drop("identity")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its connected component at Hamming distance <= 3."""
    components = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at cosine similarity >= 0.9 and its connected component."""
    return find_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a data mix the same size as the corpus."""
    return build_corpus_mix(read_table(spark, data_dir, "documents")).report()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 1024-token sequences, with a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenise_into_pieces(
        docs, default_tokenizer_path(), capacity=1024, end_id=0
    )
    piece_checksums = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(piece_checksums, compute_piece_stats(docs, 1024), capacity=1024)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the kinds that need no context keyword."""
    spans = F.col("spans")
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
            for kind in BASIC_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans_by_kind(spans, BASIC_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )


def fit_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the corpus in ``data_dir``, excluding the held-out labels."""
    labels = read_table(spark, data_dir, "labels").where(~_is_in_fold(0, 5))
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def build_corpus_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with source weights 1, 2 and 3 assigned round-robin, repeating each source at most three times."""
    return plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), share=1.0, max_repeats=3
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold
