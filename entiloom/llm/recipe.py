"""Default corpus preparation pipeline: the settings and stages used by the built-in jobs.

Each stage takes ``(spark, documents, folder)``, where ``folder`` contains auxiliary tables such as
``labels``. All stages except :func:`pack_sequences` return rows of ``documents``, so they can be chained.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32

from entiloom.llm import mixing
from entiloom.llm.language import LanguageModel, fit_language_model, filter_by_language
from entiloom.llm.packing import PackingConfig, split_into_pieces, pack_pieces
from entiloom.llm.quality import fit_quality_model, filter_by_quality
from entiloom.llm.rule_ensemble import RuleEnsemble
from entiloom.llm.sampling import in_fold
from entiloom.llm.simhash import keep_representatives, near_duplicates
from entiloom.llm.tokens import token_ids, get_tokenizer_path

VOCABULARY = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
MIX = mixing.MixConfig(share=1.5, max_copies=2)
PACKING = PackingConfig(capacity=2048)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table_name}.parquet")


def held_out_from_quality() -> Column:
    """Return a predicate for the quarter of documents held out to evaluate the quality model."""
    return in_fold("doc_id", 4, 2)


def held_out_from_language() -> Column:
    """Return a predicate for the third of documents held out to evaluate the language model."""
    return in_fold("doc_id", 3, 1)


def train_quality_model(documents: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Train the quality classifier on the labels outside the holdout set."""
    return fit_quality_model(documents, labels.filter(~held_out_from_quality()))


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train the language identification model on the documents outside the holdout set."""
    return fit_language_model(documents.filter(~held_out_from_language()))


def find_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Group documents whose SimHash fingerprints (three-word shingles) are within Hamming distance 2."""
    return near_duplicates(documents, shingle_words=3, max_distance=2)


def compute_mix_copies(documents: DataFrame) -> DataFrame:
    """Compute the number of copies of each document in the mix, measuring size in words."""
    sizes = mixing.compute_document_sizes(documents, mixing.word_count("text"))
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_round_robin_weights(sizes, SOURCE_WEIGHTS), MIX
    )
    return mixing.compute_copy_counts(sizes, targets, MIX)


def filter_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return filter_by_quality(
        documents,
        train_quality_model(documents, read_table(spark, folder, "labels")),
        QUALITY_THRESHOLD,
    )


def filter_language(
    spark: SparkSession, documents: DataFrame, folder: str
) -> DataFrame:
    """Drop the documents whose language is missing or ambiguous."""
    return filter_by_language(documents, train_language_model(documents))


def drop_near_duplicates(
    spark: SparkSession, documents: DataFrame, folder: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return keep_representatives(documents, find_duplicate_groups(documents))


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share."""
    return mixing.replicate_documents(documents, compute_mix_copies(documents))


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Tokenize, split and pack documents into training sequences, with a checksum of each piece's token ids."""
    ids = token_ids(spark, "text", get_tokenizer_path(VOCABULARY), end_id=0)
    pieces = split_into_pieces(
        documents.select("doc_id", ids.alias("ids")), PACKING.capacity
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), PACKING
    )
