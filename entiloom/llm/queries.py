"""Prebuilt jobs that run the operators on a directory of Parquet tables. Each takes ``(spark, data_dir)``.

The tables are ``documents(doc_id, text, lang, source)``, ``labels(doc_id, quality)``,
``embeddings(vec_id, embedding)`` and ``pages(page_id, url, html)``. No job writes to the input directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, lpad

from entiloom.llm import recipe
from entiloom.llm.language import identify_language
from entiloom.llm.main_text import extract_main_text, fit_block_labeller
from entiloom.llm.prefix_forest import approximate_top_k
from entiloom.llm.quality import score_quality
from entiloom.llm.recipe import read_table
from entiloom.llm.token_files import read_token_files, write_token_files
from entiloom.llm.tokens import token_ids, get_tokenizer_path
from entiloom.llm.top_k import exact_top_k
from entiloom.llm.vectors import quantize
from entiloom.store.scratch import scratch_path

# The DuckDB SQL equivalent of exact_neighbours.
EXACT_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.components, other.components)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
QUALIFY rank <= 5
"""


def huffman_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through Huffman-coded token files; return each document's offset, length and CRC."""
    ids = token_ids(
        spark, "text", get_tokenizer_path(recipe.VOCABULARY), end_id=2, id_bytes=2
    )
    path = scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents").select("doc_id", ids.alias("ids")),
        path,
        id_bytes=2,
    )
    return read_token_files(spark, path).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a third of the documents held out from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = recipe.held_out_from_language().alias("held_out")
    predictions = identify_language(documents, recipe.train_language_model(documents))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = recipe.find_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences; return each piece's position and a checksum of its token ids."""
    return recipe.pack_sequences(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of every twentieth vector using an LSH forest."""
    vectors = read_table(spark, data_dir, "embeddings")
    return approximate_top_k(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_labeller(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact 5 nearest neighbours of every fiftieth vector, with components quantized to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize("embedding", 256)
    )
    return exact_top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, with a quarter of the labels held out from training."""
    documents = read_table(spark, data_dir, "documents")
    model = recipe.train_quality_model(documents, read_table(spark, data_dir, "labels"))
    scored = score_quality(
        documents.select("doc_id", "text"), model, recipe.QUALITY_THRESHOLD
    )
    return scored.select(
        "doc_id", recipe.held_out_from_quality().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample sources to their target weights and return the number of words each document contributes."""
    copy_counts = recipe.compute_mix_copies(read_table(spark, data_dir, "documents"))
    return copy_counts.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
