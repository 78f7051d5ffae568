"""Plans that run each corpus operator on the full tables in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.llm.decontamination import find_contamination
from topupflow.llm.language import identify_languages, train_dictionaries
from topupflow.llm.passages import PassageSearch
from topupflow.llm.pieces import PieceModel, decode_pieces, encode_pieces
from topupflow.llm.pii import replace_personal_data
from topupflow.llm.secret_scan import SECRET_PATTERNS, find_secrets
from topupflow.llm.sharding import assign_shards
from topupflow.llm.simhash import find_near_duplicate_groups
from topupflow.llm.topk import quantize, top_inner_products
from topupflow.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls
from topupflow.operators.parallel import repartition_if_needed

SHARDS = 8
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
MERGE_DROPOUT = 0.1
NEIGHBOURS = 5
QUERY_SAMPLE_INTERVAL = 50
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

SECRET_CONFIG_KEY = "spark.topupflow.surrogates.secret"
# This value is public, so use it only for demos and testing.
_DEMO_SECRET = "topupflow trial"

# DuckDB reference implementation of nearest_embeddings; not designed to scale.
NEAREST_EMBEDDINGS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % {QUERY_SAMPLE_INTERVAL} = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= {NEIGHBOURS}
"""


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents, repartitioning if needed so that even a single small file uses all cores."""
    return repartition_if_needed(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def get_surrogate_secret(spark: SparkSession) -> bytes:
    """Return the secret key for surrogate generation. Spark redacts it from logs based on the config name."""
    return spark.conf.get(SECRET_CONFIG_KEY, _DEMO_SECRET).encode()


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot.

    Shard row counts differ by at most one, and duplicates are co-located where capacity allows.
    """
    sizes_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    # With bounded loads, a row's shard depends on the other rows: balance is guaranteed, a specific shard is not.
    return assign_shards(sizes_df, SHARDS, key="text_hash").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50 or more words that are exact or near duplicates of text in an earlier document."""
    return PassageSearch().find(load_documents(spark, data_dir)).drop("text_hash")


def benchmark_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that quote a benchmark item, along with the item and the match position."""
    docs = load_documents(spark, data_dir)
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark_df).drop("text_hash")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the labels and holding out the rest for evaluation."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = load_documents(spark, data_dir)
    predictions_df = identify_languages(
        docs, train_dictionaries(docs.filter(fold != 2))
    )
    return predictions_df.select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "lang_pred", "score", "rejected"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to its URL's similarity to blocked URLs."""
    classified_df = filter_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "score", "block_chance"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        load_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def _listed(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end``, reporting every ``entropy_<class>`` as ``entropy``."""
    formatted_spans = F.transform(
        spans,
        lambda span: F.concat_ws(
            ":", F.substring_index(span.kind, "_", 1), span.start, span.end
        ),
    )
    return F.array_join(formatted_spans, ",")


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document: counts by known pattern, a digest of those spans, and all secret spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(load_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(_listed(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates, along with the replacement spans."""
    pseudonymized_df = replace_personal_data(
        load_documents(spark, data_dir), get_surrogate_secret(spark)
    )
    return pseudonymized_df.select(
        "doc_id", "text", F.size("replacements").alias("n_replacements"), "replacements"
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document into piece IDs with merge dropout and flag whether the round trip is lossless."""
    model = PieceModel()
    decoded_df = decode_pieces(
        encode_pieces(load_documents(spark, data_dir), model, MERGE_DROPOUT), model
    )
    is_lossless = F.col("decoded").eqNullSafe(F.col("text")).alias("lossless")
    return decoded_df.select(
        "doc_id", "piece_ids", F.array_size("piece_ids").alias("n_pieces"), is_lossless
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, excluding self-matches."""
    vectors_df = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(
        vectors_df.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors_df,
        NEIGHBOURS,
    )
