"""Corpus pipeline: language filtering, near-deduplication, benchmark decontamination, PII replacement, tokenization.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last preserve the input schema, including extra columns. Every stage accepts an empty DataFrame.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.llm import plans
from topupflow.llm.decontamination import drop_contaminated, find_contamination
from topupflow.llm.language import identify_languages, train_dictionaries
from topupflow.llm.pieces import PieceModel, encode_pieces
from topupflow.llm.pii import replace_personal_data
from topupflow.llm.simhash import deduplicate_by_group, find_near_duplicate_groups
from topupflow.operators.reuse import materialize
from topupflow.session import build_session


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest all input columns in a ``row`` struct so operators cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that match one of the corpus's labelled languages by a clear margin.

    Ties and null, empty or letterless texts are dropped. A null label only excludes a document from training.
    """
    return (
        identify_languages(_wrap_original_row(docs), train_dictionaries(docs))
        .filter(~F.col("rejected"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, by smallest id with nulls last. Null and empty texts form one group."""
    return deduplicate_by_group(
        docs,
        find_near_duplicate_groups(docs, plans.SHINGLE_WORDS, plans.MAX_BIT_DISTANCE),
    )


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that quote the benchmark in ``sf_dir``, regardless of id. Null and empty texts are kept."""
    return drop_contaminated(
        docs,
        find_contamination(docs, plans.read_corpus_table(spark, sf_dir, "benchmark")),
    )


def replace_by_surrogates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for modified texts. No rows are dropped."""
    n_chars = F.when(F.size("replacements") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    replaced_df = replace_personal_data(
        _wrap_original_row(docs), plans.get_surrogate_secret(spark)
    )
    return replaced_df.select(updated_row.alias("row")).select("row.*")


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with BPE dropout, adding ``piece_ids`` and ``n_pieces`` (null for null text, 0 for empty text)."""
    return encode_pieces(docs, PieceModel(), plans.MERGE_DROPOUT).withColumn(
        "n_pieces", F.array_size("piece_ids")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("pii_surrogates", replace_by_surrogates),
    ("sentencepiece_encoding", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = plans.load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description="Turn raw documents into training tokens.")
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the encoded documents"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus pipeline")
    if spark.conf.get(plans.SECRET_CONFIG_KEY, None) is None:
        parser.error(
            f"set {plans.SECRET_CONFIG_KEY}; surrogates made with the public trial secret can be traced back"
        )
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
